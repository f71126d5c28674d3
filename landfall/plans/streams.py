"""Jobs that treat the landing area as a stream: emitting arrivals, and
maintaining the users dimension and the transactions fact one file per
step, with restart from saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.routing import classify_files, sequence_files
from landfall.plans.common import INPUTS_SQL, LANDING_FOLDER
from landfall.plans.loading import Warehouse, load_files
from landfall.plans.transactions import stored_fact
from landfall.plans.users import history
from landfall.sources.batch_table import BatchTable
from landfall.sources.tables import new_run_folder, read_lines
from landfall.streaming.landing import (
    LISTING_SCHEMA,
    checkpoint_folder,
    listing_table_stream,
    run_stream,
)

ARRIVAL_COLUMNS = ("file_id", "file_name", "landed_at")


def stream_new_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Emit each arriving CSV file of the landing folder once, in arrival
    order, with its arrival position ``seq``. Positions continue across
    restarts: they come from the emitted table, and a micro-batch replayed
    after a failure rewrites its own batch. Pass the ``root`` of an earlier
    run to resume it."""
    root = root or new_run_folder(spark, "arrivals")
    schema = T.StructType([f for f in LISTING_SCHEMA.fields if f.name in ARRIVAL_COLUMNS] + [T.StructField("seq", T.IntegerType())])
    emitted = BatchTable(spark, f"{root}/emitted", ["file_id"], schema)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        files = classify_files(batch, LANDING_FOLDER).filter(F.col("handled"))
        start = emitted.batches().filter(F.col("batch_id") <= epoch_id).count()
        rows = sequence_files(files).select(*ARRIVAL_COLUMNS, (F.col("seq") + F.lit(start)).cast("int").alias("seq"))
        emitted.write(rows, epoch_id + 1)

    run_stream(listing_table_stream(spark, folder), handle, checkpoint_folder(root, "arrivals"))
    return emitted.resolved()


def stream_load(spark: SparkSession, folder: str, root: str, tables: tuple[str, ...], stage: bool,
                 fail_after: int | None = None) -> Warehouse:
    wh = Warehouse(spark, root, users_base=history(spark, folder), facts_base=stored_fact(spark, folder))
    user_rows = read_lines(spark, folder, "user_rows")
    txn_rows = read_lines(spark, folder, "txn_rows")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        files = classify_files(batch, LANDING_FOLDER)
        load_files(wh, files, user_rows, txn_rows, tables=tables, stage_unknown=stage, stop_after=fail_after)

    run_stream(listing_table_stream(spark, folder), handle, checkpoint_folder(root, "load"))
    return wh


def stream_users_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain the users dimension from the landing folder read as a
    stream, one users file per step, and return the dimension. Pass the
    ``root`` of an earlier run to resume it."""
    wh = stream_load(spark, folder, root or new_run_folder(spark, "stream-users"), ("users",), False)
    return wh.users.resolved()


def stream_transactions_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain the transactions fact from the landing folder read as a
    stream, one upsert per transactions file, and return the fact. Pass the
    ``root`` of an earlier run to resume it."""
    wh = stream_load(spark, folder, root or new_run_folder(spark, "stream-transactions"), ("transactions",), False)
    return wh.facts.resolved()


def watch_and_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Watch the landing folder as a stream and load every new file into its
    table, staging files of unknown tables; returns one row per handled file
    with its outcome and the batch that committed it."""
    wh = stream_load(spark, folder, root or new_run_folder(spark, "watch"), ("users", "transactions"), True)
    return wh.progress.batches().select("file_id", "file_name", "table_name", "outcome", "n_lines", "batch_id")


def restart_after_failure(spark: SparkSession, folder: str, fail_after: int = 3) -> DataFrame:
    """Stop the streamed folder load after its data is written but only
    ``fail_after`` files are recorded, restart it from the saved progress,
    and compare every table with an uninterrupted run. One row per table:
    row counts of both runs and whether they hold the same rows."""
    interrupted = new_run_folder(spark, "restart")
    try:
        stream_load(spark, folder, interrupted, ("users", "transactions"), True, fail_after=fail_after)
    except Exception as e:  # the stream surfaces the stop as a query failure
        if "stopped after recording" not in str(e):
            raise
    resumed = stream_load(spark, folder, interrupted, ("users", "transactions"), True)
    clean = stream_load(spark, folder, new_run_folder(spark, "uninterrupted"), ("users", "transactions"), True)
    pairs = {
        "users": (resumed.users.resolved(), clean.users.resolved()),
        "transactions": (resumed.facts.resolved(), clean.facts.resolved()),
        "progress": (
            resumed.progress.batches().drop("batch_id"),
            clean.progress.batches().drop("batch_id"),
        ),
    }
    rows = []
    for name, (a, b) in pairs.items():
        n, m = a.count(), b.count()
        # Of as many rows on both sides, none is over there if none is missing here.
        rows.append((name, n, m, n == m and a.exceptAll(b).isEmpty()))
    return spark.createDataFrame(rows, "table_name string, rows_resumed long, rows_uninterrupted long, identical boolean")


STREAM_NEW_FILES_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, file_name, landed_at, CAST(row_number() OVER (ORDER BY landed_at, file_id) AS INTEGER) AS seq
FROM files WHERE handled
"""
