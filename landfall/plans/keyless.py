"""Loading transactions files that have no id column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import header_columns
from landfall.operators.cleaning import (
    TXN_RAW_COLUMNS, TXN_VALUES, collapse_repeats, complete_transactions, conform_transactions, transaction_rejects,
)
from landfall.operators.facts import FACT_COLUMNS, FACT_SCHEMA, stamp_audit
from landfall.operators.numbering import number_rows
from landfall.operators.routing import bind_lines
from landfall.operators.scd2 import next_ids_start
from landfall.plans.common import INPUTS_SQL, transactions_files
from landfall.plans.transactions import stored_fact
from landfall.sources.batch_table import BatchTable
from landfall.sources.tables import new_run_folder, read_lines

#: Lines of a file that are numbered together in one task.
LINES_AT_ONCE = 1 << 16


def load_transactions_without_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append the lines of transactions files without an id column to the fact.

    Repeats of a line within a file are one transaction, equal lines of two
    files are two. Ids follow the landing order of files and their lines, above
    every id that was stored before this batch. They do not depend on what the
    batch itself has written, so a retry gives the same rows and replaces them.
    Lines without a user, amount or valid date are written with their reasons.
    """
    files = transactions_files(spark, folder)
    files = files.where(~F.array_contains(header_columns(F.col("header")), "id"))
    lines = bind_lines(read_lines(spark, folder, "txn_rows"), files, TXN_RAW_COLUMNS)
    conformed = conform_transactions(lines).persist()
    out = new_run_folder(spark, "transactions-without-ids")
    transaction_rejects(conformed).select("file_id", "line_no", "reasons").write.parquet(f"{out}/rejects")

    store = BatchTable(spark, f"{out}/transactions", ["id"], FACT_SCHEMA, base=stored_fact(spark, folder))
    rows = collapse_repeats(complete_transactions(conformed).withColumn("id", F.lit(None).cast("long"))).drop("id")
    numbered = number_rows(
        rows, ["seq", "first_line"], [F.col("seq"), F.floor(F.col("first_line") / LINES_AT_ONCE)],
        start=next_ids_start(store.resolved(before=1)), name="id",
    )
    stamped = stamp_audit(numbered, F.col("landed_at")).select("file_id", "first_line", *FACT_COLUMNS)
    stamped.write.parquet(f"{out}/loaded")
    loaded = spark.read.parquet(f"{out}/loaded")
    store.write(loaded, 1)
    conformed.unpersist()
    return loaded


LOAD_TRANSACTIONS_WITHOUT_IDS_SQL = f"""
WITH {INPUTS_SQL},
rows_ AS (
  SELECT file_id, seq, CAST(min(line_no) AS INTEGER) AS first_line, {", ".join(TXN_VALUES)}, landed_at
  FROM tcomplete WHERE NOT has_id GROUP BY ALL)
SELECT file_id, first_line, (SELECT max(id) FROM txn_store) + row_number() OVER (ORDER BY seq, first_line) AS id,
       {", ".join(TXN_VALUES)}, landed_at AS created_at, landed_at AS updated_at
FROM rows_
"""
