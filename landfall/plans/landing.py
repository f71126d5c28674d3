"""One batch over the whole landing folder: route every file, load users
and transactions files in landing order, write rejects, stage files of
unknown tables, retire what was handled, and report each file's outcome.

Files are applied by :func:`landfall.plans.loading.load_files`: one
distributed pass per table, each file's changes landing in its own batch of
the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.routing import classify_files, sequence_files
from landfall.plans.common import INPUTS_SQL, LANDING_FOLDER, listing
from landfall.plans.loading import Warehouse, load_folder_tables
from landfall.plans.transactions import stored_fact
from landfall.plans.users import history

REPORT_COLUMNS = ("file_id", "table_name", "outcome", "n_lines", "seq")


def file_report(wh: Warehouse, listed: DataFrame) -> DataFrame:
    """Per listed file: table name, outcome (ignored, staged, empty,
    loaded), lines in its row table, and ``seq`` of loaded and empty files
    in landing order. Outcomes and counts are those that the warehouse recorded
    when it committed the file, so a file without a committed load is ignored."""
    done = wh.progress.batches().select("file_id", "outcome", "n_lines")
    report = classify_files(listed, LANDING_FOLDER).join(done, "file_id", "left").withColumns(
        {"outcome": F.coalesce("outcome", F.lit("ignored")), "n_lines": F.coalesce("n_lines", F.lit(0).cast("long"))}
    )
    loaded = sequence_files(report.filter(F.col("outcome").isin("loaded", "empty")))
    rest = report.filter(~F.col("outcome").isin("loaded", "empty")).withColumn("seq", F.lit(None).cast("int"))
    return loaded.select(*REPORT_COLUMNS).unionByName(rest.select(*REPORT_COLUMNS))


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole landing folder in one batch (users files in order into
    the dimension, transactions files in order into the fact, rejects and
    staged lines written by batch) and return the per-file report, which is
    written beside the loaded tables with the retirement of each file."""
    wh = load_folder_tables(
        spark, folder, "landing-load", ("users", "transactions"),
        users_base=history(spark, folder), facts_base=stored_fact(spark, folder), stage_unknown=True,
    )
    file_report(wh, listing(spark, folder)).write.mode("overwrite").parquet(f"{wh.root}/_report")
    report = spark.read.parquet(f"{wh.root}/_report")
    retirement(report).write.mode("overwrite").parquet(f"{wh.root}/_retired")
    return report


def retirement(report: DataFrame, delete: bool = False) -> DataFrame:
    """What happens to each landed file once its load has committed: routed
    files (empty ones too) are archived, or deleted on request; handled
    files of unknown tables are staged; everything else is kept in place."""
    retired = F.lit("deleted" if delete else "archived")
    action = (
        F.when(F.col("outcome").isin("loaded", "empty"), retired)
        .when(F.col("outcome") == "staged", F.lit("staged"))
        .otherwise(F.lit("kept"))
    )
    return report.select("file_id", action.alias("action"))


def retire_handled_files(spark: SparkSession, folder: str, delete: bool = False) -> DataFrame:
    """Retire each landed file after the folder load that handled it has
    committed: one row per listed file with its action."""
    report = load_landing_folder(spark, folder)
    names = listing(spark, folder).select("file_id", "file_name")
    return retirement(report, delete).join(names, "file_id").select("file_id", "file_name", "action")


_REPORT_SQL = f"""
WITH {INPUTS_SQL},
nu AS (SELECT file_id, count(*) AS n FROM user_rows GROUP BY file_id),
nt AS (SELECT file_id, count(*) AS n FROM txn_rows GROUP BY file_id),
o AS (
  SELECT f.file_id, f.table_name, f.file_name, f.landed_at,
         CASE WHEN NOT f.handled THEN 'ignored'
              WHEN f.table_name NOT IN ('users', 'transactions') THEN 'staged'
              WHEN coalesce(CASE WHEN f.table_name = 'users' THEN nu.n ELSE nt.n END, 0) = 0 THEN 'empty'
              ELSE 'loaded' END AS outcome,
         coalesce(nu.n, 0) AS nu, coalesce(nt.n, 0) AS nt
  FROM files f LEFT JOIN nu USING (file_id) LEFT JOIN nt USING (file_id)),
report AS (
  SELECT file_id, table_name, outcome,
         CAST(CASE WHEN outcome = 'staged' THEN nu + nt
                   WHEN outcome = 'loaded' THEN CASE WHEN table_name = 'users' THEN nu ELSE nt END
                   ELSE 0 END AS BIGINT) AS n_lines,
         CAST(CASE WHEN outcome IN ('loaded', 'empty')
                   THEN row_number() OVER (PARTITION BY outcome IN ('loaded', 'empty') ORDER BY landed_at, file_id)
              END AS INTEGER) AS seq,
         file_name
  FROM o)
"""

LOAD_LANDING_FOLDER_SQL = _REPORT_SQL + "SELECT file_id, table_name, outcome, n_lines, seq FROM report"

RETIRE_HANDLED_FILES_SQL = _REPORT_SQL + """
SELECT file_id, file_name,
       CASE WHEN outcome IN ('loaded', 'empty') THEN 'archived' WHEN outcome = 'staged' THEN 'staged'
            ELSE 'kept' END AS action
FROM report
"""


def batch_summary(wh: Warehouse) -> DataFrame:
    """Per committed batch of a warehouse: its file, table and outcome, the
    lines it rejected, and what it wrote (users versions opened, closed and
    purged; transactions inserted and updated). One aggregation per table."""
    users = wh.users.batches().groupBy("batch_id").agg(
        F.count_if(~F.col("_deleted") & F.col("is_current")).alias("n_opened"),
        F.count_if(~F.col("_deleted") & ~F.col("is_current")).alias("n_closed"),
        F.count_if(F.col("_deleted")).alias("n_purged"),
    )
    facts = wh.facts.batches().groupBy("batch_id").agg(
        F.count_if(F.col("created_at") == F.col("updated_at")).alias("n_inserted"),
        F.count_if(F.col("created_at") != F.col("updated_at")).alias("n_updated"),
    )
    rejected = (
        wh.read_rejects("users").select("batch_id")
        .unionByName(wh.read_rejects("transactions").select("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )
    progress = wh.progress.batches().select("batch_id", "file_id", "file_name", "table_name", "outcome", "n_lines")
    out = progress.join(users, "batch_id", "left").join(facts, "batch_id", "left").join(rejected, "batch_id", "left")
    counts = ("n_rejected", "n_opened", "n_closed", "n_purged", "n_inserted", "n_updated")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", "file_id", "file_name", "table_name", "outcome", "n_lines",
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts],
    )


def load_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole landing folder in one batch and report, per committed
    batch, what it wrote: the reconciliation that follows a load."""
    wh = load_folder_tables(
        spark, folder, "landing-summary", ("users", "transactions"),
        users_base=history(spark, folder), facts_base=stored_fact(spark, folder), stage_unknown=True,
    )
    out = f"{wh.root}/_summary"
    batch_summary(wh).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
