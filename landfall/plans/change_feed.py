"""What each load changed in the stored transactions, for systems that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.facts import VALUES
from landfall.plans.common import INPUTS_SQL
from landfall.plans.loading import Warehouse
from landfall.plans.streams import stream_load
from landfall.sources.tables import new_run_folder


def fact_changes(wh: Warehouse, after_batch: int = 0) -> DataFrame:
    """Each change of a stored transaction by the files committed after ``after_batch``.

    ``change`` is ``insert`` or ``update``, the ``old_`` columns hold the values
    before. The feed is read from the table's own batches, so it cannot differ from
    the table. Only files in the progress table count: those of a stopped load
    follow once, after its restart. A reader remembers the last ``batch_id`` it saw.
    """
    committed = wh.progress.batches().select("file_id", "batch_id")
    written = wh.facts.batches().join(committed, "batch_id").select("file_id", "batch_id", "id", *VALUES)
    if after_batch:
        touched = written.where(F.col("batch_id") > after_batch).select("id")
        written = written.join(touched, "id", "left_semi")
    rows = written
    if wh.facts.base is not None:
        base = wh.facts.base.join(written.select("id"), "id", "left_semi")
        first = base.select(F.lit(None).cast("long").alias("file_id"), F.lit(0).alias("batch_id"), "id", *VALUES)
        rows = written.unionByName(first)
    by_id = Window.partitionBy("id").orderBy("batch_id")
    known = F.lag("batch_id").over(by_id).isNotNull()
    rows = rows.withColumns(
        {"change": F.when(known, "update").otherwise("insert")} | {f"old_{v}": F.lag(v).over(by_id) for v in VALUES}
    )
    return rows.where(F.col("batch_id") > after_batch).select(
        "file_id", "id", "change", *VALUES, *[f"old_{v}" for v in VALUES], "batch_id"
    )


def transaction_change_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the transactions files of the landing folder as a stream and report, file
    by file, what they added and changed. Pass the ``root`` of an earlier run to resume it."""
    wh = stream_load(spark, folder, root or new_run_folder(spark, "change-feed"), ("transactions",), False)
    return fact_changes(wh).drop("batch_id")


TRANSACTION_CHANGE_FEED_SQL = f"""
WITH {INPUTS_SQL},
steps AS (
  SELECT file_id, seq, id, user_id, amount, transaction_date FROM tloadable
  UNION ALL SELECT NULL, 0, id, user_id, amount, transaction_date FROM txn_store),
seen AS (
  SELECT *, lag(seq) OVER w AS before, lag(user_id) OVER w AS old_user_id, lag(amount) OVER w AS old_amount,
         lag(transaction_date) OVER w AS old_transaction_date
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT file_id, id, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change, user_id, amount, transaction_date,
       old_user_id, old_amount, old_transaction_date
FROM seen
WHERE seq > 0 AND (before IS NULL OR user_id IS DISTINCT FROM old_user_id OR amount IS DISTINCT FROM old_amount
                   OR transaction_date IS DISTINCT FROM old_transaction_date)
"""
