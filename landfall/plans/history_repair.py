"""Jobs that mend the stored users dimension as a whole and put the result in
place of the old table: rebuilding damaged version chains, and taking back one
faulty load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.scd2 import DIM_COLUMNS
from landfall.plans.transactions import stored_fact
from landfall.plans.users import history
from landfall.sources.tables import new_run_folder
from landfall.sources.versioned_table import VersionedTable


def repaired(hist: DataFrame) -> DataFrame:
    """One row per user and version, an unbroken chain, and one current row.

    Of several rows of one version the earliest start stays, then the smallest
    id. Versions are numbered anew without gaps, each ends where the next one
    starts, and only the last is open and current. Repairing again changes nothing.
    """
    first = F.min_by(F.struct(*DIM_COLUMNS), F.struct("effective_start_date", "id")).alias("_row")
    kept = hist.groupBy("user_id", "version_number").agg(first).select("_row.*")
    chain = Window.partitionBy("user_id").orderBy("version_number")
    follower = F.lead("effective_start_date").over(chain)
    return kept.select(
        "*", F.row_number().over(chain).alias("_number"), follower.alias("_end"), F.lead("id").over(chain).isNull().alias("_last")
    ).withColumns(
        {"version_number": F.col("_number"), "effective_end_date": F.col("_end"), "is_current": F.col("_last")}
    ).select(*DIM_COLUMNS)


def repair_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored dimension and put the result in its place."""
    table = VersionedTable(spark, new_run_folder(spark, "users-repaired"), base=history(spark, folder))
    return table.replace(repaired(table.read()))


def without_load(hist: DataFrame, loaded_at) -> DataFrame:
    """The dimension as if the load at ``loaded_at`` had not been.

    Rows that start then go. Users who lose none stay as they are. For the
    others, rows that end then end where the user's next remaining row after it
    starts, if there is one; if no current row is left, the highest version,
    then the smallest id, opens again; and version numbers close up. Taking
    back the same load again changes nothing.
    """
    whole = Window.partitionBy("user_id")
    opened = F.col("effective_start_date") == loaded_at
    rows = hist.withColumn("_touched", F.max(opened).over(whole)).where(~opened)
    later = F.min(F.when(F.col("effective_start_date") > loaded_at, F.col("effective_start_date"))).over(whole)
    last = F.row_number().over(whole.orderBy(F.desc("version_number"), "id")) == 1
    rows = rows.withColumns(
        {
            "_later": later,
            "_reopened": F.col("_touched") & ~F.max("is_current").over(whole) & last,
            "_number": F.dense_rank().over(whole.orderBy("version_number")),
        }
    )
    joined = F.col("_touched") & (F.col("effective_end_date") == loaded_at) & F.col("_later").isNotNull()
    end = F.when(F.col("_reopened"), None).when(joined, F.col("_later")).otherwise(F.col("effective_end_date"))
    return rows.withColumns(
        {
            "effective_end_date": end,
            "is_current": F.col("is_current") | F.col("_reopened"),
            "version_number": F.when(F.col("_touched"), F.col("_number")).otherwise(F.col("version_number")),
        }
    ).select(*DIM_COLUMNS)


def busiest_load(hist: DataFrame):
    """The time at which most later versions start; if tied, the latest."""
    starts = hist.where("version_number > 1").groupBy("effective_start_date").count()
    row = starts.orderBy(F.desc("count"), F.desc("effective_start_date")).head()
    return row and row["effective_start_date"]


def undo_users_load(spark: SparkSession, folder: str, loaded_at=None) -> DataFrame:
    """Take back the users load at ``loaded_at`` (by default the busiest one)
    and put the result in place of the stored dimension. Stored transactions
    whose user disappears with it are written to a report."""
    out = new_run_folder(spark, "users-undone")
    table = VersionedTable(spark, f"{out}/users", base=history(spark, folder))
    before = table.read()
    loaded_at = loaded_at or busiest_load(before)
    if loaded_at is None:
        return before
    after = table.replace(without_load(before, F.lit(loaded_at).cast("timestamp_ntz")))
    gone = before.select("user_id").distinct().join(after, "user_id", "left_anti")
    stored_fact(spark, folder).join(gone, "user_id", "left_semi").write.parquet(f"{out}/transactions_without_user")
    return after


REPAIR_USER_HISTORY_SQL = """
WITH kept AS (
  SELECT * FROM user_history
  QUALIFY row_number() OVER (PARTITION BY user_id, version_number ORDER BY effective_start_date, id) = 1)
SELECT id, user_id, name, email, date_of_birth, effective_start_date,
       lead(effective_start_date) OVER w AS effective_end_date, lead(id) OVER w IS NULL AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS version_number
FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY version_number)
"""

UNDO_USERS_LOAD_SQL = """
WITH t AS (
  SELECT effective_start_date AS undone FROM user_history WHERE version_number > 1
  GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1),
touched AS (SELECT DISTINCT user_id FROM user_history, t WHERE effective_start_date = t.undone),
left_over AS (SELECT h.* FROM user_history h, t WHERE h.effective_start_date <> t.undone),
mended AS (
  SELECT r.*, t.undone,
         (SELECT min(n.effective_start_date) FROM left_over n
          WHERE n.user_id = r.user_id AND n.effective_start_date > t.undone) AS later,
         NOT bool_or(r.is_current) OVER (PARTITION BY r.user_id)
           AND row_number() OVER (PARTITION BY r.user_id ORDER BY r.version_number DESC, r.id) = 1 AS reopened,
         dense_rank() OVER (PARTITION BY r.user_id ORDER BY r.version_number) AS number
  FROM left_over r, t WHERE r.user_id IN (SELECT user_id FROM touched))
SELECT id, user_id, name, email, date_of_birth, effective_start_date,
       CASE WHEN reopened THEN NULL WHEN effective_end_date = undone AND later IS NOT NULL THEN later
            ELSE effective_end_date END AS effective_end_date,
       is_current OR reopened AS is_current, CAST(number AS INTEGER) AS version_number
FROM mended
UNION ALL SELECT id, user_id, name, email, date_of_birth, effective_start_date, effective_end_date, is_current, version_number
FROM left_over WHERE user_id NOT IN (SELECT user_id FROM touched)
"""
