"""Jobs that relate stored transactions to the past of their users: attributes
valid on the day, monthly statements, and users who are gone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.as_of import valid_at
from landfall.plans.transactions import stored_fact
from landfall.plans.users import history
from landfall.sources.tables import new_run_folder, read_table

log = logging.getLogger("landfall.past_users")


def transactions_with_user_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction with its user's attributes as they were valid
    on its date; nulls for a user unknown then."""
    fact = stored_fact(spark, folder).select("id", "user_id", "amount", "transaction_date")
    return valid_at(fact, history(spark, folder), "transaction_date", ["name", "email", "date_of_birth", "version_number"])


def monthly_user_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and month with transactions: their number and total, the
    balance of all amounts so far, and the name valid as the month ended.
    Sums are rounded to cents only in the end."""
    month = F.trunc("transaction_date", "month").alias("month")
    months = stored_fact(spark, folder).groupBy("user_id", month).agg(
        F.count("*").alias("n_transactions"), F.sum("amount").alias("total")
    )
    so_far = Window.partitionBy("user_id").orderBy("month")
    months = months.withColumns(
        {"balance": F.sum("total").over(so_far), "month_end": F.add_months("month", 1).cast("timestamp_ntz")}
    )
    named = valid_at(months, history(spark, folder), "month_end", ["name"])
    return named.select(
        "user_id", "month", "name", "n_transactions", F.round("total", 2).alias("total"), F.round("balance", 2).alias("balance")
    )


def gone_users(hist: DataFrame, removals: DataFrame) -> DataFrame:
    """Users of ``hist`` without a current row once ``removals`` are applied:
    ``key_state`` is ``closed`` if any row is left, else ``purged``, and
    ``last_version`` the highest they ever had."""
    rows = hist.select("id", "user_id", "version_number", "is_current").join(removals.select("id", "action"), "id", "left")
    left = ~F.col("action").eqNullSafe("purged")
    users = rows.groupBy("user_id").agg(
        F.max("version_number").alias("last_version"),
        F.max(left).alias("_left"),
        F.max(F.col("is_current") & F.col("action").isNull()).alias("_current"),
    )
    state = F.when(F.col("_left"), "closed").otherwise("purged")
    return users.where("not _current").select("user_id", state.alias("key_state"), "last_version")


def fact_user_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions whose user exists only as a closed or purged
    version. Their number per load batch (``loaded_at``) is written and logged."""
    gone = gone_users(history(spark, folder), read_table(spark, folder, "user_removals"))
    out = new_run_folder(spark, "fact-user-consistency")
    stored_fact(spark, folder).join(gone, "user_id").select(
        F.col("created_at").alias("loaded_at"), "id", "user_id", "key_state", "last_version"
    ).write.parquet(f"{out}/transactions")
    found = spark.read.parquet(f"{out}/transactions")
    found.groupBy("loaded_at", "key_state").agg(F.count("*").alias("n_transactions")).write.parquet(f"{out}/by_batch")
    by_batch = spark.read.parquet(f"{out}/by_batch")
    totals = by_batch.agg(F.countDistinct("loaded_at"), F.coalesce(F.sum("n_transactions"), F.lit(0))).head()
    log.info("%d load batches hold %d transactions of users who are gone; counts at %s/by_batch", *totals, out)
    return found


TRANSACTIONS_WITH_USER_AT_DATE_SQL = """
SELECT t.id, t.user_id, t.amount, t.transaction_date, u.name, u.email, u.date_of_birth, u.version_number
FROM txn_store t LEFT JOIN user_history u
  ON u.user_id = t.user_id AND u.effective_start_date <= t.transaction_date
 AND (u.effective_end_date IS NULL OR u.effective_end_date > t.transaction_date)
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY u.version_number DESC NULLS LAST, u.id DESC) = 1
"""

MONTHLY_USER_STATEMENTS_SQL = """
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n_transactions, sum(amount) AS total
  FROM txn_store GROUP BY ALL),
b AS (SELECT *, sum(total) OVER (PARTITION BY user_id ORDER BY month) AS balance,
             CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH AS month_end FROM m)
SELECT b.user_id, b.month, u.name, b.n_transactions, round(b.total, 2) AS total, round(b.balance, 2) AS balance
FROM b LEFT JOIN user_history u
  ON u.user_id = b.user_id AND u.effective_start_date <= b.month_end
 AND (u.effective_end_date IS NULL OR u.effective_end_date > b.month_end)
QUALIFY row_number() OVER (PARTITION BY b.user_id, b.month ORDER BY u.version_number DESC NULLS LAST, u.id DESC) = 1
"""

FACT_USER_CONSISTENCY_SQL = """
WITH u AS (
  SELECT h.user_id, max(h.version_number) AS last_version,
         count(*) FILTER (WHERE r.action IS NULL OR r.action <> 'purged') AS n_left,
         count(*) FILTER (WHERE h.is_current AND r.action IS NULL) AS n_current
  FROM user_history h LEFT JOIN user_removals r ON r.id = h.id GROUP BY h.user_id)
SELECT t.created_at AS loaded_at, t.id, t.user_id,
       CASE WHEN u.n_left > 0 THEN 'closed' ELSE 'purged' END AS key_state, u.last_version
FROM txn_store t JOIN u ON u.user_id = t.user_id WHERE u.n_current = 0
"""
