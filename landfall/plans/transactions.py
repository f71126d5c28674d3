"""Jobs on the transactions fact: the load-if-empty rule, batch and
file-by-file upserts, orphan checks, enrichment and JSON export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions import rows_to_json
from landfall.operators import scd2
from landfall.operators.cleaning import (
    collapse_repeats, complete_transactions, loadable_transactions, transaction_rejects, value_sets,
)
from landfall.operators.facts import FACT_COLUMNS, FACT_SCHEMA, apply_fact_steps, stamp_audit
from landfall.plans.loading import load_folder_tables
from landfall.plans.common import DEFAULT_AS_OF, INPUTS_SQL, conformed_transactions, transactions_files, ts
from landfall.sources.batch_table import BatchTable
from landfall.sources.tables import new_run_folder, read_table, stored


log = logging.getLogger("landfall.transactions")


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_store").select(*FACT_COLUMNS)


def _write_rejects(spark: SparkSession, conformed: DataFrame, sets: DataFrame) -> None:
    rejects = transaction_rejects(conformed, sets).select("file_id", "line_no", "id", "reasons")
    rejects.write.mode("overwrite").parquet(new_run_folder(spark, "rejects-transactions"))


def _upsert(spark: SparkSession, folder: str, steps: DataFrame, purpose: str) -> DataFrame:
    fact = stored_fact(spark, folder)
    store = BatchTable(spark, new_run_folder(spark, purpose), ["id"], FACT_SCHEMA, base=fact)
    metrics = Observation(f"{purpose}-load")
    changes = apply_fact_steps(fact, steps).observe(
        metrics,
        F.count_if(F.col("created_at") == F.col("updated_at")).alias("n_inserted_or_first"),
        F.count(F.lit(1)).alias("n_written"),
    )
    store.write(changes, 1)
    log.info("transactions load %s: %s", store.path, metrics.get)
    return store.resolved()


def upsert_transactions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply all incoming transactions to the stored fact as one batch at
    ``as_of``: per id, the line of the latest file wins; new ids are
    inserted, changed ones updated, nothing deleted. Rejected lines are
    written with reasons. A retry rewrites the same batch."""
    conformed = conformed_transactions(spark, folder).persist()
    sets = value_sets(conformed).persist()
    # Storing the conflicts fills both caches, each line being typed once. They are
    # few, and once stored, Spark knows that and need not shuffle the lines to mark them.
    conflicts = stored(sets.filter(~F.col("agreed")))
    _write_rejects(spark, conformed, conflicts)
    conformed.unpersist()
    lines = loadable_transactions(conformed, sets)
    latest = F.max_by(F.struct("user_id", "amount", "transaction_date"), F.struct("landed_at", "file_id"))
    steps = lines.groupBy("id").agg(latest.alias("_l")).select(
        "id", F.lit(1).alias("step"), ts(as_of).alias("as_of"), "_l.*"
    )
    result = _upsert(spark, folder, steps, "transactions-upsert")
    sets.unpersist()
    return result


def replay_transactions_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every routed transactions file in landing order to the stored
    fact, each as its own upsert at its landing time and its own batch."""
    wh = load_folder_tables(
        spark, folder, "transactions-replay", ("transactions",), facts_base=stored_fact(spark, folder)
    )
    return wh.facts.resolved()


def load_transactions_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The load-if-empty rule, from an empty fact: the first routed
    transactions file with a clean row loads all its clean rows (exact
    repeats collapsed) stamped with its landing time; every other file is
    skipped and reported with its reason."""
    clean = collapse_repeats(complete_transactions(conformed_transactions(spark, folder, with_seq=True)))
    first_seq = clean.select(F.min("seq")).scalar()
    loaded = clean.filter(F.col("seq") == first_seq)
    rows = stamp_audit(loaded, F.col("landed_at")).select(*FACT_COLUMNS)
    out = new_run_folder(spark, "transactions-first-load")
    rows.write.mode("overwrite").parquet(out)
    files = transactions_files(spark, folder).join(
        clean.select("file_id").distinct().withColumn("_clean", F.lit(True)), "file_id", "left"
    )
    skipped = files.filter(F.col("seq") != first_seq).select(
        "file_id",
        "file_name",
        "seq",
        F.when(F.col("seq") > first_seq, F.lit("table_not_empty"))
        .when(F.col("_clean").isNull(), F.lit("no_clean_rows"))
        .otherwise(F.lit("table_not_empty"))
        .alias("reason"),
    )
    skipped.write.mode("overwrite").parquet(out + "-skipped")
    return spark.read.parquet(out)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions whose user key matches no stored user row.
    Reported only."""
    fact = stored_fact(spark, folder).select("id", "user_id", "amount", "transaction_date")
    return fact.join(read_table(spark, folder, "user_history"), "user_id", "left_anti").select(
        "id", "user_id", "amount", "transaction_date"
    )


def transactions_with_current_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction with its user's current name, email and
    version, or NULLs for an unknown user."""
    fact = stored_fact(spark, folder).select("id", "user_id", "amount", "transaction_date")
    users = scd2.current_users(read_table(spark, folder, "user_history")).select(
        "user_id", "name", "email", "version_number"
    )
    return fact.join(users, "user_id", "left").select(
        "id", "user_id", "amount", "transaction_date", "name", "email", "version_number"
    )


def transactions_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction as one JSON object, NULLs kept."""
    return rows_to_json(stored_fact(spark, folder), "id")


_FACT = "id, user_id, amount, transaction_date, created_at, updated_at"

UPSERT_TRANSACTIONS_SQL = f"""
WITH {INPUTS_SQL},
latest AS (SELECT * FROM tloadable QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC) = 1),
j AS (SELECT s.id AS s_id, s.user_id AS s_user_id, s.amount AS s_amount, s.transaction_date AS s_date,
             s.created_at AS s_created, s.updated_at AS s_updated, l.*,
             l.user_id IS DISTINCT FROM s.user_id OR l.amount IS DISTINCT FROM s.amount
               OR l.transaction_date IS DISTINCT FROM s.transaction_date AS differs
      FROM txn_store s FULL JOIN latest l ON l.id = s.id)
SELECT coalesce(id, s_id) AS id,
       CASE WHEN id IS NULL THEN s_user_id ELSE user_id END AS user_id,
       CASE WHEN id IS NULL THEN s_amount ELSE amount END AS amount,
       CASE WHEN id IS NULL THEN s_date ELSE transaction_date END AS transaction_date,
       coalesce(s_created, TIMESTAMP '2025-09-01 00:00:00') AS created_at,
       CASE WHEN id IS NOT NULL AND (s_id IS NULL OR differs) THEN TIMESTAMP '2025-09-01 00:00:00'
            ELSE s_updated END AS updated_at
FROM j
"""

REPLAY_TRANSACTIONS_FILES_SQL = f"""
WITH {INPUTS_SQL},
seqd AS (
  SELECT id, 0 AS step, user_id, amount, transaction_date, created_at, updated_at, CAST(NULL AS TIMESTAMP) AS as_of
  FROM txn_store
  UNION ALL SELECT id, seq, user_id, amount, transaction_date, NULL, NULL, landed_at FROM tloadable),
flagged AS (
  SELECT *, step > 0 AND (lag(step) OVER w IS NULL OR user_id IS DISTINCT FROM lag(user_id) OVER w
                          OR amount IS DISTINCT FROM lag(amount) OVER w
                          OR transaction_date IS DISTINCT FROM lag(transaction_date) OVER w) AS changed,
         first_value(created_at) OVER (PARTITION BY id ORDER BY step) AS stored_created,
         min(as_of) OVER (PARTITION BY id) AS first_as_of
  FROM seqd WINDOW w AS (PARTITION BY id ORDER BY step)),
kept AS (SELECT * FROM flagged WHERE step = 0 OR changed
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1)
SELECT id, user_id, amount, transaction_date, coalesce(stored_created, first_as_of) AS created_at,
       CASE WHEN step = 0 THEN updated_at ELSE as_of END AS updated_at
FROM kept
"""

LOAD_TRANSACTIONS_IF_EMPTY_SQL = f"""
WITH {INPUTS_SQL},
clean AS (SELECT DISTINCT file_id, seq, landed_at, id, user_id, amount, transaction_date FROM tcomplete)
SELECT id, user_id, amount, transaction_date, landed_at AS created_at, landed_at AS updated_at
FROM clean WHERE seq = (SELECT min(seq) FROM clean)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT id, user_id, amount, transaction_date FROM txn_store t
WHERE NOT EXISTS (SELECT 1 FROM user_history u WHERE u.user_id = t.user_id)
"""

TRANSACTIONS_WITH_CURRENT_USER_SQL = """
WITH cu AS (SELECT * FROM user_history WHERE is_current
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version_number DESC, id DESC) = 1)
SELECT t.id, t.user_id, t.amount, t.transaction_date, cu.name, cu.email, cu.version_number
FROM txn_store t LEFT JOIN cu ON cu.user_id = t.user_id
"""
