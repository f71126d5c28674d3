"""Jobs that type, validate and deduplicate landed lines, and report what
cannot be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import email_hash_key, parse_date_text, parse_midnight_timestamp
from landfall.operators.cleaning import (
    collapse_repeats,
    complete_transactions,
    conflicting_ids,
    first_line_per_email,
    transaction_rejects,
    valid_users,
)
from landfall.operators.cleaning import conform_users as typed_users
from landfall.operators.facts import stamp_audit as stamp
from landfall.plans.common import (
    DEFAULT_AS_OF,
    HASH_KEY_SQL,
    INPUTS_SQL,
    conformed_transactions,
    conformed_users,
    ts,
    txn_lines,
    user_lines,
)
from landfall.sources.tables import new_run_folder, read_table

DATE_FORMAT = "dd/MM/yyyy"


def _distinct_texts(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def parse_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw birth-date text with its date, NULL unless it is a
    real date written exactly dd/MM/yyyy. Texts are parsed once each, after
    a map-side combined count."""
    texts = _distinct_texts(read_table(spark, folder, "user_rows"), "date_of_birth")
    return texts.select("raw", parse_date_text(F.col("raw"), DATE_FORMAT).alias("parsed"), "n_lines")


def parse_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw transaction-date text with its midnight timestamp,
    NULL unless it is a real date written exactly dd/MM/yyyy."""
    texts = _distinct_texts(read_table(spark, folder, "txn_rows"), "transaction_date")
    return texts.select("raw", parse_midnight_timestamp(F.col("raw"), DATE_FORMAT).alias("parsed"), "n_lines")


def conform_users(spark: SparkSession, folder: str) -> DataFrame:
    """Routed users lines typed for the dimension, listing their missing
    required values."""
    return conformed_users(spark, folder).select(
        "file_id", "line_no", "name", "email", "date_of_birth", "missing"
    )


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Routed transactions lines typed for the fact table."""
    return conformed_transactions(spark, folder).select(
        "file_id", "line_no", "id", "user_id", "amount", "transaction_date"
    )


def _write_rejects(spark: SparkSession, rejects: DataFrame, table: str) -> DataFrame:
    out = new_run_folder(spark, f"rejects-{table}")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def user_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = user_lines(spark, folder).withColumn("raw_date_of_birth", F.col("date_of_birth"))
    return typed_users(lines, also=("raw_date_of_birth",)).filter(F.size("missing") > 0).select(
        "file_id", "line_no", "name", "email", "raw_date_of_birth", F.col("missing").alias("reasons")
    )


def reject_users(spark: SparkSession, folder: str) -> DataFrame:
    """Routed users lines missing a name, an email or a valid birth date,
    written to a rejects output with their reasons."""
    return _write_rejects(spark, user_rejects(spark, folder), "users")


def reject_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Routed transactions lines that cannot be loaded, including lines of
    an id that carries conflicting values within its file, written to a
    rejects output with their reasons."""
    rejects = transaction_rejects(conformed_transactions(spark, folder)).select(
        "file_id", "line_no", "id", "reasons"
    )
    return _write_rejects(spark, rejects, "transactions")


def drop_incomplete_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Routed transactions lines with a user, an amount and a valid date,
    typed for the fact table; exact repeats stay."""
    return complete_transactions(conformed_transactions(spark, folder)).select(
        "file_id", "line_no", "id", "user_id", "amount", "transaction_date"
    )


def dedup_users_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """One valid line per file and exact email: the first by line number."""
    return first_line_per_email(valid_users(conformed_users(spark, folder))).select(
        "file_id", "email", "line_no", "name", "date_of_birth", "n_lines"
    )


def dedup_transactions_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Complete transactions lines with exact repeats within a file
    collapsed."""
    return collapse_repeats(complete_transactions(conformed_transactions(spark, folder))).select(
        "file_id", "id", "user_id", "amount", "transaction_date", "n_lines", "first_line"
    )


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that arrive, across all routed files, with two or more distinct
    value sets, which would break the fact's primary key."""
    full = complete_transactions(conformed_transactions(spark, folder)).filter(F.col("id").isNotNull())
    ids = conflicting_ids(full, per=())
    stats = full.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set("file_id")).alias("file_ids")
    )
    return ids.join(stats, "id").select("id", "n_versions", "n_lines", "file_ids")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of routed files counted by table and reason; a line
    failing two reasons counts in both."""
    users = conformed_users(spark, folder).select(
        F.lit("users").alias("table_name"), "file_id", F.explode("missing").alias("reason")
    )
    txns = conformed_transactions(spark, folder).select(
        F.lit("transactions").alias("table_name"), "file_id", F.explode("missing").alias("reason")
    )
    return (
        users.unionByName(txns)
        .groupBy("table_name", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_id").alias("n_files"))
    )


def hash_email_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null raw email with its user key."""
    emails = read_table(spark, folder, "user_rows").filter(F.col("email").isNotNull()).select("email").distinct()
    return emails.select("email", email_hash_key(F.col("email")).alias("user_id"))


def stamp_audit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned incoming transactions (complete, exact repeats collapsed per
    file) with load-time audit columns."""
    rows = collapse_repeats(complete_transactions(conformed_transactions(spark, folder)))
    return stamp(rows, ts(as_of)).select(
        "file_id", "id", "user_id", "amount", "transaction_date", "created_at", "updated_at"
    )


def orphan_incoming_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming transactions lines whose user key is neither a stored user
    nor the key of an email in the incoming users files. Reported only."""
    lines = txn_lines(spark, folder).filter(F.col("user_id").isNotNull()).select("file_id", "line_no", "user_id")
    stored = read_table(spark, folder, "user_history").select("user_id")
    incoming = user_lines(spark, folder).filter(F.col("email").isNotNull()).select(
        email_hash_key(F.col("email")).alias("user_id")
    )
    return lines.join(stored.unionByName(incoming), "user_id", "left_anti").select("file_id", "line_no", "user_id")


_DMY = "regexp_full_match({0}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"

PARSE_BIRTH_DATES_SQL = f"""
SELECT date_of_birth AS raw,
       CASE WHEN {_DMY.format('date_of_birth')} THEN CAST(try_strptime(date_of_birth, '%d/%m/%Y') AS DATE) END AS parsed,
       count(*) AS n_lines
FROM user_rows WHERE date_of_birth IS NOT NULL GROUP BY date_of_birth
"""

PARSE_TRANSACTION_DATES_SQL = f"""
SELECT transaction_date AS raw,
       CASE WHEN {_DMY.format('transaction_date')} THEN try_strptime(transaction_date, '%d/%m/%Y') END AS parsed,
       count(*) AS n_lines
FROM txn_rows WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

_USER_MISSING = """list_filter([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN email IS NULL THEN 'email' END,
                    CASE WHEN dob IS NULL THEN 'date_of_birth' END], lambda x: x IS NOT NULL)"""
_TXN_MISSING = """list_filter([CASE WHEN has_id AND id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                    CASE WHEN amount IS NULL THEN 'amount' END,
                    CASE WHEN transaction_date IS NULL THEN 'transaction_date' END], lambda x: x IS NOT NULL)"""

CONFORM_USERS_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, line_no, name, email, dob AS date_of_birth, {_USER_MISSING} AS missing FROM ulines
"""

CONFORM_TRANSACTIONS_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, line_no, id, user_id, amount, transaction_date FROM tlines
"""

REJECT_USERS_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, line_no, name, email, raw_dob AS raw_date_of_birth, {_USER_MISSING} AS reasons
FROM ulines WHERE name IS NULL OR email IS NULL OR dob IS NULL
"""

REJECT_TRANSACTIONS_SQL = f"""
WITH {INPUTS_SQL},
tm AS (SELECT *, {_TXN_MISSING} AS missing FROM tlines),
dup AS (SELECT file_id, id, true AS is_dup FROM tm WHERE len(missing) = 0 AND id IS NOT NULL
        GROUP BY file_id, id HAVING count(DISTINCT {{'u': user_id, 'a': amount, 't': transaction_date}}) >= 2),
r AS (SELECT tm.file_id, tm.line_no, tm.id,
             CASE WHEN dup.is_dup THEN list_append(tm.missing, 'duplicate_id') ELSE tm.missing END AS reasons
      FROM tm LEFT JOIN dup ON dup.file_id = tm.file_id AND dup.id = tm.id)
SELECT * FROM r WHERE len(reasons) > 0
"""

DROP_INCOMPLETE_TRANSACTIONS_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, line_no, id, user_id, amount, transaction_date FROM tcomplete
"""

DEDUP_USERS_BY_EMAIL_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, email, min(line_no) AS line_no, arg_min(name, line_no) AS name,
       arg_min(dob, line_no) AS date_of_birth, count(*) AS n_lines
FROM uvalid GROUP BY file_id, email
"""

DEDUP_TRANSACTIONS_EXACT_SQL = f"""
WITH {INPUTS_SQL}
SELECT file_id, id, user_id, amount, transaction_date, count(*) AS n_lines, min(line_no) AS first_line
FROM tcomplete GROUP BY file_id, id, user_id, amount, transaction_date
"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""
WITH {INPUTS_SQL}
SELECT id, count(DISTINCT {{'u': user_id, 'a': amount, 't': transaction_date}}) AS n_versions,
       count(*) AS n_lines, list(DISTINCT file_id ORDER BY file_id) AS file_ids
FROM tcomplete WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT {{'u': user_id, 'a': amount, 't': transaction_date}}) >= 2
"""

REJECT_SUMMARY_SQL = f"""
WITH {INPUTS_SQL},
r AS (SELECT 'users' AS table_name, file_id, unnest({_USER_MISSING}) AS reason FROM ulines
      UNION ALL
      SELECT 'transactions', file_id, unnest({_TXN_MISSING}) FROM tlines)
SELECT table_name, reason, count(*) AS n_lines, count(DISTINCT file_id) AS n_files FROM r GROUP BY table_name, reason
"""

HASH_EMAIL_KEY_SQL = f"""
SELECT DISTINCT email, {HASH_KEY_SQL.format('email')} AS user_id FROM user_rows WHERE email IS NOT NULL
"""

STAMP_AUDIT_SQL = f"""
WITH {INPUTS_SQL}
SELECT DISTINCT file_id, id, user_id, amount, transaction_date,
       TIMESTAMP '2025-09-01 00:00:00' AS created_at, TIMESTAMP '2025-09-01 00:00:00' AS updated_at
FROM tcomplete
"""

ORPHAN_INCOMING_TRANSACTIONS_SQL = f"""
WITH {INPUTS_SQL},
known AS (SELECT user_id FROM user_history
          UNION SELECT {HASH_KEY_SQL.format('email')} FROM ulines WHERE email IS NOT NULL)
SELECT file_id, line_no, user_id FROM tlines t
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = t.user_id)
"""
