"""Shared inputs of the jobs: the landing tables, routed files and their
bound lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import (
    TXN_RAW_COLUMNS,
    USER_RAW_COLUMNS,
    conform_transactions,
    conform_users,
)
from landfall.operators.routing import bind_lines, routed_files
from landfall.sources.tables import read_lines, read_table

# Folder that files must land in directly to be loaded.
LANDING_FOLDER = "/landing/imports"
# Load time used when a job is not given one, fixed so reruns give equal rows.
DEFAULT_AS_OF = "2025-09-01 00:00:00"


def ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def users_files(spark: SparkSession, folder: str, with_seq: bool = True) -> DataFrame:
    """Routed users files, with their ``seq`` in landing order."""
    return routed_files(listing(spark, folder), LANDING_FOLDER, "users", with_seq=with_seq)


def transactions_files(spark: SparkSession, folder: str, with_seq: bool = True) -> DataFrame:
    """Routed transactions files, with their ``seq`` in landing order."""
    return routed_files(listing(spark, folder), LANDING_FOLDER, "transactions", with_seq=with_seq)


def _lineage(with_seq: bool) -> tuple[str, ...]:
    return ("seq", "file_name", "landed_at") if with_seq else ("file_name", "landed_at")


def user_lines(spark: SparkSession, folder: str, with_seq: bool = False) -> DataFrame:
    """Raw lines of routed users files, bound by header name, with lineage
    (and the file's ``seq`` only when asked: numbering files costs a
    shuffle)."""
    files = users_files(spark, folder, with_seq)
    return bind_lines(read_lines(spark, folder, "user_rows"), files, USER_RAW_COLUMNS, _lineage(with_seq))


def txn_lines(spark: SparkSession, folder: str, with_seq: bool = False) -> DataFrame:
    """Raw lines of routed transactions files, bound by header name."""
    files = transactions_files(spark, folder, with_seq)
    return bind_lines(read_lines(spark, folder, "txn_rows"), files, TXN_RAW_COLUMNS, _lineage(with_seq))


def conformed_users(spark: SparkSession, folder: str, with_seq: bool = False) -> DataFrame:
    return conform_users(user_lines(spark, folder, with_seq))


def conformed_transactions(spark: SparkSession, folder: str, with_seq: bool = False) -> DataFrame:
    return conform_transactions(txn_lines(spark, folder, with_seq))


# Reference SQL (DuckDB dialect) over the landing tables registered as views
# under their own names. Each job that has one keeps a ``<JOB>_SQL``
# constant beside its code; these common table expressions are shared.
HASH_KEY_SQL = r"regexp_replace(md5({0}), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\1-\2-\3-\4-\5')"
DECIMAL_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INPUTS_SQL = r"""
files AS (
  SELECT *, split_part(file_name, '.', 1) AS table_name,
         folder = '/landing/imports' AND suffix(file_name, '.csv') AS handled
  FROM landed_files),
rfiles AS (
  SELECT *, table_name AS route, row_number() OVER (ORDER BY landed_at, file_id) AS all_seq,
         row_number() OVER (PARTITION BY table_name ORDER BY landed_at, file_id) AS seq
  FROM files WHERE handled AND table_name IN ('users', 'transactions')),
ulines AS (
  SELECT r.file_id, r.line_no, f.seq, f.landed_at, f.file_name, r.name, r.email,
         r.date_of_birth AS raw_dob, r.user_id AS raw_user_id,
         CASE WHEN regexp_full_match(r.date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(r.date_of_birth, '%d/%m/%Y') AS DATE) END AS dob
  FROM user_rows r JOIN rfiles f ON f.file_id = r.file_id AND f.route = 'users'),
uvalid AS (SELECT * FROM ulines WHERE name IS NOT NULL AND email IS NOT NULL AND dob IS NOT NULL),
tlines AS (
  SELECT r.file_id, r.line_no, f.seq, f.landed_at,
         coalesce(list_contains(string_split(f.header, ','), 'id'), false) AS has_id,
         CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS BIGINT) END AS id,
         r.user_id,
         CASE WHEN regexp_full_match(trim(r.amount), '""" + DECIMAL_SQL + r"""')
                   AND isfinite(TRY_CAST(trim(r.amount) AS DOUBLE))
              THEN TRY_CAST(trim(r.amount) AS DOUBLE) END AS amount,
         CASE WHEN regexp_full_match(r.transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_strptime(r.transaction_date, '%d/%m/%Y') END AS transaction_date
  FROM txn_rows r JOIN rfiles f ON f.file_id = r.file_id AND f.route = 'transactions'),
tcomplete AS (
  SELECT * FROM tlines WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL),
tloadable AS (
  SELECT file_id, seq, landed_at, id, user_id, amount, transaction_date
  FROM (SELECT DISTINCT file_id, seq, landed_at, id, user_id, amount, transaction_date
        FROM tcomplete WHERE id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY file_id, id) = 1),
cur AS (
  SELECT * FROM user_history WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY version_number DESC, id DESC) = 1),
incoming AS (
  SELECT email, name, dob FROM uvalid
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY landed_at DESC, file_id DESC, line_no) = 1),
matched AS (
  SELECT i.email, i.name, i.dob, c.id AS s_id, c.user_id AS s_user_id, c.name AS s_name,
         c.date_of_birth AS s_dob, c.version_number AS s_version, c.effective_start_date AS s_start,
         CASE WHEN c.id IS NULL THEN 'new'
              WHEN i.name IS DISTINCT FROM c.name OR i.dob IS DISTINCT FROM c.date_of_birth THEN 'changed'
              ELSE 'unchanged' END AS change_type
  FROM incoming i LEFT JOIN cur c ON c.email = i.email)
"""
