"""Jobs on the type-2 users dimension: comparing incoming users with stored
versions, building change sets, loading and replaying users files, and
reading, checking and exporting the stored history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import email_hash_key, rows_to_json
from landfall.operators.cleaning import latest_line_per_email, valid_users
from landfall.operators.numbering import hex_prefix_bucket, number_rows
from landfall.operators import scd2
from landfall.operators.scd2 import DIM_COLUMNS
from landfall.plans.common import DEFAULT_AS_OF, HASH_KEY_SQL, INPUTS_SQL, conformed_users, ts, users_files
from landfall.plans.loading import load_folder_tables
from landfall.sources.tables import new_run_folder, read_table
from landfall.sources.versioned_table import VersionedTable

log = logging.getLogger("landfall.users")

# Moment at which users_as_of reconstructs the dimension by default.
DEFAULT_VALID_AT = "2023-09-01 00:00:00"


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_history").select(*DIM_COLUMNS)


def incoming_users(spark: SparkSession, folder: str) -> DataFrame:
    """One valid line per email over all routed users files: the latest
    file's, then the first line of it."""
    return latest_line_per_email(valid_users(conformed_users(spark, folder)))


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return scd2.match_existing(incoming_users(spark, folder), history(spark, folder))


def match_existing_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming user classified new, changed or unchanged against its
    stored current version."""
    return _matched(spark, folder).select(
        "email",
        "name",
        "date_of_birth",
        "change_type",
        "stored_id",
        "stored_name",
        "stored_date_of_birth",
        "stored_version",
    )


def detect_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming users without a stored current version, with their key."""
    return (
        _matched(spark, folder)
        .filter(F.col("change_type") == "new")
        .select("email", email_hash_key(F.col("email")).alias("user_id"), "name", "date_of_birth")
    )


def detect_changed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming users whose tracked attributes differ from their stored
    current version, with old and new values."""
    return (
        _matched(spark, folder)
        .filter(F.col("change_type") == "changed")
        .select(
            "email",
            "stored_id",
            "stored_version",
            F.col("stored_name").alias("old_name"),
            F.col("name").alias("new_name"),
            F.col("stored_date_of_birth").alias("old_date_of_birth"),
            F.col("date_of_birth").alias("new_date_of_birth"),
        )
    )


def _change_set(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    hist = history(spark, folder)
    steps = incoming_users(spark, folder).select(
        F.lit(1).alias("step"), ts(as_of).alias("as_of"), "email", "name", "date_of_birth"
    )
    return scd2.apply_user_steps(hist, steps, scd2.next_ids_start(hist))


def scd2_change_set(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All rows one load of the incoming users writes at ``as_of``: closed
    copies of changed versions, first versions of new users and next
    versions of changed ones."""
    return _change_set(spark, folder, as_of).select(*DIM_COLUMNS)


def scd2_first_version(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Version 1 for every incoming user without a stored current version."""
    return _change_set(spark, folder, as_of).filter(F.col("kind") == "first").select(*DIM_COLUMNS)


def scd2_next_version(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The next version of every incoming user whose attributes changed."""
    return _change_set(spark, folder, as_of).filter(F.col("kind") == "next").select(*DIM_COLUMNS)


def scd2_close_version(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The closed copy of the stored current version of every changed
    incoming user."""
    return _change_set(spark, folder, as_of).filter(F.col("kind") == "close").select(*DIM_COLUMNS)


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What one load of the incoming users does, in one aggregation."""
    m = _matched(spark, folder)
    changed = F.count_if(F.col("change_type") == "changed")
    return m.agg(
        F.count(F.lit(1)).alias("n_incoming"),
        F.count_if(F.col("change_type") == "new").alias("n_new"),
        changed.alias("n_deactivated"),
        changed.alias("n_updated"),
        F.count_if(F.col("change_type") == "unchanged").alias("n_unchanged"),
    )


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A new row id for every email of the routed users files that no stored
    row has: max stored id + 1, + 2, ... in (user_id, email) order, numbered
    in parallel by hash-prefix buckets."""
    hist = history(spark, folder)
    emails = valid_users(conformed_users(spark, folder)).select("email").distinct()
    new = emails.join(hist.select("email").distinct(), "email", "left_anti").select(
        "email", email_hash_key(F.col("email")).alias("user_id")
    )
    return number_rows(
        new,
        order=["user_id", "email"],
        bucket=[hex_prefix_bucket("user_id")],
        start=scd2.next_ids_start(hist),
        name="id",
    ).select("email", "user_id", F.col("id").cast("long").alias("id"))


def load_users_file(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Load one users file (by default the first routed one) into the stored
    dimension at its landing time: reject incomplete lines, write the change
    set and the purge of superseded rows as one batch with load metrics, and
    return the whole dimension afterwards."""
    files = users_files(spark, folder, with_seq=False)
    picked = files.filter(F.col("file_id") == file_id) if file_id is not None else files
    first = picked.orderBy("landed_at", "file_id").select("file_id").first()
    hist = history(spark, folder)
    if first is None:
        return hist
    wh = load_folder_tables(spark, folder, "users-file", ("users",), users_base=hist, file_ids=[first["file_id"]])
    return wh.users.resolved()


def replay_users_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every routed users file in landing order to the stored
    dimension, each file's change set written as its own batch, superseded
    rows purged, and return the resulting history."""
    wh = load_folder_tables(spark, folder, "users-replay", ("users",), users_base=history(spark, folder))
    return wh.users.resolved()


def rebuild_users_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension from nothing by applying every routed users file
    in landing order; the first file with a valid line seeds it."""
    wh = load_folder_tables(spark, folder, "users-rebuild", ("users",))
    return wh.users.resolved()


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per user for readers: the highest current version."""
    return scd2.current_users(history(spark, folder))


def users_as_of(spark: SparkSession, folder: str, t: str = DEFAULT_VALID_AT) -> DataFrame:
    """Each user's attributes as valid at ``t``."""
    return scd2.users_as_of(history(spark, folder), ts(t)).select(
        "user_id", "id", "name", "email", "date_of_birth", "version_number"
    )


def find_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Stored current rows outranked by a higher current version."""
    return scd2.find_superseded(history(spark, folder))


def purge_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Put the dimension without superseded current rows in place of the
    stored one and return it."""
    table = VersionedTable(spark, new_run_folder(spark, "users-purge"), base=history(spark, folder))
    return table.replace(scd2.purge_superseded(table.read()))


INTEGRITY_RULES = (
    "no_current",
    "many_current",
    "repeated_version",
    "version_gap",
    "flag_mismatch",
    "broken_chain",
    "empty_span",
)


def history_problems(hist: DataFrame) -> DataFrame:
    """Users whose version history breaks a rule, with the rules broken."""
    closed = hist.filter(F.col("effective_end_date").isNotNull()).select(
        "user_id",
        (F.col("version_number") + 1).alias("version_number"),
        F.col("effective_end_date").alias("effective_start_date"),
    )
    starts = hist.select("user_id", "version_number", "effective_start_date")
    broken = (
        closed.join(starts, ["user_id", "version_number", "effective_start_date"], "left_anti")
        .select("user_id")
        .distinct()
        .withColumn("_broken", F.lit(True))
    )
    end, start, cur = F.col("effective_end_date"), F.col("effective_start_date"), F.col("is_current")
    stats = hist.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(cur).alias("n_current"),
        F.countDistinct("version_number").alias("_n_versions"),
        F.min("version_number").alias("_min_v"),
        F.max("version_number").alias("_max_v"),
        F.count_if((cur & end.isNotNull()) | (~cur & end.isNull())).alias("_mismatch"),
        F.count_if(end.isNotNull() & (end <= start)).alias("_empty"),
    )
    checks = {
        "no_current": F.col("n_current") == 0,
        "many_current": F.col("n_current") >= 2,
        "repeated_version": F.col("n_rows") > F.col("_n_versions"),
        "version_gap": (F.col("_min_v") != 1) | (F.col("_n_versions") != F.col("_max_v")),
        "flag_mismatch": F.col("_mismatch") > 0,
        "broken_chain": F.coalesce(F.col("_broken"), F.lit(False)),
        "empty_span": F.col("_empty") > 0,
    }
    problems = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in INTEGRITY_RULES]))
    return (
        stats.join(broken, "user_id", "left")
        .select("user_id", "n_rows", "n_current", problems.alias("problems"))
        .filter(F.size("problems") > 0)
    )


class HistoryIntegrityError(Exception):
    pass


def check_history_integrity(spark: SparkSession, folder: str, fail_on_problems: bool = False) -> DataFrame:
    """Write the list of users whose stored history breaks a rule and return
    it. If any user is listed, the check is logged as failed with the report's
    place; with ``fail_on_problems`` it also raises."""
    out = new_run_folder(spark, "history-integrity")
    history_problems(history(spark, folder)).write.mode("overwrite").parquet(out)
    report = spark.read.parquet(out)
    if not report.isEmpty():
        failure = f"users dimension breaks integrity rules; report at {out}"
        log.error(failure)
        if fail_on_problems:
            raise HistoryIntegrityError(failure)
    return report


def version_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows counted by current flag and, separately, by version
    number, in one pass."""
    pairs = F.array(
        F.struct(F.lit("is_current").alias("grouping"), F.col("is_current").cast("string").alias("value")),
        F.struct(F.lit("version_number").alias("grouping"), F.col("version_number").cast("string").alias("value")),
    )
    return (
        history(spark, folder)
        .select(F.inline(pairs))
        .groupBy("grouping", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def users_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version row as one JSON object, NULLs kept."""
    return rows_to_json(history(spark, folder), "id")


MATCH_EXISTING_USERS_SQL = f"""
WITH {INPUTS_SQL}
SELECT email, name, dob AS date_of_birth, change_type, s_id AS stored_id, s_name AS stored_name,
       s_dob AS stored_date_of_birth, s_version AS stored_version
FROM matched
"""

DETECT_NEW_USERS_SQL = f"""
WITH {INPUTS_SQL}
SELECT email, {HASH_KEY_SQL.format('email')} AS user_id, name, dob AS date_of_birth
FROM matched WHERE change_type = 'new'
"""

DETECT_CHANGED_USERS_SQL = f"""
WITH {INPUTS_SQL}
SELECT email, s_id AS stored_id, s_version AS stored_version, s_name AS old_name, name AS new_name,
       s_dob AS old_date_of_birth, dob AS new_date_of_birth
FROM matched WHERE change_type = 'changed'
"""

_CHANGE_SET_SQL = f"""
WITH {INPUTS_SQL},
opened AS (
  SELECT *, coalesce(s_user_id, {HASH_KEY_SQL.format('email')}) AS user_id,
         CASE WHEN s_id IS NULL THEN 'first' ELSE 'next' END AS kind
  FROM matched WHERE change_type <> 'unchanged'),
cs AS (
  SELECT (SELECT coalesce(max(id), 0) FROM user_history) + row_number() OVER (ORDER BY user_id, email) AS id,
         user_id, name, email, dob AS date_of_birth, TIMESTAMP '2025-09-01 00:00:00' AS effective_start_date,
         CAST(NULL AS TIMESTAMP) AS effective_end_date, true AS is_current,
         CAST(coalesce(s_version, 0) + 1 AS INTEGER) AS version_number, kind
  FROM opened
  UNION ALL
  SELECT s_id, s_user_id, s_name, email, s_dob, s_start, TIMESTAMP '2025-09-01 00:00:00', false, s_version, 'close'
  FROM matched WHERE change_type = 'changed')
"""
_DIM = "id, user_id, name, email, date_of_birth, effective_start_date, effective_end_date, is_current, version_number"

SCD2_CHANGE_SET_SQL = _CHANGE_SET_SQL + f"SELECT {_DIM} FROM cs"
SCD2_FIRST_VERSION_SQL = _CHANGE_SET_SQL + f"SELECT {_DIM} FROM cs WHERE kind = 'first'"
SCD2_NEXT_VERSION_SQL = _CHANGE_SET_SQL + f"SELECT {_DIM} FROM cs WHERE kind = 'next'"
SCD2_CLOSE_VERSION_SQL = _CHANGE_SET_SQL + f"SELECT {_DIM} FROM cs WHERE kind = 'close'"

CHANGE_SUMMARY_SQL = f"""
WITH {INPUTS_SQL}
SELECT CAST(count(*) AS BIGINT) AS n_incoming,
       CAST(count(*) FILTER (WHERE change_type = 'new') AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE change_type = 'changed') AS BIGINT) AS n_deactivated,
       CAST(count(*) FILTER (WHERE change_type = 'changed') AS BIGINT) AS n_updated,
       CAST(count(*) FILTER (WHERE change_type = 'unchanged') AS BIGINT) AS n_unchanged
FROM matched
"""

ASSIGN_SURROGATE_IDS_SQL = f"""
WITH {INPUTS_SQL},
new AS (SELECT DISTINCT email, {HASH_KEY_SQL.format('email')} AS user_id FROM uvalid
        WHERE email NOT IN (SELECT email FROM user_history))
SELECT email, user_id,
       (SELECT coalesce(max(id), 0) FROM user_history) + row_number() OVER (ORDER BY user_id, email) AS id
FROM new
"""


def _replay_sql(start: str, files_filter: str) -> str:
    """Reference history after applying routed users files in order, as
    windows over each email's stored current row and file lines."""
    return f"""
WITH {INPUTS_SQL},
base AS ({start}),
bcur AS (SELECT * FROM base WHERE is_current
         QUALIFY row_number() OVER (PARTITION BY email ORDER BY version_number DESC, id DESC) = 1),
steps AS (SELECT seq AS step, landed_at AS as_of, email, arg_min(name, line_no) AS name, arg_min(dob, line_no) AS dob
          FROM uvalid WHERE {files_filter} GROUP BY seq, landed_at, email),
seqd AS (SELECT email, 0 AS step, effective_start_date AS as_of, name, date_of_birth AS dob, id AS s_id,
                user_id AS s_user_id, version_number AS s_version FROM bcur
         UNION ALL SELECT email, step, as_of, name, dob, NULL, NULL, NULL FROM steps),
flagged AS (
  SELECT *, step > 0 AND (lag(step) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w
                          OR dob IS DISTINCT FROM lag(dob) OVER w) AS changed,
         max(s_version) OVER (PARTITION BY email) AS base_v, max(s_user_id) OVER (PARTITION BY email) AS base_uid
  FROM seqd WINDOW w AS (PARTITION BY email ORDER BY step)),
counted AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY email ORDER BY step) AS k FROM flagged),
opened AS (
  SELECT email, step, as_of, name, dob, coalesce(base_uid, {HASH_KEY_SQL.format('email')}) AS user_id,
         CAST(coalesce(base_v, 0) + k AS INTEGER) AS v
  FROM counted WHERE changed),
numbered AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM base) + row_number() OVER (ORDER BY step, user_id, email) AS id
  FROM opened),
versions AS (
  SELECT id, user_id, name, email, dob, as_of, v, step FROM numbered
  UNION ALL SELECT s_id, s_user_id, name, email, dob, as_of, s_version, 0 FROM counted WHERE step = 0),
ended AS (SELECT *, lead(as_of) OVER (PARTITION BY email ORDER BY step) AS end_at FROM versions),
after AS (
  SELECT b.id, b.user_id, b.name, b.email, b.date_of_birth, b.effective_start_date,
         CASE WHEN e.end_at IS NOT NULL THEN e.end_at ELSE b.effective_end_date END AS effective_end_date,
         CASE WHEN e.end_at IS NOT NULL THEN false ELSE b.is_current END AS is_current, b.version_number
  FROM base b LEFT JOIN ended e ON e.step = 0 AND e.id = b.id
  UNION ALL
  SELECT id, user_id, name, email, dob, as_of, end_at, end_at IS NULL, v FROM ended WHERE step > 0)
SELECT * FROM after a
WHERE NOT (is_current AND version_number < (SELECT max(version_number) FROM after b
                                             WHERE b.user_id = a.user_id AND b.is_current))
"""


_HISTORY = f"SELECT {_DIM} FROM user_history"
LOAD_USERS_FILE_SQL = _replay_sql(
    _HISTORY,
    "file_id = (SELECT file_id FROM rfiles WHERE route = 'users' ORDER BY landed_at, file_id LIMIT 1)",
)
REPLAY_USERS_FILES_SQL = _replay_sql(_HISTORY, "true")
REBUILD_USERS_FROM_FILES_SQL = _replay_sql(_HISTORY + " WHERE false", "true")

CURRENT_USERS_SQL = f"""
SELECT {_DIM} FROM user_history WHERE is_current
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version_number DESC, id DESC) = 1
"""

USERS_AS_OF_SQL = """
SELECT user_id, id, name, email, date_of_birth, version_number FROM user_history
WHERE effective_start_date <= TIMESTAMP '2023-09-01 00:00:00'
  AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMP '2023-09-01 00:00:00')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version_number DESC, id DESC) = 1
"""

FIND_SUPERSEDED_SQL = """
SELECT id, user_id, version_number, latest_version FROM (
  SELECT *, max(version_number) FILTER (WHERE is_current) OVER (PARTITION BY user_id) AS latest_version
  FROM user_history)
WHERE is_current AND version_number < latest_version
"""

PURGE_SUPERSEDED_SQL = f"""
SELECT {_DIM} FROM (
  SELECT *, max(version_number) FILTER (WHERE is_current) OVER (PARTITION BY user_id) AS latest_version
  FROM user_history)
WHERE NOT (is_current AND version_number < latest_version)
"""

CHECK_HISTORY_INTEGRITY_SQL = """
WITH broken AS (
  SELECT DISTINCT a.user_id FROM user_history a
  WHERE a.effective_end_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_history b WHERE b.user_id = a.user_id AND b.version_number = a.version_number + 1
      AND b.effective_start_date = a.effective_end_date)),
s AS (
  SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE is_current) AS n_current,
         count(DISTINCT version_number) AS nv, min(version_number) AS minv, max(version_number) AS maxv,
         count(*) FILTER (WHERE (is_current AND effective_end_date IS NOT NULL)
                             OR (NOT is_current AND effective_end_date IS NULL)) AS mismatch,
         count(*) FILTER (WHERE effective_end_date <= effective_start_date) AS empty
  FROM user_history GROUP BY user_id),
p AS (
  SELECT s.user_id, s.n_rows, s.n_current, list_filter([
      CASE WHEN n_current = 0 THEN 'no_current' END, CASE WHEN n_current >= 2 THEN 'many_current' END,
      CASE WHEN n_rows > nv THEN 'repeated_version' END, CASE WHEN minv <> 1 OR nv <> maxv THEN 'version_gap' END,
      CASE WHEN mismatch > 0 THEN 'flag_mismatch' END, CASE WHEN b.user_id IS NOT NULL THEN 'broken_chain' END,
      CASE WHEN empty > 0 THEN 'empty_span' END], lambda x: x IS NOT NULL) AS problems
  FROM s LEFT JOIN broken b USING (user_id))
SELECT * FROM p WHERE len(problems) > 0
"""

VERSION_DISTRIBUTION_SQL = """
SELECT 'is_current' AS grouping, CAST(is_current AS VARCHAR) AS value, count(*) AS n FROM user_history GROUP BY 2
UNION ALL
SELECT 'version_number', CAST(version_number AS VARCHAR), count(*) FROM user_history GROUP BY 2
"""
