"""Type-2 slowly changing dimension for users.

A user is identified by the exact text of its email. Each change of a
tracked attribute (``name``, ``date_of_birth``) closes the current version
(its end set to the load time, its id kept) and opens the next one; a user
seen for the first time opens version 1. Validity is ``[start, end)``.

:func:`apply_user_steps` applies any number of ordered load steps in one
distributed pass instead of one job per file: per email, the stored current
row and the step lines are ordered by step, a line is a change when it
differs (null-safely) from the line before it, and versions, validity
intervals and closures follow from running counts and ``lead`` over that
order. The outcome equals applying the steps one after another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import email_hash_key
from landfall.operators.numbering import hex_prefix_bucket, number_rows

DIM_COLUMNS = (
    "id",
    "user_id",
    "name",
    "email",
    "date_of_birth",
    "effective_start_date",
    "effective_end_date",
    "is_current",
    "version_number",
)
DIM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("effective_start_date", T.TimestampNTZType()),
        T.StructField("effective_end_date", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("version_number", T.IntegerType()),
    ]
)
TRACKED = ("name", "date_of_birth")


def differs(a: str, b: str) -> Column:
    """Null-safe inequality of tracked attributes between two column sets."""
    cond = F.lit(False)
    for t in TRACKED:
        cond = cond | ~F.col(f"{a}{t}").eqNullSafe(F.col(f"{b}{t}"))
    return cond


def stored_current(history: DataFrame) -> DataFrame:
    """Each email's current row: among rows with ``is_current``, the highest
    ``version_number``, then the highest ``id``."""
    row = F.max_by(F.struct(*DIM_COLUMNS), F.struct("version_number", "id"))
    return history.filter(F.col("is_current")).groupBy("email").agg(row.alias("r")).select("r.*")


def match_existing(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Each incoming user (``email``, ``name``, ``date_of_birth``) with its
    stored current row (``stored_*``) and ``change_type``: ``new`` without a
    stored current row, ``changed`` when a tracked attribute differs,
    otherwise ``unchanged``."""
    cur = stored_current(history).select(
        "email",
        F.col("id").alias("stored_id"),
        F.col("user_id").alias("stored_user_id"),
        F.col("name").alias("stored_name"),
        F.col("date_of_birth").alias("stored_date_of_birth"),
        F.col("effective_start_date").alias("stored_start"),
        F.col("version_number").alias("stored_version"),
    )
    joined = incoming.join(cur, "email", "left")
    change = (
        F.when(F.col("stored_id").isNull(), F.lit("new"))
        .when(differs("", "stored_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_type", change)


def next_ids_start(history: DataFrame) -> Column:
    """First free id: one above every stored id (1 for an empty table)."""
    return F.coalesce(history.select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)


def apply_user_steps(
    history: DataFrame, steps: DataFrame, first_id: Column | int, once: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Rows the ordered load steps write to the dimension.

    ``steps`` has one row per (``step``, ``email``) with ``as_of``, ``name``
    and ``date_of_birth``; steps are numbered from 1 and applied in order.
    The result has the dimension's columns plus ``batch_id`` (the step that
    writes the row) and ``kind``: ``first`` and ``next`` rows open versions,
    ``close`` rows are closed copies of a version, keeping its id. Opened
    ids are ``first_id``, ``first_id + 1``, ... in (step, user_id, email)
    order, so later steps get higher ids. Numbering reads the versions several
    times; ``once`` may store them, so that they are computed once.
    """
    # Only emails that appear in the steps can change; other stored rows stay
    # where they are instead of joining the shuffle by email.
    touched = steps.select("email").distinct()
    cur = stored_current(history.join(touched, "email", "left_semi")).select(
        "email",
        F.lit(0).alias("step"),
        F.col("effective_start_date").alias("as_of"),
        "name",
        "date_of_birth",
        F.col("id").alias("s_id"),
        F.col("user_id").alias("s_user_id"),
        F.col("version_number").alias("s_version"),
    )
    incoming = steps.select(
        "email",
        F.col("step").cast("int").alias("step"),
        "as_of",
        "name",
        "date_of_birth",
        F.lit(None).cast("long").alias("s_id"),
        F.lit(None).cast("string").alias("s_user_id"),
        F.lit(None).cast("int").alias("s_version"),
    )
    by_email = Window.partitionBy("email").orderBy("step")
    whole = by_email.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_email.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seqd = cur.unionByName(incoming).select(
        "*",
        F.lag("step").over(by_email).alias("_prev_step"),
        F.lag("name").over(by_email).alias("_prev_name"),
        F.lag("date_of_birth").over(by_email).alias("_prev_date_of_birth"),
    )
    changed = (F.col("step") > 0) & (F.col("_prev_step").isNull() | differs("", "_prev_"))
    seqd = seqd.withColumn("_changed", changed).select(
        "*",
        F.sum(F.col("_changed").cast("int")).over(running).alias("_k"),
        F.max("s_version").over(whole).alias("_base_version"),
        F.max("s_user_id").over(whole).alias("_base_user_id"),
    )
    kept = seqd.filter(F.col("_changed") | (F.col("step") == 0))
    stored = F.col("step") == 0
    versions = kept.select(
        F.when(stored, F.col("s_user_id"))
        .otherwise(F.coalesce(F.col("_base_user_id"), email_hash_key(F.col("email"))))
        .alias("user_id"),
        "email",
        "name",
        "date_of_birth",
        "step",
        "as_of",
        F.when(stored, F.col("s_version"))
        .otherwise(F.coalesce(F.col("_base_version"), F.lit(0)) + F.col("_k"))
        .cast("int")
        .alias("version_number"),
        F.when(stored, F.lit("stored"))
        .when(F.col("_base_version").isNull() & (F.col("_k") == 1), F.lit("first"))
        .otherwise(F.lit("next"))
        .alias("kind"),
        "s_id",
        F.lead("step").over(by_email).alias("_next_step"),
        F.lead("as_of").over(by_email).alias("_next_as_of"),
    )
    versions = number_rows(
        once(versions),
        order=["step", "user_id", "email"],
        bucket=[F.col("step"), hex_prefix_bucket("user_id")],
        start=first_id,
        name="_new_id",
        where=~stored,
    )
    versions = versions.withColumn("id", F.coalesce("_new_id", "s_id")).drop("_new_id", "s_id")
    # Each version yields its open row (unless it is the stored one) and, when
    # a later change follows, its closed copy: one pass, no branching.
    open_row = F.when(
        F.col("kind") != "stored",
        F.struct(*_dim_row(F.col("as_of"), F.lit(None).cast("timestamp_ntz"), F.lit(True)),
                 F.col("step").alias("batch_id"), F.col("kind").alias("kind")),
    )
    close_row = F.when(
        F.col("_next_step").isNotNull(),
        F.struct(*_dim_row(F.col("as_of"), F.col("_next_as_of"), F.lit(False)),
                 F.col("_next_step").alias("batch_id"), F.lit("close").alias("kind")),
    )
    return versions.select(F.inline(F.array_compact(F.array(open_row, close_row))))


def _dim_row(start: Column, end: Column, current: Column) -> list[Column]:
    return [
        F.col("id").cast("long").alias("id"),
        "user_id",
        "name",
        "email",
        "date_of_birth",
        start.alias("effective_start_date"),
        end.alias("effective_end_date"),
        current.alias("is_current"),
        F.col("version_number").cast("int").alias("version_number"),
    ]


def superseded_flags(history: DataFrame) -> DataFrame:
    """History with ``latest_version`` (highest version among the user's
    current rows) and ``superseded`` (current, and below that version)."""
    by_user = Window.partitionBy("user_id")
    latest = F.max(F.when(F.col("is_current"), F.col("version_number"))).over(by_user)
    return history.withColumn("latest_version", latest).withColumn(
        "superseded", F.col("is_current") & (F.col("version_number") < F.col("latest_version"))
    )


def find_superseded(history: DataFrame) -> DataFrame:
    """Current rows outranked by a current row of the same user with a
    strictly higher version. Equal versions do not outrank each other."""
    return superseded_flags(history).filter(F.col("superseded")).select(
        "id", "user_id", "version_number", "latest_version"
    )


def purge_superseded(history: DataFrame) -> DataFrame:
    """The dimension without superseded current rows; idempotent."""
    return superseded_flags(history).filter(~F.col("superseded")).select(*DIM_COLUMNS)


def current_users(history: DataFrame) -> DataFrame:
    """One current row per user_id: highest version, then highest id."""
    row = F.max_by(F.struct(*DIM_COLUMNS), F.struct("version_number", "id"))
    return history.filter(F.col("is_current")).groupBy("user_id").agg(row.alias("r")).select("r.*")


def users_as_of(history: DataFrame, t: Column) -> DataFrame:
    """Each user's row valid at ``t`` (start <= t < end, open end allowed);
    when several are valid, the highest version, then the highest id."""
    valid = (F.col("effective_start_date") <= t) & (
        F.col("effective_end_date").isNull() | (F.col("effective_end_date") > t)
    )
    row = F.max_by(
        F.struct("id", "name", "email", "date_of_birth", "version_number"),
        F.struct("version_number", "id"),
    )
    return history.filter(valid).groupBy("user_id").agg(row.alias("r")).select("user_id", "r.*")


def purge_after(before: DataFrame, changes: DataFrame, whole: bool = True) -> DataFrame:
    """The current rows of ``before`` that are superseded once ``changes``
    (from :func:`apply_user_steps`) are applied, with ``superseded_by``: the
    first step after which they are, 0 if they were before any.

    Only current rows can be superseded, and rows that the changes close are
    not. Where ``before`` holds no superseded row yet, as after an earlier
    purge, pass ``whole=False``: then only users with a new version are read.
    """
    current = before.filter(F.col("is_current"))
    opened = changes.filter(F.col("kind") != "close")
    if not whole:
        current = current.join(opened.select("user_id").distinct(), "user_id", "left_semi")
    stored = current.select(F.struct(*DIM_COLUMNS).alias("row"), "user_id", "version_number", F.lit(0).alias("step"))
    newer = opened.select(
        F.lit(None).cast(stored.schema["row"].dataType).alias("row"), "user_id", "version_number", F.col("batch_id").alias("step")
    )
    higher = Window.partitionBy("user_id").orderBy("version_number").rangeBetween(1, Window.unboundedFollowing)
    superseded = (
        stored.unionByName(newer)
        .withColumn("superseded_by", F.min("step").over(higher))
        .filter(F.col("row").isNotNull() & F.col("superseded_by").isNotNull())
        .select("row.*", "superseded_by")
    )
    closed = changes.filter(F.col("kind") == "close").select("id").distinct()
    return superseded.join(closed, "id", "left_anti").select(*DIM_COLUMNS, "superseded_by")
