"""Transactions fact: audit stamps, load-if-empty and upserts.

An upsert keys on ``id``: an unknown id is inserted with ``created_at`` and
``updated_at`` at the load time; a known id whose ``user_id``, ``amount`` or
``transaction_date`` differs takes the new values and a new ``updated_at``,
keeping ``created_at``; an equal row is left alone. Nothing is deleted.

:func:`apply_fact_steps` applies any number of ordered upsert steps in one
distributed pass: per id, the stored row and each step's line are ordered by
step and compared with the line before, which is what applying the steps one
by one would do. Steps may be given as they arrive, with repeated and
conflicting lines: these are settled in the same order, so that lines are
shuffled and sorted only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_COLUMNS = ("id", "user_id", "amount", "transaction_date", "created_at", "updated_at")
FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
VALUES = ("user_id", "amount", "transaction_date")


def stamp_audit(rows: DataFrame, as_of: Column) -> DataFrame:
    """Add ``created_at`` and ``updated_at``, both the load time."""
    ts = as_of.cast("timestamp_ntz")
    return rows.withColumns({"created_at": ts, "updated_at": ts})


def _values_differ(prefix: str) -> Column:
    cond = F.lit(False)
    for v in VALUES:
        cond = cond | ~F.col(v).eqNullSafe(F.col(f"{prefix}{v}"))
    return cond


def apply_fact_steps(stored: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows the ordered upsert steps write, with ``batch_id`` = step.

    ``steps`` has rows with ``step``, ``id``, ``as_of`` and the three values.
    Exact repeats within a step count once, and an id with several value sets
    in one step is left out of that step. An insert or update is written in the
    batch of its step, carrying the created_at it keeps. Only stored rows with
    an id in the steps can change, so no others are sorted by id.
    """
    base = stored.join(steps.select("id"), "id", "left_semi").select(
        "id",
        F.lit(0).alias("step"),
        *VALUES,
        "created_at",
        "updated_at",
        F.lit(None).cast("timestamp_ntz").alias("as_of"),
    )
    incoming = steps.select(
        "id",
        F.col("step").cast("int").alias("step"),
        *VALUES,
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.col("as_of").cast("timestamp_ntz").alias("as_of"),
    )
    by_id = Window.partitionBy("id").orderBy("step")
    running = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_value = Window.partitionBy("id").orderBy("step", *VALUES)
    repeated = F.col("step") > 0
    for c in ("step", *VALUES):
        repeated = repeated & F.col(c).eqNullSafe(F.lag(c).over(by_value))
    distinct = base.unionByName(incoming).withColumn("_repeated", repeated).filter(~F.col("_repeated"))
    same_step = lambda other: F.coalesce(other.over(by_id) == F.col("step"), F.lit(False))
    conflict = (F.col("step") > 0) & (same_step(F.lag("step")) | same_step(F.lead("step")))
    settled = distinct.withColumn("_conflict", conflict).filter(~F.col("_conflict"))
    seqd = settled.select(
        "*",
        F.lag("step").over(by_id).alias("_prev_step"),
        *[F.lag(v).over(by_id).alias(f"_prev_{v}") for v in VALUES],
        F.first("created_at", ignorenulls=True).over(running).alias("_stored_created"),
        F.first("as_of", ignorenulls=True).over(running).alias("_first_as_of"),
    )
    changed = (F.col("step") > 0) & (F.col("_prev_step").isNull() | _values_differ("_prev_"))
    return seqd.filter(changed).select(
        F.col("id").cast("long").alias("id"),
        *VALUES,
        F.coalesce("_stored_created", "_first_as_of").alias("created_at"),
        F.col("as_of").alias("updated_at"),
        F.col("step").alias("batch_id"),
    )


def fact_with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after ``changes`` (from :func:`apply_fact_steps`): per id,
    the row of the latest batch, the stored row counting as batch 0."""
    rows = stored.select(*FACT_COLUMNS, F.lit(0).alias("batch_id")).unionByName(
        changes.select(*FACT_COLUMNS, "batch_id")
    )
    latest = F.max_by(F.struct(*FACT_COLUMNS[1:]), F.col("batch_id")).alias("_r")
    return rows.groupBy("id").agg(latest).select("id", "_r.*")
