"""Attributes as they were valid at a row's own moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_at(moments: DataFrame, history: DataFrame, at: str, columns: list[str]) -> DataFrame:
    """``moments`` with ``columns`` of the version of ``user_id`` that was valid at ``at``.

    A version is valid from its start up to, but not at, its end. Of several the
    highest version counts, then the highest id. Without one the columns are null.

    Versions are looked up once for each distinct user and moment, and joined
    back by both. So a user with a large share of the rows is folded before the
    first shuffle, and spread over the moments in the second.
    """
    version = F.struct("version_number", "id", *[F.col(c).alias(f"_{c}") for c in columns])
    versions = history.select("user_id", "effective_start_date", "effective_end_date", version.alias("_version"))
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    found = (
        moments.select("user_id", at).distinct().join(versions, "user_id")
        .where((start <= F.col(at)) & (end.isNull() | (end > F.col(at))))
        .groupBy("user_id", at)
        .agg(F.max_by("_version", F.struct("_version.version_number", "_version.id")).alias("_version"))
    )
    return moments.join(found, ["user_id", at], "left").select(
        *moments.columns, *[F.col(f"_version._{c}").alias(c) for c in columns]
    )
