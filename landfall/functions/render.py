"""Rendering rows as JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus a six-digit fraction when the
    microseconds are not zero. NULL stays NULL."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction != "000000", F.concat(base, F.lit("."), fraction)).otherwise(base)


def rows_to_json(df: DataFrame, key: str, name: str = "json") -> DataFrame:
    """One JSON object per row holding every column in schema order, NULLs
    kept as JSON null. Dates render as ``yyyy-MM-dd`` and timestamps with
    :func:`iso_timestamp_text`; numbers, booleans and texts keep their JSON
    types."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_timestamp_text(c)
        fields.append(c.alias(f.name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col(key), doc.alias(name))
