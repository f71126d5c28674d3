"""Keys derived from raw values and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32 hex digits split 8-4-4-4-12, the layout of the stored user key.
_HEX_GROUPS = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"


def email_hash_key(email: Column) -> Column:
    """Stable user key: MD5 of the email's UTF-8 bytes as lower-case hex,
    hyphenated 8-4-4-4-12. The email is used exactly as given (no trimming,
    case folding or salt). A NULL email gives a NULL key.

    This is a join key, not anonymisation: an unsalted hash of an email can
    be recovered by guessing.
    """
    return F.regexp_replace(F.md5(email), _HEX_GROUPS, "$1-$2-$3-$4-$5")


def table_name_of(file_name: Column) -> Column:
    """Table a file feeds: its name up to the first dot (the whole name when
    there is no dot), case and spaces kept. ``users.0002.csv`` -> ``users``."""
    return F.substring_index(file_name, ".", 1)


def header_columns(header: Column) -> Column:
    """Column names of a CSV header line, in header order; empty for NULL."""
    return F.coalesce(F.split(header, ",", -1), F.array().cast("array<string>"))
