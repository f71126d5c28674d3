"""Strict parsers from raw CSV text to warehouse types.

Spark's casts are more lenient than a file contract allows: a string cast to
double accepts ``1.5d``, ``0x1p3``, ``inf`` and ``NaN``, and ``to_date``
accepts year 0. Each parser here first checks the text's shape with a regular
expression and only then casts, so anything malformed becomes NULL instead
of a surprising value or an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction (or a bare fraction), and
# an optional exponent. No thousands separators, currency signs, NaN or
# infinity.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date-format letters and the exact text each must match.
_FIELD_PATTERNS = {"yyyy": "[0-9]{4}", "dd": "[0-9]{2}", "MM": "[0-9]{2}"}


def format_regex(fmt: str) -> str:
    """Regular expression that the whole text must match for ``fmt``.

    ``dd`` and ``MM`` need exactly two digits and ``yyyy`` exactly four; any
    other character must appear literally.
    """
    out, i = [], 0
    while i < len(fmt):
        for token, rx in _FIELD_PATTERNS.items():
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_date_text(text: Column, fmt: str = "dd/MM/yyyy") -> Column:
    """DATE from text written exactly in ``fmt`` that names a real calendar
    date; NULL otherwise (one-digit parts, spaces, time parts, 31 February,
    year 0000, empty text)."""
    places = [fmt.find(field) for field in ("yyyy", "MM", "dd")]
    if re.sub("yyyy|MM|dd", "", fmt, count=3).translate({ord(c): None for c in "-/. "}) or -1 in places:
        parsed = F.try_to_date(text, fmt)
        return F.when(text.rlike(format_regex(fmt)) & (F.year(parsed) >= 1), parsed)
    # Each field has a fixed place, and Spark casts ISO dates several times
    # faster than it parses a format.
    year, month, day = (F.substring(text, at + 1, size) for at, size in zip(places, (4, 2, 2)))
    shaped = text.rlike(format_regex(fmt)) & (F.length(text) == len(fmt)) & (year != "0000")
    return F.when(shaped, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_midnight_timestamp(text: Column, fmt: str = "dd/MM/yyyy") -> Column:
    """TIMESTAMP_NTZ at midnight of :func:`parse_date_text`."""
    return parse_date_text(text, fmt).cast("timestamp_ntz")


def parse_integer_text(text: Column, spark_type: str = "bigint") -> Column:
    """Integer from trimmed text of an optional sign and digits, within the
    range of ``spark_type``; NULL otherwise. ``'007'`` is 7."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(spark_type))


def parse_decimal_text(text: Column) -> Column:
    """DOUBLE from trimmed decimal text (sign, fraction and exponent
    allowed); NULL for NaN, empty text, ``12,50``, ``$19.99``, ``1 234.00``
    and values beyond the double range."""
    t = F.trim(text)
    value = t.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, value)


def parse_boolean_text(text: Column) -> Column:
    """BOOLEAN from trimmed ``true``/``false`` in any case; NULL otherwise."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
