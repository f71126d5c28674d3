"""Column-level building blocks: strict text parsers, the email hash key,
file-name helpers and JSON rendering. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from landfall.functions.parsing import (
    format_regex,
    parse_date_text,
    parse_midnight_timestamp,
    parse_integer_text,
    parse_decimal_text,
    parse_boolean_text,
    INTEGER_TEXT,
    DECIMAL_TEXT,
)
from landfall.functions.keys import email_hash_key, table_name_of, header_columns
from landfall.functions.render import iso_timestamp_text, rows_to_json

__all__ = [
    "format_regex",
    "parse_date_text",
    "parse_midnight_timestamp",
    "parse_integer_text",
    "parse_decimal_text",
    "parse_boolean_text",
    "INTEGER_TEXT",
    "DECIMAL_TEXT",
    "email_hash_key",
    "table_name_of",
    "header_columns",
    "iso_timestamp_text",
    "rows_to_json",
]
