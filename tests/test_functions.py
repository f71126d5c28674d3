"""Column functions on small rows built here, odd ones included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from landfall.functions import (
    email_hash_key,
    format_regex,
    iso_timestamp_text,
    parse_date_text,
    parse_decimal_text,
    parse_integer_text,
    parse_midnight_timestamp,
    rows_to_json,
    table_name_of,
)


def _one(spark, values, fn, t="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {t}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_format_regex():
    assert format_regex("dd/MM/yyyy") == "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def test_parse_date_text_is_strict(spark):
    texts = ["29/02/2000", "29/02/1999", "31/02/1990", "1/2/1990", "1990-02-01",
             "01/02/1990 10:00", "", " 01/02/1990", "01/02/19900", "01/01/0000", None, "n/a"]
    got = _one(spark, texts, parse_date_text)
    assert got == [dt.date(2000, 2, 29)] + [None] * 11


def test_parse_date_text_in_other_formats(spark):
    assert _one(spark, ["01/02/1990\n", "01/02/1990"], parse_date_text) == [None, dt.date(1990, 2, 1)]
    for fmt, text in (("yyyy-MM-dd", "1990-02-01"), ("yyyyMMdd", "19900201"), ("MM/yyyy", "02/1990")):
        got = _one(spark, [text, f"{text} ", "0000-00-00"], lambda c: parse_date_text(c, fmt))
        assert got == [dt.date(1990, 2, 1), None, None]


def test_parse_midnight_timestamp(spark):
    assert _one(spark, ["05/03/2024", "5/3/2024"], parse_midnight_timestamp) == [
        dt.datetime(2024, 3, 5), None]


def test_parse_integer_text(spark):
    texts = ["007", " 42 ", "+5", "-1", "12a", "", "n/a", "#REF!", "1.0", "99999999999999999999", None]
    assert _one(spark, texts, parse_integer_text) == [7, 42, 5, -1, None, None, None, None, None, None, None]


def test_parse_decimal_text(spark):
    texts = ["1e3", " 7.25 ", "-0.5", ".5", "5.", "NaN", "", "12,50", "1 234.00", "$19.99",
             "1.5d", "0x1p3", "inf", "Infinity", "1e400", None]
    assert _one(spark, texts, parse_decimal_text) == [1000.0, 7.25, -0.5, 0.5, 5.0] + [None] * 11


def test_email_hash_key(spark):
    got = _one(spark, ["ada@example.com", "Ada@example.com", "ada@example.com ", None], email_hash_key)
    assert got[0] == "3e3417d7-ef77-d593-2a67-34b916515ed5"
    assert len({got[0], got[1], got[2]}) == 3
    assert got[3] is None


def test_table_name_of(spark):
    names = ["users.0002.csv", "users", "Users.1.csv", ".users.1.csv.swp", "users_2.csv"]
    assert _one(spark, names, table_name_of) == ["users", "users", "Users", "", "users_2"]


def test_iso_timestamp_text(spark):
    ts = [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 120), None]
    assert _one(spark, ts, iso_timestamp_text, "timestamp_ntz") == [
        "2024-01-02T03:04:05", "2024-01-02T03:04:05.000120", None]


def test_rows_to_json_keeps_nulls_and_order(spark):
    df = spark.createDataFrame(
        [(1, "Zoë  ", dt.date(1990, 2, 1), dt.datetime(2024, 1, 1), None, True, 2.5)],
        "id long, name string, d date, s timestamp_ntz, e timestamp_ntz, c boolean, a double",
    )
    doc = rows_to_json(df, "id").collect()[0]["json"]
    parsed = json.loads(doc)
    assert list(parsed) == ["id", "name", "d", "s", "e", "c", "a"]
    assert parsed == {"id": 1, "name": "Zoë  ", "d": "1990-02-01", "s": "2024-01-01T00:00:00",
                      "e": None, "c": True, "a": 2.5}
