"""Version histories of one user over small load sequences built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from landfall.operators import scd2

DOB = dt.date(1990, 2, 1)
T = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def _apply(spark, names):
    empty = spark.createDataFrame([], scd2.DIM_SCHEMA)
    steps = spark.createDataFrame(
        [(i + 1, T[i], "ada@example.com", n, DOB) for i, n in enumerate(names) if n is not None],
        "step int, as_of timestamp_ntz, email string, name string, date_of_birth date",
    )
    changes = scd2.apply_user_steps(empty, steps, 1)
    latest = F.max_by(F.struct(*scd2.DIM_COLUMNS[1:]), "batch_id").alias("r")
    final = changes.groupBy("id").agg(latest).select("id", "r.*")
    out = []
    for r in final.orderBy("version_number").collect():
        out.append(f"{r['name']}{r['version_number']}{'*' if r['is_current'] else ''}")
    return " ".join(out)


@pytest.mark.parametrize(
    "loads,expected",
    [
        (["A"], "A1*"),
        (["A", "A"], "A1*"),
        (["A", "B"], "A1 B2*"),
        (["A", None], "A1*"),
        (["A", "B", "B"], "A1 B2*"),
        (["A", "B", "C"], "A1 B2 C3*"),
        (["A", "B", "A"], "A1 B2 A3*"),
    ],
)
def test_history_of_one_user(spark, loads, expected):
    assert _apply(spark, loads) == expected


def test_change_to_null_is_a_change(spark):
    hist = spark.createDataFrame(
        [(1, "k", "A", "e", DOB, T[0], None, True, 1)], scd2.DIM_SCHEMA
    )
    steps = spark.createDataFrame([(1, T[1], "e", "A", None)],
                                  "step int, as_of timestamp_ntz, email string, name string, date_of_birth date")
    kinds = sorted(r["kind"] for r in scd2.apply_user_steps(hist, steps, 2).collect())
    assert kinds == ["close", "next"]


def test_superseded_rows_and_purge(spark):
    hist = spark.createDataFrame(
        [
            (1, "k", "A", "e", DOB, T[0], None, True, 1),
            (2, "k", "B", "e", DOB, T[1], None, True, 2),
            (3, "k", "B", "e", DOB, T[1], None, True, 2),
            (4, "j", "C", "f", DOB, T[0], T[1], False, 1),
        ],
        scd2.DIM_SCHEMA,
    )
    assert [r["id"] for r in scd2.find_superseded(hist).collect()] == [1]
    purged = scd2.purge_superseded(hist)
    assert sorted(r["id"] for r in purged.collect()) == [2, 3, 4]
    assert sorted(r["id"] for r in scd2.purge_superseded(purged).collect()) == [2, 3, 4]


def test_rows_are_purged_with_the_step_that_supersedes_them(spark):
    start, born = dt.datetime(2024, 1, 1), dt.date(1990, 1, 1)
    row = lambda i, user, version: (i, user, "n", f"{i}@x", born, start, None, True, version)
    before = spark.createDataFrame([row(1, "u", 1), row(2, "u", 2), row(3, "v", 1), row(4, "w", 1), row(5, "w", 2)], scd2.DIM_SCHEMA)
    changes = spark.createDataFrame(
        [(*row(6, "u", 3), 4, "next"), (*row(7, "v", 2), 5, "next"), (*row(3, "v", 1), 5, "close")],
        StructType(scd2.DIM_SCHEMA.fields + [StructField("batch_id", IntegerType()), StructField("kind", StringType())]),
    )
    purged = lambda **how: sorted(map(tuple, scd2.purge_after(before, changes, **how).select("id", "superseded_by").collect()))
    assert purged() == [(1, 0), (2, 4), (4, 0)]
    assert purged(whole=False) == [(1, 0), (2, 4)]
