"""Transactions against the past of their users, with rows written by hand."""

import datetime as dt

from landfall.operators.as_of import valid_at
from landfall.operators.scd2 import DIM_SCHEMA
from landfall.plans.past_users import gone_users

DAY = lambda d: dt.datetime(2024, 1, d)


def version(id, user, name, start, end, number, current=False):
    return (id, user, name, f"{user}@x.com", dt.date(1990, 1, 1), start, end, current, number)


def test_edges_overlaps_and_a_user_with_most_rows(spark):
    history = spark.createDataFrame(
        [
            version(1, "hot", "first", DAY(2), DAY(5), 1), version(2, "hot", "second", DAY(5), None, 2, True),
            version(3, "two", "low", DAY(1), None, 1, True), version(4, "two", "high", DAY(1), DAY(4), 2),
            version(6, "two", "same version, higher id", DAY(3), DAY(4), 2),
        ],
        DIM_SCHEMA,
    )
    moments = [(i, "hot", DAY(1 + i % 7)) for i in range(3000)]
    moments += [(4000 + d, "two", DAY(d)) for d in (1, 3, 4)] + [(5000, "unknown", DAY(3)), (5001, None, DAY(3))]
    found = valid_at(spark.createDataFrame(moments, "id long, user_id string, at timestamp_ntz"), history, "at", ["name"])
    names = {r["id"]: r["name"] for r in found.collect()}
    assert len(names) == len(moments)
    # The start belongs to a version, its end to the next one.
    assert [names[i] for i in range(7)] == [None, "first", "first", "first", "second", "second", "second"]
    assert all(names[i] == names[i % 7] for i in range(3000))
    assert [names[i] for i in (4001, 4003, 4004, 5000, 5001)] == ["high", "same version, higher id", "low", None, None]


def test_users_who_are_gone(spark):
    rows = [
        version(1, "purged", "a", DAY(1), DAY(2), 1), version(2, "purged", "a", DAY(2), None, 2, True),
        version(3, "closed", "b", DAY(1), DAY(2), 1), version(4, "closed", "b", DAY(2), None, 2, True),
        version(5, "current", "c", DAY(1), DAY(2), 1), version(6, "current", "c", DAY(2), None, 2, True),
        version(7, "ended", "d", DAY(1), DAY(2), 1),
    ]
    removals = spark.createDataFrame([(1, "purged"), (2, "purged"), (4, "closed"), (5, "closed"), (99, "purged")], "id long, action string")
    found = gone_users(spark.createDataFrame(rows, DIM_SCHEMA), removals).collect()
    assert sorted(map(tuple, found)) == [("closed", "closed", 2), ("ended", "closed", 1), ("purged", "purged", 2)]
