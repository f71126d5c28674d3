"""Repairing a users dimension and taking back a load, with rows written by hand."""

import datetime as dt

from landfall.operators.scd2 import DIM_SCHEMA
from landfall.plans.history_repair import repaired, without_load
from landfall.sources.tables import new_run_folder
from landfall.sources.versioned_table import VersionedTable
from pyspark.sql import functions as F

DAY = lambda d: dt.datetime(2024, 1, d)


def table(spark, rows):
    """(id, user, start, end, current, version) as rows of the dimension."""
    born = dt.date(1990, 1, 1)
    return spark.createDataFrame(
        [(i, user, f"name {i}", f"{user}@x.com", born, start, end, current, number) for i, user, start, end, current, number in rows],
        DIM_SCHEMA,
    )


def facts(df):
    columns = ["id", "effective_end_date", "is_current", "version_number"]
    return sorted(map(tuple, df.select(columns).collect()))


def test_repair_keeps_one_row_per_version_and_is_stable(spark):
    damaged = table(
        spark,
        [
            (1, "a", DAY(1), DAY(9), False, 1), (2, "a", DAY(1), DAY(3), False, 1), (3, "a", DAY(3), None, True, 4),
            (4, "a", DAY(2), None, True, 4), (5, "b", DAY(1), DAY(2), False, 3), (6, "A", DAY(1), None, True, 1),
        ],
    )
    expected = [(1, DAY(2), False, 1), (4, None, True, 2), (5, None, True, 1), (6, None, True, 1)]
    once = repaired(damaged)
    assert facts(once) == expected
    assert facts(repaired(once)) == expected


def test_a_load_is_taken_back(spark):
    before = table(
        spark,
        [
            # Changed by the load: its first version opens again.
            (1, "changed", DAY(1), DAY(5), False, 1), (2, "changed", DAY(5), None, True, 2),
            # Changed before and after it: the versions join up.
            (3, "later", DAY(1), DAY(5), False, 1), (4, "later", DAY(5), DAY(7), False, 2), (5, "later", DAY(7), None, True, 3),
            # Opened by it alone, and not touched by it (with a defect that stays).
            (6, "new", DAY(5), None, True, 1), (7, "other", DAY(1), DAY(5), False, 4),
        ],
    )
    undone = F.lit(DAY(5)).cast("timestamp_ntz")
    expected = [(1, None, True, 1), (3, DAY(7), False, 1), (5, None, True, 2), (7, DAY(5), False, 4)]
    after = without_load(before, undone)
    assert facts(after) == expected
    assert facts(without_load(after, undone)) == expected


def test_a_table_is_replaced_by_rows_read_from_itself(spark):
    path = new_run_folder(spark, "versioned")
    stored = VersionedTable(spark, path, base=spark.range(4))
    assert stored.replace(stored.read().where("id > 0")).count() == 3
    # Rows written without being entered in the log, as by a job that stopped, don't count.
    spark.range(9).write.parquet(f"{path}/generation-stopped")
    again = VersionedTable(spark, path)
    assert again.replace(again.read().where("id > 1")).count() == 2
    assert VersionedTable(spark, path).read().count() == 2
