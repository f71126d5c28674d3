"""Numbering, upserts and batch tables on rows built here."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.cleaning import conflicts, loadable_transactions, transaction_rejects, value_sets
from landfall.operators.facts import FACT_SCHEMA, apply_fact_steps
from landfall.operators.numbering import hex_prefix_bucket, number_rows
from landfall.operators.scd2 import DIM_SCHEMA, apply_user_steps
from landfall.plans import transactions
from landfall.sources.batch_table import BatchTable
from landfall.sources.tables import new_run_folder


def test_number_rows_equals_global_row_number(spark):
    df = spark.range(0, 5000).select(F.md5(F.col("id").cast("string")).alias("k"), "id")
    got = number_rows(df, ["k", "id"], [hex_prefix_bucket("k", 2)], start=101, name="n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "id")) + 100)
    assert got.select("k", "id", "n").exceptAll(want).isEmpty()
    assert got.count() == 5000


def test_joins_with_one_key_in_half_of_the_fact(spark, tmp_path):
    fact = spark.range(0, 400).selectExpr(
        "id",
        "case when id = 1 then null when id % 2 = 0 then 'hot' else concat('u', id % 7) end as user_id",
        "cast(id as double) as amount",
        *[f"timestamp_ntz '2024-01-01 00:00:00' as {c}" for c in ("transaction_date", "created_at", "updated_at")],
    )
    users = spark.createDataFrame(
        [(1, "hot", "H", "h@x", True, 2), (2, "u1", "A", "a@x", True, 1), (3, "u1", "B", "b@x", False, 2)],
        "id long, user_id string, name string, email string, is_current boolean, version_number int",
    ).selectExpr(
        "*", "date '2000-01-01' as date_of_birth", "timestamp_ntz '2024-01-01 00:00:00' as effective_start_date",
        "cast(null as timestamp_ntz) as effective_end_date",
    )
    fact.write.parquet(str(tmp_path / "txn_store.parquet"))
    users.write.parquet(str(tmp_path / "user_history.parquet"))
    names = {r["id"]: r["name"] for r in transactions.transactions_with_current_user(spark, str(tmp_path)).collect()}
    key = lambda i: None if i == 1 else "hot" if i % 2 == 0 else f"u{i % 7}"
    assert names == {i: {"hot": "H", "u1": "A"}.get(key(i)) for i in range(400)}
    orphans = {r["id"] for r in transactions.orphan_transactions(spark, str(tmp_path)).collect()}
    assert orphans == {i for i in range(400) if key(i) not in ("hot", "u1")}


def test_batch_table_rewrites_and_resolves(spark):
    schema = "id long, v string"
    from pyspark.sql import types as T

    st = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    base = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    table = BatchTable(spark, new_run_folder(spark, "test-batches"), ["id"], st, base=base)
    table.write(spark.createDataFrame([(2, "B"), (3, "c")], schema), 1)
    table.write(spark.createDataFrame([(2, "B"), (3, "c")], schema), 1)  # a retry of the same batch
    table.write(spark.createDataFrame([(1, "a")], schema), 2, deleted=True)
    assert sorted(tuple(r) for r in table.resolved().collect()) == [(2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in table.resolved(before=2).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert table.last_batch() == 2


def test_a_load_of_many_batches_is_stored_in_few_files(spark):
    """Made-up rows: 300 batches, each with rows in every partition."""
    st = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])
    table = BatchTable(spark, new_run_folder(spark, "test-many-batches"), ["id"], st)
    rows = lambda first, v: spark.range(0, 6000, 1, 4).selectExpr("id", f"{v}L as v", f"cast({first} + id % 300 as int) as batch_id")
    table.write(rows(1, 1), 1)
    assert len(spark.read.parquet(table.path).inputFiles()) <= 4
    assert table.last_batch() == 300
    # A load that begins within another one takes the place of its later batches.
    table.write(rows(101, 2).where("batch_id <= 250"), 101)
    written = {(r["batch_id"], r["v"]) for r in table.batches().select("batch_id", "v").distinct().collect()}
    assert written == {(b, 1 if b <= 100 else 2) for b in range(1, 251)}
    assert {r["v"] for r in table.batches(before=101).select("v").distinct().collect()} == {1}


def test_rejects_and_loadable_lines_share_their_value_sets(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, "a", 1.0, []), (1, 2, 7, "a", 1.0, []), (1, 3, 8, "a", 1.0, []), (1, 4, 8, "b", 1.0, []),
         (1, 5, 8, None, 1.0, ["user_id"]), (2, 1, 8, "b", 1.0, []), (2, 2, None, "b", 1.0, ["id"])],
        "file_id long, line_no int, id long, user_id string, amount double, missing array<string>",
    ).withColumn("transaction_date", F.lit("2024-01-01").cast("timestamp_ntz"))
    sets = value_sets(lines)
    assert {(r.file_id, r.id, r.agreed) for r in sets.collect()} == {(1, 7, True), (1, 8, False), (2, 8, True)}
    # Without the lines' values, both must get by with the sets.
    loadable = loadable_transactions(lines.limit(0), sets).collect()
    assert sorted((r.file_id, r.id, r.user_id) for r in loadable) == [(1, 7, "a"), (2, 8, "b")]
    rejects = {(r.file_id, r.line_no): r.reasons for r in transaction_rejects(lines, sets).collect()}
    assert rejects == {
        (1, 3): ["duplicate_id"], (1, 4): ["duplicate_id"], (1, 5): ["user_id", "duplicate_id"], (2, 2): ["id"],
    }


def test_upserts_settle_repeats_and_conflicts_of_each_step(spark):
    day, at = dt.datetime(2024, 1, 1), [dt.datetime(2024, 2, n) for n in (1, 2, 3)]
    stored = spark.createDataFrame([(1, "a", 1.0, day, day, day)], FACT_SCHEMA)
    lines = [
        (1, 1, "a", 2.0), (1, 1, "a", 2.0),  # a repeat counts once
        (2, 1, "a", 3.0), (2, 1, "b", 3.0),  # two users for one id: left out of this step
        (3, 1, "a", 3.0),
        (2, 2, "c", 5.0), (3, 2, "c", 5.0),  # the second changes nothing
    ]
    steps = spark.createDataFrame(
        [(step, i, at[step - 1], user, amount, day) for step, i, user, amount in lines],
        "step int, id long, as_of timestamp_ntz, user_id string, amount double, transaction_date timestamp_ntz",
    )
    written = [(r.batch_id, r.id, r.user_id, r.amount, r.created_at) for r in apply_fact_steps(stored, steps).collect()]
    assert sorted(written) == [(1, 1, "a", 2.0, day), (2, 2, "c", 5.0, at[1]), (3, 1, "a", 3.0, day)]


def test_conflicts_are_the_value_sets_that_disagree(spark):
    day = dt.datetime(2024, 1, 1)
    lines = [(1, 7, "a", 1.0), (1, 7, "a", 2.0), (1, 8, "a", 1.0), (1, 8, "a", 1.0), (2, 7, "a", 1.0), (2, 9, None, 1.0), (2, 9, "a", 1.0)]
    conformed = spark.createDataFrame(
        [(*line, day) for line in lines], "file_id long, id long, user_id string, amount double, transaction_date timestamp_ntz"
    )
    assert [tuple(r) for r in conflicts(conformed).collect()] == [(1, 7, False)]
    assert value_sets(conformed).where("not agreed").select("file_id", "id", "agreed").collect() == conflicts(conformed).collect()


def test_versions_are_computed_once_for_numbering(spark):
    at, held = dt.datetime(2024, 2, 1), []
    steps = spark.createDataFrame(
        [(1, at, "a@x.org", "A", at.date()), (2, at, "a@x.org", "B", at.date())],
        "step int, as_of timestamp_ntz, email string, name string, date_of_birth date",
    )
    once = lambda rows: held.append(rows.count()) or rows
    changes = apply_user_steps(spark.createDataFrame([], DIM_SCHEMA), steps, 1, once=once)
    assert sorted((r.batch_id, r.kind, r.id) for r in changes.collect()) == [(1, "first", 1), (2, "close", 1), (2, "next", 2)]
    assert held == [2]
