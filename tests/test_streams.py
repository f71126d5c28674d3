"""Streamed loads equal the batch replays, and survive a restart."""

from collections import Counter

from compare import norm
from landfall.plans import streams, transactions, users


def _bag(df):
    cols = sorted(df.columns)
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_stream_users_equals_batch_replay(spark, sf0001):
    assert _bag(streams.stream_users_history(spark, sf0001)) == _bag(users.replay_users_files(spark, sf0001))


def test_stream_transactions_equals_batch_replay(spark, sf0001):
    got = streams.stream_transactions_upsert(spark, sf0001)
    assert _bag(got) == _bag(transactions.replay_transactions_files(spark, sf0001))


def test_restart_after_failure_matches_uninterrupted_run(spark, sf0001):
    rows = streams.restart_after_failure(spark, sf0001, fail_after=2).collect()
    assert {r["table_name"] for r in rows} == {"users", "transactions", "progress"}
    assert all(r["identical"] for r in rows)


def test_stream_new_files_rerun_emits_nothing_twice(spark, sf0001):
    from landfall.sources.tables import new_run_folder

    root = new_run_folder(spark, "arrivals-test")
    first = sorted(tuple(r) for r in streams.stream_new_files(spark, sf0001, root=root).collect())
    again = sorted(tuple(r) for r in streams.stream_new_files(spark, sf0001, root=root).collect())
    assert first == again
    assert [r[3] for r in sorted(first, key=lambda r: r[3])] == list(range(1, len(first) + 1))


def test_stream_follows_a_growing_listing(spark, sf0001, tmp_path):
    from landfall.sources.tables import new_run_folder, read_table

    listing, root = str(tmp_path / "landed_files.parquet"), new_run_folder(spark, "arrivals-test")
    rows = read_table(spark, sf0001, "landed_files").orderBy("landed_at", "file_id").collect()
    schema, half = read_table(spark, sf0001, "landed_files").schema, len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(listing)
        got = streams.stream_new_files(spark, str(tmp_path), root=root)
    assert _bag(got) == _bag(streams.stream_new_files(spark, sf0001))
