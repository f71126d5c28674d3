"""The distributed replays equal plain file-by-file application."""

from collections import Counter

from compare import norm
from simulate import replay_transactions, replay_users
from landfall.operators.facts import FACT_COLUMNS
from landfall.operators.scd2 import DIM_COLUMNS
from landfall.plans import transactions, users


def _bag(records, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def _spark_bag(df, columns):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*columns).collect())


def test_replay_users_equals_file_by_file(spark, odd):
    assert _spark_bag(users.replay_users_files(spark, odd), DIM_COLUMNS) == _bag(replay_users(odd), DIM_COLUMNS)


def test_rebuild_users_equals_file_by_file(spark, sf0001):
    got = users.rebuild_users_from_files(spark, sf0001)
    assert _spark_bag(got, DIM_COLUMNS) == _bag(replay_users(sf0001, start_empty=True), DIM_COLUMNS)


def test_rebuilt_history_laws(spark, odd):
    rebuilt = users.rebuild_users_from_files(spark, odd).collect()
    by_email = {}
    for r in rebuilt:
        by_email.setdefault(r["email"], []).append(r)
    for versions in by_email.values():
        versions.sort(key=lambda r: r["version_number"])
        assert [r["version_number"] for r in versions] == list(range(1, len(versions) + 1))
        assert sum(r["is_current"] for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["effective_end_date"] == b["effective_start_date"]
    assert len({r["id"] for r in rebuilt}) == len(rebuilt)


def test_replay_transactions_equals_file_by_file(spark, odd):
    got = transactions.replay_transactions_files(spark, odd)
    assert _spark_bag(got, FACT_COLUMNS) == _bag(replay_transactions(odd), FACT_COLUMNS)
