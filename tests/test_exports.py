"""JSON exports parse back to the stored rows."""

import datetime as dt
import json

from landfall.plans import transactions, users
from landfall.sources.tables import read_table


def _iso(v):
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def test_users_to_json_round_trip(spark, odd):
    docs = {r["id"]: json.loads(r["json"]) for r in users.users_to_json(spark, odd).collect()}
    stored = read_table(spark, odd, "user_history").collect()
    assert len(docs) == len(stored)
    for r in stored:
        doc = docs[r["id"]]
        assert list(doc) == list(r.asDict())
        assert doc == {k: _iso(v) for k, v in r.asDict().items()}


def test_transactions_to_json_round_trip(spark, odd):
    docs = {r["id"]: json.loads(r["json"]) for r in transactions.transactions_to_json(spark, odd).collect()}
    for r in read_table(spark, odd, "txn_store").collect():
        assert docs[r["id"]] == {k: _iso(v) for k, v in r.asDict().items()}
