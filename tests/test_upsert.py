"""The transactions upsert on a small landing area."""

import datetime as dt

from landfall.operators import cleaning
from landfall.plans import transactions

DAY = dt.datetime(2024, 2, 1)
LOADED = dt.datetime(2025, 9, 1)
LINES = "file_id long, line_no int, id string, user_id string, amount string, transaction_date string"
STORE = "id long, user_id string, amount double, transaction_date timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"


def test_upsert_finds_the_value_sets_of_its_lines_once(spark, tmp_path, monkeypatch):
    files = [(i, f"transactions.{i}.csv", "/landing/imports", DAY, 1, "id,user_id,amount,transaction_date") for i in (1, 2)]
    lines = [
        ("1", "a", "1", "01/02/2024"), ("1", "a", "1", "01/02/2024"),  # repeated
        ("2", "a", "1", "01/02/2024"), ("2", "a", "2", "01/02/2024"),  # in conflict
        ("3", "a", "3", "01/02/2024"), (None, "a", "1", "01/02/2024"), ("4", None, "1", "01/02/2024"), ("5", "", "5", "01/02/2024"),
    ]
    rows = [(1, i, *line) for i, line in enumerate(lines, 1)] + [(2, 1, "1", "b", "1", "01/02/2024"), (2, 2, None, None, None, None)]
    store = [(i, "a", float(i), DAY, DAY, DAY) for i in (2, 3, 5, 9)]
    tables = {
        "landed_files": (files, "file_id long, file_name string, folder string, landed_at timestamp_ntz, size_bytes long, header string"),
        "txn_rows": (rows, LINES),
        "txn_store": (store, STORE),
    }
    for name, (records, schema) in tables.items():
        spark.createDataFrame(records, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    found, rejects, value_sets = [], [], cleaning.value_sets
    for module in (cleaning, transactions):
        monkeypatch.setattr(module, "value_sets", lambda conformed: found.append(conformed) or value_sets(conformed))
    marked = transactions.transaction_rejects
    monkeypatch.setattr(transactions, "transaction_rejects", lambda *given: rejects.append(marked(*given)) or rejects[0])
    result = {r.id: tuple(r)[1:] for r in transactions.upsert_transactions(spark, str(tmp_path)).collect()}

    assert len(found) == 1
    assert result == {
        1: ("b", 1.0, DAY, LOADED, LOADED),
        2: ("a", 2.0, DAY, DAY, DAY),
        3: ("a", 3.0, DAY, DAY, DAY),
        5: ("", 5.0, DAY, DAY, LOADED),
        9: ("a", 9.0, DAY, DAY, DAY),
    }
    assert sorted((r.file_id, r.line_no, r.reasons) for r in rejects[0].collect()) == [
        (1, 3, ["duplicate_id"]), (1, 4, ["duplicate_id"]), (1, 6, ["id"]), (1, 7, ["user_id"]),
        (2, 2, ["id", "user_id", "amount", "transaction_date"]),
    ]
