"""Files without ids and files of unknown tables, with rows written by hand."""

import datetime as dt
import os
import tempfile

from landfall.operators.facts import FACT_SCHEMA
from landfall.plans.keyless import load_transactions_without_ids


def test_every_line_without_an_id_is_loaded_or_rejected(spark):
    folder, day = tempfile.mkdtemp(prefix="tables-", dir="/tmp"), dt.datetime(2024, 1, 2)
    landed = [
        (1, "transactions.1.csv", "/landing/imports", day + dt.timedelta(hours=1), 9, "user_id,amount,transaction_date"),
        (2, "transactions.2.csv", "/landing/imports", day, 9, "user_id,amount,transaction_date"),
        (3, "transactions.3.csv", "/landing/imports", day, 9, "id,user_id,amount,transaction_date"),
    ]
    schema = "file_id long, file_name string, folder string, landed_at timestamp_ntz, size_bytes long, header string"
    lines = [
        (1, 1, None, "k", "5", "01/01/2024"), (1, 2, None, "k", "5.0", "01/01/2024"), (1, 3, None, "k", "NaN", "31/02/2024"),
        (1, 4, None, "m", "7", "01/01/2024"), (2, 1, None, "k", "5", "01/01/2024"), (3, 1, "8", "k", "5", "01/01/2024"),
    ]
    spark.createDataFrame(landed, schema).write.parquet(f"{folder}/landed_files.parquet")
    columns = "file_id long, line_no int, id string, user_id string, amount string, transaction_date string"
    spark.createDataFrame(lines, columns).write.parquet(f"{folder}/txn_rows.parquet")
    spark.createDataFrame([(40, "k", 1.0, day, day, None)], FACT_SCHEMA).write.parquet(f"{folder}/txn_store.parquet")
    rows = sorted((r["file_id"], r["first_line"], r["id"], r["amount"]) for r in load_transactions_without_ids(spark, folder).collect())
    # The file that landed first gets the first ids; repeats within a file are one transaction.
    assert rows == [(1, 1, 42, 5.0), (1, 4, 43, 7.0), (2, 1, 41, 5.0)]
    assert load_transactions_without_ids(spark, folder).count() == 3


def delivered(spark, texts):
    folder, files = tempfile.mkdtemp(prefix="new tables-", dir="/tmp"), []
    for file_id, (name, text) in enumerate(texts.items()):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        files.append((path, file_id, name.split(".")[0]))
    return spark.createDataFrame(files, "path string, file_id long, staged_table string")
