"""Flat files of several formats, written by hand."""

import gzip
import os

from landfall.plans.flat_files import load_flat_transactions
from landfall.sources.flat_files import file_formats, read_flat_files

ROWS = [("1", "a;b,c", "1.5", "01/02/2024"), ("1", "a;b,c", "1.5", "01/02/2024"), (None, "", "2", "03/02/2024"), (None, None, None, None)]


def delimited(d):
    quoted = lambda v: "" if v is None else f'"{v}"' if v == "" or d in v else v
    return "\n".join([d.join(("id", "user_id", "amount", "transaction_date"))] + [d.join(map(quoted, r)) for r in ROWS]) + "\n"


FILES = {
    "comma.csv": delimited(",").encode(),
    "packed [1].csv.gz": gzip.compress(delimited(",").encode()),
    "tab é.txt": delimited("\t").encode(),
    "mark.csv": b"\xef\xbb\xbf" + delimited(";").replace("\n", "\r\n").encode(),
    "bar.csv": delimited("|").encode(),
    "lines.json": b'{"amount": 1.5, "id": 1, "user_id": "a;b,c", "transaction_date": "01/02/2024"}\n'
    b'{"id": "1", "user_id": "a;b,c", "amount": "1.5", "transaction_date": "01/02/2024", "more": {"x": [1]}}\n'
    b'{"user_id": "", "amount": "2", "transaction_date": "03/02/2024"}\n{"broken\n',
    "empty.csv": b"",
    "header only.csv": b"id,user_id\n",
}


def test_every_format_gives_the_same_transactions(spark, tmp_path):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    paths = [str(tmp_path / name) for name in FILES]
    names = {r.path: r.format for r in file_formats(spark, paths).collect()}
    assert {os.path.basename(p): f for p, f in names.items()} == {
        "comma.csv": ",", "packed [1].csv.gz": ",", "tab é.txt": "\t", "mark.csv": ";", "bar.csv": "|", "lines.json": "json",
        "header only.csv": ",",
    }
    lines = read_flat_files(spark, paths).groupBy("path").count().collect()
    assert {r["count"] for r in lines} == {4} and len(lines) == 6
    files = spark.createDataFrame([(p, i) for i, p in enumerate(paths)], "path string, file_id long")
    found = {}
    for r in load_flat_transactions(spark, files).collect():
        found.setdefault(r.file_id, set()).add((r.id, r.user_id, r.amount, r.transaction_date.day))
    assert found == {i: {(1, "a;b,c", 1.5, 1), (None, "", 2.0, 3)} for i in range(6)}


def test_no_files(spark):
    files = spark.createDataFrame([], "path string, file_id long")
    assert load_flat_transactions(spark, files).count() == 0


def test_tasks_follow_the_lines_and_not_the_shuffle_partitions(spark, tmp_path):
    """Small files of three formats take few tasks, however many partitions a shuffle may have."""
    names = ["comma.csv", "tab é.txt", "mark.csv"]
    for name in names:
        (tmp_path / name).write_bytes(FILES[name])
    files = spark.createDataFrame([(str(tmp_path / n), i) for i, n in enumerate(names)], "path string, file_id long")
    context, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    context.setJobGroup("flat-files", "load small files")
    try:
        assert load_flat_transactions(spark, files).count() == 6
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("flat-files") for s in tracker.getJobInfo(job).stageIds}
    done = [info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert done and max(done) < 150
