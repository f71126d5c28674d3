"""Named Parquet tables in a folder, and the shared work folder.

A landing area is described by six tables:

* ``landed_files``: one row per file that appeared (id, name, folder,
  landing time, size, header line);
* ``user_rows`` / ``txn_rows``: the raw text of each data line of users-like
  and transactions-like files, already split into columns by header name;
* ``user_history`` / ``txn_store``: what the warehouse already holds;
* ``column_specs``: the target table contracts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw line table (``user_rows``, ``txn_rows``) for parsing.

    Parsing text is the CPU-heavy part of a load. When the table arrives in
    far fewer scan splits than the session has cores (under a quarter: a few
    large files, or files written as one row group), most cores would idle,
    so the lines are spread over the cores by a hash of (file_id, line_no):
    deterministic on retry, and balanced even when one file holds most
    lines. A normally split input is read as it is, with no extra shuffle.
    """
    df = read_table(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 < cores:
        df = df.repartition(cores, "file_id", "line_no")
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one gets a
    private temporary folder, which is then also set as its checkpoint
    folder; on a cluster a missing setting is an error, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; landfall writes its tables there"
        )
    local = tempfile.mkdtemp(prefix="landfall-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/landfall/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table in the shared work folder, and read that.

    It stays there until the folder is emptied.
    """
    path = new_run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
