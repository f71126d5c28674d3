"""A stored table that is replaced as a whole, safely while it is being read.

A new generation is written beside the old one. Only when it is complete does
an entry in a small log make it the table's content, so a job may read the table
it replaces, a stop in between leaves the old content, and a retry starts over.
Earlier generations stay until their folder is cleaned up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number int, name string"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        """``base`` is the content before the first replacement."""
        self.spark, self.path, self.base = spark, path, base

    def _log(self) -> DataFrame:
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(f"{self.path}/log")
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")

    def _latest(self):
        return self._log().orderBy(F.desc("number"), "name").head()

    def read(self) -> DataFrame:
        """The current content."""
        latest = self._latest()
        if latest:
            return self.spark.read.parquet(f"{self.path}/{latest['name']}")
        if self.base is None:
            raise ValueError(f"the table {self.path} has no content yet")
        return self.base

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may come from this table, its content, and return it."""
        latest = self._latest()
        name = f"generation-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{name}")
        number = latest["number"] + 1 if latest else 1
        self.spark.createDataFrame([(number, name)], LOG_SCHEMA).write.mode("append").parquet(f"{self.path}/log")
        return self.read()
