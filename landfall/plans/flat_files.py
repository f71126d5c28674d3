"""Loading transactions files of other flat formats than plain CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import (
    TXN_RAW_COLUMNS, TXN_VALUES, collapse_repeats, complete_transactions, conform_transactions,
)
from landfall.sources.flat_files import read_flat_files
from landfall.sources.tables import new_run_folder, stored


def load_flat_transactions(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The transactions in ``files`` (``path``, ``file_id``), whatever flat format each has.

    One row per file and distinct transaction. Lines without a user, an amount
    or a valid date are written to a rejects folder with their reasons.
    """
    lines = read_flat_files(spark, [r["path"] for r in files.select("path").collect()])
    columns = F.coalesce(F.map_keys("fields"), F.array().cast("array<string>")).alias("header_columns")
    values = [F.try_element_at("fields", F.lit(c)).alias(c) for c in TXN_RAW_COLUMNS]
    # Stored rather than cached: a cached table keeps every shuffle partition of
    # every format, and each step that reads it would run a task for each.
    conformed = stored(conform_transactions(lines.join(files, "path").select("file_id", "line_no", columns, *values)))
    out = new_run_folder(spark, "flat-transactions")
    lacking = F.exists("missing", lambda c: c.isin(*TXN_VALUES))
    conformed.where(lacking).select("file_id", "line_no", F.col("missing").alias("reasons")).write.parquet(f"{out}/rejects")
    loaded = collapse_repeats(complete_transactions(conformed)).select("file_id", "id", *TXN_VALUES)
    loaded.write.parquet(f"{out}/loaded")
    return spark.read.parquet(f"{out}/loaded")
