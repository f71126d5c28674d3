"""Keeping a versioned table from its contract alone.

The contract names the business key, the tracked columns and the columns that
hold versions, so a further table needs rows in ``column_specs`` and no code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import email_hash_key
from landfall.operators.contracts import TableContract, conform, missing_values
from landfall.operators.numbering import hex_prefix_bucket, number_rows
from landfall.sources.csv_files import scan_csv_folder
from landfall.sources.tables import new_run_folder


def described_versions(lines: DataFrame, contract: TableContract) -> DataFrame:
    """Every version that the typed ``lines`` open, with the contract's columns.

    Lines have a ``step`` (the order of their files), its time ``as_of`` and
    ``line_no``. Of a key's lines in one step the first counts. A line whose
    tracked values all equal the version before it changes nothing; keys that
    a step lacks stay. All steps are applied in one pass by key.
    """
    keys, tracked = contract.of_role("business_key"), contract.of_role("tracked")
    first = F.min_by(F.struct("as_of", *tracked), "line_no").alias("_line")
    steps = lines.groupBy("step", *keys).agg(first).select("step", *keys, "_line.*")
    by_key = Window.partitionBy(*keys).orderBy("step")
    values = F.struct(*tracked)
    changes = steps.withColumn("_before", F.lag(values).over(by_key)).where(~values.eqNullSafe(F.col("_before")))
    end = F.lead("as_of").over(by_key)
    key_text = F.concat_ws("\n", *[F.col(k).cast("string") for k in keys])
    versions = changes.select(
        "*", end.alias("_end"), F.row_number().over(by_key).alias("_version"), email_hash_key(key_text).alias("_hash")
    )
    if contract.of_role("surrogate"):
        buckets = [F.col("step"), hex_prefix_bucket("_hash")]
        versions = number_rows(versions, ["step", "_hash", *keys], buckets, name="_id")
    derived = {
        "surrogate": "_id", "hash_key": "_hash", "valid_from": "as_of", "valid_to": "_end", "version": "_version",
    }
    value = lambda c: F.col("_end").isNull() if c.role == "current_flag" else F.col(derived.get(c.role, c.name))
    return versions.select(*[value(c).cast(c.spark_type).alias(c.name) for c in contract.columns])


def load_described_files(spark: SparkSession, files: DataFrame, contract: TableContract, root: str | None = None) -> DataFrame:
    """Build the table of ``contract`` from CSV files, written below ``root``.

    ``files`` has ``path``, ``step`` and ``as_of``. Cells go by their header's
    names. Lines without a required value land in ``<root>/rejects`` with their
    reasons, the table itself in ``<root>/table``.
    """
    root = root or new_run_folder(spark, contract.table)
    _, lines = scan_csv_folder(spark, [row["path"] for row in files.select("path").collect()])
    cell = lambda name: F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name)
    raw = lines.join(files, "path").select("path", "step", "as_of", "line_no", *[cell(c.name) for c in contract.input_columns])
    typed = conform(raw, contract, keep=("path", "step", "as_of", "line_no")).withColumn("reasons", missing_values(contract))
    typed.where(F.size("reasons") > 0).write.parquet(f"{root}/rejects")
    described_versions(typed.where(F.size("reasons") == 0), contract).write.parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")
