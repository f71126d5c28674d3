"""Lines of flat files whose format shows in their content.

Delimited files may use a comma, tab, semicolon or vertical bar; files of JSON
lines hold one object a line. Either may be compressed, with the usual ending of
its name (``.gz``), and may start with a byte order mark.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.csv_files import fields_of, scan_csv_folder
from landfall.sources.csv_records import file_path, literal_path, read_records

DELIMITERS = (",", "\t", ";", "|")
JSON = "json"
LINES = "path string, line_no int, fields map<string,string>"
#: Never stands in JSON text as itself, so a line of JSON is one cell.
_NO_DELIMITER = "\x01"


def file_formats(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path`` and ``format`` of each file that has a line: ``json``, or the
    delimiter that its first line holds most often outside quotes (none: a comma)."""
    text = spark.read.option("lineSep", "\n").text([literal_path(p) for p in paths])
    starts = text.where("_metadata.file_block_start = 0").select(
        file_path().alias("path"), F.monotonically_increasing_id().alias("_at"), F.ltrim(F.ltrim("value"), F.lit("\ufeff")).alias("value")
    )
    first = starts.where(F.col("value").rlike(r"[^\x00-\x20]")).groupBy("path").agg(F.min_by("value", "_at").alias("value"))
    bare = F.regexp_replace("value", '"[^"]*"', "")
    counts = [
        F.struct((F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))).alias("n"), F.lit(-i).alias("i"), F.lit(d).alias("d"))
        for i, d in enumerate(DELIMITERS)
    ]
    is_json = F.col("value").startswith("{") & F.get_json_object("value", "$").isNotNull()
    return first.select("path", F.when(is_json, JSON).otherwise(F.array_max(F.array(*counts))["d"]).alias("format"))


def _json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A line that is no JSON object has null ``fields``."""
    fields = F.from_json(F.get("cells", F.lit(0)), "map<string,string>")
    return read_records(spark, paths, _NO_DELIMITER).select("path", (F.col("record_no") + 1).cast("int").alias("line_no"), fields.alias("fields"))


def read_flat_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path``, ``line_no`` (from 1, headers not counted) and ``fields``, raw text
    by column name, of every line. The driver holds one short row for each file,
    as it does for any scan."""
    groups = defaultdict(list)
    for path, kind in file_formats(spark, paths).collect() if paths else ():
        groups[kind].append(path)
    parts = [spark.createDataFrame([], LINES)]
    for kind, files in sorted(groups.items()):
        if kind == JSON:
            parts.append(_json_lines(spark, files))
        else:
            lines = scan_csv_folder(spark, files, kind)[1]
            parts.append(lines.select("path", "line_no", fields_of("names", "cells").alias("fields")))
    return reduce(DataFrame.unionByName, parts)
