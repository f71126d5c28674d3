"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after every run of white space has
become one space. Documents are grouped by length first, then by a hash of
their first characters, and only groups that still hold several documents
have their full contents read and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import settled
from landfall.llm.text_arrays import documents
from landfall.sources.tables import read_table

PREFIX_CHARS = 128


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def shared_length(sizes: DataFrame) -> DataFrame:
    """The rows whose text is as long as another one.

    The lengths that one text alone has are sent to all tasks, so no row moves
    by its length. Texts of so many different lengths take at least half the
    square of their number in characters: 100 TB hold at most 14 million.
    """
    alone = sizes.groupBy("length").count().where("count = 1").select("length")
    return sizes.join(F.broadcast(alone), "length", "left_anti")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Each document that has a copy: ``doc_id``, ``keep_id``, ``group_size``.

    ``keep_id`` is the smallest id of the group. Null texts equal empty ones.
    Documents without a copy have no row here.
    """
    texts = documents(docs).select("doc_id", normalised("text").alias("text"))
    sizes = settled(
        texts.select(
            "doc_id",
            F.length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
        )
    )
    alike = shared_length(sizes)
    # Both tables of keys are settled before their joins: Spark can then split a
    # key that very many copies share over several tasks.
    several = settled(alike.groupBy("length", "prefix").count().where("count > 1").drop("count"))
    left = alike.join(several, ["length", "prefix"], "left_semi").select("doc_id").distinct()
    hashed = settled(texts.join(left, "doc_id", "left_semi").select("doc_id", F.sha2("text", 256).alias("full")))
    groups = hashed.groupBy("full").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return hashed.join(settled(groups.where("group_size > 1")), "full").select("doc_id", "keep_id", "group_size")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their later copies, with all columns."""
    dropped = copy_groups(docs).where("doc_id <> keep_id").select(F.col("doc_id").alias("_dropped"))
    return docs.where("doc_id is not null").join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: the copy that stays, and a digest of the text.

    A row that repeats a ``doc_id`` is taken for the same document.
    """
    docs = read_table(spark, folder, "documents")
    rows = documents(docs).select("doc_id", F.sha2(normalised("text"), 256).alias("text_sha256"))
    groups = copy_groups(docs).dropDuplicates(["doc_id"])
    return rows.join(groups, "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       min(doc_id) OVER same = doc_id AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
