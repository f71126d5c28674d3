"""Mix sources to target weights.

Each source gets a budget of words. Its documents are put in a random but
repeatable order, their sizes are summed in that order over the cluster, and
the source is cut exactly where its budget ends. A source whose budget
exceeds its size is passed several times, at most ``MAX_EPOCHS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import running_total, settled
from landfall.sources.tables import read_table

MAX_EPOCHS = 3


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The targets sum up to the sources' total size and follow the weights,
    but stop at ``MAX_EPOCHS`` times a source's size; what exceeds that is
    shared again among the others by weight. In order of size over weight,
    the sources that stop come first, so running sums find the final share
    of one weight unit without repeated rounds.
    """
    sources = settled(sources.withColumn("_cap", MAX_EPOCHS * F.col("source_size")))
    total, weights = sources.where("source_size > 0").agg(F.sum("source_size"), F.sum("weight")).first()
    filled = sources.where("source_size > 0").withColumn("_ratio", F.col("_cap") / F.col("weight"))
    filled = running_total(filled, ["_ratio", "source_no"], "_cap", "_caps_before")
    filled = running_total(filled, ["_ratio", "source_no"], "weight", "_weights_before")
    unit = (F.lit(total) - F.col("_caps_before")) / (F.lit(weights) - F.col("_weights_before"))
    share = filled.select(unit.alias("unit"), "_ratio").where("unit <= _ratio").agg(F.max("unit")).first()[0]
    return sources.withColumn(
        "target", F.least(F.col("_cap").cast("double"), F.lit(share or 0.0) * F.col("weight"))
    ).drop("_cap")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document: ``taken``, repeats counted.

    Sources weigh 1, 2, 3, 1, 2, 3 and so on in code-point order, a null
    source last. Also returns ``size``, ``source_size`` and ``target``. The
    document at a source's cut gives only the words that are still missing.
    Empty documents and sources of empty documents give none.
    """
    sized = settled(
        docs.where("doc_id is not null").select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce("source", F.lit("")).alias("source"),
            F.col("source").isNull().alias("unnamed"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = sized.groupBy("unnamed", "source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    sources = running_total(sources, ["unnamed", "source"], "one", "source_no")
    sources = settled(running_total(sources, ["source_no"], "source_size", "words_before"))
    targets = source_targets(sources.withColumn("weight", F.col("source_no") % 3 + 1))
    keyed = sized.join(targets, ["unnamed", "source"]).withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    ordered = running_total(keyed, ["source_no", "key", "doc_id"], "size", "before")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size") - (F.col("before") - F.col("words_before"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return ordered.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as the mix passes it, texts whole.

    All columns stay as they are. The document at a source's cut is kept
    whole, so a source exceeds its budget by less than one document.
    """
    copies = mix(docs, seed).where("taken > 0").groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).alias("n"))
    copies = copies.select(F.col("doc_id").alias("_doc"), F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_doc")).drop("_doc", "_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix(read_table(spark, folder, "documents"))
