"""Typing, validating and deduplicating landed lines.

Users lines keep ``name`` and ``email`` as raw text and parse
``date_of_birth``; a line missing any of the three is rejected. Transactions
lines parse ``id``, ``amount`` and ``transaction_date``; a line without a
user, an amount or a valid date is rejected, and so is a missing id in a
file whose header has an id column. Within one file, transactions lines that
repeat exactly collapse into one, and an id that still carries two different
value sets is a conflict that no load can apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.contracts import TRANSACTIONS, USERS, TableContract, conform, missing_values

USER_RAW_COLUMNS = ("name", "email", "date_of_birth", "user_id")
TXN_RAW_COLUMNS = ("id", "user_id", "amount", "transaction_date")
TXN_VALUES = ("user_id", "amount", "transaction_date")
_LINEAGE = ("file_id", "line_no", "seq", "batch_id", "file_name", "landed_at")


def conform_users(bound: DataFrame, contract: TableContract = USERS, also: tuple[str, ...] = ()) -> DataFrame:
    """Users lines typed for the dimension, with ``missing`` listing the
    required input columns that are NULL. The raw ``user_id`` is dropped:
    the key is derived from the email. Columns named in ``also`` stay."""
    keep = [c for c in (*_LINEAGE, *also) if c in bound.columns]
    typed = conform(bound, contract, keep=keep)
    return typed.withColumn("missing", missing_values(contract))


def valid_users(conformed: DataFrame) -> DataFrame:
    """Lines with every required value."""
    return conformed.filter(F.size("missing") == 0).drop("missing")


def conform_transactions(bound: DataFrame, contract: TableContract = TRANSACTIONS) -> DataFrame:
    """Transactions lines typed for the fact, with ``has_id_column`` and
    ``missing`` (``id`` only where the header has an id column, then
    ``user_id``, ``amount``, ``transaction_date``)."""
    return list_missing(type_transactions(bound, contract), contract)


def type_transactions(bound: DataFrame, contract: TableContract = TRANSACTIONS) -> DataFrame:
    """The first half of :func:`conform_transactions`: all but ``missing``."""
    keep = [c for c in _LINEAGE if c in bound.columns]
    has_id = F.array_contains(F.col("header_columns"), "id")
    return conform(bound.withColumn("has_id_column", has_id), contract, keep=[*keep, "has_id_column"])


def list_missing(typed: DataFrame, contract: TableContract = TRANSACTIONS) -> DataFrame:
    """The second half: ``missing``, from the typed values."""
    return typed.withColumn("missing", missing_values(contract, {"id": F.col("has_id_column")}))


def complete_transactions(conformed: DataFrame) -> DataFrame:
    """Lines with a user, an amount and a valid date; a NULL id is kept."""
    cond = F.lit(True)
    for c in TXN_VALUES:
        cond = cond & F.col(c).isNotNull()
    return conformed.filter(cond)


def collapse_repeats(complete: DataFrame) -> DataFrame:
    """One row per file and distinct (id, user_id, amount, transaction_date);
    NULL ids compare equal. ``n_lines`` counts the collapsed lines and
    ``first_line`` is their smallest line number. Partial aggregation folds
    repeats before the shuffle."""
    carry = [c for c in ("seq", "landed_at") if c in complete.columns]
    return complete.groupBy("file_id", *carry, "id", *TXN_VALUES).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line")
    )


def conflicting_ids(rows: DataFrame, per: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """(``per``, id) pairs whose non-null id carries two or more distinct
    value sets, with ``n_versions``."""
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy(*per, "id")
        .agg(F.countDistinct(*TXN_VALUES).alias("n_versions"))
        .filter(F.col("n_versions") >= 2)
    )


def value_sets(conformed: DataFrame) -> DataFrame:
    """Per file and id, over lines with every value: the smallest value set, and
    ``agreed``, whether it is the only one. Min and max combine map-side, so
    repeats cost nothing to shuffle. Both :func:`transaction_rejects` and
    :func:`loadable_transactions` need this; a load that calls both computes it once."""
    full = complete_transactions(conformed).filter(F.col("id").isNotNull())
    carry = [c for c in ("seq", "batch_id", "landed_at") if c in conformed.columns]
    values = F.struct(*TXN_VALUES)
    # The id comes first because rows are sorted by these keys, and it tells most apart.
    sets = full.groupBy("id", "file_id", *carry).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return sets.select("file_id", *carry, "id", "_lo.*", (F.col("_lo") == F.col("_hi")).alias("agreed"))


def conflicts(conformed: DataFrame) -> DataFrame:
    """The pairs of file and id that :func:`value_sets` finds in disagreement, for
    loads that need no more of it. Value sets are told apart by 128 bits of hashes,
    since numbers, unlike rows, are aggregated without sorting."""
    full = complete_transactions(conformed).filter(F.col("id").isNotNull())
    hashes = {"_a": F.xxhash64(*TXN_VALUES), "_b": F.xxhash64(*reversed(TXN_VALUES))}
    ends = [end(h).alias(f"{name}{h}") for h in hashes for name, end in (("min", F.min), ("max", F.max))]
    found = full.select("file_id", "id", *[c.alias(h) for h, c in hashes.items()]).groupBy("file_id", "id").agg(*ends)
    return found.filter("min_a <> max_a or min_b <> max_b").select("file_id", "id", F.lit(False).alias("agreed"))


def transaction_rejects(conformed: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Lines that cannot be loaded, with ``reasons`` in the order id,
    user_id, amount, transaction_date, duplicate_id. ``duplicate_id`` marks
    every line of an id that, counting only lines with no other reason,
    carries two or more value sets within its file."""
    sets = value_sets(conformed) if sets is None else sets
    dup = sets.filter(~F.col("agreed")).select("file_id", "id").distinct().withColumn("_dup", F.lit(True))
    # Lines without an id, maybe a whole file's, need no join.
    flagged = conformed.filter(F.col("id").isNotNull()).join(dup, ["file_id", "id"], "left").unionByName(
        conformed.filter(F.col("id").isNull()).withColumn("_dup", F.lit(None).cast("boolean"))
    )
    reasons = F.when(
        F.col("_dup"), F.array_append(F.col("missing"), F.lit("duplicate_id"))
    ).otherwise(F.col("missing"))
    return (
        flagged.withColumn("reasons", reasons)
        .filter(F.size("reasons") > 0)
        .drop("_dup", "missing")
    )


def loadable_transactions(conformed: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """At most one line per file and id, ready to apply: lines with every
    value (id included), exact repeats collapsed, and ids that still carry
    two value sets in a file dropped. One aggregation."""
    sets = value_sets(conformed) if sets is None else sets
    return sets.filter("agreed").drop("agreed")


def first_line_per_email(valid: DataFrame) -> DataFrame:
    """One line per file and email: the one with the smallest line number,
    and ``n_lines`` valid lines of that email in that file. Emails compare
    exactly."""
    carry = [c for c in ("seq", "batch_id", "landed_at", "step", "as_of") if c in valid.columns]
    first = F.min(F.struct("line_no", "name", "date_of_birth")).alias("_first")
    return (
        valid.groupBy("file_id", *carry, "email")
        .agg(first, F.count(F.lit(1)).alias("n_lines"))
        .select("file_id", *carry, "email", "_first.*", "n_lines")
    )


def latest_line_per_email(valid: DataFrame) -> DataFrame:
    """One line per email over all files: from the latest file by
    (landed_at, file_id), then the smallest line number."""
    order = F.struct("landed_at", "file_id", (-F.col("line_no")).alias("_neg_line"))
    pick = F.max_by(F.struct("file_id", "line_no", "name", "date_of_birth"), order)
    return valid.groupBy("email").agg(pick.alias("_l")).select("email", "_l.*")
