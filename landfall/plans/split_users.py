"""Finding people whom the warehouse keeps as several users.

Users are told apart by the exact text of their email, so a new address or
another way to write it makes a second user of the same person.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import email_hash_key
from landfall.operators.components import components
from landfall.sources.tables import stored


def split_users(people: DataFrame) -> DataFrame:
    """The users of each person who has several, for review.

    ``people`` has any number of rows for an ``email``, with the ``name`` and
    ``date_of_birth`` once given for it. Two users are one person if their
    emails differ only in outer spaces and the case of A to Z, or if they share
    a name and date of birth, also through other users. ``person_id`` is the
    smallest ``user_id``. Each user is linked to one other user for each thing
    they share, never to all of them.
    """
    known = people.where("email is not null").withColumn("user_id", email_hash_key(F.col("email")))
    written = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    person = F.when(F.col("name").isNotNull() & F.col("date_of_birth").isNotNull(), F.concat_ws(" ", "date_of_birth", "name"))
    key = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    keys = F.array(key("email", written), key("person", person))
    shared = stored(known.select("user_id", F.inline(keys)).where("value is not null").distinct())
    firsts = stored(
        shared.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    links = shared.join(firsts, ["kind", "value"]).select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = components(links).select(F.col("id").alias("user_id"), F.col("label").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("n_users"))
    emails = known.select("user_id", "email").distinct()
    return emails.join(found.join(sizes, "person_id"), "user_id").select("user_id", "email", "person_id", "n_users")
