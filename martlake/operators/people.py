"""One id per person, where regional files know the same customer under several ids.

Records are linked through keys they share, never by comparing pairs: an
e-mail address, or a postal area together with a name that has lost one
character. Linked records are then merged into persons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.quality import EMAIL_PLACEHOLDER
from martlake.session import materialize

AREA = 5  # leading characters of a postal code that two records of one person share
KEPT_AS_TEXT = 64  # longer keys are replaced by their digest before they are shuffled


def _short(key: Column) -> Column:
    return F.when(F.char_length(key) > KEPT_AS_TEXT, F.sha2(key, 256)).otherwise(key)


def _through_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Links from the smallest id of each key to every other id with that key: one per record, however common the key."""
    groups = rows.groupBy(*keys).agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a != last")
    return rows.join(groups.drop("last"), list(keys)).filter("a != id").select("a", F.col("id").alias("b"))


def close_names(names: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between rows (``id``, ``area``, ``name``) of an area whose names are at most one character apart.

    Two names differ by a replaced character exactly if they are equal once the
    character at the same place is gone from both; by an inserted one, if one
    name equals the other without a character. Names so close are connected by
    the links, though not always directly.
    """
    distinct = names.groupBy("area", "name").agg(F.min("id").alias("id"))
    at = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at")
    rest = F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    without = distinct.select("id", "area", "name", at).select("id", "area", "at", _short(rest).alias("rest"))
    whole = distinct.select(F.col("id").alias("a"), "area", _short(F.col("name")).alias("rest"))
    inserted = without.select("id", "area", "rest").distinct().join(whole, ["area", "rest"]).select("a", F.col("id").alias("b"))
    return reduce(DataFrame.unionByName, [
        _through_key(names, "area", "name"), _through_key(without, "area", "rest", "at"), inserted])


def merged(links: DataFrame) -> DataFrame:
    """``id`` and ``first``, the smallest id that it is linked to over any number of links, for every linked id.

    Each round hangs every id below its smallest neighbour, follows these
    chains to their ends, and goes on with the links between the ends, so long
    chains take few rounds.
    """
    links = materialize(links.filter("a != b").distinct())
    found = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("first", F.col("id"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                            .select("id", F.least("id", "b").alias("first")))
        moved = True
        while moved:
            next_up = above.select(F.col("id").alias("first"), F.col("first").alias("higher"))
            above = materialize(above.join(next_up, "first").select(
                "id", F.col("higher").alias("first"), (F.col("higher") != F.col("first")).alias("moved")))
            moved = not above.filter("moved").isEmpty()
            above = above.drop("moved")
        ends = above.select(F.col("id").alias("first"), F.col("first").alias("end"))
        found = materialize(found.join(ends, "first", "left").select("id", F.coalesce("end", "first").alias("first")))
        a, b = (above.select(F.col("id").alias(side), F.col("first").alias(f"{side}_end")) for side in ("a", "b"))
        links = materialize(links.join(a, "a").join(b, "b").select(
            F.col("a_end").alias("a"), F.col("b_end").alias("b")).filter("a != b").distinct())
    return found


def match_customers(customers: DataFrame) -> DataFrame:
    """Each ``customer_id`` with ``person_id``, the smallest id of the same person, and how many ids that person has.

    Two ids are one person if they share an e-mail address, ignoring case, or
    the first five characters of the postal code and a name that differs by at
    most one character, ignoring case and white space; and so is who is linked
    through others. Missing and empty values, and the placeholder for a missing
    e-mail, match nothing. Repeated rows and their order change nothing.
    """
    name = F.trim(F.regexp_replace(F.lower("customer_name"), r"\s+", " "))
    rows = materialize(customers.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("id"), F.lower(F.trim("customer_email")).alias("email"),
        F.substring("postal_code", 1, AREA).alias("area"), name.alias("name")).distinct())
    emails = rows.select("id", "email").filter((F.col("email") != "") & (F.col("email") != EMAIL_PLACEHOLDER)).distinct()
    names = rows.select("id", "area", "name").filter("area != '' AND name != ''").distinct()
    persons = merged(_through_key(emails, "email").unionByName(close_names(names)))
    known = rows.select("id").distinct().join(persons, "id", "left").select(
        F.col("id").alias("customer_id"), F.coalesce("first", "id").alias("person_id"))
    sizes = known.groupBy("person_id").agg(F.count("*").alias("known_ids"))
    return known.join(sizes, "person_id").select("customer_id", "person_id", "known_ids")
