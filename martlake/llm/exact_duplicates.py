"""Exact deduplication of long texts by comparing short lists of chunk identifiers.

Texts are cut where their content says so, hence equal texts are cut alike.
Each distinct chunk crosses the network once, to have its identifier verified;
after that only identifiers move. Everything runs as native column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import stored, without

# A chunk ends with the first sentence that ends after its least length, or at its greatest length.
CHUNK = r"(?s).{1500,12000}?[.!?] |.{1,12000}"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_of(chunk: Column) -> Column:
    """The identifier of a chunk, short beside the chunk itself."""
    return F.unhex(F.sha2(chunk, 256))


def with_recipes(texts: DataFrame, digest: Callable[[Column], Column] = digest_of) -> DataFrame:
    """``texts`` with ``recipe``, the ordered identifiers of the chunks of ``text``, in place of ``text``.

    Identifiers are verified: if two different chunks have the same digest,
    each of them is identified by its own bytes instead.
    """
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    distinct = texts.select(F.explode(chunks).alias("chunk")).distinct()
    clashing = stored(distinct.select(digest(F.col("chunk")).alias("digest")).groupBy("digest").count()
                      .filter("count > 1").select("digest"))
    if clashing.isEmpty():
        return texts.withColumn("recipe", F.transform(chunks, digest)).drop("text")
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    parts = (rows.select("row", F.posexplode(chunks).alias("at", "chunk")).withColumn("digest", digest(F.col("chunk")))
             .join(clashing.withColumn("clash", F.lit(True)), "digest", "left")
             .withColumn("id", F.when(F.col("clash"), F.col("chunk").cast("binary")).otherwise(F.col("digest"))))
    recipes = parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "id")))["id"].alias("recipe"))
    return (rows.drop("text").join(recipes, "row", "left").drop("row")
            .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<binary>"))))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = digest_of) -> DataFrame:
    """For each document, which document of equal text stays, and how many there are.

    Texts are equal if they differ at most in the length and kind of white
    space runs; null counts as empty. The smallest ``doc_id`` stays. Of rows
    that repeat a ``doc_id``, all are marked as kept. Other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    listed = with_recipes(texts.withColumn("text_sha256", F.sha2("text", 256)), digest)
    # Only groups of several rows are looked up. They are stored first, so that
    # the lookup is a join between two plain exchanges, which splits a huge group.
    groups = stored(listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .filter("group_size > 1"))
    return listed.join(groups, "recipe", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The smallest ``doc_id`` stays. Rows that repeat a ``doc_id`` or have none
    are rows like any other; a null text is empty.
    """
    return without(docs, lambda texts: find_copies(texts).filter(~F.col("kept")).select("doc_id"))
