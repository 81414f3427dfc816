"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize

PART = 200  # products of a basket that are paired with one another at once


def _pairs(left: Column, right: Column) -> Column:
    """Every product of one list with every later one of another, as structs of ``a`` and ``b``."""
    return F.explode(F.flatten(F.transform(left, lambda x: F.transform(
        F.filter(right, lambda y: x < y), lambda y: F.struct(x.alias("a"), y.alias("b"))))))


def shared_baskets(items: DataFrame, part: int = PART) -> DataFrame:
    """For each two products ``a`` < ``b`` that share a basket, the number of baskets holding both.

    ``items`` has one row per ``order_id`` and ``product_id``. A basket is dealt
    into parts of about ``part`` products, and each two parts meet in a row of
    their own, so a huge basket is no larger a piece of work than others. Pairs
    are counted before they are shuffled, so a popular product fills no task.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("size") / part))
    huge = items.groupBy("order_id").agg(F.count("*").alias("size")).filter(F.col("size") > part)
    dealt = (items.join(huge.select("order_id", parts.alias("parts")), "order_id", "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("product_id"), F.col("parts")), F.lit(0)))
             .groupBy("order_id", "part").agg(F.collect_list("product_id").alias("products"), F.max("parts").alias("parts")))
    within = dealt.filter(F.size("products") > 1).select(_pairs(F.col("products"), F.col("products")).alias("pair"))
    split = dealt.filter(F.col("parts").isNotNull())
    across = split.alias("x").join(split.alias("y"), "order_id").filter("x.part != y.part").select(
        _pairs(F.col("x.products"), F.col("y.products")).alias("pair"))
    return within.unionByName(across).groupBy("pair.a", "pair.b").agg(F.count("*").alias("orders_together"))


def products_bought_together(lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` companions of each product: those that share most of its baskets.

    Equal numbers go to the companion in fewer baskets, then to the smaller id.
    ``confidence`` is the share of the product's baskets that hold the companion,
    ``lift`` how many times that exceeds the companion's share of all baskets.
    Lines without an order or a product are left out; repeated lines count once.
    """
    items = materialize(lines.select("order_id", "product_id").dropna().distinct())
    baskets = items.select(F.count_distinct("order_id")).first()[0]
    sizes = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pairs = shared_baskets(items)
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "orders_together").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_baskets", "companion_id")
    best = (both.join(sizes.select(F.col("product_id").alias("companion_id"), F.col("baskets").alias("companion_baskets")),
                      "companion_id")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    confidence = F.col("orders_together") / F.col("baskets")
    return best.join(sizes, "product_id").select(
        "product_id", "rank", "companion_id", "orders_together", confidence.alias("confidence"),
        (confidence / (F.col("companion_baskets") / F.lit(baskets))).alias("lift"))
