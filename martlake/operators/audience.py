"""Who buys: distinct customers and orders from stored summaries, and how long customers won in a month stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum

PRECISION = 14  # log2 of a sketch's registers: a standard error of 0.8% in at most 16 KB
ALL_REGIONS = 0


def month_number(month: str | Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' label."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_label(number: str | Column) -> Column:
    """The 'yyyy-MM' label of a number of months since year 0."""
    number = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def activity_summaries(sales: DataFrame) -> DataFrame:
    """One row per month and region with mergeable sketches of its customers and its orders.

    A sketch has a fixed size whatever the month's sales. Sketches of any
    months and regions can be merged, and an id found in several counts once.
    """
    # Ids enter as hashes, since sketches leave out empty text.
    return sales.groupBy("year_month", "region_key").agg(*[
        F.hll_sketch_agg(F.xxhash64(key), PRECISION).alias(name)
        for key, name in (("customer_id", "customers"), ("order_id", "orders"))])


def active_customers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Distinct customers and orders over the ``months`` calendar months that end with each month, per region.

    Region 0 is all regions together. Every region has a row in every month
    that has sales anywhere; without sales in the whole span its counts are 0.
    """
    grid = (summaries.agg(F.collect_set("year_month").alias("m"), F.array_append(F.collect_set("region_key"), ALL_REGIONS).alias("r"))
            .select(F.explode("m").alias("year_month"), "r").select("year_month", F.explode("r").alias("region_key")))
    later = F.explode(F.sequence(month_number("year_month"), month_number("year_month") + months - 1)).alias("month")
    reach = summaries.select(later, "region_key", "customers", "orders").select(
        month_label("month").alias("year_month"), F.explode(F.array("region_key", F.lit(ALL_REGIONS))).alias("region_key"),
        "customers", "orders")
    counts = reach.groupBy("year_month", "region_key").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ("customers", "orders")])
    return grid.join(counts, ["year_month", "region_key"], "left").fillna(0, ["customers", "orders"])


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month in which customers first bought and each month since: how many bought again, and their sales.

    Months in which none of them bought have a row too, up to the last month of ``sales``.
    """
    bought = sales.groupBy("customer_id", month_number("year_month").alias("month")).agg(exact_sum("sales_amount").alias("sales"))
    won = bought.groupBy("customer_id").agg(F.min("month").alias("won"))
    active = bought.join(won, "customer_id").groupBy("won", "month").agg(
        F.count("*").alias("active_customers"), exact_sum("sales").alias("total_sales"))
    cohorts = active.groupBy("won").agg(
        F.max(F.when(F.col("won") == F.col("month"), F.col("active_customers"))).alias("cohort_size"), F.max("month").alias("last"))
    last = F.max("last").over(Window.partitionBy())  # one row per month, however many customers
    rows = cohorts.withColumn("last", last).select("won", "cohort_size", F.explode(F.sequence("won", "last")).alias("month"))
    kept = F.coalesce("active_customers", F.lit(0).cast("long"))
    return rows.join(active, ["won", "month"], "left").select(
        month_label("won").alias("cohort"), (F.col("month") - F.col("won")).alias("months_since"), "cohort_size",
        kept.alias("active_customers"), (kept / F.col("cohort_size")).alias("retention"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"))
