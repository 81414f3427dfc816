"""Gold marts: monthly revenue, customer returns, vendor return rates and product-region revenue.

Distinct order counts are computed in two aggregation steps: first per
grouping key and order (a well-spread shuffle key that also pre-sums the
lines of each order), then per grouping key. This avoids the row expansion
of a mixed distinct/non-distinct aggregate and keeps the sums exact.
Region names come from the same key mapping the region dimension uses, so no
dimension join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum, safe_ratio
from martlake.functions.vocab import region_name_of_key

MEASURES = (("sales_amount", "total_sales"), ("profit", "total_profit"), ("quantity", "total_quantity"))


def revenue_rollup(sales: DataFrame, keys: Sequence[str], tasks: int = 0) -> DataFrame:
    """Sums of sales, profit and quantity (NULL when all NULL) and distinct orders per ``keys``.

    ``tasks`` is the number of tasks that share the groups, for keys with nearly
    as many groups as orders; 0 leaves it to the session's settings.
    """
    per_order = sales.groupBy(*keys, "order_id").agg(
        *[exact_sum(src).alias(dst) for src, dst in MEASURES]
    )
    # Only the number of orders is needed from here on, so their ids are not shuffled.
    per_order = per_order.select(*keys, F.col("order_id").isNotNull().alias("_ordered"), *[dst for _, dst in MEASURES])
    if tasks:
        per_order = per_order.repartition(tasks, *keys)
    return per_order.groupBy(*keys).agg(
        *[exact_sum(dst).alias(dst) for _, dst in MEASURES],
        F.count_if("_ordered").cast("bigint").alias("order_count"),
    )


def monthly_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Per year_month and customer region: sales, profit, distinct orders and quantity."""
    r = revenue_rollup(sales, ("year_month", "region_key"))
    return r.select("year_month", "region_key", region_name_of_key("region_key").alias("region_name"),
                    "total_sales", "total_profit", "order_count", "total_quantity")


def product_region_monthly(sales: DataFrame, tasks: int = 0) -> DataFrame:
    """Per year_month, customer region and product: the measures of the monthly revenue mart."""
    r = revenue_rollup(sales, ("year_month", "region_key", "product_id"), tasks)
    return r.select("year_month", "region_key", "product_id",
                    region_name_of_key("region_key").alias("region_name"),
                    "total_sales", "total_profit", "order_count", "total_quantity")


def customer_return_summary(returns: DataFrame) -> DataFrame:
    """Per customer and region: number of returns, total and mean refund (NULLs skipped)."""
    g = returns.groupBy("customer_id", "region_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("return_count"),
        exact_sum("refund_amount").alias("_refund_sum"),
        F.count("refund_amount").alias("_refund_n"),
    )
    return g.select(
        "customer_id", "region_key", region_name_of_key("region_key").alias("region_name"),
        "return_count",
        F.col("_refund_sum").alias("total_refund_amount"),
        F.when(F.col("_refund_n") > 0, F.col("_refund_sum") / F.col("_refund_n"))
        .alias("avg_refund_amount"),
    )


def vendor_return_rate(sales: DataFrame, returns: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor with sales: gross sales, refunds on its orders (any status) and their ratio.

    Both sides are aggregated to one row per vendor id before they meet, so the
    joins are between tables with one row per vendor and never fan out.
    """
    gross = sales.groupBy("vendor_id").agg(
        exact_sum("sales_amount").alias("vendor_gross_sales"))
    refunds = returns.groupBy("vendor_id").agg(exact_sum("refund_amount").alias("_refunds"))
    names = vendors.select("vendor_id", "vendor_name")
    j = gross.join(refunds, "vendor_id", "left").join(names, "vendor_id", "left")
    refunds_or_zero = F.coalesce(F.col("_refunds"), F.lit(0.0))
    return j.select(
        "vendor_id", "vendor_name", "vendor_gross_sales",
        refunds_or_zero.alias("vendor_refunds"),
        safe_ratio(refunds_or_zero, F.col("vendor_gross_sales")).alias("refund_to_sales_ratio"),
    )
