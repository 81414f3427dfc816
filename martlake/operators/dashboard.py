"""Dashboard measures over a region and segment slice of the gold facts.

Filters are ordinary predicates on the fact rows, so they run before any
aggregation (and reach the scan when the facts are stored). Amounts are
rounded to two decimals and percentages to one, halves up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.numeric import exact_sum, round_half_up
from martlake.functions.vocab import region_name_of_key
from martlake.session import materialize


@dataclass(frozen=True)
class SliceFilter:
    """The dashboard's region and segment choices.

    A region filter applies only when 1 to ``max_regions`` names are chosen,
    a segment filter only when 1 to ``max_segments`` are; more (or none)
    means "all". Segments never filter returns.
    """

    regions: tuple[str, ...] = ()
    segments: tuple[str, ...] = ()
    max_regions: int = 4
    max_segments: int = 2

    @property
    def region_active(self) -> bool:
        return 1 <= len(self.regions) <= self.max_regions

    @property
    def segment_active(self) -> bool:
        return 1 <= len(self.segments) <= self.max_segments

    def by_region(self, df: DataFrame, col: str = "region_name") -> DataFrame:
        return df.filter(F.col(col).isin(list(self.regions))) if self.region_active else df

    def by_segment(self, df: DataFrame, col: str = "customer_segment") -> DataFrame:
        return df.filter(F.col(col).isin(list(self.segments))) if self.segment_active else df


def _filter(regions: Sequence[str] = (), segments: Sequence[str] = ()) -> SliceFilter:
    return SliceFilter(tuple(regions), tuple(segments))


def _sum0(c: str):
    return F.coalesce(exact_sum(c), F.lit(0.0))


def with_region_name(df: DataFrame) -> DataFrame:
    """Add the region dimension's name for each region key (``Other`` for unknown regions)."""
    return df.withColumn("region_name", region_name_of_key("region_key"))


def slice_mart(fact_sales: DataFrame, regions: Sequence[str] = (), segments: Sequence[str] = ()) -> DataFrame:
    """Sales facts with their region name, filtered by the chosen regions and segments."""
    f = _filter(regions, segments)
    rows = with_region_name(fact_sales).select(
        "order_id", "customer_id", "customer_segment", "product_id", "vendor_id", "region_key", "region_name",
        "year_month", "sales_amount", "quantity", "profit")
    return f.by_segment(f.by_region(rows))


def slice_returns(fact_return: DataFrame, regions: Sequence[str] = ()) -> DataFrame:
    """Return facts with their region name, filtered by the chosen regions only."""
    return _filter(regions).by_region(with_region_name(fact_return))


def slice_customers(dim_customer: DataFrame, regions: Sequence[str] = (), segments: Sequence[str] = ()) -> DataFrame:
    f = _filter(regions, segments)
    return f.by_segment(f.by_region(dim_customer))


def headline_kpis(sliced: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders, quantity (truncated to an integer) and margin %."""
    g = sliced.agg(
        _sum0("sales_amount").alias("total_revenue"),
        _sum0("profit").alias("total_profit"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        _sum0("quantity").alias("_qty"),
    )
    return g.select(
        "total_revenue", "total_profit", "total_orders",
        F.col("_qty").try_cast("bigint").alias("total_quantity"),
        F.when(F.col("total_revenue") > 0,
               round_half_up(F.lit(100.0) * F.col("total_profit") / F.col("total_revenue"), 1))
        .otherwise(F.lit(0.0)).alias("profit_margin_pct"),
    )


def revenue_by_region(sliced: DataFrame) -> DataFrame:
    """Revenue and profit per region, descending, marking the strongest and weakest region."""
    g = sliced.groupBy("region_name").agg(_sum0("sales_amount").alias("_rev"), _sum0("profit").alias("_profit"))
    g = g.select("region_name", round_half_up("_rev", 2).alias("revenue"),
                 round_half_up("_profit", 2).alias("profit"), "_rev")
    total = F.sum("_rev").over(Window.partitionBy())
    strongest = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("region_name").asc_nulls_last()))
    weakest = F.row_number().over(Window.orderBy(F.col("revenue").asc(), F.col("region_name").asc_nulls_last()))
    return g.select(
        "region_name", "revenue", "profit",
        ((total > 0) & (strongest == 1)).alias("is_strongest"),
        ((total > 0) & (weakest == 1)).alias("is_weakest"),
    ).orderBy(F.col("revenue").desc(), F.col("region_name").asc_nulls_last())


def customer_segment_counts(customers: DataFrame) -> DataFrame:
    """Customer dimension rows per non-NULL segment."""
    return (customers.filter(F.col("customer_segment").isNotNull())
            .groupBy("customer_segment").agg(F.count(F.lit(1)).cast("bigint").alias("cnt")))


def monthly_trend(sliced: DataFrame) -> DataFrame:
    """Sales, profit and distinct orders per month, ascending."""
    per_order = (sliced.filter(F.col("year_month").isNotNull())
                 .groupBy("year_month", "order_id")
                 .agg(exact_sum("sales_amount").alias("s"),
                      exact_sum("profit").alias("p")))
    g = per_order.groupBy("year_month").agg(
        F.coalesce(exact_sum("s"), F.lit(0.0)).alias("s"),
        F.coalesce(exact_sum("p"), F.lit(0.0)).alias("p"),
        F.count("order_id").cast("bigint").alias("order_count"),
    )
    return g.select("year_month", round_half_up("s", 2).alias("total_sales"),
                    round_half_up("p", 2).alias("total_profit"), "order_count").orderBy("year_month")


def top_return_reasons(returns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent exact return reasons with their refund totals."""
    g = (returns.filter(F.col("return_reason").isNotNull()).groupBy("return_reason")
         .agg(F.count(F.lit(1)).cast("bigint").alias("return_count"), _sum0("refund_amount").alias("_r")))
    return (g.select("return_reason", "return_count", round_half_up("_r", 2).alias("refund_total"))
            .orderBy(F.col("return_count").desc(), F.col("return_reason").asc()).limit(n))


def return_status_breakdown(returns: DataFrame) -> DataFrame:
    """Refund total, return count and distinct orders per return status, by refund total descending."""
    per_order = (returns.filter(F.col("return_status").isNotNull())
                 .groupBy("return_status", "order_id")
                 .agg(F.count(F.lit(1)).alias("c"), exact_sum("refund_amount").alias("r")))
    g = per_order.groupBy("return_status").agg(
        F.coalesce(exact_sum("r"), F.lit(0.0)).alias("_r"),
        F.sum("c").cast("bigint").alias("return_count"),
        F.count("order_id").cast("bigint").alias("distinct_orders"),
    )
    return (g.select("return_status", round_half_up("_r", 2).alias("refund_total"), "return_count",
                     "distinct_orders")
            .orderBy(F.col("refund_total").desc(), F.col("return_status").asc()))


def return_alerts(summary: DataFrame, returns: DataFrame, min_returns: int = 5) -> DataFrame:
    """Customers with at least ``min_returns`` returns, and returns still pending, in one row."""
    hi = summary.select(F.when(F.col("return_count") >= min_returns, 1).otherwise(0).alias("h"),
                        F.lit(0).alias("p"))
    pend = returns.select(F.lit(0).alias("h"), F.when(F.col("return_status") == "Pending", 1).otherwise(0).alias("p"))
    return hi.unionByName(pend).agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("high_risk_customers"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("pending_returns"),
    )


def top_returners(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer-region rows with the most returns, with rounded refund totals and averages."""
    return (summary.orderBy(F.col("return_count").desc(), F.col("customer_id").asc(), F.col("region_key").asc())
            .limit(n)
            .select("customer_id", "region_key", "region_name", "return_count",
                    round_half_up("total_refund_amount", 2).alias("total_refund_amount"),
                    round_half_up("avg_refund_amount", 2).alias("avg_refund_amount")))


def vendor_performance(sliced: DataFrame, vendors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendor names with the highest sales, with their profit margin % of the rounded sales.

    Sales are summed per vendor id before meeting the vendor list, so the join
    is between two small tables and a vendor listed twice still doubles its rows.
    """
    per_vendor = sliced.groupBy("vendor_id").agg(
        exact_sum("sales_amount").alias("s"),
        exact_sum(F.coalesce(F.col("profit"), F.lit(0.0))).alias("p"),
    )
    named = per_vendor.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "inner")
    g = named.groupBy("vendor_name").agg(exact_sum("s").alias("s"), exact_sum("p").alias("p"))
    gross = round_half_up(F.coalesce(F.col("s"), F.lit(0.0)), 2)
    return (g.select(
        "vendor_name",
        gross.alias("vendor_gross_sales"),
        F.when(gross != 0, round_half_up(F.lit(100.0) * F.coalesce(F.col("p"), F.lit(0.0)) / gross, 1))
        .otherwise(F.lit(0.0)).alias("profit_margin_pct"),
    ).orderBy(F.col("vendor_gross_sales").desc_nulls_last(), F.col("vendor_name").asc()).limit(n))


def margin_by_segment(sliced: DataFrame) -> DataFrame:
    """Revenue, profit and margin % per non-NULL customer segment, by revenue descending."""
    g = (sliced.filter(F.col("customer_segment").isNotNull()).groupBy("customer_segment")
         .agg(_sum0("sales_amount").alias("_rev"), _sum0("profit").alias("_p")))
    return g.select(
        "customer_segment",
        round_half_up("_rev", 2).alias("revenue"),
        round_half_up("_p", 2).alias("profit"),
        F.when(F.col("_rev") > 0, round_half_up(F.lit(100.0) * F.col("_p") / F.col("_rev"), 1))
        .otherwise(F.lit(0.0)).alias("profit_margin_pct"),
    ).orderBy(F.col("revenue").desc(), F.col("customer_segment").asc())


def all_measures(fact_sales: DataFrame, fact_return: DataFrame, customers: DataFrame, summary: DataFrame,
                 vendors: DataFrame, regions: Sequence[str] = (), segments: Sequence[str] = ()) -> DataFrame:
    """Every dashboard section for the chosen regions and segments, one row per result row and measure.

    ``item`` is the row's key (parts joined by ``|``, empty for sections of one
    row). The two slices are stored once and shared by their sections.
    """
    sales = materialize(slice_mart(fact_sales, regions, segments))
    returns = materialize(slice_returns(fact_return, regions))
    returners = _filter(regions).by_region(summary)
    sections = {
        "headline_kpis": (headline_kpis(sales), ()),
        "revenue_by_region": (revenue_by_region(sales), ("region_name",)),
        "customer_segment_counts": (customer_segment_counts(slice_customers(customers, regions, segments)),
                                    ("customer_segment",)),
        "monthly_trend": (monthly_trend(sales), ("year_month",)),
        "top_return_reasons": (top_return_reasons(returns), ("return_reason",)),
        "return_status_breakdown": (return_status_breakdown(returns), ("return_status",)),
        "return_alerts": (return_alerts(returners, returns), ()),
        "top_returners": (top_returners(returners), ("customer_id", "region_key")),
        "vendor_performance": (vendor_performance(sales, vendors), ("vendor_name",)),
    }
    return reduce(DataFrame.unionByName, (_measures(name, df, keys) for name, (df, keys) in sections.items()))


def _measures(section: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return df.select(F.lit(section).alias("section"), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("item"),
                     F.inline(values))
