"""What became of each raw order line on its way to the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import nan_to_null

EXACT = "decimal(38,9)"


def order_outcomes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order id: ``outcome`` of its lines, and ``matches``, the fact rows that each of them gives.

    Both frames hold accepted and rejected rows, told apart by ``failure_reasons``.
    """
    accepted = F.col("failure_reasons") == ""
    known = customers.groupBy("customer_id").agg(F.count_if(accepted).alias("customers"))
    per_order = (orders.select("order_id", "customer_id", accepted.alias("accepted")).join(known, "customer_id", "left")
                 .groupBy("order_id").agg(
                     F.max("accepted").alias("accepted"),
                     F.coalesce(F.sum(F.when(F.col("accepted"), F.col("customers"))), F.lit(0)).alias("matches"),
                     F.coalesce(F.bool_or(F.when(F.col("accepted"), F.col("customers") == 0)), F.lit(False)).alias("rejected")))
    outcome = (F.when(~F.col("accepted"), "order_rejected").when(F.col("matches") > 0, "reported")
               .when(F.col("rejected"), "customer_rejected").otherwise("customer_missing"))
    return per_order.select("order_id", outcome.alias("outcome"), "matches")


def revenue_leakage(transactions: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and sales per landed file and outcome, with the fact rows and sales that they give.

    The frames are the harmonised rows of the three feeds, accepted and
    rejected. Lines are added up per order and file before they meet the
    orders, so an order with very many lines fills no task. Sales are NULL and
    NaN counted as nothing; fact figures exceed those of the lines where an
    order or a customer was sent repeatedly.
    """
    accepted = F.col("failure_reasons") == ""
    sales = nan_to_null("sales_amount").try_cast(EXACT)
    lines = transactions.groupBy("_source_file_path", F.when(accepted, F.col("order_id")).alias("order_id"),
                                 accepted.alias("accepted")).agg(F.count("*").alias("lines"), F.sum(sales).alias("sales"))
    matches = F.coalesce("matches", F.lit(0))
    traced = lines.join(order_outcomes(orders, customers), "order_id", "left").select(
        "_source_file_path", "lines", "sales", matches.alias("matches"),
        F.when(~F.col("accepted"), "line_rejected").otherwise(F.coalesce("outcome", F.lit("order_missing"))).alias("outcome"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))

    return traced.groupBy("_source_file_path", "outcome").agg(
        F.sum("lines").alias("lines"), total(F.col("sales")).alias("sales_amount"),
        F.sum(F.col("lines") * F.col("matches")).alias("fact_rows"),
        total((F.col("sales") * F.col("matches")).cast(EXACT)).alias("fact_sales_amount"))
