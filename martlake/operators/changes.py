"""How records change and arrive over time: customer versions, and how each month's revenue fills up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum
from martlake.functions.parsing import nan_to_null, utc_date, year_month
from martlake.functions.vocab import region_key, region_name_of_key
from martlake.operators.star import order_customers

CUSTOMER_ATTRIBUTES = ("customer_name", "customer_email", "segment", "region", "country", "city", "state", "postal_code")


def customer_history(customers: DataFrame) -> DataFrame:
    """One row per customer and period in which its attributes stayed the same, numbered in time order.

    Of rows that landed at the same time only one counts: that of the last file
    name, then the one with the greatest attributes. Customers sent again
    unchanged add nothing; a return to earlier values is a new version.
    """
    landed = customers.groupBy("customer_id", F.col("bronze_ingest_ts").alias("valid_from")).agg(
        F.max(F.struct("_source_file_path", F.struct(*CUSTOMER_ATTRIBUTES).alias("now"))).alias("row")).select(
        "customer_id", "valid_from", "row.now")
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = landed.withColumn("before", F.lag("now").over(in_time)).filter(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now")))
    return versions.select(
        "customer_id", F.row_number().over(in_time).alias("version"), "now.*", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _month_number(month: str) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def revenue_completeness(transactions: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month and the month in which its lines landed: the sales added, and known by then.

    ``known_share`` is the part of the order month's sales over all landings;
    it is NULL where those are not above 0.
    """
    lines = transactions.select("order_id", nan_to_null("sales_amount").alias("sales_amount"),
                                year_month(utc_date("bronze_ingest_ts")).alias("landing_month"))
    added = lines.join(order_customers(orders, customers), "order_id").groupBy(
        year_month(utc_date("order_purchase_date")).alias("year_month"), "landing_month").agg(
        F.count("*").alias("added_rows"), F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("added_sales"))
    month = Window.partitionBy("year_month")
    known = F.sum("added_sales").over(month.orderBy("landing_month"))
    total = F.sum("added_sales").over(month)
    return added.select(
        "year_month", "landing_month", (_month_number("landing_month") - _month_number("year_month")).alias("months_late"),
        "added_rows", "added_sales", known.alias("known_sales"), F.when(total > 0, known / total).alias("known_share"))


def sales_by_segment_at_sale(transactions: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly sales by the segment and region customers had when they bought, beside the same by today's.

    Each line counts once, under the latest version of its order, and meets
    exactly one version in ``history`` (see ``customer_history``): the one valid
    at the purchase, or the first if the purchase came before. Lines without an
    order or a known customer are left out, so both sums have the same total in each month.
    """
    latest = orders.groupBy("order_id").agg(F.min(F.struct(
        (-F.unix_micros("bronze_ingest_ts")).alias("age"), "customer_id", "order_purchase_date")).alias("o"))
    purchases = latest.select("order_id", "o.customer_id", F.col("o.order_purchase_date").alias("at"))
    group = F.struct("segment", region_name_of_key(region_key("region")).alias("region_name"))
    today = history.filter("is_current").select("customer_id", group.alias("now"))
    versions = history.select("customer_id", "version", "valid_from", "valid_to", group.alias("then")).join(today, "customer_id")
    valid = ((F.col("version") == 1) | (F.col("valid_from") <= F.col("at"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    known = purchases.join(versions, "customer_id").filter(valid).select(
        "order_id", year_month(utc_date("at")).alias("year_month"), "then", "now")
    sales = transactions.select("order_id", nan_to_null("sales_amount").alias("sales")).join(known, "order_id").groupBy(
        "year_month", "then", "now").agg(exact_sum("sales").alias("sales"))
    both = sales.select("year_month", F.explode(F.array(
        F.struct(F.col("then").alias("by"), F.col("sales").alias("then"), F.lit(0.0).alias("now")),
        F.struct(F.col("now").alias("by"), F.lit(0.0).alias("then"), F.col("sales").alias("now")))).alias("x"))
    return both.groupBy("year_month", "x.by.segment", "x.by.region_name").agg(
        *[F.coalesce(exact_sum(f"x.{side}"), F.lit(0.0)).alias(f"sales_{side}") for side in ("then", "now")])
