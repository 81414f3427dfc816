"""Operational reports over silver and gold: delivery performance, vendor return-reason mix, quarantine trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import round_half_up
from martlake.functions.parsing import utc_date, year_month
from martlake.operators.quality import ENTITIES

EXACT = "decimal(38,9)"


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: the most recently landed version of a re-sent order.

    Picked with ``max_by`` over the landing time, ties broken by the status
    text, then the milestone times and the remaining fields, so the pick is
    deterministic. It is an aggregate, so a much re-sent order costs no more
    than any other key.
    """
    cols = [c for c in orders.columns if c not in ("order_id",)]
    version = F.struct(
        F.col("bronze_ingest_ts"), _text("order_status"), _micros("order_delivered_customer_date"),
        _micros("order_delivered_carrier_date"), _micros("order_approved_at"), _micros("order_estimated_delivery_date"),
        _text("ship_mode"), _text("vendor_id"), _text("customer_id"), _text("_source_file_path"))
    latest = orders.groupBy("order_id").agg(F.max_by(F.struct(*cols), version).alias("o"))
    return latest.select("order_id", "o.*")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _micros(c: str) -> Column:
    return F.coalesce(F.unix_micros(c), F.lit(-1))


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month and ship mode: orders, picked up, delivered, auto-approved, on time, mean delivery days.

    Counts use the latest version of each order. ``delivered_on_time`` counts
    delivered orders whose delivery is no later than the estimate;
    ``avg_days_to_deliver`` is the mean purchase-to-delivery time in days over
    delivered orders, two decimals.
    """
    o = latest_orders(orders)
    delivered = F.col("order_delivered_customer_date").isNotNull()
    days = (F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_date")) / F.lit(86_400e6)
    on_time = delivered & (F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"))
    g = o.groupBy(year_month(utc_date("order_purchase_date")).alias("year_month"), "ship_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(~F.col("carrier_delay_flag")).cast("bigint").alias("picked_up"),
        F.count_if(delivered).cast("bigint").alias("delivered"),
        F.count_if(F.col("auto_approved_flag")).cast("bigint").alias("auto_approved"),
        F.count_if(on_time).cast("bigint").alias("delivered_on_time"),
        F.avg(F.when(delivered, days)).alias("_days"),
    )
    return g.select("year_month", "ship_mode", "orders", "picked_up", "delivered", "auto_approved",
                    "delivered_on_time", round_half_up("_days", 2).alias("avg_days_to_deliver"))


def vendor_reason_mix(fact_return: DataFrame) -> DataFrame:
    """Per vendor and normalised return reason: returns, refund total and the reason's share of the vendor's returns."""
    per = fact_return.groupBy("vendor_id", F.lower(F.trim("return_reason")).alias("return_reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("return_count"),
        F.sum(F.col("refund_amount").try_cast(EXACT)).alias("_refund"),
    )
    totals = per.groupBy("vendor_id").agg(F.sum("return_count").alias("_vendor_returns"))
    j = per.join(totals, per["vendor_id"].eqNullSafe(totals["vendor_id"]), "inner").drop(totals["vendor_id"])
    return j.select(
        "vendor_id", "return_reason", "return_count",
        round_half_up(F.coalesce(F.col("_refund").cast("double"), F.lit(0.0)), 2).alias("refund_total"),
        (F.col("return_count") / F.col("_vendor_returns")).cast("double").alias("share_of_vendor_returns"),
    )


def quarantine_trend(quarantine: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per entity, rejection code and landing month (UTC), a row counting once per code."""
    parts = []
    for e in ENTITIES:
        codes = (quarantine[e]
                 .select(year_month(utc_date("_ingest_timestamp")).alias("landing_month"),
                         F.explode(F.split(F.col("failure_reasons"), ";")).alias("code"))
                 .select("landing_month", F.trim("code").alias("issue_type"))
                 .filter(F.col("issue_type") != ""))
        parts.append(codes.groupBy("landing_month", "issue_type")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
                     .select(F.lit(e).alias("entity_name"), "issue_type", "landing_month", "rejected_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
