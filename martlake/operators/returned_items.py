"""Returned items by customer and product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "unknown"


def _latest(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """One value per key: that of the row landed last, ties to the smallest value."""
    newest = F.min(F.struct((-F.unix_micros("bronze_ingest_ts")).alias("age"), value.alias(name)))
    return rows.groupBy(key).agg(newest.alias("row")).select(key, f"row.{name}")


def repeat_returners_by_product_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and items that each customer returned per product category, and the refunds paid.

    Items of unknown orders are left out; those of unknown products count under
    ``unknown``. A product is in the first of its listed categories. Orders are
    counted from one row per order, so no distinct sets are held.
    """
    first = F.trim(F.substring_index(F.coalesce("categories", "category", "sub_category"), "|", 1))
    owners = _latest(orders, "order_id", F.col("customer_id"), "customer_id")
    categories = _latest(products, "product_id", F.when(first != "", first).otherwise(UNKNOWN_CATEGORY), "category")
    refund = F.when(~F.isnan("refund_amount"), F.col("refund_amount"))
    per_order = (items.select("order_id", "product_id", "refund_amount").join(owners, "order_id")
                 .join(categories, "product_id", "left")
                 .groupBy("customer_id", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"), "order_id")
                 .agg(F.count("*").alias("items"), F.sum(refund).alias("refund")))
    return per_order.groupBy("customer_id", "category").agg(
        F.count("*").alias("return_count"), F.sum("items").alias("item_count"),
        F.coalesce(F.sum("refund"), F.lit(0.0)).alias("refund_total"),
    ).withColumn("is_repeat", F.col("return_count") >= 2)
