"""Gold star schema: dimensions and the two facts built from the clean silver tables.

The facts join order lines (or return claims) to their order and the order's
customer. Orders are joined to customers first: that join is the small one
(orders, not lines) and absorbs the hot-customer skew, and the big line table
then shuffles exactly once, on ``order_id``. Inner joins are associative, so
the rows are the same as joining lines to orders first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import sha256_key
from martlake.functions.parsing import date_key, nan_to_null, utc_date, year_month
from martlake.functions.vocab import region_key, region_name_of_key

LINEAGE_COLUMNS = ("_ingest_timestamp", "_source_file_path", "bronze_ingest_ts", "silver_load_ts")


def with_region_key(df: DataFrame, col: str = "region", name: str = "region_key") -> DataFrame:
    """Add the integer region key of a trimmed, case-sensitive region name (99 for anything else)."""
    return df.withColumn(name, region_key(col))


def dim_region(customers: DataFrame) -> DataFrame:
    """One row per region key used by clean customers; every unknown name is pooled as key 99, Other."""
    keys = customers.select(region_key("region").alias("region_key")).distinct()
    return keys.select("region_key", region_name_of_key("region_key").alias("region_name"))


def dim_date(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Observed order purchase dates and return dates only, with calendar attributes."""
    dates = (orders.select(utc_date("order_purchase_date").alias("calendar_date"))
             .unionByName(returns.select(F.col("return_date").alias("calendar_date")))
             .filter(F.col("calendar_date").isNotNull())
             .distinct())
    d = F.col("calendar_date")
    return dates.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        year_month(d).alias("year_month"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per clean customer row; repeated ids are kept as they arrive."""
    return customers.select(
        "customer_id", "customer_email", "customer_name",
        F.col("segment").alias("customer_segment"),
        F.trim("region").alias("region_name"),
        region_key("region").alias("region_key"),
        "country", "city", "state", "postal_code",
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Clean catalogue rows with every descriptive column and no lineage columns."""
    return products.drop(*LINEAGE_COLUMNS)


def dim_vendor(vendors: DataFrame) -> DataFrame:
    """Trimmed id and name of each clean vendor row, repeats kept."""
    return vendors.select(F.trim("vendor_id").alias("vendor_id"), F.trim("vendor_name").alias("vendor_name"))


def order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders joined to their clean customers (exact ids); repeats on either side multiply."""
    o = orders.select("order_id", "customer_id", "vendor_id", "order_purchase_date")
    c = customers.select("customer_id", F.col("segment").alias("customer_segment"),
                         region_key("region").alias("region_key"))
    return o.join(c, "customer_id", "inner")


def fact_sales(transactions: DataFrame, orders: DataFrame, customers: DataFrame, tasks: int = 0) -> DataFrame:
    """One row per clean line, matching order and matching customer, with date and region keys."""
    return sales_of_orders(transactions, order_customers(orders, customers), tasks)


def sales_of_orders(transactions: DataFrame, orders: DataFrame, tasks: int = 0) -> DataFrame:
    """The sales fact rows of lines whose orders, with their customers, are among ``orders``.

    ``tasks`` is the number of tasks that share the join and what is summed
    per order after it; 0 leaves it to the session's settings.
    """
    t = transactions.select(
        "order_id", "product_id",
        nan_to_null("sales_amount").alias("sales_amount"),
        "quantity", "discount", "profit", "profit_missing_flag",
    )
    if tasks:
        t, orders = t.repartition(tasks, "order_id"), orders.repartition(tasks, "order_id")
    j = t.join(orders, "order_id", "inner")
    order_date = utc_date("order_purchase_date")
    return j.select(
        sha256_key("order_id", "product_id", "sales_amount", "quantity",
                   F.coalesce(F.col("profit"), F.lit(0.0))).alias("sales_line_key"),
        "order_id",
        order_date.alias("order_date"),
        date_key(order_date).alias("date_key"),
        year_month(order_date).alias("year_month"),
        "customer_id", "customer_segment", "product_id", "vendor_id", "region_key",
        "sales_amount",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("profit").cast("double").alias("profit"),
        "profit_missing_flag",
        F.col("discount").alias("discount_rate"),
        F.coalesce(F.col("sales_amount") * F.col("discount"), F.lit(0.0)).alias("discount_amount"),
    )


def fact_return(returns: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per clean claim, matching order and matching customer; the region is the customer's."""
    return returns_of_orders(returns, order_customers(orders, customers))


def returns_of_orders(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """The return fact rows of claims whose orders, with their customers, are among ``orders``."""
    r = returns.select("order_id", "return_reason", nan_to_null("refund_amount").alias("refund_amount"),
                       "return_date", "return_status")
    j = r.join(orders, "order_id", "inner")
    return j.select(
        sha256_key("order_id", "refund_amount", "return_date", "return_status").alias("return_key"),
        "order_id", "return_reason", "refund_amount", "return_date",
        date_key("return_date").alias("return_date_key"),
        "return_status", "vendor_id", "customer_id", "region_key",
    )


def fact_orphan_counts(transactions: DataFrame, returns: DataFrame, orders: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Clean lines and claims the fact joins drop: no such order, or an order with no known customer.

    Each order id is first reduced to one row with the number of fact rows that
    a line of it gives, so lines are joined once, without fan-out, and no fact is built.
    """
    known = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_known"))
    matches = (orders.select("order_id", "customer_id")
               .join(known, "customer_id", "left")
               .groupBy("order_id")
               .agg(F.sum(F.coalesce("_known", F.lit(0))).alias("matches")))

    def counts(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("order_id").join(matches, "order_id", "left").agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(F.col("matches").isNull()).alias("no_order"),
            F.count_if(F.col("matches") == 0).alias("no_customer"),
            F.coalesce(F.sum("matches"), F.lit(0)).cast("bigint").alias("joined_rows"),
        ).select(F.lit(source).alias("source"), "*")

    return counts(transactions, "transactions").unionByName(counts(returns, "returns"))
