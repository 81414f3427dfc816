"""Facts, marts, risk scoring, KPIs and dashboard rules on small hand-made rows, plus invariants on real tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum, round_half_up
from martlake.operators import dashboard, marts, star
from martlake.plans import jobs, model
from martlake.plans.model import RetailModel
from martlake.sources.tables import read_bronze


def test_fact_sales_discount_and_orphans(spark):
    lines = spark.createDataFrame(
        [("O1", "P1", 100.0, 2.0, None, 5.0, False), ("O9", "P1", 50.0, 1.0, 0.1, 1.0, False)],
        "order_id string, product_id string, sales_amount double, quantity double, discount double, "
        "profit double, profit_missing_flag boolean")
    orders = spark.createDataFrame([("O1", "C1", "VEN01", None)],
                                   "order_id string, customer_id string, vendor_id string, "
                                   "order_purchase_date timestamp") \
        .withColumn("order_purchase_date", F.to_timestamp(F.lit("2024-02-29 10:00:00")))
    customers = spark.createDataFrame([("C1", "Consumer", " West")], "customer_id string, segment string, region string")
    rows = star.fact_sales(lines, orders, customers).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.discount_amount == 0.0 and r.region_key == 2 and r.year_month == "2024-02" and r.date_key == 20240229
    assert len(r.sales_line_key) == 64


def test_vendor_rate_without_returns_and_zero_sales(spark):
    sales = spark.createDataFrame([("VEN01", 0.0), ("VEN02", 100.0)], "vendor_id string, sales_amount double")
    returns = spark.createDataFrame([("VEN02", 25.0), ("VEN03", 9.0)], "vendor_id string, refund_amount double")
    vendors = spark.createDataFrame([("VEN01", "A"), ("VEN02", "B"), ("VEN02", "B again")],
                                    "vendor_id string, vendor_name string")
    got = sorted((r.vendor_id, r.vendor_name, r.vendor_refunds, r.refund_to_sales_ratio)
                 for r in marts.vendor_return_rate(sales, returns, vendors).collect())
    assert got == [("VEN01", "A", 0.0, None), ("VEN02", "B", 25.0, 0.25), ("VEN02", "B again", 25.0, 0.25)]


def matched_rows(spark, amounts, status="Approved", found=True, customer="C1"):
    rows = [(f"O{i}", customer, 1, "VEN01", "Damaged", float(a), None, status, "N", "e", "Consumer", "East",
             found, status.lower(), "damaged") for i, a in enumerate(amounts)]
    schema = ("order_id string, customer_id string, region_key int, vendor_id string, return_reason string, "
              "refund_amount double, return_date date, return_status string, customer_name string, "
              "customer_email string, customer_segment string, region_name string, order_found boolean, "
              "return_status_norm string, return_reason_norm string")
    return spark.createDataFrame(rows, schema)


def test_dashboard_filters_apply_only_within_limits(spark):
    sales = spark.createDataFrame(
        [("O1", "C1", "Consumer", "P", "VEN01", 1, "2024-01", 10.0, 1.0, 1.0),
         ("O2", "C2", "Corporate", "P", "VEN01", 2, "2024-01", 20.0, 1.0, 2.0)],
        "order_id string, customer_id string, customer_segment string, product_id string, vendor_id string, "
        "region_key int, year_month string, sales_amount double, quantity double, profit double")
    assert dashboard.slice_mart(sales, ["East"]).count() == 1
    assert dashboard.slice_mart(sales, ["East", "West", "North", "South", "Central"]).count() == 2
    assert dashboard.slice_mart(sales, [], ["Consumer", "Corporate", "Home Office"]).count() == 2
    k = dashboard.headline_kpis(dashboard.slice_mart(sales)).collect()[0]
    assert (k.total_revenue, k.total_orders, k.total_quantity, k.profit_margin_pct) == (30.0, 2, 2, 10.0)


def test_layer_invariants_on_odd_rows(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir)
    m = RetailModel(bronze)
    for e in m.clean:
        assert m.clean[e].count() + m.quarantine[e].count() == bronze[e].count(), e
    total = m.fact_sales.agg(F.sum(F.col("sales_amount").try_cast("decimal(38,9)"))).collect()[0][0]
    for mart in (m.monthly_revenue_by_region, m.product_region_monthly):
        assert mart.agg(F.sum(F.col("total_sales").try_cast("decimal(38,9)"))).collect()[0][0] == \
            pytest.approx(total, rel=1e-12)


def test_repartitioning_changes_no_result(spark, medium_dir):
    bronze = read_bronze(spark, medium_dir)
    shuffled = {e: bronze[e].repartition(7) for e in bronze}
    a = jobs.monthly_revenue_by_region(spark, medium_dir).collect()
    b = RetailModel(shuffled).monthly_revenue_by_region.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_stored_gold_gives_the_same_measures(spark, small_dir):
    from martlake.plans.refresh import read_gold

    refreshed = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, small_dir).collect()}
    gold = read_gold(spark)
    assert {k: v.count() for k, v in gold.items()} == refreshed
    stored = dashboard.headline_kpis(dashboard.slice_mart(gold["fact_sales"])).collect()
    assert stored == jobs.headline_kpis(spark, small_dir).collect()
    assert gold["fact_sales"].filter("year_month = '2024-03'").count() == \
        jobs.fact_sales(spark, small_dir).filter("year_month = '2024-03'").count()


@pytest.mark.parametrize("amounts, total", [
    ([0.1] * 10, 1.0), ([1e30, 1.5, -1e30], 1.5), ([1e-12, 1e-12], 2e-12), ([float("inf"), 1.0], float("inf")),
    ([float("nan"), None, 2.0], 2.0), ([float("nan"), None], None)])
def test_no_amount_leaves_a_sum_silently(spark, amounts, total):
    sales = spark.createDataFrame([("2024-01", 1, f"O{i % 2}", a, a, 1.0) for i, a in enumerate(amounts)],
                                  "year_month string, region_key int, order_id string, sales_amount double, profit double, quantity double")
    assert sales.select(exact_sum("sales_amount")).first()[0] == total
    assert marts.monthly_revenue_by_region(sales).first().total_sales == total
    assert sales.select(round_half_up(exact_sum("sales_amount"), 15)).first()[0] == total


def test_many_order_lines_are_shared_by_many_tasks(spark, small_dir, monkeypatch):
    expected = sorted(map(tuple, RetailModel(read_bronze(spark, small_dir)).product_region_monthly.collect()), key=str)
    monkeypatch.setattr(model, "LINES_PER_TASK", 100)
    m = RetailModel(read_bronze(spark, small_dir))
    tasks = -(-m.bronze["transactions"].count() // 100)
    assert m.fact_sales.rdd.getNumPartitions() == m.product_region_monthly.rdd.getNumPartitions() == tasks > 4
    assert sorted(map(tuple, m.product_region_monthly.collect()), key=str) == expected


def test_order_ids_are_not_shuffled_to_the_products_sold(spark):
    sales = spark.createDataFrame(
        [("O1", "P1", 10.0), ("O1", "P1", 5.0), ("O2", "P1", 1.0), (None, "P1", 2.0), ("O2", "P2", None)],
        "order_id string, product_id string, sales_amount double").selectExpr(
        "*", "'2024-01' year_month", "1 region_key", "1D profit", "1D quantity")
    mart = marts.product_region_monthly(sales, tasks=3)
    plan = mart._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().apply(0)
    assert "order_id" not in plan.output().mkString(" ")
    got = sorted((r.product_id, r.total_sales, r.order_count, r.total_quantity) for r in mart.collect())
    assert got == [("P1", 18.0, 2, 4.0), ("P2", None, 1, 1.0)]
