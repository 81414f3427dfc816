"""KPI payloads, retrieval documents and model reports on small marts, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from martlake.operators import star

MONTHLY = ("region_name string, year_month string, total_sales double, total_profit double, order_count long, "
           "total_quantity double")
RATES = ("vendor_id string, vendor_name string, vendor_gross_sales double, vendor_refunds double, "
         "refund_to_sales_ratio double")
PAIRS = ("product_id string, region_name string, year_month string, total_sales double, total_quantity double, "
         "total_profit double, order_count long")


@pytest.fixture(scope="module")
def marts(spark):
    monthly = [("East", "2024-01", 100.0, 10.0, 2, 5.0), ("East", "2024-02", 50.125, 5.0, 1, 1.0),
               ("West", "2024-01", 80.0, -4.0, 3, 2.0), ("North", "2024-01", 0.0, 1.0, 1, 0.0)]
    rates = [("VEN01", "Acme", 200.0, 50.0, 0.25), ("VEN02", "Bolt", 100.0, 5.0, 0.05), ("VEN03", None, 0.0, 0.0, None)]
    pairs = [("P1", "East", "2024-01", 10.0, 1.0, 1.0, 1), ("P2", "East", "2024-01", 40.0, 2.0, 1.0, 1),
             ("P3", "East", "2024-02", 90.0, 3.0, 1.0, 1), ("P1", "West", "2024-01", 7.5, 4.0, 1.0, 1)]
    return (spark.createDataFrame(monthly, MONTHLY), spark.createDataFrame(rates, RATES), spark.createDataFrame(pairs, PAIRS))


def facts_as_block(prompt, settings):
    """A made-up model that answers with a list of blocks, the last one holding the facts and the settings."""
    facts = prompt.split("Facts: ")[1]
    return json.dumps([{"type": "reasoning"}, {"type": "text", "text": f" {facts} {settings['max_tokens']} "}])


def test_orphans_by_reason(spark):
    lines = spark.createDataFrame([("o1",), ("o1",), ("o2",), ("o3",), ("o9",), (None,)], "order_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o1", "c9"), ("o2", "c9"), ("o3", "c2")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1",), ("c2",), ("c2",), (None,)], "customer_id string")
    got = star.fact_orphan_counts(lines, lines.limit(0), orders, customers).collect()
    # Two lines of o1 give a row each, and the repeated customer of o3 gives two.
    assert sorted(map(tuple, got)) == [("returns", 0, 0, 0, 0), ("transactions", 6, 2, 1, 4)]
