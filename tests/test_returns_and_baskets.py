"""Baskets, return bursts, return forecasts and lost revenue on small rows and by their laws."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.operators.baskets import shared_baskets
from martlake.plans import jobs
from martlake.plans.model import RetailModel
from martlake.sources.tables import read_bronze
from martlake.streaming import bursts


def test_huge_baskets_are_split_and_keep_every_pair(spark):
    draw = random.Random(4)
    baskets = [set(draw.sample(range(60), draw.choice([1, 2, 3, 5]))) | {0} for _ in range(80)] + [set(range(60)), set(range(30, 55))]
    items = spark.createDataFrame([(f"o{i}", f"p{x:02}") for i, b in enumerate(baskets) for x in b], "order_id string, product_id string")
    wanted = Counter((f"p{a:02}", f"p{b:02}") for basket in baskets for a, b in itertools.combinations(sorted(basket), 2))
    for part in (7, 200):
        got = {(r.a, r.b): r.orders_together for r in shared_baskets(items, part).collect()}
        assert got == wanted


def test_bursts_do_not_depend_on_arrival_order_or_restarts(spark, tmp_path):
    draw = random.Random(6)
    start = dt.date(2024, 1, 1)
    rows = [(f"o{draw.randrange(70)}", start + dt.timedelta(draw.randrange(500))) for _ in range(160)]
    orders = spark.createDataFrame([(f"o{i}", f"c{i % 3}", "VEN01", None, "Consumer", 1) for i in range(70)],
                                   "order_id string, customer_id string, vendor_id string, order_purchase_date timestamp, "
                                   "customer_segment string, region_key int")
    wanted = set()
    for customer in range(3):
        mine = [(o, d) for o, d in rows if int(o[1:]) % 3 == customer]
        for day in {d for _, d in mine}:
            inside = [(o, d) for o, d in mine if dt.timedelta(0) <= day - d < dt.timedelta(90)]
            if len({o for o, _ in inside}) >= 4:
                wanted.add((f"c{customer}", day, len({o for o, _ in inside}), min(d for _, d in inside)))
    schema = "order_id string, return_reason string, refund_amount double, return_date date, return_status string"
    for part in range(0, len(rows), 80):  # the second half arrives after a restart
        claims = spark.createDataFrame([(o, "late", 1.0, d, "Approved") for o, d in rows[part:part + 80]], schema)
        claims.repartition(2).write.mode("append").parquet(f"{tmp_path}/claims")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/claims")
        bursts.watch_returns(stream, orders, f"{tmp_path}/alerts", f"{tmp_path}/progress")
    assert wanted and {tuple(r) for r in bursts.current_alerts(spark, f"{tmp_path}/alerts").collect()} == wanted


def test_returned_orders_score_higher(spark, medium_dir):
    rows = jobs.return_propensity(spark, medium_dir).toPandas()
    assert rows["order_id"].is_unique and rows["return_probability"].between(0, 1).all()
    ranks, returned = rows["return_probability"].rank(), rows["was_returned"]
    n = int(returned.sum())
    quality = (ranks[returned].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    print("ranking quality", quality, n)
    assert quality >= 0.55


def test_leakage_adds_up_to_raw_lines_and_facts(spark, medium_dir):
    total = jobs.revenue_leakage(spark, medium_dir).agg(
        F.sum("lines"), F.sum("fact_rows"), F.sum("fact_sales_amount")).first()
    m = RetailModel(read_bronze(spark, medium_dir))
    facts = m.fact_sales.agg(F.count("*"), F.sum("sales_amount")).first()
    assert total[0] == m.bronze["transactions"].count() and total[1] == facts[0] and total[2] == pytest.approx(facts[1])
