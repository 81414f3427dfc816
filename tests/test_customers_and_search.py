"""Persons, distinct counts from summaries, keyword scores and level shifts against brute force on small rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from martlake.operators import audience, people, shifts
from martlake.plans import jobs
from martlake.plans.model import RetailModel
from martlake.sources.tables import read_bronze


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def persons(rows) -> dict[str, str]:
    """The smallest id of each id's person, comparing every two rows."""
    person = {r[0]: r[0] for r in rows}
    tidy = [(i, (e or "").lower(), (p or "")[:5], re.sub(r"\s+", " ", n or "").strip().lower()) for i, e, p, n in rows]
    for a, b in itertools.combinations(tidy, 2):
        same_mail = a[1] == b[1] and a[1] not in ("", "missing_email")
        if same_mail or (a[2] and a[2] == b[2] and a[3] and b[3] and one_apart(a[3], b[3])):
            low, high = sorted((person[a[0]], person[b[0]]))
            person = {k: low if v == high else v for k, v in person.items()}
    return person


def test_persons_equal_comparing_every_two_rows(spark):
    draw = random.Random(11)
    rows = [(f"c{draw.randrange(400):03}", draw.choice([None, "", "missing_email", "MISSING_EMAIL"] + [f"M{draw.randrange(900)}@x"] * 2),
             draw.choice([None, "", "1", "12345-1", "12345-2", "12346"]),
             draw.choice([None, "", " ", "".join(draw.choices("abé ", k=draw.randrange(1, 9))),
                          "".join(draw.choices("abcdefgh", k=5))])) for _ in range(450)]
    rows += [(f"d{i:03}", None, "99999", "z" * (i + 1)) for i in range(90)]  # a long chain of names, each a letter longer
    rows += [("e2", "A@x", None, None), ("e1", "a@X", None, None), ("e1", None, "77777", "Ann  Lee"), ("e0", None, "77777x", " ann le")]
    wanted = persons(rows)
    customers = spark.createDataFrame(rows, "customer_id string, customer_email string, postal_code string, customer_name string")
    got = {r.customer_id: (r.person_id, r.known_ids) for r in people.match_customers(customers.union(customers)).collect()}
    sizes = {p: list(wanted.values()).count(p) for p in wanted.values()}
    assert len(set(wanted.values())) > 50 and wanted["d089"] == "d000" and wanted["e2"] == "e0"
    assert got == {i: (p, sizes[p]) for i, p in wanted.items()}
    assert people.match_customers(customers.limit(0)).count() == 0


def test_counts_from_summaries_stay_within_their_error(spark, medium_dir):
    sales = RetailModel(read_bronze(spark, medium_dir)).fact_sales.select("year_month", "region_key", "customer_id", "order_id").toPandas()
    month = sales["year_month"].str[:4].astype(int) * 12 + sales["year_month"].str[5:].astype(int)
    got = jobs.active_customers(spark, medium_dir).collect()
    assert len(got) == sales["year_month"].nunique() * (sales["region_key"].nunique() + 1)
    for r in got:
        end = int(r.year_month[:4]) * 12 + int(r.year_month[5:])
        rows = sales[(month > end - 12) & (month <= end) & ((sales["region_key"] == r.region_key) | (r.region_key == 0))]
        for exact, told in ((rows["customer_id"].nunique(), r.customers), (rows["order_id"].nunique(), r.orders)):
            assert abs(told - exact) <= max(2, 0.05 * exact)


def test_large_counts_and_months_without_sales(spark):
    ids = spark.range(60000)
    sales = ids.select(F.when(F.col("id") < 40000, "2024-01").otherwise("2025-06").alias("year_month"),
                       F.when(F.col("id") < 40000, 1).otherwise(2).alias("region_key"),
                       F.col("id").cast("string").alias("customer_id"), F.lit("").alias("order_id"))
    got = {(r.year_month, r.region_key): (r.customers, r.orders) for r in audience.active_customers(audience.activity_summaries(sales)).collect()}
    assert got["2025-06", 1] == (0, 0) and got["2024-01", 0][1] == 1 and len(got) == 6
    assert got["2024-01", 1][0] == pytest.approx(40000, rel=0.05) and got["2025-06", 0][0] == pytest.approx(20000, rel=0.05)


def best_cutting(values) -> list[int]:
    """Try every cutting into runs of three or more."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2
    if noise == 0:
        return []
    tried = []
    for count in range(max(1, n // 3)):
        for cuts in itertools.combinations(range(3, n - 2), count):
            runs = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if not count or min(map(len, runs)) >= 3:
                cost = sum((v - sum(r) / len(r)) ** 2 for r in runs for v in r) + 4 * math.log(n) * noise * count
                tried.append((cost, count, list(cuts)))
    bound = min(tried)[0] * (1 + 1e-6)
    return min(t[1:] for t in tried if t[0] <= bound)[1]


def test_level_cuts_equal_trying_every_cutting():
    draw = random.Random(3)
    found = 0
    for _ in range(150):
        n = draw.randrange(2, 15)
        levels = [draw.choice([0.1, 0.4, 0.8]) for _ in range(3)]
        values = [levels[i * 3 // n] + draw.choice([0, 0, 0.01, 0.05]) * draw.random() for i in range(n)]
        assert shifts.level_cuts(values) == best_cutting(values)
        found += len(best_cutting(values))
    assert found > 20
    assert shifts.level_cuts([]) == shifts.level_cuts([0.5]) == shifts.level_cuts([0.2] * 20) == []
    assert shifts.level_cuts([0, 0, 0, 1, 1, 1, 0, 0, 0]) == best_cutting([0, 0, 0, 1, 1, 1, 0, 0, 0])


def test_planted_shifts_are_dated(spark):
    months = [f"{2023 + i // 12}-{i % 12 + 1:02}" for i in range(24)]
    sales = spark.createDataFrame(
        [(m, 1, "steady", 50.0 + i % 2) for i, m in enumerate(months)]
        + [(m, 2, "moved", 10.0 if m < "2024-03" else 60.0) for m in months if m != "2023-05"]
        + [("2022-12", 1, "steady", None)], "year_month string, region_key int, product_id string, sales_amount double")
    feed = spark.createDataFrame([(f"2024-{m:02}-05 10:00:00", "bad" if i < (10 if m < 7 else 40) else "")
                                  for m in range(1, 13) for i in range(100 + m % 2 if m != 12 else 99)], "t string, failure_reasons string")
    feed = feed.select(F.to_timestamp(F.concat("t", F.lit("+00:00"))).alias("_ingest_timestamp"), "failure_reasons")
    got = {(r.kind, r.series): r for r in shifts.level_shifts(sales, {"orders": feed, "vendors": feed.limit(0)}).collect()}
    assert {k: r.year_month for k, r in got.items()} == {
        ("region", "1"): "2024-03", ("region", "2"): "2024-03", ("product", "steady"): "2024-03", ("product", "moved"): "2024-03",
        ("feed", "orders"): "2024-07"}
    assert got["feed", "orders"].share_after == pytest.approx(0.4, abs=0.01) and got["product", "moved"].share_before < 0.2
    assert shifts.level_shifts(sales.limit(0), {"orders": feed.limit(0)}).count() == 0
