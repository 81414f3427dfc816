"""Batches added to a gold layer give the tables of a full build, in any order and after a stopped run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlake.plans import incremental, jobs
from martlake.plans.incremental import Gold, add_batch, unlisted_folders
from martlake.plans.model import RetailModel
from martlake.plans.refresh import GOLD_TABLE_FILES
from martlake.sources.tables import read_bronze


def listed(gold):
    return {table: set(folders) for table, folders in gold.folders.items()}


def assert_equals_full_build(gold, bronze):
    full = RetailModel(bronze)
    for name in GOLD_TABLE_FILES:
        want = getattr(full, name)
        got = gold.table(name).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_batches_in_any_order_equal_a_full_build(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_FOLDERS", 2)
    bronze = dict(read_bronze(spark, odd_dir))
    part = F.pmod(F.xxhash64("_source_file_path", "_ingest_timestamp"), F.lit(3))
    batches = [{e: df.filter(part == i) for e, df in bronze.items()} for i in range(3)]
    batches.append({e: df.limit(0) for e, df in bronze.items()})
    for i in (2, 0, 3, 1):
        gold = add_batch(spark, batches[i], str(tmp_path), f"batch {i}")
    assert_equals_full_build(gold, bronze)
    again = add_batch(spark, batches[0], str(tmp_path), "batch 0")
    stored = Gold.current(spark, str(tmp_path))
    assert listed(again) == listed(gold) == listed(stored)


def test_a_stopped_run_changes_nothing_and_can_start_again(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    bronze = dict(read_bronze(spark, small_dir))
    late = (F.col("_source_file_path").contains("update") | F.col("_source_file_path").contains("_2"))
    first = add_batch(spark, {e: df.filter(~late) for e, df in bronze.items()}, root, "first")
    rows = first.table("fact_sales").count()
    with monkeypatch.context() as stop:
        stop.setattr(Gold, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add_batch(spark, {e: df.filter(late) for e, df in bronze.items()}, root, "second")
    now = Gold.current(spark, root)
    assert now.batches == ("first",) and now.table("fact_sales").count() == rows
    left = unlisted_folders(spark, root)
    assert left and not any(f in left for some in now.folders.values() for f in some)
    assert_equals_full_build(add_batch(spark, {e: df.filter(late) for e, df in bronze.items()}, root, "second"), bronze)
    assert first.table("fact_sales").count() == rows  # an earlier list stays readable


def test_months_without_new_rows_are_not_written(spark, small_dir, tmp_path):
    root = str(tmp_path)
    bronze = dict(read_bronze(spark, small_dir))
    first = add_batch(spark, bronze, root, "all")
    month = first.table("fact_sales").select(F.min("year_month")).first()[0]
    order = first.table("fact_sales").filter(F.col("year_month") == month).first()["order_id"]
    one = {e: df.filter(F.col("order_id") == order) if e == "transactions" else df.limit(0) for e, df in bronze.items()}
    second = add_batch(spark, one, root, "one order's lines again")
    for table in ("fact_sales", "monthly_revenue_by_region", "product_region_monthly"):
        before, after = first.months(table), second.months(table)
        assert {m for m in after if after[m] != before.get(m)} == {month}


def test_report_covers_every_month(spark, small_dir):
    rows = jobs.incremental_gold_refresh(spark, small_dir).collect()
    facts = RetailModel(read_bronze(spark, small_dir)).fact_sales
    want = {r.year_month: r for r in facts.groupBy("year_month").agg(F.count("*").alias("n"), F.sum("sales_amount").alias("s")).collect()}
    assert {r.year_month: r.fact_rows for r in rows} == {m: r.n for m, r in want.items()}
    assert all(r.total_sales == pytest.approx(want[r.year_month].s or 0) for r in rows)
    assert all(r.changed == (r.fact_rows != r.fact_rows_before) for r in rows) and any(r.changed for r in rows)
