"""Stored tables: versions, simultaneous refreshes, and jobs that replace the table they return."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from martlake.functions.numeric import plain_decimal_text
from martlake.operators.profiling import normalize_epochs
from martlake.plans import jobs
from martlake.sources.tables import append_log, read_snapshot, scan_table, table_path, write_snapshot


def test_a_snapshot_replaces_rows_and_schema_and_keeps_readers_alive(spark, tmp_path):
    path = f"{tmp_path}/t"
    old = write_snapshot(spark.range(3), path)
    new = write_snapshot(spark.range(2).withColumn("month", F.lit("2024-01")), path, partition_by=["month"])
    assert old.count() == 3 and new.columns == ["id", "month"]
    assert read_snapshot(spark, path).count() == 2 == scan_table(spark, [f"{tmp_path}/none", path]).count()
    assert write_snapshot(spark.range(0), path).count() == 0 == read_snapshot(spark, path).count()
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{tmp_path}/none")


def test_a_log_keeps_earlier_rows(spark, tmp_path):
    for _ in range(2):
        append_log(spark.range(2), f"{tmp_path}/log")
    assert spark.read.parquet(f"{tmp_path}/log").count() == 4


def test_refreshes_at_the_same_time_both_succeed(spark, small_dir):
    with ThreadPoolExecutor(2) as pool:
        silver = pool.submit(lambda: jobs.silver_refresh(spark, small_dir).collect())
        gold = pool.submit(lambda: jobs.gold_refresh(spark, small_dir).collect())
        assert all(r.input_rows == r.accepted_count + r.rejected_count for r in silver.result())
        assert len(gold.result()) == 11


@pytest.mark.parametrize(("job", "layer", "name"), [
    ("silver_orders", "silver", "orders"), ("quarantine_returns", "silver", "quarantine_returns"),
    ("quality_run_summary", "silver", "quality_run_summary"), ("dim_customer", "gold", "dim_customer"),
    ("fact_sales", "gold", "fact_sales"), ("vendor_return_rate", "gold", "agg_vendor_return_rate")])
def test_jobs_return_the_table_they_stored(spark, small_dir, job, layer, name):
    for _ in range(2):
        returned = getattr(jobs, job)(spark, small_dir)
        stored = read_snapshot(spark, table_path(spark, layer, name)).select(*returned.columns)
        assert returned.count() == stored.count() and returned.exceptAll(stored).isEmpty()


def test_nanoseconds_are_cut_to_microseconds(spark):
    rows = spark.createDataFrame([(1, "1700000000123456999"), (2, "1700000000123456")], "product_id int, last_updated string")
    assert {r.ts.microsecond for r in normalize_epochs(rows).collect()} == {123456}


def test_numbers_as_plain_text_at_any_magnitude(spark):
    cases = {2.5e20: "250000000000000000000", 1e-25: "0." + "0" * 24 + "1", 0.0: "0", -12.5: "-12.5", 1e7: "10000000",
             -0.0: "0", 100.0: "100", 0.001: "0.001", 1.0e-3 / 4: "0.00025", float("inf"): "Infinity", -1.5e-9: "-0.0000000015"}
    rows = spark.createDataFrame([(k,) for k in cases], "x double")
    assert {r.x: r.t for r in rows.select("x", plain_decimal_text("x").alias("t")).collect()} == cases
