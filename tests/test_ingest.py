"""File landing: restarts land nothing twice, new files and new columns arrive, headers match by name."""

from __future__ import annotations

import json
import os
import tempfile

from martlake.sources.files import merge_feeds
from martlake.sources.tables import export_csv, read_csv_export
from martlake.streaming.ingest import ingest_feed, read_bronze_table


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_landing_survives_restarts_and_new_columns(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, target, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/ckpt"
    # Made-up customer rows; file 2 spells the key differently and orders columns differently.
    write(f"{landing}/r1/customers_1.csv", 'customer_id,customer_name,city\nAA-1,"Doe, Jane", Austin \nAA-2,,Dallas\n')
    write(f"{landing}/r2/customers_2.csv", 'city,CUST_ID,customer_name\nReno,BB-1,"Quote ""Q"" Name"\n')
    write(f"{landing}/r2/orders_1.csv", "order_id\nO1\n")
    assert ingest_feed(spark, landing, "customers_*.csv", target, ckpt, "csv") >= 1
    assert ingest_feed(spark, landing, "customers_*.csv", target, ckpt, "csv") == 0
    first = read_bronze_table(spark, target)
    assert first.count() == 3
    got = {r.customer_name: r for r in first.collect()}
    assert got["Doe, Jane"].city == " Austin " and got[None].city == "Dallas"
    assert got['Quote "Q" Name'].cust_id == "BB-1"
    write(f"{landing}/r3/customers_3.csv", "customer_id,segment\nCC-1,CORP\n")
    assert ingest_feed(spark, landing, "customers_*.csv", target, ckpt, "csv") == 1
    after = read_bronze_table(spark, target)
    assert after.count() == 4
    assert {r.segment for r in after.collect()} == {None, "CORP"}
    assert ingest_feed(spark, landing, "customers_*.csv", target, ckpt, "csv") == 0
    assert read_bronze_table(spark, target).count() == 4


def test_json_landing_keeps_text_and_new_keys(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, target, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/ckpt"
    write(f"{landing}/returns_1.json", json.dumps([{"order_id": "O1", "amount": 12.50}, {"orderid": "O2"}], indent=1))
    ingest_feed(spark, landing, "returns_*.json", target, ckpt, "json")
    write(f"{landing}/x/returns_2.json", json.dumps([{"order_id": "O3", "status": "Pending"}], indent=1))
    ingest_feed(spark, landing, "returns_*.json", target, ckpt, "json")
    rows = {r.order_id or r.orderid: r for r in read_bronze_table(spark, target).collect()}
    assert rows["O1"].amount == "12.5" and rows["O3"].status == "Pending" and rows["O1"].status is None
    assert len(rows) == 3


def test_merge_feeds_ignores_case(spark):
    a = spark.createDataFrame([("1", "x")], "customer_id string, city string")
    b = spark.createDataFrame([("2", "Y")], "CustomerID string, CITY string")
    merged = merge_feeds([a, b])
    assert merged.columns == ["customer_id", "city", "customerid"]
    assert sorted(((r.customer_id, r.city, r.customerid) for r in merged.collect()), key=str) == \
        sorted([(None, "Y", "2"), ("1", "x", None)], key=str)


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame([("2024-01", 1, "East, \"big\"", 1234567.891, None), ("2024-02", 99, None, 1e-7, 3)],
                               "year_month string, region_key int, region_name string, total_sales double, "
                               "order_count long")
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    export_csv(df, path)
    back = read_csv_export(spark, path)
    assert back.columns == df.columns
    casted = back.selectExpr("year_month", "CAST(region_key AS INT)", "region_name", "CAST(total_sales AS DOUBLE)",
                             "CAST(order_count AS BIGINT)")
    assert sorted(map(tuple, casted.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_large_csv_files_are_read_by_several_tasks(spark, tmp_path):
    """Records on one line each are split over tasks; a quoted line break keeps its file in one."""
    from martlake.sources.files import read_csv_files

    plain, broken = tmp_path / "plain file.csv", tmp_path / "broken.csv"
    lines = [f'{i},"a ""quoted"", value {i}"' for i in range(5000)]
    plain.write_text("\n".join(["id,note", *lines]) + "\n")
    broken.write_text("\n".join(["id,note", *lines, '9999,"two\nlines"']) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole = read_csv_files(spark, [str(plain)])
        assert whole.rdd.getNumPartitions() > 3
        rows = {(r.id, r.note) for r in whole.collect()}
        assert rows == {(str(i), f'a "quoted", value {i}') for i in range(5000)}
        both = read_csv_files(spark, [str(plain), str(broken)])
        assert both.count() == 10001 and both.filter("id = '9999'").first().note == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
