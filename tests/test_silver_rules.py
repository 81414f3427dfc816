"""Parsing, vocabulary and quarantine rules on small hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.functions.parsing import parse_date, parse_discount, parse_money, parse_utc_wallclock, read_double
from martlake.functions.vocab import normalize_region, normalize_segment, normalize_ship_mode
from martlake.operators import quality
from martlake.plans import refresh

UTC = dt.timezone.utc


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_order_timestamps(session):
    got = one_column(session, ["1/2/2020 3:04", "2020-01-02 03:04:00", "2020-01-02", " 1/2/2020 3:04",
                               "12/31/2024 23:59", "2024-3-05 10:00", None], parse_utc_wallclock)
    want = dt.datetime(2020, 1, 2, 3, 4, tzinfo=UTC)
    assert [g.astimezone(UTC) if g else None for g in got[:2]] == [want, want]
    assert got[2] is None and got[3] is None and got[5] is None and got[6] is None
    assert got[4].astimezone(UTC) == dt.datetime(2024, 12, 31, 23, 59, tzinfo=UTC)


def test_timestamps_ignore_session_zone(session):
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_column(session, ["2024-03-10 02:30"], parse_utc_wallclock)
    finally:
        session.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].astimezone(UTC) == dt.datetime(2024, 3, 10, 2, 30, tzinfo=UTC)


def test_return_dates(session):
    got = one_column(session, ["03-04-2020", "13-04-2020", "03/04/2020", "04/13/2020", "3/4/2020", "2020-02-30",
                               " 2020-01-05 "], parse_date)
    assert got == [dt.date(2020, 3, 4), dt.date(2020, 4, 13), dt.date(2020, 4, 3), dt.date(2020, 4, 13),
                   None, None, dt.date(2020, 1, 5)]


def test_money(session):
    assert one_column(session, ["$1,234.50", "$-5", "-$5", "?", " 12 ", None], parse_money) == \
        [1234.5, -5.0, None, None, 12.0, None]


def test_discount(session):
    assert one_column(session, ["20%", "0.2", "20", "?", "", " 5% ", None], parse_discount) == \
        [0.2, 0.2, 20.0, None, None, 0.05, None]


def test_vocabularies(session):
    assert one_column(session, ["cosumer", "retail", "  corp ", None], normalize_segment) == \
        ["Consumer", "Retail", "Corporate", None]
    assert one_column(session, ["w", "north-east", "  East", "C"], normalize_region) == \
        ["West", "North-east", "East", "Central"]
    assert one_column(session, ["1st class", "   ", "SAME-DAY", "Express Air", None, "standard"],
                      normalize_ship_mode) == \
        ["First Class", "Unknown", "Same Day", "Express Air", None, "Standard Class"]


def orders_frame(spark, rows):
    cols = ["order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "order_purchase_date",
            "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
            "order_estimated_delivery_date", "_source_file_path"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)) \
        .withColumn("_ingest_timestamp", F.current_timestamp())


def test_order_rules(session):
    base = ["O1", "C1", "VEN01", "Standard", "delivered", "1/2/2020 3:04", None, None, None, None, "/f.csv"]
    rows = [
        base,
        ["O2", "C1", "   ", "Standard", "x", "1/2/2020 3:04", None, None, None, None, "/f.csv"],
        ["O3", "C1", "VEN1", "Standard", "x", "1/2/2020 3:04", None, None, None, None, "/f.csv"],
        ["O4", "C1", " VEN01 ", None, "x", "1/2/2020 3:04", None, None, None, None, "/f.csv"],
        ["O5", "C1", " VEN01 ", "first", "x", "2020-01-02", "2020-01-02 04:00", None, None, None, "/f.csv"],
        ["O6", "C1", " VEN01 ", "first", "x", "1/2/2020 3:04", None, "1/3/2020 3:04", None, None, "/f.csv"],
    ]
    staged = quality.stage_orders(orders_frame(session, rows))
    codes = {r.order_id: r.failure_reasons for r in staged.rows.select("order_id", "failure_reasons").collect()}
    assert codes == {"O1": "", "O2": "null_vendor_id;invalid_vendor_id", "O3": "invalid_vendor_id",
                     "O4": "null_ship_mode", "O5": "unparseable_order_purchase_date", "O6": ""}
    clean = {r.order_id: r for r in staged.clean().collect()}
    assert set(clean) == {"O1", "O6"}
    o1 = clean["O1"]
    assert o1.auto_approved_flag and o1.order_approved_at == o1.order_purchase_date
    assert o1.carrier_delay_flag and o1.carrier_fulfillment_status == "Not picked"
    assert clean["O6"].carrier_fulfillment_status == "Picked up / in transit"
    assert clean["O6"].vendor_id == " VEN01 "
    assert staged.clean().count() + staged.quarantine().count() == len(rows)


def test_transaction_rules(session):
    cols = "order_id string, product_id string, sales string, quantity string, discount string, profit string, " \
           "payment_type string, payment_installments string, _source_file_path string"
    rows = [
        ("O1", "P1", "$10.00", "0", "20%", "$5", "card", "1", "/t.csv"),
        ("O1", "P2", "10", "-1", None, "1.5", "card", "1", "/t.csv"),
        ("O1", "P3", "10", "?", None, "1.5", "card", "1", "/t.csv"),
        ("O1", "P4", "-3", "1", None, "1.5", None, "1", "/t.csv"),
        ("  ", "P5", "junk", "1", None, None, "card", "1", "/t.csv"),
    ]
    df = session.createDataFrame(rows, cols).withColumn("_ingest_timestamp", F.current_timestamp())
    staged = quality.stage_transactions(df)
    codes = {r.product_id: r.failure_reasons for r in staged.rows.collect()}
    assert codes == {"P1": "", "P2": "", "P3": "null_quantity", "P4": "null_payment_type;negative_sales",
                     "P5": "null_order_id;unparseable_sales"}
    p1 = [r for r in staged.clean().collect() if r.product_id == "P1"][0]
    assert p1.profit is None and p1.profit_missing_flag and p1.discount == 0.2 and p1.quantity == 0.0


def test_return_rules(session):
    cols = "order_id string, orderid string, return_reason string, reason string, refund_amount string, " \
           "amount string, return_date string, date_of_return string, return_status string, status string, " \
           "_source_file_path string"
    rows = [
        ("O1", None, "Damaged", None, "$-5", None, "2020-01-05", None, None, None, "/r.json"),
        (None, "O2", None, "Late", None, "10", None, "03-04-2020", None, "rjctd", "/r.json"),
        ("O3", None, "?", None, "10", None, "2020-01-05", None, "lost", None, "/r.json"),
        ("?", None, "x", None, "?", None, "2020-02-30", None, "Approved", None, "/r.json"),
    ]
    df = session.createDataFrame(rows, cols).withColumn("_ingest_timestamp", F.current_timestamp())
    staged = quality.stage_returns(df)
    got = {r.order_id: r for r in staged.rows.collect()}
    assert got["O1"].failure_reasons == "" and got["O1"].refund_amount == -5.0
    assert got["O2"].failure_reasons == "" and got["O2"].return_status == "Rejected"
    assert got["O2"].return_date == dt.date(2020, 3, 4)
    assert got["O3"].failure_reasons == "null_return_reason_or_not_valid;invalid_return_status"
    assert got["?"].failure_reasons == ("null_order_id_or_not_valid;unparseable_return_date;"
                                        "null_refund_amount_or_not_valid")
    q = {r.order_id: r for r in staged.quarantine().collect()}
    assert q["O3"].return_status_raw == "lost"


def test_customer_rules_and_swap(session):
    cols = "customer_id string, customerid string, segment string, country string, city string, state string, " \
           "region string, customer_email string, _source_file_path string"
    rows = [
        ("  ", "AB-1", "cons", None, "Austin", "Texas", "w", None, "/x/customers_1.csv"),
        (None, "AB-2", None, "USA", "Texas", "Austin", "e", " A@B.example ", "/x/customers_4.csv"),
    ]
    df = session.createDataFrame(rows, cols).withColumn("_ingest_timestamp", F.current_timestamp())
    got = {r.customerid: r for r in quality.stage_customers(df).rows.collect()}
    assert got["AB-1"].customer_id == "" and got["AB-1"].failure_reasons == "null_customer_id"
    assert got["AB-1"].customer_email == "missing_email" and got["AB-1"].email_missing_flag
    assert got["AB-2"].failure_reasons == "Not_valid_segment_or_null;non_us_country"
    assert (got["AB-2"].city, got["AB-2"].state) == ("Austin", "Texas")
    assert got["AB-2"].customer_email == "A@B.example"


def test_issue_fields_lookup(session):
    summary = session.createDataFrame(
        [("transactions", "non_positive_quantity_or_null", 1), ("returns", "made_up_code", 2)],
        "entity_name string, issue_type string, rejected_record_count long")
    got = {r.issue_type: r.field_affected for r in quality.issue_fields(summary).collect()}
    assert got == {"non_positive_quantity_or_null": "quantity", "made_up_code": "(see Silver rule for this entity)"}


def test_shape_checks_change_no_parse(session, odd_dir):
    """Skipping layouts whose shape cannot match gives the same instants as trying every layout."""
    from martlake.functions.parsing import ORDER_TIMESTAMP_FORMATS

    orders = session.read.parquet(f"{odd_dir}/bronze_orders.parquet")
    texts = orders.select(F.explode(F.array("order_purchase_date", "order_approved_at",
                                            "order_delivered_carrier_date")).alias("x"))
    edge = session.createDataFrame([(v,) for v in ["005/01/2024 10:00", "2024-05-01 007:05", "+12024-01-01 10:00",
                                                   "1/2/2020 24:00", "02/30/2024 10:00", "2024-01-01 10:00:60"]],
                                   "x string")
    df = texts.unionByName(edge)
    raw = F.concat(F.col("x"), F.lit(" +0000"))
    unguarded = F.coalesce(*[F.try_to_timestamp(raw, F.lit(f + " xx")) for f in ORDER_TIMESTAMP_FORMATS])
    diff = df.select(parse_utc_wallclock("x").alias("a"), unguarded.alias("b")).filter(~F.col("a").eqNullSafe(F.col("b")))
    assert diff.count() == 0


def test_strict_quantity_rule(session):
    lines = [("a", "10", "2"), ("a", "20", "0"), ("a", "NaN", "-1"), ("a", "30", None), ("a", "x", "0"), ("b", "5", "1")]
    raw = session.createDataFrame([(f, "O1", "P1", s, q, "card") for f, s, q in lines],
                                  "_source_file_path string, order_id string, product_id string, sales string, "
                                  "quantity string, payment_type string")
    strict = quality.stage_transactions(raw, strict_quantity=True)
    found = {r[0]: tuple(r)[1:] for r in quality.strict_quantity_impact(strict).collect()}
    usual = quality.stage_transactions(raw).clean().groupBy("_source_file_path").count().collect()
    assert {f: n[0] for f, n in found.items()} == {r[0]: r[1] for r in usual}
    assert found["b"] == (1, 1, 0, 0.0)
    assert found["a"][1] == 1 and found["a"][3] == 20.0
    reasons = {r[0] for r in strict.quarantine().filter("quantity_raw is null").select("failure_reasons").collect()}
    assert reasons == {"null_quantity;non_positive_quantity_or_null"}


def test_numbers_that_only_programming_languages_read(session):
    texts = ["12d", "12D ", "1e3f", "0x1p3", "0X1P3d", "1e3", " -.5 ", "inf", "x", None]
    assert one_column(session, texts, read_double) == [None, None, None, None, None, 1000.0, -0.5, float("inf"), None, None]
    assert one_column(session, ["$$5", "$", "1,,0", "$ 7", "", " $8,0 "], parse_money) == [None, None, 10.0, 7.0, None, 80.0]
    assert one_column(session, ["%", "5%%", "1,0%"], parse_discount) == [None, None, None]


def test_refreshes_test_the_rules_on_parsed_values(session):
    lines = session.createDataFrame([("O1", "P1", "$1,200", "2", "card"), ("O2", "P1", "-5", "1", "card"), (None, "P2", "7", "?", None)],
                                    "order_id string, product_id string, sales string, quantity string, payment_type string")
    staged = quality.stage("transactions", lines)
    once = refresh._parsed_once(staged)
    for name in ("clean", "quarantine"):
        plan = getattr(once, name)()._jdf.queryExecution().optimizedPlan().toString()
        assert [line for line in plan.splitlines() if "Filter" in line and "failure_reasons" in line]
        kept = [c for c in getattr(staged, name)().columns if not c.startswith("silver_")]
        rows, expected = (sorted(map(str, getattr(s, name)().select(kept).collect())) for s in (once, staged))
        assert rows == expected and rows
