"""Silver layer: harmonise each raw feed, tag rule failures and split clean from quarantined rows.

Each entity has a *staging* projection (one ``select`` of native expressions
over the bronze rows, carrying every failed rule code in ``failure_reasons``)
and two complementary filters over it: the clean table and the quarantine
table. Together they hold every bronze row exactly once. Nothing here
shuffles: the silver layer is a pure map over bronze partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import (
    parse_date,
    parse_discount,
    parse_money,
    parse_quantity,
    parse_utc_wallclock,
    read_double,
)
from martlake.functions.vocab import (
    is_blank,
    normalize_region,
    normalize_return_status,
    normalize_segment,
    normalize_ship_mode,
)

ENTITIES: tuple[str, ...] = ("customers", "orders", "transactions", "returns", "products", "vendors")

# Column spellings of each harmonised field, in precedence order.
CUSTOMER_ID_ALIASES = ("customer_id", "customerid", "cust_id", "customer_identifier")
CUSTOMER_EMAIL_ALIASES = ("customer_email", "email_address")
CUSTOMER_NAME_ALIASES = ("customer_name", "full_name")
RETURN_ALIASES = {
    "order_id": ("orderid", "order_id"),
    "return_reason": ("reason", "return_reason"),
    "refund_amount": ("amount", "refund_amount"),
    "return_date": ("date_of_return", "return_date"),
    "return_status": ("status", "return_status"),
}
ORDER_TIME_COLUMNS = (
    "order_purchase_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_TIME_PARSED = {
    "order_purchase_date": "order_purchase_ts",
    "order_approved_at": "order_approved_ts",
    "order_delivered_carrier_date": "order_delivered_carrier_ts",
    "order_delivered_customer_date": "order_delivered_customer_ts",
    "order_estimated_delivery_date": "order_estimated_delivery_ts",
}
# Lower-cased source path fragment of the customer file whose city and state values are swapped.
SWAPPED_CITY_STATE_PATH = "customers_4"
VENDOR_ID_PATTERN = r"^VEN[0-9]{2}$"
VALID_RETURN_STATUSES = ("Rejected", "Approved", "Pending")
EMAIL_PLACEHOLDER = "missing_email"


_COLUMN_CACHE: dict[int, tuple[DataFrame, dict[str, str]]] = {}


def _lowered_columns(df: DataFrame) -> dict[str, str]:
    """Lower-cased name → actual name, fetched from the JVM once per frame."""
    hit = _COLUMN_CACHE.get(id(df))
    if hit is None or hit[0] is not df:
        hit = (df, {c.lower(): c for c in df.columns})
        if len(_COLUMN_CACHE) > 256:
            _COLUMN_CACHE.clear()
        _COLUMN_CACHE[id(df)] = hit
    return hit[1]


def col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """The column if the frame has it (case-insensitively), else a typed NULL."""
    lowered = _lowered_columns(df)
    if name.lower() in lowered:
        return F.col(f"`{lowered[name.lower()]}`")
    return F.lit(None).cast(dtype)


def first_present(df: DataFrame, names: Sequence[str], transform=None) -> Column:
    """First non-NULL value over several spellings; absent spellings count as NULL."""
    cols = [col_or_null(df, n) for n in names]
    if transform is not None:
        cols = [transform(c) for c in cols]
    return F.coalesce(*cols)


def tag_failures(rules: Sequence[tuple[str, Column]]) -> Column:
    """Codes of all failed rules joined by ``;`` in rule order; ``""`` when none fails.

    A rule whose test evaluates to NULL does not fail.
    """
    return F.concat_ws(";", *[F.when(test, F.lit(code)) for code, test in rules])


def repair_swapped_columns(a: Column, b: Column, source_path: Column, fragment: str) -> tuple[Column, Column]:
    """The two columns with their values exchanged on rows whose lower-cased source path contains ``fragment``.

    For a file whose values sit in each other's column (read by name, the
    header and values disagree), e.g. city and state.
    """
    swapped = F.lower(source_path).contains(fragment)
    return F.when(swapped, b).otherwise(a), F.when(swapped, a).otherwise(b)


def impute_with_flag(value: Column, placeholder: str) -> tuple[Column, Column]:
    """NULL or blank becomes ``placeholder`` (flag true); anything else is trimmed (flag false)."""
    missing = is_blank(value)
    return F.when(missing, F.lit(placeholder)).otherwise(F.trim(value)), missing


def order_milestones(purchase: Column, approved: Column, carrier: Column, delivered: Column) -> dict[str, Column]:
    """Milestone fields of an order from its parsed times.

    A missing approval takes the purchase time and is flagged as automatic.
    The two delay flags mean the milestone time is missing, not that it is late.
    """
    return {
        "order_approved_ts": F.coalesce(approved, purchase),
        "auto_approved_flag": approved.isNull(),
        "carrier_delay_flag": carrier.isNull(),
        "customer_delay_flag": delivered.isNull(),
        "carrier_fulfillment_status": F.when(carrier.isNull(), F.lit("Not picked"))
        .otherwise(F.lit("Picked up / in transit")),
        "customer_delivery_status": F.when(delivered.isNull(), F.lit("Not delivered")).otherwise(F.lit("Delivered")),
    }


@dataclass(frozen=True)
class Staged:
    """Harmonised rows of one entity with their failure codes, and the two output layouts."""

    entity: str
    rows: DataFrame
    clean_columns: tuple[str, ...]
    quarantine_columns: tuple[str, ...]
    projection: tuple[Column, ...] = ()

    def clean(self) -> DataFrame:
        return self.rows.filter(F.col("failure_reasons") == "").select(*self.clean_columns)

    def quarantine(self) -> DataFrame:
        return self.rows.filter(F.col("failure_reasons") != "").select(*self.quarantine_columns)


def _run_time(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.current_timestamp()


def stage_customers(raw: DataFrame, run_ts: Column | None = None,
                    swapped_path: str = SWAPPED_CITY_STATE_PATH) -> Staged:
    """Customers: coalesce id, email and name spellings, map segment and region, repair swapped city/state."""
    cid = first_present(raw, CUSTOMER_ID_ALIASES, F.trim)
    email, email_missing = impute_with_flag(first_present(raw, CUSTOMER_EMAIL_ALIASES), EMAIL_PLACEHOLDER)
    city, state = repair_swapped_columns(col_or_null(raw, "city"), col_or_null(raw, "state"),
                                         col_or_null(raw, "_source_file_path"), swapped_path)
    segment = normalize_segment(col_or_null(raw, "segment"))
    country = col_or_null(raw, "country")
    rules = [
        ("null_customer_id", cid.isNull() | (cid == "")),
        ("Not_valid_segment_or_null", segment.isNull()),
        ("non_us_country", country.isNotNull() & (F.trim(country) != "United States")),
    ]
    projection = (
        cid.alias("customer_id"),
        col_or_null(raw, "customerid").alias("customerid"),
        col_or_null(raw, "cust_id").alias("cust_id"),
        col_or_null(raw, "customer_identifier").alias("customer_identifier"),
        email.alias("customer_email"),
        col_or_null(raw, "email_address").alias("email_address"),
        first_present(raw, CUSTOMER_NAME_ALIASES).alias("customer_name"),
        col_or_null(raw, "full_name").alias("full_name"),
        segment.alias("segment"),
        country.alias("country"),
        city.alias("city"),
        state.alias("state"),
        col_or_null(raw, "postal_code").alias("postal_code"),
        normalize_region(col_or_null(raw, "region")).alias("region"),
        email_missing.alias("email_missing_flag"),
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    clean = ("customer_id", "customer_email", "customer_name", "segment", "country", "city", "state",
             "postal_code", "region", "email_missing_flag", "_source_file_path", "bronze_ingest_ts",
             "silver_load_ts")
    quarantine = ("customer_id", "customerid", "cust_id", "customer_identifier", "customer_email",
                  "email_address", "customer_name", "full_name", "segment", "country", "city", "state",
                  "postal_code", "region", "email_missing_flag", "failure_reasons", "_ingest_timestamp",
                  "_source_file_path", "bronze_ingest_ts", "silver_load_ts AS silver_evaluated_at")
    return Staged("customers", rows, clean, _exprs(quarantine), projection)


def stage_orders(raw: DataFrame, run_ts: Column | None = None) -> Staged:
    """Orders: parse five milestone times, fill missing approvals, derive delivery flags and map ship mode."""
    parsed = {c: parse_utc_wallclock(col_or_null(raw, c)) for c in ORDER_TIME_COLUMNS}
    purchase = parsed["order_purchase_date"]
    approved_raw = parsed["order_approved_at"]
    carrier = parsed["order_delivered_carrier_date"]
    delivered = parsed["order_delivered_customer_date"]
    milestones = order_milestones(purchase, approved_raw, carrier, delivered)
    vendor = col_or_null(raw, "vendor_id")
    ship_raw = col_or_null(raw, "ship_mode")
    rules = [
        ("null_order_id", is_blank(col_or_null(raw, "order_id"))),
        ("null_customer_id", is_blank(col_or_null(raw, "customer_id"))),
        ("unparseable_order_purchase_date", purchase.isNull()),
        ("null_ship_mode", ship_raw.isNull()),
        ("null_vendor_id", is_blank(vendor)),
        ("invalid_vendor_id", vendor.isNotNull() & ~F.trim(vendor).rlike(VENDOR_ID_PATTERN)),
    ]
    projection = (
        col_or_null(raw, "order_id").alias("order_id"),
        col_or_null(raw, "customer_id").alias("customer_id"),
        vendor.alias("vendor_id"),
        normalize_ship_mode(ship_raw).alias("ship_mode"),
        col_or_null(raw, "order_status").alias("order_status"),
        *[col_or_null(raw, c).alias(c) for c in ORDER_TIME_COLUMNS],
        purchase.alias("order_purchase_ts"),
        milestones["order_approved_ts"].alias("order_approved_ts"),
        carrier.alias("order_delivered_carrier_ts"),
        delivered.alias("order_delivered_customer_ts"),
        parsed["order_estimated_delivery_date"].alias("order_estimated_delivery_ts"),
        *[milestones[k].alias(k) for k in ("auto_approved_flag", "carrier_delay_flag", "customer_delay_flag",
                                           "carrier_fulfillment_status", "customer_delivery_status")],
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    clean = ("order_id", "customer_id", "vendor_id", "ship_mode", "order_status",
             *[f"{ORDER_TIME_PARSED[c]} AS {c}" for c in ORDER_TIME_COLUMNS],
             "auto_approved_flag", "carrier_delay_flag", "customer_delay_flag", "carrier_fulfillment_status",
             "customer_delivery_status", "_source_file_path", "bronze_ingest_ts", "silver_load_ts")
    quarantine = ("order_id", "customer_id", "vendor_id", "ship_mode", "order_status", *ORDER_TIME_COLUMNS,
                  *ORDER_TIME_PARSED.values(), "auto_approved_flag", "carrier_delay_flag",
                  "customer_delay_flag", "carrier_fulfillment_status", "customer_delivery_status",
                  "failure_reasons", "_ingest_timestamp", "_source_file_path", "bronze_ingest_ts",
                  "silver_load_ts AS silver_evaluated_at")
    return Staged("orders", rows, _exprs(clean), _exprs(quarantine), projection)


STRICT_QUANTITY_RULE = "non_positive_quantity_or_null"


def stage_transactions(raw: DataFrame, run_ts: Column | None = None, strict_quantity: bool = False) -> Staged:
    """Order lines: read money, quantity, discount and profit text; payment fields pass through.

    With ``strict_quantity``, lines without a positive quantity are rejected.
    """
    order_id = first_present(raw, ("order_id",))
    product_id = first_present(raw, ("product_id",))
    sales_raw = first_present(raw, ("sales",))
    sales = parse_money(sales_raw)
    quantity = parse_quantity(col_or_null(raw, "quantity"))
    profit = read_double(col_or_null(raw, "profit"))
    payment = col_or_null(raw, "payment_type")
    rules = [
        ("null_order_id", is_blank(order_id)),
        ("null_product_id", is_blank(product_id)),
        ("unparseable_sales", sales.isNull()),
        ("null_quantity", quantity.isNull()),
        ("null_payment_type", payment.isNull()),
        ("negative_sales", sales < 0),
        # Unless strict, this rule requires NULL and non-positive at once, so never fails.
        (STRICT_QUANTITY_RULE, quantity.isNull() | (quantity <= 0) if strict_quantity
         else quantity.isNull() & (quantity <= 0)),
    ]
    projection = (
        order_id.alias("order_id"),
        product_id.alias("product_id"),
        sales_raw.alias("sales"),
        sales.alias("sales_amount"),
        quantity.alias("quantity"),
        parse_discount(col_or_null(raw, "discount")).alias("discount"),
        profit.alias("profit"),
        profit.isNull().alias("profit_missing_flag"),
        col_or_null(raw, "quantity").alias("quantity_raw"),
        col_or_null(raw, "discount").alias("discount_raw"),
        col_or_null(raw, "profit").alias("profit_raw"),
        payment.alias("payment_type"),
        col_or_null(raw, "payment_installments").alias("payment_installments"),
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    clean = ("order_id", "product_id", "sales_amount", "quantity", "discount", "profit", "profit_missing_flag",
             "payment_type", "payment_installments", "_source_file_path", "bronze_ingest_ts", "silver_load_ts")
    quarantine = ("order_id", "product_id", "sales", "sales_amount", "quantity", "discount", "profit",
                  "profit_missing_flag", "quantity_raw", "discount_raw", "profit_raw", "payment_type",
                  "payment_installments", "failure_reasons", "_ingest_timestamp", "_source_file_path",
                  "bronze_ingest_ts", "silver_load_ts AS silver_evaluated_at")
    return Staged("transactions", rows, clean, _exprs(quarantine), projection)


def stage_returns(raw: DataFrame, run_ts: Column | None = None) -> Staged:
    """Return claims: coalesce the two field spellings, parse amount and date, map status."""
    order_id = first_present(raw, RETURN_ALIASES["order_id"])
    reason = first_present(raw, RETURN_ALIASES["return_reason"])
    amount = parse_money(first_present(raw, RETURN_ALIASES["refund_amount"]))
    rdate = parse_date(first_present(raw, RETURN_ALIASES["return_date"]))
    status = normalize_return_status(first_present(raw, RETURN_ALIASES["return_status"]))
    rules = [
        ("null_order_id_or_not_valid", is_blank(order_id) | (order_id == "?")),
        ("unparseable_return_date", rdate.isNull()),
        ("null_refund_amount_or_not_valid", amount.isNull()),
        ("null_return_reason_or_not_valid", reason.isNull() | (reason == "?")),
        ("invalid_return_status", status.isNotNull() & ~status.isin(list(VALID_RETURN_STATUSES))),
    ]
    second = [RETURN_ALIASES[k][0] for k in RETURN_ALIASES]
    projection = (
        order_id.alias("order_id"),
        reason.alias("return_reason"),
        amount.alias("refund_amount"),
        rdate.alias("return_date"),
        status.alias("return_status"),
        *[col_or_null(raw, c).alias(c) for c in second],
        *[col_or_null(raw, k).alias(f"{k}_raw") for k in RETURN_ALIASES],
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    clean = ("order_id", "return_reason", "refund_amount", "return_date", "return_status", "_source_file_path",
             "bronze_ingest_ts", "silver_load_ts")
    quarantine = ("order_id", "return_reason", "refund_amount", "return_date", "return_status", *second,
                  *[f"{k}_raw" for k in RETURN_ALIASES], "failure_reasons", "_ingest_timestamp",
                  "_source_file_path", "bronze_ingest_ts", "silver_load_ts AS silver_evaluated_at")
    return Staged("returns", rows, clean, _exprs(quarantine), projection)


LINEAGE = ("_ingest_timestamp", "_source_file_path")


def stage_products(raw: DataFrame, run_ts: Column | None = None) -> Staged:
    """Catalogue: two presence rules; every other column passes through except ``_rescued_data``."""
    feed = [c for c in raw.columns if c.lower() != "_rescued_data" and c not in LINEAGE]
    pid, pname = col_or_null(raw, "product_id"), col_or_null(raw, "product_name")
    rules = [("null_product_id", is_blank(pid)), ("empty_product_name", is_blank(pname))]
    projection = (
        *[F.col(f"`{c}`") for c in feed],
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    quoted = [f"`{c}`" for c in feed]
    clean = (*quoted, "_ingest_timestamp", "_source_file_path", "bronze_ingest_ts", "silver_load_ts")
    quarantine = (*quoted, "failure_reasons", "_ingest_timestamp", "_source_file_path",
                  "silver_load_ts AS silver_evaluated_at")
    return Staged("products", rows, _exprs(clean), _exprs(quarantine), projection)


def stage_vendors(raw: DataFrame, run_ts: Column | None = None) -> Staged:
    """Vendors: trimmed id and name must both be present."""
    vid, vname = col_or_null(raw, "vendor_id"), col_or_null(raw, "vendor_name")
    rules = [("null_vendor_id", is_blank(vid)), ("null_vendor_name", is_blank(vname))]
    projection = (
        vid.alias("vendor_id_raw"),
        vname.alias("vendor_name_raw"),
        F.trim(vid).alias("vendor_id"),
        F.trim(vname).alias("vendor_name"),
        tag_failures(rules).alias("failure_reasons"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("_ingest_timestamp"),
        col_or_null(raw, "_source_file_path").alias("_source_file_path"),
        col_or_null(raw, "_ingest_timestamp", "timestamp").alias("bronze_ingest_ts"),
        _run_time(run_ts).alias("silver_load_ts"),
    )
    rows = raw.select(*projection)
    clean = ("vendor_id", "vendor_name", "_source_file_path", "bronze_ingest_ts", "silver_load_ts")
    quarantine = ("vendor_id_raw AS vendor_id", "vendor_name_raw AS vendor_name", "failure_reasons",
                  "_ingest_timestamp", "_source_file_path", "silver_load_ts AS silver_evaluated_at")
    return Staged("vendors", rows, clean, _exprs(quarantine), projection)


STAGERS = {
    "customers": stage_customers,
    "orders": stage_orders,
    "transactions": stage_transactions,
    "returns": stage_returns,
    "products": stage_products,
    "vendors": stage_vendors,
}


def _exprs(items: Sequence[str]) -> tuple:
    """Column list where ``"a AS b"`` entries become renaming expressions."""
    out = []
    for item in items:
        if " AS " in item:
            src, dst = item.split(" AS ")
            out.append(F.col(src).alias(dst))
        else:
            out.append(item)
    return tuple(out)


_PROJECTIONS: dict[tuple, tuple] = {}


def stage(entity: str, raw: DataFrame, run_ts: Column | None = None) -> Staged:
    """Harmonise and tag one entity's raw rows.

    Column expressions refer to columns by name, so the projection built for
    one frame fits any frame with the same schema; it is kept per entity,
    schema and application and reused, which saves rebuilding several hundred
    expressions for every query. A caller-supplied ``run_ts`` bypasses reuse.
    """
    if run_ts is not None:
        return STAGERS[entity](raw, run_ts)
    key = (entity, raw.schema.json(), raw.sparkSession.sparkContext.applicationId)
    hit = _PROJECTIONS.get(key)
    if hit is None:
        staged = STAGERS[entity](raw, None)
        if len(_PROJECTIONS) > 64:
            _PROJECTIONS.clear()
        _PROJECTIONS[key] = (staged.projection, staged.clean_columns, staged.quarantine_columns)
        return staged
    projection, clean, quarantine = hit
    return Staged(entity, raw.select(*projection), clean, quarantine, projection)


# ---------------------------------------------------------------- expectations and summaries

def _not_null(c: str) -> Column:
    return F.col(c).isNotNull()


def _expectations() -> list[tuple[str, str, Column]]:
    """Named expectations on the clean silver tables: (entity, name, passing test)."""
    nn = _not_null
    return [
        ("customers", "valid_customer_id", nn("customer_id")),
        ("orders", "valid_order_id", nn("order_id")),
        ("orders", "valid_customer_id", nn("customer_id")),
        ("orders", "valid_purchase_date", nn("order_purchase_date")),
        ("orders", "valid_vendor_id", F.col("vendor_id").rlike(VENDOR_ID_PATTERN)),
        ("transactions", "valid_order_id", nn("order_id")),
        ("transactions", "valid_product_id", nn("product_id")),
        ("returns", "valid_order_id", nn("order_id")),
        ("returns", "valid_refund_amount", nn("refund_amount")),
        ("returns", "valid_return_date", nn("return_date")),
        ("products", "valid_product_id", nn("product_id")),
        ("vendors", "valid_vendor_id", nn("vendor_id")),
    ]


def expectation_metrics(clean: dict[str, DataFrame]) -> DataFrame:
    """Passing and failing row counts of each named expectation; expectations never drop rows.

    One aggregate pass per clean table computes all of its expectations, and
    the per-table results are stacked into rows.
    """
    parts = []
    for entity in ENTITIES:
        checks = [e for e in _expectations() if e[0] == entity]
        df = clean[entity]
        aggs = []
        for _, name, test in checks:
            ok = F.coalesce(test, F.lit(False))
            aggs.append(F.count_if(ok).alias(f"{name}__pass"))
            aggs.append(F.count_if(~ok).alias(f"{name}__fail"))
        agg = df.agg(*aggs)
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(entity).alias("entity"), F.lit(name).alias("expectation"),
                     F.col(f"{name}__pass").cast("bigint").alias("passed_count"),
                     F.col(f"{name}__fail").cast("bigint").alias("failed_count"))
            for _, name, _ in checks
        ])).alias("e")).select("e.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(frames: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per entity with the frame's row count under ``name``; empty frames count 0."""
    parts = [frames[e].agg(F.count(F.lit(1)).cast("bigint").alias(name)).select(F.lit(e).alias("entity"), name)
             for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_run_summary(clean: dict[str, DataFrame], quarantine: dict[str, DataFrame],
                        evaluated_at: Column | None = None) -> DataFrame:
    """Accepted and rejected row counts per entity, always six rows, with one evaluation time."""
    acc = row_counts(clean, "accepted_count")
    rej = row_counts(quarantine, "rejected_count")
    return (acc.join(rej, "entity")
            .select("entity", "accepted_count", "rejected_count", _run_time(evaluated_at).alias("evaluated_at")))


def staged_run_summary(staged: Mapping[str, Staged], evaluated_at: Column | None = None) -> DataFrame:
    """The same summary of rows that are not stored yet; each feed is read once for both counts."""
    passes = F.col("failure_reasons") == ""
    parts = [staged[e].rows.agg(F.count_if(passes).alias("accepted_count"), F.count_if(~passes).alias("rejected_count"))
             .select(F.lit(e).alias("entity"), "*", _run_time(evaluated_at).alias("evaluated_at")) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def strict_quantity_impact(strict: Staged) -> DataFrame:
    """Per landed file, the order lines and sales that only the strict quantity rule rejects.

    ``strict`` holds lines staged with that rule. NULL and NaN sales count as nothing.
    """
    passes, lost = F.col("failure_reasons") == "", F.col("failure_reasons") == STRICT_QUANTITY_RULE
    sales = F.when(lost & ~F.isnan("sales_amount"), F.col("sales_amount"))
    return strict.rows.groupBy("_source_file_path").agg(
        F.count_if(passes | lost).alias("clean_lines"),
        F.count_if(passes).alias("strict_clean_lines"),
        F.count_if(lost).alias("lost_lines"),
        F.coalesce(F.sum(sales), F.lit(0.0)).alias("lost_sales"),
    )


def issue_summary(quarantine: dict[str, DataFrame]) -> DataFrame:
    """Rows per entity and rejection code; a row counts once for each of its codes."""
    parts = []
    for e in ENTITIES:
        codes = (quarantine[e]
                 .select(F.explode(F.split(F.col("failure_reasons"), ";")).alias("code"))
                 .select(F.trim("code").alias("issue_type"))
                 .filter(F.col("issue_type") != ""))
        parts.append(codes.groupBy("issue_type")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_record_count"))
                     .select(F.lit(e).alias("entity_name"), "issue_type", "rejected_record_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Field tested by each rejection code, used to label audit rows.
ISSUE_FIELDS: dict[str, str] = {
    "null_customer_id": "customer_id",
    "Not_valid_segment_or_null": "segment",
    "non_us_country": "country",
    "null_order_id": "order_id",
    "null_order_id_or_not_valid": "order_id",
    "unparseable_order_purchase_date": "order_purchase_date",
    "null_ship_mode": "ship_mode",
    "null_vendor_id": "vendor_id",
    "invalid_vendor_id": "vendor_id",
    "null_product_id": "product_id",
    "null_quantity": "quantity",
    "non_positive_quantity_or_null": "quantity",
    "unparseable_sales": "sales_amount",
    "negative_sales": "sales_amount",
    "null_payment_type": "payment_type",
    "null_refund_amount_or_not_valid": "refund_amount",
    "unparseable_return_date": "return_date",
    "invalid_return_status": "return_status",
    "null_return_reason_or_not_valid": "return_reason",
    "empty_product_name": "product_name",
    "null_vendor_name": "vendor_name",
}
UNMAPPED_FIELD = "(see Silver rule for this entity)"


def issue_fields(summary: DataFrame, fields: dict[str, str] = ISSUE_FIELDS) -> DataFrame:
    """Attach the field each rejection code tests, from a literal map, with a generic default."""
    lookup = F.create_map(*[x for k, v in fields.items() for x in (F.lit(k), F.lit(v))])
    return summary.select(
        "entity_name",
        F.coalesce(F.try_element_at(lookup, F.col("issue_type")), F.lit(UNMAPPED_FIELD)).alias("field_affected"),
        "issue_type",
        "rejected_record_count",
    )
