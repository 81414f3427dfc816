"""Runnable jobs: each takes a session and the folder holding the raw retail tables and returns a DataFrame.

The folder holds the six bronze feeds (``bronze_customers`` … ``bronze_vendors``)
and the assistant's ``user_questions`` and ``model_replies`` as Parquet tables.
Jobs that write tables write them under the lake root (see
``martlake.sources.tables.lake_root``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum
from martlake.operators import (
    audience,
    baskets,
    changes,
    dashboard,
    keywords,
    kpis,
    leakage,
    narrate,
    operations,
    people,
    profiling,
    propensity,
    quality,
    retrieval,
    returned_items,
    risk,
    shifts,
    star,
)
from martlake.plans.incremental import add_batch
from martlake.plans.model import RetailModel
from martlake.plans.refresh import GOLD, GOLD_PARTITIONING, GOLD_TABLE_FILES, SILVER, refresh_gold, refresh_silver, store_silver
from martlake.session import materialize
from martlake.sources.tables import (
    BRONZE_TABLES,
    append_log,
    export_csv,
    fresh_folder,
    read_bronze,
    read_csv_export,
    read_table,
    table_path,
    write_snapshot,
)
from martlake.streaming import bursts


def model_of(spark: SparkSession, data_dir: str) -> RetailModel:
    """The retail model over the bronze feeds stored in ``data_dir``."""
    return RetailModel(read_bronze(spark, data_dir))


def _now(spark: SparkSession) -> Column:
    """The run's time, the same in all rows that a job returns and stores."""
    return F.lit(spark.range(1).select(F.current_timestamp()).first()[0])


# ------------------------------------------------------------------ refreshes

def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise and split all six feeds, write silver, and report counts per entity."""
    return refresh_silver(spark, read_bronze(spark, data_dir))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver, then build and write the eleven gold tables and report their row counts."""
    _, silver = store_silver(spark, read_bronze(spark, data_dir))
    return refresh_gold(spark, silver=silver)


# ------------------------------------------------------------------ silver

def _silver(entity: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return write_snapshot(model_of(spark, data_dir).silver(entity), table_path(spark, SILVER, entity))
    job.__name__ = f"silver_{entity}"
    job.__doc__ = f"Clean silver {entity}: harmonised rows that pass every {entity} rule; replaces the stored table."
    return job


def _quarantine(entity: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return write_snapshot(model_of(spark, data_dir).quarantine[entity],
                              table_path(spark, SILVER, f"quarantine_{entity}"))
    job.__name__ = f"quarantine_{entity}"
    job.__doc__ = f"Quarantined {entity}: rows failing any {entity} rule, with their failure codes; replaces the stored table."
    return job


silver_customers = _silver("customers")
silver_orders = _silver("orders")
silver_transactions = _silver("transactions")
silver_returns = _silver("returns")
silver_products = _silver("products")
silver_vendors = _silver("vendors")
quarantine_customers = _quarantine("customers")
quarantine_orders = _quarantine("orders")
quarantine_transactions = _quarantine("transactions")
quarantine_returns = _quarantine("returns")
quarantine_products = _quarantine("products")
quarantine_vendors = _quarantine("vendors")


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of the twelve named expectations on the clean tables."""
    return quality.expectation_metrics(model_of(spark, data_dir).clean)


def quality_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected counts per entity of one silver evaluation."""
    m = model_of(spark, data_dir)
    summary = quality.staged_run_summary(m.staged, m.run_ts)
    return write_snapshot(summary, table_path(spark, SILVER, "quality_run_summary"))


def strict_quantity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sales per landed file that a strict quantity rule would remove; stores both strict tables."""
    m = model_of(spark, data_dir)
    strict = quality.stage_transactions(read_bronze(spark, data_dir)["transactions"], m.run_ts, strict_quantity=True)
    write_snapshot(strict.clean(), table_path(spark, SILVER, "transactions_strict"))
    write_snapshot(strict.quarantine(), table_path(spark, SILVER, "quarantine_transactions_strict"))
    return quality.strict_quantity_impact(strict)


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per entity and rejection code."""
    return quality.issue_summary(model_of(spark, data_dir).quarantine)


def issue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine counts per entity and code, with the field each code tests."""
    return quality.issue_fields(quality.issue_summary(model_of(spark, data_dir).quarantine))


# ------------------------------------------------------------------ gold (each job replaces its stored table)

def _gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return write_snapshot(getattr(model_of(spark, data_dir), name), table_path(spark, GOLD, GOLD_TABLE_FILES[name]),
                          partition_by=GOLD_PARTITIONING.get(name, ()))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension."""
    return _gold(spark, data_dir, "dim_region")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over observed order and return dates."""
    return _gold(spark, data_dir, "dim_date")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension."""
    return _gold(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension."""
    return _gold(spark, data_dir, "dim_product")


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension."""
    return _gold(spark, data_dir, "dim_vendor")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact."""
    return _gold(spark, data_dir, "fact_sales")


def fact_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact."""
    return _gold(spark, data_dir, "fact_return")


def fact_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and claims dropped by the fact joins, by reason."""
    m = model_of(spark, data_dir)
    return star.fact_orphan_counts(m.silver("transactions"), m.silver("returns"), m.silver("orders"),
                                   m.silver("customers"))


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart per customer region."""
    return _gold(spark, data_dir, "monthly_revenue_by_region")


def customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and refunds per customer and region."""
    return _gold(spark, data_dir, "customer_return_summary")


def vendor_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor gross sales, refunds and refund ratio."""
    return _gold(spark, data_dir, "vendor_return_rate")


def product_region_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart per product and customer region."""
    return _gold(spark, data_dir, "product_region_monthly")


# ------------------------------------------------------------------ return risk

def _matched(m: RetailModel) -> DataFrame:
    return risk.match_returns(m.fact_return, m.dim_customer, m.fact_sales)


def _scored(m: RetailModel) -> DataFrame:
    matched = _matched(m)
    return risk.score_return_risk(risk.return_profile(matched), risk.top_return_reason(matched))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns with customer attributes and an order-found marker."""
    return _matched(model_of(spark, data_dir))


def return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer return measures."""
    return risk.return_profile(_matched(model_of(spark, data_dir)))


def top_return_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent return reason."""
    return risk.top_return_reason(_matched(model_of(spark, data_dir)))


def score_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return-risk flags, score and broken rules per customer."""
    return _scored(model_of(spark, data_dir))


def flag_return_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose return-risk score reaches 40."""
    return risk.flag_customers(_scored(model_of(spark, data_dir)))


# ------------------------------------------------------------------ executive KPIs

def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide totals."""
    return kpis.company_totals(model_of(spark, data_dir).monthly_revenue_by_region)


def region_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region sales, profit and margin with the top and lowest-margin region marked."""
    return kpis.region_margins(model_of(spark, data_dir).monthly_revenue_by_region)


def vendor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor portfolio totals and refund rate."""
    return kpis.vendor_portfolio(model_of(spark, data_dir).vendor_return_rate)


def vendor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors ranked by refund ratio: top five and the lowest."""
    return kpis.vendor_ranking(model_of(spark, data_dir).vendor_return_rate)


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-region pairs ranked by low sales with the slowest fifth flagged."""
    return kpis.slow_movers(model_of(spark, data_dir).product_region_monthly)


def slow_mover_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure of slow-moving pairs overall and per region."""
    return kpis.slow_mover_exposure(kpis.slow_movers(model_of(spark, data_dir).product_region_monthly))


def _stored_marts(m: RetailModel) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three marts the KPI payloads read, each computed once and checkpointed.

    The payloads read each mart from several branches; the marts are small
    (bounded by months, regions, vendors and products), so storing them once is
    cheaper than recomputing the facts for every branch.
    """
    return (materialize(m.monthly_revenue_by_region), materialize(m.vendor_return_rate),
            materialize(m.product_region_monthly))


def kpi_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three JSON KPI payloads for the executive summaries."""
    return kpis.kpi_payloads(*_stored_marts(model_of(spark, data_dir)))


def revenue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small JSON revenue snapshot."""
    return kpis.revenue_snapshot(model_of(spark, data_dir).monthly_revenue_by_region)


def vendor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small JSON vendor snapshot."""
    return kpis.vendor_snapshot(model_of(spark, data_dir).vendor_return_rate)


# ------------------------------------------------------------------ dashboard (no filter selected)

def slice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales slice with region names (no region or segment chosen)."""
    return dashboard.slice_mart(model_of(spark, data_dir).fact_sales)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures."""
    return dashboard.headline_kpis(dashboard.slice_mart(model_of(spark, data_dir).fact_sales))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per region with the strongest and weakest marked."""
    return dashboard.revenue_by_region(dashboard.slice_mart(model_of(spark, data_dir).fact_sales))


def customer_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment."""
    return dashboard.customer_segment_counts(dashboard.slice_customers(model_of(spark, data_dir).dim_customer))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, profit and distinct orders."""
    return dashboard.monthly_trend(dashboard.slice_mart(model_of(spark, data_dir).fact_sales))


def top_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent return reasons."""
    return dashboard.top_return_reasons(dashboard.slice_returns(model_of(spark, data_dir).fact_return))


def return_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds, returns and distinct orders per return status."""
    return dashboard.return_status_breakdown(dashboard.slice_returns(model_of(spark, data_dir).fact_return))


def return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-return customers and pending returns."""
    m = model_of(spark, data_dir)
    return dashboard.return_alerts(m.customer_return_summary, dashboard.slice_returns(m.fact_return))


def top_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customer-region rows with the most returns."""
    return dashboard.top_returners(model_of(spark, data_dir).customer_return_summary)


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten vendor names with the highest sales and their margin."""
    m = model_of(spark, data_dir)
    return dashboard.vendor_performance(dashboard.slice_mart(m.fact_sales), m.dim_vendor)


def margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per customer segment."""
    return dashboard.margin_by_segment(dashboard.slice_mart(model_of(spark, data_dir).fact_sales))


def dashboard_refresh(spark: SparkSession, data_dir: str, regions: Sequence[str] = ("East", "West"),
                      segments: Sequence[str] = ("Consumer",)) -> DataFrame:
    """Every dashboard measure for the chosen regions and customer segments."""
    m = model_of(spark, data_dir)
    return dashboard.all_measures(m.fact_sales, m.fact_return, m.dim_customer, m.customer_return_summary, m.dim_vendor,
                                  regions, segments)


# ------------------------------------------------------------------ retrieval and generated text

def user_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_questions")


def _corpus(m: RetailModel) -> DataFrame:
    return retrieval.corpus(m.dim_product, m.product_region_monthly, m.dim_vendor, m.vendor_return_rate)


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieval documents for products."""
    m = model_of(spark, data_dir)
    return retrieval.product_documents(m.dim_product, m.product_region_monthly, m.sales_tasks)


def vendor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieval documents for vendors."""
    m = model_of(spark, data_dir)
    return retrieval.vendor_documents(m.dim_vendor, m.vendor_return_rate)


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit vectors for every corpus document and question (offline hashing encoder)."""
    return retrieval.embed_documents(_corpus(model_of(spark, data_dir)), user_questions(spark, data_dir))


def _hits(spark: SparkSession, data_dir: str, encoder=None) -> tuple[DataFrame, DataFrame]:
    """Embedded questions and their exact top-12 hits.

    What the documents tell is stored first, in columns and in several files per
    core, since each block of questions reads it again. The texts, many times
    larger, are made where they are encoded and searched, and never stored or shuffled.
    """
    questions = user_questions(spark, data_dir)
    m = model_of(spark, data_dir)
    tasks = m.sales_tasks or 2 * spark.sparkContext.defaultParallelism
    sales = write_snapshot(retrieval.product_sales(m.dim_product, m.product_region_monthly, tasks),
                           fresh_folder(spark, "reports", "corpus_measures"))
    vendors = retrieval.vendor_documents(m.dim_vendor, materialize(m.vendor_return_rate))
    docs = retrieval.with_embedding(retrieval.describe_products(sales).unionByName(vendors), "text", encoder, spread=False)
    qv = materialize(retrieval.with_embedding(questions.select("question_id", "question"),
                                              F.coalesce(F.col("question"), F.lit("")), encoder))
    return qv, retrieval.retrieve_candidates(qv, docs, k=12)


def retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-12 corpus documents per question."""
    _, hits = _hits(spark, data_dir)
    return hits.select("question_id", "rank", "doc_id", "doc_type", "score")


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's retrieved texts joined in rank order."""
    qv, hits = _hits(spark, data_dir)
    return retrieval.assemble_context(qv, hits).drop("hits")


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model reply per user question (offline template model)."""
    q = user_questions(spark, data_dir).select("question_id", F.coalesce(F.col("question"), F.lit("")).alias("prompt"))
    return narrate.generate_text(q, "prompt", settings=narrate.ANSWER_SETTINGS).select(
        "question_id", "prompt", "reply", "error")


def extract_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each raw model reply."""
    return narrate.extract_reply_text(read_table(spark, data_dir, "model_replies"))


def dq_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows with a model-written impact note; replaces the dq_audit_report table."""
    issues = quality.issue_fields(quality.issue_summary(model_of(spark, data_dir).quarantine))
    report = narrate.dq_audit_report(issues)
    return write_snapshot(report, table_path(spark, "reports", "dq_audit_report"))


def return_fraud_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged customers with a model-written brief; replaces the flagged_return_customers table."""
    flagged = risk.flag_customers(_scored(model_of(spark, data_dir)))
    briefs = narrate.investigation_briefs(flagged)
    stored = write_snapshot(briefs, table_path(spark, "reports", "flagged_return_customers"))
    return stored.orderBy(F.col("anomaly_score").desc(), F.col("customer_id").asc())


def product_qa_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to user questions from retrieved gold documents; appends to rag_query_history."""
    qv, hits = _hits(spark, data_dir)
    contexts = retrieval.assemble_context(qv, hits)
    answers = narrate.answer_questions(contexts, run_ts=_now(spark))
    append_log(answers, table_path(spark, "reports", "rag_query_history"))
    return answers


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive summaries beside their KPI payloads; appends to ai_business_insights."""
    payloads = kpis.kpi_payloads(*_stored_marts(model_of(spark, data_dir)))
    insights = narrate.executive_insights(payloads, run_ts=_now(spark))
    append_log(insights, table_path(spark, "reports", "ai_business_insights"))
    return insights


# ------------------------------------------------------------------ profiling and canned analyses

def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, min and max of the monthly revenue mart's measures."""
    return profiling.numeric_profile(model_of(spark, data_dir).monthly_revenue_by_region,
                                     ["total_sales", "total_profit", "order_count", "total_quantity"])


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest region by sales, with total and mean."""
    return profiling.key_findings(kpis.region_margins(model_of(spark, data_dir).monthly_revenue_by_region))


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw catalogue text columns are wholly numeric."""
    return profiling.infer_numeric_columns(read_table(spark, data_dir, "bronze_products"))


def normalize_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue update epochs as timestamps and month labels."""
    return profiling.normalize_epochs(read_table(spark, data_dir, "bronze_products"))


def tag_forecast_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User questions asking for a forecast."""
    return profiling.tag_forecast_questions(user_questions(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month linear sales projection per region."""
    return profiling.forecast_trend(model_of(spark, data_dir).monthly_revenue_by_region)


def export_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly revenue mart as CSV with a header to a new folder and read it back."""
    path = fresh_folder(spark, "exports", "monthly_revenue_by_region")
    export_csv(model_of(spark, data_dir).monthly_revenue_by_region, path)
    return read_csv_export(spark, path)



# ------------------------------------------------------------------ operational reports

def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and ship mode: order milestones reached, on-time deliveries and mean delivery days."""
    return operations.delivery_performance(model_of(spark, data_dir).silver("orders"))


def vendor_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and return reason: returns, refunds and share of the vendor's returns."""
    return operations.vendor_reason_mix(model_of(spark, data_dir).fact_return)


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per entity, rule code and landing month."""
    return operations.quarantine_trend(model_of(spark, data_dir).quarantine)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each customer's attributes; replaces the stored table."""
    history = changes.customer_history(model_of(spark, data_dir).silver("customers"))
    return write_snapshot(history, table_path(spark, GOLD, "dim_customer_history"))


def revenue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue fills up as late files land."""
    m = model_of(spark, data_dir)
    return changes.revenue_completeness(m.silver("transactions"), m.silver("orders"), m.silver("customers"))


def repeat_returners_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned orders and items per customer and product category, repeat returners marked."""
    m = model_of(spark, data_dir)
    return returned_items.repeat_returners_by_product_category(
        read_table(spark, data_dir, "return_items"), m.silver("orders"), m.silver("products"))


# ------------------------------------------------------------------ changes since the last refresh

def incremental_gold_refresh(spark: SparkSession, data_dir: str, since: str = "2026-02-15 00:00:00") -> DataFrame:
    """Build gold from the rows that landed before ``since`` (UTC), add the later ones, and compare each month's sales fact.

    Only months that gain rows are written in the second step; ``changed`` marks them.
    """
    later = F.col("_ingest_timestamp") >= F.lit(since + "+00:00").cast("timestamp")
    bronze = read_bronze(spark, data_dir)
    root = fresh_folder(spark, GOLD, "incremental")
    first = add_batch(spark, {e: bronze[e].filter(~later) for e in bronze}, root, f"before {since}")
    second = add_batch(spark, {e: bronze[e].filter(later) for e in bronze}, root, f"since {since}")
    before = first.table("fact_sales").groupBy("year_month").agg(F.count("*").alias("fact_rows_before"))
    after = second.table("fact_sales").groupBy("year_month").agg(
        F.count("*").alias("fact_rows"), F.coalesce(exact_sum("sales_amount"), F.lit(0.0)).alias("total_sales"))
    rows = F.coalesce("fact_rows_before", F.lit(0).cast("long"))
    return after.join(before, "year_month", "left").select(
        "year_month", rows.alias("fact_rows_before"), "fact_rows", "total_sales", (F.col("fact_rows") != rows).alias("changed"))


def return_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who returned four or more orders within 90 days, found while the return claims are read as a stream."""
    m = model_of(spark, data_dir)
    path = f"{data_dir.rstrip('/')}/{BRONZE_TABLES['returns']}.parquet*"  # as a pattern, the table may also be a single file
    claims = spark.readStream.schema(m.bronze["returns"].schema).parquet(path)
    target = fresh_folder(spark, GOLD, "return_alerts")
    bursts.watch_returns(quality.stage_returns(claims).clean(), star.order_customers(m.silver("orders"), m.silver("customers")),
                         f"{target}/alerts", f"{target}/progress")
    return bursts.current_alerts(spark, f"{target}/alerts")


# ------------------------------------------------------------------ baskets, leakage and return forecasts

def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return baskets.products_bought_together(model_of(spark, data_dir).silver("transactions"))


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines per landed file and outcome: reported, or the reason why they are missing from the sales fact."""
    staged = model_of(spark, data_dir).staged
    return leakage.revenue_leakage(staged["transactions"].rows, staged["orders"].rows, staged["customers"].rows)


def return_propensity(spark: SparkSession, data_dir: str, since: str = "2025-07-01 00:00:00") -> DataFrame:
    """The chance of a return for every order purchased from ``since`` on, learnt from all earlier orders."""
    m = model_of(spark, data_dir)
    return propensity.return_propensity(m.silver("orders"), m.silver("returns"), m.silver("transactions"), since)


# ------------------------------------------------------------------ customers over time, and keyword search

def match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id per person for customers known under several ids."""
    return people.match_customers(model_of(spark, data_dir).silver("customers"))


def sales_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by the customers' segment and region at the sale, and by today's."""
    m = model_of(spark, data_dir)
    return changes.sales_by_segment_at_sale(m.silver("transactions"), m.silver("orders"),
                                            materialize(changes.customer_history(m.silver("customers"))))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and orders of the last twelve months, per month and region, from one stored summary each."""
    summaries = audience.activity_summaries(model_of(spark, data_dir).fact_sales)
    return audience.active_customers(write_snapshot(summaries, table_path(spark, GOLD, "activity_summaries")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in each month still buy in later months, and what they spend."""
    return audience.customer_retention(model_of(spark, data_dir).fact_sales)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve products and vendors whose words best match each user question."""
    m = model_of(spark, data_dir)
    return keywords.keyword_search(user_questions(spark, data_dir), keywords.keyword_index(m.silver("products"), m.silver("vendors")))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting shifts in the shares of sales per region and product, and in the shares of rejected rows per feed."""
    m = model_of(spark, data_dir)
    return shifts.level_shifts(m.fact_sales, {entity: staged.rows for entity, staged in m.staged.items()})
