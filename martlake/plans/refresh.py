"""Layer refreshes: write silver (clean, quarantine, summaries) and gold (dimensions, facts, marts).

Each refresh replaces its tables, so rerunning it on unchanged input gives the
same tables. Row counts are read back from the written tables, which costs a
metadata read per table rather than a recomputation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import quality
from martlake.operators.quality import ENTITIES, Staged
from martlake.plans.model import RetailModel
from martlake.sources.tables import count_rows, lake_root, read_snapshot, write_snapshots

SILVER = "silver"
GOLD = "gold"

GOLD_TABLE_FILES = {
    "dim_region": "dim_region",
    "dim_date": "dim_date",
    "dim_customer": "dim_customer",
    "dim_product": "dim_product",
    "dim_vendor": "dim_vendor",
    "fact_sales": "fact_sales",
    "fact_return": "fact_return",
    "monthly_revenue_by_region": "agg_monthly_revenue_by_region",
    "customer_return_summary": "agg_customer_return_summary",
    "vendor_return_rate": "agg_vendor_return_rate",
    "product_region_monthly": "agg_product_region_monthly",
}


# Large gold tables are partitioned by month, so month filters on the stored table prune files.
GOLD_PARTITIONING = {"fact_sales": ("year_month",)}


def silver_paths(root: str) -> dict[str, str]:
    paths = {}
    for e in ENTITIES:
        paths[e] = f"{root}/{SILVER}/{e}"
        paths[f"quarantine_{e}"] = f"{root}/{SILVER}/quarantine_{e}"
    paths["quality_run_summary"] = f"{root}/{SILVER}/quality_run_summary"
    paths["expectation_metrics"] = f"{root}/{SILVER}/expectation_metrics"
    return paths


def read_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    p = silver_paths(root)
    return {e: read_snapshot(spark, p[e]) for e in ENTITIES}


def _parsed_once(staged: Staged) -> Staged:
    """The staged rows with their number as an observed metric, ``rows`` of ``staged_<entity>``.

    Spark counts them before any filter. It would otherwise test the rules on
    the raw text first, and parse the same values again for each rule and for the result.
    """
    return replace(staged, rows=staged.rows.observe(f"staged_{staged.entity}", F.count(F.lit(1)).alias("rows")))


def refresh_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str | None = None) -> DataFrame:
    """Write silver and return one row per entity: entity, input_rows, accepted_count, rejected_count."""
    return store_silver(spark, bronze, root)[0]


def store_silver(spark: SparkSession, bronze: dict[str, DataFrame],
                 root: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write six clean and six quarantine tables, the run summary and expectation counts.

    Returns the counts per entity and the tables that this run stored, by name.
    """
    root = root or lake_root(spark)
    paths = silver_paths(root)
    run_ts = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    model = RetailModel(bronze, run_ts)
    layer = {}
    for e in ENTITIES:
        staged = _parsed_once(model.staged[e])
        layer[paths[e]] = staged.clean()
        layer[paths[f"quarantine_{e}"]] = staged.quarantine()
    stored = write_snapshots(layer)
    written_clean = {e: stored[paths[e]] for e in ENTITIES}
    written_quarantine = {e: stored[paths[f"quarantine_{e}"]] for e in ENTITIES}
    stored |= write_snapshots({
        paths["quality_run_summary"]: quality.quality_run_summary(written_clean, written_quarantine, run_ts),
        paths["expectation_metrics"]: quality.expectation_metrics(written_clean),
    })
    counts = count_rows({**{f"bronze:{e}": bronze[e] for e in ENTITIES},
                         **{f"clean:{e}": written_clean[e] for e in ENTITIES},
                         **{f"quarantine:{e}": written_quarantine[e] for e in ENTITIES}})
    rows = [(e, counts[f"bronze:{e}"], counts[f"clean:{e}"], counts[f"quarantine:{e}"]) for e in ENTITIES]
    report = spark.createDataFrame(rows, "entity string, input_rows bigint, accepted_count bigint, "
                                         "rejected_count bigint")
    return report, {name: stored[path] for name, path in paths.items()}


def refresh_gold(spark: SparkSession, root: str | None = None, silver: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the eleven gold tables from ``silver``, by default the stored tables, and write them.

    Dimensions and facts are written first and the marts built from the stored
    facts, so each fact join runs once. Returns one row per written table:
    table_name, row_count.
    """
    root = root or lake_root(spark)
    model = RetailModel(silver_tables=silver or read_silver(spark, root))
    path_of = {name: f"{root}/{GOLD}/{folder}" for name, folder in GOLD_TABLE_FILES.items()}
    base = [name for name in path_of if name.startswith(("dim_", "fact_"))]
    stored = write_snapshots({path_of[name]: getattr(model, name) for name in base},
                             partitioning={path_of[name]: cols for name, cols in GOLD_PARTITIONING.items()})
    for name in base:
        setattr(model, name, stored[path_of[name]])
    stored |= write_snapshots({path: getattr(model, name) for name, path in path_of.items() if name not in base})
    counts = count_rows({name: stored[path] for name, path in path_of.items()})
    rows = [(name, counts[name]) for name in path_of]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def triggered_refresh(spark: SparkSession, landing_root: str, root: str | None = None) -> DataFrame:
    """One triggered run: land new files, then refresh silver and gold from all landed rows.

    Safe to rerun or resume after a stop: landing is checkpointed per feed and
    every silver and gold table is replaced. Returns one row per written table:
    layer, table_name, row_count.
    """
    from martlake.streaming.ingest import RETAIL_FEEDS, land_entities, read_bronze_table

    root = root or lake_root(spark)
    bronze_root = f"{root}/bronze"
    land_entities(spark, landing_root, bronze_root, f"{root}/_checkpoints/landing")
    bronze = {f.entity: read_bronze_table(spark, f"{bronze_root}/{f.entity}") for f in RETAIL_FEEDS}
    _, silver = store_silver(spark, bronze, root)
    gold = refresh_gold(spark, root, silver)
    silver_names = [*ENTITIES, *[f"quarantine_{e}" for e in ENTITIES], "quality_run_summary"]
    counts = count_rows({**{f"bronze:{f.entity}": bronze[f.entity] for f in RETAIL_FEEDS},
                         **{f"silver:{n}": silver[n] for n in silver_names}})
    rows = [("bronze", f.entity, counts[f"bronze:{f.entity}"]) for f in RETAIL_FEEDS]
    rows += [("silver", n, counts[f"silver:{n}"]) for n in silver_names]
    silver_gold = spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    return silver_gold.unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count"))


def read_gold(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The eleven stored gold tables by name, for dashboards and KPIs that read the lake instead of bronze.

    Partition columns come back as ordinary columns (the sales fact's
    ``year_month`` moves to the end); filters on them prune the stored files.
    """
    root = root or lake_root(spark)
    return {name: read_snapshot(spark, f"{root}/{GOLD}/{folder}") for name, folder in GOLD_TABLE_FILES.items()}
