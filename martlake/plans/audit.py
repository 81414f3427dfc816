"""Audit of the quarantine tables that a lake happens to hold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.tables import scan_table, table_exists


def audit_available_quarantines(spark: SparkSession, tables: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Rejected rows and failed rules per entity, from the first of its tables that exists.

    ``tables`` gives each entity's possible paths by a label, in order of
    preference; ``table_read`` names the one used. An entity without a table is
    ``missing``, and one whose table records no reasons is ``no_failure_reasons``.
    """
    codes = F.filter(F.split("failure_reasons", ";"), lambda code: F.trim(code) != "")
    parts = []
    for entity, paths in tables.items():
        label = next((name for name, path in paths.items() if table_exists(spark, path)), None)
        rows = scan_table(spark, [paths[label]]) if label else None
        if rows is not None and "failure_reasons" in rows.columns:
            status = "audited"
            counts = rows.agg(F.count("*").alias("rejected_rows"),
                              F.coalesce(F.sum(F.when(codes.isNotNull(), F.size(codes))), F.lit(0)).alias("failed_rules"))
        else:
            status = "missing" if rows is None else "no_failure_reasons"
            counts = spark.range(1).select(F.lit(None).cast("long").alias("rejected_rows"),
                                           F.lit(None).cast("long").alias("failed_rules"))
        parts.append(counts.select(F.lit(entity).alias("entity"), F.lit(label).cast("string").alias("table_read"),
                                   F.lit(status).alias("status"), "rejected_rows", "failed_rules"))
    return reduce(DataFrame.unionByName, parts)
