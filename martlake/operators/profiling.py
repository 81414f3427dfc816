"""Profiling and canned analyses over result frames: numeric profiles, key findings,
numeric-text detection, epoch normalisation, forecast-question tagging and trend projection.

Every profile is one aggregate pass over its input whose single result row is
then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.parsing import utc_date
from martlake.functions.vocab import region_name_of_key

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def _stack(row: DataFrame, items: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sum, mean, min and max of each named numeric column (NaN as NULL), one row per column."""
    cols = list(columns) if columns else [f.name for f in df.schema.fields if _is_numeric(f.dataType)]

    def val(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)

    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.sum(val(c)).alias(f"s{i}"), F.avg(val(c)).alias(f"a{i}"),
                 F.min(val(c)).alias(f"lo{i}"), F.max(val(c)).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _stack(row, [F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("sum"),
                                 F.col(f"a{i}").alias("mean"), F.col(f"lo{i}").alias("min"),
                                 F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])


def key_findings(df: DataFrame, label: str | None = None, measure: str | None = None) -> DataFrame:
    """Labels of the highest and lowest measure (ties to the smaller label), with its total and mean."""
    fields = df.schema.fields
    label = label or next(f.name for f in fields if not _is_numeric(f.dataType))
    measure = measure or next(f.name for f in fields if _is_numeric(f.dataType))
    m = F.col(measure).cast("double")
    lab = F.col(label).cast("string")
    rows = df.select(lab.alias("l"), m.alias("m")).filter(F.col("m").isNotNull())
    agg = rows.agg(
        F.min_by(F.struct("l", "m"), F.struct((-F.col("m")).alias("k"), F.col("l"))).alias("hi"),
        F.min_by(F.struct("l", "m"), F.struct(F.col("m").alias("k"), F.col("l"))).alias("lo"),
        F.sum("m").alias("total"), F.avg("m").alias("mean"),
    )
    return agg.select(
        F.lit(label).alias("label_column"), F.lit(measure).alias("measure_column"),
        F.col("hi.l").alias("highest_label"), F.col("hi.m").alias("highest_value"),
        F.col("lo.l").alias("lowest_label"), F.col("lo.m").alias("lowest_value"),
        F.col("total").cast("double").alias("total"), F.col("mean").cast("double").alias("mean"),
    )


NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def infer_numeric_columns(df: DataFrame) -> DataFrame:
    """For each text column: its non-NULL count, whether every value reads as a number, and the type to use."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(cols):
        v = F.trim(F.col(f"`{c}`"))
        nn = F.col(f"`{c}`").isNotNull()
        aggs += [
            F.count(F.col(f"`{c}`")).alias(f"n{i}"),
            F.count_if(nn & ~v.rlike(NUMBER_PATTERN)).alias(f"bad{i}"),
            F.count_if(nn & ~(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())).alias(f"frac{i}"),
        ]
    row = df.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        ok = (F.col(f"n{i}") > 0) & (F.col(f"bad{i}") == 0)
        items.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("non_null_count"),
            ok.alias("convertible"),
            F.when(ok & (F.col(f"frac{i}") == 0), F.lit("bigint")).when(ok, F.lit("double")).alias("inferred_type"),
        ))
    return _stack(row, items)


def convert_numeric_text(df: DataFrame) -> DataFrame:
    """The frame with its wholly numeric text columns as numbers; all other columns stay as they are.

    Whole numbers become ``bigint``, others ``double``, and so does a text column that holds only NULLs.
    """
    kinds = {r["column_name"]: r["inferred_type"] if r["non_null_count"] else "double"
             for r in infer_numeric_columns(df).collect()}  # one row per column
    return df.select(*[F.trim(F.col(f"`{c}`")).cast(kinds[c]).alias(c) if kinds.get(c) else F.col(f"`{c}`")
                       for c in df.columns])


def normalize_epochs(df: DataFrame, col: str = "last_updated", keep: Sequence[str] = ("product_id",)) -> DataFrame:
    """Epoch numbers of unknown unit to UTC timestamps and ``MMM yyyy`` labels, the unit chosen per row."""
    v = F.col(col).try_cast("bigint")
    unit = (F.when(v > F.lit(10**17), "ns").when(v > F.lit(10**14), "us")
            .when(v > F.lit(10**11), "ms").when(v > F.lit(10**8), "s"))
    micros = (F.when(unit == "ns", F.call_function("div", v, F.lit(1000)))
              .when(unit == "us", v)
              .when(unit == "ms", v * F.lit(1000))
              .when(unit == "s", v * F.lit(1_000_000)))
    ts = F.timestamp_micros(micros.cast("bigint"))
    return df.select(*keep, F.col(col), unit.alias("unit"), ts.alias("ts"),
                     F.date_format(utc_date(ts), "MMM yyyy").alias("month_label"))


# Lower-case substrings that mark a question as asking for a forecast or projection.
FORECAST_KEYWORDS = (
    "forecast", "predict", "projection", "projected", "project", "future", "next month", "next quarter",
    "next year", "next 6", "next 3", "next 12", "upcoming", "estimate", "outlook", "trend forward",
    "growth rate", "expected", "will be", "anticipate", "extrapolat",
)


def tag_forecast_questions(questions: DataFrame, keywords: Sequence[str] = FORECAST_KEYWORDS) -> DataFrame:
    """Flag questions whose lower-cased text contains any forecast keyword."""
    q = F.lower(F.col("question"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | q.contains(k)
    return questions.select("question_id", "question", F.coalesce(hit, F.lit(False)).alias("is_forecast"))


def forecast_trend(monthly: DataFrame, horizon: int = 3, value: str = "total_sales") -> DataFrame:
    """Least-squares line per region over its monthly series, projected ``horizon`` months ahead."""
    year = F.substring("year_month", 1, 4).cast("int")
    month = F.substring("year_month", 6, 2).cast("int")
    pts = (monthly.select("region_key", (F.lit(12) * year + month).cast("double").alias("x"),
                          F.col(value).cast("double").alias("y"))
           .filter(F.col("y").isNotNull() & F.col("x").isNotNull()))
    fit = pts.groupBy("region_key").agg(
        F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
        F.avg("y").alias("mean_y"), F.max("x").alias("last_x"))
    flat = F.col("b").isNull()
    fit = fit.select("region_key", "last_x",
                     F.when(flat, F.lit(0.0)).otherwise(F.col("b")).alias("b"),
                     F.when(flat, F.col("mean_y")).otherwise(F.col("a")).alias("a"))
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = F.col("last_x").cast("bigint") + F.col("step")
    y_ = F.floor((x - 1) / 12)
    m_ = x - y_ * 12
    return steps.select(
        F.col("region_key").cast("int").alias("region_key"),
        region_name_of_key("region_key").alias("region_name"),
        F.format_string("%04d-%02d", y_.cast("int"), m_.cast("int")).alias("year_month"),
        F.col("step").cast("int").alias("step"),
        (F.col("a") + F.col("b") * x.cast("double")).alias("forecast_sales"),
    )
