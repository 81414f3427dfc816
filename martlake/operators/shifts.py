"""Lasting shifts in monthly shares: when a region, a product or a feed's rejections moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.numeric import exact_sum
from martlake.functions.parsing import utc_date, year_month
from martlake.session import materialize, ship_code_with_tasks

SHORTEST = 3  # months that a level must last
TOLERANCE = 1e-6  # costs this close, relative to the smallest, count as equal
POINTS = "array<struct<year_month: string, share: double>>"


def level_cuts(values: Sequence[float], shortest: int = SHORTEST) -> list[int]:
    """Where a series moves to a new level: the positions at which its best cutting into runs starts a new run.

    The best cutting has the smallest sum of squared distances from the means
    of its runs, plus a penalty per cut that grows with the series' usual
    month-to-month noise. Of equally good ones it is that with the fewest, then the earliest cuts.
    """
    import numpy as np

    x = np.asarray(values, float)
    n = len(x)
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return []
    penalty = 4 * math.log(n) * noise
    x = x - x.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    start, end = np.arange(n)[:, None], np.arange(n + 1)[None, :]
    size = end - start
    spread = np.where(size >= shortest, squares[end] - squares[start] - (total[end] - total[start]) ** 2 / np.maximum(size, 1), np.inf)
    # rest[k][i]: the least spread of the values from i on when they are cut k times.
    rest = [np.append(spread[:, n], np.inf)]
    for _ in range(n // shortest - 1):
        rest.append(np.append((spread + rest[-1][None, :]).min(axis=1), np.inf))
    costs = [r[0] + k * penalty for k, r in enumerate(rest)]
    bound = min(costs) * (1 + TOLERANCE)
    left = next(k for k, cost in enumerate(costs) if cost <= bound)
    budget, at, cuts = bound - left * penalty, 0, []
    while left:
        left -= 1
        cut = int(np.argmax(spread[at] + rest[left] <= budget))
        budget -= spread[at, cut]
        cuts.append(cut)
        at = cut
    return cuts


def find_shifts(series: DataFrame) -> DataFrame:
    """One row per shift of each series (``kind``, ``series``, and ``points`` in month order), with the levels around it."""
    ship_code_with_tasks(__name__)

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for kind, name, points in batch.itertuples(index=False):
                shares = [p["share"] for p in points]
                cuts = level_cuts(shares)
                for before, cut, after in zip([0, *cuts], cuts, [*cuts[1:], len(shares)]):
                    found.append((kind, name, points[cut]["year_month"], math.fsum(shares[before:cut]) / (cut - before),
                                  math.fsum(shares[cut:after]) / (after - cut)))
            yield pd.DataFrame(found, columns=["kind", "series", "year_month", "share_before", "share_after"])

    return series.select("kind", "series", "points").mapInPandas(
        shifts, "kind string, series string, year_month string, share_before double, share_after double")


def sales_shares(sales: DataFrame) -> DataFrame:
    """The share of each region and each product in every month's sales, as series of all months with sales."""
    amounts = materialize(sales.groupBy("year_month", "region_key", "product_id").agg(exact_sum("sales_amount").alias("amount")))
    # One number per calendar month.
    totals = {r["year_month"]: r["total"] for r in
              amounts.groupBy("year_month").agg(exact_sum("amount").alias("total")).filter("total > 0").collect()}
    if not totals:
        return amounts.limit(0).select(F.lit("").alias("kind"), F.lit("").alias("series"), F.array().cast(POINTS).alias("points"))
    months = F.array(*[F.struct(F.lit(m).alias("year_month"), F.lit(totals[m]).alias("total")) for m in sorted(totals)])

    def of(kind: str, key: str) -> DataFrame:
        monthly = amounts.groupBy(F.col(key).cast("string").alias("series"), "year_month").agg(exact_sum("amount").alias("amount"))
        sold = monthly.groupBy("series").agg(F.map_from_entries(F.collect_list(F.struct("year_month", "amount"))).alias("sold"))
        points = F.transform(months, lambda m: F.struct(
            m["year_month"].alias("year_month"),
            (F.coalesce(F.try_element_at("sold", m["year_month"]), F.lit(0.0)) / m["total"]).alias("share")))
        return sold.select(F.lit(kind).alias("kind"), "series", points.alias("points"))

    return of("region", "region_key").unionByName(of("product", "product_id"))


def rejection_shares(feeds: Mapping[str, DataFrame], least: int = 100) -> DataFrame:
    """The share of each feed's rows that were rejected, per month of landing with at least so many rows.

    ``feeds`` maps an entity to its rows with ``failure_reasons``, empty for accepted ones.
    """
    def of(entity: str, rows: DataFrame) -> DataFrame:
        monthly = rows.groupBy(year_month(utc_date("_ingest_timestamp")).alias("year_month")).agg(
            F.avg((F.col("failure_reasons") != "").cast("double")).alias("share"), F.count("*").alias("n")).filter(F.col("n") >= least)
        return monthly.agg(F.sort_array(F.collect_list(F.struct("year_month", "share"))).cast(POINTS).alias("points")).select(
            F.lit(entity).alias("series"), "points")

    return reduce(DataFrame.unionByName, [of(*feed) for feed in feeds.items()]).select(F.lit("feed").alias("kind"), "series", "points")


def level_shifts(sales: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Dated shifts in the regions' and products' shares of sales and in the feeds' shares of rejected rows."""
    return find_shifts(sales_shares(sales).unionByName(rejection_shares(feeds)))
