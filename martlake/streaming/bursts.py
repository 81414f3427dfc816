"""Alerts on customers who return many orders within a short time, as return claims arrive.

Claims of a customer are kept by period, each as long as the watched window. A
claim can matter on days of its own period and of the next, so it is sent to
both, and the state of a customer with very many returns stays divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.star import returns_of_orders
from martlake.session import ship_code_with_tasks

ALERTS = "customer_id string, return_date date, orders_returned long, window_start date"


def bursts_of(days, orders, first: int, window: int, least: int) -> list[tuple[int, int, int]]:
    """Days from ``first`` on with ``least`` different orders returned in the ``window`` days that end there.

    Each as (day, orders, earliest day among their returns).
    """
    found = []
    for day in sorted({d for d in days if d >= first}):
        inside = [(d, o) for d, o in zip(days, orders, strict=True) if day - window < d <= day]
        count = len({o for _, o in inside})
        if count >= least:
            found.append((day, count, min(d for d, _ in inside)))
    return found


def watch_returns(claims: DataFrame, orders: DataFrame, target: str, checkpoint: str, window: int = 90, least: int = 4) -> None:
    """Read the waiting ``claims`` of a stream and write alerts to ``target``.

    ``claims`` are clean return claims, ``orders`` the clean orders joined to
    their customers. Progress and each customer's claims are kept under
    ``checkpoint``: a restarted run reads no claim twice, and a batch that is
    run again replaces its own alerts.
    """
    ship_code_with_tasks(__name__)
    day = F.unix_date("return_date")
    facts = returns_of_orders(claims, orders).filter(F.col("return_date").isNotNull() & F.col("customer_id").isNotNull())
    sent = facts.select("customer_id", "order_id", day.alias("day"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).select(
        "customer_id", "order_id", "day", (F.floor(F.col("day") / window) + F.col("later")).cast("long").alias("period"))

    def updated(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = set(zip(*state.get, strict=True)) if state.exists else set()
        known = len(held)
        for frame in frames:
            held.update(zip(frame["day"].tolist(), frame["order_id"].tolist(), strict=True))
        if len(held) > known:
            days, ids = map(list, zip(*sorted(held), strict=True))
            state.update((days, ids))
            rows = bursts_of(days, ids, key[1] * window, window, least)
            dates = [(key[0], pd.Timestamp(d, unit="D").date(), n, pd.Timestamp(s, unit="D").date()) for d, n, s in rows]
            yield pd.DataFrame(dates, columns=["customer_id", "return_date", "orders_returned", "window_start"])

    alerts = sent.groupBy("customer_id", "period").applyInPandasWithState(
        updated, ALERTS, "days array<long>, orders array<string>", "update", "NoTimeout")

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={number}")

    (alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(write).start().awaitTermination())


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One alert per customer and day. Later claims only ever add orders to it, so the largest count is the latest."""
    return spark.read.schema(ALERTS).parquet(target).groupBy("customer_id", "return_date").agg(
        F.max("orders_returned").alias("orders_returned"), F.min("window_start").alias("window_start"))
