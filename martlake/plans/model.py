"""The retail model: lazily built silver, gold and mart frames over one set of bronze feeds.

Every attribute is a DataFrame defined once and reused, so a query that needs
both facts shares their common subplans (Spark reuses identical exchanges
inside one query). Nothing runs until an action or a write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators import marts, quality, star
from martlake.operators.quality import ENTITIES, Staged


class LazyMap(Mapping):
    """A mapping whose values are built on first access, one key at a time."""

    def __init__(self, keys, build: Callable[[str], object]):
        self._keys, self._build, self._values = tuple(keys), build, {}

    def __getitem__(self, key: str):
        if key not in self._values:
            if key not in self._keys:
                raise KeyError(key)
            self._values[key] = self._build(key)
        return self._values[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self._keys)

    def __len__(self) -> int:
        return len(self._keys)


LINES_PER_TASK = 200_000


class RetailModel:
    """Silver, gold and marts derived from the six bronze feeds (or from stored silver tables)."""

    def __init__(self, bronze: dict[str, DataFrame] | None = None, run_ts: Column | None = None,
                 silver_tables: dict[str, DataFrame] | None = None):
        if bronze is None and silver_tables is None:
            raise ValueError("give bronze feeds or silver tables")
        self.bronze = bronze
        self._given_run_ts = run_ts
        self.run_ts = run_ts if run_ts is not None else F.current_timestamp()
        self._silver_tables = silver_tables

    # ------------------------------------------------------------------ silver
    @cached_property
    def staged(self) -> Mapping[str, Staged]:
        return LazyMap(ENTITIES, lambda e: quality.stage(e, self.bronze[e], self._given_run_ts))

    def silver(self, entity: str) -> DataFrame:
        if self._silver_tables is not None:
            return self._silver_tables[entity]
        return self._clean[entity]

    @cached_property
    def _clean(self) -> Mapping[str, DataFrame]:
        return LazyMap(ENTITIES, lambda e: self.staged[e].clean())

    @cached_property
    def clean(self) -> Mapping[str, DataFrame]:
        return LazyMap(ENTITIES, self.silver)

    @cached_property
    def quarantine(self) -> Mapping[str, DataFrame]:
        return LazyMap(ENTITIES, lambda e: self.staged[e].quarantine())

    # ------------------------------------------------------------------ gold
    @cached_property
    def dim_region(self) -> DataFrame:
        return star.dim_region(self.silver("customers"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.silver("orders"), self.silver("returns"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.silver("customers"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.silver("products"))

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return star.dim_vendor(self.silver("vendors"))

    @cached_property
    def sales_tasks(self) -> int:
        """How many tasks share the order lines, so that each holds a bounded number; 0 if a few per core are enough.

        The session's settings divide a shuffle by its compressed bytes, which
        say little of the memory that joining and summing its rows takes.
        """
        lines = (self._silver_tables or self.bronze)["transactions"]
        tasks = -(-lines.count() // LINES_PER_TASK)
        return tasks if tasks > lines.sparkSession.sparkContext.defaultParallelism else 0

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.silver("transactions"), self.silver("orders"), self.silver("customers"), self.sales_tasks)

    @cached_property
    def fact_return(self) -> DataFrame:
        return star.fact_return(self.silver("returns"), self.silver("orders"), self.silver("customers"))

    @cached_property
    def monthly_revenue_by_region(self) -> DataFrame:
        return marts.monthly_revenue_by_region(self.fact_sales)

    @cached_property
    def customer_return_summary(self) -> DataFrame:
        return marts.customer_return_summary(self.fact_return)

    @cached_property
    def vendor_return_rate(self) -> DataFrame:
        return marts.vendor_return_rate(self.fact_sales, self.fact_return, self.dim_vendor)

    @cached_property
    def product_region_monthly(self) -> DataFrame:
        return marts.product_region_monthly(self.fact_sales, self.sales_tasks)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The eleven gold tables by name."""
        return {
            "dim_region": self.dim_region,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_vendor": self.dim_vendor,
            "fact_sales": self.fact_sales,
            "fact_return": self.fact_return,
            "monthly_revenue_by_region": self.monthly_revenue_by_region,
            "customer_return_summary": self.customer_return_summary,
            "vendor_return_rate": self.vendor_return_rate,
            "product_region_monthly": self.product_region_monthly,
        }
