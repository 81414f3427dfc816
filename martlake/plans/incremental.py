"""Adding newly landed rows to a gold layer without building it again.

Facts are inner joins, so new rows of any feed only ever add fact rows: the new
lines of all orders, and the old lines of orders that are new or whose customer
is new. These are computed alone and added to the months they belong to. The
monthly marts are computed anew for just those months.

Every table is a set of folders, and one stored list says which folders count.
A batch writes its folders first and then a new list, which shows all tables as
they are after the batch, at once. A run that stops before that has changed
nothing, and the list names the batches it covers, so none is added twice.
Folders are never changed or removed; ``unlisted_folders`` finds those that no
recent list needs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.functions.numeric import exact_sum
from martlake.operators import marts, star
from martlake.operators.quality import ENTITIES
from martlake.plans.model import RetailModel
from martlake.plans.refresh import GOLD_TABLE_FILES
from martlake.sources.tables import VERSION, read_snapshot, table_exists, write_snapshot

MONTH = "year_month"
MOST_FOLDERS = 16  # a month of the sales fact with more folders is written together again
LISTS = "published"
_LIST = "kind string, name string, month string, folder string, schema string"


@dataclass
class Gold:
    """The tables of one published list: folders by table and month, schemas, and the batches they cover."""

    spark: SparkSession
    root: str
    folders: dict[tuple[str, str | None], list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    batches: tuple[str, ...] = ()

    @staticmethod
    def current(spark: SparkSession, root: str) -> Gold:
        """What the latest complete list publishes; nothing if there is none."""
        gold = Gold(spark, root)
        try:
            rows = read_snapshot(spark, f"{root}/{LISTS}").collect()  # one row per folder of a table
        except FileNotFoundError:
            return gold
        gold.batches = tuple(sorted(r["name"] for r in rows if r["kind"] == "batch"))
        gold.schemas = {r["name"]: r["schema"] for r in rows if r["kind"] == "table"}
        for r in sorted((r for r in rows if r["kind"] == "folder"), key=lambda r: r["folder"]):
            gold.folders.setdefault((r["name"], r["month"]), []).append(r["folder"])
        return gold

    def publish(self) -> None:
        rows = [("batch", b, None, None, None) for b in self.batches]
        rows += [("table", t, None, None, schema) for t, schema in self.schemas.items()]
        rows += [("folder", t, month, folder, None) for (t, month), some in self.folders.items() for folder in some]
        write_snapshot(self.spark.createDataFrame(rows, _LIST).coalesce(1), f"{self.root}/{LISTS}")

    def table(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its months; only their folders are read."""
        schema = StructType.fromJson(json.loads(self.schemas[name]))
        folders = [f for (t, month), some in self.folders.items() if t == name and (months is None or month in months)
                   for f in some]
        if not folders:
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return read.parquet(*folders).select(*schema.names)

    def months(self, name: str) -> dict[str, list[str]]:
        """The folders of a monthly table by month."""
        return {month: some for (t, month), some in self.folders.items() if t == name}


def _write(rows: DataFrame, root: str, name: str, run: str, monthly: bool) -> dict[str | None, str]:
    """Write rows into a new folder of a table; the folders written by month (None: all in one), none if no rows."""
    path = f"{root}/{name}/run={run}"
    if not monthly:
        rows.write.parquet(path)
        return {} if rows.sparkSession.read.schema(rows.schema).parquet(path).isEmpty() else {None: path}
    rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return {r[0]: f"{path}/{MONTH}={r[0]}" for r in stored.select(MONTH).distinct().collect()}


def add_batch(spark: SparkSession, bronze: Mapping[str, DataFrame], root: str, batch: str) -> Gold:
    """Add a batch of newly landed rows of the six feeds to the gold layer under ``root``, which may be empty.

    ``batch`` names the batch; one that was added before changes nothing. After
    all batches, in whatever order, the tables equal those built from all rows at
    once. One writer at a time may add to a layer; readers need not wait.
    """
    gold = Gold.current(spark, root)
    if batch in gold.batches:
        return gold
    run = uuid.uuid4().hex
    new = RetailModel(bronze)

    def store(tables: Mapping[str, DataFrame], monthly: bool = False) -> dict[str, dict[str | None, str]]:
        for name, rows in tables.items():
            gold.schemas[name] = rows.schema.json()
        with ThreadPoolExecutor(4) as pool:
            written = {name: pool.submit(_write, rows, root, name, run, monthly) for name, rows in tables.items()}
            return {name: found.result() for name, found in written.items()}

    def add(written: dict[str, dict[str | None, str]]) -> None:
        for name, found in written.items():
            for month, folder in found.items():
                gold.folders.setdefault((name, month), []).append(folder)

    def replace(written: dict[str, dict[str | None, str]]) -> None:
        for name, found in written.items():
            gold.folders.update({(name, month): [folder] for month, folder in found.items()})

    clean = {f"clean_{e}": new.silver(e) for e in ENTITIES}
    before = {e: gold.table(f"clean_{e}") if f"clean_{e}" in gold.schemas else clean[f"clean_{e}"].limit(0) for e in ENTITIES}
    written = store(clean)
    changed = {e for e in ENTITIES if written[f"clean_{e}"]}
    if not changed and gold.schemas.keys() >= GOLD_TABLE_FILES.keys():
        gold.batches += (batch,)
        gold.publish()
        return gold
    added = Gold(spark, root, {(n, m): [f] for n, found in written.items() for m, f in found.items()}, gold.schemas)
    rows = {e: added.table(f"clean_{e}") for e in ENTITIES}
    add(written)
    after = {e: gold.table(f"clean_{e}") for e in ENTITIES}

    orders = star.order_customers(after["orders"], after["customers"])
    new_orders = [star.order_customers(rows["orders"], after["customers"])] if "orders" in changed else []
    if "customers" in changed:
        new_orders.append(star.order_customers(before["orders"], rows["customers"]))

    def fact(entity: str, joined) -> DataFrame:
        found = joined(rows[entity], orders)
        for some in new_orders:
            found = found.unionByName(joined(before[entity], some))
        return found

    def known(name: str, more: DataFrame) -> DataFrame:
        return (gold.table(name).unionByName(more) if name in gold.schemas else more).distinct()

    add(store({"dim_customer": star.dim_customer(rows["customers"]), "dim_product": star.dim_product(rows["products"]),
               "dim_vendor": star.dim_vendor(rows["vendors"]), "fact_return": fact("returns", star.returns_of_orders)}))
    replace(store({"dim_region": known("dim_region", star.dim_region(rows["customers"])),
                   "dim_date": known("dim_date", star.dim_date(rows["orders"], rows["returns"]))}))
    sales = store({"fact_sales": fact("transactions", star.sales_of_orders)}, monthly=True)
    add(sales)
    months = list(sales["fact_sales"])
    crowded = [m for m in months if len(gold.folders["fact_sales", m]) > MOST_FOLDERS]
    if crowded:
        run = uuid.uuid4().hex
        replace(store({"fact_sales": gold.table("fact_sales", crowded)}, monthly=True))

    # ``vendor_sales`` keeps each vendor's sales by month, so that its total needs no old lines.
    lines = gold.table("fact_sales", months)
    replace(store({
        "monthly_revenue_by_region": marts.monthly_revenue_by_region(lines),
        "product_region_monthly": marts.product_region_monthly(lines),
        "vendor_sales": lines.groupBy(MONTH, "vendor_id").agg(exact_sum("sales_amount").alias("sales_amount")),
    }, monthly=True))
    returns = gold.table("fact_return")
    replace(store({
        "customer_return_summary": marts.customer_return_summary(returns),
        "vendor_return_rate": marts.vendor_return_rate(gold.table("vendor_sales"), returns, gold.table("dim_vendor")),
    }))
    gold.batches += (batch,)
    gold.publish()
    return gold


def unlisted_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Folders of tables under ``root`` that none of the latest ``keep`` lists names, left by replaced or stopped runs.

    Nothing is removed here. Once no reader still uses an older list and no
    writer is at work, the lake's owner may remove these folders.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def below(path: str) -> list[str]:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(at) if s.isDirectory()] if fs.exists(at) else []

    lists = [f for f in sorted(below(f"{root}/{LISTS}")) if f.rsplit("/", 1)[1].startswith(VERSION)
             and table_exists(spark, f"{f}/_SUCCESS")][-keep:]
    used = {r["folder"] for path in lists for r in spark.read.parquet(path).filter("kind = 'folder'").collect()}
    out = []
    for table in below(root):
        for run in below(table) if table != f"{root}/{LISTS}" else []:
            parts = [p for p in below(run) if f"/{MONTH}=" in p]
            unused = [p for p in parts or [run] if p not in used]
            out += [run] if len(unused) == len(parts or [run]) else unused
    return sorted(out)
