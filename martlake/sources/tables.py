"""Table sources and sinks: Parquet tables under a root folder, snapshots, logs and CSV export."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.numeric import plain_decimal_text

BRONZE_TABLES = {
    "customers": "bronze_customers",
    "orders": "bronze_orders",
    "transactions": "bronze_transactions",
    "returns": "bronze_returns",
    "products": "bronze_products",
    "vendors": "bronze_vendors",
}

LAKE_DIR_SETTING = "spark.martlake.lake.dir"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` stored under ``root`` (``root/name.parquet`` or ``root/name``)."""
    path = f"{root.rstrip('/')}/{name}"
    if fmt == "parquet" and not name.endswith(".parquet"):
        try:
            return spark.read.format(fmt).load(path + ".parquet")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    return spark.read.format(fmt).load(path)


class LazyTables(Mapping):
    """Tables under one root, each read on first use (so a job reads only the feeds it needs)."""

    def __init__(self, spark: SparkSession, root: str, names: dict[str, str]):
        self._spark, self._root, self._names = spark, root, names
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, key: str) -> DataFrame:
        if key not in self._frames:
            self._frames[key] = read_table(self._spark, self._root, self._names[key])
        return self._frames[key]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_bronze(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The six raw retail feeds stored under ``root``, keyed by entity, read on first use."""
    return LazyTables(spark, root, BRONZE_TABLES)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``."""
    return _exists(spark, path)


def scan_table(spark: SparkSession, candidates: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read the first candidate table path that exists, as a snapshot or a plain table; raise if none does."""
    for path in candidates:
        if _exists(spark, path):
            return spark.read.format(fmt).load(current_version(spark, path) or path)
    raise FileNotFoundError(f"none of the tables exists: {list(candidates)}")


def lake_root(spark: SparkSession) -> str:
    """Folder that holds the silver, gold and report tables.

    Taken from ``spark.martlake.lake.dir`` when set, else a ``martlake``
    folder inside the session's warehouse directory, which a cluster places on
    shared storage.
    """
    root = spark.conf.get(LAKE_DIR_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martlake"
    return root.rstrip("/")


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    return f"{lake_root(spark)}/{layer}/{name}"


VERSION = "version-"


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's rows and schema, and return the stored rows; an empty input gives an empty table.

    Each write makes a version in a new folder below ``path``. Readers take the
    latest complete one, so a table changes in one step, and writers at work
    at the same time do not disturb each other or those who still read an
    older version. Older versions stay until the lake's owner removes them.
    Rows of a partitioned table are first brought together by partition, so
    each has few files, while a large one is still split.
    """
    version = f"{path}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.format(fmt).partitionBy(*partition_by).save(version)
    else:
        df.write.format(fmt).save(version)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(version).select(*df.columns)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's latest complete version, or None if it has none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = sorted((n for n in names if n.startswith(VERSION)), reverse=True)
    return next((f"{path}/{n}" for n in versions if _exists(spark, f"{path}/{n}/_SUCCESS")), None)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of a table that ``write_snapshot`` wrote."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of the table {path}")
    return spark.read.format(fmt).load(version)


def write_snapshots(tables: Mapping[str, DataFrame], fmt: str = "parquet", parallel: int = 4,
                    partitioning: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Replace several independent tables (path → rows), submitting up to ``parallel`` write jobs at once.

    The jobs share the session's executors; small writes that leave most cores
    idle then overlap instead of queueing one after another. ``partitioning``
    maps a path to the columns its table is partitioned by. Returns the stored rows by path.
    """
    parts = partitioning or {}
    if parallel <= 1 or len(tables) <= 1:
        return {path: write_snapshot(df, path, fmt, parts.get(path, ())) for path, df in tables.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {path: pool.submit(write_snapshot, df, path, fmt, parts.get(path, ())) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}


def count_rows(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one job (a union of one-row counts, collected once)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: int(r["n"]) for r in union.collect()}


def append_log(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a log table, creating it on first use; earlier rows stay."""
    df.write.mode("append").format(fmt).save(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV files with one header line each; NULL is written as an empty field.

    Text holding a comma, quote or line break is quoted, and doubles are
    written in a form that reads back to the same value.
    """
    out = df.select(*[
        plain_decimal_text(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("double", "float")
        else F.col(f.name)
        for f in df.schema.fields
    ])
    (out.write.mode("overwrite")
     .option("header", True)
     .option("quoteAll", False)
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a CSV export with its header, every field as text."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).csv(path))


def fresh_folder(spark: SparkSession, layer: str, prefix: str) -> str:
    """A new, unused folder under the lake root for one run's output."""
    return table_path(spark, layer, f"{prefix}-{uuid.uuid4().hex}")
