"""Incremental landing of raw feed files into bronze tables with Structured Streaming.

The stream carries file paths only (the ``binaryFile`` source with just the
``path`` column selected, so file contents are not read by the stream). Its
checkpoint records which files were taken, so each file lands exactly once
across stops, restarts and reruns, and files added later land on the next run.
Each micro-batch reads its files with the native CSV or JSON reader and
overwrites the bronze partition ``batch_id=N``: a batch replayed after a crash
rewrites the same partition instead of appending duplicates. Bronze is read
back with ``mergeSchema``, so a later file may add a column and earlier rows
read it as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlake.sources.files import SOURCE_PATH, read_csv_files, read_json_files


# Fixed schema of Spark's binaryFile source; only ``path`` is selected.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


@dataclass(frozen=True)
class Feed:
    entity: str
    pattern: str
    fmt: str


# The six retail feeds and the file-name patterns that route files to them.
RETAIL_FEEDS: tuple[Feed, ...] = (
    Feed("customers", "customers_*.csv", "csv"),
    Feed("orders", "orders_*.csv", "csv"),
    Feed("transactions", "transactions_*.csv", "csv"),
    Feed("returns", "returns_*.json", "json"),
    Feed("products", "products.json", "json"),
    Feed("vendors", "vendors.csv", "csv"),
)


def start_feed(spark: SparkSession, root: str, pattern: str, target: str, checkpoint: str, fmt: str = "csv",
               max_files_per_trigger: int = 1000) -> tuple[StreamingQuery, list[int]]:
    """Start one triggered landing pass (``availableNow``) for one feed; returns the query and its batch ids.

    ``max_files_per_trigger`` bounds the list of paths a batch handles.
    """
    reader = read_csv_files if fmt == "csv" else read_json_files
    batches: list[int] = []

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.select("path").collect())
        if not paths:
            return
        rows = reader(batch.sparkSession, paths)
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
        batches.append(batch_id)

    stream = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(root)
              .select("path"))
    query = (stream.writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    return query, batches


def ingest_feed(spark: SparkSession, root: str, pattern: str, target: str, checkpoint: str, fmt: str = "csv",
                max_files_per_trigger: int = 1000) -> int:
    """Land every not-yet-landed file under ``root`` whose name matches ``pattern`` into ``target``.

    Runs one triggered pass and returns the number of micro-batches it wrote.
    """
    query, batches = start_feed(spark, root, pattern, target, checkpoint, fmt, max_files_per_trigger)
    query.awaitTermination()
    return len(batches)


def read_bronze_table(spark: SparkSession, target: str) -> DataFrame:
    """All landed rows of one bronze table, every batch, columns merged across batches."""
    return spark.read.option("mergeSchema", "true").parquet(target).drop("batch_id")


def land_entities(spark: SparkSession, root: str, bronze_root: str, checkpoint_root: str,
                  feeds: tuple[Feed, ...] = RETAIL_FEEDS) -> dict[str, int]:
    """Land each retail feed into ``bronze_root/<entity>``, each with its own checkpoint.

    The feeds' streaming queries run side by side; returns the number of
    micro-batches each wrote.
    """
    started = {f.entity: start_feed(spark, root, f.pattern, f"{bronze_root}/{f.entity}",
                                    f"{checkpoint_root}/{f.entity}", f.fmt)
               for f in feeds}
    for query, _ in started.values():
        query.awaitTermination()
    return {entity: len(batches) for entity, (_, batches) in started.items()}


def landed_files(spark: SparkSession, root: str, bronze_root: str,
                 feeds: tuple[Feed, ...] = RETAIL_FEEDS) -> DataFrame:
    """One row per entity and landed file: entity, path below ``root`` and rows landed from it."""
    base = root.rstrip("/")
    parts = []
    for f in feeds:
        try:
            bronze = read_bronze_table(spark, f"{bronze_root}/{f.entity}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                continue
            raise
        path = F.col(SOURCE_PATH)
        rel = F.substr(path, F.locate(base, path) + F.lit(len(base)))
        parts.append(bronze.groupBy(rel.alias("source_file"))
                     .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(f.entity).alias("entity"), "source_file", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
