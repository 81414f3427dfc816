"""Raw feed files: headered CSV and multi-line JSON read as text, merged by column name, with lineage.

Regional CSV files spell and order their headers differently, and Spark's CSV
reader maps columns by position. Files are therefore grouped by their header
line; each group is one native CSV read with the group's own column names, and
the groups are unioned by (lower-cased) name. Every field stays text: an empty
CSV field is NULL, nothing is trimmed or cast.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INGEST_TS = "_ingest_timestamp"
SOURCE_PATH = "_source_file_path"


def add_lineage(df: DataFrame) -> DataFrame:
    """Add the landing time and the (decoded) path of the file each row came from."""
    return df.select("*", F.current_timestamp().alias(INGEST_TS),
                     F.url_decode(F.col("_metadata.file_path")).alias(SOURCE_PATH))


def _lower_unique(df: DataFrame) -> DataFrame:
    """Lower-case column names; spellings equal ignoring case are merged (first non-NULL wins)."""
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(c.lower(), []).append(c)
    cols = []
    for low, names in groups.items():
        if len(names) == 1:
            cols.append(F.col(f"`{names[0]}`").alias(low))
        else:
            cols.append(F.coalesce(*[F.col(f"`{n}`") for n in names]).alias(low))
    return df.select(*cols)


def merge_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name ignoring case; a column a frame lacks is NULL on its rows.

    Names are lower-cased; columns appear in first-seen order.
    """
    if not frames:
        raise ValueError("no frames to merge")
    out = _lower_unique(frames[0])
    for f in frames[1:]:
        out = out.unionByName(_lower_unique(f), allowMissingColumns=True)
    return out


def _open_text(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.open(p)


def read_header(spark: SparkSession, path: str, max_bytes: int = 1 << 20) -> tuple[str, ...]:
    """Column names from the first line of a CSV file (a quoted name may hold commas)."""
    stream = _open_text(spark, path)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"), max_bytes)
        line = reader.readLine() or ""
    finally:
        stream.close()
    line = line.lstrip("\ufeff")
    return tuple(next(csv.reader(io.StringIO(line)), []))


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def read_headers(spark: SparkSession, paths: Sequence[str], parallel: int = 16) -> list[tuple[str, ...]]:
    """First-line headers of many files, fetched concurrently (one small read per file)."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(paths)))) as pool:
        return list(pool.map(lambda p: read_header(spark, p), paths))


def _one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of a file has its quotes in pairs, so that no quoted value holds a line break."""
    return spark.read.text(path).filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def splittable(spark: SparkSession, paths: Sequence[str], parallel: int = 16) -> list[bool]:
    """Which CSV files several tasks can read: those larger than one task's share that keep records on one line.

    Small files are not looked into, since one task reads them anyway.
    """
    share = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def check(path: str) -> bool:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(p).getLen() > share and _one_record_per_line(spark, path)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(paths)))) as pool:
        return list(pool.map(check, paths))


def read_csv_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Headered CSV files as one frame of text columns, matched by name across files, with lineage.

    Files are grouped by header line (read concurrently, one line per file);
    each group is one native CSV read. Large files are read by several tasks,
    unless a quoted value holds a line break.
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for p, header, split in zip(paths, read_headers(spark, paths), splittable(spark, paths)):
        groups.setdefault((header, split), []).append(p)
    frames = []
    for (header, split), group in groups.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        df = add_lineage(spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", not split).csv(group))
        frames.append(df.select(*[F.col(f"_c{i}").alias(name.strip()) for i, name in enumerate(header)],
                                INGEST_TS, SOURCE_PATH))
    return merge_feeds(frames)


def read_json_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Multi-line JSON documents (an array of objects, or one object) as text columns, with lineage.

    The schema is the union of all keys seen; numbers keep their written digits.
    """
    df = (spark.read.option("multiLine", "true").option("primitivesAsString", "true")
          .option("mode", "PERMISSIVE").json(list(paths)))
    return merge_feeds([add_lineage(df)])
