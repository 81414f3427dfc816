"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet in the session's shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs no recomputation of what came before,
    and later reads prune columns. The folder is the one that
    ``spark.checkpoint.dir`` names, which its owner empties.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in the result of ``found``, which is given ``doc_id`` and ``text``.

    If keys repeat or are null, every row first gets a key of its own, in the
    order of ``doc_id`` with nulls last. So each row is judged by its own text.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.join(found(docs.select("doc_id", "text")), "doc_id", "left_anti")
    key = f"row_{uuid.uuid4().hex}"
    # Rows also sort by their place, so that the rows of one frequent key spread over many tasks.
    placed = docs.withColumn(key, F.monotonically_increasing_id()).sort(F.asc_nulls_last("doc_id"), key)
    rows = stored(placed.withColumn(key, F.monotonically_increasing_id()))
    lost = found(rows.select(F.col(key).alias("doc_id"), "text"))
    return rows.join(lost.withColumnRenamed("doc_id", key), key, "left_anti").drop(key)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the evaluation fold: crc32 of its key as text, modulo ``folds``, is 0."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds)) == 0
