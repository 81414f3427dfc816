"""Shards of nearly equal size that keep documents with similar metadata together.

A k-d tree over the documents' metadata is built from sums that Spark computes:
each round splits every node along its widest dimension at the weighted median.
Only the splits, one per node, reach the driver. Everything else is native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored

BINS = 1024  # steps of one dimension
TIE_BINS = 4096  # steps in which documents of the same bin are divided
SLOT_BUCKETS = 64  # parts of a shard that are numbered side by side
ROW_BYTES = 16  # what a document takes besides its text


def metadata_dimensions(docs: DataFrame) -> dict[str, Column]:
    """Source, language, length and age (by key) of a document, as far as the table has them."""
    spread = {name: F.pmod(F.xxhash64(name), F.lit(BINS)).cast("double") for name in ("source", "lang")
              if name in docs.columns}
    return spread | {"length": F.log2(F.col("size").cast("double")), "doc_id": F.col("doc_id").cast("double")}


def _at(values: list, node: Column) -> Column:
    """The node's entry of a short list."""
    return F.element_at(F.array(*map(F.lit, values)), node + 1)


def _first_reaching(sums: DataFrame, step: str, goal: str) -> DataFrame:
    """Per node, the ``step`` whose upper end comes nearest to the bytes in ``goal``, and the bytes before it."""
    order = Window.partitionBy("node").orderBy(step)
    reached = sums.withColumn("upto", F.sum("bytes").over(order))
    return (reached.filter(F.col("upto") >= F.col(goal)).groupBy("node")
            .agg(F.min(F.struct(step, (F.col("upto") - F.col("bytes")).alias("before"), "bytes")).alias("found"))
            .select("node", "found.*"))


def kd_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every document to one of ``shards`` shards with nearly the same number of bytes.

    Returns ``doc_id``, ``size``, ``text_crc32`` and ``shard``. A null text has
    no bytes; null metadata form a value of their own. Sizes differ by a few
    documents at most, so shards may be uneven, or empty, if there are not many
    more documents than shards.
    """
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES)
    dimensions = metadata_dimensions(docs)
    rows = stored(sized.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                               *(F.coalesce(c, F.lit(0.0)).alias(f"d{i}") for i, c in enumerate(dimensions.values()))))
    ends = rows.agg(*(f(f"d{i}").alias(f"{k}{i}") for i in range(len(dimensions))
                      for k, f in (("low", F.min), ("high", F.max)))).first()
    if ends["low0"] is None:  # no documents
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"))
    bins = [F.floor((F.col(f"d{i}") - ends[f"low{i}"]) * ((BINS - 1) / max(ends[f"high{i}"] - ends[f"low{i}"], 1e-9)))
            .cast("int") for i in range(len(dimensions))]
    tree = rows.select("doc_id", "size", "text_crc32", F.array(*bins).alias("bins"), F.lit(0).alias("node"))
    leaves = [shards]  # shards below each node
    level = 0
    while max(leaves) > 1:
        goal = _at([(n // 2) / n for n in leaves], F.col("node"))
        split = F.col("node").isin([i for i, n in enumerate(leaves) if n > 1])
        sums = (tree.filter(split).select("node", "size", F.posexplode("bins").alias("dim", "bin"))
                .groupBy("node", "dim", "bin").agg(F.sum("size").alias("bytes")))
        widest = (sums.groupBy("node", "dim").agg((F.max("bin") - F.min("bin")).alias("width"), F.sum("bytes").alias("all"))
                  .groupBy("node").agg(F.max(F.struct("width", -F.col("dim"), "all")).alias("w"))
                  .select("node", (-F.col("w.col2")).alias("dim"), (F.col("w.all") * goal).alias("goal")))
        cuts = {r["node"]: r for r in
                _first_reaching(sums.join(F.broadcast(widest), ["node", "dim"]), "bin", "goal")
                .join(F.broadcast(widest), "node").collect()}
        nodes = range(len(leaves))
        dim = _at([cuts[i]["dim"] if i in cuts else 0 for i in nodes], F.col("node"))
        edge = _at([cuts[i]["bin"] if i in cuts else BINS for i in nodes], F.col("node"))
        rest = _at([float(cuts[i]["goal"] - cuts[i]["before"]) if i in cuts else 0.0 for i in nodes], F.col("node"))
        own = F.element_at("bins", dim + 1)
        tie = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(TIE_BINS)).cast("int")
        tied = (tree.filter(split & (own == edge)).groupBy("node", tie.alias("tie")).agg(F.sum("size").alias("bytes"))
                .withColumn("rest", rest))
        # A tie step goes left if more than half of it fits there.
        last = {r["node"]: r["tie"] + (r["before"] + r["bytes"] / 2 <= cuts[r["node"]]["goal"] - cuts[r["node"]]["before"])
                for r in _first_reaching(tied, "tie", "rest").collect()}
        until = _at([last.get(i, TIE_BINS) for i in nodes], F.col("node"))
        left = (own < edge) | ((own == edge) & (tie < until)) | ~split
        first = _at([sum(1 + (n > 1) for n in leaves[:i]) for i in nodes], F.col("node"))
        tree = stored(tree.withColumn("node", F.when(left, first).otherwise(first + 1)))
        leaves = [half for n in leaves for half in ((n // 2, n - n // 2) if n > 1 else (1,))]
        level += 1
    return tree.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))


def with_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard is numbered in parts that start where the part before them ends, so
    that no task has to sort a whole shard.
    """
    parts = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)))
    order = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return (parts.withColumn("number", number)
            .join(F.broadcast(starts), ["shard", "part"])  # at most SLOT_BUCKETS rows for each shard
            .withColumn("slot", F.col("first") + F.col("number")).drop("part", "number", "first"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every document and its place there; shards hold nearly the same number of bytes."""
    return with_slots(kd_shards(docs, shards)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, folder: str, shards: int = 40) -> None:
    """Write the documents under ``folder``, one subfolder per shard."""
    placed = kd_shards(docs, shards).select("doc_id", "shard").distinct()
    docs.join(placed, "doc_id").write.partitionBy("shard").parquet(folder)
