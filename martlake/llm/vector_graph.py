"""Approximate nearest neighbours by beam search in robust-pruned graphs, one graph per shard of the vectors.

Shards have a bounded number of distinct vectors, so graphs are built and
searched in bounded memory. Every query visits every shard, and its best
finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored
from martlake.session import ship_code_with_tasks

DEGREE = 32  # edges kept per vector
BEAM = 64  # vectors held by a search
RELAX = 1.2  # an edge is redundant if a kept neighbour is this many times nearer to its end
SHARD_VECTORS = 4096
QUERY_BLOCK = 2048


def beam_search(vectors, edges, starts, queries, beam: int):
    """For each query the ``beam`` nearest vectors that greedy search meets, nearest first.

    ``edges`` has one row of neighbour positions per vector, padded with -1.
    All queries advance together: each round every query expands its nearest
    vector not yet expanded. Returns positions (-1: none) and squared distances.
    """
    import numpy as np

    n, rows = len(queries), np.arange(len(queries))[:, None]
    norms = (vectors * vectors).sum(1)

    def distance(at):
        found = norms[at] - 2 * (vectors[at] @ queries[:, :, None])[:, :, 0]
        return np.where(at < 0, np.inf, found)

    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for "none"
    at = np.full((n, beam), -1)
    at[:, :len(starts)] = starts[:beam]
    seen[rows, at] = True
    far = distance(at)
    done = at < 0
    while True:
        open_far = np.where(done, np.inf, far)
        best = open_far.argmin(1)
        active = np.flatnonzero(np.isfinite(open_far[np.arange(n), best]))
        if not len(active):
            break
        done[active, best[active]] = True
        new = edges[at[active, best[active]]]
        new = np.where(seen[active[:, None], new], -1, new)
        seen[active[:, None], new] = True
        found = norms[new] - 2 * (vectors[new] @ queries[active][:, :, None])[:, :, 0]
        found = np.where(new < 0, np.inf, found)
        every = np.hstack([far[active], found])
        keep = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        far[active] = np.take_along_axis(every, keep, 1)
        at[active] = np.take_along_axis(np.hstack([at[active], new]), keep, 1)
        done[active] = np.take_along_axis(np.hstack([done[active], new < 0]), keep, 1)
    order = np.argsort(far, axis=1, kind="stable")
    far = np.take_along_axis(far, order, 1) + (queries * queries).sum(1)[:, None]
    return np.where(np.isfinite(far), np.take_along_axis(at, order, 1), -1), far


def prune(vectors, points, candidates, degree: int, relax: float):
    """Diverse neighbours for each of ``points`` out of its row of candidates (-1: none).

    The nearest candidate is kept, and all that it is much nearer to than the
    point is are dropped; then the next nearest of the rest, and so on.
    """
    import numpy as np

    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    ordered[ordered == points[:, None]] = -1
    near = vectors[ordered]
    own = ((near - vectors[points][:, None]) ** 2).sum(2)
    own[ordered < 0] = np.inf
    norms = (near * near).sum(2)
    out = np.full((len(points), degree), -1)
    rows = np.arange(len(points))
    left = own.copy()
    for k in range(degree):
        best = left.argmin(1)
        alive = np.isfinite(left[rows, best])
        if not alive.any():
            break
        out[alive, k] = ordered[rows, best][alive]
        between = norms + norms[rows, best][:, None] - 2 * (near @ near[rows, best][:, :, None])[:, :, 0]
        left[relax * relax * between <= own] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(vectors, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, batch: int = 256):
    """Edges of a graph over distinct vectors, and the positions where searches start."""
    import numpy as np

    order = np.random.default_rng(7).permutation(len(vectors))
    centre = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    edges = np.full((len(vectors), degree), -1)
    starts = np.unique(np.append(order[:8], centre))
    edges[starts] = prune(vectors, starts, np.tile(starts, (len(starts), 1)), degree, relax)
    for final in (False, True):  # the second round sees all vectors and so finds better edges
        for begin in range(0, len(order), batch):
            points = order[begin:begin + batch]
            met, _ = beam_search(vectors, edges, starts, vectors[points], beam)
            # The first vectors find few others in the graph, so they are offered each other.
            others = edges[points] if begin or final else np.tile(points, (len(points), 1))
            chosen = prune(vectors, points, np.hstack([met, others]), degree, relax)
            edges[points] = chosen
            # Edges back; a vector with too many is pruned again.
            source, target = np.repeat(points, degree), chosen.ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            alike = np.argsort(count, kind="stable")  # so that rows pruned together are about as long
            for part in range(0, len(ends), batch):
                some = alike[part:part + batch]
                back = np.full((len(some), int(count[some].max())), -1)
                for row, i in zip(back, some, strict=True):
                    row[:count[i]] = source[first[i]:first[i] + count[i]]
                edges[ends[some]] = prune(vectors, ends[some], np.hstack([edges[ends[some]], back]), degree, relax)
    return edges, starts


def centred(vectors):
    """What brings vectors to 32 bits without losing their differences: the point to subtract and the length to divide by."""
    import numpy as np

    size = max(float(np.abs(vectors).max()), 1e-300)
    centre = (vectors / size).mean(0)
    return size, centre, max(float(np.abs(vectors / size - centre).max()), 1e-300)


def shortened(vectors, frame):
    """The vectors in 32 bits, seen from a ``centred`` frame."""
    import numpy as np

    size, centre, spread = frame
    return ((vectors / size - centre) / spread).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all its components finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(points: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``is_query`` marks, by Euclidean distance.

    ``points`` has ``vec_id`` and ``embedding``; other columns are ignored and
    unusable vectors left out. Ties go to the smaller ``vec_id``. Equal vectors
    enter the graph once, with the ``k + 1`` smallest of their keys, which is
    all that any answer can hold of them.
    """
    ship_code_with_tasks(__name__)
    good = points.filter(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"), is_query.alias("asks"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (good.select("vec_id", "vector").withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = stored(distinct.withColumn("width", F.size("vector")))
    queries = good.filter("asks").select(F.col("vec_id").alias("query_id"), "vector")
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def indexed(frame: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        frame = frame.reset_index(drop=True)
        vectors = np.stack(frame["vector"])
        edges, starts = build_graph(shortened(vectors, centred(vectors)))
        frame["at"], frame["edges"] = frame.index, list(edges)
        frame["starts"] = frame.index.isin(starts)
        return frame[["shard", "width", "vector", "ids", "at", "edges", "starts"]]

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    index = stored(distinct.withColumn("shard", shard).groupBy("shard", "width").applyInPandas(
        indexed, "shard int, width int, vector array<double>, ids array<long>, at int, edges array<int>, starts boolean"))

    def searched(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        columns = ["query_id", "vec_id", "score"]
        if not len(data) or not len(asked):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        data = data.sort_values("at")
        exact, queries = np.stack(data["vector"]), np.stack(asked["vector"])
        frame, ids = centred(exact), data["ids"].tolist()
        short, beam = shortened(exact, frame), max(BEAM, 4 * k)
        unit = 1.0 if frame[0] < 1e150 else 2.0**600  # keeps squares finite; a power of two changes no digit
        edges, starts = np.stack(data["edges"]), np.flatnonzero(data["starts"])
        out = []
        for begin in range(0, len(queries), 256):
            some = queries[begin:begin + 256]
            met, _ = beam_search(short, edges, starts, shortened(some, frame), beam)
            far = unit * np.sqrt(((exact[met] / unit - some[:, None] / unit) ** 2).sum(2))
            for query, vector_far, at in zip(asked["query_id"].iloc[begin:begin + 256].tolist(), far, met, strict=True):
                found = sorted((d, i) for d, a in zip(vector_far.tolist(), at.tolist(), strict=True) if a >= 0
                               for i in ids[a] if i != query)
                out += [(query, i, d) for d, i in found[:k]]
        return pd.DataFrame(out, columns=columns)

    asked = (queries.withColumn("width", F.size("vector"))
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    searching = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ("shard", "width", "block")
    found = searching.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
