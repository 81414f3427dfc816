"""Near-duplicate documents: a Jaccard similarity join through a MinHash LSH forest.

Each tree of the forest sorts documents by a sequence of MinHash values.
Documents next to each other share the longest prefix, so they are compared
first. Prefixes are then shortened to the length at which a pair at the least
similarity shares one in some tree with the wanted probability, and every pair
that is not yet known to belong together is compared. Exact similarities of
the shingle sets decide each link. Similar documents are then in one class, so
links are counted by comparing all documents of a class with each other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored, without
from martlake.session import ship_code_with_tasks

SIMILARITY, RECALL = 0.8, 0.999
SHINGLE_WORDS = 5
TREES, DEPTH = 24, 8
SIGNATURE = TREES * DEPTH
ESTIMATE_MARGIN = 3.0  # standard deviations by which an estimate may fall short of a true similarity
SALTS = 32  # parts in which a prefix shared by very many documents is sorted
BLOCK = 1500  # documents of one prefix or class compared with each other at once
COLUMNS = 4096  # shingles counted by one product of matrices
_WORD = re.compile(r"\w+")


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix that pairs of this similarity share in some tree with probability ``recall``."""
    return next((d for d in range(DEPTH, 1, -1) if 1 - (1 - similarity**d) ** TREES >= recall), 1)


class Shingler:
    """Hashes of runs of five words; word hashes are remembered."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def shingles(self, words: list[str]):
        """Distinct 64-bit hashes; a text of fewer words is one shingle, one without words has none."""
        import numpy as np

        if len(self.known) > 1_000_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            data = word.encode()
            self.known[word] = zlib.crc32(data) << 32 | zlib.adler32(data[::-1]) ^ zlib.crc32(data[::-1])
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return codes
        mixed = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            mixed = (mixed ^ codes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def signature(shingles):
    """The least value of each of the forest's hash functions."""
    import numpy as np

    draw = np.random.default_rng(11)
    factor = draw.integers(1 << 31, size=SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(1 << 32, size=SIGNATURE, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(out, (short[start:start + 4096, None] * factor + shift).min(0), out)
    return out


def signed(text: Column, prefix: int) -> Column:
    """A digest of the words, a key and a sort position for each tree, and the signature's last bytes."""

    @F.pandas_udf("words binary, keys array<long>, places array<long>, marks binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import hashlib

        import numpy as np

        shingler = Shingler()
        for batch in batches:
            rows = []
            for text in batch:
                words = words_of(text)
                if not words:
                    rows.append((None, None, None, None))
                    continue
                trees = (values := signature(shingler.shingles(words))).reshape(TREES, DEPTH).astype(np.uint64)
                key, place = np.arange(TREES, dtype=np.uint64), np.zeros(TREES, np.uint64)
                for i in range(DEPTH):
                    if i < prefix:
                        key = (key ^ trees[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(31)
                    else:
                        place = place << np.uint64(20) | trees[:, i] & np.uint64(0xFFFFF)
                rows.append((hashlib.sha256(" ".join(words).encode()).digest(), key.astype(np.int64),
                             place.astype(np.int64), (values & np.uint32(255)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["words", "keys", "places", "marks"])

    return described(F.coalesce(text, F.lit("")))


def least_estimate(similarity: float) -> int:
    """Equal signature bytes below which a pair is not worth an exact comparison."""
    return int(SIGNATURE * similarity - ESTIMATE_MARGIN * (SIGNATURE * similarity * (1 - similarity)) ** 0.5)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles (``set``) of each document that ``wanted`` lists, so that texts move only once."""

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        shingler = Shingler()
        for batch in batches:
            yield pd.Series([shingler.shingles(words_of(t)).astype(np.int64) for t in batch], dtype=object)

    return (docs.select("doc_id", "text").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
            .dropDuplicates(["doc_id"]).select("doc_id", shingles(F.coalesce("text", F.lit(""))).alias("set")))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose shingle sets have at least this Jaccard similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its connected component, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node below its smallest neighbour, follows the
    chains to their ends and goes on with the links between those.
    """
    edges = stored(links.select("a", "b").filter("a != b"))
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("root")))
        while True:
            up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            jumped = stored(parents.join(up, "root").select("node", F.col("above").alias("root"),
                                                            (F.col("above") != F.col("root")).alias("moved")))
            parents = jumped.select("node", "root")
            if jumped.filter("moved").isEmpty():
                break
        ends = edges
        for side in ("a", "b"):
            ends = ends.join(parents.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side)
        edges = stored(ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).filter("a != b").distinct())
        found = parents if found is None else stored(
            found.join(parents.select(F.col("node").alias("root"), F.col("root").alias("above")), "root", "left")
            .select("node", F.coalesce("above", "root").alias("root")))
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def neighbours_in_trees(entries: DataFrame) -> DataFrame:
    """Pairs of documents next to each other below the same prefix, and in how many ``trees`` they are.

    A prefix is sorted in parts, so that one shared by very many documents does
    not end up in one task; the first documents of its parts are then paired in turn.
    """
    parts = entries.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    order = Window.partitionBy("key", "part").orderBy("place", "doc_id")
    inside = parts.withColumn("other", F.lag("doc_id").over(order))
    firsts = inside.filter("other is null").withColumn(
        "other", F.lag("doc_id").over(Window.partitionBy("key").orderBy("place", "doc_id")))
    pairs = inside.select("doc_id", "other").union(firsts.select("doc_id", "other")).filter("other is not null")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).filter(
        "a != b").groupBy("a", "b").agg(F.count("*").alias("trees"))


def candidates(block: pd.DataFrame, least: int) -> Iterator[tuple]:
    """Each document outside the largest class, all documents of the block, and the positions of its candidates.

    Candidates are in other classes and have similar signatures. A pair that
    shares several prefixes counts only below the first of them.
    """
    import numpy as np

    few, all_ = block[block["few"]], block[~block["few"]]
    if not len(few) or not len(all_):
        return
    marks = np.frombuffer(b"".join(all_["marks"]), np.uint8).reshape(-1, SIGNATURE)
    keys, roots = np.stack(all_["keys"]), all_["root"].to_numpy()
    for doc in few.itertuples():
        equal = (marks == np.frombuffer(doc.marks, np.uint8)).sum(1) * (roots != doc.root)
        near = np.flatnonzero(equal >= least)
        tree = (keys[near] == doc.keys).argmax(1)
        near = near[keys[near, tree] == doc.key]
        if len(near):
            yield doc, all_, near[np.argsort(-equal[near], kind="stable")]


def nearest_pairs(block: pd.DataFrame, least: int) -> Iterator[pd.DataFrame]:
    """Each document with the most similar one of another class."""
    for doc, all_, near in candidates(block, least):
        other = all_["doc_id"].iloc[near[0]]
        yield pd.DataFrame({"a": [min(doc.doc_id, other)], "b": [max(doc.doc_id, other)]})


def contenders(block: pd.DataFrame, least: int) -> Iterator[pd.DataFrame]:
    """The documents that have a candidate, or are one, each once."""
    found = set()
    for doc, all_, near in candidates(block, least):
        found.add(doc.doc_id)
        found.update(all_["doc_id"].to_numpy()[near])
    if found:
        yield pd.DataFrame({"key": block["key"].iloc[0], "doc_id": sorted(found)})


def similar_pairs(block: pd.DataFrame, least: int, similarity: float) -> Iterator[pd.DataFrame]:
    """Each document with one really similar document of each other class."""
    import numpy as np

    for doc, all_, near in candidates(block, least):
        ids, roots, sets = (all_[c].to_numpy()[near] for c in ("doc_id", "root", "set"))
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        joined = np.concatenate(sets)
        own = np.sort(doc.set)
        hits = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
        common = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
        linked = common >= similarity * (sizes + len(own) - common)
        if linked.any():
            others = pd.Series(ids[linked]).groupby(roots[linked]).min().to_numpy()
            yield pd.DataFrame({"a": np.minimum(others, doc.doc_id), "b": np.maximum(others, doc.doc_id)})


def link_counts(block: pd.DataFrame, similarity: float) -> Iterator[pd.DataFrame]:
    """How many texts of the block are similar to each one; between two parts, only those of the other part count.

    Shingles of many documents are counted by a product of matrices, the others
    by going through the documents of each.
    """
    import numpy as np

    n, part, sets = len(block), block["part"].to_numpy(), block["set"].to_numpy()
    sizes = np.fromiter(map(len, sets), np.int64, n)
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], np.repeat(np.arange(n), sizes)[order]
    few = max(1, n // 32)
    common = np.zeros((n, n), np.float32)

    rare = (times[codes] > 1) & (times[codes] <= few)
    code, owner = codes[rare], owners[rare]
    for step in range(1, few):
        same = np.flatnonzero(code[step:] == code[:-step])
        np.add.at(common, (owner[same], owner[same + step]), 1)
    common += common.T.copy()

    often = times > few
    taken = often[codes]
    column, owner = (np.cumsum(often) - 1)[codes[taken]], owners[taken]
    for start in range(0, int(often.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        if low < high:
            hits = np.zeros((n, column[high - 1] - start + 1), np.float32)
            hits[owner[low:high], column[low:high] - start] = 1
            common += hits @ hits.T

    similar = common >= similarity * (sizes[:, None] + sizes - common)
    np.fill_diagonal(similar, False)
    if block["i"].iloc[0] != block["j"].iloc[0]:
        similar &= part[:, None] != part
    yield pd.DataFrame({"doc_id": block["doc_id"].to_numpy(), "links": (similar @ block["texts"].to_numpy(np.float64)).astype(np.int64)})


def for_each_block(work, *settings):
    """A function over rows sorted by block that yields what ``work`` finds in each block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, held = ["key", "i", "j"], None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held[names] == held[names].iloc[-1]).all(axis=1)
            whole, held = held[~last], held[last]
            found = [p for _, block in whole.groupby(names, sort=False) for p in work(block, *settings)]
            if found:
                yield pd.concat(found, ignore_index=True)
        if held is not None and len(held):
            yield from work(held, *settings)

    return run


def unsettled_blocks(entries: DataFrame, roots: DataFrame, details: DataFrame) -> DataFrame:
    """Documents below each prefix that has several classes so far, in sorted blocks of bounded size.

    The documents outside the largest class (``few``) meet all others, each
    pair in one block. ``details`` holds the columns to compare and each
    document's ``weight``, of which a block takes about ``BLOCK`` a side.
    """
    placed = stored(entries.select("key", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left")
                    .join(details.select("doc_id", "weight"), "doc_id")
                    .select("key", "doc_id", F.coalesce("root", "doc_id").alias("root"), "weight"))
    sizes = (placed.groupBy("key", "root").agg(F.sum("weight").alias("weight")).groupBy("key")
             .agg(F.max(F.struct("weight", "root")).alias("top"), F.sum("weight").alias("all")).filter("all > top.weight"))
    sizes = stored(sizes.select("key", F.col("top.root").alias("largest"), F.ceil(F.col("all") / BLOCK).alias("rows"),
                                F.ceil((F.col("all") - F.col("top.weight")) / BLOCK).alias("columns")))
    open_ = placed.drop("weight").join(sizes, "key").join(details.drop("weight"), "doc_id")
    spread = F.xxhash64("doc_id")
    every = open_.withColumns({"i": F.pmod(spread, "rows"), "few": F.lit(False)}).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    few = open_.filter("root != largest").withColumns({"j": F.pmod(spread, "columns"), "few": F.lit(True)}).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    return every.unionByName(few).drop("largest", "rows", "columns").repartition("key", "i", "j").sortWithinPartitions(
        "key", "i", "j")


def count_links(roots: DataFrame, first: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``links``, the number of similar texts with other words, for each document (``doc_id``) of a class of several.

    A large class is dealt into parts, and each two parts meet in one block.
    Only counts leave a block, so rows do not grow with the pairs of a class.
    """
    placed = roots.join(sets.select(F.col("doc_id").alias("node"), "weight"), "node")
    large = stored(placed.groupBy("root").agg(F.ceil(F.sum("weight") * 2 / BLOCK).alias("parts")).filter("parts > 1"))
    texts = first.select(F.col("first").alias("node"), "texts").dropDuplicates(["node"])
    dealt = roots.join(texts, "node").join(large, "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        F.col("root").alias("key"), F.col("node").alias("doc_id"), "texts", "parts",
        F.pmod(F.xxhash64("node"), "parts").alias("part"))
    blocks = dealt.join(sets.select("doc_id", "set"), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id", "texts", "part", "set")
    return blocks.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInPandas(
        for_each_block(link_counts, similarity), "doc_id long, links long").groupBy("doc_id").agg(F.sum("links").alias("links"))


def classified(docs: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Tables from which classes and links follow.

    These are ``doc_id`` and ``words`` of every row, the ``first`` document and
    the number of different ``texts`` of each sequence of words, the class (``root``) of each such document (``node``)
    that has similar ones, and the shingle sets.
    """
    ship_code_with_tasks(__name__)
    prefix, least = prefix_length(similarity, recall), least_estimate(similarity)
    all_ = stored(docs.select("doc_id", F.sha2("text", 256).alias("digest"), signed(F.col("text"), prefix).alias("s"))
                  .select("doc_id", "digest", "s.*"))
    first = stored(all_.filter("words is not null").groupBy("words", "digest").agg(F.min("doc_id").alias("first"))
                   .groupBy("words").agg(F.min("first").alias("first"), F.count("*").alias("texts")))
    distinct = all_.join(first.select(F.col("first").alias("doc_id"), "words"), ["doc_id", "words"], "left_semi")
    marks = distinct.select("doc_id", "keys", "marks", F.lit(1).cast("long").alias("weight")).dropDuplicates(["doc_id"])
    entries = distinct.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("e")).select(
        "doc_id", F.col("e.keys").alias("key"), F.col("e.places").alias("place"))
    shared = entries.groupBy("key").count().filter("count > 1").select("key")
    entries = stored(entries.join(shared, "key", "left_semi"))
    sets = stored(shingle_sets(docs, entries).withColumn("weight", F.lit(1) + F.floor(F.size("set") / 1000)))

    # The neighbour of most trees is compared first, which settles most classes.
    near = stored(neighbours_in_trees(entries))
    best = near.union(near.select("b", "a", "trees")).groupBy("a").agg(F.max(F.struct("trees", "b")).alias("m")).select(
        F.least("a", "m.b").alias("x"), F.greatest("a", "m.b").alias("b")).distinct().withColumnRenamed("x", "a")
    links = stored(verified(stored(best), sets, similarity))
    roots = connected(links)

    # Then what is large is joined, and last, all that is left is compared where it meets.
    pairs = unsettled_blocks(entries, roots, marks).mapInPandas(for_each_block(nearest_pairs, least), "a long, b long")
    links = stored(links.union(verified(stored(pairs.distinct()), sets, similarity)).distinct())
    roots = connected(links)
    left = stored(unsettled_blocks(entries, roots, marks).mapInPandas(
        for_each_block(contenders, least), "key long, doc_id long").distinct())
    whole = marks.drop("weight").join(sets, "doc_id")
    pairs = unsettled_blocks(left, roots, whole).mapInPandas(
        for_each_block(similar_pairs, least, similarity), "a long, b long")
    return all_.select("doc_id", "words"), first, connected(stored(links.union(pairs).distinct())), sets


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class of each document under "at least so similar", as ``doc_id``, ``class_id`` and ``links``.

    Similarity is that of the sets of five-word runs, ignoring case and
    punctuation. A class is a connected component, named by its smallest
    ``doc_id``. ``links`` counts all other texts that are similar, also those
    that differ only in case or punctuation; exact copies are one text. Texts
    without words are in a class of their own. Repeated rows give repeated
    results; other columns are ignored.
    """
    rows, first, roots, sets = classified(docs, similarity, recall)
    counted = count_links(roots, first, sets, similarity).withColumnRenamed("doc_id", "node")
    classes = stored(first.join(roots.join(counted, "node"), F.col("first") == F.col("node"), "left").select(
        "words", F.coalesce("root", "first").alias("class_id"), (F.col("texts") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return rows.join(classes, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, the one with the smallest ``doc_id``, with all its columns.

    Rows that repeat a ``doc_id`` or have none are rows like any other. Texts
    without words all stay.
    """

    def others(texts: DataFrame) -> DataFrame:
        rows, first, roots, _ = classified(texts, SIMILARITY, RECALL)
        classes = first.join(roots, F.col("first") == F.col("node"), "left").select("words", F.coalesce("root", "first").alias("class_id"))
        return rows.join(classes, "words").filter("class_id != doc_id").select("doc_id")

    return without(docs, others)
