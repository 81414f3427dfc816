"""Ranked search of all documents for a set of items, by scanning the texts for the items' terms.

There is no index of the documents. All terms of the items form one
Aho-Corasick automaton, each between two separators so that only whole terms
match, and every text runs through it twice: once to count in how many
documents each term stands, once to score. Items are taken in blocks with a
bounded number of terms, so that what is sent to the executors stays small
however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import ship_code_with_tasks

BLOCK_TERMS = 200_000  # terms of the items searched for at once, repeats in different items included
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters, digits and all that is not ASCII

# Every byte as itself if it belongs to terms, with A-Z in lower case, else as a space.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_CELLS = 1 << 22  # scores held at once, one per document and item

RANKED_DOCUMENTS_SQL = rf"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '{TERM}')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counts, total GROUP BY term),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM}')) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms)))) AS BIGINT) AS score
  FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), total GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def separated(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


class TermScan:
    """The terms of a block of items in one automaton, with the items that each term belongs to."""

    def __init__(self, items: list[tuple[int, bytes]]):
        import numpy as np

        held: dict[bytes, list[int]] = {}
        for at, (_, text) in enumerate(items):
            for term in sorted(set(separated(text))):
                held.setdefault(term, []).append(at)
        self.terms = list(held)
        self.items = np.array([i for i, _ in items], np.int64)
        self.holders = np.array([at for ats in held.values() for at in ats], np.int64)  # positions of items, term by term
        self.ends = np.cumsum([0, *map(len, held.values())])
        self.weights = np.zeros(len(held), np.int64)
        self.documents = self.total = 0
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def counts(self, texts: list[bytes]):
        """Terms per text; then for each term found in a text: the text's position, the term's number, how often."""
        import ahocorasick
        import numpy as np

        if self._automaton is None:  # built once per worker
            self._automaton = ahocorasick.Automaton()
            for number, term in enumerate(self.terms):
                self._automaton.add_word(f" {term.decode('latin-1')} ", number)
            if self.terms:
                self._automaton.make_automaton()
        lengths, found, per_text = np.zeros(len(texts), np.int64), [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            terms = separated(text)
            lengths[i] = len(terms)
            if terms and self.terms:
                line = f" {b' '.join(terms).decode('latin-1')} "
                numbers = np.fromiter((number for _, number in self._automaton.iter(line)), np.int64)
                some, often = np.unique(numbers, return_counts=True)
                found.append((some, often))
                per_text[i] = len(some)
        which = np.concatenate([np.zeros(0, np.int64), *(some for some, _ in found)])
        often = np.concatenate([np.zeros(0, np.int64), *(many for _, many in found)])
        return lengths, np.repeat(np.arange(len(texts)), per_text), which, often

    def scores(self, texts: list[bytes]):
        """The scores of the given texts, one row per text and one column per item, in 64-bit integers."""
        import numpy as np

        lengths, at, term, often = self.counts(texts)
        size = 50 + 50 * lengths * self.documents // max(1, self.total)
        gain = self.weights[term] * (1_000_000_000 * often // (1000 * often + 20 * size[at]))
        holders = self.ends[term + 1] - self.ends[term]
        entry = np.repeat(np.arange(len(term)), holders)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(holders) - holders, holders)
        out = np.zeros((len(texts), len(self.items)), np.int64)
        np.add.at(out.reshape(-1), at[entry] * len(self.items) + self.holders[self.ends[term[entry]] + nth], gain[entry])
        return out


def best_rows(scores, keys, k: int):
    """Row and column numbers of the ``k`` highest positive scores of each column, equal ones by ascending key."""
    import numpy as np

    if len(scores) > k:  # leave out what is below the k-th highest score; ties stay
        least = np.partition(scores, len(scores) - k, axis=0)[len(scores) - k]
        column, row = np.nonzero(((scores >= least) & (scores > 0)).T)
    else:
        column, row = np.nonzero((scores > 0).T)
    order = np.lexsort((keys[row], -scores[row, column], column))
    row, column = row[order], column[order]
    first = np.searchsorted(column, column)
    keep = np.arange(len(column)) - first < k
    return row[keep], column[keep]


def search_block(docs: DataFrame, scan: TermScan, k: int) -> DataFrame:
    """The ``k`` best documents of each partition for every item of a block: ``item_id``, ``doc_id``, ``score``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        holding, documents, total = np.zeros(len(scan.terms), np.int64), 0, 0
        for batch in batches:
            lengths, _, term, _ = scan.counts(batch["text"].tolist())
            holding += np.bincount(term, minlength=len(holding))
            documents += int((lengths > 0).sum())
            total += int(lengths.sum())
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"term": np.append(held, [-1, -2]), "n": np.append(holding[held], [documents, total])})

    sums = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(counted, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term of the block
    scan.documents, scan.total = sums.pop(-1, 0), sums.pop(-2, 0)
    for term, n in sums.items():
        scan.weights[term] = math.floor(1000 * math.log((2 * scan.documents + 2) / (2 * n + 1)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        step = max(1, _CELLS // max(1, len(scan.items)))
        best = pd.DataFrame({"item": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        for batch in batches:
            for begin in range(0, len(batch), step):
                some = batch.iloc[begin:begin + step]
                keys, scores = some["doc_id"].to_numpy(), scan.scores(some["text"].tolist())
                row, column = best_rows(scores, keys, k)
                best = pd.concat([best, pd.DataFrame({"item": column, "doc_id": keys[row], "score": scores[row, column]})])
            best = best.sort_values(["item", "score", "doc_id"], ascending=[True, False, True]).groupby("item").head(k)
        yield pd.DataFrame({"item_id": scan.items[best["item"]], "doc_id": best["doc_id"], "score": best["score"]})

    return docs.mapInPandas(scored, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A term scores by how often it stands
    in a document, less so in long documents, and by how few documents hold it.
    Documents that share no term with an item are not listed for it; equal
    scores go by ascending ``doc_id``. Null and empty texts have no terms.
    Rows that repeat a ``doc_id`` count as documents of their own; rows that
    repeat an ``item_id`` are joined to one item. Rows without a key are left out.
    """
    ship_code_with_tasks(__name__)
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    whole = (items.filter(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    # Terms are at most half as many as bytes, so blocks of so many bytes hold at most ``block_terms`` terms.
    size = F.octet_length("text") + 2
    blocks = -(-(whole.agg(F.sum(size)).first()[0] or 0) // (2 * block_terms)) or 1
    found = None
    for block in range(blocks):
        rows = whole.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        part = search_block(docs, TermScan([(r["item_id"], r["text"].encode()) for r in rows]), k)
        found = part if found is None else found.unionByName(part)
    # The best of some tasks first, then the best of all, so that no task receives a row from every other.
    ranked = found.withColumn("some", F.pmod(F.spark_partition_id(), F.lit(64)))
    for keys in (("item_id", "some"), ("item_id",)):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
