"""Phrases whose words stand together more often than chance, counted in tiles of word numbers.

Words are numbered by falling frequency, so pairs of common words fall into a
few square tiles. A tile that many pairs of a chunk of text fall into is
counted by direct address, one counter per cell; the pairs of all other tiles
are sorted and counted as runs. Frequent pairs are numbered by frequency in the
same way, and pairs of such a pair and the next word give phrases of three
words, and so on. Only the numbers of the most common words and phrases are
sent to the executors, and bit maps of fixed size that tell which others are
frequent. A bit map may let an infrequent one through, which costs time but
changes no result, since all counts are summed up exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import stored
from martlake.session import ship_code_with_tasks

NUMBERED = 1 << 16  # words, and phrases of each length, that have a number everywhere
SIDE = 1 << 10  # words along the side of a tile
BITS = 1 << 26  # in each bit map of frequent words or phrases
CHUNK = 1 << 21  # words counted at once
SLICE = 1 << 22  # bytes of text split into words at once
WORDS_KEPT = 500_000  # distinct words held while counting
UNNUMBERED = 1 << 62  # words without a number have identifiers from here on

COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
words AS (SELECT lang, unnest(w) AS x, unnest(w[2:]) AS y, unnest(w[3:]) AS z FROM lists),
f1 AS (SELECT lang, x, count(*) AS a FROM words GROUP BY ALL),
f2 AS (SELECT lang, x, y, count(*) AS a FROM words WHERE y IS NOT NULL GROUP BY ALL HAVING a >= 10),
f3 AS (SELECT lang, x, y, z, count(*) AS a FROM words WHERE z IS NOT NULL GROUP BY ALL HAVING a >= 10),
inside AS (
  SELECT lang, x, y, max(a) AS most
  FROM (SELECT lang, x, y, a FROM f3 UNION ALL SELECT lang, y, z, a FROM f3) GROUP BY ALL),
cuts AS (
  SELECT lang, x || ' ' || y AS phrase, f2.a, 1 AS k, p.a AS l, q.a AS r
  FROM f2 JOIN f1 p USING (lang, x) JOIN f1 q ON q.lang = f2.lang AND q.x = f2.y LEFT JOIN inside USING (lang, x, y)
  WHERE most IS NULL OR 100 * most < 50 * f2.a
  UNION ALL
  SELECT f3.lang, concat_ws(' ', f3.x, f3.y, z), f3.a, 1, p.a, q.a
  FROM f3 JOIN f1 p ON p.lang = f3.lang AND p.x = f3.x JOIN f2 q ON q.lang = f3.lang AND q.x = f3.y AND q.y = z
  UNION ALL
  SELECT f3.lang, concat_ws(' ', f3.x, f3.y, z), f3.a, 2, p.a, q.a
  FROM f3 JOIN f2 p ON p.lang = f3.lang AND p.x = f3.x AND p.y = f3.y JOIN f1 q ON q.lang = f3.lang AND q.x = z),
scored AS (
  SELECT *, CAST(1000000 * a::HUGEINT * a // (l::HUGEINT * r) AS BIGINT) AS score
  FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, CAST(sum(a) AS BIGINT) AS n FROM f1 GROUP BY lang) USING (lang) QUALIFY rank <= 2000
"""

_BREAK = b"\xff"  # a byte that no text in UTF-8 has; stands where a piece of text ends
_BYTES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b for b in range(256)).lower()
_PRIME = (1 << 31) - 1


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of texts in UTF-8 with A-Z in lower case, and a break after each piece and each text."""
    return _BREAK.join([*texts, b""]).translate(_BYTES).replace(_BREAK, b" \xff ").split()


def slices(batch: pd.DataFrame) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, a few at a time, since the words of many texts take far more room than these."""
    for lang, texts in batch.groupby("lang")["text"]:
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= SLICE:
                yield lang, some
                some, size = [], 0
        yield lang, some


def identifier(lang: Column, word: Column) -> Column:
    """What identifies a word that has no number; ``identifier_of`` gives the same inside tasks."""
    return F.xxhash64(lang, word).bitwiseAND(F.lit(UNNUMBERED - 1)).bitwiseOR(F.lit(UNNUMBERED))


def identifier_of(lang: str) -> Callable[[bytes], int]:
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(lang.encode(), 42)
    return lambda word: xxh64_intdigest(word, seed) & (UNNUMBERED - 1) | UNNUMBERED


def spot(words, bits: int):
    """The bit of a bit map that stands for a phrase, given as columns of a table or as arrays of identifiers."""
    at = words[0] % _PRIME
    for word in words[1:]:
        at = (at * 48271 + word % _PRIME) % _PRIME
    return at % bits


class BitMap:
    """Which words or phrases may be frequent."""

    def __init__(self, phrases: DataFrame, columns: list[str], bits: int):
        import numpy as np

        at = spot([F.col(c) for c in columns], bits)
        found = (phrases.groupBy(F.floor(at / 32).cast("int").alias("at"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 32).cast("int"))).alias("bits")).toPandas())
        whole = np.zeros(bits // 32, "<u4")
        whole[found["at"].to_numpy(int)] = found["bits"].to_numpy(np.int64)
        self.bits, self.map = bits, whole.view(np.uint8)

    def has(self, words):
        at = spot(words, self.bits)
        return self.map[at >> 3] >> (at & 7).astype("uint8") & 1 == 1


class WordIds(dict):
    """The identifier of each word of a language: its number, what identifies a frequent word without one, or -1."""

    def __init__(self, lang: str, numbers: dict[bytes, int], frequent: BitMap):
        super().__init__(numbers)
        self[_BREAK] = -1
        self.identify, self.bits, self.map = identifier_of(lang), frequent.bits, memoryview(frequent.map)

    def __missing__(self, word: bytes) -> int:
        found = self.identify(word)
        at = spot([found], self.bits)
        return found if self.map[at >> 3] >> (at & 7) & 1 else -1


def numbered(codes, known):
    """A small number for each code: its place in ``known``, or one beyond for codes not in it; and the codes by number."""
    import numpy as np

    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known, codes, sorter=order), max(0, len(known) - 1))
    numbers = order[place] if len(known) else np.zeros(len(codes), np.int64)
    other = known[numbers] != codes if len(known) else np.ones(len(codes), bool)
    rest, inverse = np.unique(codes[other], return_inverse=True)
    numbers[other] = len(known) + inverse
    return numbers, np.concatenate([known, rest])


def count_in_tiles(codes, side: int = SIDE, numbers: int = NUMBERED):
    """The distinct codes, each of two numbers (the first in the upper 32 bits), and how often each occurs."""
    import numpy as np

    left, right = codes >> 32, codes & 0xFFFFFFFF
    across = -(-numbers // side)
    tile = np.where((left < numbers) & (right < numbers), left // side * across + right // side, across * across)
    full = np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] >= max(1, side * side // 8))
    found, counts = [], []
    for one in full:  # dense tiles: one counter per cell
        inside = tile == one
        cells = np.bincount(left[inside] % side * side + right[inside] % side, minlength=side * side)
        held = np.flatnonzero(cells)
        found.append((one // across * side + held // side) << 32 | (one % across * side + held % side))
        counts.append(cells[held])
    rest, often = np.unique(codes[~np.isin(tile, full)], return_counts=True)  # sparse tiles: sorted
    return np.concatenate([*found, rest]), np.concatenate([*counts, often])


def count_phrases(ids, known: list, frequent: list[BitMap]):
    """The phrases of ``len(known) + 1`` words in a run of word identifiers, one row each, and how often they occur.

    ``known[n]`` lists the most common phrases of n + 1 words, ``frequent[n]``
    tells which of n + 2 words may be frequent. Only phrases whose parts may all
    be frequent are counted. Negative identifiers part phrases.
    """
    import numpy as np

    at = np.flatnonzero(ids >= 0)  # where the phrases of so many words begin
    numbers, names = numbered(ids[at], known[0])
    word = np.full(len(ids), -1)
    word[at] = numbers
    by_size = [names]
    for size in range(2, len(known) + 2):
        joined = np.flatnonzero(np.diff(at) == 1)
        at, codes = at[joined], numbers[joined] << 32 | word[at[joined] + size - 1]
        if size <= len(known):
            keep = frequent[size - 2].has([ids[at + i] for i in range(size)])
            at = at[keep]
            numbers, names = numbered(codes[keep], known[size - 1])
            by_size.append(names)
    codes, counts = count_in_tiles(codes)
    columns = []
    for names in reversed(by_size):  # from the last word to the first
        columns.append(by_size[0][codes & 0xFFFFFFFF])
        codes = names[codes >> 32]
    return [codes, *reversed(columns)], counts


def most_common(rows: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest counts, at most ``most`` of them.

    A count from which on there are so few rows is found on a scale of steps of
    five percent, so no task has to sort rows of all others.
    """
    step = F.floor(F.log(1.05, F.col(count)))
    least, held = None, 0
    for r in sorted(rows.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):  # a few hundred steps
        held += r["count"]
        if held > most:
            break
        least = r["step"]
    return rows.limit(0) if least is None else rows.filter(step >= least)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of every distinct word."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def frames() -> Iterator[pd.DataFrame]:
            for lang, counts in held.items():
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})
            held.clear()

        for batch in batches:
            for lang, texts in slices(batch):
                counts = held.setdefault(lang, Counter())
                counts.update(words_of(texts))
                del counts[_BREAK]
                if sum(map(len, held.values())) > WORDS_KEPT:
                    yield from frames()
        yield from frames()

    return docs.mapInPandas(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def number_words(words: DataFrame, least: int, numbers: int) -> DataFrame:
    """The frequent words with their ``id``: a number by falling frequency for the most common, for others a hash.

    Two words with the same hash, which are hardly ever met, get numbers as
    well, so that every identifier stands for one word.
    """
    hashed = words.withColumn("hash", identifier(F.col("lang"), F.col("word")))
    clashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    chosen = (most_common(hashed, "n", numbers)
              .unionByName(hashed.join(clashes, "hash", "left_semi"), allowMissingColumns=True)
              .select("lang", "word", "n").distinct().toPandas().sort_values(["n", "lang", "word"], ascending=[False, True, True]))
    chosen["number"] = range(len(chosen))
    ranked = words.sparkSession.createDataFrame(chosen[["lang", "word", "number"]], "lang string, word binary, number long")
    return (hashed.join(F.broadcast(ranked), ["lang", "word"], "left").filter((F.col("n") >= least) | F.col("number").isNotNull())
            .select("lang", "word", "n", F.coalesce("number", "hash").alias("id")))


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, share: int = 50, top: int = 2000,
                      numbers: int = NUMBERED, bits: int = BITS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, of 2 to ``longest`` words.

    A phrase lies within one piece between punctuation marks or line ends.
    With ``a`` its count (``least`` or more), a cut into two parts with counts
    ``l`` and ``r`` scores a million times a² / (l r), and the lowest-scoring
    cut counts. Phrases with at least ``share`` percent of their count inside one
    longer phrase are left out. ``n`` counts the words of the language. A null
    language is ``und``, a null text is empty, repeated rows count again, and
    columns other than ``text`` and ``lang`` are ignored.
    """
    ship_code_with_tasks(__name__)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    every = stored(count_words(docs))
    vocabulary = stored(number_words(every, least, numbers))
    frequent_words = BitMap(vocabulary.filter(F.col("id") >= UNNUMBERED), ["id"], bits)
    common = vocabulary.filter(F.col("id") < UNNUMBERED).select("lang", "word", "id").orderBy("id").toPandas()
    by_lang = {lang: dict(zip(some["word"].map(bytes), some["id"].tolist(), strict=True)) for lang, some in common.groupby("lang")}
    known, maps = [common["id"].to_numpy("int64")], []
    described = vocabulary.select(F.col("id").alias("w1"), "lang", F.col("n").alias("a"), F.col("word").cast("string").alias("phrase"),
                                  F.col("word").cast("string").alias("last"), F.array().cast("array<long>").alias("ls"),
                                  F.array().cast("array<long>").alias("rs"))
    levels = []
    for size in range(2, longest + 1):
        words = [f"w{i}" for i in range(1, size + 1)]
        phrases = stored(_counted_phrases(docs, by_lang, frequent_words, list(known), list(maps), words)
                         .repartition(*words).groupBy(*words).agg(F.sum("n").alias("a")).filter(F.col("a") >= least))
        before = described.select(*words[:-1], "lang", F.col("a").alias("before"), F.col("phrase").alias("start"),
                                  F.col("ls").alias("starts"))
        after = described.select(*(F.col(a).alias(b) for a, b in zip(words, words[1:], strict=False)),
                                 F.col("a").alias("after"), "last", F.col("rs").alias("ends"))
        described = stored(phrases.join(before, words[:-1]).join(after, words[1:]).select(
            *words, "lang", "a", F.concat_ws(" ", "start", "last").alias("phrase"), "last",
            F.concat("starts", F.array("before")).alias("ls"), F.concat(F.array("after"), "ends").alias("rs")))
        levels.append(described)
        if size < longest:
            maps.append(BitMap(phrases, words, bits))
            known.append(_most_common(phrases, words, known, numbers))
    kept = []
    for shorter, longer in zip(levels, [*levels[1:], None], strict=True):
        words = [c for c in shorter.columns if c[0] == "w"]
        if longer is not None:
            inside = [longer.select(*(F.col(f"w{i + 1 + by}").alias(w) for i, w in enumerate(words)), F.col("a").alias("inside"))
                      for by in (0, 1)]
            inside = inside[0].unionByName(inside[1]).groupBy(*words).agg(F.max("inside").alias("inside"))
            shorter = shorter.join(inside, words, "left").filter(
                F.col("inside").isNull() | (100 * F.col("inside") < share * F.col("a")))
        kept.append(shorter.select("lang", "phrase", "a", "ls", "rs"))
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    # Products of three counts pass 64 bits, so they are decimals.
    score = ("transform(ls, (l, i) -> struct(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
             "div (cast(l as decimal(15, 0)) * cast(rs[i] as decimal(15, 0))) as score, i as cut, l as l, rs[i] as r))")
    ranked = (found.withColumn("lowest", F.array_min(F.expr(score))).select("lang", "phrase", "a", "lowest.*")
              .withColumn("some", F.pmod(F.spark_partition_id(), F.lit(16))))
    # The best of some tasks first, then the best of all, so that no task receives rows from every other.
    for keys in (("lang", "some"), ("lang",)):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return (ranked.join(F.broadcast(every.groupBy("lang").agg(F.sum("n").alias("n"))), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _counted_phrases(docs: DataFrame, by_lang: dict[str, dict[bytes, int]], frequent_words: BitMap, known: list,
                     maps: list[BitMap], words: list[str]) -> DataFrame:
    """The counts of phrases in each chunk of text."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        ids: dict[str, WordIds] = {}
        held, size = [], 0

        def frame() -> pd.DataFrame:
            run = np.concatenate(held)
            held.clear()
            columns, counts = count_phrases(run, known, maps)
            return pd.DataFrame(dict(zip(words, columns, strict=True)) | {"n": counts})

        for batch in batches:
            for lang, texts in slices(batch):
                if lang not in ids:
                    ids[lang] = WordIds(lang, by_lang.get(lang, {}), frequent_words)
                held.append(np.fromiter(map(ids[lang].__getitem__, words_of(texts)), np.int64))
                size += len(held[-1])
                if size >= CHUNK:
                    yield frame()
                    size = 0
        if held:
            yield frame()

    return docs.mapInPandas(counted, ", ".join(f"{c} long" for c in [*words, "n"]))


def _most_common(phrases: DataFrame, words: list[str], known: list, numbers: int):
    """The most common phrases by falling frequency, as codes of the numbers of their start and their last word."""
    import numpy as np

    numbered_words = [F.col(w) < UNNUMBERED for w in words]
    condition = numbered_words[0]
    for more in numbered_words[1:]:
        condition &= more
    rows = most_common(phrases.filter(condition), "a", numbers).toPandas().sort_values(["a", *words], ascending=[False] + [True] * len(words))
    codes = rows["w1"].to_numpy("int64")
    usable = np.ones(len(codes), bool)
    for size in range(2, len(words) + 1):
        if size > 2 and not len(known[size - 2]):
            return codes[:0]
        if size > 2:  # the start has a number only if it is among the most common itself
            order = np.argsort(known[size - 2])
            place = np.minimum(np.searchsorted(known[size - 2], codes, sorter=order), len(order) - 1)
            usable &= known[size - 2][order[place]] == codes
            codes = order[place]
        codes = codes << 32 | rows[f"w{size}"].to_numpy("int64")
    return codes[usable]
