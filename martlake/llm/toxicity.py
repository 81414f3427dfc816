"""Toxicity scores from a weighted lexicon that is learnt from labels and matched after undoing disguises."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import held_out
from martlake.session import ship_code_with_tasks

# Letters of other scripts and the Latin letters they pass for.
HOMOGLYPHS = str.maketrans("абвгеёзийкмнорстухіїјѕԁԛԝαβεηικνορτυχω", "a6bree3nnkmhopctyxiijsdqwabeniknoptuxw")
# Digits and signs written for letters. ``1`` passes for both i and l, so l becomes i as well.
DIGITS = str.maketrans("0134578@$!|", "oieastbasii")
# Signs stand for letters before a letter, digits also at the end of a word.
_DISGUISED = re.compile(r"[0134578@$!|]+(?=[^\W\d_])|(?<=[^\W\d_])[0134578@$]+(?![\w@$])")
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
_FOREIGN = re.compile("[\u0370-\u052f]")
_RARE = re.compile("[\u0100-\u024f\u1e00-\u1eff]")  # beyond the accents of everyday French, German or Spanish
_BETWEEN = re.compile(r"[\W_]+")
# Harmless phrases in which a word of the lexicon may stand.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "pond scum", "scum line")
SHORTEST, LONGEST = 4, 14  # letters of a word's beginning that can become an entry; shorter words only as a whole


def fold(text: str) -> str:
    """Lower-case words between single spaces, with look-alike letters and digit spellings undone."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text)).lower()
        text = _RARE.sub(lambda m: unicodedata.normalize("NFKD", m[0])[0], text)
        if _FOREIGN.search(text):
            text = text.translate(HOMOGLYPHS)
    text = _DISGUISED.sub(lambda m: m[0].translate(DIGITS), text)
    return f" {_BETWEEN.sub(' ', text).replace('l', 'i')} "


def beginnings(text: str) -> list[str]:
    """The distinct candidate entries of a text: word beginnings, each after a space, and short words between two."""
    words = set(fold(text).split())
    return list({f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                | {f" {w} " for w in words if len(w) < SHORTEST})


@dataclass
class ToxicLexicon:
    """Weights of word beginnings, phrases that excuse a match, and the line from weight to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    threshold: float = 0.5
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        """All entries and exceptions in one Aho-Corasick automaton, built once per worker."""
        if self._automaton is None:
            import ahocorasick

            built = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                built.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                built.add_word(fold(phrase), (len(fold(phrase)), None))
            if len(built):
                built.make_automaton()
            self._automaton = built
        return self._automaton

    def entries_in(self, text: str) -> list[str]:
        """The distinct entries that occur in a text."""
        folded = fold(text)
        return sorted({folded[end - size + 1:end + 1] for end, (size, w) in self.automaton().iter(folded) if w}
                      if self.weights else ())

    def amount(self, text: str) -> float:
        """The summed weight of the entries found outside exceptions, over the logarithm of the number of words."""
        automaton = self.automaton()
        if not len(automaton):
            return 0.0
        folded = fold(text)
        found = list(automaton.iter(folded))
        if not found:
            return 0.0
        excused = [(end - size, end) for end, (size, weight) in found if weight is None]
        total = sum(w for end, (size, w) in found
                    if w is not None and not any(a <= end - size and end <= b for a, b in excused))
        return total / math.log2(2 + folded.count(" "))

    def score(self, text: str) -> float:
        """From 0 to 1; at least 0.5 means toxic."""
        x = self.slope * (self.amount(text) - self.threshold)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def choose_entries(counts: list[tuple[str, int, int]], toxic: int, clean: int, sure: float = 2.6) -> dict[str, float]:
    """Entries from (beginning, toxic texts with it, clean texts with it), weighted by their log odds ratio.

    An entry must be at least nine times as frequent in toxic texts, even at
    the low end of its error margin. Of the beginnings of one word the surest
    is kept, and of equally sure ones the longest.
    """
    ranked = []
    for entry, bad, good in counts:
        weight = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        low = weight - sure * math.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)) / 2
        if low >= math.log(9) and bad >= 3:
            ranked.append((-round(low, 6), -len(entry), entry, weight))
    kept: dict[str, float] = {}
    covered: set[str] = set()
    for _, _, entry, weight in sorted(ranked):
        if entry not in covered and not any(entry[:n] in kept for n in range(1, len(entry))):
            kept[entry] = weight
            covered.update(entry[:n] for n in range(1, len(entry) + 1))
    return kept


def drop_explained(weights: dict[str, float], texts: list[list[str]]) -> dict[str, float]:
    """The entries that are needed to explain why texts are toxic; ``texts`` lists the entries in each toxic text.

    Near copies of one toxic text make its harmless words look toxic as well.
    Such a word stands beside at least two far heavier entries nearly wherever
    it occurs, and so is dropped.
    """
    found = dict.fromkeys(weights, 0)
    alone = dict.fromkeys(weights, 0)
    for entries in texts:
        second = sorted((weights[e] for e in entries), reverse=True)[1:2]
        for entry in entries:
            found[entry] += 1
            alone[entry] += not second or second[0] < 1.3 * weights[entry]
    return {e: w for e, w in weights.items() if alone[e] > 0.1 * found[e]}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 3000) -> ToxicLexicon:
    """Learn the lexicon from a bounded sample: so many toxic and so many clean labelled documents.

    Only documents outside the evaluation fold are used, those with the
    smallest hash of their key. Counting runs on the executors, and only the
    entries that are frequent enough in toxic texts reach the driver.
    """
    ship_code_with_tasks(__name__)
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    keys = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
            for k in (0, 1)]
    sample = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(
        F.broadcast(keys[0].unionByName(keys[1])), "doc_id").dropDuplicates(["text"])  # copies say nothing new

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([beginnings(t) for t in batch], dtype=object)

    is_toxic = F.col("toxic") == 1
    counted = sample.groupBy().agg(F.count_if(is_toxic).alias("bad"), F.count_if(~is_toxic).alias("good")).first()
    counts = (sample.select("toxic", F.explode(found("text")).alias("entry")).groupBy("entry")
              .agg(F.count_if(is_toxic).alias("bad"), F.count_if(~is_toxic).alias("good"))
              .filter((F.col("bad") >= 3) & (F.col("bad") * (counted["good"] + 1) >= 9 * F.col("good") * (counted["bad"] + 1)))
              .collect())
    lexicon = ToxicLexicon(choose_entries([tuple(r) for r in counts], counted["bad"], counted["good"]))

    @F.pandas_udf("array<string>")
    def present(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([lexicon.entries_in(t) for t in batch], dtype=object)

    explained = sample.filter(is_toxic).select(present("text")).collect()
    lexicon = ToxicLexicon(drop_explained(lexicon.weights, [r[0] for r in explained]))

    @F.pandas_udf("double")
    def amount(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([lexicon.amount(t) for t in batch], dtype=float)

    measured = sample.select("toxic", amount("text").alias("amount")).toPandas()
    lexicon.threshold, lexicon.slope = fit_line(measured["amount"].tolist(), (measured["toxic"] == 1).tolist())
    return lexicon


def fit_line(amounts: list[float], toxic: list[bool]) -> tuple[float, float]:
    """The amount at which toxic and clean texts are told apart best, and the slope of the score there."""
    if not any(toxic) or all(toxic):
        return 0.5, 10.0
    rows = sorted(zip(amounts, toxic, strict=True))
    wrong = best = sum(not t for _, t in rows)  # everything counts as toxic
    at, middle = -1.0, 0
    for i, (amount, is_toxic) in enumerate(rows):
        wrong += 1 if is_toxic else -1
        following = rows[i + 1][0] if i + 1 < len(rows) else amount + 1
        if following > amount and wrong < best:
            best, at, middle = wrong, amount, (following - amount) / 2
    threshold = max(1e-6, at + middle)
    return threshold, 6 / threshold


def toxicity_of(text: Column, lexicon: ToxicLexicon) -> Column:
    """The score of each whole text; null counts as empty."""
    ship_code_with_tasks(__name__)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([lexicon.score(t) for t in batch], dtype=float)

    return scored(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A score and a decision for every document, learnt from ``labels``.

    Without toxic examples the lexicon is empty and every score is low.
    Repeated rows give repeated results; labels other than 0 and 1 are ignored.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_of(F.col("text"), fit_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, with all their columns."""
    return docs.filter(toxicity_of(F.col("text"), fit_toxicity(docs, labels)) < 0.5)
