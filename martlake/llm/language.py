"""Language identification in two steps: the language family first, then the language within it.

Texts are described by hashed three-byte sequences. One linear support vector
machine per family picks the family; within a family, machines trained one
language against another vote, so closely related languages are told apart by
what separates just those two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.common import held_out
from martlake.session import ship_code_with_tasks

UNDETERMINED = "und"
# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
FEATURES = 4096
_LETTER = re.compile(r"[^\W\d_]")


def features(texts: list[str]):
    """One row per text: square roots of the counts of its hashed three-byte sequences, at unit length.

    Digits, punctuation and white space all count as one space.
    """
    import numpy as np

    out = np.zeros((len(texts), FEATURES), np.float32)
    letters = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)
    for row, text in zip(out, texts, strict=True):
        data = letters[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
        for start in range(0, len(data) - 2, 1 << 20):  # bounds the memory of very long texts
            b = data[start:start + (1 << 20) + 2].astype(np.uint32)
            code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
            code = code[(code & 0xFFFF != 0x2020) & (code >> 8 != 0x2020)] * np.uint32(2654435761) >> np.uint32(20)
            row += np.bincount(code, minlength=FEATURES)
    np.sqrt(out, out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x, positive, rounds: int = 150, penalty: float = 1e-4):
    """Weights (the last one is the intercept) of a linear support vector machine with squared hinge loss.

    Both classes weigh the same whatever their numbers of rows.
    """
    import numpy as np

    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = y * np.where(positive, 1 / max(1, positive.sum()), 1 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (2 * 2 + penalty)  # rows have length sqrt(2)
    for i in range(rounds):  # gradient steps with momentum
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - np.float32(step) * (np.float32(penalty) * ahead - (share * slack) @ x)
        weights, ahead = new, new + np.float32(i / (i + 3)) * (new - weights)
    return weights


@dataclass
class LanguageModel:
    """Languages by family, one machine per family, and one per pair of languages of a family."""

    families: list[list[str]]
    family_weights: object = None
    pair_weights: dict[tuple[str, str], object] = field(default_factory=dict)

    @staticmethod
    def fit(x, languages: list[str]) -> LanguageModel:
        """Fit on one row of features and one language per example."""
        import numpy as np

        family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
        found: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            found.setdefault(family_of.get(language, language), []).append(language)
        model = LanguageModel(list(found.values()))
        spoken = np.array(languages, dtype=object)
        if len(model.families) > 1:
            model.family_weights = np.stack([fit_machine(x, np.isin(spoken, f)) for f in model.families])
        for family in model.families:
            for i, a in enumerate(family):
                for b in family[i + 1:]:
                    rows = np.isin(spoken, [a, b])
                    model.pair_weights[a, b] = fit_machine(x[rows], spoken[rows] == a)
        return model

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language and a confidence from 0 to 1 for each text."""
        import numpy as np

        if not self.families:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        x = features(texts)
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        chosen, sure = np.zeros(len(x), int), np.ones(len(x))
        if self.family_weights is not None:
            margins = x @ self.family_weights.T
            chosen = margins.argmax(1)
            ranked = np.sort(margins, axis=1)
            sure = 1 / (1 + np.exp(-2 * (ranked[:, -1] - ranked[:, -2])))
        names = np.empty(len(x), dtype=object)
        for k, family in enumerate(self.families):
            rows = np.flatnonzero(chosen == k)
            votes = np.zeros((len(rows), len(family)))
            weakest = np.full((len(rows), len(family)), np.inf)
            for i, a in enumerate(family):
                for j in range(i + 1, len(family)):
                    margin = x[rows] @ self.pair_weights[a, family[j]]
                    for one, m in ((i, margin), (j, -margin)):
                        votes[:, one] += m > 0
                        weakest[:, one] = np.minimum(weakest[:, one], m)
            best = (votes + np.tanh(np.nan_to_num(weakest, posinf=1)) / 4).argmax(1)
            names[rows] = np.array(family, dtype=object)[best]
            sure[rows] *= 1 / (1 + np.exp(-4 * weakest[np.arange(len(rows)), best]))
        silent = np.array([not _LETTER.search(t) for t in texts], bool)
        names[silent], sure[silent] = UNDETERMINED, 0.0
        return names.tolist(), sure.astype(float).tolist()


def examples(texts: pd.Series) -> pd.Series:
    """The features of each text and of a short passage of it, since short texts are to be recognised too.

    Only those other than 0 are kept: their places and their values.
    """
    import numpy as np

    def sparse(row) -> dict[str, bytes]:
        at = np.flatnonzero(row)
        return {"at": at.astype(np.uint16).tobytes(), "weight": row[at].tobytes()}

    return pd.Series([[sparse(row) for row in features([t, t[len(t) // 3:len(t) // 3 + 60]])] for t in texts])


def fit_languages(docs: DataFrame, rows_per_language: int = 300, rows: int = 12000) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of a bounded sample: so many rows of each language, and about so many in all.

    Every language is learnt; if there are very many, each from fewer rows. Rows
    of the evaluation fold, of unknown language and without letters are left
    out. The rows are those with the smallest hash of their key. Their features
    are computed where the texts are, so no text is collected.
    """
    import numpy as np

    known = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = known.select(F.count_distinct("lang")).first()[0]
    share = max(2, min(rows_per_language, rows // max(1, languages)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    keys = (known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= share)
            .select("doc_id", "lang").distinct())
    sample = (known.select("doc_id", "text", "lang").join(F.broadcast(keys), ["doc_id", "lang"], "left_semi")
              .groupBy("doc_id", "lang").agg(F.min("text").alias("text")))
    ship_code_with_tasks(__name__)
    described = F.pandas_udf(examples, "array<struct<at: binary, weight: binary>>")
    found = sample.select("doc_id", "lang", described("text").alias("examples")).orderBy("doc_id", "lang").collect()
    x = np.zeros((2 * len(found), FEATURES), np.float32)
    for i, row in enumerate(found):
        for half, example in enumerate(row["examples"]):
            x[i + half * len(found), np.frombuffer(example["at"], np.uint16)] = np.frombuffer(example["weight"], np.float32)
    return LanguageModel.fit(x, [row["lang"] for row in found] * 2)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``; null texts and texts without a letter are ``und`` with score 0."""
    ship_code_with_tasks(__name__)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch.tolist(), []
            for start in range(0, len(texts), 512):
                found += zip(*model.predict(texts[start:start + 512]), strict=True)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predicted(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, from a model fitted on the labelled rows of ``docs``.

    Without any labelled row every document is ``und``. Repeated rows give repeated results.
    """
    found = language_of(F.col("text"), fit_languages(docs))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_recognised(docs: DataFrame) -> DataFrame:
    """The documents in a recognisable language, with all their columns; the others are rejected.

    A document is rejected if it has no text or no letter in it.
    """
    found = language_of(F.col("text"), fit_languages(docs))
    return docs.filter(found["lang_pred"] != UNDETERMINED)
