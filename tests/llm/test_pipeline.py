"""The stages from raw documents to packed windows, on odd rows made up here and on whole tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from martlake.llm import exact_duplicates, near_duplicates

DOCS = "doc_id long, source string, text string, lang string"
WORDS = [f"word{i}" for i in range(500)]


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_rows_that_share_a_key_are_judged_by_their_own_text(spark):
    near = prose(1).rsplit(" ", 1)[0] + " end"
    rows = [(1, "a", prose(1), "en"), (1, "b", prose(2), "en"), (1, "c", prose(1), "en"),  # one key, two texts
            (2, "d", prose(2).replace(" ", "\n"), "en"), (2, "e", prose(3), "en"), (3, "f", near, "en"),
            (None, "g", prose(3), "en"), (None, "h", prose(4), None), (4, "i", None, None), (5, "j", "", "en")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = exact_duplicates.drop_copies(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    left = kept.collect()
    assert {r.source for r in left} - {"a", "c"} == {"b", "e", "f", "h", "i"}
    assert len(left) == 6  # either row of document 1 with the first text
    last = near_duplicates.drop_near_duplicates(kept).collect()
    assert {r.source for r in last} - {"a", "c"} == {"b", "e", "h", "i"} and len(last) == 5


def test_unique_keys_keep_the_smallest(spark):
    docs = spark.createDataFrame([(9, "a", prose(1), "en"), (3, "b", prose(1), "en"), (5, "c", prose(2), "en")], DOCS)
    for drop in (exact_duplicates.drop_copies, near_duplicates.drop_near_duplicates):
        assert sorted(r.doc_id for r in drop(docs).collect()) == [3, 5]


def test_each_stage_takes_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).isEmpty()


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_all_tokens_of_what_stays_are_packed(spark, request, folder):
    data = request.getfixturevalue(folder)
    pieces = corpus_pipeline.run(spark, data).toPandas()
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id").toPandas()["doc_id"]
    assert len(pieces) and set(pieces["doc_id"]) <= set(documents)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all() and window["length"].sum() <= 2048
