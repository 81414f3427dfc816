"""The corpus operators as jobs over a folder of Parquet tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    byte_bpe,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    page_text,
    phrases,
    sharding,
    term_search,
    toxicity,
    url_rules,
    vector_graph,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the folder of public tokenizers, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of equal size."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates.find_copies(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return vector_graph.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts and digests of every document."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens."""
    return packing.packed_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return term_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by its URL."""
    return url_rules.judge_urls(table(spark, folder, "pages"), url_rules.standard_rules(spark))
