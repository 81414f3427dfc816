"""Byte-level BPE: encode whole texts to token ids with character offsets, and decode ids to bytes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import tokens
from martlake.session import ship_code_with_tasks

# The split pattern that belongs to the public 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token per line, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what is left when all earlier merges are done."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1),
                 key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)) if len(parts[i] + parts[i + 1]) < len(token)
                 else len(ranks))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The tokenizer of a rank file, as the tokenizers library's JSON."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = tokens.byte_characters()

    def text(token: bytes) -> str:
        return "".join(shown[b] for b in token)

    merges = [tuple(map(text, _halves(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={text(t): r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class ByteBpe:
    """Encoder and decoder columns for one vocabulary.

    The vocabulary, whose size does not depend on the data, is broadcast to the
    executors, which therefore need no access to its file.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        from tokenizers import Tokenizer

        ship_code_with_tasks(__name__, tokens.__name__)
        model = build_tokenizer(read_ranks(ranks_path), pattern)
        value = {c: b for b, c in enumerate(tokens.byte_characters())}
        by_id = sorted((i, bytes(value[c] for c in token)) for token, i in Tokenizer.from_str(model).get_vocab().items())
        self.model = spark.sparkContext.broadcast({"json": model})
        self.token_bytes = spark.sparkContext.broadcast(dict(by_id))

    def encode(self, text: Column) -> Column:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        model = self.model

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encode = tokens.shared_encoder(model.value, tokens.splitter_at_spaces)
            for batch in batches:
                yield pd.Series([encode(text) for text in batch], dtype=object)

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for.

        A character may be split over several tokens, so bytes are joined
        before anyone reads them as text; ``decode(ids).cast("string")`` is
        the text of a whole document.
        """
        token_bytes = self.token_bytes

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([b"".join(parts_of(x, token_bytes.value)) for x in batch], dtype=object)

        return decoded(ids)

    def offsets(self, ids: Column) -> Column:
        """For each token, the index of the character in which it starts, counted in code points.

        Tokens that continue a split character carry that character's index.
        """
        token_bytes = self.token_bytes

        @F.pandas_udf("array<int>")
        def starts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import numpy as np

            for batch in batches:
                out = []
                for x in batch:
                    parts = list(parts_of(x, token_bytes.value))
                    begins = (np.frombuffer(b"".join(parts), np.uint8) & 0xC0) != 0x80  # not a continuation byte
                    at = np.cumsum([0, *map(len, parts)])[:-1]
                    out.append((np.cumsum(begins)[at] - 1).astype(np.int32) if parts else np.empty(0, np.int32))
                yield pd.Series(out, dtype=object)

        return starts(ids)

    def digests(self, text: Column) -> Column:
        """A struct of the number of tokens and the digests of the ids and of the bytes they decode to.

        Encodes and decodes one text after the other, so the ids and decoded
        texts of a whole Arrow batch are never held together.
        """
        model, token_bytes = self.model, self.token_bytes

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encode = tokens.shared_encoder(model.value, tokens.splitter_at_spaces)
            for batch in batches:
                rows = []
                for ids in map(encode, batch):
                    back = hashlib.sha256(b"".join(parts_of(ids, token_bytes.value)))
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), back.hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return digested(F.coalesce(text, F.lit("")))


def parts_of(ids: bytes | None, token_bytes: dict[int, bytes]) -> Iterator[bytes]:
    """The bytes of each token."""
    return map(token_bytes.__getitem__, memoryview(ids or b"").cast("I"))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``df`` with the token ids of ``text`` in column ``into`` (replaced if there is one)."""
    return df.withColumn(into, ByteBpe(df.sparkSession, ranks_path).encode(F.col(text)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes they decode to.

    A null text counts as empty. Columns other than ``doc_id`` and ``text`` are ignored; repeated rows
    give repeated results.
    """
    bpe = ByteBpe(docs.sparkSession, ranks_path)
    return docs.select("doc_id", bpe.digests(F.col("text")).alias("found")).select("doc_id", "found.*")
