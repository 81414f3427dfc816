"""Packing tokenised documents into fixed training windows with little padding.

Each task packs the documents of its own partition as they stream by, so no row moves.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import tokens
from martlake.session import ship_code_with_tasks

SEQUENCES_PER_TASK = 1 << 40
MOST_OPEN = 2048  # open windows held by a task; beyond, they are cut anew and closed
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class SquarePacker:
    """Sum-of-squares packing of pieces into windows of ``size`` tokens.

    ``open_at[level]`` lists the windows filled up to ``level``, and
    ``counts[level]`` their number. A piece goes where the sum of squared
    counts becomes smallest, which keeps all levels populated and so lets later
    pieces close windows exactly.
    """

    def __init__(self, size: int):
        import numpy as np

        self.size, self.made = size, 0
        self.counts = np.zeros(size + 1, np.int64)
        self.open_at: list[list[int]] = [[] for _ in range(size)]

    def new(self) -> int:
        self.made += 1
        return self.made - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window and the offset in it for a piece shorter than a window."""
        import numpy as np

        counts, last = self.counts, self.size - length
        # Moving one window from level h to h + length changes the sum by
        # 2 (counts[h + length] - counts[h] + 1); a closed window counts nothing.
        change = 2 * (counts[length:self.size] - counts[:last] + 1)
        change[0] = 2 * counts[length] + 1  # from level 0: a new window
        change[1:][counts[1:last] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        if counts[last] and 1 - 2 * counts[last] <= change[level]:
            level = last
        window = self.open_at[level].pop() if level else self.new()
        if level:
            counts[level] -= 1
        if level + length < self.size:
            self.open_at[level + length].append(window)
            counts[level + length] += 1
        return window, level


def pack_partition(texts: Iterator[tuple], encode, size: int, end_id: int) -> Iterator[tuple]:
    """Pieces of the given documents, as (document, start, ids, tokens of the document, window, offset).

    Pieces of open windows are held back. At the end, and whenever more than
    ``MOST_OPEN`` windows are open, they are cut anew so that at most one window
    is padded; so a task holds a bounded number of pieces whatever their lengths.
    """
    packer, held = SquarePacker(size), {}
    end = end_id.to_bytes(4, "little")
    for keys, batch in texts:
        for key, text in zip(keys, batch, strict=True):
            ids = encode(text) + end
            total, start = len(ids) // 4, 0
            while total - start >= size:
                yield key, start, ids[4 * start:4 * (start + size)], total, packer.new(), 0
                start += size
            if start < total:
                window, offset = packer.place(total - start)
                held.setdefault(window, []).append((key, start, ids[4 * start:], total))
                if offset + total - start == size:
                    yield from _laid_out(held.pop(window), window)
                elif len(held) > MOST_OPEN:
                    rest = yield from _cut_anew(held, packer, size)
                    made = packer.made
                    packer, held = SquarePacker(size), {}
                    packer.made = made
                    for piece in rest:  # shorter than a window, so it goes on as the first open one
                        window, _ = packer.place(len(piece[2]) // 4)
                        held.setdefault(window, []).append(piece)
    rest = yield from _cut_anew(held, packer, size)
    if rest:
        yield from _laid_out(rest, packer.new())


def _cut_anew(held: dict[int, list[tuple]], packer: SquarePacker, size: int) -> Generator[tuple, None, list[tuple]]:
    """Full windows from the pieces of all open ones, cut where a window ends; returns the pieces that fill none."""
    window, filled = [], 0
    for key, start, ids, total in (piece for pieces in held.values() for piece in pieces):
        while ids:
            part = ids[:4 * (size - filled)]
            window.append((key, start, part, total))
            ids, start, filled = ids[len(part):], start + len(part) // 4, filled + len(part) // 4
            if filled == size:
                yield from _laid_out(window, packer.new())
                window, filled = [], 0
    return window


def _laid_out(pieces: list[tuple], window: int) -> Iterator[tuple]:
    offset = 0
    for key, start, ids, total in pieces:
        yield key, start, ids, total, window, offset
        offset += len(ids) // 4


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into windows of ``size`` tokens; one row per piece, with its token ids.

    A document is its token ids followed by ``end_id``; null and empty texts
    are just that id. Documents longer than a window are cut into full windows
    and a rest. Repeated rows are packed as often as they occur, and columns
    other than ``doc_id`` and ``text`` are ignored. ``sequence_id`` is unique
    over all tasks but not gapless.
    """
    ship_code_with_tasks(__name__, tokens.__name__)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast({"json": file.read()})  # a vocabulary, whatever the data's size

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode = tokens.shared_encoder(model.value, tokens.splitter_at_white_space)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        rows: list[tuple] = []

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=columns)
            out["doc_id"] = out["doc_id"].astype("Int64")
            out["length"] = out["ids"].str.len() // 4
            out["sequence_id"] += first
            rows.clear()
            return out[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

        texts = ((b["doc_id"].astype("Int64").tolist(), b["text"].tolist()) for b in batches)
        for row in pack_partition(texts, encode, size, end_id):
            rows.append(row)
            if len(rows) == 4096:
                yield frame()
        if rows:
            yield frame()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(packed, PIECES)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
