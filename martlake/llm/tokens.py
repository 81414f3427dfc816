"""Token ids of whole texts, put together from the remembered ids of their words."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable
from unicodedata import is_normalized

PIECES_KEPT = 800_000  # distinct pieces remembered per worker; a full cache starts anew
LONGEST_KEPT = 100  # characters; longer pieces hardly repeat

_DOUBLE_SPACE = re.compile(r"\s\s")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value: itself where it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def whole(tokenizer, text: str) -> bytes:
    """The ids of one text, encoded in one go, as little-endian unsigned 32-bit integers."""
    import numpy as np

    return np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class PieceIds(dict):
    """Maps a piece of text to the ids of ``lead`` + piece, found when first asked for.

    For tokenizers that work on bytes and part letters from punctuation. A run
    of letters goes straight to the merges. Punctuation after a word is looked
    up by itself in ``after``. Anything else is encoded as a text.
    """

    def __init__(self, tokenizer, lead: str = "", after: PieceIds | None = None):
        super().__init__()
        self.tokenizer, self.merge, self.lead = tokenizer, tokenizer.model.tokenize, lead
        self.after = self if after is None else after
        self.shown = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def find(self, piece: str) -> bytes:
        if piece.isalpha() and is_normalized("NFC", piece):
            shown = (self.lead + piece).encode().decode("latin-1").translate(self.shown)
            return array("I", [token.id for token in self.merge(shown)]).tobytes()
        word = piece.rstrip(string.punctuation)
        if word != piece and word[-1:].isalnum():
            return self[word] + self.after[piece[len(word):]]
        return whole(self.tokenizer, self.lead + piece)


def splitter_at_spaces(tokenizer) -> Callable[[str], bytes]:
    """Ids under a byte-level pattern whose pieces may begin with one space.

    A text without two white-space characters in a row falls apart at its
    spaces into parts that the pattern never joins. Any other text is encoded
    in one go.
    """
    first = PieceIds(tokenizer)
    words = PieceIds(tokenizer, " ", first)

    def ids(text: str) -> bytes:
        if not text:
            return b""
        if _DOUBLE_SPACE.search(text):
            return whole(tokenizer, text)
        start, *rest = text.split(" ")
        return (first[start] if start else b"") + b"".join(map(words.__getitem__, rest))

    return ids


# Where splitting and lower-casing by Python could differ from the tokenizer's: other separators, combining marks,
# the capital sigma, whose small form depends on its place, and special tokens, which are told apart by case.
_ODD = re.compile("[\x1c-\x1f\u0300-\u036f\u03a3]")


def splitter_at_white_space(tokenizer) -> Callable[[str], bytes]:
    """Ids under a tokenizer that lower-cases, drops white space and parts letters from punctuation.

    Words are then encoded independently, whatever their case.
    """
    words = PieceIds(tokenizer)

    def ids(text: str) -> bytes:
        if "<|" in text or _ODD.search(text):
            return whole(tokenizer, text)
        return b"".join(map(words.__getitem__, text.lower().split()))

    return ids


def shared_encoder(model: dict, splitter: Callable) -> Callable[[str], bytes]:
    """The encoder of a broadcast ``{"json": tokenizer}``, made once per worker process.

    A broadcast value lives as long as its worker, so tasks that follow each
    other there go on with the words already known.
    """
    if "encoder" not in model:
        from tokenizers import Tokenizer

        model["encoder"] = splitter(Tokenizer.from_str(model["json"]))
    return model["encoder"]
