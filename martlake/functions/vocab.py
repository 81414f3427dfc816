"""Controlled vocabularies: mapping free-form feed spellings onto canonical labels.

Each mapping is a plain ``when`` chain over native string functions. Text that
matches nothing falls back to ``initcap(trim(x))``, which keeps NULL as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer segment spellings (upper-cased, trimmed) and their canonical label.
SEGMENT_SPELLINGS: dict[str, Sequence[str]] = {
    "Corporate": ("CORP", "CORPORATE"),
    "Consumer": ("CONS", "CONSUMER", "COSUMER"),
    "Home Office": ("HO", "HOME OFFICE"),
}

# Sales region spellings (upper-cased, trimmed): initial or full name.
REGION_SPELLINGS: dict[str, Sequence[str]] = {
    "East": ("E", "EAST"),
    "West": ("W", "WEST"),
    "North": ("N", "NORTH"),
    "South": ("S", "SOUTH"),
    "Central": ("C", "CENTRAL"),
}

# Return status spellings (upper-cased, trimmed).
RETURN_STATUS_SPELLINGS: dict[str, Sequence[str]] = {
    "Rejected": ("RJCTD", "REJECTED"),
    "Approved": ("APPROVED",),
    "Pending": ("PENDING",),
}

# Ship mode fragments: the first label whose fragment occurs in the upper-cased text wins.
SHIP_MODE_FRAGMENTS: tuple[tuple[str, Sequence[str]], ...] = (
    ("First Class", ("1ST", "FIRST")),
    ("Second Class", ("2ND", "SECOND")),
    ("Standard Class", ("STD", "STANDARD")),
    ("Same Day", ("SAME",)),
)

# Integer keys of the canonical region names; any other name gets OTHER_REGION_KEY.
REGION_KEYS: dict[str, int] = {"East": 1, "West": 2, "North": 3, "South": 4, "Central": 5}
OTHER_REGION_KEY = 99
OTHER_REGION_NAME = "Other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_fallback(c: str | Column) -> Column:
    """Trimmed title case: each word capitalised, the rest lower case."""
    return F.initcap(F.trim(_col(c)))


def map_spellings(c: str | Column, spellings: Mapping[str, Sequence[str]]) -> Column:
    """Map exact (trimmed, upper-cased) spellings to labels, else the title-case fallback."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for label, forms in spellings.items():
        cond = key.isin(list(forms))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(title_fallback(c))


def normalize_segment(c: str | Column, spellings: Mapping[str, Sequence[str]] = SEGMENT_SPELLINGS) -> Column:
    return map_spellings(c, spellings)


def normalize_region(c: str | Column, spellings: Mapping[str, Sequence[str]] = REGION_SPELLINGS) -> Column:
    return map_spellings(c, spellings)


def normalize_return_status(
    c: str | Column, spellings: Mapping[str, Sequence[str]] = RETURN_STATUS_SPELLINGS
) -> Column:
    return map_spellings(c, spellings)


def normalize_ship_mode(
    c: str | Column, fragments: Sequence[tuple[str, Sequence[str]]] = SHIP_MODE_FRAGMENTS
) -> Column:
    """First containing fragment wins; blank text is ``Unknown``; NULL stays NULL."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for label, frags in fragments:
        cond = None
        for frag in frags:
            test = key.contains(frag)
            cond = test if cond is None else (cond | test)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(key == "", F.lit("Unknown")).otherwise(title_fallback(c))


def region_key(c: str | Column, keys: Mapping[str, int] = REGION_KEYS) -> Column:
    """Integer key of a trimmed, case-sensitive region name; anything else, NULL included, is 99."""
    name = F.trim(_col(c))
    out = None
    for label, k in keys.items():
        cond = name == label
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out.otherwise(F.lit(OTHER_REGION_KEY)).cast("int")


def region_name_of_key(k: str | Column, keys: Mapping[str, int] = REGION_KEYS) -> Column:
    """Canonical region name of a region key, ``Other`` for any key outside the five."""
    kk = _col(k)
    out = None
    for label, key in keys.items():
        cond = kk == key
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(OTHER_REGION_NAME))


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after trimming. Never NULL itself."""
    x = _col(c)
    return x.isNull() | (F.trim(x) == "")
