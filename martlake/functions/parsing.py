"""Column expressions that read messy feed text into typed values.

Every parser is a native Spark expression built from ``try_*`` functions, so
an unreadable value becomes NULL whatever the session's ANSI setting is, and
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock layouts of order milestone text, tried in this order.
ORDER_TIMESTAMP_FORMATS: tuple[str, ...] = (
    "M/d/yyyy H:mm",
    "MM/dd/yyyy HH:mm",
    "M/d/yyyy HH:mm",
    "yyyy-MM-dd H:mm",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd H:mm:ss",
)

# Text shapes each layout can parse (a superset of what it accepts). Checking
# the shape first skips parse attempts that are bound to fail, which are the
# expensive part of trying several layouts in turn.
_Y = r"[+-]?[0-9]{4,}"
_D1 = r"[0-9]+"  # a single pattern letter reads any number of digits
_D2 = r"[0-9]{2}"
LAYOUT_SHAPES: dict[str, str] = {
    "M/d/yyyy H:mm": rf"^{_D1}/{_D1}/{_Y} {_D1}:{_D2}$",
    "MM/dd/yyyy HH:mm": rf"^{_D2}/{_D2}/{_Y} {_D2}:{_D2}$",
    "M/d/yyyy HH:mm": rf"^{_D1}/{_D1}/{_Y} {_D2}:{_D2}$",
    "yyyy-MM-dd H:mm": rf"^{_Y}-{_D2}-{_D2} {_D1}:{_D2}$",
    "yyyy-MM-dd HH:mm": rf"^{_Y}-{_D2}-{_D2} {_D2}:{_D2}$",
    "yyyy-MM-dd HH:mm:ss": rf"^{_Y}-{_D2}-{_D2} {_D2}:{_D2}:{_D2}$",
    "yyyy-MM-dd H:mm:ss": rf"^{_Y}-{_D2}-{_D2} {_D1}:{_D2}:{_D2}$",
    "yyyy-MM-dd": rf"^{_Y}-{_D2}-{_D2}$",
    "MM-dd-yyyy": rf"^{_D2}-{_D2}-{_Y}$",
    "dd-MM-yyyy": rf"^{_D2}-{_D2}-{_Y}$",
    "dd/MM/yyyy": rf"^{_D2}/{_D2}/{_Y}$",
    "MM/dd/yyyy": rf"^{_D2}/{_D2}/{_Y}$",
}

# Layouts of return dates, tried in this order; the first that fits wins,
# so 03-04-2020 is 4 March while 03/04/2020 is 3 April.
RETURN_DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_wallclock(c: str | Column, formats: Sequence[str] = ORDER_TIMESTAMP_FORMATS) -> Column:
    """Parse zone-less date-time text as a UTC instant, trying ``formats`` in order.

    The text is not trimmed: a space-led value or a date-only value is NULL.
    A fixed ``+0000`` offset is appended to the text and to each pattern so the
    result never depends on the session time zone.
    """
    raw = _col(c)
    text = F.concat(raw, F.lit(" +0000"))
    return F.coalesce(*[_guarded(raw, f, F.try_to_timestamp(text, F.lit(f + " xx"))) for f in formats])


def _guarded(text: Column, layout: str, parsed: Column) -> Column:
    shape = LAYOUT_SHAPES.get(layout)
    return parsed if shape is None else F.when(text.rlike(shape), parsed)


def parse_date(c: str | Column, formats: Sequence[str] = RETURN_DATE_FORMATS) -> Column:
    """Trim and parse date text by the first fitting layout; impossible dates are NULL."""
    text = F.trim(_col(c))
    return F.coalesce(*[_guarded(text, f, F.try_to_date(text, f)) for f in formats])


def read_double(c: str | Column) -> Column:
    """Read text as a double, ignoring surrounding spaces; unreadable text is NULL.

    Forms that only programming languages use, such as ``12d`` or ``0x1p3``, are unreadable.
    """
    text = _col(c)
    # Most numbers are told apart by their letters alone, without looking for a pattern.
    plain = F.translate(text, "dDfFxX", "") == text
    return F.when(plain | ~text.rlike(r"(?i)^\s*[+-]?(?:0x.*|[\d.]+(?:e[+-]?\d+)?[df])\s*$"), text.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Trim, drop one leading ``$`` and every comma, then read as a double.

    ``$1,234.50`` is 1234.5 and ``$-5`` is -5, while ``-$5`` and ``?`` are NULL.
    """
    text = F.trim(_col(c))
    amount = F.when(text.startswith("$"), F.substr(text, F.lit(2))).otherwise(text)
    return read_double(F.replace(amount, F.lit(","), F.lit("")))


def parse_quantity(c: str | Column) -> Column:
    """Trim; blank or ``?`` is NULL, anything else is read as a double."""
    t = F.trim(_col(c))
    return F.when((t == "") | (t == "?"), F.lit(None).cast("double")).otherwise(read_double(t))


def parse_discount(c: str | Column) -> Column:
    """Trim; blank or ``?`` is NULL; ``20%`` is 0.2; other text is read as is (``20`` is 20)."""
    t = F.trim(_col(c))
    return (
        F.when((t == "") | (t == "?"), F.lit(None).cast("double"))
        .when(t.endswith("%"), read_double(F.left(t, F.char_length(t) - 1)) / 100.0)
        .otherwise(read_double(t))
    )


def nan_to_null(c: str | Column) -> Column:
    """Carry a NaN double as NULL."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd."""
    x = _col(d)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def year_month(d: str | Column) -> Column:
    """A date as ``yyyy-MM`` text."""
    x = _col(d)
    return F.format_string("%04d-%02d", F.year(x), F.month(x))
