"""Numeric helpers shared by marts, KPIs and dashboard measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves rounded up: ``floor(x * 10^d + 0.5) / 10^d``.

    The same formula gives the same double in Spark and in SQL engines that
    round binary doubles differently, so reports and tests agree.
    """
    scale = float(10**digits)
    x = _col(c)
    rounded = (F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")
    # A larger double has no such decimals, and may not fit the integer that ``floor`` returns.
    return F.when(F.abs(x) < 2.0**53 / scale, rounded).otherwise(x.cast("double"))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column whose result does not depend on row order.

    Values are summed as ``DECIMAL(38, 9)``, so the total is the same however
    the rows are partitioned and combined. What such a decimal cannot hold, as
    further digits, huge and infinite values, is summed as double and added.
    NULL and NaN are skipped; without any other value the sum is NULL.
    """
    x = _col(c).cast("double")
    exact = F.when(F.abs(x) < 1e18, _col(c).try_cast("decimal(38,9)"))
    rest = F.when(~F.isnan(x), x - F.coalesce(exact.cast("double"), F.lit(0.0)))
    return F.sum(rest) + F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den > 0``, else NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n / d)


def sha256_key(*cols: str | Column) -> Column:
    """Lower-case SHA-256 hex digest of the values joined by ``|``."""
    return F.sha2(F.concat_ws("|", *[_col(c).cast("string") for c in cols]), 256)


def plain_decimal_text(c: str | Column) -> Column:
    """A number as plain decimal text: the digits of its shortest exact form, no exponent, no trailing zeros.

    ``1.0E-7`` becomes ``0.0000001``, ``2.5E20`` becomes 25 and nineteen zeros,
    and ``1234.5`` stays ``1234.5``; the text reads back to the same number.
    NULL, NaN and infinities keep their own text form.
    """
    shortest = _col(c).cast("string")
    plain = F.regexp_replace(shortest, r"(\.\d*?)0+$", "$1")
    plain = F.when(plain.endswith("."), F.rtrim(plain, F.lit("."))).otherwise(plain)

    def part(group: int) -> Column:
        return F.regexp_extract(shortest, r"^(-?)(\d+)(?:\.(\d+))?(?:E([+-]?\d+))?$", group)

    digits = F.concat(part(2), part(3))
    point = F.char_length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    whole = F.when(point > 0, F.rpad(F.substr(digits, F.lit(1), point), point, "0")).otherwise("0")
    rest = F.when(point > 0, F.substr(digits, point + 1)).otherwise(F.concat(F.repeat(F.lit("0"), -point), digits))
    rest = F.regexp_replace(rest, "0+$", "")
    whole = F.regexp_replace(whole, r"^0+(?=\d)", "")
    text = F.concat(part(1), whole, F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    # Few numbers have an exponent; only these are taken apart.
    return (F.when(shortest.rlike(r"\dE"), text)
            .otherwise(F.when(plain == "-0", "0").otherwise(plain)))
