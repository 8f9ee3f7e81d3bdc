"""Column expressions shared by the jobs.

All of them stay inside Spark's code generation: no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in a blank cell:
# space, tab, newline, carriage return, form feed, vertical tab.
BLANK_PATTERN = r"\A[ \t\n\r\f\x0B]*\z"

# Decimals kept on the scaled value before half-to-even rounding.
TIE_PLACES = 6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double half-to-even on its binary value scaled by 10**places.

    ``bround(x, d)`` rounds the decimal text of the double, which differs from
    the binary product on values such as 2.675; scaling first keeps the rule
    identical to SQL engines that round ``x * 10**d``.  The scaled value is
    first rounded to ``TIE_PLACES`` decimals so that an exact tie such as a
    mean of 517.325 rounds to even whatever order the floating sum took.
    """
    scale = float(10**places)
    scaled = F.bround(col(c) * F.lit(scale), TIE_PLACES)
    return F.bround(scaled, 0) / F.lit(scale)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b``; NULL when ``b`` is 0 or NULL, never an error or infinity."""
    return F.try_divide(col(a), col(b))


def floor_zero(c: str | Column) -> Column:
    """``max(0, c)`` that keeps NULL as NULL (``greatest`` would give 0)."""
    e = col(c)
    return F.when(e < 0, F.lit(0.0)).otherwise(e)


def clamp(c: str | Column, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Clamp into ``[lo, hi]``; NULL stays NULL, a NULL bound is ignored."""
    e = col(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (
        F.when(e.isNull(), e)
        .when(lo_c.isNotNull() & (e < lo_c), lo_c)
        .when(hi_c.isNotNull() & (e > hi_c), hi_c)
        .otherwise(e)
    )


def is_blank(c: str | Column) -> Column:
    """True for a string made only of white space (the empty string included)."""
    return col(c).rlike(BLANK_PATTERN)


def missing_number(c: str | Column) -> Column:
    """A chemistry value is missing when NULL or exactly 0."""
    e = col(c)
    return e.isNull() | (e == 0)


def year_int(ts: str | Column) -> Column:
    return F.year(col(ts)).cast("int")


def month_int(ts: str | Column) -> Column:
    return F.month(col(ts)).cast("int")


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r over rows where both are non-NULL.

    NULL with fewer than two such rows or when either side is constant there;
    Spark's ``corr`` would divide by zero instead.
    """
    return F.try_divide(F.regr_sxy(col(a), col(b)), F.sqrt(F.regr_sxx(col(a), col(b)) * F.regr_syy(col(a), col(b))))
