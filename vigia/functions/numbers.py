"""Column helpers that turn landed text into numbers.

Every helper returns NULL instead of failing, so one bad line never stops a
job under ANSI mode, and every helper is made of built-in expressions so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor outage marker used by the station files.
OUTAGE = -9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(d: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def safe_double(c: Column | str) -> Column:
    """Trimmed text as a double; empty, invalid or non-finite text is NULL.

    A cast alone would take '12d' and '0x1p3' for numbers.
    """
    text = F.trim(_col(c).cast("string"))
    return finite(F.when(~text.rlike("[dDfFxX]"), text.try_cast("double")))


def int_from_text(c: Column | str) -> Column:
    """Count written as text -> int.

    Trimmed; empty or non-numeric is NULL; '12.0' is 12; fractions round half
    away from zero (Spark's ``round`` is HALF_UP).
    """
    return F.round(safe_double(c), 0).try_cast("int")


def decimal_comma(c: Column | str, outage: float | None = OUTAGE) -> Column:
    """Decimal-comma text ('23,4', ',8', '-,3') as a double.

    Empty or unparsable text is NULL, and so is the outage marker.
    """
    d = safe_double(F.replace(F.trim(_col(c)), F.lit(","), F.lit(".")))
    if outage is None:
        return d
    return F.when(d != F.lit(outage), d)


def strip_dot_zero(c: Column | str) -> Column:
    """Remove one trailing '.0' left by spreadsheet exports ('2100002.0')."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (SQL semantics, never inf)."""
    return F.try_divide(num, F.when(den != 0, den))


# Readings carry at most a few decimals; summing them as decimals is exact,
# so weekly totals do not depend on the order rows reach an aggregate.
EXACT = "decimal(30,10)"


def exact_sum(col: str) -> Column:
    """Sum of a double column computed exactly, returned as double."""
    return F.sum(F.col(col).cast(EXACT)).cast("double")


def exact_avg(col: str) -> Column:
    """Mean of a double column from an exact sum, returned as double."""
    return F.try_divide(F.sum(F.col(col).cast(EXACT)), F.count(col)).cast("double")
