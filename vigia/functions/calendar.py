"""Week keys and period labels.

Case weeks are epidemiological weeks that start on Sunday; the integer key is
``epi_year * 100 + week``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epi_week_key(d: Column | str) -> Column:
    """Epidemiological week key of a date.

    The week runs Sunday to Saturday and belongs to the year of its
    Wednesday; week 1 is the one holding that year's first Wednesday.
    """
    d = _col(d)
    wed = F.date_add(d, F.lit(4) - F.dayofweek(d))
    return F.year(wed) * 100 + F.floor((F.dayofyear(wed) - 1) / 7).cast("int") + 1


def legacy_week_key(d: Column | str) -> Column:
    """Calendar year * 100 + ISO week, the key of earlier published panels.

    2024-12-30 gives 202401 and 2021-01-01 gives 202153.
    """
    d = _col(d)
    return F.year(d) * 100 + F.weekofyear(d)


def week_key(d: Column | str, calendar: str = "epi") -> Column:
    if calendar == "epi":
        return epi_week_key(d)
    if calendar == "legacy":
        return legacy_week_key(d)
    raise ValueError(f"unknown calendar {calendar!r}")


def key_of(year: Column | str, week: Column | str) -> Column:
    return _col(year) * 100 + _col(week)


def year_of_key(key: Column | str) -> Column:
    return F.floor(_col(key) / 100).cast("int")


def week_of_key(key: Column | str) -> Column:
    return (_col(key) % 100).cast("int")


def period_label(year: Column | str, part: Column | str | None, grain: str) -> Column:
    """'2024-S07' for weeks, '2024-03' for months, '2024' for years."""
    if grain == "week":
        return F.format_string("%d-S%02d", _col(year), _col(part))
    if grain == "month":
        return F.format_string("%d-%02d", _col(year), _col(part))
    if grain == "year":
        return F.format_string("%d", _col(year))
    raise ValueError(f"unknown grain {grain!r}")


def cyclic_week(week: Column | str, period: float = 53.0, pi: float = math.pi) -> tuple[Column, Column]:
    """sin and cos of 2*pi*week/period."""
    angle = F.lit(2.0 * pi) * _col(week) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def high_season(week: Column | str) -> Column:
    """1 for weeks 1-17 and 44-52 (week 53 is not high season), else 0."""
    w = _col(week)
    return F.when(w.between(1, 17) | w.between(44, 52), 1).otherwise(0)


def epi_week_start(key: Column | str) -> Column:
    """Sunday starting epidemiological week ``YYYYWW`` (inverse of
    ``epi_week_key``): week 1 is the week holding the year's first Wednesday."""
    year = F.floor(_col(key) / 100).cast("int")
    week = (_col(key) % 100).cast("int")
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    first_wed = F.date_add(jan1, F.pmod(F.lit(4) - F.dayofweek(jan1), F.lit(7)))
    return F.date_add(F.date_sub(first_wed, 3), (week - 1) * 7)
