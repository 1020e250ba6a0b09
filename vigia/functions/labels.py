"""Category labels and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_risk(c: Column | str) -> Column:
    """Risk label of a weekly case count; NULL stays NULL."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < 10, "Baixo")
        .when(x < 50, "Médio")
        .when(x < 200, "Alto")
        .otherwise("Crítico")
    )


def incidence_risk(c: Column | str) -> Column:
    """Risk label of weekly incidence per 100,000; NULL stays NULL."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x > 300, "Alto (Epidêmico)")
        .when(x > 100, "Médio")
        .otherwise("Baixo")
    )


def sewage_band(c: Column | str) -> Column:
    """Sewage coverage category; NULL coverage gives NULL."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= 80, "Alta (>=80%)")
        .when(x >= 50, "Média (50-79%)")
        .when(x >= 20, "Baixa (20-49%)")
        .otherwise("Muito Baixa (<20%)")
    )


def format_br(c: Column | str, decimals: int) -> Column:
    """Brazilian number text: '1.234.567' or '1.234,5'; NULL gives 'N/A'.

    With 0 decimals the value is truncated toward zero; otherwise it is
    rounded half away from zero. ``format_number`` writes '1,234.5', so the
    separators are swapped.
    """
    x = _col(c).cast("double")
    if decimals == 0:
        text = F.format_number(x.try_cast("long"), 0)
    else:
        text = F.format_number(F.round(x.cast("decimal(38,10)"), decimals), decimals)
    return F.coalesce(F.translate(text, ",.", ".,"), F.lit("N/A"))
