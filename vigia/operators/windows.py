"""Per-place time windows: lags, trailing means, forward fill.

Every window here is partitioned by place. A place's rows are bounded by
the time axis (about 53 per year), so no window partition grows with the
number of places or file versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(by: list[str], order: list[Column | str]):
    return Window.partitionBy(*by).orderBy(*order)


def add_lags(df: DataFrame, col: str, n: int, by: list[str], order: list[Column | str],
             name: str | None = None) -> DataFrame:
    """``<col>_lag1..n``: the value k rows earlier within each place."""
    w = ordered(by, order)
    name = name or col
    return df.withColumns({f"{name}_lag{k}": F.lag(col, k).over(w) for k in range(1, n + 1)})


def trailing_mean(col: str, n: int, by: list[str], order: list[Column | str]) -> Column:
    """Mean of the non-NULL values among the previous n rows, excluding the
    current one; NULL when there are none."""
    return F.avg(col).over(ordered(by, order).rowsBetween(-n, -1))


def forward_fill(df: DataFrame, cols: list[str], by: list[str], order: list[Column | str],
                 fill: float | None = 0.0) -> DataFrame:
    """Each column becomes its last non-NULL value at or before the row;
    what remains NULL becomes ``fill``."""
    w = ordered(by, order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    if fill is not None:
        out = out.fillna(fill, subset=cols)
    return out
