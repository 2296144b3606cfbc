"""Statistical column expressions used by grouped aggregations and windows."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from cohortlens.functions._cols import as_col


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def correlation(x, y) -> Column:
    """Pearson correlation as an aggregate expression.

    Equals F.corr on well-defined input, but returns null instead of raising
    when fewer than two pairs exist or either side has zero variance. Pairs
    with a null on either side are skipped. The value is clamped to [-1, 1]
    to absorb rounding.
    """
    x, y = as_col(x), as_col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = safe_ratio(sxy, F.sqrt(sxx) * F.sqrt(syy))
    defined = (sxx > F.lit(0.0)) & (syy > F.lit(0.0)) & ~F.isnan(r)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def average_rank(col, partition_by: list[str]) -> Column:
    """Ascending rank from 1 within each partition; tied values share the mean of their ranks.

    Nulls have no rank and leave the others' ranks as they are.
    """
    if not partition_by:
        raise ValueError("average_rank needs a non-empty partition key")
    c = as_col(col)
    w = Window.partitionBy(*partition_by).orderBy(c.asc_nulls_last())
    ties = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    rank = F.rank().over(w).cast("double") + (ties.cast("double") - F.lit(1.0)) / F.lit(2.0)
    return F.when(c.isNotNull(), rank)
