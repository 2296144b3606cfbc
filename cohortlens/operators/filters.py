"""Row filters and projections of the two feeds.

All predicates are column expressions (never SQL text spliced with values), so
names holding apostrophes need no escaping and plain-column predicates reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import is_month_end, parse_date
from cohortlens.schemas import CALENDAR_END, CALENDAR_START, DIMENSIONS, STATE


def filter_state(cases: DataFrame, state: str = STATE) -> DataFrame:
    """Keep one state's case reports (exact text)."""
    return cases.where(F.col("res_state") == F.lit(state))


def filter_category(vaccinations: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Keep vaccination rows of the given demographic categories (exact, case-sensitive)."""
    return vaccinations.where(F.col("demographic_category").isin(list(categories)))


def filter_counties(df: DataFrame, counties: Iterable[str], col: str = "res_county") -> DataFrame:
    """Keep rows whose county equals one of the listed names exactly (case and blanks matter)."""
    return df.where(F.col(col).isin(list(counties)))


def month_end_snapshot(
    df: DataFrame,
    date_col: str = "administered_date",
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """Keep rows dated on a month end between ``start`` and ``end`` (inclusive).

    A series with no row on a month's last day loses that month; it is not an
    as-of lookup. The leading text-range predicate is redundant for valid dates
    but can be pushed to the Parquet scan to skip row groups.
    """
    d = parse_date(date_col)
    return df.where(
        (F.col(date_col) >= F.lit(start))
        & (F.col(date_col) <= F.lit(end))
        & d.isNotNull()
        & is_month_end(d)
        & d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def dimension_of_category(category_col: str = "demographic_category", dimensions=None):
    """Map a vaccination demographic_category to its dimension name (exact text), else null."""
    dims = dict(DIMENSIONS if dimensions is None else dimensions)
    expr = None
    for dim, cat in dims.items():
        cond = F.col(category_col) == F.lit(cat)
        expr = F.when(cond, F.lit(dim)) if expr is None else expr.when(cond, F.lit(dim))
    return expr
