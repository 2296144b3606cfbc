"""Counts of unknown cohorts, shared out among the known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.schemas import MISSING_CODES

_BLANKS = " \t\n\r\f\v"


def is_unknown(cohort: Column) -> Column:
    """Null, blank, or a code for a missing value in any letter case."""
    text = F.lower(F.trim(F.translate(cohort, _BLANKS, " " * len(_BLANKS))))
    return F.coalesce(text.isin("", *[code.lower() for code in MISSING_CODES]), F.lit(True))


def share_unknown(counts: DataFrame, by: list[str], cohort: str = "cohort", count: str = "cases") -> DataFrame:
    """Share out each group's unknown cases among its known cohorts, in proportion to their own.

    Returns ``by``, ``cohort``, ``reported``, ``imputed`` and ``cases``, their sum; shares
    are not rounded, so every group keeps its total. A group without a known
    cohort has one row, of cohort 'Unknown'. Counts come one row per cohort, so
    a window holds the cohorts of a group, however many reports it has.
    """
    unknown, group = is_unknown(F.col(cohort)), Window.partitionBy(*by)
    merged = counts.groupBy(*by, F.when(unknown, F.lit("Unknown")).otherwise(F.col(cohort)).alias("_cohort"), unknown.alias("_unknown")).agg(
        F.sum(count).cast("long").alias("reported")
    )
    totals = merged.select(
        "*",
        F.coalesce(F.sum(F.when(F.col("_unknown"), F.col("reported"))).over(group), F.lit(0)).alias("_open"),
        F.sum(F.when(~F.col("_unknown"), F.col("reported"))).over(group).alias("_known"),
    )
    imputed = F.when(F.col("_unknown"), F.lit(0.0)).otherwise(F.col("reported") * F.col("_open") / F.col("_known"))
    return totals.where(~F.col("_unknown") | F.col("_known").isNull()).select(
        *by, F.col("_cohort").alias(cohort), "reported", imputed.alias("imputed"), (F.col("reported") + imputed).alias(count)
    )
