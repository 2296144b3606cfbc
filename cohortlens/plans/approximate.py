"""Approximate and resampling analyses: sketches for scale, permutations for significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.intervals import with_intervals
from cohortlens.operators.panel import build_panel, case_counts
from cohortlens.operators.resampling import approx_rank_correlation, permutation_test
from cohortlens.operators.stats import IMPACT_KEYS, cohort_impact, running_cases
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed


def approx_distinct_counties_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct county names per state (HyperLogLog++, ~1% relative error)."""
    cases = read_case_reports(spark, data_dir)
    return cases.groupBy("res_state").agg(
        F.approx_count_distinct("res_county", rsd).cast("long").alias("counties")
    )


def monthly_case_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of monthly age-cohort case counts per county."""
    counts = case_counts(read_case_reports(spark, data_dir), {"age_group": "Age Group"}).where(
        F.col("county").isNotNull() & F.col("month").isNotNull()
    )
    q = F.percentile_approx("cases", [0.5, 0.9], accuracy)
    return counts.groupBy("county").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "county", "n", F.col("q")[0].cast("long").alias("q50"), F.col("q")[1].cast("long").alias("q90")
    )


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(read_case_reports(spark, data_dir), read_vaccination_feed(spark, data_dir))


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman coefficients per county and dimension with sketch-based ranks, and how far they may be off."""
    return approx_rank_correlation(_panel(spark, data_dir))


def impact_permutation_test(spark: SparkSession, data_dir: str, permutations: int = 999) -> DataFrame:
    """Permutation p-values of each county's coefficients (vaccinations shuffled against running cases)."""
    return permutation_test(_panel(spark, data_dir), permutations)


def impact_confidence_intervals(spark: SparkSession, data_dir: str, draws: int = 20_000) -> DataFrame:
    """Each county's coefficients with 95% intervals that respect the order of months."""
    panel = cut_lineage(_panel(spark, data_dir))
    pairs = running_cases(panel).select(
        *IMPACT_KEYS, "month", F.col("running_cases").alias("x"), F.col("vaccinated").alias("y")
    )
    return with_intervals(cohort_impact(panel), pairs, IMPACT_KEYS, draws)
