"""The impact analysis: per county, how running case totals track cumulative vaccinations.

One plan covers every county and both cohort dimensions: the case table is
scanned once and unpivoted into (dimension, cohort), the vaccination feed is
scanned once for both demographic categories, and the coefficients of all
(dimension, county) groups come out of one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.panel import (
    build_panel,
    case_counts,
    distinct_cohorts,
    distinct_counties,
    snapshots,
)
from cohortlens.operators.stats import (
    IMPACT_KEYS,
    cohort_impact,
    describe_by,
    impact_p_values,
    least_squares,
    running_cases,
)
from cohortlens.plans._common import persist
from cohortlens.operators.filters import filter_counties
from cohortlens.schemas import CALENDAR_END, CALENDAR_START, DIMENSIONS, STATE
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed


def cohort_impact_of(
    cases: DataFrame,
    vaccinations: DataFrame,
    dimensions=None,
    state: str | None = STATE,
    counties: list[str] | None = None,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    accumulate: str = "newest_first",
    per_cohort: bool = False,
) -> DataFrame:
    """Impact coefficients of any two feed DataFrames (for example read from CSV files).

    Both inputs carry the feeds' text columns. ``counties`` restricts both
    sides to the listed names before anything else; the defaults are the
    analysis constants (California, both dimensions, July 2020 to December
    2021, newest-first pooled running totals).
    """
    if counties is not None:
        cases = filter_counties(cases, counties, "res_county")
        vaccinations = filter_counties(vaccinations, counties, "county")
    panel = build_panel(cases, vaccinations, dimensions, state, start, end)
    return cohort_impact(panel, accumulate=accumulate, per_cohort=per_cohort)


def _panel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return build_panel(
        read_case_reports(spark, data_dir), read_vaccination_feed(spark, data_dir), **options
    )


def build_case_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly California case counts per county and cohort, both dimensions; written as a table."""
    return persist(spark, case_counts(read_case_reports(spark, data_dir)), "case_counts", data_dir)


def build_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end cumulative vaccination snapshots of both categories; written as a table."""
    return persist(
        spark, snapshots(read_vaccination_feed(spark, data_dir)), "snapshots", data_dir
    )


def build_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort panel of both dimensions; written as a table."""
    return persist(spark, _panel(spark, data_dir), "panel", data_dir)


def running_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The x series of the correlation: running case totals, newest month first, per county."""
    return running_cases(_panel(spark, data_dir)).select(
        "dimension", "county", "month", "cohort", "cases", "vaccinated", "position", "running_cases"
    )


def impact(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Coefficients per (dimension, county) with the given panel and accumulation options."""
    panel_opts = {k: options.pop(k) for k in ("start", "end", "state", "dimensions") if k in options}
    return cohort_impact(_panel(spark, data_dir, **panel_opts), **options)


def cohort_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: the impact table of every county and both dimensions, replacing any earlier run."""
    return persist(spark, impact(spark, data_dir), "impact", data_dir).select(
        *IMPACT_KEYS, "n", "pearson", "spearman"
    )


def _one_dimension(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    return (
        impact(spark, data_dir, dimensions={dimension: DIMENSIONS[dimension]})
        .where(F.col("dimension") == dimension)
        .select("county", "n", "pearson", "spearman")
    )


def age_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients per county over age cohorts pooled."""
    return _one_dimension(spark, data_dir, "age_group")


def race_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients per county over race cohorts pooled (ethnicity is not consulted)."""
    return _one_dimension(spark, data_dir, "race")


def report_table(impact_df: DataFrame) -> DataFrame:
    """Reshape the impact table to one row per (method, county) and one column per dimension."""
    long = impact_df.unpivot(IMPACT_KEYS, ["pearson", "spearman"], "method", "value")
    return (
        long.groupBy("method", "county")
        .pivot("dimension", ["age_group", "race"])
        .agg(F.first("value"))
        .select("method", "county", "age_group", "race")
    )


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published results table: coefficients by method and county, one column per dimension."""
    return report_table(impact(spark, data_dir))


def impact_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with the running case total accumulated oldest month first."""
    return impact(spark, data_dir, accumulate="oldest_first")


def impact_monthly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of monthly (not running) case counts against cumulative vaccinations."""
    return impact(spark, data_dir, accumulate="none")


def impact_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients computed separately for each cohort of each county."""
    return impact(spark, data_dir, per_cohort=True).select(
        "dimension", "county", "cohort", "n", "pearson", "spearman"
    )


def impact_custom_calendar(
    spark: SparkSession, data_dir: str, start: str = "2021-01-31", end: str = "2021-06-30"
) -> DataFrame:
    """Coefficients over a caller-given range of month ends (default: first half of 2021)."""
    return impact(spark, data_dir, start=start, end=end)


def impact_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Student-t p-values of each county's Pearson and Spearman coefficients."""
    return impact_p_values(impact(spark, data_dir))


def counties_without_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties of the vaccination feed (null included) with no impact row, per dimension."""
    counties = distinct_counties(read_vaccination_feed(spark, data_dir)).select(
        F.explode(F.array(F.lit("age_group"), F.lit("race"))).alias("dimension"), "county"
    )
    covered = impact(spark, data_dir).select(*IMPACT_KEYS)
    return counties.join(covered, IMPACT_KEYS, "left_anti").select("dimension", "county")


def vaccination_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct county texts of the unfiltered vaccination feed."""
    return distinct_counties(read_vaccination_feed(spark, data_dir))


def panel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts of each county that survive the panel join, with their row counts."""
    return distinct_cohorts(_panel(spark, data_dir))


def describe_race_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county profile of the race snapshots and the race panel (count, mean, stddev, min, max)."""
    race = {"race": "Race/Ethnicity"}
    snaps = snapshots(read_vaccination_feed(spark, data_dir), dimensions=race).withColumn(
        "source", F.lit("snapshots")
    )
    panel = _panel(spark, data_dir, dimensions=race).withColumn("source", F.lit("panel"))
    return describe_by(snaps, ["vaccinated"], ["source", "county"]).unionByName(
        describe_by(panel, ["cases", "vaccinated"], ["source", "county"])
    )


def case_vaccination_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of monthly cases against cumulative vaccinations per county and dimension."""
    return least_squares(_panel(spark, data_dir))

