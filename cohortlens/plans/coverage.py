"""Population-relative measures: vaccination coverage and case rates per county and cohort.

The feed publishes each cohort's estimated population next to its counters.
Coverage divides the month-end cumulative count by that population; case
rates divide the monthly case count by the same population, so the two
series of a cohort are on a common per-capita scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_date, parse_decimal, parse_month, parse_whole
from cohortlens.operators.filters import dimension_of_category, filter_category, month_end_snapshot
from cohortlens.operators.panel import PANEL_KEYS, case_counts
from cohortlens.operators.versions import latest_per_key
from cohortlens.schemas import DIMENSIONS
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed

COVERAGE_COLUMNS = ["dimension", "county", "cohort", "month", "date", "vaccinated", "population", "coverage"]


def coverage(vaccinations: DataFrame) -> DataFrame:
    """Month-end coverage of each series: latest published version of the day, counter / population.

    Revisions of a day collapse to the latest arrival before dividing, so a
    restated counter replaces the old one. coverage is null when the counter
    or the population is missing or the population is zero.
    """
    month_ends = month_end_snapshot(filter_category(vaccinations, DIMENSIONS.values()))
    latest = latest_per_key(month_ends)
    vaccinated = parse_decimal("cumulative_fully_vaccinated")
    population = parse_whole("est_population")
    return latest.select(
        dimension_of_category().alias("dimension"),
        "county",
        F.col("demographic_value").alias("cohort"),
        parse_month("administered_month").alias("month"),
        parse_date("administered_date").alias("date"),
        vaccinated.alias("vaccinated"),
        population.alias("population"),
        F.when(population > 0, vaccinated / population).alias("coverage"),
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end vaccination coverage per county and cohort (latest version of each day)."""
    return coverage(read_vaccination_feed(spark, data_dir))


def case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly California cases per 100,000 people of the cohort, using the feed's population.

    Each monthly count is joined to the cohort's month-end population of the
    same month; a month with several restated days uses the latest day.
    """
    cov = coverage(read_vaccination_feed(spark, data_dir)).where(F.col("month").isNotNull())
    population = cov.groupBy(*PANEL_KEYS).agg(
        F.max_by("population", "date").alias("population")
    )
    counts = case_counts(read_case_reports(spark, data_dir))
    return counts.join(population, PANEL_KEYS, "inner").select(
        *PANEL_KEYS,
        "cases",
        "population",
        F.when(F.col("population") > 0, F.col("cases") * F.lit(100_000.0) / F.col("population")).alias(
            "cases_per_100k"
        ),
    )
