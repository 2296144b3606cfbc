"""The cohort panel: monthly case counts joined to month-end vaccination snapshots.

Shapes (one dimension column serves both the age and the race analysis):
  case_counts  dimension, county, month, cohort, cases
  snapshots    dimension, county, month, cohort, date, vaccinated
  panel        dimension, county, month, cohort, cases, vaccinated

The case side is unpivoted once (one scan serves every dimension) and counted
with a partial + final hash aggregate, so a heavy county costs only its share
of the map-side work. The join is an equi-join on four keys; adaptive execution
picks broadcast or sort-merge from the measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import parse_date, parse_decimal, parse_month
from cohortlens.operators.filters import (
    dimension_of_category,
    filter_category,
    filter_state,
    month_end_snapshot,
)
from cohortlens.schemas import CALENDAR_END, CALENDAR_START, DIMENSIONS, STATE

PANEL_KEYS = ["dimension", "county", "month", "cohort"]


def case_cohorts(cases: DataFrame, dimensions=None, state: str | None = STATE) -> DataFrame:
    """One row per case report and dimension: (dimension, county, month, cohort), unaggregated."""
    dims = list(DIMENSIONS if dimensions is None else dimensions)
    if state is not None:
        cases = filter_state(cases, state)
    narrow = cases.select(
        F.col("res_county").alias("county"),
        parse_month("case_month").alias("month"),
        *[F.col(d) for d in dims],
    )
    return narrow.unpivot(["county", "month"], dims, "dimension", "cohort").select(*PANEL_KEYS)


def case_counts(cases: DataFrame, dimensions=None, state: str | None = STATE) -> DataFrame:
    """Monthly case counts per (dimension, county, month, cohort).

    Every row counts once in each dimension; repeated rows all count; null
    county, month or cohort form their own groups; text compares exactly.

    Rows are first counted per raw (county, month text, cohort labels) with a
    map-side partial aggregate, so the month text is parsed and the dimensions
    unpivoted once per group rather than once per case report.
    """
    dims = list(DIMENSIONS if dimensions is None else dimensions)
    if state is not None:
        cases = filter_state(cases, state)
    raw = cases.groupBy(F.col("res_county").alias("county"), "case_month", *dims).agg(
        F.count(F.lit(1)).alias("_n")
    )
    long = raw.select(
        "county", parse_month("case_month").alias("month"), *dims, "_n"
    ).unpivot(["county", "month", "_n"], dims, "dimension", "cohort")
    return long.groupBy(*PANEL_KEYS).agg(F.sum("_n").cast("long").alias("cases"))


def snapshots(
    vaccinations: DataFrame,
    dimensions=None,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """Month-end cumulative vaccination rows per (dimension, county, month, cohort).

    Nothing is aggregated: repeats and revisions each give a row, and a
    cumulative counter is never summed over time. The month comes from the
    published administered_month text; the measure is parsed to a double.
    """
    dims = dict(DIMENSIONS if dimensions is None else dimensions)
    v = month_end_snapshot(filter_category(vaccinations, dims.values()), start=start, end=end)
    return v.select(
        dimension_of_category(dimensions=dims).alias("dimension"),
        F.col("county"),
        parse_month("administered_month").alias("month"),
        F.col("demographic_value").alias("cohort"),
        parse_date("administered_date").alias("date"),
        parse_decimal("cumulative_fully_vaccinated").alias("vaccinated"),
    )


def cohort_panel(counts: DataFrame, snaps: DataFrame) -> DataFrame:
    """Inner join of case counts to snapshots on dimension, county, month and cohort.

    A null key never matches; a repeated or revised snapshot gives several panel
    rows with the same cases.
    """
    return counts.join(snaps.drop("date"), PANEL_KEYS, "inner").select(
        *PANEL_KEYS, "cases", "vaccinated"
    )


def build_panel(
    cases: DataFrame,
    vaccinations: DataFrame,
    dimensions=None,
    state: str | None = STATE,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """Case counts and snapshots of both feeds joined into the cohort panel."""
    return cohort_panel(
        case_counts(cases, dimensions, state), snapshots(vaccinations, dimensions, start, end)
    )


def distinct_counties(vaccinations: DataFrame) -> DataFrame:
    """Distinct county texts of the unfiltered vaccination feed, null included."""
    return vaccinations.select("county").distinct()


def distinct_cohorts(panel: DataFrame) -> DataFrame:
    """Cohorts of each county that survive the join, with their panel row counts."""
    return panel.groupBy("dimension", "county", "cohort").agg(F.count(F.lit(1)).alias("rows"))


def project_cohorts(cases: DataFrame, dimensions=None) -> DataFrame:
    """Case reports narrowed to (dimension, county, month, cohort), one row per report and dimension."""
    return case_cohorts(cases, dimensions, state=None)


def case_counts_by_age(cases: DataFrame, state: str | None = STATE) -> DataFrame:
    """Monthly case counts per county and age group."""
    return case_counts(cases, {"age_group": DIMENSIONS["age_group"]}, state)


def case_counts_by_race(cases: DataFrame, state: str | None = STATE) -> DataFrame:
    """Monthly case counts per county and race."""
    return case_counts(cases, {"race": DIMENSIONS["race"]}, state)


def age_panel(cases: DataFrame, vaccinations: DataFrame, **options) -> DataFrame:
    """The panel of age cohorts: case age_group joined to 'Age Group' snapshots."""
    return build_panel(cases, vaccinations, {"age_group": DIMENSIONS["age_group"]}, **options)


def race_panel(cases: DataFrame, vaccinations: DataFrame, **options) -> DataFrame:
    """The panel of race cohorts: case race joined to 'Race/Ethnicity' snapshots (ethnicity unused)."""
    return build_panel(cases, vaccinations, {"race": DIMENSIONS["race"]}, **options)
