"""The impact analysis after the documented preprocessing.

Both feeds are conformed before the join: county names trimmed and
upper-cased, cohort labels trimmed, numeric ages bucketed, labels recoded to
the shared vocabulary, and the demographic category compared ignoring case.
Vaccination cohorts that recode to one shared label are summed per day
(after keeping only the latest version of each published label), so merged
cohorts never fan out the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import is_month_end, parse_date, parse_decimal, parse_month
from cohortlens.operators.panel import PANEL_KEYS, cohort_panel
from cohortlens.operators.prepare import age_band, broadcast_if_small, recode
from cohortlens.operators.stats import cohort_impact
from cohortlens.schemas import CALENDAR_END, CALENDAR_START, DIMENSIONS, STATE
from cohortlens.sources.tables import read_case_reports, read_cohort_labels, read_vaccination_feed


def conform_county(col: str) -> Column:
    """County name with surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(F.col(col)))


def conformed_case_measures(
    cases: DataFrame,
    labels: DataFrame,
    measures: dict[str, Column],
    dimensions: list[str] | None = None,
    state: str = STATE,
    labels_checked: bool = False,
    override: Column | None = None,
) -> DataFrame:
    """Sums of per-report measures by conformed county, month and recoded cohort.

    Reports are summed on their raw texts first (map-side partial
    aggregation), so trimming, bucketing, recoding and month parsing run once
    per distinct text combination instead of once per report. Where
    ``override``, a column over the reports, is not null, it is the cohort in
    place of the recoded label.
    """
    dims = dimensions or list(DIMENSIONS)
    special = F.lit(None).cast("string") if override is None else override
    raw = (
        cases.where(F.col("res_state") == state)
        .groupBy("res_county", "case_month", *dims, special.alias("_special"))
        .agg(*[F.sum(value.cast("long")).alias(name) for name, value in measures.items()])
    )
    age = F.trim("age_group")
    conformed = {"age_group": F.coalesce(age_band(age), age), "race": F.trim("race")}
    narrow = raw.select(
        conform_county("res_county").alias("county"),
        parse_month("case_month").alias("month"),
        *[conformed[d].alias(d) for d in dims],
        "_special",
        *measures,
    )
    long = narrow.unpivot(["county", "month", "_special", *measures], dims, "dimension", "cohort")
    recoded = recode(long, labels, "cohort", "cases", size_checked=labels_checked)
    return recoded.withColumn("cohort", F.coalesce("_special", "cohort")).groupBy(*PANEL_KEYS).agg(
        *[F.sum(name).cast("long").alias(name) for name in measures]
    )


def conformed_case_counts(
    cases: DataFrame, labels: DataFrame, state: str = STATE, labels_checked: bool = False
) -> DataFrame:
    """Monthly case counts with conformed county and recoded cohort labels."""
    return conformed_case_measures(cases, labels, {"cases": F.lit(1)}, state=state, labels_checked=labels_checked)


def dimension_of(category: Column) -> Column:
    """The cohort dimension of a demographic category, ignoring letter case."""
    dimension = F.lit(None).cast("string")
    for name, published in DIMENSIONS.items():
        dimension = F.when(F.lower(category) == F.lit(published.lower()), F.lit(name)).otherwise(dimension)
    return dimension


def conformed_snapshots(
    vaccinations: DataFrame,
    labels: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    labels_checked: bool = False,
) -> DataFrame:
    """Month-end snapshots with conformed keys; merged cohorts summed per day, null if any part is null."""
    d = parse_date("administered_date")
    rows = vaccinations.where(
        (F.col("administered_date") >= start) & (F.col("administered_date") <= end)
    ).select(
        dimension_of(F.col("demographic_category")).alias("dimension"),
        conform_county("county").alias("county"),
        F.col("demographic_value").alias("raw_value"),
        F.trim("demographic_value").alias("cohort"),
        d.alias("date"),
        parse_month("administered_month").alias("month"),
        parse_decimal("cumulative_fully_vaccinated").alias("vaccinated"),
        "received_at",
    ).where(
        F.col("dimension").isNotNull()
        & F.col("date").isNotNull()
        & is_month_end(F.col("date"))
        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    coded = recode(rows, labels, "cohort", "vaccinations", size_checked=labels_checked)
    keys = ["dimension", "county", "cohort", "date"]
    latest = coded.groupBy(*keys, "raw_value").agg(
        F.max_by(F.struct("vaccinated", "month"), F.struct("received_at", "vaccinated")).alias("v")
    )
    return latest.groupBy(*keys).agg(
        F.max("v.month").alias("month"),
        F.when(F.count_if(F.col("v.vaccinated").isNull()) == 0, F.sum("v.vaccinated")).alias("vaccinated"),
    ).select("dimension", "county", "month", "cohort", "date", "vaccinated")


def conformed_cohort_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact coefficients per (dimension, county) after conforming and recoding both feeds."""
    labels = broadcast_if_small(read_cohort_labels(spark, data_dir))
    panel = cohort_panel(
        conformed_case_counts(read_case_reports(spark, data_dir), labels, labels_checked=True),
        conformed_snapshots(read_vaccination_feed(spark, data_dir), labels, labels_checked=True),
    )
    return cohort_impact(panel)
