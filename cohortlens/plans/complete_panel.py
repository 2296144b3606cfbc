"""The complete monthly analysis table, and the jobs that build on it.

The panel of the impact analysis loses every month without a case or without a
publication on its last day. Here each county and cohort of the vaccination feed
has one row for every month of the calendar: months without reports count zero
cases, and population and vaccinations are those last known by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import parse_date, parse_decimal, parse_whole
from cohortlens.operators.bands import convert_bands
from cohortlens.operators.effects import with_previous, within_effect
from cohortlens.operators.prepare import broadcast_if_small, recode
from cohortlens.plans._common import persist
from cohortlens.plans.conformed import conform_county, conformed_case_measures, dimension_of
from cohortlens.schemas import CALENDAR_END, CALENDAR_START
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import read_case_reports, read_cohort_labels, read_vaccination_feed

KEYS = ["dimension", "county", "cohort", "month"]
OUTCOMES = ["cases", "hospitalised", "deaths"]

#: First and last year of age of each published band; the last one is open.
PUBLISHED_BANDS = {"0-17": (0, 17), "18-49": (18, 49), "50-64": (50, 64), "65+": (65, None)}
COMPARED_BANDS = {"0-19": (0, 19), "20-44": (20, 44), "45-64": (45, 64), "65+": (65, None)}


def _months(start: str, end: str) -> Column:
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (start, end))
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def known_vaccinations(
    vaccinations: DataFrame, labels: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Population and cumulative vaccinations of every cohort as last known in each month.

    Per published label, the row of the latest date in or before the month
    counts; of several versions, the one received last. Dates before the
    calendar reach its first month. Labels recoded to one cohort are summed, to
    null if any of them has no known value yet.

    Rows first shrink to one per label and month, then to one list of at most
    as many entries as the calendar has months, which all months look up.
    """
    date, value = parse_date("administered_date"), parse_decimal("cumulative_fully_vaccinated")
    rows = vaccinations.select(
        dimension_of(F.col("demographic_category")).alias("dimension"),
        conform_county("county").alias("county"),
        F.trim("demographic_value").alias("label"),
        F.when(value.isNotNull(), date).alias("date"),
        "received_at",
        value.alias("vaccinated"),
        parse_whole("est_population").alias("population"),
    )
    usable = F.col("date") <= F.lit(end).cast("date")
    first_month = F.greatest(F.trunc("date", "month"), F.trunc(F.lit(start).cast("date"), "month"))
    monthly = rows.groupBy("dimension", "county", "label", F.when(usable, first_month).alias("month")).agg(
        F.max(F.when(usable, F.struct("date", "received_at", "vaccinated", "population"))).alias("latest")
    )
    series = monthly.groupBy("dimension", "county", "label").agg(F.collect_list("latest").alias("known"))
    coded = recode(series.withColumnRenamed("label", "cohort"), labels, "cohort", "vaccinations", size_checked=True)
    named = coded.where("dimension IS NOT NULL AND county <> '' AND cohort <> ''")
    by_month = named.withColumn("month", F.explode(_months(start, end)))
    last = F.array_max(F.filter("known", lambda row: row["date"] <= F.last_day("month")))
    found = by_month.select(*KEYS, last.alias("last"))

    def total(value: str) -> Column:
        return F.when(F.count_if(F.col(value).isNull()) == 0, F.sum(value))

    return found.groupBy(*KEYS).agg(
        total("last.population").alias("population"), total("last.vaccinated").alias("vaccinated")
    )


def case_outcomes(cases: DataFrame, labels: DataFrame, dimensions: list[str] | None = None, override: Column | None = None) -> DataFrame:
    """Reports, hospitalisations and deaths by conformed county, month and cohort."""
    measures = {
        "cases": F.lit(1),
        "hospitalised": F.coalesce(F.col("hospital_yn") == "Yes", F.lit(False)).cast("int"),
        "deaths": F.coalesce(F.col("death_yn") == "Yes", F.lit(False)).cast("int"),
    }
    return conformed_case_measures(cases, labels, measures, dimensions, labels_checked=True, override=override)


def complete_panel(outcomes: DataFrame, known: DataFrame) -> DataFrame:
    """Every month of every vaccinated cohort, with its outcomes or zeros."""
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in OUTCOMES]
    return known.join(outcomes, KEYS, "left").select(*KEYS, *counted, "population", "vaccinated")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = broadcast_if_small(read_cohort_labels(spark, data_dir))
    return complete_panel(
        case_outcomes(read_case_reports(spark, data_dir), labels),
        known_vaccinations(read_vaccination_feed(spark, data_dir), labels),
    )


def complete_cohort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete analysis table of both dimensions."""
    return persist(spark, _panel(spark, data_dir), "complete_panel", data_dir)


def race_ethnicity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete analysis table by combined race and ethnicity.

    The vaccination feed publishes Latino people as a cohort of their own, while
    case reports record them as ethnicity: there, ethnicity goes before race.
    """
    labels = broadcast_if_small(read_cohort_labels(spark, data_dir))
    latino = F.when(F.lower(F.trim("ethnicity")) == "hispanic/latino", F.lit("Latino"))
    known = known_vaccinations(read_vaccination_feed(spark, data_dir), labels).where("dimension = 'race'")
    outcomes = case_outcomes(read_case_reports(spark, data_dir), labels, ["race"], latino)
    return persist(spark, complete_panel(outcomes, known).drop("dimension"), "race_ethnicity_panel", data_dir)


def convert_age_bands(
    spark: SparkSession, data_dir: str, bands: dict[str, tuple[int, int | None]] = COMPARED_BANDS
) -> DataFrame:
    """The complete analysis table of age groups in another publisher's age bands."""
    ages = _panel(spark, data_dir).where("dimension = 'age_group'")
    measures = [*OUTCOMES, "population", "vaccinated"]
    return convert_bands(ages, "cohort", ["county", "month"], measures, PUBLISHED_BANDS, bands)


def vaccination_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How outcomes per 100,000 people change with the share vaccinated by the month before.

    Fixed differences between cohorts and the common course of the epidemic are
    removed; standard errors allow for dependence within a county.
    """
    share = F.when(F.col("population") > 0, F.col("vaccinated") / F.col("population"))
    rows = with_previous(_panel(spark, data_dir).withColumn("share", share), "share", "month", KEYS[:3])
    rates = [(100_000 * F.col(c) / F.col("population")).alias(c) for c in OUTCOMES]
    kept = rows.where("population > 0 AND previous IS NOT NULL").select(*KEYS, "population", "previous", *rates)
    return within_effect(
        cut_lineage(kept), ["dimension"], ["county", "cohort"], "month", ["county"], "population", "previous", OUTCOMES
    )
