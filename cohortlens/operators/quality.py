"""Data-quality audits of the feeds: missing values, repeats, late arrivals, gaps and revisions.

Each audit is a single aggregate (or aggregate plus a window over its small
output), so the large input is scanned once and shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parse_date, parse_decimal, parse_month, received_week
from cohortlens.functions.calendar import days_after_month
from cohortlens.operators.filters import dimension_of_category
from cohortlens.operators.prepare import broadcast_if_small
from cohortlens.schemas import MISSING_CODES, STATE
from cohortlens.sources.storage import cut_lineage

SERIES_KEYS = ["county", "demographic_category", "demographic_value"]

# ASCII white space: blank, tab, line feed, carriage return, form feed, vertical tab.
_WHITE_SPACE = " \t\n\r\f\x0b"
VERSION_KEYS = [*SERIES_KEYS, "administered_date"]

# Hashes of repeated rows that every executor can hold, at two to three bytes each.
MAX_HELD_HASHES = 50_000_000


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blank texts (empty or only white space) and the codes 'Missing' and 'Unknown'."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, dtype in df.dtypes:
        text = dtype == "string"
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"n__{c}"))
        blank = F.count_if(F.translate(col, _WHITE_SPACE, "") == F.lit("")) if text else F.lit(0).cast("long")
        coded = F.count_if(col.isin(MISSING_CODES)) if text else F.lit(0).cast("long")
        aggs += [blank.alias(f"b__{c}"), coded.alias(f"c__{c}")]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("_rows").alias("rows"),
                    F.col(f"n__{c}").alias("nulls"),
                    F.col(f"b__{c}").alias("blanks"),
                    F.col(f"c__{c}").alias("coded"),
                )
                for c in df.columns
            ]
        )
    )
    return wide.select(per_column.alias("p")).select("p.*")


def _with_hash_in(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows whose hash is among the given distinct ones, and a few others; ``df`` itself is not shuffled.

    Every task holds 16 bits of each hash, in short lists by the hash's remainder. Where there are
    too many hashes for that, all rows are returned.
    """
    n = hashes.count()
    if n > MAX_HELD_HASHES:
        return df
    bucket, mark = F.pmod("_row", F.lit(n // 64 + 1)), F.shiftright("_row", 48).cast("short")
    marks = hashes.groupBy(bucket.alias("_bucket")).agg(F.collect_set(mark).alias("_marks"))
    rows = df.withColumn("_row", F.xxhash64(*df.columns)).withColumns({"_in": bucket, "_mark": mark})
    found = (F.col("_in") == F.col("_bucket")) & F.array_contains("_marks", F.col("_mark"))
    return rows.join(F.broadcast(marks), found, "left_semi").select(*df.columns)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column (nulls equal) that occur more than once, with their copies.

    A first pass counts 64-bit hashes of the rows, so only these are shuffled. Whole rows are
    compared only where a hash repeats, which rules out rows that merely share one.
    """
    hashes = df.groupBy(F.xxhash64(*df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    suspects = _with_hash_in(df, cut_lineage(hashes.where("_n > 1").select("_row")))
    return suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def case_quality_by_file(cases: DataFrame, state: str = STATE) -> DataFrame:
    """Per batch file: rows, repeats, out-of-state rows, missing counties, bad months and arrival span.

    A row's copies beyond the first count as repeated; copies share all columns, so also the file.
    """
    summary = cases.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("res_state").isNull() | (F.col("res_state") != state)).alias("not_ca"),
        F.count_if(F.col("res_county").isNull()).alias("null_county"),
        F.count_if(parse_month("case_month").isNull()).alias("bad_month"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    extra = repeated_rows(cases).groupBy(F.col("source_file").alias("_file")).agg(F.sum(F.col("copies") - 1).alias("_extra"))
    return summary.join(extra, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file",
        "rows",
        F.coalesce("_extra", F.lit(0)).cast("long").alias("repeated"),
        "not_ca",
        "null_county",
        "bad_month",
        "first_received",
        "last_received",
    )


def out_of_state_namesakes(cases: DataFrame, state: str = STATE) -> DataFrame:
    """County names reported in ``state`` and in another state, one row per other state."""
    counts = (
        cases.where(F.col("res_county").isNotNull() & F.col("res_state").isNotNull())
        .groupBy(F.col("res_county").alias("county"), F.col("res_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    home = F.sum(F.when(F.col("state") == state, F.col("rows"))).over(Window.partitionBy("county"))
    return (
        counts.withColumn("ca_rows", home)
        .where((F.col("state") != state) & F.col("ca_rows").isNotNull())
        .select("county", "state", "ca_rows", F.col("rows").alias("other_rows"))
    )


def late_arrivals(cases: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per county and case month: rows, rows arriving more than N days after the month, greatest delay."""
    month = parse_month("case_month")
    delay = days_after_month("received_at", month)
    return (
        cases.select(F.col("res_county").alias("county"), month.alias("month"), delay.alias("delay"))
        .where(F.col("month").isNotNull())
        .groupBy("county", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def case_count_revisions(cases: DataFrame, state: str = STATE) -> DataFrame:
    """How each county's monthly case count grew as weekly batches arrived.

    new_rows counts rows arriving in the week (Monday-start, UTC); known_rows is
    the running total over the weeks so far.
    """
    month = parse_month("case_month")
    weekly = (
        cases.where(F.col("res_state") == state)
        .select(F.col("res_county").alias("county"), month.alias("month"), received_week("received_at").alias("week"))
        .where(F.col("month").isNotNull())
        .groupBy("county", "month", "week")
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )
    w = Window.partitionBy("county", "month").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly.withColumn("known_rows", F.sum("new_rows").over(w))


def month_end_gaps(vaccinations: DataFrame, start: str = "2020-07-01", end: str = "2021-12-31") -> DataFrame:
    """Series lacking a row on a month end of the calendar, one row per missing month.

    One aggregate collects each series' set of month ends present (at most one
    per calendar month); the missing months are the calendar minus that set.
    """
    d = parse_date("administered_date")
    calendar = F.sequence(
        F.lit(start).cast("date"), F.trunc(F.lit(end).cast("date"), "month"), F.expr("INTERVAL 1 MONTH")
    )
    in_range = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    present = F.collect_set(F.when(in_range & (d == F.last_day(d)), F.trunc(d, "month")))
    # Rows dated outside the calendar change nothing; the text range reaches the scan.
    dated = vaccinations.where(
        (F.col("administered_date") >= F.lit(start)) & (F.col("administered_date") <= F.lit(end))
    )
    series = (
        dated.groupBy(*SERIES_KEYS)
        .agg(F.count_if(in_range).alias("_dated"), present.alias("_present"))
        .where(F.col("_dated") > 0)
    )
    return series.select(
        *SERIES_KEYS, F.explode(F.array_except(calendar, F.col("_present"))).alias("month")
    )


def latest_values(vaccinations: DataFrame) -> DataFrame:
    """Per series and valid date, the parsed counter of the latest-received row (ties: greatest value)."""
    d = parse_date("administered_date")
    v = parse_decimal("cumulative_fully_vaccinated")
    return (
        vaccinations.select(*SERIES_KEYS, d.alias("date"), "received_at", v.alias("value"))
        .where(F.col("date").isNotNull())
        .groupBy(*SERIES_KEYS, "date")
        .agg(F.max_by("value", F.struct("received_at", "value")).alias("value"))
    )


def counter_regressions(vaccinations: DataFrame) -> DataFrame:
    """Days on which a series' cumulative counter falls below its previous remaining date's value."""
    vals = latest_values(vaccinations).where(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    return (
        vals.withColumn("previous_date", F.lag("date").over(w))
        .withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("value") < F.col("previous_value"))
        .select(*SERIES_KEYS, "date", "value", "previous_date", "previous_value")
    )


def snapshot_revisions(vaccinations: DataFrame) -> DataFrame:
    """Series days published more than once: rows, distinct counter texts (null counts once), arrival span."""
    c = F.col("cumulative_fully_vaccinated")
    return (
        vaccinations.groupBy(*VERSION_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("long").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("rows") > 1)
    )


def label_vocabulary(cases: DataFrame, vaccinations: DataFrame, labels: DataFrame, dimensions: dict) -> DataFrame:
    """Cohort labels of both feeds per dimension, with counts, their mapping and whether they meet.

    ``matched`` says whether some label of the other source in the same
    dimension has the same non-null conformed value.
    """
    dims = list(dimensions)
    case_labels = cases.select(*dims).unpivot([], dims, "dimension", "label").withColumn(
        "source", F.lit("cases")
    )
    vacc_labels = vaccinations.select(
        dimension_of_category(dimensions=dimensions).alias("dimension"),
        F.col("demographic_value").alias("label"),
    ).where(F.col("dimension").isNotNull()).withColumn("source", F.lit("vaccinations"))
    counted = (
        case_labels.unionByName(vacc_labels)
        .groupBy("dimension", "source", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    lookup = broadcast_if_small(
        labels.select("dimension", "source", F.col("raw_label").alias("label"), F.col("cohort").alias("mapped_to"))
    )
    mapped = counted.join(lookup, ["dimension", "source", "label"], "left").withColumn(
        "conformed", F.coalesce("mapped_to", "label")
    )
    w = Window.partitionBy("dimension", "conformed")
    met = F.col("conformed").isNotNull() & (F.min("source").over(w) != F.max("source").over(w))
    return mapped.withColumn("matched", met).select(
        "dimension", "source", "label", "rows", "mapped_to", "conformed", "matched"
    )
