"""Chart data: monthly points per county and cohort, lists, cross-tabs and stacked segments.

All of these are grouped or windowed per (dimension, county, cohort) or per
month, so each group holds at most one row per calendar month and cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_key, month_label, parse_decimal, parse_whole

POINT_KEYS = ["dimension", "county", "cohort", "month"]
SERIES_KEYS = ["dimension", "county", "cohort"]


def label_series(df: DataFrame) -> DataFrame:
    """Add the chart labels: 'Mar-2021' month label and the 'county_cohort' series key."""
    return df.withColumn("month_label", month_label("month")).withColumn(
        "series_key", F.concat(F.col("county"), F.lit("_"), F.col("cohort"))
    )


def monthly_points(panel: DataFrame) -> DataFrame:
    """One point per (dimension, county, cohort, month) of the panel.

    Repeated or revised snapshots of a month collapse to the greatest
    vaccinated (null only if all are null); cases stay monthly, not running.
    """
    points = panel.groupBy(*POINT_KEYS).agg(
        F.max("cases").alias("cases"), F.max("vaccinated").alias("vaccinated")
    )
    return label_series(points).select(
        *POINT_KEYS, "month_label", "series_key", "cases", "vaccinated"
    )


def series_lists(points: DataFrame) -> DataFrame:
    """One list of (month, cases, vaccinated) per county and cohort, oldest month first."""
    return points.groupBy(*SERIES_KEYS).agg(
        F.first("series_key").alias("series_key"),
        F.sort_array(
            F.collect_list(F.struct("month", "cases", F.col("vaccinated").cast("double").alias("vaccinated")))
        ).alias("points"),
    )


def flatten_measures(points: DataFrame, measures=("cases", "vaccinated")) -> DataFrame:
    """Unpivot the measures of chart points into (measure, value) rows, values as doubles."""
    keys = [c for c in points.columns if c not in measures]
    cast = points.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(keys, list(measures), "measure", "value")


def month_columns(start: str, end: str) -> list[str]:
    """Column keys m2020_07 ... for every month from ``start`` to ``end`` (yyyy-MM, inclusive)."""
    y, m = map(int, start.split("-")[:2])
    ey, em = map(int, end.split("-")[:2])
    keys = []
    while (y, m) <= (ey, em):
        keys.append(f"m{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


def cohort_matrix(
    points: DataFrame, start: str = "2020-07", end: str = "2021-12"
) -> DataFrame:
    """One row per (dimension, county, cohort, measure), one double column per calendar month."""
    months = month_columns(start, end)
    long = flatten_measures(points.select(*SERIES_KEYS, "month", "cases", "vaccinated")).withColumn(
        "key", month_key("month")
    )
    return (
        long.groupBy(*SERIES_KEYS, "measure")
        .pivot("key", months)
        .agg(F.max("value"))
        .select(*SERIES_KEYS, "measure", *months)
    )


def stack_segments(long_df: DataFrame, stack_by: list[str], pile: str = "cohort") -> DataFrame:
    """Pile values within each stack in ascending byte order of ``pile``.

    lower = sum of the non-null values piled below, upper = lower + value
    (lower when the value is null), stack_total = sum of the stack's non-null
    values (0 if none).
    """
    w = Window.partitionBy(*stack_by).orderBy(F.col(pile).asc())
    below = F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("value").over(Window.partitionBy(*stack_by))
    zero = F.lit(0).cast(long_df.schema["value"].dataType)
    lower = F.coalesce(below, zero)
    return (
        long_df.withColumn("lower", lower)
        .withColumn("upper", F.col("lower") + F.coalesce(F.col("value"), zero))
        .withColumn("stack_total", F.coalesce(total, zero))
    )


def panel_stack_segments(points: DataFrame) -> DataFrame:
    """Stacked segments of each county's cohorts per month, for cases and for vaccinations."""
    long = flatten_measures(points.select(*SERIES_KEYS, "month", "cases", "vaccinated"))
    return stack_segments(long, ["dimension", "county", "month", "measure"]).select(
        "dimension", "county", "month", "measure", "cohort", "value", "lower", "upper", "stack_total"
    )


def flatten_cubes(cubes: DataFrame) -> DataFrame:
    """One row per innermost cell of measure -> month -> cohort chart cubes."""
    level1 = cubes.select("cube_id", F.explode("cube").alias("measure", "months"))
    level2 = level1.select("cube_id", "measure", F.explode("months").alias("month", "cohorts"))
    level3 = level2.select(
        "cube_id", "measure", "month", F.explode("cohorts").alias("cohort", "value_text")
    )
    return level3.withColumn("value", parse_whole("value_text"))


def cube_segments(cells: DataFrame) -> DataFrame:
    """Stacked-bar segments of flattened cube cells, with 'measure (cohort)' series labels."""
    seg = stack_segments(
        cells.select("cube_id", "measure", "month", "cohort", "value"),
        ["cube_id", "measure", "month"],
    )
    return seg.withColumn("series_label", F.format_string("%s (%s)", "measure", "cohort"))


def cube_month_matrix(cells: DataFrame) -> DataFrame:
    """One row per (cube_id, measure, cohort): a map from month label to parsed value."""
    return cells.groupBy("cube_id", "measure", "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("cells")
    )


def cohort_series(panel: DataFrame) -> DataFrame:
    """One list of monthly (month, cases, vaccinated) points per county and cohort, oldest first."""
    return series_lists(monthly_points(panel))


def label_month(df: DataFrame, col: str = "month", out: str = "month_label") -> DataFrame:
    """Add a 'Mar-2021' style label of a month column."""
    return df.withColumn(out, month_label(col))


def parse_measures(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert numeric text columns to doubles; invalid, NaN or infinite text becomes null."""
    return df.select(*[parse_decimal(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def order_by_month(df: DataFrame, descending: bool = True, keys: list[str] | None = None) -> DataFrame:
    """Sort a report newest month first (or oldest first), ties broken by the given keys."""
    month = F.col("month").desc() if descending else F.col("month").asc()
    return df.orderBy(month, *[F.col(k).asc() for k in (keys or [])])
