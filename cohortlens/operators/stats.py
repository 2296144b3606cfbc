"""Order-dependent statistics of the cohort panel as windows and grouped aggregates.

The correlation of a county is computed where its rows already live: the
running total (a ROWS-framed window sum), both average rankings and the final
aggregate all share one hash exchange on the grouping keys. A window
partition holds only months x cohorts rows of one county, however large the
case table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import average_rank, correlation, safe_ratio
from cohortlens.functions.distributions import with_correlation_p_value
from cohortlens.sources.storage import cut_lineage

IMPACT_KEYS = ["dimension", "county"]


def _order(accumulate: str) -> list[Column]:
    if accumulate in ("newest_first", "none"):
        month = F.col("month").desc()
    elif accumulate == "oldest_first":
        month = F.col("month").asc()
    else:
        raise ValueError(f"unknown accumulate order: {accumulate!r}")
    return [month, F.col("cohort").asc(), F.col("vaccinated").asc()]


def running_cases(
    panel: DataFrame,
    by: list[str] | None = None,
    accumulate: str = "newest_first",
    per_cohort: bool = False,
) -> DataFrame:
    """Panel rows with a non-null measure, their position and the running case total.

    Within each group (dimension, county[, cohort]) rows are ordered by month
    (newest first by default), then cohort, then vaccinated; running_cases is
    the sum of cases up to and including the row, pooled over all cohorts of
    the group. With ``accumulate="none"`` the running total is replaced by the
    row's own monthly cases.
    """
    keys = list(by or IMPACT_KEYS) + (["cohort"] if per_cohort else [])
    if not keys:
        raise ValueError("running_cases needs a non-empty grouping key")
    w = Window.partitionBy(*keys).orderBy(*_order(accumulate))
    running = (
        F.col("cases")
        if accumulate == "none"
        else F.sum("cases").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        panel.where(F.col("vaccinated").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("long"))
        .withColumn("running_cases", running.cast("long"))
    )


def running_cases_in_ranges(panel: DataFrame, by: list[str] | None = None, accumulate: str = "newest_first") -> DataFrame:
    """The rows of ``running_cases`` for groups too large for one task.

    The panel is sorted once over all groups; every task adds up its own range of
    the order, and each group's totals carry over from range to range. Only one row
    per group and range meets in a window. Repeated rows travel as a count and are
    written out again at the end, so they cannot fill a range.

    Columns are the keys, month, cohort, vaccinated, cases, position and running_cases.
    """
    keys = list(by or IMPACT_KEYS)
    columns = list(dict.fromkeys([*keys, "month", "cohort", "vaccinated", "cases"]))
    order = [*_order(accumulate), F.col("cases").asc()]
    distinct = panel.where(F.col("vaccinated").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = cut_lineage(distinct.orderBy(*keys, *order).withColumn("_range", F.spark_partition_id()))

    def total(value: Column, w) -> Column:
        return F.coalesce(F.sum(value).over(w), F.lit(0))

    sums = placed.groupBy(*keys, "_range").agg(
        F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") * F.col("cases")).alias("_cases")
    )
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *[F.col(c).alias(f"_of_{c}") for c in [*keys, "_range"]],
        total(F.col("_rows"), earlier).alias("_rows_before"),
        total(F.col("_cases"), earlier).alias("_cases_before"),
    )
    same = [placed[c].eqNullSafe(carried[f"_of_{c}"]) for c in [*keys, "_range"]]
    above = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.join(carried, same).select(
        *columns,
        "_copies",
        (F.col("_rows_before") + total(F.col("_copies"), above)).alias("_rows_before"),
        (F.col("_cases_before") + total(F.col("_copies") * F.col("cases"), above)).alias("_cases_before"),
    )
    # Two steps keep the lists short, however often a row is repeated.
    step = 4096
    blocks = summed.withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("_copies"), F.lit(step))))
    last = F.least(F.col("_first") + step - 1, F.col("_copies"))
    return blocks.withColumn("_copy", F.explode(F.sequence("_first", last))).select(
        *columns,
        (F.col("_rows_before") + F.col("_copy")).alias("position"),
        (F.col("_cases_before") + F.col("_copy") * F.coalesce("cases", F.lit(0))).alias("running_cases"),
    )


def cohort_impact(
    panel: DataFrame,
    by: list[str] | None = None,
    accumulate: str = "newest_first",
    per_cohort: bool = False,
) -> DataFrame:
    """Pearson and Spearman coefficients of running cases against vaccinations per group.

    Every group of the panel has a row. n counts its rows with a non-null measure,
    which alone enter the running total and the ranks; a coefficient is null when n < 2
    or either side has zero variance. Spearman is the Pearson coefficient of
    average ranks (ties share the mean of their ranks).
    """
    keys = list(by or IMPACT_KEYS) + (["cohort"] if per_cohort else [])
    measured = F.col("vaccinated").isNotNull()
    x = F.when(measured, F.col("cases"))
    if accumulate != "none":
        w = Window.partitionBy(*keys).orderBy(*_order(accumulate))
        x = F.when(measured, F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    xy = panel.select(*keys, x.cast("double").alias("x"), F.col("vaccinated").alias("y"))
    ranked = xy.withColumn("rx", average_rank("x", keys)).withColumn("ry", average_rank("y", keys))
    return ranked.groupBy(*keys).agg(
        F.count("y").alias("n"),
        correlation("x", "y").alias("pearson"),
        correlation("rx", "ry").alias("spearman"),
    )


def impact_p_values(impact: DataFrame) -> DataFrame:
    """Two-sided Student-t significance of each row's Pearson and Spearman coefficients."""
    with_p = with_correlation_p_value(impact, "pearson", "n", "p_pearson")
    with_p = with_correlation_p_value(with_p, "spearman", "n", "p_spearman")
    return with_p.select(*IMPACT_KEYS, "n", "p_pearson", "p_spearman")


def least_squares(panel: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Ordinary least-squares line cases = intercept + slope * vaccinated per group.

    Every row with a non-null measure counts once (fan-out included). slope and
    intercept are null when n < 2 or vaccinated has zero variance; r2 is the
    squared Pearson correlation, null also when cases has zero variance.
    """
    keys = list(by or IMPACT_KEYS)
    y = F.col("cases").cast("double")
    x = F.col("vaccinated")
    sxx, sxy, syy = F.regr_sxx(y, x), F.regr_sxy(y, x), F.regr_syy(y, x)
    slope = F.when(sxx > F.lit(0.0), safe_ratio(sxy, sxx))
    return (
        panel.where(x.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(
                (sxx > F.lit(0.0)) & (syy > F.lit(0.0)),
                F.least(F.lit(1.0), safe_ratio(sxy * sxy, sxx * syy)),
            ).alias("r2"),
        )
    )


def describe_by(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max of numeric columns per group.

    Columns are unpivoted into (column, value) so one aggregate pass covers all
    of them; null values are ignored and repeated rows count.
    """
    long = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        by, columns, "column", "value"
    )
    v = F.col("value")
    return long.groupBy(*by, "column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def pearson(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Pearson coefficient of two columns per group (null for fewer than two pairs or no variance)."""
    if not by:
        raise ValueError("pearson needs a non-empty grouping key")
    return df.groupBy(*by).agg(
        F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), 1)).alias("n"),
        correlation(x, y).alias("pearson"),
    )


def spearman(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Spearman coefficient per group: Pearson of average ranks over the complete pairs."""
    if not by:
        raise ValueError("spearman needs a non-empty grouping key")
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    pairs = df.select(*by, F.when(complete, F.col(x)).alias(x), F.when(complete, F.col(y)).alias(y))
    ranked = pairs.select(
        *by, average_rank(x, by).alias("_rx"), average_rank(y, by).alias("_ry")
    )
    return ranked.groupBy(*by).agg(
        F.count("_rx").alias("n"), correlation("_rx", "_ry").alias("spearman")
    )
