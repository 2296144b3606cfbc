"""Final counts of recent months, estimated from how late earlier reports came."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def completion_factors(delays: DataFrame, last_month: date, max_delay: int) -> list[float]:
    """How much counts grew, on average, from each delay in months to the next.

    ``delays`` has ``month``, ``delay`` and the number ``n`` of reports. A month enters a factor
    only if its reports of that delay could have arrived by ``last_month``. Factor ``d`` is at
    place ``d - 1``; it is 1 where nothing had been reported before.
    """
    step = F.explode(F.sequence(F.lit(1), F.lit(max_delay))).alias("d")
    open_months = delays.where(F.col("delay") <= max_delay).select("*", step).where(
        F.add_months("month", F.col("d")) <= F.lit(last_month)
    )
    sums = open_months.groupBy("d").agg(
        F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("after"),
        F.sum(F.when(F.col("delay") < F.col("d"), F.col("n"))).alias("before"),
    )
    found = {row["d"]: row["after"] / row["before"] for row in sums.collect() if row["before"]}  # one row per delay
    return [found.get(d, 1.0) for d in range(1, max_delay + 1)]


def with_estimates(counts: DataFrame, factors: list[float], last_month: date, reported: str = "reported") -> DataFrame:
    """Add ``completeness``, the share of a month's reports that has arrived, and ``estimate``."""
    missing = F.greatest(F.lit(len(factors)) - F.months_between(F.lit(last_month), "month").cast("int"), F.lit(0))
    growth, products = 1.0, [1.0]
    for factor in reversed(factors):
        growth *= factor
        products.append(growth)
    completeness = 1 / F.get(F.array(*[F.lit(p) for p in products]), missing)
    return counts.withColumn("completeness", completeness).withColumn("estimate", F.col(reported) / F.col("completeness"))
