"""Least squares with constants for every unit and every period removed.

The constants of the units, which grow with the data, are removed by weighted
means; those of the periods take a system of one equation per period. Only that
system reaches the driver: its size is the number of periods, squared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of a variable's sum of squares below which what the constants leave of it is rounding.
NOTHING_LEFT = 1e-16


def with_previous(df: DataFrame, value: str, period: str, unit: list[str], col: str = "previous") -> DataFrame:
    """Add the unit's value in the row of the period before; periods must be complete."""
    return df.withColumn(col, F.lag(value).over(Window.partitionBy(*unit).orderBy(period)))


def _period_constants(rows: DataFrame, by: list[str], unit: list[str], period: str, weight: str, variables: list[str]) -> DataFrame:
    """Per ``by`` and period, the constants that fit each variable beside the units' own."""
    cells = rows.groupBy(*by, *unit).agg(
        F.sum(weight).alias("_total"),
        F.collect_list(F.struct(F.col(period).alias("t"), F.col(weight).alias("w"), *variables)).alias("_cells"),
        *[(F.sum(F.col(weight) * F.col(v)) / F.sum(weight)).alias(f"_mean_{v}") for v in variables],
    )
    first = cells.select("*", F.explode("_cells").alias("a"))
    own = [F.sum(F.col("a.w") * (F.col(f"a.{v}") - F.col(f"_mean_{v}"))).alias(v) for v in variables]
    sides = first.groupBy(*by, F.col("a.t").alias("t")).agg(F.sum("a.w").alias("w"), *own).collect()
    shared = F.sum(F.col("a.w") * F.col("b.w") / F.col("_total")).alias("w")
    pairs = first.select(*by, "a", "_total", F.explode("_cells").alias("b")).groupBy(*by, F.col("a.t").alias("t"), F.col("b.t").alias("s"))

    periods: dict[tuple, dict] = {}
    for row in sides:
        known = periods.setdefault(tuple(row[b] for b in by), {})
        known[row["t"]] = row
    systems = {group: np.diag([float(row["w"]) for row in known.values()]) for group, known in periods.items()}
    places = {group: {t: k for k, t in enumerate(known)} for group, known in periods.items()}
    for row in pairs.agg(shared).collect():
        group = tuple(row[b] for b in by)
        systems[group][places[group][row["t"]], places[group][row["s"]]] -= float(row["w"])

    found = []
    for group, known in periods.items():
        right = np.array([[row[v] for v in variables] for row in known.values()], dtype=float)
        solved = np.linalg.pinv(systems[group], rcond=1e-12, hermitian=True) @ right
        found += [(*group, t, *map(float, constants)) for t, constants in zip(known, solved)]
    schema = rows.select(*by, period, *[F.lit(0.0).alias(f"_of_{v}") for v in variables]).schema
    for field in schema:
        field.nullable = True
    return rows.sparkSession.createDataFrame(found, schema)


def within_effect(
    rows: DataFrame,
    by: list[str],
    unit: list[str],
    period: str,
    cluster: list[str],
    weight: str,
    x: str,
    outcomes: list[str],
) -> DataFrame:
    """Effect of ``x`` on each outcome beside a constant per unit and one per period.

    Weighted least squares per ``by``; one row per ``by`` and outcome: ``n``,
    ``effect`` and ``std_error``, which allows for any dependence within a
    cluster. Both are null when the constants explain ``x`` completely, the
    error also with fewer than two clusters. ``rows`` are read several times.
    """
    variables = [x, *outcomes]
    constants = _period_constants(rows, by, unit, period, weight, variables)
    joined = rows.join(F.broadcast(constants), [*by, period])  # one row per period
    whole, w = Window.partitionBy(*by, *unit), F.col(weight)

    def left(v: str):
        bare = F.col(v) - F.col(f"_of_{v}")
        return bare - F.sum(w * bare).over(whole) / F.sum(w).over(whole)

    rest = joined.select(*by, *cluster, w.alias("w"), F.col(x).alias("_x"), left(x).alias("_u"), *[left(v).alias(v) for v in outcomes])
    long = rest.unpivot([*by, *cluster, "w", "_x", "_u"], outcomes, "outcome", "rest")
    u, e = F.col("_u"), F.col("rest")
    clusters = long.groupBy(*by, "outcome", *cluster).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("w") * u * e).alias("ue"),
        F.sum(F.col("w") * u * u).alias("uu"),
        F.sum(F.col("w") * F.col("_x") * F.col("_x")).alias("xx"),
    )
    fitted = clusters.groupBy(*by, "outcome").agg(
        F.sum("n").alias("n"),
        F.when(F.sum("uu") > NOTHING_LEFT * F.sum("xx"), F.sum("ue") / F.sum("uu")).alias("effect"),
        F.sum("uu").alias("_uu"),
        F.count(F.lit(1)).alias("_clusters"),
        F.sum(F.col("ue") * F.col("ue")).alias("_a"),
        F.sum(F.col("ue") * F.col("uu")).alias("_b"),
        F.sum(F.col("uu") * F.col("uu")).alias("_c"),
    )
    effect = F.col("effect")
    squares = F.greatest(F.col("_a") - 2 * effect * F.col("_b") + effect * effect * F.col("_c"), F.lit(0.0))
    error = F.when(effect.isNotNull() & (F.col("_clusters") > 1), F.sqrt(squares) / F.col("_uu"))
    return fitted.select(*by, "outcome", "n", "effect", error.alias("std_error"))
