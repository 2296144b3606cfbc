"""Confidence intervals of coefficients whose neighbouring months depend on each other.

Drawing single months anew would treat them as independent and give intervals
that are too narrow. A circular block bootstrap draws runs of successive months.
A draw only changes how often each month's pairs count, so all draws of a group
are weights on the same pairs, evaluated together as matrices.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The function travels to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MONTHS = 3
MIN_MONTHS = 6
LEVELS = (0.025, 0.975)
_DRAWS_AT_ONCE = 2000
_NO_VARIANCE = 1e-18  # of the greatest square: what rounding leaves of equal values


def _months_taken(k: int, draws: int, seed: int) -> np.ndarray:
    """How often each draw takes each of k months that stand in a circle."""
    starts = np.random.default_rng([seed, k]).integers(0, k, (draws, -(-k // BLOCK_MONTHS)))
    taken = np.zeros((draws, k))
    for step in range(BLOCK_MONTHS):
        for block in starts.T:
            taken[np.arange(draws), (block + step) % k] += 1
    return taken


def _weighted_correlation(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Correlation of two rows of values under each row of weights; NaN without variance."""
    total = weights.sum(axis=1, keepdims=True)
    x, y = (v - (weights * v).sum(axis=1, keepdims=True) / total for v in (x, y))
    xx, yy, xy = ((weights * a * b).sum(axis=1) for a, b in ((x, x), (y, y), (x, y)))
    varied = (xx > _NO_VARIANCE * (x * x).max(axis=1)) & (yy > _NO_VARIANCE * (y * y).max(axis=1))
    return np.where(varied, xy / np.sqrt(np.where(varied, xx * yy, 1)), np.nan)


def _weighted_ranks(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Average ranks when each value occurs as often as its weight says."""
    distinct, place = np.unique(values, return_inverse=True)
    each = weights @ np.eye(len(distinct))[place]
    return (np.cumsum(each, axis=1) - (each - 1) / 2)[:, place]


def bootstrap_bounds(months: np.ndarray, x: np.ndarray, y: np.ndarray, draws: int, seed: int) -> list[float | None]:
    """Lower and upper bound of the Pearson, then of the Spearman coefficient."""
    present, month = np.unique(months, return_inverse=True)
    if len(present) < MIN_MONTHS:
        return [None] * 4
    taken, found = _months_taken(len(present), draws, seed), ([], [])
    for at in range(0, draws, _DRAWS_AT_ONCE):
        weights = taken[at : at + _DRAWS_AT_ONCE, month]
        found[0].append(_weighted_correlation(x, y, weights))
        found[1].append(_weighted_correlation(_weighted_ranks(x, weights), _weighted_ranks(y, weights), weights))
    bounds: list[float | None] = []
    for of in map(np.concatenate, found):
        defined = of[~np.isnan(of)]
        bounds += [float(b) for b in np.quantile(defined, LEVELS, method="inverted_cdf")] if len(defined) else [None, None]
    return bounds


def with_intervals(impact: DataFrame, pairs: DataFrame, by: list[str], draws: int = 20_000, seed: int = 7) -> DataFrame:
    """Add 95% bounds to each group's ``pearson`` and ``spearman``.

    ``pairs`` has ``month``, ``x`` and ``y``, which aren't accumulated anew. A group's pairs, one
    per month, cohort and version, go to one task. Bounds are null for groups with
    fewer than six months, or without the coefficient. Every run draws alike.
    """
    names = ["pearson_lower", "pearson_upper", "spearman_lower", "spearman_upper"]

    def bounds(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        months = pd.to_datetime(group["month"]).to_numpy()
        found = bootstrap_bounds(months, group["x"].to_numpy(float), group["y"].to_numpy(float), draws, seed)
        return pd.DataFrame([(*key, *found)], columns=[*by, *names]).astype({n: float for n in names})

    schema = ", ".join([f"{k} string" for k in by] + [f"{n} double" for n in names])
    found = pairs.select(*by, "month", "x", "y").groupBy(*by).applyInPandas(bounds, schema)
    joined = impact.join(found, by, "left")

    def bound(coefficient: str, side: str) -> Column:
        value = F.nanvl(f"{coefficient}_{side}", F.lit(None))
        return F.when(F.col(coefficient).isNotNull(), value).alias(f"{coefficient}_{side}")

    measures = [c for m in ("pearson", "spearman") for c in (F.col(m), bound(m, "lower"), bound(m, "upper"))]
    return joined.select(*by, "n", *measures)
