"""Versioned snapshots of the vaccination feed: latest version per key, as-of views and upserts.

A feed row may be restated later; the current table holds, per (series, day),
the row with the greatest received_at, ties going to the row greatest in byte
order of its columns (null lowest). Choosing it is one grouped max over a
struct of (received_at, other columns...), which Spark aggregates partially on the
map side, so repeats and revisions collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quality import VERSION_KEYS


def latest_per_key(df: DataFrame, keys: list[str] = VERSION_KEYS, order_by: str = "received_at") -> DataFrame:
    """One row per key: the greatest ``order_by``, ties broken by the row's columns in table order.

    The keys are text. Rows of a group agree in them, so only the other columns are compared and shuffled with the key.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    best = F.max(F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in others])).alias("_best")
    source = {c: f"_best.{c}" for c in others} | {order_by: "_best._order"} | {k: f"_k_{k}" for k in keys}
    return df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(best).select(
        *[F.col(source[c]).alias(c) for c in df.columns]
    )


def as_of(df: DataFrame, cutoff: dt.datetime, keys: list[str] = VERSION_KEYS) -> DataFrame:
    """The table as known at an instant (time-zone aware, inclusive): latest version per key.

    The cutoff is a timestamp literal, so the arrival predicate reaches the
    Parquet scan and row groups that arrived later are skipped.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff must carry a time zone")
    return latest_per_key(df.where(F.col("received_at") <= F.lit(cutoff)), keys)


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: list[str] = VERSION_KEYS) -> DataFrame:
    """Merge incoming rows into a current snapshot table; idempotent and independent of batch split."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(rows, keys)
