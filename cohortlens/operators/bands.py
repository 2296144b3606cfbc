"""Measures by age band, converted to bands with other limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Bands = Mapping[str, tuple[int, int | None]]


def band_shares(source: Bands, target: Bands) -> dict[str, dict[str, float]]:
    """The share of each source band's years of age that each target band covers.

    Both limits of a band belong to it; None leaves it open. People of an open
    band can't be spread over years, so it must lie in an open target band whole.
    """
    shares: dict[str, dict[str, float]] = {}
    for name, (low, high) in source.items():
        if high is None:
            shares[name] = {to: 1.0 for to, (start, end) in target.items() if end is None and start <= low}
        else:
            covered = {to: min(high, high if end is None else end) - max(low, start) + 1 for to, (start, end) in target.items()}
            shares[name] = {to: years / (high - low + 1) for to, years in covered.items() if years > 0}
        if abs(sum(shares[name].values()) - 1) > 1e-9:
            raise ValueError(f"the new bands do not cover {name!r} exactly once")
    return shares


def convert_bands(
    panel: DataFrame, band_col: str, by: list[str], measures: list[str], source: Bands, target: Bands
) -> DataFrame:
    """Share out each row's measures over the target bands and sum them by ``by`` and ``band``.

    Labels that are no source band keep their name and values. A sum is null if
    any value in it is, so that totals never look complete when they aren't.
    """
    table = F.create_map(
        *[
            part
            for name, shares in band_shares(source, target).items()
            for part in (F.lit(name), F.array(*[F.struct(F.lit(to).alias("band"), F.lit(s).alias("share")) for to, s in shares.items()]))
        ]
    )
    itself = F.array(F.struct(F.col(band_col).alias("band"), F.lit(1.0).alias("share")))
    dealt = panel.withColumn("to", F.explode(F.coalesce(F.element_at(table, F.col(band_col)), itself)))
    parts = dealt.select(*by, "to.band", *[(F.col(m) * F.col("to.share")).alias(m) for m in measures])
    sums = [F.when(F.count_if(F.col(m).isNull()) == 0, F.sum(m)).alias(m) for m in measures]
    return parts.groupBy(*by, "band").agg(*sums)
