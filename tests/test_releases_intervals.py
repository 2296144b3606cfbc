"""Coefficients by release, their confidence intervals, partial rewrites and the command line."""

from __future__ import annotations

import itertools
import os
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from cohortlens.__main__ import main
from cohortlens.operators.intervals import bootstrap_bounds
from cohortlens.plans import approximate, charts, impact, releases
from cohortlens.sources.storage import output_dir
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed

MEASURES = ["n", "pearson", "spearman"]


def values(df, columns):
    return {(r.dimension, r.county): [round(r[c], 9) if r[c] is not None else None for c in columns] for r in df.collect()}


def test_each_release_equals_its_own_analysis(spark, sf001):
    got = releases.impact_release_changes(spark, sf001).cache()
    cases, feed = read_case_reports(spark, sf001), read_vaccination_feed(spark, sf001)
    old = F.col("received_at") < F.lit(releases.LAST_RELEASE)
    for name, reports, rows in [("before", cases.where(old), feed.where(old)), ("cases", cases, feed.where(old)), ("after", cases, feed)]:
        alone = values(impact.cohort_impact_of(reports, rows), MEASURES)
        found = values(got.where(F.col(f"n_{name}").isNotNull()), [f"{m}_{name}" for m in MEASURES])
        assert alone == found and len(alone) > 5


def test_nothing_changes_without_new_rows(spark, sf001):
    got = releases.impact_release_changes(spark, sf001, datetime(2030, 1, 1, tzinfo=timezone.utc)).collect()
    assert got and all(r[f"{m}_before"] == r[f"{m}_cases"] == r[f"{m}_after"] for r in got for m in MEASURES)


def average_ranks(v):
    return np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])


def test_bounds_lie_within_the_exact_quantiles():
    rng = np.random.default_rng(3)
    months = np.repeat(np.arange(7), 3)
    x, y = np.cumsum(rng.integers(1, 9, 21)).astype(float), rng.integers(0, 12, 21).astype(float)
    exact = ([], [])
    for starts in itertools.product(range(7), repeat=3):  # every possible draw of three blocks
        taken = [(s + step) % 7 for s in starts for step in range(3)]
        held = np.concatenate([np.flatnonzero(months == m) for m in taken])
        exact[0].append(np.corrcoef(x[held], y[held])[0, 1])
        exact[1].append(np.corrcoef(average_ranks(x[held]), average_ranks(y[held]))[0, 1])
    bounds = bootstrap_bounds(months, x, y, draws=20_000, seed=1)
    for of, (lower, upper) in zip(exact, (bounds[:2], bounds[2:])):
        assert np.quantile(of, 0.015) - 1e-9 <= lower <= np.quantile(of, 0.035) + 1e-9
        assert np.quantile(of, 0.965) - 1e-9 <= upper <= np.quantile(of, 0.985) + 1e-9
    assert bootstrap_bounds(months[:15], x[:15], y[:15], 100, 1) == [None] * 4  # five months
    assert bootstrap_bounds(months, x, np.ones(21), 100, 1) == [None] * 4  # no variance


def test_intervals_hold_the_published_coefficients(spark, sf001):
    got = approximate.impact_confidence_intervals(spark, sf001, draws=2000)
    assert values(got, MEASURES) == values(impact.cohort_impact_report(spark, sf001), MEASURES)
    rows = [r for r in got.collect() if r.pearson_lower is not None]
    assert rows and all(r.pearson_lower <= r.pearson_upper and r.spearman_lower <= r.spearman_upper for r in rows)
    assert all(r.pearson_lower is None for r in got.where("pearson IS NULL").collect())


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_further_run_keeps_other_countys_files(spark, sf001, scratch_dir):
    cases, feed = read_case_reports(spark, sf001), read_vaccination_feed(spark, sf001)

    def run(counties):
        cases.where(F.col("res_county").isin(counties)).write.mode("overwrite").parquet(f"{scratch_dir}/case_reports.parquet")
        feed.where(F.col("county").isin(counties)).write.mode("overwrite").parquet(f"{scratch_dir}/vaccination_feed.parquet")
        return {r.county for r in charts.cohort_line_charts(spark, scratch_dir).select("county").distinct().collect()}

    assert run(["SAN VALMERO", "ALBRIMONT"]) == {"SAN VALMERO", "ALBRIMONT"}
    first = files_of(output_dir(spark, "line_chart_series", scratch_dir))
    assert run(["ALBRIMONT"]) == {"ALBRIMONT"}
    second = files_of(output_dir(spark, "line_chart_series", scratch_dir))
    assert {f: t for f, t in first.items() if "SAN VALMERO" in f} == {f: t for f, t in second.items() if "SAN VALMERO" in f}
    assert not {f for f in first if "ALBRIMONT" in f} & second.keys()


def test_command_line_writes_both_results(spark, sf001, scratch_dir, capsys):
    for name, table in [("cases", read_case_reports(spark, sf001)), ("vaccinations", read_vaccination_feed(spark, sf001))]:
        table.drop("source_file", "received_at").write.csv(
            f"{scratch_dir}/{name}", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    main([f"{scratch_dir}/cases", f"{scratch_dir}/vaccinations", f"{scratch_dir}/out", "--show", "3"])
    stored = spark.read.parquet(f"{scratch_dir}/out/impact")
    assert values(stored, MEASURES) == values(impact.cohort_impact_report(spark, sf001), MEASURES)
    assert spark.read.parquet(f"{scratch_dir}/out/series").count() > 0
    assert "pearson" in capsys.readouterr().out
