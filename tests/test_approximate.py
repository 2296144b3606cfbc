"""Approximate jobs within their error bounds, and permutation p-values against brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from oracle import duck, rows_of_sql
from pyspark.sql import functions as F

from cohortlens.operators.resampling import approx_rank_correlation, permutation_test
from cohortlens.operators.stats import cohort_impact, running_cases, running_cases_in_ranges
from cohortlens.plans import approximate as AP
from cohortlens.plans import approximate_sql as S
from cohortlens.plans import impact as P
from cohortlens.plans.impact_sql import CASE_COUNTS_SQL


def test_distinct_counties_within_five_percent(spark, sf001):
    got = {r.res_state: r.counties for r in AP.approx_distinct_counties_by_state(spark, sf001).collect()}
    want = {r[0]: r[1] for r in rows_of_sql(duck(sf001), S.EXACT_DISTINCT_COUNTIES_BY_STATE_SQL)}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT county, list(cases ORDER BY cases) FROM (" + CASE_COUNTS_SQL + ") "
        "WHERE dimension = 'age_group' AND county IS NOT NULL AND month IS NOT NULL GROUP BY county"
    ).fetchall()
    values = dict(rows)
    got = {r.county: r for r in AP.monthly_case_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for county, v in values.items():
        n = len(v)
        assert got[county].n == n
        for q, val in ((0.5, got[county].q50), (0.9, got[county].q90)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_spearman_close_to_exact(spark, sf001):
    exact = {(r.dimension, r.county): r.spearman for r in P.cohort_impact_report(spark, sf001).collect()}
    approx = {(r.dimension, r.county): r for r in AP.approx_spearman(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert (approx[k].spearman is None) == (v is None)
        if v is not None:
            assert abs(approx[k].spearman - v) <= approx[k].max_error
            assert approx[k].n < 20 or abs(approx[k].spearman - v) < 0.01


def _long_panel(spark, rows: int):
    """Made-up panel: one county with most rows, many of them repeated, and a small one."""
    n = F.col("id")
    return spark.range(rows).select(
        F.lit("race").alias("dimension"),
        F.when(n % 50 == 0, "B").otherwise("A").alias("county"),
        F.date_add(F.lit("2021-01-01").cast("date"), (n % 400).cast("int")).alias("month"),
        F.concat(F.lit("c"), (n % 7).cast("string")).alias("cohort"),
        F.when(n % 11 > 0, F.pmod(F.xxhash64((n % 5000)), F.lit(10_000)).cast("double")).alias("vaccinated"),
        (n % 7 + n % 400 % 3).alias("cases"),
    )


@pytest.fixture()
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_total_of_one_group_over_many_tasks_equals_the_window(spark, many_ranges):
    panel = _long_panel(spark, 20_000)
    columns = ["county", "month", "cohort", "vaccinated", "cases", "position", "running_cases"]
    for order in ("newest_first", "oldest_first"):
        ranged = running_cases_in_ranges(panel, accumulate=order)
        tasks = ranged.where("county = 'A'").select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
        want = running_cases(panel, accumulate=order).select(*columns).collect()
        assert sorted(map(tuple, ranged.select(*columns).collect())) == sorted(map(tuple, want))
    assert running_cases_in_ranges(panel.limit(0)).count() == 0


def test_sketch_ranks_stay_within_the_stated_error(spark, many_ranges):
    panel = _long_panel(spark, 60_000)
    exact = {r.county: r.spearman for r in cohort_impact(panel).collect()}
    for size, quantiles in ((4096, 1000), (200, 50)):
        for r in approx_rank_correlation(panel, quantiles, size).collect():
            assert abs(r.spearman - exact[r.county]) <= r.max_error < 0.3


def _brute_p(x, y, perms=20000, seed=7):
    rng = random.Random(seed)
    obs = abs(statistics.correlation(x, y))
    ys = list(y)
    hits = 0
    for _ in range(perms):
        rng.shuffle(ys)
        hits += abs(statistics.correlation(x, ys)) >= obs - 1e-12
    return (hits + 1) / (perms + 1)


def test_permutation_p_values_agree_with_brute_force(spark):
    # Invented eight-row panel of one county.
    rows = [
        ("2021-0%d-01" % m, c, n, v)
        for m, c, n, v in [
            (8, "a", 3, 90.0), (8, "b", 2, 40.0), (7, "a", 5, 80.0), (7, "b", 1, 45.0),
            (6, "a", 4, 50.0), (6, "b", 6, 20.0), (5, "a", 2, 30.0), (5, "b", 3, 35.0),
        ]
    ]
    panel = spark.createDataFrame(
        [("race", "X", *r) for r in rows],
        "dimension string, county string, month string, cohort string, cases long, vaccinated double",
    ).withColumn("month", F.to_date("month"))
    r = permutation_test(panel, permutations=2000).first()
    running, total = [], 0
    for _, _, n, _ in rows:
        total += n
        running.append(float(total))
    ys = [v for *_, v in rows]
    assert r.pearson == pytest.approx(statistics.correlation(running, ys), abs=1e-12)
    assert r.p_pearson == pytest.approx(_brute_p(running, ys), abs=0.03)
    again = permutation_test(panel.repartition(3), permutations=2000).first()
    assert again.p_pearson == r.p_pearson and again.p_spearman == r.p_spearman
    # Chunking only spreads the work: any chunk size gives the same permutations.
    for size in (1, 7, 5000):
        other = permutation_test(panel, permutations=2000, chunk_size=size).first()
        assert (other.p_pearson, other.p_spearman) == (r.p_pearson, r.p_spearman)


def test_permutation_job_runs(spark, sf001):
    out = AP.impact_permutation_test(spark, sf001, permutations=99).collect()
    assert out and all(r.p_pearson is None or 0 < r.p_pearson <= 1 for r in out)
