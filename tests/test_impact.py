"""Panel and impact jobs against independent SQL, plus golden values of a six-row panel."""

from __future__ import annotations

import statistics

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from cohortlens.operators.stats import cohort_impact, running_cases
from cohortlens.plans import impact as P
from cohortlens.plans import impact_sql as S


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.build_case_counts_table, S.CASE_COUNTS_SQL),
        (P.build_snapshots_table, S.SNAPSHOTS_SQL),
        (P.build_panel_table, S.PANEL_SQL),
        (P.cohort_impact_report, S.IMPACT_SQL),
        (P.age_impact, S.AGE_IMPACT_SQL),
        (P.race_impact, S.RACE_IMPACT_SQL),
        (P.impact_report, S.IMPACT_REPORT_SQL),
        (P.impact_oldest_first, S.IMPACT_OLDEST_FIRST_SQL),
        (P.impact_monthly_cases, S.IMPACT_MONTHLY_CASES_SQL),
        (P.impact_per_cohort, S.IMPACT_PER_COHORT_SQL),
        (P.impact_custom_calendar, S.IMPACT_FIRST_HALF_2021_SQL),
        (P.running_case_totals, S.RUNNING_CASE_TOTALS_SQL),
        (P.vaccination_counties, S.DISTINCT_COUNTIES_SQL),
        (P.panel_cohorts, S.DISTINCT_COHORTS_SQL),
        (P.counties_without_impact, S.COUNTIES_WITHOUT_IMPACT_SQL),
        (P.describe_race_inputs, S.DESCRIBE_RACE_INPUTS_SQL),
        (P.case_vaccination_regression, S.REGRESSION_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql, digits=7)


# Six panel rows of one county (month, cohort, cases, vaccinated), invented for the test.
GOLDEN = [
    ("2021-03-01", "0-17", 1, 30.0),
    ("2021-03-01", "18-49", 2, 400.0),
    ("2021-02-01", "0-17", 3, 10.0),
    ("2021-02-01", "18-49", 5, 250.0),
    ("2021-01-01", "0-17", 4, 10.0),
    ("2021-01-01", "18-49", 8, 100.0),
]


def _golden_panel(spark, rows=GOLDEN):
    df = spark.createDataFrame(
        [("age_group", "ALAMEDA", m, c, n, v) for m, c, n, v in rows],
        "dimension string, county string, month string, cohort string, cases long, vaccinated double",
    )
    return df.withColumn("month", F.to_date("month"))


def _coefficients(spark, **opts):
    rows = cohort_impact(_golden_panel(spark), **opts).orderBy("county", *(["cohort"] if opts.get("per_cohort") else [])).collect()
    return [(round(r.pearson, 6), round(r.spearman, 6)) for r in rows]


def test_golden_default(spark):
    assert _coefficients(spark) == [(-0.2093, -0.144943)]


def test_golden_variants(spark):
    assert _coefficients(spark, accumulate="oldest_first") == [(0.629732, 0.666737)]
    assert _coefficients(spark, accumulate="none") == [(-0.058972, 0.057977)]
    assert _coefficients(spark, per_cohort=True) == [(-0.821995, -0.866025), (-0.991241, -1.0)]


def test_running_totals_order_and_ties(spark):
    rows = running_cases(_golden_panel(spark)).orderBy("position").collect()
    assert [r.running_cases for r in rows] == [1, 3, 6, 11, 15, 23]
    assert rows[-1].running_cases == sum(r[2] for r in GOLDEN)


def test_matches_python_statistics(spark):
    x = [1, 3, 6, 11, 15, 23]
    y = [30.0, 400.0, 10.0, 250.0, 10.0, 100.0]
    r = cohort_impact(_golden_panel(spark)).first()
    assert r.pearson == pytest.approx(statistics.correlation(x, y), abs=1e-12)
    assert r.spearman == pytest.approx(statistics.correlation(x, y, method="ranked"), abs=1e-12)


def test_undefined_coefficients_are_null(spark):
    one = _golden_panel(spark, GOLDEN[:1])
    const = _golden_panel(spark, [(m, c, n, 5.0) for m, c, n, _ in GOLDEN])
    for df in (one, const):
        r = cohort_impact(df).first()
        assert r.pearson is None and r.spearman is None


def test_input_order_and_partitioning_do_not_matter(spark):
    base = cohort_impact(_golden_panel(spark)).first()
    shuffled = cohort_impact(_golden_panel(spark, list(reversed(GOLDEN))).repartition(5)).first()
    assert base == shuffled


def _t_p_by_integration(r, n, steps=200_000):
    """Two-sided Student-t tail by Simpson integration of the density (reference for the test)."""
    import math

    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)

    def pdf(u):
        return c * (1 + u * u / df) ** (-(df + 1) / 2)

    h = t / steps
    area = pdf(0) + pdf(t) + sum((4 if i % 2 else 2) * pdf(i * h) for i in range(1, steps))
    return 1 - 2 * area * h / 3


def test_t_p_values_match_integration(spark):
    from cohortlens.functions.distributions import with_correlation_p_value

    cases = [(0.3, 10), (-0.5, 25), (0.05, 60), (0.9, 5), (-0.2, 3), (0.7, 90), (-0.95, 150), (0.999, 40)]
    df = spark.createDataFrame(cases, "r double, n long")
    got = [row.p for row in with_correlation_p_value(df, "r", "n", "p").collect()]
    for (r, n), p in zip(cases, got):
        want = _t_p_by_integration(r, n)
        assert p == pytest.approx(want, rel=1e-7, abs=1e-12)
    edge = spark.createDataFrame([(1.0, 10), (None, 10), (0.5, 2), (0.0, 10)], "r double, n long")
    got = [row.p for row in with_correlation_p_value(edge, "r", "n", "p").collect()]
    assert got == [0.0, None, None, 1.0]


def test_impact_p_values_job(spark, sf001):
    rows = P.impact_significance(spark, sf001).collect()
    imp = {(r.dimension, r.county): r for r in P.cohort_impact_report(spark, sf001).collect()}
    for r in rows:
        src = imp[(r.dimension, r.county)]
        if src.pearson is None or src.n < 3:
            assert r.p_pearson is None
        else:
            assert r.p_pearson == pytest.approx(_t_p_by_integration(src.pearson, src.n, 20_000), abs=1e-7)
