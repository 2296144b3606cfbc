"""Plan shape of the main jobs and laws of the impact table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.panel import build_panel
from cohortlens.operators.stats import cohort_impact
from cohortlens.plans import impact as P
from cohortlens.sources.tables import read_case_reports, read_vaccination_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_impact_plan_has_one_scan_per_input_and_no_python(spark, sf001):
    plan = _plan(P.impact(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert plan.count("case_reports.parquet") == 1
    assert plan.count("vaccination_feed.parquet") == 1


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _formatted(P.impact(spark, sf001))
    assert "EqualTo(res_state,CA)" in plan
    assert "In(demographic_category, [Age Group,Race/Ethnicity])" in plan
    assert "ReadSchema: struct<case_month:string,res_state:string,res_county:string,age_group:string,race:string>" in plan


def test_windows_are_partitioned(spark, sf001):
    plan = _plan(P.running_case_totals(spark, sf001)) + _plan(P.impact(spark, sf001))
    assert "SinglePartition" not in plan


def test_all_county_run_equals_single_county_runs(spark, sf001):
    cases = read_case_reports(spark, sf001)
    vacc = read_vaccination_feed(spark, sf001)
    full = {(r.dimension, r.county): r for r in cohort_impact(build_panel(cases, vacc)).collect()}
    for county in ["SAN VALMERO", "O'BERBRIMONT"]:
        one = cohort_impact(
            build_panel(cases.where(F.col("res_county") == county), vacc.where(F.col("county") == county))
        ).collect()
        assert one and all(full[(r.dimension, r.county)] == r for r in one)


def test_coefficients_in_range_and_last_total_is_group_sum(spark, sf001):
    rows = P.cohort_impact_report(spark, sf001).collect()
    for r in rows:
        for v in (r.pearson, r.spearman):
            assert v is None or -1.0 <= v <= 1.0
    totals = P.running_case_totals(spark, sf001)
    last = totals.groupBy("dimension", "county").agg(
        F.max_by("running_cases", "position").alias("last"), F.sum("cases").alias("total")
    )
    assert last.where(F.col("last") != F.col("total")).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_matter(spark, sf001, parts):
    cases = read_case_reports(spark, sf001)
    vacc = read_vaccination_feed(spark, sf001)
    base = cohort_impact(build_panel(cases, vacc))
    other = cohort_impact(build_panel(cases.repartition(parts), vacc.repartition(parts)))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_impact_of_csv_inputs_equals_stored_tables(spark, sf001, scratch_dir):
    from cohortlens.schemas import CASE_COLUMNS, VACCINATION_COLUMNS
    from cohortlens.sources.csv_files import read_cases, read_vaccinations

    cases = read_case_reports(spark, sf001)
    vacc = read_vaccination_feed(spark, sf001)
    verbatim = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    cases.select(*CASE_COLUMNS).write.options(**verbatim).csv(f"{scratch_dir}/cases")
    vacc.select(*VACCINATION_COLUMNS).write.options(**verbatim).csv(f"{scratch_dir}/vacc")
    from_csv = P.cohort_impact_of(
        read_cases(spark, f"{scratch_dir}/cases"), read_vaccinations(spark, f"{scratch_dir}/vacc")
    )
    stored = P.impact(spark, sf001)
    assert from_csv.exceptAll(stored).count() == 0 and stored.exceptAll(from_csv).count() == 0
    one = P.cohort_impact_of(cases, vacc, counties=["O'BERBRIMONT"]).collect()
    assert one and {r.county for r in one} == {"O'BERBRIMONT"}


def test_shared_folder_is_required(spark):
    from cohortlens.sources.storage import shared_root

    assert shared_root(spark)
