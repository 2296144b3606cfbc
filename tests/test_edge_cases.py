"""Edge cases of the cohort panel, built as raw feed rows from a six-row golden panel.

All rows here are invented for the tests: one county, two age cohorts, three months.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.panel import build_panel, case_counts, cohort_panel, distinct_counties
from cohortlens.operators.series import monthly_points
from cohortlens.operators.stats import cohort_impact
from cohortlens.plans.conformed import conformed_case_counts, conformed_snapshots
from cohortlens.schemas import CASE_REPORTS_SCHEMA, COHORT_LABELS_SCHEMA, VACCINATION_FEED_SCHEMA

# (month, cohort, cases, cumulative vaccinated) of the golden panel.
GOLDEN = [
    ("2021-03", "0-17", 1, 30),
    ("2021-03", "18-49", 2, 400),
    ("2021-02", "0-17", 3, 10),
    ("2021-02", "18-49", 5, 250),
    ("2021-01", "0-17", 4, 10),
    ("2021-01", "18-49", 8, 100),
]
MONTH_END = {"2021-01": "2021-01-31", "2021-02": "2021-02-28", "2021-03": "2021-03-31"}
ARRIVAL = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def case_row(month, county="ALAMEDA", age="0-17", state="CA", race="White"):
    row = {c.name: None for c in CASE_REPORTS_SCHEMA.fields}
    row.update(case_month=month, res_state=state, res_county=county, age_group=age, race=race,
               current_status="Laboratory-confirmed case", source_file="f.csv", received_at=ARRIVAL)
    return row


def vacc_row(date, value, county="ALAMEDA", cohort="0-17", category="Age Group", month=None):
    row = {c.name: None for c in VACCINATION_FEED_SCHEMA.fields}
    row.update(county=county, county_type="County", demographic_category=category, demographic_value=cohort,
               est_population="1000", est_age_12plus_pop="900", est_age_5plus_pop="950",
               administered_date=date, administered_month=month or date[:7],
               cumulative_fully_vaccinated=value, received_at=ARRIVAL)
    return row


def golden_rows():
    cases, vacc = [], []
    for month, cohort, n, v in GOLDEN:
        cases += [case_row(month, age=cohort) for _ in range(n)]
        vacc.append(vacc_row(MONTH_END[month], str(v), cohort=cohort))
    return cases, vacc


def frames(spark, cases, vacc):
    c = spark.createDataFrame([tuple(r[f.name] for f in CASE_REPORTS_SCHEMA.fields) for r in cases], CASE_REPORTS_SCHEMA)
    v = spark.createDataFrame([tuple(r[f.name] for f in VACCINATION_FEED_SCHEMA.fields) for r in vacc], VACCINATION_FEED_SCHEMA)
    return c, v


def age_impact(spark, cases, vacc):
    c, v = frames(spark, cases, vacc)
    rows = cohort_impact(build_panel(c, v)).where("dimension = 'age_group'").collect()
    return {r.county: (r.n, round(r.pearson, 6) if r.pearson is not None else None,
                       round(r.spearman, 6) if r.spearman is not None else None) for r in rows}


GOLDEN_RESULT = {"ALAMEDA": (6, -0.2093, -0.144943)}


def test_golden_from_raw_rows(spark):
    assert age_impact(spark, *golden_rows()) == GOLDEN_RESULT


def test_other_states_categories_and_days_are_ignored(spark):
    cases, vacc = golden_rows()
    cases.append(case_row("2021-02", state="NV"))
    vacc.append(vacc_row("2021-02-28", "99999", category="Race/Ethnicity"))
    vacc.append(vacc_row("2021-02-15", "99999"))
    vacc += [vacc_row("2020-06-30", "1"), vacc_row("2022-01-31", "2")]
    cases += [case_row("2020-06"), case_row("2022-01")]
    assert age_impact(spark, cases, vacc) == GOLDEN_RESULT


def test_month_end_is_an_exact_day(spark):
    cases, vacc = golden_rows()
    vacc = [vacc_row("2021-02-27", r["cumulative_fully_vaccinated"], cohort=r["demographic_value"])
            if r["administered_date"] == "2021-02-28" and r["demographic_value"] == "0-17" else r for r in vacc]
    assert age_impact(spark, cases, vacc)["ALAMEDA"][0] == 5


def test_null_keys_are_counted_but_never_joined(spark):
    cases, vacc = golden_rows()
    extra = [case_row(None), case_row("2021-01", county=None), case_row("2021-01", age=None)]
    c, v = frames(spark, cases + extra, vacc)
    counts = case_counts(c).where("dimension = 'age_group'")
    assert counts.agg(F.sum("cases")).first()[0] == 23 + 3
    assert age_impact(spark, cases + extra, vacc) == GOLDEN_RESULT


def test_duplicate_snapshots_fan_out_and_points_keep_greatest(spark):
    cases, vacc = golden_rows()
    vacc.append(vacc_row("2021-01-31", "7", cohort="0-17"))
    c, v = frames(spark, cases, vacc)
    panel = build_panel(c, v).where("dimension = 'age_group'")
    assert panel.count() == 7
    jan = monthly_points(panel).where("cohort = '0-17' AND month = DATE'2021-01-01'").first()
    assert jan.vaccinated == 10.0 and jan.cases == 4


def test_bad_measures_become_null_and_leave_the_statistics(spark):
    cases, vacc = golden_rows()
    vacc.append(vacc_row("2021-01-31", "NA", cohort="0-17"))
    vacc.append(vacc_row("2021-02-28", "", cohort="0-17"))
    c, v = frames(spark, cases, vacc)
    assert build_panel(c, v).where("vaccinated IS NULL AND dimension = 'age_group'").count() == 2
    assert age_impact(spark, cases, vacc) == GOLDEN_RESULT


def test_undefined_groups_and_counties_without_cases(spark):
    cases, vacc = golden_rows()
    vacc.append(vacc_row("2021-01-31", "5", county="NOWHERE"))
    cases.append(case_row("2021-01", county="ONE ROW"))
    vacc.append(vacc_row("2021-01-31", "5", county="ONE ROW"))
    got = age_impact(spark, cases, vacc)
    assert got["ONE ROW"] == (1, None, None)
    assert "NOWHERE" not in got
    _, v = frames(spark, cases, vacc)
    assert "NOWHERE" in {r.county for r in distinct_counties(v).collect()}


def test_dirty_inputs_clean_up_to_the_golden_panel(spark):
    cases, vacc = golden_rows()
    dirty_cases = []
    for i, r in enumerate(cases):
        r = dict(r)
        if i % 3 == 0:
            r["res_county"] = " Alameda "
        if r["age_group"] == "18-49" and i % 2 == 0:
            r["age_group"] = "18 to 49 years"
        if r["age_group"] == "0-17" and i % 2 == 1:
            r["age_group"] = " 7"
        dirty_cases.append(r)
    dirty_vacc = []
    for r in vacc:
        r = dict(r)
        r["demographic_category"] = "age group"
        r["demographic_value"] = f" {r['demographic_value']} "
        r["county"] = "alameda"
        dirty_vacc.append(r)
    # The 0-17 cohort published as two sub-bands that recode to one cohort and are summed per day.
    split = []
    for r in dirty_vacc:
        if r["demographic_value"].strip() == "0-17":
            total = int(r["cumulative_fully_vaccinated"])
            a = dict(r, demographic_value="5-11", cumulative_fully_vaccinated=str(total - 3))
            b = dict(r, demographic_value="12-17", cumulative_fully_vaccinated="3")
            split += [a, b]
        else:
            split.append(r)
    labels = spark.createDataFrame(
        [("age_group", "cases", "18 to 49 years", "18-49"),
         ("age_group", "vaccinations", "5-11", "0-17"),
         ("age_group", "vaccinations", "12-17", "0-17")],
        COHORT_LABELS_SCHEMA,
    )
    c, v = frames(spark, dirty_cases, split)
    raw = cohort_impact(build_panel(c, v)).where("dimension = 'age_group'").collect()
    assert not raw or raw[0].n < 6
    panel = cohort_panel(conformed_case_counts(c, labels), conformed_snapshots(v, labels))
    r = cohort_impact(panel).where("dimension = 'age_group'").first()
    assert (r.county, r.n, round(r.pearson, 6), round(r.spearman, 6)) == ("ALAMEDA", 6, -0.2093, -0.144943)


@pytest.mark.parametrize("county", ["O'BRIEN", "X_Y"])
def test_awkward_county_names(spark, county):
    cases, vacc = golden_rows()
    cases = [dict(r, res_county=county) for r in cases]
    vacc = [dict(r, county=county) for r in vacc]
    assert age_impact(spark, cases, vacc) == {county: GOLDEN_RESULT["ALAMEDA"]}


def test_groups_without_a_measure_keep_a_row(spark):
    from cohortlens.operators.stats import cohort_impact, spearman

    # Invented counties: one never published a count, the other missed a month.
    panel = spark.createDataFrame(
        [
            ("race", "SILENT", "2021-01-01", "A", 3, None),
            ("race", "SILENT", "2021-02-01", "A", 4, None),
            ("race", "LOUD", "2021-03-01", "A", 1, 30.0),
            ("race", "LOUD", "2021-02-01", "A", 100, None),
            ("race", "LOUD", "2021-01-01", "A", 2, 10.0),
        ],
        "dimension string, county string, month string, cohort string, cases long, vaccinated double",
    )
    rounded = lambda v: None if v is None else round(v, 9)
    got = {r.county: (r.n, rounded(r.pearson), rounded(r.spearman)) for r in cohort_impact(panel).collect()}
    assert got == {"SILENT": (0, None, None), "LOUD": (2, -1.0, -1.0)}
    ranks = {r.county: (r.n, rounded(r.spearman)) for r in spearman(panel, "cases", "vaccinated", ["county"]).collect()}
    assert ranks == {"SILENT": (0, None), "LOUD": (2, -1.0)}


def test_doubled_quotes_in_csv_files(spark, scratch_dir):
    from pyspark.sql import types as T

    from cohortlens.sources.csv_files import read_csv_drop_malformed

    spark.createDataFrame([('"he said ""hi""",2,3',), ('"a "", b",2,3',), ("short,1",)], "value string").write.text(f"{scratch_dir}/csv")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    got = {r.a for r in read_csv_drop_malformed(spark, f"{scratch_dir}/csv", schema).collect()}
    assert got == {'he said "hi"', 'a ", b'}


def test_months_with_many_leading_zeros(spark):
    from cohortlens.functions.parse import parse_month

    row = spark.createDataFrame([("2021-0000000003",)], "m string").select(parse_month("m").cast("string")).first()
    assert row[0] == "2021-03-01"
