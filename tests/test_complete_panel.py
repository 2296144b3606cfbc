"""The complete panel and what is built on it: reference SQL, laws and a dense least-squares solution."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.bands import band_shares
from cohortlens.operators.effects import within_effect
from cohortlens.operators.nowcast import completion_factors, with_estimates
from cohortlens.operators.unknowns import share_unknown
from cohortlens.plans import complete_panel as P
from cohortlens.plans import complete_panel_sql as SQL
from cohortlens.plans import estimates, matching, matching_sql
from cohortlens.schemas import VACCINATION_FEED_SCHEMA
from oracle import assert_same_rows, duck

JOBS = {
    "complete": (P.complete_cohort_panel, SQL.COMPLETE_PANEL_SQL),
    "race and ethnicity": (P.race_ethnicity_panel, SQL.RACE_ETHNICITY_PANEL_SQL),
    "age bands": (P.convert_age_bands, SQL.AGE_BANDS_SQL),
    "filled": (estimates.impute_missing_cohorts, SQL.FILLED_CASE_COUNTS_SQL),
    "estimated": (estimates.nowcast_case_counts, SQL.ESTIMATED_CASE_COUNTS_SQL),
    "name matches": (matching.suggest_name_matches, matching_sql.NAME_MATCHES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, data_root, folder, job):
    run, sql = JOBS[job]
    data = os.path.join(data_root, folder)
    assert_same_rows(run(spark, data), duck(data), sql, digits=7)


def feed(spark, rows):
    """Vaccination rows of (county, label, date, count, population, day received)."""
    named = [
        {"county": c, "demographic_category": "Age Group", "demographic_value": label, "administered_date": day,
         "cumulative_fully_vaccinated": count, "est_population": people, "received_at": pd.Timestamp(2021, 1, got).to_pydatetime()}
        for c, label, day, count, people, got in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in VACCINATION_FEED_SCHEMA) for r in named], VACCINATION_FEED_SCHEMA)


def test_last_known_rows_fill_the_calendar(spark):
    labels = F.broadcast(
        spark.createDataFrame(
            [("age_group", "vaccinations", "Under 5", "0-17"), ("age_group", "vaccinations", "5-17", "0-17")],
            "dimension string, source string, raw_label string, cohort string",
        )
    )
    rows = [
        (" alba", "Under 5 ", "2020-06-10", "1", "10", 1),  # before the calendar: known in its first month
        ("ALBA", "Under 5", "2020-09-10", "4", "10", 2),
        ("ALBA", "Under 5", "2020-09-10", "3", "11", 3),  # received later, so it counts
        ("ALBA", "Under 5", "2020-09-20", "NA", "12", 4),  # no number
        ("ALBA", "5-17", "2020-08-31", "5", "x", 1),  # no population
        ("ALBA", "65+", "2022-02-01", "9", "9", 1),  # after the calendar: the cohort exists without values
        ("", "65+", "2020-08-31", "9", "9", 1),
        (None, "65+", "2020-08-31", "9", "9", 1),
    ]
    table = P.known_vaccinations(feed(spark, rows + rows), labels)
    found = {(r.cohort, r.month.strftime("%y-%m")): (r.vaccinated, r.population) for r in table.collect()}
    assert len(found) == 36 and {c for c, _ in found} == {"0-17", "65+"}
    assert found["0-17", "20-07"] == (None, None)  # nothing known yet for the older label
    assert found["0-17", "20-08"] == (6.0, None)
    assert found["0-17", "20-09"] == found["0-17", "21-12"] == (8.0, None)
    assert found["65+", "21-12"] == (None, None)


def test_latino_reports_leave_their_race(spark, sf001):
    combined, plain = P.race_ethnicity_panel(spark, sf001), P.complete_cohort_panel(spark, sf001).where("dimension = 'race'")
    both = combined.join(plain.select("county", "cohort", "month", F.col("cases").alias("before")), ["county", "cohort", "month"])
    assert both.count() == combined.count() == plain.count()
    assert both.where("cohort <> 'Latino' AND cases > before").count() == 0


def test_effect_equals_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    rows = [
        (d, f"c{c}", f"k{k}", t, float(rng.integers(50, 5000)), rng.random() + 0.1 * t, rng.normal() * 30 + c + t, rng.normal())
        for d in ("a", "b") for c in range(5) for k in range(3) for t in range(7) if rng.random() < 0.85
    ]
    names = ["d", "county", "cohort", "t", "w", "x", "y", "z"]
    table = spark.createDataFrame(rows, "d string, county string, cohort string, t int, w double, x double, y double, z double")
    got = {(r.d, r.outcome): r for r in within_effect(table, ["d"], ["county", "cohort"], "t", ["county"], "w", "x", ["y", "z"]).collect()}
    frame = pd.DataFrame(rows, columns=names)
    for (d, outcome), r in got.items():
        part = frame[frame.d == d]
        constants = np.c_[pd.get_dummies(part.county + part.cohort), pd.get_dummies(part.t)].astype(float)
        root = np.sqrt(part.w.to_numpy())

        def rest(v, on):
            return v - on @ np.linalg.lstsq(on * root[:, None], v * root, rcond=None)[0]

        x, y = part.x.to_numpy(), part[outcome].to_numpy()
        everything = np.c_[x, constants]
        effect = np.linalg.lstsq(everything * root[:, None], y * root, rcond=None)[0][0]
        u, e = rest(x, constants), rest(y, everything)
        score = pd.Series(part.w.to_numpy() * u * e).groupby(part.county.to_numpy()).sum()
        assert r.n == len(part)
        assert r.effect == pytest.approx(effect, rel=1e-9)
        assert r.std_error == pytest.approx(np.sqrt((score**2).sum()) / (part.w * u * u).sum(), rel=1e-9)


def test_effect_without_anything_left_to_explain(spark):
    rows = [("a", "c", k, t, 1.0 + k, float(t) + k, float(t * k)) for k in range(3) for t in range(5)]
    rows += [("b", "c", k, t, 1.0, float(t * k), float(t * k)) for k in range(3) for t in range(5)]
    table = spark.createDataFrame(rows, "d string, county string, k int, t int, w double, x double, y double")
    got = {r.d: (r.n, r.effect, r.std_error) for r in within_effect(table, ["d"], ["county", "k"], "t", ["county"], "w", "x", ["y"]).collect()}
    assert got == {"a": (15, None, None), "b": (15, pytest.approx(1.0), None)}


def test_unknown_cases_keep_totals_and_proportions(spark):
    rows = [("x", "a", 30), ("x", "b", 10), ("x", None, 4), ("x", " UNKNOWN", 3), ("x", "", 1), ("y", "missing", 5), ("y", "\t", 2), (None, "a", 1)]
    got = sorted(map(tuple, share_unknown(spark.createDataFrame(rows, "g string, cohort string, cases long"), ["g"]).collect()), key=str)
    assert got == sorted([("x", "a", 30, 6.0, 36.0), ("x", "b", 10, 2.0, 12.0), ("y", "Unknown", 7, 0.0, 7.0), (None, "a", 1, 0.0, 1.0)], key=str)


def test_bands_must_cover_every_year_once():
    same = {"0-17": (0, 17), "18+": (18, None)}
    assert band_shares(same, same) == {"0-17": {"0-17": 1.0}, "18+": {"18+": 1.0}}
    assert band_shares({"0-9": (0, 9)}, {"a": (0, 3), "b": (4, None)}) == {"0-9": {"a": 0.4, "b": 0.6}}
    for source, target in [({"a": (0, None)}, {"b": (5, None)}), ({"a": (0, 9)}, {"b": (0, 5)})]:
        with pytest.raises(ValueError):
            band_shares(source, target)


def test_hidden_reports_are_estimated(spark):
    # A made-up feed: of each month's 100 reports, 60 arrive in the month, 30 one month and 10 two months later.
    rows = [("SPRING", f"2021-{m:02d}", a, n) for m in range(1, 7) for a, n in ((m, 60), (m + 1, 30), (m + 2, 10)) if a <= 6]
    delays = spark.createDataFrame([(f"{m}-01", a - int(m[-2:]), n) for _, m, a, n in rows], "m string, delay int, n long")
    delays = delays.select(F.col("m").cast("date").alias("month"), "delay", "n")
    last = pd.Timestamp(2021, 6, 1).date()
    factors = completion_factors(delays, last, 5)
    counts = delays.groupBy("month").agg(F.sum("n").alias("reported"))
    assert [round(r.estimate, 6) for r in with_estimates(counts, factors, last).collect()] == [100.0] * 6
