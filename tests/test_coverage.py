"""Coverage and case-rate jobs against independent SQL."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck

from cohortlens.plans import coverage as CV
from cohortlens.plans import coverage_sql as S


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_jobs_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duck(data)
    assert_same_rows(CV.vaccination_coverage(spark, data), con, S.VACCINATION_COVERAGE_SQL)
    assert_same_rows(CV.case_rates(spark, data), con, S.CASE_RATES_SQL)
