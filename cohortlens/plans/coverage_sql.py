"""Reference SQL (DuckDB dialect) of the coverage and case-rate jobs."""

from cohortlens.plans.audits_sql import _latest
from cohortlens.plans.impact_sql import _panel_ctes
from cohortlens.plans.preprocess_sql import _date, _decimal, _month

_LATEST_MONTH_ENDS = _latest(
    "WHERE demographic_category IN ('Age Group', 'Race/Ethnicity')"
    f" AND ({_date('administered_date')}) IS NOT NULL"
    f" AND ({_date('administered_date')}) = last_day({_date('administered_date')})"
    f" AND ({_date('administered_date')}) BETWEEN DATE '2020-07-31' AND DATE '2021-12-31'"
)

_COVERAGE = f"""
SELECT CASE demographic_category WHEN 'Age Group' THEN 'age_group' ELSE 'race' END AS dimension,
       county, demographic_value AS cohort, {_month('administered_month')} AS month,
       {_date('administered_date')} AS date,
       {_decimal('cumulative_fully_vaccinated')} AS vaccinated,
       CASE WHEN regexp_matches(trim(est_population), '^[0-9]+$') THEN try_cast(trim(est_population) AS BIGINT) END AS population
FROM ({_LATEST_MONTH_ENDS})
"""

VACCINATION_COVERAGE_SQL = (
    "SELECT *, CASE WHEN population > 0 THEN vaccinated / population END AS coverage FROM (" + _COVERAGE + ")"
)

CASE_RATES_SQL = _panel_ctes() + f"""
, cov AS ({_COVERAGE}),
pop AS (SELECT dimension, county, month, cohort, arg_max(population, date) AS population
        FROM cov WHERE month IS NOT NULL GROUP BY ALL)
SELECT c.dimension, c.county, c.month, c.cohort, c.cases, p.population,
       CASE WHEN p.population > 0 THEN c.cases * 100000.0 / p.population END AS cases_per_100k
FROM case_counts c JOIN pop p
  ON c.dimension = p.dimension AND c.county = p.county AND c.month = p.month AND c.cohort = p.cohort
"""
