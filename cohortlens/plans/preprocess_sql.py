"""Reference SQL (DuckDB dialect) of the preprocessing jobs, over views named as the tables."""

from cohortlens.operators.prepare import CODED_LABELS
from cohortlens.plans.preprocess import REQUIRED_CASE_FIELDS
from cohortlens.schemas import CASE_REPORTS_COLUMNS, VACCINATION_COUNTERS

_CASES = ", ".join(CASE_REPORTS_COLUMNS)
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _decimal(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), {_DECIMAL}) AND isfinite(try_cast(trim({col}) AS DOUBLE))"
        f" THEN try_cast(trim({col}) AS DOUBLE) END"
    )


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
        f" THEN try_strptime({col}, '%Y-%m-%d')::DATE END"
    )


def _month(col: str) -> str:
    rx = "'^([0-9]+)-([0-9]+)(-|$)'"
    return (
        f"CASE WHEN regexp_matches({col}, {rx})"
        f" AND try_cast(regexp_extract({col}, {rx}, 2) AS INTEGER) BETWEEN 1 AND 12"
        f" THEN make_date(try_cast(regexp_extract({col}, {rx}, 1) AS INTEGER),"
        f" try_cast(regexp_extract({col}, {rx}, 2) AS INTEGER), 1) END"
    )


FILTER_COUNTIES_SQL = (
    f"SELECT {_CASES} FROM case_reports WHERE res_county IN ('SAN VALMERO', 'O''BERBRIMONT')"
)

FILL_MISSING_LABELS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Missing') AS {c}" if c in CODED_LABELS else c for c in CASE_REPORTS_COLUMNS
) + " FROM case_reports"

FILL_RACE_BY_GROUP_MODE_SQL = r"""
WITH counts AS (
  SELECT res_county, case_month, race, count(*) AS n FROM case_reports WHERE race IS NOT NULL GROUP BY ALL),
modes AS (
  SELECT res_county, case_month, race AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY res_county, case_month ORDER BY n DESC, race ASC) AS rn FROM counts)
  WHERE rn = 1)
SELECT """ + ", ".join(
    "coalesce(c.race, m.mode) AS race" if c == "race" else f"c.{c}" for c in CASE_REPORTS_COLUMNS
) + r"""
FROM case_reports c LEFT JOIN modes m
  ON c.res_county IS NOT DISTINCT FROM m.res_county AND c.case_month IS NOT DISTINCT FROM m.case_month
"""

DROP_INCOMPLETE_CASES_SQL = f"SELECT {_CASES} FROM case_reports WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in REQUIRED_CASE_FIELDS
)

CONFORM_VACCINATION_SCHEMA_SQL = f"""
SELECT CASE WHEN upper(trim(county)) <> '' THEN upper(trim(county)) END AS county,
       trim(demographic_category) AS demographic_category,
       trim(demographic_value) AS demographic_value,
       {_date('administered_date')} AS administered_date,
       {_month('administered_month')} AS administered_month,
       CASE WHEN regexp_matches(trim(est_population), '^[0-9]+$') THEN try_cast(trim(est_population) AS BIGINT) END AS est_population,
       {_decimal('cumulative_fully_vaccinated')} AS cumulative_fully_vaccinated,
       {_decimal('cumulative_at_least_one_dose')} AS cumulative_at_least_one_dose,
       received_at
FROM vaccination_feed
"""

EXTRACT_MONTH_SQL = f"""
SELECT administered_date, administered_month,
       strftime({_date('administered_date')}, '%Y-%m') AS derived_month,
       coalesce(strftime({_date('administered_date')}, '%Y-%m') = administered_month, false) AS agrees
FROM vaccination_feed
"""

ENCODE_COHORT_LABELS_SQL = r"""
WITH lab AS (SELECT DISTINCT dimension, source, raw_label, cohort FROM cohort_labels WHERE source = 'cases')
SELECT """ + ", ".join(
    "coalesce(a.cohort, c.age_group) AS age_group"
    if c == "age_group"
    else "coalesce(r.cohort, c.race) AS race"
    if c == "race"
    else f"c.{c}"
    for c in CASE_REPORTS_COLUMNS
) + r"""
FROM case_reports c
LEFT JOIN lab a ON a.dimension = 'age_group' AND a.raw_label = c.age_group
LEFT JOIN lab r ON r.dimension = 'race' AND r.raw_label = c.race
"""

_BAND = (
    "CASE WHEN regexp_matches(trim(age_group), '^[0-9]+$') THEN CASE"
    " WHEN try_cast(trim(age_group) AS DOUBLE) >= 65 THEN '65+'"
    " WHEN try_cast(trim(age_group) AS DOUBLE) >= 50 THEN '50-64'"
    " WHEN try_cast(trim(age_group) AS DOUBLE) >= 18 THEN '18-49'"
    " ELSE '0-17' END ELSE age_group END"
)
BUCKET_AGES_SQL = "SELECT " + ", ".join(
    f"{_BAND} AS age_group" if c == "age_group" else c for c in CASE_REPORTS_COLUMNS
) + " FROM case_reports"

PARSE_VACCINATION_COUNTERS_SQL = (
    "SELECT county, demographic_category, demographic_value, administered_date, "
    + ", ".join(f"{_decimal(c)} AS {c}" for c in VACCINATION_COUNTERS)
    + " FROM vaccination_feed"
)
