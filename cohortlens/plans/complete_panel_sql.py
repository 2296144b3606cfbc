"""Reference SQL (DuckDB dialect) of the complete analysis table and the jobs on filled or converted counts."""

from cohortlens.plans.preprocess_sql import _date, _decimal, _month

_LABELS = "lab AS (SELECT DISTINCT dimension, source, raw_label, cohort FROM cohort_labels)"

_REPORTS = f"""
ca AS (
  SELECT upper(trim(res_county)) AS county, {_month('case_month')} AS month,
         CASE WHEN regexp_matches(trim(age_group), '^[0-9]+$') THEN CASE
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 65 THEN '65+'
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 50 THEN '50-64'
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 18 THEN '18-49'
              ELSE '0-17' END ELSE trim(age_group) END AS age_group,
         trim(race) AS race, coalesce(lower(trim(ethnicity)) = 'hispanic/latino', false) AS latino,
         coalesce(hospital_yn = 'Yes', false)::INT AS hospitalised, coalesce(death_yn = 'Yes', false)::INT AS died
  FROM case_reports WHERE res_state = 'CA'),
labelled AS (
  SELECT 'age_group' AS dimension, age_group AS label, * FROM ca UNION ALL SELECT 'race', race, * FROM ca),
reports AS (
  SELECT r.*, coalesce(l.cohort, r.label) AS cohort FROM labelled r
  LEFT JOIN lab l ON l.source = 'cases' AND l.dimension = r.dimension AND l.raw_label = r.label)
"""

_KNOWN = f"""
feed AS (
  SELECT CASE lower(demographic_category) WHEN 'age group' THEN 'age_group' WHEN 'race/ethnicity' THEN 'race' END AS dimension,
         upper(trim(county)) AS county, trim(demographic_value) AS label, {_date('administered_date')} AS date, received_at,
         {_decimal('cumulative_fully_vaccinated')} AS vaccinated,
         CASE WHEN regexp_matches(trim(est_population), '^[0-9]+$') THEN try_cast(trim(est_population) AS BIGINT) END AS population
  FROM vaccination_feed),
coded AS (
  SELECT f.*, coalesce(l.cohort, f.label) AS cohort FROM feed f
  LEFT JOIN lab l ON l.source = 'vaccinations' AND l.dimension = f.dimension AND l.raw_label = f.label),
months AS (SELECT unnest(generate_series(DATE '2020-07-01', DATE '2021-12-01', INTERVAL 1 MONTH))::DATE AS month),
labels AS (
  SELECT DISTINCT dimension, county, cohort, label FROM coded
  WHERE dimension IS NOT NULL AND county <> '' AND cohort <> ''),
last_known AS (
  SELECT * FROM (
    SELECT s.dimension, s.county, s.cohort, s.label, m.month, c.vaccinated, c.population,
      row_number() OVER (PARTITION BY s.dimension, s.county, s.label, m.month
        ORDER BY c.date DESC NULLS LAST, c.received_at DESC, c.vaccinated DESC, c.population DESC NULLS LAST) AS place
    FROM labels s CROSS JOIN months m LEFT JOIN coded c
      ON c.dimension = s.dimension AND c.county = s.county AND c.label = s.label
      AND c.date <= last_day(m.month) AND c.vaccinated IS NOT NULL)
  WHERE place = 1),
known AS (
  SELECT dimension, county, cohort, month,
    CASE WHEN count(*) = count(population) THEN sum(population)::BIGINT END AS population,
    CASE WHEN count(*) = count(vaccinated) THEN sum(vaccinated) END AS vaccinated
  FROM last_known GROUP BY ALL)
"""


def _panel(cohort: str) -> str:
    return f"""
WITH {_LABELS}, {_REPORTS}, {_KNOWN},
outcomes AS (
  SELECT dimension, county, month, {cohort} AS cohort, count(*)::BIGINT AS cases,
    sum(hospitalised)::BIGINT AS hospitalised, sum(died)::BIGINT AS deaths
  FROM reports GROUP BY ALL),
panel AS (
  SELECT k.dimension, k.county, k.cohort, k.month, coalesce(o.cases, 0) AS cases,
    coalesce(o.hospitalised, 0) AS hospitalised, coalesce(o.deaths, 0) AS deaths, k.population, k.vaccinated
  FROM known k LEFT JOIN outcomes o
    ON o.dimension = k.dimension AND o.county = k.county AND o.cohort = k.cohort AND o.month = k.month)
"""


COMPLETE_PANEL_SQL = _panel("cohort") + "SELECT * FROM panel"
RACE_ETHNICITY_PANEL_SQL = (
    _panel("CASE WHEN latino THEN 'Latino' ELSE cohort END") + "SELECT * EXCLUDE (dimension) FROM panel WHERE dimension = 'race'"
)

AGE_BANDS_SQL = _panel("cohort") + """
, shares(cohort, band, share) AS (VALUES
  ('0-17', '0-19', 1.0::DOUBLE), ('18-49', '0-19', 2 / 32), ('18-49', '20-44', 25 / 32), ('18-49', '45-64', 5 / 32),
  ('50-64', '45-64', 1.0), ('65+', '65+', 1.0)),
parts AS (
  SELECT county, month, coalesce(s.band, p.cohort) AS band, coalesce(s.share, 1) AS share, cases, hospitalised, deaths, population, vaccinated
  FROM panel p LEFT JOIN shares s USING (cohort) WHERE dimension = 'age_group')
SELECT county, month, band, sum(share * cases) AS cases, sum(share * hospitalised) AS hospitalised, sum(share * deaths) AS deaths,
  CASE WHEN count(*) = count(population) THEN sum(share * population) END AS population,
  CASE WHEN count(*) = count(vaccinated) THEN sum(share * vaccinated) END AS vaccinated
FROM parts GROUP BY ALL
"""

FILLED_CASE_COUNTS_SQL = f"""
WITH {_LABELS}, {_REPORTS},
marked AS (
  SELECT dimension, county, month, cohort,
    cohort IS NULL OR regexp_full_match(cohort, '\\s*(unknown|missing)?\\s*', 'i') AS open
  FROM reports),
counts AS (
  SELECT dimension, county, month, CASE WHEN open THEN 'Unknown' ELSE cohort END AS cohort, open, count(*)::BIGINT AS reported
  FROM marked GROUP BY ALL),
totals AS (
  SELECT *, coalesce(sum(reported) FILTER (open) OVER same, 0) AS unknown, sum(reported) FILTER (NOT open) OVER same AS known
  FROM counts WINDOW same AS (PARTITION BY dimension, county, month))
SELECT dimension, county, month, cohort, reported,
  CASE WHEN open THEN 0::DOUBLE ELSE reported * unknown / known::DOUBLE END AS imputed,
  reported + CASE WHEN open THEN 0::DOUBLE ELSE reported * unknown / known::DOUBLE END AS cases
FROM totals WHERE NOT open OR known IS NULL
"""

ESTIMATED_CASE_COUNTS_SQL = f"""
WITH ca AS (
  SELECT res_county AS county, {_month('case_month')} AS month, age_group, race,
    greatest(0, datediff('month', {_month('case_month')}, received_at::TIMESTAMP)) AS delay
  FROM case_reports WHERE res_state = 'CA' AND received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
inside AS (SELECT * FROM ca WHERE month BETWEEN DATE '2020-07-01' AND DATE '2021-12-01'),
steps AS (SELECT unnest(range(1, 18)) AS d),
factors AS (
  SELECT d, coalesce(count_if(delay <= d) / nullif(count_if(delay < d), 0)::DOUBLE, 1) AS factor
  FROM steps LEFT JOIN inside ON month + to_months(d::INT) <= DATE '2021-12-01' GROUP BY d),
completed AS (
  SELECT month, 1 / coalesce(product(factor), 1) AS completeness
  FROM (SELECT DISTINCT month FROM inside) LEFT JOIN factors ON month + to_months(d::INT) > DATE '2021-12-01' GROUP BY month),
long AS (
  SELECT 'age_group' AS dimension, county, month, age_group AS cohort FROM inside
  UNION ALL SELECT 'race', county, month, race FROM inside)
SELECT dimension, county, month, cohort, count(*)::BIGINT AS reported, completeness, count(*) / completeness AS estimate
FROM long JOIN completed USING (month) GROUP BY dimension, county, month, cohort, completeness
"""
