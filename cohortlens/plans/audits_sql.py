"""Reference SQL (DuckDB dialect) of the audit, versioning and conformed-impact jobs."""

from cohortlens.plans import impact_sql
from cohortlens.plans.preprocess_sql import _date, _decimal, _month
from cohortlens.schemas import CASE_REPORTS_COLUMNS, VACCINATION_FEED_COLUMNS

_CASES = ", ".join(CASE_REPORTS_COLUMNS)
_FEED = ", ".join(VACCINATION_FEED_COLUMNS)
_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000.0) AS INTEGER))"


def _profile_row(c: str) -> str:
    if c == "received_at":
        blanks, coded = "0", "0"
    else:
        blanks = f"count_if(regexp_full_match({c}, '[ \\t\\n\\r\\f\\x0B]*'))"
        coded = f"count_if({c} IN ('Missing', 'Unknown'))"
    return (
        f"SELECT '{c}' AS \"column\", count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls,"
        f" ({blanks})::BIGINT AS blanks, ({coded})::BIGINT AS coded FROM case_reports"
    )


NULL_PROFILE_SQL = " UNION ALL ".join(_profile_row(c) for c in CASE_REPORTS_COLUMNS)

CASE_QUALITY_BY_FILE_SQL = f"""
WITH d AS (SELECT {_CASES}, count(*) AS n FROM case_reports GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeated,
  sum(CASE WHEN res_state IS NULL OR res_state <> 'CA' THEN n ELSE 0 END)::BIGINT AS not_ca,
  sum(CASE WHEN res_county IS NULL THEN n ELSE 0 END)::BIGINT AS null_county,
  sum(CASE WHEN ({_month('case_month')}) IS NULL THEN n ELSE 0 END)::BIGINT AS bad_month,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY source_file
"""

REPEATED_CASE_ROWS_SQL = f"SELECT {_CASES}, count(*)::BIGINT AS copies FROM case_reports GROUP BY ALL HAVING count(*) > 1"

OUT_OF_STATE_NAMESAKES_SQL = r"""
WITH c AS (SELECT res_county AS county, res_state AS state, count(*)::BIGINT AS n FROM case_reports
           WHERE res_county IS NOT NULL AND res_state IS NOT NULL GROUP BY ALL)
SELECT o.county, o.state, ca.n AS ca_rows, o.n AS other_rows
FROM c o JOIN c ca ON ca.county = o.county AND ca.state = 'CA'
WHERE o.state <> 'CA'
"""

LATE_CASE_ARRIVALS_SQL = f"""
WITH m AS (SELECT res_county AS county, {_month('case_month')} AS month, received_at FROM case_reports),
d AS (SELECT county, month,
        CAST(floor((epoch_us(received_at) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay
      FROM m WHERE month IS NOT NULL)
SELECT county, month, count(*)::BIGINT AS rows, count_if(delay > 60)::BIGINT AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY ALL
"""

CASE_COUNT_REVISIONS_SQL = f"""
WITH w AS (
  SELECT res_county AS county, {_month('case_month')} AS month,
         CAST(date_trunc('week', {_DAY}) AS DATE) AS week
  FROM case_reports WHERE res_state = 'CA'),
c AS (SELECT county, month, week, count(*)::BIGINT AS new_rows FROM w WHERE month IS NOT NULL GROUP BY ALL)
SELECT county, month, week, new_rows,
  (sum(new_rows) OVER (PARTITION BY county, month ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS known_rows
FROM c
"""

MONTH_END_GAPS_SQL = f"""
WITH v AS (SELECT county, demographic_category, demographic_value, {_date('administered_date')} AS d FROM vaccination_feed),
series AS (SELECT DISTINCT county, demographic_category, demographic_value FROM v
           WHERE d BETWEEN DATE '2020-07-01' AND DATE '2021-12-31'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2020-07-01', DATE '2022-01-01', INTERVAL 1 MONTH) t(m))
SELECT s.county, s.demographic_category, s.demographic_value, m.month
FROM series s CROSS JOIN months m
WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.county IS NOT DISTINCT FROM s.county
    AND v.demographic_category IS NOT DISTINCT FROM s.demographic_category
    AND v.demographic_value IS NOT DISTINCT FROM s.demographic_value
    AND v.d = last_day(m.month))
"""

COUNTER_REGRESSIONS_SQL = f"""
WITH v AS (
  SELECT county, demographic_category, demographic_value, {_date('administered_date')} AS date, received_at,
         {_decimal('cumulative_fully_vaccinated')} AS value
  FROM vaccination_feed),
latest AS (
  SELECT county, demographic_category, demographic_value, date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY county, demographic_category, demographic_value, date
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM v WHERE date IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL),
l AS (
  SELECT *, lag(date) OVER w AS previous_date, lag(value) OVER w AS previous_value FROM latest
  WINDOW w AS (PARTITION BY county, demographic_category, demographic_value ORDER BY date))
SELECT county, demographic_category, demographic_value, date, value, previous_date, previous_value
FROM l WHERE value < previous_value
"""

SNAPSHOT_REVISIONS_SQL = r"""
SELECT county, demographic_category, demographic_value, administered_date, count(*)::BIGINT AS rows,
  (count(DISTINCT cumulative_fully_vaccinated) + max(CASE WHEN cumulative_fully_vaccinated IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM vaccination_feed GROUP BY ALL HAVING count(*) > 1
"""

LABEL_VOCABULARY_AUDIT_SQL = r"""
WITH labels AS (
  SELECT 'age_group' AS dimension, 'cases' AS source, age_group AS label FROM case_reports
  UNION ALL SELECT 'race', 'cases', race FROM case_reports
  UNION ALL SELECT CASE demographic_category WHEN 'Age Group' THEN 'age_group' ELSE 'race' END, 'vaccinations', demographic_value
    FROM vaccination_feed WHERE demographic_category IN ('Age Group', 'Race/Ethnicity')),
counted AS (SELECT dimension, source, label, count(*)::BIGINT AS rows FROM labels GROUP BY ALL),
lab AS (SELECT DISTINCT dimension, source, raw_label, cohort FROM cohort_labels),
mapped AS (
  SELECT c.*, l.cohort AS mapped_to, coalesce(l.cohort, c.label) AS conformed
  FROM counted c LEFT JOIN lab l ON l.dimension = c.dimension AND l.source = c.source AND l.raw_label = c.label)
SELECT m.dimension, m.source, m.label, m.rows, m.mapped_to, m.conformed,
  coalesce(m.conformed IS NOT NULL AND EXISTS (
    SELECT 1 FROM mapped o WHERE o.dimension = m.dimension AND o.source <> m.source AND o.conformed = m.conformed), false) AS matched
FROM mapped m
"""

_LATEST = r"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY county, demographic_category, demographic_value, administered_date
    ORDER BY received_at DESC, {desc_cols}) AS rn
  FROM vaccination_feed {where}) WHERE rn = 1
"""


def _latest(where: str = "") -> str:
    desc_cols = ", ".join(f"{c} DESC NULLS LAST" for c in VACCINATION_FEED_COLUMNS)
    return _LATEST.replace("{cols}", _FEED).replace("{desc_cols}", desc_cols).replace("{where}", where)


SNAPSHOT_UPSERT_SQL = _latest()
SNAPSHOTS_AS_OF_SQL = _latest("WHERE received_at <= TIMESTAMPTZ '2021-06-30 00:00:00+00'")

CONFORMED_IMPACT_SQL = f"""
WITH lab AS (SELECT DISTINCT dimension, source, raw_label, cohort FROM cohort_labels),
ca AS (
  SELECT upper(trim(res_county)) AS county,
         {_month('case_month')} AS month,
         CASE WHEN regexp_matches(trim(age_group), '^[0-9]+$') THEN CASE
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 65 THEN '65+'
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 50 THEN '50-64'
              WHEN try_cast(trim(age_group) AS DOUBLE) >= 18 THEN '18-49'
              ELSE '0-17' END ELSE trim(age_group) END AS age_group,
         trim(race) AS race
  FROM case_reports WHERE res_state = 'CA'),
cl AS (SELECT 'age_group' AS dimension, county, month, age_group AS label FROM ca
       UNION ALL SELECT 'race', county, month, race FROM ca),
case_counts AS (
  SELECT cl.dimension, county, month, coalesce(l.cohort, cl.label) AS cohort, count(*)::BIGINT AS cases
  FROM cl LEFT JOIN lab l ON l.source = 'cases' AND l.dimension = cl.dimension AND l.raw_label = cl.label
  GROUP BY ALL),
v AS (
  SELECT CASE lower(demographic_category) WHEN 'age group' THEN 'age_group' WHEN 'race/ethnicity' THEN 'race' END AS dimension,
         upper(trim(county)) AS county,
         demographic_value AS raw_value, trim(demographic_value) AS label,
         {_date('administered_date')} AS date, {_month('administered_month')} AS month,
         {_decimal('cumulative_fully_vaccinated')} AS vaccinated, received_at
  FROM vaccination_feed),
vk AS (
  SELECT v.*, coalesce(l.cohort, v.label) AS cohort FROM v
  LEFT JOIN lab l ON l.source = 'vaccinations' AND l.dimension = v.dimension AND l.raw_label = v.label
  WHERE v.dimension IS NOT NULL AND v.date IS NOT NULL AND v.date = last_day(v.date)
    AND v.date BETWEEN DATE '2020-07-31' AND DATE '2021-12-31'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dimension, county, cohort, date, raw_value
                                 ORDER BY received_at DESC, vaccinated DESC NULLS LAST, month DESC NULLS LAST) AS rn FROM vk)
  WHERE rn = 1),
snapshots AS (
  SELECT dimension, county, cohort, date, max(month) AS month,
         CASE WHEN count_if(vaccinated IS NULL) = 0 THEN sum(vaccinated) END AS vaccinated
  FROM latest GROUP BY dimension, county, cohort, date),
panel AS (
  SELECT c.dimension, c.county, c.month, c.cohort, c.cases, s.vaccinated
  FROM case_counts c JOIN snapshots s
    ON c.dimension = s.dimension AND c.county = s.county AND c.month = s.month AND c.cohort = s.cohort)
"""

# The conformed panel feeds the same impact tail as the main report.
CONFORMED_COHORT_IMPACT_SQL = CONFORMED_IMPACT_SQL + impact_sql._IMPACT_TAIL.replace(
    "{x}", impact_sql._RUNNING.replace("{order}", "month DESC, cohort ASC, vaccinated ASC")
).replace("{extra_key}", "")

DAILY_ARRIVAL_COUNTS_SQL = (
    f"SELECT {_DAY} AS day, res_county AS county, count(*)::BIGINT AS rows FROM case_reports GROUP BY ALL"
)

UNMATCHED_PANEL_KEYS_SQL = impact_sql._panel_ctes() + r"""
, snap_keys AS (SELECT dimension, county, month, cohort, count(*)::BIGINT AS rows FROM snapshots GROUP BY ALL)
SELECT 'cases' AS side, c.dimension, c.county, c.month, c.cohort, 1::BIGINT AS rows
FROM case_counts c
WHERE NOT EXISTS (SELECT 1 FROM snap_keys s WHERE s.dimension = c.dimension AND s.county = c.county
                  AND s.month = c.month AND s.cohort = c.cohort)
UNION ALL
SELECT 'snapshots', s.dimension, s.county, s.month, s.cohort, s.rows
FROM snap_keys s
WHERE NOT EXISTS (SELECT 1 FROM case_counts c WHERE s.dimension = c.dimension AND s.county = c.county
                  AND s.month = c.month AND s.cohort = c.cohort)
"""
