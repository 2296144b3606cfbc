"""Reference SQL (DuckDB dialect) of the panel and impact jobs, over views named as the tables.

The tests run these statements with DuckDB on the same stored tables and compare
them with the Spark jobs; they state the results independently of Spark.
"""

# Common table expressions: parsed case counts, month-end snapshots and the panel.
PANEL_CTES = r"""
WITH ca AS (
  SELECT res_county AS county,
         CASE WHEN regexp_matches(case_month, '^([0-9]+)-([0-9]+)(-|$)')
               AND try_cast(regexp_extract(case_month, '^([0-9]+)-([0-9]+)(-|$)', 2) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(try_cast(regexp_extract(case_month, '^([0-9]+)-([0-9]+)(-|$)', 1) AS INTEGER),
                             try_cast(regexp_extract(case_month, '^([0-9]+)-([0-9]+)(-|$)', 2) AS INTEGER), 1)
         END AS month,
         age_group, race
  FROM case_reports WHERE res_state = 'CA'),
case_counts AS (
  SELECT dimension, county, month, cohort, count(*)::BIGINT AS cases FROM (
    SELECT 'age_group' AS dimension, county, month, age_group AS cohort FROM ca
    UNION ALL SELECT 'race', county, month, race FROM ca)
  GROUP BY ALL),
vdated AS (
  SELECT *, CASE WHEN regexp_matches(administered_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN try_strptime(administered_date, '%Y-%m-%d')::DATE END AS d
  FROM vaccination_feed
  WHERE demographic_category IN ('Age Group', 'Race/Ethnicity')),
snapshots AS (
  SELECT CASE demographic_category WHEN 'Age Group' THEN 'age_group' ELSE 'race' END AS dimension,
         county,
         CASE WHEN regexp_matches(administered_month, '^([0-9]+)-([0-9]+)(-|$)')
               AND try_cast(regexp_extract(administered_month, '^([0-9]+)-([0-9]+)(-|$)', 2) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(try_cast(regexp_extract(administered_month, '^([0-9]+)-([0-9]+)(-|$)', 1) AS INTEGER),
                             try_cast(regexp_extract(administered_month, '^([0-9]+)-([0-9]+)(-|$)', 2) AS INTEGER), 1)
         END AS month,
         demographic_value AS cohort,
         d AS date,
         CASE WHEN regexp_matches(trim(cumulative_fully_vaccinated), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
               AND isfinite(try_cast(trim(cumulative_fully_vaccinated) AS DOUBLE))
              THEN try_cast(trim(cumulative_fully_vaccinated) AS DOUBLE) END AS vaccinated
  FROM vdated
  WHERE d IS NOT NULL AND d = last_day(d) AND d BETWEEN DATE '{start}' AND DATE '{end}'),
panel AS (
  SELECT c.dimension, c.county, c.month, c.cohort, c.cases, s.vaccinated
  FROM case_counts c JOIN snapshots s
    ON c.dimension = s.dimension AND c.county = s.county AND c.month = s.month AND c.cohort = s.cohort)
"""


def _panel_ctes(start: str = "2020-07-31", end: str = "2021-12-31") -> str:
    return PANEL_CTES.replace("{start}", start).replace("{end}", end)


# Impact coefficients from an ordered x series; {x} is the x expression, {order} the running order.
_IMPACT_TAIL = r"""
, kept AS (SELECT * FROM panel WHERE vaccinated IS NOT NULL),
groups AS (SELECT DISTINCT dimension, county{extra_key} FROM panel),
xy AS (
  SELECT dimension, county{extra_key}, ({x})::DOUBLE AS x, vaccinated AS y FROM kept),
rk AS (
  SELECT *,
    rank() OVER (PARTITION BY dimension, county{extra_key} ORDER BY x)
      + (count(*) OVER (PARTITION BY dimension, county{extra_key} ORDER BY x RANGE BETWEEN CURRENT ROW AND CURRENT ROW) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY dimension, county{extra_key} ORDER BY y)
      + (count(*) OVER (PARTITION BY dimension, county{extra_key} ORDER BY y RANGE BETWEEN CURRENT ROW AND CURRENT ROW) - 1) / 2.0 AS ry
  FROM xy)
SELECT dimension, county{extra_key}, count(y)::BIGINT AS n,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN greatest(-1.0, least(1.0, corr(x, y))) END AS pearson,
  CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS spearman
FROM groups LEFT JOIN rk USING (dimension, county{extra_key}) GROUP BY ALL
"""

_RUNNING = (
    "sum(cases) OVER (PARTITION BY dimension, county{extra_key} ORDER BY {order} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


def impact_sql(
    order: str = "month DESC, cohort ASC, vaccinated ASC",
    running: bool = True,
    per_cohort: bool = False,
    start: str = "2020-07-31",
    end: str = "2021-12-31",
) -> str:
    extra = ", cohort" if per_cohort else ""
    x = _RUNNING.replace("{order}", order) if running else "cases"
    return (
        _panel_ctes(start, end)
        + _IMPACT_TAIL.replace("{x}", x).replace("{extra_key}", extra)
    )


# Case counts, snapshots and panel tables.
CASE_COUNTS_SQL = _panel_ctes() + "SELECT * FROM case_counts"
SNAPSHOTS_SQL = _panel_ctes() + "SELECT * FROM snapshots"
PANEL_SQL = _panel_ctes() + "SELECT * FROM panel"

# The impact table of both dimensions, and its variants.
IMPACT_SQL = impact_sql()
IMPACT_OLDEST_FIRST_SQL = impact_sql(order="month ASC, cohort ASC, vaccinated ASC")
IMPACT_MONTHLY_CASES_SQL = impact_sql(running=False)
IMPACT_PER_COHORT_SQL = impact_sql(order="month DESC, vaccinated ASC", per_cohort=True)
IMPACT_FIRST_HALF_2021_SQL = impact_sql(start="2021-01-31", end="2021-06-30")
AGE_IMPACT_SQL = (
    "SELECT county, n, pearson, spearman FROM (" + IMPACT_SQL + ") WHERE dimension = 'age_group'"
)
RACE_IMPACT_SQL = (
    "SELECT county, n, pearson, spearman FROM (" + IMPACT_SQL + ") WHERE dimension = 'race'"
)

IMPACT_REPORT_SQL = (
    "WITH imp AS (" + IMPACT_SQL + "), long AS ("
    " SELECT 'pearson' AS method, dimension, county, pearson AS v FROM imp"
    " UNION ALL SELECT 'spearman', dimension, county, spearman FROM imp)"
    " SELECT method, county,"
    " max(v) FILTER (WHERE dimension = 'age_group') AS age_group,"
    " max(v) FILTER (WHERE dimension = 'race') AS race"
    " FROM long GROUP BY method, county"
)

RUNNING_CASE_TOTALS_SQL = _panel_ctes() + r"""
SELECT dimension, county, month, cohort, cases, vaccinated,
  row_number() OVER w AS position,
  (sum(cases) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_cases
FROM panel WHERE vaccinated IS NOT NULL
WINDOW w AS (PARTITION BY dimension, county ORDER BY month DESC, cohort ASC, vaccinated ASC)
"""

DISTINCT_COUNTIES_SQL = "SELECT DISTINCT county FROM vaccination_feed"

DISTINCT_COHORTS_SQL = _panel_ctes() + (
    "SELECT dimension, county, cohort, count(*)::BIGINT AS rows FROM panel GROUP BY ALL"
)

COUNTIES_WITHOUT_IMPACT_SQL = (
    "WITH imp AS (" + IMPACT_SQL + ")"
    " SELECT d.dimension, c.county FROM (SELECT DISTINCT county FROM vaccination_feed) c"
    " CROSS JOIN (VALUES ('age_group'), ('race')) d(dimension)"
    " WHERE NOT EXISTS (SELECT 1 FROM imp WHERE imp.dimension = d.dimension AND imp.county = c.county)"
)

DESCRIBE_RACE_INPUTS_SQL = _panel_ctes() + r"""
, vals AS (
  SELECT 'snapshots' AS source, county, 'vaccinated' AS "column", vaccinated AS v FROM snapshots WHERE dimension = 'race'
  UNION ALL SELECT 'panel', county, 'cases', cases::DOUBLE FROM panel WHERE dimension = 'race'
  UNION ALL SELECT 'panel', county, 'vaccinated', vaccinated FROM panel WHERE dimension = 'race')
SELECT source, county, "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM vals GROUP BY ALL
"""

REGRESSION_SQL = _panel_ctes() + r"""
SELECT dimension, county, count(*)::BIGINT AS n,
  CASE WHEN var_pop(vaccinated) > 0 THEN regr_slope(cases::DOUBLE, vaccinated) END AS slope,
  CASE WHEN var_pop(vaccinated) > 0 THEN regr_intercept(cases::DOUBLE, vaccinated) END AS intercept,
  CASE WHEN var_pop(vaccinated) > 0 AND var_pop(cases::DOUBLE) > 0 THEN least(1.0, power(corr(cases::DOUBLE, vaccinated), 2)) END AS r2
FROM panel WHERE vaccinated IS NOT NULL GROUP BY ALL
"""
