"""Reference SQL (DuckDB dialect) of the chart jobs, over views named as the tables."""

from cohortlens.plans.impact_sql import _panel_ctes

# Chart points: one per (dimension, county, cohort, month) of the panel.
POINTS_CTES = _panel_ctes() + r"""
, points AS (
  SELECT dimension, county, cohort, month,
         strftime(month, '%b-%Y') AS month_label,
         county || '_' || cohort AS series_key,
         max(cases)::BIGINT AS cases, max(vaccinated) AS vaccinated
  FROM panel GROUP BY dimension, county, cohort, month)
"""

LINE_CHART_POINTS_SQL = POINTS_CTES + "SELECT * FROM points"

SERIES_LISTS_SQL = POINTS_CTES + r"""
SELECT dimension, county, cohort, first(series_key) AS series_key,
       list({'month': month, 'cases': cases, 'vaccinated': vaccinated} ORDER BY month) AS points
FROM points GROUP BY dimension, county, cohort
"""

_MONTHS = [f"m{y}_{m:02d}" for y, m in [(2020, m) for m in range(7, 13)] + [(2021, m) for m in range(1, 13)]]

COHORT_MATRIX_SQL = POINTS_CTES + r"""
, long AS (
  SELECT dimension, county, cohort, 'cases' AS measure, month, cases::DOUBLE AS v FROM points
  UNION ALL SELECT dimension, county, cohort, 'vaccinated', month, vaccinated FROM points)
SELECT dimension, county, cohort, measure, """ + ", ".join(
    f"max(v) FILTER (WHERE strftime(month, 'm%Y_%m') = '{k}') AS {k}" for k in _MONTHS
) + " FROM long GROUP BY ALL"

PANEL_STACK_SEGMENTS_SQL = POINTS_CTES + r"""
, long AS (
  SELECT dimension, county, month, 'cases' AS measure, cohort, cases::DOUBLE AS value FROM points
  UNION ALL SELECT dimension, county, month, 'vaccinated', cohort, vaccinated FROM points)
SELECT dimension, county, month, measure, cohort, value,
  coalesce(sum(value) OVER (PARTITION BY dimension, county, month, measure ORDER BY cohort
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower,
  coalesce(sum(value) OVER (PARTITION BY dimension, county, month, measure ORDER BY cohort
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + coalesce(value, 0) AS upper,
  coalesce(sum(value) OVER (PARTITION BY dimension, county, month, measure), 0) AS stack_total
FROM long
"""

PREVIEW_ROWS_SQL = _panel_ctes() + r"""
SELECT dimension, left(county, 100) AS county, rank::INTEGER AS rank, month, left(cohort, 100) AS cohort, cases, vaccinated
FROM (SELECT *, row_number() OVER (PARTITION BY dimension, county
        ORDER BY month DESC, cohort ASC, vaccinated ASC NULLS FIRST) AS rank FROM panel)
WHERE rank <= 20
"""

PANEL_IN_MONTH_ORDER_SQL = _panel_ctes() + r"""
SELECT *, row_number() OVER (ORDER BY month DESC, dimension, county, cohort, vaccinated ASC NULLS FIRST) AS position
FROM panel
"""

CUBE_CELLS_CTES = r"""
WITH l1 AS (SELECT cube_id, unnest(map_keys(cube)) AS measure, unnest(map_values(cube)) AS months FROM chart_cubes),
l2 AS (SELECT cube_id, measure, unnest(map_keys(months)) AS month, unnest(map_values(months)) AS cohorts FROM l1),
cells AS (
  SELECT cube_id, measure, month, unnest(map_keys(cohorts)) AS cohort, unnest(map_values(cohorts)) AS value_text FROM l2),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(trim(value_text), '^[0-9]+$') THEN try_cast(trim(value_text) AS BIGINT) END AS value
  FROM cells)
"""

FLATTEN_CUBES_SQL = CUBE_CELLS_CTES + "SELECT cube_id, measure, month, cohort, value_text, value FROM parsed"

STACKED_BAR_SQL = CUBE_CELLS_CTES + r"""
SELECT cube_id, measure, month, cohort, value,
  coalesce(sum(value) OVER w, 0)::BIGINT AS lower,
  (coalesce(sum(value) OVER w, 0) + coalesce(value, 0))::BIGINT AS upper,
  coalesce(sum(value) OVER (PARTITION BY cube_id, measure, month), 0)::BIGINT AS stack_total,
  measure || ' (' || cohort || ')' AS series_label
FROM parsed
WINDOW w AS (PARTITION BY cube_id, measure, month ORDER BY cohort ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CUBE_MONTH_MATRIX_SQL = CUBE_CELLS_CTES + r"""
SELECT cube_id, measure, cohort, map_from_entries(list({'k': month, 'v': value})) AS cells
FROM parsed GROUP BY ALL
"""
