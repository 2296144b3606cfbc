"""Reference SQL (DuckDB dialect) of the name suggestions."""

from cohortlens.plans.audits_sql import LABEL_VOCABULARY_AUDIT_SQL

NAME_MATCHES_SQL = f"""
WITH vocabulary AS ({LABEL_VOCABULARY_AUDIT_SQL}),
written AS (
  SELECT 'cases' AS source, res_county AS name FROM case_reports WHERE res_state = 'CA' AND res_county IS NOT NULL
  UNION ALL SELECT 'vaccinations', county FROM vaccination_feed WHERE county IS NOT NULL),
counties AS (SELECT 'county' AS dimension, source, name, count(*)::BIGINT AS rows FROM written GROUP BY ALL),
lost AS (
  SELECT * FROM counties c WHERE NOT EXISTS (SELECT 1 FROM counties o WHERE o.source <> c.source AND o.name = c.name)
  UNION ALL SELECT dimension, source, label, rows FROM vocabulary WHERE NOT matched AND label IS NOT NULL),
offered AS (
  SELECT dimension, source, name AS suggestion, rows AS weight FROM counties
  UNION ALL SELECT dimension, source, conformed, sum(rows) FROM vocabulary WHERE conformed IS NOT NULL GROUP BY ALL),
parts AS (
  SELECT name, list_distinct([substr(text, k, 3) FOR k IN range(1, length(text) - 1)]) AS part
  FROM (SELECT name, ' ' || trim(lower(name)) || ' ' AS text FROM (SELECT name FROM lost UNION SELECT suggestion FROM offered))),
scored AS (
  SELECT l.*, o.suggestion, o.weight,
    len(list_intersect(a.part, b.part)) / len(list_distinct(list_concat(a.part, b.part)))::DOUBLE AS similarity
  FROM lost l JOIN offered o ON o.dimension = l.dimension AND o.source <> l.source
  JOIN parts a ON a.name = l.name JOIN parts b ON b.name = o.suggestion),
best AS (
  SELECT * FROM scored WHERE similarity > 0
  QUALIFY row_number() OVER (PARTITION BY dimension, source, name ORDER BY similarity DESC, weight DESC, suggestion) = 1)
SELECT l.dimension, l.source, l.name, l.rows, b.suggestion, coalesce(b.similarity, 0) AS similarity
FROM lost l LEFT JOIN best b ON b.dimension = l.dimension AND b.source = l.source AND b.name = l.name
"""
