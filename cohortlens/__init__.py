"""cohortlens: county and cohort time-series analytics for public-health feeds on Spark.

The library turns a case line list and a cumulative vaccination feed into a monthly
panel per county and demographic cohort, correlates running case totals with
cumulative vaccinations, and derives report tables, chart series, ingest results
and data-quality audits. Every operator is a DataFrame-to-DataFrame transformation
built from native Spark expressions, so all counties and cohorts run in one plan.

Layout:
  sources/    table readers, CSV line parsing, sinks (partitioned writes, upserts)
  functions/  column expressions (parsing, calendar, statistics)
  operators/  composable DataFrame transformations
  plans/      end-to-end jobs taking (spark, data_dir)
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
