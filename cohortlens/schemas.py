"""Declared schemas and default constants of the two public-health feeds.

Both feeds are published as all-text columns bound by position; nothing is
inferred. The defaults below are the analysis constants of the impact study.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Case line list: 19 text columns in their published positional order.
CASE_COLUMNS = [
    "case_month",
    "res_state",
    "state_fips_code",
    "res_county",
    "county_fips_code",
    "age_group",
    "sex",
    "race",
    "ethnicity",
    "case_positive_specimen_interval",
    "case_onset_interval",
    "process",
    "exposure_yn",
    "current_status",
    "symptom_status",
    "hospital_yn",
    "icu_yn",
    "death_yn",
    "underlying_conditions_yn",
]

# Vaccination feed: 18 text columns in their published positional order.
VACCINATION_COLUMNS = [
    "county",
    "county_type",
    "demographic_category",
    "demographic_value",
    "est_population",
    "est_age_12plus_pop",
    "est_age_5plus_pop",
    "administered_date",
    "partially_vaccinated",
    "total_partially_vaccinated",
    "fully_vaccinated",
    "cumulative_fully_vaccinated",
    "at_least_one_dose",
    "cumulative_at_least_one_dose",
    "cumulative_unvax_total_pop",
    "cumulative_unvax_12plus_pop",
    "cumulative_unvax_5plus_pop",
    "administered_month",
]

# The nine counter columns of the vaccination feed (partially_vaccinated .. cumulative_unvax_5plus_pop).
VACCINATION_COUNTERS = VACCINATION_COLUMNS[8:17]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text, nullable schema bound by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CASE_SCHEMA = text_schema(CASE_COLUMNS)
VACCINATION_SCHEMA = text_schema(VACCINATION_COLUMNS)

# Stored tables carry arrival metadata after the published columns.
CASE_REPORTS_SCHEMA = T.StructType(
    CASE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)
VACCINATION_FEED_SCHEMA = T.StructType(
    VACCINATION_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)]
)
CASE_REPORTS_COLUMNS = [f.name for f in CASE_REPORTS_SCHEMA.fields]
VACCINATION_FEED_COLUMNS = [f.name for f in VACCINATION_FEED_SCHEMA.fields]

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

CHART_CUBES_SCHEMA = T.StructType(
    [
        T.StructField("cube_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("made_at", T.TimestampType(), True),
        T.StructField(
            "cube",
            T.MapType(
                T.StringType(),
                T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())),
            ),
            True,
        ),
    ]
)

COHORT_LABELS_SCHEMA = text_schema(["dimension", "source", "raw_label", "cohort"])

# Cohort dimensions: case-side column name -> vaccination-side demographic_category.
DIMENSIONS = {"age_group": "Age Group", "race": "Race/Ethnicity"}

# Reporting calendar: month ends from July 2020 to December 2021, inclusive.
CALENDAR_START = "2020-07-31"
CALENDAR_END = "2021-12-31"

# The state whose counties the analysis covers.
STATE = "CA"

# Shared age bands, closed on the left: (lower bound, label); the last band is open-ended.
AGE_BANDS = [(0, "0-17"), (18, "18-49"), (50, "50-64"), (65, "65+")]

# Labels that mean "no value" in the coded case columns.
MISSING_CODES = ["Missing", "Unknown"]
