"""Declared schemas and fixed vocabularies of the area panel.

The panel is one row per (area, survey year) with eleven nullable metrics.
Every table is read with the schema declared here, never with inference, so
area codes stay text (leading zeros matter) and numbers keep their types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven panel metrics, in their canonical order.
METRICS = [
    "median_income",
    "poverty_rate",
    "unemployment_rate",
    "hs_grad_rate",
    "uninsured_rate",
    "snap_rate",
    "median_gross_rent",
    "no_vehicle_pct",
    "pct_hispanic",
    "pct_white",
    "pct_black",
]

# Metrics served by each survey endpoint, in request order.
SUBJECT_METRICS = METRICS[:6]
PROFILE_METRICS = METRICS[6:]
ENDPOINTS = ["subject", "profile"]

# Metrics stored as whole numbers in the fact table (income is yearly, rent monthly).
WHOLE_METRICS = ["median_income", "median_gross_rent"]

# Column order the full-summary report uses for the metrics.
SUMMARY_METRIC_ORDER = [
    "median_income",
    "poverty_rate",
    "unemployment_rate",
    "hs_grad_rate",
    "uninsured_rate",
    "snap_rate",
    "median_gross_rent",
    "no_vehicle_pct",
    "pct_black",
    "pct_hispanic",
    "pct_white",
]

# Defaults used by the reports.
DEFAULT_YEAR = 2022
DEFAULT_TREND_YEARS = (2019, 2021, 2022)
DEFAULT_BENCHMARK = "48999000100"
# Survey years carried by the wide per-year layout (2020 was never surveyed).
WIDE_YEARS = (2013, 2014, 2015, 2016, 2017, 2018, 2019, 2021, 2022, 2023)


def _metric_fields(whole=T.LongType(), rate=T.DoubleType()):
    return [T.StructField(m, whole if m in WHOLE_METRICS else rate, True) for m in METRICS]


FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.LongType(), True),
        T.StructField("area_code", T.StringType(), True),
        T.StructField("year_id", T.IntegerType(), True),
    ]
    + _metric_fields()
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("area_code", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("value_type", T.StringType(), True),
    ]
)

PANEL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("area_code", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
    ]
    + [T.StructField(m, T.StringType(), True) for m in METRICS]
)

AREA_DIM_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

AREA_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("area_code", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("listed_at", T.TimestampNTZType(), True),
    ]
)

YEAR_DIM_SCHEMA = T.StructType(
    [
        T.StructField("year_id", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("survey_label", T.StringType(), True),
    ]
)

YEAR_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("year_id", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("survey_label", T.StringType(), True),
    ]
)

# The clean panel the collection job produces (income and rent stay doubles).
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in METRICS]
    + [
        T.StructField("subject_outcome", T.StringType(), True),
        T.StructField("profile_outcome", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "socio_facts": FACT_SCHEMA,
    "survey_responses": RESPONSE_SCHEMA,
    "metric_catalog": CATALOG_SCHEMA,
    "panel_batches": PANEL_LINE_SCHEMA,
    "area_dim": AREA_DIM_SCHEMA,
    "area_feed": AREA_FEED_SCHEMA,
    "year_dim": YEAR_DIM_SCHEMA,
    "year_feed": YEAR_FEED_SCHEMA,
}

# Input tables of the pipeline, in the order the row-count report lists them.
PIPELINE_TABLES = [
    "survey_responses",
    "metric_catalog",
    "panel_batches",
    "socio_facts",
    "area_dim",
    "area_feed",
    "year_dim",
    "year_feed",
]
