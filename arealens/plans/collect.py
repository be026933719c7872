"""Collection jobs: request planning, response decoding and the clean panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from arealens.operators import collect as C
from arealens.operators import history as H
from arealens.schema import METRICS, PANEL_SCHEMA, PROFILE_METRICS, SUBJECT_METRICS
from arealens.session import fresh_dir
from arealens.sources.csvpanel import read_csv, write_csv
from arealens.sources.tables import read_table, responses

log = logging.getLogger(__name__)


def catalog(spark: SparkSession, root: str) -> C.Catalog:
    return C.Catalog.from_table(read_table(spark, root, "metric_catalog"))


def request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every area and survey year pair the collector must request."""
    return C.request_grid(
        read_table(spark, root, "area_dim"),
        [read_table(spark, root, "year_dim"), read_table(spark, root, "year_feed")],
    )


def request_urls(spark: SparkSession, root: str, base: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Address, variable list and geography selector for every grid pair and endpoint."""
    return C.request_urls(request_grid(spark, root), catalog(spark, root), base)


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and decoded record of every distinct landed response."""
    return C.decode_responses(responses(spark, root))


def response_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses per endpoint, year and outcome."""
    return C.outcome_counts(responses(spark, root))


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The response that counts for each area, year and endpoint."""
    return C.latest_responses(responses(spark, root))


def catalog_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The variable code in force for each metric in each surveyed year."""
    return C.catalog_resolution(read_table(spark, root, "metric_catalog"),
                                responses(spark, root).select("year"))


def map_variables(spark: SparkSession, root: str) -> DataFrame:
    """Raw metric text of every distinct ok response, named through the catalog."""
    classified = C.classify(responses(spark, root))
    ok = classified.where("outcome = 'ok'")
    mapped = C.map_variables(ok, catalog(spark, root))
    return mapped.select("response_id", "area_code", "year", "endpoint", *METRICS).dropDuplicates(
        ["response_id"])


def coerce_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Staged text metrics as numbers; missing, sentinel and unparseable values NULL."""
    return C.coerce_metrics(read_table(spark, root, "panel_batches"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: staged values kept, empty, negative or unparseable."""
    return C.cleaning_audit(read_table(spark, root, "panel_batches"))


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Requests that still need fetching, with the last outcome seen."""
    return C.refetch_list(responses(spark, root))


def refetch_requests(spark: SparkSession, root: str, base: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Exactly the requests that have no good answer yet, as the next run must send them."""
    return C.refetch_requests(responses(spark, root), catalog(spark, root), base)


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year and endpoint: how much of the request grid has an ok response."""
    return C.panel_coverage(responses(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection run: responses, outcomes, retries and late landings."""
    return C.run_summary(responses(spark, root))


def service_outages(spark: SparkSession, root: str) -> DataFrame:
    """When the survey service was down: unbroken series of failed requests over all runs."""
    return H.service_outages(responses(spark, root))


def renumbered_variables(spark: SparkSession, root: str, min_areas: int = 10) -> DataFrame:
    """For each variable code and year, the code that carried the same measure in the survey year before."""
    return H.renumbered_variables(responses(spark, root), catalog(spark, root), min_areas)


def distinct_areas_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct areas with an ok response per year and endpoint."""
    return C.distinct_areas(responses(spark, root))


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean panel from the landed responses, not yet written."""
    return C.collect_panel(responses(spark, root), catalog(spark, root))


def collect_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole collection job: landed responses to the clean panel, saved as the staging CSV.

    Writes the panel to ``out`` (a new folder under the shared folder when not
    given), reports the number of rows written, and returns the panel as
    read back from the CSV with the declared schema.
    """
    out = out or fresh_dir(spark, "panel-csv")
    rows = write_csv(build_panel(spark, root), out)
    log.info("collect_panel wrote %d rows to %s", rows, out)
    return read_csv(spark, out, PANEL_SCHEMA)


# -- reference SQL -------------------------------------------------------------

SERVICE_OUTAGES_SQL = """
WITH a AS (SELECT DISTINCT response_id, run_id, fetched_at, COALESCE(status = 429 OR status >= 500, TRUE) AS failed FROM survey_responses),
b AS (SELECT *, COUNT(*) FILTER (NOT failed) OVER w AS worked, LEAD(fetched_at) OVER w AS following FROM a WINDOW w AS (ORDER BY fetched_at, response_id))
SELECT ARG_MIN(response_id, (fetched_at, response_id)) AS first_response_id, MIN(fetched_at) AS started_at, MAX(fetched_at) AS ended_at,
       LAST(following ORDER BY fetched_at, response_id) AS recovered_at, COUNT(*) AS failures, COUNT(DISTINCT run_id) AS runs
FROM b WHERE failed GROUP BY worked
"""

REQUEST_GRID_SQL = """
SELECT a.area_code, y.year_id AS year
FROM (SELECT DISTINCT area_code FROM area_dim) a,
     (SELECT year_id FROM year_dim UNION SELECT year_id FROM year_feed) y
"""

_METRIC_ORDER = ", ".join(
    [f"('{m}', 'subject', {i})" for i, m in enumerate(SUBJECT_METRICS)]
    + [f"('{m}', 'profile', {i})" for i, m in enumerate(PROFILE_METRICS)]
)

REQUEST_URLS_SQL = f"""
WITH g AS ({REQUEST_GRID_SQL}),
e AS (SELECT 'subject' AS endpoint UNION ALL SELECT 'profile'),
m(metric, endpoint, pos) AS (VALUES {_METRIC_ORDER}),
c AS (SELECT DISTINCT * FROM metric_catalog),
r AS (SELECT y.year, m.endpoint, m.pos, COALESCE(x.code, d.code) AS code,
             COALESCE(x.endpoint, d.endpoint) AS code_endpoint
      FROM (SELECT DISTINCT year FROM g) y CROSS JOIN m
      LEFT JOIN c x ON x.metric = m.metric AND x.year = y.year
      LEFT JOIN c d ON d.metric = m.metric AND d.year IS NULL),
l AS (SELECT year, endpoint, string_agg(code, ',' ORDER BY pos) AS get_list FROM r
      WHERE code IS NOT NULL AND code_endpoint = endpoint GROUP BY year, endpoint)
SELECT g.area_code, g.year, e.endpoint,
       '{C.DEFAULT_BASE_URL}/' || g.year || '/acs/acs5/' || e.endpoint AS url,
       l.get_list, 'zcta area:' || g.area_code AS geo
FROM g CROSS JOIN e LEFT JOIN l ON l.year = g.year AND l.endpoint = e.endpoint
"""

CATALOG_RESOLUTION_SQL = """
WITH y AS (SELECT DISTINCT year FROM survey_responses),
c AS (SELECT DISTINCT * FROM metric_catalog),
m AS (SELECT DISTINCT metric FROM c)
SELECT m.metric, y.year, COALESCE(x.endpoint, d.endpoint) AS endpoint, COALESCE(x.code, d.code) AS code,
       COALESCE(x.value_type, d.value_type) AS value_type
FROM m CROSS JOIN y
LEFT JOIN c x ON x.metric = m.metric AND x.year = y.year
LEFT JOIN c d ON d.metric = m.metric AND d.year IS NULL
WHERE x.code IS NOT NULL OR d.code IS NOT NULL
"""

_PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _clean_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN {v} >= 0 AND isfinite({v}) THEN {v} END"


COERCE_METRICS_SQL = (
    "SELECT batch_id, line_no, area_code, "
    "CASE WHEN regexp_full_match(regexp_replace(year, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS year, "
    + ", ".join(f"{_clean_sql(m)} AS {m}" for m in METRICS)
    + " FROM panel_batches"
)


def _status_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN TRY_CAST({t} AS DOUBLE) END"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'empty' "
            f"WHEN {v} IS NULL OR NOT isfinite({v}) THEN 'unparseable' "
            f"WHEN {v} < 0 THEN 'negative' ELSE 'kept' END")


CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, COUNT(*) AS values, "
    f"COUNT(CASE WHEN s = 'kept' THEN 1 END) AS kept, COUNT(CASE WHEN s = 'empty' THEN 1 END) AS empty, "
    f"COUNT(CASE WHEN s = 'negative' THEN 1 END) AS negative, "
    f"COUNT(CASE WHEN s = 'unparseable' THEN 1 END) AS unparseable "
    f"FROM (SELECT {_status_sql(m)} AS s FROM panel_batches)"
    for m in METRICS
)
