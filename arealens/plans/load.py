"""Load jobs: dimension merges, fact loads, the dashboard extract and CSV round trips.

Every job writes through a versioned warehouse (``open_warehouse``): by
default a new one under the shared folder that starts from the tables in
the input folder, or the one at ``warehouse`` when given. Appends commit
only the new rows; replacements become visible all at once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import facts as FO
from arealens.operators import load as L
from arealens.operators.history import place_names_over_time
from arealens.plans.collect import _clean_sql, build_panel
from arealens.schema import FACT_SCHEMA, METRICS, WHOLE_METRICS
from arealens.session import fresh_dir, shared_dir
from arealens.sources.csvpanel import read_csv, read_panel_files, write_csv
from arealens.sources.store import TableStore
from arealens.sources.tables import facts, read_table
from arealens.sources.warehouse import FACT_CLUSTERING, open_warehouse

log = logging.getLogger(__name__)

AREA_COLUMNS = ["city", "county", "state"]
YEAR_COLUMNS = ["year", "survey_label"]


def _merge_area(store: TableStore, spark: SparkSession, root: str) -> int:
    added = L.new_dimension_rows(store.read("area_dim"), read_table(spark, root, "area_feed"),
                                 "area_code", "feed_seq", AREA_COLUMNS)
    return store.append("area_dim", added).rows


def _merge_year(store: TableStore, spark: SparkSession, root: str) -> int:
    added = L.new_dimension_rows(store.read("year_dim"), read_table(spark, root, "year_feed"),
                                 "year_id", "feed_seq", YEAR_COLUMNS)
    return store.append("year_dim", added).rows


def merge_area_dim(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only merge of offered locations into the area dimension; existing rows win.

    Only the new rows are written; the merged dimension replaces the old one
    in one commit. Running it again adds nothing.
    """
    store = open_warehouse(spark, root, warehouse)
    log.info("merge_area_dim added %d areas", _merge_area(store, spark, root))
    return store.read("area_dim")


def merge_year_dim(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Insert-only merge of offered survey years into the year dimension; existing rows win."""
    store = open_warehouse(spark, root, warehouse)
    log.info("merge_year_dim added %d years", _merge_year(store, spark, root))
    return store.read("year_dim")


def _max_fact_id(store: TableStore) -> int:
    return store.greatest("socio_facts", "fact_id") or 0


def load_lines(store: TableStore, lines: DataFrame, contiguous_batch: bool = False) -> DataFrame:
    """Append staged lines to the facts with new ids; returns the appended rows.

    Ids follow (batch_id, line_no) order after the largest existing id. When
    the lines are one batch numbered 2, 3, ... without gaps, the id follows
    from the line number directly and no global sort is needed.
    """
    rows = L.fact_rows_from_lines(lines)
    start = _max_fact_id(store)
    if contiguous_batch:
        numbered = rows.withColumn("fact_id", F.lit(start) + F.col("line_no") - 1).select(
            *FACT_SCHEMA.fieldNames())
    else:
        numbered = L.number_facts(rows, start)
    written = store.append("socio_facts", numbered)
    log.info("loaded %d fact rows", written.rows)
    return store.read_written("socio_facts", written)


def load_star_schema(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whole load job: append every staged line as a fact, then merge both dimensions.

    The facts come first because only they can fail on bad input (a year that
    is no integer); then no table has changed.

    No duplicate check: every line of ``panel_batches`` becomes a fact row,
    numbered after the largest existing id in (batch_id, line_no) order.
    Returns the appended rows.
    """
    store = open_warehouse(spark, root, warehouse)
    loaded = load_lines(store, read_table(spark, root, "panel_batches"))
    _merge_area(store, spark, root)
    _merge_year(store, spark, root)
    return loaded


def load_panel_csv(spark: SparkSession, files: str | list[str], root: str, warehouse: str | None = None) -> DataFrame:
    """Append every line of the collector's CSV files as a fact, or nothing if a year is no integer.

    New ids follow the largest existing one by file name, then line. Returns the appended rows.
    """
    lines = read_panel_files(spark, files).withColumnsRenamed({"file": "batch_id", "place": "line_no"})
    return load_lines(open_warehouse(spark, root, warehouse), lines)


def load_facts_skip_existing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Idempotent fact load: append only the first line of each area-year not yet loaded."""
    store = open_warehouse(spark, root, warehouse)
    rows = L.fact_rows_from_lines(read_table(spark, root, "panel_batches"))
    fresh = L.first_new_keys(rows, store.read("socio_facts"))
    written = store.append("socio_facts", L.number_facts(fresh, _max_fact_id(store)))
    log.info("loaded %d new area-years", written.rows)
    return store.read_written("socio_facts", written)


def refresh_snapshot(store: TableStore) -> DataFrame:
    """Replace the ``extract`` snapshot with all facts, recording its row count and profile."""
    snapshot = store.replace("extract", store.read("socio_facts"), schema=FACT_SCHEMA,
                             meta=FACT_CLUSTERING)
    profile = FO.profile_columns(store.read("extract"))
    store.replace("extract_profile", profile, schema=profile.schema,
                  meta={"extract_rows": snapshot.rows})
    log.info("extract refreshed with %d rows", snapshot.rows)
    return store.read("extract")


def refresh_extract(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full snapshot of the facts for the dashboard, replacing the previous one at once.

    Records the row count (in the snapshot's commit) and the distinct count
    of every column (as the ``extract_profile`` table).
    """
    return refresh_snapshot(open_warehouse(spark, root, warehouse))


def panel_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the facts as a CSV folder with a header and read them back with the declared schema."""
    out = out or fresh_dir(spark, "facts-csv")
    rows = write_csv(facts(spark, root), out)
    log.info("wrote %d fact rows as CSV to %s", rows, out)
    return read_csv(spark, out, FACT_SCHEMA)


def repair_area_codes(spark: SparkSession, root: str, width: int = 11, warehouse: str | None = None) -> DataFrame:
    """Give area codes their lost leading zeros back; replaces the fact table as a whole."""
    store = open_warehouse(spark, root, warehouse)
    stored = store.read("socio_facts")
    log.info("repairing the area codes of %d fact rows", stored.where(FO.is_shortened("area_code", width)).count())
    store.replace("socio_facts", FO.repaired_codes(stored, width))
    return store.read("socio_facts")


def correct_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace fact values by what the survey answers give; returns the table with the number of changes per row.

    Every change is recorded in the table ``fact_corrections``. The record is
    written first, once for each version of the facts, so a run that stops
    between the two steps can be repeated.
    """
    store = open_warehouse(spark, root, warehouse)
    shared_dir(spark)
    rows = FO.corrected(store.read("socio_facts"), build_panel(spark, root)).checkpoint()
    changes = rows.select("fact_id", F.inline("changes"))
    store.create("fact_corrections", changes.schema)
    written = store.append("fact_corrections", changes, txn=f"facts-{store.current('socio_facts')['number']}")
    store.replace("socio_facts", rows.drop("changes"))
    log.info("corrected %d fact values", written.rows)
    return rows.select(*FACT_SCHEMA.fieldNames(), F.size("changes").alias("corrected"))


def area_dim_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Which place names each area had, from when to when; written as the table ``area_history`` beside the dimension."""
    store = open_warehouse(spark, root, warehouse)
    found = place_names_over_time(store.read("area_dim"), read_table(spark, root, "area_feed"))
    store.replace("area_history", found, schema=found.schema)
    return store.read("area_history")


def dedupe_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Remove repeated loads of an area-year, keeping the first; replaces the fact table."""
    store = open_warehouse(spark, root, warehouse)
    written = store.replace("socio_facts", FO.first_load_per_key(store.read("socio_facts")))
    log.info("fact table rewritten with %d rows", written.rows)
    return store.read("socio_facts")


# -- reference SQL -------------------------------------------------------------

MERGE_AREA_DIM_SQL = """
SELECT area_code, city, county, state FROM area_dim
UNION ALL
SELECT area_code, city, county, state FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY area_code ORDER BY feed_seq) AS rn FROM area_feed
  WHERE area_code IS NOT NULL) f
WHERE rn = 1 AND area_code NOT IN (SELECT area_code FROM area_dim WHERE area_code IS NOT NULL)
"""

MERGE_YEAR_DIM_SQL = """
SELECT year_id, year, survey_label FROM year_dim
UNION ALL
SELECT year_id, year, survey_label FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year_id ORDER BY feed_seq) AS rn FROM year_feed
  WHERE year_id IS NOT NULL) f
WHERE rn = 1 AND year_id NOT IN (SELECT year_id FROM year_dim WHERE year_id IS NOT NULL)
"""


def _fact_value_sql(m: str) -> str:
    return f"CAST(TRUNC({_clean_sql(m)}) AS BIGINT)" if m in WHOLE_METRICS else _clean_sql(m)


_LINES = (
    "SELECT batch_id, line_no, area_code, CAST(TRIM(year) AS INTEGER) AS year_id, "
    + ", ".join(f"{_fact_value_sql(m)} AS {m}" for m in METRICS)
    + " FROM panel_batches"
)

LOAD_STAR_SCHEMA_SQL = f"""
WITH l AS ({_LINES})
SELECT (SELECT COALESCE(MAX(fact_id), 0) FROM socio_facts)
       + ROW_NUMBER() OVER (ORDER BY batch_id, line_no) AS fact_id,
       area_code, year_id, {', '.join(METRICS)}
FROM l
"""

LOAD_FACTS_SKIP_EXISTING_SQL = f"""
WITH l AS ({_LINES}),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY area_code, year_id ORDER BY batch_id, line_no) AS rn FROM l),
n AS (SELECT * FROM f WHERE rn = 1 AND NOT EXISTS (
        SELECT 1 FROM socio_facts s WHERE s.area_code = f.area_code AND s.year_id = f.year_id))
SELECT (SELECT COALESCE(MAX(fact_id), 0) FROM socio_facts)
       + ROW_NUMBER() OVER (ORDER BY batch_id, line_no) AS fact_id,
       area_code, year_id, {', '.join(METRICS)}
FROM n
"""

AREA_DIM_HISTORY_SQL = """
WITH l AS (
  SELECT area_code, city, county, state, NULL::TIMESTAMP AS listed_at FROM area_dim
  UNION ALL
  SELECT area_code, city, county, state, listed_at FROM area_feed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY area_code, listed_at ORDER BY feed_seq) = 1),
s AS (SELECT *, ROW(LOWER(TRIM(city)), LOWER(TRIM(county)), LOWER(TRIM(state))) AS names FROM l),
c AS (SELECT * FROM s WINDOW w AS (PARTITION BY area_code ORDER BY listed_at NULLS FIRST)
      QUALIFY ROW_NUMBER() OVER w = 1 OR names IS DISTINCT FROM LAG(names) OVER w)
SELECT area_code, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, city, county, state, listed_at AS valid_from, LEAD(listed_at) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY area_code ORDER BY listed_at NULLS FIRST)
"""

FACT_TABLE_SQL = "SELECT * FROM socio_facts"

REPAIR_AREA_CODES_SQL = """
SELECT * REPLACE (CASE WHEN regexp_full_match(area_code, '[0-9]+') AND LENGTH(area_code) < 11
                       THEN LPAD(area_code, 11, '0') ELSE area_code END AS area_code)
FROM socio_facts
"""

DEDUPE_FACTS_SQL = """
SELECT * FROM socio_facts
WHERE area_code IS NULL
   OR fact_id IN (SELECT MIN(fact_id) FROM socio_facts WHERE area_code IS NOT NULL
                  GROUP BY area_code, year_id)
"""
