"""Fact-table jobs: derived metrics, checks, long form, scaling, gaps and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.operators import facts as O
from arealens.plans import duck as D
from arealens.plans.collect import build_panel
from arealens.schema import (
    DEFAULT_BENCHMARK,
    DEFAULT_YEAR,
    FACT_SCHEMA,
    METRICS,
    PIPELINE_TABLES,
)
from arealens.sources.tables import facts, read_table


def derived_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rent burden and both hardship scores for every fact row."""
    return O.derived_metrics(facts(spark, root))


def shares_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Flag fact rows whose three ethnic shares add up to more than 100 percent."""
    return O.shares_total_check(facts(spark, root))


def completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of filled values per metric and survey year."""
    return O.completeness(facts(spark, root))


def mask_benchmark_area(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Fact rows with income and poverty hidden for the comparison area."""
    return O.mask_benchmark(facts(spark, root), benchmark)


def long_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every fact value as one (measure, value) row."""
    return O.long_measures(facts(spark, root))


def scale_per_measure(spark: SparkSession, root: str) -> DataFrame:
    """Every fact value placed within its own measure's range."""
    return O.scale_per_measure(facts(spark, root))


def scale_shared(spark: SparkSession, root: str) -> DataFrame:
    """Every fact value placed on one scale shared by all measures."""
    return O.scale_shared(facts(spark, root))


def cumulative_shares(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Running total of the Black, Hispanic and White shares per area in one year."""
    return O.cumulative_shares(facts(spark, root), year)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct values in each fact column, NULL counted as one value."""
    return O.profile_columns(facts(spark, root))


def profile_columns_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct count per fact column from mergeable HLL sketches."""
    return O.profile_columns(facts(spark, root), approximate=True)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with place names and survey labels from the two dimensions."""
    return O.star_join(facts(spark, root), read_table(spark, root, "area_dim"),
                       read_table(spark, root, "year_dim"))


def fact_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of the one-row-per-area-and-year grain of the fact table."""
    return O.fact_key_violations(facts(spark, root))


DECLARED_KEYS = [
    ("area_dim", "area_code"),
    ("year_dim", "year_id"),
    ("socio_facts", "fact_id"),
    ("area_feed", "area_code"),
    ("year_feed", "year_id"),
]


def dim_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated values of the declared keys of dimensions, feeds and facts."""
    checks = [O.key_violations(read_table(spark, root, t), t, k) for t, k in DECLARED_KEYS]
    return reduce(DataFrame.unionByName, checks)


def cohort_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                   benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Mean, least and greatest income and poverty outside the comparison area in one year."""
    return O.cohort_summary(facts(spark, root), year, benchmark)


def benchmark_gap(spark: SparkSession, root: str, metric: str = "median_income",
                  benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Gap between the comparison area and every other area, per year, for one metric."""
    return O.benchmark_gap(facts(spark, root), metric, benchmark)


def benchmark_gap_trend(spark: SparkSession, root: str, metric: str = "median_income",
                        benchmark: str = DEFAULT_BENCHMARK, start: int = 2019,
                        end: int = 2022) -> DataFrame:
    """How each area's gap to the comparison area changed between two years."""
    return O.benchmark_gap_trend(facts(spark, root), metric, benchmark, start, end)


def benchmark_gap_all_metrics(spark: SparkSession, root: str,
                              benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Gap to the comparison area for every metric, area and year in long form."""
    return O.benchmark_gap_all_metrics(facts(spark, root), benchmark)


def gap_widening_areas(spark: SparkSession, root: str, metric: str = "median_income",
                       benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Areas whose gap to the comparison area widened at every surveyed step."""
    return O.gap_widening_areas(facts(spark, root), metric, benchmark)


def reconcile_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact values that differ from what the landed survey answers give."""
    return O.reconcile(facts(spark, root), build_panel(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every pipeline input table (Parquet footers answer most of it)."""
    counts = [
        read_table(spark, root, t).select(F.lit(t).alias("table_name")).groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        for t in PIPELINE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


# -- reference SQL -------------------------------------------------------------

DERIVED_METRICS_SQL = f"""
SELECT fact_id, {D.rent_burden()} AS rent_burden_pct, {D.hardship_four()} AS hardship_four,
       {D.hardship_five()} AS hardship_five
FROM socio_facts
"""

SHARES_TOTAL_CHECK_SQL = f"""
SELECT fact_id, area_code, year_id,
       {D.r1(D.ex('pct_hispanic') + ' + ' + D.ex('pct_white') + ' + ' + D.ex('pct_black'))} AS share_total,
       {D.r1(D.ex('pct_hispanic') + ' + ' + D.ex('pct_white') + ' + ' + D.ex('pct_black'))} > 100.0 AS over_100
FROM socio_facts
WHERE pct_hispanic IS NOT NULL AND pct_white IS NOT NULL AND pct_black IS NOT NULL
"""

COMPLETENESS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT year_id, '{m}' AS metric, COUNT(*) AS rows, COUNT({m}) AS filled, "
    f"{D.ratio_r1(f'COUNT({m}) * 100', 'COUNT(*)')} AS filled_pct FROM socio_facts GROUP BY year_id"
    for m in METRICS
)

MASK_BENCHMARK_AREA_SQL = f"""
SELECT fact_id, area_code, year_id,
       CASE WHEN area_code = '{DEFAULT_BENCHMARK}' THEN NULL ELSE median_income END AS median_income,
       CASE WHEN area_code = '{DEFAULT_BENCHMARK}' THEN NULL ELSE poverty_rate END AS poverty_rate,
       {', '.join(m for m in METRICS if m not in ('median_income', 'poverty_rate'))}
FROM socio_facts
"""

LONG_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT fact_id, area_code, year_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM socio_facts"
    for m in METRICS
)

SCALE_PER_MEASURE_SQL = f"""
WITH l AS ({LONG_MEASURES_SQL}),
b AS (SELECT measure, MIN(value) AS lo, MAX(value) AS hi FROM l GROUP BY measure)
SELECT fact_id, area_code, year_id, l.measure, value,
       CASE WHEN value IS NULL OR hi = lo THEN NULL ELSE (value - lo) / (hi - lo) END AS scaled
FROM l JOIN b ON l.measure = b.measure
"""

SCALE_SHARED_SQL = f"""
WITH l AS ({LONG_MEASURES_SQL}),
b AS (SELECT MIN(value) AS lo, MAX(value) AS hi FROM l)
SELECT fact_id, area_code, year_id, measure, value,
       CASE WHEN value IS NULL OR hi = lo THEN NULL ELSE (value - lo) / (hi - lo) END AS scaled
FROM l, b
"""

CUMULATIVE_SHARES_SQL = """
WITH s AS (
  SELECT area_code, SUM(pct_black) AS b, SUM(pct_hispanic) AS h, SUM(pct_white) AS w
  FROM socio_facts WHERE year_id = 2022 GROUP BY area_code)
SELECT area_code, 'pct_black' AS measure, b AS value, b AS running FROM s
UNION ALL
SELECT area_code, 'pct_hispanic', h,
       CASE WHEN b IS NULL AND h IS NULL THEN NULL ELSE COALESCE(b, 0) + COALESCE(h, 0) END FROM s
UNION ALL
SELECT area_code, 'pct_white', w,
       CASE WHEN b IS NULL AND h IS NULL AND w IS NULL THEN NULL
            ELSE COALESCE(b, 0) + COALESCE(h, 0) + COALESCE(w, 0) END FROM s
"""

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values FROM socio_facts"
    for c in FACT_SCHEMA.fieldNames()
)

STAR_JOIN_SQL = f"""
SELECT {', '.join('f.' + c for c in FACT_SCHEMA.fieldNames())}, a.city, a.county, a.state, y.survey_label
FROM socio_facts f
LEFT JOIN area_dim a ON f.area_code = a.area_code
LEFT JOIN year_dim y ON f.year_id = y.year_id
"""

FACT_KEY_VIOLATIONS_SQL = """
SELECT area_code, year_id, COUNT(*) AS rows, MIN(fact_id) AS first_fact_id, MAX(fact_id) AS last_fact_id
FROM socio_facts GROUP BY area_code, year_id
HAVING COUNT(*) > 1 OR area_code IS NULL
"""

DIM_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in DECLARED_KEYS
)

COHORT_SUMMARY_SQL = f"""
SELECT COUNT(*) AS rows, AVG(median_income) AS mean_income, MIN(median_income) AS min_income,
       MAX(median_income) AS max_income, AVG(poverty_rate) AS mean_poverty,
       MIN(poverty_rate) AS min_poverty, MAX(poverty_rate) AS max_poverty
FROM socio_facts
WHERE year_id = 2022 AND area_code IS DISTINCT FROM '{DEFAULT_BENCHMARK}'
"""

_V = ("v AS (SELECT area_code, year_id, "
      + ", ".join(f"CAST(MAX({m}) AS DOUBLE) AS {m}" for m in METRICS)
      + " FROM socio_facts WHERE area_code IS NOT NULL GROUP BY area_code, year_id)")

BENCHMARK_GAP_SQL = f"""
WITH {_V},
b AS (SELECT year_id, median_income AS bv FROM v WHERE area_code = '{DEFAULT_BENCHMARK}')
SELECT v.area_code, v.year_id, b.bv AS benchmark_value, v.median_income AS area_value,
       b.bv - v.median_income AS gap
FROM v JOIN b ON v.year_id = b.year_id WHERE v.area_code <> '{DEFAULT_BENCHMARK}'
"""

BENCHMARK_GAP_TREND_SQL = f"""
WITH {_V},
b AS (SELECT year_id, median_income AS bv FROM v WHERE area_code = '{DEFAULT_BENCHMARK}'),
g AS (
  SELECT v.area_code,
         MAX(CASE WHEN v.year_id = 2019 THEN b.bv END) AS b0, MAX(CASE WHEN v.year_id = 2019 THEN v.median_income END) AS a0,
         MAX(CASE WHEN v.year_id = 2022 THEN b.bv END) AS b1, MAX(CASE WHEN v.year_id = 2022 THEN v.median_income END) AS a1
  FROM v LEFT JOIN b ON v.year_id = b.year_id
  WHERE v.area_code <> '{DEFAULT_BENCHMARK}' GROUP BY v.area_code)
SELECT area_code, b0 - a0 AS gap_start, b1 - a1 AS gap_end,
       {D.r1(f"({D.ex('b1')} - {D.ex('a1')}) - ({D.ex('b0')} - {D.ex('a0')})")} AS gap_change
FROM g
"""

BENCHMARK_GAP_ALL_METRICS_SQL = f"""
WITH {_V},
l AS ({' UNION ALL '.join(f"SELECT area_code, year_id, '{m}' AS metric, {m} AS value FROM v" for m in METRICS)})
SELECT l.area_code, l.year_id, l.metric, b.value AS benchmark_value, l.value AS area_value,
       b.value - l.value AS gap
FROM l JOIN l AS b ON b.area_code = '{DEFAULT_BENCHMARK}' AND b.year_id = l.year_id AND b.metric = l.metric
WHERE l.area_code <> '{DEFAULT_BENCHMARK}'
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in PIPELINE_TABLES
)

GAP_WIDENING_AREAS_SQL = f"""
WITH {_V},
b AS (SELECT year_id, median_income AS bv FROM v WHERE area_code = '{DEFAULT_BENCHMARK}'),
g AS (SELECT v.area_code, v.year_id, b.bv - v.median_income AS gap
      FROM v JOIN b ON v.year_id = b.year_id
      WHERE v.area_code <> '{DEFAULT_BENCHMARK}' AND b.bv - v.median_income IS NOT NULL),
s AS (SELECT *, LAG(gap) OVER (PARTITION BY area_code ORDER BY year_id) AS prev FROM g)
SELECT area_code, COUNT(*) AS years, MIN(year_id) AS first_year, MAX(year_id) AS last_year,
       ARG_MIN(gap, year_id) AS first_gap, ARG_MAX(gap, year_id) AS last_gap
FROM s GROUP BY area_code
HAVING COUNT(*) >= 2 AND BOOL_AND(prev IS NULL OR gap > prev)
"""
