"""Collection: from landed survey responses to a clean one-row-per-area-and-year panel.

Design for scale:

* Decoding, code lookup and cleaning are per-row column expressions that run
  map-side, before any shuffle; long HTML error pages are reduced to an
  outcome before they could cross the network.
* The response that counts for a key is ``max(struct(is_ok, fetched_at,
  response_id, ...))``: an aggregate with map-side partial aggregation, so
  the comparison area (requested again with every batch, a hot key) is
  reduced inside each task first. Rows landed twice are identical and do not
  change a maximum, so no separate de-duplication shuffle is needed.
* Distinct counts of response ids are two-level aggregations keyed by the
  response id first, which spreads hot keys as well.
* The metric catalog is a small, fixed configuration table. It is read once
  (its size checked) and turned into per-year CASE expressions, so resolving
  a variable code costs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.functions import responses as RF
from arealens.schema import ENDPOINTS, METRICS, PROFILE_METRICS, SUBJECT_METRICS
from arealens.session import bounded_values, spread

# Largest catalog and year domain planned on the driver; both are configuration.
MAX_CATALOG_ROWS = 10_000
MAX_YEARS = 10_000


# -- catalog -----------------------------------------------------------------

@dataclass(frozen=True)
class CatalogEntry:
    metric: str
    endpoint: str
    code: str
    year: int | None
    value_type: str


class Catalog:
    """Which variable code gives which metric, with per-year overrides."""

    def __init__(self, entries: list[CatalogEntry]):
        self.entries = entries
        self.defaults: dict[str, CatalogEntry] = {}
        self.overrides: dict[tuple[str, int], CatalogEntry] = {}
        for e in entries:
            if e.year is None:
                self.defaults.setdefault(e.metric, e)
            else:
                self.overrides.setdefault((e.metric, e.year), e)
        self.metrics = sorted({e.metric for e in entries})

    @classmethod
    def from_table(cls, catalog: DataFrame) -> "Catalog":
        rows = catalog.limit(MAX_CATALOG_ROWS + 1).collect()
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(f"the metric catalog has more than {MAX_CATALOG_ROWS} rows")
        return cls([CatalogEntry(r["metric"], r["endpoint"], r["code"], r["year"], r["value_type"])
                    for r in rows])

    def resolve(self, metric: str, year: int) -> CatalogEntry | None:
        return self.overrides.get((metric, year)) or self.defaults.get(metric)

    def _per_year(self, metric: str, year: Column, attr: str) -> Column:
        default = self.defaults.get(metric)
        expr = F.lit(getattr(default, attr) if default else None).cast("string")
        for (m, y), e in sorted(self.overrides.items(), key=lambda kv: kv[0][1] or 0):
            if m == metric:
                expr = F.when(year == F.lit(y), F.lit(getattr(e, attr))).otherwise(expr)
        return expr

    def code_for(self, metric: str, year: Column) -> Column:
        """The variable code in force for a metric in the row's year."""
        return self._per_year(metric, year, "code")

    def endpoint_for(self, metric: str, year: Column) -> Column:
        return self._per_year(metric, year, "endpoint")


def catalog_resolution(catalog: DataFrame, years: DataFrame) -> DataFrame:
    """The catalog row in force for each metric and each year of ``years``.

    A row with that exact year wins over the metric's default (NULL year);
    a metric with neither gets no row for the year.
    """
    year_list = bounded_values(years, "year", MAX_YEARS)
    if year_list is None:
        raise ValueError(f"more than {MAX_YEARS} distinct survey years")
    cat = catalog.dropDuplicates(["metric", "year"])
    grid = cat.select("metric").distinct().withColumn(
        "year", F.explode(F.array(*[F.lit(y) for y in year_list]).cast("array<int>"))
    )
    exact = cat.where(F.col("year").isNotNull()).select(
        "metric", "year", *[F.col(c).alias(f"x_{c}") for c in ("endpoint", "code", "value_type")])
    default = cat.where(F.col("year").isNull()).select(
        "metric", *[F.col(c).alias(f"d_{c}") for c in ("endpoint", "code", "value_type")])
    joined = grid.join(exact, ["metric", "year"], "left").join(default, "metric", "left")
    use_exact = F.col("x_code").isNotNull()
    return joined.where(use_exact | F.col("d_code").isNotNull()).select(
        "metric", F.col("year").cast("int").alias("year"),
        *[F.when(use_exact, F.col(f"x_{c}")).otherwise(F.col(f"d_{c}")).alias(c)
          for c in ("endpoint", "code", "value_type")],
    )


# -- responses ---------------------------------------------------------------

def classify(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome`` and, for ok ones, the decoded ``record`` map.

    Under-partitioned input is spread over the cluster first, since decoding
    is the heaviest per-row work of the pipeline.
    """
    ok_status = F.col("status") == F.lit(200)
    parsed = spread(responses).withColumn("_cells", F.when(ok_status, RF.cells("body")))
    parsed = parsed.withColumn("outcome", RF.outcome("status", "body", "_cells"))
    ok = F.col("outcome") == F.lit("ok")
    parsed = parsed.withColumn("_entries", F.when(ok, RF.entries("_cells")))
    return parsed.withColumn("record", F.when(ok, RF.record("_entries"))).drop("_cells", "_entries", "body")


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response id with its outcome and decoded record.

    Bodies are decoded before the de-duplication shuffle, so only the small
    record, never a long error page, is shuffled.
    """
    decoded = classify(responses).select(
        "response_id", "area_code", "year", "endpoint", "fetched_at", "outcome", "record"
    )
    return decoded.dropDuplicates(["response_id"])


def outcome_counts(responses: DataFrame) -> DataFrame:
    """Distinct responses per endpoint, year and outcome."""
    return classify(responses).groupBy("endpoint", "year", "outcome").agg(
        F.count_distinct("response_id").alias("responses")
    )


def latest_choice(extra: list[Column] | None = None) -> Column:
    """Sort key of a response: ok first, then the latest fetch, then the larger id."""
    return F.struct(
        (F.col("outcome") == F.lit("ok")).alias("is_ok"),
        F.col("fetched_at").alias("fetched_at"),
        F.col("response_id").alias("response_id"),
        F.col("outcome").alias("outcome"),
        *(extra or []),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """The response that counts per area, year and endpoint, and how many there were."""
    chosen = classify(responses).groupBy("area_code", "year", "endpoint").agg(
        F.max(latest_choice()).alias("_c"), F.count_distinct("response_id").alias("responses")
    )
    return chosen.select(
        "area_code", "year", "endpoint",
        F.col("_c.response_id").alias("response_id"),
        F.col("_c.outcome").alias("outcome"),
        "responses",
    )


def map_variables(classified: DataFrame, catalog: Catalog, metrics=METRICS) -> DataFrame:
    """Raw text of each metric from an ok response's record, through the catalog.

    A metric whose endpoint differs from the response's endpoint is NULL; an
    absent code or a JSON null gives NULL. Values are not cleaned here.
    """
    year = F.col("year")
    cols = []
    for m in metrics:
        same_endpoint = F.col("endpoint") == catalog.endpoint_for(m, year)
        value = F.try_element_at(F.col("record"), catalog.code_for(m, year))
        cols.append(F.when(same_endpoint, value).alias(m))
    return classified.select(*classified.columns, *cols)


def _years(responses: DataFrame) -> list[int]:
    years = bounded_values(responses, "year", MAX_YEARS)
    if years is None:
        raise ValueError(f"more than {MAX_YEARS} distinct survey years")
    return years


def _explode_years(areas: DataFrame, years: list[int]) -> DataFrame:
    return areas.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")))


def expand_grid(keyed: DataFrame, payload: list[str], axes: dict[str, list]) -> DataFrame:
    """One row per area of ``keyed`` and every combination of the axis values.

    ``keyed`` holds at most one row per (area, axis keys). Its rows are
    gathered per area into a map keyed by the axis values: the map holds at
    most one entry per combination (a few survey years times endpoints), so
    no area, however hot, gathers more than that. Combinations without a
    row get NULL payload. This replaces a grid join.
    """
    keys = list(axes)
    per_area = keyed.groupBy("area_code").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.struct(*[F.col(k) for k in keys]).alias("k"),
            F.struct(*[F.col(p) for p in payload]).alias("v"),
        ))).alias("_by_key")
    )
    grid = per_area
    for k, values in axes.items():
        grid = grid.withColumn(k, F.explode(F.array(*[F.lit(v) for v in values])))
    found = F.try_element_at(F.col("_by_key"), F.struct(*[F.col(k) for k in keys]))
    return grid.select("area_code", *keys, *[found[p].alias(p) for p in payload])


def choose_per_area_year(mapped: DataFrame) -> DataFrame:
    """Per (area, year): the chosen subject and profile responses with their raw metric text.

    The choice never depends on the values, so values are cleaned only for
    the chosen responses (``panel_columns``), not for every response.
    """
    payload = [F.col(m).alias(m) for m in METRICS]
    pick = {
        e: F.max(F.when(F.col("endpoint") == F.lit(e), latest_choice(payload))).alias(e)
        for e in ENDPOINTS
    }
    return mapped.groupBy("area_code", "year").agg(*pick.values())


def panel_columns(chosen: DataFrame) -> DataFrame:
    """Panel rows from per-(area, year) choices: cleaned metrics and outcomes ('missing' when none)."""
    metrics = [F.coalesce(*[N.clean_number(F.col(f"{e}.{m}")) for e in ENDPOINTS]).alias(m) for m in METRICS]
    return chosen.select(
        "area_code", F.col("year").cast("int").alias("year"), *metrics,
        F.coalesce(F.col("subject.outcome"), F.lit("missing")).alias("subject_outcome"),
        F.coalesce(F.col("profile.outcome"), F.lit("missing")).alias("profile_outcome"),
    )


def collect_panel(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Landed responses to a clean panel: every area times every year, one row each."""
    years = _years(responses)
    chosen = choose_per_area_year(map_variables(classify(responses), catalog))
    return panel_columns(expand_grid(chosen, ENDPOINTS, {"year": years}))


def refetch_list(responses: DataFrame) -> DataFrame:
    """Grid keys (area, year, endpoint) with no ok response, and their last outcome."""
    keyed = classify(responses).groupBy("area_code", "year", "endpoint").agg(
        F.max(F.col("outcome") == F.lit("ok")).alias("any_ok"),
        F.max(F.struct("fetched_at", "response_id", "outcome")).alias("_last"),
    )
    joined = expand_grid(keyed, ["any_ok", "_last"], {"year": _years(responses), "endpoint": ENDPOINTS})
    return joined.where(~F.coalesce(F.col("any_ok"), F.lit(False))).select(
        "area_code", "year", "endpoint",
        F.coalesce(F.col("_last.outcome"), F.lit("missing")).alias("last_outcome"),
    )


def panel_coverage(responses: DataFrame) -> DataFrame:
    """Per year and endpoint: grid keys, keys with an ok response, and their percent."""
    keyed = classify(responses).groupBy("area_code", "year", "endpoint").agg(
        F.max(F.col("outcome") == F.lit("ok")).alias("any_ok"))
    joined = expand_grid(keyed, ["any_ok"], {"year": _years(responses), "endpoint": ENDPOINTS})
    counts = joined.groupBy("year", "endpoint").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("any_ok"), 1)).alias("ok_keys"),
    )
    return counts.withColumn(
        "coverage_pct", N.ratio_round1(F.col("ok_keys") * F.lit(100), F.col("keys")))


def run_summary(responses: DataFrame) -> DataFrame:
    """Per collection run: responses, ok and failed ones, retries and late landings."""
    micros = F.expr("timestampdiff(MICROSECOND, fetched_at, landed_at)")
    per_response = classify(responses).groupBy("run_id", "response_id").agg(
        F.max((F.col("outcome") == F.lit("ok")).cast("int")).alias("ok"),
        F.max((F.col("attempt") > 1).cast("int")).alias("retried"),
        F.max((micros > F.lit(24 * 3600 * 1_000_000)).cast("int")).alias("late"),
        F.max(micros).alias("delay"),
    )
    return per_response.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum(1 - F.col("ok")).cast("bigint").alias("failed"),
        F.sum("retried").cast("bigint").alias("retried"),
        F.sum("late").cast("bigint").alias("late"),
        F.expr("max(delay) div 1000000").cast("bigint").alias("max_delay_seconds"),
    )


def distinct_areas(responses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct areas with an ok response per year and endpoint.

    One mergeable HLL sketch per group (relative error about 0.8%), so the
    comparison area's many repeats cost no more than any other area.
    """
    ok = classify(responses).where(F.col("outcome") == F.lit("ok"))
    return ok.groupBy("year", "endpoint").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("area_code", lg_k)).cast("double").alias("approx_areas")
    )


# -- request grid --------------------------------------------------------------

def request_grid(area_dim: DataFrame, year_tables: list[DataFrame]) -> DataFrame:
    """Every area of the dimension times every year found in the year tables."""
    years = year_tables[0].select("year_id")
    for t in year_tables[1:]:
        years = years.unionByName(t.select("year_id"))
    year_list = bounded_values(years, "year_id", MAX_YEARS)
    if year_list is None:
        raise ValueError(f"more than {MAX_YEARS} distinct survey years")
    areas = area_dim.select("area_code").distinct()
    return _explode_years(areas, year_list)


DEFAULT_BASE_URL = "https://survey.example/data"


def request_urls(grid: DataFrame, catalog: Catalog, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Address, variable list and geography selector of every grid request.

    The variable list of each (year, endpoint) is planned from the small
    catalog; no credential is ever placed in a column.
    """
    requests = grid.withColumn("endpoint", F.explode(F.array(*[F.lit(e) for e in ENDPOINTS])))
    return _with_addresses(requests, _years(grid), catalog, base)


def refetch_requests(responses: DataFrame, catalog: Catalog, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The requests of ``refetch_list`` with their last outcome, ready to be sent."""
    return _with_addresses(refetch_list(responses), _years(responses), catalog, base, "last_outcome")


def _with_addresses(requests: DataFrame, years: list[int], catalog: Catalog, base: str, *extra: str) -> DataFrame:
    order = {"subject": SUBJECT_METRICS, "profile": PROFILE_METRICS}
    lists = []
    for y in years:
        for e in ENDPOINTS:
            codes = [c.code for c in (catalog.resolve(m, y) for m in order[e]) if c and c.endpoint == e]
            lists.append((y, e, ",".join(codes)))
    # One row per (year, endpoint): bounded by the year domain.
    lookup = requests.sparkSession.createDataFrame(lists, "year int, endpoint string, get_list string")
    return requests.join(F.broadcast(lookup), ["year", "endpoint"], "left").select(
        "area_code", "year", "endpoint", *extra,
        F.concat(F.lit(base.rstrip("/") + "/"), F.col("year").cast("string"), F.lit("/acs/acs5/"),
                 F.col("endpoint")).alias("url"),
        "get_list",
        F.concat(F.lit("zcta area:"), F.col("area_code")).alias("geo"),
    )


# -- staged panel lines ----------------------------------------------------------

def coerce_metrics(lines: DataFrame) -> DataFrame:
    """Staged text lines to numbers: sentinels, negatives and unparseable text become NULL."""
    return lines.select(
        "batch_id", "line_no", "area_code", N.clean_year("year").alias("year"),
        *[N.clean_number(m).alias(m) for m in METRICS],
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Per metric: how many staged values were kept, empty, negative or unparseable.

    Each value's status is found once, then counted by metric.
    """
    statuses = ["kept", "empty", "negative", "unparseable"]
    found = F.array(*[F.struct(F.lit(m).alias("metric"), N.text_status(m).alias("status")) for m in METRICS])
    counts = lines.select(F.inline(found)).groupBy("metric").agg(
        F.count(F.lit(1)).alias("values"), *[F.count_if(F.col("status") == s).alias(s) for s in statuses])
    names = lines.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return names.join(counts, "metric", "left").fillna(0)
