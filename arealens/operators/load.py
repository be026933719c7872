"""Load operators: insert-only dimension merges and fact rows from staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import numeric as N
from arealens.operators.positions import with_positions
from arealens.schema import FACT_SCHEMA, METRICS, WHOLE_METRICS


def new_dimension_rows(target: DataFrame, source: DataFrame, key: str, order: str,
                       columns: list[str]) -> DataFrame:
    """Source rows whose key the target lacks: the first by ``order`` for each key.

    Insert-only: existing target rows always win. ``min(struct(order, ...))``
    picks the first offered row per key with partial aggregation, and the
    left anti join against the target's keys drops known keys. Keys compare
    exactly; a NULL key is never offered.
    """
    first = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(order, *columns)).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])
    )
    return first.join(target.select(key), key, "left_anti")


def insert_only_merge(target: DataFrame, source: DataFrame, key: str, order: str,
                      columns: list[str]) -> DataFrame:
    """The target after an insert-only merge (target rows plus new keys)."""
    added = new_dimension_rows(target, source, key, order, columns)
    return target.select(key, *columns).unionByName(added)


def fact_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Staged panel lines as fact rows without ids.

    Metrics are cleaned; income and rent are truncated toward zero to whole
    numbers; the year text must be an integer, or the load fails. Area codes
    are copied exactly. ``batch_id`` and ``line_no`` are kept for ordering.
    """
    year = N.clean_year("year")
    checked_year = F.when(
        year.isNull(),
        F.raise_error(F.concat(F.lit("staged line has a year that is not an integer: batch "),
                               F.col("batch_id").cast("string"), F.lit(" line "),
                               F.col("line_no").cast("string"))),
    ).otherwise(year)
    metrics = []
    for m in METRICS:
        cleaned = N.clean_number(m)
        metrics.append((N.truncate_whole(cleaned) if m in WHOLE_METRICS else cleaned).alias(m))
    return lines.select(
        "batch_id", "line_no", "area_code", checked_year.cast("int").alias("year_id"), *metrics
    )


def fact_rows_from_panel(panel: DataFrame, start: int) -> DataFrame:
    """Every panel row as a fact row, numbered from ``start`` + 1 by year, then area code."""
    rows = panel.select("area_code", F.col("year").alias("year_id"),
                        *[(N.truncate_whole(F.col(m)) if m in WHOLE_METRICS else F.col(m)).alias(m) for m in METRICS])
    return with_positions(rows, ["year_id", "area_code"], name="fact_id", start=start).select(*FACT_SCHEMA.fieldNames())


def number_facts(rows: DataFrame, start: int) -> DataFrame:
    """Fact ids start+1, start+2, ... in (batch_id, line_no) order, as fact-table rows."""
    numbered = with_positions(rows, ["batch_id", "line_no"], name="fact_id", start=start)
    return numbered.select(*FACT_SCHEMA.fieldNames())


def first_new_keys(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Lines whose (area, year) is not yet in the facts, the first line per key.

    A NULL area code matches no fact row.
    """
    cols = [c for c in rows.columns if c not in ("batch_id", "line_no")]
    first = rows.groupBy("area_code", "year_id").agg(
        F.min(F.struct("batch_id", "line_no", *[c for c in cols if c not in ("area_code", "year_id")]))
        .alias("_first")
    ).select("area_code", "year_id", "_first.*")
    known = facts.where(F.col("area_code").isNotNull()).select("area_code", "year_id").distinct()
    return first.join(known, ["area_code", "year_id"], "left_anti")
