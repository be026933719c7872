"""Reshaping the fact table: per-area-year values, long form and scaling.

All of these are aggregations with map-side partial aggregation, so a hot
area or year never sends all of its rows to one task: each task first
reduces its own rows, and only one partial row per key crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.schema import METRICS


def area_year_values(facts: DataFrame, metrics=METRICS) -> DataFrame:
    """v(area, year, metric): the largest non-NULL value per area and year.

    Rows with a NULL area code are ignored; repeated loads of the same area
    and year therefore do not change the value. Values become doubles.
    """
    return (
        facts.where(F.col("area_code").isNotNull())
        .groupBy("area_code", "year_id")
        .agg(*[F.max(m).cast("double").alias(m) for m in metrics])
    )


def to_long(df: DataFrame, ids: list[str], metrics=METRICS, name: str = "measure",
            value: str = "value") -> DataFrame:
    """One row per input row and metric column: (ids..., name, value as double).

    NULL values stay as rows.
    """
    wide = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(ids, list(metrics), name, value)


def bounds_by(long_df: DataFrame, key: str | None, value: str = "value") -> DataFrame:
    """Least and greatest non-NULL value per key (or overall when key is None)."""
    aggs = [F.min(value).alias("lo"), F.max(value).alias("hi")]
    if key is None:
        return long_df.agg(*aggs)
    return long_df.groupBy(key).agg(*aggs)


def scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo); NULL for a NULL value or an empty range."""
    return F.when(value.isNotNull() & (hi != lo), (value - lo) / (hi - lo))


def scaled_to_range(df: DataFrame, value: str, name: str = "scaled") -> DataFrame:
    """Add ``name``: ``value`` placed in the range of all its non-NULL values.

    The range is one scalar subquery (least and greatest together), computed
    once with partial aggregation and bound to a single column, so there is
    no cross join and no second pass per reference.
    """
    bounds = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    return (
        df.withColumn("_range", bounds)
        .withColumn(name, scaled(F.col(value), F.col("_range.lo"), F.col("_range.hi")))
        .drop("_range")
    )


def conditional_max(value: str, key: str, wanted, alias: str) -> Column:
    """The largest ``value`` among rows whose ``key`` equals ``wanted``."""
    return F.max(F.when(F.col(key) == F.lit(wanted), F.col(value))).alias(alias)


def pivot_periods(df: DataFrame, keys: list[str], metric: str, periods, names: list[str],
                  period: str = "year_id") -> DataFrame:
    """One row per key and one column per period: the largest value of that period.

    Conditional maxima plan one exchange with partial aggregation (``pivot``
    plans two); keys lacking some or all periods still get a row, with NULLs.
    """
    return df.groupBy(*keys).agg(
        *[conditional_max(metric, period, p, n) for p, n in zip(periods, names)]
    )


def filter_measures(long_df: DataFrame, names, measure: str = "measure") -> DataFrame:
    """Keep the long-form rows of the listed measures."""
    return long_df.where(F.col(measure).isin(list(names)))


def sum_measures(df: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """Sum each measure per dimension values; a sum of only NULLs is NULL."""
    return df.groupBy(*dims).agg(*[F.sum(m).alias(m) for m in measures])


def sort_by(df: DataFrame, column: str, descending: bool = True, tie: str = "area_code") -> DataFrame:
    """Order by a metric with NULLs last in either direction, ties by ``tie`` ascending."""
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return df.orderBy(key, F.col(tie).asc_nulls_last())


def manual_position(area: Column, order: list[str] | tuple[str, ...]) -> Column:
    """1-based place of the area in a manual order list, NULL when absent."""
    if not order:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(a) for a in order]), area)
    return F.when(pos > 0, pos.cast("int"))
