"""Global row positions without funnelling rows through one task.

A global ``row_number()`` needs a window without a partition key, which
Spark runs in a single task. Instead we range-partition on the ordering
columns (a hot key is split across partitions by the sampled bounds), sort
within partitions, number rows inside each partition, checkpoint that, and
add the running row count of the earlier partitions. Only one small row per
partition reaches the driver.

The same positions give exact competition ranks and exact medians as
aggregations over positions, again with no single-task step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.session import broadcast_if_bounded, shared_dir

_PART = "_part"
_ROW = "_row"
# Per-group tables up to this many rows are broadcast to the rows they annotate.
MAX_BROADCAST_GROUPS = 100_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_positions(df: DataFrame, order: list, name: str = "_pos",
                   start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + 1-based position of the row in ``order``.

    ``order`` holds column names or sort expressions. Rows that tie on every
    ordering column get distinct but arbitrary positions.
    """
    return _placed(df, order, name, start).drop(_PART)


def _placed(df: DataFrame, order: list, name: str = "_pos", start: Column | int = 0) -> DataFrame:
    """``with_positions`` with the number of the sorted part that holds each row (``_part``)."""
    shared_dir(df.sparkSession)
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    numbered = (
        df.repartitionByRange(_partitions(df), *order_exprs)
        .sortWithinPartitions(*order_exprs)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_PART]):
        offsets.append((row[_PART], running))
        running += row["n"]
    # One row per partition: bounded by the partition count, so it is broadcast.
    lookup = df.sparkSession.createDataFrame(offsets, f"{_PART} int, _offset long")
    base = F.lit(start) if isinstance(start, int) else start
    within = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        numbered.join(F.broadcast(lookup), _PART, "left")
        .withColumn(name, base + F.coalesce(F.col("_offset"), F.lit(0)) + within + 1)
        .drop(_ROW, "_offset")
    )


def _row_hash(df: DataFrame):
    """A deterministic per-row key that lets range partitioning split runs of equal values."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def competition_rank_desc(df: DataFrame, groups: list[str], value: str,
                          rank: str = "rank", size: str = "size") -> DataFrame:
    """rank = 1 + number of rows in the group with a strictly greater value.

    Rows with a NULL value are dropped. ``size`` is the number of ranked rows
    in the group. Ties share a rank. A row hash orders ties, so even a value
    shared by a third of all rows lies in many sorted parts. Its first position
    is found from one row per part and handed back to each part separately,
    so that no task gathers all rows of a value.
    """
    ranked = df.where(F.col(value).isNotNull())
    pos = _placed(ranked, [*groups, F.col(value).desc(), _row_hash(ranked)])
    group_start = broadcast_if_bounded(
        pos.groupBy(*groups).agg(F.min("_pos").alias("_g0"), F.count(F.lit(1)).alias(size)),
        MAX_BROADCAST_GROUPS)
    value_start = pos.groupBy(_PART, *groups, value).agg(F.min("_pos").alias("_v0")).withColumn(
        "_v0", F.min("_v0").over(Window.partitionBy(*groups, value)))
    return (
        pos.join(value_start, [_PART, *groups, value])
        .join(group_start, groups)
        .withColumn(rank, (F.col("_v0") - F.col("_g0") + 1).cast("int"))
        .drop(_PART, "_pos", "_v0", "_g0")
    )


def exact_median(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even).

    NULL values are ignored. Returns groups, ``median_value`` and ``count``.
    """
    valued = df.where(F.col(value).isNotNull())
    pos = with_positions(valued, [*groups, value, _row_hash(valued)])
    starts = broadcast_if_bounded(
        pos.groupBy(*groups).agg(F.min("_pos").alias("_g0"), F.count(F.lit(1)).alias("count")),
        MAX_BROADCAST_GROUPS)
    rank = F.col("_pos") - F.col("_g0") + 1
    lower = F.floor((F.col("count") + 1) / 2)
    upper = F.floor(F.col("count") / 2) + 1
    middle = pos.join(starts, groups).where((rank == lower) | (rank == upper))
    return middle.groupBy(*groups, "count").agg(F.avg(value).alias("median_value"))
