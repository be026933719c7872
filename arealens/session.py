"""Session-level helpers: where jobs may write, and bounded driver lookups.

Jobs that write (warehouse tables, CSV hand-offs, checkpoints) need a folder
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
we read it from the session. Only a local-mode session without that setting
gets a private folder of its own, because there driver and executors share
one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which
    is also registered as the checkpoint folder. A cluster session without it
    is an error: a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="arealens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count stops at ``max_rows + 1``; beyond the bound Spark keeps its own
    join choice (and adaptive execution can still split skewed partitions).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_values(df: DataFrame, column: str, limit: int) -> list | None:
    """Distinct values of a column when there are at most ``limit`` of them.

    Used to plan over small domains (survey years, endpoints) the way
    ``pivot`` does. Returns None when the domain is larger than the bound, so
    the caller can take a path that needs no driver-side list.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows if r[0] is not None)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before heavy per-row work.

    A large table arrives in many splits and is left as it is; a table stored
    as a few big row groups would otherwise be processed by a few tasks while
    the other cores wait. Streaming inputs are left to the stream's own
    partitioning.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
