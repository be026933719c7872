"""A folder of Parquet tables with atomic appends and replacements.

Plain Parquet folders cannot be replaced atomically, and no table format
with transactions (Delta, Iceberg) is available, so each table keeps a short
list of committed versions. A version names the data folders that make up
the table; readers read the newest committed version only, so they see
either the old or the new table, never a half-written one.

* ``append`` writes the new rows to a new folder and commits a version that
  adds it: the cost is the new rows, not the table.
* ``replace`` writes the whole new table to a new folder and commits a
  version with only that folder.
* A version may start from existing Parquet data (``create``) without
  copying it, so a warehouse can begin from tables that already exist.
* A commit may carry a transaction tag; a second commit with the same tag is
  skipped, which makes streaming micro-batch retries idempotent.
* A table may declare clustering columns (``meta["cluster_by"]``): new files
  are sorted by them within each task, so Parquet row-group statistics let
  later scans skip whole row groups for filters on those columns.

A commit publishes a small JSON file named after the next version number; of
two writers racing for the same number one is refused (see ``publish``). Data folders of versions that never committed are left
unreferenced and are never read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.sources.publish import publish


@dataclass(frozen=True)
class Written:
    """What one commit wrote: its row count and the folder holding those rows."""

    rows: int
    path: str | None


def _is_done(version: dict, txn: str) -> bool:
    """Whether a tag, or a later batch of the same stream, is committed already."""
    stream, _, batch = txn.rpartition("#")
    if not (stream and batch.isdigit()):
        return txn in version.get("txns", [])
    return any(int(n) >= int(batch) for s, _, n in (t.rpartition("#") for t in version.get("txns", [])) if s == stream and n.isdigit())


def _with_tag(version: dict | None, txn: str | None) -> list[str]:
    """The committed tags and a new one. Of a stream's tags, ``<stream>#<batch>``, only the last is kept."""
    tags = (version or {}).get("txns", [])
    if txn is None:
        return tags
    stream, _, batch = txn.rpartition("#")
    return [t for t in tags if not (stream and batch.isdigit() and t.rpartition("#")[0] == stream)] + [txn]


class TableStore:
    """Versioned Parquet tables under one folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.location).getFileSystem(conf)

    # -- paths ---------------------------------------------------------------
    def _versions_dir(self, name: str) -> str:
        return f"{self.location}/{name}/_versions"

    def _new_data_dir(self, name: str) -> str:
        return f"{self.location}/{name}/data/{uuid.uuid4().hex}"

    # -- version log -----------------------------------------------------------
    def _version_numbers(self, name: str) -> list[int]:
        path = self._Path(self._versions_dir(name))
        if not self._fs.exists(path):
            return []
        numbers = []
        for status in self._fs.listStatus(path):
            base = status.getPath().getName()
            if base.endswith(".json") and base[:-5].isdigit():
                numbers.append(int(base[:-5]))
        return sorted(numbers)

    def _read_version(self, name: str, number: int) -> dict:
        path = self._Path(f"{self._versions_dir(name)}/{number:012d}.json")
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def current(self, name: str) -> dict | None:
        numbers = self._version_numbers(name)
        if not numbers:
            return None
        version = self._read_version(name, numbers[-1])
        version["number"] = numbers[-1]
        return version

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def has_transaction(self, name: str, txn: str) -> bool:
        version = self.current(name)
        return version is not None and _is_done(version, txn)

    def _commit(self, name: str, version: dict, expected: int | None) -> int:
        number = 0 if expected is None else expected + 1
        if not publish(self.spark, f"{self._versions_dir(name)}/{number:012d}.json", json.dumps(version, sort_keys=True)):
            raise RuntimeError(f"table {name!r} changed during the commit; retry the job")
        return number

    # -- reading -------------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        version = self.current(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        return T.StructType.fromJson(json.loads(version["schema"]))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version of a table, with its declared schema.

        A wider ``schema`` also reads extra columns stored beside the table's
        own (NULL in files written without them).
        """
        version = self.current(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        schema = schema or T.StructType.fromJson(json.loads(version["schema"]))
        if not version["paths"]:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*version["paths"])
        return df.select(*schema.fieldNames())

    def footer_maximum(self, name: str, column: str) -> DataFrame:
        """The largest value of a column, answered from the statistics in the files' footers.

        The query belongs to a session of its own, whose settings let Spark push
        the maximum into the scan; no column is read, however large the table is.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session.read.schema(self.schema(name)).parquet(*self.current(name)["paths"]).agg(F.max(column))

    def greatest(self, name: str, column: str) -> int | None:
        """The largest value of a column; None for a table without rows."""
        return self.footer_maximum(name, column).first()[0] if self.current(name)["paths"] else None

    def meta(self, name: str) -> dict:
        version = self.current(name)
        return {} if version is None else dict(version.get("meta", {}))

    # -- writing -------------------------------------------------------------
    def create(self, name: str, schema: T.StructType, paths: list[str] | None = None,
               meta: dict | None = None) -> bool:
        """Create a table if absent, optionally starting from existing Parquet data.

        Returns False, changing nothing, when the table already exists.
        """
        if self.exists(name):
            return False
        version = {"schema": schema.json(), "paths": list(paths or []), "rows": None,
                   "meta": dict(meta or {}), "txns": []}
        self._commit(name, version, None)
        return True

    def _write(self, name: str, df: DataFrame, schema: T.StructType,
               extra: list[str] | None = None, cluster_by: list[str] | None = None) -> tuple[str, int]:
        path = self._new_data_dir(name)
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *(extra or []))
        if cluster_by:
            ordered = ordered.sortWithinPartitions(*cluster_by)
        ordered.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, int(observed.get["rows"])

    def read_written(self, name: str, written: Written) -> DataFrame:
        """Only the rows one commit wrote, with the table's schema."""
        schema = self.schema(name)
        if written.path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(written.path).select(*schema.fieldNames())

    def append(self, name: str, df: DataFrame, txn: str | None = None,
               meta: dict | None = None, extra: list[str] | None = None) -> Written:
        """Append rows as one commit; returns what was written.

        ``extra`` columns are stored in the new files beside the table's
        columns; readers of the table never see them, but ``read_written``
        with a wider schema can.
        """
        version = self.current(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        if txn is not None and _is_done(version, txn):
            return Written(0, None)
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        path, rows = self._write(name, df, schema, extra, version.get("meta", {}).get("cluster_by"))
        new = {
            "schema": version["schema"],
            "paths": version["paths"] + [path],
            "rows": None if version.get("rows") is None else version["rows"] + rows,
            "meta": {**version.get("meta", {}), **(meta or {})},
            "txns": _with_tag(version, txn),
        }
        self._commit(name, new, version["number"])
        return Written(rows, path)

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                txn: str | None = None, meta: dict | None = None) -> Written:
        """Replace the whole table as one commit; returns what was written.

        ``df`` may read the table itself: the new rows are fully written
        before the new version becomes visible.
        """
        version = self.current(name)
        if version is not None and txn is not None and _is_done(version, txn):
            return Written(0, None)
        if schema is None:
            if version is None:
                raise KeyError(f"no table {name!r} in {self.location}; pass a schema")
            schema = T.StructType.fromJson(json.loads(version["schema"]))
        merged_meta = {**(version or {}).get("meta", {}), **(meta or {})}
        path, rows = self._write(name, df, schema, cluster_by=merged_meta.get("cluster_by"))
        new = {
            "schema": schema.json(),
            "paths": [path],
            "rows": rows,
            "meta": merged_meta,
            "txns": _with_tag(version, txn),
        }
        self._commit(name, new, None if version is None else version["number"])
        return Written(rows, path)

    # -- bucketed tables -------------------------------------------------------
    @staticmethod
    def _bucket_of(path: str, column: str) -> int | None:
        leaf = path.rstrip("/").rsplit("/", 1)[-1]
        prefix = f"{column}="
        return int(leaf[len(prefix):]) if leaf.startswith(prefix) else None

    def read_buckets(self, name: str, column: str, buckets: list[int]) -> DataFrame:
        """Only the rows stored under the given bucket values of ``column``."""
        version = self.current(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        wanted = set(buckets)
        paths = [p for p in version["paths"] if self._bucket_of(p, column) in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def replace_buckets(self, name: str, df: DataFrame, column: str, buckets: list[int],
                        txn: str | None = None, meta: dict | None = None) -> Written:
        """Replace the rows of the given buckets in one commit; other buckets stay as they are.

        ``df`` holds the complete new rows of those buckets plus the bucket
        column; each bucket is written to its own folder, so a later commit
        can replace it alone.
        """
        version = self.current(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.location}")
        if txn is not None and _is_done(version, txn):
            return Written(0, None)
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        path = self._new_data_dir(name)
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], column)
        (ordered.observe(observed, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(column).parquet(path))
        rows = int(observed.get["rows"])
        written = [status.getPath().toString() for status in self._fs.listStatus(self._Path(path))
                   if status.isDirectory() and status.getPath().getName().startswith(f"{column}=")]
        touched = set(buckets)
        kept = [p for p in version["paths"] if self._bucket_of(p, column) not in touched]
        new = {
            "schema": version["schema"],
            "paths": kept + written,
            "rows": None,
            "meta": {**version.get("meta", {}), **(meta or {})},
            "txns": _with_tag(version, txn),
        }
        self._commit(name, new, version["number"])
        return Written(rows, path)

    def rows(self, name: str) -> int | None:
        """Row count recorded by the newest commit, when every part was written here."""
        version = self.current(name)
        return None if version is None else version.get("rows")
