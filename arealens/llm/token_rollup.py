"""Token counts by source, language and tokenizer version, kept current by signed changes.

A change says what a document counted before and what it counts now; an insert
has no before and a delete no now. Both sides are summed with their signs per
source, language and tokenizer, so a batch adds a small table of differences
and no earlier batch is ever read to apply it. Totals are the sum of all
committed batches.

A batch is committed by a marker named after it, which appears whole and never
replaces another (see ``publish``). So a writer that stops at any point leaves a batch that can be applied again, and
applying a batch twice changes nothing. ``merge`` folds the batches so far into
one table, so that totals don't read ever more files.

Results for odd input: NULL source, language or tokenizer are values like any
other; NULL counts are 0; an empty batch commits and adds nothing; repeated
change rows count as often as they occur.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.session import shared_dir
from arealens.sources.publish import publish

KEYS = ("source", "lang", "tokenizer")
SIDE = "struct<source: string, lang: string, tokenizer: string, n_tokens: bigint>"
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


class TokenRollup:
    """The rollup stored in the folder ``location``.

    ``data/<part>`` holds tables of differences, ``committed/<batch>`` the name
    of a batch's part. ``merged/<n>`` names the n-th merged part, and
    ``folded/<part>`` lists the parts that are in it.
    """

    def __init__(self, spark: SparkSession, location: str):
        shared_dir(spark)
        self.spark, self.location = spark, location.rstrip("/")
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.store = self.path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _publish(self, name: str, part: str) -> bool:
        """Create the file ``name`` that says ``part``; False if there is one."""
        return publish(self.spark, f"{self.location}/{name}", part)

    def _written(self, totals: DataFrame) -> str:
        part = uuid.uuid4().hex
        totals.where("n_documents <> 0 OR n_tokens <> 0").write.parquet(f"{self.location}/data/{part}")
        return part

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes ``old, new`` (see SIDE); False if it is committed already."""
        marker = f"committed/batch-{quote(batch, safe='')}"  # Spark doesn't read names that start with a dot or underscore
        if self.store.exists(self.path(f"{self.location}/{marker}")):
            return False
        sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").cast(SIDE).alias("side")), F.struct(F.lit(-1).alias("sign"), F.col("old").cast(SIDE).alias("side")))
        signed = changes.select(F.explode(sides).alias("x")).where("x.side IS NOT NULL").select("x.sign", "x.side.*")
        totals = signed.groupBy(*KEYS).agg(F.sum(F.col("sign").cast("long")).alias("n_documents"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
        return self._publish(marker, self._written(totals))

    def _names(self, folder: str) -> list[str]:
        path = self.path(f"{self.location}/{folder}")
        names = [f.getPath().getName() for f in self.store.listStatus(path)] if self.store.exists(path) else []
        return [name for name in names if not name.startswith(".")]  # drafts of writers that stopped

    def _committed(self) -> DataFrame | None:
        """The parts of all batches committed by now."""
        if not self._names("committed"):
            return None
        return self.spark.read.text(f"{self.location}/committed").select(F.col("value").alias("part")).checkpoint()

    def _current(self, committed: DataFrame) -> tuple[int, list[str]]:
        """How often batches were merged, and the parts that make up the totals: the last merged one, and those that came later."""
        merges = max(map(int, self._names("merged")), default=0)
        if merges:
            merged = self.spark.read.text(f"{self.location}/merged/{merges}").first().value
            folded = self.spark.read.schema("part string").parquet(f"{self.location}/folded/{merged}")
            return merges, [merged, *[r.part for r in committed.join(folded, "part", "left_anti").collect()]]
        return merges, [r.part for r in committed.collect()]

    def _summed(self, parts: list[str]) -> DataFrame:
        rows = self.spark.read.schema(TOTALS).parquet(*[f"{self.location}/data/{part}" for part in parts])
        return rows.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))

    def merge(self) -> bool:
        """Fold all committed batches into one part; False if there are none or another writer did so meanwhile."""
        committed = self._committed()
        if committed is None:
            return False
        merges, parts = self._current(committed)
        part = self._written(self._summed(parts))
        committed.write.parquet(f"{self.location}/folded/{part}")
        return self._publish(f"merged/{merges + 1}", part)

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups without documents are left out."""
        committed = self._committed()
        if committed is None:
            return self.spark.createDataFrame([], TOTALS)
        return self._summed(self._current(committed)[1]).where("n_documents <> 0 OR n_tokens <> 0")
