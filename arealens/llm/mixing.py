"""Mixing sources to target weights.

The words of each source are summed once. A budget of words is shared among
the sources by weight; a source that would pass its ceiling stops there, and
the excess is shared again by weight until none is above. A source's target
over its size is its repetition rate: each document is taken floor(rate)
times, and once more if a coin that depends only on the document and a seed
falls below the fraction. Reruns therefore agree, on any number of executors.

Results for odd input: a NULL or empty text has size 0; NULL is a source of
its own; a source without words gets target 0 and rate 0; documents without
an id get a coin by their text; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.common import ROW, WORD, pack, read, staged, text_of, unpack

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words to take in all, and at most from one source, as multiples of what there is.
BUDGET, CEILING = 1.5, 2.0
SEED = 20


def text_size(text: Column) -> Column:
    """The number of words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, weight``: the sources by code point, NULL last, with weights that repeat."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)).cast("double"))


def source_targets(sources: DataFrame, budget: float = BUDGET, ceiling: float = CEILING) -> DataFrame:
    """``sources`` with ``target`` and ``rate``; one row per source throughout.

    In order of ceiling per weight, the sources that end at their ceiling come
    first. The level, words per unit of weight, is what is left for the others.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (budget * F.sum("source_size").over(every) - (F.sum("most").over(order) - F.col("most"))) / (
        F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight"))
    filled = (sources.withColumn("most", ceiling * F.col("source_size")).withColumn("level", level)
              .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(every)))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).cast("double")
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return staged(filled.select("source", "source_size", target.alias("target"), rate.alias("rate")), "mixing-targets")


def _coin(docs: DataFrame, seed: int) -> Column:
    """A number from 0 to 1 that depends on the document and the seed alone."""
    value = F.xxhash64(F.lit(seed), *[docs[c] for c in ("doc_id", "text") if c in docs.columns])
    return F.shiftrightunsigned(value, 11) / F.lit(2.0**53)


def _with_rate(rows: DataFrame, targets: DataFrame) -> DataFrame:
    rows = rows.join(targets, rows["_source"].eqNullSafe(targets["source"]))
    return rows.withColumn("copies", F.floor("rate") + (F.col("_coin") < F.col("rate") - F.floor("rate")).cast("long"))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents with ``source_size``, ``target`` and ``copies``, how often the mix takes each."""
    rows = pack(docs, _coin=_coin(docs, seed), _source=docs["source"])
    return unpack(_with_rate(rows, targets), "source_size", "target", "copies")


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    sizes = docs.select("source", text_size(text_of(docs["text"])).alias("size"))
    rows = pack(docs, _coin=_coin(docs, seed), _source=docs["source"])
    rows = _with_rate(rows, source_targets(cyclic_weights(sizes)))
    return unpack(rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read(spark, root, "documents")
    size = text_size(text_of(docs["text"]))
    rows = staged(docs.select("doc_id", docs["source"].alias("_source"), size.alias("size"), _coin(docs, SEED).alias("_coin")), "mixing-sizes")
    targets = source_targets(cyclic_weights(rows.select(F.col("_source").alias("source"), "size")))
    return _with_rate(rows, targets).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
