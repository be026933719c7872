"""Removal of repeated line runs by a suffix array over line ids.

Every line with words that occurs twice has an id, so a document is a sequence of ids
and each line starts a suffix. The suffixes are sorted by prefix doubling: the
rank of a suffix by its first 2k lines comes from the ranks by k lines of the
suffix itself and of the one k lines on. A round sorts these pairs over the
cluster, so ranks are places in a global order. Suffixes that no other shares
the prefix with have an interval of their own and drop out, which leaves little
to sort after the first rounds.

Suffixes of equal rank form an interval of a common prefix. A run is worth
removing from MIN_WORDS words on. How many lines that takes is a property of
the lines themselves, so all copies of a run agree on it, and two ranks that
overlap give the interval for any number of lines. Within each interval all
copies but the first (by document id, then place) are marked; marked windows that
overlap merge into the maximal repeated runs, which are cut from the texts.

Results for odd input: NULL texts stay NULL, texts without repeated runs stay as
they are; lines without words count only inside a removed run; rows that repeat
an id and text are one document and are cleaned alike; a NULL id comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.common import ROW, WORD, bind, pack, read, row_key, staged, text_of, unpack

#: Fewest words of a repeated run that is removed.
MIN_WORDS = 50
#: What names a document: two hashes of 64 bits, as one isn't unique among billions of texts.
KEY = ["key", "twin"]


def _twin(docs: DataFrame) -> Column:
    """A second hash of a document, from its columns in the other order."""
    return row_key(docs, "text", "doc_id")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, key, twin, pos, line, check, words`` of each line with words.

    ``pos`` is its place among them, ``line`` and ``check`` are two hashes of it.
    """
    # Keys are made before the texts are taken apart, so once a document and not once a line.
    whole = docs.select(docs["doc_id"].alias("doc"), row_key(docs, "doc_id", "text").alias("key"), _twin(docs).alias("twin"),
                        F.filter(F.split(text_of(docs["text"]), "\n"), _has_words).alias("lines"))
    rows = whole.select("doc", *KEY, F.posexplode("lines").alias("pos", "x"))
    return rows.select("doc", *KEY, "pos", F.xxhash64("x").alias("line"), F.xxhash64(F.lit(1), "x").alias("check"),
                       F.regexp_count("x", F.lit(WORD)).alias("words"))


def _has_words(line: Column) -> Column:
    return line.rlike(WORD)


def _shared_lines(lines: DataFrame) -> DataFrame:
    """``doc, key, twin, pos, words, rank`` of the lines that occur twice; equal lines have equal ranks."""
    repeated = lines.groupBy("line", "check").agg(F.count("*").alias("n")).where("n > 1")
    repeated = staged(repeated.select("line", "check", F.monotonically_increasing_id().alias("rank")), "lines-repeated")
    shared = lines.join(repeated, ["line", "check"]).select("doc", *KEY, "pos", "words", "rank")
    return staged(shared.distinct(), "lines-shared")  # repeated rows are one document


def _windows(shared: DataFrame) -> DataFrame:
    """``doc, key, twin, start, size``: the fewest lines from each line on, and up to it, that have MIN_WORDS words.

    A window with a line that occurs nowhere else has no copy and is left out.
    """
    document = Window.partitionBy(*KEY)
    rows = shared.withColumn("upto", F.sum("words").over(document.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("before", F.col("upto") - F.col("words"))
    for name, order, low, high in (("ahead", "before", 0, MIN_WORDS - 1), ("behind", "upto", 1 - MIN_WORDS, 0)):
        frame = document.orderBy(order).rangeBetween(low, high)
        rows = rows.withColumn(name, F.struct(
            F.min("pos").over(frame).alias("start"), F.count("*").over(frame).cast("int").alias("size"),
            F.max("pos").over(frame).alias("end"), (F.max("upto").over(frame) - F.min("before").over(frame)).alias("words")))
    windows = rows.select("doc", *KEY, F.explode(F.array("ahead", "behind")).alias("w")).select("doc", *KEY, "w.*")
    whole = (F.col("words") >= MIN_WORDS) & (F.col("end") - F.col("start") + 1 == F.col("size"))
    return windows.where(whole).select("doc", *KEY, "start", "size").distinct()


def _suffix_ranks(ranks: DataFrame, longest: int) -> DataFrame:
    """``key, twin, pos, level, rank``: ranks by the first 2**level lines, of suffixes that share them with others."""
    parts = int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels, size = [ranks.withColumn("level", F.lit(0))], 1
    while 2 * size <= longest and not ranks.isEmpty():
        ahead = ranks.select(*KEY, (F.col("pos") - size).alias("pos"), F.col("rank").alias("next"))
        spread = F.xxhash64("key", "pos")  # lets a passage that very many texts have lie in several parts
        order = ranks.join(ahead, [*KEY, "pos"]).repartitionByRange(parts, "rank", "next", spread).sortWithinPartitions("rank", "next")
        order = staged(order.withColumn("place", F.monotonically_increasing_id()), "lines-order")
        shared = order.groupBy("rank", "next").agg(F.min("place").alias("new"), F.count("*").alias("n")).where("n > 1").drop("n")
        ranks = staged(order.join(staged(shared, "lines-intervals"), ["rank", "next"]).select(*KEY, "pos", F.col("new").alias("rank")), "lines-ranks")
        levels.append(ranks.withColumn("level", F.lit(len(levels))))
        size *= 2
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``key, twin, runs``: for each document with later copies of line runs, their first and last line.

    Lines are counted from 0 among those with words.
    """
    shared = _shared_lines(staged(_lines(docs), "lines"))
    ranks = _suffix_ranks(shared.select(*KEY, "pos", "rank"), MIN_WORDS)
    level = F.floor(F.log2(F.col("size") + 0.5)).cast("int")
    windows = _windows(shared).withColumns({"level": level, "tail": F.col("start") + F.col("size") - F.pow(F.lit(2), level).cast("int")})
    head = ranks.select(*KEY, "level", F.col("pos").alias("start"), F.col("rank").alias("a"))
    tail = ranks.select(*KEY, "level", F.col("pos").alias("tail"), F.col("rank").alias("b"))
    windows = staged(windows.join(head, [*KEY, "level", "start"]).join(tail, [*KEY, "level", "tail"]), "lines-windows")
    place = F.struct("doc", *KEY, "start")
    first = windows.groupBy("size", "a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(staged(first, "lines-first"), ["size", "a", "b"]).where(
        (F.col("key") != F.col("first.key")) | (F.col("twin") != F.col("first.twin")) | (F.col("start") >= F.col("first.start") + F.col("size")))
    order = Window.partitionBy(*KEY).orderBy("start")
    joined = later.select(*KEY, "start", (F.col("start") + F.col("size") - 1).alias("end")).withColumn(
        "before", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    joined = joined.withColumn("run", F.sum(F.when(F.col("start") <= F.col("before") + 1, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = joined.groupBy(*KEY, "run").agg(F.min("start").alias("from"), F.max("end").alias("to"))
    return runs.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("runs"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without later copies of line runs, and how many lines each lost (``n_removed``)."""
    runs = staged(repeated_runs(docs), "lines-runs")
    rows = pack(docs, key=row_key(docs, "doc_id", "text"), twin=_twin(docs), text=docs["text"])
    rows = rows.join(runs.hint("merge"), KEY, "left")  # runs grow with the corpus: the same plan at every size

    def cut(lines: Column, runs: Column) -> Column:
        start = lambda i: F.coalesce(F.get(runs, i - 1)["to"] + 1, F.lit(0))
        gaps = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: F.slice(
            lines, start(i) + 1, F.coalesce(F.get(runs, i)["from"], F.size(lines)) - start(i)))
        removed = F.aggregate(runs, F.lit(0), lambda a, r: a + r["to"] - r["from"] + 1)
        return F.struct(F.array_join(F.flatten(gaps), "\n").alias("text"), removed.cast("long").alias("n_removed"))

    def cleaned(lines: Column) -> Column:
        worded = F.filter(F.transform(lines, lambda x, i: F.when(_has_words(x), i)), lambda i: i.isNotNull())
        runs = bind(worded, lambda at: F.transform("runs", lambda r: F.struct(
            F.get(at, r["from"]).alias("from"), F.get(at, r["to"]).alias("to"))))
        return bind(runs, lambda r: cut(lines, r))

    whole = F.struct("text", F.lit(0).cast("long").alias("n_removed"))
    rows = rows.withColumn("clean", F.when(F.col("runs").isNull(), whole).otherwise(bind(F.split("text", "\n"), cleaned)))
    rows = rows.select(ROW, "clean.*")
    return unpack(rows, "text", "n_removed")


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier document or passage has."""
    return without_repeats(read(spark, root, "documents").select("doc_id", "text"))
