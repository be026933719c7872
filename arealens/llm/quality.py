"""Quality rules: plain limits per text, then robust multivariate outliers per language and source.

Each text gives a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate finds the centre and the
scatter of the three quarters of documents that lie closest together, and a
document whose Mahalanobis distance from them is too large is rejected. The
estimate repeats concentration steps from two starts (robust and classical)
and keeps the one of smaller determinant.

A concentration step needs one aggregation: documents are counted into narrow
bins of distance, each bin with the sums that a mean and a covariance need, so
the closest share is a run of bins and no group is ever gathered or sorted.

Results for odd input: a NULL or empty text has no words and fails the plain
limits; NULL language or source is a value like any other; groups where too few
documents pass the plain limits for an estimate are pooled by language, and what
is still too small is measured against all documents; if fewer than MIN_GROUP
pass in all, every one of them is kept; repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.common import ROW, WORD, bind, read, staged, text_of, unpack, words_of

#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 5
#: Plain limits: fewest words, and the highest percentage of repeated words.
MIN_WORDS, MAX_REPEATED = 10, 20
#: Share of a group that the estimate rests on, and what makes its scatter
#: consistent for normal data of four dimensions at that share.
SHARE, CONSISTENCY = 0.75, 1.487
#: Fewest documents within the plain limits of a group with estimates of its own.
MIN_GROUP = 200
#: Concentration steps from each start.
STEPS = 4
#: Parts that the rows of each group are dealt into, so that no task gets a whole group.
PARTS = 64
#: Least standard deviation taken for each statistic, so that statistics which
#: are zero for nearly every document don't turn small traces into outliers.
LEAST_SCATTER = (0.05, 0.08, 0.16, 0.16)
#: Largest Mahalanobis distance of a kept document.
MAX_DISTANCE = 4.5

#: The group of documents that have no estimates of their own; it rests on all documents.
WHOLE = "all"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VECTOR = ("x0", "x1", "x2", "x3")


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more; each word counts once."""
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(ordered, lambda s: F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
            | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    return F.coalesce(bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def text_statistics(text: Column) -> Column:
    """Counts of a whole text: words, their characters, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _vector() -> list[Column]:
    """The statistics as shares, transformed to near-normal spread.

    Fifty words of five letters are added to every text, so that the mean word
    length of a short text isn't an outlier by chance.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)), F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.least(F.col("n_dup_lines") * 10 / (words + 50), F.lit(1.0))), F.sqrt(F.col("n_repeat_words") / words)]


def _with_group(stats: DataFrame) -> DataFrame:
    """Each row's group: its language and source, or the pool it falls into.

    Only rows within the plain limits count, as estimates rest on them alone.
    """
    own = F.xxhash64(F.coalesce("lang", F.lit("\x00")), F.coalesce("source", F.lit("\x00")))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n"))
    groups = (stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"), F.min(own).cast("string").alias("own"))
              .withColumn("pool", F.sum(small).over(Window.partitionBy("lang")))
              .select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"),
                      F.when(F.col("n") >= MIN_GROUP, F.col("own"))
                      .when(F.col("pool") >= MIN_GROUP, F.concat(F.lit("lang "), F.coalesce("lang", F.lit("\x00"))))
                      .otherwise(WHOLE).alias("grp")))
    same = stats["lang"].eqNullSafe(F.col("g_lang")) & stats["source"].eqNullSafe(F.col("g_source"))
    return stats.join(staged(groups, "quality-groups"), same).drop("g_lang", "g_source")


def _estimates(sums: DataFrame) -> DataFrame:
    """Mean, inverse Cholesky factor and log determinant from count, sums and sums of products."""
    size = range(len(VECTOR))
    out = sums.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in size})
    for j in size:  # the Cholesky factor, column by column
        for i in range(j, len(VECTOR)):
            spread = (F.col(f"p{j}{i}") / F.col("n") - F.col(f"m{j}") * F.col(f"m{i}")) * CONSISTENCY
            spread = F.greatest(spread, F.lit(0.0)) + LEAST_SCATTER[i] ** 2 if i == j else spread
            rest = spread - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in size:  # its inverse
        for j in range(i + 1):
            inner = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", (F.lit(1.0) if i == j else -inner) / F.col(f"l{i}{i}"))
    logdet = sum((F.log(f"l{i}{i}") for i in size), F.lit(0.0))
    return out.select("grp", "start", logdet.alias("logdet"), *[f"m{i}" for i in size], *[f"w{i}{j}" for i in size for j in range(i + 1)])


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from its joined estimates."""
    return sum((F.pow(sum((F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)), 2)
                for i in range(len(VECTOR))), F.lit(0.0))


def _sums() -> list[Column]:
    """The count, sums and sums of products of the statistic vector."""
    size = range(len(VECTOR))
    return [F.count("*").cast("double").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in size],
            *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in size for j in range(i, len(VECTOR))]]


def scatter_estimates(vectors: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group ``grp`` of vectors."""
    size = range(len(VECTOR))
    classical = vectors.groupBy("grp").agg(*_sums()).where(F.col("n") >= MIN_GROUP)
    quartiles = vectors.groupBy("grp").agg(
        F.count("*").cast("double").alias("n"),
        *[F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i in size]).where(F.col("n") >= MIN_GROUP)
    middle = lambda i: F.col(f"q{i}")[1]
    robust = quartiles.select(  # as if from sums: the median, and a variance from the quartiles' distance
        "grp", "n", *[(middle(i) * F.col("n")).alias(f"s{i}") for i in size],
        *[(F.col("n") * (middle(i) * middle(j) + (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else 0))).alias(f"p{i}{j}")
          for i in size for j in range(i, len(VECTOR))])
    starts = robust.withColumn("start", F.lit(0)).unionByName(classical.withColumn("start", F.lit(1)))
    found = staged(_estimates(starts), "quality-estimates")
    totals = [c for c in classical.columns if c != "grp"]
    dealt = vectors.withColumn("part", F.monotonically_increasing_id() % PARTS)
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    for _ in range(STEPS):
        near = F.floor(F.log2(_distance() + 1e-3) * 16)
        bins = dealt.join(found.withColumn("part", every_part), ["grp", "part"]).withColumn("bin", near).groupBy("grp", "start", "bin").agg(*_sums())
        order = Window.partitionBy("grp", "start").orderBy("bin")
        closest = (bins.withColumn("before", F.sum("n").over(order) - F.col("n"))
                   .withColumn("total", F.sum("n").over(Window.partitionBy("grp", "start")))
                   .where(F.col("before") < F.col("total") * SHARE))
        found = staged(_estimates(closest.groupBy("grp", "start").agg(*[F.sum(c).alias(c) for c in totals])), "quality-estimates")
    best = found.groupBy("grp").agg(F.min_by(F.struct(*found.columns[1:]), F.struct("logdet", "start")).alias("e"))
    return staged(best.select("grp", "e.*"), "quality-estimates")


def judged(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """The documents with their statistics, ``base_failed``, ``distance`` and ``kept``.

    The statistics are written out once beside the documents; without
    ``keep_text`` the texts stay behind, for callers who only want verdicts.
    """
    rows = docs if keep_text else docs.drop("text")
    stats = docs.select(F.struct(*[docs[f"`{c}`"] for c in rows.columns]).alias(ROW), docs["lang"], docs["source"],
                        text_statistics(text_of(docs["text"])).alias("stats")).select(ROW, "lang", "source", "stats.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    stats = staged(stats.withColumns({**dict(zip(VECTOR, _vector())), "base_failed": base_failed}), "quality-statistics")
    grouped = _with_group(stats)
    own = F.when(F.col("grp") == WHOLE, F.array(F.lit(WHOLE))).otherwise(F.array("grp", F.lit(WHOLE)))
    vectors = staged(grouped.where(~F.col("base_failed")).select(F.explode(own).alias("grp"), *VECTOR), "quality-vectors")
    distance = F.sqrt(_distance())
    kept = ~F.col("base_failed") & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))
    return unpack(grouped.join(scatter_estimates(vectors), "grp", "left").withColumns({"distance": distance, "kept": kept}),
                  *STATISTICS, "base_failed", "distance", "kept")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with the counts it rests on."""
    docs = read(spark, root, "documents")
    return judged(docs.select("doc_id", "lang", "source", "text"), keep_text=False).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance")
