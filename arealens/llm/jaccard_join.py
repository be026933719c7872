"""N-gram Jaccard join: all links between documents of similar word shingles, and their components.

Two documents link when their sets of five-word shingles overlap by at least
THRESHOLD percent of their union. The join is exact and never compares all
pairs:

1. A document of which more than a quarter of the shingles occur nowhere else
   can't link to any other text. Counting the documents of a fixed part of all
   shingles proves that for most of a corpus, and they are done.
2. Of the others, equal sets are one set from here on.
3. Two sets that link share one of the rarest shingles of each, early enough
   for what follows to make a link. Sets that are joined by such shingles,
   directly or through others, form a neighbourhood; links never leave it.
4. Each neighbourhood gets a signature tree: nodes hold the combined bitmaps
   of the shingles below them and the range of set sizes. The tree is
   traversed against itself, and a pair of nodes is dropped when the greatest
   possible overlap is too small. Pairs of sets that remain are counted exactly,
   unless they are already connected.

A neighbourhood too large for one task is dealt into blocks twice, by two
hashes, so that what belongs together meets; sets outside its largest component
are then compared with every block, which completes the links.

Results for odd input: documents without words have no shingles and link with
nothing; a text of fewer than five words is one shingle; rows that repeat an id
and text are one document; a NULL id is never the name of a component with
other ids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.llm.common import pack, read, row_key, ship_package, staged, text_of, unpack
from arealens.llm.components import components
from arealens.llm.spans import in_chunks, mixed, span_hashes, spans
from arealens.operators.joins import join_by_counted_key

#: Words in a shingle, and the least overlap of linked documents in percent of the union.
SHINGLE, THRESHOLD = 5, 75
#: Part of all shingles, by hash, that shows which documents are unlike all others.
PROBED = int(0.375 * 2**64)
#: Shingles and sets that one task compares.
BLOCK_SHINGLES, BLOCK_SETS = 1_500_000, 2_000
#: Children of a tree node.
FANOUT = 8
#: Bytes of text handled at once.
CHUNK = 1 << 20


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, end to end; and where each text's end."""
    joined = b"\n".join([*(t.encode() for t in texts), b""])
    codes = np.frombuffer(joined, np.uint8)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank])))
    starts, ends = edges[::2], edges[1::2]
    words = np.append(span_hashes(codes, starts, ends), np.zeros(SHINGLE, np.uint64))
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    last = np.searchsorted(starts, text_ends)
    counts = np.diff(last, prepend=0)
    at = spans(last - counts, np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0))
    end = last[np.searchsorted(last, at, side="right")]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, words[at + k], np.uint64(k)))
    cuts = np.searchsorted(at, last)
    sets = [np.unique(hashes[a:z]) for a, z in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
    return (np.concatenate(sets) if sets else hashes), np.cumsum([0, *map(len, sets)])


def _per_text(batches, run):
    """Call ``run`` with the rows of each chunk, their shingles and bounds; text is the first column."""
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for rows in in_chunks([len(t) for t in texts], CHUNK):
            yield run(batch.slice(rows.start, rows.stop - rows.start), *shingle_sets(texts[rows]))


def _lone_shingles(docs: DataFrame) -> DataFrame:
    """``key, lone``: how many probed shingles of a document occur in no other."""
    def run(batch, hashes, bounds):
        keys = np.repeat(batch.column(1).to_numpy(), np.diff(bounds))
        probed = hashes < np.uint64(PROBED)
        return pa.RecordBatch.from_arrays([pa.array(hashes[probed].view(np.int64)), pa.array(keys[probed])], ["shingle", "key"])

    found = docs.select("text", "key").mapInArrow(lambda batches: _per_text(batches, run), "shingle long, key long")
    single = found.groupBy("shingle").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n = 1")
    return single.groupBy("key").agg(F.count("*").alias("lone"))


def _sets(docs: DataFrame, lone: DataFrame) -> DataFrame:
    """``doc_id, key, n_shingles``, and for documents that may link ``set_id`` and their ``shingles``."""
    schema = "doc_id long, key long, n_shingles long, set_id long, shingles binary"

    def run(batch, hashes, bounds):
        counts = np.diff(bounds)
        open_ = (counts > 0) & (batch.column(3).fill_null(0).to_numpy() <= counts - (-(-THRESHOLD * counts // 100)))
        sets = [hashes[a:z].tobytes() if o else None for a, z, o in zip(bounds[:-1].tolist(), bounds[1:].tolist(), open_.tolist())]
        ids = [s and int.from_bytes(hashlib.sha256(s).digest()[:8], "little", signed=True) for s in sets]
        return pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                                           pa.array(sets, pa.binary())], ["doc_id", "key", "n_shingles", "set_id", "shingles"])

    rows = docs.join(lone, "key", "left").select("text", "doc_id", "key", "lone")
    return rows.mapInArrow(lambda batches: _per_text(batches, run), schema)


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """``node, component``: sets connected by shingles through which they could link.

    Shingles are in order of how many sets have them, so the first that two
    linked sets share is among the first ``n - ceil(n * THRESHOLD / 100) + 1`` of
    each, and all that they share come after it. A set whose shingle stands late
    can therefore link through it with small sets only: with at most ``reach``
    shingles. The smaller of two linked sets reaches its own size; a shingle
    without such a set links nothing, and connects only what reaches the
    smallest of them. So a passage that many otherwise different texts share
    doesn't make them neighbours.
    """
    def run(batches):
        for batch in batches:
            values = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(v) for v in values])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(values))], ["set_id", "shingle"])

    rows = sets.select("set_id", "shingles").mapInArrow(run, "set_id long, shingle long")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = rows.join(shared, "shingle").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("all"))
    sizes = sets.select("set_id", F.col("n_shingles").alias("n"))
    lone = F.col("n") - F.size("all")
    needed = F.col("n") - F.ceil(F.col("n") * THRESHOLD / 100) + 1 - lone
    rare = ordered.join(sizes, "set_id").where(needed > 0).select("set_id", "n", lone.alias("lone"), F.posexplode(F.slice("all", F.lit(1), needed.cast("int"))).alias("at", "s"))
    reach = F.floor((F.col("n") - F.col("lone") - F.col("at")) * (100 + THRESHOLD) / THRESHOLD) - F.col("n")
    rare = staged(rare.select("set_id", "n", F.col("s.shingle").alias("shingle"), reach.alias("reach")).where(F.col("reach") >= F.ceil(F.col("n") * THRESHOLD / 100)), "jaccard-rare")
    hubs = rare.groupBy("shingle").agg(F.min(F.when(F.col("reach") >= F.col("n"), F.struct("n", "set_id"))).alias("hub"), F.count("*").alias("sets")).where("hub IS NOT NULL AND sets > 1")
    near = join_by_counted_key(rare, staged(hubs, "jaccard-hubs"), "shingle", "sets").where("reach >= hub.n")
    return components(near.select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")))


class Groups:
    """Which items are connected so far: a label for each."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels

    def join(self, item: int, others: np.ndarray) -> None:
        old = np.unique(self.labels[others])
        self.labels[np.isin(self.labels, old)] = self.labels[item]


def tree_pairs(sets: list[np.ndarray], side: np.ndarray | None = None) -> np.ndarray:
    """Pairs of sets that a signature tree can't rule out, as rows of two positions.

    With ``side``, only pairs of one set from each side are of interest.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((np.array([s[0] for s in sets]), sizes))
    width = 1 << int(np.clip(4 * sizes.mean(), 512, 1 << 15)).bit_length()
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, i in enumerate(order):
        places = (sets[i] & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_or.at(bits[row], places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    bits, low, high = bits.view(np.uint64), sizes[order], sizes[order]
    spare = high - np.bitwise_count(bits).sum(1)  # shingles that share a bit with another
    levels = [(bits, low, high, spare)]
    while len(levels[-1][1]) > 1:
        cuts = np.arange(0, len(levels[-1][1]), FANOUT)
        bits, low, high, spare = levels[-1]
        levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(spare, cuts)))
    a = b = np.zeros(1, np.int64)
    for level, (bits, low, high, spare) in reversed(list(enumerate(levels))):
        if level < len(levels) - 1:  # the children of each pair
            first, second = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            a, b = (a[:, None] * FANOUT + first).ravel(), (b[:, None] * FANOUT + second).ravel()
            there = (a < len(low)) & (b < len(low)) & (a <= b)
            a, b = a[there], b[there]
        fits = (100 * high[a] >= THRESHOLD * low[b]) & (100 * high[b] >= THRESHOLD * low[a])
        if not level:
            fits &= a != b
            if side is not None:
                fits &= side[order[a]] != side[order[b]]
        a, b = a[fits], b[fits]
        step = max(1, (1 << 22) // bits.shape[1])
        common = np.concatenate([np.zeros(0, np.int64), *[np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(1).astype(np.int64)
                                                          for i in range(0, len(a), step)]])
        most = np.minimum(common + np.minimum(spare[a], spare[b]), np.minimum(high[a], high[b]))
        possible = (100 + THRESHOLD) * most >= THRESHOLD * (low[a] + low[b])
        a, b = a[possible], b[possible]
    return np.stack([order[a], order[b]], 1)


def connected(sets: list[np.ndarray], labels: np.ndarray | None = None, side: np.ndarray | None = None) -> np.ndarray:
    """A label for each set, equal for sets that links connect; ``labels`` are those known before."""
    groups = Groups(np.arange(len(sets)) if labels is None else labels.copy())
    pairs = tree_pairs(sets, side)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    first, marked = np.cumsum(sizes) - sizes, np.zeros(len(values), np.int64)
    cuts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1, append=-1)) if len(pairs) else []
    for start, end in zip(cuts[:-1], cuts[1:]):
        i, others = pairs[start, 0], pairs[start:end, 1]
        marked[numbers[first[i] : first[i] + sizes[i]]] = 1
        while len(others := others[groups.labels[others] != groups.labels[i]]):
            some, others = others[:64], others[64:]
            ends = np.cumsum(sizes[some])
            overlap = np.add.reduceat(marked[numbers[spans(first[some], sizes[some])]], ends - sizes[some])
            linked = some[100 * overlap >= THRESHOLD * (sizes[some] + sizes[i] - overlap)]
            if len(linked):
                groups.join(i, linked)
        marked[numbers[first[i] : first[i] + sizes[i]]] = 0
    return groups.labels


def _compared(rows: DataFrame, *keys: str) -> DataFrame:
    """Edges ``a, b`` that connect linked sets within each group of rows.

    Rows have ``set_id, shingles`` and, where components are known, ``known``
    and ``side``.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        known = pd.factorize(group["known"])[0] if "known" in group else None
        labels = connected(sets, known, group["side"].to_numpy() if "side" in group else None)
        least = pd.Series(ids).groupby(labels).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    return rows.groupBy(*keys).applyInPandas(run, "a long, b long")


def _links(sets: DataFrame) -> DataFrame:
    """``node, component`` of all sets that link with another."""
    near = staged(_neighbourhoods(sets), "jaccard-neighbourhoods")
    rows = sets.join(near, sets["set_id"] == near["node"]).select("set_id", "n_shingles", "shingles", F.col("component").alias("near"))
    blocks = rows.groupBy("near").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    rows = staged(rows.join(blocks, "near"), "jaccard-sets")
    block = lambda deal: F.pmod(F.xxhash64(F.lit(deal), "set_id"), F.col("blocks"))
    deals = F.when(F.col("blocks") > 1, F.array(F.struct(F.lit(0).alias("deal"), block(0).alias("block")), F.struct(F.lit(1).alias("deal"), block(1).alias("block")))
                   ).otherwise(F.array(F.struct(F.lit(0).alias("deal"), F.lit(0).cast("long").alias("block"))))
    found = staged(_compared(rows.withColumn("d", F.explode(deals)).select("near", "d.*", "set_id", "shingles"), "near", "deal", "block"), "jaccard-links")
    linked = staged(components(found), "jaccard-components")
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return linked
    named = large.join(linked, large["set_id"] == linked["node"], "left").withColumn("known", F.coalesce("component", "set_id")).drop("node", "component")
    main = named.groupBy("near", "known").count().groupBy("near").agg(F.max_by("known", "count").alias("main"))
    named = staged(named.join(main, "near"), "jaccard-rest")
    rest = named.where("known <> main")
    parts = rest.groupBy("near").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    columns = ["near", "block", "part", "set_id", "shingles", "known", "side"]
    left = named.join(parts, "near").withColumn("block", block(0)).withColumn("part", every("parts")).withColumn("side", F.lit(0)).select(*columns)
    right = rest.join(parts, "near").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts"))).withColumn("block", every("blocks")).withColumn("side", F.lit(1)).select(*columns)
    more = _compared(left.unionByName(right), "near", "block", "part")
    return components(found.unionByName(more))


def linked(docs: DataFrame) -> DataFrame:
    """``doc_id, key, n_shingles, component, component_id`` for each row of ``doc_id, text``.

    ``key`` identifies the row (see ``row_key``); ``component`` is equal for
    rows that links or equal texts connect, and NULL for those known to be
    alone; ``component_id`` is the least id in it.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs["text"]).alias("text"), row_key(docs, "doc_id", "text").alias("key"))
    found = staged(_sets(rows, _lone_shingles(rows)), "jaccard-documents")
    sets = found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
    sets = staged(sets, "jaccard-distinct")
    links = _links(sets.select("set_id", "n_shingles", "shingles"))
    named = sets.select("set_id", "least").join(links, sets["set_id"] == links["node"], "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    named = staged(named, "jaccard-named")
    lowest = staged(named.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("sets")), "jaccard-lowest")
    named = staged(join_by_counted_key(named, lowest, "component", "sets").select("set_id", "component", "component_id"), "jaccard-names")
    return found.drop("shingles").join(named, "set_id", "left").select("doc_id", "key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with only one of each component: that of the least id."""
    found = staged(linked(docs).where("component IS NOT NULL"), "jaccard-members")
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = found.join(staged(first.select("component", "first"), "jaccard-first"), "component").where("key <> first.key").select("key").distinct()
    rows = pack(docs, key=row_key(docs, "doc_id", "text"))
    return unpack(rows.join(staged(copies, "jaccard-copies"), "key", "left_anti"))


def similarity_components(spark: SparkSession, root: str) -> DataFrame:
    """The shingle count of every document and the component that its links put it into."""
    return linked(read(spark, root, "documents").select("doc_id", "text")).drop("key", "component")
