"""Packing the token ids of a corpus into training sequences of one length.

1. Whole windows of long documents are sequences of their own. What is left of
   each document is shorter than a window; its length is counted.
2. Combinations of at most two different lengths, each taken once or more,
   that fill a window exactly are enumerated. Non-negative least squares finds
   how often to repeat each so that together they use up the histogram of
   lengths. The repeats are rounded to what there is.
3. Documents beyond the plan are laid end to end and cut at windows. The very
   last tokens fill windows of powers of two, so nothing is padded.

The plan is about lengths only, so it is as small as the window is, and every
document finds its place from its rank among documents of its length.

Results for odd input: a NULL or empty text has the end id alone; repeated rows
are documents of their own; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.byte_bpe import encode_texts
from arealens.llm.common import read, ship_package, staged

#: The usual split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern's library fails on white space of a million characters.
ENDLESS = re.compile(r"\s{500000}")
WINDOW = 1024
#: Documents in one combination, rounds of least squares, and the change of a repeat count that ends them.
MOST, ROUNDS, STILL = 40, 100, 0.01

Combination = tuple[int, int, int, int]  # a length, how often, another length, how often


@lru_cache(2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(docs: DataFrame, path: str, end: int) -> DataFrame:
    """``row, doc_id, n_tokens, ids``: each text's ids and ``end`` as little-endian bytes; ``row`` is a number of its own."""
    def run(batches):
        library = _tokenizer(path)
        kind = _id_type(library.n_vocab)
        for batch in batches:
            ids = [encode_texts([t], path)[0] if ENDLESS.search(t) else library.encode_ordinary(t) for t in (t or "" for t in batch.column(2).to_pylist())]
            packed = [np.array([*x, end], kind).tobytes() for x in ids]
            counts = pa.array([len(p) // kind.itemsize for p in packed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], counts, pa.array(packed, pa.binary())], ["row", "doc_id", "n_tokens", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(run, "row long, doc_id long, n_tokens long, ids binary")


def _id_type(size: int) -> np.dtype:
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def combinations(lengths: list[int], window: int) -> list[Combination]:
    """All ways to fill a window with one or two of the lengths, fewest documents first."""
    known, found = set(lengths), []
    for a in lengths:
        if window % a == 0 and window // a <= MOST:
            found.append((a, window // a, a, 0))
        for i in range(1, min(MOST, (window - 1) // a + 1)):
            rest = window - i * a
            found += [(a, i, rest // j, j) for j in range(1, MOST - i + 1) if rest > 0 and rest % j == 0 and rest // j in known and rest // j > a]
    return sorted(found, key=lambda c: (c[1] + c[3], c))


def repeat_counts(choices: list[Combination], counts: dict[int, int]) -> list[float]:
    """How often to repeat each combination: least squares over the histogram of lengths, none below 0.

    One repeat count is solved at a time, given the others, until none moves much.
    """
    left, repeats = {k: float(n) for k, n in counts.items()}, [0.0] * len(choices)
    for _ in range(ROUNDS):
        moved = 0.0
        for c, (a, i, b, j) in enumerate(choices):
            now = repeats[c]
            step = max(-now, (i * left[a] + j * left[b]) / (i * i + j * j))
            if step:
                repeats[c], left[a] = now + step, left[a] - i * step
                left[b] -= j * step
                moved = max(moved, abs(step))
        if moved < STILL:
            break
    return repeats


@dataclass
class Plan:
    """Where each rank among the documents of a length goes.

    ``places[length]`` lists, in order of rank, the first rank of a combination,
    its first sequence, how many of the length a sequence takes, and the offset
    of the first. ``spare[length]`` is the first rank outside all combinations
    and where those ranks start in the stream that is cut at windows.
    """

    places: dict[int, list[tuple[int, int, int, int]]]
    spare: dict[int, tuple[int, int]]
    planned: int
    stream: int


def planned(counts: dict[int, int], window: int = WINDOW) -> Plan:
    """The plan for a histogram of lengths below the window."""
    choices = combinations(sorted(counts), window)
    repeats = repeat_counts(choices, counts)
    left, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), {k: [] for k in counts}, 0
    by_count = sorted(range(len(choices)), key=lambda c: -repeats[c])
    for as_solved in (True, False):  # then whatever still fits
        for c in by_count:
            a, i, b, j = choices[c]
            times = min(left[a] // i, left[b] // j if j else left[a])
            if as_solved:
                times = min(times, int(repeats[c]))
            if times > 0:
                for length, each, offset in ((a, i, 0), (b, j, i * a))[: 2 if j else 1]:
                    places[length].append((used[length], sequence, each, offset))
                    used[length] += each * times
                    left[length] -= each * times
                sequence += times
    spare, stream = {}, 0
    for length in counts:
        spare[length] = (used[length], stream)
        stream += left[length] * length
    return Plan(places, spare, sequence, stream)


def stream_cuts(at: int, length: int, stream: int, window: int) -> list[tuple[int, int, int]]:
    """The pieces of a span of the stream: length, number of the sequence in the stream, and offset there."""
    found, whole = [], stream - stream % window
    while length:
        if at < whole:
            sequence, offset, size = at // window, at % window, window
        else:  # the end of the stream: the largest power of two that fits, and so on
            sequence, offset, rest = whole // window, at - whole, stream - whole
            while offset >= (size := 1 << rest.bit_length() - 1):
                sequence, offset, rest = sequence + 1, offset - size, rest - size
        taken = min(length, size - offset)
        found.append((taken, sequence, offset))
        at, length = at + taken, length - taken
    return found


def _ranked(tokens: DataFrame, window: int) -> DataFrame:
    """``row, rank, before``: each document's place among those of its length, and the whole windows of the earlier ones.

    Documents are numbered within each part of the table; the totals of earlier parts are then added.
    """
    rows = tokens.select("row", F.shiftright("row", 33).alias("part"), (F.col("n_tokens") % window).alias("rest"), F.floor(F.col("n_tokens") / window).alias("full"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", "rest").agg(F.count("*").alias("n"), F.sum("full").alias("full")).select(
        "part", "rest", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "full")])
    here = Window.partitionBy("part", "rest").orderBy("row")
    rows = rows.withColumn("n", F.row_number().over(here) - 1).withColumn("before", F.sum("full").over(here) - F.col("full"))
    return rows.join(parts, ["part", "rest"]).select("row", (F.col("n") + F.col("n_earlier")).alias("rank"), (F.col("before") + F.col("full_earlier")).alias("before"))


def packed(docs: DataFrame, path: str, end: int = 0, window: int = WINDOW) -> DataFrame:
    """The corpus in sequences: a row for each piece of a document.

    ``doc_id, start, length, doc_tokens`` say which ids of the document a piece
    holds, ``sequence_id, offset`` where it lies, and ``ids`` are its ids as
    little-endian 32-bit numbers. Sequences have ``window`` ids, but for at most
    one of each smaller power of two.
    """
    ship_package(docs.sparkSession)
    tokens = staged(token_ids(docs, path, end), "token-ids")
    found = tokens.groupBy((F.col("n_tokens") % window).alias("rest")).agg(F.count("*").alias("n"), F.sum(F.floor(F.col("n_tokens") / window)).alias("full")).orderBy("rest").collect()
    plan = planned({r.rest: r.n for r in found if r.rest}, window)
    whole, following = {}, plan.planned + plan.stream // window + (plan.stream % window).bit_count()
    for r in found:
        whole[r.rest], following = following, following + r.full

    def pieces(n_tokens: int, rank: int, before: int):
        full, rest = divmod(n_tokens, window)
        for k in range(full):
            yield k * window, window, whole[rest] + before + k, 0
        if not rest:
            return
        first, stream = plan.spare[rest]
        if rank >= first:
            start = full * window
            for length, sequence, offset in stream_cuts(stream + (rank - first) * rest, rest, plan.stream, window):
                yield start, length, plan.planned + sequence, offset
                start += length
        else:
            first, sequence, each, offset = next(p for p in reversed(plan.places[rest]) if p[0] <= rank)
            yield full * window, rest, sequence + (rank - first) // each, offset + (rank - first) % each * rest

    def run(batches):
        kind = _id_type(_tokenizer(path).n_vocab)
        for batch in batches:
            rows = []
            for doc_id, n_tokens, ids, rank, before in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, kind).astype("<u4")
                rows += [(doc_id, start, length, n_tokens, sequence, offset, ids[start : start + length].tobytes()) for start, length, sequence, offset in pieces(n_tokens, rank, before)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 6, pa.binary()])], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    placed = tokens.join(_ranked(tokens, window), "row").select("doc_id", "n_tokens", "ids", "rank", "before")
    return placed.mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", ids binary")


def packed_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Pack every document and return each piece's place and checksum."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(read(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
