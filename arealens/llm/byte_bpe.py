"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pieces, then each piece is merged into tokens by the
ranks of a vocabulary file. The cuts are those of the usual split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no regular expression runs. Each code point gets a symbol from a class
array; a symbol is a function from the state before it to the state after it;
and since composing functions is associative, the states of a whole block are
found by a scan over array columns. A piece starts wherever the symbol and the
state before it say so. Pieces repeat a great deal, so their tokens are cached.

Results for odd input: NULL and empty texts have no tokens; repeated rows give
repeated results; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.llm.common import read, ship_package
from arealens.llm.spans import in_chunks, numbered, span_hashes, spans

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Classes of single code points.
LETTER, NUMBER, OTHER, BLANK = range(4)
#: Symbols that also depend on what follows: an apostrophe with one or two
#: contraction letters, the last white space before text (a plain space joins
#: the next piece, any other stands alone), and the gap between documents.
SHORT, LONG, SPACE, EDGE, BREAK = range(4, 9)
#: States: a new piece must start; inside letters, numbers, other characters;
#: after a space that joins; inside white space; one or two letters of a
#: contraction still to come.
FRESH, IN_LETTER, IN_NUMBER, IN_OTHER, JOINED, IN_BLANK, TAIL, LONG_TAIL = range(8)

#: Characters scanned at once, and the pieces a worker remembers.
BLOCK = 1 << 19
MAX_PIECES = 250_000
#: Bytes up to which pieces are merged side by side; longer ones take a queue each.
ROW_WIDTHS = (0, 5, 8, 11, 15, 22, 48)
NEVER = np.int32(2**31 - 1)


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece starts at it."""
    if symbol == LETTER and state in (TAIL, LONG_TAIL):
        return (FRESH if state == TAIL else TAIL), False
    if symbol in (LETTER, NUMBER, OTHER):
        own = (IN_LETTER, IN_NUMBER, IN_OTHER)[symbol]
        return own, state not in (own, JOINED)
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, JOINED):
            return IN_OTHER, False
        return (TAIL if symbol == SHORT else LONG_TAIL), True
    if symbol == BLANK:
        return IN_BLANK, state != IN_BLANK
    return (JOINED if symbol == SPACE else FRESH), True


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = BLANK
    return table


@lru_cache(1)
def _algebra() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of symbols can amount to, numbered.

    Returns the number of each symbol's function, the product table (first
    ``a`` then ``b`` at ``a * count + b``), the results (function ``f`` on
    state ``s`` at ``f * 8 + s``) and where pieces start (``symbol * 8 + s``).
    """
    single = [tuple(_step(c, s)[0] for s in range(8)) for c in range(9)]
    found = {tuple(range(8)): 0}
    queue = list(found)
    for f in queue:
        for g in single:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                queue.append(h)
    product = np.array([found[tuple(g[s] for s in f)] for f in queue for g in queue], np.uint16)
    starts = np.array([_step(c, s)[1] for c in range(9) for s in range(8)], bool)
    return np.array([found[f] for f in single], np.uint16), product, np.array(queue, np.uint8).ravel(), starts


def _symbols(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``breaks`` are the places between documents."""
    symbols = _classes()[codes]
    symbols[breaks] = BREAK
    ends = np.append(symbols[1:], BREAK)
    last = np.flatnonzero((symbols == BLANK) & (ends != BLANK) & (ends != BREAK))
    symbols[last] = np.where(codes[last] == 0x20, SPACE, EDGE)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[symbols[quotes] == OTHER]
    first, second = (codes.take(quotes + k, mode="clip").astype(np.int64) for k in (1, 2))
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a) << 32) | ord(b) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.isin(first << 32 | second, pairs)]] = LONG
    return symbols


def _states(symbols: np.ndarray, state: int, width: int = 64) -> np.ndarray:
    """The state before each symbol and, last, after them all.

    Rows of ``width`` symbols are composed side by side, column by column;
    the rows' totals then go through the same scan.
    """
    single, product, results, _ = _algebra()
    count = len(results) // 8

    def scan(steps: np.ndarray, state: int) -> np.ndarray:
        rows = -(-len(steps) // width)
        grid = np.zeros(rows * width, np.uint16)
        grid[: len(steps)] = steps
        grid = np.ascontiguousarray(grid.reshape(rows, width).T)
        for j in range(1, width):
            grid[j] = product[grid[j - 1] * np.uint16(count) + grid[j]]
        before = scan(grid[-1], state)[:-1] if rows > 1 else np.array([state], np.uint8)
        after = results[grid * np.uint16(8) + before]
        return np.append(np.uint8(state), after.T.ravel()[: len(steps)])

    return scan(single[symbols], state)


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points; each break is a piece of its own."""
    symbols, starts, found, state = _symbols(codes, breaks), _algebra()[3], [], FRESH
    for at in range(0, len(symbols), BLOCK):
        part = symbols[at : at + BLOCK]
        states = _states(part, state)
        state = int(states[-1])
        found.append(at + np.flatnonzero(starts[part * np.uint8(8) + states[:-1]]))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece: always join the neighbours of lowest rank, leftmost first."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    end = len(parts)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue = [(ranks[pair], i) for i in range(end - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j >= end or ranks.get(joined := parts[i] + parts[j]) != rank:
            continue
        parts[i], parts[j], after[i] = joined, None, after[j]
        if after[j] < end:
            before[after[j]] = i
            if (new := ranks.get(joined + parts[after[j]])) is not None:
                heapq.heappush(queue, (new, i))
        if before[i] >= 0 and (new := ranks.get(parts[before[i]] + joined)) is not None:
            heapq.heappush(queue, (new, before[i]))
    return [ranks[p] for p in parts if p is not None]


class Vocabulary:
    """A rank file: its tokens' bytes, which pairs of tokens join, and the pieces seen so far.

    ``pieces`` numbers the pieces; their tokens lie end to end in ``ids``.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bounds = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {self.ranks[t[:i]] << 32 | self.ranks[t[i:]]: r for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs))
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()])
        self.restart()

    def restart(self) -> None:
        self.pieces: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to, which is also its rank; ``NEVER`` if none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.joined[at], NEVER).astype(np.int32)

    def merge_rows(self, tokens: np.ndarray) -> None:
        """Do what ``merged`` does to many pieces at once: rows of tokens, filled up with -1."""
        rows, own, ranks = np.arange(len(tokens)), tokens, self.rank(tokens[:, :-1], tokens[:, 1:])
        columns = np.arange(tokens.shape[1])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            go = best < NEVER
            tokens[rows[~go]] = own[~go]
            rows, at, best, every = rows[go], at[go], best[go], np.arange(go.sum())
            source = columns[:-1] + (columns[:-1] > at[:, None])
            own, ranks = np.take_along_axis(own[go], source, 1), np.take_along_axis(np.pad(ranks[go], ((0, 0), (0, 1)), constant_values=NEVER), source, 1)
            own = np.pad(own, ((0, 0), (0, 1)), constant_values=-1)
            own[every, at] = best
            ranks[every, at] = self.rank(best, own[every, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self.rank(own[left, at[left] - 1], best[left])

    def learn(self, pieces: list[str]) -> None:
        """Merge new pieces and remember their tokens."""
        coded = [p.encode() for p in pieces]
        whole = np.fromiter((self.ranks.get(c, -1) for c in coded), np.int64, len(coded))
        sizes = np.where(whole < 0, np.fromiter(map(len, coded), np.int64, len(coded)), 0)
        result: list[list[int]] = [[w] for w in whole.tolist()]
        for least, most in pairwise(ROW_WIDTHS):
            rows = np.flatnonzero((sizes > least) & (sizes <= most))
            if len(rows):
                tokens = np.full((len(rows), most + 1), -1, np.int32)
                filled = np.arange(most + 1) < sizes[rows, None]
                tokens[filled] = self.single[np.frombuffer(b"".join([coded[i] for i in rows.tolist()]), np.uint8)]
                self.merge_rows(tokens)
                kept = tokens[tokens >= 0].tolist()
                ends = np.cumsum((tokens >= 0).sum(1)).tolist()
                for i, a, z in zip(rows.tolist(), [0, *ends], ends):
                    result[i] = kept[a:z]
        for i in np.flatnonzero(sizes > ROW_WIDTHS[-1]).tolist():
            result[i] = merged(coded[i], self.ranks)
        counts = np.fromiter(map(len, result), np.int64, len(result))
        self.ends.extend((len(self.ids) + np.cumsum(counts)).tolist())
        self.ids.extend(chain.from_iterable(result))
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces))))


@lru_cache(2)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, their byte offsets, and each text's token count."""
    known = load(path)
    if len(known.pieces) > MAX_PIECES:
        known.restart()
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(codes, breaks)
    ends = np.append(starts[1:], len(codes))
    real = np.isin(starts, breaks, invert=True)
    texts_of = np.searchsorted(breaks, starts[real])
    starts, ends = starts[real], ends[real]
    numbers, first = numbered(span_hashes(codes, starts, ends))
    distinct = [joined[a:z] for a, z in zip(starts[first].tolist(), ends[first].tolist())]
    known.learn([p for p in distinct if p not in known.pieces])
    at = np.fromiter(map(known.pieces.__getitem__, distinct), np.int64, len(distinct))[numbers]
    bounds = np.array(known.ends)
    lengths = bounds[at + 1] - bounds[at]
    ids = np.array(known.ids, np.int32)[spans(bounds[at], lengths)]
    counts = np.bincount(texts_of, weights=lengths, minlength=len(texts)).astype(np.int64)
    sizes = known.bounds[ids + 1] - known.bounds[ids]
    before = np.append(0, np.cumsum(sizes))
    base = before[np.cumsum(counts) - counts]
    return ids, (before[:-1] - np.repeat(base, counts)).astype(np.int32), counts


def encode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """The documents with ``ids`` and ``offsets`` in place of their text.

    ``offsets`` holds the byte at which each token starts in the UTF-8 text;
    ``decode`` uses it to restore the text, or a reader to map tokens to spans.
    ``path`` is a rank file that every executor can read.
    """
    kept = [c for c in docs.columns if c not in (text, "ids", "offsets")]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("offsets", T.ArrayType(T.IntegerType(), False))])

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for rows in in_chunks([len(t) for t in texts], BLOCK):
                ids, offsets, counts = encode_texts(texts[rows], path)
                bounds = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                rest = batch.slice(rows.start, rows.stop - rows.start).columns[1:]
                yield pa.RecordBatch.from_arrays(
                    [*rest, *[pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (ids, offsets)]], schema.names)

    ship_package(docs.sparkSession)
    return docs.select(text, *kept).mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of ``encode`` with the text's ``bytes`` beside their ids and offsets."""
    kept = [c for c in encoded.columns if c != "bytes"]
    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("bytes", T.BinaryType())])

    def run(batches):
        blob, bounds = load(path).bytes, load(path).bounds
        for batch in batches:
            lists = [batch.column(kept.index(c)) for c in ("ids", "offsets")]
            for rows in in_chunks(lists[0].value_lengths().fill_null(0).to_numpy(zero_copy_only=False), BLOCK):
                part = batch.slice(rows.start, rows.stop - rows.start)
                column = part.column(kept.index("ids"))
                ids = column.flatten().to_numpy()
                offsets = part.column(kept.index("offsets")).flatten().to_numpy()
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                sizes = bounds[ids + 1] - bounds[ids]
                last = np.cumsum(counts) - 1
                totals = np.where(counts > 0, np.append(offsets + sizes, 0)[last], 0)
                ends = np.append(0, np.cumsum(totals))
                out = np.empty(ends[-1], np.uint8)
                out[spans(offsets + np.repeat(ends[:-1], counts), sizes)] = blob[spans(bounds[ids], sizes)]
                texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.binary())], schema.names)

    ship_package(encoded.sparkSession)
    return encoded.mapInArrow(run, schema)


def encoding_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return counts and digests of both."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, root, "documents").select("doc_id", "text")
    ids = F.col("ids").cast("array<string>")
    return decode(encode(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids, " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
