"""Token ids of a corpus as compact binary files, in order of document id.

The ids get canonical Huffman codes of limited length from their counts over
the whole corpus. A file is a sequence of NumPy arrays (``.npy`` sections):

1. the ids of its documents (int64; a NULL id is the least int64),
2. their token counts (int64),
3. the code length of every token id (uint8), which defines the codes,
4. the bit at which each block of 512 ids starts (uint64),
5. the bit stream, most significant bit first (uint64 words).

Blocks can be decoded independently. Files follow each other by name.

Results for odd input: a NULL or empty text has the end id alone; repeated ids
stay as separate documents; an empty table gives no files and no rows.
"""

from __future__ import annotations

import io
import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.common import read, ship_package, staged, text_of
from arealens.llm.files import committed, new_file, open_file
from arealens.llm.huffman import canonical, code_lengths, packed, unpacked
from arealens.llm.spans import in_chunks, numbered, span_hashes, spans
from arealens.session import fresh_dir

#: Characters tokenized at once, tokens per file, and the words a worker remembers.
CHUNK, FILE_TOKENS, MAX_WORDS = 1 << 19, 4_000_000, 1_000_000
#: Closes the sorted keys of words, so that every search ends at a key.
LAST_KEY = np.uint64((1 << 64) - 1)
NO_ID = -(1 << 63)
#: A text that only tokenizers of the expected kind encode word by word.
PROBE = "One two,  Three's\n\tfour-FIVE (six) 78 n\u00e9e."


class Tokenizer:
    """A tokenizer file and the ids of the words it has met, which it tells apart by 64-bit hashes.

    For tokenizers that lower case, drop white space and never join a letter
    with a mark other than the apostrophe, so that a text's ids are those of
    its words, one after the other. A file of another kind is refused.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer as Library
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.library = Library.from_file(path)
        self.library.encode_special_tokens = True
        # The same model without the steps that change no word of the letters a to z.
        self.plain = Library(self.library.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        ends = [i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[ends] = True
        self.restart()
        if self.encode([PROBE], 0)[0][:-1].tolist() != self.library.encode(PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path} doesn't tokenize word by word")
        self.restart()

    def restart(self) -> None:
        """Know no words. Word ``i`` has the ids from ``ends[i]`` to ``ends[i + 1]``; ``places`` follow the sorted ``keys``."""
        self.ids, self.ends = array("i"), array("q", [0])
        self.keys, self.places = np.array([LAST_KEY]), np.array([-1])
        self.met_again = np.zeros(0, bool)

    def forget(self) -> None:
        """Keep only the words met again since the last time."""
        kept = np.append(self.met_again[self.places[:-1]], True)
        bounds, places = np.array(self.ends), self.places[kept][:-1]
        counts = bounds[places + 1] - bounds[places]
        ids = np.array(self.ids)[spans(bounds[places], counts)]
        self.ids, self.ends = array("i", ids.tobytes()), array("q", np.append(0, np.cumsum(counts)).tobytes())
        self.keys, self.places = self.keys[kept], np.append(np.arange(len(places)), -1)
        self.met_again = np.zeros(len(places), bool)

    def learn(self, words: list[str]) -> np.ndarray:
        """Ask the library for new words; those of letters many at a time, as each ends where a token says so."""
        kinds = np.array([2 if not w.isalpha() else 0 if w.isascii() else 1 for w in words], np.int8)
        order = np.argsort(kinds, kind="stable")
        for library, rows in zip((self.plain, self.library, None), np.split(order, np.searchsorted(kinds[order], [1, 2]))):
            for at in range(0, len(rows), 1000):
                some = [words[i] for i in rows[at : at + 1000].tolist()]
                if library is None or not self.learn_together(library, some):
                    self.learn_apart(some)
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(self.met_again), len(self.met_again) + len(words))
        self.met_again = np.append(self.met_again, np.zeros(len(words), bool))
        return places

    def learn_together(self, library, words: list[str]) -> bool:
        """False, and nothing learnt, where lower case turned a letter into a letter and a mark."""
        ids = np.array(library.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return False
        self.ends.extend((len(self.ids) + ends).tolist())
        self.ids.frombytes(ids.tobytes())
        return True

    def learn_apart(self, words: list[str]) -> None:
        for found in self.library.encode_batch_fast(words, add_special_tokens=False):
            self.ids.extend(found.ids)
            self.ends.append(len(self.ids))

    def places_of(self, keys: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places of distinct words, given by their keys and where they stand in a text; learns new ones."""
        order = np.argsort(keys)
        keys = keys[order]
        at = np.searchsorted(self.keys, keys)
        new, found = self.keys[at] != keys, self.places[at]
        self.met_again[found[~new]] = True
        found[new] = self.learn([text[a:z] for a, z in zip(starts[order[new]].tolist(), ends[order[new]].tolist())])
        self.keys, self.places = np.insert(self.keys, at[new], keys[new]), np.insert(self.places, at[new], found[new])
        places = np.empty_like(found)
        places[order] = found
        return places

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and each text's count."""
        if len(self.met_again) > MAX_WORDS:
            self.forget()
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        kind = _KINDS[np.minimum(codes, 128)]
        before = np.concatenate([[BLANK], kind[:-1]])
        apart = ((kind == LETTER) & (before == MARK)) | ((kind == MARK) & (before == LETTER))
        starts = np.flatnonzero((kind != BLANK) & ((before == BLANK) | apart))
        ends = np.flatnonzero((before != BLANK) & ((kind == BLANK) | apart))
        codes = codes | ((kind == LETTER) * np.uint32(32))
        joined = codes.tobytes().decode("utf-32-le")
        keys = span_hashes(codes, starts, ends)
        numbers, first = numbered(keys)
        at = self.places_of(keys[first], joined, starts[first], ends[first])[numbers]
        bounds = np.frombuffer(self.ends, np.int64)
        counts = bounds[at + 1] - bounds[at]
        ids = np.frombuffer(self.ids, np.int32)[spans(bounds[at], counts)]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        sizes = np.bincount(np.searchsorted(text_ends, starts, side="right"), weights=counts, minlength=len(texts)).astype(np.int64)
        return np.insert(ids, np.cumsum(sizes), end), sizes + 1


#: Kinds of code points; a word also ends between an ASCII letter and an ASCII mark.
BLANK, LETTER, MARK, JOINING = range(4)
_KINDS = np.array([BLANK if c == 32 or 9 <= c <= 13 else LETTER if chr(c).isalpha() and c < 128 else MARK if chr(c) in "!\"#$%&()*+,-./:;=?@[]^_`{}~" else JOINING
                   for c in range(129)], np.uint8)


@lru_cache(2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def encoded(docs: DataFrame, path: str, end: int) -> DataFrame:
    """``doc_id, row, ids`` in order of id; ``row`` counts on within a sorted part, ids are packed."""
    def run(batches):
        known = tokenizer(path)
        kind = np.min_scalar_type(known.library.get_vocab_size())
        for batch in batches:
            for rows in in_chunks(pc.utf8_length(batch.column(1)).to_pylist(), CHUNK):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, counts = known.encode(part.column(1).to_pylist(), end)
                ends = np.append(0, np.cumsum(counts) * kind.itemsize)
                data = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype(kind))])
                width = pa.array(np.full(len(counts), kind.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), width, data.cast(pa.binary())], ["doc_id", "row", "width", "ids"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").asc_nulls_first()
    rows = docs.select("doc_id", text_of("text").alias("text")).repartitionByRange(parts, order, F.xxhash64("text")).sortWithinPartitions(order, F.xxhash64("text"))
    return rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, "doc_id long, row long, width int, ids binary")


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row, as views of the batch."""
    return [np.frombuffer(x.as_buffer(), f"<u{w}") for w, x in zip(batch.column("width").to_pylist(), batch.column("ids"))]


def id_counts(rows: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary, so it fits the driver."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            arrays = _arrays(batch)
            for rows in in_chunks([len(a) for a in arrays], CHUNK):
                found = np.bincount(np.concatenate(arrays[rows]), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    found = rows.select("width", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``encoded`` to files; returns ``name, row, n_tokens`` of each file."""
    rows = staged(rows, "token-ids")
    lengths = code_lengths(id_counts(rows))
    shared = rows.sparkSession.sparkContext.broadcast(lengths)

    def run(batches):
        lengths = shared.value
        _, codes = canonical(lengths)

        def written(docs, arrays, first):
            ids = np.concatenate(arrays)
            words, checkpoints = packed(ids, lengths, codes)
            with new_file(folder) as (out, name):
                for section in (np.array(docs, np.int64), np.array([len(a) for a in arrays], np.int64), lengths, checkpoints, words):
                    buffer = io.BytesIO()
                    np.save(buffer, section)
                    out.write(buffer.getvalue())
            return pa.RecordBatch.from_pydict({"temporary": [name], "name": [f"tokens-{first:020d}.bin"], "row": [first], "n_tokens": [len(ids)]})

        docs, arrays, first, last, size = [], [], 0, None, 0
        for batch in batches:
            for doc, row, ids in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), _arrays(batch)):
                if docs and (row != last + 1 or size + len(ids) > FILE_TOKENS):
                    yield written(docs, arrays, first)
                    docs, arrays, size = [], [], 0
                first, last, size = (first if docs else row), row, size + len(ids)
                docs.append(NO_ID if doc is None else doc)
                arrays.append(ids)
        if docs:
            yield written(docs, arrays, first)

    return committed(rows.mapInArrow(run, "temporary string, name string, row long, n_tokens long"), folder)


def read_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    before = F.sum("n_tokens").over(Window.orderBy("row")) - F.col("n_tokens")
    files = manifest.select("name", before.alias("start"))
    files = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")

    def run(batches):
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(folder, name) as stream:
                    buffer = io.BytesIO(stream.read())
                docs, counts, lengths, checkpoints, words = (np.load(buffer) for _ in range(5))
                ids = unpacked(words, checkpoints, int(counts.sum()), lengths)
                ends = np.cumsum(counts)
                for rows in in_chunks(counts, CHUNK):
                    bounds = np.append(ends[rows][0] - counts[rows][0], ends[rows])
                    lists = pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), pa.array(ids[bounds[0] : bounds[-1]]))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[rows], mask=docs[rows] == NO_ID), pa.array(start + bounds[:-1]), lists], ["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, ids array<int>")


def token_file_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the ids of every document, read the files back, and return each document's place and checksum."""
    ship_package(spark)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = fresh_dir(spark, "token-files")
    found = read_files(write_files(encoded(read(spark, root, "documents"), path, end=1), out), out)

    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            values, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:z].tobytes()) for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return found.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
