"""Packed sequences against the tokenizer library's ids, and the plan on its own."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arealens.llm import packing as P
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, sentence


def path(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check(pieces, texts, window=1024, exact=True):
    """Every id lies in exactly one piece, and sequences have no gaps and no padding."""
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(docs) == set(texts)
    for doc, text in texts.items():
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted(docs[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    sizes = Counter()
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes[at] += 1
    assert all(n == window or (n < window and n & (n - 1) == 0 and times == 1) for n, times in sizes.items())
    assert set(sequences) == set(range(len(sequences)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    check(P.packed_pieces(spark, data_dir(scale)).collect(), texts)


def test_odd_documents(spark, monkeypatch, tmp_path):
    draw = random.Random(2)
    monkeypatch.setattr(P, "ENDLESS", P.re.compile(r"\s{3000}"))
    texts = [*ODD_TEXTS, "a" + " " * 4000 + "b", sentence(draw, 9000), "<|endoftext|>", *["the same short text"] * 700, *[sentence(draw, draw.randint(1, 400)) for _ in range(300)]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    check(P.packed_pieces(spark, str(tmp_path)).collect(), dict(enumerate(texts)))


def test_empty_table(spark):
    assert P.packed(documents(spark, []), path()).collect() == []


@pytest.mark.parametrize("longest,cut", [(1023, 0.05), (60, 0.05)])
def test_plan_keeps_most_documents_whole(longest, cut):
    draw = random.Random(3)
    counts = Counter(draw.randint(1, longest) for _ in range(60_000))
    plan = P.planned(counts)
    assert sum(n - plan.spare[k][0] for k, n in counts.items()) < cut * 60_000
    assert plan.planned * 1024 + plan.stream == sum(k * n for k, n in counts.items())
