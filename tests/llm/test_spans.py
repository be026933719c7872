"""Hashes of spans tell apart what polynomials can't."""

import os

import numpy as np

from arealens.llm import byte_bpe, jaccard_join, token_files
from arealens.llm.spans import span_hashes

#: Two made-up words of 2,048 letters whose polynomials modulo 2**64 are equal for every odd base.
FIRST = "".join("ab"[i.bit_count() & 1] for i in range(2048))
SECOND = FIRST.translate({97: "b", 98: "a"})


def test_long_patterns_differ():
    codes = np.frombuffer((FIRST + SECOND + FIRST).encode(), np.uint8)
    a, b, c = span_hashes(codes, np.array([0, 2048, 4096]), np.array([2048, 4096, 6144]))
    assert a == c != b


def test_long_words_keep_their_ids_and_shingles():
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    apart = [byte_bpe.encode_texts([t], path)[0].tolist() for t in (FIRST, SECOND)]
    assert byte_bpe.encode_texts([FIRST, SECOND], path)[0].tolist() == sum(apart, []) and apart[0] != apart[1]
    words = token_files.Tokenizer(os.path.join(folder, "word_bpe_49k.json"))
    want = [words.library.encode(t, add_special_tokens=False).ids + [1] for t in (FIRST, SECOND)]
    assert words.encode([FIRST, SECOND], 1)[0].tolist() == sum(want, [])
    hashes, bounds = jaccard_join.shingle_sets([FIRST, SECOND])
    assert len(bounds) == 3 and hashes[0] != hashes[1]
