import os
import random
import tracemalloc

import numpy as np
import pytest

from arealens.llm import token_files
from arealens.llm.huffman import LONGEST, canonical, code_lengths, packed, unpacked
from arealens.llm.token_files import encoded, read_files, write_files
from arealens.session import fresh_dir
from tests.llm.rows import ODD_TEXTS, documents, sentence


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [1, 2, 300, 40_000])
def test_codes_round_trip_within_the_limit(size):
    draw = np.random.default_rng(size)
    ids = np.minimum((draw.pareto(0.4, 60_000)).astype(np.int64), size - 1)
    lengths = code_lengths(np.bincount(ids))
    used = lengths[lengths > 0].astype(float)
    assert used.max() <= LONGEST and (2.0**-used).sum() <= 1
    words, checkpoints = packed(ids, lengths, canonical(lengths)[1])
    assert (unpacked(words, checkpoints, len(ids), lengths) == ids).all()


def test_packing_takes_little_memory_beside_the_ids():
    ids = np.random.default_rng(3).integers(0, 300, 2_000_000).astype(np.uint16)
    lengths = code_lengths(np.bincount(ids))
    codes = canonical(lengths)[1]
    tracemalloc.start()
    try:
        words, checkpoints = packed(ids, lengths, codes)
        assert tracemalloc.get_traced_memory()[1] < 10 * len(ids)
    finally:
        tracemalloc.stop()
    assert (unpacked(words, checkpoints, len(ids), lengths) == ids).all()


def test_lengths_are_the_best_without_a_limit_in_reach():
    assert sorted(code_lengths(np.array([1, 1, 2, 3, 5, 0]))) == [0, 1, 2, 3, 4, 4]


def test_files_return_the_library_s_ids_in_order(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_TOKENS", 2000)
    library = Tokenizer.from_file(path())
    library.encode_special_tokens = True
    draw = random.Random(8)
    mixed = ["".join(draw.choices(["'", " ", "\n", "s", "É", "9", "!", "　", "\x85", "日", "🙂", "́", "Σ", "<|endoftext|>", "İ", ".", ",", "a", "Re", "(", "-"], k=30)) for _ in range(300)]
    texts = [*ODD_TEXTS, *mixed, *[sentence(draw, draw.randint(1, 90)) for _ in range(200)]]
    out = fresh_dir(spark, "test-files")
    rows = {r.doc_id: r for r in read_files(write_files(encoded(documents(spark, texts), path(), 1), out), out).collect()}
    assert sorted(rows) == list(range(len(texts)))
    start = 0
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].ids) == (start, want), text
        start += len(want)


def test_words_met_again_are_asked_for_once(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_WORDS", 100)
    known, asked, draw = token_files.Tokenizer(path()), [], random.Random(5)
    learn = known.learn
    monkeypatch.setattr(known, "learn", lambda words: asked.extend(words) or learn(words))
    common = "These words, 42 of them, are in every text."
    for _ in range(30):
        text = " ".join([common, *("".join(draw.choices("abcdefgh", k=9)) for _ in range(40))])
        assert known.encode([text], 1)[0].tolist() == [*known.library.encode(text, add_special_tokens=False).ids, 1]
    assert [asked.count(word) for word in ("these", "words", "42", ",")] == [1, 1, 1, 1]
    assert len(known.met_again) < 300


def test_empty_table(spark):
    out = fresh_dir(spark, "test-files")
    assert read_files(write_files(encoded(documents(spark, []), path(), 1), out), out).count() == 0


def test_another_kind_of_tokenizer_is_refused():
    with pytest.raises(ValueError, match="word by word"):
        token_files.Tokenizer(path().replace("word_bpe_49k", "byte_bpe_50k"))
