import base64
import os
import random

import tiktoken

from arealens.llm.byte_bpe import decode, encode, encode_texts
from tests.llm.rows import ODD_TEXTS, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library():
    with open(path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_mixed_characters():
    draw = random.Random(3)
    parts = ["'", " ", "  ", "\n", "\t", "s", "t", "re", "ve", "ll", "x", "é", "9", "²", "!", "　", "\x85", "日", "🙂", "́", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(5000)]
    ids, _, counts = encode_texts(texts, path())
    ids, expected = ids.tolist(), library()
    for text, count in zip(texts, counts.tolist()):
        assert ids[:count] == expected.encode_ordinary(text), text
        ids = ids[count:]


def test_round_trip_keeps_rows_columns_and_bytes(spark):
    texts = [*ODD_TEXTS, "long " * 300_000, *ODD_TEXTS]
    rows = decode(encode(documents(spark, texts), path()), path()).collect()
    assert len(rows) == len(texts)
    expected = library()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.bytes) == text.encode() and row.ids == expected.encode_ordinary(text) and row._row == "kept"


def test_empty_table(spark):
    assert decode(encode(documents(spark, []), path()), path()).count() == 0
