"""Byte-level BPE against the tiktoken library, and exact round trips."""

import os
import random

import pytest
import tiktoken

from fundrisk.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made up for the test: fragments whose borders decide where pieces begin.
PARTS = ["'s", "'t", "'re", "'", "'ll", "a", "s", "re", " ", "  ", "\n", "\t", "\x1c", "\xa0", "1", "½", "é", "é", "!", "'ve", "中", "😀"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(5000)]
    texts += ["", "a" * 30_000, "!" * 3001, " " * 5000, "word " * 9000]
    ids, counts = bpe.encode(texts)
    ends = counts.cumsum()
    for text, end, count in zip(texts, ends, counts):
        assert ids[end - count : end].tolist() == library.encode_ordinary(text), text[:80]


def test_round_trip_of_odd_rows(spark, ranks):
    rows = [(1, "Don't stop.\n\n  Now"), (1, "Don't stop.\n\n  Now"), (2, None), (None, "ß 東京 😀"), (3, ""), (4, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, ids int")
    back = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in back) == sorted((str(i), t or "") for i, t in rows)
    assert all(len(r.ids) == len(r.offsets) for r in back)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).count() == 0
