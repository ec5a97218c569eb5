"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers encode each whole text. Their tokens cover the same bytes, so places where tokens
of both end cut a text into groups that say the same in either vocabulary.

Neither tokenizer joins a word to the space after it, so both have an end before every such space
and nothing on one side of it changes the tokens on the other. Each distinct word, with the space
before it, is therefore encoded and aligned once and kept. If a SentencePiece model has pieces that
reach from one word into the next, whole texts take the place of words.

The last tokens of a group are linked. How often two ids are linked over all texts tells which
token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.byte_bpe import ByteBpe, vocabulary
from fundrisk.llm.joins import broadcast_if_small
from fundrisk.llm.text import list_array, slices

#: Kept words and pieces, some 100 MB in each Python worker.
CACHED_WORDS, CACHED_PIECES = 200_000, 50_000
#: Words of more characters seldom come again and are not kept.
LONGEST_KEPT = 64
#: Spaces that begin a word: other text stands before them, and more text follows.
GAP = re.compile(r"(?<=\S) (?!\Z)")
#: A link is written as one number, the first id times this plus the second id.
SHIFT = 1 << 32


def byte_level_ranks(definition: bytes) -> bytes:
    """Rank lines (base64 text and id) of a byte-level BPE definition whose ids follow the order of its merges.

    In such a definition every byte is written as one character: printable Latin-1 characters
    as themselves, the others as the characters from 256 on.
    """
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ids = content["model"]["vocab"]
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this definition do not follow its merges")
    lines = [base64.b64encode(bytes(byte_of[c] for c in token)) + b" %d" % i for token, i in ids.items() if token not in special]
    return b"\n".join(lines)


class Pieces:
    """A SentencePiece model with the bytes that each of its ids stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            tokens.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        #: Whether words can be encoded one by one: pairs are merged by rank (whole numbers), and no piece has a space after other text.
        ranked = all(self.model.get_score(i).is_integer() for i in range(len(tokens)))
        self.by_word = ranked and not any(b" " in token.lstrip(b" ") for token in tokens)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        found = self.model.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _covers(tokens: ByteBpe | Pieces, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text are its bytes, no more and no less."""
    lengths = tokens.lengths[ids]
    sums = np.append(0, np.cumsum(lengths))
    ends = np.cumsum(counts)
    sizes = sums[ends] - sums[ends - counts]
    same = sizes == np.fromiter(map(len, texts), np.int64, len(texts))
    shifts = (tokens.begins[ids] - sums[:-1]).astype(np.int32)
    data = tokens.data[np.repeat(shifts, lengths) + np.arange(int(sums[-1]), dtype=np.int32)].tobytes()
    if same.all() and data == b"".join(texts):
        return same
    for row in np.flatnonzero(same):
        same[row] = data[sums[ends[row] - counts[row]] : sums[ends[row]]] == texts[row]
    return same


class Aligner:
    """Aligns the ids of byte-level BPE (a) and of a SentencePiece model (b)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = vocabulary(ranks), _pieces(model)
        self.a_tokens, self.b_tokens = ([(n, str(i)) for i, n in enumerate(t.lengths.tolist())] for t in (self.a, self.b))
        #: Numbers of ids of a and of b, groups as text, and links. Words that one vocabulary cannot give back have no ids.
        self.words: dict[str, tuple[int, int, str, bytes]] = {}

    def _groups(self, a: list[int], b: list[int]) -> tuple[int, int, str, bytes]:
        """What is kept of a word with these ids."""
        groups, b_names, links, ahead, others = "", "", [], 0, iter(b)
        for i in a:
            size, name = self.a_tokens[i]
            groups += name
            ahead += size
            while ahead > 0:
                j = next(others)
                size, name = self.b_tokens[j]
                b_names += "," + name
                ahead -= size
            if ahead:
                groups += ","
            else:
                groups += "|" + b_names[1:] + ";"
                b_names = ""
                links.append(i * SHIFT + j)
        return len(a), len(b), groups[:-1], array("q", links).tobytes()

    def _aligned(self, words: list[str]) -> dict[str, tuple[int, int, str, bytes]]:
        """Encode and align words, each with a space before it."""
        spaced = [" " + word for word in words]
        data = [word.encode() for word in spaced]
        a, a_counts = self.a.encode(spaced)
        b, b_counts = self.b.encode(words)
        same = _covers(self.a, a, a_counts, data) & _covers(self.b, b, b_counts, data)
        a_ends, b_ends = np.cumsum(a_counts).tolist(), np.cumsum(b_counts).tolist()
        a, b = a.tolist(), b.tolist()
        spans = zip(words, same.tolist(), [0, *a_ends], a_ends, [0, *b_ends], b_ends)
        return {word: self._groups(a[i:k], b[j:m]) if ok else (0, 0, "", b"") for word, ok, i, k, j, m in spans}

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text its numbers of ids of a and of b, its groups as text and its links."""
        cut = [(GAP.split(text) if self.b.by_word else [text]) if text else [] for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.a.cache) > CACHED_PIECES:
            self.a.cache.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.words))
        self.words.update(self._aligned(new))
        for words in cut:
            n_a, n_b, groups, links = zip(*map(self.words.__getitem__, words)) if words else [()] * 4
            yield (0, 0, "", b"") if 0 in n_a else (sum(n_a), sum(n_b), ";".join(groups), b"".join(links))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.words[word]


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align(docs: DataFrame, ranks: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligned ids of every whole text, with a space before it, in two vocabularies.

    ``ranks`` are byte-level BPE rank lines (see :func:`byte_level_ranks`), ``model`` is a SentencePiece model's content. Returns
    ``key``, the token counts ``n_a`` and ``n_b``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``)
    and ``links``, one number for each group (first id times ``SHIFT`` plus second id). Control
    strings in texts are ordinary text. Null and empty texts, and texts that one vocabulary
    cannot give back exactly, have no tokens. Every input row gives one row, repeated rows and null
    keys included; columns other than ``key`` and ``text`` are left out.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        for batch in slices(batches, "text"):
            n_a, n_b, groups, links = zip(*aligner.align(batch["text"].to_pylist()))
            links = list_array(np.frombuffer(b"".join(links), np.int64), np.fromiter(map(len, links), np.int64) // 8, pa.int64())
            columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), links]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, groups string, links array<long>"
    return rows.mapInArrow(aligned, schema).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` stands in all rows (``count``), and whether no other link of its second id is more frequent (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().withColumn("b", F.col("link") % SHIFT)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """For each ``row`` with links: ``n_best``, its links that are the best of their second id, and ``count_sum``, all its links' counts.

    ``aligned`` and ``counts`` (from :func:`link_counts`) are written tables. ``row`` names a
    column of ``aligned`` that tells its rows apart.
    """
    links = aligned.select(row, F.explode("links").alias("link")).join(broadcast_if_small(counts), "link")
    return links.groupBy(row).agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
