"""Byte-level BPE encoding and decoding of text columns.

Pieces are found without a regular expression. Every code point gets a class from a table, and a
small automaton over the classes says where a new piece begins. Its transition functions compose
associatively, so the text is cut into equal blocks, all blocks are composed at once, the block
results are scanned, and each block's states follow from its entry state. Pairs are merged
once for each distinct piece and kept in a cache.

The split rule is the one of the public 50k byte-level vocabularies: contractions (``'s 't 'm 'd
're 've 'll``), runs of letters, of numbers or of other characters with one space in front, and
white space, whose last character stays apart when text follows.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import list_array, slices

CACHED_PIECES = 700_000
BLOCK = 512

LETTER, NUMBER, OTHER, JOINING_SPACE, LAST_SPACE, SPACE, SHORT, LONG = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)

#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by symbol and state; symbols from 8 on open a text."""
    after, begins = np.zeros((16, 8), np.uint8), np.zeros((16, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACES}
    opened = runs | {JOINING_SPACE: JOINING, LAST_SPACE: FRESH, SHORT: ONE_LEFT, LONG: TWO_LEFT}
    for symbol in range(8):
        for state in range(8):
            if state in (ONE_LEFT, TWO_LEFT):
                after[symbol, state] = FRESH if state == ONE_LEFT else ONE_LEFT
            elif state == JOINING:
                after[symbol, state] = runs.get(symbol, IN_OTHERS)
            elif symbol in (SHORT, LONG) and state == IN_OTHERS:
                after[symbol, state] = IN_OTHERS
            else:
                after[symbol, state] = opened[symbol]
                begins[symbol, state] = runs.get(symbol) != state
        after[symbol + 8], begins[symbol + 8] = opened[symbol], True
    return after, begins


AFTER, BEGINS = _automaton()


def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions from state to state that sequences of symbols have, the identity first, and what each becomes with one more symbol."""
    known = [tuple(range(8))]
    table = []
    for function in known:  # grows while it is read
        table.append([])
        for symbol in AFTER.tolist():
            both = tuple(symbol[state] for state in function)
            if both not in known:
                known.append(both)
            table[-1].append(known.index(both))
    return np.array(known, np.uint8), np.array(table)


FUNCTIONS, THEN = _compositions()


def _symbols(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The automaton's symbol at every code point. Spaces and apostrophes look at what follows them."""
    found = classes()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[starts], first[len(codes) :] = True, True
    following = np.append(found[1:], SPACE)
    following[first[1 : len(codes) + 1]] = SPACE
    last = (found == SPACE) & (following != SPACE)
    found[last] = np.where(codes[last] == 32, JOINING_SPACE, LAST_SPACE)
    at = np.flatnonzero(codes == ord("'"))
    padded = np.append(codes, [0, 0])
    one, two = np.where(first[at + 1], 0, padded[at + 1]), np.where(first[at + 1] | first[at + 2], 0, padded[at + 2])
    found[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    found[at[np.isin(one.astype(np.int64) << 32 | two, pairs)]] = LONG
    found[starts] += 8
    return found


def piece_starts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts; ``starts`` is where the non-empty texts begin."""
    if not len(codes):
        return np.empty(0, np.int64)
    rows = -(-len(codes) // BLOCK)
    symbols = np.full(rows * BLOCK, LETTER, np.uint8)
    symbols[: len(codes)] = _symbols(codes, starts)
    columns = np.ascontiguousarray(symbols.reshape(rows, BLOCK).T)
    before = np.empty((BLOCK, rows), np.int64)
    composed = np.zeros(rows, np.int64)
    for k, column in enumerate(columns):
        before[k] = composed
        composed = THEN[composed, column]
    whole, step = FUNCTIONS[composed], 1
    while step < rows:  # inclusive scan by composition
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].copy(), 1)
        step *= 2
    entry = np.append(np.uint8(FRESH), whole[:-1, FRESH])
    begins = BEGINS[columns, FUNCTIONS[before, entry]]
    return np.flatnonzero(begins.T.reshape(-1)[: len(codes)])


class ByteBpe:
    """A vocabulary of byte strings by rank, read from lines of base64 text and rank."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        #: Merges the pairs of one piece: its pattern takes any text as a single piece.
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes) - sizes
        starts = piece_starts(codes, begins[sizes > 0])
        cuts = [*starts.tolist(), len(joined)]
        pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        cache, merge = self.cache, self.merge
        new = {piece: array("i", merge(piece)).tobytes() for piece in set(pieces).difference(cache)}
        cache.update(new)
        found = [cache[piece] for piece in pieces]
        sums = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4))
        edges = sums[np.searchsorted(starts, np.append(begins, len(joined)))]
        return np.frombuffer(b"".join(found), np.int32), np.diff(edges)

    def offsets(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Where each token's bytes begin in its text."""
        lengths = self.lengths[ids]
        begins = np.cumsum(lengths) - lengths
        firsts = np.append(begins, lengths.sum())[np.cumsum(counts) - counts]
        return (begins - np.repeat(firsts, counts)).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, placed by the kept offsets, and the number of bytes of each text."""
        lengths = self.lengths[ids]
        ends = np.cumsum(counts)
        sizes = np.zeros(len(counts), np.int64)
        full = counts > 0
        sizes[full] = (offsets + lengths)[ends[full] - 1]
        places = np.repeat(np.cumsum(sizes) - sizes, counts) + offsets
        out = np.empty(int(sizes.sum()), np.uint8)
        out[_spread(places, lengths)] = self.data[_spread(self.begins[ids], lengths)]
        return out, sizes


def _spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The index of every element of ranges given by begin and length."""
    shifts = begins - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> ByteBpe:
    """The vocabulary of a rank file's content, built once in each Python worker."""
    return ByteBpe(lines)


def read_ranks(path: str) -> bytes:
    """Content of a rank file, which is sent to the executors with the tasks (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text: ``key``, ``ids`` and ``offsets`` (where each token's bytes begin).

    Every input row gives one row, repeated rows and null keys included. Null and empty texts have
    no ids. Columns other than ``key`` and ``text`` are left out, whatever their names.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(ranks)
        for batch in slices(batches, "text"):
            ids, counts = bpe.encode([t or "" for t in batch["text"].to_pylist()])
            columns = [list_array(x, counts, pa.int32()) for x in (ids, bpe.offsets(ids, counts))]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", "ids", "offsets"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"key {kind}, ids array<int>, offsets array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """The texts' bytes (``decoded``) from :func:`encode`'s rows, which keep all their columns."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(ranks)
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                ids = batch["ids"]
                data, sizes = bpe.decode(_flat(ids), _flat(batch["offsets"]), np.diff(ids.offsets.to_numpy()))
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    rows = encoded.select(F.col(key).alias("key"), "ids", "offsets")
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>, offsets array<int>, decoded binary"
    return rows.mapInArrow(decoded, schema).withColumnRenamed("key", key)


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def encoder(ranks: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The plain function behind :func:`encode`, for operators that encode parts of texts."""
    return vocabulary(ranks).encode
