"""Sets of word shingles: built from texts, and compared for given pairs of documents.

Parity bitmaps tell most pairs apart: their distance never exceeds the number of shingles by which
two sets differ, so no similar pair is lost. The rest is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.joins import broadcast_if_small
from fundrisk.llm.text import list_array, slices, span_fingerprints, utf8, word_fingerprints, word_spans

BITS = 512
#: Sets of more shingles than this also get a bitmap of more bits, as theirs fill up the short one.
LONG, LONG_BITS = 1_000, 8_192


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and the row of each shingle.

    A text with fewer than ``size`` words has its whole sequence as its only shingle.
    """
    data, rows = utf8(texts)
    starts, ends, row = word_spans(data, rows)
    words = word_fingerprints(data, starts, ends, lower=True)
    first = np.arange(max(0, len(words) - size + 1))
    first = first[row[first] == row[first + size - 1]]
    counts = np.bincount(row, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = np.cumsum(counts) - counts
    found = np.concatenate([span_fingerprints(words, first, first + size), span_fingerprints(words, begin[short], begin[short] + counts[short])])
    at = np.concatenate([row[first], short])
    order = np.lexsort((found, at))
    found, at = found[order], at[order]
    new = np.append(True, (found[1:] != found[:-1]) | (at[1:] != at[:-1]))[: len(found)]
    return found[new], at[new]


def _parities(shingles: np.ndarray, row: np.ndarray, rows: int, bits: int) -> np.ndarray:
    """For each row, ``bits`` bits that tell whether an odd number of its shingles falls on each."""
    counts = np.bincount(row * bits + (shingles >> np.uint64(40)).astype(np.int64) % bits, minlength=rows * bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def bitmaps(mixed: np.ndarray, row: np.ndarray, rows: int) -> list[pa.ListArray]:
    """The short bitmap of each row's ``mixed`` shingles, and the long one of long sets (else empty)."""
    long = np.bincount(row, minlength=rows) > LONG
    wide = _parities(mixed[long[row]], (np.cumsum(long) - 1)[row[long[row]]], int(long.sum()), LONG_BITS)
    return [
        list_array(_parities(mixed, row, rows, BITS), np.full(rows, BITS // 64), pa.int64()),
        list_array(wide, np.where(long, LONG_BITS // 64, 0), pa.int64()),
    ]


def may_be_similar(percent: int) -> Column:
    """Whether sizes (``n``) and short bitmaps (``parity``) of x and y allow them to be similar."""
    sizes = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    apart = reduce(Column.__add__, [F.bit_count(F.get("x.parity", F.lit(k)).bitwiseXOR(F.get("y.parity", F.lit(k)))) for k in range(BITS // 64)])
    return sizes & (apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))


def _shingles(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, row = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays([batch["doc"], list_array(found.view(np.int64), np.bincount(row, minlength=batch.num_rows), pa.int64())], ["doc", "shingles"])

    return shingles


def similar_pairs(
    pairs: DataFrame, sets: DataFrame, rows: DataFrame, size: int, percent: int, saved: Callable[[DataFrame, str], DataFrame], name: str
) -> DataFrame:
    """The ``pairs`` (``x`` and ``y``) whose shingle sets, built anew from the texts, share ``percent`` % or more.

    ``sets`` holds ``doc``, ``n`` and the long bitmap ``wide``, ``rows`` holds ``doc`` and ``text``.
    ``saved`` writes a table under a name and reads it back.
    """
    wide = sets.where("size(wide) > 0").select("doc", "n", "wide")
    both = pairs.join(wide.toDF("x", "n", "v"), "x", "left").join(wide.toDF("y", "m", "w"), "y", "left")
    apart = F.aggregate(F.zip_with("v", "w", lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda total, k: total + k)
    near = F.coalesce(apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent), F.lit(True))
    pairs = saved(both.where(near).select("x", "y").distinct(), f"{name}-near")
    kind = rows.schema["doc"].dataType.simpleString()
    wanted = saved(pairs.select(F.col("x").alias("doc")).union(pairs.select("y")).distinct(), f"{name}-wanted")
    whole = saved(rows.join(broadcast_if_small(wanted), "doc").mapInArrow(_shingles(size), f"doc {kind}, shingles array<long>"), f"{name}-shingles")
    both = pairs.join(whole.withColumnsRenamed({"doc": "x", "shingles": "s"}), "x").join(whole.withColumnsRenamed({"doc": "y", "shingles": "t"}), "y")
    shared = F.size(F.array_intersect("s", "t"))
    return both.where(shared * 100 >= (F.size("s") + F.size("t") - shared) * percent).select("x", "y")
