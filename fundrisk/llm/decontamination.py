"""Search for benchmark items in training documents.

Test items form a BM25 inverted index, and every passage of the training texts is a query. Block-max
WAND finds all items that reach their threshold, a share of the score an item has with itself. A
passage is looked at only if it has enough of the heaviest terms of some item, without which the
item's other terms can't reach its threshold. So only these terms have lists, and very common words have short ones.
Each list is cut into blocks of items with the greatest weight of each; the sum of these bounds a block's scores,
and only the postings of blocks that can reach what is needed are read. Items that get enough there are scored with
all their terms, and verified by the share of their question and of their answer that stands in the passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import byte_table, slices, span_fingerprints, utf8, word_fingerprints, word_spans

K1, B = 1.2, 0.75
#: Bytes between words: ASCII other than letters and digits, so marks stuck to a word don't matter.
GAPS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
BLOCK = 32
#: Bytes of item texts in one index, which is sent to every task and takes some six times as many. More make more passes.
INDEX_BYTES = 16 << 20


@dataclass
class Index:
    keys: pa.Array
    terms: np.ndarray  # sorted fingerprints
    lists: np.ndarray  # first block of each term's list, with the end appended
    blocks: np.ndarray  # number of each block of a list: its items divided by BLOCK
    bounds: np.ndarray  # the greatest weight in it
    postings: np.ndarray  # its first posting, with the end appended
    items: np.ndarray  # item of each posting
    weights: np.ndarray
    texts: np.ndarray  # first term of each item's own list, with the end appended
    text_terms: np.ndarray
    text_weights: np.ndarray
    enough: np.ndarray  # score that each item needs
    least: np.ndarray  # the lowest of them in each block
    reach: np.ndarray  # the greatest part of an item's own score that each heavy term gives
    pivot: float  # the part that heavy terms must give
    parts: list[list[tuple[np.ndarray, int]]]  # shingles of question and answer, and their size
    stride: int


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, rows = utf8(pa.array(texts, pa.string()))
    starts, ends, row = word_spans(data, rows, GAPS)
    return word_fingerprints(data, starts, ends, lower=True), row


def question_and_answer(text: str) -> list[str]:
    """A test item's last line or sentence is its answer, the rest its question; one sentence alone is both."""
    text = text.strip()
    cut = max(text.rfind("\n"), text.rfind(". ") + 1, text.rfind("? ") + 1)
    return [text[:cut], text[cut:]] if cut > 0 else [text]


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    first = np.arange(max(0, len(words) - size + 1))
    return span_fingerprints(words, first, first + size)


def build_index(keys: pa.Array, texts: list[str], share: float, shingle: int) -> Index:
    """Index of items with one word at least."""
    n = len(texts)
    words, row = _words(texts)
    terms, number = np.unique(words, return_inverse=True)
    pairs, counts = np.unique(number * n + row, return_counts=True)
    term, item = pairs // n, pairs % n
    sizes = np.bincount(row, minlength=n)
    spread = np.bincount(term)
    idf = np.log(1 + (n - spread + 0.5) / (spread + 0.5))
    norm = K1 * (1 - B + B * sizes / sizes.mean())
    weights = idf[term] * counts * (K1 + 1) / (counts + norm[item])
    total = np.bincount(item, weights, n)
    enough = share * total
    # terms of an item by falling weight are heavy until all others give half of what is needed at most
    order = np.lexsort((-weights, item))
    own, given = item[order], np.cumsum(weights[order])
    rest = np.cumsum(total)[own] - given + weights[order]
    heavy = np.sort(order[rest > 0.4999 * enough[own]])
    reach = np.zeros(len(terms))
    np.maximum.at(reach, term[heavy], weights[heavy] / total[item[heavy]])
    heavy_term, heavy_item = term[heavy], item[heavy]
    first = np.flatnonzero(np.diff(heavy_term, prepend=-1) | np.diff(heavy_item // BLOCK, prepend=-1))
    split = [question_and_answer(text) for text in texts]
    words, row = _words([part for both in split for part in both])
    cuts = np.searchsorted(row, np.arange(sum(map(len, split)) + 1))
    parts, done = [], 0
    for both in split:
        spans = [words[cuts[k] : cuts[k + 1]] for k in range(done, done + len(both))]
        parts.append([(_shingles(span, min(shingle, len(span))), min(shingle, len(span))) for span in spans if len(span)])
        done += len(both)
    return Index(
        keys, terms, np.searchsorted(heavy_term[first], np.arange(len(terms) + 1)), (heavy_item[first] // BLOCK).astype(np.int32),
        np.maximum.reduceat(weights[heavy], first), np.append(first, len(heavy)), heavy_item.astype(np.int32), weights[heavy].astype(np.float32),
        np.searchsorted(own, np.arange(n + 1)), term[order].astype(np.int32), weights[order].astype(np.float32),
        enough, np.minimum.reduceat(enough, np.arange(0, n, BLOCK)), reach, share / 2, parts, int(sizes.max()),
    )


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after another."""
    counts = ends - starts
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def matches(index: Index, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items that reach their threshold in a passage with the terms ``found``, and their scores."""
    listed = np.unique(found[index.reach[found] > 0])
    heads = _ranges(index.lists[listed], index.lists[listed + 1])
    blocks = index.blocks[heads]
    live = np.bincount(blocks, index.bounds[heads], len(index.least)) >= index.least * 0.4999
    if not live.any():
        return np.empty(0, int), np.empty(0)
    heads = heads[live[blocks]]
    postings = _ranges(index.postings[heads], index.postings[heads + 1])
    given = np.bincount(index.items[postings], index.weights[postings], len(index.enough))
    items = np.flatnonzero(given >= index.enough * 0.4999)
    if not len(items):
        return items, np.empty(0)
    own = _ranges(index.texts[items], index.texts[items + 1])
    there = np.isin(index.text_terms[own], found)
    place = np.repeat(np.arange(len(items)), index.texts[items + 1] - index.texts[items])
    scores = np.bincount(place, index.text_weights[own] * there, len(items))
    reached = scores >= index.enough[items] * 0.9999
    return items[reached], scores[reached]


def search(index: Index, texts: pa.Array, overlap: float) -> Iterator[tuple[int, int, float, list[float], int]]:
    """Row, item, score, overlaps and first word of every passage that holds an item."""
    data, rows = utf8(texts)
    starts, ends, row = word_spans(data, rows, GAPS)
    if not len(starts):
        return
    words = word_fingerprints(data, starts, ends, lower=True)
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[place] == words
    begin = np.searchsorted(row, np.arange(len(rows)))  # first word of each row
    # passages of two strides, each a stride after the last, so any item lies whole in one of them
    stride = index.stride
    part = (np.arange(len(words)) - begin[row]) // stride
    firsts = np.append(0, np.cumsum(np.bincount(row, minlength=len(rows) - 1) // stride + 1))
    passage = firsts[row] + part
    given = np.bincount(passage, np.where(known, index.reach[place], 0), firsts[-1])
    following = np.append(given[1:], 0)
    following[firsts[1:] - 1] = 0
    live = np.flatnonzero(given + following >= index.pivot * 0.9999)
    where = np.flatnonzero(known)
    for own in live:
        r = int(np.searchsorted(firsts, own, "right")) - 1
        first = int(begin[r] + (own - firsts[r]) * stride)
        last = int(min(begin[r + 1], first + 2 * stride))
        a, b = np.searchsorted(where, (first, last))
        shingles: dict[int, np.ndarray] = {}
        for item, score in zip(*matches(index, place[where[a:b]])):
            for _, size in index.parts[item]:
                if size not in shingles:
                    shingles[size] = _shingles(words[first:last], size)
            shares = [float(np.isin(grams, shingles[size]).mean()) for grams, size in index.parts[item]]
            if min(shares) >= overlap:
                yield r, int(item), float(score), shares, first - int(begin[r])


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    share: float = 0.6,
    shingle: int = 5,
    overlap: float = 0.8,
) -> DataFrame:
    """One row for each document and test item it holds: ``doc``, ``item``, ``score``, ``question_overlap``,
    ``answer_overlap``, ``passage`` (the passage's first word).

    A passage holds an item if it reaches ``share`` of the item's own BM25 score, and ``overlap`` of
    the ``shingle``-word shingles of both its question and its answer; shorter parts count as one
    shingle. Null and empty texts hold nothing, items without words or key are left out, and of
    items with one key each text is searched. Repeated documents with one key give one row. Keys keep their type.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_key).alias("key"), F.col(item_text).cast("string").alias("text")).where("key is not null and text rlike '[0-9A-Za-z\\\\x80-\\\\x{10FFFF}]'").distinct()
    passes = math.ceil((known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / INDEX_BYTES)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")).where("text is not null")
    kinds = rows.schema["doc"].dataType.simpleString(), known.schema["key"].dataType.simpleString()
    schema = f"doc {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double, passage long"
    names = [part.split()[0] for part in schema.split(", ")]
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = known.where(F.pmod(F.xxhash64("key", "text"), F.lit(passes)) == number).orderBy("key", "text").toArrow()
        if not part.num_rows:
            continue
        index = build_index(part["key"].combine_chunks(), part["text"].to_pylist(), share, shingle)

        def searched(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hits = list(search(index, batch["text"], overlap))
                columns = [
                    batch["doc"].take(pa.array([h[0] for h in hits], pa.int64())),
                    index.keys.take(pa.array([h[1] for h in hits], pa.int64())),
                    pa.array([h[2] for h in hits], pa.float64()),
                    pa.array([h[3][0] for h in hits], pa.float64()),
                    pa.array([h[3][-1] for h in hits], pa.float64()),
                    pa.array([h[4] for h in hits], pa.int64()),
                ]
                if hits:
                    yield pa.RecordBatch.from_arrays(columns, names)

        found = found.union(rows.mapInArrow(searched, schema))
    best = F.max_by(F.struct(*names[2:]), F.struct("score", -F.col("passage")))
    return found.groupBy("doc", "item").agg(best.alias("best")).select("doc", "item", "best.*")
