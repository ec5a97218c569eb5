"""Deletion of word sequences that repeat across documents.

All windows of a set number of words are compared, wherever they begin. Windows are first split by
the smallest fingerprint among their short word sequences, which equal windows share; neighbouring
windows mostly share it too and form one run. Groups that touch one document only are dropped. In
the others, runs with equal words are settled as a whole, and only runs that differ from all others
of their group, such as those at the ends of a repeated passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import slices, span_fingerprints, utf8, word_fingerprints, word_spans
from fundrisk.session import run_dir

PREFIX = 8


def _window_groups(words: np.ndarray, row: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window that lies in one row, and the least fingerprint of its sequences."""
    first = np.arange(max(0, len(words) - PREFIX + 1))
    least = span_fingerprints(words, first, first + PREFIX)
    span, width = window - PREFIX + 1, 1
    while width < span:  # minimum over ever wider ranges
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    first = np.arange(len(least))
    inside = row[first] == row[first + window - 1]
    return first[inside], least[inside]


def _parsed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and rows of all words, and the first word of each row."""
    data, rows = utf8(texts)
    starts, ends, row = word_spans(data, rows)
    return word_fingerprints(data, starts, ends), row, np.searchsorted(row, np.arange(len(rows)))


def _runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, row, begin = _parsed(batch["text"])
            first, group = _window_groups(words, row, window)
            if not len(first):
                continue
            new = np.append(True, (group[1:] != group[:-1]) | (first[1:] != first[:-1] + 1) | (row[first[1:]] != row[first[:-1]]))
            start = first[new]
            last = first[np.append(np.flatnonzero(new)[1:], len(first)) - 1]
            own = row[start]
            columns = [
                pa.array(group[new].view(np.int64)), pa.array(span_fingerprints(words, start, last + window).view(np.int64)),
                batch["doc"].take(pa.array(own)), batch["a"].take(pa.array(own)), batch["b"].take(pa.array(own)),
                pa.array((start - begin[own]).astype(np.int32)), pa.array((last - begin[own]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["group", "words", "doc", "a", "b", "first", "last"])

    return runs


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, _, begin = _parsed(batch["text"])
            for k in range(batch.num_rows):
                spans = batch["runs"][k].values
                group, first, last = (spans.field(c).to_numpy() for c in ("group", "first", "last"))
                sizes = last - first + 1
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found = span_fingerprints(words, begin[k] + at, begin[k] + at + window)
                same = pa.array(np.full(len(at), k))
                columns = [pa.array(np.repeat(group, sizes)), pa.array(found.view(np.int64)), *(batch[c].take(same) for c in ("doc", "a", "b")), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "words", "doc", "a", "b", "first"])

    return windows


def _removal(window: int):
    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            totals, removed, texts = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text.as_py() or "").encode().split()
                edges = np.zeros(len(words) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(edges, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("last").to_numpy() + window, -1)
                kept = np.cumsum(edges[:-1]) == 0
                totals.append(len(words))
                removed.append(len(words) - int(kept.sum()))
                texts.append(b" ".join([w for w, k in zip(words, kept.tolist()) if k] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["doc", "text", "n_words", "n_removed"])

    return removal


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``key``, ``text`` (the kept words joined by spaces), ``n_words`` and ``n_removed`` of every row.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with a
    smaller key. Windows are judged on the input. Null texts have no words. Rows with a null key are
    neither compared nor changed; rows that share a key never remove words from each other. Columns
    other than ``key`` and ``text`` are left out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "substring-dedup")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # a and b name the row; they are never null, so all joins can share one shuffle of the texts
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(key, whole).alias("a"), F.hash(whole, key).alias("b"), whole.alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    owner = f"doc {kind}, a long, b int"
    rows.where("doc is not null").mapInArrow(_runs(window), f"group long, words long, {owner}, first int, last int").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    touched = F.min("doc").alias("least"), F.max("doc").alias("most")
    runs.join(runs.groupBy("group").agg(*touched).where("least < most").select("group"), "group").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    equal = shared.groupBy("group", "words").agg(F.min("doc").alias("origin"))
    branching = equal.groupBy("group").agg(F.min("origin").alias("least"), F.max("origin").alias("most")).where("least < most").select("group", F.lit(True).alias("branching"))
    settled = shared.join(equal, ["group", "words"]).join(branching, "group", "left")
    copies = settled.where("doc > origin").select("a", "b", "first", "last")
    single = settled.where("doc = origin and branching").groupBy("a", "b").agg(F.collect_list(F.struct("group", "first", "last")).alias("runs"))
    windows = rows.join(single, ["a", "b"]).select("doc", "a", "b", "text", "runs").mapInArrow(_windows(window), f"group long, words long, {owner}, first int")
    windows.write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    origins = windows.groupBy("group", "words").agg(F.min("doc").alias("origin"), F.max("doc").alias("most")).where("origin < most")
    later = windows.join(origins, ["group", "words"]).where("doc > origin").select("a", "b", "first", F.col("first").alias("last"))
    spans = copies.union(later).groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = rows.join(spans, ["a", "b"], "left").select("doc", "text", "spans")
    return joined.mapInArrow(_removal(window), f"doc {kind}, text string, n_words long, n_removed long").withColumnsRenamed({"doc": key, "text": text})
