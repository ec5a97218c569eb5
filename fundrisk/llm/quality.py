"""Quality rules on how well a text compresses.

Prose compresses within a narrow band that depends on its length. Text above the band repeats
itself or is full of symbols and table marks; text below it has no structure of language, like
encoded data. The bands come from the corpus: the median ratio of all texts of like length, and how
far texts usually lie from it. The whole text is judged, and so is each chunk of fixed size, which
finds bad stretches inside long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import SPACES, byte_table, list_array, mix, slices, span_fingerprints, utf8, word_fingerprints, word_spans
from fundrisk.session import run_dir

CHUNK = 4096
#: Length classes for each doubling of the length.
STEPS = 4
#: A ratio of raw to compressed size (zstandard, level 3) may lie so many deviations from its class's median.
DEVIATIONS = 3.5
#: Least deviation, as a share of the median: texts that are nearly copies of each other must not narrow a band to nothing.
LEAST_DEVIATION = 0.02
#: So many different texts must a length class have for a band of its own.
LEAST_TEXTS = 20
#: For the other classes, from so many bytes on: least and greatest ratio. Shorter texts than the first are not judged.
BANDS = [(100, 0.9, 2.5), (500, 1.2, 3.0), (2_000, 1.4, 3.5), (10_000, 1.5, 4.5), (100_000, 1.6, 6.0)]
#: Greatest share of a text's chunks that may lie outside their band.
BAD_CHUNKS = 0.2

SYMBOLS = byte_table(b"#*$%&|<>")
NEWLINE = byte_table(b"\n")


def _step(size: Column) -> Column:
    return F.floor(STEPS * F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _bands(rows: DataFrame) -> tuple[list[float], list[float]]:
    """Least and greatest ratio of every length class, from the ``size`` and ``ratio`` of all different texts."""
    tops = 2 ** (np.arange(1, 40 * STEPS + 1) / STEPS)
    low, high = np.array(BANDS)[np.maximum(np.searchsorted([b[0] for b in BANDS], tops) - 1, 0), 1:].T
    texts = rows.where(F.col("size") >= BANDS[0][0]).groupBy("text_id").agg(F.first("size").alias("size"), F.first("ratio").alias("ratio"))
    spread = texts.groupBy(_step(F.col("size")).alias("step"), F.round("ratio", 3).alias("ratio")).agg(F.count("*").alias("n"))
    middle = spread.groupBy("step").agg(F.expr("percentile(ratio, 0.5, n)").alias("middle"), F.sum("n").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    away = spread.join(middle, "step").groupBy("step", "middle").agg(F.expr("percentile(abs(ratio - middle), 0.5, n)").alias("away"))
    for r in away.collect():  # one row for each length class
        # 1.4826 median distances are a standard deviation if ratios are spread normally
        reach = DEVIATIONS * max(1.4826 * r.away, LEAST_DEVIATION * r.middle)
        low[r.step], high[r.step] = r.middle - reach, r.middle + reach
    return low.tolist(), high.tolist()


def _later(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place: whether its value stands elsewhere in its group too, and whether it stood earlier."""
    keys = mix(values + groups.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, earlier


def _measures(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    data, rows = utf8(texts)
    count = len(rows) - 1

    def per_row(marks: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marks, dtype=np.int64))
        return np.diff(sums[rows])

    inside = ~SPACES[data]
    starts, ends, row = word_spans(data, rows)
    words = word_fingerprints(data, starts, ends)
    first = np.arange(max(0, len(words) - window + 1))
    first = first[row[first] == row[first + window - 1]]
    again, _ = _later(row[first], span_fingerprints(words, first, first + window))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, first[again], 1)
    np.add.at(edges, first[again] + window, -1)
    repeated = np.cumsum(edges[:-1]) > 0
    begin, end, line_row = word_spans(data, rows, NEWLINE)
    sums = np.append(0, np.cumsum(inside))
    full = sums[end] > sums[begin]
    _, earlier = _later(line_row[full], span_fingerprints(data.astype(np.uint64) + np.uint64(1), begin[full], end[full]))
    press = zstandard.ZstdCompressor(level=3, write_content_size=False)
    packed, n_chunks, chunks = np.zeros(count, np.int64), np.zeros(count, np.int64), []
    for k, (a, b) in enumerate(zip(rows, rows[1:])):
        packed[k] = len(press.compress(data[a:b]))
        if b - a > CHUNK:
            parts = [data[x : min(x + CHUNK, b)] for x in range(a, b, CHUNK)]
            n_chunks[k] = len(parts)
            chunks += [len(p) / len(press.compress(p)) for p in parts]
    sizes = np.diff(rows)
    return {
        "n_words": np.bincount(row, minlength=count),
        "word_chars": per_row(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[full][earlier], minlength=count),
        "n_repeat_words": np.bincount(row[repeated], minlength=count),
        "ratio": np.where(sizes > 0, sizes / np.maximum(packed, 1), 0.0),
        "size": sizes,
        "text_id": span_fingerprints(data.astype(np.uint64) + np.uint64(1), rows[:-1], rows[1:]).view(np.int64),
        "chunks": list_array(np.array(chunks, np.float64), n_chunks, pa.float64()),
    }


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 8) -> DataFrame:
    """Counts of words, symbols and repetition in every whole text, its compression ratio and whether that is in band.

    ``n_repeat_words`` are the words in runs of ``window`` words that stand twice or more in the
    text. Null texts count as empty, which have zeros everywhere and are in band. Each input row
    gives one row; columns other than ``key`` and ``text`` are left out. ``bad_chunks`` is the share
    of the text's chunks that lie outside the band of their length.
    """
    kinds = dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], "long")
    kinds |= {"ratio": "double", "size": "long", "text_id": "long", "chunks": "array<double>"}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _measures(batch["text"], window)
            yield pa.RecordBatch.from_arrays([batch["key"], *(pa.array(found[n]) for n in kinds)], ["key", *kinds])

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = ", ".join(f"{n} {kind}" for n, kind in {"key": texts.schema["key"].dataType.simpleString(), **kinds}.items())
    folder = run_dir(docs.sparkSession, "quality")
    texts.mapInArrow(measured, schema).write.parquet(folder)  # texts are compressed once, for the bands and for the result
    rows = docs.sparkSession.read.parquet(folder)
    low, high = _bands(rows)

    def outside(size: Column, ratio: Column) -> Column:
        return (size >= BANDS[0][0]) & ~ratio.between(F.get(F.lit(low), _step(size)), F.get(F.lit(high), _step(size)))

    bad = F.filter("chunks", lambda ratio, k: outside(F.least(F.lit(CHUNK), F.col("size") - k * CHUNK), ratio))
    judged = rows.withColumn("bad_chunks", F.size(bad) / F.greatest(F.size("chunks"), F.lit(1)))
    in_band = ~outside(F.col("size"), F.col("ratio")) & (F.col("bad_chunks") <= BAD_CHUNKS)
    return judged.withColumn("in_band", in_band).drop("size", "text_id", "chunks").withColumnRenamed("key", key)
