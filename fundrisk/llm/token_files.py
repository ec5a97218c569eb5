"""Token ids of whole corpora in bit-plane files.

Texts are encoded with a vocabulary of the tokenizers library and written in key order. Ids go to
blocks of fixed size; each block is transposed into its four byte planes, and each plane is
compressed alone with zstandard: the high planes of small ids are nearly constant and cost almost
nothing. A file set is a Parquet table with one row for each chunk of documents:

- ``shard``, ``chunk``: the order of chunks; ``first``: ids before the chunk in its shard,
- ``n_ids``, ``keys``, ``counts``: the chunk index: its ids, documents and ids of each document,
- ``planes``: four compressed planes for each block, lowest byte first.

Readers that need only the index read only those columns.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fundrisk.llm.text import list_array, slices

BLOCK_IDS = 1 << 16
CHUNK_BYTES = 1 << 19
CACHED_WORDS, CACHED_PIECES = 700_000, 300_000


class WordEncoder:
    """Encodes texts word by word, each distinct word once, for vocabularies that drop white space.

    New words of printable ASCII and Latin-1 letters are lower-cased and split here, all of a text at once, and the
    library's model merges each distinct piece once: ``Word``, ``word`` and ``word,`` share one.
    All other words go through the whole library.
    """

    SIMPLE = re.compile(r"^[!-~À-ÖØ-öø-ÿ]++$", re.MULTILINE)
    #: Pieces of lower-cased simple words, and the ends of lines.
    PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^\na-zß-öø-ÿ0-9]+|\n")

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256)}
        self.cache: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece.translate(self.letters))]).tobytes()

    def _add(self, words: set[bytes]) -> None:
        """Encode new words and keep them."""
        lines = b"\n".join(words).decode()
        simple = self.SIMPLE.findall(lines)
        if "<|" in lines:  # may begin a special token
            simple = [word for word in simple if "<|" not in word]
        pieces = self.PIECES.findall("".join([word + "\n" for word in simple]).lower())
        self.pieces.update((piece, self._merged(piece)) for piece in set(pieces).difference(self.pieces, "\n"))
        ids, word = [], iter(simple)
        for piece in pieces:
            if piece == "\n":
                self.cache[next(word).encode()] = b"".join(ids)
                ids = []
            else:
                ids.append(self.pieces[piece])
        if len(simple) < len(words):
            others = [word for word in words if word not in self.cache]
            coded = self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
            self.cache.update((word, array("I", found.ids).tobytes()) for word, found in zip(others, coded))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words = text.split()
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        found = list(map(self.cache.get, words))
        if None in found:
            self._add({word for word, ids in zip(words, found) if ids is None})
            found = map(self.cache.get, words)
        return b"".join(found)


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def pack(ids: bytes) -> list[bytes]:
    """Compressed byte planes of all blocks."""
    press = zstandard.ZstdCompressor(level=1)
    planes = []
    for first in range(0, len(ids), 4 * BLOCK_IDS):
        block = np.frombuffer(ids[first : first + 4 * BLOCK_IDS], np.uint8).reshape(-1, 4)
        planes += [press.compress(np.ascontiguousarray(plane)) for plane in block.T]
    return planes


def unpack(planes: list[bytes]) -> bytes:
    """The ids that :func:`pack` was given."""
    press = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(press.decompress(plane), np.uint8) for plane in planes]
    return b"".join(np.stack(raw[k : k + 4], axis=1).tobytes() for k in range(0, len(raw), 4))


def write(docs: DataFrame, definition: bytes, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the file set to the new folder ``path``, in ascending ``key`` order.

    ``end_id`` is appended to each document; null and empty texts have only that. Null keys come
    first, and rows of one key are ordered by a hash of their text. Columns other than the two are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, "text", CHUNK_BYTES)):
            ids = [encoder.encode((value.as_buffer() or b"") and value.as_buffer().to_pybytes()) + end for value in batch["text"]]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            size = int(counts.sum())
            one = np.array([batch.num_rows])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([number], pa.int64()), pa.array([first], pa.int64()), pa.array([size], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["key"]),
                    list_array(counts, one, pa.int64()), pa.array([pack(b"".join(ids))], pa.list_(pa.binary())),
                ],
                ["shard", "chunk", "first", "n_ids", "keys", "counts", "planes"],
            )
            first += size

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).withColumn("hash", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    ordered = rows.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash").drop("hash")
    schema = f"shard int, chunk long, first long, n_ids long, keys array<{kind}>, counts array<long>, planes array<binary>"
    ordered.mapInArrow(packed, schema).write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of a file set: ``key``, ``start`` (ids of all documents before it), ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()
    # one row for each shard, however many documents there are
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    shards = totals.select("shard", before.alias("before"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(whole.num_rows):
                row = whole.slice(k, 1)
                ids = unpack(row["planes"][0].as_py())
                ends = np.append(0, np.cumsum(row["counts"].flatten().to_numpy()))
                starts = pa.array(ends[:-1] + row["first"][0].as_py(), pa.int64())
                cut = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([row["keys"].flatten(), starts, pa.array(cut, pa.binary())], ["key", "start", "ids"])

    chunks = files.join(F.broadcast(shards), "shard").select("keys", "counts", (F.col("first") + F.col("before")).alias("first"), "planes")
    return chunks.mapInArrow(unpacked, f"key {kind}, start long, ids binary").withColumnRenamed("key", key)
