"""Near-duplicate documents by SuperMinHash signatures, banding, and comparison in full.

Every shingle of a document draws a random order of the signature's slots and gives the slot at
place j a value between j and j + 1; a slot keeps the least value it is given. As the shingle's places
are a permutation, its values are spread over the slots, and estimates vary less than with
independent draws. Places are drawn one after another for all shingles of many texts at once; a text is finished
when no slot holds more than the next place could give.

Signatures are cut into bands. Documents with an equal band meet in a list, and are linked if their
full shingle sets are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.joins import broadcast_if_small
from fundrisk.llm.linking import components_of_lists
from fundrisk.llm.shingles import bitmaps, may_be_similar, shingle_sets, similar_pairs
from fundrisk.llm.text import list_array, mix, slices
from fundrisk.session import run_dir

#: Two documents that share 80 % miss each other in all bands once in ten million times.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Shingles whose orders are held in memory at once, 128 bytes each.
HELD = 100_000
_PLACE = np.uint64(48)
_STEP = 0x9E3779B97F4A7C15


def signatures(shingles: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The SuperMinHash signature of each row's shingles; slots of rows without shingles hold the greatest value."""
    slots = np.full(rows * SLOTS, np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), HELD):
        part, base = shingles[first : first + HELD], row[first : first + HELD] * SLOTS
        orders = np.tile(np.arange(SLOTS, dtype=np.uint8), len(part))
        active = np.arange(len(part))
        for place in range(SLOTS):
            greatest = slots.reshape(rows, SLOTS).max(1)
            active = active[greatest[base[active] // SLOTS] >= np.uint64(place) << _PLACE]
            if not len(active):
                break
            drawn = mix(part[active] + np.uint64((place + 1) * _STEP % (1 << 64)))
            other = place + ((drawn >> _PLACE) * np.uint64(SLOTS - place) >> np.uint64(16)).astype(np.int64)
            begin = active * SLOTS
            slot = orders[begin + other]
            orders[begin + other] = orders[begin + place]
            value = (np.uint64(place) << _PLACE) | (drawn & np.uint64((1 << 48) - 1))
            np.minimum.at(slots, base[active] + slot, value)
    return slots.reshape(rows, SLOTS)


def _signed(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, row = shingle_sets(batch["text"], size)
            n = np.bincount(row, minlength=batch.num_rows)
            ends = np.cumsum(n)
            own, other = mix(found ^ np.uint64(0xA5A5)), mix(found ^ np.uint64(0x5A5A))
            sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (own, other)]
            whole = [pa.array((s[ends] - s[ends - n]).view(np.int64)) for s in sums]
            values = mix(signatures(found, row, batch.num_rows))
            bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SLOTS):
                bands = mix(bands * np.uint64(_STEP) + values[:, k::BAND_SLOTS])
            bands = list_array(bands[n > 0].reshape(-1).view(np.int64), np.where(n > 0, BANDS, 0), pa.int64())
            columns = [batch["doc"], pa.array(n), *whole, *bitmaps(own, row, batch.num_rows), bands]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "a", "b", "parity", "wide", "bands"])

    return signed


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, of every row.

    Two documents are linked if the ``size``-word shingles they share are ``percent`` %, 80 or
    more, of all they have; A-Z count as a-z. Every link is confirmed on the full sets. Null and empty texts have no
    shingles and no links. Rows with a null key are alone, with a null component; rows that share a
    key are one document. Columns other than ``key`` and ``text`` are left out.
    """
    if percent < 80:
        raise ValueError("the bands are made for documents that share 80 % or more")
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "super-minhash")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, n long, a long, b long, parity array<long>, wide array<long>, bands array<long>"
    sets = saved(rows.mapInArrow(_signed(size), schema), "sets")

    # one document stands for all with an equal set
    full = sets.where("doc is not null and n > 0")
    classes = saved(full.groupBy("n", "a", "b").agg(F.min("doc").alias("first")), "classes")
    copies = saved(full.select("doc", "n", "a", "b").join(classes, ["n", "a", "b"]).where("doc != first").select("doc", "a").distinct(), "copies")
    alone = full.join(broadcast_if_small(copies), ["doc", "a"], "left_anti")
    members = alone.select(F.explode("bands").alias("list"), "doc").distinct()
    shared = members.groupBy("list").agg(F.count("*").alias("length")).where("length > 1").select("list")
    lists = saved(members.join(shared, "list"), "lists")

    labels = components_of_lists(
        lists,
        alone.select("doc", "n", "parity").distinct(),
        may_be_similar(percent),
        lambda pairs, name: similar_pairs(pairs, sets, rows, size, percent, saved, name),
        saved,
        folder,
    )
    grouped = classes.join(labels.withColumnRenamed("node", "first"), "first", "left").withColumn("label", F.coalesce("label", "first"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component"))
    known = full.select("doc", "n", "a", "b").join(grouped.join(least, "label").select("n", "a", "b", "component"), ["n", "a", "b"])
    rest = sets.where("doc is null or n = 0").select("doc", "n", F.col("doc").alias("component"))
    return known.select("doc", "n", "component").union(rest).toDF(key, "n_shingles", "component_id")
