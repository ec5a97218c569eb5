"""Assignment of documents to shards of nearly equal size.

Longest-processing-time scheduling: groups of equal texts, which must stay together, go by falling
size to the least loaded shard, found through a heap. Only groups above a share of the whole are
scheduled one by one. The others are bundled by hash first, so the schedule has a bounded number
of items however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.session import run_dir

GROUP = ["hash", "crc", "size"]


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: items by falling size, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    found = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        load, shard = loads[0]
        found[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return found


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", bundles: int = 512) -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``slot`` counts the rows of a shard from 0 in key order. Null texts count as empty. The largest
    ``shards * bundles`` groups at most are scheduled alone, so loads differ by about one part in
    ``bundles`` of a shard, or by the largest group. Repeated rows and null keys are rows like others.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "sharding")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs.select(
        F.col(key).alias("key"), F.xxhash64(whole).alias("hash"), F.crc32(F.encode(whole, "UTF-8")).alias("crc"), (F.octet_length(whole) + F.lit(1).cast("long")).alias("size")
    ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes").withColumn("bundle", F.pmod("hash", F.lit(shards * bundles)))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy(*GROUP, "bundle").agg(F.sum("size").alias("load"))
    large = F.col("load") * (shards * bundles) > total
    # at most shards * bundles rows each: that many groups can exceed their share, and that many bundles exist
    alone = groups.where(large).select(*GROUP, "load").collect()
    rest = groups.where(~large).groupBy("bundle").agg(F.sum("load").alias("load")).collect()
    placed = longest_first([r.load for r in alone + rest], shards)
    by_group = spark.createDataFrame([(r["hash"], r.crc, r["size"], s) for r, s in zip(alone, placed)], "hash long, crc long, size long, own int")
    by_bundle = spark.createDataFrame([(r.bundle, s) for r, s in zip(rest, placed[len(alone) :])], "bundle long, shared int")
    sharded = rows.join(F.broadcast(by_group), GROUP, "left").join(F.broadcast(by_bundle), "bundle", "left")
    sharded = sharded.select("key", "size", F.col("crc").alias("text_crc32"), F.coalesce("own", "shared").alias("shard"))
    return _with_slots(sharded, f"{folder}/ordered").withColumnRenamed("key", key)


def _with_slots(rows: DataFrame, path: str) -> DataFrame:
    """Number the rows of each shard in key order, by ranges: places within a range plus the rows in ranges before it."""
    order = ["shard", "key", "text_crc32"]
    place = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    # one row for each range and shard
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")
    offsets = counts.select("shard", "range", (before - F.col("first")).alias("offset"))
    slots = placed.join(F.broadcast(offsets), ["shard", "range"])
    return slots.select("key", "size", "text_crc32", "shard", (F.col("place") + F.col("offset")).alias("slot"))
