"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is size-aware. Two small sets can only be similar if one is the other without one element,
so small sets are matched by enumerating these fixed-size subsets, which needs no comparison. Large
sets are found through inverted lists of their rarest shingles: similar sets share one of them. The
boundary between small and large is where the enumeration stops being cheaper than the lists.

Candidates are thinned by bitmaps, and the rest is compared in full.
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

#: So many of the most frequent shingles come last in the order that picks rare ones. Any order gives the same groups.
FREQUENT = 100_000


def _frequent(size: int):
    """Shingles that stand in several texts of a task, with their count."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts, rows = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        for batch in slices(batches, "text"):
            values, seen = np.unique(shingle_sets(batch["text"], size)[0], return_counts=True)
            values, place = np.unique(np.concatenate([found, values[seen > 1]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, seen[seen > 1]]), len(values)).astype(np.int64)
            top = np.argsort(-counts, kind="stable")[:FREQUENT]
            top.sort()
            found, counts, rows = values[top], counts[top], rows + batch.num_rows
        often = counts >= max(4, rows // 2000)
        yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    return frequent


def _signatures(size: int, percent: int, small: int, last: np.ndarray):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, row = shingle_sets(batch["text"], size)
            rows = batch.num_rows
            n = np.bincount(row, minlength=rows)
            begin = np.cumsum(n) - n
            own, other = mix(found ^ np.uint64(0xA5A5)), mix(found ^ np.uint64(0x5A5A))
            sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (own, other)]
            whole = [s[begin + n] - s[begin] for s in sums]
            place = np.minimum(np.searchsorted(last, found), max(0, len(last) - 1))
            common = last[place] == found if len(last) else np.zeros(len(found), bool)
            order = np.lexsort((found, common, row))
            needed = -(-n * percent // 100)
            rare = order[np.arange(len(found)) - begin[row] < (n - needed + 1)[row]]
            few = n[row] <= small
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"], pa.array(n), *(pa.array(x.view(np.int64)) for x in whole),
                    *bitmaps(own, row, rows),
                    list_array(found[rare].view(np.int64), np.bincount(row[rare], minlength=rows), pa.int64()),
                    list_array((whole[0][row] - own)[few].view(np.int64), np.where(n <= small, n, 0), pa.int64()),
                ],
                ["doc", "n", "a", "b", "parity", "wide", "rare", "subsets"],
            )

    return signatures


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, of every row.

    Two documents are linked if the ``size``-word shingles they share are ``percent`` % or more of
    all they have; A-Z count as a-z. Null and empty texts have no shingles and no links. Rows with
    a null key are alone, with a null component; rows that share a key are one document. Columns
    other than ``key`` and ``text`` are left out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard-join")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    counted = rows.select("text").mapInArrow(_frequent(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    last = np.sort(np.array([r.shingle for r in counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()], np.int64).view(np.uint64))
    small = -(-200 // (100 - percent)) - 1  # the largest union of which similar sets can lack only one element
    schema = f"doc {kind}, n long, a long, b long, parity array<long>, wide array<long>, rare array<long>, subsets array<long>"
    sets = saved(rows.mapInArrow(_signatures(size, percent, small, last), schema), "sets")

    # one document stands for all with an equal set
    full = sets.where("doc is not null and n > 0")
    classes = saved(full.groupBy("n", "a", "b").agg(F.min("doc").alias("first")), "classes")
    copies = saved(full.select("doc", "n", "a", "b").join(classes, ["n", "a", "b"]).where("doc != first").select("doc", "a").distinct(), "copies")
    alone = full.join(broadcast_if_small(copies), ["doc", "a"], "left_anti")
    postings = alone.select(F.explode("rare").alias("list"), "doc", "n")
    lengths = postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    lists = saved(postings.join(lengths, "list"), "lists")

    boundary = _boundary(classes, lists, small)
    lists = lists.where(F.col("n") * 100 >= (boundary + 1) * percent)
    few = alone.where(F.col("n") <= boundary)
    less = few.select(F.col("doc").alias("y"), (F.col("n") - 1).alias("n"), F.explode("subsets").alias("a"))
    subset_links = few.select(F.col("doc").alias("x"), "n", "a").join(less, ["n", "a"]).where(F.col("n") * 100 >= (F.col("n") + 1) * percent).select("x", "y")

    traits = alone.select("doc", "n", "parity").distinct()
    labels = components_of_lists(
        lists.select("list", "doc"),
        traits,
        may_be_similar(percent),
        lambda pairs, name: similar_pairs(pairs, sets, rows, size, percent, saved, name),
        saved,
        folder,
        subset_links,
    )

    grouped = classes.join(labels.withColumnRenamed("node", "first"), "first", "left").withColumn("label", F.coalesce("label", "first"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component"))
    known = full.select("doc", "n", "a", "b").join(grouped.join(least, "label").select("n", "a", "b", "component"), ["n", "a", "b"])
    rest = sets.where("doc is null or n = 0").select("doc", "n", F.col("doc").alias("component"))
    return known.select("doc", "n", "component").union(rest).toDF(key, "n_shingles", "component_id")


def _boundary(classes: DataFrame, lists: DataFrame, small: int) -> int:
    """The set size up to which enumerating subsets costs fewer rows than scanning lists."""
    subsets = {r.n: r["count"] * (r.n + 1) for r in classes.where(F.col("n") <= small).groupBy("n").count().collect()}
    scans = {r.n: r.cost for r in lists.where(F.col("n") <= small).groupBy("n").agg(F.sum("length").alias("cost")).collect()}
    costs = [sum(subsets.get(n, 0) for n in range(x + 1)) + sum(scans.get(n, 0) for n in range(x + 1, small + 1)) for x in range(small + 1)]
    return costs.index(min(costs))
