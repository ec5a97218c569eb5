"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (``a``, ``b``, any order, repeats allowed).

    In each round every node joins the neighbour, or itself, that comes first in an order, and links
    are renamed to what their ends joined. Odd rounds put nodes with most links first, which settles
    groups around a hub at once; even rounds draw a random order, in which the expected number of
    links falls by a constant factor, also on long chains. Rounds are written below ``folder``.

    ``known`` is an earlier result to go on from: its components count as linked, so only ``links``
    between them take part in the rounds, and its nodes are returned too.
    """
    spark = links.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def renamed(links: DataFrame, names: DataFrame) -> DataFrame:
        """``links`` between the ``label`` of their ends, without those inside one."""
        left, right = names.toDF("a", "c"), names.toDF("b", "d")
        ends = links.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("c", "a").alias("a"), F.coalesce("d", "b").alias("b"))
        return ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    if known is not None:
        labels = known.join(nodes, "node", "full").select("node", F.coalesce("label", "node").alias("label"))
    links = saved(links.where("a != b").select("a", "b").distinct() if known is None else renamed(links, known), "links-0")
    round_number = 0
    while not links.isEmpty():
        round_number += 1
        both = links.union(links.select("b", "a"))
        near = both.union(links.select("a", "a")).union(links.select("b", "b"))
        drawn = F.xxhash64("b", F.lit(round_number))
        if round_number % 2:
            near = near.join(both.groupBy(F.col("a").alias("b")).agg((-F.count("*")).alias("fewest")), "b")
            drawn = F.struct("fewest", drawn)
        first = F.min(F.struct(drawn.alias("drawn"), "b")).alias("first")
        joined = saved(near.groupBy("a").agg(first).select(F.col("a").alias("label"), F.col("first.b").alias("new")), f"joined-{round_number}")
        links = saved(renamed(links, joined), f"links-{round_number}")
        labels = labels.join(joined, "label", "left").select("node", F.coalesce("new", "label").alias("label"))
    return saved(labels, "labels")
