"""Components of documents that meet in lists, without comparing all pairs of a list.

Lists of a large group of near copies hold almost all its pairs, but its members need not be linked
pair by pair. First each member is compared with one member of each of its lists, mostly the same one;
then those left apart with another of each list's largest component, a different one in every list. After that,
only pairs whose members are still in different components are compared. No pair that could
join two components is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.joins import broadcast_if_small
from fundrisk.operators.components import connected_components

#: Traits are wider than other rows that are broadcast.
MOST_TRAITS = 300_000


def _open_lists(lists: DataFrame, labels: DataFrame, saved: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """The lists that touch several components, with each member's component and the list's largest (``main``)."""
    near = broadcast_if_small(labels.withColumnRenamed("node", "doc"))
    named = saved(lists.join(near, "doc", "left").withColumn("label", F.coalesce("label", "doc")), f"{name}-named")
    parts = named.groupBy("list", "label").count().groupBy("list").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("parts"))
    return named.join(parts.where("parts > 1").drop("parts"), "list")


def components_of_lists(
    lists: DataFrame,
    traits: DataFrame,
    near: Column,
    similar: Callable[[DataFrame, str], DataFrame],
    saved: Callable[[DataFrame, str], DataFrame],
    folder: str,
    links: DataFrame | None = None,
) -> DataFrame:
    """``node`` and ``label`` of all documents that are similar to another one in one of their lists.

    ``lists`` is a written table of ``list`` and ``doc``. ``near`` is a cheap test on the
    ``traits`` of documents x and y (``x.doc`` and so on) that no similar pair fails. ``similar``
    returns the similar ones of a written table of pairs ``x``, ``y``. ``links`` are pairs known to be
    similar. ``saved`` writes a table under a name and reads it back; components go below ``folder``.
    """
    short = broadcast_if_small(traits, MOST_TRAITS)
    labels = None
    for step in range(3):
        if labels is None:
            members = lists.withColumn("label", F.col("doc"))
            leading = members
        else:
            members = _open_lists(lists, labels, saved, f"step-{step}")
            leading = members.where("label = main")
        order = F.xxhash64("list", "doc", F.lit(step)) if step else F.xxhash64("doc")
        leaders = leading.groupBy("list").agg(F.min_by(F.struct("doc", "label"), order).alias("y"))
        met = members.join(leaders, "list").where("label != y.label")
        pairs = met.select(F.least("doc", "y.doc").alias("a"), F.greatest("doc", "y.doc").alias("b")).distinct()
        likely = pairs.join(short.alias("x"), F.col("a") == F.col("x.doc")).join(short.alias("y"), F.col("b") == F.col("y.doc")).where(near)
        found = similar(saved(likely.select(F.col("a").alias("x"), F.col("b").alias("y")), f"step-{step}-pairs"), f"step-{step}")
        found = saved(found if step or links is None else found.union(links), f"step-{step}-links")
        labels = connected_components(found.toDF("a", "b"), f"{folder}/components-{step}", labels)

    # what may still join two components: in each list, all pairs outside its largest component
    members = _open_lists(lists, labels, saved, "rest").join(short, "doc")
    apart = F.expr("x.label != y.label and (y.label = y.main or x.doc < y.doc)")
    likely = members.where("label != main").alias("x").join(members.alias("y"), F.col("x.list") == F.col("y.list")).where(apart & near)
    pairs = likely.select(F.least("x.doc", "y.doc").alias("x"), F.greatest("x.doc", "y.doc").alias("y")).distinct()
    found = saved(similar(saved(pairs, "rest-pairs"), "rest"), "rest-links")
    return connected_components(found.toDF("a", "b"), f"{folder}/components", labels)
