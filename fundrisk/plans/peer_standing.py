"""Where each fund stands among its peers: percentiles of monthly ratios within all months so far.

The values of a month are kept as one quantile sketch per metric. Sketches merge, so a new month
needs only its own values and the stored sketches, not the values of earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["cash_ratio", "liquidity_ratio", "long_term_ratio", "adherence_score"]

# Ranks in a sketch of this size are exact up to about as many values, and off by less than 0.2 % of all values beyond.
SKETCH_SIZE = 4096

# Percentiles are told apart in steps of 100 / STEPS.
STEPS = 400


def metric_values(panel: DataFrame) -> DataFrame:
    """``fund_id``, ``period``, ``metric`` and ``value`` of every ratio that is not null."""
    return panel.unpivot(["fund_id", "period"], METRICS, "metric", "value").where("value is not null")


def month_sketches(values: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per metric and month: the number of values and their quantile sketch, to be stored and merged later."""
    return values.groupBy("metric", "period").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", size).alias("sketch"))


def fund_peer_standing(values: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each value with the number of peer values up to its month and its percentile among them.

    ``stored`` holds the sketches of months that are not in ``values``. The percentile is the
    share of peer values at or below the value, so the highest has 100. It is off by less than 0.5.
    """
    sketches = month_sketches(values)
    if stored is not None:
        sketches = sketches.unionByName(stored.join(sketches.select("metric", "period"), ["metric", "period"], "left_anti"))
    so_far = Window.partitionBy("metric").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peers = sketches.select("metric", "period", F.sum("n").over(so_far).alias("peer_values"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    steps = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])
    peers = peers.withColumn("limits", F.kll_sketch_get_quantile_double("sketch", steps)).drop("sketch")
    rank = F.size(F.filter("limits", lambda limit: limit <= F.col("value"))) / STEPS
    # One row per metric and month of 400 numbers, however many funds there are.
    return values.join(F.broadcast(peers), ["metric", "period"]).select(
        "fund_id", "period", "metric", "value", "peer_values", (100.0 * rank).alias("percentile")
    )
