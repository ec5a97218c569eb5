"""Alerts on invoices that become overdue while nothing new is heard of them.

Spark's state store keeps, for every invoice, its due date and its payment, and the day up to which it has
been watched. A timer wakes invoices on the day of the next alert, so an alert needs no new row. The
alerts of an invoice follow from these three days alone: after new rows or a timer, those that differ
from before are put out, and those that no longer hold, since a payment was reported late, are
withdrawn. Changes are appended with their batch id and the newest of each alert counts, so a batch
repeated after a restart changes nothing.

Calling Python for one invoice costs far more than its three days take to compare, so invoices are
dealt by hash into ``GROUPS`` groups. Each group has one state and one timer, and its days are compared as columns.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from fundrisk.functions.dates import iso_date
from fundrisk.plans.screening import ASSIGNOR
from fundrisk.sources.executor_code import ship_by_value

LEVELS = (6, 16)
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
DAY = 86_400
INVOICE = ["assignor_id", "id_boleto"]
CHANGE = "assignor_id string, id_boleto string, level long, alert_day int, paid_day int"

# A stream finds its stored states by group, so this number can't change while a stream goes on.
GROUPS = 1 << 11

ship_by_value(sys.modules[__name__])


def alert_days(due: pd.Series, paid: pd.Series, level: int) -> pd.Series:
    """The day of each invoice's alert of ``level``, missing if it was paid before; days are counted from 1970."""
    day = due + level
    return day.where(~(paid < day))


def changed_alerts(before: pd.DataFrame, seen: int, after: pd.DataFrame, today: int, levels: tuple[int, ...]) -> pd.DataFrame:
    """Alerts raised by ``today`` that differ from those raised by ``seen``; both frames list the same invoices first."""
    found = []
    for level in levels:
        old, new = (alert_days(f["due"], f["paid"], level) for f in (before, after))
        old, new = old.where(old <= seen).reindex(after.index), new.where(new <= today)
        old_paid, paid = before["paid"].reindex(after.index).where(old.notna()), after["paid"].where(new.notna())
        same = ((old == new) | (old.isna() & new.isna())) & ((old_paid == paid) | (old_paid.isna() & paid.isna()))
        found.append(after[INVOICE].assign(level=level, alert_day=new, paid_day=paid)[~same])
    return pd.concat(found).astype({"alert_day": "Int32", "paid_day": "Int32"})


def with_rows(known: pd.DataFrame, frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """``known`` invoices, in their order, and new ones after them, each with its earliest dates."""
    for rows in frames:
        rows = rows[[*INVOICE, "due", "paid"]].astype({"due": "float64", "paid": "float64"})
        known = pd.concat([known, rows]).groupby(INVOICE, dropna=False, sort=False, as_index=False).min()
    return known


def start_overdue_alerts(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, as_of: str | None = None, levels: tuple[int, ...] = LEVELS,
    second_of_day: int = 0, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch the invoice files landing at ``source``; state and changes go to ``out_dir``.

    Alerts are raised from ``second_of_day`` (UTC) on. ``as_of`` is the last day watched, later payments count
    as none; without it the stream watches on. With ``available_now`` the query ends once all landed files are read,
    and timers go off only in runs that find a new file; otherwise they go off on their day.
    """
    last = (dt.date.fromisoformat(as_of) - dt.date(1970, 1, 1)).days if as_of else 1 << 30

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            stored, seen = state.get
            before = pd.read_feather(io.BytesIO(stored))
        else:
            before, seen = pd.DataFrame({**dict.fromkeys(INVOICE, pd.Series(dtype="object")), **dict.fromkeys(["due", "paid"], pd.Series(dtype="float64"))}), -(1 << 30)
        after = before if state.hasTimedOut else with_rows(before, frames)
        now = state.getCurrentProcessingTimeMs() - second_of_day * 1000
        today = min(now // (DAY * 1000), last)
        stored = io.BytesIO()
        after.to_feather(stored, compression="zstd")
        state.update((stored.getvalue(), today))
        days = pd.concat([alert_days(after["due"], after["paid"], n) for n in levels])
        to_come = days[(days > today) & (days <= last)]
        if len(to_come):
            state.setTimeoutDuration(int(to_come.min()) * DAY * 1000 - now)
        changed = changed_alerts(before, seen, after, today, levels)
        if len(changed):
            yield changed

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    paid_day = F.unix_date(iso_date("dt_pagamento"))
    invoices = reader.parquet(source).where(F.col(ASSIGNOR).isNotNull()).select(
        F.col(ASSIGNOR).alias("assignor_id"), "id_boleto", F.unix_date(iso_date("dt_vencimento")).alias("due"), F.when(paid_day <= last, paid_day).alias("paid")
    )
    dealt = invoices.withColumn("invoice_group", F.pmod(F.xxhash64(*INVOICE), F.lit(GROUPS)))
    changes = dealt.groupBy("invoice_group").applyInPandasWithState(
        watch, CHANGE, "invoices binary, seen int", "update", GroupStateTimeout.ProcessingTimeTimeout
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/changes")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(append)
    if not available_now:
        return writer.start()
    # A stream with timers makes batches without rows for ever, so a query that is to end must do without them.
    wakes = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(EMPTY_BATCHES, wakes)


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts that hold by now, one row per invoice and level."""
    newest = F.max_by(F.struct("alert_day", "paid_day"), "batch_id").alias("_a")
    held = spark.read.parquet(f"{out_dir}/changes").groupBy("assignor_id", "id_boleto", "level").agg(newest).where("_a.alert_day is not null")
    return held.select(
        "assignor_id", "id_boleto", "level", F.date_from_unix_date("_a.alert_day").alias("alert_date"), F.date_from_unix_date("_a.paid_day").alias("paid_date")
    )


def run_overdue_alerts(spark: SparkSession, source: str, schema: StructType, out_dir: str, as_of: str | None = None) -> DataFrame:
    """Read every invoice file landed so far and return the alerts."""
    start_overdue_alerts(spark, source, schema, out_dir, as_of).awaitTermination()
    return raised_alerts(spark, out_dir)
