"""Writing results: versioned published tables and month-versioned filing tables.

Nothing is overwritten or removed. Publishing a score table writes a new version into its own
folder and appends a row to the table's version log; readers take the newest version, so a
publish replaces the previous table for every reader at once, and a publish that stops half way
is never seen. Filing tables are stored by month: a refresh writes a new version of each month
that received rows, and one appended commit-log file makes all of them current at once. A month
without new rows keeps its version, replacing a month writes only that month, and retention
records expired months as dropped. Older versions are left for the storage's own retention.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.sources.filings import MONTH

COMMITS = "_commits"
SCHEMA = "_schema"


VERSIONS = "_versions"


def publish_table(df: DataFrame, path: str) -> str:
    """Publish ``df`` as the new current version of the table at ``path``; returns the version."""
    version = new_version_id()
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")
    spark = df.sparkSession
    log = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "version string, committed_at timestamp")
    log.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{VERSIONS}")
    return version


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    log = spark.read.parquet(f"{path.rstrip('/')}/{VERSIONS}")
    version = log.agg(F.max_by("version", "committed_at")).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def new_version_id() -> str:
    """A sortable, unique version id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_months(df: DataFrame, table_dir: str, version: str) -> None:
    """Write ``df`` (with ``period_month``) as a new, not yet committed version of its months."""
    df.write.mode("errorifexists").partitionBy(MONTH).parquet(f"{table_dir.rstrip('/')}/version={version}")


def write_schema_marker(df: DataFrame, table_dir: str, version: str) -> None:
    """A zero-row file holding the table's columns, so an empty table still reads with them."""
    df.limit(0).write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{SCHEMA}/version={version}")


LOG_SCHEMA = "table string, month date, version string, dropped boolean, committed_at timestamp"


def commit_months(spark: SparkSession, warehouse: str, entries: list[tuple[str, dt.date | None, str | None]]) -> None:
    """Make written months current, all in one appended log file.

    Each entry is ``(table, month, version)``; a ``None`` version drops the month (retention),
    and a ``None`` month records the table's schema marker.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(t, m, v, v is None, now) for t, m, v in entries]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{warehouse.rstrip('/')}/{COMMITS}")


def current_months(spark: SparkSession, warehouse: str) -> dict[str, dict]:
    """Per table, its live months and their current version, plus the schema marker under None.

    One small read of the commit log (a few rows per table and month).
    """
    path = f"{warehouse.rstrip('/')}/{COMMITS}"
    try:
        log = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = log.groupBy("table", "month").agg(F.max_by(F.struct("version", "dropped"), "committed_at").alias("c")).collect()
    state: dict[str, dict] = {}
    for r in latest:
        if not r["c"]["dropped"]:
            state.setdefault(r["table"], {})[r["month"]] = r["c"]["version"]
    return state


def read_current(spark: SparkSession, warehouse: str, table: str, state: dict[str, dict] | None = None) -> DataFrame | None:
    """The current rows of a stored table, with its ``period_month`` column; None if never loaded.

    Each live month is read from its current version's partition folder; ``basePath`` keeps
    ``period_month`` as a partition column, so filters on it prune months.
    """
    months = (state if state is not None else current_months(spark, warehouse)).get(table)
    if not months:
        return None
    base = f"{warehouse.rstrip('/')}/{table}"
    live = {m: v for m, v in months.items() if m is not None}
    if not live:
        return spark.read.parquet(f"{base}/{SCHEMA}/version={months[None]}") if None in months else None
    paths = [f"{base}/version={v}/{MONTH}={m.isoformat()}" for m, v in sorted(live.items())]
    return spark.read.option("basePath", base).parquet(*paths).drop("version")
