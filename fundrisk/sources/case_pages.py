"""Sanction-case counts from saved result pages of the regulator's sanctions search.

Each administrator's search was saved as an HTML page. The results are the page's last table
(the last ``<table>`` to open). Its case count is the number of data rows minus one, never
below zero; rows inside ``<thead>`` and leading rows made only of ``<th>`` cells are headers and
do not count. Pages are parsed on the executors with the standard library's tolerant HTML
parser, one Arrow batch of pages at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.sources.executor_code import ship_by_value


ship_by_value(sys.modules[__name__])


class _LastTableRows(HTMLParser):
    """Counts the data rows of the last table to open, tolerating unclosed tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables = 0
        self.depth = 0          # nesting depth of tables; the tracked table sits at track_depth
        self.track_depth = 0
        self.in_thead = False
        self.rows: list[list[str]] = []
        self.current: list[str] | None = None

    def _close_row(self) -> None:
        if self.current is not None:
            self.rows.append(self.current)
            self.current = None

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "table":
            self.depth += 1
            self.tables += 1
            self.track_depth = self.depth
            self.rows = []
            self.current = None
            self.in_thead = False
            return
        if self.depth == 0 or self.depth != self.track_depth:
            return
        if tag == "thead":
            self._close_row()
            self.in_thead = True
        elif tag in ("tbody", "tfoot"):
            self._close_row()
            self.in_thead = False
        elif tag == "tr":
            self._close_row()
            self.current = ["thead"] if self.in_thead else []
        elif tag in ("td", "th") and self.current is not None:
            self.current.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.depth > 0:
            if self.depth == self.track_depth:
                self._close_row()
                self.track_depth = -1
            self.depth -= 1
        elif self.depth == self.track_depth:
            if tag == "tr":
                self._close_row()
            elif tag == "thead":
                self._close_row()
                self.in_thead = False

    def data_rows(self) -> int:
        self._close_row()
        rows = [r for r in self.rows if r[:1] != ["thead"]]
        start = 0
        while start < len(rows) and rows[start] and all(c == "th" for c in rows[start]):
            start += 1
        return len(rows) - start


def count_cases(html: str | None) -> tuple[int, str]:
    """(case_count, lookup_status) of one saved page."""
    if html is None or not html.strip():
        return 0, "error"
    parser = _LastTableRows()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return 0, "error"
    if parser.tables == 0:
        return 0, "no_table"
    return max(parser.data_rows() - 1, 0), "ok"


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parsed = [count_cases(h) for h in pdf["html"]]
        yield pd.DataFrame(
            {
                "admin_id": pdf["admin_id"],
                "fetched_at": pdf["fetched_at"],
                "case_count": pd.Series([p[0] for p in parsed], dtype="int64"),
                "lookup_status": [p[1] for p in parsed],
            }
        )


def sanction_counts_from_pages(pages: DataFrame) -> DataFrame:
    """One row per administrator from its latest saved page (equal times: the larger count).

    Only the latest pages are parsed, and exact repeats of a page are parsed once.
    """
    latest = Window.partitionBy("admin_id")
    candidates = (
        pages.select("admin_id", "fetched_at", "html")
        .withColumn("_last", F.max("fetched_at").over(latest))
        .where(F.col("fetched_at") == F.col("_last"))
        .drop("_last")
        .dropDuplicates(["admin_id", "fetched_at", "html"])
    )
    counted = candidates.mapInPandas(
        _parse_batches, "admin_id string, fetched_at timestamp, case_count bigint, lookup_status string"
    )
    best = counted.groupBy("admin_id").agg(
        F.max(F.struct("case_count", "lookup_status", "fetched_at")).alias("_b")
    )
    return best.select("admin_id", "_b.fetched_at", "_b.case_count", "_b.lookup_status")
