"""Worked cases for the sanction-case page parser; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt

from fundrisk.sources.case_pages import count_cases, sanction_counts_from_pages

MENU = "<table class='menu'><tr><td>Início</td><td>Busca</td></tr></table>"


def _rows(n: int, cell: str = "td") -> str:
    return "".join(f"<tr><{cell}>PAS {i}</{cell}><{cell}>x</{cell}></tr>" for i in range(n))


def test_counts_rows_of_the_last_table():
    assert count_cases(f"<html>{MENU}<table>{_rows(4)}</table></html>") == (3, "ok")
    assert count_cases(f"{MENU}<table>{_rows(1)}</table>") == (0, "ok")
    assert count_cases("<p>Nenhum processo encontrado.</p>") == (0, "no_table")
    assert count_cases(f"<table><tr><th>Processo</th><th>Data</th></tr>{_rows(3)}</table>") == (2, "ok")


def test_header_sections_unclosed_tags_and_case():
    thead = f"<TABLE><THEAD><TR><TD>h</TD></TR></THEAD><TBODY>{_rows(5)}</TBODY></TABLE>"
    assert count_cases(thead) == (4, "ok")
    unclosed = "<table><tr><td>a<tr><td>b<tr><td>c<br>"
    assert count_cases(unclosed) == (2, "ok")
    nested = f"<table><tr><td>{MENU}</td></tr>{_rows(6)}</table>"
    assert count_cases(nested) == (0, "ok")


def test_missing_pages_are_errors():
    assert count_cases(None) == (0, "error")
    assert count_cases("   ") == (0, "error")


def test_latest_page_per_administrator_wins(spark):
    t0, t1 = dt.datetime(2026, 7, 10, 8), dt.datetime(2026, 7, 11, 8)
    pages = spark.createDataFrame(
        [
            ("a", t0, f"<table>{_rows(9)}</table>"),
            ("a", t1, f"<table>{_rows(3)}</table>"),
            ("b", t0, f"<table>{_rows(2)}</table>"),
            ("b", t0, f"<table>{_rows(5)}</table>"),
            ("b", t0, f"<table>{_rows(5)}</table>"),
            ("c", t0, None),
        ],
        "admin_id string, fetched_at timestamp, html string",
    )
    out = {r.admin_id: (r.case_count, r.lookup_status, r.fetched_at) for r in sanction_counts_from_pages(pages).collect()}
    assert out == {"a": (2, "ok", t1), "b": (4, "ok", t0), "c": (0, "error", t0)}
