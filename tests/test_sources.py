"""Round trips of the file readers through fresh folders; names and values are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile
import zipfile
from decimal import Decimal

from fundrisk.sources import csv_files, json_records, report_types
from fundrisk.sources.manifest import latest_available_period

ROWS = [
    ("10.000.001/0001-27", "FIDC AÇAÍ; \"ESTRELA\"", "2025-01-31", "Sênior", " 12 "),
    ("10.000.002/0001-71", "FUNDO\nDE LINHA", "2025-01-31", None, "3"),
    ("10.000.003/0001-26", "", None, "Subordinada Mezanino", "NaN"),
]
COLUMNS = ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_NR_COTST"]


def _write_csv(path: str, columns: list[str], rows, sep: str, encoding: str) -> None:
    with open(path, "w", encoding=encoding, newline="") as f:
        w = csv.writer(f, delimiter=sep, quotechar='"', doublequote=True, lineterminator="\n")
        w.writerow(columns)
        for r in rows:
            values = dict(zip(COLUMNS, r))
            w.writerow([("" if values[c] is None else values[c]) for c in columns])


def test_filing_csv_binds_columns_by_header(spark):
    folder = tempfile.mkdtemp(prefix="fundrisk-csv-")
    a = os.path.join(folder, "inf_mensal_fidc_tab_X_1_202501.csv")
    b = os.path.join(folder, "inf_mensal_fidc_tab_X_1_202502.csv")
    _write_csv(a, COLUMNS, ROWS[:2], ";", "ISO-8859-1")
    _write_csv(b, list(reversed(COLUMNS)), ROWS[2:], ";", "ISO-8859-1")
    got = sorted(tuple(r) for r in csv_files.read_filing_csv(spark, [a, b], COLUMNS).collect())
    want = sorted([r + ("inf_mensal_fidc_tab_X_1_202501.csv",) for r in ROWS[:2]] + [ROWS[2] + ("inf_mensal_fidc_tab_X_1_202502.csv",)])
    # an empty unquoted field reads as NULL, so the empty name becomes NULL as well
    want = [tuple(None if v == "" else v for v in r) for r in want]
    assert got == want


def test_receivables_csv_detects_the_separator(spark):
    folder = tempfile.mkdtemp(prefix="fundrisk-upload-")
    cols = csv_files.INVOICE_COLUMNS
    rows = [("b1", " P 1 ", "A", "2026-01-01", "2026-02-01", None, "1,5", None, None, "DM"),
            ("b2", "p2", "A", "2026-01-01", "2026-02-01", "2026-02-03", "10.00", "10.00", "BAIXA; \"X\"", "CC")]
    for name, sep, order in (("a.csv", ",", cols), ("b.csv", ";", list(reversed(cols)))):
        buf = io.StringIO()
        w = csv.writer(buf, delimiter=sep, lineterminator="\n")
        w.writerow(order)
        for r in rows:
            d = dict(zip(cols, r))
            w.writerow(["" if d[c] is None else d[c] for c in order])
        with open(os.path.join(folder, name), "w", encoding="UTF-8", newline="") as f:
            f.write(buf.getvalue())
    got = sorted(tuple(r) for r in csv_files.read_receivables_csv(spark, [os.path.join(folder, "*.csv")]).collect())
    assert got == sorted(rows + rows)


def _zip(path: str, members: dict[str, bytes]) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def test_json_records_with_absent_and_unknown_keys(spark):
    folder = tempfile.mkdtemp(prefix="fundrisk-json-")
    path = os.path.join(folder, "scores.json")
    with open(path, "w", encoding="UTF-8") as f:
        json.dump([{"cash_ratio": 0.25, "fund_id": "a", "period": "2025-01-31", "cash": 25.5, "extra": 1},
                   {"fund_id": "b", "fund_name": None}], f)
    schema = "fund_id string, fund_name string, period date, cash decimal(19,4), total_assets decimal(19,4), cash_ratio double"
    got = sorted(tuple(r) for r in json_records.read_json_records(spark, path, schema).collect())
    assert got == [("a", None, dt.date(2025, 1, 31), Decimal("25.5000"), None, 0.25), ("b", None, None, None, None, None)]


def test_report_types_turn_failures_into_null(spark):
    df = spark.createDataFrame([("a", "2025-01-31", "12.3456", "0.5"), ("b", "n/a", "n/a", "x")], "fund_id string, period string, v string, r string")
    out = report_types.cast_report_types(df, {"period": "date", "v": "decimal(19,4)", "r": "double"}).collect()
    assert tuple(out[0]) == ("a", dt.date(2025, 1, 31), Decimal("12.3456"), 0.5)
    assert tuple(out[1]) == ("b", None, None, None)


def test_latest_period_ignores_look_alike_files(spark):
    rows = [("landing/inf_mensal_fidc_202606.zip.part",), ("landing/INF_MENSAL_FIDC_202606.ZIP",), ("landing/inf_mensal_fidc_202613.zip",),
            ("x/old/inf_mensal_fidc_202604.zip",), ("inf_mensal_fidc_202605 (1).zip",)]
    manifest = spark.createDataFrame(rows, "path string")
    assert latest_available_period(manifest, "2026-07-10").first()["period"] == dt.date(2026, 4, 1)


def test_latest_period_fails_without_an_archive(spark):
    import pytest

    manifest = spark.createDataFrame([("landing/inf_mensal_fidc_202401.zip",)], "path string")
    with pytest.raises(Exception, match="no monthly archive"):
        latest_available_period(manifest, "2026-07-10").collect()


def test_uploads_saved_with_a_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="fundrisk-bom-")
    path = os.path.join(folder, "boletos.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write("id_boleto;id_pagador;id_beneficiario\nb1;p1;A\n")
    row = csv_files.read_receivables_csv(spark, [path]).first()
    assert (row.id_boleto, row.id_pagador, row.id_beneficiario, row.vlr_nominal) == ("b1", "p1", "A", None)
