"""Monthly regulatory filing tables: layout, typing and null-fill rules.

Each filing table arrives as rows of a landed CSV member
``inf_mensal_fidc_tab_<T>_<YYYYMM>.csv`` with every value as text, plus a ``source_member``
column naming the member. ``type_filing_rows`` types them: ``DT_COMPTC`` becomes a date,
identifier and name columns stay text as filed, every other column is parsed as a plain number
and NULL becomes 0 except in the columns listed in ``UNFILLED``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.functions.dates import iso_date
from fundrisk.functions.numbers import plain_number

FUND = "CNPJ_FUNDO_CLASSE"
NAME = "DENOM_SOCIAL"
DATE = "DT_COMPTC"
MEMBER = "source_member"
MONTH = "period_month"

# Columns that stay text as filed.
TEXT_COLUMNS = {FUND, NAME, "CNPJ_ADMIN", "ADMIN", "TAB_X_CLASSE_SERIE"}

# Number columns typed other than decimal(19,4).
NUMBER_TYPES = {
    "TAB_X_NR_COTST": "bigint",
    "TAB_X_QT_COTA": "double",
    "TAB_X_VL_COTA": "double",
    "TAB_X_PR_DESEMP_ESPERADO": "double",
    "TAB_X_PR_DESEMP_REAL": "double",
    "TAB_X_VL_RENTAB_MES": "double",
}

# Number columns whose NULL is kept: totals used as denominators and the assignor family.
UNFILLED = {"TAB_I_VL_ATIVO", "TAB_II_VL_CARTEIRA", "TAB_V_A_VL_DIRCRED_PRAZO"}


def is_assignor_column(name: str) -> bool:
    """Assignor percentage family of table I: names holding both ``PR_CEDENTE`` and ``TAB_I2B1``."""
    return "PR_CEDENTE" in name and "TAB_I2B1" in name


def is_filled(name: str) -> bool:
    """Whether the load turns NULL into 0 in this number column."""
    return name not in UNFILLED and not is_assignor_column(name)


@dataclass(frozen=True)
class FilingTable:
    """One filing table: its code in member names and its stored table name."""

    code: str
    table: str


FILING_TABLES = [
    FilingTable("I", "filing_tab_i"),
    FilingTable("II", "filing_tab_ii"),
    FilingTable("IV", "filing_tab_iv"),
    FilingTable("V", "filing_tab_v"),
    FilingTable("X_1", "filing_tab_x1"),
    FilingTable("X_2", "filing_tab_x2"),
    FilingTable("X_5", "filing_tab_x5"),
    FilingTable("X_6", "filing_tab_x6"),
]
# Filed with the others and typed by the same rules, but read by no score.
UNSCORED_TABLES = [
    FilingTable("VII", "filing_tab_vii"),
    FilingTable("X_3", "filing_tab_x3"),
    FilingTable("X_7", "filing_tab_x7"),
]
BY_CODE = {t.code: t for t in FILING_TABLES + UNSCORED_TABLES}
BY_TABLE = {t.table: t for t in FILING_TABLES + UNSCORED_TABLES}

# Sector columns of table II that are subtotals or the grand total, left out of sector shares.
SECTOR_TOTALS = {
    "TAB_II_VL_CARTEIRA",
    "TAB_II_C_VL_COMERC",
    "TAB_II_D_VL_SERV",
    "TAB_II_F_VL_FINANC",
    "TAB_II_H_VL_FACTOR",
    "TAB_II_I_VL_SETOR_PUBLICO",
}


def sector_leaf_columns(columns: list[str]) -> list[str]:
    """Leaf sector columns of table II, found by name."""
    return [c for c in columns if c.startswith("TAB_II_") and c not in SECTOR_TOTALS]


def assignor_columns(columns: list[str]) -> list[str]:
    """Assignor percentage columns of table I, found by name."""
    return [c for c in columns if is_assignor_column(c)]


def number_columns(columns: list[str]) -> list[str]:
    """Columns typed as numbers at load."""
    return [c for c in columns if c not in TEXT_COLUMNS and c not in (DATE, MEMBER, MONTH)]


def typed_column(name: str) -> Column:
    """The typed and filled form of one raw filing column."""
    if name == DATE:
        return iso_date(F.col(DATE)).alias(DATE)
    if name in TEXT_COLUMNS or name in (MEMBER, MONTH):
        return F.col(name)
    parsed = plain_number(F.col(name), NUMBER_TYPES.get(name, "decimal(19,4)"))
    if is_filled(name):
        zero = F.lit(0).cast(NUMBER_TYPES.get(name, "decimal(19,4)"))
        parsed = F.coalesce(parsed, zero)
    return parsed.alias(name)


def type_filing_rows(raw: DataFrame) -> DataFrame:
    """Type raw filing rows (all text) in one projection; column order is kept."""
    return raw.select(*[typed_column(c) for c in raw.columns])
