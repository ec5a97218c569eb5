"""Reading CSV files whose column order differs from file to file.

Spark's CSV reader binds the columns of every file to one schema by position. Files written by
different tools list columns in different orders (and, for uploads, with ``,`` or ``;``), so the
files are first grouped by their header line, each group is read with a schema in its own
header order, and the groups are combined with ``unionByName``. Header lines are found by a
Spark job: the first line of each file's first split.

Quoted fields may hold separators, doubled quotes and line breaks, so files are read whole
(``multiLine``); an empty field reads as NULL and every value stays text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def header_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file: ``path`` and its first line ``header``."""
    text = spark.read.text(list(paths)).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return text.where(F.col("_start") == 0).groupBy("path").agg(F.min_by("value", "_pos").alias("header"))


def file_name(path, pattern: str | None = None):
    """The file name of ``path``, or its last segment matching ``pattern``."""
    if pattern is None:
        return F.regexp_extract(path, r"([^/]+)$", 1)
    return F.regexp_extract(path, rf"({pattern})(/[^/]*)?$", 1)


def _split_header(header: str, sep: str) -> list[str]:
    """Column names of a header line; a leading byte-order mark (files saved by spreadsheets) is dropped."""
    return [h.strip().strip('"').strip() for h in header.lstrip("\ufeff").rstrip("\r").split(sep)]


def _layouts(spark: SparkSession, paths: Sequence[str], seps: Sequence[str]) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    groups: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for row in header_lines(spark, paths).collect():
        header = row["header"] or ""
        sep = max(seps, key=lambda s: header.count(s))
        groups.setdefault((sep, tuple(_split_header(header, sep))), []).append(row["path"])
    return groups


def read_csv_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    seps: Sequence[str] = (";",),
    encoding: str = "UTF-8",
    file_name_col: str | None = None,
    name_pattern: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, binding columns by header name into ``columns`` (text).

    Columns a file lacks are NULL; columns not in ``columns`` are ignored. With
    ``file_name_col`` the file's name is added as that column; with ``name_pattern`` it is the
    last path segment matching the pattern (a file, or the folder of a file Spark wrote as parts).
    """
    parts = []
    for (sep, names), files in sorted(_layouts(spark, paths, seps).items()):
        schema = StructType([StructField(n, StringType(), True) for n in names])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(files)
        )
        cols = [F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns]
        if file_name_col:
            cols.append(file_name(F.col("_metadata.file_path"), name_pattern).alias(file_name_col))
        parts.append(df.select(*cols))
    if not parts:
        fields = [StructField(c, StringType(), True) for c in list(columns) + ([file_name_col] if file_name_col else [])]
        return spark.createDataFrame([], StructType(fields))
    return reduce(DataFrame.unionByName, parts)


FILING_ENCODING = "ISO-8859-1"
MEMBER_FILE = r"inf_mensal_fidc_tab_[^/=]+_[0-9]{6}\.csv"


def read_filing_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Filing members: ``;``-separated Latin-1 with a header; ``source_member`` from the member name.

    A member may be one file named after the member or a folder of that name holding parts.
    """
    return read_csv_by_header(
        spark, paths, columns, seps=(";",), encoding=FILING_ENCODING, file_name_col="source_member", name_pattern=MEMBER_FILE
    )


INVOICE_COLUMNS = [
    "id_boleto", "id_pagador", "id_beneficiario", "dt_emissao", "dt_vencimento", "dt_pagamento",
    "vlr_nominal", "vlr_baixa", "tipo_baixa", "tipo_especie",
]

PAYER_COLUMNS = [
    "id_cnpj", "cd_cnae_prin", "uf", "sacado_indice_liquidez_1m", "cedente_indice_liquidez_1m",
    "score_materialidade_evolucao", "media_atraso_dias", "indicador_liquidez_quantitativo_3m",
    "share_vl_inad_pag_bol_6_a_15d", "score_quantidade_v2", "score_materialidade_v2",
]


def read_receivables_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] = INVOICE_COLUMNS) -> DataFrame:
    """Uploaded invoice or payer files: UTF-8, ``,`` or ``;`` separated, bound by header name."""
    return read_csv_by_header(spark, paths, columns, seps=(",", ";"), encoding="UTF-8")
