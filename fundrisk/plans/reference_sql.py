"""Reference SQL for the jobs, written for DuckDB over the landed tables.

Each constant computes what the job of the same name returns, from the raw tables registered
as views under their own names (``filing_tab_i``, ``archive_manifest``, ``invoices`` ...). They
are an independent statement of the rules, used by the test-suite to check the Spark plans;
``REFERENCE_SQL`` maps job names to them. The filing rules (refresh window, typing and null
fills) are shared CTEs built by ``loaded_ctes``.
"""

from __future__ import annotations

AS_OF_MONTH = "DATE '2026-07-01'"

FILING_COLUMNS = {
    "I": ("filing_tab_i", [
        "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "CNPJ_ADMIN", "ADMIN", "TAB_I_VL_ATIVO",
        "TAB_I1_VL_DISP", "TAB_I2A3_VL_CRED_INAD", "PRAZO_PAGTO_RESGATE", "TAB_I2A12_PR_CEDENTE_1",
    ] + [f"TAB_I2B12_PR_CEDENTE_{i}" for i in range(1, 10)]),
    "II": ("filing_tab_ii", [
        "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_II_VL_CARTEIRA", "TAB_II_A_VL_INDUST",
        "TAB_II_B_VL_IMOBIL", "TAB_II_C_VL_COMERC", "TAB_II_C1_VL_COMERC", "TAB_II_C2_VL_VAREJO",
        "TAB_II_C3_VL_ARREND", "TAB_II_D_VL_SERV", "TAB_II_D1_VL_SERV", "TAB_II_D2_VL_SERV_PUBLICO",
        "TAB_II_D3_VL_SERV_EDUC", "TAB_II_D4_VL_ENTRET", "TAB_II_E_VL_AGRONEG", "TAB_II_F_VL_FINANC",
        "TAB_II_F1_VL_CRED_PESSOA", "TAB_II_F2_VL_CRED_PESSOA_CONSIG", "TAB_II_F3_VL_CRED_CORP",
        "TAB_II_F4_VL_MIDMARKET", "TAB_II_F5_VL_VEICULO", "TAB_II_F6_VL_IMOBIL_EMPRESA",
        "TAB_II_F7_VL_IMOBIL_RESID", "TAB_II_F8_VL_OUTRO", "TAB_II_G_VL_CREDITO", "TAB_II_H_VL_FACTOR",
        "TAB_II_H1_VL_PESSOA", "TAB_II_H2_VL_CORP", "TAB_II_I_VL_SETOR_PUBLICO", "TAB_II_I1_VL_PRECAT",
        "TAB_II_I2_VL_TRIBUT", "TAB_II_I3_VL_ROYALTIES", "TAB_II_I4_VL_OUTRO", "TAB_II_J_VL_JUDICIAL",
        "TAB_II_K_VL_MARCA",
    ]),
    "IV": ("filing_tab_iv", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_IV_A_VL_PL", "TAB_IV_B_VL_PL_MEDIO"]),
    "V": ("filing_tab_v", [
        "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_V_A_VL_DIRCRED_PRAZO",
        "TAB_V_A1_VL_PRAZO_VENC_30", "TAB_V_A2_VL_PRAZO_VENC_60", "TAB_V_A3_VL_PRAZO_VENC_90",
        "TAB_V_A4_VL_PRAZO_VENC_120", "TAB_V_A5_VL_PRAZO_VENC_150", "TAB_V_A6_VL_PRAZO_VENC_180",
        "TAB_V_A7_VL_PRAZO_VENC_360", "TAB_V_A8_VL_PRAZO_VENC_720", "TAB_V_A9_VL_PRAZO_VENC_1080",
        "TAB_V_A10_VL_PRAZO_VENC_MAIOR_1080",
    ]),
    "X_1": ("filing_tab_x1", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_NR_COTST"]),
    "X_2": ("filing_tab_x2", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_QT_COTA", "TAB_X_VL_COTA"]),
    "X_5": ("filing_tab_x5", [
        "CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_VL_LIQUIDEZ_0", "TAB_X_VL_LIQUIDEZ_30",
        "TAB_X_VL_LIQUIDEZ_60", "TAB_X_VL_LIQUIDEZ_90", "TAB_X_VL_LIQUIDEZ_180", "TAB_X_VL_LIQUIDEZ_360",
        "TAB_X_VL_LIQUIDEZ_MAIOR_360",
    ]),
    "X_6": ("filing_tab_x6", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_PR_DESEMP_ESPERADO", "TAB_X_PR_DESEMP_REAL"]),
}
UNSCORED_COLUMNS = {
    "VII": ("filing_tab_vii", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_VII_B1_2_VL_CEDENTE"]),
    "X_3": ("filing_tab_x3", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_CLASSE_SERIE", "TAB_X_VL_RENTAB_MES"]),
    "X_7": ("filing_tab_x7", ["CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "DT_COMPTC", "TAB_X_VL_GARANTIA_DIRCRED", "TAB_X_PR_GARANTIA_DIRCRED"]),
}
ALL_COLUMNS = FILING_COLUMNS | UNSCORED_COLUMNS
TEXT = {"CNPJ_FUNDO_CLASSE", "DENOM_SOCIAL", "CNPJ_ADMIN", "ADMIN", "TAB_X_CLASSE_SERIE"}
TYPES = {
    "TAB_X_NR_COTST": "BIGINT",
    "TAB_X_QT_COTA": "DOUBLE",
    "TAB_X_VL_COTA": "DOUBLE",
    "TAB_X_PR_DESEMP_ESPERADO": "DOUBLE",
    "TAB_X_PR_DESEMP_REAL": "DOUBLE",
    "TAB_X_VL_RENTAB_MES": "DOUBLE",
}
NOT_FILLED = {"TAB_I_VL_ATIVO", "TAB_II_VL_CARTEIRA", "TAB_V_A_VL_DIRCRED_PRAZO"}
PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"

WINDOW = f"""
archives AS (
  SELECT CAST(strptime(regexp_extract(path, '(^|/)inf_mensal_fidc_([0-9]{{4}}(0[1-9]|1[0-2]))\\.zip$', 2), '%Y%m') AS DATE) AS m
  FROM archive_manifest
  WHERE regexp_matches(path, '(^|/)inf_mensal_fidc_([0-9]{{4}}(0[1-9]|1[0-2]))\\.zip$')
),
win AS (
  SELECT max(m) AS anchor, CAST(max(m) - INTERVAL 11 MONTH AS DATE) AS first_month FROM archives
  WHERE m BETWEEN CAST({AS_OF_MONTH} - INTERVAL 11 MONTH AS DATE) AND {AS_OF_MONTH}
)"""


def _number(col: str) -> str:
    t = TYPES.get(col, "DECIMAL(19,4)")
    cast = f"TRY_CAST(trim({col}) AS DECIMAL(38,4))::BIGINT" if t == "BIGINT" else f"TRY_CAST(trim({col}) AS {t})"
    return f"CASE WHEN regexp_matches(trim({col}), {PLAIN}) THEN {cast} END"


def _typed(col: str) -> str:
    if col in TEXT:
        return col
    if col == "DT_COMPTC":
        return "pd AS DT_COMPTC"
    t = TYPES.get(col, "DECIMAL(19,4)")
    expr = _number(col)
    if col not in NOT_FILLED and "TAB_I2B1" not in col:
        expr = f"coalesce({expr}, CAST(0 AS {t}))"
    return f"{expr} AS {col}"


def member_rows_cte(code: str) -> str:
    table, _ = ALL_COLUMNS[code]
    alias = "m_" + code.lower()
    return f"""
{alias} AS (
  SELECT t.*, CAST(strptime(regexp_extract(source_member, '_([0-9]{{6}})\\.csv$', 1), '%Y%m') AS DATE) AS mm,
         CASE WHEN regexp_matches(DT_COMPTC, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(DT_COMPTC AS DATE) END AS pd
  FROM {table} t, win
  WHERE CAST(strptime(regexp_extract(source_member, '_([0-9]{{6}})\\.csv$', 1), '%Y%m') AS DATE) BETWEEN win.first_month AND win.anchor
)"""


def loaded_cte(code: str) -> str:
    _, cols = ALL_COLUMNS[code]
    alias = code.lower()
    typed = ", ".join(_typed(c) for c in cols)
    return f"""
l_{alias} AS (
  SELECT {typed}, source_member FROM m_{alias}
  WHERE pd IS NOT NULL AND date_trunc('month', pd) = mm
)"""


def loaded_ctes(*codes: str) -> str:
    """``WITH`` clause defining ``l_<code>`` (loaded rows) and ``m_<code>`` (window member rows)."""
    parts = [WINDOW]
    for c in codes:
        parts += [member_rows_cte(c), loaded_cte(c)]
    return "WITH " + ",".join(parts)


LATEST_AVAILABLE_PERIOD = f"WITH {WINDOW} SELECT anchor AS period FROM win"

REASON = """CASE WHEN DT_COMPTC IS NULL OR trim(DT_COMPTC) = '' THEN 'undated'
            WHEN pd IS NULL THEN 'bad_date'
            WHEN date_trunc('month', pd) <> mm THEN 'out_of_month' END"""

FILING_REJECTS = loaded_ctes(*FILING_COLUMNS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS filing_table, source_member, CNPJ_FUNDO_CLASSE AS fund_id, DT_COMPTC AS filed_date, "
    f"{REASON} AS reason FROM m_{c.lower()}) WHERE reason IS NOT NULL"
    for c in FILING_COLUMNS
)

MONTHLY_FILING_REFRESH = loaded_ctes(*FILING_COLUMNS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS filing_table, last_day(mm) AS period, count(*) FILTER (WHERE ({REASON}) IS NULL) AS rows_loaded, "
    f"count(*) FILTER (WHERE ({REASON}) IS NOT NULL) AS rows_rejected FROM m_{c.lower()} GROUP BY mm"
    for c in FILING_COLUMNS
)

CLIP = "CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def clip(x: str, lo: str = "0.0", hi: str = "1.0") -> str:
    return CLIP.format(x=f"({x})", lo=lo, hi=hi)


CASH_PROTECTION = loaded_ctes("I") + f"""
SELECT CNPJ_FUNDO_CLASSE AS fund_id, DENOM_SOCIAL AS fund_name, DT_COMPTC AS period,
       TAB_I1_VL_DISP AS cash, CASE WHEN TAB_I_VL_ATIVO <> 0 THEN TAB_I_VL_ATIVO END AS total_assets,
       {clip("CAST(TAB_I1_VL_DISP AS DOUBLE) / CASE WHEN TAB_I_VL_ATIVO <> 0 THEN CAST(TAB_I_VL_ATIVO AS DOUBLE) END")} AS cash_ratio
FROM l_i"""

SHORT_TERM_LIQUIDITY = loaded_ctes("X_5") + f"""
, s AS (
  SELECT CNPJ_FUNDO_CLASSE AS fund_id, DENOM_SOCIAL AS fund_name, DT_COMPTC AS period,
         CAST(TAB_X_VL_LIQUIDEZ_0 + TAB_X_VL_LIQUIDEZ_30 + TAB_X_VL_LIQUIDEZ_60 + TAB_X_VL_LIQUIDEZ_90 AS DECIMAL(19,4)) AS short_term_value,
         CAST(TAB_X_VL_LIQUIDEZ_0 + TAB_X_VL_LIQUIDEZ_30 + TAB_X_VL_LIQUIDEZ_60 + TAB_X_VL_LIQUIDEZ_90
              + TAB_X_VL_LIQUIDEZ_180 + TAB_X_VL_LIQUIDEZ_360 + TAB_X_VL_LIQUIDEZ_MAIOR_360 AS DECIMAL(19,4)) AS total_value
  FROM l_x_5)
SELECT *, CASE WHEN total_value > 0 THEN {clip("CAST(short_term_value AS DOUBLE) / CAST(total_value AS DOUBLE)")} END AS liquidity_ratio FROM s"""

LONG_TERM_EXPOSURE = loaded_ctes("V") + f"""
, s AS (
  SELECT CNPJ_FUNDO_CLASSE AS fund_id, DENOM_SOCIAL AS fund_name, DT_COMPTC AS period,
         CASE WHEN TAB_V_A_VL_DIRCRED_PRAZO <> 0 THEN TAB_V_A_VL_DIRCRED_PRAZO END AS total_receivables,
         CAST(TAB_V_A7_VL_PRAZO_VENC_360 + TAB_V_A8_VL_PRAZO_VENC_720 + TAB_V_A9_VL_PRAZO_VENC_1080
              + TAB_V_A10_VL_PRAZO_VENC_MAIOR_1080 AS DECIMAL(19,4)) AS long_term_value
  FROM l_v)
SELECT *, {clip("CAST(long_term_value AS DOUBLE) / CAST(total_receivables AS DOUBLE)")} AS long_term_ratio FROM s"""

ADHERENCE_BAND = """CASE WHEN round(score, 9) >= 80 THEN 'Muito aderente' WHEN round(score, 9) >= 60 THEN 'Aderente'
       WHEN round(score, 9) >= 40 THEN 'Atenção' ELSE 'Fora do esperado' END"""

PERFORMANCE_ADHERENCE = loaded_ctes("X_6") + f"""
, s AS (
  SELECT CNPJ_FUNDO_CLASSE AS fund_id, DENOM_SOCIAL AS fund_name, DT_COMPTC AS period,
         TAB_X_PR_DESEMP_ESPERADO AS expected, TAB_X_PR_DESEMP_REAL AS actual,
         abs(TAB_X_PR_DESEMP_REAL - TAB_X_PR_DESEMP_ESPERADO) AS deviation
  FROM l_x_6),
t AS (SELECT *, {clip("100.0 - (deviation - 5.0) / 15.0 * 100.0", "0.0", "100.0")} AS score FROM s)
SELECT *, {ADHERENCE_BAND} AS band FROM t"""

DIVERSIFICATION_BAND = """CASE WHEN round(score, 9) >= 8 THEN 'Alta Diversificação' WHEN round(score, 9) >= 5 THEN 'Média Diversificação'
       ELSE 'Baixa Diversificação' END"""


def concentration_sql(code: str, columns: list[str]) -> str:
    unions = "\n    UNION ALL ".join(
        f"SELECT CNPJ_FUNDO_CLASSE AS f, DENOM_SOCIAL AS n, DT_COMPTC AS p, CAST({c} AS DOUBLE) AS v FROM latest" for c in columns
    )
    return loaded_ctes(code) + f"""
, latest AS (SELECT * FROM l_{code.lower()} WHERE DT_COMPTC = (SELECT max(DT_COMPTC) FROM l_{code.lower()})),
e AS (SELECT * FROM (
    {unions}) WHERE v > 0),
tot AS (SELECT f, sum(v) AS total, max(v) AS mx FROM e GROUP BY f),
ranked AS (SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY v DESC) AS rn FROM e),
top AS (SELECT f, sum(v) AS t3 FROM ranked WHERE rn <= 3 GROUP BY f),
h AS (SELECT e.f, e.n, e.p, sum((e.v / tot.total) * (e.v / tot.total)) AS hhi FROM e JOIN tot USING (f) WHERE e.n IS NOT NULL GROUP BY e.f, e.n, e.p),
s AS (SELECT h.f AS fund_id, h.n AS fund_name, h.p AS period, hhi, {clip("(1 - hhi) * 10", "0.0", "10.0")} AS score,
             tot.mx / tot.total AS top1_share, top.t3 / tot.total AS top3_share
      FROM h JOIN tot USING (f) JOIN top USING (f))
SELECT fund_id, fund_name, period, hhi, score, score * 10 AS score_100, top1_share, top3_share, top1_share * 100 AS top1_pct,
       {DIVERSIFICATION_BAND} AS band
FROM s"""


SECTOR_LEAVES = [c for c in FILING_COLUMNS["II"][1] if c.startswith("TAB_II_") and c not in {
    "TAB_II_VL_CARTEIRA", "TAB_II_C_VL_COMERC", "TAB_II_D_VL_SERV", "TAB_II_F_VL_FINANC", "TAB_II_H_VL_FACTOR",
    "TAB_II_I_VL_SETOR_PUBLICO"}]
SECTOR_CONCENTRATION = concentration_sql("II", SECTOR_LEAVES)
ASSIGNOR_CONCENTRATION = concentration_sql("I", [f"TAB_I2B12_PR_CEDENTE_{i}" for i in range(1, 10)])

SUBORDINATION = loaded_ctes("IV", "X_2") + f"""
, pairs AS (
  SELECT iv.CNPJ_FUNDO_CLASSE AS fund_id, iv.DENOM_SOCIAL AS fund_name, iv.DT_COMPTC AS period, iv.TAB_IV_A_VL_PL AS net_assets,
         x.TAB_X_QT_COTA * x.TAB_X_VL_COTA AS v
  FROM l_iv iv JOIN l_x_2 x ON iv.CNPJ_FUNDO_CLASSE = x.CNPJ_FUNDO_CLASSE AND iv.DT_COMPTC = x.DT_COMPTC
  WHERE lower(x.TAB_X_CLASSE_SERIE) LIKE '%subordinada%' OR lower(x.TAB_X_CLASSE_SERIE) LIKE '%mezanino%')
SELECT fund_id, fund_name, period, net_assets, sum(v) AS subordinated_value,
       100.0 * sum(v) / CASE WHEN net_assets <> 0 THEN CAST(net_assets AS DOUBLE) END AS subordination_pct
FROM pairs GROUP BY fund_id, fund_name, period, net_assets"""

HOLDER_RETENTION = loaded_ctes("X_1") + """
, p AS (SELECT CNPJ_FUNDO_CLASSE AS fund_id, DT_COMPTC AS period, CAST(sum(TAB_X_NR_COTST) AS BIGINT) AS holders FROM l_x_1 GROUP BY 1, 2),
nm AS (SELECT CNPJ_FUNDO_CLASSE AS fund_id, max(DENOM_SOCIAL) AS fund_name FROM l_x_1
       WHERE (CNPJ_FUNDO_CLASSE, DT_COMPTC) IN (SELECT CNPJ_FUNDO_CLASSE, max(DT_COMPTC) FROM l_x_1 GROUP BY 1) GROUP BY 1)
SELECT p.fund_id, nm.fund_name, p.period, p.holders,
       lag(p.holders) OVER (PARTITION BY p.fund_id ORDER BY p.period) AS previous_holders,
       p.holders - lag(p.holders) OVER (PARTITION BY p.fund_id ORDER BY p.period) AS holder_change
FROM p JOIN nm USING (fund_id)"""

SECTOR_EXPOSURES = loaded_ctes("II") + """
, e AS (SELECT * FROM (
    """ + "\n    UNION ALL ".join(
    f"SELECT CNPJ_FUNDO_CLASSE AS fund_id, DENOM_SOCIAL AS fund_name, DT_COMPTC AS period, '{c}' AS sector, {c} AS value FROM l_ii"
    for c in SECTOR_LEAVES
) + """) WHERE value > 0)
SELECT fund_id, fund_name, period, sector, value,
       CAST(value AS DOUBLE) / sum(CAST(value AS DOUBLE)) OVER (PARTITION BY fund_id, period) AS share
FROM e"""

ADMINISTRATORS_TO_LOOK_UP = loaded_ctes("I", "IV") + """
SELECT DISTINCT i.CNPJ_ADMIN AS admin_id FROM l_i i
WHERE i.DT_COMPTC = (SELECT max(DT_COMPTC) FROM l_i) AND i.CNPJ_ADMIN IS NOT NULL
  AND EXISTS (SELECT 1 FROM l_iv v WHERE v.CNPJ_FUNDO_CLASSE = i.CNPJ_FUNDO_CLASSE AND v.DT_COMPTC = i.DT_COMPTC)"""


# Receivables screening ---------------------------------------------------------------------


def key(col: str) -> str:
    return f"lower(regexp_replace({col}, '\\s', '', 'g'))"


def lead(col: str) -> str:
    m = f"regexp_extract(regexp_replace({col}, '^\\s+', ''), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?', 0)"
    return f"coalesce(CASE WHEN {m} <> '' THEN TRY_CAST({m} AS DOUBLE) END, 0.0)"


PAYER_COLUMNS = [
    ("liq", "sacado_indice_liquidez_1m"), ("ced_liq", "cedente_indice_liquidez_1m"),
    ("liq_q", "indicador_liquidez_quantitativo_3m"), ("inad", "share_vl_inad_pag_bol_6_a_15d"),
    ("delay", "media_atraso_dias"), ("mat", "score_materialidade_v2"),
    ("mat_evol", "score_materialidade_evolucao"), ("qtd", "score_quantidade_v2"),
]
SCREENED = ["liq", "liq_q", "inad", "delay", "mat", "mat_evol", "qtd"]


def score_expr(p: str = "") -> str:
    return (f"(30 * least(1, {p}liq) + 18 * least(1, {p}liq_q) + 27 * (1 - least(1, {p}inad)) "
            f"+ 0.015 * least(1000, {p}mat) + 10 * (1 - least(1, {p}delay / 90)))")


def alert_expr(p: str = "") -> str:
    return f"(round({p}inad, 9) > 0.2 OR round({p}liq, 9) < 0.6 OR round({p}liq_q, 9) < 0.65)"


VERDICT = """CASE WHEN round(score, 9) < 50 THEN 'Não Comprar' WHEN round(score, 9) >= 75 AND NOT alert THEN 'Comprar'
                 ELSE 'Análise adicional' END"""

PAYER_CTES = f"""
p AS (SELECT *, {key('id_cnpj')} AS k FROM payers),
pr AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_no DESC) AS rn, count(*) OVER (PARTITION BY k) AS lines FROM p),
pm AS (SELECT k AS payer_key, line_no, uf, cd_cnae_prin, {", ".join(f"{lead(src)} AS {name}" for name, src in PAYER_COLUMNS)}, lines
       FROM pr WHERE rn = 1),
inv AS (SELECT *, {key('id_pagador')} AS payer_key,
               CASE WHEN {lead('vlr_nominal')} = 0 THEN {lead('vlr_baixa')} ELSE {lead('vlr_nominal')} END AS value
        FROM invoices WHERE id_beneficiario IS NOT NULL),
tot AS (SELECT id_beneficiario AS assignor_id, count(*) AS invoices, count(DISTINCT payer_key) AS payers, sum(value) AS total_value,
               100.0 * count(dt_pagamento) / count(*) AS pct_paid FROM inv GROUP BY 1),
pairs AS (SELECT id_beneficiario AS assignor_id, payer_key, count(*) AS n FROM inv WHERE payer_key IS NOT NULL GROUP BY 1, 2),
mp AS (SELECT * FROM pairs JOIN pm USING (payer_key))"""

SCREENING_CTES = "WITH " + PAYER_CTES + f""",
means AS (SELECT assignor_id, count(*) AS matched_payers, {", ".join(f"avg({c}) AS {c}" for c in SCREENED)} FROM mp GROUP BY 1),
s0 AS (SELECT tot.*, coalesce(means.matched_payers, 0) AS matched_payers, {", ".join(f"means.{c}" for c in SCREENED)}
       FROM tot LEFT JOIN means USING (assignor_id)),
s1 AS (SELECT *, CASE WHEN matched_payers > 0 THEN {score_expr()} ELSE 0.0 END AS score,
              CASE WHEN matched_payers > 0 THEN {alert_expr()} ELSE false END AS alert FROM s0),
screening AS (SELECT assignor_id, row_number() OVER (ORDER BY round(score, 9) DESC, assignor_id) AS rank, invoices, payers, matched_payers,
                     total_value, pct_paid, {", ".join(SCREENED)}, score, alert, {VERDICT} AS verdict FROM s1)"""

PAYER_MASTER = "WITH " + PAYER_CTES + "\nSELECT * FROM pm"

ENRICHED_INVOICES = "WITH " + PAYER_CTES + f"""
, allinv AS (SELECT *, {key('id_pagador')} AS payer_key FROM invoices)
SELECT i.id_boleto, i.id_pagador, i.id_beneficiario, i.payer_key, pm.payer_key IS NOT NULL AS matched, pm.uf, pm.cd_cnae_prin,
       {", ".join(f"pm.{c}" for c in SCREENED)}, {lead('i.vlr_nominal')} AS nominal
FROM allinv i LEFT JOIN pm ON i.payer_key = pm.payer_key"""

ASSIGNOR_SCREENING = SCREENING_CTES + "\nSELECT * FROM screening"

RANKING_BY_VERDICT = SCREENING_CTES + """
SELECT assignor_id, rank, invoices, payers, total_value, score, verdict FROM screening WHERE verdict = 'Comprar'"""

VERDICT_SUMMARY = SCREENING_CTES + """
, labels AS (SELECT * FROM (VALUES ('Comprar'), ('Análise adicional'), ('Não Comprar')) v(verdict))
SELECT l.verdict, (SELECT count(*) FROM screening s WHERE s.verdict = l.verdict) AS assignors FROM labels l
UNION ALL SELECT 'Total', count(*) FROM screening"""

ASSIGNOR_KPI_BANDS = SCREENING_CTES + """
SELECT assignor_id, 100 * liq AS liq_pct, 100 * liq_q AS liq_q_pct, delay AS delay_days, 100 * inad AS inad_pct, mat, mat_evol, qtd,
       CASE WHEN round(liq, 9) >= 0.70 THEN 'green' ELSE 'red' END AS liq_band,
       CASE WHEN round(liq_q, 9) >= 0.80 THEN 'green' WHEN round(liq_q, 9) >= 0.60 THEN 'amber' ELSE 'red' END AS liq_q_band,
       CASE WHEN round(delay, 9) <= 7 THEN 'green' WHEN round(delay, 9) <= 15 THEN 'amber' ELSE 'red' END AS delay_band,
       CASE WHEN round(inad, 9) < 0.10 THEN 'green' WHEN round(inad, 9) < 0.20 THEN 'amber' ELSE 'red' END AS inad_band
FROM screening WHERE matched_payers > 0"""

PAYER_LIQUIDITY_BANDS = "WITH " + PAYER_CTES + """
, r AS (SELECT assignor_id, payer_key, liq, row_number() OVER (PARTITION BY assignor_id ORDER BY payer_key) AS rank,
               count(*) OVER (PARTITION BY assignor_id) AS n FROM mp)
SELECT assignor_id, payer_key, rank, liq,
       CASE WHEN round(liq, 9) >= 0.80 THEN 'green' WHEN round(liq, 9) >= 0.50 THEN 'amber' ELSE 'red' END AS band,
       greatest(n - 8, 0) AS omitted
FROM r WHERE rank <= 8"""

PAYER_VERDICTS = "WITH " + PAYER_CTES + f"""
, j AS (SELECT pairs.assignor_id, pairs.payer_key, pairs.n AS invoices, pm.payer_key IS NOT NULL AS found, pm.uf, pm.cd_cnae_prin,
               pm.liq, pm.liq_q, pm.delay, pm.inad, pm.mat, pm.mat_evol,
               row_number() OVER (PARTITION BY pairs.assignor_id ORDER BY pairs.payer_key) AS rank,
               count(*) OVER (PARTITION BY pairs.assignor_id) AS n
        FROM pairs LEFT JOIN pm USING (payer_key)),
k AS (SELECT *, CASE WHEN found THEN {score_expr()} END AS score, CASE WHEN found THEN {alert_expr()} END AS alert FROM j WHERE rank <= 24)
SELECT assignor_id, payer_key, rank, invoices, uf, cd_cnae_prin, liq, liq_q, delay, inad, mat, mat_evol, score, alert,
       CASE WHEN found THEN {VERDICT} ELSE 'Sem dados' END AS verdict, greatest(n - 24, 0) AS omitted
FROM k"""

INVOICE_DELAY = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id_beneficiario ORDER BY id_boleto, dt_pagamento NULLS FIRST, id_pagador NULLS FIRST, dt_emissao NULLS FIRST,
             dt_vencimento NULLS FIRST, vlr_nominal NULLS FIRST, vlr_baixa NULLS FIRST, tipo_baixa NULLS FIRST, tipo_especie NULLS FIRST) AS rank,
         count(*) OVER (PARTITION BY id_beneficiario) AS n,
         CASE WHEN regexp_matches(dt_vencimento, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(dt_vencimento AS DATE) END AS due_date,
         CASE WHEN regexp_matches(dt_pagamento, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(dt_pagamento AS DATE) END AS paid_date
  FROM invoices WHERE id_beneficiario IS NOT NULL)
SELECT id_beneficiario AS assignor_id, rank, id_boleto, id_pagador, due_date, paid_date, {lead('vlr_nominal')} AS nominal,
       paid_date - due_date AS delay_days,
       CASE WHEN paid_date IS NULL THEN 'open' WHEN due_date IS NULL THEN NULL WHEN paid_date < due_date THEN 'early'
            WHEN paid_date = due_date THEN 'on_time' ELSE 'late' END AS status,
       greatest(n - 100, 0) AS omitted
FROM r WHERE rank <= 100"""


def _rescore(group_uf: bool, state: str = "SP") -> str:
    where = "uf IS NOT NULL" if group_uf else f"uf = '{state}'"
    keys = "assignor_id, uf" if group_uf else "assignor_id"
    base = "means JOIN tot USING (assignor_id)" if group_uf else "tot LEFT JOIN means USING (assignor_id)"
    ufcol = "uf, " if group_uf else ""
    return "WITH " + PAYER_CTES + f""",
means AS (SELECT {keys}, sum(n) AS invoices, count(*) AS matched_payers, {", ".join(f"avg({c}) AS {c}" for c in SCREENED)}
          FROM mp WHERE {where} GROUP BY {keys}),
s AS (SELECT tot.assignor_id, {ufcol}coalesce(means.invoices, 0) AS invoices, coalesce(means.matched_payers, 0) AS matched_payers,
             tot.total_value, means.liq, means.liq_q, means.inad, means.delay, means.mat FROM {base}),
t AS (SELECT *, CASE WHEN matched_payers > 0 THEN {score_expr()} ELSE 0.0 END AS score,
             CASE WHEN matched_payers > 0 THEN {alert_expr()} ELSE false END AS alert FROM s)
SELECT assignor_id, {ufcol}invoices, matched_payers, total_value, liq, liq_q, inad, delay, mat, score, alert, {VERDICT} AS verdict FROM t"""


RESCORE_BY_STATE = _rescore(False)
STATE_SCREENING_MATRIX = _rescore(True)

ASSIGNOR_VS_MARKET = SCREENING_CTES + """
, mkt AS (SELECT avg(liq) AS liq, avg(liq_q) AS liq_q, avg(mat) AS mat, avg(mat_evol) AS mat_evol, avg(inad) AS inad, avg(delay) AS delay FROM mp),
o AS (SELECT s.assignor_id, s.liq, s.liq_q, s.mat, s.mat_evol, s.inad, s.delay, m.liq AS m_liq, m.liq_q AS m_liq_q, m.mat AS m_mat,
             m.mat_evol AS m_mat_evol, m.inad AS m_inad, m.delay AS m_delay, greatest(s.delay, m.delay, 1.0) AS ds
      FROM screening s, mkt m WHERE s.matched_payers > 0)
SELECT assignor_id, 'liq' AS dimension, least(1, liq) * 100 AS own_value, least(1, m_liq) * 100 AS market_value, NULL::DOUBLE AS own_raw, NULL::DOUBLE AS market_raw FROM o
UNION ALL SELECT assignor_id, 'liq_q', least(1, liq_q) * 100, least(1, m_liq_q) * 100, NULL, NULL FROM o
UNION ALL SELECT assignor_id, 'mat', least(1000, mat) / 10, least(1000, m_mat) / 10, NULL, NULL FROM o
UNION ALL SELECT assignor_id, 'mat_evol', least(1000, mat_evol) / 10, least(1000, m_mat_evol) / 10, NULL, NULL FROM o
UNION ALL SELECT assignor_id, 'inad', (1 - least(1, inad)) * 100, (1 - least(1, m_inad)) * 100, NULL, NULL FROM o
UNION ALL SELECT assignor_id, 'delay', (1 - delay / ds) * 100, (1 - m_delay / ds) * 100, delay, m_delay FROM o"""


# Report datasets ---------------------------------------------------------------------------


def _with(**scores: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in scores.items())


CASH_VIEW = "(SELECT * FROM cash WHERE cash_ratio > 0.00001)"

CASH_REPORT_VIEW = _with(cash=CASH_PROTECTION) + f"\nSELECT * FROM {CASH_VIEW}"


def _rank_by_mean(src: str, ratio: str) -> str:
    return f"""
SELECT fund_name, avg({ratio}) AS mean_ratio,
       row_number() OVER (ORDER BY round(avg({ratio}), 9) DESC, fund_name NULLS LAST) AS rank
FROM {src} s WHERE {ratio} IS NOT NULL GROUP BY fund_name"""


RANK_BY_CASH = _with(cash=CASH_PROTECTION) + _rank_by_mean(CASH_VIEW, "cash_ratio")
RANK_BY_LIQUIDITY = _with(liq=SHORT_TERM_LIQUIDITY) + _rank_by_mean("liq", "liquidity_ratio")
RANK_BY_LONG_TERM = _with(lt=LONG_TERM_EXPOSURE) + _rank_by_mean("lt", "long_term_ratio")

CASH_DETAIL = _with(cash=CASH_PROTECTION) + f"""
SELECT fund_name, CAST(sum(cash) AS DECIMAL(19,4)) AS cash_sum, CAST(sum(total_assets) AS DECIMAL(19,4)) AS assets_sum,
       sum(cash_ratio) AS ratio_sum, row_number() OVER (ORDER BY round(sum(cash_ratio), 9) DESC NULLS LAST, fund_name NULLS LAST) AS rank
FROM {CASH_VIEW} s GROUP BY fund_name"""

MARKET_RISK_KPIS = _with(cash=CASH_PROTECTION, liq=SHORT_TERM_LIQUIDITY, lt=LONG_TERM_EXPOSURE) + f"""
SELECT (SELECT avg(cash_ratio) FROM {CASH_VIEW} c) AS mean_cash_ratio, (SELECT avg(long_term_ratio) FROM lt) AS mean_long_term_ratio,
       (SELECT avg(liquidity_ratio) FROM liq) AS mean_liquidity_ratio, (SELECT stddev_pop(liquidity_ratio) FROM liq) AS liquidity_stddev"""

QUALITY_KPIS = _with(adh=PERFORMANCE_ADHERENCE, sec=SECTOR_CONCENTRATION) + """
SELECT (SELECT avg(score) / 100 FROM adh) AS adherence, (SELECT avg(top1_pct) / 100 FROM sec) AS top_sector"""


def _band_counts(src: str) -> str:
    return f"""
SELECT band, count(fund_id) AS funds, row_number() OVER (ORDER BY count(fund_id) DESC, band) AS rank FROM {src} GROUP BY band"""


ADHERENCE_DISTRIBUTION = _with(adh=PERFORMANCE_ADHERENCE) + _band_counts("adh")
ASSIGNOR_DISTRIBUTION = _with(asg=ASSIGNOR_CONCENTRATION) + _band_counts("asg")

SECTOR_DISTRIBUTION = _with(sec=SECTOR_CONCENTRATION) + """
SELECT band, count(*) AS funds, 100.0 * count(*) / (SELECT count(*) FROM sec) AS pct FROM sec GROUP BY band"""

SECTOR_DETAIL = _with(sec=SECTOR_CONCENTRATION) + """
SELECT fund_name, band, avg(top1_pct) / 100 AS top_sector FROM sec GROUP BY fund_name, band"""

ADHERENCE_DETAIL = _with(adh=PERFORMANCE_ADHERENCE) + """
SELECT fund_name, band, sum(expected) AS expected_sum, sum(actual) AS actual_sum, avg(score) / 100 AS adherence,
       row_number() OVER (ORDER BY round(sum(expected), 9) NULLS LAST, fund_name NULLS LAST, band NULLS LAST) AS rank
FROM adh GROUP BY fund_name, band"""

LATEST_HOLDER_CHANGES = _with(h=HOLDER_RETENTION) + """
, d AS (SELECT DISTINCT fund_name, previous_holders, holders, holder_change FROM h WHERE period = (SELECT max(period) FROM h))
SELECT *, row_number() OVER (ORDER BY holder_change DESC NULLS LAST, fund_name NULLS LAST, holders NULLS LAST,
                                      previous_holders NULLS LAST) AS rank FROM d"""

HOLDER_CHANGE_RANKING = _with(h=HOLDER_RETENTION) + """
SELECT fund_name, CAST(sum(holder_change) AS BIGINT) AS change_sum,
       row_number() OVER (ORDER BY sum(holder_change) DESC NULLS LAST, fund_name NULLS LAST) AS rank
FROM h WHERE period = (SELECT max(period) FROM h) GROUP BY fund_name"""

ASSIGNOR_DETAIL = _with(asg=ASSIGNOR_CONCENTRATION) + "\nSELECT DISTINCT fund_id, top1_pct, band FROM asg"

SUBORDINATION_RANKING = _with(sub=SUBORDINATION) + """
SELECT fund_name, avg(subordination_pct) / 100 AS subordination,
       row_number() OVER (ORDER BY round(avg(subordination_pct) / 100.0, 9) DESC, fund_name NULLS LAST) AS rank
FROM sub WHERE subordination_pct IS NOT NULL GROUP BY fund_name"""

SUBORDINATION_DETAIL = _with(sub=SUBORDINATION) + """
SELECT fund_name, CAST(sum(net_assets) AS DECIMAL(19,4)) AS net_assets_sum, sum(subordinated_value) AS subordinated_sum,
       avg(subordination_pct) / 100 AS subordination
FROM sub GROUP BY fund_name"""

CROSS_FILTER = _with(adh=PERFORMANCE_ADHERENCE, liq=SHORT_TERM_LIQUIDITY) + """
SELECT * FROM liq WHERE fund_name IN (SELECT fund_name FROM adh WHERE band = 'Fora do esperado' AND fund_name IS NOT NULL)"""

SINGLE_VALUE_FLAG = _with(lt=LONG_TERM_EXPOSURE, liq=SHORT_TERM_LIQUIDITY) + """
, r AS (SELECT 'long_term' AS metric, fund_name, long_term_ratio AS ratio FROM lt
        UNION ALL SELECT 'liquidity', fund_name, liquidity_ratio FROM liq),
g AS (SELECT metric, fund_name, count(DISTINCT ratio) + max(CASE WHEN ratio IS NULL THEN 1 ELSE 0 END) AS nv, max(ratio) AS mx
      FROM r GROUP BY metric, fund_name),
v AS (SELECT metric, fund_name, CASE WHEN nv = 1 THEN mx END AS value FROM g)
SELECT metric, fund_name, value, coalesce(value >= 0.5, false) AS high,
       CASE WHEN metric <> 'long_term' THEN NULL
            WHEN value IS NULL THEN ' ▼'
            ELSE replace(printf('%.2f', value * 100), '.', ',') || '%' || CASE WHEN value >= 0.5 THEN ' ▲' ELSE ' ▼' END END AS label
FROM v"""

JOIN_CALENDAR = _with(h=HOLDER_RETENTION) + """
, days AS (SELECT CAST(unnest(generate_series(make_date(year(min(period)), 1, 1), make_date(year(max(period)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM h),
c AS (SELECT period, count(*) AS n FROM h GROUP BY period)
SELECT d AS calendar_date, year(d) AS year, month(d) AS month_no,
       ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] AS month_name,
       (month(d) + 2) // 3 AS quarter_no, 'Qtr ' || ((month(d) + 2) // 3) AS quarter, day(d) AS day, coalesce(c.n, 0) AS row_count
FROM days LEFT JOIN c ON c.period = days.d"""

FUND_MONTHLY_PANEL = _with(cash=CASH_PROTECTION, liq=SHORT_TERM_LIQUIDITY, lt=LONG_TERM_EXPOSURE, adh=PERFORMANCE_ADHERENCE,
                           h=HOLDER_RETENTION) + """
, k AS (SELECT fund_id, period FROM cash UNION SELECT fund_id, period FROM liq UNION SELECT fund_id, period FROM lt
        UNION SELECT fund_id, period FROM adh UNION SELECT fund_id, period FROM h)
SELECT k.fund_id, k.period,
       (SELECT avg(cash_ratio) FROM cash x WHERE x.fund_id = k.fund_id AND x.period = k.period) AS cash_ratio,
       (SELECT avg(liquidity_ratio) FROM liq x WHERE x.fund_id = k.fund_id AND x.period = k.period) AS liquidity_ratio,
       (SELECT avg(long_term_ratio) FROM lt x WHERE x.fund_id = k.fund_id AND x.period = k.period) AS long_term_ratio,
       (SELECT avg(score) FROM adh x WHERE x.fund_id = k.fund_id AND x.period = k.period) AS adherence_score,
       (SELECT max(holder_change) FROM h x WHERE x.fund_id = k.fund_id AND x.period = k.period) AS holder_change
FROM k"""


# Maintenance and streaming -----------------------------------------------------------------

REPLACE_PERIOD = loaded_ctes("IV") + f"""
, b AS (SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, DT_COMPTC, TAB_IV_A_VL_PL, TAB_IV_B_VL_PL_MEDIO, source_member FROM (
          SELECT CNPJ_FUNDO_CLASSE, DENOM_SOCIAL,
                 CASE WHEN regexp_matches(DT_COMPTC, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(DT_COMPTC AS DATE) END AS pd,
                 {_typed("TAB_IV_A_VL_PL")}, {_typed("TAB_IV_B_VL_PL_MEDIO")}, source_member
          FROM filing_tab_iv WHERE source_member = 'inf_mensal_fidc_tab_IV_202606.csv') x(CNPJ_FUNDO_CLASSE, DENOM_SOCIAL, DT_COMPTC,
          TAB_IV_A_VL_PL, TAB_IV_B_VL_PL_MEDIO, source_member)
        WHERE date_trunc('month', DT_COMPTC) = DATE '2026-05-01')
SELECT * FROM l_iv WHERE date_trunc('month', DT_COMPTC) <> DATE '2026-05-01' OR NOT EXISTS (SELECT 1 FROM b)
UNION ALL SELECT * FROM b"""

EXPIRE_OLD_PERIODS = """
SELECT * FROM filing_tab_x5
WHERE NOT regexp_matches(coalesce(DT_COMPTC, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR TRY_CAST(DT_COMPTC AS DATE) IS NULL
   OR TRY_CAST(DT_COMPTC AS DATE) >= DATE '2025-07-01'"""

INCREMENTAL_FILING_INGEST = loaded_ctes("I") + "\nSELECT * FROM l_i"

STREAMING_ASSIGNOR_PORTFOLIO = SCREENING_CTES + """
SELECT assignor_id, invoices, payers, total_value, CAST(round(pct_paid * invoices / 100) AS BIGINT) AS paid_invoices FROM screening"""


ASSIGNOR_PAYER_CONCENTRATION = "WITH " + PAYER_CTES + """
, v AS (SELECT id_beneficiario AS assignor_id, payer_key, sum(value) AS value FROM inv WHERE payer_key IS NOT NULL GROUP BY 1, 2),
e AS (SELECT * FROM v WHERE value > 0),
t AS (SELECT assignor_id, sum(value) AS total, max(value) AS mx, count(*) AS n FROM e GROUP BY 1),
r AS (SELECT assignor_id, value, row_number() OVER (PARTITION BY assignor_id ORDER BY value DESC) AS rn FROM e),
top AS (SELECT assignor_id, sum(value) AS t3 FROM r WHERE rn <= 3 GROUP BY 1)
SELECT t.assignor_id, t.n AS payers_with_value, sum((e.value / t.total) * (e.value / t.total)) AS hhi,
       t.mx / t.total AS top1_share, top.t3 / t.total AS top3_share
FROM e JOIN t USING (assignor_id) JOIN top USING (assignor_id) GROUP BY t.assignor_id, t.n, t.mx, t.total, top.t3"""

OVERDUE_AGING = f"""
WITH o AS (
  SELECT id_beneficiario AS assignor_id, {lead('vlr_nominal')} AS v,
         CASE WHEN regexp_matches(dt_vencimento, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(dt_vencimento AS DATE) END AS due
  FROM invoices WHERE id_beneficiario IS NOT NULL AND dt_pagamento IS NULL),
b AS (SELECT assignor_id, v, CASE WHEN due IS NULL THEN 'undated' WHEN DATE '2026-06-30' - due <= 0 THEN 'current'
             WHEN DATE '2026-06-30' - due <= 15 THEN '1-15' WHEN DATE '2026-06-30' - due <= 30 THEN '16-30'
             WHEN DATE '2026-06-30' - due <= 60 THEN '31-60' WHEN DATE '2026-06-30' - due <= 90 THEN '61-90' ELSE 'over_90' END AS bucket FROM o)
SELECT assignor_id, bucket, count(*) AS invoices, sum(v) AS face_value FROM b GROUP BY 1, 2"""


FUND_SCORE_TRENDS = "WITH panel AS (" + FUND_MONTHLY_PANEL + """)
SELECT fund_id, period,
       cash_ratio, lag(cash_ratio) OVER w AS prev_cash_ratio, cash_ratio - lag(cash_ratio) OVER w AS cash_ratio_change,
       liquidity_ratio, lag(liquidity_ratio) OVER w AS prev_liquidity_ratio, liquidity_ratio - lag(liquidity_ratio) OVER w AS liquidity_ratio_change,
       long_term_ratio, lag(long_term_ratio) OVER w AS prev_long_term_ratio, long_term_ratio - lag(long_term_ratio) OVER w AS long_term_ratio_change,
       adherence_score, lag(adherence_score) OVER w AS prev_adherence_score, adherence_score - lag(adherence_score) OVER w AS adherence_score_change
FROM panel WINDOW w AS (PARTITION BY fund_id ORDER BY period)"""


def iso(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({col} AS DATE) END"


COLLECTION_CURVES = f"""
WITH single AS (
  SELECT id_beneficiario AS assignor_id, id_boleto, min({iso('dt_emissao')}) AS issued, min({iso('dt_vencimento')}) AS due,
         min({iso('dt_pagamento')}) AS paid,
         max(CASE WHEN {lead('vlr_nominal')} = 0 THEN {lead('vlr_baixa')} ELSE {lead('vlr_nominal')} END) AS v
  FROM invoices WHERE id_beneficiario IS NOT NULL GROUP BY 1, 2),
aged AS (SELECT s.*, a.age FROM single s, (VALUES (0), (30), (60), (90)) a(age) WHERE issued IS NOT NULL AND due + a.age <= DATE '2026-06-30')
SELECT assignor_id, CAST(date_trunc('month', issued) AS DATE) AS issue_month, age, count(*) AS invoices, sum(v) AS due_value,
       coalesce(sum(v) FILTER (WHERE paid <= due + age), 0) AS collected_value,
       CASE WHEN sum(v) <> 0 THEN 100.0 * coalesce(sum(v) FILTER (WHERE paid <= due + age), 0) / sum(v) END AS collected_pct
FROM aged GROUP BY 1, 2, 3"""

ROLL_RATES = f"""
WITH single AS (
  SELECT id_beneficiario AS assignor_id, id_boleto, min({iso('dt_emissao')}) AS issued, min({iso('dt_vencimento')}) AS due,
         min({iso('dt_pagamento')}) AS paid,
         max(CASE WHEN {lead('vlr_nominal')} = 0 THEN {lead('vlr_baixa')} ELSE {lead('vlr_nominal')} END) AS v
  FROM invoices WHERE id_beneficiario IS NOT NULL GROUP BY 1, 2),
ends AS (SELECT last_day(CAST(m AS DATE)) AS day FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(m)),
states AS (
  SELECT s.*, day, CASE WHEN paid <= day THEN 'paid' WHEN day - due <= 0 THEN 'current' WHEN day - due <= 30 THEN '1-30'
                        WHEN day - due <= 60 THEN '31-60' WHEN day - due <= 90 THEN '61-90' ELSE 'over_90' END AS state
  FROM single s JOIN ends ON issued <= day WHERE due IS NOT NULL),
moves AS (
  SELECT a.assignor_id, a.day AS month_end, a.state AS from_state, b.state AS to_state, count(*) AS invoices, sum(a.v) AS value
  FROM states a JOIN states b ON a.assignor_id = b.assignor_id AND a.id_boleto IS NOT DISTINCT FROM b.id_boleto AND b.day = last_day(CAST(a.day + 1 AS DATE))
  WHERE a.state <> 'paid' GROUP BY ALL)
SELECT *, CASE WHEN sum(value) OVER w <> 0 THEN 100.0 * value / sum(value) OVER w END AS share_pct
FROM moves WINDOW w AS (PARTITION BY assignor_id, month_end, from_state)"""

PAYER_INDICATORS_FROM_INVOICES = f"""
WITH dated AS (
  SELECT {key('id_pagador')} AS payer_key, id_boleto, min({iso('dt_vencimento')}) AS due, min({iso('dt_pagamento')}) AS first_paid
  FROM invoices WHERE id_pagador IS NOT NULL GROUP BY 1, 2),
single AS (SELECT payer_key, due, CASE WHEN first_paid <= DATE '2026-06-30' THEN first_paid END AS paid FROM dated)
SELECT payer_key, count(*) AS invoices,
       avg((paid IS NOT NULL)::INT) FILTER (WHERE due BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS liq,
       avg((paid IS NOT NULL)::INT) FILTER (WHERE due BETWEEN DATE '2026-04-01' AND DATE '2026-06-30') AS liq_q,
       avg(paid - due) AS delay, avg((paid - due BETWEEN 6 AND 15)::INT) AS late_6_15,
       payer_key IN (SELECT {key('id_cnpj')} FROM payers) AS in_payer_file
FROM single GROUP BY payer_key"""

CREDIT_LOSS_COVERAGE = loaded_ctes("I", "V", "VII", "X_7") + f"""
, sub AS (SELECT fund_id, period, max(subordinated_value) AS v FROM ({SUBORDINATION}) GROUP BY 1, 2),
a AS (
  SELECT CNPJ_FUNDO_CLASSE AS fund_id, DT_COMPTC AS period, max(TAB_I2A3_VL_CRED_INAD) AS defaulted,
         (SELECT max(TAB_V_A_VL_DIRCRED_PRAZO) FROM l_v x WHERE x.CNPJ_FUNDO_CLASSE = i.CNPJ_FUNDO_CLASSE AND x.DT_COMPTC = i.DT_COMPTC) AS receivables,
         (SELECT max(TAB_VII_B1_2_VL_CEDENTE) FROM l_vii x WHERE x.CNPJ_FUNDO_CLASSE = i.CNPJ_FUNDO_CLASSE AND x.DT_COMPTC = i.DT_COMPTC) AS sold_back,
         (SELECT max(TAB_X_VL_GARANTIA_DIRCRED) FROM l_x_7 x WHERE x.CNPJ_FUNDO_CLASSE = i.CNPJ_FUNDO_CLASSE AND x.DT_COMPTC = i.DT_COMPTC) AS guarantees,
         (SELECT v FROM sub x WHERE x.fund_id = i.CNPJ_FUNDO_CLASSE AND x.period = i.DT_COMPTC) AS subordinated
  FROM l_i i GROUP BY 1, 2)
SELECT *, CASE WHEN receivables > 0 THEN 100.0 * defaulted::DOUBLE / receivables::DOUBLE END AS default_pct,
       CASE WHEN receivables > 0 THEN 100.0 * (defaulted::DOUBLE + coalesce(sold_back, 0)::DOUBLE) / receivables::DOUBLE END AS stressed_pct,
       CASE WHEN defaulted > 0 THEN (coalesce(guarantees, 0)::DOUBLE + coalesce(subordinated, 0)) / defaulted::DOUBLE END AS coverage
FROM a"""

CLASS_RETURN_RECORD = loaded_ctes("X_3") + """
, monthly AS (
  SELECT CNPJ_FUNDO_CLASSE AS fund_id, TAB_X_CLASSE_SERIE AS unit_class, DT_COMPTC AS d, max(greatest(TAB_X_VL_RENTAB_MES, -100.0)) AS r
  FROM l_x_3 GROUP BY 1, 2, 3),
levels AS (SELECT *, product(1 + r / 100) OVER (PARTITION BY fund_id, unit_class ORDER BY d) AS level FROM monthly),
highs AS (SELECT *, greatest(1.0, max(level) OVER (PARTITION BY fund_id, unit_class ORDER BY d)) AS high FROM levels)
SELECT fund_id, unit_class, count(*) AS months, round(100 * (arg_max(level, d) - 1), 6) AS total_return, round(stddev_samp(r), 6) AS volatility,
       round(min(r), 6) AS worst_month, round(100 * max(1 - level / high), 6) AS max_drawdown
FROM highs GROUP BY 1, 2"""

FILING_RESTATEMENTS = "WITH figures AS (" + " UNION ALL ".join(
    f"""
  SELECT '{code}' AS filing_table, CNPJ_FUNDO_CLASSE AS fund_id, {iso('DT_COMPTC')} AS period,
         {'TAB_X_CLASSE_SERIE' if 'TAB_X_CLASSE_SERIE' in cols else 'NULL::VARCHAR'} AS unit_class,
         CAST(strptime(regexp_extract(source_member, '_([0-9]{{6}})\\.csv$', 1), '%Y%m') AS DATE) AS mm,
         unnest([{', '.join(f"{{'name': '{c}', 'v': ({_number(c)})::DOUBLE}}" for c in cols if c not in TEXT and c != 'DT_COMPTC')}]) AS f
  FROM {table}"""
    for code, (table, cols) in ALL_COLUMNS.items()
) + """),
dated AS (SELECT *, CAST(date_trunc('month', period) AS DATE) AS pm FROM figures WHERE period IS NOT NULL),
ranked AS (SELECT *, max(mm) FILTER (WHERE mm > pm) OVER (PARTITION BY filing_table, fund_id, period, unit_class) AS restated_in FROM dated)
SELECT filing_table, fund_id, period, unit_class, f.name AS column_name, max(f.v) FILTER (WHERE mm = pm) AS filed_value,
       max(f.v) FILTER (WHERE mm = restated_in) AS restated_value, restated_in
FROM ranked GROUP BY ALL HAVING filed_value <> restated_value"""


REFERENCE_SQL = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and name not in {
        "AS_OF_MONTH", "PLAIN", "WINDOW", "REASON", "CLIP", "ADHERENCE_BAND", "DIVERSIFICATION_BAND", "VERDICT",
        "PAYER_CTES", "SCREENING_CTES", "CASH_VIEW",
    }
}
