"""Statement parsing, ratios and the fundamental mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import fundamentals as fu
from marketlens.session import fresh_path
from marketlens.sources import payloads as pl
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).statement_payloads


def balance_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.balance_sheet_rows(_payloads(spark, tables_dir))


def cash_flow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.cash_flow_rows(_payloads(spark, tables_dir))


def income_statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.income_statement_rows(_payloads(spark, tables_dir))


def earnings_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.earnings_rows(_payloads(spark, tables_dir))


def overview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.overview_rows(_payloads(spark, tables_dir))


def clean_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.report_cells(_payloads(spark, tables_dir))


def lagged_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    bal = fu.lagged_equity(pl.balance_sheet_rows(_payloads(spark, tables_dir)))
    return bal.select("symbol", "fiscal_date", F.col("totalShareholderEquity").alias("equity"), "lagged_equity")


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payloads(spark, tables_dir)
    return fu.statements_join(fu.lagged_equity(pl.balance_sheet_rows(p)), pl.cash_flow_rows(p),
                              pl.income_statement_rows(p))


def statements_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir).select("symbol", "fiscal_date", "totalLiabilities", "totalShareholderEquity",
                                             "netIncome", "grossProfit", "totalRevenue")


def _ratio(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return fu.with_ratios(_joined(spark, tables_dir)).select("symbol", "fiscal_date", name)


def debt_to_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratio(spark, tables_dir, "debt_to_equity")


def return_on_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratio(spark, tables_dir, "return_on_equity")


def current_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratio(spark, tables_dir, "current_ratio")


def gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratio(spark, tables_dir, "gross_margin")


def quick_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratio(spark, tables_dir, "quick_ratio")


def overview_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payloads(spark, tables_dir)
    stmts = fu.statements_join(pl.balance_sheet_rows(p), pl.cash_flow_rows(p), pl.income_statement_rows(p))
    return fu.overview_join(stmts, pl.overview_rows(p)).select("symbol", "fiscal_date", "PERatio", "EPS", "cik")


def unscored_mart(payloads: DataFrame) -> DataFrame:
    """The fundamental mart before scoring, from raw payloads."""
    return fu.fundamental_mart(pl.balance_sheet_rows(payloads), pl.cash_flow_rows(payloads),
                               pl.income_statement_rows(payloads), pl.overview_rows(payloads))


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = unscored_mart(_payloads(spark, tables_dir)).select("symbol", "fiscal_date", *fu.RATIO_COLUMNS,
                                                              "pe_ratio", "eps")
    return fu.minmax_normalize(mart, [*fu.RATIO_COLUMNS, "pe_ratio", "eps"])


def fundamental_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = minmax_normalize(spark, tables_dir)
    return scaled.select("symbol", "fiscal_date", fu.fundamental_score(scaled))


def fundamental_score_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parses the newest usable payloads, builds ratios and the overview
    join, scores on min-max-scaled inputs and writes the fundamental mart
    (replacing the previous one).  Unusable payloads are written, with the
    reason, to a quarantine table beside it."""
    base = output or fresh_path(spark, "fundamental_mart")
    payloads = _payloads(spark, tables_dir)
    table_replace(pl.payload_problems(payloads), f"{base}_quarantine")
    # The unscored mart is written once so scaling and scoring read it back
    # instead of parsing the payloads twice (and a lost executor re-reads it).
    mart = table_replace(unscored_mart(payloads), f"{base}_unscored")
    return table_replace(fu.score_mart(mart), base)


def fundamental_mart(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The full serving table: every statement measure, ratio and overview
    field per symbol and fiscal year, with the score; replaces the previous one."""
    p = _payloads(spark, tables_dir)
    base = output or fresh_path(spark, "full_fundamental_mart")
    mart = table_replace(fu.full_mart(pl.balance_sheet_rows(p), pl.cash_flow_rows(p), pl.income_statement_rows(p),
                                      pl.overview_rows(p)), f"{base}_unscored")
    return table_replace(fu.score_mart(mart, {"pe_ratio": "PERatio", "eps": "EPS"}), base)


# --- SQL statements of what the jobs return (DuckDB) -------------------------

def _num(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('None', '-') THEN -1 ELSE TRY_CAST({expr} AS DOUBLE) END"


def _reports_cte(name: str, kind: str, list_key: str, measures) -> str:
    cols = ",\n         ".join(f"{_num(f'json_extract_string(rep, {chr(39)}$.{m}{chr(39)})')} AS {m}" for m in measures)
    return f"""
{name}_p AS (
  SELECT symbol, fetched_at, payload_id, payload FROM statement_payloads
  WHERE kind = '{kind}' AND json_valid(payload) AND json_type(payload, '$.{list_key}') = 'ARRAY'),
{name}_b AS (SELECT symbol, arg_max(payload, (fetched_at, payload_id)) AS payload FROM {name}_p GROUP BY symbol),
{name}_r AS (SELECT symbol, unnest(from_json(json_extract(payload, '$.{list_key}'), '["json"]')) AS rep FROM {name}_b),
{name}_k AS (
  SELECT symbol, TRY_CAST(json_extract_string(rep, '$.fiscalDateEnding') AS DATE) AS fiscal_date, rep
  FROM {name}_r
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fiscal_date DESC NULLS LAST) <= 5),
{name} AS (
  SELECT symbol, fiscal_date,
         {cols}
  FROM {name}_k)"""


_STATEMENTS_CTE = ",".join([
    _reports_cte("bal", "BALANCE_SHEET", "annualReports", pl.BALANCE_SHEET_MEASURES),
    _reports_cte("cf", "CASH_FLOW", "annualReports", pl.CASH_FLOW_MEASURES),
    _reports_cte("inc", "INCOME_STATEMENT", "annualReports", pl.INCOME_STATEMENT_MEASURES),
]) + """,
j AS (
  SELECT b.*, coalesce(lag(b.totalShareholderEquity) OVER (PARTITION BY b.symbol ORDER BY b.fiscal_date),
                       CASE WHEN row_number() OVER (PARTITION BY b.symbol ORDER BY b.fiscal_date) = 1 THEN 0 END)
                AS lagged_equity,
         c.* EXCLUDE (symbol, fiscal_date), i.* EXCLUDE (symbol, fiscal_date)
  FROM bal b LEFT JOIN cf c USING (symbol, fiscal_date) LEFT JOIN inc i USING (symbol, fiscal_date))"""

BALANCE_SHEET_ROWS_SQL = "WITH" + _reports_cte("bal", "BALANCE_SHEET", "annualReports",
                                               pl.BALANCE_SHEET_MEASURES) + "\nSELECT * FROM bal"
CASH_FLOW_ROWS_SQL = "WITH" + _reports_cte("cf", "CASH_FLOW", "annualReports", pl.CASH_FLOW_MEASURES) + \
    "\nSELECT * FROM cf"
INCOME_STATEMENT_ROWS_SQL = "WITH" + _reports_cte("inc", "INCOME_STATEMENT", "annualReports",
                                                  pl.INCOME_STATEMENT_MEASURES) + "\nSELECT * FROM inc"
EARNINGS_ROWS_SQL = "WITH" + _reports_cte("e", "EARNINGS", "annualEarnings", ["reportedEPS"]) + \
    "\nSELECT symbol, fiscal_date, reportedEPS AS reported_eps FROM e"

LAGGED_EQUITY_SQL = "WITH" + _STATEMENTS_CTE + \
    "\nSELECT symbol, fiscal_date, totalShareholderEquity AS equity, lagged_equity FROM j"

STATEMENTS_JOIN_SQL = "WITH" + _STATEMENTS_CTE + """
SELECT symbol, fiscal_date, totalLiabilities, totalShareholderEquity, netIncome, grossProfit, totalRevenue FROM j"""

_RATIO_EXPRS = {
    "debt_to_equity": "totalLiabilities / nullif(totalShareholderEquity, 0)",
    "return_on_equity": "CASE WHEN lagged_equity > 0 THEN netIncome / nullif(0.5 * (totalShareholderEquity + "
                        "lagged_equity), 0) ELSE netIncome / nullif(totalShareholderEquity, 0) END",
    "current_ratio": "totalCurrentAssets / nullif(totalCurrentLiabilities, 0)",
    "gross_margin": "grossProfit / nullif(totalRevenue, 0)",
    "quick_ratio": "(totalCurrentAssets - inventory) / nullif(totalLiabilities, 0)",
}

DEBT_TO_EQUITY_SQL = "WITH" + _STATEMENTS_CTE + \
    f"\nSELECT symbol, fiscal_date, {_RATIO_EXPRS['debt_to_equity']} AS debt_to_equity FROM j"
RETURN_ON_EQUITY_SQL = "WITH" + _STATEMENTS_CTE + \
    f"\nSELECT symbol, fiscal_date, {_RATIO_EXPRS['return_on_equity']} AS return_on_equity FROM j"
CURRENT_RATIO_SQL = "WITH" + _STATEMENTS_CTE + \
    f"\nSELECT symbol, fiscal_date, {_RATIO_EXPRS['current_ratio']} AS current_ratio FROM j"
GROSS_MARGIN_SQL = "WITH" + _STATEMENTS_CTE + \
    f"\nSELECT symbol, fiscal_date, {_RATIO_EXPRS['gross_margin']} AS gross_margin FROM j"
QUICK_RATIO_SQL = "WITH" + _STATEMENTS_CTE + \
    f"\nSELECT symbol, fiscal_date, {_RATIO_EXPRS['quick_ratio']} AS quick_ratio FROM j"

_OVERVIEW_CTE = """
ov_p AS (
  SELECT symbol, fetched_at, payload_id, payload FROM statement_payloads
  WHERE kind = 'OVERVIEW' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract(payload, '$.Symbol') IS NOT NULL),
ov_b AS (SELECT symbol, arg_max(payload, (fetched_at, payload_id)) AS payload FROM ov_p GROUP BY symbol),
ov AS (
  SELECT symbol, json_extract_string(payload, '$.Description') AS description,
         CASE WHEN json_extract_string(payload, '$.CIK') IN ('None', '-') THEN -1
              ELSE TRY_CAST(json_extract_string(payload, '$.CIK') AS BIGINT) END AS cik,
         """ + ",\n         ".join(f"{_num(f'json_extract_string(payload, {chr(39)}$.{m}{chr(39)})')} AS {m}"
                                  for m in pl.OVERVIEW_MEASURES) + """
  FROM ov_b)"""

OVERVIEW_ROWS_SQL = "WITH" + _OVERVIEW_CTE + "\nSELECT * FROM ov"

OVERVIEW_JOIN_SQL = "WITH" + _STATEMENTS_CTE + "," + _OVERVIEW_CTE + """
SELECT j.symbol, j.fiscal_date, ov.PERatio, ov.EPS, ov.cik FROM j LEFT JOIN ov USING (symbol)"""

_MART_CTE = "WITH" + _STATEMENTS_CTE + "," + _OVERVIEW_CTE + """,
m AS (
  SELECT j.symbol, j.fiscal_date, """ + ", ".join(f"{e} AS {k}" for k, e in _RATIO_EXPRS.items()) + """,
         ov.PERatio AS pe_ratio, ov.EPS AS eps
  FROM j LEFT JOIN ov USING (symbol)),
s AS (
  SELECT symbol, fiscal_date, """ + ", ".join(
    f"(m.{c} - min(m.{c}) OVER ()) / nullif(max(m.{c}) OVER () - min(m.{c}) OVER (), 0) AS {c}"
    for c in [*fu.RATIO_COLUMNS, "pe_ratio", "eps"]) + """
  FROM m)"""

MINMAX_NORMALIZE_SQL = _MART_CTE + "\nSELECT * FROM s"

FUNDAMENTAL_SCORE_SQL = _MART_CTE + """
SELECT symbol, fiscal_date,
       100 * (0.20 * (1 - pe_ratio) + 0.15 * (1 - debt_to_equity) + 0.15 * return_on_equity
              + 0.10 * current_ratio + 0.15 * gross_margin + 0.10 * quick_ratio + 0.15 * eps) AS fundamental_score
FROM s"""

# The fundamental mart as the job writes it: statement measures, ratios,
# overview figures and the score on min-max-scaled inputs.
FUNDAMENTAL_SCORE_JOB_SQL = _MART_CTE + """
SELECT j.symbol, j.fiscal_date, j.totalLiabilities AS total_liabilities,
       j.totalShareholderEquity AS total_shareholder_equity, j.totalCurrentAssets AS total_current_assets,
       j.totalCurrentLiabilities AS total_current_liabilities, j.inventory, j.netIncome AS net_income,
       j.grossProfit AS gross_profit, j.totalRevenue AS total_revenue,
       m.debt_to_equity, m.return_on_equity, m.current_ratio, m.gross_margin, m.quick_ratio, m.pe_ratio, m.eps,
       100 * (0.20 * (1 - s.pe_ratio) + 0.15 * (1 - s.debt_to_equity) + 0.15 * s.return_on_equity
              + 0.10 * s.current_ratio + 0.15 * s.gross_margin + 0.10 * s.quick_ratio + 0.15 * s.eps)
         AS fundamental_score
FROM j JOIN m USING (symbol, fiscal_date) JOIN s USING (symbol, fiscal_date)"""

# The full serving table.
FUNDAMENTAL_MART_SQL = _MART_CTE + f"""
SELECT j.* EXCLUDE (lagged_equity), {", ".join(f"m.{c}" for c in _RATIO_EXPRS)}, ov.* EXCLUDE (symbol, EBITDA),
       100 * (0.20 * (1 - s.pe_ratio) + 0.15 * (1 - s.debt_to_equity) + 0.15 * s.return_on_equity
              + 0.10 * s.current_ratio + 0.15 * s.gross_margin + 0.10 * s.quick_ratio + 0.15 * s.eps)
         AS fundamental_score
FROM j JOIN m ON m.symbol = j.symbol AND m.fiscal_date = j.fiscal_date
JOIN s ON s.symbol = j.symbol AND s.fiscal_date = j.fiscal_date LEFT JOIN ov ON ov.symbol = j.symbol"""

# Every cell of every annual report in the parseable payloads, the report
# index counting from 0: 'None' and '-' become -1, other text its number.
CLEAN_SENTINELS_SQL = """
WITH p AS (SELECT payload_id, payload::JSON AS doc FROM statement_payloads WHERE json_valid(payload)),
r AS (
  SELECT payload_id, doc -> 'annualReports' AS reps,
         unnest(range(CAST(json_array_length(doc -> 'annualReports') AS BIGINT))) AS report_index
  FROM p WHERE json_type(doc -> 'annualReports') = 'ARRAY'),
c AS (
  SELECT payload_id, report_index, reps -> CAST(report_index AS INTEGER) AS rep,
         unnest(json_keys(reps -> CAST(report_index AS INTEGER))) AS field
  FROM r),
t AS (SELECT payload_id, report_index, field, json_extract_string(rep, '$."' || field || '"') AS text FROM c)
SELECT payload_id, CAST(report_index AS INTEGER) AS report_index, field,
       CASE WHEN text IN ('None', '-') THEN -1.0 ELSE TRY_CAST(text AS DOUBLE) END AS value
FROM t"""
