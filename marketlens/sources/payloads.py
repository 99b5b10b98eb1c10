"""Fundamentals-service payloads: statements, earnings and company overviews.

Payloads are JSON text landed one row per fetch (``payload_id, symbol, kind,
fetched_at, payload``).  Parsing is ``from_json`` with a declared schema, so
it runs in the JVM; malformed text, rate-limit notes and empty objects are
recognised and skipped.  Per symbol and kind the newest usable fetch wins,
picked by one hash aggregation (``max_by`` on the fetch time) *after*
parsing, so only the parsed reports travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import sentinel_number

# Measures kept from each statement, in the order of the standard layouts.
BALANCE_SHEET_MEASURES = (
    "totalAssets", "totalCurrentAssets", "cashAndCashEquivalentsAtCarryingValue", "cashAndShortTermInvestments",
    "inventory", "currentNetReceivables", "totalNonCurrentAssets", "totalLiabilities", "totalCurrentLiabilities",
    "currentAccountsPayable", "currentDebt", "totalNonCurrentLiabilities", "retainedEarnings",
    "totalShareholderEquity",
)
CASH_FLOW_MEASURES = (
    "operatingCashflow", "capitalExpenditures", "changeInReceivables", "changeInInventory", "profitLoss",
    "cashflowFromInvestment", "cashflowFromFinancing", "netIncome",
)
INCOME_STATEMENT_MEASURES = ("grossProfit", "totalRevenue", "costOfRevenue", "ebit", "ebitda")
# Numeric fields of a company overview (all text in the payload).
OVERVIEW_MEASURES = (
    "MarketCapitalization", "EBITDA", "PERatio", "PEGRatio", "BookValue", "DividendYield", "TrailingPE",
    "ForwardPE", "PriceToBookRatio", "EVToRevenue", "EVToEBITDA", "EPS", "ProfitMargin",
)

STATEMENT_MEASURES = {
    "BALANCE_SHEET": BALANCE_SHEET_MEASURES,
    "CASH_FLOW": CASH_FLOW_MEASURES,
    "INCOME_STATEMENT": INCOME_STATEMENT_MEASURES,
}

CORRUPT = "_corrupt_record"


def _text_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def parse_payload(payload: Column, schema: T.StructType) -> Column:
    """``from_json`` that also records whether the text was malformed."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(payload, full, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def _newest(parsed: DataFrame, value: Column, usable: Column) -> DataFrame:
    """Per symbol, ``value`` of the newest fetch for which ``usable`` holds."""
    order = F.when(usable, F.struct("fetched_at", "payload_id"))
    return (parsed.groupBy("symbol")
            .agg(F.max_by(value, order).alias("v"), F.max(usable.cast("int")).alias("_any"))
            .where(F.col("_any") == 1)
            .select("symbol", "v"))


def newest_report_list(payloads: DataFrame, kind: str, list_key: str, fields) -> DataFrame:
    """(symbol, reports): the report list of each symbol's newest fetch of
    ``kind`` that parses as JSON and holds ``list_key``."""
    schema = T.StructType([T.StructField(list_key, T.ArrayType(_text_struct(["fiscalDateEnding", *fields])))])
    parsed = (payloads.where(F.col("kind") == kind)
              .select("symbol", "fetched_at", "payload_id", parse_payload(F.col("payload"), schema).alias("doc")))
    usable = F.col(f"doc.{CORRUPT}").isNull() & F.col(f"doc.{list_key}").isNotNull()
    return _newest(parsed, F.col(f"doc.{list_key}"), usable).withColumnRenamed("v", "reports")


def newest_reports(reports: DataFrame, n: int = 5) -> Column:
    """The ``n`` reports with the newest fiscal date (fewer if fewer), newest
    first, sorted inside the row: no shuffle, no window."""
    key = "fiscalDateEnding"
    by_date_desc = F.array_sort(
        F.col("reports"),
        lambda l, r: F.when(l[key].try_cast("date") > r[key].try_cast("date"), -1)
        .when(l[key].try_cast("date") < r[key].try_cast("date"), 1)
        .when(l[key].try_cast("date").isNull() & r[key].try_cast("date").isNotNull(), 1)
        .when(l[key].try_cast("date").isNotNull() & r[key].try_cast("date").isNull(), -1)
        .otherwise(0))
    return F.slice(by_date_desc, 1, n)


def statement_rows(payloads: DataFrame, kind: str, n: int = 5, fill: float | None = -1.0,
                   measures=None) -> DataFrame:
    """Up to ``n`` newest annual reports per symbol of one statement kind:
    symbol, fiscal_date and each measure as DOUBLE ('None' and '-' become
    ``fill``; absent keys and other unparsable text NULL)."""
    fields = tuple(measures or STATEMENT_MEASURES[kind])
    lists = newest_report_list(payloads, kind, "annualReports", fields)
    kept = lists.select("symbol", F.explode(newest_reports(lists, n)).alias("r"))
    return kept.select("symbol", F.col("r.fiscalDateEnding").try_cast("date").alias("fiscal_date"),
                       *[sentinel_number(F.col(f"r.{m}"), fill).alias(m) for m in fields])


def balance_sheet_rows(payloads: DataFrame, n: int = 5, fill: float | None = -1.0) -> DataFrame:
    return statement_rows(payloads, "BALANCE_SHEET", n, fill)


def cash_flow_rows(payloads: DataFrame, n: int = 5, fill: float | None = -1.0) -> DataFrame:
    return statement_rows(payloads, "CASH_FLOW", n, fill)


def income_statement_rows(payloads: DataFrame, n: int = 5, fill: float | None = -1.0) -> DataFrame:
    return statement_rows(payloads, "INCOME_STATEMENT", n, fill)


def earnings_rows(payloads: DataFrame, n: int = 5, fill: float | None = -1.0) -> DataFrame:
    """Up to ``n`` newest annual earnings per symbol: fiscal_date, reported_eps."""
    lists = newest_report_list(payloads, "EARNINGS", "annualEarnings", ["reportedEPS"])
    kept = lists.select("symbol", F.explode(newest_reports(lists, n)).alias("r"))
    return kept.select("symbol", F.col("r.fiscalDateEnding").try_cast("date").alias("fiscal_date"),
                       sentinel_number(F.col("r.reportedEPS"), fill).alias("reported_eps"))


def overview_rows(payloads: DataFrame, fill: float | None = -1.0) -> DataFrame:
    """One company-overview row per symbol from its newest OVERVIEW fetch
    that parses as a JSON object with a ``Symbol`` key."""
    schema = _text_struct(["Symbol", "Description", "CIK", *OVERVIEW_MEASURES])
    parsed = (payloads.where(F.col("kind") == "OVERVIEW")
              .select("symbol", "fetched_at", "payload_id", parse_payload(F.col("payload"), schema).alias("doc")))
    usable = F.col(f"doc.{CORRUPT}").isNull() & F.col("doc.Symbol").isNotNull()
    best = _newest(parsed, F.col("doc"), usable)
    return best.select("symbol", F.col("v.Description").alias("description"),
                       sentinel_number(F.col("v.CIK"), fill, to="bigint").alias("cik"),
                       *[sentinel_number(F.col(f"v.{m}"), fill).alias(m) for m in OVERVIEW_MEASURES])


def report_cells(payloads: DataFrame, fill: float | None = -1.0) -> DataFrame:
    """Every (payload_id, report_index, field, value) of the annual reports
    of all parseable statement payloads; report_index counts from 0 in
    payload order; value is the text through the missing-marker rule."""
    schema = T.StructType([T.StructField("annualReports", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])
    parsed = payloads.select("payload_id", parse_payload(F.col("payload"), schema).alias("doc"))
    ok = parsed.where(F.col(f"doc.{CORRUPT}").isNull() & F.col("doc.annualReports").isNotNull())
    reports = ok.select("payload_id", F.posexplode("doc.annualReports").alias("report_index", "r"))
    cells = reports.select("payload_id", F.col("report_index").cast("int"), F.explode("r").alias("field", "text"))
    return cells.select("payload_id", "report_index", "field", sentinel_number(F.col("text"), fill).alias("value"))


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Payloads a statement or overview job cannot use, with the reason:
    'invalid_json', 'note' (a rate-limit message), 'empty' or 'no_reports'."""
    schema = T.StructType([T.StructField("annualReports", T.ArrayType(T.StringType())),
                           T.StructField("annualEarnings", T.ArrayType(T.StringType())),
                           T.StructField("Symbol", T.StringType()),
                           T.StructField("Note", T.StringType())])
    doc = parse_payload(F.col("payload"), schema)
    parsed = payloads.select("payload_id", "symbol", "kind", "fetched_at", "payload", doc.alias("d"))
    has_content = (F.col("d.annualReports").isNotNull() | F.col("d.annualEarnings").isNotNull()
                   | F.col("d.Symbol").isNotNull())
    reason = (F.when(F.col(f"d.{CORRUPT}").isNotNull(), "invalid_json")
              .when(F.col("d.Note").isNotNull(), "note")
              .when(~has_content & (F.length(F.regexp_replace("payload", r"\s", "")) <= 2), "empty")
              .when(~has_content, "no_reports"))
    return parsed.select("payload_id", "symbol", "kind", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull())
