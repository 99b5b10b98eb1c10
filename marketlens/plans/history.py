"""Close-price history: backfill, daily merge, watchlist closes and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history as hist
from marketlens.plans import screen
from marketlens.plans.sql import CLEAN_BARS_CTE
from marketlens.session import fresh_path
from marketlens.sources import bars as bar_src
from marketlens.sources.history_store import HistoryStore, new_load
from marketlens.sources.sinks import csv_export as write_csv
from marketlens.sources.sinks import table_replace as replace_table
from marketlens.sources.tables import Tables

HIGH_WATER_MARK_SQL = "WITH" + CLEAN_BARS_CTE + "\nSELECT max(date) AS max_date FROM clean"

CLOSE_HISTORY_BACKFILL_SQL = "WITH" + CLEAN_BARS_CTE + \
    "\nSELECT date, symbol, close FROM clean WHERE date >= DATE '2018-01-01'"

WATCHLIST_CLOSES_SQL = "WITH" + CLEAN_BARS_CTE + ", w AS (" + screen.VOLUME_SCREEN_JOB_SQL + """)
SELECT c.symbol, c.date, c.close FROM clean c JOIN w ON w.symbol = c.symbol
"""

WATCHLIST_CLOSES_EXPORT_SQL = "WITH h AS (" + CLOSE_HISTORY_BACKFILL_SQL + "), w AS (" + \
    screen.VOLUME_SCREEN_JOB_SQL + """)
SELECT h.symbol, h.date, h.close FROM h JOIN w ON w.symbol = h.symbol
"""

# What the news-text export reads back: the projected rows unchanged.
CSV_EXPORT_SQL = "SELECT article_id, query_symbol, title, summary FROM news_articles\n"

_DELTA_CTE = """
d AS (
  SELECT batch_id, date, upper(trim(ticker)) AS symbol,
         TRY_CAST(replace(trim(close), ',', '') AS DOUBLE) AS close, landed_at
  FROM close_deltas),
dk AS (
  SELECT symbol, date, arg_max(close, (landed_at, batch_id)) AS close
  FROM d WHERE close IS NOT NULL GROUP BY symbol, date)"""

CLOSE_HISTORY_MERGE_SQL = "WITH" + CLEAN_BARS_CTE + "," + _DELTA_CTE + """,
t AS (SELECT date, symbol, close FROM clean WHERE date >= DATE '2018-01-01')
SELECT date, symbol, close FROM t
UNION ALL
SELECT date, symbol, close FROM dk WHERE date > (SELECT max(date) FROM t)"""

INCREMENTAL_MERGE_SQL = "WITH" + CLEAN_BARS_CTE + "," + _DELTA_CTE.replace(
    "FROM close_deltas)", "FROM close_deltas WHERE batch_id = (SELECT min(batch_id) FROM close_deltas))") + """,
t AS (SELECT date, symbol, close FROM clean)
SELECT date, symbol, close FROM t
UNION ALL
SELECT date, symbol, close FROM dk WHERE date > (SELECT max(date) FROM t)"""


CLOSE_MERGE_AUDIT_SQL = "WITH" + CLEAN_BARS_CTE + """,
d AS (
  SELECT batch_id, date, upper(trim(ticker)) AS symbol, landed_at,
         TRY_CAST(replace(trim(close), ',', '') AS DOUBLE) IS NOT NULL AS valid,
         coalesce(date <= (SELECT max(date) FROM clean WHERE date >= DATE '2018-01-01'), false) AS late
  FROM close_deltas),
used AS (
  SELECT b AS batch_id, count(*) AS n FROM (
    SELECT arg_max(batch_id, (landed_at, batch_id)) AS b FROM d
    WHERE valid AND NOT late AND date IS NOT NULL GROUP BY symbol, date) GROUP BY b)
SELECT d.batch_id, count(*) AS landed_rows, count(*) FILTER (NOT valid) AS rejected_rows,
       count(*) FILTER (valid AND late) AS late_rows,
       count(*) FILTER (valid AND NOT late) - coalesce(any_value(n), 0) AS repeated_rows,
       coalesce(any_value(n), 0) AS inserted_rows
FROM d LEFT JOIN used USING (batch_id) GROUP BY d.batch_id"""


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_src.clean_bars(Tables(spark, tables_dir).daily_bars)


def backfill(spark: SparkSession, bars: DataFrame, path: str, start: str = "2018-01-01",
             universe: DataFrame | None = None) -> DataFrame:
    """Replace the history at ``path`` with the clean closes since ``start``
    (of ``universe`` symbols when given)."""
    rows = bar_src.price_scan(bars, universe, start, "9999-12-31")
    return HistoryStore(spark, path).replace(bar_src.close_history(rows))


def merge_deltas(spark: SparkSession, path: str, deltas: DataFrame, late: str = "drop",
                 rejects_path: str | None = None) -> DataFrame:
    """Insert-only merge of landed close rows into the history at ``path``.

    Every merge appends a load of its own and rewrites none.  The mark covers
    all earlier loads, so merging the same rows again, in any order, inserts
    nothing.  Rows whose close doesn't parse are kept below ``rejects_path``
    as landed, and counted per file (see ``write_rejects``).
    """
    store = HistoryStore(spark, path)
    load = new_load()
    if rejects_path is not None:
        hist.write_rejects(deltas, rejects_path, load)
    inserts = hist.merge_rows(store.read(), hist.latest_per_key(hist.parse_close_deltas(deltas)), late, store.mark())
    store.write_load(inserts if late == "drop" else store.stage(inserts, load), load)
    return store.read()


def close_history_backfill(spark: SparkSession, tables_dir: str, start: str = "2018-01-01",
                           output: str | None = None) -> DataFrame:
    """Close history since ``start`` written partitioned by year, replacing
    the previous history; returns the stored rows."""
    return backfill(spark, _bars(spark, tables_dir), output or fresh_path(spark, "close_history"), start)


def close_history_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Backfill, then merge every landed close file at once."""
    path = output or fresh_path(spark, "close_history_merged")
    backfill(spark, _bars(spark, tables_dir), path)
    return merge_deltas(spark, path, Tables(spark, tables_dir).close_deltas,
                        rejects_path=f"{path}_rejected")


def close_merge_audit(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """The fate of every landed close row, counted per file; rejected rows
    are written with their original text."""
    t = Tables(spark, tables_dir)
    landed = t.close_deltas
    hist.rejected_rows(landed).write.mode("overwrite").parquet(rejects or fresh_path(spark, "close_rejects"))
    target = t.daily_bars.where(F.col("date") >= F.lit("2018-01-01").cast("date"))
    return hist.merge_audit(target, landed)


def incremental_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The stored close history after merging the earliest landed batch into it."""
    deltas = Tables(spark, tables_dir).close_deltas
    earliest = deltas.where(F.col("batch_id") == deltas.agg(F.min("batch_id")).scalar())
    path = output or fresh_path(spark, "close_history_incremental")
    HistoryStore(spark, path).replace(bar_src.close_history(_bars(spark, tables_dir)))
    return merge_deltas(spark, path, earliest)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date of the history; repeated loads of a bar don't change it."""
    return hist.high_water_mark(Tables(spark, tables_dir).daily_bars)


def watchlist_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close history rows of the watchlist symbols."""
    watch = screen.volume_screen_job(spark, tables_dir)
    bars = bar_src.clean_bars(bar_src.restrict_to(Tables(spark, tables_dir).daily_bars, watch))
    return bars.select("symbol", "date", "close")


def watchlist_closes_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Close history of the watchlist since 2018 written as a headed CSV folder
    (replacing the last export), returned as read back from the CSV.  Other
    symbols' bars are dropped before any shuffle."""
    rows = watchlist_closes(spark, tables_dir).where(F.col("date") >= F.lit("2018-01-01").cast("date"))
    csv_path = f"{output or fresh_path(spark, 'watchlist_closes')}_csv"
    write_csv(rows, csv_path)
    return spark.read.schema("symbol string, date date, close double").option("header", True).csv(csv_path)


def csv_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """News article text written as headed CSV and read back."""
    rows = Tables(spark, tables_dir).news_articles.select("article_id", "query_symbol", "title", "summary")
    path = output or fresh_path(spark, "csv_export")
    write_csv(rows, path)
    return (spark.read.schema("article_id bigint, query_symbol string, title string, summary string")
            .option("header", True).option("multiLine", True).option("escape", '"').csv(path))


def table_replace(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean closes written over a named table; returns the table read back."""
    rows = bar_src.close_history(_bars(spark, tables_dir))
    return replace_table(rows, output or fresh_path(spark, "closes_table"))
