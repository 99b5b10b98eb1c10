"""Universe, price scans and the daily volume screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import screen as ops
from marketlens.plans.sql import CLEAN_BARS_CTE, NEWEST_PAGE_CTE, UNIVERSE_CTE, screen_page_cte
from marketlens.session import fresh_path
from marketlens.sources import bars as bar_src
from marketlens.sources import html as html_src
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables

DEFAULT_AS_OF = "2026-11-30"

VOLUME_SURGE_SQL = "WITH" + CLEAN_BARS_CTE + """,
v AS (SELECT symbol, volume, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM clean WHERE volume IS NOT NULL AND date <= DATE '2026-11-30'),
l5 AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM v WHERE rn <= 5)
SELECT symbol,
       max(CASE WHEN rn = 1 THEN volume END)
         - sum(CASE WHEN n - rn + 1 BETWEEN 2 AND 4 THEN volume END)
           / count(CASE WHEN n - rn + 1 BETWEEN 2 AND 4 THEN 1 END) AS surge
FROM l5 GROUP BY symbol HAVING max(n) >= 2
"""

TOP_VOLUME_SURGE_SQL = "WITH s AS (" + VOLUME_SURGE_SQL.replace("\n", "\n  ") + """)
SELECT DATE '2026-11-30' AS date, symbol, surge AS volume_increase,
       CAST(row_number() OVER (ORDER BY surge DESC, symbol) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
"""

UNIVERSE_FROM_HTML_SQL = "WITH" + UNIVERSE_CTE + "\nSELECT page_id, fetched_at, symbol FROM universe\n"

PRICE_SCAN_SQL = "WITH" + CLEAN_BARS_CTE + "," + UNIVERSE_CTE + "," + NEWEST_PAGE_CTE + """
SELECT symbol, date, open, high, low, close, volume, dividend_amount, split_coefficient, loaded_at
FROM clean
WHERE date >= DATE '2018-01-01' AND date < DATE '2026-12-01'
  AND symbol IN (SELECT symbol FROM universe WHERE page_id = (SELECT page_id FROM newest_page))
"""

VOLUME_SCREEN_JOB_SQL = "WITH" + UNIVERSE_CTE + "," + screen_page_cte("2026-11-30") + """,
s AS (""" + VOLUME_SURGE_SQL + """)
SELECT DATE '2026-11-30' AS date, symbol, surge AS volume_increase,
       CAST(row_number() OVER (ORDER BY surge DESC, symbol) AS INTEGER) AS rank
FROM s WHERE symbol IN (SELECT symbol FROM universe WHERE page_id = (SELECT page_id FROM screen_page))
QUALIFY rank <= 10
"""

WATCHLIST_SCAN_SQL = "SELECT symbol FROM (" + VOLUME_SCREEN_JOB_SQL + ") ORDER BY rank LIMIT 10\n"

CLOSE_HISTORY_SQL = "WITH" + CLEAN_BARS_CTE + "\nSELECT date, symbol, close FROM clean"

LATEST_ROWS_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, date, close FROM clean
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 10
"""

SYMBOL_SERIES_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT date, close, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS seq
FROM clean WHERE symbol = 'ZYNQA'
"""

BARS_VALIDATION_SQL = """
WITH k AS (
  SELECT symbol, date, arg_max(struct_pack(open, high, low, close, volume), loaded_at) AS b,
         CAST(count(DISTINCT loaded_at) AS INTEGER) AS n_versions
  FROM daily_bars GROUP BY symbol, date)
SELECT symbol, date,
       CASE WHEN b.open IS NULL OR b.high IS NULL OR b.low IS NULL THEN 'null_price'
            WHEN b.high < greatest(b.open, b.close) OR b.low > least(b.open, b.close) OR b.low <= 0
              THEN 'bad_range'
            WHEN b.volume IS NULL THEN 'null_volume' END AS reason,
       n_versions
FROM k
"""


def _bars(spark: SparkSession, tables_dir: str, until: str = "9999-12-31") -> DataFrame:
    """Clean bars dated ``until`` or before; the scan skips the others."""
    landed = Tables(spark, tables_dir).daily_bars.where(F.col("date") <= F.lit(until).cast("date"))
    return bar_src.clean_bars(landed)


def universe_from_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols of the first table of every crawled index page."""
    return html_src.universe_from_html(Tables(spark, tables_dir).index_pages)


def close_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_src.close_history(_bars(spark, tables_dir))


def latest_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return bar_src.latest_rows(_bars(spark, tables_dir), n).select("symbol", "date", "close")


def symbol_series(spark: SparkSession, tables_dir: str, symbol: str = "ZYNQA") -> DataFrame:
    return bar_src.symbol_series(_bars(spark, tables_dir), symbol)


def price_scan(spark: SparkSession, tables_dir: str, start: str = "2018-01-01", end: str = "2026-12-01") -> DataFrame:
    """Clean bars of the newest page's members in [start, end)."""
    t = Tables(spark, tables_dir)
    universe = html_src.latest_universe(t.index_pages)
    cols = ["symbol", "date", *bar_src.BAR_MEASURES, "loaded_at"]
    # The date range bounds the raw rows before de-duplication (equal, as it
    # keeps one row per date), so the scan skips bars outside it.
    in_range = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    landed = bar_src.restrict_to(t.daily_bars.where(in_range), universe)
    return bar_src.clean_bars(landed).select(*cols)


def volume_surge(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ops.volume_surge(_bars(spark, tables_dir, as_of), as_of)


def top_volume_surge(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return ops.top_volume_surge(ops.volume_surge(_bars(spark, tables_dir, as_of), as_of), as_of, k)


def volume_screen(landed: DataFrame, pages: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The watchlist plan: members of the newest page on or before ``as_of``,
    their volume surge, the top ``k``.  Landed bars of other symbols are
    dropped before the shuffle that cleans them."""
    universe = html_src.latest_universe(pages, as_of)
    members = bar_src.clean_bars(bar_src.restrict_to(landed, universe))
    return ops.top_volume_surge(ops.volume_surge(members, as_of), as_of, k)


def volume_screen_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 10,
                      output: str | None = None) -> DataFrame:
    """Daily screen, written as the watchlist table (replacing the last run)."""
    t = Tables(spark, tables_dir)
    # Bars after as_of cannot matter; bounding the raw rows by date first
    # (equal, as clean_bars keeps one row per date) lets the scan skip them.
    landed = t.daily_bars.where(F.col("date") <= F.lit(as_of).cast("date"))
    watch = volume_screen(landed, t.index_pages, as_of, k)
    return table_replace(watch, output or fresh_path(spark, "watchlist"))


def watchlist_scan(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Symbol column of the watchlist, at most ``n`` rows in rank order."""
    watch = volume_screen_job(spark, tables_dir)
    return watch.orderBy("rank").limit(n).select("symbol")


def bars_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Latest load of each bar flagged with a quarantine reason; valid and
    quarantined rows are written as two tables."""
    flagged = bar_src.validate_bars(Tables(spark, tables_dir).daily_bars)
    base = output or fresh_path(spark, "bars_validation")
    written = table_replace(flagged, f"{base}/flagged")
    table_replace(written.where(F.col("reason").isNull()).drop("reason"), f"{base}/valid")
    table_replace(written.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    return written.select("symbol", "date", "reason", "n_versions")
