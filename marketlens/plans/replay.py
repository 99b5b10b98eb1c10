"""The daily volume screen replayed over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import replay
from marketlens.plans import technical
from marketlens.plans.sql import UNIVERSE_CTE
from marketlens.session import fresh_path
from marketlens.sources import bars as bar_src
from marketlens.sources import html as html_src
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables

# Every run date sees the newest version loaded by its end of every bar dated by then.
SCREEN_REPLAY_SQL = "WITH" + UNIVERSE_CTE + """,
runs AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS run_date FROM daily_bars),
page_of AS (
  SELECT run_date, page_id FROM runs, index_pages
  QUALIFY row_number() OVER (
    PARTITION BY run_date
    ORDER BY (CAST(fetched_at AS DATE) <= run_date) DESC,
             CASE WHEN CAST(fetched_at AS DATE) <= run_date THEN -epoch_us(fetched_at) ELSE epoch_us(fetched_at) END,
             page_id DESC) = 1),
known AS (
  SELECT run_date, symbol, date, volume FROM runs, daily_bars
  WHERE date <= run_date AND CAST(loaded_at AS DATE) <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date, symbol, date ORDER BY loaded_at DESC) = 1),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, symbol ORDER BY date DESC) AS rn
  FROM known WHERE volume IS NOT NULL QUALIFY rn <= 5),
placed AS (SELECT *, count(*) OVER (PARTITION BY run_date, symbol) - rn + 1 AS place FROM newest),
surges AS (
  SELECT run_date, symbol, max(volume) FILTER (rn = 1) - avg(volume) FILTER (place BETWEEN 2 AND 4) AS volume_increase
  FROM placed GROUP BY run_date, symbol HAVING count(*) >= 2),
picks AS (
  SELECT s.run_date, s.symbol, volume_increase,
         CAST(row_number() OVER (PARTITION BY s.run_date ORDER BY volume_increase DESC, s.symbol) AS INTEGER) AS rank
  FROM surges s JOIN page_of p ON p.run_date = s.run_date JOIN universe u ON u.page_id = p.page_id AND u.symbol = s.symbol
  QUALIFY rank <= 10),
priced AS (
  SELECT symbol, date, lead(adjusted_close, 3) OVER (PARTITION BY symbol ORDER BY date) / adjusted_close - 1 AS forward_return
  FROM (""" + technical.ADJUSTED_CLOSE_SQL + """))
SELECT run_date, picks.symbol, rank, volume_increase, priced.date AS entry_date, forward_return
FROM picks ASOF LEFT JOIN priced ON priced.symbol = picks.symbol AND priced.date >= picks.run_date
"""


def screen_replay_job(spark: SparkSession, tables_dir: str, k: int = 10, sessions: int = 3,
                      output: str | None = None) -> DataFrame:
    """The watchlist of every day on which bars were loaded, as it was then,
    with the return of each pick over the next ``sessions`` bars."""
    t = Tables(spark, tables_dir)
    members = table_replace(html_src.universe_from_html(t.index_pages), fresh_path(spark, "members"))
    landed = t.daily_bars.select("symbol", "date", "volume", "loaded_at")
    picks = table_replace(replay.replayed_screens(landed, members, k), fresh_path(spark, "replayed_screens"))
    bars = bar_src.clean_bars(t.daily_bars).select("symbol", "date", "close", "dividend_amount", "split_coefficient")
    return table_replace(replay.with_forward_return(picks, bars, sessions), output or fresh_path(spark, "screen_replay"))
