"""Jobs that test the technical score and the price forecast on past prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import backtest
from marketlens.operators.forecast import DAILY_MODEL, ForecastConfig
from marketlens.plans import history, technical
from marketlens.session import fresh_path
from marketlens.sources import bars as bar_src
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables

# Each bar's score as its symbol's newest, and the return three bars later.
TECHNICAL_SCORE_BACKTEST_SQL = technical.RUNNING_SCORE_CTE + f""",
a AS ({technical.ADJUSTED_CLOSE_SQL}),
f AS (SELECT symbol, date, lead(adjusted_close, 3) OVER (PARTITION BY symbol ORDER BY date)
                           / nullif(adjusted_close, 0) - 1 AS forward_return FROM a)
SELECT CAST(10 * floor(round(technical_score, 4) / 10) AS INTEGER) AS score_band, count(*) AS sessions,
       avg(forward_return) AS mean_return, stddev_samp(forward_return) AS stddev_return
FROM total JOIN f USING (symbol, date)
WHERE technical_score IS NOT NULL AND forward_return IS NOT NULL
GROUP BY score_band
"""


def technical_score_backtest_job(spark: SparkSession, tables_dir: str, sessions: int = 3,
                                 output: str | None = None) -> DataFrame:
    """Mean return after each band of the technical score, over all symbols and sessions."""
    bars = bar_src.clean_bars(Tables(spark, tables_dir).daily_bars)
    return table_replace(backtest.score_returns(bars, sessions), output or fresh_path(spark, "score_backtest"))


def forecast_backtest_job(spark: SparkSession, tables_dir: str, cfg: ForecastConfig = DAILY_MODEL,
                          output: str | None = None) -> DataFrame:
    """The watchlist's price forecast on held-out closes, beside repeating the last known close."""
    closes = history.watchlist_closes_export(spark, tables_dir)
    return table_replace(backtest.forecast_errors(closes, cfg), output or fresh_path(spark, "forecast_backtest"))
