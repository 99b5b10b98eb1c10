"""Intraday jobs over the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import intraday as intra
from marketlens.sources.tables import Tables

VWAP_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, price, size FROM trade_ticks),
b AS (
  SELECT symbol, to_timestamp(floor(epoch_us(ts) / 900000000) * 900) AS bucket_start,
         max(price) AS high, min(price) AS low, arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume
  FROM t GROUP BY ALL)
SELECT symbol, bucket_start, CAST(volume AS BIGINT) AS volume,
       sum((high + low + close) / 3 * volume) OVER w / sum(volume) OVER w AS vwap
FROM b
WINDOW w AS (PARTITION BY symbol, CAST(bucket_start AS DATE) ORDER BY bucket_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TRADE_BARS_SQL = """
SELECT symbol, to_timestamp(floor(epoch_us(ts) / 900000000) * 900) AS bucket_start,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume
FROM (SELECT DISTINCT trade_id, symbol, ts, price, size FROM trade_ticks) GROUP BY ALL"""


def trade_bars(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """High, low, close and volume of every symbol's 15-minute buckets."""
    return intra.trade_bars(intra.unique_trades(Tables(spark, tables_dir).trade_ticks), minutes)


def vwap(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Daily running VWAP over 15-minute bars of every traded symbol."""
    return intra.vwap(Tables(spark, tables_dir).trade_ticks, minutes)
