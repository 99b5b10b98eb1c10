"""Date-keyed time-series payloads of a market-data service.

A payload holds one object keyed by a series name (``"Technical Analysis:
SMA"``, ``"Time Series (Daily)"``), mapping each date to an object of text
fields.  ``from_json`` reads it as nested maps in the JVM; exploding the date
map gives one row per (symbol, date) with no shuffle.  Field text that does
not parse as a number gives NULL; a payload without the series key (an error
note, a rate-limit message) gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_SCHEMA = "map<string, map<string, map<string, string>>>"

# Field names of the daily series and the bar columns they become.
DAILY_FIELDS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. volume": "volume",
    "6. dividend amount": "dividend_amount",
    "7. split coefficient": "split_coefficient",
}
DAILY_SERIES_KEY = "Time Series (Daily)"


def series_rows(payloads: DataFrame, series_key: str, fields: dict[str, str]) -> DataFrame:
    """(date, symbol, one DOUBLE column per field) from ``payloads`` with
    columns ``symbol`` and ``payload``."""
    series = F.try_element_at(F.from_json(F.col("payload"), SERIES_SCHEMA), F.lit(series_key))
    points = payloads.select("symbol", F.explode(series).alias("_date", "_fields"))
    return points.select(
        F.col("_date").try_cast("date").alias("date"), "symbol",
        *[F.try_element_at(F.col("_fields"), F.lit(k)).try_cast("double").alias(v) for k, v in fields.items()])


def indicator_json_rows(payloads: DataFrame, name: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Rows of a ``Technical Analysis: <name>`` payload; by default its field
    ``name`` becomes the column ``value``."""
    return series_rows(payloads, f"Technical Analysis: {name}", fields or {name: "value"})


def daily_bars_json_rows(payloads: DataFrame) -> DataFrame:
    """Typed daily bars from ``Time Series (Daily)`` payloads."""
    return series_rows(payloads, DAILY_SERIES_KEY, DAILY_FIELDS)
