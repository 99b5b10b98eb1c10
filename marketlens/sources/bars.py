"""Daily bars as landed by the vendor: deduplication, validation, scans.

Landed bars hold exact re-deliveries and restated versions of a session
(a later ``loaded_at`` with corrected figures).  The latest load is the truth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_MEASURES = ("open", "high", "low", "close", "volume", "dividend_amount", "split_coefficient")


def by_symbol(order: str = "date", descending: bool = False) -> Window:
    """The per-symbol time window every series operator uses."""
    key = F.col(order).desc() if descending else F.col(order)
    return Window.partitionBy("symbol").orderBy(key)


def clean_bars(daily_bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the row with the latest ``loaded_at``.

    Implemented as a window partitioned by symbol and sorted by
    (date, loaded_at desc): the first row of each date wins.  The result is
    hash-partitioned by symbol and sorted by (symbol, date), which is exactly
    what the downstream per-symbol windows and grouped maps require, so they
    add no further shuffle.  A symbol holds one row per session, so a
    partition holds at most a few thousand rows per symbol and year range.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("date"), F.col("loaded_at").desc())
    prev = F.lag("date").over(w)
    return (daily_bars
            .withColumn("_prev_date", prev)
            .where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date")))
            .drop("_prev_date"))


def close_history(bars: DataFrame) -> DataFrame:
    """Projection of clean bars to (date, symbol, close)."""
    return bars.select("date", "symbol", "close")


def restrict_to(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of the listed symbols.  Landed rows can be restricted before they
    are cleaned, which spares the other symbols' rows the shuffle."""
    return bars.join(symbols.select("symbol"), "symbol", "left_semi")


def price_scan(bars: DataFrame, universe: DataFrame | None = None,
               start: str | dt.date = "2018-01-01", end: str | dt.date = "2026-12-01") -> DataFrame:
    """Clean bars of listed symbols with ``start <= date < end``.  The date
    filter reaches the Parquet scan; the universe is one page's members."""
    rows = bars.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    if universe is not None:
        rows = restrict_to(rows, universe)
    return rows


def symbol_series(bars: DataFrame, symbol: str = "ZYNQA") -> DataFrame:
    """One symbol's clean closes in date order with a 1-based sequence."""
    one = bars.where(F.col("symbol") == symbol)
    return (one.withColumn("seq", F.row_number().over(by_symbol()).cast("int"))
            .select("date", "close", "seq")
            .orderBy("date"))


def latest_rows(bars: DataFrame, n: int = 10) -> DataFrame:
    """Rows of each symbol's ``n`` newest dates (a per-group top-k: Spark
    plans it as a window group limit, so no full sort of the history)."""
    rn = F.row_number().over(by_symbol(descending=True))
    return bars.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def validate_bars(daily_bars: DataFrame) -> DataFrame:
    """Flags each (symbol, date) of the latest load with a quarantine reason.

    reason: 'null_price' if open, high or low is NULL; else 'bad_range' if
    high < max(open, close), low > min(open, close) or low <= 0; else
    'null_volume'; NULL for a valid bar.  ``n_versions`` counts distinct loads.
    One hash aggregation per key (partial aggregation before the shuffle).
    """
    latest = (daily_bars
              .groupBy("symbol", "date")
              .agg(F.max_by(F.struct(*BAR_MEASURES, "loaded_at"), F.col("loaded_at")).alias("b"),
                   F.count_distinct("loaded_at").cast("int").alias("n_versions")))

    def b(c: str):
        return F.col(f"b.{c}")

    reason = (F.when(b("open").isNull() | b("high").isNull() | b("low").isNull(), "null_price")
              .when((b("high") < F.greatest(b("open"), b("close"))) | (b("low") > F.least(b("open"), b("close")))
                    | (b("low") <= 0), "bad_range")
              .when(b("volume").isNull(), "null_volume"))
    return latest.select("symbol", "date", *[b(c).alias(c) for c in BAR_MEASURES], b("loaded_at").alias("loaded_at"),
                         reason.alias("reason"), "n_versions")
