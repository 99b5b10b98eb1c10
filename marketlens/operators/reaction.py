"""How prices moved after news."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import sentiment_label
from marketlens.operators.asof import latest_event
from marketlens.operators.sentiment import latest_feed_rows


def price_reactions(articles: DataFrame, ticks: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per (``query_symbol``, ``article_id``): its latest score and
    label, the symbol's last price before it and the first one ``minutes``
    after it, on a later day if need be, and the change between them.

    Trades count at their own time, however late they arrived.  Where either
    price is missing, all three are NULL.  The trades of a busy symbol are
    divided by day, and only one row per day carries prices over.
    """
    published = F.unix_micros("time_published")
    rows = (latest_feed_rows(articles, ("time_published", "overall_sentiment_score"))
            .withColumnRenamed("query_symbol", "symbol").withColumn("at", published - 1))
    ts = F.unix_micros("ts")
    before = latest_event(rows, ticks.select("symbol", ts.alias("at"), "trade_id", "price"), "symbol", "at")
    # Going backwards in time, the first trade after a moment is the last one before it.
    asked = before.withColumn("at", -published - minutes * 60_000_000).withColumnRenamed("event", "_before")
    after = latest_event(asked, ticks.select("symbol", (-ts).alias("at"), (-F.col("trade_id")).alias("trade_id"), "price"),
                         "symbol", "at")
    both = F.col("_before").isNotNull() & F.col("event").isNotNull()
    low, high = F.col("_before.price"), F.col("event.price")
    return after.select(
        "symbol", "article_id", "time_published", F.col("overall_sentiment_score").alias("sentiment_score"),
        sentiment_label("overall_sentiment_score").alias("sentiment_label"), F.when(both, low).alias("price_before"),
        F.when(both, high).alias("price_after"), F.when(both, F.try_divide(high, low) - 1).alias("reaction"))
