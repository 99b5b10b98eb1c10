"""Central tickers: those named in the news together with other central ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_path
from marketlens.sources.sinks import table_replace

DAMPING = 0.85
HOPS = 6


def named_tickers(articles: DataFrame) -> DataFrame:
    """One row per article and ticker that any of the article's rows names."""
    return (articles.select("article_id", F.explode("ticker_sentiment.ticker").alias("ticker"))
            .where("ticker IS NOT NULL").distinct())


def shared_articles(named: DataFrame) -> DataFrame:
    """``ticker``, ``partner`` and ``together``, the number of articles naming
    both.  Pairs are made within an article, which names a handful of tickers."""
    partners = named.withColumnRenamed("ticker", "partner")
    return (named.join(partners, "article_id").where("ticker != partner")
            .groupBy("ticker", "partner").agg(F.count("*").alias("together")))


def central_tickers(spark: SparkSession, articles: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Number of articles and partners, and centrality of every ticker.

    A ticker hands on ``DAMPING`` of its centrality to its partners, by the
    articles shared with each; the rest, and what tickers without partners
    have to hand on, goes to all alike.  Centralities add up to 1 and are
    right to the relative ``tolerance``.

    Each round takes ``HOPS`` steps and is written to the shared folder.  A
    step leaves at most ``DAMPING`` of the total error, so the last step's
    change bounds what is left; the rounds end once that is small even for the
    least central ticker.
    """
    named = table_replace(named_tickers(articles), fresh_path(spark, "named_tickers"))
    pairs = table_replace(shared_articles(named), fresh_path(spark, "shared_articles"))
    totals = pairs.groupBy("ticker").agg(F.sum("together").alias("total"), F.count("*").alias("partners"))
    tickers = table_replace(named.groupBy("ticker").agg(F.count("*").alias("articles")).join(totals, "ticker", "left")
                            .fillna(0, ["total", "partners"]), fresh_path(spark, "ticker_totals"))
    n, alone, weight = tickers.agg(F.count("*"), F.count_if(F.col("total") == 0), F.sum("total")).first()
    # What every ticker gets alike.  Those without partners have nothing else.
    base = (1 - DAMPING) / ((n - DAMPING * alone) or 1)
    edges = table_replace(pairs.join(tickers.select(F.col("ticker").alias("partner"), "total"), "partner")
                          .select("ticker", "partner", (DAMPING * F.col("together") / F.col("total")).alias("share")),
                          fresh_path(spark, "ticker_links"))
    # Without damping, centrality would be in proportion to the articles shared.
    linked = tickers.where("total > 0").select(
        "ticker", (F.col("total") * ((1 - alone * base) / max(weight or 0, 1))).alias("centrality"))
    left = 1.0 if weight else 0.0
    while left > tolerance * base:
        for _ in range(HOPS):
            before = linked
            linked = (edges.join(before.withColumnRenamed("ticker", "partner"), "partner").groupBy("ticker")
                      .agg((F.sum(F.col("share") * F.col("centrality")) + base).alias("centrality")))
        both = linked.join(before.withColumnRenamed("centrality", "before"), "ticker")
        written = table_replace(both, fresh_path(spark, "centrality"))
        change = written.agg(F.sum(F.abs(F.col("centrality") - F.col("before")))).first()[0]
        left = change * DAMPING / (1 - DAMPING)
        linked = written.select("ticker", "centrality")
    return (tickers.join(linked, "ticker", "left")
            .select("ticker", "articles", "partners", F.coalesce("centrality", F.lit(base)).alias("centrality")))
