"""Publishing the daily results to the serving database.

The four serving tables are the technical mart, the fundamental mart, the
news sentiment table and the forecast table.  Each job writes its table to
the shared folder first; publishing reads those written tables and empties
and reloads the database tables through JDBC.  Because every source is
already materialised, a failing job can never leave a serving table empty:
the database is touched only once all four tables exist.

Publishing needs a relational database reachable over JDBC and its driver on
the classpath, so it is a function to call from a deployment, not a query
over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.sinks import jdbc_refresh

# The technical mart, the fundamental mart, the news sentiment and the forecasts.
SERVING_TABLES = ("technical_analysis", "fundamental_analysis", "sentiment_analysis", "predicted_prices")


def serving_frames(spark: SparkSession, sources: dict[str, str]) -> dict[str, DataFrame]:
    """The written job tables to publish.  ``sources`` names the folder that
    each serving table's job wrote its ``output`` to."""
    return {name: spark.read.parquet(sources[name]) for name in SERVING_TABLES}


def serving_refresh(spark: SparkSession, url: str, sources: dict[str, str],
                    properties: dict[str, str] | None = None, schema: str | None = None) -> list[str]:
    """Empty and reload the four serving tables at ``url`` from the written
    job tables; returns the database tables refreshed.

    All four sources are opened (reading a Parquet folder resolves its
    schema at once) before the first table is truncated, so a missing job
    output stops the refresh with the database untouched.
    """
    frames = serving_frames(spark, sources)
    refreshed = []
    for name, df in frames.items():
        table = f"{schema}.{name}" if schema else name
        jdbc_refresh(df, url, table, properties)
        refreshed.append(table)
    return refreshed
