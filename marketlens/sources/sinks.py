"""Sinks: replaced tables, CSV exports, JDBC serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_replace(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Create ``path`` if absent and replace all of its rows with ``df``
    (``CREATE OR REPLACE TABLE AS``).  Returns the table read back."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def table_replace_named(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The same against the session catalog: ``saveAsTable`` with overwrite."""
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def csv_export(df: DataFrame, path: str) -> None:
    """Headed CSV folder, comma separated, quoted where needed (embedded
    quotes doubled, so commas, quotes and newlines survive a round trip)."""
    (df.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def jdbc_refresh(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 staging_path: str | None = None) -> None:
    """Empty and reload ``table`` of a relational database.

    The rows are materialised first (to ``staging_path`` when given), so a
    failure while computing them never leaves the serving table empty.  The
    write truncates instead of dropping, keeping the table's definition and
    grants.  The truncate and the load are still two statements: a reader
    can briefly see an empty table.
    """
    rows = df
    if staging_path is not None:
        df.write.mode("overwrite").parquet(staging_path)
        rows = df.sparkSession.read.parquet(staging_path)
    (rows.write.mode("overwrite")
     .option("truncate", True)
     .jdbc(url, table, properties=properties or {}))
