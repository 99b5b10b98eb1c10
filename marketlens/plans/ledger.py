"""Ledger jobs over landed node responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import ledger
from marketlens.sources.tables import Tables

LATEST_BLOCK_TX_COUNT_SQL = """
WITH b AS (
  SELECT CAST(('0x' || substr(json_extract_string(payload, '$.result.number'), 3))::UBIGINT AS BIGINT) AS block_number,
         CAST(coalesce(json_array_length(json_extract(payload, '$.result.transactions')), 0) AS INTEGER) AS tx_count
  FROM chain_blocks WHERE json_extract(payload, '$.result') IS NOT NULL)
SELECT max(block_number) AS block_number, arg_max(tx_count, block_number) AS tx_count FROM b"""


def latest_block_tx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.latest_block_tx_count(Tables(spark, tables_dir).chain_blocks)
