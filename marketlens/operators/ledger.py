"""Ledger-node block responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "struct<result: struct<number: string, transactions: array<string>>>"


def block_rows(blocks: DataFrame) -> DataFrame:
    """(block_number, tx_count) of every response holding a block; error
    responses and unparsable text are skipped."""
    doc = F.from_json(F.col("payload"), BLOCK_SCHEMA)
    parsed = blocks.select(doc["result"].alias("r")).where(F.col("r").isNotNull())
    hex_digits = F.regexp_replace(F.col("r.number"), "^0[xX]", "")
    return parsed.select(F.conv(hex_digits, 16, 10).try_cast("long").alias("block_number"),
                         F.size(F.coalesce(F.col("r.transactions"), F.array())).cast("int").alias("tx_count"))


def latest_block_tx_count(blocks: DataFrame) -> DataFrame:
    """One row: the highest block number fetched and its transaction count
    (a block fetched twice is the same block).  A global aggregate with
    partial results per partition."""
    rows = block_rows(blocks).where(F.col("block_number").isNotNull())
    return rows.agg(F.max("block_number").alias("block_number"),
                    F.max_by("tx_count", "block_number").alias("tx_count"))
