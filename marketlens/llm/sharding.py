"""Stable assignment of documents to shards by jump consistent hashing.

The shard follows from the document's key and the number of shards alone: no
table of ranges is kept, and when shards are appended only the rows that the
new shards receive change place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import staged
from marketlens.session import fresh_path

MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key.

    A key jumps forward over the shard counts at which it would move; the
    last jump below ``shards`` is its place.  All keys jump together until
    each has passed the end.
    """
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), dtype=np.int64)
    going = np.arange(len(state))
    nxt = np.zeros(len(state), dtype=np.int64)
    while len(going):
        place[going] = nxt[going]
        state[going] = state[going] * MULTIPLIER + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1.0
        nxt[going] = ((place[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = going[nxt[going] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any atomic type; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be positive")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def write_shards(spark: SparkSession, docs: DataFrame, shards: int, key: str = "doc_id",
                 path: str | None = None) -> DataFrame:
    """Write ``docs`` as ``shards`` folders and return the rows read back.

    Added columns: ``shard``; ``slot``, the row's place in its shard, without
    gaps from 0 in the order of the files.  A NULL key is a key like any
    other; repeated rows stay, each with a slot of its own.  Columns named
    ``shard`` or ``slot`` in ``docs`` are replaced.

    Files follow the volume: a large shard, or one that a single key fills,
    is divided over many tasks and small ones share a task.  Slots come from
    the first row number and row count of each file and shard, so only those
    few figures are summed up, never the rows.
    """
    path = path or fresh_path(spark, "llm", "shards")
    placed = (docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
              .hint("rebalance", "shard").sortWithinPartitions("shard")
              .withColumn("__row", F.monotonically_increasing_id()))
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    written = spark.read.schema(placed.schema).parquet(path)
    # The upper bits of a row number name the writing task.
    task = F.shiftright("__row", 33)
    runs = (written.groupBy("shard", task.alias("__task"))
            .agg(F.min("__row").alias("__first"), F.count("*").alias("__n")))
    before = F.coalesce(F.sum("__n").over(W.partitionBy("shard").orderBy("__task")
                                          .rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = staged(spark, runs.select("shard", "__task", (before - F.col("__first")).alias("__shift")), "shard-runs")
    return (written.withColumn("__task", task).join(runs, ["shard", "__task"])
            .withColumn("slot", F.col("__row") + F.col("__shift")).drop("__task", "__row", "__shift"))
