"""Token counts of the documents in flat token files.

A flat token file holds two-byte ids and nothing else: each document is
followed by the end-of-document id, and there is no index.  The files are cut
into blocks that are searched apart, wherever an executor is free.  A document
may cross any number of blocks; running sums over the blocks put its length
together and number the documents of a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import staged

TOKEN = np.dtype("<u2")
BLOCK_BYTES = 8 << 20


def separators(ids: np.ndarray, end: int) -> np.ndarray:
    """Positions of the end id."""
    return np.flatnonzero(ids == end)


def _search(end: int):
    """Search blocks (``file``, ``first``, ``count`` in tokens) for the end id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, block, first, count in batch[["file", "block", "first", "count"]].itertuples(index=False):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(count * TOKEN.itemsize, first * TOKEN.itemsize)
                found = separators(np.frombuffer(data, TOKEN), end) + first
                start = np.concatenate([[-1], found[:-1] + 1])[:len(found)]  # the first one's start is not known here
                yield pd.DataFrame({"file": file, "block": block, "place": np.arange(len(found)),
                                    "start": start, "stop": found})

    return run


def document_tokens(spark: SparkSession, path: str, end: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The token count of every document in the flat files below ``path``.

    Returns one row per document: ``file``, ``document`` (its number in the
    file, from 0), ``first`` (position of its first token), ``n_tokens``
    (without the end id; 0 for an empty document) and ``ended``, false for
    tokens after a file's last end id.  Empty files give no rows.

    Each block is read once.  What the blocks yield is written to the shared
    folder; only one row per block takes part in the running sums.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
              .select(F.col("path").alias("file"), F.floor(F.col("length") / TOKEN.itemsize).alias("tokens"))
              .filter("tokens > 0"))
    step = block_bytes // TOKEN.itemsize
    blocks = (listed.select("file", "tokens", F.posexplode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(step).cast("long"))).alias("block", "first"))
        .withColumn("count", F.least(F.lit(step), F.col("tokens") - F.col("first"))))
    found = staged(spark, blocks.repartition("file", "block")
                   .mapInPandas(_search(end), "file string, block int, place int, start long, stop long"), "separators")
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    per_block = found.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("stop").alias("last"))
    carried = per_block.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                               F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"))
    ended = (found.join(carried, ["file", "block"])
             .withColumn("first", F.when(F.col("place") == 0, F.col("open")).otherwise(F.col("start")))
             .select("file", (F.col("before") + F.col("place")).alias("document"), "first",
                     (F.col("stop") - F.col("first")).alias("n_tokens"), F.lit(True).alias("ended")))
    totals = per_block.groupBy("file").agg(F.sum("n").alias("documents"), (F.max("last") + 1).alias("open"))
    rest = (listed.join(totals, "file", "left")
            .select("file", F.coalesce("documents", F.lit(0)).alias("document"),
                    F.coalesce("open", F.lit(0)).alias("first"), "tokens")
            .filter("tokens > first")
            .select("file", "document", "first", (F.col("tokens") - F.col("first")).alias("n_tokens"),
                    F.lit(False).alias("ended")))
    return ended.unionByName(rest)
