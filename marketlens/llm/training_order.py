"""Training-order materialisation of tokenised documents.

Documents are encoded, joined with an end-of-document id after each, and cut
into sequences of equal length.  A keyed permutation of the sequence numbers
gives every sequence its place in the training order, and the sequences are
written in that order to shards whose records all have the same length.  A
trainer reads shards from start to end and can go on at any step: record
``i`` of the order is record ``i % per_shard`` of shard ``i // per_shard``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import staged
from marketlens.llm.tokens import TOKEN, tokenizer
from marketlens.session import fresh_path

ROUNDS = 4
READ_RECORDS = 512
INDEX = "slot long, shard int, record int, n_tokens int, crc32 long"


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``n`` - 1, computed place by place.

    A balanced Feistel network permutes the smallest power of four that holds
    ``n``; a value that lands at ``n`` or above goes through it again until
    it lands below, which keeps the whole a permutation.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values = index.astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        left, right = values[walking] >> half, values[walking] & mask
        for round_ in range(ROUNDS):
            mixed = right + np.uint64((key * ROUNDS + round_ + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(multiplier)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & mask
        values[walking] = left << half | right
        walking = walking[values[walking] >= n]
    return values.astype(np.int64)


def packed_sequences(docs: DataFrame, length: int, ranks: str, text: str = "text") -> DataFrame:
    """``ids``: sequences of ``length`` two-byte ids, each compressed.

    The documents of each task are joined with the end id after each.  The
    last sequence of a task is filled up with end ids.  Documents without
    text add nothing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer(ranks)
        press = zstandard.ZstdCompressor(3)
        held, size = [], 0
        for batch in batches:
            done = []
            for document in batch[text]:
                ids = coder.encode(document)
                if not len(ids):
                    continue
                held += [ids, [coder.end]]
                size += len(ids) + 1
                if size >= length:
                    flat = np.concatenate(held).astype(TOKEN)
                    whole = size // length * length
                    done += map(press.compress, flat[:whole].reshape(-1, length))
                    held, size = [flat[whole:].copy()], size - whole
            yield pd.DataFrame({"ids": done})
        if size:
            last = np.concatenate([*held, np.full(length - size, coder.end)]).astype(TOKEN)
            yield pd.DataFrame({"ids": [press.compress(last)]})

    return docs.select(text).mapInPandas(run, "ids binary")


def materialise(spark: SparkSession, docs: DataFrame, ranks: str, length: int = 4096, per_shard: int = 4096,
                key: int = 1, path: str | None = None, text: str = "text", max_tasks: int = 10_000) -> DataFrame:
    """Write the training order of ``docs`` and return its index, read from the shards.

    Returns one row per sequence: ``slot`` (its place in the order, without
    gaps from 0), ``shard``, ``record`` (its place in the shard), ``n_tokens``
    (ids other than the end id) and ``crc32`` of the record.  Tables without
    any text give no rows.  Repeated rows count each.

    The sequences are encoded once and written to the shared folder, which
    fixes their numbers; one shuffle then brings them into order.  At most
    ``max_tasks`` tasks write the shards, each of them several whole ones where
    there are more.
    """
    path = path or fresh_path(spark, "llm", "training-order")
    sequences = staged(spark, packed_sequences(docs, length, ranks, text)
                       .withColumn("row", F.monotonically_increasing_id()), "sequences")
    task = F.shiftright("row", 33).alias("task")
    tasks = staged(spark, sequences.groupBy(task).agg(F.count("*").alias("n"), F.min("row").alias("first")), "tasks")
    total = tasks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = F.coalesce(F.sum("n").over(W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    shifts = tasks.select("task", (before - F.col("first")).alias("shift"))

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def unpacked(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdDecompressor().decompress)

    shards = max(1, -(-total // per_shard))
    # The text writer puts the bytes of each record down as they are, and a line feed after them.
    (sequences.withColumn("task", task).join(shifts, "task")
     .select(slot_of(F.col("row") + F.col("shift")).alias("slot"), "ids")
     .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
     .repartitionByRange(min(shards, max_tasks), "shard")
     .select("shard", "slot", unpacked("ids").cast("string").alias("value"))
     .sortWithinPartitions("shard", "slot").select("shard", "value")
     .write.partitionBy("shard").text(path))
    return read_index(spark, path, length, per_shard, tokenizer(ranks).end)


def records(content: bytes, length: int) -> np.ndarray:
    """The records of a piece of a shard, one row of ids each."""
    return np.frombuffer(content, dtype=[("ids", TOKEN, (length,)), ("line_feed", "u1")])["ids"]


def read_index(spark: SparkSession, path: str, length: int, per_shard: int, end: int) -> DataFrame:
    """The index of written shards, read piece by piece from start to end."""
    stride = length * TOKEN.itemsize + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    numbered = files.withColumn("shard", F.regexp_extract("path", "shard=([0-9]+)", 1).cast("int"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, shard in zip(batch["path"], batch["shard"]):
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_stream(name) as source:
                    first = 0
                    while content := source.read(stride * READ_RECORDS):
                        ids = records(content, length)
                        record = first + np.arange(len(ids))
                        yield pd.DataFrame({"slot": shard * per_shard + record, "shard": shard, "record": record,
                                            "n_tokens": (ids != end).sum(axis=1),
                                            "crc32": [zlib.crc32(row.tobytes()) for row in ids]})
                        first += len(ids)

    return numbered.filter("shard IS NOT NULL").mapInPandas(run, INDEX)
