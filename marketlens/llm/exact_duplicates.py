"""Exact duplicates among documents that arrive batch by batch.

Each batch becomes an immutable snapshot: its distinct texts, in buckets by
digest, and static filters over the digests that were new in it.  The digests
of the next batch are screened by these filters, a byte per text, so that most
new texts never touch the old ones.  What passes joins the old texts in their
buckets and is compared byte by byte.  Repeats within a batch are grouped
apart, by digest alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import staged
from marketlens.llm.fuse_filter import FuseFilter, build
from marketlens.session import fresh_path

# The space and the ASCII controls 9 to 13, which don't count in a comparison.
BLANKS = " \t\n\x0b\x0c\r"
FILTER_KEYS = 8192
FILTER = "part long, seed int, segment int, cells binary"


@dataclass
class Snapshot:
    """One batch, never changed once written.

    ``rows``: ``id``, ``row``, ``digest`` of every document.  ``groups``: one
    row per digest with ``n`` documents, the one to keep, and ``origin``, the
    number of the snapshot that first had the text.  ``texts``: the distinct
    texts, a table bucketed by digest.  ``filters``: those of ``parts`` parts.
    """

    number: int
    rows: DataFrame
    groups: DataFrame
    texts: DataFrame
    filters: DataFrame
    parts: int


def compared(text: Column) -> Column:
    """What counts in a comparison: the text without blanks; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _bucketed(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Write ``texts`` in buckets by digest, so that joins on it don't shuffle them."""
    name = f"texts_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.write.bucketBy(buckets, "digest").sortBy("digest").option("compression", "zstd")
     .option("path", fresh_path(spark, "llm", "texts")).saveAsTable(name))
    return spark.table(name)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts).cast("long")).alias("part")


def _build_filters(digests: DataFrame, parts: int) -> DataFrame:
    def run(part: tuple, keys: pd.DataFrame) -> pd.DataFrame:
        made = build(keys["key"].to_numpy())
        return pd.DataFrame({"part": [part[0]], "seed": [made.seed], "segment": [made.segment],
                             "cells": [made.cells.tobytes()]})

    keys = digests.select(_part(parts), F.xxhash64(F.lit("key"), "digest").alias("key"))
    return keys.groupBy("part").applyInPandas(run, FILTER)


def screened(digests: DataFrame, known: Snapshot) -> DataFrame:
    """The ``digests`` that a snapshot may hold: all that it does hold, and 1 in 256 others."""

    def run(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        hit = np.zeros(len(keys), dtype=bool)
        for row in filters.itertuples():
            held = FuseFilter(row.seed, row.segment, np.frombuffer(row.cells, dtype=np.uint8))
            hit |= held.contains(keys["key"].to_numpy())
        return keys.loc[hit, ["digest"]]

    keys = digests.select("digest", _part(known.parts), F.xxhash64(F.lit("key"), "digest").alias("key"))
    return keys.groupBy("part").cogroup(known.filters.groupBy("part")).applyInPandas(run, "digest string")


def add_batch(spark: SparkSession, docs: DataFrame, earlier: list[Snapshot], id_column: str = "doc_id",
              text: str = "text") -> Snapshot:
    """Write ``docs`` as the next snapshot after ``earlier`` ones, which are only read.

    Of equal texts in the batch, that with the most code points (blanks
    included) is to be kept, then the smallest id (NULL last), then the first
    row.  A text with any number of copies sends one row per task.
    """
    digest = F.sha2(compared(F.col(text)), 256).alias("digest")
    rows = staged(spark, docs.select(F.col(id_column).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("points"),
                                     digest).withColumn("row", F.monotonically_increasing_id()), "rows")
    number = len(earlier)
    best = F.min(F.struct((-F.col("points")).alias("less"), F.col("id").isNull().alias("no_id"), "id",
                          F.lit(number).alias("batch"), "row")).alias("keep")
    groups = staged(spark, rows.groupBy("digest").agg(F.count("*").alias("n"), best), "digests")
    texts = _bucketed(spark, docs.select(digest, compared(F.col(text)).alias("body"))
                      .groupBy("digest").agg(F.min("body").alias("body")))
    origin = F.lit(number)
    if earlier:
        same = reduce(DataFrame.unionByName, [
            texts.join(staged(spark, screened(groups, old), "screened"), "digest")
            .join(old.texts.select("digest", F.col("body").alias("old")), "digest")
            # A filter on equal texts would become a join key and shuffle every old text.
            .select("digest", F.when(F.col("body") == F.col("old"), old.number).alias("first")) for old in earlier])
        groups = groups.join(same.groupBy("digest").agg(F.min("first").alias("first")), "digest", "left")
        origin = F.coalesce("first", origin)
    groups = staged(spark, groups.select("digest", "n", "keep", origin.alias("origin")), "groups")
    new = groups.filter(F.col("origin") == number)
    parts = max(1, new.count() // FILTER_KEYS)
    return Snapshot(number, rows, groups, texts, staged(spark, _build_filters(new, parts), "filters"), parts)


def duplicates(spark: SparkSession, snapshots: list[Snapshot]) -> DataFrame:
    """Every document of all snapshots with its group of equal texts.

    Columns: ``id``, ``keep_id`` (the id of the document that stays),
    ``group_size``, ``kept`` (true for exactly one document of a group, also
    among repeated rows) and ``digest`` (SHA-256 of the text without blanks).
    NULL and blank texts are equal to the empty one.  An empty table gives no
    rows.
    """
    groups = reduce(DataFrame.unionByName, [s.groups.withColumn("batch", F.lit(s.number)) for s in snapshots])
    totals = groups.groupBy("origin", "digest").agg(F.sum("n").alias("group_size"), F.min("keep").alias("keep"))
    of = staged(spark, groups.select("batch", "origin", "digest").join(totals, ["origin", "digest"]), "duplicates")
    rows = reduce(DataFrame.unionByName, [s.rows.withColumn("batch", F.lit(s.number)) for s in snapshots])
    own = (F.col("keep.batch") == F.col("batch")) & (F.col("keep.row") == F.col("row"))
    return (rows.join(of, ["batch", "digest"])
            .select("id", F.col("keep.id").alias("keep_id"), "group_size", own.alias("kept"), "digest"))
