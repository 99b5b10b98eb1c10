"""The prefix tree of conversations, with totals over all subtrees.

Conversations that begin with the same turns share a path from the root.  A
node is a distinct sequence of first turns, told apart by a 128-bit hash.

Totals climb the tree in bands of ``BAND`` levels.  First every node gives its
figures to its ancestors up to the top of its band, all bands at once.  Then
the bands are finished from the deepest up: once a band's tops are complete,
they pass their totals on to the band above.  So no node meets more than
``BAND`` ancestors, and a tree needs one round per band, not one per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import staged

BAND = 16
LIST_IDS = 256
TOTALS = ("n_leaves", "saved_tokens")


def ordered_turns(spark: SparkSession, turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                  speaker: str = "role", text: str = "text") -> DataFrame:
    """``conversation``, ``position`` (from 1), ``speaker`` and ``text`` of every turn.

    Turns are in the order of ``order``, NULL first, then of speaker and text,
    where NULL is empty; repeated turns each have a place.  Turns without a
    conversation are left out.  A conversation of any length spreads over many
    tasks: rows are range-partitioned and only counts per task are summed.
    """
    keys = ["conversation", "order", "speaker", "text"]
    rows = staged(spark, turns.select(
        F.col(conversation).alias("conversation"), F.col(order).alias("order"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((speaker, "speaker"), (text, "text"))])
        .filter("conversation IS NOT NULL").repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("row", F.monotonically_increasing_id()), "turns")
    runs = _runs(rows, F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(_earlier()), F.lit(0))
    runs = staged(spark, runs.select("conversation", "task", (before - F.col("first") + 1).alias("shift")), "turn-runs")
    return (rows.withColumn("task", _task()).join(runs, ["conversation", "task"])
            .select("conversation", (F.col("row") + F.col("shift")).alias("position"), "speaker", "text", "row"))


def _task() -> Column:
    """The task that wrote a row, from the upper bits of its number."""
    return F.shiftright("row", 33)


def _runs(rows: DataFrame, *figures: Column) -> DataFrame:
    return rows.groupBy("conversation", _task().alias("task")).agg(*figures)


def _earlier() -> W:
    return W.partitionBy("conversation").orderBy("task").rowsBetween(W.unboundedPreceding, -1)


def _steps(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """``conversation``, ``depth``, ``node``, ``above`` (its parent) and ``size`` of the last text.

    A sequence is hashed as the XOR of its turns' hashes, each taken with the
    turn's position, so that it can be summed over tasks like a count.
    """
    hashes = [F.xxhash64(F.lit(salt), "position", "speaker", "text").alias(salt) for salt in "ab"]
    own = staged(spark, turns.select("conversation", "row", F.col("position").alias("depth"),
                                     F.length("text").alias("size"), *hashes), "turn-hashes")
    runs = _runs(own, *[F.bit_xor(c).alias(c) for c in "ab"])
    runs = staged(spark, runs.select("conversation", "task", *[
        F.coalesce(F.bit_xor(c).over(_earlier()), F.lit(0)).alias(f"{c}0") for c in "ab"]), "hash-runs")
    within = W.partitionBy("conversation", "task").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    a, b = [F.bit_xor(c).over(within).bitwiseXOR(F.col(f"{c}0")) for c in "ab"]
    summed = (own.withColumn("task", _task()).join(runs, ["conversation", "task"])
              .select("conversation", "depth", "size", "a", "b", a.alias("a1"), b.alias("b1")))
    node = F.struct("depth", F.col("a1").alias("a"), F.col("b1").alias("b"))
    above = F.struct((F.col("depth") - 1).alias("depth"), F.col("a1").bitwiseXOR(F.col("a")).alias("a"),
                     F.col("b1").bitwiseXOR(F.col("b")).alias("b"))
    return summed.select("conversation", "depth", "size", node.alias("node"), above.alias("above"))


def _id_digests(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conversation`` ids, ascending and joined by commas.

    The ids are sorted by range and joined in short pieces; one pass then
    hashes the pieces of each node in order, holding a single one at a time.
    """
    rows = staged(spark, ends.repartitionByRange("node", "conversation").sortWithinPartitions("node", "conversation")
                  .withColumn("row", F.monotonically_increasing_id()), "ends")
    pieces = (rows.groupBy("node", F.floor(F.col("row") / LIST_IDS).alias("piece"))
              .agg(F.array_sort(F.collect_list("conversation")).alias("ids"))
              .select("node", "piece", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = digest = None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"], batch["ids"]):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["key", "ends_sha256"])

    key = F.concat_ws(":", "node.depth", "node.a", "node.b").alias("key")
    return (pieces.select(key, "piece", "ids").repartition("key").sortWithinPartitions("key", "piece")
            .mapInPandas(run, "key string, ends_sha256 string"))


def _given(nodes: DataFrame, paths: DataFrame, figures: list[str]) -> DataFrame:
    """The figures of ``nodes`` given to each ancestor up to the top of the band above them."""
    band = F.floor((F.col("node.depth") - 1) / BAND)
    reached = F.expr(f"slice(path, 1, int(node.depth - {BAND} * band))")
    return (nodes.filter("node.depth > 0").withColumn("band", band).join(paths, ["conversation", "band"])
            .select(F.explode(reached).alias("node"), *figures)
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in figures]))


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                conversation: str = "conv_id", **columns: str) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``turns`` is read as by ``ordered_turns``, which names the ``columns``.
    ``conversations`` lists all ids once, for those without any turn; by
    default each has one.  Columns: ``conversation``, the smallest id that
    begins with the node's turns; ``depth``; ``parent``, the parent's smallest
    id (NULL for the root); ``n_convs``; ``n_children``; ``n_leaves``, nodes
    without children in the subtree; ``saved_tokens``, the characters that
    sharing saves in the subtree: each node's last text once per conversation
    but the first; ``ends_sha256`` of the ids that end at the node.  Depth and
    smallest id together name a node.  Without conversations there is no node.
    """
    placed = ordered_turns(spark, turns, conversation, **columns)
    if conversations is None:
        ids = turns.select(F.col(conversation).alias("conversation")).filter("conversation IS NOT NULL").distinct()
    else:
        ids = conversations.select(F.col(conversation).alias("conversation"))
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")])
    steps = staged(spark, _steps(spark, placed).unionByName(ids.select(
        "conversation", F.lit(0).cast("long").alias("depth"), F.lit(0).alias("size"), root.alias("node"),
        F.lit(None).cast("struct<depth:long,a:long,b:long>").alias("above"))), "steps")
    nodes = staged(spark, steps.groupBy("node", "above").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"), F.max("size").alias("size")), "nodes")
    children = nodes.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(spark, nodes.join(children, "node", "left").select(
        "node", "above", "conversation", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "counted-nodes")

    # The nodes of each conversation, one list per band.
    paths = staged(spark, steps.groupBy("conversation", F.floor(F.col("depth") / BAND).alias("band"))
                   .agg(F.array_sort(F.collect_list("node")).alias("path")), "paths")
    figures = list(TOTALS)
    inner = nodes.filter((F.col("node.depth") % BAND != 0))
    given = [staged(spark, _given(inner, paths, figures), "band-totals")]
    deepest = nodes.agg(F.max("node.depth")).first()[0] or 0
    for top in range(deepest // BAND, 0, -1):
        tops = nodes.filter(F.col("node.depth") == top * BAND)
        received = [g.filter(F.col("node.depth") == top * BAND) for g in (given[0], *given[1:][-1:])]
        complete = _summed([tops.select("node", *figures), *received]).join(tops.select("node", "conversation"), "node")
        given.append(staged(spark, _given(complete, paths, figures), "band-totals"))
    totals = _summed([nodes.select("node", *figures), *given])

    last = steps.groupBy("conversation").agg(F.max("node").alias("node"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conversation").alias("parent"))
    key = F.concat_ws(":", "node.depth", "node.a", "node.b")
    return (nodes.drop(*figures).join(totals, "node").join(parents, "above", "left").withColumn("key", key)
            .join(_id_digests(spark, last), "key", "left")
            .select("conversation", F.col("node.depth").alias("depth"), "parent", "n_convs", "n_children", *figures,
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))


def _summed(parts: list[DataFrame]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in TOTALS])
