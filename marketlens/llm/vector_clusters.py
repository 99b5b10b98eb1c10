"""Clusters of integer vectors around centroids, with exact arithmetic.

The dot products of every vector with every centroid are kept from round to
round.  A centroid moves in ever fewer components, and only these change its
dot products, so a round costs as much as the centroids have moved.  All
figures are integers: reruns, other partitionings and lost executors give the
same clusters to the last digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import discard
from marketlens.session import fresh_path

STATE = "vector array<long>, dots binary, cluster int, distance long"
# Squared distances between vectors of up to 4,096 such components fit 64 bits.
LARGEST = 1 << 24


def _moved(old: np.ndarray, new: np.ndarray, first: bool):
    """Update dot products for centroids that went from ``old`` to ``new``, and choose the nearest."""
    changes = [(j, np.flatnonzero(new[j] != old[j])) for j in range(len(new))]
    changes = [(j, parts, (new[j] - old[j])[parts]) for j, parts in changes if len(parts)]
    norms = (new * new).sum(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy())
            if first:
                if np.abs(vectors).max() > LARGEST:
                    raise OverflowError(f"vector components must not exceed {LARGEST}")
                dots = np.zeros((len(vectors), len(new)), dtype=np.int64)
            else:
                dots = np.frombuffer(b"".join(batch["dots"]), dtype=np.int64).reshape(len(vectors), -1).copy()
            for j, parts, change in changes:
                dots[:, j] += vectors[:, parts] @ change
            # Squared distance without the vector's own norm, which is the same for all centroids.
            far = norms - 2 * dots
            nearest = far.argmin(axis=1)
            yield batch.drop(columns=["dots", "cluster", "distance"], errors="ignore").assign(
                dots=[row.tobytes() for row in dots], cluster=nearest.astype(np.int32),
                distance=far[np.arange(len(far)), nearest] + (vectors * vectors).sum(axis=1))

    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; those without vectors stay."""
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[
        F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid
        moved[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return moved


def cluster(spark: SparkSession, vectors: DataFrame, order: Column, k: int = 40, rounds: int = 5,
            id_column: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Assign integer vectors of one length to ``k`` centroids.

    The centroids start as the ``k`` vectors that come first by ``order``
    (all, if there are fewer).  Each round assigns every vector to the nearest
    centroid, the smaller number among equals, and moves the centroids to the
    floor of the mean; a last assignment follows.

    Returns one row per row of ``vectors``: the id, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (the distances summed over
    the cluster and over all) and ``centroid_sha256`` (of the centroid's
    components in decimal, joined by commas).  Vectors that are NULL have no
    place and are left out; ids may be NULL or repeat.  An empty table gives
    no rows.  Each round is written to the shared folder, where it replaces the
    one before; only centroids, and one sum per centroid and component, reach
    the driver.
    """
    state = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<long>").alias("vector"),
                           order.alias("place")).filter("vector IS NOT NULL")
    start = np.array([r["vector"] for r in state.orderBy("place", "vector").limit(k).collect()], dtype=np.int64)
    state = state.drop("place")
    schema = f"id {state.schema['id'].dataType.simpleString()}, {STATE}"
    if not len(start):
        start = np.zeros((1, 1), dtype=np.int64)
    old, centroids = np.zeros_like(start), start
    folder = fresh_path(spark, "llm", "distances")
    for number in range(rounds + 1):
        state.mapInPandas(_moved(old, centroids, number == 0), schema).write.parquet(f"{folder}/{number}")
        state = spark.read.schema(schema).parquet(f"{folder}/{number}")
        if number:
            discard(spark, f"{folder}/{number - 1}")
        if number < rounds:
            old, centroids = centroids, _means(state, centroids)
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = sums.join(spark.createDataFrame(list(enumerate(names)), "cluster int, centroid_sha256 string"), "cluster")
    return (state.join(totals, "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia",
                    sums.agg(F.sum("cluster_inertia")).scalar().alias("inertia"), "centroid_sha256"))
