"""Exact copies, prefix trees and vector clusters against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_duplicates, fuse_filter, prefix_trie, queries, vector_clusters


@pytest.mark.parametrize("n", [0, 1, 2, 7, 300, 20_000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    made = fuse_filter.build(np.repeat(rng.integers(-2**63, 2**63, n), 2))
    assert made.contains(np.random.default_rng(n).integers(-2**63, 2**63, n)).all()
    assert made.contains(rng.integers(-2**63, 2**63, 50_000)).mean() < 0.01
    assert len(made.cells) <= 12 + 2 * n


def copies(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Rows (id, text) by the text without blanks."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((i, text))
    return groups


def test_batches_give_the_groups_of_one_pass(spark):
    # Made-up texts: copies within and across batches, NULLs, blanks only, a repeated row, a repeated and a NULL id.
    rows = [(i, "word " * (i % 7) + " \t"[: i % 3] + "end" * (i % 5)) for i in range(200)]
    rows += [(300, None), (301, ""), (302, " \x0b\n"), (5, rows[5][1]), (5, "word " * 900_000), (None, "word"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    parts = [docs.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == 0).filter("doc_id % 3 = 0 OR doc_id IS NULL"), None, docs.limit(0)]
    parts[1] = docs.exceptAll(parts[0])
    snapshots = []
    for part in parts:
        snapshots.append(exact_duplicates.add_batch(spark, part, snapshots))
    got = exact_duplicates.duplicates(spark, snapshots).collect()
    assert len(got) == len(rows)
    by_digest = defaultdict(list)
    for row in got:
        by_digest[row["digest"]].append(row)
    for text, group in copies(rows).items():
        found = by_digest[hashlib.sha256(text.encode()).hexdigest()]
        keep = min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))[0]
        assert sorted(str(r["id"]) for r in found) == sorted(str(r[0]) for r in group)
        assert {(r["group_size"], r["keep_id"]) for r in found} == {(len(group), keep)}
        assert [r["id"] for r in found if r["kept"]] == [keep]


def test_screening_passes_every_known_text(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    known = exact_duplicates.add_batch(spark, docs, [])
    assert known.parts > 1
    asked = spark.range(20_000, 60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    passed = exact_duplicates.screened(asked, known)
    assert passed.join(known.groups, "digest").count() == 10_000
    assert passed.count() < 10_000 + 30_000 / 100


def tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """The nodes of the prefix tree, each summed over all nodes below it."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(
                       str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def test_tree_totals_cross_bands(spark):
    # Made-up chats: long shared openings, a conversation over several bands, equal ones, NULLs, repeated turns.
    rng = np.random.default_rng(3)
    turns = [(c, t, "ab"[t % 2], f"text {t}" if t < c % 9 else f"own {rng.integers(2)} é") for c in range(60) for t in range(c % 13)]
    turns += [(c, t, "a", "same") for c in (70, 71, 72) for t in range(53 + 16 * (c == 72))]
    turns += [(80, None, "a", "first"), (80, 1, None, None), (80, 1, None, None), (80, 1, "a", "x"), (None, 1, "a", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    whole = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        if c is not None:
            whole[c].append((role or "", text or ""))
    ids = spark.createDataFrame([(c,) for c in [*whole, 900, 901]], "conv_id long")
    for c in (900, 901):
        whole[c] = []
    got = prefix_trie.prefix_trie(spark, frame, ids).fillna(-1, ["parent"]).collect()
    assert sorted(map(tuple, got)) == tree(whole)
    assert prefix_trie.prefix_trie(spark, frame.limit(0)).count() == 0


def clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    points = np.array([vectors[i] for i in vectors], dtype=object)
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]
    for number in range(rounds + 1):
        far = np.array([((points - np.array(c, dtype=object)) ** 2).sum(axis=1) for c in centroids])
        nearest = [min(range(len(centroids)), key=lambda j: (far[j][i], j)) for i in range(len(points))]
        if number < rounds:
            for j in set(nearest):
                mine = points[[i for i, n in enumerate(nearest) if n == j]]
                centroids[j] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    return {i: (n, far[n][at]) for at, (i, n) in enumerate(zip(vectors, nearest))}, centroids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_equal_plain_rounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    kept = {r["vec_id"]: [int(np.floor(256.0 * x)) for x in r["embedding"]] for r in rows
            if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    want, centroids = clusters(kept, 40, 5)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = queries.embedding_clusters(spark, tables).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want
    inertia = defaultdict(int)
    for number, distance in want.values():
        inertia[number] += distance
    for r in got:
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))
        assert r["centroid_sha256"] == names[r["cluster"]]


def test_few_equal_and_missing_vectors(spark):
    rows = [(1, [3, -4]), (1, [3, -4]), (None, [9, 9]), (7, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>").withColumn("cluster", F.lit("clash"))
    got = vector_clusters.cluster(spark, frame, F.col("vec_id")).collect()
    assert len(got) == 3 and {r["inertia"] for r in got} == {0}
    assert vector_clusters.cluster(spark, frame.limit(0), F.col("vec_id")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_of_the_document_table(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.exact_copies(spark, tables).collect()}
    want = {}
    for text, group in copies(rows).items():
        keep = min(group, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        for i, _ in group:
            want[i] = (keep, len(group), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert got == want
