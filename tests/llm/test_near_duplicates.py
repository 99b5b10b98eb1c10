"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import simhash
from marketlens.llm.components import connected_components


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], radius: int) -> list[int]:
    """The first index of each value's group."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(values))]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    long = [" ".join(rng.choices(["sun", "Moon", "star", "sky", "é"], k=80)) for _ in range(12)]
    near = [text + " end" for text in long[:6]]
    return [None, "", " \n", "one", "ONE", "one two", *long, *near, long[0], long[0]]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == groups(prints, 3)
    kept = sorted(r["doc_id"] for r in simhash.drop_near_duplicates(spark, docs).collect())
    assert kept == sorted(set(groups(prints, 3)))


def test_one_of_repeated_rows_stays_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "other words here")], "doc_id long, text string")
    assert simhash.near_duplicates(spark, docs).count() == 3
    assert simhash.drop_near_duplicates(spark, docs).count() == 2
    assert simhash.near_duplicates(spark, docs.where("false")).count() == 0


def test_bit_planes_give_exact_distances():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 150, dtype=np.uint64)
    prints[1::2] = prints[::2] ^ (np.uint64(1) << rng.integers(0, 63, 75).astype(np.uint64))
    for radius in (1, 2, 3, 6):
        hits = simhash.near(prints, simhash.planes_of(prints), radius)
        bits = np.unpackbits(hits.view(np.uint8), axis=1, bitorder="little")[:, :len(prints)]
        assert (bits == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


def test_comparison_ends_once_all_others_are_too_far(monkeypatch):
    read, planes_of = [], simhash.planes_of

    class Planes(np.ndarray):
        def __getitem__(self, bit):
            read.append(bit)
            return np.asarray(self)[bit]

    monkeypatch.setattr(simhash, "planes_of", lambda prints: planes_of(prints).view(Planes))
    prints = np.random.default_rng(0).integers(0, 2**63, 700, dtype=np.uint64)
    assert len(simhash.spanning_links(prints, 3)[0]) == 0
    assert max(read) < simhash.BITS - 1
    prints[650] = prints[3] ^ np.uint64(5)
    heads, members = simhash.spanning_links(prints, 3)
    assert (heads.tolist(), members.tolist()) == ([prints[3]], [prints[650]])


def test_a_divided_file_loses_no_link(spark):
    """A made-up chain of neighbours, with files far larger than a part."""
    chain = [0]
    for k in range(60):
        chain.append(chain[-1] ^ 1 << k)
    prints = spark.createDataFrame([(c,) for c in chain], "fingerprint long")
    links = simhash.near_links(prints, 3, file_rows=7)
    assert connected_components(spark, links).agg(F.count_distinct("root")).first()[0] == 1
