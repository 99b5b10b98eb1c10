"""Sharding, mixing, training order and token counts: exact accounts of every row."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import common, mixing, sharding, token_counts, training_order
from marketlens.llm.tokens import default_ranks, tokenizer

DOCS = "doc_id long, text string, source string, slot string"


def documents(spark):
    """Made-up documents: uneven sources, one without a name, NULL and empty texts, repeated rows."""
    rows = [(i, "word " * (i % 13), "abc"[min(i % 7, 2)], "x") for i in range(150)]
    rows += [(500, None, "a", "x"), (501, "", None, "x"), (None, "no id", None, "x"), (7, "word " * 7, "a", "x")]
    return spark.createDataFrame(rows + rows[:3], DOCS)


def test_added_shards_take_rows_only_into_themselves():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000, dtype=np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert (before == 0).all()
    for shards in range(2, 30):
        after = sharding.jump_hash(keys, shards)
        assert ((after == before) | (after == shards - 1)).all()
        assert abs((after == shards - 1).mean() * shards - 1) < 0.15
        before = after


def test_written_shards_hold_every_row_once(spark):
    docs = documents(spark)
    rows = sharding.write_shards(spark, docs, 5).toPandas()
    assert len(rows) == docs.count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.write_shards(spark, docs.where("false"), 5).count() == 0


@pytest.mark.parametrize("sizes", [[10, 20, 30], [1, 1000, 5], [0, 4, 4, 4, 9000], [7]])
def test_budgets_share_everything_within_the_limits(spark, sizes):
    frame = spark.createDataFrame([(chr(97 + i), n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.budgets(frame, (1, 2, 3)).collect()}
    open_, target, left = set(range(len(sizes))), {}, float(sum(sizes))
    while open_:  # give everyone their share, fix those above their limit, start over
        unit = left / sum(i % 3 + 1 for i in open_)
        over = {i for i in open_ if unit * (i % 3 + 1) >= 3 * sizes[i]}
        if not over:
            target |= {i: unit * (i % 3 + 1) for i in open_}
            break
        target |= {i: 3.0 * sizes[i] for i in over}
        left -= sum(target[i] for i in over)
        open_ -= over
    assert [got[chr(97 + i)] for i in range(len(sizes))] == pytest.approx([target[i] for i in range(len(sizes))])


def test_mix_meets_each_budget_to_the_word(spark):
    docs = documents(spark)
    size = common.word_count(F.col("text"))
    rows = mixing.mix(spark, docs, size).toPandas()
    assert len(rows) == docs.count()
    rows["taken"] = rows["size"] * rows["copies"] + rows["part"]
    assert (rows["taken"] <= 3 * rows["size"]).all()
    for _, source in rows.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 0.5
    mixed = mixing.mixed_documents(spark, docs, size)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(size)).first()[0] == rows["taken"].sum()
    assert mixing.mixed_documents(spark, docs.where("false"), size).count() == 0


def test_a_target_just_below_the_whole_source_takes_all_of_it(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 12), (3, "b", 9)], "doc_id long, source string, words long")
    rows = mixing.mix(spark, docs, F.col("words"), weights=(1, 2)).collect()
    assert {r["doc_id"]: r["size"] * r["copies"] + r["part"] for r in rows} == {1: 10, 2: 12, 3: 9}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_hits_every_place_once(n):
    assert sorted(training_order.permute(np.arange(n), n, key=3)) == list(range(n))


def test_shards_hold_all_tokens_in_equal_records(spark, scratch):
    docs = documents(spark)
    index = training_order.materialise(spark, docs, default_ranks(), length=16, per_shard=5, path=f"{scratch}/order")
    rows = index.toPandas().sort_values("slot")
    assert list(rows["slot"]) == list(range(len(rows)))
    coder = tokenizer(default_ranks())
    content = {r["path"]: bytes(r["content"]) for r in
               spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/order").collect()}
    written = np.concatenate([training_order.records(c, 16) for c in content.values()])
    assert sorted(zlib.crc32(r.tobytes()) for r in written) == sorted(rows["crc32"])
    want = collections.Counter(t for r in docs.collect() for t in coder.encode(r["text"]).tolist())
    assert collections.Counter(written[written != coder.end].tolist()) == want
    assert training_order.materialise(spark, docs.where("false"), default_ranks()).count() == 0


@pytest.mark.parametrize("variety", [2, 40])
def test_separator_scan_crosses_blocks(spark, scratch, variety):
    rng, want = np.random.default_rng(variety), []
    for file, size in enumerate((900, 0, 333)):
        ids = rng.integers(0, variety, size).astype("<u2")
        ids.tofile(f"{scratch}/{file}")
        first = 0
        for place in np.flatnonzero(ids == 0):
            want.append((str(file), first, place - first, True))
            first = place + 1
        if first < size:
            want.append((str(file), first, size - first, False))
    rows = token_counts.document_tokens(spark, scratch, 0, block_bytes=64).collect()
    assert sorted((r["file"][-1], r["first"], r["n_tokens"], r["ended"]) for r in rows) == sorted(want)
