"""The jobs over the document table against plain Python, and texts that strain the operators."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import personal_data, quality, queries, training_order
from marketlens.llm.tokens import default_ranks, tokenizer
from marketlens.session import fresh_path
from tests.llm.test_text_operators import PATTERNS, valid

WORD = re.compile(r"[^\x20\x09-\x0D]+")

@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture
def texts(spark, tables) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def plain_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
            if valid(kind, m[0])]


def test_personal_data_columns(spark, tables, texts):
    rows = queries.personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r["doc_id"]])
        count = Counter(s.split(":")[0] for s in base)
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == tuple(count[k] for k in PATTERNS)
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(base) <= set(spans)
        order = [(list(PATTERNS).index(k), int(s)) for k, s, _ in (x.split(":") for x in spans)]
        assert order == sorted(order)


def test_thousands_of_numbers_keep_their_places(spark):
    # Made-up numbers: valid and invalid cards, addresses and phones, and plain figures.
    kinds = ["4111 1111 1111 1111", "4111 1111 1111 1112", "12", "é 7.7.7.7", "300.1.1.1", "+49 30 1234567", "a@b.example"]
    text = ", ".join(kinds[i * i % 7] for i in range(3000))
    found = personal_data.find(spark, spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["base_text"].split(",") == plain_spans(text)


def test_rule_columns(spark, tables, texts):
    for r in queries.quality_rules(spark, tables).collect():
        words = WORD.findall(texts[r["doc_id"]])
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [line for line in texts[r["doc_id"]].split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r["doc_id"]])),
                len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_shard_columns(spark, tables, texts):
    rows = queries.document_shards(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_columns(spark, tables, texts):
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    total, taken, target = Counter(), Counter(), {}
    for i, text in texts.items():
        total[source[i]] += len(WORD.findall(text))
    for r in queries.source_mix(spark, tables).collect():
        own = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (len(WORD.findall(texts[r["doc_id"]])), total[own])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[own] += r["taken"]
        target[own] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)


@pytest.mark.parametrize("labels", [[], [(-1, 1, 0), (-2, 0, 1)], [(1, 0, 0), (2, 0, 0)]])
def test_without_usable_labels_every_document_stays(spark, labels):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(9)], "doc_id long, text string")
    folder = fresh_path(spark, "labels")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, folder).count() == 9
    assert quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), quality.GRADE, 3) is None


@pytest.mark.parametrize("blank", [" ", "\n", "\t "])
def test_long_runs_of_blanks_decode_to_themselves(blank):
    coder = tokenizer(default_ranks())
    text = f"before{blank * 2_000_000}after"
    assert coder.encoding.decode(coder.encode(text).tolist()) == text


@pytest.mark.parametrize("max_tasks", [2, 100])
def test_every_record_lies_where_the_permutation_puts_it(spark, max_tasks):
    length, per_shard = 16, 7
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 9)) for i in range(200)], "doc_id long, text string").coalesce(1)
    index = training_order.materialise(spark, docs, default_ranks(), length, per_shard, key=5, max_tasks=max_tasks).collect()
    coder = tokenizer(default_ranks())
    flat = [i for r in docs.collect() if r["text"] for i in [*coder.encode(r["text"]).tolist(), coder.end]]
    flat += [coder.end] * (-len(flat) % length)
    records = np.array(flat, dtype="<u2").reshape(-1, length)
    slots = training_order.permute(np.arange(len(records)), len(records), 5)
    assert {r["slot"]: r["crc32"] for r in index} == {int(s): zlib.crc32(x.tobytes()) for s, x in zip(slots, records)}
    assert all((r["shard"], r["record"]) == divmod(r["slot"], per_shard) for r in index)
