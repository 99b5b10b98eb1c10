"""Chat records, grading, learned rules, decontamination and personal data on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import chat, decision_list, decontamination, personal_data, quality, text_statistics

WORD = r"[^\x20\t-\r]+"


def test_every_speaker_gets_a_record_with_only_their_words_trained(spark):
    # A made-up dialogue of three people, with a repeated turn, a missing speaker and a missing text.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 😀"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, "cy", None), (1, 4, None, "who?"), (1, 5, "ann", "Bye"), (2, None, "ann", "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r["conv_id"], r["perspective"]): r for r in chat.perspectives(frame).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "cy"), (2, "ann")}
    ann = rows[1, "ann"]
    assert [m["role"] for m in ann["messages"]] == ["system", "assistant", "user", "user", "user", "assistant"]
    assert [ann["text"][s["start"]:s["end"]] for s in ann["trained_spans"]] == ["Hi 😀<|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\nHello<|im_end|>\n" in ann["text"]
    assert chat.perspectives(frame.where("false")).count() == 0


def test_long_conversations_are_divided_without_loss(spark):
    turns = spark.range(300).select(F.lit(1).alias("conv_id"), (F.col("id") % 3).alias("turn"),
                                    F.lit("ann").alias("role"), F.col("id").cast("string").alias("text"))
    rows = chat.perspectives(turns, part_turns=20).collect()
    assert len(rows) > 5
    assert sorted(int(m["content"]) for r in rows for m in r["messages"]) == list(range(300))


def test_every_part_of_a_long_dialogue_is_whole_for_every_participant(spark):
    # A made-up dialogue: two prompts, a guest who speaks once, and a turn number that is used twice.
    said = [(0, "system", "Be kind."), *((k, ["ann", "bob"][k % 2], f"say {k}") for k in range(1, 25)),
            (7, "cy", "hello"), (13, "system", "Be brief.")]
    frame = spark.createDataFrame([(i, *t) for i in (None, "", "a") for t in said],
                                  "conv_id string, turn long, role string, text string")
    rows = chat.perspectives(frame, part_turns=8).orderBy("part", "piece").collect()
    ordered = [text for _, _, text in sorted(said)]
    for conversation in (None, "", "a"):
        for me in ("ann", "bob", "cy"):
            own = [r for r in rows if (r["conv_id"], r["perspective"]) == (conversation, me)]
            parts = [[m["content"] for m in r["messages"]] for r in own]
            assert [(r["part"], r["piece"]) for r in own] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
            assert all(p[0] == "Be kind." for p in parts)
            assert [p[1] == "Be brief." for p in parts] == [False, False, False, True, True, True]
            fresh = [text for k, p in enumerate(parts) for text in p if k == 0 or text not in sum(parts[:k], [])]
            assert fresh == ordered
            trained = [r["text"][s["start"]:s["end"]] for r in own for s in r["trained_spans"]]
            assert trained == [f"{text}<|im_end|>" for _, who, text in sorted(said) if who == me]


def test_grades_hold_on_unseen_texts(spark):
    """Made-up texts whose worst words tell their grade."""
    rng = random.Random(1)
    common = [f"word{k}" for k in range(60)]
    marks = {0: ["vile"], 1: ["$$$", "meh"], 2: []}
    rows = [(i, i % 3, " ".join(rng.sample(common, 30) + marks[i % 3])) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, grade int, text string")
    model = quality.train(frame, frame.where("doc_id < 600"), "grade", 3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = quality.grade_documents(frame, model, 2)
    assert graded.columns == ["doc_id", "grade", "text", "expected_grade", "tail_probability", "kept"]
    unseen = graded.where("doc_id >= 600").toPandas()
    assert (unseen["kept"] == (unseen["grade"] == 2)).mean() > 0.97
    assert unseen.groupby("grade")["expected_grade"].mean().is_monotonic_increasing
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert quality.grade_documents(odd, model, 2).count() == 3


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, lines = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n", "a", "a b c d e a b c d e", "x\nx\n \nx", "a " * 5000, "é😀 | <b>"]
    texts += [" ".join(rng.choices(["a", "b", "c\n", "##"], k=40)) for _ in range(40)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = frame.select("i", text_statistics.statistics(F.col("text")).alias("s")).orderBy("i").collect()
    assert [tuple(r["s"])[:5] for r in rows] == [counts(t) for t in texts]


def test_learned_rules_find_the_bad_rows(spark):
    rows = spark.range(3000).select(
        (F.pmod(F.xxhash64("id"), F.lit(100)) / 100).alias("a"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) / 100).alias("b"), (F.col("id") % 3).alias("part"))
    rows = rows.withColumn("bad", (F.col("a") >= 0.8) | ((F.col("a") < 0.3) & (F.col("b") >= 0.5))).cache()
    rules = decision_list.learn(rows, ["a", "b"], n_thresholds=40)
    assert rows.where(decision_list.first_rule(rules).isNotNull() != F.col("bad")).count() < 150
    assert decision_list.learn(rows.where("false"), ["a", "b"]) == []


def test_contained_items_are_found_exactly(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(5, 60)))) for k in range(30)] + [(90, None), (91, ""), (0, "w1")]
    docs = [(None, None), (1, "")]
    for k, (_, item) in enumerate(items[:30]):
        part = item.split()
        cut = part[:max(1, int(len(part) * rng.choice([0.5, 0.8, 0.85, 0.9, 1])))]
        filler = rng.choices(words, k=rng.choice([0, 50, 2000]))
        docs += [(k, " ".join(filler + cut).upper())] * (1 + k % 2)

    def parts(text, n=5):
        w = (text or "").lower().split()
        return {" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    want = {(d, i) for d, text in docs for i, item in items
            if parts(item) and len(parts(item) & parts(text, min(5, len(item.split())))) >= 0.8 * len(parts(item))}
    doc_frame = spark.createDataFrame(docs, "doc_id long, text string")
    item_frame = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(spark, doc_frame, item_frame).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want)
    clean = decontamination.drop_contaminated(spark, doc_frame, item_frame)
    assert clean.count() == sum(d not in {w for w, _ in want} for d, _ in docs)


def test_items_of_a_few_words_are_found_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "They said Forty  two, again and again."), (2, "forty and two, again"),
                                  (3, "yes"), (4, "oh yes it is so"), (5, "yesterday it was so too")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two,"), (2, "Yes"), (3, "it is so"), (4, "said forty two, again and")],
                                  "item_id long, text string")
    found = decontamination.contaminated(spark, docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (1, 4), (3, 2), (4, 2), (4, 3)]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(spark, docs, items).orderBy("doc_id").collect()] == [2, 5]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    luhn = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in span.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_fixed_spans_equal_a_plain_search(spark):
    # All addresses and numbers are made up.
    texts = [None, "", "a@b.c@d.ee x", "a@b.c_x@d.ee", "😀 me@x.yy 1.2.3.4.5.6.7.8", "999.1.1.1 1.1.1.1",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (437) 555-0689, +49 30 12", "9" * 30000, "1 " * 20000,
             "a@" + "b." * 20000, "a" * 50000 + "@x", "1.2.3.4a@b.cc", "00000000000000001.2.3.4", "1.2.3.045 é 1.2.3.256"]
    want = [",".join(f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items()
                     for m in re.finditer(p, t or "") if valid(kind, m[0])) for t in texts]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = personal_data.find(spark, frame).orderBy("doc_id").collect()
    assert [r["base_text"] for r in rows] == want
    assert all(set(r["base_text"].split(",")) <= {*r["spans_text"].split(","), ""} for r in rows)


def test_labelers_that_agree_are_trusted():
    rng, votes = random.Random(4), collections.Counter()
    accuracy = [0.95, 0.9, 0.85, 0.6]
    for _ in range(5000):
        truth = rng.random() < 0.4
        votes["".join("+" if (rng.random() < a) == truth else "-" for a in accuracy)] += 1
    right, chance = personal_data.reliabilities(votes)
    assert np.abs(np.array(right) - accuracy).max() < 0.05
    assert chance["++++"] > 0.95 and chance["----"] < 0.05
