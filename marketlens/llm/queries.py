"""Corpus jobs over a folder of landed text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    chat,
    common,
    decision_list,
    decontamination,
    exact_duplicates,
    mixing,
    personal_data,
    quality,
    sharding,
    simhash,
    text_statistics,
    training_order,
    vector_clusters,
)
from marketlens.llm.tokens import default_ranks
from marketlens.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents written to shards by consistent hashing of their id.

    ``size`` is the text's UTF-8 bytes plus 16 for its record header;
    ``grown_shard`` is the place with one more shard; a NULL text counts as
    empty.
    """
    written = sharding.write_shards(spark, read_table(spark, tables, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                          sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", common.word_count(F.col("text")).alias("words"))
    return (mixing.mix(spark, docs, F.col("words"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies") + F.col("part")).alias("taken")))


def training_order_index(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded and written in training order; one row per sequence."""
    return training_order.materialise(spark, read_table(spark, tables, "documents"), default_ranks())


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document and whether fixed and learned rules keep it.

    A document fails the fixed rules with fewer than ten words or with over a
    fifth of them in repeated windows.  Further rules are learned from the
    documents that pass and have a quality label; ``rule`` names the one that
    rejects a document.  A NULL text has no words; documents without a label,
    or with a NULL id, are judged like any other.
    """
    counts = common.staged(spark, read_table(spark, tables, "documents").select(
        "doc_id", text_statistics.statistics(F.col("text")).alias("s")).select("doc_id", "s.*"), "statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    per_word = {"word_length": "word_chars", "symbols": "n_symbols", "repeated": "n_repeat_words",
                "distinct": "n_distinct_words", "capitals": "n_capitals", "repeated_lines": "n_dup_lines"}
    measured = counts.withColumn("base_failed", failed).withColumns(
        {name: F.col(count) / F.greatest("n_words", F.lit(1)) for name, count in per_word.items()})
    labels = (read_table(spark, tables, "labels").filter("quality IS NOT NULL")
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    labelled = common.staged(spark, measured.filter("NOT base_failed").join(labels, "doc_id")
                             .select("bad", "n_words", *per_word, F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("part")),
                             "labelled")
    rules = decision_list.learn(labelled, ["n_words", *per_word])
    return (measured.withColumn("rule", decision_list.first_rule(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return chat.perspectives(read_table(spark, tables, "conversations"))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document and whether it is kept as good text."""
    docs = read_table(spark, tables, "documents")
    model = quality.train(docs, read_table(spark, tables, "labels"), quality.GRADE, 3)
    return quality.grade_documents(docs.select("doc_id", "text"), model, quality.GOOD).drop("text")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the benchmark items that they contain."""
    return (decontamination.contaminated(spark, read_table(spark, tables, "documents"),
                                         read_table(spark, tables, "benchmark")).drop("row", "check"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    found = personal_data.find(spark, read_table(spark, tables, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2("base_text", 256).alias("base_sha256"),
                        F.col("spans_text").alias("spans"))


def exact_copies(spark: SparkSession, tables: str, batches: int = 2) -> DataFrame:
    """Groups of documents with equal texts, found batch by batch.

    Documents are dealt to ``batches`` by their hashed id and added one batch
    after another, each screened against the ones before.  White space and
    NULL don't count; of each group the longest text stays, then the smallest
    id.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches).cast("long"))
    snapshots: list[exact_duplicates.Snapshot] = []
    for number in range(batches):
        snapshots.append(exact_duplicates.add_batch(spark, docs.filter(batch == number), snapshots))
    return exact_duplicates.duplicates(spark, snapshots).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def embedding_clusters(spark: SparkSession, tables: str, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster of every embedding with exactly ``size`` finite components.

    Components are scaled by 256 and rounded down to integers.  The first
    centroids are the vectors with the smallest hashes of ``seed`` and id.
    """
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return vector_clusters.cluster(spark, vectors.filter(usable).withColumn("vector", scaled), order)
