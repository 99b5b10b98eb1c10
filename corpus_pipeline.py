"""From raw documents to token shards in training order.

Each stage takes the documents that the one before it kept, written as
Parquet and read again, so that a lost executor never costs more than the
stage it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import common, decontamination, mixing, quality, simhash, training_order
from marketlens.llm.tokens import default_ranks
from marketlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; none if no labels tell good from bad."""
    model = quality.train(docs, read_table(spark, tables, "labels"), quality.GRADE, 3)
    return quality.grade_documents(docs, model, quality.GOOD).filter("kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Groups are those of the fingerprints' usual radius, which spares documents
    that only resemble each other; copies with more changes stay.
    """
    return simhash.drop_near_duplicates(spark, docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Items of fewer than five words don't count: answers such as "yes" are
    found in any text and say nothing about a leak.
    """
    items = read_table(spark, tables, "benchmark").filter(common.word_count(F.col("text")) >= decontamination.SHINGLE)
    return decontamination.drop_contaminated(spark, docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed_documents(spark, docs, common.word_count(F.col("text")))


def write_training_order(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents, write the shards and return their index."""
    return training_order.materialise(spark, docs, default_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix_sources),
    ("training order", write_training_order),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = common.staged(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
