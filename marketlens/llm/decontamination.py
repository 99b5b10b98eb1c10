"""Search for benchmark items inside training documents.

An item is short and a document may be long, so their similarity is low even
where the document holds the whole item; what counts is containment, the share
of the item's word shingles that the document has.  Items are partitioned by
size, and each partition keeps as many minimum hashes per item as make the
search exact for it: a document with the required share of an item's shingles
always has one of them.  Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import let, shingles, staged, words

SHINGLE = 5
BROADCAST_ROWS = 2_000_000


def _word_shingles(text: Column, shorter: tuple[int, ...] = ()) -> Column:
    """The text's shingles of the usual length, then those of each ``shorter`` one."""
    return let(words(F.lower(text)), lambda w: F.concat(*[shingles(w, n) for n in (SHINGLE, *shorter)]))


def minimum_hashes(n: Column, containment: float) -> Column:
    """How many minimum hashes an item of ``n`` shingles keeps.

    Item sizes are partitioned by powers of two.  A document may lack
    ``n - ceil(containment * n)`` shingles of an item; one more than the
    largest number of a partition can't all be among them.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(n)))
    return (largest - F.ceil(F.lit(containment) * largest) + 1).cast("int")


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, containment: float = 0.8,
                 id_column: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns the document's id, ``row`` and ``check`` (hashes that tell rows
    with the same id apart by their text), the item's id and
    ``containment``, at least the asked one.  Case is ignored.  An item of
    fewer than five words is a single shingle, searched among the runs of as
    many words in each document.
    NULL and empty texts contain nothing and are contained in nothing;
    repeated items and documents give one pair.
    """
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text).alias("body"),
                        F.xxhash64(id_column, text).alias("row"), F.xxhash64(text, id_column).alias("check"))
    asked = staged(spark, items.select(F.col(item_id).alias("item"), F.array_distinct(_word_shingles(F.col(text)))
                                       .alias("parts")).filter("size(parts) > 0").distinct(), "items")
    length = F.size(F.split(F.get("parts", F.lit(0)), " "))
    shorter = tuple(sorted(r["n"] for r in asked.select(length.alias("n")).filter(F.col("n") < SHINGLE)
                           .distinct().collect()))
    hashes = F.sort_array(F.transform("parts", lambda s: F.xxhash64(s)))
    sketch = staged(spark, asked.select("item", F.explode(
        F.slice(hashes, F.lit(1), minimum_hashes(F.size("parts"), containment))).alias("hash")).distinct(), "sketch")
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    runs = _word_shingles(F.col("body"), shorter)
    found = (keyed.select("row", "check", F.explode(F.transform(runs, lambda s: F.xxhash64(s))).alias("hash"))
             .join(sketch, "hash").select("row", "check", "item").distinct())
    candidates = staged(spark, found.join(asked, "item"), "candidates")
    held = F.size(F.array_intersect("parts", "own")) / F.size("parts")
    rows = keyed.join(candidates.select("row", "check").distinct(), ["row", "check"], "left_semi")
    return (rows.select("id", "row", "check", F.array_distinct(runs).alias("own"))
            .join(candidates, ["row", "check"])
            .select(F.col("id").alias(id_column), "row", "check", F.col("item").alias(item_id),
                    held.alias("containment"))
            .filter(F.col("containment") >= containment).distinct())


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, containment: float = 0.8,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; columns are those of ``docs``."""
    pairs = contaminated(spark, docs, items, containment, id_column, text=text)
    dropped = staged(spark, pairs.select(F.col("row").alias("__row"), F.col("check").alias("__check")).distinct(),
                     "contaminated")
    return (docs.withColumns({"__row": F.xxhash64(id_column, text), "__check": F.xxhash64(text, id_column)})
            .join(dropped, ["__row", "__check"], "left_anti").select(*docs.columns))
