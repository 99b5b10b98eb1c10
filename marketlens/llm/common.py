"""Text expressions and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.session import fresh_path

# A word is a run of bytes other than the space and the ASCII controls 9 to 13.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    reads it (also inside nested lambdas)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text as an array; no words for a NULL text."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hashed_windows(word_array: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` words, in order; none for a shorter text."""

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))

    return let(word_array, windows)


def shingles(word_array: Column, n: int) -> Column:
    """All runs of ``n`` words as text, joined by a space; the whole sequence
    if there are fewer words, nothing if there are none."""

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - n, F.lit(0))
        return F.when(F.size(w) == 0, F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(w, i + 1, n), " ")))

    return let(word_array, runs)


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared location and read it back.

    What follows survives the loss of any executor, and values such as row
    identifiers stay fixed once written.
    """
    path = fresh_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ranked(spark: SparkSession, rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, the place in its group from 0, for groups of any size.

    Rows are range-partitioned and written; only counts per task are summed,
    so no task holds a whole group.  Columns of ``group`` must not be NULL.
    """
    keys = [*group, *order]
    placed = staged(spark, rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("__row", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("__row", 33).alias("__task")  # the upper bits name the writing task
    earlier = W.partitionBy(*group).orderBy("__task").rowsBetween(W.unboundedPreceding, -1)
    runs = (placed.groupBy(*group, task).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
            .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))))
    return (placed.withColumn("__task", task).join(runs, [*group, "__task"])
            .select(*rows.columns, (F.col("__row") - F.col("__first") + F.col("__before")).alias("rank")))


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
