"""Mixing of sources to target weights.

Every source gets a word budget from its weight; documents are then taken in
a random but repeatable order until the budget is met to the word, starting
over where it exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.common import SPACE, staged


def budgets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int = 3) -> DataFrame:
    """``target`` of each source, given one row per ``source`` with its ``source_size``.

    Sources in code point order, NULL last, get ``weights`` in turn, starting
    over when they run out.  The targets share the total of all sizes by
    weight, but none is above ``max_epochs`` times its source; what such a
    source can't take goes to the others by weight, until none is above.
    With sources ordered by how soon they reach their limit, the limited ones
    come first, and running sums find the last of them.  The windows hold one
    row per source, never documents.
    """
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ranked = (sizes.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))
              .withColumn("ratio", limit / F.col("weight")))
    rest = W.orderBy("ratio", "source").rowsBetween(0, W.unboundedFollowing)
    earlier = W.orderBy("ratio", "source").rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    shared = ranked.withColumn("share", left / F.sum("weight").over(rest))
    # The first source below its limit fixes what one unit of weight is worth.
    below = F.col("ratio") > F.col("share")
    worth = F.min_by(F.when(below, F.col("share")), F.when(below, F.struct("ratio", "source"))).over(W.partitionBy())
    return (shared.withColumn("worth", worth)
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("weight") * F.col("worth"), limit)).alias("target")))


def mix(spark: SparkSession, docs: DataFrame, size: Column, weights: tuple[float, ...] = (1, 2, 3),
        source: str = "source", key: str = "doc_id", seed: int = 7, max_epochs: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns the columns of ``docs`` with ``size``, ``source_size``,
    ``target`` (both of the document's source), ``copies``, the number of
    times that the mix holds the whole document, and ``part``, the words that
    it takes of one more copy.  Only the document at a source's cut has such a
    part, so each source meets its target to the word.  NULL is a source like
    any other.  Documents without words count as taken with the others around
    them.  Repeated rows are separate documents; reruns take the same rows.
    Columns of ``docs`` with the names of added ones are replaced.

    Rows are range-partitioned by source and hashed key, so a large source
    spreads over many tasks.  Running totals are taken over tasks first, and
    only the one task that holds a source's cut is summed row by row.
    """
    rows = docs.withColumn("__size", size.cast("long")).withColumn("__source", F.col(source))
    order = ["__source", "__key", "__size", "__tie"]
    staged_rows = staged(
        spark, rows.withColumn("__key", F.xxhash64(F.lit(seed), F.col(key)))
        .withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .drop("__key", "__tie").withColumn("__row", F.monotonically_increasing_id()), "mix")

    task = F.shiftright("__row", 33).alias("task")
    per_task = staged(spark, staged_rows.groupBy(F.col("__source").alias("source"), task)
                      .agg(F.sum("__size").alias("words")), "task-sizes")
    sizes = per_task.groupBy("source").agg(F.sum("words").alias("source_size"))
    # Rounded before it is divided, so that a target just below a whole epoch counts as one.
    wanted = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    plan = staged(spark, budgets(sizes, weights, max_epochs).withColumn("epochs", epochs.cast("int"))
                  .withColumn("rest", wanted - F.col("epochs") * F.col("source_size")),
                  "budgets")

    # The task in which the started epoch ends, and the last row that it takes there.
    before = F.coalesce(F.sum("words").over(W.partitionBy("source").orderBy("task")
                                            .rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_tasks = (per_task.withColumn("before", before).alias("t")
                  .join(plan.alias("p"), F.expr("t.source <=> p.source"))
                  .filter("before <= rest AND rest < before + words")
                  .select("t.source", "t.task", "before", "rest"))
    within = F.coalesce(F.sum("__size").over(W.partitionBy("__source").orderBy("__row")
                                             .rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    cuts = (staged_rows.select("__source", "__size", "__row", task).alias("r")
            .join(open_tasks.alias("o"), F.expr("r.task = o.task AND r.__source <=> o.source"))
            .withColumn("part", F.col("rest") - F.col("before") - within)
            .filter("part < __size").groupBy("o.source")
            .agg(F.min(F.struct("__row", "part")).alias("cut")).select("source", "cut"))
    cuts = staged(spark, plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
                  .select("p.*", "c.cut"), "cuts")
    kept = [F.col(f"r.`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies", "part")]
    return (staged_rows.alias("r").join(cuts.alias("c"), F.expr("r.__source <=> c.source"))
            .select(*kept, F.col("__size").alias("size"), "c.source_size", "c.target",
                    (F.col("epochs") + F.coalesce((F.col("__row") < F.col("cut.__row")).cast("int"), F.lit(0)))
                    .alias("copies"),
                    F.when(F.col("__row") == F.col("cut.__row"), F.col("cut.part")).otherwise(0).alias("part")))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word; all of a text with fewer."""
    body = F.regexp_replace(text, f"^{SPACE}+", "")
    beyond = F.get(F.split(body, SPACE + "+", n + 1), n)
    return F.when(beyond.isNull(), body).otherwise(
        F.rtrim(F.substring(body, F.lit(1), F.length(body) - F.length(beyond))))


def mixed_documents(spark: SparkSession, docs: DataFrame, size: Column, text: str = "text",
                    **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns are those of ``docs``.

    The one document at a source's cut also appears with its first words only.
    """
    taken = mix(spark, docs, size, **options)
    copies = F.when(F.col("copies") > 0, F.array_repeat(F.lit(0).cast("long"), F.col("copies"))).otherwise(F.array())
    last = F.when(F.col("part") > 0, F.array("part")).otherwise(F.array())
    rows = taken.withColumn("__part", F.explode(F.concat(copies.cast("array<bigint>"), last.cast("array<bigint>"))))
    cut = F.when(F.col("__part") > 0, first_words(F.col(text), F.col("__part").cast("int"))).otherwise(F.col(text))
    return rows.withColumn(text, cut).select(*docs.columns)
