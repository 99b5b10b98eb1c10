"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import staged


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, in any
    direction, repeats allowed; links with a NULL end are ignored.  Returns
    ``node`` and ``root``, one row per node.

    Each round gives every tree root the smallest root beside it and then
    halves all paths, so the number of rounds grows with the logarithm of a
    component's diameter.  A node with very many links is combined before
    its rows are shuffled, and each round is written to the shared folder.
    """
    links = links.select("a", "b").filter("a != b")
    both = staged(spark, links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "links")
    roots = staged(spark, both.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("other"))
                   .select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        of_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        # The smallest root seen across a link, for the root at its other end.
        hooks = (both.join(of_b, "b").groupBy("a").agg(F.min("root_b").alias("seen"))
                 .join(of_a, "a").filter("seen < root_a")
                 .groupBy(F.col("root_a").alias("node")).agg(F.min("seen").alias("hook")))
        hooks = staged(spark, hooks, "hooks")
        if hooks.isEmpty():
            return roots
        hooked = staged(spark, roots.join(hooks, "node", "left")
                        .select("node", F.least("root", "hook").alias("root")), "hooked")
        up = hooked.select(F.col("node").alias("root"), F.col("root").alias("above"))
        once = hooked.join(up, "root").select("node", F.col("above").alias("root"))
        roots = staged(spark, once.join(up, "root").select("node", F.col("above").alias("root")), "roots")
