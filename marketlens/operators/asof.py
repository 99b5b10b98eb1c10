"""As-of join: for each row, the last event at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def latest_event(asked: DataFrame, events: DataFrame, by: str, at: str, span: int = DAY) -> DataFrame:
    """``asked`` with ``event``: of the events with the same ``by``, the last one
    at or before the row's ``at``; NULL if there is none.

    ``at`` is a whole number in both tables, such as microseconds.  Negate it
    on both sides to find the first event at or after a row.  ``event`` is a
    struct of ``at`` and the other columns of ``events``, which in their order
    decide between events of the same time.  Repeated events change nothing.

    A key of any size is divided by stretches of ``span``.  Within a stretch a
    running maximum over both tables finds the event; what earlier stretches
    leave is carried over from one row per stretch.
    """
    others = [c for c in events.columns if c not in (by, at)]
    happened = events.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(
        by, at, F.struct(at, *others).alias("event"), F.lit(False).alias("_asked"))
    rows = (asked.withColumn("_asked", F.lit(True)).unionByName(happened, allowMissingColumns=True)
            .withColumn("_stretch", F.floor(F.col(at) / span)))
    stretch = Window.partitionBy(by, "_stretch").orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(by, "_stretch").agg(F.max("event").alias("_last"))
               .select(by, "_stretch", F.max("_last").over(earlier).alias("_carried")))
    own = rows.withColumn("event", F.max("event").over(stretch)).where("_asked")
    return (own.join(carried, [by, "_stretch"], "left")
            .select(*asked.columns, F.coalesce("event", "_carried").alias("event")))
