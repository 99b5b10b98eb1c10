"""What was known on a day: past screens repeated without later bars.

Bars are restated, and some load days or weeks late.  Each version of a bar is
therefore given the days on which it was the newest one known, and a screen of
day D sees only the versions whose days include D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.operators import indicators as ind
from marketlens.operators.asof import latest_event
from marketlens.sources.bars import by_symbol

NEWEST = 5
YEAR = 366


def run_dates(landed: DataFrame) -> DataFrame:
    """The UTC days on which bars were loaded, as ``run_date``."""
    return landed.select(utc_date(F.col("loaded_at")).alias("run_date")).distinct()


def known_volumes(landed: DataFrame) -> DataFrame:
    """``symbol``, ``date``, ``volume`` and the days ``since`` and ``until``
    (exclusive, NULL if open) on which this was the bar's newest version.

    Versions that another one replaced on the same day, and those without a
    volume, have no row.
    """
    since = F.greatest(utc_date(F.col("loaded_at")), F.col("date"))
    versions = (landed.groupBy("symbol", "date", since.alias("since"))
                .agg(F.max_by("volume", "loaded_at").alias("volume")))
    following = F.lead("since").over(Window.partitionBy("symbol", "date").orderBy("since"))
    return versions.withColumn("until", following).where("volume IS NOT NULL")


def newest_volumes(landed: DataFrame, days: DataFrame) -> DataFrame:
    """Per ``run_date`` of ``days`` and symbol, ``newest``: the dates and
    volumes of the five newest bars with a volume known by then, newest first.

    A bar can't be among them once the five bars after it are known for good,
    so each is matched with the few days until then, not with all later ones.
    """
    known = known_volumes(landed)
    settled = (known.groupBy("symbol", "date").agg(F.max_by(F.struct("since", "until"), "since").alias("last"))
               .select("symbol", "date", F.when(F.col("last.until").isNull(), F.col("last.since")).alias("settled")))
    after = by_symbol().rowsBetween(1, NEWEST)
    passed = settled.select("symbol", "date", F.when(F.count("settled").over(after) == NEWEST,
                                                     F.max("settled").over(after)).alias("passed"))
    end = F.least("until", "passed", F.date_add(days.agg(F.max("run_date")).scalar(), 1))
    seen = (known.join(passed, ["symbol", "date"]).withColumn("end", end).where("since < end")
            .select("symbol", "date", "volume", F.explode(F.sequence("since", F.date_sub("end", 1))).alias("run_date")))
    bars = F.sort_array(F.collect_list(F.struct("date", "volume")), asc=False)
    return (seen.join(days, "run_date").groupBy("run_date", "symbol")
            .agg(F.slice(bars, 1, NEWEST).alias("newest")))


def surge(newest: Column) -> Column:
    """The newest volume less the mean of up to three before it, not counting
    the oldest of five; NULL for a single bar."""
    n = F.size(newest)
    base = F.slice(newest, F.greatest(n - 3, F.lit(1)), F.least(n - 1, F.lit(3)))
    total = F.aggregate(base, F.lit(0.0), lambda sum_, bar: sum_ + bar["volume"])
    return F.when(n >= 2, F.get(newest, F.lit(0))["volume"] - total / F.size(base))


def replayed_screens(landed: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest volume surges of every day on which bars were loaded.

    ``members`` has ``page_id``, ``fetched_at`` and ``symbol``.  A day's
    members are those of the newest page fetched by its end, or of the
    earliest page if none is that old.
    """
    days = run_dates(landed)
    pages = members.select("page_id", F.unix_micros("fetched_at").alias("at")).distinct().withColumn("one", F.lit(1))
    ends = (F.unix_date(F.col("run_date")).cast("long") + 1) * F.lit(86_400_000_000) - 1
    # A page's year is a wide enough stretch: there are a few pages a month and one row per day.
    page_of = latest_event(days.withColumn("at", ends).withColumn("one", F.lit(1)), pages, "one", "at",
                           YEAR * 86_400_000_000)
    first = pages.agg(F.min_by("page_id", F.struct("at", -F.col("page_id")))).scalar()
    page_of = page_of.select("run_date", F.coalesce("event.page_id", first).alias("page_id"))
    listed = landed.join(members.select("symbol").distinct(), "symbol", "left_semi")
    surges = (newest_volumes(listed, days).select("run_date", "symbol", surge(F.col("newest")).alias("volume_increase"))
              .where("volume_increase IS NOT NULL"))
    rank = F.row_number().over(Window.partitionBy("run_date").orderBy(F.desc("volume_increase"), "symbol"))
    return (surges.join(page_of, "run_date").join(members.select("page_id", "symbol"), ["page_id", "symbol"], "left_semi")
            .withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("run_date", "symbol", "rank", "volume_increase"))


def with_forward_return(picks: DataFrame, bars: DataFrame, sessions: int = 3) -> DataFrame:
    """``picks`` with the date of the symbol's first clean bar on or after
    ``run_date``, and the return from there over ``sessions`` bars.  Both are
    NULL where such a bar is missing."""
    mine = bars.join(picks.select("symbol").distinct(), "symbol", "left_semi")
    later = F.lead("adjusted_close", sessions).over(by_symbol())
    priced = ind.adjusted_close(mine).select(
        "symbol", (-F.unix_date("date")).alias("at"), F.col("date").alias("entry_date"),
        (F.try_divide(later, F.col("adjusted_close")) - 1).alias("forward_return"))
    found = latest_event(picks.withColumn("at", -F.unix_date("run_date")), priced, "symbol", "at", YEAR)
    return found.select(*picks.columns, "event.entry_date", "event.forward_return")
