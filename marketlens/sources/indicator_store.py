"""The indicator table of all symbols, brought up to date run by run.

Layout: ``<path>/table/run=<tag>`` holds the indicator rows that a run added
or corrected, ``<path>/carries/run=<tag>`` every symbol's saved state after it.
A run reads the state of the newest earlier run and writes only its own
folders, so repeating it, or going on after a crash, changes nothing else.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.carried import Carry, advance
from marketlens.operators.indicators import INDICATOR_COLUMNS
from marketlens.session import fresh_path
from marketlens.sources.bars import clean_bars, restrict_to
from marketlens.sources.sinks import table_replace

INPUTS = ("open", "high", "low", "close", "volume")
VALUES = ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
SAVED = "symbol string, last_date date, carry string"


def _advance(key: tuple, bars: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
    """Indicator rows of one symbol's new bars; the last one also holds its new state."""
    carry = Carry(json.loads(saved["carry"].iloc[0]) if len(saved) else {})
    bars = bars.sort_values("date", ignore_index=True)
    rows = pd.concat([bars[["symbol", "date"]], advance(carry, bars)], axis=1)
    return rows.assign(carry=pd.Series({len(rows) - 1: json.dumps(carry)} if len(rows) else {}, dtype=object))


class IndicatorStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.carries = f"{self.path}/carries"

    def read(self) -> DataFrame:
        """(date, symbol) with the twelve indicators after the newest run."""
        rows = self.spark.read.schema(f"symbol string, date date, {VALUES}, run string").parquet(f"{self.path}/table")
        newest = F.max_by(F.struct(*INDICATOR_COLUMNS), "run").alias("v")
        return rows.groupBy("symbol", "date").agg(newest).select("date", "symbol", "v.*")

    def refresh(self, landed: DataFrame, new: DataFrame, run: str, first: bool = False) -> bool:
        """Take in the ``new`` loads as ``run``; true if old bars had to be read again.

        ``landed`` is all loads up to and with this run.  It is read only for
        symbols of which an earlier date is restated or arrives late; their
        rows are corrected from that date on.  Tags of later runs sort higher.
        ``first`` starts a new table.
        """
        saved = self.spark.createDataFrame([], SAVED)
        if not first:
            before = self.spark.read.schema(f"{SAVED}, run string").parquet(self.carries)
            last = before.where(F.col("run") < run).agg(F.max("run")).first()[0]
            saved = self.spark.read.schema(SAVED).parquet(f"{self.carries}/run={last}")
        fresh = new.select("symbol", "date", "loaded_at", *INPUTS)
        late = table_replace(fresh.join(saved, "symbol").where("date <= last_date").groupBy("symbol")
                             .agg(F.min("date").alias("since")), fresh_path(self.spark, "late_bars"))
        again = not late.isEmpty()
        carried = saved
        if again:
            fresh = fresh.join(late, "symbol", "left_anti").unionByName(
                restrict_to(landed.select(*fresh.columns), late))
            carried = saved.join(late, "symbol", "left_anti")
        rows = (clean_bars(fresh).drop("loaded_at").groupBy("symbol").cogroup(carried.select("symbol", "carry").groupBy("symbol"))
                .applyInPandas(_advance, f"symbol string, date date, {VALUES}, carry string"))
        rows = table_replace(rows, fresh_path(self.spark, "indicator_rows"))
        states = rows.where("carry IS NOT NULL").select("symbol", F.col("date").alias("last_date"), "carry")
        kept = rows.join(late, "symbol", "left").where("since IS NULL OR date >= since")
        values = [F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in INDICATOR_COLUMNS]
        kept.select("symbol", "date", *values).write.mode("overwrite").parquet(f"{self.path}/table/run={run}")
        (saved.join(states, "symbol", "left_anti").unionByName(states)
         .write.mode("overwrite").parquet(f"{self.carries}/run={run}"))
        return again
