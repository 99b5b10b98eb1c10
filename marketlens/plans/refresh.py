"""The indicator table kept up to date night by night."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.session import fresh_path
from marketlens.sources.indicator_store import IndicatorStore
from marketlens.sources.tables import Tables

EARLIEST, LATEST = dt.date(1970, 1, 1), dt.date(9999, 12, 31)


def refresh_nightly(store: IndicatorStore, landed: DataFrame, first_night: dt.date, last_night: dt.date) -> DataFrame:
    """One run for all loads before ``first_night``, one for each load date up
    to ``last_night`` and one for what came later; returns the table."""
    day = utc_date(F.col("loaded_at"))
    nights = [r[0] for r in landed.where(day.between(first_night, last_night)).select(day).distinct().collect()]
    runs = [(EARLIEST, first_night - dt.timedelta(1)), *((n, n) for n in sorted(nights)),
            (last_night + dt.timedelta(1), LATEST)]
    for number, (start, end) in enumerate(runs):
        store.refresh(landed.where(day <= end), landed.where(day.between(start, end)), start.isoformat(), number == 0)
    return store.read()


def indicator_refresh_job(spark: SparkSession, tables_dir: str, first_night: str = "2026-11-18",
                          last_night: str = "2026-12-01", output: str | None = None) -> DataFrame:
    """All indicators of all symbols after a first run, nightly runs and a last one."""
    store = IndicatorStore(spark, output or fresh_path(spark, "indicators"))
    return refresh_nightly(store, Tables(spark, tables_dir).daily_bars, dt.date.fromisoformat(first_night),
                           dt.date.fromisoformat(last_night))
