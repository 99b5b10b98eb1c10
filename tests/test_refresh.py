"""Indicators kept up to date in pieces against one pass over all bars."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import carried
from marketlens.operators import indicators as ind
from marketlens.sources.bars import clean_bars
from marketlens.sources.indicator_store import IndicatorStore
from tests.conftest import assert_same_rows

DAYS = 130


def landed_bars(spark, seed: int = 0):
    """Made-up bars of three symbols: missing inputs, flat stretches, restated and late sessions."""
    rng, rows = np.random.default_rng(seed), []
    for symbol in ("A", "B", "C"):
        price = 100.0
        for d in range(DAYS if symbol != "C" else 7):
            date = dt.date(2026, 1, 1) + dt.timedelta(d)
            price *= 1 + (0 if d % 11 < 3 else rng.normal(0, 0.02))
            for version in range(1 + (rng.random() < 0.03)):
                loaded = dt.datetime(2026, 1, 2, 1) + dt.timedelta(d + version * 5 + 7 * (rng.random() < 0.03))
                values = [price, price * 1.01, price * 0.98, price * (1 + version / 50), float(rng.integers(1, 9) * 1000)]
                rows.append((symbol, date, *[None if rng.random() < 0.02 else v for v in values], loaded))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, "
                                       "volume double, loaded_at timestamp")


@pytest.mark.parametrize("cuts", [[], [1], [5, 6, 7, 60], list(range(DAYS))])
def test_pieces_equal_one_pass(spark, cuts):
    bars = clean_bars(landed_bars(spark)).where("symbol = 'A'").toPandas().sort_values("date", ignore_index=True)
    carry = carried.Carry()
    got = pd.concat([carried.advance(carry, bars.iloc[a:b]) for a, b in zip([0, *cuts], [*cuts, None])], ignore_index=True)
    want = ind._recursive_group(bars, list(ind.RECURSIVE), [c for name in ind.RECURSIVE for c in ind.RECURSIVE[name][1]])
    for c in want:
        np.testing.assert_allclose(got[c], want[c], rtol=1e-9, atol=1e-9, err_msg=c)


def test_runs_of_any_cut_give_the_same_table(spark, scratch):
    landed = landed_bars(spark, 1)
    want = ind.technical_join(clean_bars(landed)).toPandas()
    starts = [dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 20), dt.datetime(2026, 4, 21), dt.datetime(2026, 4, 29)]
    store, again = IndicatorStore(spark, f"{scratch}/indicators"), []
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], dt.datetime(2027, 1, 1)])):
        for _ in range(1 + (number == 2)):  # the third run is made twice
            loads = landed.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
            again.append(store.refresh(landed.where(F.col("loaded_at") < end), loads, f"{number}", number == 0))
    assert_same_rows(store.read().toPandas(), want, rtol=1e-9)
    assert any(again) and not again[0]


def test_a_night_of_new_bars_only_leaves_old_ones_unread(spark, scratch):
    landed = clean_bars(landed_bars(spark, 2)).withColumn("loaded_at", F.date_add("date", 1).cast("timestamp"))
    last = dt.date(2026, 1, 1) + dt.timedelta(DAYS - 1)
    store = IndicatorStore(spark, f"{scratch}/indicators")
    store.refresh(landed, landed.where(F.col("date") < last), "0", first=True)
    unreadable = landed.withColumn("open", F.raise_error(F.lit("old bars were read")).cast("double"))
    assert not store.refresh(unreadable, landed.where(F.col("date") == last), "1")
    assert_same_rows(store.read().toPandas(), ind.technical_join(clean_bars(landed)).toPandas(), rtol=1e-9)
