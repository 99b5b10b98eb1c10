"""Properties of the plans: indicators depend only on the past and not on
row order or partitioning; the fundamental score stays within [0, 100]."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.plans import fundamental
from marketlens.sources import bars as bar_src
from marketlens.sources.tables import Tables

from .conftest import assert_same_rows

CUTOFF = "2024-06-28"


def _joined(landed):
    return ind.technical_join(bar_src.clean_bars(landed))


def test_appending_bars_never_changes_earlier_values(spark, sf001):
    landed = Tables(spark, sf001).daily_bars
    full = _joined(landed).where(F.col("date") <= CUTOFF)
    cut = _joined(landed.where(F.col("date") <= CUTOFF))
    assert_same_rows(cut.toPandas(), full.toPandas(), rtol=1e-12)


def test_row_order_and_partition_count_do_not_matter(spark, sf001):
    landed = Tables(spark, sf001).daily_bars
    shuffled = landed.repartition(7).orderBy(F.rand(11)).repartition(3)
    assert_same_rows(_joined(shuffled).toPandas(), _joined(landed).toPandas(), rtol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fundamental_score_within_bounds(spark, data_root, folder):
    scored = fundamental.fundamental_score(spark, os.path.join(data_root, folder))
    bad = scored.where((F.col("fundamental_score") < -1e-9) | (F.col("fundamental_score") > 100 + 1e-9))
    assert scored.where(F.col("fundamental_score").isNotNull()).count() > 0
    assert bad.count() == 0
