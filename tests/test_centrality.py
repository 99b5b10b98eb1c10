"""Central tickers against the solved linear equations."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from marketlens.operators import centrality

ARTICLE = "article_id long, ticker_sentiment array<struct<ticker: string, relevance_score: double>>"


def solved(rows: list[tuple[int, list[str | None]]]) -> dict[str, tuple]:
    named = defaultdict(set)
    for article, tickers in rows:
        named[article] |= {t for t in tickers if t is not None}
    names = sorted(set().union(*named.values()))
    n = len(names)
    together = np.zeros((n, n))
    for tickers in named.values():
        for a in tickers:
            for b in tickers - {a}:
                together[names.index(a), names.index(b)] += 1
    total = together.sum(axis=0)
    passed = np.where(total > 0, together / np.maximum(total, 1), 1 / n)
    c = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {t: (sum(t in s for s in named.values()), int((together[k] > 0).sum()), c[k]) for k, t in enumerate(names)}


def check(got: list, want: dict[str, tuple]) -> None:
    assert {r["ticker"]: (r["articles"], r["partners"]) for r in got} == {t: w[:2] for t, w in want.items()}
    assert sum(r["centrality"] for r in got) == pytest.approx(1, abs=1e-5)
    for r in got:
        assert r["centrality"] == pytest.approx(want[r["ticker"]][2], rel=1e-4)


@pytest.mark.parametrize("rows", [
    [(1, ["A", "B", "B", None]), (1, ["C"]), (2, ["A", "B"]), (3, ["LONE"]), (4, ["OTHER"]), (5, [])],
    [(1, ["A"]), (2, ["B"])],
])
def test_made_up_articles(spark, rows):
    frame = spark.createDataFrame([(i, [(t, 0.5) for t in tickers]) for i, tickers in rows], ARTICLE)
    check(centrality.central_tickers(spark, frame).collect(), solved(rows))


def test_no_articles_name_no_tickers(spark):
    assert centrality.central_tickers(spark, spark.createDataFrame([], ARTICLE)).count() == 0
