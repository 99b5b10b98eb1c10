"""Score rules on hand-built snapshots: every branch of each rule, NULL
inputs, zero divisors, and the attach step's 0-for-missing rule."""

from __future__ import annotations

import pytest

from marketlens.operators import scores as sc

VALUES = ("sma", "wma", "ema50", "ema100", "ema200", "macd", "macd_signal", "macd_hist", "adxr",
          "fast_k", "fast_d", "obv")
SCHEMA = ", ".join(["symbol string"] + [f"{p}_{c} double" for c in VALUES for p in ("last", "prev")]
                   + ["min_sma double", "max_sma double", "min_wma double", "max_wma double"])


def snapshot(spark, rows):
    """Rows are dicts of the fields that matter; the rest are NULL."""
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def cell(v):
        return float(v) if isinstance(v, int) else v

    return spark.createDataFrame([tuple(cell(r.get(n)) for n in names) for r in rows], SCHEMA)


def scores_of(spark, rows):
    out = sc.indicator_scores(snapshot(spark, rows)).collect()
    return {r["symbol"]: r.asDict() for r in out}


def emas(a, b, c, da, db, dc):
    """Last EMA50/100/200 and the sign of each change (+1 rise, -1 fall, 0 flat)."""
    return {"last_ema50": a, "prev_ema50": a - da, "last_ema100": b, "prev_ema100": b - db,
            "last_ema200": c, "prev_ema200": c - dc}


EMA_CASES = [
    ("all_rise", emas(10, 20, 40, 1, 1, 1), 100.0),
    ("all_fall", emas(10, 20, 40, -1, -1, -1), 0.0),
    ("a_c_rise", emas(10, 20, 40, 1, -1, 1), 50 + 25 * 20 / 10 + 25 * 20 / 40),
    ("b_c_rise", emas(10, 20, 40, -1, 1, 1), 50 + 25 * 10 / 20 + 25 * 10 / 40),
    ("a_b_rise", emas(10, 20, 40, 1, 1, -1), 50 + 25 * 40 / 10 + 25 * 40 / 20),
    ("a_rises", emas(10, 20, 40, 1, -1, -1), 50 + 33.33 * 20 / 10 + 33.33 * 40 / 10),
    ("b_rises", emas(10, 20, 40, -1, 1, -1), 50 + 33.33 * 10 / 20 + 33.33 * 40 / 20),
    ("c_rises_only", emas(10, 20, 40, -1, -1, 1), 50 + 33.33 * 10 / 40 + 33.33 * 20 / 40),
    ("all_flat", emas(10, 20, 40, 0, 0, 0), 50 + 33.33 * 10 / 40 + 33.33 * 20 / 40),
    ("prev_missing", {"last_ema50": 10.0, "last_ema100": 20.0, "last_ema200": 40.0},
     50 + 33.33 * 10 / 40 + 33.33 * 20 / 40),
    ("last_missing", {"last_ema50": None, "last_ema100": 20.0, "last_ema200": 40.0}, None),
]


@pytest.mark.parametrize("name,row,want", EMA_CASES, ids=[c[0] for c in EMA_CASES])
def test_ema_branches(spark, name, row, want):
    got = scores_of(spark, [{"symbol": name, **row}])[name]["ema_score"]
    assert got == pytest.approx(want) if want is not None else got is None


def test_slope_rule_on_sma_and_wma(spark):
    rows = [
        {"symbol": "FALL", "last_sma": 8.0, "prev_sma": 9.0, "min_sma": 4.0, "max_sma": 12.0,
         "last_wma": 8.0, "prev_wma": 8.0, "min_wma": 4.0, "max_wma": 12.0},
        {"symbol": "RISE", "last_sma": 10.0, "prev_sma": 9.0, "min_sma": 4.0, "max_sma": 12.0,
         "last_wma": 10.0, "prev_wma": 9.0, "min_wma": 4.0, "max_wma": 12.0},
        {"symbol": "ZERO", "last_sma": 1.0, "prev_sma": 2.0, "min_sma": 0.0, "max_sma": 2.0,
         "last_wma": None, "prev_wma": 3.0, "min_wma": 1.0, "max_wma": 3.0},
    ]
    got = scores_of(spark, rows)
    assert got["FALL"]["sma_score"] == pytest.approx(50 + 50 * 8 / 4)
    assert got["FALL"]["wma_score"] == 50.0
    assert got["RISE"]["sma_score"] == pytest.approx(50 - 50 * 12 / 10)
    assert got["RISE"]["wma_score"] == pytest.approx(50 - 50 * 12 / 10)
    assert got["ZERO"]["sma_score"] is None
    assert got["ZERO"]["wma_score"] == 50.0


def test_threshold_rules(spark):
    rows = [
        {"symbol": "UP", "last_macd": 2.0, "last_macd_signal": 1.0, "last_macd_hist": 1.0, "last_adxr": 25.5,
         "last_fast_k": 60.0, "last_fast_d": 50.0, "last_obv": 10.0, "prev_obv": 5.0},
        {"symbol": "DOWN", "last_macd": 1.0, "last_macd_signal": 2.0, "last_macd_hist": -1.0, "last_adxr": 19.9,
         "last_fast_k": 40.0, "last_fast_d": 50.0, "last_obv": 5.0, "prev_obv": 10.0},
        {"symbol": "MID", "last_macd": 2.0, "last_macd_signal": 1.0, "last_macd_hist": -1.0, "last_adxr": 25.0,
         "last_fast_k": 50.0, "last_fast_d": 50.0, "last_obv": 5.0, "prev_obv": 5.0},
        {"symbol": "NULLS"},
    ]
    got = scores_of(spark, rows)
    assert [got["UP"][k] for k in ("macd_score", "adxr_score", "stoch_rsi_score", "obv_score")] == [100.0] * 4
    assert [got["DOWN"][k] for k in ("macd_score", "adxr_score", "stoch_rsi_score", "obv_score")] == [0.0] * 4
    assert [got["MID"][k] for k in ("macd_score", "adxr_score", "stoch_rsi_score", "obv_score")] == [50.0] * 4
    assert [got["NULLS"][k] for k in ("macd_score", "adxr_score", "stoch_rsi_score", "obv_score")] == [50.0] * 4
    assert got["NULLS"]["sma_score"] == 50.0
    assert got["NULLS"]["ema_score"] is None
    assert got["NULLS"]["technical_score"] is None


def test_technical_score_weights(spark):
    row = {"symbol": "W", **emas(10, 20, 40, 1, 1, 1), "last_sma": 10.0, "prev_sma": 10.0,
           "last_wma": 10.0, "prev_wma": 10.0, "last_macd": 2.0, "last_macd_signal": 1.0, "last_macd_hist": 1.0,
           "last_adxr": 30.0, "last_fast_k": 1.0, "last_fast_d": 2.0, "last_obv": 3.0, "prev_obv": 1.0}
    got = scores_of(spark, [row])["W"]
    want = 0.15 * 50 + 0.25 * 100 + 0.10 * 50 + 0.15 * 100 + 0.10 * 100 + 0.15 * 0 + 0.10 * 100
    assert got["technical_score"] == pytest.approx(want)


def test_attach_score_zero_for_missing_and_null_kept(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("C", 1)], "symbol string, day int")
    scores = spark.createDataFrame([("A", 42.0), ("C", None)], "symbol string, technical_score double")
    got = {(r["symbol"], r["day"]): r["score"] for r in sc.attach_score(rows, scores).collect()}
    assert got == {("A", 1): 42.0, ("A", 2): 42.0, ("B", 1): 0.0, ("C", 1): None}
