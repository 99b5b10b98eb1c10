"""Technical scores from the newest rows of each symbol's indicators.

``indicator_snapshot`` reduces each symbol's recent rows to one row of
last/previous values and SMA/WMA extremes with a single aggregation; every
score is then plain column arithmetic on that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import INDICATOR_COLUMNS
from marketlens.sources.bars import by_symbol

# Weights of the seven indicator scores in the technical score.
TECHNICAL_WEIGHTS = {
    "sma_score": 0.15,
    "ema_score": 0.25,
    "wma_score": 0.10,
    "macd_score": 0.15,
    "adxr_score": 0.10,
    "stoch_rsi_score": 0.15,
    "obv_score": 0.10,
}

# Coefficient the single-rise EMA branches use, as a literal.
EMA_THIRD = 33.33


def _snapshot_aggregates() -> list[tuple[str, Column]]:
    """The snapshot's aggregates over rows numbered ``_rn`` newest first."""
    rn = F.col("_rn")
    picks = []
    for c in INDICATOR_COLUMNS:
        picks.append((f"last_{c}", F.max(F.when(rn == 1, F.col(c)))))
        picks.append((f"prev_{c}", F.max(F.when(rn == 2, F.col(c)))))
    return picks + [("min_sma", F.min("sma")), ("max_sma", F.max("sma")),
                    ("min_wma", F.min("wma")), ("max_wma", F.max("wma"))]


def indicator_snapshot(recent: DataFrame) -> DataFrame:
    """Per symbol: newest (last_) and next newest (prev_) value of every
    indicator, and min/max of SMA and WMA over the given rows (NULLs ignored).
    Pass each symbol's recent rows (``latest_rows(joined, 10)``).  One window
    numbering plus one aggregation, both on the symbol partitioning."""
    ranked = recent.withColumn("_rn", F.row_number().over(by_symbol(descending=True)))
    return ranked.groupBy("symbol").agg(*[agg.alias(name) for name, agg in _snapshot_aggregates()])


def _slope_score(last: Column, prev: Column, lo: Column, hi: Column) -> Column:
    """Falling: 50 + 50*last/min; rising: 50 - 50*max/last; else 50.
    A zero divisor gives NULL; no clamp."""
    return (F.when(last < prev, F.lit(50.0) + F.lit(50.0) * F.try_divide(last, lo))
            .when(last > prev, F.lit(50.0) - F.lit(50.0) * F.try_divide(hi, last))
            .otherwise(F.lit(50.0)))


def sma_score(snap: DataFrame) -> Column:
    return _slope_score(snap["last_sma"], snap["prev_sma"], snap["min_sma"], snap["max_sma"])


def wma_score(snap: DataFrame) -> Column:
    return _slope_score(snap["last_wma"], snap["prev_wma"], snap["min_wma"], snap["max_wma"])


def ema_score(snap: DataFrame) -> Column:
    """Eight branches on the slopes of EMA50 (a), EMA100 (b), EMA200 (c)."""
    a, b, c = snap["last_ema50"], snap["last_ema100"], snap["last_ema200"]
    ra, rb, rc = a > snap["prev_ema50"], b > snap["prev_ema100"], c > snap["prev_ema200"]
    fa, fb, fc = a < snap["prev_ema50"], b < snap["prev_ema100"], c < snap["prev_ema200"]

    def d(x, y):
        return F.try_divide(x, y)

    score = (F.when(ra & rb & rc, F.lit(100.0))
             .when(fa & fb & fc, F.lit(0.0))
             .when(ra & rc, 50 + 25 * d(b, a) + 25 * d(b, c))
             .when(rb & rc, 50 + 25 * d(a, b) + 25 * d(a, c))
             .when(ra & rb, 50 + 25 * d(c, a) + 25 * d(c, b))
             .when(ra, 50 + EMA_THIRD * d(b, a) + EMA_THIRD * d(c, a))
             .when(rb, 50 + EMA_THIRD * d(a, b) + EMA_THIRD * d(c, b))
             .otherwise(50 + EMA_THIRD * d(a, c) + EMA_THIRD * d(b, c)))
    return F.when(a.isNull() | b.isNull() | c.isNull(), F.lit(None).cast("double")).otherwise(score)


def macd_score(snap: DataFrame) -> Column:
    line, sig, hist = snap["last_macd"], snap["last_macd_signal"], snap["last_macd_hist"]
    return (F.when((line > sig) & (hist > 0), F.lit(100.0))
            .when((line < sig) & (hist < 0), F.lit(0.0))
            .otherwise(F.lit(50.0)))


def adxr_score(snap: DataFrame) -> Column:
    x = snap["last_adxr"]
    return F.when(x > 25, F.lit(100.0)).when(x < 20, F.lit(0.0)).otherwise(F.lit(50.0))


def stoch_rsi_score(snap: DataFrame) -> Column:
    k, d = snap["last_fast_k"], snap["last_fast_d"]
    return F.when(k > d, F.lit(100.0)).when(k < d, F.lit(0.0)).otherwise(F.lit(50.0))


def obv_score(snap: DataFrame) -> Column:
    last, prev = snap["last_obv"], snap["prev_obv"]
    return F.when(last > prev, F.lit(100.0)).when(last < prev, F.lit(0.0)).otherwise(F.lit(50.0))


SCORE_RULES = {
    "sma_score": sma_score,
    "ema_score": ema_score,
    "wma_score": wma_score,
    "macd_score": macd_score,
    "adxr_score": adxr_score,
    "stoch_rsi_score": stoch_rsi_score,
    "obv_score": obv_score,
}


def _weighted_total(scores: dict[str, Column]) -> Column:
    total = None
    for name, weight in TECHNICAL_WEIGHTS.items():
        term = scores[name] * weight
        total = term if total is None else total + term
    return total


def indicator_scores(snap: DataFrame) -> DataFrame:
    """symbol, the seven indicator scores and their weighted technical score
    (NULL if any score is NULL)."""
    cols = {name: rule(snap).cast("double") for name, rule in SCORE_RULES.items()}
    scored = snap.select("symbol", *[c.alias(n) for n, c in cols.items()])
    return scored.withColumn("technical_score", _weighted_total({n: F.col(n) for n in cols}))


def with_technical_score(recent: DataFrame, name: str = "technical_score") -> DataFrame:
    """Every row of ``recent`` with its symbol's technical score over those
    rows.  The snapshot is taken with window aggregates over the symbol
    instead of an aggregation joined back, so the plan that produced
    ``recent`` (indicators, grouped map and all) runs once, and both windows
    reuse the symbol partitioning already in place."""
    ranked = recent.withColumn("_rn", F.row_number().over(by_symbol(descending=True)))
    whole = Window.partitionBy("symbol")
    snap = ranked.select("*", *[agg.over(whole).alias(n) for n, agg in _snapshot_aggregates()])
    scores = {n: rule(snap).cast("double") for n, rule in SCORE_RULES.items()}
    return snap.select(*recent.columns, _weighted_total(scores).alias(name))


def _settled(value: Column, other: Column, tolerance: float = 1e-9) -> Column:
    """``value``, or ``other`` where the two differ only by rounding."""
    near = F.abs(value - other) < tolerance * F.greatest(F.abs(value), F.abs(other))
    return F.when(near, other).otherwise(value)


def with_running_score(rows: DataFrame, n: int = 10, name: str = "technical_score") -> DataFrame:
    """Every row with the technical score that its symbol had on that day,
    over the ``n`` rows up to it.  Values that a score rule compares count as
    equal if they differ only by rounding."""
    series = by_symbol()
    recent = series.rowsBetween(1 - n, 0)
    extremes = [pick(c).over(recent).alias(f"{side}_{c}")
                for c in ("sma", "wma") for side, pick in (("min", F.min), ("max", F.max))]
    paired = rows.select("*", *extremes, *[F.lag(c).over(series).alias(f"_{c}") for c in INDICATOR_COLUMNS])
    last = {c: F.col(c) for c in INDICATOR_COLUMNS}
    last["macd_signal"] = _settled(F.col("macd_signal"), F.col("macd"))
    last["fast_d"] = _settled(F.col("fast_d"), F.col("fast_k"))
    last["adxr"] = _settled(_settled(F.col("adxr"), F.lit(25.0)), F.lit(20.0))
    snap = paired.select("*", *[value.alias(f"last_{c}") for c, value in last.items()],
                         *[_settled(F.col(f"_{c}"), F.col(c)).alias(f"prev_{c}") for c in INDICATOR_COLUMNS])
    scores = {rule: score(snap).cast("double") for rule, score in SCORE_RULES.items()}
    return snap.select(*rows.columns, _weighted_total(scores).alias(name))


def attach_score(rows: DataFrame, scores: DataFrame, score_col: str = "technical_score",
                 name: str = "score") -> DataFrame:
    """Copies each symbol's score to all its rows: 0 when the symbol has no
    score row, while a NULL score stays NULL (left join with a match flag)."""
    right = scores.select("symbol", F.col(score_col).alias("_s"), F.lit(True).alias("_matched"))
    joined = rows.join(right, "symbol", "left")
    return (joined.withColumn(name, F.when(F.col("_matched").isNull(), F.lit(0.0)).otherwise(F.col("_s")))
            .drop("_s", "_matched"))
