"""Technical indicators on clean daily bars.

Rows count from 1 per symbol in date order over the bars whose inputs are
not NULL; a bar with a NULL input gets a NULL indicator and does not count.

- Frame indicators (SMA, WMA, OBV, adjusted close) are window expressions and
  run in the JVM inside whole-stage code generation.  The window partitions
  by (symbol, input-is-null), which the symbol partitioning of
  ``clean_bars`` already satisfies: no extra shuffle.
- Recursive indicators (EMA, MACD, ADXR, StochRSI) run in one
  ``applyInPandas`` pass per symbol over its whole history (a group is one
  row per session: its size is bounded by the calendar, not by data volume).
  Compute them on the whole history before cutting to recent rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import kernels


def _counted(inputs: list[str]) -> tuple[Column, Window]:
    """(all-inputs-present flag, per-symbol window over rows with inputs)."""
    present = F.lit(True)
    for c in inputs:
        present = present & F.col(c).isNotNull()
    return present, Window.partitionBy("symbol", present).orderBy("date")


def sma(bars: DataFrame, n: int = 10, on: str = "open", name: str = "sma") -> DataFrame:
    """Mean of the last ``n`` values of ``on``; from row n."""
    present, w = _counted([on])
    rn = F.row_number().over(w)
    mean = F.avg(on).over(w.rowsBetween(1 - n, 0))
    return bars.withColumn(name, F.when(present & (rn >= n), mean))


def wma(bars: DataFrame, n: int = 10, on: str = "open", name: str = "wma") -> DataFrame:
    """Weights 1..n (newest heaviest) over n(n+1)/2; from row n."""
    present, w = _counted([on])
    rn = F.row_number().over(w)
    weighted = None
    for i in range(n):
        term = F.lag(on, i).over(w) * float(n - i)
        weighted = term if weighted is None else weighted + term
    return bars.withColumn(name, F.when(present & (rn >= n), weighted / float(n * (n + 1) / 2)))


def obv(bars: DataFrame, name: str = "obv") -> DataFrame:
    """On-balance volume: row 1 is its volume, then the running sum of
    volume signed by the change in close (unchanged close adds 0)."""
    present, w = _counted(["close", "volume"])
    prev_close = F.lag("close").over(w)
    signed = F.when(prev_close.isNull(), F.col("volume")).otherwise(
        F.signum(F.col("close") - prev_close) * F.col("volume"))
    running = F.sum("_signed").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (bars.withColumn("_signed", F.when(present, signed))
            .withColumn(name, F.when(present, running))
            .drop("_signed"))


def adjusted_close(bars: DataFrame, name: str = "adjusted_close") -> DataFrame:
    """close * product over later rows j of (1 - dividend_j / close_{j-1}) / split_j.

    NULL dividends read 0, NULL splits 1; the empty product is 1.  The
    product runs over a growing frame in descending date order (computed
    incrementally, linear per symbol) with Spark's ``product`` aggregate.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    wd = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    prev_close = F.lag("close").over(w)
    step = F.try_divide(F.lit(1.0) - F.try_divide(F.coalesce(F.col("dividend_amount"), F.lit(0.0)), prev_close),
                        F.coalesce(F.col("split_coefficient"), F.lit(1.0)))
    later = F.product("_step").over(wd.rowsBetween(Window.unboundedPreceding, -1))
    return (bars.withColumn("_step", step)
            .withColumn(name, F.col("close") * F.coalesce(later, F.lit(1.0)))
            .drop("_step"))


# --- recursive indicators ---------------------------------------------------

RECURSIVE = {
    "ema50": (["open"], ["ema50"]),
    "ema100": (["open"], ["ema100"]),
    "ema200": (["open"], ["ema200"]),
    "macd": (["open"], ["macd", "macd_signal", "macd_hist"]),
    "adxr": (["high", "low", "close"], ["adxr"]),
    "stoch_rsi": (["close"], ["fast_k", "fast_d"]),
}


def _compute(name: str, cols: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    if name.startswith("ema"):
        return {name: kernels.ema(cols["open"], int(name[3:]))}
    if name == "macd":
        line, sig, hist = kernels.macd(cols["open"])
        return {"macd": line, "macd_signal": sig, "macd_hist": hist}
    if name == "adxr":
        return {"adxr": kernels.adxr(cols["high"], cols["low"], cols["close"])}
    if name == "stoch_rsi":
        k, d = kernels.stoch_rsi(cols["close"])
        return {"fast_k": k, "fast_d": d}
    raise ValueError(name)


def _recursive_group(pdf: pd.DataFrame, names: list[str], out_cols: list[str]) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    result = {c: pdf[c] for c in pdf.columns}
    for name in names:
        inputs, outputs = RECURSIVE[name]
        mask = np.ones(len(pdf), dtype=bool)
        for c in inputs:
            mask &= pdf[c].notna().to_numpy()
        arrays = {c: pdf.loc[mask, c].to_numpy(dtype="float64") for c in inputs}
        values = _compute(name, arrays)
        for c in outputs:
            full = np.full(len(pdf), np.nan)
            full[mask] = values[c]
            result[c] = full
    out = pd.DataFrame(result)[out_cols]
    return out


def recursive_indicators(bars: DataFrame, names: list[str] | tuple[str, ...] = tuple(RECURSIVE)) -> DataFrame:
    """Adds the recursive indicator columns of ``names`` to ``bars`` with
    one grouped-map pass per symbol.  Project ``bars`` to the columns you
    need first: every column travels through Arrow."""
    names = list(names)
    new_fields = [c for n in names for c in RECURSIVE[n][1]]
    schema = T.StructType(list(bars.schema.fields) + [T.StructField(c, T.DoubleType()) for c in new_fields])
    out_cols = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _recursive_group(pdf, names, out_cols)

    result = bars.groupBy("symbol").applyInPandas(run, schema)
    # NaN from the kernels means "no value": expose it as NULL.
    return result.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in new_fields else F.col(c)
                           for c in out_cols])


def ema(bars: DataFrame, n: int, name: str | None = None) -> DataFrame:
    """Mean-seeded EMA of opens with period ``n`` (50, 100 or 200)."""
    key = f"ema{n}"
    out = recursive_indicators(bars, [key])
    return out if name is None else out.withColumnRenamed(key, name)


INDICATOR_COLUMNS = ("sma", "wma", "ema50", "ema100", "ema200", "macd", "macd_signal", "macd_hist",
                     "adxr", "fast_k", "fast_d", "obv")


def some_indicators(bars: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """(date, symbol) with all twelve indicator columns, of which only
    ``names`` are computed and the others are NULL.  Names are ``sma``,
    ``wma``, ``obv`` and the keys of ``RECURSIVE``; without one of the latter
    there is no Python pass."""
    framed = bars
    for name, window in (("sma", sma), ("wma", wma), ("obv", obv)):
        if name in names:
            framed = window(framed)
    recursive = [n for n in names if n in RECURSIVE]
    if recursive:
        framed = recursive_indicators(framed, recursive)
    missing = {c: F.lit(None).cast("double") for c in INDICATOR_COLUMNS if c not in framed.columns}
    return framed.withColumns(missing).select("date", "symbol", *INDICATOR_COLUMNS)


def technical_indicators(bars: DataFrame) -> DataFrame:
    """All twelve indicator columns on each clean bar, in one plan: JVM
    windows for SMA/WMA/OBV, then a single grouped map for the recursive
    ones.  Equivalent to left-joining each indicator series onto the SMA
    series by (symbol, date) -- both are one row per clean bar -- without
    the joins."""
    framed = obv(wma(sma(bars)))
    return recursive_indicators(framed)


def technical_join(bars: DataFrame) -> DataFrame:
    """(date, symbol) with the twelve indicator columns, one row per clean bar."""
    slim = bars.select("symbol", "date", "open", "high", "low", "close", "volume")
    return technical_indicators(slim).select("date", "symbol", *INDICATOR_COLUMNS)
