"""Indicators that go on from a saved state, bar by bar.

A symbol's ``Carry`` holds what its indicators need of all earlier bars: a few
running values and the last inputs of the short frames.  Feeding a history in
pieces gives the same indicators as one pass over all of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from marketlens.operators.indicators import INDICATOR_COLUMNS
from marketlens.operators.kernels import ratio_or_zero

# Periods of the twelve indicators, as in ``indicators`` and ``kernels``.
FRAME, EMAS, MACD_FAST, MACD_SLOW, MACD_SIGNAL, WILDER, RSI_FRAME, FAST_D = 10, (50, 100, 200), 12, 26, 9, 10, 6, 3


class Carry(dict):
    """Named lists of numbers; one that is missing is empty."""

    def smooth(self, name: str, x: np.ndarray, n: int, a: float) -> np.ndarray:
        """Exponential smoothing that starts from the mean of the first ``n`` values; NaN before."""
        seen, value = self.get(name) or (0.0, 0.0)
        out = np.full(len(x), np.nan)
        for i, v in enumerate(x.tolist()):
            seen += 1
            if seen < n:
                value += v
            else:
                value = (value + v) / n if seen == n else value + a * (v - value)
                out[i] = value
        self[name] = [seen, value]
        return out

    def ema(self, name: str, x: np.ndarray, n: int) -> np.ndarray:
        return self.smooth(name, x, n, 2.0 / (n + 1))

    def joined(self, name: str, x: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` values from before, then ``x``; the last ``keep`` stay for the next call."""
        whole = np.concatenate([np.array(self.get(name) or [], dtype=float), x])
        self[name] = whole[-keep:].tolist()
        return whole


def _frames(whole: np.ndarray, new: int, n: int) -> np.ndarray:
    """The last ``n`` values at each of the ``new`` last places; NaN where there are fewer."""
    padded = np.concatenate([np.full(n, np.nan), whole])
    return np.lib.stride_tricks.sliding_window_view(padded, n)[len(whole) + 1 - new:]


def _opens(carry: Carry, x: np.ndarray) -> dict[str, np.ndarray]:
    frames = _frames(carry.joined("opens", x, FRAME - 1), len(x), FRAME)
    weights = np.arange(1, FRAME + 1)
    line = carry.ema("macd_fast", x, MACD_FAST) - carry.ema("macd_slow", x, MACD_SLOW)
    signal = np.full(len(x), np.nan)
    known = ~np.isnan(line)
    signal[known] = carry.ema("macd_signal", line[known], MACD_SIGNAL)
    return {"sma": frames.mean(axis=1), "wma": frames @ weights / weights.sum(), "macd": line, "macd_signal": signal,
            "macd_hist": line - signal, **{f"ema{n}": carry.ema(f"ema{n}", x, n) for n in EMAS}}


def _adxr(carry: Carry, high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
    high, low, close = (carry.joined(name, x, 1) for name, x in (("high", high), ("low", low), ("close", close)))
    up, down = np.diff(high), -np.diff(low)
    last = close[:-1]
    moves = {"rises": np.where((up > down) & (up > 0), up, 0.0), "falls": np.where((down > up) & (down > 0), down, 0.0),
             "ranges": np.maximum.reduce([high[1:] - low[1:], np.abs(high[1:] - last), np.abs(low[1:] - last)])}
    rises, falls, ranges = (carry.smooth(name, x, WILDER, 1 / WILDER) for name, x in moves.items())
    plus, minus = ratio_or_zero(rises, ranges), ratio_or_zero(falls, ranges)
    spread = 100 * ratio_or_zero(np.abs(plus - minus), plus + minus)
    index = np.full(len(spread), np.nan)
    known = ~np.isnan(spread)
    index[known] = carry.smooth("index", spread[known], WILDER, 1 / WILDER)
    frames = _frames(carry.joined("indexes", index, WILDER - 1), len(index), WILDER)
    return {"adxr": (frames[:, 0] + frames[:, -1]) / 2}


def _stoch_rsi(carry: Carry, close: np.ndarray) -> dict[str, np.ndarray]:
    change = np.diff(carry.joined("rsi_close", close, 1))
    gains = carry.smooth("gains", np.maximum(change, 0.0), WILDER, 1 / WILDER)
    losses = carry.smooth("losses", np.maximum(-change, 0.0), WILDER, 1 / WILDER)
    rsi = 100 * ratio_or_zero(gains, gains + losses)
    frames = _frames(carry.joined("rsi", rsi, RSI_FRAME - 1), len(rsi), RSI_FRAME)
    low, high = frames.min(axis=1), frames.max(axis=1)
    fast = 100 * ratio_or_zero(rsi - low, high - low)
    slow = np.full(len(fast), np.nan)
    known = ~np.isnan(fast)
    slow[known] = carry.ema("fast_d", fast[known], FAST_D)
    return {"fast_k": fast, "fast_d": slow}


def _obv(carry: Carry, close: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    first = not carry.get("obv_close")
    signs = np.sign(np.diff(carry.joined("obv_close", close, 1)))
    total = np.cumsum(np.concatenate([carry.get("obv") or [0.0], np.concatenate([[1.0], signs]) * volume if first
                                      else signs * volume]))[1:]
    carry["obv"] = total[-1:].tolist()
    return {"obv": total}


def advance(carry: Carry, bars: pd.DataFrame) -> pd.DataFrame:
    """The twelve indicators of ``bars``, which follow those that ``carry`` has
    seen, in date order; ``carry`` then includes them.

    A bar with a NULL input has no value of that indicator and doesn't count.
    """
    out = {c: np.full(len(bars), np.nan) for c in INDICATOR_COLUMNS}
    for inputs, compute in ((["open"], _opens), (["high", "low", "close"], _adxr), (["close"], _stoch_rsi),
                            (["close", "volume"], _obv)):
        known = bars[inputs].notna().all(axis=1).to_numpy()
        if known.any():
            for name, values in compute(carry, *bars.loc[known, inputs].to_numpy(dtype=float).T).items():
                # The first bar of a symbol has no change from one before.
                out[name][np.flatnonzero(known)[known.sum() - len(values):]] = values
    return pd.DataFrame(out)
