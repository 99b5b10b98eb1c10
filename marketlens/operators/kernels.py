"""NumPy kernels for recursive indicators (one symbol's series at a time).

These recursions (Wilder and exponential smoothing) have no window-frame
form, so they run inside ``applyInPandas`` on a symbol's whole history.
Arrays are float64 with NaN for "no value yet".

``smooth(x, n, a)`` starts at the n-th value as the mean of the first n
values, then ``s = s_prev + a * (x - s_prev)``.
"""

from __future__ import annotations

import numpy as np


def smooth(x: np.ndarray, n: int, a: float) -> np.ndarray:
    """Mean-seeded exponential smoothing; NaN before the n-th value."""
    out = np.full(len(x), np.nan)
    if len(x) < n:
        return out
    s = float(np.mean(x[:n]))
    out[n - 1] = s
    vals = x.tolist()
    for i in range(n, len(vals)):
        s = s + a * (vals[i] - s)
        out[i] = s
    return out


def ema(x: np.ndarray, n: int) -> np.ndarray:
    return smooth(x, n, 2.0 / (n + 1))


def ratio_or_zero(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den with 0 where den is 0 (NaN inputs stay NaN)."""
    out = np.zeros_like(num)
    with np.errstate(divide="ignore", invalid="ignore"):
        np.divide(num, den, out=out, where=den != 0)
    out[np.isnan(num) | np.isnan(den)] = np.nan
    return out


def macd(x: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """Line = ema(fast) - ema(slow) from row ``slow``; signal = smooth of the
    line over its own values (a = 2/(signal+1)); hist = line - signal."""
    line = ema(x, fast) - ema(x, slow)
    sig = np.full(len(x), np.nan)
    start = slow - 1
    if len(x) > start:
        sig[start:] = smooth(line[start:], signal, 2.0 / (signal + 1))
    return line, sig, line - sig


def adxr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 10) -> np.ndarray:
    """Average directional movement rating (Wilder), NaN before row 3n - 1."""
    m = len(close)
    out = np.full(m, np.nan)
    if m < 2:
        return out
    up = high[1:] - high[:-1]
    down = low[:-1] - low[1:]
    pdm = np.where((up > down) & (up > 0), up, 0.0)
    mdm = np.where((down > up) & (down > 0), down, 0.0)
    tr = np.maximum.reduce([high[1:] - low[1:], np.abs(high[1:] - close[:-1]), np.abs(low[1:] - close[:-1])])
    s_p, s_m, s_t = (smooth(v, n, 1.0 / n) for v in (pdm, mdm, tr))
    pdi = 100.0 * ratio_or_zero(s_p, s_t)
    mdi = 100.0 * ratio_or_zero(s_m, s_t)
    dx = 100.0 * ratio_or_zero(np.abs(pdi - mdi), pdi + mdi)
    adx = np.full(m - 1, np.nan)
    first = n - 1  # first dx value (row n + 1 overall)
    if m - 1 > first:
        adx[first:] = smooth(dx[first:], n, 1.0 / n)
    rating = np.full(m - 1, np.nan)
    lag = n - 1
    if m - 1 > lag:
        rating[lag:] = (adx[lag:] + adx[:-lag]) / 2.0
    out[1:] = rating
    return out


def stoch_rsi(close: np.ndarray, n: int = 10, k: int = 6, d: int = 3):
    """FastK of RSI over ``k`` RSI values and FastD = smooth(FastK, d, 2/(d+1))."""
    m = len(close)
    fast_k = np.full(m, np.nan)
    fast_d = np.full(m, np.nan)
    if m < 2:
        return fast_k, fast_d
    change = close[1:] - close[:-1]
    gain = np.maximum(change, 0.0)
    loss = np.maximum(-change, 0.0)
    g = smooth(gain, n, 1.0 / n)
    lo = smooth(loss, n, 1.0 / n)
    rsi = 100.0 * ratio_or_zero(g, g + lo)
    kk = np.full(m - 1, np.nan)
    first = n - 1 + k - 1
    if m - 1 > first:
        windows = np.lib.stride_tricks.sliding_window_view(rsi[n - 1:], k)
        lo_w = windows.min(axis=1)
        hi_w = windows.max(axis=1)
        kk[first:] = 100.0 * ratio_or_zero(rsi[first:] - lo_w, hi_w - lo_w)
    dd = np.full(m - 1, np.nan)
    if m - 1 > first:
        dd[first:] = smooth(kk[first:], d, 2.0 / (d + 1))
    fast_k[1:] = kk
    fast_d[1:] = dd
    return fast_k, fast_d
