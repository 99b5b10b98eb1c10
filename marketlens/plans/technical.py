"""Technical indicators, the indicator snapshot, scores and the technical mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import scores as sc
from marketlens.plans import screen
from marketlens.plans.sql import CLEAN_BARS_CTE
from marketlens.session import fresh_path
from marketlens.sources import bars as bar_src
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables

MART_COLUMNS = ("date", "symbol", *ind.INDICATOR_COLUMNS, "open", "high", "low", "close", "volume",
                "dividend_amount", "split_coefficient")

SMA_SQL = "WITH" + CLEAN_BARS_CTE + """,
x AS (SELECT symbol, date, open,
             row_number() OVER w AS rn, avg(open) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m
      FROM clean WHERE open IS NOT NULL
      WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT c.symbol, c.date, CASE WHEN x.rn >= 10 THEN x.m END AS sma
FROM clean c LEFT JOIN x USING (symbol, date)
"""

WMA_SQL = "WITH" + CLEAN_BARS_CTE + """,
x AS (SELECT symbol, date, row_number() OVER w AS rn,
             (10 * open + 9 * lag(open, 1) OVER w + 8 * lag(open, 2) OVER w + 7 * lag(open, 3) OVER w
              + 6 * lag(open, 4) OVER w + 5 * lag(open, 5) OVER w + 4 * lag(open, 6) OVER w
              + 3 * lag(open, 7) OVER w + 2 * lag(open, 8) OVER w + 1 * lag(open, 9) OVER w) / 55.0 AS m
      FROM clean WHERE open IS NOT NULL
      WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT c.symbol, c.date, CASE WHEN x.rn >= 10 THEN x.m END AS wma
FROM clean c LEFT JOIN x USING (symbol, date)
"""

OBV_SQL = "WITH" + CLEAN_BARS_CTE + """,
s AS (SELECT symbol, date,
             CASE WHEN lag(close) OVER w IS NULL THEN volume
                  ELSE sign(close - lag(close) OVER w) * volume END AS signed
      FROM clean WHERE close IS NOT NULL AND volume IS NOT NULL
      WINDOW w AS (PARTITION BY symbol ORDER BY date)),
x AS (SELECT symbol, date, sum(signed) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS obv
      FROM s)
SELECT c.symbol, c.date, x.obv FROM clean c LEFT JOIN x USING (symbol, date)
"""

ADJUSTED_CLOSE_SQL = "WITH" + CLEAN_BARS_CTE + """,
s AS (SELECT symbol, date, close,
             (1 - coalesce(dividend_amount, 0) / lag(close) OVER (PARTITION BY symbol ORDER BY date))
               / coalesce(split_coefficient, 1) AS step
      FROM clean)
SELECT symbol, date,
       close * coalesce(product(step) OVER (PARTITION BY symbol ORDER BY date DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
         AS adjusted_close
FROM s
"""


def _smooth_sql(name: str, source: str, n: int, a: str) -> str:
    """``smooth(x, n, a)`` as a recursive CTE over ``source(symbol, k, x)``
    (k = 1, 2, ... per symbol): the mean of the first n values at k = n,
    then ``s + a * (x - s)`` for each next k."""
    return f"""
{name} AS (
  SELECT symbol, k, s FROM (
    SELECT symbol, {n} AS k, avg(x) AS s, count(*) AS c FROM {source} WHERE k <= {n} GROUP BY symbol)
  WHERE c = {n}
  UNION ALL
  SELECT r.symbol, r.k + 1, r.s + {a} * (q.x - r.s)
  FROM {name} r JOIN {source} q ON q.symbol = r.symbol AND q.k = r.k + 1)"""


_OPENS_CTE = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
src AS MATERIALIZED (
  SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k, open AS x
  FROM clean WHERE open IS NOT NULL)"""


def _ema_sql(n: int) -> str:
    return _OPENS_CTE + "," + _smooth_sql("e", "src", n, f"(2.0 / {n + 1})") + f"""
SELECT c.symbol, c.date, e.s AS ema{n}
FROM clean c LEFT JOIN src q ON q.symbol = c.symbol AND q.date = c.date
LEFT JOIN e ON e.symbol = q.symbol AND e.k = q.k
"""


EMA50_SQL = _ema_sql(50)
EMA100_SQL = _ema_sql(100)
EMA200_SQL = _ema_sql(200)

# MACD: EMA12 - EMA26 from row 26; the signal smooths the MACD values
# (renumbered from row 26) over 9 with a = 0.2, so it starts at row 34.
MACD_SQL = (_OPENS_CTE + "," + _smooth_sql("e12", "src", 12, "(2.0 / 13)") + ","
            + _smooth_sql("e26", "src", 26, "(2.0 / 27)") + """,
m AS MATERIALIZED (
  SELECT e26.symbol, e26.k, e12.s - e26.s AS v FROM e26 JOIN e12 ON e12.symbol = e26.symbol AND e12.k = e26.k),
mv AS MATERIALIZED (SELECT symbol, k - 25 AS k, v AS x FROM m),""" + _smooth_sql("sig", "mv", 9, "0.2") + """
SELECT c.symbol, c.date, m.v AS macd, sig.s AS macd_signal, m.v - sig.s AS macd_hist
FROM clean c LEFT JOIN src q ON q.symbol = c.symbol AND q.date = c.date
LEFT JOIN m ON m.symbol = q.symbol AND m.k = q.k
LEFT JOIN sig ON sig.symbol = q.symbol AND sig.k + 25 = q.k
""")

# ADXR (n = 10): directional movement and true range from row 2, each
# smoothed with a = 1/n; DX from the smoothed DIs; ADX smooths DX; ADXR
# averages ADX with its value n - 1 rows back.  Zero denominators give 0.
ADXR_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
src AS MATERIALIZED (
  SELECT symbol, date, row_number() OVER w AS k, high, low, close,
         lag(high) OVER w AS ph, lag(low) OVER w AS pl, lag(close) OVER w AS pc
  FROM clean WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY date)),
dm AS MATERIALIZED (
  SELECT symbol, k - 1 AS k,
         CASE WHEN high - ph > pl - low AND high - ph > 0 THEN high - ph ELSE 0 END AS pdm,
         CASE WHEN pl - low > high - ph AND pl - low > 0 THEN pl - low ELSE 0 END AS mdm,
         greatest(high - low, abs(high - pc), abs(low - pc)) AS tr
  FROM src WHERE k >= 2),
xp AS MATERIALIZED (SELECT symbol, k, pdm AS x FROM dm),
xm AS MATERIALIZED (SELECT symbol, k, mdm AS x FROM dm),
xt AS MATERIALIZED (SELECT symbol, k, tr AS x FROM dm),""" + _smooth_sql("sp", "xp", 10, "0.1") + "," + \
    _smooth_sql("sm", "xm", 10, "0.1") + "," + _smooth_sql("st", "xt", 10, "0.1") + """,
di AS MATERIALIZED (
  SELECT sp.symbol, sp.k,
         CASE WHEN st.s = 0 THEN 0 ELSE 100 * sp.s / st.s END AS pdi,
         CASE WHEN st.s = 0 THEN 0 ELSE 100 * sm.s / st.s END AS mdi
  FROM sp JOIN sm ON sm.symbol = sp.symbol AND sm.k = sp.k JOIN st ON st.symbol = sp.symbol AND st.k = sp.k),
dx AS MATERIALIZED (
  SELECT symbol, k - 9 AS k, CASE WHEN pdi + mdi = 0 THEN 0 ELSE 100 * abs(pdi - mdi) / (pdi + mdi) END AS x
  FROM di),""" + _smooth_sql("adx", "dx", 10, "0.1") + """,
adx_rows AS MATERIALIZED (SELECT symbol, k + 10 AS k, s AS adx FROM adx),
adxr AS (
  SELECT a.symbol, a.k, (a.adx + b.adx) / 2 AS adxr
  FROM adx_rows a JOIN adx_rows b ON b.symbol = a.symbol AND b.k = a.k - 9)
SELECT c.symbol, c.date, adxr.adxr
FROM clean c LEFT JOIN src q ON q.symbol = c.symbol AND q.date = c.date
LEFT JOIN adxr ON adxr.symbol = q.symbol AND adxr.k = q.k
"""

# Stochastic RSI (n = 10 on closes): gains and losses from row 2 smoothed
# with a = 1/n give RSI from row 11; FastK ranges RSI over its last six
# values (from row 16); FastD smooths FastK over 3 with a = 0.5 (row 18).
STOCH_RSI_SQL = "WITH RECURSIVE" + CLEAN_BARS_CTE + """,
src AS MATERIALIZED (
  SELECT symbol, date, row_number() OVER w AS k, close, lag(close) OVER w AS pc
  FROM clean WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)),
xg AS MATERIALIZED (SELECT symbol, k - 1 AS k, greatest(close - pc, 0) AS x FROM src WHERE k >= 2),
xl AS MATERIALIZED (SELECT symbol, k - 1 AS k, greatest(pc - close, 0) AS x FROM src WHERE k >= 2),""" + \
    _smooth_sql("gs", "xg", 10, "0.1") + "," + _smooth_sql("ls", "xl", 10, "0.1") + """,
rsi AS MATERIALIZED (
  SELECT gs.symbol, gs.k + 1 AS k, CASE WHEN gs.s + ls.s = 0 THEN 0 ELSE 100 * gs.s / (gs.s + ls.s) END AS rsi
  FROM gs JOIN ls ON ls.symbol = gs.symbol AND ls.k = gs.k),
fk AS MATERIALIZED (
  SELECT symbol, k,
         CASE WHEN count(*) OVER w6 = 6 THEN
           CASE WHEN max(rsi) OVER w6 = min(rsi) OVER w6 THEN 0
                ELSE 100 * (rsi - min(rsi) OVER w6) / (max(rsi) OVER w6 - min(rsi) OVER w6) END END AS fast_k
  FROM rsi WINDOW w6 AS (PARTITION BY symbol ORDER BY k ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
xk AS MATERIALIZED (SELECT symbol, k - 15 AS k, fast_k AS x FROM fk WHERE k >= 16),""" + \
    _smooth_sql("fd", "xk", 3, "0.5") + """
SELECT c.symbol, c.date, fk.fast_k, fd.s AS fast_d
FROM clean c LEFT JOIN src q ON q.symbol = c.symbol AND q.date = c.date
LEFT JOIN fk ON fk.symbol = q.symbol AND fk.k = q.k
LEFT JOIN fd ON fd.symbol = q.symbol AND fd.k + 15 = q.k
"""


# The nine indicator series left-joined onto SMA by (symbol, date).
TECHNICAL_JOIN_SQL = f"""
SELECT s.date, s.symbol, s.sma, w.wma, e50.ema50, e100.ema100, e200.ema200, m.macd, m.macd_signal, m.macd_hist,
       a.adxr, k.fast_k, k.fast_d, o.obv
FROM ({SMA_SQL}) s
LEFT JOIN ({WMA_SQL}) w ON w.symbol = s.symbol AND w.date = s.date
LEFT JOIN ({EMA50_SQL}) e50 ON e50.symbol = s.symbol AND e50.date = s.date
LEFT JOIN ({EMA100_SQL}) e100 ON e100.symbol = s.symbol AND e100.date = s.date
LEFT JOIN ({EMA200_SQL}) e200 ON e200.symbol = s.symbol AND e200.date = s.date
LEFT JOIN ({MACD_SQL}) m ON m.symbol = s.symbol AND m.date = s.date
LEFT JOIN ({ADXR_SQL}) a ON a.symbol = s.symbol AND a.date = s.date
LEFT JOIN ({STOCH_RSI_SQL}) k ON k.symbol = s.symbol AND k.date = s.date
LEFT JOIN ({OBV_SQL}) o ON o.symbol = s.symbol AND o.date = s.date
"""

_SNAPSHOT_VALUES = ("sma", "wma", "ema50", "ema100", "ema200", "macd", "macd_signal", "macd_hist", "adxr",
                    "fast_k", "fast_d", "obv")

# Per symbol over its ten newest rows: last and previous value of each
# indicator, min and max of SMA and WMA.
INDICATOR_SNAPSHOT_SQL = f"""
WITH tj AS ({TECHNICAL_JOIN_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM tj)
SELECT symbol, {", ".join(f"max(CASE WHEN rn = 1 THEN {c} END) AS last_{c}, max(CASE WHEN rn = 2 THEN {c} END) AS prev_{c}"
                          for c in _SNAPSHOT_VALUES)},
       min(sma) AS min_sma, max(sma) AS max_sma, min(wma) AS min_wma, max(wma) AS max_wma
FROM r WHERE rn <= 10 GROUP BY symbol
"""


def _slope_rule_sql(c: str) -> str:
    return f"""CASE WHEN last_{c} < prev_{c} THEN CASE WHEN min_{c} = 0 THEN NULL ELSE 50 + 50 * last_{c} / min_{c} END
            WHEN last_{c} > prev_{c} THEN CASE WHEN last_{c} = 0 THEN NULL ELSE 50 - 50 * max_{c} / last_{c} END
            ELSE 50 END"""


def _ema_rule_sql() -> str:
    a, b, c = "last_ema50", "last_ema100", "last_ema200"
    up = {n: f"coalesce(last_ema{n} > prev_ema{n}, false)" for n in (50, 100, 200)}
    down = {n: f"coalesce(last_ema{n} < prev_ema{n}, false)" for n in (50, 100, 200)}
    return f"""CASE WHEN {a} IS NULL OR {b} IS NULL OR {c} IS NULL THEN NULL
            WHEN {up[50]} AND {up[100]} AND {up[200]} THEN 100
            WHEN {down[50]} AND {down[100]} AND {down[200]} THEN 0
            WHEN {up[50]} AND {up[200]} THEN 50 + 25 * {b} / {a} + 25 * {b} / {c}
            WHEN {up[100]} AND {up[200]} THEN 50 + 25 * {a} / {b} + 25 * {a} / {c}
            WHEN {up[50]} AND {up[100]} THEN 50 + 25 * {c} / {a} + 25 * {c} / {b}
            WHEN {up[50]} THEN 50 + 33.33 * {b} / {a} + 33.33 * {c} / {a}
            WHEN {up[100]} THEN 50 + 33.33 * {a} / {b} + 33.33 * {c} / {b}
            ELSE 50 + 33.33 * {a} / {c} + 33.33 * {b} / {c} END"""


_SCORE_RULES = {
    "sma_score": _slope_rule_sql("sma"),
    "ema_score": _ema_rule_sql(),
    "wma_score": _slope_rule_sql("wma"),
    "macd_score": """CASE WHEN last_macd > last_macd_signal AND last_macd_hist > 0 THEN 100
            WHEN last_macd < last_macd_signal AND last_macd_hist < 0 THEN 0 ELSE 50 END""",
    "adxr_score": "CASE WHEN last_adxr > 25 THEN 100 WHEN last_adxr < 20 THEN 0 ELSE 50 END",
    "stoch_rsi_score": "CASE WHEN last_fast_k > last_fast_d THEN 100 WHEN last_fast_k < last_fast_d THEN 0 ELSE 50 END",
    "obv_score": "CASE WHEN last_obv > prev_obv THEN 100 WHEN last_obv < prev_obv THEN 0 ELSE 50 END",
}
# Weights of the seven scores in the technical score.
_SCORE_WEIGHTS = {"sma_score": 0.15, "ema_score": 0.25, "wma_score": 0.10, "macd_score": 0.15,
                  "adxr_score": 0.10, "stoch_rsi_score": 0.15, "obv_score": 0.10}

_SCORES_CTE = f"""
WITH snap AS ({INDICATOR_SNAPSHOT_SQL}),
scores AS (SELECT symbol, {", ".join(f"CAST({rule} AS DOUBLE) AS {name}" for name, rule in _SCORE_RULES.items())}
           FROM snap)"""


def _score_sql(name: str) -> str:
    return _SCORES_CTE + f"\nSELECT symbol, {name} FROM scores\n"


SMA_SCORE_SQL = _score_sql("sma_score")
EMA_SCORE_SQL = _score_sql("ema_score")
WMA_SCORE_SQL = _score_sql("wma_score")
MACD_SCORE_SQL = _score_sql("macd_score")
ADXR_SCORE_SQL = _score_sql("adxr_score")
STOCH_RSI_SCORE_SQL = _score_sql("stoch_rsi_score")
OBV_SCORE_SQL = _score_sql("obv_score")
TECHNICAL_SCORE_SQL = _SCORES_CTE + f"""
SELECT symbol, {" + ".join(f"{w} * {name}" for name, w in _SCORE_WEIGHTS.items())} AS technical_score FROM scores
"""


def _settled_sql(value: str, other: str) -> str:
    return (f"CASE WHEN abs({value} - {other}) < 1e-9 * greatest(abs({value}), abs({other})) "
            f"THEN {other} ELSE {value} END")


# The technical score of every bar as if it were its symbol's newest, in
# ``total``; compared values that differ only by rounding count as equal.
RUNNING_SCORE_CTE = f"""
WITH tj AS ({TECHNICAL_JOIN_SQL}),
pairs AS (
  SELECT symbol, date, {", ".join(f"{c} AS last_{c}, lag({c}) OVER s AS before_{c}" for c in _SNAPSHOT_VALUES)},
         min(sma) OVER r AS min_sma, max(sma) OVER r AS max_sma, min(wma) OVER r AS min_wma, max(wma) OVER r AS max_wma
  FROM tj WINDOW s AS (PARTITION BY symbol ORDER BY date),
                 r AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
snap AS (
  SELECT * REPLACE ({_settled_sql("last_macd_signal", "last_macd")} AS last_macd_signal,
                    {_settled_sql("last_fast_d", "last_fast_k")} AS last_fast_d,
                    CASE WHEN abs(last_adxr - 25) < 25e-9 THEN 25 WHEN abs(last_adxr - 20) < 20e-9 THEN 20
                         ELSE last_adxr END AS last_adxr),
         {", ".join(f"{_settled_sql(f'before_{c}', f'last_{c}')} AS prev_{c}" for c in _SNAPSHOT_VALUES)}
  FROM pairs),
scores AS (SELECT symbol, date, {", ".join(f"CAST({rule} AS DOUBLE) AS {name}" for name, rule in _SCORE_RULES.items())}
           FROM snap),
total AS (SELECT symbol, date, {" + ".join(f"{w} * {name}" for name, w in _SCORE_WEIGHTS.items())} AS technical_score
          FROM scores)"""


# The watchlist's ten newest rows per symbol (indicators on the whole
# history) and the technical score of those rows on each of them.
_WATCHLIST_ROWS_CTE = f"""
WITH tj AS ({TECHNICAL_JOIN_SQL}),
w AS ({screen.VOLUME_SCREEN_JOB_SQL}),
rows_ AS (
  SELECT tj.* FROM tj WHERE tj.symbol IN (SELECT symbol FROM w)
  QUALIFY row_number() OVER (PARTITION BY tj.symbol ORDER BY tj.date DESC) <= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM rows_),
snap AS (
  SELECT symbol, {", ".join(f"max(CASE WHEN rn = 1 THEN {c} END) AS last_{c}, max(CASE WHEN rn = 2 THEN {c} END) AS prev_{c}"
                            for c in _SNAPSHOT_VALUES)},
         min(sma) AS min_sma, max(sma) AS max_sma, min(wma) AS min_wma, max(wma) AS max_wma
  FROM r GROUP BY symbol),
scores AS (SELECT symbol, {", ".join(f"CAST({rule} AS DOUBLE) AS {name}" for name, rule in _SCORE_RULES.items())}
           FROM snap),
total AS (SELECT symbol, {" + ".join(f"{w} * {name}" for name, w in _SCORE_WEIGHTS.items())} AS technical_score
          FROM scores)"""

ATTACH_SCORE_SQL = _WATCHLIST_ROWS_CTE + """
SELECT rows_.symbol, rows_.date,
       CASE WHEN total.symbol IS NULL THEN 0.0 ELSE total.technical_score END AS score
FROM rows_ LEFT JOIN total ON total.symbol = rows_.symbol
"""

TECHNICAL_SCORE_JOB_SQL = "WITH" + CLEAN_BARS_CTE + ", mart AS (" + _WATCHLIST_ROWS_CTE + """
SELECT rows_.*, total.technical_score FROM rows_ LEFT JOIN total ON total.symbol = rows_.symbol)
SELECT mart.date, mart.symbol, mart.sma, mart.wma, mart.ema50, mart.ema100, mart.ema200, mart.macd,
       mart.macd_signal, mart.macd_hist, mart.adxr, mart.fast_k, mart.fast_d, mart.obv, c.open, c.high, c.low,
       c.close, c.volume, c.dividend_amount, c.split_coefficient, mart.technical_score
FROM mart JOIN clean c ON c.symbol = mart.symbol AND c.date = mart.date
"""


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_src.clean_bars(Tables(spark, tables_dir).daily_bars)


def _slim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bars(spark, tables_dir).select("symbol", "date", "open", "high", "low", "close", "volume")


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.sma(_slim(spark, tables_dir)).select("symbol", "date", "sma")


def wma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.wma(_slim(spark, tables_dir)).select("symbol", "date", "wma")


def obv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.obv(_slim(spark, tables_dir)).select("symbol", "date", "obv")


def adjusted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = _bars(spark, tables_dir).select("symbol", "date", "close", "dividend_amount", "split_coefficient")
    return ind.adjusted_close(bars).select("symbol", "date", "adjusted_close")


def _recursive(spark: SparkSession, tables_dir: str, name: str, inputs: list[str]) -> DataFrame:
    bars = _bars(spark, tables_dir).select("symbol", "date", *inputs)
    return ind.recursive_indicators(bars, [name]).select("symbol", "date", *ind.RECURSIVE[name][1])


def ema50(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "ema50", ["open"])


def ema100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "ema100", ["open"])


def ema200(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "ema200", ["open"])


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "macd", ["open"])


def adxr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "adxr", ["high", "low", "close"])


def stoch_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recursive(spark, tables_dir, "stoch_rsi", ["close"])


def technical_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.technical_join(_bars(spark, tables_dir))


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of every symbol's ten newest indicator rows."""
    recent = bar_src.latest_rows(ind.technical_join(_bars(spark, tables_dir)), 10)
    return sc.indicator_snapshot(recent)


def _scores(spark: SparkSession, tables_dir: str, *indicators: str) -> DataFrame:
    """Scores of every symbol, of which those of ``indicators`` (all by default) are filled."""
    if not indicators:
        return sc.indicator_scores(indicator_snapshot(spark, tables_dir))
    slim = _bars(spark, tables_dir).select("symbol", "date", "open", "high", "low", "close", "volume")
    recent = bar_src.latest_rows(ind.some_indicators(slim, indicators), 10)
    return sc.indicator_scores(sc.indicator_snapshot(recent))


def sma_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "sma").select("symbol", "sma_score")


def wma_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "wma").select("symbol", "wma_score")


def ema_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "ema50", "ema100", "ema200").select("symbol", "ema_score")


def macd_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "macd").select("symbol", "macd_score")


def adxr_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "adxr").select("symbol", "adxr_score")


def stoch_rsi_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "stoch_rsi").select("symbol", "stoch_rsi_score")


def obv_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir, "obv").select("symbol", "obv_score")


def technical_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir).select("symbol", "technical_score")


def technical_mart(landed: DataFrame, watchlist: DataFrame, n: int = 10) -> DataFrame:
    """Indicators of the watchlist symbols on their whole history, cut to
    the ``n`` newest sessions, each row carrying the symbol's score.

    Landed bars of other symbols are dropped before the shuffle that cleans
    them, so only watchlist symbols reach Python; the indicators,
    the cut and the score (window aggregates, no join back) all run on the
    one symbol partitioning, so the indicators are computed once.
    """
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "dividend_amount", "split_coefficient"]
    mine = bar_src.clean_bars(bar_src.restrict_to(landed, watchlist)).select(*cols)
    recent = bar_src.latest_rows(ind.technical_indicators(mine), n)
    return sc.with_technical_score(recent).select(*MART_COLUMNS, "technical_score")


def attach_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist rows (ten newest) with the symbol's technical score."""
    watch = screen.volume_screen_job(spark, tables_dir)
    mart = technical_mart(Tables(spark, tables_dir).daily_bars, watch)
    return mart.select("symbol", "date", F.col("technical_score").alias("score"))


def technical_score_job(spark: SparkSession, tables_dir: str, watchlist: DataFrame | None = None,
                        output: str | None = None) -> DataFrame:
    """The technical mart for the watchlist, written replacing the last one."""
    watch = watchlist if watchlist is not None else screen.volume_screen_job(spark, tables_dir)
    mart = technical_mart(Tables(spark, tables_dir).daily_bars, watch)
    return table_replace(mart, output or fresh_path(spark, "technical_mart"))
