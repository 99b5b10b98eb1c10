"""Tests of scores and forecasts against the prices that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import scores as sc
from marketlens.operators.forecast import DAILY_MODEL, ForecastConfig, train_forecasts
from marketlens.sources.bars import by_symbol


def score_returns(bars: DataFrame, sessions: int = 3) -> DataFrame:
    """Mean return over the next ``sessions`` bars after each band of the
    technical score, ten points wide.

    Every clean bar is scored as if it were its symbol's newest.  Indicators
    look back only, so one pass over the history serves all of these scores.
    Bars without a score or without that many later bars are left out.
    """
    later = F.lead("adjusted_close", sessions).over(by_symbol())
    priced = (ind.adjusted_close(bars).withColumn("forward_return", F.try_divide(later, F.col("adjusted_close")) - 1)
              .select("symbol", "date", "open", "high", "low", "close", "volume", "forward_return"))
    scored = sc.with_running_score(ind.technical_indicators(priced))
    band = (10 * F.floor(F.round("technical_score", 4) / 10)).cast("int")
    return (scored.where("technical_score IS NOT NULL AND forward_return IS NOT NULL")
            .groupBy(band.alias("score_band"))
            .agg(F.count("*").alias("sessions"), F.avg("forward_return").alias("mean_return"),
                 F.stddev_samp("forward_return").alias("stddev_return")))


def forecast_errors(closes: DataFrame, cfg: ForecastConfig = DAILY_MODEL) -> DataFrame:
    """The forecast of each symbol's newest closes, made without them.

    The newest ``cfg.horizon`` closes are held out; the model is scaled,
    trained and run on the earlier ones.  Its error on each held-out session
    stands beside that of repeating the last close it knew.  Symbols whose
    earlier closes are too few for the model have no rows.
    """
    newest_first = F.row_number().over(by_symbol(descending=True))
    ranked = closes.where("close IS NOT NULL").select("symbol", "date", "close", newest_first.alias("_rn"))
    known = F.max(F.when(F.col("_rn") == cfg.horizon + 1, F.col("close"))).over(Window.partitionBy("symbol"))
    held = (ranked.withColumn("last_close", known).where(F.col("_rn") <= cfg.horizon)
            .withColumn("step", F.lit(cfg.horizon + 1) - F.col("_rn")))
    predicted = (train_forecasts(ranked.where(F.col("_rn") > cfg.horizon), cfg)
                 .select("symbol", F.posexplode("predicted").alias("_k", "predicted_close"))
                 .select("symbol", (F.col("_k") + 1).alias("step"), "predicted_close"))
    return (held.join(predicted, ["symbol", "step"])
            .select("symbol", "step", "date", F.col("close").alias("actual_close"), "last_close", "predicted_close",
                    F.abs(F.col("predicted_close") - F.col("close")).alias("model_error"),
                    F.abs(F.col("last_close") - F.col("close")).alias("last_error")))
