"""Forecast evaluation and model lifecycle: metrics, intervals, drift, promotion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.time import ts_lit


def forecast_metrics(df: DataFrame, keys: list[str], y: str = "actual", yhat: str = "yhat",
                     lo: str = "yhat_lower", hi: str = "yhat_upper", eps: float = 1e-6) -> DataFrame:
    """``n``, ``rmse``, ``mape`` (fraction; rows with ``|y| > eps``) and ``pi_coverage`` per key.

    Coverage counts rows with both bounds, ends inclusive; NULL when none.
    """
    err = F.col(y) - F.col(yhat)
    both = F.col(lo).isNotNull() & F.col(hi).isNotNull()
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.abs(F.col(y)) > eps, F.abs(err / F.col(y)))).alias("mape"),
        F.avg(F.when(both, F.col(y).between(F.col(lo), F.col(hi)).cast("double"))).alias("pi_coverage"),
    )


def residual_intervals(df: DataFrame, keys: list[str], z: float = 1.645) -> DataFrame:
    """``yhat +/- z * sd`` with the population deviation of realised residuals per key."""
    sd = df.groupBy(*keys).agg(F.stddev_pop(F.col("actual") - F.col("yhat")).alias("sd"))
    out = df.join(sd, keys)
    return out.withColumn("interval_lower", F.greatest(F.lit(0.0), F.col("yhat") - F.lit(z) * F.col("sd"))).withColumn(
        "interval_upper", F.col("yhat") + F.lit(z) * F.col("sd")
    )


def rolling_mape(fva: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Mean non-NULL ``ape`` per model over forecasts since ``as_of - days``."""
    recent = fva.where(F.col("forecast_ts") >= ts_lit(as_of) - F.make_dt_interval(days=F.lit(days)))
    return recent.groupBy("model_name").agg(F.avg("ape").alias("mape"), F.count("ape").alias("n"))


def drift_check(mape: DataFrame, threshold: float = config.DRIFT_THRESHOLD) -> DataFrame:
    """``drifted`` strictly above the threshold (NULL is no drift); any drift retrains all."""
    flagged = mape.select("model_name", "mape", F.coalesce(F.col("mape") > F.lit(threshold), F.lit(False)).alias("drifted"))
    # One row per model: a window over the whole (tiny) per-model table.
    return flagged.withColumn("retrain_all", F.max(F.col("drifted").cast("int")).over(Window.partitionBy()) == 1)


def promote(registry: DataFrame, force: bool = False) -> DataFrame:
    """Per model: newest version (candidate) against the active champion.

    Promoted when forced, when there is no champion, or when the candidate's
    MAPE is strictly below the champion's (a NULL candidate MAPE never wins on
    merit; a NULL champion MAPE loses to any candidate MAPE).
    """
    cand = registry.groupBy("model_name").agg(
        F.max(F.struct("trained_at", "version", F.col("metrics.mape").alias("mape"), "model_id")).alias("_c")
    )
    champ = (
        registry.where("is_active")
        .groupBy("model_name")
        .agg(F.max(F.struct("trained_at", "version", F.col("metrics.mape").alias("mape"), "model_id")).alias("_a"))
    )
    joined = cand.join(champ, "model_name", "left")
    has_champ = F.col("_a").isNotNull() & (F.col("_a.version") != F.col("_c.version"))
    cm, am = F.col("_c.mape"), F.col("_a.mape")
    better = cm.isNotNull() & (am.isNull() | (cm < am))
    promoted = F.lit(bool(force)) | ~has_champ | better
    return joined.select(
        "model_name",
        F.col("_c.version").alias("candidate_version"),
        F.when(has_champ, F.col("_a.version")).alias("champion_version"),
        promoted.alias("promoted"),
        F.when(promoted, F.col("_c.version")).otherwise(F.col("_a.version")).alias("active_version"),
        F.col("_c.model_id").alias("candidate_id"),
    )


def apply_promotion(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry with ``is_active`` set from the decisions: one active row per model."""
    d = decisions.select("model_name", F.col("active_version").alias("_active"))
    return registry.join(d, "model_name", "left").withColumn(
        "is_active", F.col("version") == F.col("_active")
    ).drop("_active")
