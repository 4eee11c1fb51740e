"""Dashboard queries and alert rules over the marts.

Each query takes a mart and an evaluation instant ``as_of``; trailing windows
have an inclusive lower bound and no upper bound, leading windows are
inclusive at both ends.  Row caps are the charts' own limits over a total
order (top-k reports), never a way to bound work: each query aggregates its
whole window first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.time import month_floor, ts_lit


def trailing(df: DataFrame, ts: str, as_of: dt.datetime, interval: str) -> DataFrame:
    """Rows with ``ts >= as_of - interval`` (no upper bound)."""
    return df.where(F.col(ts) >= ts_lit(as_of) - F.expr(f"INTERVAL {interval}"))


def leading(df: DataFrame, ts: str, as_of: dt.datetime, interval: str) -> DataFrame:
    """Rows with ``as_of <= ts <= as_of + interval``."""
    start = ts_lit(as_of)
    return df.where(F.col(ts).between(start, start + F.expr(f"INTERVAL {interval}")))


def top_rows(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in a total order (a chart's row cap)."""
    return df.orderBy(*order).limit(n)


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def occupancy_by_department(occ: DataFrame, as_of: dt.datetime, limit: int = 10) -> DataFrame:
    w = trailing(occ, "snapshot_ts", as_of, "24 HOURS")
    agg = w.groupBy("department_id").agg(F.avg(_dbl("occupancy_rate")).alias("avg_occupancy_rate"))
    return top_rows(agg, ["department_id"], limit)


def forecast_overlay(fva: DataFrame, as_of: dt.datetime, limit: int = 1000) -> DataFrame:
    w = trailing(fva.where(F.col("model_name") == "occupancy"), "forecast_ts", as_of, "7 DAYS")
    agg = w.groupBy("forecast_ts").agg(
        F.avg("actual").alias("avg_actual"),
        F.avg("yhat").alias("avg_yhat"),
        F.avg("yhat_upper").alias("avg_yhat_upper"),
    )
    return top_rows(agg, ["forecast_ts"], limit)


def staffing_heatmap(occ: DataFrame, as_of: dt.datetime, limit: int = 10_000) -> DataFrame:
    w = trailing(occ, "snapshot_ts", as_of, "28 DAYS")
    agg = w.groupBy("hour", "day_of_week").agg(F.avg(_dbl("patients_per_staff")).alias("avg_patients_per_staff"))
    return top_rows(agg, ["hour", "day_of_week"], limit)


def staffing_heatmap_by_hospital(occ: DataFrame, as_of: dt.datetime) -> DataFrame:
    w = trailing(occ, "snapshot_ts", as_of, "28 DAYS")
    return w.groupBy("hospital_id", "hour", "day_of_week").agg(F.avg(_dbl("patients_per_staff")).alias("avg_patients_per_staff"))


def capacity_panel(occ: DataFrame, as_of: dt.datetime, limit: int = 50,
                   critical: float = config.CRITICAL_THRESHOLD) -> DataFrame:
    w = trailing(occ.where("is_capacity_alert"), "snapshot_ts", as_of, "24 HOURS")
    ranked = top_rows(
        w,
        [F.desc("occupancy_rate"), F.desc("snapshot_ts"), F.asc("hospital_id"), F.asc("department_id")],
        limit,
    )
    return ranked.select(
        "snapshot_ts",
        "hospital_id",
        "department_id",
        "occupancy_rate",
        "patients_per_staff",
        (F.col("occupancy_rate") >= F.lit(critical)).alias("critical"),
    )


def er_arrivals(er_rolling: DataFrame, as_of: dt.datetime) -> DataFrame:
    w = trailing(er_rolling, "hour_bucket", as_of, "1 DAY")
    return w.agg(F.sum("visit_count").cast("long").alias("arrivals"))


def wait_vs_baseline(er_rolling: DataFrame, as_of: dt.datetime, limit: int = 1000) -> DataFrame:
    w = trailing(er_rolling, "hour_bucket", as_of, "30 DAYS")
    agg = w.groupBy("hour_bucket").agg(
        F.avg("avg_wait_minutes").alias("avg_wait"), F.avg("wait_7d_rolling_avg").alias("avg_baseline")
    )
    return top_rows(agg, ["hour_bucket"], limit)


def ambulance_activity(amb: DataFrame, as_of: dt.datetime, limit: int = 5000) -> DataFrame:
    w = trailing(amb, "hour_bucket", as_of, "7 DAYS")
    agg = w.groupBy("hour_bucket", "zone").agg(F.sum("dispatch_count").cast("long").alias("dispatches"))
    return top_rows(agg, ["hour_bucket", "zone"], limit)


def predicted_surge(pred: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    w = leading(pred.where(F.col("model_name") == "occupancy"), "forecast_ts", as_of, f"{hours} HOURS")
    return w.agg(F.max("yhat_upper").alias("max_yhat_upper"))


def demand_outlook(pred: DataFrame, as_of: dt.datetime, limit: int = 10_000) -> DataFrame:
    w = pred.where(F.col("forecast_ts") >= ts_lit(as_of))
    agg = w.groupBy("forecast_ts", "entity").agg(F.avg("yhat").alias("avg_yhat"))
    return top_rows(agg, ["forecast_ts", "entity"], limit)


def seasonal_occupancy(occ: DataFrame, limit: int = 5000) -> DataFrame:
    agg = occ.groupBy(month_floor("snapshot_ts").alias("month"), "department_id").agg(
        F.avg(_dbl("occupancy_rate")).alias("avg_occupancy_rate")
    )
    return top_rows(agg, ["month", "department_id"], limit)


def efficiency_score(occ: DataFrame, as_of: dt.datetime, critical: float = config.CRITICAL_THRESHOLD) -> DataFrame:
    w = trailing(occ, "snapshot_ts", as_of, "12 MONTHS")
    rate = _dbl("occupancy_rate")
    return w.agg(
        (F.avg(rate) * (1 - F.avg(F.when(F.col("occupancy_rate") >= F.lit(critical), 1.0).otherwise(0.0)))).alias(
            "score"
        )
    )


def admissions_by_chapter(by_diag: DataFrame, limit: int = 5000) -> DataFrame:
    agg = by_diag.groupBy("month", "chapter").agg(F.sum("admission_count").cast("long").alias("admissions"))
    return top_rows(agg, ["month", "chapter"], limit)


# --- alert rules ------------------------------------------------------------------------


def _rule(name: str, value: DataFrame, threshold: float) -> DataFrame:
    """One alert row: a NULL value (empty window) never fires; firing is strict."""
    return value.select(
        F.lit(name).alias("alert"),
        F.col("value").cast("double").alias("value"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("value") > F.lit(float(threshold)), F.lit(False)).alias("fired"),
    )


def alert_rules(occ: DataFrame, er_rolling: DataFrame, amb: DataFrame, pred: DataFrame,
                fva: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The six operational alerts evaluated at ``as_of``: one row each."""
    last_hour = trailing(occ, "snapshot_ts", as_of, "1 HOUR")
    capacity = last_hour.agg(
        F.count_if(F.col("occupancy_rate") >= F.lit(config.CAPACITY_THRESHOLD)).alias("value")
    )
    critical = last_hour.agg(
        F.count_if(F.col("occupancy_rate") >= F.lit(config.CRITICAL_THRESHOLD)).alias("value")
    )
    spike = trailing(er_rolling, "hour_bucket", as_of, "2 HOURS").agg(
        F.max(F.try_divide(F.col("avg_wait_minutes"), F.col("wait_7d_rolling_avg"))).alias("value")
    )
    surge = leading(pred.where(F.col("model_name") == "occupancy"), "forecast_ts", as_of, "4 HOURS").agg(
        F.max("yhat_upper").alias("value")
    )
    drift = trailing(fva, "forecast_ts", as_of, "7 DAYS").agg(F.avg("ape").alias("value"))
    response = trailing(amb, "hour_bucket", as_of, "3 HOURS").agg(F.max("p90_response_minutes").alias("value"))
    parts = [
        _rule("capacity", capacity, 0),
        _rule("critical_capacity", critical, 0),
        _rule("wait_spike", spike, 1.5),
        _rule("surge", surge, 0.9),
        _rule("drift", drift, config.DRIFT_THRESHOLD),
        _rule("response", response, 20),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
