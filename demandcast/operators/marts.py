"""Staging views and the hourly and monthly marts.

Marts are plain aggregations over the loaded facts.  Dimension attributes come
from joins whose build side is a dimension (bounded by the number of
hospitals or codes): AQE turns them into broadcast joins after measuring the
side, and department names and calendar attributes are expressions, not
joins.  Hourly groups hold exact percentiles; their state is a value->count
map bounded by the distinct one-decimal values (at most 14,401 waits), so a
hot hospital-hour stays bounded too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.numeric import exact_percentile, safe_div
from demandcast.functions.time import (
    day_of_week,
    hour_floor,
    hours_between,
    in_calendar,
    is_us_holiday,
    month_floor,
    season,
    shift_of,
    time_key,
    ts_lit,
)


def department_name(col: str | Column) -> Column:
    """Display name of one of the five department ids (NULL for others)."""
    pairs = []
    for dept_id, name in config.DEPARTMENTS:
        pairs += [F.lit(dept_id), F.lit(name)]
    c = F.col(col) if isinstance(col, str) else col
    return F.create_map(*pairs)[c]


# --- staging ---------------------------------------------------------------------------


def stage_admissions(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Admissions up to ``as_of`` with the length of stay derived where missing.

    ``los_hours`` is the loaded value, else (discharge - admit) in fractional
    hours when discharge is known (negative values kept), else NULL.
    """
    los = F.coalesce(F.col("los_hours").cast("double"), hours_between("discharge_ts", "admit_ts"))
    return fact.where(F.col("admit_ts") <= ts_lit(as_of)).select(
        "source_record_id",
        "admit_ts",
        "discharge_ts",
        "hospital_id",
        "department_id",
        "patient_pseudo_id",
        "icd10_code",
        los.alias("los_hours"),
    )


def stage_er_visits(fact: DataFrame) -> DataFrame:
    """ER visits with the wait capped at 1,440 minutes (decimal(7,1)); NULL stays NULL.

    ``least`` skips NULLs, so the cap is applied only to known waits.
    """
    w = F.col("wait_minutes")
    cap = F.lit(config.WAIT_CAP_MINUTES).cast("decimal(7,1)")
    return fact.withColumn("wait_minutes", F.when(w.isNotNull(), F.least(w, cap)).cast("decimal(7,1)"))


def stage_utilization(snapshots: DataFrame) -> DataFrame:
    """Snapshots with beds; occupied beds capped at total beds."""
    occ = F.col("beds_occupied")
    return snapshots.where(F.col("beds_total") > 0).withColumn(
        "beds_occupied", F.when(occ.isNotNull(), F.least(occ, F.col("beds_total")))
    )


# --- marts -----------------------------------------------------------------------------


def occupancy_ratios(util: DataFrame) -> DataFrame:
    """Add ``occupancy_rate`` (decimal(5,4)) and ``patients_per_staff`` (decimal(8,2)).

    Both are exact decimal divisions rounded half away from zero;
    ``patients_per_staff`` is NULL at zero staff.
    """
    occ = F.col("beds_occupied").cast("decimal(10,0)")
    return util.withColumn(
        "occupancy_rate",
        F.round(occ / F.col("beds_total").cast("decimal(10,0)"), 4).cast("decimal(5,4)"),
    ).withColumn(
        "patients_per_staff",
        F.round(safe_div(occ, F.col("staff_on_shift").cast("decimal(10,0)")), 2).cast("decimal(8,2)"),
    )


def occupancy_hourly(snapshots: DataFrame, hospital_dim: DataFrame,
                     threshold: float = config.CAPACITY_THRESHOLD) -> DataFrame:
    """Hourly occupancy mart per hospital and department.

    Staged snapshots joined (inner) to the current hospital version and to the
    five departments, with ratios, calendar attributes at the snapshot hour
    (snapshots outside the calendar are dropped) and the capacity flag on the
    rounded rate.
    """
    current = hospital_dim.where("is_current").select("hospital_id", "region")
    staged = stage_utilization(snapshots).where(
        F.col("department_id").isin(*config.DEPARTMENT_IDS) & in_calendar("snapshot_ts")
    )
    rated = occupancy_ratios(staged).join(current, "hospital_id")
    ts = F.col("snapshot_ts")
    return rated.select(
        "snapshot_ts",
        time_key(ts).alias("time_key"),
        "hospital_id",
        "region",
        "department_id",
        department_name("department_id").alias("department_name"),
        "beds_total",
        "beds_occupied",
        "staff_on_shift",
        "occupancy_rate",
        "patients_per_staff",
        F.hour(ts).cast("short").alias("hour"),
        day_of_week(ts).cast("short").alias("day_of_week"),
        season(ts).alias("season"),
        (day_of_week(ts) >= 5).alias("is_weekend"),
        is_us_holiday(ts).alias("is_holiday"),
        (F.col("occupancy_rate") >= F.lit(threshold)).alias("is_capacity_alert"),
    )


def er_wait_hourly(er_fact: DataFrame) -> DataFrame:
    """Per hour and hospital: visit count, mean and exact p90 of the capped wait."""
    staged = stage_er_visits(er_fact)
    return staged.groupBy(hour_floor("arrival_ts").alias("hour_bucket"), "hospital_id").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.avg(F.col("wait_minutes").cast("double")).alias("avg_wait_minutes"),
        exact_percentile("wait_minutes", 0.9).alias("p90_wait_minutes"),
    )


def rolling_rows_avg(df: DataFrame, value: str, keys: list[str], order: str, rows: int, out: str) -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding rows per key.

    Rows, not hours: gaps stretch the window.  Runs over hourly aggregates,
    so a window partition is bounded by hours, not by event volume.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - rows, 0)
    return df.withColumn(out, F.avg(value).over(w))


def er_wait_rolling(er_fact: DataFrame, rows: int = 168) -> DataFrame:
    """Hourly ER wait mart with the 168-row rolling mean of hourly means."""
    hourly = er_wait_hourly(er_fact)
    return rolling_rows_avg(hourly, "avg_wait_minutes", ["hospital_id"], "hour_bucket", rows,
                            "wait_7d_rolling_avg")


def ambulance_by_zone_hour(dispatch_fact: DataFrame) -> DataFrame:
    """Per hour and zone (text as loaded): count, mean and p90 response, weather.

    ``total_precip_mm`` sums the hour's rain once per dispatch, so it grows
    with the count, as the mart has always reported it.
    """
    return dispatch_fact.groupBy(hour_floor("dispatch_ts").alias("hour_bucket"), "zone").agg(
        F.count(F.lit(1)).alias("dispatch_count"),
        F.avg(F.col("response_minutes").cast("double")).alias("avg_response_minutes"),
        exact_percentile("response_minutes", 0.9).alias("p90_response_minutes"),
        F.avg(F.col("temp_c").cast("double")).alias("avg_temp_c"),
        F.sum(F.col("precip_mm").cast("double")).alias("total_precip_mm"),
    )


def admissions_by_diagnosis_month(staged: DataFrame, diagnosis_dim: DataFrame) -> DataFrame:
    """Monthly admissions and mean length of stay per diagnosis code."""
    dims = diagnosis_dim.select("icd10_code", "description", "chapter")
    return (
        staged.join(dims, "icd10_code")
        .groupBy(month_floor("admit_ts").alias("month"), "icd10_code", "description", "chapter")
        .agg(F.count(F.lit(1)).alias("admission_count"), F.avg("los_hours").alias("avg_los_hours"))
    )


def latest_prediction(pred: DataFrame) -> DataFrame:
    """Per (model, entity, forecast hour) the forecast with the greatest ``predicted_at``.

    A ``max`` over a struct led by ``predicted_at``: a partial aggregate, no sort.
    """
    best = pred.groupBy("model_name", "entity", "forecast_ts").agg(
        F.max(F.struct("predicted_at", "yhat", "yhat_lower", "yhat_upper")).alias("_p")
    )
    return best.select(
        "model_name",
        "entity",
        "forecast_ts",
        F.col("_p.predicted_at").alias("predicted_at"),
        F.col("_p.yhat").alias("yhat"),
        F.col("_p.yhat_lower").alias("yhat_lower"),
        F.col("_p.yhat_upper").alias("yhat_upper"),
    )


def hourly_actuals(occ: DataFrame, er_rolling: DataFrame, dispatch_fact: DataFrame) -> DataFrame:
    """Realised values per (model, hospital, hour) at the forecasts' grain."""
    occupancy = occ.groupBy(F.col("hospital_id").alias("entity"), F.col("snapshot_ts").alias("ts")).agg(
        F.avg(F.col("occupancy_rate").cast("double")).alias("actual")
    ).withColumn("model_name", F.lit("occupancy"))
    er = er_rolling.select(
        F.col("hospital_id").alias("entity"),
        F.col("hour_bucket").alias("ts"),
        F.col("avg_wait_minutes").alias("actual"),
        F.lit("er_wait").alias("model_name"),
    )
    amb = (
        dispatch_fact.where(F.col("hospital_id").isNotNull())
        .groupBy(F.col("hospital_id").alias("entity"), hour_floor("dispatch_ts").alias("ts"))
        .agg(F.count(F.lit(1)).cast("double").alias("actual"))
        .withColumn("model_name", F.lit("ambulance"))
    )
    return occupancy.unionByName(er).unionByName(amb)


def forecast_vs_actual(pred: DataFrame, actuals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest forecast per model, entity and hour beside its actual and absolute % error.

    Ambulance hours before ``as_of`` without dispatches have an actual of 0.
    """
    latest = latest_prediction(pred)
    a = actuals.select(
        F.col("model_name").alias("_m"), F.col("entity").alias("_e"), F.col("ts").alias("_t"), "actual"
    )
    joined = latest.join(
        a,
        (latest["model_name"] == a["_m"]) & (latest["entity"] == a["_e"]) & (latest["forecast_ts"] == a["_t"]),
        "left",
    )
    actual = F.when(
        (F.col("model_name") == "ambulance") & (F.col("forecast_ts") < ts_lit(as_of)),
        F.coalesce(F.col("actual"), F.lit(0.0)),
    ).when(F.col("model_name") == "ambulance", F.lit(None).cast("double")).otherwise(F.col("actual"))
    out = joined.withColumn("actual", actual)
    return out.select(
        "model_name",
        "entity",
        "forecast_ts",
        "predicted_at",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "actual",
        safe_div(F.abs(F.col("yhat") - F.col("actual")), F.abs(F.col("actual"))).alias("ape"),
    )


def staff_ratio_by_shift(occ: DataFrame) -> DataFrame:
    """Mean patients per staff member per UTC day, shift and department."""
    return occ.groupBy(
        F.to_date("snapshot_ts").alias("day"), shift_of("snapshot_ts").alias("shift"), "department_id"
    ).agg(F.avg(F.col("patients_per_staff").cast("double")).alias("avg_patients_per_staff"))
