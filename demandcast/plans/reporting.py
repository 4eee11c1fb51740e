"""Mart, dashboard and alert queries over a landing folder.

Each function takes ``(spark, base)`` and optional parameters; the marts are
rebuilt from the facts of the folder's landed batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.numeric import approx_percentile
from demandcast.functions.time import ts_lit
from demandcast.operators import dashboards as dash
from demandcast.operators import marts, quality
from demandcast.plans.warehouse import Warehouse

UTC = dt.timezone.utc


# --- marts ---------------------------------------------------------------------------


def staged_admissions(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return Warehouse(spark, base, as_of).staged_admissions


def occupancy_hourly(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).occupancy_hourly


def er_wait_rolling(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).er_wait_rolling


def ambulance_by_zone_hour(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).ambulance_by_zone_hour


def admissions_by_diagnosis_month(spark: SparkSession, base: str,
                                  as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return Warehouse(spark, base, as_of).admissions_by_diagnosis_month


def forecast_vs_actual(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return Warehouse(spark, base, as_of).forecast_vs_actual


def staff_ratio_by_shift(spark: SparkSession, base: str) -> DataFrame:
    return marts.staff_ratio_by_shift(Warehouse(spark, base).occupancy_hourly)


def er_wait_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 ER wait per hospital and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    ``1/accuracy``) and merges partial sketches, so long ranges and hot
    hospitals never hold all waits of a group in memory.
    """
    fact = marts.stage_er_visits(Warehouse(spark, base).fact("er_visits"))
    return fact.groupBy("hospital_id", F.to_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        approx_percentile("wait_minutes", 0.5, accuracy).alias("p50_wait"),
        approx_percentile("wait_minutes", 0.9, accuracy).alias("p90_wait"),
    )


# --- dashboards ----------------------------------------------------------------------


def occupancy_by_department(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.occupancy_by_department(Warehouse(spark, base).occupancy_hourly, as_of)


def forecast_overlay(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.forecast_overlay(Warehouse(spark, base, as_of).forecast_vs_actual, as_of)


def staffing_heatmap(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.staffing_heatmap(Warehouse(spark, base).occupancy_hourly, as_of)


def staffing_heatmap_by_hospital(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.staffing_heatmap_by_hospital(Warehouse(spark, base).occupancy_hourly, as_of)


def capacity_panel(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.capacity_panel(Warehouse(spark, base).occupancy_hourly, as_of)


def er_arrivals(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.er_arrivals(Warehouse(spark, base).er_wait_rolling, as_of)


def wait_vs_baseline(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.wait_vs_baseline(Warehouse(spark, base).er_wait_rolling, as_of)


def ambulance_activity(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.ambulance_activity(Warehouse(spark, base).ambulance_by_zone_hour, as_of)


def predicted_surge(spark: SparkSession, base: str,
                    as_of: dt.datetime = dt.datetime(2025, 12, 31, tzinfo=UTC)) -> DataFrame:
    return dash.predicted_surge(Warehouse(spark, base).raw("predictions"), as_of)


def demand_outlook(spark: SparkSession, base: str,
                   as_of: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=UTC)) -> DataFrame:
    return dash.demand_outlook(Warehouse(spark, base).raw("predictions"), as_of)


def seasonal_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return dash.seasonal_occupancy(Warehouse(spark, base).occupancy_hourly)


def efficiency_score(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.efficiency_score(Warehouse(spark, base).occupancy_hourly, as_of)


def admissions_by_chapter(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return dash.admissions_by_chapter(Warehouse(spark, base, as_of).admissions_by_diagnosis_month)


def alert_rules(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    wh = Warehouse(spark, base, as_of)
    return dash.alert_rules(
        wh.occupancy_hourly, wh.er_wait_rolling, wh.ambulance_by_zone_hour, wh.raw("predictions"),
        wh.forecast_vs_actual, as_of,
    )


def source_freshness(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest event (not after ``as_of``) per loaded fact, graded 2 h / 6 h."""
    wh = Warehouse(spark, base, as_of)
    facts = [
        ("admission_facts", wh.fact("admissions"), "admit_ts"),
        ("er_visit_facts", wh.fact("er_visits"), "arrival_ts"),
        ("utilization_snapshots", wh.snapshots, "snapshot_ts"),
        ("dispatch_facts", wh.fact("dispatch"), "dispatch_ts"),
    ]
    parts = []
    cutoff = ts_lit(as_of)
    for name, df, ts in facts:
        newest = df.where(F.col(ts) <= cutoff).agg(F.max(ts).alias("newest"))
        age = (F.unix_micros(cutoff) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
        parts.append(
            newest.select(F.lit(name).alias("source_table"), "newest", age.alias("age_hours")).withColumn(
                "status",
                F.when(F.col("age_hours").isNull() | (F.col("age_hours") > 6), "error")
                .when(F.col("age_hours") > 2, "warn")
                .otherwise("pass"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- quality -------------------------------------------------------------------------


def raw_suite_report(spark: SparkSession, base: str) -> DataFrame:
    """The 29 raw rules over whole landed feeds."""
    wh = Warehouse(spark, base)
    return quality.raw_suite_report({n: wh.raw(n) for n in quality.RAW_SUITES})


def batch_validation(spark: SparkSession, base: str) -> DataFrame:
    """The raw rules per landing batch, deciding whether each batch may load."""
    wh = Warehouse(spark, base)
    return quality.batch_validation({n: wh.raw(n) for n in quality.RAW_SUITES})


def mart_checks(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The post-build assertions over staged tables and marts."""
    wh = Warehouse(spark, base, as_of)
    return quality.mart_checks(
        wh.staged_admissions, wh.fact("er_visits"), wh.snapshots, wh.occupancy_hourly, wh.er_wait_rolling,
        wh.ambulance_by_zone_hour,
    )


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose reference keys do not resolve, per feed and key column."""
    wh = Warehouse(spark, base)
    hosp, pat, diag = wh.raw("hospitals"), wh.raw("patients"), wh.raw("diagnoses")
    checks = [
        ("admissions", "hospital_id", hosp),
        ("er_visits", "hospital_id", hosp),
        ("utilization", "hospital_id", hosp),
        ("dispatch", "hospital_id", hosp),
        ("admissions", "patient_pseudo_id", pat),
        ("er_visits", "patient_pseudo_id", pat),
        ("admissions", "icd10_code", diag),
        ("admissions", "department_id", config.DEPARTMENT_IDS),
        ("utilization", "department_id", config.DEPARTMENT_IDS),
    ]
    parts = [
        quality.orphans(wh.raw(feed), col, known).select(
            F.lit(feed).alias("source_table"), F.lit(col).alias("key_column"), "orphan_rows", "orphan_values"
        )
        for feed, col, known in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
