"""Model inputs: hourly series, gridding, features, splits and evaluation queries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.time import hour_floor, ts_lit
from demandcast.operators import evaluation as ev
from demandcast.operators import timeseries as tsx
from demandcast.plans.warehouse import Warehouse
from demandcast.session import new_run_dir
from demandcast.sources import storage

UTC = dt.timezone.utc
AMBULANCE_FEATURES = ["y", "temp_c", "precip_mm", "hour_sin", "hour_cos", "is_weekend"]


# --- series builders over a warehouse ----------------------------------------------


def weather(wh: Warehouse) -> DataFrame:
    return tsx.weather_rows(wh.raw("weather_payloads"))


def occupancy_series_of(wh: Warehouse, until: dt.datetime | None = None) -> DataFrame:
    """Hourly mean occupancy per hospital (before ``until``) with the hour's temperature and calendar ints."""
    occ = before(wh.occupancy_hourly, until, "snapshot_ts").groupBy(F.col("hospital_id").alias("entity"), F.col("snapshot_ts").alias("ts")).agg(
        F.avg(F.col("occupancy_rate").cast("double")).alias("y")
    )
    w = weather(wh).select("ts", "temp_c")
    joined = occ.join(w, "ts", "left")
    # Missing temperature: the mean of the entity's other rows.
    filled = joined.withColumn(
        "temp_c", F.coalesce(F.col("temp_c"), F.avg("temp_c").over(Window.partitionBy("entity")))
    )
    return filled.select("entity", "ts", "y", "temp_c", *tsx.calendar_ints("ts"))


def er_wait_series_of(wh: Warehouse, keys: list[str] | None = ("hospital_id",)) -> DataFrame:
    """Hourly mean ER wait per hospital, or one pooled ``ALL`` series with no keys."""
    er = wh.er_wait_rolling
    if keys:
        return er.select(F.col(keys[0]).alias("entity"), F.col("hour_bucket").alias("ts"),
                         F.col("avg_wait_minutes").alias("y"))
    return er.groupBy(F.col("hour_bucket").alias("ts")).agg(F.avg("avg_wait_minutes").alias("y")).select(
        F.lit("ALL").alias("entity"), "ts", "y"
    )


def before(df: DataFrame, until: dt.datetime | None, ts: str = "ts") -> DataFrame:
    """Rows strictly before ``until`` (the data a model may see at that instant)."""
    return df if until is None else df.where(F.col(ts) < ts_lit(until))


def ambulance_series_of(wh: Warehouse, until: dt.datetime | None = None, ends: bool = False) -> DataFrame:
    """Dispatches (before ``until``) per destination hospital and hour, zero-filled, with that hour's weather.

    With ``ends``, also the ``first_ts`` and ``last_ts`` of the hospital's series.
    """
    more = ["first_ts", "last_ts"] if ends else []
    d = before(wh.fact("dispatch").where(F.col("hospital_id").isNotNull()), until, "dispatch_ts")
    counts = d.groupBy(F.col("hospital_id").alias("entity"), hour_floor("dispatch_ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("y")
    )
    grid = tsx.hourly_grid(counts.withColumn("y", F.col("y").cast("double")), fill=False, ends=ends)
    zero = grid.select("entity", "ts", F.coalesce(F.col("y"), F.lit(0.0)).cast("long").alias("y"), *more)
    return zero.join(weather(wh), "ts", "left").select("entity", "ts", "y", "temp_c", "precip_mm", *more)


def grid_of(wh: Warehouse, fill: bool = False) -> DataFrame:
    return tsx.hourly_grid(er_wait_series_of(wh), fill=fill)


def interpolated_of(wh: Warehouse, until: dt.datetime | None = None, ends: bool = False) -> DataFrame:
    """ER wait series (before ``until``) on a gap-free hourly grid, with short gaps filled before the grid is made."""
    return tsx.hourly_grid(tsx.interpolate_gaps(before(er_wait_series_of(wh), until)), ends=ends).drop("filled")


def cyclical_of(wh: Warehouse, until: dt.datetime | None = None) -> DataFrame:
    amb = ambulance_series_of(wh, until)
    return amb.select("entity", "ts", "y", "temp_c", "precip_mm", *tsx.cyclical_hour("ts"))


def standardized_of(wh: Warehouse) -> DataFrame:
    cyc = tsx.train_flag_by_fraction(cyclical_of(wh), 0.85)
    z = tsx.standardize(cyc, AMBULANCE_FEATURES, F.col("is_train"))
    return z.select("entity", "ts", *[f"z_{f}" for f in AMBULANCE_FEATURES], "y_mean", "y_sd")


def holdout_of(wh: Warehouse) -> DataFrame:
    """Train/test split of each model's series by the models' own rules."""
    occ = occupancy_series_of(wh).select("entity", "ts")
    occ = occ.withColumn("_max", F.max("ts").over(Window.partitionBy("entity"))).select(
        F.lit("occupancy").alias("model_name"), "entity", "ts",
        F.when(F.col("ts") > F.col("_max") - F.expr("INTERVAL 14 DAYS"), "test").otherwise("train").alias("split"),
    )
    # The grid has a row for every hour, so the last 168 rows are the last 168 hours.
    er = interpolated_of(wh, ends=True).select(
        F.lit("er_wait").alias("model_name"), "entity", "ts",
        F.when(F.timestamp_diff("HOUR", F.col("ts"), F.col("last_ts")) < 168, "test").otherwise("train").alias("split"),
    )
    amb = tsx.train_flag_by_fraction(ambulance_series_of(wh, ends=True), 0.85, ends=True).select(
        F.lit("ambulance").alias("model_name"), "entity", "ts",
        F.when(F.col("is_train"), "train").otherwise("test").alias("split"),
    )
    return occ.unionByName(er).unionByName(amb)


# --- registered queries --------------------------------------------------------------


def weather_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Landed weather payloads flattened to one row per hour."""
    return weather(Warehouse(spark, base))


def occupancy_series(spark: SparkSession, base: str) -> DataFrame:
    return occupancy_series_of(Warehouse(spark, base))


def er_wait_series(spark: SparkSession, base: str, keys: list[str] | None = ("hospital_id",)) -> DataFrame:
    return er_wait_series_of(Warehouse(spark, base), keys)


def er_wait_series_pooled(spark: SparkSession, base: str) -> DataFrame:
    """One hourly series for the whole region: the mean over the hospitals' means."""
    return er_wait_series_of(Warehouse(spark, base), None)


def ambulance_series(spark: SparkSession, base: str) -> DataFrame:
    return ambulance_series_of(Warehouse(spark, base))


def hourly_grid(spark: SparkSession, base: str, fill: bool = False) -> DataFrame:
    return grid_of(Warehouse(spark, base), fill)


def interpolate_gaps(spark: SparkSession, base: str) -> DataFrame:
    return interpolated_of(Warehouse(spark, base))


def training_features(spark: SparkSession, base: str) -> DataFrame:
    """Lag, rolling and calendar features per occupancy series row, complete rows only."""
    s = occupancy_series_of(Warehouse(spark, base))
    f = tsx.rolling_and_lags(s, "y", {"6h": 6, "24h": 24, "7d": 168}, [1, 24, 168])
    return f.dropna()


def cyclical_features(spark: SparkSession, base: str) -> DataFrame:
    return cyclical_of(Warehouse(spark, base))


def fourier_terms(spark: SparkSession, base: str) -> DataFrame:
    s = occupancy_series_of(Warehouse(spark, base))
    return s.select("entity", "ts", *tsx.fourier_columns("ts"))


def standardized_features(spark: SparkSession, base: str) -> DataFrame:
    return standardized_of(Warehouse(spark, base))


def sequence_windows(spark: SparkSession, base: str) -> DataFrame:
    z = standardized_of(Warehouse(spark, base))
    return tsx.sequence_windows(z, [f"z_{f}" for f in AMBULANCE_FEATURES], 168, "z_y")


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return holdout_of(Warehouse(spark, base))


def future_frame(spark: SparkSession, base: str,
                 as_of: dt.datetime = dt.datetime(2025, 12, 31, 12, 30, tzinfo=UTC), horizon: int = 24) -> DataFrame:
    """Next ``horizon`` hours per occupancy entity with calendar ints and temperature 10."""
    ents = occupancy_series_of(Warehouse(spark, base)).select("entity")
    fut = tsx.future_hours(ents, as_of, horizon)
    return fut.select("entity", "ts", F.lit(10.0).alias("temp_c"), *tsx.calendar_ints("ts"))


# --- evaluation queries --------------------------------------------------------------


def _realised(spark: SparkSession, base: str, as_of: dt.datetime) -> DataFrame:
    return Warehouse(spark, base, as_of).forecast_vs_actual.where(F.col("actual").isNotNull())


def forecast_metrics(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return ev.forecast_metrics(_realised(spark, base, as_of), ["model_name", "entity"])


def residual_intervals(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       z: float = 1.645) -> DataFrame:
    out = ev.residual_intervals(_realised(spark, base, as_of), ["model_name", "entity"], z)
    return out.select("model_name", "entity", "forecast_ts", "yhat", "sd", "interval_lower", "interval_upper")


def rolling_mape(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return ev.rolling_mape(Warehouse(spark, base, as_of).forecast_vs_actual, as_of, days)


def drift_check(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return ev.drift_check(rolling_mape(spark, base, as_of))


def promote_models(spark: SparkSession, base: str, force: bool = False, root: str | None = None) -> DataFrame:
    """Decide on each model's newest version, and set ``is_active`` in the registry of the warehouse folder ``root``.

    Without a folder a new one is taken; a registry not yet stored there starts with the given rows.
    """
    path = os.path.join(root or new_run_dir(spark, "warehouse"), "model_registry")
    registry = storage.read_table(spark, path)
    if registry is None:
        registry = Warehouse(spark, base).raw("model_registry")
    decided = storage.stored(ev.promote(registry, force), new_run_dir(spark, "promotions"))
    storage.overwrite_table(spark, ev.apply_promotion(registry, decided), path)
    return decided.drop("candidate_id")
