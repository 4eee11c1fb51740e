"""Time-series preparation for many series at once.

A series is a long DataFrame ``(entity, ts, y, ...)``; every operator works per
``entity`` with windows ordered by ``ts``.  Series are hourly aggregates, so a
window partition holds at most one row per hour of one entity: bounded by
time, never by event volume.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.time import day_of_week, hour_floor, is_us_holiday, ts_lit

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)


def weather_rows(payloads: DataFrame) -> DataFrame:
    """Flatten weather API payloads to one row per hour: ``ts, temp_c, precip_mm``.

    Invalid JSON is skipped.  For each hour and each variable the value comes
    from the latest fetch that carries a non-null value for it (a later fetch
    revises earlier ones); repeated payloads change nothing.
    """
    parsed = payloads.select(
        "fetched_at", F.from_json("payload", WEATHER_SCHEMA, {"mode": "PERMISSIVE"}).alias("p")
    ).where(F.col("p.hourly.time").isNotNull())
    exploded = parsed.select(
        "fetched_at",
        F.posexplode("p.hourly.time").alias("i", "t"),
        F.col("p.hourly.temperature_2m").alias("temps"),
        F.col("p.hourly.precipitation").alias("rain"),
    ).select(
        "fetched_at",
        F.try_to_timestamp("t", F.lit("yyyy-MM-dd'T'HH:mm")).alias("ts"),
        F.get(F.col("temps"), F.col("i")).alias("temp_c"),
        F.get(F.col("rain"), F.col("i")).alias("precip_mm"),
    ).where(F.col("ts").isNotNull())
    latest = exploded.groupBy("ts").agg(
        F.max(F.when(F.col("temp_c").isNotNull(), F.struct("fetched_at", "temp_c"))).alias("_t"),
        F.max(F.when(F.col("precip_mm").isNotNull(), F.struct("fetched_at", "precip_mm"))).alias("_p"),
    )
    return latest.select("ts", F.col("_t.temp_c").alias("temp_c"), F.col("_p.precip_mm").alias("precip_mm"))


def calendar_ints(ts: str = "ts") -> list[Column]:
    """hour, day_of_week (Monday 0), month and 0/1 is_weekend, is_holiday, is_winter."""
    c = F.col(ts)
    return [
        F.hour(c).alias("hour"),
        day_of_week(c).alias("day_of_week"),
        F.month(c).alias("month"),
        (day_of_week(c) >= 5).cast("int").alias("is_weekend"),
        F.coalesce(is_us_holiday(c), F.lit(False)).cast("int").alias("is_holiday"),
        F.month(c).isin(12, 1, 2).cast("int").alias("is_winter"),
    ]


def hourly_grid(series: DataFrame, fill: bool = False, entity: str = "entity", ts: str = "ts",
                value: str = "y", ends: bool = False) -> DataFrame:
    """Insert missing hours between each entity's first and last ``ts``; the given rows stand on full hours.

    Inserted rows have ``filled`` true and a NULL value, or with ``fill`` the
    latest earlier non-NULL value of the entity.  With ``ends``, every row also has the
    entity's ``first_ts`` and ``last_ts``, which tell its place in the grid.

    Each given row brings forth the hours up to the next one, so only the given rows are sorted, never the grid.
    """
    w = Window.partitionBy(entity).orderBy(ts)
    hour = F.expr("INTERVAL 1 HOUR")
    known = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)) if fill else F.col(value)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = series.where(F.col(ts).isNotNull()).select(
        entity, F.col(ts).alias("_at"), known.alias("_known"), F.lead(ts).over(w).alias("_then"),
        *([F.min(ts).over(whole).alias("first_ts"), F.max(ts).over(whole).alias("last_ts")] if ends else []))
    hours = F.when(F.col("_then") > F.col("_at"), F.sequence("_at", F.col("_then") - hour, hour)).otherwise(F.array("_at"))
    given = F.col(ts) == F.col("_at")
    return rows.select("*", F.explode(hours).alias(ts)).select(
        entity, ts, (F.col("_known") if fill else F.when(given, F.col("_known"))).alias(value), (~given).alias("filled"),
        *(["first_ts", "last_ts"] if ends else []))


def interpolate_gaps(series: DataFrame, limit: int = 3, entity: str = "entity", ts: str = "ts",
                     value: str = "y") -> DataFrame:
    """Linear fill of the first ``limit`` hours of each interior gap, sloping across the gap.

    ``0, NULL x5, 6`` gives ``0, 1, 2, 3, NULL, NULL, 6``.  Leading NULLs stay;
    up to ``limit`` trailing NULLs repeat the last known value.  Hours without a row are gaps too: those that
    are filled get a row, the others do not, so a series can be filled before :func:`hourly_grid` makes it long.
    """
    w = Window.partitionBy(entity).orderBy(ts)
    # Both neighbours come from running frames (one per sort direction): a frame
    # reaching to the partition's end would be re-evaluated per row.
    back = Window.partitionBy(entity).orderBy(F.col(ts).desc())
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("ts"), F.col(value).alias("v")))
    df = series.select(entity, F.col(ts).alias("_at"), F.lead(ts).over(w).alias("_then"),
                       F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_prev"),
                       F.last(known, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("_next"))
    hour = F.expr("INTERVAL 1 HOUR")
    # The row itself and the hours missing after it, as far as they are filled.
    end = F.least(F.col("_then") - hour, F.col("_prev.ts") + F.expr(f"INTERVAL {int(limit)} HOURS"))
    more = F.col("_then").isNotNull() & F.col("_prev").isNotNull() & (end > F.col("_at"))
    df = df.select("*", F.explode(F.when(more, F.sequence("_at", end, hour)).otherwise(F.array("_at"))).alias(ts))
    k = F.timestamp_diff("HOUR", F.col("_prev.ts"), F.col(ts))
    a, b = F.col("_prev.v"), F.col("_next.v")
    filled = (
        F.when(k == 0, a)
        .when(F.col("_next").isNull() & (k <= limit), a)
        .when(F.col("_next").isNotNull() & (k <= limit), a + (b - a) * k / F.timestamp_diff("HOUR", F.col("_prev.ts"), F.col("_next.ts")))
    )
    return df.select(entity, ts, filled.cast("double").alias(value))


def rolling_and_lags(df: DataFrame, target: str, rolls: dict[str, int], lags: list[int],
                     entity: str = "entity", ts: str = "ts", include_current: bool = True) -> DataFrame:
    """Add rolling means over ``n`` rows (current row included by default) and row lags."""
    w = Window.partitionBy(entity).orderBy(ts)
    out = df
    for suffix, n in rolls.items():
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        out = out.withColumn(f"{target}_roll_{suffix}", F.avg(target).over(frame))
    for n in lags:
        out = out.withColumn(f"{target}_lag_{n}", F.lag(target, n).over(w))
    return out


def cyclical_hour(ts: str = "ts") -> list[Column]:
    """``hour_sin``, ``hour_cos`` with period 24 and the 0/1 weekend flag."""
    h = F.hour(F.col(ts)).cast("double")
    return [
        F.sin(F.lit(2 * math.pi) * h / 24).alias("hour_sin"),
        F.cos(F.lit(2 * math.pi) * h / 24).alias("hour_cos"),
        (day_of_week(F.col(ts)) >= 5).cast("int").alias("is_weekend"),
    ]


#: Fourier seasonalities: name, period in days, number of harmonics.
FOURIER_ORDERS = [("yearly", 365.25, 10), ("weekly", 7.0, 6), ("daily", 1.0, 8)]


def fourier_columns(ts: str = "ts", orders=FOURIER_ORDERS) -> list[Column]:
    """``<name>_sin_k``, ``<name>_cos_k`` of ``2 pi k t / P`` with ``t`` in days since the epoch."""
    t = F.unix_micros(F.col(ts)) / F.lit(86_400_000_000.0)
    cols = []
    for name, period, k_max in orders:
        for k in range(1, k_max + 1):
            arg = F.lit(2 * math.pi * k / period) * t
            cols.append(F.sin(arg).alias(f"{name}_sin_{k}"))
            cols.append(F.cos(arg).alias(f"{name}_cos_{k}"))
    return cols


def train_flag_by_fraction(df: DataFrame, fraction: float = 0.85, entity: str = "entity",
                           ts: str = "ts", ends: bool = False) -> DataFrame:
    """Add ``is_train``: the first ``floor(fraction * n)`` rows of each entity by ``ts``.

    An hourly grid with its ``ends`` needs no sorting: a row's place follows from the entity's ``first_ts`` and ``last_ts``.
    """
    if ends:
        place = lambda at: F.timestamp_diff("HOUR", F.col("first_ts"), F.col(at)) + 1
        return df.withColumn("is_train", place(ts) <= F.floor(place("last_ts") * F.lit(fraction)))
    w = Window.partitionBy(entity).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(entity))
    return df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "is_train", F.col("_rn") <= F.floor(n * F.lit(fraction))
    ).drop("_rn")


def standardize(df: DataFrame, features: list[str], train: Column, entity: str = "entity") -> DataFrame:
    """Per-entity z-scores with the mean and sample deviation of training rows.

    A zero or undefined deviation becomes 1.  Adds ``z_<f>`` per feature and
    ``<f>_mean``/``<f>_sd`` scale columns (kept for inversion).
    """
    stats = df.where(train).groupBy(entity).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"{f}_mean") for f in features],
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"{f}_sd0") for f in features],
    )
    for f in features:
        sd = F.col(f"{f}_sd0")
        stats = stats.withColumn(f"{f}_sd", F.when(sd.isNull() | (sd == 0) | F.isnan(sd), 1.0).otherwise(sd)).drop(
            f"{f}_sd0"
        )
    out = df.join(stats, entity, "left")
    for f in features:
        out = out.withColumn(f"z_{f}", (F.col(f).cast("double") - F.col(f"{f}_mean")) / F.col(f"{f}_sd"))
    return out


def sequence_windows(df: DataFrame, features: list[str], length: int = 168, label: str = "z_y",
                     entity: str = "entity", ts: str = "ts") -> DataFrame:
    """For rows with at least ``length`` earlier rows: the previous ``length`` rows' features.

    ``window`` is ``array<array<double>>`` oldest first; ``label`` is the
    current row's value.  Output is ``length`` times the input in values, so
    use lags of selected steps for wide training sets.
    """
    w = Window.partitionBy(entity).orderBy(ts)
    step = F.array(*[F.col(f).cast("double") for f in features])
    out = df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "window", F.collect_list(step).over(w.rowsBetween(-length, -1))
    )
    return out.where(F.col("_rn") > length).select(entity, ts, "window", F.col(label).alias("label"))


def future_hours(entities: DataFrame, as_of: dt.datetime, horizon: int = 24, entity: str = "entity") -> DataFrame:
    """``horizon`` hourly rows per entity from ``floor(as_of)`` onward."""
    start = hour_floor(ts_lit(as_of))
    return entities.select(entity).distinct().select(
        entity, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i")
    ).select(entity, (start + F.make_dt_interval(hours=F.col("_i"))).alias("ts"))
