"""Calendar and time expressions, all native Spark columns (whole-stage codegen).

Every function here returns a ``Column``; none needs a join, so calendar and
holiday attributes never add a shuffle or a broadcast to a plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def time_key(ts: str | Column) -> Column:
    """Integer ``yyyyMMddHH`` of a UTC timestamp (fits an int until year 2147)."""
    return F.date_format(_c(ts), "yyyyMMddHH").cast("int")


def hour_floor(ts: str | Column) -> Column:
    """The timestamp truncated to its hour."""
    return F.date_trunc("hour", _c(ts))


def month_floor(ts: str | Column) -> Column:
    """The timestamp truncated to the first instant of its UTC month."""
    return F.date_trunc("month", _c(ts))


def day_of_week(ts: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_c(ts))


def season(ts: str | Column) -> Column:
    """Meteorological season: Dec-Feb winter, Mar-May spring, Jun-Aug summer, else autumn."""
    m = F.month(_c(ts))
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def shift_of(ts: str | Column) -> Column:
    """Hours 7-14 ``day``, 15-22 ``evening``, otherwise ``night``."""
    h = F.hour(_c(ts))
    return F.when(h.between(7, 14), "day").when(h.between(15, 22), "evening").otherwise("night")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in fractional hours, microseconds kept."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3_600_000_000.0)


# --- US federal holidays -----------------------------------------------------------
#
# Fixed-date holidays move to the Friday before when they fall on a Saturday and to
# the Monday after when they fall on a Sunday; both the day itself and the observed
# day count.  Juneteenth is a federal holiday from 2021.  Floating holidays are the
# n-th (or last) weekday of their month.

#: Fixed-date federal holidays as (month, day, first year).
FIXED_HOLIDAYS = [(1, 1, 1870), (6, 19, 2021), (7, 4, 1870), (11, 11, 1938), (12, 25, 1870)]

#: Floating federal holidays as (month, weekday with Monday 0, first day-of-month, last day-of-month).
FLOATING_HOLIDAYS = [
    (1, 0, 15, 21),  # Martin Luther King Jr. Day: third Monday of January
    (2, 0, 15, 21),  # Washington's Birthday: third Monday of February
    (5, 0, 25, 31),  # Memorial Day: last Monday of May
    (9, 0, 1, 7),  # Labor Day: first Monday of September
    (10, 0, 8, 14),  # Columbus Day: second Monday of October
    (11, 3, 22, 28),  # Thanksgiving: fourth Thursday of November
]


def _is_fixed_day(d: Column, month: int, day: int, since: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day) & (F.year(d) >= since)


def is_us_holiday(date_or_ts: str | Column) -> Column:
    """True when the UTC date is a US federal holiday or its observed weekday."""
    d = F.to_date(_c(date_or_ts))
    wd = F.weekday(d)
    conds = []
    for month, day, since in FIXED_HOLIDAYS:
        conds.append(_is_fixed_day(d, month, day, since))
        # Saturday holiday observed on the Friday before.
        conds.append((wd == 4) & _is_fixed_day(F.date_add(d, 1), month, day, since))
        # Sunday holiday observed on the Monday after.
        conds.append((wd == 0) & _is_fixed_day(F.date_sub(d, 1), month, day, since))
    for month, weekday, first, last in FLOATING_HOLIDAYS:
        conds.append((F.month(d) == month) & (wd == weekday) & F.dayofmonth(d).between(first, last))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def calendar_dim(spark: SparkSession, start: str = "2024-01-01 00:00:00",
                 end: str = "2027-12-31 23:00:00") -> DataFrame:
    """One row per hour from ``start`` to ``end`` inclusive (the hourly time dimension).

    Columns: time_key, ts, hour, day, day_of_week (Monday 0), week (ISO), month,
    season, is_holiday, is_weekend.  Generated from a range, so it is split
    across tasks like any other scan.
    """
    start_s = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    end_s = int(dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc).timestamp())
    n = (end_s - start_s) // 3600 + 1
    ts = F.timestamp_seconds(F.lit(start_s) + F.col("id") * 3600)
    return spark.range(0, n).select(ts.alias("ts")).select(
        time_key("ts").alias("time_key"),
        "ts",
        F.hour("ts").cast("short").alias("hour"),
        F.dayofmonth("ts").cast("short").alias("day"),
        day_of_week("ts").cast("short").alias("day_of_week"),
        F.weekofyear("ts").cast("short").alias("week"),
        F.month("ts").cast("short").alias("month"),
        season("ts").alias("season"),
        is_us_holiday("ts").alias("is_holiday"),
        (day_of_week("ts") >= 5).alias("is_weekend"),
    )


def in_calendar(ts: str | Column, start: str = "2024-01-01 00:00:00",
                end: str = "2027-12-31 23:00:00") -> Column:
    """True when the hour of ``ts`` is inside the calendar dimension's range."""
    h = hour_floor(ts)
    return (h >= ts_lit(start)) & (h <= ts_lit(end))
