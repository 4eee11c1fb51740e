"""Patients in the house, hour by hour, worked out from admissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.time import hour_floor, ts_lit

UNIT = ["hospital_id", "department_id"]
HOUR = dt.timedelta(hours=1)


def _hour_ceil(ts: str | Column) -> Column:
    """The first full hour at or after ``ts``."""
    floor = hour_floor(ts)
    return F.when(floor == (F.col(ts) if isinstance(ts, str) else ts), floor).otherwise(floor + F.lit(HOUR))


def _changes(stays: DataFrame, name: str) -> DataFrame:
    """How the number of stays in a unit changes at ``hour``; overlapping facts of one record count once."""
    earlier = Window.partitionBy(*UNIT, "source_record_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = stays.withColumn("begin", F.greatest("begin", F.max("end").over(earlier))).where(F.col("begin") < F.col("end"))
    steps = F.array(F.struct(F.col("begin").alias("hour"), F.lit(1).alias(name)), F.struct(F.col("end").alias("hour"), F.lit(-1).alias(name)))
    return apart.select(*UNIT, F.inline(steps))


def inpatient_census(admissions: DataFrame, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stays in the house at each full hour before ``as_of``, beside the reported occupied beds.

    A stay is in the house from its admission until just before its discharge, or on and on without one.  Stays are
    not spread over their hours: arrivals, departures and reports are put together per unit and hour first, and the
    running totals of a unit are then carried over the hours up to the next of them.  These hours are neither sorted nor
    grouped any more, so a task's memory does not grow with them.
    """
    last = _hour_ceil(ts_lit(as_of))
    stays = admissions.select(*UNIT, "source_record_id", "discharge_ts", _hour_ceil("admit_ts").alias("begin"),
                              F.least(F.coalesce(_hour_ceil("discharge_ts"), last), last).alias("end")).where(F.col("begin") < F.col("end"))
    beds = snapshots.where((F.col("snapshot_ts") < ts_lit(as_of)) & (F.col("snapshot_ts") == hour_floor("snapshot_ts"))).select(
        *UNIT, F.col("snapshot_ts").alias("hour"), F.lit(True).alias("reported"), "beds_occupied")
    marks = _changes(stays, "anyone").unionByName(_changes(stays.where("discharge_ts is not null"), "closed"), allowMissingColumns=True)
    marks = marks.unionByName(beds, allowMissingColumns=True).groupBy(*UNIT, "hour").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("anyone", "closed")], F.max("reported").alias("reported"), F.max("beds_occupied").alias("beds_occupied"))
    by_hour = Window.partitionBy(*UNIT).orderBy("hour")
    levels = marks.select(*UNIT, "hour", F.lead("hour").over(by_hour).alias("next"), *[F.sum(c).over(by_hour).alias(c) for c in ("anyone", "closed")], "reported", "beds_occupied")
    # An empty unit has a row only where beds were reported; the last stay of a unit ends before its last mark.
    hours = F.when(F.col("anyone") > 0, F.sequence("hour", F.col("next") - F.lit(HOUR), F.lit(HOUR))).otherwise(F.array("hour"))
    return levels.where("anyone > 0 or reported").select("*", F.explode(hours).alias("hour_bucket")).select(
        "hour_bucket", *UNIT, F.col("closed").alias("inpatients"), (F.col("anyone") - F.col("closed")).alias("open_stays"),
        F.when(F.col("hour_bucket") == F.col("hour"), F.col("beds_occupied")).alias("beds_occupied"))
