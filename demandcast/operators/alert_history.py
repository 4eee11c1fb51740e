"""When each operational alert started and ended over a past period.

The alerts are evaluated at regular instants.  A mart row counts at the instants of one short stretch,
so rows are first summed up by stretch and only these sums meet the instants: what is left after that
depends on the length of the period, not on the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.numeric import safe_div
from demandcast.functions.time import ts_lit

STEP = dt.timedelta(minutes=10)
#: The value above which each alert fires.
THRESHOLDS = {"capacity": 0.0, "critical_capacity": 0.0, "wait_spike": 1.5, "surge": 0.9, "drift": config.DRIFT_THRESHOLD, "response": 20.0}


class Instants:
    """The evaluation instants from ``start`` on and before ``end``, numbered from 0."""

    def __init__(self, start: dt.datetime, end: dt.datetime):
        self.start, self.count = start, -((start - end) // STEP)

    def _micros(self, ts: Column) -> Column:
        return F.unix_micros(ts) - F.unix_micros(ts_lit(self.start))

    def stretch(self, rows: DataFrame, begin: Column, end: Column, open_end: Column | None = None) -> DataFrame:
        """Add ``first`` and ``last``: the instants from ``begin`` to ``end``, both included, and before ``open_end`` if given."""
        step = STEP // dt.timedelta(microseconds=1)
        at_or_after = lambda ts: F.expr("0").cast("long") - F.floor(-self._micros(ts) / F.lit(step))
        last = F.floor(self._micros(end) / F.lit(step))
        if open_end is not None:
            last = F.least(last, at_or_after(open_end) - 1)
        found = rows.withColumn("first", F.greatest(F.lit(0), at_or_after(begin))).withColumn("last", F.least(F.lit(self.count - 1), last))
        return found.where(F.col("first") <= F.col("last"))

    def time(self, number: str) -> Column:
        return F.timestamp_micros(F.unix_micros(ts_lit(self.start)) + F.col(number) * F.lit(STEP // dt.timedelta(microseconds=1)))


def _greatest(rows: DataFrame, value: str) -> DataFrame:
    """The greatest value at each instant; a stretch holds a few hours at most."""
    stretches = rows.groupBy("first", "last").agg(F.max(value).cast("double").alias("value"))
    return stretches.select(F.explode(F.sequence("first", "last")).alias("i"), "value").groupBy("i").agg(F.max("value").alias("value"))


def _running(rows: DataFrame, sums: dict[str, Column], instants: Instants) -> DataFrame:
    """Sums over the rows that count at each instant, carried from change to change.

    The sums are exact (integers or decimals), so they do not depend on where the period starts.
    """
    entering = rows.groupBy(F.col("first").alias("i")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    leaving = rows.groupBy((F.col("last") + 1).alias("i")).agg(*[(-F.sum(c)).alias(n) for n, c in sums.items()])
    changes = entering.unionByName(leaving).groupBy("i").agg(*[F.sum(n).alias(n) for n in sums])
    every = rows.sparkSession.range(instants.count).withColumnRenamed("id", "i").join(changes, "i", "left")
    # One row per instant: bounded by the calendar, not by data volume.
    return every.select("i", *[F.coalesce(F.sum(n).over(Window.orderBy("i")), F.lit(0)).alias(n) for n in sums])


def _hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))


def forecast_errors(pred: DataFrame, actuals: DataFrame, instants: Instants) -> DataFrame:
    """Absolute percentage errors with the instants at which each counts.

    A forecast counts from its hour on for seven days, while it is the latest made for that hour.
    """
    key = ["model_name", "entity", "forecast_ts"]
    made = pred.groupBy(*key, "predicted_at").agg(F.max(F.struct("yhat", "yhat_lower", "yhat_upper")).getField("yhat").alias("yhat"))
    made = made.withColumn("replaced_at", F.lead("predicted_at").over(Window.partitionBy(*key).orderBy("predicted_at")))
    found = made.join(actuals.withColumnRenamed("ts", "forecast_ts"), key)
    found = found.withColumn("ape", safe_div(F.abs(F.col("yhat") - F.col("actual")), F.abs("actual")).try_cast("decimal(38, 15)")).where("ape is not null")
    # An hour's dispatches are only complete, and compared, once the hour's first instant is past.
    known = F.when(F.col("model_name") == "ambulance", F.col("forecast_ts") + F.expr("INTERVAL 1 MICROSECOND")).otherwise(F.col("forecast_ts"))
    return instants.stretch(found, F.greatest("predicted_at", known), F.col("forecast_ts") + _hours(7 * 24), F.col("replaced_at"))


def alert_values(occ: DataFrame, er_rolling: DataFrame, amb: DataFrame, pred: DataFrame, actuals: DataFrame, instants: Instants) -> DataFrame:
    """``alert, i, value`` at every instant at which the alert has a value."""
    full = instants.stretch(occ.where(F.col("occupancy_rate") >= config.CAPACITY_THRESHOLD), F.col("snapshot_ts"), F.col("snapshot_ts") + _hours(1))
    critical = (F.col("occupancy_rate") >= config.CRITICAL_THRESHOLD).cast("long")
    beds = _running(full, {"capacity": F.lit(1), "critical_capacity": critical}, instants)
    waits = er_rolling.withColumn("ratio", F.try_divide("avg_wait_minutes", "wait_7d_rolling_avg"))
    waits = instants.stretch(waits, F.col("hour_bucket"), F.col("hour_bucket") + _hours(2))
    ahead = instants.stretch(pred.where("model_name = 'occupancy'"), F.greatest("predicted_at", F.col("forecast_ts") - _hours(4)), F.col("forecast_ts"))
    errors = _running(forecast_errors(pred, actuals, instants), {"total": F.col("ape"), "n": F.lit(1)}, instants)
    responses = instants.stretch(amb, F.col("hour_bucket"), F.col("hour_bucket") + _hours(3))
    values = {
        "capacity": beds.select("i", F.col("capacity").cast("double").alias("value")),
        "critical_capacity": beds.select("i", F.col("critical_capacity").cast("double").alias("value")),
        "wait_spike": _greatest(waits, "ratio"),
        "surge": _greatest(ahead, "yhat_upper"),
        "drift": errors.select("i", F.try_divide(F.col("total").cast("double"), F.col("n")).alias("value")),
        "response": _greatest(responses, "p90_response_minutes"),
    }
    out = None
    for alert, found in values.items():
        found = found.select(F.lit(alert).alias("alert"), "i", "value")
        out = found if out is None else out.unionByName(found)
    return out


def alert_episodes(values: DataFrame, instants: Instants) -> DataFrame:
    """Unbroken runs of instants at which an alert fires, with the greatest value in each."""
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in THRESHOLDS.items() for x in pair]), F.col("alert"))
    fired = values.where(F.col("value") > limit)
    run = F.col("i") - F.row_number().over(Window.partitionBy("alert").orderBy("i"))
    episodes = fired.withColumn("run", run).groupBy("alert", "run").agg(F.min("i").alias("begin"), F.max("i").alias("end"), F.max("value").alias("peak_value"))
    return episodes.select("alert", instants.time("begin").alias("started_at"), instants.time("end").alias("ended_at"), "peak_value")
