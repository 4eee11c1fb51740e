"""Capacity plans and the history of alerts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from demandcast.operators import alert_history as history
from demandcast.operators import capacity, dashboards, marts
from demandcast.plans.warehouse import Warehouse

UTC = dt.timezone.utc


def test_extra_beds_are_the_fewest_that_suffice(spark):
    cases = [(peak / 200, beds) for peak in range(0, 201) for beds in (1, 17, 20, 100, 340)] + [(0.85, 20), (0.85 * 1.05, 20)]
    rows = spark.createDataFrame(cases, "peak double, beds int").select("*", capacity.extra_beds(F.col("peak"), F.col("beds")).alias("more"))
    for peak, beds, more in rows.collect():
        assert more == next(b for b in range(beds + 2) if peak * beds / (beds + b) < 0.85)


def test_capacity_plan_follows_weekdays_and_takes_odd_units(spark):
    monday = dt.datetime(2025, 3, 3)
    rows = [("h", "ED", monday + dt.timedelta(days=d, hours=h), 0.9 if d % 7 == 0 else 0.5 + d % 3 / 100, 10 + d, 4.0) for d in range(56) for h in (0, 9)]
    rows += [("h", "ICU", monday, 0.4, 8, None), ("g", "ICU", monday, None, None, 0.0)]
    occ = spark.createDataFrame(rows, "hospital_id string, department_id string, snapshot_ts timestamp, occupancy_rate double, beds_total int, patients_per_staff double")
    as_of = dt.datetime(2025, 4, 28, tzinfo=UTC)
    plan = {(r.hospital_id, r.department_id, r.day): r for r in capacity.capacity_plan(occ, as_of, 7).collect()}
    assert len(plan) == 21
    first, second = (plan["h", "ED", dt.date(2025, 4, day)] for day in (28, 29))
    assert abs(first.peak - 0.9) < 0.01 and abs(second.peak - 0.51) < 0.02 and first.beds_total == 65 and first.patients_per_staff == 4
    assert first.extra_beds > 0 == second.extra_beds and first.staff_needed == -(-first.peak * 65 // 4)
    once, never = (plan[h, "ICU", dt.date(2025, 4, 28)] for h in "hg")
    assert (once.peak, once.peak_lower, once.peak_upper, once.staff_needed) == (0.4, 0, 1, None) and never.peak is never.peak_lower is never.extra_beds is None


def test_capacity_plan_is_no_worse_than_the_mean_peak(spark, sf01):
    occ, as_of, unit = Warehouse(spark, sf01).occupancy_hourly, dt.datetime(2025, 12, 15, tzinfo=UTC), ["hospital_id", "department_id"]
    days = occ.groupBy(*unit, F.to_date("snapshot_ts").alias("day")).agg(F.max("occupancy_rate").cast("double").alias("actual"))
    earlier = days.where(F.col("day") < F.lit(as_of.date())).groupBy(*unit).agg(F.avg("actual").alias("mean"))
    both = capacity.capacity_plan(occ, as_of).join(days, [*unit, "day"]).join(earlier, unit)
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2))
    ours, plain, rows = both.agg(rmse("peak"), rmse("mean"), F.count(F.lit(1))).first()
    assert rows >= 30 and ours <= 1.1 * plain


def _made_tables(spark):
    """Small marts, forecasts and actual values over two weeks, made up for the test; repeated and missing values included."""
    rng, start = random.Random(8), dt.datetime(2025, 1, 1)
    hour = lambda: start + dt.timedelta(hours=rng.randint(0, 335))
    occ = [(hour(), rng.choice([0.5, 0.85, 0.96, None])) for _ in range(120)]
    waits = [(hour(), rng.uniform(0, 90), rng.choice([0.0, 30.0, 50.0])) for _ in range(150)]
    rides = [(hour(), rng.uniform(5, 30)) for _ in range(100)]
    names = ["occupancy", "er_wait", "ambulance"]
    pred = [(rng.choice(names), "h", at, at - dt.timedelta(minutes=rng.randint(-300, 3000)), rng.uniform(0, 1), 0.0, rng.uniform(0.7, 1.1))
            for at in (hour() for _ in range(500))]
    actuals = [(name, "h", start + dt.timedelta(hours=h), rng.choice([0.0, rng.uniform(0.4, 1)])) for name in names for h in range(0, 336, 2)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema).coalesce(1)
    return (frame(occ, "snapshot_ts timestamp, occupancy_rate double"), frame(waits, "hour_bucket timestamp, avg_wait_minutes double, wait_7d_rolling_avg double"),
            frame(rides, "hour_bucket timestamp, p90_response_minutes double"),
            frame(pred + pred[:20], "model_name string, entity string, forecast_ts timestamp, predicted_at timestamp, yhat double, yhat_lower double, yhat_upper double"),
            frame(actuals, "model_name string, entity string, ts timestamp, actual double"))


def test_past_alerts_equal_the_rules_at_single_instants(spark):
    occ, waits, rides, pred, actuals = _made_tables(spark)
    start, end = dt.datetime(2025, 1, 4, tzinfo=UTC), dt.datetime(2025, 1, 14, 0, 5, tzinfo=UTC)
    instants = history.Instants(start, end)
    values = history.alert_values(occ, waits, rides, pred, actuals, instants).cache()
    found = {(r.alert, r.i): r.value for r in values.collect()}
    assert instants.count == 1441 and max(i for _, i in found) == 1440
    for i in (0, 5, 288, 700, 1002, 1440):
        at = start + i * history.STEP
        until = lambda df, ts: df.where(F.col(ts) <= F.lit(at))
        made = until(pred, "predicted_at")
        errors = until(marts.forecast_vs_actual(made, actuals, at), "forecast_ts")
        for rule in dashboards.alert_rules(until(occ, "snapshot_ts"), until(waits, "hour_bucket"), until(rides, "hour_bucket"), made, errors, at).collect():
            value = found.get((rule.alert, i))
            assert (value is None) == (rule.value is None) and (value is None or abs(value - rule.value) < 1e-9), (rule, i, value)
            assert rule.fired == (value is not None and value > history.THRESHOLDS[rule.alert])
    # Episodes are unbroken runs of instants that fire.
    firing = {key for key, value in found.items() if value is not None and value > history.THRESHOLDS[key[0]]}
    begins, covered = {key for key in firing if (key[0], key[1] - 1) not in firing}, set()
    episodes = history.alert_episodes(values, instants).collect()
    number = lambda ts: (ts.replace(tzinfo=UTC) - start) // history.STEP
    for e in episodes:
        run = {(e.alert, i) for i in range(number(e.started_at), number(e.ended_at) + 1)}
        covered |= run
        assert e.peak_value == max(found[key] for key in run)
    assert covered == firing and {(e.alert, number(e.started_at)) for e in episodes} == begins and len(episodes) == len(begins)
