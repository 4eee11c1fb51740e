"""Census, weather effect, published copies and backtests against brute force on small made-up tables."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from demandcast.operators import loading
from demandcast.operators.census import inpatient_census
from demandcast.operators.weather_effect import weather_demand_effect
from demandcast.plans import publishing
from demandcast.plans.warehouse import OpenedWarehouse, Warehouse
from demandcast.session import new_run_dir

from tests.frames import operators_above

UTC = dt.timezone.utc
START, HOUR = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)


def test_census_equals_brute_force(spark):
    rng = random.Random(2)
    minutes = lambda low, high: dt.timedelta(minutes=rng.choice([15, 30, 60]) * rng.randint(low, high))
    stays = []
    for _ in range(200):
        admit = START + minutes(0, 80)
        stays.append((f"r{rng.randint(0, 120)}", admit, rng.choice("ab"), rng.choice(["ICU", "MED"]), rng.choice([None, admit + minutes(-2, 30), admit + minutes(0, 30)])))
    beds = {(START + rng.randint(0, 99) * HOUR, "a", "ICU"): rng.randint(0, 20) for _ in range(40)} | {(START + 5 * HOUR, "c", "ED"): 3}
    as_of, want = START + 60 * HOUR + dt.timedelta(minutes=20), {}
    for hour in (START + i * HOUR for i in range(61)):
        inside = collections.defaultdict(lambda: collections.defaultdict(bool))
        for record, admit, hospital, department, discharge in stays:
            if admit <= hour and (discharge is None or hour < discharge):
                inside[hospital, department][record] |= discharge is not None
        for unit, records in inside.items():
            want[hour, *unit] = (sum(records.values()), len(records) - sum(records.values()), beds.get((hour, *unit)))
    want |= {key: (0, 0, n) for key, n in beds.items() if key not in want and key[0] < as_of}
    facts = spark.createDataFrame(stays, "source_record_id string, admit_ts timestamp, hospital_id string, department_id string, discharge_ts timestamp")
    snapshots = spark.createDataFrame([(*key, n) for key, n in beds.items()], "snapshot_ts timestamp, hospital_id string, department_id string, beds_occupied int")
    found = inpatient_census(facts, snapshots, as_of.replace(tzinfo=UTC)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)
    assert inpatient_census(facts.limit(0), snapshots.limit(0), as_of.replace(tzinfo=UTC)).isEmpty()


def test_census_neither_groups_nor_sorts_the_hours_of_a_stay(spark):
    facts = spark.createDataFrame([("r", START, "a", "ICU", None)], "source_record_id string, admit_ts timestamp, hospital_id string, department_id string, discharge_ts timestamp")
    snapshots = spark.createDataFrame([(START + HOUR, "a", "ICU", None)], "snapshot_ts timestamp, hospital_id string, department_id string, beds_occupied int")
    found = inpatient_census(facts, snapshots, (START + 1000 * HOUR).replace(tzinfo=UTC))
    assert "Aggregate" not in operators_above(found, "Generate") and "Sort" not in operators_above(found, "Generate")
    assert found.count() == 1000


def test_weather_effect_equals_brute_force(spark):
    rng = random.Random(3)
    weather = [(START + i * HOUR, rng.choice([None, -3.0, 0.0, 8.0, 9.0]), rng.choice([0.0, 0.0, 5.0, 6.5])) for i in range(24 * 40)]
    events = [START + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 42)) for _ in range(3000)]
    counts = collections.Counter(e.replace(minute=0) for e in events)
    kinds = {ts: [k for k, on in (("cold", temp < 0), ("heavy_rain", rain > 5)) if on] or ["plain"] for ts, temp, rain in weather if temp is not None}
    like, plain, want = lambda ts: (ts.month, ts.weekday(), ts.hour), collections.defaultdict(list), collections.defaultdict(list)
    for ts in (ts for ts, kind in kinds.items() if kind == ["plain"]):
        plain[like(ts)].append(counts[ts])
    for ts in (ts for ts in kinds if like(ts) in plain):
        for kind in kinds[ts]:
            want[kind, ts.weekday()].append((counts[ts], statistics.mean(plain[like(ts)])))
    facts = spark.createDataFrame([(e,) for e in events], "at timestamp")
    found = weather_demand_effect(spark.createDataFrame(weather, "ts timestamp, temp_c double, precip_mm double"), {"visits": (facts, "at"), "none": (facts.limit(0), "at")}).collect()
    assert len(found) == 2 * len(want) and {r.ratio for r in found if r.demand == "none"} == {None}
    for r in (r for r in found if r.demand == "visits"):
        seen = want[r.weather, r.day_of_week]
        assert r.hours == len(seen) and abs(r.avg_count - statistics.mean(n for n, _ in seen)) < 1e-9
        assert abs(r.expected_count - statistics.mean(e for _, e in seen)) < 1e-9 and abs(r.ratio - r.avg_count / r.expected_count) < 1e-9


def test_published_copies_hold_nothing_hidden(spark, sf001):
    root, wh = new_run_dir(spark, "test-published"), Warehouse(spark, sf001)
    report = {(r.role, r.table_name): r for r in publishing.publish(publishing.areas_of(wh, "0123456789abcdef" * 2), root, "north").collect()}
    local = root.removeprefix("file:")
    assert {(role, table) for role in os.listdir(local) for table in os.listdir(os.path.join(local, role))} == set(report)
    assert {role: sum(r == role for r, _ in report) for role in publishing.AREAS} == {"admin": 16, "analyst": 13, "viewer": 5}
    hidden = {"zip3_enc", "birth_year_enc"}
    assert hidden <= set(report["admin", "patient_dimension"].column_names)
    assert not hidden & set(spark.read.parquet(f"{root}/analyst/patient_dimension").columns)
    copy = spark.read.parquet(f"{root}/analyst/er_visit_facts")
    version = wh.hospital_dim.where("region = 'north'").select(F.col("hospital_id").alias("h"), "valid_from", "valid_to")
    seen = wh.fact("er_visits").join(version, F.expr("hospital_id = h and arrival_ts >= valid_from and arrival_ts < valid_to"))
    assert copy.count() == seen.count() == report["analyst", "er_visit_facts"].row_count < report["admin", "er_visit_facts"].row_count
    assert report["viewer", "er_wait_rolling"].row_count == report["admin", "er_wait_rolling"].row_count


def _history(spark, base, cutoff, later):
    """Five weeks of made-up hours for two hospitals; values from the cutoff on are scaled by ``later``, or absent for 0."""
    rng, occupancy, waits, dispatches = random.Random(5), [], [], []
    for i in range(24 * 35):
        ts = dt.datetime(2025, 3, 1) + i * HOUR
        scale = later if ts >= cutoff else 1
        for hospital in "ab":
            level, extra = 0.5 + 0.2 * (8 < ts.hour < 20) + rng.random() / 10, rng.random() < 0.3
            if scale:
                occupancy.append((hospital, ts, level * scale))
                waits.append((hospital, ts, 60 * level * scale))
                dispatches += [(hospital, ts)] * (int(extra) * scale)
    payload = [(dt.datetime(2025, 3, 1), '{"hourly": {"time": ["2025-03-01T00:00"], "temperature_2m": [4.0], "precipitation": [0.0]}}')]
    if later > 1:
        payload.append((cutoff, '{"hourly": {"time": ["%s"], "temperature_2m": [30.0], "precipitation": [9.0]}}' % cutoff.strftime("%Y-%m-%dT%H:%M")))
    return OpenedWarehouse(spark, base, cutoff.replace(tzinfo=UTC), {
        "occupancy_hourly": spark.createDataFrame(occupancy, "hospital_id string, snapshot_ts timestamp, occupancy_rate double"),
        "er_wait_rolling": spark.createDataFrame(waits, "hospital_id string, hour_bucket timestamp, avg_wait_minutes double"),
        loading.FACT_TABLES["dispatch"]: spark.createDataFrame(dispatches, "hospital_id string, dispatch_ts timestamp"),
    }, {"weather_payloads": spark.createDataFrame(payload, "fetched_at timestamp, payload string")})
