"""Approximate quantiles against their rank bound; weather flattening on hand-made payloads."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from demandcast.operators import timeseries as tsx
from demandcast.plans import loads, reporting


def test_approx_quantiles_within_rank_bound(spark, sf01):
    got = {(r.hospital_id, r.day): r for r in reporting.er_wait_quantiles_approx(spark, sf01).collect()}
    fact = loads.er_visit_facts(spark, sf01).select(
        "hospital_id", F.to_date("arrival_ts").alias("day"),
        F.least(F.col("wait_minutes").cast("double"), F.lit(1440.0)).alias("w"))
    groups = {}
    for r in fact.collect():
        groups.setdefault((r.hospital_id, r.day), []).append(r.w)
    assert set(groups) == set(got)
    for key, waits in groups.items():
        w = np.array(waits)
        n = len(w)
        slack = max(1.0, 0.01 * n)
        assert got[key].visits == n
        for q, v in ((0.5, got[key].p50_wait), (0.9, got[key].p90_wait)):
            assert (w < v).sum() <= q * n + slack
            assert (w <= v).sum() >= q * n - slack


def test_weather_latest_non_null_fetch_wins(spark):
    # Made-up API payloads: a revision, a null element, a truncated body and a repeat.
    p1 = '{"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T01:00"], "temperature_2m": [1.0, 2.0], "precipitation": [0.0, 0.5]}}'
    p2 = '{"hourly": {"time": ["2025-01-01T01:00", "2025-01-01T02:00"], "temperature_2m": [null, 3.0], "precipitation": [0.7, 0.1]}}'
    bad = '{"hourly": {"time": ["2025-01-01T02:00", "2025-01-01T03:00"], "temperature_2m": [9.0, 9'
    rows = [(dt.datetime(2025, 1, 1, 6), p1), (dt.datetime(2025, 1, 2, 6), p2), (dt.datetime(2025, 1, 3, 6), bad),
            (dt.datetime(2025, 1, 2, 6), p2)]
    df = spark.createDataFrame(rows, "fetched_at timestamp, payload string")
    out = {r.ts: (r.temp_c, r.precip_mm) for r in tsx.weather_rows(df).collect()}
    assert out == {
        dt.datetime(2025, 1, 1, 0): (1.0, 0.0),
        dt.datetime(2025, 1, 1, 1): (2.0, 0.7),
        dt.datetime(2025, 1, 1, 2): (3.0, 0.1),
    }
