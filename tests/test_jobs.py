"""Invariants of the writing jobs: reruns, incremental refresh, round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from demandcast.plans import jobs, loads, reporting
from demandcast.session import new_run_dir
from demandcast.sources import storage
from demandcast.sources.feeds import read_feed
from tests.frames import rows_of, spark_rows


def _same(a, b):
    a, b = spark_rows(a), spark_rows(b)
    cols = list(b.columns)
    return rows_of(a, cols) == rows_of(b, cols)


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    inc = jobs.incremental_mart_refresh(spark, sf001, split_at=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    assert _same(inc, reporting.er_wait_rolling(spark, sf001))


def test_csv_round_trip_is_exact(spark, sf001):
    back = jobs.land_feed_csv(spark, sf001)
    assert _same(back, read_feed(spark, sf001, "er_visits"))


def test_training_features_drop_the_first_week(spark):
    # A made-up hourly occupancy series of 672 hours.
    base = dt.datetime(2025, 1, 6)
    rows = [("e", base + dt.timedelta(hours=i), 0.5 + (i % 7) / 20, 5.0, 0, 0, 0, 0, 0, 0) for i in range(672)]
    s = spark.createDataFrame(rows, "entity string, ts timestamp, y double, temp_c double, hour int, "
                                    "day_of_week int, month int, is_weekend int, is_holiday int, is_winter int")
    from demandcast.operators import timeseries as tsx
    f = tsx.rolling_and_lags(s, "y", {"6h": 6, "24h": 24, "7d": 168}, [1, 24, 168]).dropna()
    assert f.count() == 504 and "y_lag_168" in f.columns


def test_retract_batch_removes_only_that_batch(spark, sf001):
    fact = loads.er_visit_facts(spark, sf001)
    batch = loads.most_loaded_batch(fact).first()[0]
    kept = loads.retract_batch(spark, sf001, batch)
    assert kept.where(F.col("batch_id") == batch).count() == 0
    assert kept.count() == fact.count() - fact.where(F.col("batch_id") == batch).count()


def test_dead_letter_replay_statuses(spark, sf001):
    out = jobs.dead_letter_replay(spark, sf001)
    statuses = {r[0] for r in out.select("replay_status").distinct().collect()}
    assert statuses <= {"succeeded", "failed_again"}
    pending = read_feed(spark, sf001, "dead_letters").where("replay_status = 'pending'")
    assert out.count() <= pending.count()


def test_remove_rows_empties_a_month_with_no_stale_rows(spark):
    root = new_run_dir(spark, "test-table")
    path = os.path.join(root, "fact")
    rows = [("a", dt.datetime(2025, 1, 5), "b1"), ("b", dt.datetime(2025, 1, 6), "b2"),
            ("c", dt.datetime(2025, 2, 5), "b1"), ("d", dt.datetime(2025, 3, 5), "b3")]
    df = spark.createDataFrame(rows, "source_record_id string, arrival_ts timestamp, batch_id string")
    storage.rewrite_months(spark, df, path, "arrival_ts", lambda old, new: old.unionByName(new))
    touched = storage.remove_rows_by_month(spark, path, "arrival_ts", F.col("batch_id") != "b1")
    assert touched == ["2025-01", "2025-02"]
    left = sorted(r.source_record_id for r in spark.read.parquet(path).collect())
    assert left == ["b", "d"]
