"""Hourly stream windows built up from tallies, epoch by epoch."""

from __future__ import annotations

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from demandcast.operators.marts import ambulance_by_zone_hour
from demandcast.session import new_run_dir
from demandcast.streaming.dedup import HourlyStream, ambulance_tallies, ambulance_windows

SCHEMA = "dispatch_ts timestamp, zone string, response_minutes decimal(6,1), temp_c decimal(4,1), precip_mm decimal(5,1)"


def test_windows_equal_a_batch_aggregate_after_each_epoch(spark):
    rng, start = random.Random(3), dt.datetime(2025, 1, 30)
    text = lambda value: None if value is None else f"{value:.1f}"
    row = lambda day: (str(start + dt.timedelta(days=day, minutes=rng.randint(0, 300))), rng.choice(["Z1", "Z2", None]), text(rng.choice([4, 4.5, 9, 30])),
                       text(rng.choice([None, -2.5, 11])), text(rng.choice([None, 0, 1.5])))
    epochs = [[row(day) for _ in range(60)] for day in (0, 1, 0, 3)] + [[]]
    frames = [spark.createDataFrame(rows, "dispatch_ts string, zone string, response_minutes string, temp_c string, precip_mm string").select(
        *[F.col(part.split()[0]).cast(part.split()[1]).alias(part.split()[0]) for part in SCHEMA.split(", ")]) for rows in epochs]
    job = HourlyStream(spark, "dispatch", "dispatch_ts", new_run_dir(spark, "test-windows"), "zone", lambda rows: rows, ambulance_tallies, ambulance_windows)
    seen = None
    for epoch, rows in enumerate(frames):
        job.on_emitted(rows, epoch)
        if epoch == 2:
            job.on_emitted(rows, epoch)  # a stop before the commit replays the epoch
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(job.path("commits"))
        seen = rows if seen is None else seen.unionByName(rows)
    exact = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
    assert exact(job.windows()) == exact(ambulance_by_zone_hour(seen).select(
        F.col("hour_bucket").alias("window_start"), *[c for c in job.windows().columns if c != "window_start"]))


def test_an_epoch_reads_back_only_the_days_it_touches(spark):
    job = HourlyStream(spark, "dispatch", "dispatch_ts", new_run_dir(spark, "test-windows"), "zone", lambda rows: rows, ambulance_tallies, ambulance_windows)
    for epoch, day in enumerate(("2025-03-01", "2025-03-02")):
        job.on_emitted(spark.sql(f"SELECT TIMESTAMP '{day} 05:10:00' AS dispatch_ts, 'Z1' AS zone, 5.0 AS response_minutes, 1.0 AS temp_c, 0.0 AS precip_mm"), epoch)
        spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(job.path("commits"))
        # Made up for the test: the day's tallies can no longer be read, so a later epoch that opens them fails.
        for file in glob.glob(f"{job.path('tallies').removeprefix('file:')}/day={day}/epoch={epoch}/*.parquet"):
            with open(file, "w") as damaged:
                damaged.write("not a table")
    assert job.windows().count() == 2
