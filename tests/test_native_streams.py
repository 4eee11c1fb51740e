"""Engine-native stream dedup and hourly windows on a small stream built here."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from demandcast.session import new_run_dir
from demandcast.streaming.native import dedup_within_watermark, hourly_windows

SCHEMA = "source_record_id string, arrival_ts timestamp, hospital_id string, wait_minutes double"


def test_native_dedup_and_windows(spark):
    root = new_run_dir(spark, "test-stream")
    src = os.path.join(root, "in")
    t0 = dt.datetime(2025, 3, 1, 10)
    first = [("r1", t0, "H", 10.0), ("r1", t0, "H", 10.0), ("r2", t0 + dt.timedelta(minutes=5), "H", 20.0)]
    second = [("r1", t0, "H", 10.0), ("r3", t0 + dt.timedelta(hours=1), "H", 30.0), ("r4", None, "H", 1.0)]
    spark.createDataFrame(first, SCHEMA).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(second, SCHEMA).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(src)

    name = f"dedup_{uuid.uuid4().hex[:8]}"
    q = (dedup_within_watermark(stream, "arrival_ts").writeStream.format("memory").queryName(name)
         .option("checkpointLocation", os.path.join(root, "ck1")).trigger(availableNow=True).start())
    q.awaitTermination()
    ids = sorted(r.source_record_id for r in spark.table(name).collect())
    assert ids == ["r1", "r2", "r3"]

    wname = f"win_{uuid.uuid4().hex[:8]}"
    agg = hourly_windows(stream, "arrival_ts", "hospital_id",
                         [F.count(F.lit(1)).alias("visit_count"), F.avg("wait_minutes").alias("avg_wait_minutes")])
    q = (agg.writeStream.outputMode("update").format("memory").queryName(wname)
         .option("checkpointLocation", os.path.join(root, "ck2")).trigger(availableNow=True).start())
    q.awaitTermination()
    latest = {}
    for r in spark.table(wname).collect():
        latest[r.window_start] = r
    assert latest[t0].visit_count == 4 and latest[t0 + dt.timedelta(hours=1)].visit_count == 1
