"""Which landed files hold which event times, so that a recent window is read without opening old files.

The index is a table with one row per landed file.  Landed files are never changed, so each is looked
at once, for its event times only, when it is new; a later read opens just the files that reach into
its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.time import ts_lit
from demandcast.session import configure
from demandcast.sources import storage
from demandcast.sources.feeds import feed_path, schema_of

#: Event time column of each feed that carries events or snapshots.
FEED_TIMES = {"admissions": "admit_ts", "er_visits": "arrival_ts", "utilization": "snapshot_ts", "dispatch": "dispatch_ts"}

INDEX = "file string, first_ts timestamp, last_ts timestamp"


def refresh_index(spark: SparkSession, base: str, feed: str, index: str) -> DataFrame:
    """Add the feed's new files to the index table at ``index``, and return the table."""
    configure(spark)
    landed = spark.read.schema(schema_of(feed)).parquet(feed_path(base, feed))
    known = storage.read_table(spark, index, spark.createDataFrame([], INDEX).schema)
    seen = {row.file for row in known.select("file").toLocalIterator()} if known is not None else set()
    new = sorted(set(landed.inputFiles()) - seen)
    if new:
        times = spark.read.schema(schema_of(feed)).parquet(*new).select(F.input_file_name().alias("file"), F.col(FEED_TIMES[feed]).alias("ts"))
        found = times.groupBy("file").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        # A file without rows gives no group, but must count as seen.
        listed = spark.createDataFrame([(file,) for file in new], "file string")
        storage.append_table(listed.join(found, "file", "left"), index)
    return spark.read.schema(INDEX).parquet(index)


def recent_rows(spark: SparkSession, base: str, feed: str, since: dt.datetime, index: str) -> DataFrame:
    """The feed's rows with an event time at or after ``since``, all columns, read from the files that have any."""
    table = refresh_index(spark, base, feed, index)
    files = [row.file for row in table.where(F.col("last_ts") >= ts_lit(since)).select("file").collect()]
    if not files:
        return spark.createDataFrame([], schema_of(feed))
    return spark.read.schema(schema_of(feed)).parquet(*files).where(F.col(FEED_TIMES[feed]) >= ts_lit(since))
