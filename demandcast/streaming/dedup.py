"""Streaming deduplication and hourly aggregates over landing folders.

Structured Streaming reads each feed's landing folder (files in landing
order); every micro-batch is handed to ``foreachBatch``, which applies the
landing batches it contains in landing order against state kept in the
shared folder:

* the stream watermark: the greatest event time accepted so far;
* the identities emitted within the last 48 hours of it (older identities can
  be evicted: any row that old is dropped as late anyway), so state is
  bounded by the delay, not by the stream's length.

State and output are versioned by epoch.  A replayed epoch (after a failure)
rewrites its own output partition from the state committed before it, so a
stop and restart never emits a row twice.  The engine's own watermark would
drop late rows silently and keep only an arbitrary row among same-batch
duplicates; the explicit state keeps the first row in landing order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.time import hour_floor, ts_lit
from demandcast.operators import loading
from demandcast.sources import storage
from demandcast.sources.feeds import schema_of

RECORD_ID = "source_record_id"


def dedup_batches(raw: DataFrame, ts: str, start_mark: dt.datetime | None, seen: DataFrame | None,
                  delay_hours: int = config.LATE_GRACE_HOURS) -> tuple[DataFrame, DataFrame]:
    """First row per identity among rows not behind the stream watermark; returns (emitted, marks).

    Rows with no event time, or an event time after their landing instant,
    are dropped first.  ``seen`` holds identities emitted earlier.
    """
    cols = raw.columns
    valid = raw.where(F.col(ts).isNotNull() & (F.col(ts) <= F.col("landed_at")))
    batches = loading.batch_table(valid)
    per_batch = valid.groupBy("batch_id").agg(F.max(ts).alias("_m"))
    win = loading.batch_order_window()
    start = ts_lit(start_mark) if start_mark is not None else F.lit(None).cast("timestamp")
    marks = batches.join(per_batch, "batch_id").withColumn(
        "mark_before", F.greatest(start, F.max("_m").over(win.rowsBetween(Window.unboundedPreceding, -1)))
    ).withColumn("mark_after", F.greatest(start, F.max("_m").over(win.rowsBetween(Window.unboundedPreceding, 0))))
    rows = valid.join(marks.select("batch_id", "batch_first_landed", "mark_before"), "batch_id")
    delay = F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    kept = rows.where(F.col("mark_before").isNull() | (F.col(ts) >= F.col("mark_before") - delay))
    if seen is not None:
        s = seen.select(F.col(RECORD_ID).alias("_sid"), F.col(ts).alias("_sts")).distinct()
        kept = kept.join(s, (kept[RECORD_ID] == s["_sid"]) & (kept[ts] == s["_sts"]), "left_anti")
    tail = [c for c in cols if c not in ("batch_id", "landed_at", RECORD_ID)]
    order = F.struct(F.col("batch_first_landed"), F.col("batch_id"), F.col("landed_at"), F.col(RECORD_ID),
                     *[F.col(c) for c in tail])
    first = kept.groupBy(RECORD_ID, ts).agg(F.min(order).alias("_o"))
    emitted = first.select(*[F.col(f"_o.{c}").alias(c) if c not in (RECORD_ID, ts) else F.col(c) for c in cols])
    return emitted.select(*cols), marks


class DedupStream:
    """Exactly-once deduplication of one feed's landing stream into an output folder."""

    def __init__(self, spark: SparkSession, feed: str, ts: str, root: str,
                 delay_hours: int = config.LATE_GRACE_HOURS):
        self.spark, self.feed, self.ts, self.root = spark, feed, ts, root.rstrip("/")
        self.delay_hours = delay_hours

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _committed(self, before_epoch: int) -> int | None:
        log = storage.read_table(self.spark, self.path("commits"))
        if log is None:
            return None
        row = log.where(F.col("epoch") < before_epoch).agg(F.max("epoch")).first()
        return row[0]

    def process(self, batch: DataFrame, epoch: int) -> None:
        """The ``foreachBatch`` body: emit, store state, then commit the epoch."""
        prev = self._committed(epoch)
        mark, seen = None, None
        if prev is not None:
            st = self.spark.read.parquet(self.path("state_mark")).where(F.col("epoch") == prev).first()
            mark = st["mark"].replace(tzinfo=dt.timezone.utc) if st and st["mark"] else None
            seen = self.spark.read.parquet(self.path("state_seen")).where(F.col("epoch") == prev).drop("epoch")
        emitted, marks = dedup_batches(batch, self.ts, mark, seen, self.delay_hours)
        emitted.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path("emitted"))
        out = self.spark.read.parquet(self.path("emitted")).where(F.col("epoch") == epoch)
        new_mark = marks.agg(F.max("mark_after")).first()[0]
        if new_mark is None:
            new_mark = mark
        elif mark is not None:
            new_mark = max(new_mark.replace(tzinfo=dt.timezone.utc), mark)
        # Seen identities within the delay of the new mark (older ones can never be accepted again).
        ids = out.select(RECORD_ID, self.ts)
        if seen is not None:
            ids = ids.unionByName(seen)
        if new_mark is not None:
            ids = ids.where(F.col(self.ts) >= ts_lit(new_mark) - F.expr(f"INTERVAL {self.delay_hours + 1} HOURS"))
        ids.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path("state_seen"))
        self.spark.createDataFrame([(epoch, new_mark)], "epoch long, mark timestamp").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(self.path("state_mark"))
        self.on_emitted(out, epoch)
        self.spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(self.path("commits"))

    def on_emitted(self, emitted: DataFrame, epoch: int) -> None:
        """Hook for consumers of each epoch's emitted rows."""

    def run(self, landing: str, checkpoint: str, files_per_trigger: int = 1) -> None:
        """Consume everything landed so far (``availableNow``), resuming from ``checkpoint``."""
        stream = (
            self.spark.readStream.schema(schema_of(self.feed))
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing)
        )
        q = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
        q.awaitTermination()

    def emitted(self) -> DataFrame:
        """Every row emitted by committed epochs."""
        commits = self.spark.read.parquet(self.path("commits")).select("epoch").distinct()
        return self.spark.read.parquet(self.path("emitted")).join(commits, "epoch", "left_semi").drop("epoch")


class HourlyStream(DedupStream):
    """Dedup plus hourly tumbling-window aggregates that absorb late rows within the delay.

    What is kept of an accepted row is its share in a tally: how often each value occurs in a window.  Tallies
    of different epochs add up, and give exact percentiles too.  They are stored by day of the window and by
    epoch, so an epoch reads back only the days that its own rows fall in, and a replayed one replaces its own tallies.
    """

    def __init__(self, spark: SparkSession, feed: str, ts: str, root: str, key: str, accept, tally, aggregate):
        super().__init__(spark, feed, ts, root)
        self.key, self.accept, self.tally, self.aggregate = key, accept, tally, aggregate

    def known_tallies(self, fresh: DataFrame, epoch: int) -> DataFrame:
        """The tallies of this and all committed epochs for the windows that this epoch touches."""
        stored = self.spark.read.schema(fresh.schema).parquet(self.path("tallies"))
        own = stored.where(F.col("epoch") == epoch)
        # A few days: rows further behind the watermark than the delay are dropped before.
        days = [row.day for row in own.select("day").distinct().collect()]
        done = self.spark.createDataFrame([(epoch,)], "epoch long")
        commits = storage.read_table(self.spark, self.path("commits"))
        if commits is not None:
            done = done.union(commits.select("epoch"))
        touched = own.select(F.col("window_start").alias("_w"), F.col(self.key).alias("_k")).distinct()
        same = (F.col("window_start") == F.col("_w")) & F.col(self.key).eqNullSafe(F.col("_k"))
        return stored.where(F.col("day").isin(days)).join(done, "epoch", "left_semi").join(touched, same, "left_semi")

    def on_emitted(self, emitted: DataFrame, epoch: int) -> None:
        rows = self.accept(emitted).withColumn("window_start", hour_floor(self.ts))
        fresh = self.tally(rows).select("*", F.date_format("window_start", "yyyy-MM-dd").alias("day"), F.lit(epoch).cast("long").alias("epoch"))
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "epoch").parquet(self.path("tallies"))
        windows = self.aggregate(self.known_tallies(fresh, epoch))

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            replaced = new.select(F.col("window_start").alias("_w"), F.col(self.key).alias("_k"))
            same = (F.col("window_start") == F.col("_w")) & F.col(self.key).eqNullSafe(F.col("_k"))
            return old.join(replaced, same, "left_anti").unionByName(new)

        storage.rewrite_months(self.spark, windows, self.path("windows"), "window_start", merge)

    def windows(self) -> DataFrame:
        return self.spark.read.parquet(self.path("windows")).drop(storage.MONTH)


def _mean_and_p90(value: str, name: str) -> list[Column]:
    """Mean and exact p90 of a value that occurs ``n`` times in each tally."""
    seen = F.when(F.col(value).isNotNull(), F.col("n"))
    return [F.try_divide(F.sum(F.col(value).cast("double") * F.col("n")), F.sum(seen)).alias(f"avg_{name}"),
            F.percentile(F.col(value).cast("double"), F.lit(0.9), F.col("n")).alias(f"p90_{name}")]


def er_wait_tallies(rows: DataFrame) -> DataFrame:
    """How often each capped wait occurs per hour and hospital."""
    return rows.groupBy("window_start", "hospital_id", "wait_minutes").agg(F.count(F.lit(1)).alias("n"))


def er_wait_windows(tallies: DataFrame) -> DataFrame:
    """Per hour and hospital: count, mean and exact p90 of the capped wait."""
    return tallies.groupBy("window_start", "hospital_id").agg(F.sum("n").alias("visit_count"), *_mean_and_p90("wait_minutes", "wait_minutes"))


def ambulance_tallies(rows: DataFrame) -> DataFrame:
    """How often each response time occurs per hour and zone, with the weather at these dispatches summed."""
    return rows.groupBy("window_start", "zone", "response_minutes").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("temp_c").cast("double")).alias("temp_c"), F.count("temp_c").alias("n_temp"),
        F.sum(F.col("precip_mm").cast("double")).alias("precip_mm"))


def ambulance_windows(tallies: DataFrame) -> DataFrame:
    """Per hour and zone: count, mean and p90 response, mean temperature, summed rain."""
    return tallies.groupBy("window_start", "zone").agg(
        F.sum("n").alias("dispatch_count"), *_mean_and_p90("response_minutes", "response_minutes"),
        F.try_divide(F.sum("temp_c"), F.sum("n_temp")).alias("avg_temp_c"), F.sum("precip_mm").alias("total_precip_mm"))
