"""Engine-native streaming conveniences: watermark-bounded dedup and hourly windows.

These use Structured Streaming's own watermark (max event time seen minus the
delay).  Rows behind it are dropped silently and state older than it is
evicted, so state stays bounded; use ``dedup.DedupStream`` when every late row
must be kept or diverted by the load's own rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_within_watermark(stream: DataFrame, ts: str, id_col: str = "source_record_id",
                           delay: str = "48 hours") -> DataFrame:
    """Drop repeated ``(id, ts)`` identities; state is kept only within ``delay`` of the watermark."""
    return stream.where(F.col(ts).isNotNull()).withWatermark(ts, delay).dropDuplicates([id_col, ts])


def hourly_windows(stream: DataFrame, ts: str, key: str, aggs: list[Column], delay: str = "48 hours") -> DataFrame:
    """One-hour tumbling windows per ``key``, updated as rows arrive (use update output mode)."""
    grouped = stream.withWatermark(ts, delay).groupBy(F.window(ts, "1 hour").alias("_w"), key).agg(*aggs)
    return grouped.select(F.col("_w.start").alias("window_start"), key, *[c for c in grouped.columns
                                                                         if c not in ("_w", key)])
