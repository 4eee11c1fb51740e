"""Load queries: facts, snapshots, dead letters and watermarks from a landing folder.

Each function takes ``(spark, base)`` where ``base`` is the landing folder and
returns the DataFrame of one table the hourly load produces when it replays
every landed batch in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import config
from demandcast.operators import loading
from demandcast.plans.warehouse import EVENT_TS, Warehouse


def er_visit_facts(spark: SparkSession, base: str) -> DataFrame:
    """ER visit fact: every batch loaded first-write-wins, late and bad rows diverted."""
    return Warehouse(spark, base).fact("er_visits")


def admission_facts(spark: SparkSession, base: str) -> DataFrame:
    """Admission fact: every batch loaded first-write-wins, late and bad rows diverted."""
    return Warehouse(spark, base).fact("admissions")


def dispatch_facts(spark: SparkSession, base: str) -> DataFrame:
    """Ambulance dispatch fact; an unknown destination hospital loads as NULL."""
    return Warehouse(spark, base).fact("dispatch")


def utilization_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Bed snapshots, one per hospital, department and hour, latest landed write winning."""
    return Warehouse(spark, base).snapshots


def late_arrival_letters(wh: Warehouse) -> DataFrame:
    """Dead-letter rows for every raw event row classed late (one per raw copy)."""
    parts = []
    for feed, ts in EVENT_TS.items():
        rows, _ = wh.classified(feed)
        raw_cols = wh.raw(feed).columns
        late = loading.expand_copies(rows, "n_late")
        parts.append(
            late.select(
                F.lit(feed).alias("source_table"),
                "source_record_id",
                F.col(ts).alias("event_ts"),
                "batch_id",
                "watermark",
                loading.payload_json(raw_cols).alias("payload"),
                F.lit(config.LATE_REASON).alias("error_reason"),
                F.lit("pending").alias("replay_status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters of event rows older than their feed's watermark minus 48 hours."""
    return late_arrival_letters(Warehouse(spark, base))


def rejected_letters(wh: Warehouse) -> DataFrame:
    """Quarantined rows of all four feeds with every broken rule (one per raw copy)."""
    parts = []
    for feed in EVENT_TS:
        rows, _ = wh.classified(feed)
        raw_cols = wh.raw(feed).columns
        parts.append(_rejected(loading.expand_copies(rows, "n_rejected"), feed, raw_cols))
    snap = wh.snapshot_rows.where(F.size("reasons") > 0)
    snap = loading.expand_copies(snap, "copies")
    parts.append(_rejected(snap, "utilization", wh.raw("utilization").columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rejected(rows: DataFrame, feed: str, raw_cols: list[str]) -> DataFrame:
    rid = F.col("source_record_id") if "source_record_id" in raw_cols else F.lit(None).cast("string")
    return rows.select(
        F.lit(feed).alias("source_table"),
        rid.alias("source_record_id"),
        "batch_id",
        "reasons",
        loading.payload_json(raw_cols).alias("payload"),
    )


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the four feeds that break a constraint or name an unknown key."""
    return rejected_letters(Warehouse(spark, base))


def etl_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Final high-water mark of each event feed and the number of batches processed."""
    wh = Warehouse(spark, base)
    parts = []
    for feed in EVENT_TS:
        _, marks = wh.classified(feed)
        parts.append(
            marks.agg(F.max("watermark_after").alias("high_water"), F.count(F.lit(1)).alias("batches")).select(
                F.lit(feed).alias("source_table"),
                F.coalesce(F.col("high_water"), F.lit(config.INITIAL_WATERMARK)).alias("high_water"),
                F.col("batches").cast("long").alias("batches"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def most_loaded_batch(er_fact: DataFrame) -> DataFrame:
    """The batch with the most fact rows (ties: smallest id), as a one-row frame."""
    return er_fact.groupBy("batch_id").count().orderBy(F.desc("count"), F.asc("batch_id")).limit(1).select("batch_id")


def retract_batch(spark: SparkSession, base: str, batch_id: str | None = None) -> DataFrame:
    """The ER visit fact without one landing batch (default: its largest batch)."""
    fact = Warehouse(spark, base).fact("er_visits")
    if batch_id is None:
        kept = fact.join(most_loaded_batch(fact), "batch_id", "left_anti")
    else:
        kept = fact.where(F.col("batch_id") != F.lit(batch_id))
    return kept.select("source_record_id", "arrival_ts", "batch_id", "hospital_id", "wait_minutes")
