"""Idempotent loading of landed batches into facts and snapshots.

Event facts (admissions, ER visits, dispatches) are first-write-wins on the
identity ``(source_record_id, event time)``; late rows (older than the feed
watermark before their batch minus a grace period) and rows breaking a
constraint are diverted to dead letters.  Snapshots (bed utilization) are
last-write-wins per (hospital, department, hour).

Batches are logically processed one after the other in landing order, but the
classification needs no sequential loop:

* exact repeated rows are collapsed first;
* of each identity only the *first valid* occurrence can ever load: later
  ones are repeats when it loaded and late when it did not (the watermark
  never moves back), earlier ones are invalid;
* the watermark after a batch is a running maximum of ``least(max first-valid
  event time, batch's last landing instant)`` over batches, so it is a window
  over the small one-row-per-batch table.

A feed's rows are shuffled in full once, by identity: copies are collapsed and
the first valid occurrence is found in that one partitioning, and the per-batch
marks are broadcast back.  No Python, no self-join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.numeric import round_half_up
from demandcast.functions.time import time_key, ts_lit

RECORD_ID = "source_record_id"

#: Timestamp text used inside dead-letter payloads (UTC, microseconds kept).
PAYLOAD_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'"


def payload_json(cols: list[str]) -> Column:
    """The row as a JSON object over ``cols``, NULL fields kept as ``null``."""
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": PAYLOAD_TS_FORMAT},
    )


def _known(df: DataFrame, col: str, keys: DataFrame | None, key_col: str, flag: str) -> DataFrame:
    """Left-join a distinct key set and add ``flag`` = key found exactly (case-sensitive).

    The key set is deduplicated before the join, so the join never fans out;
    its size decides (through AQE) between a broadcast and a shuffle join.
    """
    if keys is None:
        return df.withColumn(flag, F.lit(True))
    k = keys.select(F.col(key_col).alias(f"__k_{flag}")).where(F.col(f"__k_{flag}").isNotNull()).distinct()
    return (
        df.join(k, df[col] == k[f"__k_{flag}"], "left")
        .withColumn(flag, F.col(f"__k_{flag}").isNotNull())
        .drop(f"__k_{flag}")
    )


def _reasons(*pairs: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the broken rules (``array<string>``)."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


@dataclass
class Lookups:
    """Reference keys a load resolves against (any may be None: not checked)."""

    hospitals: DataFrame | None = None
    patients: DataFrame | None = None
    diagnoses: DataFrame | None = None


def _known_patient(df: DataFrame, patients: DataFrame | None, seen: DataFrame) -> DataFrame:
    """Add ``_p_ok`` = the patient is in the register, which may be too large to send to every task.

    Only the ids are compared with the register; the few that it lacks are then broadcast to the rows, so
    that neither the register is broadcast nor the rows are shuffled by patient.
    """
    col = "patient_pseudo_id"
    if patients is None:
        return df.withColumn("_p_ok", F.lit(True))
    ids = seen.select(F.col(col).alias("_pid")).where("_pid is not null").distinct()
    keys = patients.select(F.col(col).alias("_key"))
    unknown = ids.join(keys.hint("merge"), F.col("_pid") == F.col("_key"), "left_anti")
    return (
        df.join(F.broadcast(unknown), F.col(col) == F.col("_pid"), "left")
        .withColumn("_p_ok", F.col(col).isNotNull() & F.col("_pid").isNull())
        .drop("_pid")
    )


def with_reject_reasons(raw: DataFrame, feed: str, lookups: Lookups, seen: DataFrame | None = None) -> DataFrame:
    """Add ``reasons``: every constraint the row breaks for its feed's load.

    A rule on a NULL value fails only where the load requires the value.  ``seen`` may name a frame that has
    the same patients and is cheaper to read a second time.
    """
    depts = config.DEPARTMENT_IDS
    seen = raw if seen is None else seen
    if feed == "er_visits":
        df = _known(raw, "hospital_id", lookups.hospitals, "hospital_id", "_h_ok")
        df = _known_patient(df, lookups.patients, seen)
        w = F.col("wait_minutes")
        reasons = _reasons(
            ("null_event_time", F.col("arrival_ts").isNull()),
            ("unknown_hospital", ~F.col("_h_ok")),
            ("unknown_patient", ~F.col("_p_ok")),
            ("bad_triage", F.col("triage_level").isNull() | ~F.col("triage_level").between(1, 5)),
            ("bad_wait", w.isNull() | (w < 0) | (w >= 1_000_000) | w.isNaN()),
        )
        return df.withColumn("reasons", reasons).drop("_h_ok", "_p_ok")
    if feed == "admissions":
        df = _known(raw, "hospital_id", lookups.hospitals, "hospital_id", "_h_ok")
        df = _known_patient(df, lookups.patients, seen)
        df = _known(df, "icd10_code", lookups.diagnoses, "icd10_code", "_d_ok")
        los = F.col("los_hours")
        reasons = _reasons(
            ("null_event_time", F.col("admit_ts").isNull()),
            ("unknown_hospital", ~F.col("_h_ok")),
            ("unknown_patient", ~F.col("_p_ok")),
            ("unknown_diagnosis", ~F.col("_d_ok")),
            ("bad_department", F.col("department_id").isNull() | ~F.col("department_id").isin(*depts)),
            ("bad_los", (los < 0) | (los >= 1_000_000) | los.isNaN()),
        )
        return df.withColumn("reasons", reasons).drop("_h_ok", "_p_ok", "_d_ok")
    if feed == "dispatch":
        df = _known(raw, "hospital_id", lookups.hospitals, "hospital_id", "_h_ok")
        r, t, p = F.col("response_minutes"), F.col("temp_c"), F.col("precip_mm")
        reasons = _reasons(
            ("null_event_time", F.col("dispatch_ts").isNull()),
            ("bad_zone", F.col("zone").isNull()),
            ("bad_priority", F.col("priority").isNull() | ~F.col("priority").between(1, 3)),
            ("bad_response", r.isNull() | (r < 0) | (r >= 100_000) | r.isNaN()),
            ("bad_weather", (F.abs(t) >= 1000) | t.isNaN() | (p >= 10_000) | p.isNaN()),
        )
        # An unknown destination does not reject a dispatch: the fact stores it as NULL.
        return df.withColumn("reasons", reasons).withColumnRenamed("_h_ok", "hospital_known")
    if feed == "utilization":
        df = _known(raw, "hospital_id", lookups.hospitals, "hospital_id", "_h_ok")
        bt, bo, st = F.col("beds_total"), F.col("beds_occupied"), F.col("staff_on_shift")
        reasons = _reasons(
            ("null_event_time", F.col("snapshot_ts").isNull()),
            ("unknown_hospital", ~F.col("_h_ok")),
            ("bad_department", F.col("department_id").isNull() | ~F.col("department_id").isin(*depts)),
            ("bad_beds", bt.isNull() | bo.isNull() | (bt < 0) | (bo < 0)),
            ("bad_staff", st.isNull() | (st < 0)),
        )
        return df.withColumn("reasons", reasons).drop("_h_ok")
    raise ValueError(f"unknown feed {feed!r}")


def collapse_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with its multiplicity in ``copies``.

    A partial (map-side) aggregation: a group of many exact copies costs one
    row per task before the shuffle, so hot copy groups never meet in one task.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def collapse_event_copies(raw: DataFrame, event_ts: str) -> DataFrame:
    """Like :func:`collapse_copies`, with the rows left together and sorted by identity, as the load goes on to use them.

    Copies of a row share its identity, so one shuffle and one sort serve both steps.
    """
    identity = [RECORD_ID, event_ts]
    # Negative zero counts as zero here, as it does in an aggregation.
    rows = raw.select(*[(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else F.col(c) for c, t in raw.dtypes])
    same = Window.partitionBy(*identity, *[c for c in raw.columns if c not in identity]).orderBy(RECORD_ID)
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = rows.repartition(*identity).select("*", F.count(F.lit(1)).over(whole).alias("copies"), F.row_number().over(same).alias("_n"))
    return counted.where("_n = 1").drop("_n")


def batch_table(rows: DataFrame) -> DataFrame:
    """One row per landing batch: first and last landing instants."""
    return rows.groupBy("batch_id").agg(
        F.min("landed_at").alias("batch_first_landed"),
        F.max("landed_at").alias("batch_last_landed"),
    )


def batch_order_window() -> Window:
    """Landing order of batches: earliest landing instant, then batch id.

    Runs over the one-row-per-batch table, whose size grows with the number
    of landing hours, not with data volume.
    """
    return Window.orderBy("batch_first_landed", "batch_id")


def classify_events(
    raw: DataFrame,
    feed: str,
    event_ts: str,
    lookups: Lookups,
    *,
    start_watermark: dt.datetime = config.INITIAL_WATERMARK,
    grace_hours: int = config.LATE_GRACE_HOURS,
    loaded_identities: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Classify every raw row of an event feed; return ``(rows, batches)``.

    ``rows`` has one row per distinct raw row with the raw columns plus
    ``reasons``, ``copies``, ``watermark`` (the feed mark before its batch) and
    the per-copy counts ``n_loaded``, ``n_repeated``, ``n_late``, ``n_rejected``
    that add up to ``copies``.  Dispatch rows also carry ``hospital_known``.

    ``batches`` has one row per batch with ``watermark_before`` and
    ``watermark_after``.

    ``loaded_identities`` (``source_record_id``, event time) are identities a
    previous run already loaded: rows carrying them are repeats.
    """
    raw_cols = raw.columns
    rows = with_reject_reasons(collapse_event_copies(raw, event_ts), feed, lookups, seen=raw)
    # One row per batch: bounded by landing hours, not by data volume.
    batches = batch_table(raw)
    rows = rows.join(F.broadcast(batches.select("batch_id", "batch_first_landed")), "batch_id", "left")
    ts = F.col(event_ts)

    if loaded_identities is not None:
        prev = loaded_identities.select(
            F.col(RECORD_ID).alias("_pid"), F.col(event_ts).alias("_pts")
        ).distinct().withColumn("_prev_loaded", F.lit(True))
        rows = rows.join(
            prev, (rows[RECORD_ID] == prev["_pid"]) & (rows[event_ts] == prev["_pts"]), "left"
        ).drop("_pid", "_pts").withColumn("_prev_loaded", F.coalesce("_prev_loaded", F.lit(False)))
    else:
        rows = rows.withColumn("_prev_loaded", F.lit(False))

    # The whole row in landing order, its outcome columns last: rows differ before these.
    extra = ["hospital_known"] if "hospital_known" in rows.columns else []
    lead = ["batch_id", "landed_at", RECORD_ID]
    carried = [*lead, *[c for c in raw_cols if c not in lead], "reasons", "copies", "_prev_loaded", *extra]
    rows = rows.select(RECORD_ID, event_ts, F.struct("batch_first_landed", *carried).alias("_order"))

    # First valid occurrence of each identity (only it can load): a window over the identity
    # on the collapsed rows, so the feed is never self-joined.
    # Copies are already combined, so an identity's window holds its distinct versions only.
    ident = Window.partitionBy(RECORD_ID, event_ts)
    candidate = (F.size("_order.reasons") == 0) & ~F.col("_order._prev_loaded")
    rows = rows.withColumn("_first", F.min(F.when(candidate, F.col("_order"))).over(ident))
    is_first = F.col("_first").isNotNull() & (F.col("_order") == F.col("_first"))
    # Per batch: greatest event time among its first-valid rows.
    contrib = rows.where(is_first).groupBy(F.col("_order.batch_id").alias("batch_id")).agg(F.max(ts).alias("_m"))
    w0 = ts_lit(start_watermark)
    # A batch that loads nothing leaves the mark alone (``least`` would skip the NULL).
    marks = batches.join(contrib, "batch_id", "left").withColumn(
        "_step", F.when(F.col("_m").isNotNull(), F.least(F.col("_m"), F.col("batch_last_landed")))
    )
    win = batch_order_window()
    marks = marks.withColumn(
        "watermark_before",
        F.greatest(w0, F.max("_step").over(win.rowsBetween(Window.unboundedPreceding, -1))),
    ).withColumn(
        "watermark_after",
        F.greatest(w0, F.max("_step").over(win.rowsBetween(Window.unboundedPreceding, 0))),
    ).select("batch_id", "batch_first_landed", "batch_last_landed", "watermark_before", "watermark_after")

    grace = F.expr(f"INTERVAL {int(grace_hours)} HOURS")
    own_marks = marks.select(F.col("batch_id").alias("_ob"), F.col("watermark_before").alias("watermark"))
    first_marks = marks.select(F.col("batch_id").alias("_fb"), F.col("watermark_before").alias("_fw"))
    rows = (
        rows.join(F.broadcast(own_marks), F.col("_order.batch_id") == F.col("_ob"), "left")
        .join(F.broadcast(first_marks), F.col("_first.batch_id") == F.col("_fb"), "left")
        .select(*[F.col(f"_order.{c}").alias(c) for c in carried], "_order", "_first", "watermark", "_fw")
        .withColumn("_first_loaded", ts >= F.col("_fw") - grace)
    )
    valid = F.size("reasons") == 0

    c = F.col("copies")
    is_late = ts < F.col("watermark") - grace
    later_than_first = F.col("_first").isNotNull() & (F.col("_order") > F.col("_first"))
    status = (
        F.when(ts.isNull(), "rejected")
        .when(F.col("_prev_loaded"), "repeated")
        .when(later_than_first & F.col("_first_loaded"), "repeated")
        .when(is_late, "late")
        .when(~valid, "rejected")
        .otherwise("loaded")
    )
    rows = rows.withColumn("_status", status)
    loaded = (F.col("_status") == "loaded").cast("long")
    rows = rows.select(
        *raw_cols,
        *extra,
        "reasons",
        "copies",
        "watermark",
        loaded.alias("n_loaded"),
        # The copies of a loaded row beyond the first are repeats of it.
        F.when(F.col("_status") == "repeated", c)
        .when(F.col("_status") == "loaded", c - 1)
        .otherwise(0)
        .alias("n_repeated"),
        F.when(F.col("_status") == "late", c).otherwise(0).alias("n_late"),
        F.when(F.col("_status") == "rejected", c).otherwise(0).alias("n_rejected"),
    )
    return rows, marks


def high_water(rows: DataFrame, event_ts: str, start: dt.datetime) -> DataFrame:
    """The feed mark after the last batch, as one row, from classified ``rows`` alone.

    The marks of :func:`classify_events` end with the same value, but would classify the feed again where only its
    rows were stored.  Late rows count there too; they lie behind the mark before their batch, so they never move it.
    """
    batches = rows.where("batch_id is not null").groupBy("batch_id").agg(
        F.max(F.when(F.col("n_loaded") == 1, F.col(event_ts))).alias("_m"), F.max("landed_at").alias("_landed"))
    step = F.when(F.col("_m").isNotNull(), F.least("_m", "_landed"))
    return batches.agg(F.greatest(F.max(step), ts_lit(start)).alias("high_water"))


# --- fact projections ---------------------------------------------------------------


def er_visit_fact(loaded: DataFrame) -> DataFrame:
    """Project loaded ER visit rows onto the visit fact's columns and types."""
    return loaded.select(
        RECORD_ID,
        "arrival_ts",
        "batch_id",
        time_key("arrival_ts").alias("time_key"),
        "hospital_id",
        "patient_pseudo_id",
        F.col("triage_level").cast("short").alias("triage_level"),
        round_half_up("wait_minutes", 7, 1).alias("wait_minutes"),
        F.lit(False).alias("left_without_seen"),
    )


def admission_fact(loaded: DataFrame) -> DataFrame:
    """Project loaded admission rows onto the admission fact's columns and types."""
    return loaded.select(
        RECORD_ID,
        "admit_ts",
        "batch_id",
        time_key("admit_ts").alias("time_key"),
        "hospital_id",
        "department_id",
        "patient_pseudo_id",
        "icd10_code",
        "discharge_ts",
        round_half_up("los_hours", 8, 2).alias("los_hours"),
        F.lit(False).alias("is_readmission"),
    )


def dispatch_fact(loaded: DataFrame) -> DataFrame:
    """Project loaded dispatch rows onto the dispatch fact's columns and types."""
    return loaded.select(
        RECORD_ID,
        "dispatch_ts",
        "batch_id",
        time_key("dispatch_ts").alias("time_key"),
        F.when(F.col("hospital_known"), F.col("hospital_id")).alias("hospital_id"),
        "zone",
        F.col("priority").cast("short").alias("priority"),
        round_half_up("response_minutes", 6, 1).alias("response_minutes"),
        round_half_up("temp_c", 4, 1).alias("temp_c"),
        round_half_up("precip_mm", 5, 1).alias("precip_mm"),
    )


FACT_PROJECTIONS = {
    "er_visits": er_visit_fact,
    "admissions": admission_fact,
    "dispatch": dispatch_fact,
}

#: Fact table name per event feed.
FACT_TABLES = {
    "er_visits": "fact_emergency_visits",
    "admissions": "fact_admissions",
    "dispatch": "fact_ambulance_dispatch",
    "utilization": "fact_resource_utilization",
}


def expand_copies(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (one output row per raw copy)."""
    return rows.where(F.col(count_col) > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int")))
    ).drop("_copy")


# --- snapshots ------------------------------------------------------------------------

SNAPSHOT_KEY = ["hospital_id", "department_id", "snapshot_ts"]


def classify_snapshots(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct utilization rows with ``reasons`` and ``copies`` (no lateness for snapshots)."""
    return with_reject_reasons(collapse_copies(raw), "utilization", lookups)


def latest_snapshots(valid: DataFrame) -> DataFrame:
    """One row per (hospital, department, hour): the latest landed write wins.

    Ties on ``landed_at`` go to the greatest batch id, then the greatest
    occupied beds, total beds and staff.  ``max`` over a struct is a partial
    aggregate, so a hot key is combined map-side.
    """
    best = valid.groupBy(*SNAPSHOT_KEY).agg(
        F.max(
            F.struct("landed_at", "batch_id", "beds_occupied", "beds_total", "staff_on_shift")
        ).alias("_w")
    )
    return best.select(
        "hospital_id",
        "department_id",
        "snapshot_ts",
        F.col("_w.batch_id").alias("batch_id"),
        time_key("snapshot_ts").alias("time_key"),
        F.col("_w.beds_total").alias("beds_total"),
        F.col("_w.beds_occupied").alias("beds_occupied"),
        F.col("_w.staff_on_shift").alias("staff_on_shift"),
        F.lit(0).alias("ventilators_in_use"),
        F.col("_w.landed_at").alias("landed_at"),
    )
