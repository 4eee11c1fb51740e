"""Event loads against a brute-force, batch-by-batch reference loader."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.operators import loading
from demandcast.plans import loads
from demandcast.plans.warehouse import Warehouse
from demandcast.sources.feeds import schema_of

UTC = dt.timezone.utc
W0 = pd.Timestamp("2024-01-01", tz="UTC")

RULES = {
    "er_visits": lambda r, h, p, d: (
        r.hospital_id in h and r.patient_pseudo_id in p and pd.notna(r.triage_level)
        and 1 <= r.triage_level <= 5 and pd.notna(r.wait_minutes) and 0 <= r.wait_minutes < 1_000_000
    ),
    "dispatch": lambda r, h, p, d: (
        r.zone is not None and pd.notna(r.priority) and 1 <= r.priority <= 3
        and pd.notna(r.response_minutes) and 0 <= r.response_minutes < 100_000
        and not (pd.notna(r.temp_c) and abs(r.temp_c) >= 1000)
        and not (pd.notna(r.precip_mm) and r.precip_mm >= 10_000)
    ),
}
TS = {"er_visits": "arrival_ts", "dispatch": "dispatch_ts"}


def sequential_load(raw: pd.DataFrame, feed: str, hospitals, patients):
    """Replay batches one by one exactly as the load rules read (slow, obvious)."""
    ts = TS[feed]
    first = raw.groupby("batch_id")["landed_at"].min().rename("b_first")
    rows = raw.join(first, on="batch_id")
    tail = [c for c in raw.columns if c not in ("batch_id", "landed_at", "source_record_id")]
    rows = rows.sort_values(["b_first", "batch_id", "landed_at", "source_record_id"] + tail,
                            na_position="first", kind="mergesort")
    loaded: set = set()
    wm = W0
    out = {"loaded": 0, "late": 0, "rejected": 0, "repeated": 0}
    facts = []
    for _, batch in rows.groupby(["b_first", "batch_id"], sort=True):
        before = wm
        max_loaded = None
        for r in batch.itertuples(index=False):
            t = getattr(r, ts)
            if pd.isna(t):
                out["rejected"] += 1
                continue
            ident = (r.source_record_id, t)
            if ident in loaded:
                out["repeated"] += 1
            elif t < before - pd.Timedelta(hours=48):
                out["late"] += 1
            elif not RULES[feed](r, hospitals, patients, None):
                out["rejected"] += 1
            else:
                loaded.add(ident)
                facts.append(ident)
                out["loaded"] += 1
                max_loaded = t if max_loaded is None else max(max_loaded, t)
        if max_loaded is not None:
            wm = max(wm, min(max_loaded, batch["landed_at"].max()))
    return out, set(facts), wm


@pytest.mark.parametrize("feed", ["er_visits", "dispatch"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_set_based_load_equals_sequential_replay(spark, data_root, feed, folder):
    base = os.path.join(data_root, folder)
    wh = Warehouse(spark, base)
    raw = wh.raw(feed).toPandas()
    hospitals = set(wh.raw("hospitals").select("hospital_id").toPandas().hospital_id.dropna())
    patients = set(wh.raw("patients").select("patient_pseudo_id").toPandas().patient_pseudo_id.dropna())
    for c in ("landed_at", TS[feed]):
        raw[c] = pd.to_datetime(raw[c], utc=True)
    expected, facts, wm = sequential_load(raw, feed, hospitals, patients)

    rows, marks = wh.classified(feed)
    got = rows.agg(*[F.sum(f"n_{k}").alias(k) for k in expected]).first().asDict()
    assert got == expected
    fact = wh.fact(feed).select("source_record_id", TS[feed]).toPandas()
    fact[TS[feed]] = pd.to_datetime(fact[TS[feed]], utc=True)
    assert set(map(tuple, fact.itertuples(index=False))) == facts
    final = marks.agg(F.max("watermark_after")).first()[0]
    assert pd.Timestamp(final).tz_localize("UTC") == wm


def test_outcomes_partition_the_feed(spark, sf01):
    wh = Warehouse(spark, sf01)
    for feed in ("er_visits", "admissions", "dispatch"):
        rows, _ = wh.classified(feed)
        total = rows.agg(F.sum(F.col("n_loaded") + F.col("n_repeated") + F.col("n_late") + F.col("n_rejected"))).first()[0]
        assert total == wh.raw(feed).count()


def test_rerun_adds_nothing(spark, sf001):
    wh = Warehouse(spark, sf001)
    fact = wh.fact("er_visits")
    _, marks = wh.classified("er_visits")
    final = marks.agg(F.max("watermark_after")).first()[0].replace(tzinfo=dt.timezone.utc)
    rows, _ = loading.classify_events(
        wh.raw("er_visits"), "er_visits", "arrival_ts", wh.lookups,
        start_watermark=final, loaded_identities=fact,
    )
    assert rows.agg(F.sum("n_loaded")).first()[0] in (0, None)


def test_late_letters_carry_reason_and_payload(spark, sf01):
    late = loads.late_arrivals(spark, sf01)
    rows = late.limit(5).collect()
    assert rows, "expected late rows in the sample data"
    for r in rows:
        assert r.error_reason == "late_arrival: older than 48h grace window"
        assert r.replay_status == "pending"
        assert r.event_ts < r.watermark
        assert '"source_record_id"' in r.payload


def test_rejected_reasons_sorted_and_named(spark, sf01):
    rej = loads.rejected_rows(spark, sf01).collect()
    allowed = {"null_event_time", "unknown_hospital", "unknown_patient", "unknown_diagnosis", "bad_department",
               "bad_wait", "bad_triage", "bad_los", "bad_zone", "bad_priority", "bad_response", "bad_weather",
               "bad_beds", "bad_staff"}
    assert rej
    for r in rej:
        assert r.reasons == sorted(set(r.reasons)) and set(r.reasons) <= allowed and r.reasons


def test_landed_rows_are_read_whole_once(spark, sf001):
    rows, _ = Warehouse(spark, sf001).classified("er_visits")
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "wait_minutes" in line for line in final.splitlines()) == 1


def test_a_feed_is_shuffled_whole_only_once(spark):
    """Copies and identities are settled in one partitioning, and the patient register is not broadcast."""
    at = dt.datetime(2025, 3, 1, 8, tzinfo=UTC)
    later = at + dt.timedelta(hours=1)
    # Visits made up for the test: two copies (zero and negative zero are alike), a correction, an unknown patient, no patient.
    visits = [("a", "b1", at, "h", "p", 3, 0.0, at), ("a", "b1", at, "h", "p", 3, -0.0, at), ("a", "b2", at, "h", "p", 3, 9.0, later),
              ("c", "b1", at, "h", "q", 3, 5.0, at), ("d", "b1", at, "h", None, 3, 5.0, at)]
    raw = spark.createDataFrame(visits, schema_of("er_visits")).repartition(3)
    lookups = loading.Lookups(spark.createDataFrame([("h",)], "hospital_id string"), spark.createDataFrame([("p",), ("p",)], "patient_pseudo_id string"))
    rows, _ = loading.classify_events(raw, "er_visits", "arrival_ts", lookups)
    got = {(r.source_record_id, r.batch_id): (r.copies, r.n_loaded, r.n_repeated, r.n_rejected, r.reasons) for r in rows.collect()}
    assert got == {("a", "b1"): (2, 1, 1, 0, []), ("a", "b2"): (1, 0, 1, 0, []),
                   ("c", "b1"): (1, 0, 0, 1, ["unknown_patient"]), ("d", "b1"): (1, 0, 0, 1, ["unknown_patient"])}
    plan = rows._jdf.queryExecution().sparkPlan().toString() + rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*wait_minutes", plan)


def test_mark_after_the_last_batch_follows_from_the_stored_rows(spark):
    """Late, future, repeated and invalid rows leave the same mark as the classification itself."""
    at = dt.datetime(2025, 3, 9, 8, tzinfo=UTC)
    day = dt.timedelta(days=1)
    # Visits made up for the test: a current one, one ahead of its landing, a late batch, a repeat, an invalid wait.
    visits = [("a", "b1", at, "h", "p", 3, 1.0, at), ("b", "b2", at + 9 * day, "h", "p", 3, 1.0, at + day), ("c", "b3", at - 5 * day, "h", "p", 3, 1.0, at + 2 * day),
              ("a", "b4", at, "h", "p", 3, 2.0, at + 3 * day), ("d", "b5", at + 4 * day, "h", "p", 3, -1.0, at + 4 * day)]
    for n in (0, 3, 5):
        raw = spark.createDataFrame(visits[:n], schema_of("er_visits"))
        rows, marks = loading.classify_events(raw, "er_visits", "arrival_ts", loading.Lookups())
        start = dt.datetime(2025, 3, 1, tzinfo=UTC)
        want = max([start, *(r.watermark_after.replace(tzinfo=UTC) for r in marks.collect())])
        assert loading.high_water(rows, "arrival_ts", start).first()[0].replace(tzinfo=UTC) == want
