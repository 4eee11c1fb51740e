"""The stored warehouse: recent windows, late rows, replayed letters, dashboards and month-wise rewrites."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from demandcast import config
from demandcast.operators import loading, marts
from demandcast.operators.readmissions import readmission_flags
from demandcast.plans import jobs, publishing, reporting, series, stored
from demandcast.plans.warehouse import Warehouse, with_stored_facts, with_stored_loads
from demandcast.session import new_run_dir
from demandcast.sources import landing_index, storage
from demandcast.sources.feeds import append_raw, read_feed
from tests.frames import rows_of, spark_rows

UTC = dt.timezone.utc


def _same(a, b):
    a, b = spark_rows(a), spark_rows(b)
    return rows_of(a, list(b.columns)) == rows_of(b, list(b.columns))


def test_old_landed_files_stay_unread(spark):
    landing, index = new_run_dir(spark, "test-landing"), new_run_dir(spark, "test-index")
    row = lambda hour: (f"r{hour}", "b", dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour), "h", "p", 3, 5.0, dt.datetime(2025, 3, 9))
    land = lambda hours: append_raw(spark.createDataFrame([row(h) for h in hours], stored.jobs.schema_of("er_visits")).coalesce(1), landing, "er_visits")
    read = lambda: landing_index.recent_rows(spark, landing, "er_visits", dt.datetime(2025, 3, 2, tzinfo=UTC), index)
    land([1, 2, 3])
    land([20, 24, 30])
    files = read().inputFiles()
    assert len(files) == 1 and sorted(r.source_record_id for r in read().collect()) == ["r24", "r30"]
    land([0, 5])
    assert read().inputFiles() == files
    land([40])
    assert len(read().inputFiles()) == 2


def test_readmissions_equal_brute_force(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    at = lambda: start + dt.timedelta(days=rng.randint(0, 60))
    rows = list({(f"r{rng.randint(0, 60)}", admit): (admit, f"p{rng.randint(0, 4)}", rng.choice([None, at(), admit, admit + dt.timedelta(days=2)])) for admit in (at() for _ in range(150))}.items())
    rows = [(record, admit, patient, discharge) for (record, _), (admit, patient, discharge) in rows]
    facts = spark.createDataFrame(rows, "source_record_id string, admit_ts timestamp, patient_pseudo_id string, discharge_ts timestamp")
    want = set()
    for record, admit, patient, _ in rows:
        earlier = [d for r, a, p, d in rows if p == patient and r != record and a < admit and d is not None and a <= d <= admit]
        last = max(earlier, default=None)
        want.add((record, admit, patient, last, last is not None and admit - last <= dt.timedelta(days=7)))
    found = [tuple(r) for r in readmission_flags(facts, 7).collect()]
    assert len(found) == len(rows) and set(found) == want


def test_unchanged_months_keep_their_files(spark):
    path = new_run_dir(spark, "test-months")
    table = lambda value: spark.createDataFrame([(dt.datetime(2025, 1, 5), 1), (dt.datetime(2025, 2, 5), value)], "ts timestamp, n int")
    names = lambda month: sorted(f for f in os.listdir(f"{path.removeprefix('file:')}/{storage.MONTH}={month}") if f.endswith(".parquet"))
    assert storage.replace_changed_months(spark, table(2), path, "ts") == ["2025-01", "2025-02"]
    january, february = names("2025-01"), names("2025-02")
    assert storage.replace_changed_months(spark, table(3), path, "ts") == ["2025-02"]
    assert names("2025-01") == january and names("2025-02") != february
    assert {r.n for r in spark.read.parquet(path).collect()} == {1, 3}


def test_late_rows_correct_the_marts_once(spark, sf001):
    root, wh = new_run_dir(spark, "test-warehouse"), Warehouse(spark, sf001)
    stored.store_loads(spark, sf001, root, config.DEFAULT_AS_OF)
    run = lambda: stored.backfill(spark, root, wh.lookups, wh.diagnosis_dim, config.DEFAULT_AS_OF)
    report = run().collect()
    assert report and all(r.count_after > r.count_before for r in report)
    fact = lambda feed: spark.read.parquet(os.path.join(root, loading.FACT_TABLES[feed])).drop(storage.MONTH)
    assert fact("er_visits").count() > wh.fact("er_visits").count()
    opened = stored.StoredMarts(spark, root)
    assert _same(opened.open("er_wait_rolling"), marts.er_wait_rolling(fact("er_visits")))
    assert _same(opened.open("ambulance_by_zone_hour"), marts.ambulance_by_zone_hour(fact("dispatch")))
    letters = spark.read.parquet(os.path.join(root, "late_arrivals"))
    assert {r.replay_status for r in letters.select("replay_status").distinct().collect()} <= {"succeeded", "failed_again"}
    assert run().isEmpty()


def test_replayed_letters_reach_the_fact_and_are_not_selected_again(spark, sf001):
    root = new_run_dir(spark, "test-warehouse")
    statuses = jobs.dead_letter_replay(spark, sf001, root=root).collect()
    assert statuses and not {r.dlq_id for r in jobs.dead_letter_replay(spark, sf001, root=root).collect()} & {r.dlq_id for r in statuses}
    good = [r.dlq_id for r in statuses if r.source_table == "er_visits" and r.replay_status == "succeeded"]
    letters = read_feed(spark, sf001, "dead_letters").where(F.col("dlq_id").isin(good))
    fact = spark.read.parquet(os.path.join(root, loading.FACT_TABLES["er_visits"]))
    assert jobs.expand_payloads(letters, "er_visits").join(fact, ["source_record_id", "arrival_ts"], "left_anti").isEmpty()


def test_dashboards_from_stored_marts_equal_the_single_queries(spark, sf001):
    as_of, root = dt.datetime(2025, 12, 31, tzinfo=UTC), new_run_dir(spark, "test-warehouse")
    stored.store_marts(spark, sf001, root, as_of)
    found = stored.refresh_dashboards(stored.StoredMarts(spark, root), as_of).collect()
    values = {(r.chart, r.point, r.measure): r.value for r in found}
    assert len(values) == len(found)
    for row in reporting.alert_rules(spark, sf001, as_of).collect():
        assert values["alert_rules", row.alert, "value"] == row.value and values["alert_rules", row.alert, "fired"] == float(row.fired)
    assert values["er_arrivals", "", "arrivals"] == reporting.er_arrivals(spark, sf001, as_of).first().arrivals
    for row in reporting.capacity_panel(spark, sf001, as_of).collect():
        assert values["capacity_panel", f"{row.snapshot_ts}|{row.hospital_id}|{row.department_id}", "occupancy_rate"] == float(row.occupancy_rate)


def test_promotion_leaves_one_active_version_a_model(spark, sf001):
    root = new_run_dir(spark, "test-warehouse")
    decided = {r.model_name: r.active_version for r in series.promote_models(spark, sf001, root=root).collect()}
    active = spark.read.parquet(os.path.join(root, "model_registry")).where("is_active").collect()
    assert {r.model_name: r.version for r in active} == decided and len(active) == len(decided)


def test_marts_over_stored_facts_leave_the_feeds_unread(spark, sf001):
    given = Warehouse(spark, sf001)
    wh = with_stored_facts(given, new_run_dir(spark, "test-facts"))
    assert not any("er_visits.parquet" in file for file in wh.er_wait_rolling.inputFiles())
    assert _same(wh.er_wait_rolling, given.er_wait_rolling)


def test_late_rows_and_marts_over_stored_loads_leave_the_feeds_unread(spark, sf001):
    given = Warehouse(spark, sf001)
    wh = with_stored_loads(given, new_run_dir(spark, "test-loads"))
    for table in (wh.fact("dispatch"), wh.er_wait_rolling, stored.late_arrival_letters(wh)):
        assert not any("er_visits.parquet" in file or "dispatch.parquet" in file for file in table.inputFiles())
    assert _same(stored.late_arrival_letters(wh), stored.late_arrival_letters(given))


def test_a_new_monthly_table_is_written_once(spark, monkeypatch):
    monkeypatch.setattr(storage, "_month_digests", lambda table: 1 / 0)
    path = os.path.join(new_run_dir(spark, "test-months"), "table")
    os.makedirs(os.path.dirname(path).removeprefix("file:"))
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 5), 1), (None, 2)], "ts timestamp, n int")
    assert storage.replace_changed_months(spark, rows.where("n > 2"), path, "ts") == [] and not storage.path_exists(spark, path)
    assert storage.replace_changed_months(spark, rows, path, "ts") == ["2025-01"]
    assert [(r.n, r[storage.MONTH]) for r in spark.read.parquet(path).collect()] == [(1, "2025-01")]
    assert os.listdir(os.path.dirname(path).removeprefix("file:")) == ["table"]


def test_published_marts_are_made_from_stored_facts(spark, sf001, monkeypatch):
    monkeypatch.setattr(publishing, "publish", lambda areas, root, region: areas)
    areas = publishing.scope_columns(spark, sf001, key="0" * 32)
    assert not any("er_visits.parquet" in file for file in areas["marts"]["er_wait_rolling"].inputFiles())
