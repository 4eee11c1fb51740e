"""Hand-made edge cases for the operators (small frames built here, odd rows included)."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from demandcast.functions.hashing import hmac_sha256_hex, row_hash
from demandcast.functions.numeric import exact_percentile
from demandcast.functions.time import is_us_holiday, shift_of, calendar_dim
from demandcast.operators import dimensions as dims
from demandcast.operators import evaluation as ev
from demandcast.operators import marts, privacy
from demandcast.operators import timeseries as tsx

from tests.frames import operators_above

UTC = dt.timezone.utc


def test_hmac_matches_python_and_known_vectors(spark):
    df = spark.createDataFrame([("MRN0000001",), ("MRN0000002",), (None,)], "mrn string")
    got = [r[0] for r in df.select(hmac_sha256_hex(F.col("mrn"), "test-key")).collect()]
    assert got[0] == "1a7cd753b4032f5011bbed58db5e7c51f615b5ae979787f398e5c76332f87a72"
    assert got[1] == "19814cb7ef32b8aad3c61a18de85f42c0ed02078ec889d2b0667ce97d81e4cd5"
    assert got[2] is None
    assert got[0] == hmac.new(b"test-key", b"MRN0000001", hashlib.sha256).hexdigest()


def test_hmac_requires_a_key():
    with pytest.raises(ValueError):
        hmac_sha256_hex(F.col("x"), "")


def test_row_hash_null_as_empty_text(spark):
    df = spark.createDataFrame([("A", "north", 100, None)], "a string, b string, c int, d int")
    assert df.select(row_hash("a", "b", "c", "d")).first()[0] == "fa81f84a9d127210a0d900db17434277"


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 20.0, 30.0, 40.0)], "v double")
    assert df.agg(exact_percentile("v", 0.9)).first()[0] == pytest.approx(37.0)


def test_shift_boundaries(spark):
    rows = [(dt.datetime(2025, 3, 1, h),) for h in (6, 7, 14, 15, 22, 23)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert [r[0] for r in df.select(shift_of("ts")).collect()] == ["night", "day", "day", "evening", "evening", "night"]


def test_us_holidays_with_observed_days(spark):
    days = {
        dt.date(2025, 1, 1): True, dt.date(2025, 1, 20): True, dt.date(2025, 7, 4): True,
        dt.date(2026, 7, 3): True,  # July 4th 2026 is a Saturday: observed Friday
        dt.date(2027, 12, 31): True,  # New Year 2028 is a Saturday: observed Friday before
        dt.date(2025, 11, 27): True, dt.date(2025, 6, 19): True, dt.date(2025, 3, 3): False,
        dt.date(2020, 6, 19): False,
    }
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: r[1] for r in df.select("d", is_us_holiday("d")).collect()}
    assert got == days


def test_calendar_has_every_hour_of_four_years(spark):
    cal = calendar_dim(spark)
    assert cal.count() == 35064
    first = cal.orderBy("ts").first()
    assert first.time_key == 2024010100 and first.day_of_week == 0 and first.season == "winter"


def test_staging_caps_and_drops(spark):
    util = spark.createDataFrame(
        [("H", "ED", dt.datetime(2025, 1, 1), 40, 45, 5), ("H", "ED", dt.datetime(2025, 1, 1, 1), 0, 3, 1)],
        "hospital_id string, department_id string, snapshot_ts timestamp, beds_total int, beds_occupied int, "
        "staff_on_shift int",
    )
    staged = marts.stage_utilization(util).collect()
    assert len(staged) == 1 and staged[0].beds_occupied == 40
    er = spark.createDataFrame([(2000.0,), (None,)], "wait_minutes double").select(
        F.col("wait_minutes").cast("decimal(7,1)").alias("wait_minutes"))
    assert [r[0] for r in marts.stage_er_visits(er).collect()] == [pytest.approx(1440.0), None]


def test_occupancy_ratios_round_half_up(spark):
    df = spark.createDataFrame([(34, 40, 0), (1, 32, 3)], "beds_occupied int, beds_total int, staff_on_shift int")
    rows = marts.occupancy_ratios(df).collect()
    assert float(rows[0].occupancy_rate) == 0.85 and rows[0].patients_per_staff is None
    assert float(rows[1].occupancy_rate) == 0.0313 and float(rows[1].patients_per_staff) == 0.33


def test_interpolation_fills_three_points_of_a_gap(spark):
    base = dt.datetime(2025, 1, 1)
    ys = [0.0, None, None, None, None, None, 6.0, None, None, None, None]
    df = spark.createDataFrame([("e", base + dt.timedelta(hours=i), y) for i, y in enumerate([None] + ys)],
                               "entity string, ts timestamp, y double")
    out = [r.y for r in tsx.interpolate_gaps(df).orderBy("ts").collect()]
    assert out[0] is None
    assert out[1:8] == [0.0, 1.0, 2.0, 3.0, None, None, 6.0]
    assert out[8:] == [6.0, 6.0, 6.0, None]


def test_gaps_are_filled_before_and_after_the_grid_is_made(spark):
    base = dt.datetime(2025, 1, 1)
    known = {0: 1.0, 1: 3.0, 3: 5.0, 9: 11.0, 10: None, 14: 0.0, 15: None, 17: None}
    df = spark.createDataFrame([("e", base + dt.timedelta(hours=i), y) for i, y in known.items()], "entity string, ts timestamp, y double")
    first = tsx.hourly_grid(tsx.interpolate_gaps(df)).orderBy("ts").collect()
    last = tsx.interpolate_gaps(tsx.hourly_grid(df)).orderBy("ts").collect()
    assert [(r.ts, r.y) for r in first] == [(r.ts, r.y) for r in last]
    assert [r.y for r in first][:10] == [1.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None, None, 11.0] and len(first) == 18


def test_holdout_is_told_without_sorting_the_grid(spark):
    base = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("e", base, 1.0), ("e", base + dt.timedelta(hours=99), 4.0), ("f", base, 1.0)], "entity string, ts timestamp, y double")
    grid = tsx.hourly_grid(df, ends=True)
    flagged = tsx.train_flag_by_fraction(grid, 0.85, ends=True)
    assert "Sort" not in operators_above(flagged, "Generate") and "Window" not in operators_above(flagged, "Generate")
    told = lambda rows: sorted((r.entity, r.ts, r.is_train) for r in rows.collect())
    assert told(flagged) == told(tsx.train_flag_by_fraction(grid, 0.85)) and flagged.where("is_train").count() == 85


def test_hourly_grid_fills_forward(spark):
    base = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("e", base, 1.0), ("e", base + dt.timedelta(hours=3), 4.0)],
                               "entity string, ts timestamp, y double")
    rows = tsx.hourly_grid(df, fill=True).orderBy("ts").collect()
    assert [r.y for r in rows] == [1.0, 1.0, 1.0, 4.0] and [r.filled for r in rows] == [False, True, True, False]


def test_metrics_examples(spark):
    df = spark.createDataFrame([(100.0, 110.0, 99.0, 101.0), (200.0, 180.0, 199.0, 201.0)],
                               "actual double, yhat double, yhat_lower double, yhat_upper double")
    m = ev.forecast_metrics(df, []).first()
    assert m.mape == pytest.approx(0.10) and m.pi_coverage == 1.0
    zeros = spark.createDataFrame([(0.0, 1.0, None, None)], "actual double, yhat double, yhat_lower double, "
                                                             "yhat_upper double")
    z = ev.forecast_metrics(zeros, []).first()
    assert z.mape is None and z.pi_coverage is None


def test_drift_is_strict(spark):
    df = spark.createDataFrame([("a", 0.15), ("b", None)], "model_name string, mape double")
    rows = {r.model_name: r for r in ev.drift_check(df).collect()}
    assert not rows["a"].drifted and not rows["b"].drifted and not rows["a"].retrain_all


def _registry(spark, rows):
    return spark.createDataFrame(
        rows, "model_id long, model_name string, version string, trained_at timestamp, "
              "metrics struct<rmse: double, mape: double, pi_coverage: double>, artifact_path string, is_active boolean")


def test_promotion_rules(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    reg = _registry(spark, [
        (1, "tie", "v1", t1, (1.0, 0.2, 0.9), "p", True), (2, "tie", "v2", t2, (1.0, 0.2, 0.9), "p", False),
        (3, "better", "v1", t1, (1.0, 0.2, 0.9), "p", True), (4, "better", "v2", t2, (1.0, 0.1, 0.9), "p", False),
        (5, "none", "v2", t2, (1.0, None, 0.9), "p", False),
        (6, "nullcand", "v1", t1, (1.0, 0.3, 0.9), "p", True), (7, "nullcand", "v2", t2, (1.0, None, 0.9), "p", False),
    ])
    got = {r.model_name: r for r in ev.promote(reg).collect()}
    assert not got["tie"].promoted and got["tie"].active_version == "v1"
    assert got["better"].promoted and got["better"].active_version == "v2"
    assert got["none"].promoted and got["none"].champion_version is None
    assert not got["nullcand"].promoted
    applied = ev.apply_promotion(reg, ev.promote(reg))
    assert applied.groupBy("model_name").agg(F.count_if("is_active").alias("n")).where("n != 1").count() == 0


def _extract(spark, rows):
    return spark.createDataFrame(
        rows, "hospital_id string, name string, region string, bed_capacity int, trauma_level int, received_at timestamp")


def test_scd2_versions_and_rerun(spark):
    d1, d2, d3 = dt.datetime(2025, 1, 1, 3), dt.datetime(2025, 1, 8, 3), dt.datetime(2025, 1, 15, 3)
    rows = [
        ("H1", "A", "north", 100, None, d1), ("H1", "A", "north", 100, None, d1),  # exact repeat
        ("H2", "B", "south", 50, 2, d1),
        ("H1", "A", "north", 120, None, d2),  # changed
        ("H3", "C", "east", 10, 1, d2),  # new; H2 absent
        ("H1", "A", "north", 120, None, d3), ("H2", "B", "south", 50, 2, d3),  # unchanged
        ("H4", None, "west", 10, 1, d3),  # ignored: no name
    ]
    dim = dims.hospital_scd2(_extract(spark, rows))
    by = {(r.hospital_id, r.valid_from): r for r in dim.collect()}
    assert len(by) == 4
    assert by[("H1", d1)].valid_to == d2 and not by[("H1", d1)].is_current
    assert by[("H1", d2)].is_current and by[("H2", d1)].is_current
    assert dims.scd2_violations(dim, "hospital_id", "hospital").count() == 0
    again = dims.hospital_scd2(_extract(spark, rows + rows[:3]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_encryption_round_trip_and_randomised(spark):
    key = b"0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([("123", 1980), ("123", None)], "zip3 string, birth_year int")
    enc = privacy.encrypt_columns(df, ["zip3", "birth_year"], key)
    rows = enc.collect()
    assert rows[0].zip3_enc != rows[1].zip3_enc and rows[1].birth_year_enc is None
    back = privacy.decrypt_columns(enc, ["zip3", "birth_year"], key).collect()
    assert back[0].zip3 == "123" and back[0].birth_year == "1980" and back[1].birth_year is None
    with pytest.raises(Exception):
        privacy.decrypt_columns(enc, ["zip3"], b"x" * 32).collect()


def test_scope_rows_roles(spark):
    fact = spark.createDataFrame([("a", dt.datetime(2025, 2, 1), None), ("b", dt.datetime(2025, 2, 1), "H1")],
                                 "source_record_id string, dispatch_ts timestamp, hospital_id string")
    dim = spark.createDataFrame([("H1", "north", dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31))],
                                "hospital_id string, region string, valid_from timestamp, valid_to timestamp")

    def ids(df):
        return sorted(r.source_record_id for r in df.collect())

    assert ids(privacy.scope_rows(fact, dim, "dispatch_ts", "analyst", "north")) == ["a", "b"]
    assert ids(privacy.scope_rows(fact, dim, "dispatch_ts", "analyst", None)) == ["a"]
    assert ids(privacy.scope_rows(fact, dim, "dispatch_ts", "viewer", "north")) == []
    assert ids(privacy.scope_rows(fact, dim, "dispatch_ts", "admin", None)) == ["a", "b"]


def test_type1_upsert_keeps_keys_and_absent_rows(spark):
    dim = spark.createDataFrame([(11, "J44", "old", "X"), (12, "I21", "heart", "IX")],
                                "diagnosis_key long, icd10_code string, description string, chapter string")
    batch = spark.createDataFrame([("J44", "new", "X"), ("K35", "appendix", "XI")],
                                  "icd10_code string, description string, chapter string")
    out = {r.icd10_code: r for r in dims.scd1_upsert(dim, batch, "icd10_code", "diagnosis_key").collect()}
    assert out["J44"].diagnosis_key == 11 and out["J44"].description == "new"
    assert out["I21"].description == "heart" and out["K35"].diagnosis_key is not None


def test_insert_only_never_updates(spark):
    dim = spark.createDataFrame([("p1", "F")], "patient_pseudo_id string, sex string")
    batch = spark.createDataFrame([("p1", "M"), ("p2", "O"), ("p2", "O")], "patient_pseudo_id string, sex string")
    out = dims.insert_new(dim, batch.dropDuplicates(["patient_pseudo_id"]), "patient_pseudo_id")
    assert sorted(map(tuple, out.collect())) == [("p1", "F"), ("p2", "O")]


def test_privacy_queries_require_keys(spark, sf001, monkeypatch):
    from demandcast.plans import registers

    monkeypatch.delenv(registers.PSEUDONYM_KEY_ENV, raising=False)
    monkeypatch.delenv(registers.PATIENT_KEY_ENV, raising=False)
    with pytest.raises(ValueError):
        registers.pseudonymise_mrn(spark, sf001)
    with pytest.raises(ValueError):
        registers.patient_dimension(spark, sf001)
    out = registers.pseudonymise_mrn(spark, sf001, key="test-key")
    assert "mrn" not in out.columns
    assert out.where(F.col("mrn_pseudo").isNotNull() & ~F.col("mrn_pseudo").rlike("^[0-9a-f]{64}$")).count() == 0
