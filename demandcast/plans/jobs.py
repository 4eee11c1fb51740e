"""Scheduled jobs that write: hourly ingest, daily dimension and mart builds,
incremental refresh, dead-letter replay, serving copies and feed exports.

Each registered job takes ``(spark, base)``, writes into a fresh folder below
the session's shared folder (``spark.checkpoint.dir``) and returns the rows it
reports, read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast import config
from demandcast.functions.time import hour_floor, ts_lit
from demandcast.operators import dimensions as dims
from demandcast.operators import loading, marts, quality
from demandcast.plans import ingest
from demandcast.plans.registers import patient_key
from demandcast.plans.warehouse import Warehouse, with_stored_facts
from demandcast.session import new_run_dir
from demandcast.sources import storage
from demandcast.sources.feeds import read_feed, schema_of

UTC = dt.timezone.utc


# --- hourly ingest ---------------------------------------------------------------------


def hourly_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Gate, load and report every landed batch of ``base`` into a new warehouse folder."""
    return ingest.hourly_ingest_into(spark, base, new_run_dir(spark, "warehouse"))


# --- daily dimension refresh -----------------------------------------------------------


def refresh_dimensions(spark: SparkSession, base: str, warehouse: str, as_of: dt.datetime,
                       key: bytes | str) -> DataFrame:
    """Rebuild the four dimensions from registers received up to ``as_of``; append audit rows."""
    cut = ts_lit(as_of)
    diag = read_feed(spark, base, "diagnoses").where(F.col("updated_at") <= cut)
    pats = read_feed(spark, base, "patients").where(F.col("received_at") <= cut)
    hosp = read_feed(spark, base, "hospitals").where(F.col("received_at") <= cut)
    staff = read_feed(spark, base, "staff").where(F.col("received_at") <= cut)
    out = {
        "dim_diagnosis": dims.diagnosis_dimension(diag),
        "dim_patient": dims.patient_dimension(pats, key),
        "dim_hospital": dims.hospital_scd2(hosp),
        "dim_staff": dims.staff_scd2(staff),
    }

    def path(name: str) -> str:
        return os.path.join(warehouse, name)

    # The patient dimension is insert-only: rows already stored keep their ciphertext.
    stored_pat = storage.read_table(spark, path("dim_patient"))
    if stored_pat is not None:
        out["dim_patient"] = stored_pat.unionByName(
            out["dim_patient"].join(stored_pat.select("patient_pseudo_id"), "patient_pseudo_id", "left_anti")
        )
    for name, df in out.items():
        storage.overwrite_table(spark, df, path(name))
    stored = {n: spark.read.parquet(path(n)) for n in out}
    staff_img = ["staff_id", "role", "seniority", "fte", "department_id", "row_hash", "valid_from", "valid_to",
                 "is_current"]
    audit = dims.scd2_audit(stored["dim_staff"], "staff_id", "dim_staff", staff_img).unionByName(
        dims.insert_audit(stored["dim_patient"], "patient_pseudo_id", "dim_patient",
                          ["patient_pseudo_id", "sex", "age_band", "first_seen"], "first_seen")
    )
    audit_path = path("audit_log")
    old = storage.read_table(spark, audit_path)
    if old is not None:
        audit = audit.join(old.select("occurred_at", "table_name", "operation", "row_pk"),
                           ["occurred_at", "table_name", "operation", "row_pk"], "left_anti")
    storage.append_table(audit, audit_path)
    reports = [
        stored[n].agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_if(F.col("is_current")) if "is_current" in stored[n].columns else F.count(F.lit(1))).alias(
                "current_rows"),
        ).select(F.lit(n).alias("dimension"), "rows", "current_rows")
        for n in out
    ]
    rep = reports[0]
    for r in reports[1:]:
        rep = rep.unionByName(r)
    return rep


def daily_dimension_refresh(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                            key: bytes | str | None = None) -> DataFrame:
    """The daily dimension job into a new warehouse folder; one report row per dimension."""
    return refresh_dimensions(spark, base, new_run_dir(spark, "warehouse"), as_of, patient_key(key))


# --- daily mart build ------------------------------------------------------------------

SERVING = {
    "serving_occupancy": ("occupancy_hourly", ["snapshot_ts", "hospital_id", "department_id", "occupancy_rate",
                                               "patients_per_staff", "is_capacity_alert"]),
    "serving_er_wait": ("er_wait_rolling", ["hour_bucket", "hospital_id", "visit_count", "avg_wait_minutes",
                                            "p90_wait_minutes", "wait_7d_rolling_avg"]),
    "serving_ambulance": ("ambulance_by_zone_hour", ["hour_bucket", "zone", "dispatch_count",
                                                     "avg_response_minutes", "p90_response_minutes"]),
}


def write_serving(spark: SparkSession, warehouse: str) -> None:
    """Overwrite the three narrow serving copies from the stored marts."""
    for name, (mart, cols) in SERVING.items():
        src = spark.read.parquet(os.path.join(warehouse, "marts", mart)).select(*cols)
        storage.overwrite_table(spark, src, os.path.join(warehouse, name))


def build_marts(wh: Warehouse, warehouse: str) -> DataFrame:
    """Staging, the marts, the assertions and (only if all pass) the serving copies."""
    spark = wh.spark
    built = {
        "staged_admissions": wh.staged_admissions,
        "occupancy_hourly": wh.occupancy_hourly,
        "er_wait_rolling": wh.er_wait_rolling,
        "ambulance_by_zone_hour": wh.ambulance_by_zone_hour,
        "admissions_by_diagnosis_month": wh.admissions_by_diagnosis_month,
        "forecast_vs_actual": wh.forecast_vs_actual,
    }

    def mpath(name: str) -> str:
        return os.path.join(warehouse, "marts", name)

    for name, df in built.items():
        storage.overwrite_table(spark, df, mpath(name))
    m = {n: spark.read.parquet(mpath(n)) for n in built}
    report = quality.mart_checks(m["staged_admissions"], wh.fact("er_visits"), wh.snapshots, m["occupancy_hourly"],
                                 m["er_wait_rolling"], m["ambulance_by_zone_hour"])
    rpath = os.path.join(warehouse, "mart_check_report")
    storage.overwrite_table(spark, report, rpath)
    stored = spark.read.parquet(rpath)
    if stored.where(~F.col("passed")).limit(1).count() == 0:
        write_serving(spark, warehouse)
    return stored


def daily_mart_build(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The daily mart job into a new warehouse folder; returns the assertion report."""
    wh = with_stored_facts(Warehouse(spark, base, as_of), new_run_dir(spark, "facts"))
    return build_marts(wh, new_run_dir(spark, "warehouse"))


def serving_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the marts' serving copies whole; returns the occupancy copy."""
    root = new_run_dir(spark, "warehouse")
    wh = Warehouse(spark, base)
    for name, df in (("occupancy_hourly", wh.occupancy_hourly), ("er_wait_rolling", wh.er_wait_rolling),
                     ("ambulance_by_zone_hour", wh.ambulance_by_zone_hour)):
        storage.overwrite_table(spark, df, os.path.join(root, "marts", name))
    write_serving(spark, root)
    return spark.read.parquet(os.path.join(root, "serving_occupancy"))


# --- incremental mart refresh ----------------------------------------------------------


def refresh_er_wait(old_mart: DataFrame, facts: DataFrame, changed_from: dt.datetime | None,
                    latest: dt.datetime, lookback: str = "8 DAYS", rows: int = 168) -> DataFrame:
    """Recompute the ER wait mart from ``cutoff`` on, with earlier mart rows as rolling context.

    ``cutoff`` is the earlier of the first changed hour and ``latest - lookback``
    (boundary included).  The up to ``rows - 1`` mart rows before the cutoff
    per hospital carry the rolling window across it, so the result equals a
    full rebuild.
    """
    cut = hour_floor(ts_lit(latest) - F.expr(f"INTERVAL {lookback}"))
    if changed_from is not None:
        cut = F.least(cut, hour_floor(ts_lit(changed_from)))
    recent = marts.er_wait_hourly(facts.where(hour_floor("arrival_ts") >= cut))
    before = old_mart.where(F.col("hour_bucket") < cut)
    w = Window.partitionBy("hospital_id").orderBy(F.desc("hour_bucket"))
    context = before.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") < rows).select(
        "hour_bucket", "hospital_id", "visit_count", "avg_wait_minutes", "p90_wait_minutes"
    )
    rolled = marts.rolling_rows_avg(context.unionByName(recent), "avg_wait_minutes", ["hospital_id"],
                                    "hour_bucket", rows, "wait_7d_rolling_avg")
    return before.unionByName(rolled.where(F.col("hour_bucket") >= cut))


def refresh_by_hour(old_mart: DataFrame, rebuilt_tail: DataFrame, hour_col: str, cut: F.Column) -> DataFrame:
    """Keep mart rows before ``cut`` and take the recomputed rows from ``cut`` on."""
    return old_mart.where(F.col(hour_col) < cut).unionByName(rebuilt_tail.where(F.col(hour_col) >= cut))


def incremental_mart_refresh(spark: SparkSession, base: str,
                             split_at: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC)) -> DataFrame:
    """Build the hourly marts from batches landed before ``split_at``, load the rest, refresh incrementally.

    Returns the refreshed ER wait mart as stored.  Marts are stored by month, and months without a
    changed row keep their files.
    """
    root = new_run_dir(spark, "warehouse")
    job = ingest.IngestJob(spark, root, ingest.lookups_of(spark, base), gate=False)
    raw = {f: read_feed(spark, base, f) for f in ingest.FEEDS}
    first_landed = {f: r.groupBy("batch_id").agg(F.min("landed_at").alias("_b")) for f, r in raw.items()}
    early = {f: r.join(first_landed[f].where(F.col("_b") < ts_lit(split_at)), "batch_id", "left_semi")
             for f, r in raw.items()}
    late = {f: r.join(first_landed[f].where(F.col("_b") >= ts_lit(split_at)), "batch_id", "left_semi")
            for f, r in raw.items()}
    job.run(early)
    wh = Warehouse(spark, base)
    hosp = wh.hospital_dim

    def fact(feed: str) -> DataFrame:
        stored = storage.read_table(spark, job.fact_path(feed))
        if stored is None:
            empty = raw[feed].limit(0).withColumn("hospital_known", F.lit(True))
            return loading.FACT_PROJECTIONS[feed](empty)
        return stored.drop(storage.MONTH)

    times = {"er_wait_rolling": "hour_bucket", "ambulance_by_zone_hour": "hour_bucket", "occupancy_hourly": "snapshot_ts"}
    schemas: dict[str, T.StructType] = {}

    def put(name: str, df: DataFrame) -> None:
        schemas[name] = df.schema
        storage.replace_changed_months(spark, df, os.path.join(root, "marts", name), times[name])

    def mart(name: str) -> DataFrame:
        return storage.read_months(spark, os.path.join(root, "marts", name), schemas[name])

    put("er_wait_rolling", marts.er_wait_rolling(fact("er_visits")))
    put("ambulance_by_zone_hour", marts.ambulance_by_zone_hour(fact("dispatch")))

    def snaps() -> DataFrame:
        stored = storage.read_table(spark, job.fact_path("utilization"))
        if stored is None:
            return loading.latest_snapshots(raw["utilization"].limit(0)).drop("landed_at")
        return stored.drop(storage.MONTH, "landed_at")

    put("occupancy_hourly", marts.occupancy_hourly(snaps(), hosp))

    report = job.run(late)
    new_batches = report.where(F.col("status") == "loaded").select("source_table", "batch_id")

    def changed_from(feed: str, ts: str) -> dt.datetime | None:
        ids = new_batches.where(F.col("source_table") == feed).select("batch_id")
        src = fact(feed) if feed != "utilization" else snaps()
        v = src.join(ids, "batch_id", "left_semi").agg(F.min(ts)).first()[0]
        return None if v is None else v.replace(tzinfo=UTC)

    def latest_of(df: DataFrame, ts: str) -> dt.datetime:
        v = df.agg(F.max(ts)).first()[0]
        return (v or dt.datetime(2024, 1, 1)).replace(tzinfo=UTC)

    er_all = fact("er_visits")
    er = refresh_er_wait(mart("er_wait_rolling"), er_all,
                         changed_from("er_visits", "arrival_ts"), latest_of(er_all, "arrival_ts"))
    put("er_wait_rolling", er)

    d_all = fact("dispatch")
    d_cut = _cut(changed_from("dispatch", "dispatch_ts"), latest_of(d_all, "dispatch_ts"))
    amb = refresh_by_hour(mart("ambulance_by_zone_hour"),
                          marts.ambulance_by_zone_hour(d_all.where(hour_floor("dispatch_ts") >= d_cut)),
                          "hour_bucket", d_cut)
    put("ambulance_by_zone_hour", amb)

    s_all = snaps()
    s_cut = _cut(changed_from("utilization", "snapshot_ts"), latest_of(s_all, "snapshot_ts"))
    occ = refresh_by_hour(mart("occupancy_hourly"),
                          marts.occupancy_hourly(s_all.where(hour_floor("snapshot_ts") >= s_cut), hosp),
                          "snapshot_ts", s_cut)
    put("occupancy_hourly", occ)
    return mart("er_wait_rolling")


def _cut(changed: dt.datetime | None, latest: dt.datetime, lookback: str = "48 HOURS") -> F.Column:
    cut = hour_floor(ts_lit(latest) - F.expr(f"INTERVAL {lookback}"))
    return cut if changed is None else F.least(cut, hour_floor(ts_lit(changed)))


# --- dead letters ----------------------------------------------------------------------

PAYLOAD_TS_FORMATS = ["yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"]


def _payload_schema(feed: str) -> T.StructType:
    """The feed's columns with timestamps read as text (parsed afterwards)."""
    fields = []
    for f in schema_of(feed).fields:
        typ = T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType
        fields.append(T.StructField(f.name, typ))
    return T.StructType(fields)


def _parse_ts(col: F.Column) -> F.Column:
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in PAYLOAD_TS_FORMATS])


def expand_payloads(letters: DataFrame, feed: str, keep: tuple[str, ...] = ("dlq_id",), landed: bool = False) -> DataFrame:
    """Payload JSON expanded to the feed's columns beside ``keep``; missing or unconvertible fields are NULL.

    The landing instant is only wanted where the order of landing still matters.
    """
    schema = _payload_schema(feed)
    parsed = letters.withColumn("_p", F.from_json("payload", schema, {"mode": "PERMISSIVE"}))
    cols = []
    for f in schema_of(feed).fields:
        if f.name == "landed_at" and not landed:
            continue
        c = F.col(f"_p.{f.name}")
        cols.append((_parse_ts(c) if isinstance(f.dataType, T.TimestampType) else c).alias(f.name))
    return parsed.select(*keep, *cols)


def pending_letters(letters: DataFrame, feed: str, limit: int = 1000) -> DataFrame:
    """The ``limit`` pending letters of one feed with the smallest ids."""
    return letters.where((F.col("source_table") == feed) & (F.col("replay_status") == "pending")).orderBy(
        "dlq_id").limit(limit)


def pending_dead_letters(spark: SparkSession, base: str, source_table: str = "er_visits",
                         limit: int = 1000) -> DataFrame:
    """Pending dead letters of one feed expanded back into the feed's columns."""
    letters = read_feed(spark, base, "dead_letters")
    return expand_payloads(pending_letters(letters, source_table, limit), source_table)


FEED_TS = {"admissions": "admit_ts", "er_visits": "arrival_ts", "dispatch": "dispatch_ts",
           "utilization": "snapshot_ts"}


def replay_outcomes(lookups: loading.Lookups, letters: DataFrame, as_of: dt.datetime, limit: int = 1000,
                    include_late: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Retry pending letters once: (statuses, rows for each feed's fact).

    A letter succeeds when its expanded row passes its feed's reject rules.
    """
    statuses, new_rows = [], {}
    for feed, ts in FEED_TS.items():
        sel = pending_letters(letters, feed, limit)
        if not include_late:
            sel = sel.where(~F.col("error_reason").startswith("late_arrival"))
        rows = expand_payloads(sel, feed).withColumn(
            "batch_id", F.coalesce("batch_id", F.lit(config.ZERO_BATCH_ID))
        ).withColumn("landed_at", ts_lit(as_of))
        checked = loading.with_reject_reasons(rows, feed, lookups)
        ok = F.size("reasons") == 0
        statuses.append(checked.select(
            "dlq_id", F.lit(feed).alias("source_table"),
            F.when(ok, "succeeded").otherwise("failed_again").alias("replay_status"),
            ts_lit(as_of).alias("replayed_at"),
        ))
        good = checked.where(ok)
        if feed == "utilization":
            new_rows[feed] = loading.latest_snapshots(good).drop("landed_at")
        else:
            first = Window.partitionBy("source_record_id", ts).orderBy("dlq_id")
            new_rows[feed] = loading.FACT_PROJECTIONS[feed](good.withColumn("_n", F.row_number().over(first)).where("_n = 1"))
    out = statuses[0]
    for s in statuses[1:]:
        out = out.unionByName(s)
    return out, new_rows


def _add_replayed(feed: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """A fact with replayed rows: snapshots replace those of their hour, events only add identities it lacks."""
    if feed == "utilization":
        return old.join(new.select(*loading.SNAPSHOT_KEY), loading.SNAPSHOT_KEY, "left_anti").select(*new.columns).unionByName(new)
    identity = ["source_record_id", FEED_TS[feed]]
    return old.unionByName(new.join(old.select(*identity), identity, "left_anti").select(*old.columns))


def dead_letter_replay(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                       limit: int = 1000, include_late: bool = False, root: str | None = None) -> DataFrame:
    """Retry pending letters once against the facts and letters stored below ``root``; return statuses.

    Without a folder a new one is taken; tables it lacks are stored first, from the landed feeds.  Facts are
    written before letters, so after a stop the next run selects the same letters and adds no row twice.
    """
    wh, root = Warehouse(spark, base, as_of), root or new_run_dir(spark, "warehouse")
    path = os.path.join(root, "dead_letter_queue")
    letters = storage.read_table(spark, path, schema_of("dead_letters"))
    if letters is None:
        letters = wh.raw("dead_letters")
    statuses, new_rows = replay_outcomes(wh.lookups, letters, as_of, limit, include_late)
    statuses = storage.stored(statuses, new_run_dir(spark, "replayed"))
    for feed, rows in new_rows.items():
        fact = os.path.join(root, loading.FACT_TABLES[feed])
        if not storage.path_exists(spark, fact):
            storage.replace_changed_months(spark, wh.snapshots if feed == "utilization" else wh.fact(feed), fact, FEED_TS[feed])
        storage.rewrite_months(spark, storage.stored(rows, new_run_dir(spark, f"replayed-{feed}")), fact, FEED_TS[feed],
                               lambda old, new, feed=feed: _add_replayed(feed, old.drop(storage.MONTH), new.drop(storage.MONTH)).transform(
                                   storage.with_month, FEED_TS[feed]))
    st = statuses.select("dlq_id", F.col("replay_status").alias("_s"), F.col("replayed_at").alias("_r"))
    updated = letters.join(st, "dlq_id", "left").select(
        *[F.coalesce(F.col("_s"), F.col("replay_status")).alias(c) if c == "replay_status"
          else F.coalesce(F.col("_r"), F.col("replayed_at")).alias(c) if c == "replayed_at" else F.col(c)
          for c in letters.columns]
    )
    storage.overwrite_table(spark, updated, path)
    return statuses


# --- exports ---------------------------------------------------------------------------


def land_feed_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the four feeds as headered CSV and land the read-back rows; returns ER visits."""
    root = new_run_dir(spark, "landing")
    for feed in ("er_visits", "admissions", "dispatch", "utilization"):
        csv_path = os.path.join(root, "csv", feed)
        storage.write_csv(read_feed(spark, base, feed), csv_path)
        back = storage.read_csv(spark, csv_path, schema_of(feed))
        storage.append_table(back, os.path.join(root, "landing", f"{feed}.parquet"))
    return read_feed(spark, os.path.join(root, "landing"), "er_visits")


def warehouse_jdbc_export(spark: SparkSession, base: str, url: str | None = None, driver: str | None = None) -> DataFrame:
    """Write the ER visit fact through JDBC and read it back split on a numeric column.

    Without a URL an in-process, in-memory Derby database is used (no server).
    ``driver`` names the JDBC driver class where the URL alone does not tell it.
    """
    properties = {"driver": driver or "org.apache.derby.jdbc.EmbeddedDriver"} if driver or not url else {}
    url = url or f"jdbc:derby:memory:demandcast_{uuid.uuid4().hex[:8]};create=true"
    fact = Warehouse(spark, base).fact("er_visits").select(
        "source_record_id", "arrival_ts", "batch_id", "time_key", "hospital_id", "triage_level",
        F.col("wait_minutes").cast("double").alias("wait_minutes"),
    )
    storage.write_jdbc(fact, url, "ER_VISIT_FACT", properties=properties)
    bounds = fact.agg(F.min("time_key"), F.max("time_key")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    back = storage.read_jdbc(spark, url, "ER_VISIT_FACT", "TIME_KEY", lo, hi + 1, 8,
                             properties=properties)
    return back.select([F.col(c).alias(c.lower()) for c in back.columns])


def retract_batch_from(spark: SparkSession, warehouse: str, batch_id: str) -> list[str]:
    """Remove one landing batch from the stored ER visit fact, rewriting only its months."""
    path = os.path.join(warehouse, loading.FACT_TABLES["er_visits"])
    return storage.remove_rows_by_month(spark, path, "arrival_ts", F.col("batch_id") != F.lit(batch_id))
