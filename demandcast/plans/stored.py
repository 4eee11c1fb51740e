"""A stored warehouse: facts, late rows and marts below one folder, which later runs open, correct and query.

Tables are kept by month.  A catalogue lists the marts with their schemas, so a run that did not build
them can open them, empty ones included.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast import config
from demandcast.functions.time import ts_lit
from demandcast.operators import dashboards as dash
from demandcast.operators import loading, marts
from demandcast.operators.readmissions import readmission_flags as flags
from demandcast.plans import jobs
from demandcast.plans.loads import late_arrival_letters
from demandcast.plans.warehouse import EVENT_TS, Warehouse, with_stored_loads
from demandcast.session import new_run_dir
from demandcast.sources import storage
from demandcast.sources.landing_index import FEED_TIMES, recent_rows

UTC = dt.timezone.utc

#: The marts and the time they are stored by.
MART_TIMES = {"occupancy_hourly": "snapshot_ts", "er_wait_rolling": "hour_bucket", "ambulance_by_zone_hour": "hour_bucket",
              "admissions_by_diagnosis_month": "month", "forecast_vs_actual": "forecast_ts", "predictions": "forecast_ts"}


class StoredMarts:
    """The marts of a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return os.path.join(self.root, "marts", name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store a mart, rewriting only months that change, and list it in the catalogue."""
        storage.replace_changed_months(self.spark, df, self.path(name), MART_TIMES[name])
        entry = self.spark.createDataFrame([(name, df.schema.json())], "name string, schema string")
        storage.overwrite_table(self.spark, entry, os.path.join(self.root, "catalogue", name))
        return self.open(name)

    def open(self, name: str) -> DataFrame:
        """A mart stored by this or an earlier run."""
        schema = T.StructType.fromJson(json.loads(self.spark.read.parquet(os.path.join(self.root, "catalogue", name)).first().schema))
        return storage.read_months(self.spark, self.path(name), schema)


def store_marts(spark: SparkSession, base: str, root: str, as_of: dt.datetime) -> StoredMarts:
    """Build the five marts from the landed feeds and store them with the predictions below ``root``."""
    wh, stored = Warehouse(spark, base, as_of), StoredMarts(spark, root)
    built = {name: stored.write(name, getattr(wh, name)) for name in list(MART_TIMES)[:4]}
    predictions = stored.write("predictions", wh.raw("predictions"))
    actuals = marts.hourly_actuals(built["occupancy_hourly"], built["er_wait_rolling"], wh.fact("dispatch"))
    stored.write("forecast_vs_actual", marts.forecast_vs_actual(predictions, actuals, as_of))
    return stored


# --- dashboards ------------------------------------------------------------------------


def charts(stored: StoredMarts, as_of: dt.datetime) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every dashboard query and the alerts over stored marts, each with its key columns."""
    occ, er, amb, diag, fva, pred = (stored.open(n) for n in (
        "occupancy_hourly", "er_wait_rolling", "ambulance_by_zone_hour", "admissions_by_diagnosis_month", "forecast_vs_actual", "predictions"))
    return {
        "occupancy_by_department": (dash.occupancy_by_department(occ, as_of), ["department_id"]),
        "forecast_overlay": (dash.forecast_overlay(fva, as_of), ["forecast_ts"]),
        "staffing_heatmap": (dash.staffing_heatmap(occ, as_of), ["hour", "day_of_week"]),
        "capacity_panel": (dash.capacity_panel(occ, as_of), ["snapshot_ts", "hospital_id", "department_id"]),
        "er_arrivals": (dash.er_arrivals(er, as_of), []),
        "wait_vs_baseline": (dash.wait_vs_baseline(er, as_of), ["hour_bucket"]),
        "ambulance_activity": (dash.ambulance_activity(amb, as_of), ["hour_bucket", "zone"]),
        "predicted_surge": (dash.predicted_surge(pred, as_of), []),
        "demand_outlook": (dash.demand_outlook(pred, as_of), ["forecast_ts", "entity"]),
        "seasonal_occupancy": (dash.seasonal_occupancy(occ), ["month", "department_id"]),
        "efficiency_score": (dash.efficiency_score(occ, as_of), []),
        "admissions_by_chapter": (dash.admissions_by_chapter(diag), ["month", "chapter"]),
        "alert_rules": (dash.alert_rules(occ, er, amb, pred, fva, as_of), ["alert"]),
    }


def plotted(chart: str, found: DataFrame, keys: list[str]) -> DataFrame:
    """A query's result as ``chart, point, measure, value``: one row per result row and column that is no key."""
    def text(name: str) -> Column:
        kind = found.schema[name].dataType
        shown = F.date_format(name, "yyyy-MM-dd HH:mm:ss") if isinstance(kind, T.TimestampType) else F.col(name).cast("string")
        return F.coalesce(shown, F.lit(""))

    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in found.columns if c not in keys]
    return found.select(F.lit(chart).alias("chart"), F.concat_ws("|", *map(text, keys)).alias("point"), F.inline(F.array(*measures)))


def refresh_dashboards(stored: StoredMarts, as_of: dt.datetime) -> DataFrame:
    """All plotted values at one instant, from stored marts alone."""
    parts = [plotted(chart, *found) for chart, found in charts(stored, as_of).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, base: str, as_of: dt.datetime = dt.datetime(2025, 12, 31, tzinfo=UTC)) -> DataFrame:
    """Store the marts in a new warehouse folder and refresh the three dashboards and the alerts from them."""
    return refresh_dashboards(store_marts(spark, base, new_run_dir(spark, "warehouse"), as_of), as_of)


# --- late rows ---------------------------------------------------------------------------

#: The mart that each event feed corrects: its name, member column and count.
CORRECTED = {"er_visits": ("er_wait_rolling", "hour_bucket", "hospital_id", "visit_count"),
             "dispatch": ("ambulance_by_zone_hour", "hour_bucket", "zone", "dispatch_count"),
             "admissions": ("admissions_by_diagnosis_month", "month", "icd10_code", "admission_count")}


def store_loads(spark: SparkSession, base: str, root: str, as_of: dt.datetime) -> None:
    """Store the three event facts, the marts over them and the late rows that the loads set aside."""
    wh, stored = with_stored_loads(Warehouse(spark, base, as_of), new_run_dir(spark, "loads")), StoredMarts(spark, root)
    for feed, ts in EVENT_TS.items():
        storage.replace_changed_months(spark, wh.fact(feed), os.path.join(root, loading.FACT_TABLES[feed]), ts)
        stored.write(CORRECTED[feed][0], getattr(wh, CORRECTED[feed][0]))
    landed = [loading.batch_table(wh.raw(feed)).select(F.lit(feed).alias("source_table"), "batch_id", "batch_first_landed") for feed in EVENT_TS]
    letters = late_arrival_letters(wh).join(landed[0].unionByName(landed[1]).unionByName(landed[2]), ["source_table", "batch_id"])
    storage.overwrite_table(spark, letters, os.path.join(root, "late_arrivals"))


def _fact(spark: SparkSession, root: str, feed: str, months: list[str], like: DataFrame) -> DataFrame:
    """A stored fact's rows of some months."""
    table = storage.read_table(spark, os.path.join(root, loading.FACT_TABLES[feed]), storage.with_month(like, EVENT_TS[feed]).schema)
    return like if table is None else table.where(F.col(storage.MONTH).isin(months)).drop(storage.MONTH)


def _corrected_mart(feed: str, fact: DataFrame, old: DataFrame, months: list[str], diagnoses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The feed's mart with the given months counted anew; rolling means are carried on into later months."""
    if feed == "dispatch":
        return marts.ambulance_by_zone_hour(fact)
    if feed == "admissions":
        return marts.admissions_by_diagnosis_month(marts.stage_admissions(fact, as_of), diagnoses)
    hourly = marts.er_wait_hourly(fact)
    kept = old.where(~F.date_format("hour_bucket", "yyyy-MM").isin(months)).select(*hourly.columns)
    return marts.rolling_rows_avg(kept.unionByName(hourly), "avg_wait_minutes", ["hospital_id"], "hour_bucket", 168, "wait_7d_rolling_avg")


def backfill(spark: SparkSession, root: str, lookups: loading.Lookups, diagnoses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the pending late rows of a stored warehouse to its facts, correct its marts, and report every changed count.

    Facts are written first, then marts, and the late rows are marked last.  A run that was stopped is
    completed by the next one: it finds the rows still pending, adds none twice and counts their months anew.
    """
    path, stored = os.path.join(root, "late_arrivals"), StoredMarts(spark, root)
    letters, reports, marked = spark.read.parquet(path), [], []
    for feed, ts in EVENT_TS.items():
        mart, bucket, member, count = CORRECTED[feed]
        keep = ("payload", "batch_first_landed")
        pending = letters.where((F.col("source_table") == feed) & (F.col("replay_status") == "pending"))
        rows = jobs.expand_payloads(pending, feed, keep, landed=True)
        rows = storage.stored(loading.with_reject_reasons(rows, feed, lookups), new_run_dir(spark, f"late-{feed}"))
        marked.append(rows.select(F.lit(feed).alias("source_table"), "payload", F.when(F.size("reasons") == 0, "succeeded").otherwise("failed_again").alias("_status")).distinct())
        order = Window.partitionBy("source_record_id", ts).orderBy("batch_first_landed", "batch_id", "landed_at", member, "payload")
        first = rows.where(F.size("reasons") == 0).withColumn("_place", F.row_number().over(order)).where("_place = 1")
        new = storage.stored(loading.FACT_PROJECTIONS[feed](first), new_run_dir(spark, f"added-{feed}"))
        identity = ["source_record_id", ts]
        months = storage.rewrite_months(spark, new, os.path.join(root, loading.FACT_TABLES[feed]), ts,
                                        lambda old, added, identity=identity: old.unionByName(added.join(old.select(*identity), identity, "left_anti").select(*old.columns)))
        old = stored.open(mart)
        after = _corrected_mart(feed, _fact(spark, root, feed, months, new), old, months, diagnoses, as_of)
        after = storage.stored(after, new_run_dir(spark, f"corrected-{mart}"))
        counts = lambda df, name: df.where(F.date_format(bucket, "yyyy-MM").isin(months)).select(bucket, F.col(member).alias("member"), F.col(count).alias(name))
        was, now = counts(old, "count_before").withColumnRenamed(bucket, "_b").withColumnRenamed("member", "_m"), counts(after, "count_after")
        changed = now.join(was, (F.col(bucket) == F.col("_b")) & F.col("member").eqNullSafe(F.col("_m")), "left").select(
            F.lit(mart).alias("mart"), F.col(bucket).alias("bucket"), "member", F.coalesce("count_before", F.lit(0)).cast("long").alias("count_before"),
            F.col("count_after").cast("long").alias("count_after")).where("count_after != count_before")
        reports.append(storage.stored(changed, new_run_dir(spark, f"corrections-{mart}")))
        storage.replace_changed_months(spark, after, stored.path(mart), bucket)
    done = marked[0].unionByName(marked[1]).unionByName(marked[2])
    letters = letters.join(done, ["source_table", "payload"], "left").withColumn("replay_status", F.coalesce("_status", "replay_status")).drop("_status")
    storage.overwrite_table(spark, letters, path)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def late_backfill(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Load the feeds into a new warehouse folder, then backfill the late rows and report the corrected counts."""
    root, wh = new_run_dir(spark, "warehouse"), Warehouse(spark, base, as_of)
    store_loads(spark, base, root, as_of)
    return backfill(spark, root, wh.lookups, wh.diagnosis_dim, as_of)


# --- extracts and flags --------------------------------------------------------------------


def read_recent(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF, lookback_hours: int = 2, index: str | None = None) -> DataFrame:
    """The recent window of the four landed feeds; pass the same ``index`` folder each time to leave old files unread."""
    since, index, out = as_of - dt.timedelta(hours=lookback_hours), index or new_run_dir(spark, "landing-index"), None
    for feed, ts in FEED_TIMES.items():
        rows = recent_rows(spark, base, feed, since, os.path.join(index, feed))
        record = F.col("source_record_id") if "source_record_id" in rows.columns else F.lit(None).cast("string")
        part = rows.select(F.lit(feed).alias("source_table"), record.alias("source_record_id"), "batch_id", F.col(ts).alias("event_ts"), "hospital_id", "landed_at")
        out = part if out is None else out.unionByName(part)
    return out


def readmission_flags(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Whether each loaded admission followed another stay's discharge within ``days``."""
    return flags(Warehouse(spark, base).fact("admissions"), days)
