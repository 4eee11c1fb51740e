"""Copies of the warehouse for its audiences, each with only what that audience may see."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import privacy
from demandcast.plans.registers import patient_key
from demandcast.plans.warehouse import Warehouse, with_stored_facts
from demandcast.session import new_run_dir
from demandcast.sources import storage

#: The areas of the warehouse that each role may read.
AREAS = {"admin": ["warehouse", "marts", "ops"], "analyst": ["warehouse", "marts"], "viewer": ["marts"]}
#: Columns that a role may not see in a table it may read.
HIDDEN = {("analyst", "patient_dimension"): ["zip3_enc", "birth_year_enc"]}
#: Facts of which a regional role sees only its region's rows, with their event time.
REGIONAL = {"admission_facts": "admit_ts", "er_visit_facts": "arrival_ts", "dispatch_facts": "dispatch_ts", "utilization_snapshots": "snapshot_ts"}
REGIONAL_ROLES = ["analyst"]


def areas_of(wh: Warehouse, key: bytes | str) -> dict[str, dict[str, DataFrame]]:
    """All tables that can be published, by area."""
    marts = ["occupancy_hourly", "er_wait_rolling", "ambulance_by_zone_hour", "admissions_by_diagnosis_month", "forecast_vs_actual"]
    return {
        "warehouse": {
            "hospital_scd2": wh.hospital_dim, "staff_scd2": wh.staff_dim, "patient_dimension": wh.patient_dim(key), "diagnosis_dimension": wh.diagnosis_dim,
            "admission_facts": wh.fact("admissions"), "er_visit_facts": wh.fact("er_visits"), "dispatch_facts": wh.fact("dispatch"),
            "utilization_snapshots": wh.snapshots,
        },
        "marts": {name: getattr(wh, name) for name in marts},
        "ops": {name: wh.raw(name) for name in ("predictions", "model_registry", "dead_letters")},
    }


def visible(table: DataFrame, name: str, role: str, hospitals: DataFrame, region: str | None) -> DataFrame:
    """The columns and rows of a table that a role may see."""
    if name in REGIONAL and role in REGIONAL_ROLES:
        table = privacy.scope_rows(table, hospitals, REGIONAL[name], role, region)
    return table.drop(*HIDDEN.get((role, name), []))


def publish(areas: dict[str, dict[str, DataFrame]], root: str, region: str | None) -> DataFrame:
    """Write ``<root>/<role>/<table>`` for every table a role may see; one report row per copy, counted from its files.

    The first role reads everything, so its copies are written first and the others are made from them.
    """
    hospitals = areas["warehouse"]["hospital_scd2"]
    spark, report, whole = hospitals.sparkSession, None, {}
    for role, granted in AREAS.items():
        for name, table in ((name, table) for area in granted for name, table in areas[area].items()):
            table = visible(whole.get(name, table), name, role, whole.get("hospital_scd2", hospitals), region)
            copy = storage.stored(table, os.path.join(root, role, name))
            whole.setdefault(name, copy)
            row = copy.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(role).alias("role"), F.lit(name).alias("table_name"), F.array(*map(F.lit, sorted(copy.columns))).alias("column_names"), "row_count")
            report = row if report is None else report.unionByName(row)
    return report


def scope_columns(spark: SparkSession, base: str, region: str | None = "north", key: bytes | str | None = None) -> DataFrame:
    """Publish the warehouse to its three roles in a new folder and report every copy."""
    wh = with_stored_facts(Warehouse(spark, base), new_run_dir(spark, "facts"))
    return publish(areas_of(wh, patient_key(key)), new_run_dir(spark, "published"), region)
