"""The first build of a whole warehouse: dimensions, facts, marts, models and forecasts, each made from the stored ones before it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import config
from demandcast.operators import loading
from demandcast.plans import ingest, jobs, models
from demandcast.plans.registers import patient_key
from demandcast.plans.warehouse import EVENT_TS, OpenedWarehouse, Warehouse
from demandcast.session import new_run_dir
from demandcast.sources import storage

DIMENSIONS = ["dim_diagnosis", "dim_patient", "dim_hospital", "dim_staff"]
MARTS = ["occupancy_hourly", "er_wait_rolling", "ambulance_by_zone_hour", "admissions_by_diagnosis_month", "forecast_vs_actual"]
#: The facts as the report names them, with their feeds.
FACTS = {"admission_facts": "admissions", "er_visit_facts": "er_visits", "dispatch_facts": "dispatch", "utilization_snapshots": "utilization"}
#: Tables that start with the given rows, and their folders.
CONTINUED = {"dead_letters": "dead_letter_queue", "model_registry": "model_registry", "predictions": "predictions"}


def table_paths(root: str) -> dict[str, str]:
    """Where each table of a warehouse is stored."""
    facts = {name: loading.FACT_TABLES[feed] for name, feed in FACTS.items()}
    marts = {name: os.path.join("marts", name) for name in MARTS}
    return {name: os.path.join(root, folder) for name, folder in ({name: name for name in DIMENSIONS} | facts | marts | CONTINUED).items()}


def open_facts(given: Warehouse, root: str) -> OpenedWarehouse:
    """The warehouse over the dimensions, facts, snapshots and predictions stored below ``root``."""
    spark, path = given.spark, table_paths(root)
    tables = {loading.FACT_TABLES[feed]: storage.read_months(spark, path[name], given.fact(feed).schema) for name, feed in FACTS.items() if feed in EVENT_TS}
    tables["snapshots"] = storage.read_months(spark, path["utilization_snapshots"], given.snapshots.schema)
    tables["hospital_dim"], tables["diagnosis_dim"] = (spark.read.parquet(path[name]) for name in ("dim_hospital", "dim_diagnosis"))
    return OpenedWarehouse(spark, given.base, given.as_of, tables, {"predictions": spark.read.parquet(path["predictions"])})


def open_marts(facts: OpenedWarehouse, root: str) -> OpenedWarehouse:
    """The same warehouse with its marts read from where they are stored."""
    path = table_paths(root)
    return OpenedWarehouse(facts.spark, facts.base, facts.as_of, facts.tables | {name: facts.spark.read.parquet(path[name]) for name in MARTS})


def build_warehouse(spark: SparkSession, base: str, root: str, as_of: dt.datetime, key: bytes | str) -> None:
    """Build or complete the warehouse below ``root``.

    Every step commits its own tables and finds what an earlier run has committed, so a build that was
    stopped is completed by running it again, and a finished one is left as it is.  Failed mart checks
    are stored in ``mart_check_report``; they keep back the serving copies and nothing else.
    """
    given = Warehouse(spark, base, as_of)
    for name, folder in CONTINUED.items():
        if not storage.path_exists(spark, os.path.join(root, folder, "_SUCCESS")):
            storage.overwrite_table(spark, given.raw(name), os.path.join(root, folder))
    jobs.refresh_dimensions(spark, base, root, as_of, key)
    ingest.hourly_ingest_into(spark, base, root, as_of)
    facts = open_facts(given, root)
    jobs.build_marts(facts, root)
    built = open_marts(facts, root)
    models.retrain_into(built, root, as_of, promote_if_better=False)
    models.predict_into(built, root, as_of)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per table with its number of rows; a table that never had rows has no folder and counts 0."""
    report = None
    for name, path in table_paths(root).items():
        table = spark.read.parquet(path) if storage.path_exists(spark, path) else spark.range(0)
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        report = row if report is None else report.unionByName(row)
    return report


def warehouse_build(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF, key: bytes | str | None = None,
                    root: str | None = None) -> DataFrame:
    """Build the warehouse in the folder ``root`` (a new one by default) and count the rows of its sixteen tables."""
    root = root or new_run_dir(spark, "warehouse")
    build_warehouse(spark, base, root, as_of, patient_key(key))
    return row_counts(spark, root)
