"""Declared schemas of the landed feeds and readers for them.

Feeds are read with their declared schema, never inferred: at scale schema
inference reads every footer, and a declared schema keeps streaming and batch
reads identical.  Column selection and predicates placed after these readers
reach the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, str] = {
    "er_visits": (
        "source_record_id string, batch_id string, arrival_ts timestamp, hospital_id string, "
        "patient_pseudo_id string, triage_level int, wait_minutes double, landed_at timestamp"
    ),
    "admissions": (
        "source_record_id string, batch_id string, admit_ts timestamp, hospital_id string, "
        "department_id string, patient_pseudo_id string, icd10_code string, los_hours double, "
        "discharge_ts timestamp, landed_at timestamp"
    ),
    "dispatch": (
        "source_record_id string, batch_id string, dispatch_ts timestamp, zone string, "
        "priority int, response_minutes double, temp_c double, precip_mm double, "
        "hospital_id string, landed_at timestamp"
    ),
    "utilization": (
        "batch_id string, snapshot_ts timestamp, hospital_id string, department_id string, "
        "beds_total int, beds_occupied int, staff_on_shift int, landed_at timestamp"
    ),
    "hospitals": (
        "hospital_id string, name string, region string, bed_capacity int, trauma_level int, "
        "received_at timestamp"
    ),
    "staff": (
        "staff_id string, role string, seniority string, fte decimal(3,2), department_id string, "
        "received_at timestamp"
    ),
    "patients": (
        "patient_pseudo_id string, mrn string, sex string, age_band string, zip3 string, "
        "birth_year int, received_at timestamp"
    ),
    "diagnoses": (
        "icd10_code string, description string, chapter string, is_chronic boolean, "
        "updated_at timestamp"
    ),
    "weather_payloads": "fetched_at timestamp, payload string",
    "model_registry": (
        "model_id long, model_name string, version string, trained_at timestamp, "
        "metrics struct<rmse: double, mape: double, pi_coverage: double>, "
        "artifact_path string, is_active boolean"
    ),
    "predictions": (
        "prediction_id long, model_name string, target string, entity string, "
        "forecast_ts timestamp, predicted_at timestamp, yhat double, yhat_lower double, "
        "yhat_upper double"
    ),
    "dead_letters": (
        "dlq_id long, source_table string, batch_id string, payload string, error_reason string, "
        "failed_at timestamp, replayed_at timestamp, replay_status string"
    ),
}

def schema_of(name: str) -> T.StructType:
    """The declared schema of a feed as a ``StructType``."""
    return T.StructType.fromDDL(FEED_SCHEMAS[name])


def feed_path(base: str, name: str) -> str:
    """Where a feed lives below a landing folder: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema.

    Columns absent from the files read as NULL; the declared order is kept.
    Feed times are UTC instants, so the session is pinned to UTC (and AQE)
    before any hour, day or month is derived from them.
    """
    from demandcast.session import configure

    configure(spark)
    return spark.read.schema(schema_of(name)).parquet(feed_path(base, name))


def read_feeds(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    """Read several feeds at once, keyed by name."""
    return {n: read_feed(spark, base, n) for n in names}


def append_raw(df: DataFrame, landing: str, name: str) -> None:
    """Append rows of one feed to the landing zone (Parquet, declared column order)."""
    cols = [f.name for f in schema_of(name).fields]
    df.select(*cols).write.mode("append").parquet(feed_path(landing, name))


def conform_to(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto a feed's declared columns and types (missing ones NULL)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema_of(name).fields
        ]
    )
