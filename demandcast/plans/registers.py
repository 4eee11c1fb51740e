"""Dimension queries: Type 2 registers, Type 1 and insert-only dimensions, as-of lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.hashing import hmac_sha256_hex
from demandcast.operators import dimensions as dims
from demandcast.operators import privacy
from demandcast.plans.warehouse import Warehouse

#: Environment variable holding the patient-column encryption key (32 bytes of text).
PATIENT_KEY_ENV = "DEMANDCAST_PATIENT_KEY"
#: Environment variable holding the record-number pseudonymisation key.
PSEUDONYM_KEY_ENV = "DEMANDCAST_PSEUDONYM_KEY"


def patient_key(explicit: bytes | str | None = None) -> bytes | str:
    """The caller's encryption key: the argument, else the environment; required."""
    key = explicit or os.environ.get(PATIENT_KEY_ENV)
    if not key:
        raise ValueError(f"an encryption key is required (argument or {PATIENT_KEY_ENV})")
    return key


def hospital_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 hospital dimension replayed from every register extract."""
    return Warehouse(spark, base).hospital_dim


def staff_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 staff dimension replayed from every monthly extract."""
    return Warehouse(spark, base).staff_dim


def diagnosis_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Type 1 diagnosis dimension: latest attributes per exact code."""
    return Warehouse(spark, base).diagnosis_dim


def patient_dimension(spark: SparkSession, base: str, key: bytes | str | None = None) -> DataFrame:
    """Insert-only patient dimension with encrypted quasi-identifiers."""
    return Warehouse(spark, base).patient_dim(patient_key(key))


def scd2_current_check(spark: SparkSession, base: str) -> DataFrame:
    """Natural keys of the Type 2 dimensions that break a Type 2 law (none when correct)."""
    wh = Warehouse(spark, base)
    h = dims.scd2_violations(wh.hospital_dim, "hospital_id", "hospital")
    s = dims.scd2_violations(wh.staff_dim, "staff_id", "staff")
    return h.unionByName(s)


def admissions_hospital_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each admission with the hospital version valid at its admission time.

    An equi-join on ``hospital_id`` with the interval as a join condition: the
    dimension has a handful of versions per hospital, so each admission meets
    only its own hospital's versions.
    """
    wh = Warehouse(spark, base)
    adm = wh.fact("admissions").select("source_record_id", "admit_ts", "hospital_id")
    ver = wh.hospital_dim.select(
        F.col("hospital_id").alias("_h"), "hospital_key", "region", "bed_capacity", "valid_from", "valid_to"
    )
    joined = adm.join(
        ver,
        (adm["hospital_id"] == ver["_h"]) & (adm["admit_ts"] >= ver["valid_from"]) & (adm["admit_ts"] < ver["valid_to"]),
        "left",
    )
    return joined.select("source_record_id", "admit_ts", "hospital_id", "hospital_key", "region", "bed_capacity")


def staff_audit_log(spark: SparkSession, base: str, key: bytes | str | None = None) -> DataFrame:
    """Audit rows for every change the dimension refresh makes to staff and patient rows."""
    wh = Warehouse(spark, base)
    staff_img = ["staff_id", "role", "seniority", "fte", "department_id", "row_hash", "valid_from", "valid_to",
                 "is_current"]
    staff = dims.scd2_audit(wh.staff_dim, "staff_id", "dim_staff", staff_img)
    patients = dims.insert_audit(
        wh.patient_dim(patient_key(key)), "patient_pseudo_id", "dim_patient",
        ["patient_pseudo_id", "sex", "age_band", "first_seen"], "first_seen",
    )
    return staff.unionByName(patients)


def pseudonymise_mrn(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """Patient register rows with the record number replaced by its keyed pseudonym."""
    key = key or os.environ.get(PSEUDONYM_KEY_ENV)
    if not key:
        raise ValueError(f"a pseudonymisation key is required (argument or {PSEUDONYM_KEY_ENV})")
    reg = Warehouse(spark, base).raw("patients")
    return reg.select(
        "patient_pseudo_id",
        hmac_sha256_hex(F.col("mrn"), key).alias("mrn_pseudo"),
        "sex",
        "age_band",
        "received_at",
    )


def encrypt_patient_columns(spark: SparkSession, base: str, key: bytes | str | None = None) -> DataFrame:
    """Patient register rows with zip3 and birth year encrypted under the caller's key."""
    reg = Warehouse(spark, base).raw("patients")
    out = privacy.encrypt_columns(
        reg.select("patient_pseudo_id", "sex", "age_band", "zip3", "birth_year", "received_at"),
        ["zip3", "birth_year"],
        patient_key(key),
    )
    return out.select("patient_pseudo_id", "sex", "age_band", "zip3_enc", "birth_year_enc", "received_at")


def scope_rows(spark: SparkSession, base: str, role: str = "analyst", region: str | None = "north") -> DataFrame:
    """Dispatch fact rows visible to one audience (role and region)."""
    wh = Warehouse(spark, base)
    fact = wh.fact("dispatch")
    visible = privacy.scope_rows(fact, wh.hospital_dim, "dispatch_ts", role, region)
    return visible.select("source_record_id", "dispatch_ts", "hospital_id", "zone")
