"""Dimension maintenance: Type 2 replay, Type 1 overwrite, insert-only, audit images.

Each function rebuilds a dimension from the register rows received so far.
Rebuilding from the (append-only) landed register is what makes the daily
job idempotent: rerunning on the same input gives the same table, and
surrogate keys are hashes of natural key and version start, so they never
change or get reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.hashing import row_hash, surrogate_key
from demandcast.functions.time import ts_lit


def _open_end() -> Column:
    return ts_lit(config.OPEN_END)


def latest_per_key_and_extract(
    rows: DataFrame, key: str, tracked: list[str], valid: Column, received: str = "received_at"
) -> DataFrame:
    """One row per (key, extract) among rows passing ``valid``.

    An extract is all rows received on one UTC date; it is applied at its
    instant ``t`` = the greatest ``received`` of the date.  Within an extract
    the kept row per key has the greatest ``received``, then the greatest
    tracked values in order.
    """
    with_day = rows.withColumn("_extract_day", F.to_date(received))
    instants = with_day.groupBy("_extract_day").agg(F.max(received).alias("_extract_at"))
    kept = with_day.where(valid).groupBy(key, "_extract_day").agg(
        F.max(F.struct(F.col(received).alias("_r"), *[F.col(c) for c in tracked])).alias("_k")
    )
    return kept.join(instants, "_extract_day").select(
        key, "_extract_day", "_extract_at", *[F.col(f"_k.{c}").alias(c) for c in tracked]
    )


def scd2_replay(
    register: DataFrame,
    key: str,
    tracked: list[str],
    valid: Column,
    hash_cols: list[Column] | None = None,
    surrogate: str = "surrogate_key",
) -> DataFrame:
    """Replay register extracts into a Type 2 dimension.

    Rows failing ``valid`` are ignored.  At each extract, a new key, or a
    current version whose ``row_hash`` differs, opens a version valid from
    the extract instant and closes the previous one at that instant; keys
    that are unchanged or absent from an extract are untouched.  The current
    version of a key always carries the hash of the last extract the key
    appeared in, so "changed" is a ``lag`` over the key's extracts.  Windows
    are per natural key over one row per extract, so a window partition grows
    with the number of extracts, never with data volume.
    """
    per_extract = latest_per_key_and_extract(register, key, tracked, valid)
    hashed = per_extract.withColumn("row_hash", row_hash(*(hash_cols or tracked)))
    by_key = Window.partitionBy(key).orderBy("_extract_at")
    opened = hashed.withColumn("_prev_hash", F.lag("row_hash").over(by_key)).where(
        F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("row_hash"))
    )
    versions = opened.withColumn("valid_from", F.col("_extract_at")).withColumn(
        "_next", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    )
    return versions.select(
        surrogate_key(F.col(key), F.col("valid_from")).alias(surrogate),
        key,
        *tracked,
        "row_hash",
        "valid_from",
        F.coalesce(F.col("_next"), _open_end()).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def hospital_scd2(hospitals: DataFrame) -> DataFrame:
    """Type 2 hospital dimension from the weekly register extracts."""
    tracked = config.HOSPITAL_TRACKED
    valid = (
        F.col("name").isNotNull()
        & F.col("region").isNotNull()
        & F.col("bed_capacity").isNotNull()
        & (F.col("bed_capacity") > 0)
        & F.coalesce(F.col("trauma_level").between(1, 5), F.lit(True))
        & F.col("hospital_id").isNotNull()
    )
    dim = scd2_replay(hospitals, "hospital_id", tracked, valid, surrogate="hospital_key")
    return dim.withColumn("trauma_level", F.col("trauma_level").cast("short"))


def staff_scd2(staff: DataFrame | None) -> DataFrame | None:
    """Type 2 staff dimension from the monthly extracts; no feed leaves it unchanged (None)."""
    if staff is None:
        return None
    valid = (
        F.col("role").isin(*config.STAFF_ROLES)
        & F.col("seniority").isin(*config.STAFF_SENIORITY)
        & F.col("fte").isNotNull()
        & (F.col("fte") > 0)
        & (F.col("fte") <= 1)
        & F.col("department_id").isNotNull()
        & F.col("staff_id").isNotNull()
    )
    tracked = config.STAFF_TRACKED
    # fte hashes as text with two decimals (0.75, 1.00).
    hash_cols = [F.col("role"), F.col("seniority"), F.col("fte").cast("decimal(3,2)").cast("string"),
                 F.col("department_id")]
    return scd2_replay(staff, "staff_id", tracked, valid, hash_cols=hash_cols, surrogate="staff_key")


def scd2_violations(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Natural keys breaking the Type 2 laws.

    Laws: at most one current version; no two half-open validity intervals
    overlap; a current version ends at the open end.  With versions sorted by
    ``valid_from``, a version overlaps the earlier ones that end after it starts;
    ``overlaps`` counts these pairs.  A key has as many versions as it had changes.
    """
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    before = F.collect_list("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    checked = dim.withColumn("_ends", before).withColumn("_overlaps", F.size(F.filter("_ends", lambda end: end > F.col("valid_from"))))
    per_key = checked.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.sum("_overlaps").cast("long").alias("overlaps"),
        F.count_if(F.col("is_current") & (F.col("valid_to") != _open_end())).alias("_bad_end"),
    )
    return per_key.where(
        (F.col("current_versions") > 1) | (F.col("overlaps") > 0) | (F.col("_bad_end") > 0)
    ).select(
        F.lit(dimension).alias("dimension"),
        F.col(key).cast("string").alias("natural_key"),
        "current_versions",
        "overlaps",
    )


def patient_dimension(patients: DataFrame, key: bytes | str) -> DataFrame:
    """Insert-only patient dimension: the first valid register row per pseudonym.

    Rows with a sex outside F, M, O (NULL allowed) or an unknown age band are
    ignored.  The kept row has the least ``received_at``, then least sex,
    age band, zip3, birth year (NULLs first).  ``zip3`` and ``birth_year`` are
    AES-GCM encrypted with the caller's key (random IV, so equal values
    differ); ``mrn`` is never read.
    """
    from demandcast.operators.privacy import encrypt_text

    valid = (F.col("sex").isNull() | F.col("sex").isin(*config.PATIENT_SEX)) & F.col("age_band").isin(
        *config.AGE_BANDS
    ) & F.col("patient_pseudo_id").isNotNull()
    first = (
        patients.where(valid)
        .groupBy("patient_pseudo_id")
        .agg(F.min(F.struct("received_at", "sex", "age_band", "zip3", "birth_year")).alias("_f"))
    )
    return first.select(
        surrogate_key("patient_pseudo_id").alias("patient_key"),
        "patient_pseudo_id",
        F.col("_f.sex").alias("sex"),
        F.col("_f.age_band").alias("age_band"),
        encrypt_text(F.col("_f.zip3"), key).alias("zip3_enc"),
        encrypt_text(F.col("_f.birth_year").cast("string"), key).alias("birth_year_enc"),
        F.col("_f.received_at").alias("first_seen"),
    )


def diagnosis_dimension(diagnoses: DataFrame) -> DataFrame:
    """Type 1 diagnosis dimension: latest description, chapter and chronic flag per exact code.

    Rows with a NULL chapter are ignored.  The kept row has the greatest
    ``updated_at``, then the greatest description, then chronic before not.
    """
    latest = (
        diagnoses.where(F.col("chapter").isNotNull() & F.col("icd10_code").isNotNull())
        .groupBy("icd10_code")
        .agg(F.max(F.struct("updated_at", "description", "is_chronic", "chapter")).alias("_l"))
    )
    return latest.select(
        surrogate_key("icd10_code").alias("diagnosis_key"),
        "icd10_code",
        F.col("_l.description").alias("description"),
        F.col("_l.chapter").alias("chapter"),
        F.col("_l.is_chronic").alias("is_chronic"),
    )


def scd1_upsert(dim: DataFrame, batch: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Overwrite attributes of present keys, insert new keys, keep absent rows.

    A full outer join on the natural key: surrogate keys of existing rows are
    kept, new keys get a hashed surrogate.
    """
    attrs = [c for c in batch.columns if c != key]
    d = dim.alias("d")
    b = batch.alias("b")
    joined = d.join(b, F.col(f"d.{key}") == F.col(f"b.{key}"), "full_outer")
    in_batch = F.col(f"b.{key}").isNotNull()
    return joined.select(
        F.coalesce(F.col(f"d.{surrogate}"), surrogate_key(F.col(f"b.{key}"))).alias(surrogate),
        F.coalesce(F.col(f"b.{key}"), F.col(f"d.{key}")).alias(key),
        *[F.when(in_batch, F.col(f"b.{a}")).otherwise(F.col(f"d.{a}")).alias(a) for a in attrs],
    )


def insert_new(dim: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert rows of unseen keys (anti join), never update existing ones."""
    return dim.unionByName(batch.join(dim.select(key), key, "left_anti"), allowMissingColumns=True)


def scd2_audit(dim: DataFrame, key: str, table_name: str, image_cols: list[str]) -> DataFrame:
    """Audit rows of a Type 2 replay: INSERT per opened version, UPDATE per closed one.

    The UPDATE's old image is the version while open; its new image the
    version closed at the instant its successor opened.
    """
    open_img = F.struct(
        *[F.col(c) for c in image_cols if c not in ("valid_to", "is_current")],
        _open_end().alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    opts = {"ignoreNullFields": "false"}
    inserts = dim.select(
        F.col("valid_from").alias("occurred_at"),
        F.lit(table_name).alias("table_name"),
        F.lit("INSERT").alias("operation"),
        F.col(key).cast("string").alias("row_pk"),
        F.lit(None).cast("string").alias("old_row"),
        F.to_json(open_img, opts).alias("new_row"),
    )
    closed_img = F.struct(
        *[F.col(c) for c in image_cols if c not in ("valid_to", "is_current")],
        F.col("valid_to"),
        F.lit(False).alias("is_current"),
    )
    updates = dim.where(~F.col("is_current")).select(
        F.col("valid_to").alias("occurred_at"),
        F.lit(table_name).alias("table_name"),
        F.lit("UPDATE").alias("operation"),
        F.col(key).cast("string").alias("row_pk"),
        F.to_json(open_img, opts).alias("old_row"),
        F.to_json(closed_img, opts).alias("new_row"),
    )
    return inserts.unionByName(updates)


def insert_audit(dim: DataFrame, key: str, table_name: str, image_cols: list[str], at: str) -> DataFrame:
    """One INSERT audit row per dimension row (insert-only dimensions)."""
    return dim.select(
        F.col(at).alias("occurred_at"),
        F.lit(table_name).alias("table_name"),
        F.lit("INSERT").alias("operation"),
        F.col(key).cast("string").alias("row_pk"),
        F.lit(None).cast("string").alias("old_row"),
        F.to_json(F.struct(*[F.col(c) for c in image_cols]), {"ignoreNullFields": "false"}).alias("new_row"),
    )
