"""Privacy operators: keyed pseudonyms, column encryption, audience-scoped copies.

All are native expressions (``sha2``, ``aes_encrypt``) evaluated inside the
executors' generated code; no key is stored in any table.  Keys become plan
literals, so shared clusters should set ``spark.sql.redaction.string.regex``
to keep them out of plan logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.hashing import hmac_sha256_hex


def _key_bytes(key: bytes | str) -> bytes:
    kb = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(kb) != 32:
        raise ValueError("an AES key of 32 bytes is required")
    return kb


def encrypt_text(col: Column, key: bytes | str) -> Column:
    """AES-GCM encryption of text (random IV, authenticated); NULL stays NULL."""
    return F.aes_encrypt(col.cast("string").cast("binary"), F.lit(_key_bytes(key)), F.lit("GCM"))


def decrypt_text(col: Column, key: bytes | str) -> Column:
    """Inverse of :func:`encrypt_text`; a wrong key fails the authentication check."""
    return F.aes_decrypt(col, F.lit(_key_bytes(key)), F.lit("GCM")).cast("string")


def pseudonymise(df: DataFrame, col: str, key: str, out: str) -> DataFrame:
    """Replace ``col`` by its HMAC-SHA256 pseudonym in ``out`` and drop the clear value."""
    if not key:
        raise ValueError("a pseudonymisation key is required")
    return df.withColumn(out, hmac_sha256_hex(F.col(col), key)).drop(col)


def encrypt_columns(df: DataFrame, cols: list[str], key: bytes | str, suffix: str = "_enc") -> DataFrame:
    """Replace each of ``cols`` by ``<col>_enc``: AES-GCM of its text value."""
    out = df
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", encrypt_text(F.col(c), key)).drop(c)
    return out


def decrypt_columns(df: DataFrame, cols: list[str], key: bytes | str, suffix: str = "_enc") -> DataFrame:
    """Decrypt ``<col>_enc`` columns back to text ``col``."""
    out = df
    for c in cols:
        out = out.withColumn(c, decrypt_text(F.col(f"{c}{suffix}"), key)).drop(f"{c}{suffix}")
    return out


def scope_rows(fact: DataFrame, hospital_dim: DataFrame, ts: str, role: str,
               region: str | None) -> DataFrame:
    """Rows of a fact visible to an audience.

    admin: everything.  viewer: nothing.  analyst: rows with no hospital plus
    rows whose hospital version valid at ``ts`` has exactly ``region``; with
    no region only the former.  The region match is a semi join against the
    dimension's versions of that region (an as-of interval check on an
    equi-join), so the fact is never fanned out.
    """
    if role == "admin":
        return fact
    if role == "viewer":
        return fact.limit(0)
    if role != "analyst":
        raise ValueError(f"unknown role {role!r}")
    no_hospital = fact.where(F.col("hospital_id").isNull())
    if region is None:
        return no_hospital
    versions = hospital_dim.where(F.col("region") == F.lit(region)).select(
        F.col("hospital_id").alias("_h"), "valid_from", "valid_to"
    )
    in_region = fact.join(
        versions,
        (fact["hospital_id"] == versions["_h"])
        & (fact[ts] >= versions["valid_from"])
        & (fact[ts] < versions["valid_to"]),
        "left_semi",
    )
    return no_hospital.unionByName(in_region)
