"""Hashes: change-detection row hashes, surrogate keys and keyed pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def row_hash(*cols: str | Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``sep``; NULL hashes as ''.

    ``('A', 'north', 100, NULL)`` gives ``fa81f84a9d127210a0d900db17434277``.
    """
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def surrogate_key(*cols: str | Column) -> Column:
    """A stable, non-negative 63-bit key derived from natural key columns.

    Deterministic across runs and partitionings (unlike
    ``monotonically_increasing_id``), so a rerun assigns the same key.
    """
    return F.xxhash64(*[_c(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def hmac_sha256_hex(message: str | Column, key: str) -> Column:
    """RFC 2104 HMAC-SHA256 of UTF-8 text under a UTF-8 key, as 64 lower-case hex digits.

    Built from native ``sha2``/``unhex`` so it runs in whole-stage codegen with no
    Python worker.  The key becomes a plan literal: keep it out of logs by
    setting ``spark.sql.redaction.string.regex`` on shared clusters.
    """
    if not key:
        raise ValueError("a pseudonymisation key is required")
    block = 64
    kb = key.encode("utf-8")
    if len(kb) > block:
        import hashlib

        kb = hashlib.sha256(kb).digest()
    kb = kb.ljust(block, b"\x00")
    ipad = bytes(b ^ 0x36 for b in kb)
    opad = bytes(b ^ 0x5C for b in kb)
    msg = _c(message).cast("string").cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)
