"""Near duplicates by compressed MinHash registers, confirmed on full shingle sets.

1. Every text gets ``BANDS * ROWS`` registers.  A register is the smallest value that
   one hash function takes on the text's shingles, stored as its number of leading
   zeros and the ten bits after the first one.  Texts with the same set are one
   class from here on, represented by their smallest id.
2. Texts that agree in all registers of a band meet in a bucket, whose smallest and largest
   ids are its pivots.  Each text is first compared with the smallest of its pivots, which joins
   groups of near copies into components without listing their pairs, and then with those
   of its pivots that are still in another component.
3. Where a bucket still holds several components, its members outside the largest
   component are compared with all members of other components, each pair in the first
   bucket that it shares.  No other pair can change the result, so no link between
   components is lost.
4. Before two full sets are fetched, the Jaccard similarity is estimated from the last
   bits of 128 registers, corrected for the half that agree by accident.  A second test
   never errs: each shingle flips one of 1024 parity bits, so two sets differ in at least
   as many shingles as their parities differ in bits, which bounds their similarity.

A band misses two texts of similarity J with probability 1 - J^ROWS: at the limit of
0.75 all bands miss them once in about ten thousand such pairs, and far less above it.

Defined cases: a null or empty text has no shingles and is linked with nothing; rows with
a null id likewise; rows that repeat an id share its component; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import components
from demandcast.llm.shingles import mix, shingle_sets
from demandcast.llm.tables import attach, keep_decided, store, whole_text, with_ids

#: Registers in a band, and bands.
ROWS, BANDS = 6, 48
#: Bits kept after the leading one of a register.
MANTISSA = 10
#: Registers whose last bits serve the estimate.
SKETCH = 128
#: Parity bits of a set.
PARITIES = 1024
#: Similarity in percent from which two texts are linked.
PERCENT = 75
#: Agreeing sketch bits needed: what similarity 0.75 gives, less four standard deviations.
MIN_AGREEING = 97

_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
PLACES = _random.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(sets: list[np.ndarray], block: int = 32_768) -> np.ndarray:
    """Compressed registers of non-empty sets, one column per set."""
    out = np.empty((len(FLIPS), len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), block, side="right")) + first)
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts, now = np.concatenate(([0], np.cumsum(sizes[first:last])[:-1])), np.empty_like(values)
        for k in range(len(FLIPS)):
            np.bitwise_xor(values, FLIPS[k], out=now)
            np.multiply(now, FACTORS[k], out=now)
            out[k, first:last] = np.minimum.reduceat(now, starts)
        first = last
    # A float's exponent and first mantissa bits are the leading zeros and the bits after the first one.
    return (np.maximum(out, 1).astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA)) - np.uint32(127 << MANTISSA)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of the parity bits, in 64-bit words."""
    places = np.concatenate(sets) & np.uint64(PARITIES - 1)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    counts = np.bincount(owners * PARITIES + places.astype(np.int64), minlength=len(sets) * PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(len(sets), -1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = list(shingle_sets(t.as_py().encode() for t in part.column("text")))
            filled = [i for i, s in enumerate(sets) if len(s)]
            found = registers([sets[i] for i in filled]) if filled else np.empty((ROWS * BANDS, 0), np.uint32)
            bands = np.empty((len(filled), BANDS), np.uint64)
            for band in range(BANDS):
                rows = found[band * ROWS:(band + 1) * ROWS].astype(np.uint64)
                bands[:, band] = mix((rows * PLACES[:, None]).sum(axis=0, dtype=np.uint64) + np.uint64(band + 1))
            sketch = np.ascontiguousarray(np.packbits((found[:SKETCH] & 1).astype(np.uint8), axis=0).T).view(np.int64)
            parity = parities([sets[i] for i in filled]) if filled else None
            place = dict(zip(filled, range(len(filled))))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([bands[place[i]].view(np.int64) if i in place else None for i in range(len(sets))], pa.list_(pa.int64())),
                pa.array([int(sketch[place[i], 0]) if i in place else None for i in range(len(sets))], pa.int64()),
                pa.array([int(sketch[place[i], 1]) if i in place else None for i in range(len(sets))], pa.int64()),
                pa.array([parity[place[i]] if i in place else None for i in range(len(sets))], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "bands", "s1", "s2", "parity"])


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, s1, s2, parity`` of every document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_id binary, bands array<long>, s1 long, s2 long, parity array<long>")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, known_set = None, None
    for batch in batches:
        same = []
        for a, left, right in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
            if a != known:
                known, known_set = a, next(shingle_sets([left.as_py().encode()]))
            other = next(shingle_sets([right.as_py().encode()]))
            both = len(np.intersect1d(known_set, other, assume_unique=True))
            same.append(100 * both >= PERCENT * (len(known_set) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough.

    ``a`` is the side that many pairs share: its text is sent once to where those pairs are.
    """
    pairs = store(pairs, "pairs")
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    texts = store(with_ids(texts, wanted), "pair-texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _may_be_similar(a: str, b: str) -> Column:
    """Whether sizes, sketches and parities leave a similarity of 0.75 possible."""
    size = lambda x, y: F.col(f"{x}.n") * 100 >= F.col(f"{y}.n") * PERCENT
    apart = F.bit_count(F.col(f"{a}.s1").bitwiseXOR(F.col(f"{b}.s1"))) + F.bit_count(F.col(f"{a}.s2").bitwiseXOR(F.col(f"{b}.s2")))
    differ = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITIES // 64))
    # Sets of n and m shingles that differ in d have a similarity of (n + m - d) / (n + m + d).
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    return size(a, b) & size(b, a) & (apart <= SKETCH - MIN_AGREEING) & (100 * (total - differ) >= PERCENT * (total + differ))


def _part(rows: DataFrame, parts: DataFrame, column: str, name: str) -> DataFrame:
    """Add the component of the id in ``column``; an id without links is its own."""
    parts = parts.select(F.col("id").alias(column), F.col("component").alias("of"))
    return rows.join(parts, column, "left").withColumn(name, F.coalesce("of", column)).drop("of")


def links(points: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links that connect every component of ``points`` (``id, n, bands, s1, s2, parity``; one row per id)."""
    buckets = points.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("pivot"), F.max("id").alias("last")).where("members > 1")
    shared = store(buckets.join(shared.drop("members"), "bucket"), "buckets")
    sketch = lambda name, *more: F.struct("n", "s1", "s2", "parity", *more).alias(name)
    met = store(with_ids(points, shared.select(F.col("id")).distinct(), "id").select("id", "n", "s1", "s2", "parity"), "sketches")

    def with_pivots(stars: DataFrame) -> DataFrame:
        stars = stars.join(met.select(F.col("id").alias("b"), sketch("y")), "b").join(met.select(F.col("id").alias("a"), sketch("x")), "a")
        return store(confirmed(stars.where(_may_be_similar("x", "y")).select("a", "b"), texts), "star-links")

    # One pivot for each id joins most of every group; the other pivots are met only by ids still apart from them.
    first = shared.groupBy("id").agg(F.min("pivot").alias("a")).where("a != id").select("a", F.col("id").alias("b"))
    near = with_pivots(first)
    parts = components(near)
    others = shared.select("id", F.explode(F.array("pivot", "last")).alias("pivot")).where("id != pivot").distinct()
    apart = _part(_part(others, parts, "id", "part"), parts, "pivot", "pivot_part").where("part != pivot_part")
    near = near.unionByName(with_pivots(apart.select(F.col("pivot").alias("a"), F.col("id").alias("b"))))

    part = _part(met.select("id"), components(near), "id", "part")
    rows = store(shared.join(part, "id"), "bucket-parts")
    parts = rows.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("parts"), F.max_by("part", "size").alias("largest")).where("parts > 1").select("bucket", "largest")
    rows = store(rows.join(parts, "bucket").join(points.select("id", sketch("x", "bands")), "id"), "open-buckets")
    few = rows.where("part != largest and id != pivot").select("bucket", F.col("id").alias("a"), F.col("part").alias("part_a"), "x")
    every = rows.where("id != pivot").select("bucket", F.col("id").alias("b"), F.col("part").alias("part_b"), "largest", F.col("x").alias("y"))
    across = few.join(every, "bucket").where((F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("largest")) | (F.col("a") < F.col("b")))
                                             & _may_be_similar("x", "y") & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("bucket")))
    return near.unionByName(store(confirmed(across.select("a", "b"), texts), "cross-links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document."""
    found = store(signatures(docs), "signatures")
    sets = found.where("set_id is not null and doc_id is not null")
    same = store(sets.groupBy("set_id").agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("first")).where("rows > 1"), "equal-sets")
    points = attach(sets, same, "set_id", "rows").where("first is null or first = doc_id").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands", "s1", "s2", "parity")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).where("doc_id is not null")
    linked = links(points, texts).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    part = store(components(linked), "components")

    same = same.join(part.withColumnRenamed("id", "first"), "first", "left").select("set_id", "rows", F.coalesce("component", "first").alias("of_set"))
    few = part.count() <= 200_000
    result = attach(found.select("doc_id", "n_shingles", "set_id"), store(same, "set-components"), "set_id", "rows")
    part = part.withColumnRenamed("id", "doc_id")
    result = result.join(F.broadcast(part) if few else part, "doc_id", "left")
    component = F.coalesce("of_set", "component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """One document of each component, with all its columns."""
    return keep_decided(docs, lambda rows: near_duplicates(rows).select("doc_id", "kept"))
