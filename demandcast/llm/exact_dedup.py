"""Exact duplicates among texts, compared without their blanks, by merging sorted runs of digests.

Every input partition is one run of digests.  Merging goes in rounds like the
levels of a tournament: each round brings the runs of ``FAN_IN`` neighbours
together, sorts and merges them, and keeps per digest the number of rows and the
row that stays.  A text that fills a third of the corpus is thus at most one row
per run before anything is shuffled, and ``FAN_IN`` rows after it.

Two independent digests (SHA-256 and a 64-bit hash) must agree before rows merge.

Defined cases: null counts as the empty text, and all empty texts are equal;
rows with the same id and the same text are one group, all marked kept if theirs
is the id that stays (:func:`kept_documents` then keeps one of them); an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import attach, keep_decided, store, whole_text

#: Runs merged into one in each round.
FAN_IN = 16


def digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_chars, digest, check, run``: one row per document; ``run`` is its partition."""
    bare = F.regexp_replace(whole_text(text), "[\\x20\\x09-\\x0D]+", "")
    return docs.select("doc_id", F.length(whole_text(text)).alias("n_chars"), bare.alias("bare"), F.spark_partition_id().alias("run")).select(
        "doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare").alias("check"), "run")


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge all runs to one row per text: ``digest, check, group_size, keep_id``.

    The longest original text stays, and the smallest id among equally long ones.
    """
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").alias("id"))
    merged = runs.select("digest", "check", "run", F.lit(1).cast("long").alias("n"), best.alias("best"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        merged = merged.groupBy("digest", "check", "run").agg(F.sum("n").alias("n"), F.min("best").alias("best"))
        left = -(-left // fan_in)
        if left == 1:
            return merged.select("digest", "check", F.col("n").alias("group_size"), F.col("best.id").alias("keep_id"))


def groups(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The group of each row of ``runs`` (stored digests): ``doc_id, keep_id, group_size, kept, digest``.

    Only texts found more than once are joined back; all others are their own group.
    """
    repeated = store(merge_runs(runs, fan_in).where("group_size > 1").select(F.struct("digest", "check").alias("key"), "group_size", "keep_id"),
                     "repeated-texts")
    rows = attach(runs.select("doc_id", F.struct("digest", "check").alias("key")), repeated, "key", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("key.digest").alias("digest"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return keep_decided(docs, lambda rows: groups(store(digests(rows), "digests")).select("doc_id", "kept"))
