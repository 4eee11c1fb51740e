"""Drop the lines that many documents share, with an index of line hashes that grows batch by batch.

The index is a set of sorted runs in levels.  Each new batch of documents is
anti-joined (by merging) with the lines already known to be frequent, and what is
left is written as a run of level 0: one row per line with the number of documents
that have it.  Whenever a level holds ``FAN_IN`` runs they are merged into one run of the
next level, so a batch meets few runs however many came before it.

A line is compared without the blanks at its ends and with A-Z in lower case.

Defined cases: null and empty texts are one empty line, which always stays; repeated
rows count as documents of their own; rows with a null or repeated id keep their own
texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import BLANKS, attach, store, whole_text

#: Lines found in at least this many documents are dropped everywhere.
MIN_DOCUMENTS = 10
#: Runs of a level that are merged into one of the next.
FAN_IN = 4
#: Batches in which a table is fed to the index.
BATCHES = 4

ENDS = BLANKS.encode()


def line_hash(line: bytes) -> bytes:
    """128-bit hash of a line's key, empty for a line without one."""
    key = line.strip(ENDS)
    return xxhash.xxh3_128_digest(key.lower()) if key else b""


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = []
        for text in batch.column("text"):
            found = {line_hash(line) for line in text.as_py().encode().split(b"\n")}
            found.discard(b"")
            keys.append(list(found))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, line``: each document's distinct line hashes."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", whole_text().alias("text")).mapInArrow(_lines_of, f"doc_id {doc_id}, keys array<binary>")
    return found.select("doc_id", F.explode("keys").alias("line"))


class LineIndex:
    """Levelled sorted runs of line hashes with their document counts."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fan_in: int = FAN_IN):
        self.min_documents, self.fan_in = min_documents, fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row per document and distinct line, in a column ``line``."""
        run = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        for known in [run for level in self.levels for run in level]:
            run = run.join(known.where(F.col("documents") >= self.min_documents).hint("merge"), "line", "left_anti")
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("line").agg(F.sum("documents").alias("documents"))

    def frequent(self) -> DataFrame:
        """``line, documents`` of the lines that reach the limit; counts stop growing in the batch after they reach it."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= self.min_documents)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, before, dropped = [], [], []
        for text, drop in zip(batch.column("text"), batch.column("drop")):
            lines, frequent = text.as_py().split("\n"), set(drop.as_py() or ())
            stay = [line for line in lines if line_hash(line.encode()) not in frequent] if frequent else lines
            texts.append("\n".join(stay))
            before.append(len(lines))
            dropped.append(len(lines) - len(stay))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                          pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without its frequent lines.

    Line hashes are taken from the texts once and stored; the texts move once, to
    meet the hashes that they lose.
    """
    lines = store(line_keys(docs).withColumn("batch", F.spark_partition_id() % batches), "document-lines")
    index = LineIndex(min_documents)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch).select("line"))
    frequent = store(index.frequent(), "frequent-lines")
    found = attach(lines.select("doc_id", "line"), frequent, "line", "documents").where("documents is not null")
    drops = found.groupBy("doc_id").agg(F.collect_set("line").alias("drop")).withColumnRenamed("doc_id", "of")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", whole_text().alias("text")).join(drops, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", "drop")
            .mapInArrow(_without_lines, f"doc_id {doc_id}, text string, n_lines long, n_dropped long"))
