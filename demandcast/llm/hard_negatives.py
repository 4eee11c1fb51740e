"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An anchor's positives are its best rows of the same label.  For each of them, the negatives looked for
score between two shares of the positive's score.  These windows overlap, but their upper limits cut the
scores into slots that do not.  Each task keeps the best few rows of every slot and the tasks' slots are
merged; the answer for a positive is then the best of its own slot and all below it, down to the
window's lower limit.

Anchors and rows are packed into blocks of a fixed size, and every block of anchors meets every block of
rows once, so a task needs the same memory whatever the table holds.

Defined cases: rows with a null id or label, or with a vector that is null, not finite in some component,
or of another length than most, take no part; anchors that repeat an id are answered one by one, and a row
with the anchor's id is never its positive; an anchor without positives, or whose positives score below
zero, has no negatives; extra columns are ignored, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.tables import store

#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative's score is between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
#: Anchors and rows in a block.
ANCHORS, ROWS = 512, 4096


def whole_vectors(rows: DataFrame, row_id: str, label: Column, vector: str) -> DataFrame:
    """``id, label, vector`` of the rows that take part; components are floor(256 * x)."""
    rows = rows.select(F.col(row_id).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.dropna().where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """The rows in blocks: each numeric column as one array, array columns as matrices, all in one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part, arrays, file = batch.slice(start, size), {}, io.BytesIO()
                for name, column in zip(part.schema.names, part.columns):
                    nested = pa.types.is_list(column.type)
                    arrays[name] = column.flatten().to_numpy().reshape(len(part), -1) if nested else column.to_numpy()
                short = arrays["vector"].astype(np.float32)
                if (short == arrays["vector"]).all():
                    arrays["vector"] = short
                np.savez(file, **arrays)
                yield pa.RecordBatch.from_pydict({"block": [file.getvalue()]})
    return rows.mapInArrow(run, "block binary")


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers (below 2^63), in the fastest floating point that holds them exactly."""
    longest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if longest < 2**53 else np.longdouble
    return anchors.astype(kind) @ vectors.astype(kind).T


class Slots:
    """The best rows seen so far in each slot of each anchor of a block: higher scores first, ties by smaller id."""

    def __init__(self, anchors: dict[str, np.ndarray]):
        self.anchors, self.limits = anchors, anchors.get("limits")
        self.count = NEGATIVES if "limits" in anchors else POSITIVES
        shape = (len(anchors["id"]), self.limits.shape[1] if "limits" in anchors else 1, self.count)
        self.score, self.id = np.full(shape, -np.inf, np.longdouble), np.full(shape, np.iinfo(np.int64).max)

    def _allowed(self, score: np.ndarray, rows: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        """For each slot, which rows lie in it: all others of the anchor's label, or those of other labels between two limits."""
        same = self.anchors["label"][:, None] == rows["label"][None, :]
        if self.limits is None:
            yield same & (self.anchors["id"][:, None] != rows["id"][None, :])
            return
        for slot, upper in enumerate(self.limits.T):
            lower = self.limits[:, slot + 1] if slot + 1 < self.limits.shape[1] else np.full(len(upper), -np.inf)
            yield ~same & (score <= upper[:, None]) & (score > lower[:, None])

    def add(self, rows: dict[str, np.ndarray]) -> None:
        """Score a block of rows and keep the best."""
        order = np.argsort(rows["id"], kind="stable")  # so that the first of equal scores has the least id
        rows = {name: array[order] for name, array in rows.items()}
        score, every = scores(self.anchors["vector"], rows["vector"]), np.arange(len(self.score))
        for slot, allowed in enumerate(self._allowed(score, rows)):
            left = np.where(allowed, score, -np.inf)
            new_score, new_id = [self.score[:, slot]], [self.id[:, slot]]
            for _ in range(min(self.count, left.shape[1])):
                place = left.argmax(1)
                new_score.append(left[every, place][:, None])
                new_id.append(rows["id"][place][:, None])
                left[every, place] = -np.inf
            new_score, new_id = np.hstack(new_score), np.hstack(new_id)
            best = np.lexsort((new_id, -new_score))[:, :self.count]
            self.score[:, slot], self.id[:, slot] = np.take_along_axis(new_score, best, 1), np.take_along_axis(new_id, best, 1)

    def found(self) -> pa.RecordBatch:
        """``anchor, slot, id, score`` of all kept rows."""
        anchor, slot, _ = kept = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(self.anchors["anchor"][anchor]), pa.array(slot.astype(np.int32)), pa.array(self.id[kept]),
                                           pa.array(self.score[kept].astype(np.int64))], ["anchor", "slot", "id", "score"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers pairs of blocks; pairs with the same anchors follow one another and share one result."""
    load = lambda value: dict(np.load(io.BytesIO(value.as_buffer())))
    last, slots = None, None
    for batch in batches:
        for anchors, rows in zip(batch.column("anchors"), batch.column("block")):
            if last is None or not anchors.equals(last):
                if slots:
                    yield slots.found()
                last, slots = anchors, Slots(load(anchors))
            slots.add(load(rows))
    if slots:
        yield slots.found()


def best_rows(anchors: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """``anchor, slot, id, score, place``: the best ``count`` rows in each slot of each anchor, over all blocks of rows."""
    packed = store(_packed(anchors, ANCHORS), "anchor-blocks").withColumnRenamed("block", "anchors")
    met = packed.hint("shuffle_replicate_nl").join(blocks).mapInArrow(_meet, "anchor long, slot int, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """For ``id, label, vector`` rows and a condition that picks the anchors, the negatives of each anchor and positive.

    Columns: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    """
    blocks = store(_packed(rows, ROWS), "row-blocks")
    chosen = store(rows.where(anchors).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    positives = best_rows(chosen, blocks, POSITIVES)
    upper = F.expr(f"floor(cast(score as decimal(20, 0)) * {HIGHEST} / 100)").cast("long")
    positives = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((F.col("place") - 1).alias("slot"), "id", "score", upper.alias("upper")))).alias("positives"))
    chosen = store(chosen.join(positives, "anchor"), "anchors-with-positives")
    # Positives that an anchor lacks have limits that no score is under.
    limits = F.concat(F.col("positives.upper"), F.array_repeat(F.lit(-2**63), POSITIVES - F.size("positives")))
    negatives = best_rows(chosen.select("anchor", "id", "label", "vector", limits.alias("limits")), blocks, NEGATIVES)
    negatives = negatives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "slot", "score"))).alias("negatives"))
    pairs = chosen.select("anchor", F.col("id").alias("anchor_id"), F.inline("positives").alias("slot", "positive_id", "positive_score", "upper")).join(negatives, "anchor")
    window = F.expr(f"slice(filter(negatives, n -> n.slot >= slot and n.score * 100bd >= positive_score * {LOWEST}bd), 1, {NEGATIVES})")
    pairs = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative"))
    return pairs.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score",
                        F.col("negative.score").alias("negative_score"))
