"""Pack token sequences into fixed-length training sequences under several limits at once.

A sequence holds at most so many tokens, segments and loss-bearing tokens.  Items are
placed like vectors into bins: among those waiting, the one whose needs point most in
the direction of the room left (the largest dot product) goes next, so that short and
long items even each other out.  What does not fit is cut, and its rest waits on.

Each partition packs its own items from a bounded pool.  What is open at its end is cut
at powers of two, lengths that trainers take without padding.

Conversations are packed by turns: only the turns of chosen roles bear loss.

Defined cases: a null or empty text, or one without turns, is its end id alone; repeated rows are packed one
by one; an item without tokens is not placed; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import whole_text
from demandcast.llm.token_ids import encoder, tokenizer_path

#: Closes every document.
END_ID = 1
#: Items that wait for a place at a time.
POOL = 256

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Room:
    """Limits of one sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Places items (key, ids, loss mask) into sequences and yields their pieces as each sequence closes."""

    def __init__(self, room: Room = Room(), first_id: int = 0, pool: int = POOL):
        self.room, self.next_id, self.size = room, first_id, pool
        self.limits = np.array([room.tokens, room.segments, room.loss_tokens], float)
        self.items: list[tuple | None] = [None] * pool
        self.needs = np.zeros((pool, 3))
        self.free = list(range(pool))
        self._open()

    def _open(self) -> None:
        self.left, self.pieces = self.limits.copy(), []

    def _put(self, slot: int, item: tuple) -> None:
        """Let an item (key, ids, loss sums, start, whole length) wait in a slot."""
        _, ids, loss, start, _ = item
        self.items[slot] = item
        self.needs[slot] = len(ids) - start, 1, loss[-1] - loss[start]

    def add(self, key, ids: np.ndarray, bears_loss: np.ndarray | None = None) -> Iterator[tuple]:
        """Take an item in; yields the pieces of the sequences that this fills."""
        if not len(ids):
            return
        while not self.free:
            yield from self._place()
        loss = np.arange(len(ids) + 1) if bears_loss is None else np.concatenate(([0], np.cumsum(bears_loss)))
        self._put(self.free.pop(), (key, ids, loss, 0, len(ids)))

    def _place(self) -> Iterator[tuple]:
        """Place the best waiting item, or as much of it as there is room for."""
        waiting = self.needs[:, 0] > 0
        share = np.minimum(self.needs, self.left) / self.limits
        if self.left[1] == 1:  # the last segment should fill the sequence
            score = np.minimum(self.needs[:, 0], self.left[0])
        else:
            score = share @ (self.left / self.limits) + 1e-3 * (self.needs <= self.left).all(axis=1)
        slot = int(np.argmax(np.where(waiting, score, -1)))
        key, ids, loss, start, whole = self.items[slot]
        stop = min(len(ids), start + int(self.left[0]), int(np.searchsorted(loss, loss[start] + self.left[2], side="right")) - 1)
        if stop > start:
            self.pieces.append((key, ids, start, stop, whole, loss))
            self.left -= stop - start, 1, loss[stop] - loss[start]
        if stop < len(ids):
            self._put(slot, (key, ids, loss, stop, whole))
        else:
            self.items[slot], self.needs[slot] = None, 0
            self.free.append(slot)
        if stop == start or self.left[0] == 0 or self.left[1] == 0:
            yield from self._close()

    def _close(self, lengths: list[int] | None = None) -> Iterator[tuple]:
        """End the sequence; with ``lengths``, deal its tokens out to sequences of these lengths instead."""
        pieces, at, lengths = self.pieces, 0, lengths or [self.room.tokens]
        for key, ids, start, stop, whole, loss in pieces:
            while start < stop:
                end = min(stop, start + lengths[0] - at)
                yield key, start, ids[start:end], whole, self.next_id, at, int(loss[end] - loss[start])
                at, start = at + end - start, end
                if at == lengths[0] and len(lengths) > 1:
                    lengths, at, self.next_id = lengths[1:], 0, self.next_id + 1
        if pieces:
            self.next_id += 1
        self._open()

    def finish(self) -> Iterator[tuple]:
        """Place all that waits; the last sequence is cut at powers of two."""
        while len(self.free) < self.size:
            yield from self._place()
        filled = sum(stop - start for _, _, start, stop, _, _ in self.pieces)
        yield from self._close([1 << bit for bit in reversed(range(filled.bit_length())) if filled >> bit & 1])


def turn_ids(turns: list[dict] | None, encode: Callable[[str], bytes], loss_roles: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a conversation, each turn encoded by itself, and which of them bear loss; the end id does as the last turn does."""
    turns = [turn for turn in turns or [] if turn]
    parts = [np.frombuffer(encode(turn["text"] or ""), "<u4") for turn in turns]
    bears = [turn["role"] in loss_roles for turn in turns]
    return np.concatenate([*parts, np.array([END_ID], "<u4")]), np.repeat([*bears, bears[-1] if bears else False], [*map(len, parts), 1])


def _pack_texts(path: str, room: Room, loss_roles: frozenset[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([END_ID], "<u4").tobytes()
        packer = Packer(room, first_id=TaskContext.get().partitionId() << 32)
        names = [part.split()[0] for part in PIECES.split(", ")]
        rows = lambda placed: [(key, start, len(ids), zlib.crc32(ids), whole, sequence, offset, loss)
                               for key, start, ids, whole, sequence, offset, loss in placed]
        table = lambda found: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 8, names)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if loss_roles is None:
                    found += rows(packer.add(doc_id, np.frombuffer(encode(text.as_py()) + end, "<u4")))
                else:
                    found += rows(packer.add(doc_id, *turn_ids(text.as_py(), encode, loss_roles)))
            yield table(found)
        yield table(rows(packer.finish()))
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: Room = Room(), turns: str | None = None,
                   loss_roles: Iterable[str] = ("assistant",)) -> DataFrame:
    """Tokenise and pack texts: one row per piece, with its place in its document and in its sequence.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, loss_tokens``.
    Every token of plain text bears loss.  ``turns`` names a column of conversations to pack instead of the
    texts, an array of structs with ``role`` and ``text``; there only the turns of ``loss_roles`` bear loss.
    Nothing is shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(turns) if turns else whole_text()).alias("text"))
    return rows.mapInArrow(_pack_texts(tokenizer_path(tokenizer), room, frozenset(loss_roles) if turns else None), PIECES)
