"""Spans found in texts: ``(kind, start, end)`` in code points, end exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import whole_text

Span = tuple[str, int, int]


def listed(spans: list[Span], kinds: list[str]) -> str:
    """Spans as ``kind:start:end``, by start and then in the order of ``kinds``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


class Located:
    """Spans in order of place, to ask about others without comparing each with each."""

    def __init__(self, spans: list[Span]):
        placed = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in placed]
        self.furthest = list(accumulate((end for _, end in placed), max))
        self.nearest = list(accumulate((end for _, end in reversed(placed)), min))[::-1]

    def overlap(self, start: int, end: int) -> bool:
        """Whether any of the spans shares a character with this one."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start

    def within(self, start: int, end: int) -> bool:
        """Whether any of the spans lies inside this one."""
        first = bisect_left(self.starts, start)
        return first < len(self.starts) and self.nearest[first] <= end


def apart(found: list[Span], others: list[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none of ``others``."""
    known = Located(others)
    return [(kind, start, end) for kind, start, end in found if not known.overlap(start, end)]


def scan(docs: DataFrame, kinds: list[str], more_kinds: list[str], finder: Callable[[], Callable[[str], tuple[list[Span], list[Span]]]]) -> DataFrame:
    """Run a finder over every whole text.

    ``finder()`` is called once per task and gives a function from a text to its basic spans and
    further ones.  Columns: ``doc_id``, ``n_<kind>`` for each basic kind, ``base_sha256`` (digest
    of the basic spans' list) and ``spans`` (the list of all).
    """
    names = ["doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, nothing = finder(), hashlib.sha256(b"").hexdigest()
        for batch in batches:
            counts, digests, lists = [[] for _ in kinds], [], []
            for text in batch.column("text"):
                base, more = find(text.as_py())
                for column, kind in zip(counts, kinds):
                    column.append(sum(span[0] == kind for span in base))
                digests.append(hashlib.sha256(listed(base, kinds).encode()).hexdigest() if base else nothing)
                lists.append(listed(base + more, kinds + more_kinds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                                              pa.array(lists, pa.string())], names)

    types = ["long"] * (1 + len(kinds)) + ["string", "string"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(names, types)))
