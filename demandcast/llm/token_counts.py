"""Count word pieces by greedy longest match, in time linear in the text.

The vocabulary is a trie.  Where a word leaves it, greedy matching would cut off the
longest piece and start again behind it; each node therefore stores in advance where the matching
stands after that (its failure link) and how many pieces were cut off on the way.  A word
is read once from left to right, and only numbers are added up: no piece is ever built.

Defined cases: a null or empty text has no words and no tokens; a word with a letter that no piece
covers counts as one unknown token; rows are counted one by one; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import whole_text
from demandcast.llm.token_ids import LETTERS, tokenizer_path

#: Words whose counts are remembered per process, and the longest of them.
REMEMBERED, LONGEST = 400_000, 40


class PieceCounter(dict):
    """Maps a word to its number of pieces.

    ``first`` are the pieces that may start a word and ``later`` those that may go on with
    it, all as sequences of symbols (bytes or characters).
    """

    def __init__(self, first: Iterable, later: Iterable):
        super().__init__()
        # Nodes 0 and 1 are the roots for the start and the rest of a word.
        self.next: list[dict] = [{}, {}]
        self.link, self.cut = [-1, -1], [0, 0]
        ends = set()
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for symbol in piece:
                    if symbol not in self.next[node]:
                        self.next[node][symbol] = len(self.next)
                        self.next.append({})
                        self.link.append(-1)
                        self.cut.append(0)
                    node = self.next[node][symbol]
                if node > 1:
                    ends.add(node)
        self._set_links(ends)

    def _set_links(self, ends: set[int]) -> None:
        """Breadth first, so that every link leads to a node that is already done."""
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for symbol, child in self.next[node].items():
                if child in ends:
                    self.link[child], self.cut[child] = 1, 1
                else:
                    at, cut = self.link[node], self.cut[node]
                    while at >= 0 and symbol not in self.next[at]:
                        at, cut = self.link[at], cut + self.cut[at]
                    if at >= 0:
                        self.link[child], self.cut[child] = self.next[at][symbol], cut
                queue.append(child)

    def count(self, word) -> int:
        """The number of pieces of a word, read once; 1 if it cannot be cut into pieces."""
        node, pieces, following, link, cut = 0, 0, self.next, self.link, self.cut
        for symbol in word:
            while symbol not in following[node]:
                pieces, node = pieces + cut[node], link[node]
                if node < 0:
                    return 1
            node = following[node][symbol]
        while node != 1:
            if node <= 0:
                return 1 if word else 0
            pieces, node = pieces + cut[node], link[node]
        return pieces

    def __missing__(self, word) -> int:
        pieces = self.count(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = pieces
        return pieces


_counters: dict[str, PieceCounter] = {}


def byte_counter(path: str) -> PieceCounter:
    """The counter over a byte-level vocabulary file, one per process; pieces with a leading space start words."""
    if path not in _counters:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte = {letter: number for number, letter in LETTERS.items()}
        pieces = [bytes(byte[letter] for letter in piece) for piece in vocabulary if all(letter in byte for letter in piece)]
        words = [piece[1:] for piece in pieces if piece[:1] == b" " and len(piece) > 1]
        later = [piece for piece in pieces if piece[:1] != b" "]
        # A word whose first letter starts no word piece begins with a piece of the other kind.
        known = {piece[:1] for piece in words if len(piece) == 1}
        _counters[path] = PieceCounter([*words, *(piece for piece in later if piece[:1] not in known)], later)
    return _counters[path]


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = byte_counter(path)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = text.as_py().encode().split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document: its blank-separated words and their greedy pieces."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(_count(tokenizer_path(tokenizer)), "doc_id long, n_words long, n_tokens long")
