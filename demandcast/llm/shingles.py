"""Hashed word shingles of texts, computed over whole buffers at once.

Words are runs of characters other than blanks, with A-Z in lower case.  A text's
set holds its distinct runs of five words; a text of one to four words has one
shingle, all its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Words in a shingle.
WIDTH = 5
#: Bytes hashed at once (cut between words).
BLOCK = 1 << 20

FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyz" + b" " * 5)
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
LETTERS = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(1, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK + 4096), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and for each text that ends in it the number of words before that end."""
    letters = np.frombuffer(block, np.uint8)
    gap = np.concatenate(([True], (letters == 32) | (letters == 10), [True]))
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = _powers_of_base(len(letters))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(LETTERS[letters] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, np.flatnonzero(letters == 10))


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of UTF-8 texts, one text after the other, and the position where each text's words end."""
    buffer = b"".join(text.translate(FOLD) + b"\n" for text in texts)
    words, ends, start, done = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, 0
    while start < len(buffer):
        stop = start + BLOCK
        if stop < len(buffer):
            cuts = [cut for cut in (buffer.find(b" ", stop), buffer.find(b"\n", stop)) if cut >= 0]
            stop = min(cuts) + 1
        hashes, ended = _hash_block(buffer[start:stop])
        words.append(hashes)
        ends.append(ended + done)
        start, done = stop, done + len(hashes)
    return np.concatenate(words), np.concatenate(ends)


def shingle_sets(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, ends = word_hashes(texts)
    runs = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for place in range(WIDTH):
        runs += words[place:len(runs) + place] * PLACES[place]
    runs = mix(runs)
    start = 0
    for end in ends.tolist():
        n = end - start
        if n >= WIDTH:
            yield np.unique(runs[start:end - WIDTH + 1])
        else:
            yield mix(np.array([(words[start:end] * PLACES[:n]).sum() + np.uint64(n)], np.uint64)) if n else np.empty(0, np.uint64)
        start = end
