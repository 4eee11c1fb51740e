"""Token ids of whole texts under a byte-level BPE tokenizer, with the ids of words remembered.

Such a tokenizer never merges across the start of a run of blanks, nor before the
last space of one.  A text can therefore be cut at its spaces and each piece, with
the space before it, has the same ids wherever it stands.  Only texts with a space
between two blanks, or with the name of a special token, are encoded whole.  A piece falls into runs of letters,
digits, other signs and blanks, which go to the tokenizer's merge table directly, once for every word.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The tokenizer file used unless a path is given, in the folder that TOKENIZER_DIR names.
BPE_FILE = "byte_bpe_50k.json"
#: Words remembered per process, and the longest of them.
REMEMBERED, LONGEST = 800_000, 40

BLANK_SPACE_BLANK = re.compile(r"\s \s")
#: Letters and digits up to U+024F.  Later characters may be classed differently by different Unicode versions; their pieces are left to the tokenizer.
ALPHABET, DIGITS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN = re.compile("[\t\n\r!-~\u00a1-\u024f]*")
#: The runs within which such a tokenizer merges.
RUNS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{ALPHABET}]+| ?[{DIGITS}]+| ?[^\s{ALPHABET}{DIGITS}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


LETTERS = byte_letters()


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BPE_FILE)


class Encoder(dict):
    """Maps a piece of text to the little-endian 32-bit ids it has after a space; remembers words and the signs after them."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.part = lru_cache(100_000)(self._merged)

    def _merged(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(LETTERS)
        return array("I", [token.id for token in self.merges.tokenize(letters)]).tobytes()

    def whole(self, text: str) -> bytes:
        """The ids of a text, without looking anything up."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not LATIN.fullmatch(piece):
            return self.whole(" " + piece)
        core = piece.rstrip(string.punctuation)
        if core and not core.isalpha():
            first, *rest = RUNS.findall(" " + piece)
            return (self[first[1:]] if first[1:].isalpha() else self.part(first)) + b"".join(map(self.part, rest))
        ids = self[core] + self.part(piece[len(core):]) if core and core != piece else self._merged(" " + piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if BLANK_SPACE_BLANK.search(text) or any(special in text for special in self.specials):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one per process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = Encoder(path)
    return _encoders[path]
