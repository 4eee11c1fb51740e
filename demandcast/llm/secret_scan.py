"""Find credentials in texts: by their usual forms, and by how badly they compress into tokens.

A tokenizer's vocabulary holds what people write often, so words and identifiers take
few tokens for their length and random strings take many.  Strings of at least
``SHORTEST`` characters with under ``MOST_RANDOM`` characters a token are reported as
``random``, unless they have the form of a known digest or identifier.

Defined cases: a null or empty text has no spans; a very long text is scanned whole; repeated rows
are scanned one by one; only ``doc_id`` and ``text`` are read, so no further column can clash; an
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial

import tiktoken
from pyspark.sql import DataFrame

from demandcast.llm.spans import Span, apart, scan

KINDS = ["assign", "access", "hex"]
RANKS_FILE = "byte_bpe_50k.tiktoken"
SHORTEST, MOST_RANDOM = 20, 1.8

NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Digests (MD5 to SHA-512, alone or with their algorithm), UUIDs, object ids, numbers, and rulers such as ``-----``.
KNOWN = re.compile(r"""(?:[0-9a-f]{24}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}
    |[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|sha(?:1|256|384|512)-[a-z0-9+/]+=*|[0-9-]+|(.)\1*)""", re.I | re.X)
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, one per process."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(string: str, encoding: tiktoken.Encoding) -> float:
    """Length over tokens; long strings are encoded in slices, which changes the ratio by at most a token a slice."""
    return len(string) / sum(len(encoding.encode_ordinary(string[i:i + 1000])) for i in range(0, len(string), 1000))


def usual_forms(text: str) -> list[Span]:
    """Assignments to credential names, access key ids and long hexadecimal strings."""
    found = []
    lowered = text.encode().lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= SHORTEST:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def random_strings(text: str, encoding: tiktoken.Encoding) -> list[Span]:
    """Strings that take many tokens for their length and are no known digest or identifier."""
    if max(map(len, text.split()), default=0) < SHORTEST:
        return []
    return [("random", *m.span()) for m in CANDIDATE.finditer(text)
            if not KNOWN.fullmatch(m[0]) and characters_per_token(m[0], encoding) < MOST_RANDOM]


def _finder(path: str):
    encoding = vocabulary(path)

    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = usual_forms(text)
        return base, apart(random_strings(text, encoding), base)

    return find


def find_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every document."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return scan(docs, KINDS, ["random"], partial(_finder, path))
