"""Small made-up documents with the odd cases every text operator must take."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, n_words string, rate string, document string, copy string"


def rows(seed: int = 1) -> list[tuple]:
    """Prose, copies, near copies, shared lines, and null, empty, blank and very long texts; some column names clash with results."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", "  "), texts[4].upper(), " \n" + texts[5]]
    copied = prose(150).split(" ")
    for _ in range(15):  # near copies of one text, each with a few other words
        texts.append(" ".join(w if rng.random() > 0.01 else "zzz" for w in copied) + "\n  Shared Footer line ")
    texts += [None, "", " \t\n", "one two three", "one two three", "x" * 5000, prose(30_000), "again and again and again " * 40]
    return [(i, text, [None, "big", "big", "small"][i % 4], "n", "r", "d", "c") for i, text in enumerate(texts)]


def frame(spark, table: list[tuple]):
    """The rows as a DataFrame over several partitions."""
    return spark.createDataFrame(table, SCHEMA).repartition(3)


def shingles(text: str | None) -> set:
    """The distinct five-word runs of a text, or all its words if there are fewer."""
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
