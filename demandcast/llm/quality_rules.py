"""Document quality rules, and verdicts on whole hosts drawn from how their documents fare.

A document fails outright when it has too few words or repeats itself.  Each
host's share of weak documents is then shrunk towards the corpus rate: the
hosts' rates are taken as draws from one beta distribution, fitted by moments,
so that a host with three documents is not judged on three documents alone.
Documents of a distrusted host must pass stricter limits, which its clean
documents do.  Everything is an expression of the SQL engine.

Defined cases: a null or empty text has no words and fails; a null host counts
as the host ``''``; repeated rows are judged one by one and each counts for its
host; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import BLANKS, attach, store

BLANK_RUN = "[\\x20\\x09-\\x0D]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Limits:
    """When a document is weak: too short, repetitive, or full of symbols or repeated lines (percentages of words)."""

    min_words: int = 10
    repeat_percent: int = 20
    symbol_percent: int = 40
    dup_line_percent: int = 10


#: What a document of a distrusted host must pass.
STRICT = Limits(min_words=20, repeat_percent=10, symbol_percent=20, dup_line_percent=5)

#: Hosts whose shrunk share of weak documents is above this are distrusted.
HOST_LIMIT = 0.5


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as one struct column ``document`` beside the columns of :data:`MEASURES`.

    ``n_repeat_words`` counts the words inside five-word windows that occur more
    than once in the text.  Windows are compared by 64-bit hashes, sorted only in
    texts that have a repeated one.
    """
    trimmed = F.btrim(F.col(text), F.lit(BLANKS))
    df = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("t"),
                     F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>")).alias("words"))
    df = df.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.filter(F.split("t", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    window = F.expr("""case when n_words >= 5 then transform(sequence(0, cast(n_words as int) - 5),
        i -> xxhash64(get(h, i), get(h, i + 1), get(h, i + 2), get(h, i + 3), get(h, i + 4))) end""")
    df = df.select("document", *MEASURES[:3], (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   window.alias("windows"))
    df = df.withColumn("s", F.expr("""case when size(array_distinct(windows)) < size(windows)
        then sort_array(transform(windows, (h, i) -> struct(h, i))) end"""))
    df = df.withColumn("starts", F.expr("""sort_array(transform(filter(
        transform(s, (x, j) -> struct(x.i as i, x.h = get(s, j - 1).h or x.h = get(s, j + 1).h as again)),
        x -> x.again), x -> x.i))"""))
    covered = F.expr("""aggregate(transform(starts, (p, j) -> least(5, coalesce(get(starts, j + 1) - p, 5))), 0L, (a, x) -> a + x)""")
    df = df.select("document", *MEASURES[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # Unpacking a one-element array keeps later filters from being merged into the expressions above, which would repeat their work.
    return df.select("document", F.inline(F.array(F.struct(*MEASURES))))


def fails(limits: Limits, base_only: bool = False) -> Column:
    """Whether a measured document breaks the limits; the base rules are its length and its repetition."""
    per_word = lambda column, percent: F.col(column) * 100 > F.col("n_words") * percent
    base = (F.col("n_words") < limits.min_words) | per_word("n_repeat_words", limits.repeat_percent)
    if base_only:
        return base
    return base | per_word("n_symbols", limits.symbol_percent) | per_word("n_dup_lines", limits.dup_line_percent)


def host_verdicts(measured: DataFrame, limits: Limits = Limits(), host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: ``host, host_docs, host_weak, host_rate`` (shrunk) and ``distrusted``."""
    hosts = store(measured.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"), F.sum(fails(limits).cast("long")).alias("host_weak")), "hosts")
    n, k = F.col("host_docs"), F.col("host_weak")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * n / F.lit(1.0)).alias("n2"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(k * k / n).alias("k2")).first()
    alpha, beta = beta_prior(total["n"] or 0, total["k"] or 0, total["n2"] or 0.0, total["k2"] or 0.0, total["hosts"])
    rate = (k + F.lit(alpha)) / (n + F.lit(alpha + beta))
    return hosts.withColumn("host_rate", rate).withColumn("distrusted", F.col("host_rate") > host_limit)


def beta_prior(n: int, k: int, n2: float, k2: float, hosts: int) -> tuple[float, float]:
    """Beta parameters of the hosts' rates by moments.

    ``n`` and ``k`` are all documents and all weak ones, ``n2`` the sum of squared
    host sizes, ``k2`` the sum over hosts of weak squared by size.  Spread beyond
    what sampling explains gives the correlation within hosts, and so the prior's
    weight in documents (between 2 and 10,000).
    """
    if not n:
        return 1.0, 1.0
    mean = min(max(k / n, 1e-6), 1 - 1e-6)
    spread = (k2 - k * k / n) / (mean * (1 - mean))
    room = n - n2 / n - (hosts - 1)
    within = (spread - (hosts - 1)) / room if room > 0 else 0.0
    weight = 1 / min(max(within, 1e-4), 1 / 3) - 1
    return mean * weight, (1 - mean) * weight


def judge(measured: DataFrame, limits: Limits = Limits(), strict: Limits = STRICT, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Add ``base_failed``, the host's columns and ``kept`` to measured documents that have a ``host`` column."""
    judged = attach(measured, host_verdicts(measured, limits, host_limit), "host", "host_docs")
    base = fails(limits, base_only=True)
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & ~(F.col("distrusted") & fails(strict)))


def with_host(measured: DataFrame, host: str = "source") -> DataFrame:
    """Name the host of each measured document."""
    return measured.withColumn("host", F.coalesce(F.col("document")[host].cast("string"), F.lit("")))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with.

    The texts are measured twice, once for the hosts and once to filter, so that no text is shuffled or stored.
    """
    return judge(with_host(measure(docs))).where("kept").select("document.*")
