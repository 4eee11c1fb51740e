"""Mix sources to target shares by repeating or thinning out their documents at random.

A source that should give more text than it has is repeated, one that should give less is
thinned.  Each document's number of copies is drawn from a Poisson distribution whose
mean is its source's target rate: the document's hash is read as a point between 0 and 1, and the
distribution inverted there.  The draw depends on nothing but the id, the seed and the
rate, so it comes out the same wherever and however often it is computed.  The copies are then
shuffled globally.

Defined cases: a null source counts as the source ``''``; a null or empty text has no
characters but is drawn like any other; rows that repeat an id get equal numbers of
copies; a source missing from given weights has weight 0; columns of the documents keep their
names, and ``copy`` and ``rate`` give way to them; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import attach, store

#: Without given weights, a source's share is its number of characters to this power: large sources count for less than their size.
FLATTEN = 0.7
#: Rates above this are drawn as a sum of several Poisson numbers of equal mean.
MOST_AT_ONCE = 16.0


def target_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """``mix_source, source_docs, rate``: how often each document of a source should appear on average.

    The mix has ``epochs`` times the characters of the input, shared out by weight.
    """
    sizes = store(docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("mix_source")).agg(
        F.count(F.lit(1)).alias("source_docs"), (F.sum(F.coalesce(F.length("text"), F.lit(0))) + 1.0).alias("chars")), "source-sizes")
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(FLATTEN)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "mix_source string, weight double")
        sizes = sizes.join(given, "mix_source", "left").fillna(0.0, ["weight"])
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["chars"] or 0.0) / (total["weight"] or math.inf)
    return sizes.select("mix_source", "source_docs", (F.col("weight") / F.col("chars") * F.lit(scale)).alias("rate"))


def with_distribution(rates: DataFrame) -> DataFrame:
    """Add ``draws`` (Poisson numbers to add up) and ``steps`` (the cumulative distribution of one)."""
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MOST_AT_ONCE)).cast("int")
    rates = rates.withColumn("draws", draws).withColumn("mean", F.col("rate") / F.col("draws"))
    # Each term follows from the one before; 100 terms leave out less than a double can show.
    steps = F.expr("""aggregate(sequence(1, 100), struct(exp(-mean) as term, array(exp(-mean)) as steps),
        (a, k) -> struct(a.term * mean / k as term, concat(a.steps, array(element_at(a.steps, -1) + a.term * mean / k)) as steps), a -> a.steps)""")
    return rates.withColumn("steps", F.filter(steps, lambda step: step < 1 - 2.0 ** -52)).drop("mean")


def copies(seed: int) -> Column:
    """The number of copies of a row with ``doc_id``, ``draws`` and ``steps``."""
    return F.expr(f"""aggregate(transform(sequence(1, draws), d -> (shiftrightunsigned(xxhash64(doc_id, d, {seed}L), 11) + 0.5D) * power(2D, -53)),
        0, (n, point) -> n + size(filter(steps, step -> step <= point)))""")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """The mixed documents in random order: one struct column ``document``, with ``copy`` (from 1) and ``rate``."""
    rates = store(with_distribution(target_rates(docs, weights, epochs)), "source-rates")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col("doc_id"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("mix_source"))
    drawn = attach(rows, rates, "mix_source", "source_docs").withColumn("n", copies(seed)).where("n > 0")
    drawn = drawn.select("document", "doc_id", "rate", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place", "doc_id").select("document", "copy", "rate")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents with the columns they came with."""
    return mix(docs).select("document.*")


def flat(mixed: DataFrame) -> DataFrame:
    """Mixed documents as plain columns, then ``copy`` and ``rate``, with underscores added where a document has such a column."""
    taken = {name.lower() for name in mixed.select("document.*").columns}

    def free(name: str) -> str:
        return free(f"{name}_") if name in taken else name

    return mixed.select("document.*", *[F.col(name).alias(free(name)) for name in ("copy", "rate")])
