"""Fingerprints of documents by consistent weighted sampling: they agree as often as the texts' words do.

A text is a set of words, each weighted by how often it stands there.  For every word and every
sample, two gamma variables and an offset are drawn from the word's hash alone.  They place the
word's weight on a random grid and give it a rank; the sample is the word of least rank, with its
grid cell.  Two texts draw the same sample with a probability equal to their generalised Jaccard
similarity (shared weight over joint weight), so the share of equal samples estimates it, with a
standard error of at most ``0.5 / sqrt(SAMPLES)``.  Everything is an expression of the SQL engine.

Defined cases: null, empty and blank texts share one fingerprint, that of the empty word; a text of
any length is read whole; repeated rows and null ids are fingerprinted row by row; extra columns are
ignored, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.tables import BLANKS, whole_text

#: Samples in a fingerprint, and the bits kept of each.
SAMPLES, CELL_BITS = 64, 16

#: The winner's rank exceeds exp(-rank) * (all weight) = LATEST once in exp(24) samples; words that must rank later are left out.
LATEST = 24.0

#: A sample is one long: its rank in the upper bits, the word and its grid cell in the lowest.
RANK_SCALE, RANK_OFFSET = float(2**38), 128.0


def _unit(bits: Column, start: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from so many of a hash's bits."""
    return (F.shiftrightunsigned(bits, start).bitwiseAND((1 << width) - 1) + F.lit(0.5)) / F.lit(float(1 << width))


def word_hashes(text: Column, mark: int) -> Column:
    """The hashes of a text's lower-cased words, with ``mark`` (0 or 1) as their lowest bit."""
    words = F.split(F.lower(F.btrim(text, F.lit(BLANKS))), "[\\x20\\x09-\\x0D]+")
    return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(-2).bitwiseOR(mark))


def samples(df: DataFrame, first: str, second: str, keys: list[str]) -> DataFrame:
    """``keys`` (which tell the rows apart) with the samples of two texts as the arrays ``samples1`` and ``samples2``.

    With r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1), a weight lies in grid cell t = floor(ln(weight) / r + b)
    and its rank is ln(c) - r * (t + 1 - b).  As r is -ln(x) and c is -ln(y) > 1 - y, no rank is below
    ln((1 - y) * x / weight); this bound spares most words the logarithms.
    """
    df = df.select(*keys, F.concat(word_hashes(F.col(first), 0), word_hashes(F.col(second), 1)).alias("hashes"))
    # No text is without words; the outer form only keeps the optimizer from testing for that, which would repeat the split.
    df = df.select(*keys, F.size("hashes").alias("size"), F.explode_outer("hashes").alias("hash"))
    df = df.groupBy(*keys, "size", F.col("hash").bitwiseAND(-2).alias("word")).agg(
        F.sum(1 - F.col("hash").bitwiseAND(1)).alias("n1"), F.sum(F.col("hash").bitwiseAND(1)).alias("n2"))
    df = df.select(*keys, "word", F.ln("n1").alias("weight1"), F.ln("n2").alias("weight2"),
                   (F.greatest("n1", "n2") * F.lit(2 * LATEST) / F.col("size")).alias("limit"),
                   F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))).alias("sample"))
    df = df.withColumn("bits", F.xxhash64("word", "sample"))
    x = _unit(F.col("bits"), 0, 16) * _unit(F.col("bits"), 16, 16)
    y = _unit(F.col("bits"), 32, 12) * _unit(F.col("bits"), 44, 12)
    df = df.where(F.coalesce((1 - y) * x <= F.col("limit"), F.lit(False)))
    df = df.select(*keys, "sample", "weight1", "weight2", "bits", (-F.ln(x)).alias("r"), F.ln(-F.ln(y)).alias("log_c"), _unit(F.col("bits"), 56, 8).alias("b"))

    def offered(weight: str) -> Column:
        cell = F.floor(F.col(weight) / F.col("r") + F.col("b"))
        rank = F.floor((F.col("log_c") - F.col("r") * (cell + F.lit(1.0) - F.col("b")) + RANK_OFFSET) * RANK_SCALE)
        return F.shiftleft(rank, CELL_BITS).bitwiseOR(F.xxhash64("bits", cell).bitwiseAND((1 << CELL_BITS) - 1))

    df = df.groupBy(*keys, "sample").agg(F.min(offered("weight1")).alias("least1"), F.min(offered("weight2")).alias("least2"))
    drawn = F.sort_array(F.collect_list(F.struct("sample", *[F.col(c).bitwiseAND((1 << CELL_BITS) - 1).alias(c) for c in ("least1", "least2")])))
    df = df.groupBy(*keys).agg(drawn.alias("drawn"))
    return df.select(*keys, F.col("drawn.least1").alias("samples1"), F.col("drawn.least2").alias("samples2"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples, which estimates the generalised Jaccard similarity of the texts' words."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    return F.when(other.isNotNull(), F.size(same) / F.lit(float(SAMPLES)))


def as_text(drawn: Column) -> Column:
    """The samples as hexadecimal digits."""
    return F.array_join(F.transform(drawn, lambda s: F.lpad(F.lower(F.hex(s)), CELL_BITS // 4, "0")), "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return samples(rows, "text", "text", ["row", "doc_id"]).select("doc_id", as_text(F.col("samples1")).alias("fingerprint"))


def compared(rows: DataFrame, group: str, place: str) -> DataFrame:
    """How alike each row's ``text`` is to its ``edited`` text and to the text that follows it in its group.

    Columns: ``group``, ``place``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (null for the last of a group).  Rows partitioned by group are not shuffled.
    """
    drawn = samples(rows, "text", "edited", [group, place])
    drawn = drawn.withColumn("next_samples", F.lead("samples1").over(Window.partitionBy(group).orderBy(place)))
    return drawn.select(group, place, as_text(F.col("samples1")).alias("fingerprint"), as_text(F.col("samples2")).alias("edited_fingerprint"),
                        likeness(F.col("samples1"), F.col("samples2")).alias("near_edited"), likeness(F.col("samples1"), F.col("next_samples")).alias("near_next"))
