"""Shared steps of the text operators: stored intermediates and joins that stay even under hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import new_run_dir

#: The characters that separate words, and those stripped from lines.
BLANKS = " \t\n\x0b\f\r"

#: Tables of at most this many narrow rows (a few tens of MB) may be broadcast after they were counted.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so neither a
    second use nor a lost executor computes ``df`` again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Left join ``table`` (one row per ``key``; ``size`` holds how many of ``rows`` have it) onto ``rows``.

    A small table is broadcast once counted.  Otherwise only the keys of over a
    thousandth of all rows are broadcast (there are fewer than a thousand of
    them), and the remaining keys, none of which is hot, are joined by a shuffle.
    """
    spread = table.agg(F.count(F.lit(1)).alias("keys"), F.sum(size).alias("rows")).first()
    if spread["keys"] <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, "left")
    hot = table.where(F.col(size) * 1000 > F.lit(spread["rows"]))
    rest = table.where(F.col(size) * 1000 <= F.lit(spread["rows"]))
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key, "left")
    )


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; rows with a null id stay.

    The ids are broadcast if they are few; otherwise both sides are shuffled by id.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS * 5 else ids, column, "left_anti")


def with_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS * 5 else ids, column, "left_semi")


def keep_decided(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` (from documents to ``doc_id, kept``, one row per document) keeps.

    An id that stands on several rows does not tell them apart.  Then rows that repeat both id and text are
    reduced to one, and all rows are decided under new ids in the order of the old ones.
    """
    twice = store(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if twice.isEmpty():
        return _kept(docs, decide)
    rows = without_ids(docs, twice).unionByName(with_ids(docs, twice).dropDuplicates(["doc_id", "text"]))
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = rows.orderBy("doc_id", "text").select(number.alias("doc_id"), "text", F.struct("*").alias("document"))
    return _kept(store(rows, "numbered"), decide).select("document.*")


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The same for documents whose ids differ."""
    return without_ids(docs, store(decide(docs), "decisions").where("not kept").select("doc_id"))


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
