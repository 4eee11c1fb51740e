"""The text operators applied, with production parameters, to the ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import (
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    private_data,
    quality_rules,
    secret_scan,
    source_divergence,
    source_mix,
    token_counts,
    token_files,
)
from demandcast.llm.tables import documents, store


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, whether it fails the base rules, and whether it is kept given its host."""
    measured = quality_rules.with_host(quality_rules.measure(documents(spark, folder)))
    measured = store(measured.select(F.col("document.doc_id").alias("doc_id"), "host", *quality_rules.MEASURES), "quality")
    return quality_rules.judge(measured).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "host", "host_docs", "host_rate")


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines found in ten documents or more are dropped, with a digest of the text that stays."""
    found = line_dedup.drop_frequent_lines(documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document that stays."""
    found = exact_dedup.groups(store(exact_dedup.digests(documents(spark, folder)), "digests"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that each document belongs to, named by its smallest id, which stays."""
    return near_dedup.near_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, folder))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files in order of id, and report each document as read back from them."""
    found = token_files.read_documents(token_files.write_token_files(documents(spark, folder)))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", "path")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secret_scan.find_secrets(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to their sources' target shares, repeated or thinned, in random order."""
    return source_mix.flat(source_mix.mix(documents(spark, folder)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, plain or disguised."""
    return private_data.find_private_data(documents(spark, folder))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(documents(spark, folder))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of each language, its distance to the other sources and the words that tell it apart."""
    return source_divergence.audit(documents(spark, folder))
