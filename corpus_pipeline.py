"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with
the columns they came with; the last returns the pieces of the packed sequences.  Between
stages the documents are written to the shared folder, so each stage starts from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import exact_dedup, near_dedup, packing, quality_rules, source_mix
from demandcast.llm.tables import documents, store


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.kept_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.kept_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_dedup.kept_documents(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the target shares."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mixture", source_mixture),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
