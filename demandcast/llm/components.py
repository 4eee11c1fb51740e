"""Connected components of a table of links, by alternating star contractions.

Each round lets every node point its neighbours to the smallest id it knows, once
towards larger neighbours and once towards smaller ones.  Links never grow in
number, and chains shorten by a constant factor a round, so long chains end after
logarithmically many rounds.  Only whether all components are stars reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import store


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """One star step on links ``(a, b)`` with a < b."""
    if larger:
        seen = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        seen = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    pairs = seen.join(least, "u")
    if larger:
        moved = pairs.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = pairs.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.where("a < b").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every id is either the smallest of its component or linked with that one alone."""
    roles = links.select(F.col("a").alias("id"), F.lit(0).alias("under")).unionByName(links.select(F.col("b").alias("id"), F.lit(1).alias("under")))
    return roles.groupBy("id").agg(F.sum("under").alias("under"), F.count(F.lit(1)).alias("links")).where("under > 0 and links > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every linked id but the smallest of its component, which is the component's name."""
    links = store(links.where("a < b").select("a", "b").distinct(), "links")
    while not _all_stars(links):
        links = store(_contract(_contract(links, larger=True), larger=False), "links")
    return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
