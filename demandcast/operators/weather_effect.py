"""Demand in cold and rainy hours against comparable hours without such weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.time import hour_floor

#: Below this temperature an hour is cold, above this rain (in mm) it is one of heavy rain.
COLD_BELOW, HEAVY_ABOVE = 0.0, 5.0


def weather_demand_effect(weather: DataFrame, events: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Mean hourly count per demand, weather and weekday, beside what plain hours of the same month, weekday and hour of day had.

    ``events`` gives for each demand its facts and their time column.  An hour may be both cold and rainy and
    then counts for both; cold or rainy hours without a comparable plain hour are left out.
    """
    counts = None
    for demand, (facts, ts) in events.items():
        found = facts.groupBy(hour_floor(ts).alias("ts")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(demand).alias("demand"), "ts", "n")
        counts = found if counts is None else counts.unionByName(found)
    cold, rainy = F.col("temp_c") < COLD_BELOW, F.col("precip_mm") > HEAVY_ABOVE
    kinds = F.array_compact(F.array(F.when(cold, "cold"), F.when(rainy, "heavy_rain"), F.when(~cold & ~rainy, "plain")))
    hours = weather.where("temp_c is not null and precip_mm is not null").select(
        "ts", kinds.alias("kinds"), F.explode(F.array(*map(F.lit, events))).alias("demand"))
    hours = hours.join(counts, ["demand", "ts"], "left").select(
        "demand", "kinds", F.coalesce("n", F.lit(0)).alias("n"), F.trunc("ts", "month").alias("month"), F.weekday("ts").alias("day_of_week"), F.hour("ts").alias("hour"))
    like = ["demand", "month", "day_of_week", "hour"]
    plain = hours.where(F.array_contains("kinds", "plain")).groupBy(*like).agg(F.avg("n").alias("expected"))
    out = hours.join(plain, like).select("demand", F.explode("kinds").alias("weather"), "day_of_week", "n", "expected").groupBy(
        "demand", "weather", "day_of_week").agg(F.count(F.lit(1)).alias("hours"), F.avg("n").alias("avg_count"), F.avg("expected").alias("expected_count"))
    return out.withColumn("ratio", F.try_divide("avg_count", "expected_count"))
