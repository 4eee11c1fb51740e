"""How full each department will be at its daily peak, and the beds and staff that this calls for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast import config
from demandcast.functions.time import day_of_week, ts_lit

UNIT = ["hospital_id", "department_id"]
#: Standard normal quantile of a two-sided 90% interval.
Z90 = 1.6448536269514722
#: After how many days a daily peak counts half as much for the forecast.
HALF_LIFE_DAYS = 7


def extra_beds(peak: Column, beds: Column, limit: float = config.CAPACITY_THRESHOLD) -> Column:
    """The fewest beds to add so that the patients at ``peak`` fill less than ``limit`` of all beds."""
    about = F.floor(peak * beds / F.lit(limit) - beds).cast("int")
    # Rounding can put the estimate one off, so the condition itself decides among its neighbours.
    near = F.sequence(F.greatest(F.lit(0), about - 1), F.greatest(F.lit(0), about + 2))
    return F.get(F.filter(near, lambda more: F.try_divide(peak * beds, beds + more) < F.lit(limit)), 0)


def unit_profiles(occ: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per unit: the recent level of its daily peaks, the mean of each weekday, their spread, and its latest beds and staffing.

    Rows are reduced to days, then weekdays, then units, so a task never holds more of a unit than seven rows.
    """
    cut = ts_lit(as_of)
    ratio = F.when(F.col("snapshot_ts") >= cut - F.expr("INTERVAL 28 DAYS"), F.col("patients_per_staff"))
    days = occ.where(F.col("snapshot_ts") < cut).groupBy(*UNIT, F.to_date("snapshot_ts").alias("day")).agg(
        F.max("occupancy_rate").cast("double").alias("peak"), F.sum(ratio).alias("ratios"), F.count(ratio).alias("n_ratios"),
        F.max(F.struct("snapshot_ts", "beds_total")).alias("latest"))
    weight = F.when(F.col("peak").isNotNull(), F.pow(F.lit(2.0), F.date_diff("day", F.to_date(cut)) / F.lit(HALF_LIFE_DAYS)))
    weekdays = days.withColumn("weight", weight).groupBy(*UNIT, day_of_week("day").alias("weekday")).agg(
        F.count("peak").alias("n"), F.avg("peak").alias("mean"), (F.var_pop("peak") * F.count("peak")).alias("within"),
        F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("peak")).alias("weighted"),
        F.sum("ratios").alias("ratios"), F.sum("n_ratios").alias("n_ratios"), F.max("latest").alias("latest"))
    units = weekdays.groupBy(*UNIT).agg(
        F.sum("n").alias("n"), F.sum("within").alias("within"), F.avg("mean").alias("mean"),
        F.try_divide(F.sum("weighted"), F.sum("weight")).alias("level"), F.try_divide(F.sum(F.col("weight") * F.col("mean")), F.sum("weight")).alias("usual"),
        (F.var_pop("mean") * F.sum("n")).alias("between"), F.count("mean").alias("k"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "mean"))).alias("weekdays"),
        F.try_divide(F.sum("ratios").cast("double"), F.sum("n_ratios")).alias("patients_per_staff"), F.max("latest").getField("beds_total").alias("beds_total"))
    # Weekday differences count as far as they exceed what chance alone would give.
    noise = F.try_divide(F.col("within"), F.col("n") - F.col("k")) * (F.col("k") - 1)
    trust = F.greatest(F.lit(0.0), F.coalesce(1 - F.try_divide(noise, F.col("between")), F.lit(0.0)))
    variance = F.when(F.col("n") > 1, (F.col("within") + F.col("between")) / (F.col("n") - 1))
    # A unit seen on one day only takes the spread of its department in other hospitals.
    alike = F.avg(variance).over(Window.partitionBy("department_id"))
    return units.select(*UNIT, F.coalesce("level", "mean").alias("level"), F.coalesce("usual", "mean").alias("usual"), "weekdays", "beds_total", "patients_per_staff", trust.alias("trust"),
                        (F.lit(Z90) * F.sqrt(F.coalesce(variance, alike) * (1 + F.try_divide(F.lit(1), F.col("n"))))).alias("half"))


def capacity_plan(occ: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Forecast the peak occupancy of every department for each of the next ``days`` days, with a 90% interval.

    The forecast is the recent level of the unit's daily peaks, moved by how far the weekday differs from the days
    behind that level.  Where nothing tells the spread, the interval is the whole range from 0 to 1.
    """
    first = F.to_date(ts_lit(as_of))
    ahead = unit_profiles(occ, as_of).withColumn("day", F.explode(F.sequence(first, F.date_add(first, days - 1))))
    own = F.coalesce(F.element_at("weekdays", day_of_week("day")), F.col("usual"))
    moved = F.col("level") + F.col("trust") * (own - F.col("usual"))
    ahead = ahead.withColumn("peak", F.when(moved.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), moved))))
    half, peak, beds = F.coalesce("half", F.lit(1.0)), F.col("peak"), F.col("beds_total")
    known = lambda bound: F.when(peak.isNotNull(), bound)
    return ahead.select(
        *UNIT, "day", "peak", known(F.greatest(F.lit(0.0), peak - half)).alias("peak_lower"),
        known(F.least(F.lit(1.0), peak + half)).alias("peak_upper"),
        beds.cast("int").alias("beds_total"), extra_beds(peak, beds).alias("extra_beds"), "patients_per_staff",
        F.ceil(F.try_divide(peak * beds, F.col("patients_per_staff"))).cast("int").alias("staff_needed"))
