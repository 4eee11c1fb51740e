"""Readmissions: was a patient discharged from another stay shortly before being admitted?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW = ["source_record_id", "admit_ts"]


def readmission_flags(facts: DataFrame, days: int = 30) -> DataFrame:
    """``source_record_id, admit_ts, patient_pseudo_id, previous_discharge, is_readmission``, one row per fact.

    Each patient's admissions and discharges are put in one order, along which the latest discharge is
    carried to the next admissions.  Discharges stand before admissions of the same instant, unless that
    stay also began then, as only earlier stays count.  Where the carried discharge is of the very stay
    being admitted (one record with several admission times), the patient's other stays are searched.
    """
    stays = facts.select(*ROW, "patient_pseudo_id", "discharge_ts")
    ends = F.col("discharge_ts") >= F.col("admit_ts")
    events = F.array(
        F.struct(F.col("admit_ts").alias("ts"), F.lit(1).alias("kind")),
        F.struct(F.when(ends, F.col("discharge_ts")).alias("ts"), F.when(F.col("discharge_ts") > F.col("admit_ts"), 0).otherwise(2).alias("kind")))
    lined = stays.select("*", F.inline(F.filter(events, lambda e: e["ts"].isNotNull())))
    order = Window.partitionBy("patient_pseudo_id").orderBy("ts", "kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("kind") != 1, F.struct("ts", F.col("source_record_id").alias("record")))).over(order)
    carried = lined.withColumn("latest", latest).where("kind = 1").select(
        *ROW, "patient_pseudo_id", F.col("latest.ts").alias("previous_discharge"), (F.col("latest.record") == F.col("source_record_id")).alias("own"))
    own = carried.where("own").select(*ROW, "patient_pseudo_id")
    others = stays.where(ends).select("patient_pseudo_id", F.col("source_record_id").alias("record"), F.col("admit_ts").alias("began"), "discharge_ts")
    searched = own.join(others, "patient_pseudo_id").where("record != source_record_id and began < admit_ts and discharge_ts <= admit_ts")
    searched = searched.groupBy(*ROW).agg(F.max("discharge_ts").alias("other_discharge"))
    found = carried.join(searched, ROW, "left").withColumn("previous_discharge", F.when(F.col("own"), F.col("other_discharge")).otherwise(F.col("previous_discharge")))
    recent = F.col("previous_discharge") >= F.col("admit_ts") - F.expr(f"INTERVAL {24 * days} HOURS")
    return found.select(*ROW, "patient_pseudo_id", "previous_discharge", F.coalesce(recent, F.lit(False)).alias("is_readmission"))
