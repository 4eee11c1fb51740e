"""Studies over the loaded facts: inpatient census, what weather does to demand, capacity plans and past alerts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from demandcast import config
from demandcast.operators import alert_history as history
from demandcast.operators import capacity, census, loading, marts, weather_effect
from demandcast.plans import series
from demandcast.plans.warehouse import EVENT_TS, OpenedWarehouse, Warehouse
from demandcast.session import new_run_dir
from demandcast.sources import storage


def inpatient_census(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Patients in the house per hospital, department and hour, beside the reported occupied beds."""
    wh = Warehouse(spark, base, as_of)
    return census.inpatient_census(wh.fact("admissions"), wh.snapshots, as_of)


def weather_demand_effect(spark: SparkSession, base: str) -> DataFrame:
    """How much cold and heavy rain raise admissions, ER visits and dispatches."""
    wh = Warehouse(spark, base)
    return weather_effect.weather_demand_effect(series.weather(wh), {feed: (wh.fact(feed), ts) for feed, ts in EVENT_TS.items()})


def capacity_plan(spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily peak occupancy of every department for the next ``days`` days, with the beds and staff it calls for."""
    return capacity.capacity_plan(Warehouse(spark, base, as_of).occupancy_hourly, as_of, days)


def alert_history(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                  end: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """When each of the six alerts fired between ``start`` and ``end``; the marts are stored once and read by all rules."""
    wh, root = Warehouse(spark, base, end), new_run_dir(spark, "alert-history")
    tables = {"occupancy_hourly": wh.occupancy_hourly, "er_wait_rolling": wh.er_wait_rolling, loading.FACT_TABLES["dispatch"]: wh.fact("dispatch")}
    wh = OpenedWarehouse(spark, base, end, {name: storage.stored(df, os.path.join(root, name)) for name, df in tables.items()})
    actuals = marts.hourly_actuals(wh.occupancy_hourly, wh.er_wait_rolling, wh.fact("dispatch"))
    instants = history.Instants(start, end)
    values = history.alert_values(wh.occupancy_hourly, wh.er_wait_rolling, wh.ambulance_by_zone_hour, wh.raw("predictions"), actuals, instants)
    return history.alert_episodes(values, instants)
