"""The warehouse as one lazy plan over a landing folder.

``Warehouse`` wires the operators together: raw feeds -> dimensions ->
classified batches -> facts and snapshots -> staged views -> marts.  Every
attribute is a lazily built DataFrame; nothing executes until a caller acts,
so a query that needs one mart only plans (and scans) what that mart reads.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import config
from demandcast.operators import dimensions as dims
from demandcast.operators import loading, marts
from demandcast.sources import storage
from demandcast.sources.feeds import read_feed

#: Event time column of each event feed.
EVENT_TS = {"admissions": "admit_ts", "er_visits": "arrival_ts", "dispatch": "dispatch_ts"}


class Warehouse:
    """Facts, dimensions and marts derived from one landing folder."""

    def __init__(self, spark: SparkSession, base: str, as_of: dt.datetime = config.DEFAULT_AS_OF,
                 raw_filter: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self._overrides = dict(raw_filter or {})

    # --- raw feeds ---------------------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        """A landed feed (or the frame given for it at construction)."""
        if name in self._overrides:
            return self._overrides[name]
        return read_feed(self.spark, self.base, name)

    @cached_property
    def lookups(self) -> loading.Lookups:
        """Reference keys the loads resolve against: every id the registers name."""
        return loading.Lookups(
            hospitals=self.raw("hospitals").select("hospital_id"),
            patients=self.raw("patients").select("patient_pseudo_id"),
            diagnoses=self.raw("diagnoses").select("icd10_code"),
        )

    # --- dimensions --------------------------------------------------------------------

    @cached_property
    def hospital_dim(self) -> DataFrame:
        return dims.hospital_scd2(self.raw("hospitals"))

    @cached_property
    def staff_dim(self) -> DataFrame:
        return dims.staff_scd2(self.raw("staff"))

    @cached_property
    def diagnosis_dim(self) -> DataFrame:
        return dims.diagnosis_dimension(self.raw("diagnoses"))

    def patient_dim(self, key: bytes | str) -> DataFrame:
        return dims.patient_dimension(self.raw("patients"), key)

    # --- loads -------------------------------------------------------------------------

    def classified(self, feed: str) -> tuple[DataFrame, DataFrame]:
        """(distinct rows with per-copy outcome counts, batches with watermarks)."""
        cache = self.__dict__.setdefault("_classified", {})
        if feed not in cache:
            cache[feed] = loading.classify_events(self.raw(feed), feed, EVENT_TS[feed], self.lookups)
        return cache[feed]

    def fact(self, feed: str) -> DataFrame:
        """The loaded fact of an event feed."""
        rows, _ = self.classified(feed)
        return loading.FACT_PROJECTIONS[feed](rows.where(F.col("n_loaded") == 1))

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        return loading.classify_snapshots(self.raw("utilization"), self.lookups)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Bed snapshots, one per hospital, department and hour (latest landed write)."""
        valid = self.snapshot_rows.where(F.size("reasons") == 0)
        return loading.latest_snapshots(valid).drop("landed_at")

    # --- staging and marts -------------------------------------------------------------

    @cached_property
    def staged_admissions(self) -> DataFrame:
        return marts.stage_admissions(self.fact("admissions"), self.as_of)

    @cached_property
    def occupancy_hourly(self) -> DataFrame:
        return marts.occupancy_hourly(self.snapshots, self.hospital_dim)

    @cached_property
    def er_wait_rolling(self) -> DataFrame:
        return marts.er_wait_rolling(self.fact("er_visits"))

    @cached_property
    def ambulance_by_zone_hour(self) -> DataFrame:
        return marts.ambulance_by_zone_hour(self.fact("dispatch"))

    @cached_property
    def admissions_by_diagnosis_month(self) -> DataFrame:
        return marts.admissions_by_diagnosis_month(self.staged_admissions, self.diagnosis_dim)

    @cached_property
    def forecast_vs_actual(self) -> DataFrame:
        actuals = marts.hourly_actuals(self.occupancy_hourly, self.er_wait_rolling, self.fact("dispatch"))
        return marts.forecast_vs_actual(self.raw("predictions"), actuals, self.as_of)


class OpenedWarehouse(Warehouse):
    """A warehouse with some tables given, as stored ones; everything else is derived from these.

    ``tables`` names event facts as they are stored and other tables as the attributes of :class:`Warehouse`.
    """

    def __init__(self, spark: SparkSession, base: str, as_of: dt.datetime, tables: dict[str, DataFrame],
                 raw_filter: dict[str, DataFrame] | None = None):
        super().__init__(spark, base, as_of, raw_filter)
        self.tables = tables
        # A cached property reads the instance's own value first.
        vars(self).update({name: df for name, df in tables.items() if name not in loading.FACT_TABLES.values()})

    def fact(self, feed: str) -> DataFrame:
        given = self.tables.get(loading.FACT_TABLES[feed])
        return super().fact(feed) if given is None else given


def with_stored_facts(wh: Warehouse, root: str) -> OpenedWarehouse:
    """The same warehouse with its facts and snapshots stored below ``root``, so that several tables made from them load the feeds once."""
    tables = {loading.FACT_TABLES[feed]: wh.fact(feed) for feed in EVENT_TS} | {"snapshots": wh.snapshots}
    tables = {name: storage.stored(df, os.path.join(root, name)) for name, df in tables.items()}
    return OpenedWarehouse(wh.spark, wh.base, wh.as_of, tables, wh._overrides)


def with_stored_loads(wh: Warehouse, root: str) -> Warehouse:
    """The same warehouse with its classified event rows stored below ``root``: facts, marts and late rows then load each feed once."""
    kept = Warehouse(wh.spark, wh.base, wh.as_of, wh._overrides)
    for feed in EVENT_TS:
        rows, marks = wh.classified(feed)
        kept.__dict__.setdefault("_classified", {})[feed] = storage.stored(rows, os.path.join(root, feed)), marks
    return kept
