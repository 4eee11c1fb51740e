"""demandcast: hospital demand and capacity analytics as Spark DataFrame operators.

The package turns raw operational feeds (ER visits, admissions, ambulance
dispatches, bed snapshots and reference registers) into an idempotent star
schema, hourly marts, dashboard and alert queries, quality reports, forecasts
and privacy-safe extracts.  Every operator takes and returns DataFrames so
Catalyst plans a whole job as one query; only the jobs in ``plans`` write.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
