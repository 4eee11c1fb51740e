"""Domain constants of the hospital demand warehouse.

These are the values the warehouse's rules and marts are defined by.  They are
parameters of the operators; the functions in ``plans`` pass these defaults.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

#: Default evaluation instant of the dashboards, alerts and forecasts.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)

#: Watermark before any batch of an event feed was loaded.
INITIAL_WATERMARK = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)

#: Upper end of an open Type 2 validity interval.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0)

#: Rows older than the feed watermark minus this many hours are late.
LATE_GRACE_HOURS = 48

#: The five departments: id, display name.
DEPARTMENTS = [
    ("ED", "Emergency"),
    ("ICU", "Intensive Care"),
    ("MED", "Internal Medicine"),
    ("SUR", "Surgery"),
    ("PED", "Pediatrics"),
]
DEPARTMENT_IDS = [d for d, _ in DEPARTMENTS]

#: Hospital register attributes tracked by the Type 2 dimension, hashed in this order.
HOSPITAL_TRACKED = ["name", "region", "bed_capacity", "trauma_level"]
#: Staff register attributes tracked by the Type 2 dimension, hashed in this order.
STAFF_TRACKED = ["role", "seniority", "fte", "department_id"]

STAFF_ROLES = ["physician", "nurse", "paramedic", "technician", "admin"]
STAFF_SENIORITY = ["junior", "mid", "senior"]
PATIENT_SEX = ["F", "M", "O"]
AGE_BANDS = ["0-17", "18-39", "40-64", "65-79", "80+"]

#: Occupancy rate at or above which a snapshot is a capacity alert, and a critical one.
CAPACITY_THRESHOLD = 0.85
CRITICAL_THRESHOLD = 0.95

#: ER waits above this many minutes are capped in the marts.
WAIT_CAP_MINUTES = 1440

#: Dead-letter reason for rows beyond the late grace window.
LATE_REASON = "late_arrival: older than 48h grace window"

#: Batch id given to dead letters whose row carried none.
ZERO_BATCH_ID = "00000000-0000-0000-0000-000000000000"

#: Forecast models: name, target column written to predictions.
MODEL_TARGETS = {
    "occupancy": "occupancy_rate",
    "er_wait": "avg_wait_minutes",
    "ambulance": "dispatch_count",
}

#: Accuracy target: a 7-day MAPE strictly above this retrains every model.
DRIFT_THRESHOLD = 0.15
