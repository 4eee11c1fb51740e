"""Column expressions used inside the operators (all native Spark functions)."""

from demandcast.functions.hashing import hmac_sha256_hex, row_hash, surrogate_key
from demandcast.functions.numeric import (
    approx_percentile,
    exact_percentile,
    round_half_up,
    safe_div,
)
from demandcast.functions.time import (
    calendar_dim,
    day_of_week,
    hour_floor,
    hours_between,
    in_calendar,
    is_us_holiday,
    month_floor,
    season,
    shift_of,
    time_key,
    ts_lit,
)

__all__ = [
    "approx_percentile",
    "calendar_dim",
    "day_of_week",
    "exact_percentile",
    "hmac_sha256_hex",
    "hour_floor",
    "hours_between",
    "in_calendar",
    "is_us_holiday",
    "month_floor",
    "round_half_up",
    "row_hash",
    "safe_div",
    "season",
    "shift_of",
    "surrogate_key",
    "time_key",
    "ts_lit",
]
