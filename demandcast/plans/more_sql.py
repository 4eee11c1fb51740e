"""Reference SQL (DuckDB dialect) for forecast, alert, quality, weather and series queries."""

from __future__ import annotations

from demandcast.operators.quality import RAW_SUITES, Rule
from demandcast.plans.load_sql import SNAPSHOTS_CTE, admission_fact_cte, dispatch_fact_cte, er_fact_cte, with_ctes
from demandcast.plans.reporting_sql import (
    AMBULANCE_CTE,
    AS_OF,
    CURRENT_HOSPITAL_CTE,
    ER_ROLLING_CTE,
    OCCUPANCY_CTE,
    is_holiday,
    trunc,
    utc,
)

FVA_CTE = f"""
latest AS (
  SELECT model_name, entity, forecast_ts, predicted_at, yhat, yhat_lower, yhat_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, entity, forecast_ts
      ORDER BY predicted_at DESC, yhat DESC, yhat_lower DESC NULLS LAST, yhat_upper DESC NULLS LAST) AS rk
    FROM predictions) WHERE rk = 1
),
occ_actual AS (
  SELECT hospital_id AS entity, snapshot_ts AS ts, avg(CAST(occupancy_rate AS DOUBLE)) AS actual
  FROM occupancy GROUP BY ALL
),
amb_actual AS (
  SELECT hospital_id AS entity, {trunc('hour', 'dispatch_ts')} AS ts, CAST(count(*) AS DOUBLE) AS actual
  FROM dsp_fact WHERE hospital_id IS NOT NULL GROUP BY ALL
),
fva0 AS (
  SELECT l.*,
    CASE WHEN l.model_name = 'occupancy' THEN o.actual
         WHEN l.model_name = 'er_wait' THEN e.avg_wait_minutes
         WHEN l.model_name = 'ambulance' AND l.forecast_ts < {AS_OF} THEN coalesce(a.actual, 0.0) END AS actual
  FROM latest l
  LEFT JOIN occ_actual o ON l.model_name = 'occupancy' AND o.entity = l.entity AND o.ts = l.forecast_ts
  LEFT JOIN er_rolling e ON l.model_name = 'er_wait' AND e.hospital_id = l.entity AND e.hour_bucket = l.forecast_ts
  LEFT JOIN amb_actual a ON l.model_name = 'ambulance' AND a.entity = l.entity AND a.ts = l.forecast_ts
),
fva AS (
  SELECT *, CASE WHEN actual IS NULL OR actual = 0 THEN NULL ELSE abs(yhat - actual) / abs(actual) END AS ape
  FROM fva0
)"""


def _fva(select: str) -> str:
    return with_ctes(SNAPSHOTS_CTE, CURRENT_HOSPITAL_CTE, OCCUPANCY_CTE, er_fact_cte(), ER_ROLLING_CTE,
                     dispatch_fact_cte(), AMBULANCE_CTE, FVA_CTE) + "\n" + select


FORECAST_VS_ACTUAL_SQL = _fva(
    "SELECT model_name, entity, forecast_ts, predicted_at, yhat, yhat_lower, yhat_upper, actual, ape FROM fva")

FORECAST_METRICS_SQL = _fva(
    "SELECT model_name, entity, count(*) AS n, sqrt(avg((actual - yhat) * (actual - yhat))) AS rmse,"
    " avg(CASE WHEN abs(actual) > 1e-6 THEN abs((actual - yhat) / actual) END) AS mape,"
    " avg(CASE WHEN yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL THEN"
    "   CASE WHEN actual BETWEEN yhat_lower AND yhat_upper THEN 1.0 ELSE 0.0 END END) AS pi_coverage"
    " FROM fva WHERE actual IS NOT NULL GROUP BY model_name, entity"
)

ROLLING_MAPE_SQL = _fva(
    f"SELECT model_name, avg(ape) AS mape, count(ape) AS n FROM fva"
    f" WHERE forecast_ts >= {AS_OF} - INTERVAL 7 DAYS GROUP BY model_name"
)


def _alert(name: str, value_sql: str, threshold: float) -> str:
    return (f"SELECT '{name}' AS alert, CAST(({value_sql}) AS DOUBLE) AS value, CAST({threshold} AS DOUBLE)"
            f" AS threshold, coalesce(({value_sql}) > {threshold}, false) AS fired")


ALERT_RULES_SQL = _fva(
    " UNION ALL ".join([
        _alert("capacity", f"SELECT count(*) FILTER (WHERE occupancy_rate >= 0.85) FROM occupancy"
                           f" WHERE snapshot_ts >= {AS_OF} - INTERVAL 1 HOUR", 0),
        _alert("critical_capacity", f"SELECT count(*) FILTER (WHERE occupancy_rate >= 0.95) FROM occupancy"
                                    f" WHERE snapshot_ts >= {AS_OF} - INTERVAL 1 HOUR", 0),
        _alert("wait_spike", f"SELECT max(CASE WHEN wait_7d_rolling_avg = 0 THEN NULL"
                             f" ELSE avg_wait_minutes / wait_7d_rolling_avg END) FROM er_rolling"
                             f" WHERE hour_bucket >= {AS_OF} - INTERVAL 2 HOURS", 1.5),
        _alert("surge", f"SELECT max(yhat_upper) FROM predictions WHERE model_name = 'occupancy'"
                        f" AND forecast_ts BETWEEN {AS_OF} AND {AS_OF} + INTERVAL 4 HOURS", 0.9),
        _alert("drift", f"SELECT avg(ape) FROM fva WHERE forecast_ts >= {AS_OF} - INTERVAL 7 DAYS", 0.15),
        _alert("response", f"SELECT max(p90_response_minutes) FROM amb WHERE hour_bucket >= {AS_OF} - INTERVAL 3 HOURS",
               20),
    ])
)


def _rule_sql(table: str, r: Rule) -> str:
    c = r.column
    if r.kind == "unique":
        return (f"SELECT '{table}' AS source_table, '{r.name}' AS rule,"
                f" CAST(coalesce(sum(n), 0) AS BIGINT) AS checked,"
                f" CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS failed, {r.mostly} AS mostly"
                f" FROM (SELECT {c}, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})")
    if r.kind == "not_null":
        checked, bad = "true", f"{c} IS NULL"
    elif r.kind == "pair":
        checked, bad = f"{c} IS NOT NULL AND {r.args[0]} IS NOT NULL", f"{c} < {r.args[0]}"
    else:
        checked = f"{c} IS NOT NULL"
        if r.kind == "in_set":
            bad = f"{c} NOT IN ({', '.join(repr(v) for v in r.args)})"
        elif r.kind == "regex":
            bad = f"NOT regexp_matches({c}, '{r.args[0]}')"
        else:
            bad = f"NOT ({c} BETWEEN {r.args[0]} AND {r.args[1]})"
    return (f"SELECT '{table}' AS source_table, '{r.name}' AS rule,"
            f" count(*) FILTER (WHERE {checked}) AS checked,"
            f" count(*) FILTER (WHERE ({checked}) AND coalesce({bad}, false)) AS failed, {r.mostly} AS mostly"
            f" FROM {table}")


RAW_SUITE_REPORT_SQL = (
    "SELECT source_table, rule, checked, failed,"
    " checked = 0 OR (checked - failed) / checked >= mostly AS passed FROM ("
    + " UNION ALL ".join(_rule_sql(t, r) for t, rules in RAW_SUITES.items() for r in rules)
    + ")"
)

_ORPHAN_CHECKS = [
    ("admissions", "hospital_id", "SELECT hospital_id FROM hospitals"),
    ("er_visits", "hospital_id", "SELECT hospital_id FROM hospitals"),
    ("utilization", "hospital_id", "SELECT hospital_id FROM hospitals"),
    ("dispatch", "hospital_id", "SELECT hospital_id FROM hospitals"),
    ("admissions", "patient_pseudo_id", "SELECT patient_pseudo_id FROM patients"),
    ("er_visits", "patient_pseudo_id", "SELECT patient_pseudo_id FROM patients"),
    ("admissions", "icd10_code", "SELECT icd10_code FROM diagnoses"),
    ("admissions", "department_id", "SELECT unnest(['ED', 'ICU', 'MED', 'SUR', 'PED'])"),
    ("utilization", "department_id", "SELECT unnest(['ED', 'ICU', 'MED', 'SUR', 'PED'])"),
]

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{c}' AS key_column, count(*) AS orphan_rows,"
    f" count(DISTINCT {c}) AS orphan_values FROM {t}"
    f" WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT k FROM ({src}) AS s(k) WHERE k IS NOT NULL)"
    for t, c, src in _ORPHAN_CHECKS
)


def _fresh(name: str, table: str, ts: str) -> str:
    age = f"(epoch_us({AS_OF}) - epoch_us(max({ts}))) / 3600000000.0"
    return (f"SELECT '{name}' AS source_table, max({ts}) AS newest, {age} AS age_hours,"
            f" CASE WHEN max({ts}) IS NULL OR {age} > 6 THEN 'error' WHEN {age} > 2 THEN 'warn' ELSE 'pass' END"
            f" AS status FROM {table} WHERE {ts} <= {AS_OF}")


SOURCE_FRESHNESS_SQL = with_ctes(admission_fact_cte(), er_fact_cte(), SNAPSHOTS_CTE, dispatch_fact_cte()) + "\n" + (
    " UNION ALL ".join([
        _fresh("admission_facts", "adm_fact", "admit_ts"),
        _fresh("er_visit_facts", "er_fact", "arrival_ts"),
        _fresh("utilization_snapshots", "snapshots", "snapshot_ts"),
        _fresh("dispatch_facts", "dsp_fact", "dispatch_ts"),
    ])
)

WEATHER_CTE = """
wp AS (SELECT fetched_at, CAST(payload AS JSON) AS j FROM weather_payloads WHERE json_valid(payload)),
wx AS (
  SELECT fetched_at, j, unnest(range(CAST(json_array_length(j, '$.hourly.time') AS BIGINT))) AS i FROM wp
  WHERE json_type(j, '$.hourly.time') = 'ARRAY'
),
wr AS (
  SELECT fetched_at,
    strptime(json_extract_string(j, '$.hourly.time[' || i || ']'), '%Y-%m-%dT%H:%M') AS ts,
    TRY_CAST(json_extract_string(j, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temp_c,
    TRY_CAST(json_extract_string(j, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS precip_mm
  FROM wx
),
weather AS (
  SELECT timezone('UTC', ts) AS ts,
    arg_max(temp_c, fetched_at) FILTER (WHERE temp_c IS NOT NULL) AS temp_c,
    arg_max(precip_mm, fetched_at) FILTER (WHERE precip_mm IS NOT NULL) AS precip_mm
  FROM wr WHERE ts IS NOT NULL GROUP BY ts
)"""

WEATHER_HOURLY_SQL = with_ctes(WEATHER_CTE) + "\nSELECT ts, temp_c, precip_mm FROM weather"

OCCUPANCY_SERIES_SQL = with_ctes(SNAPSHOTS_CTE, CURRENT_HOSPITAL_CTE, OCCUPANCY_CTE, WEATHER_CTE) + f"""
, s AS (
  SELECT o.hospital_id AS entity, o.snapshot_ts AS ts, avg(CAST(o.occupancy_rate AS DOUBLE)) AS y
  FROM occupancy o GROUP BY ALL
), t AS (SELECT s.*, w.temp_c FROM s LEFT JOIN weather w ON w.ts = s.ts)
SELECT entity, ts, y, coalesce(temp_c, avg(temp_c) OVER (PARTITION BY entity)) AS temp_c,
  CAST(hour({utc('ts')}) AS INTEGER) AS hour, CAST(isodow({utc('ts')}) - 1 AS INTEGER) AS day_of_week,
  CAST(month({utc('ts')}) AS INTEGER) AS month, CAST(isodow({utc('ts')}) >= 6 AS INTEGER) AS is_weekend,
  CAST({is_holiday('ts')} AS INTEGER) AS is_holiday, CAST(month({utc('ts')}) IN (12, 1, 2) AS INTEGER) AS is_winter
FROM t"""

ER_WAIT_SERIES_SQL = with_ctes(er_fact_cte(), ER_ROLLING_CTE) + (
    "\nSELECT hospital_id AS entity, hour_bucket AS ts, avg_wait_minutes AS y FROM er_rolling")

MORE_SQL = {
    "forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "rolling_mape": ROLLING_MAPE_SQL,
    "alert_rules": ALERT_RULES_SQL,
    "raw_suite_report": RAW_SUITE_REPORT_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "weather_hourly": WEATHER_HOURLY_SQL,
    "occupancy_series": OCCUPANCY_SERIES_SQL,
    "er_wait_series": ER_WAIT_SERIES_SQL,
}
