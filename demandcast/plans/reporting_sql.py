"""Reference SQL (DuckDB dialect) for the mart, dashboard and quality queries.

Built from the load SQL's CTEs so each statement runs over the landed tables
alone.  Times are compared and bucketed in UTC whatever the session zone.
"""

from __future__ import annotations

from demandcast.plans.load_sql import (
    SNAPSHOTS_CTE,
    admission_fact_cte,
    dispatch_fact_cte,
    er_fact_cte,
    with_ctes,
)

AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def utc(col: str) -> str:
    """The instant as a naive UTC timestamp (for calendar parts and truncation)."""
    return f"({col} AT TIME ZONE 'UTC')"


def instant(naive: str) -> str:
    """A naive UTC timestamp back to an instant."""
    return f"({naive} AT TIME ZONE 'UTC')"


def trunc(part: str, col: str) -> str:
    return instant(f"date_trunc('{part}', {utc(col)})")


def is_holiday(col: str) -> str:
    """US federal holidays with observed days, as in ``functions.time.is_us_holiday``."""
    d = f"CAST({utc(col)} AS DATE)"
    wd = f"(isodow({d}) - 1)"
    fixed = [(1, 1, 1870), (6, 19, 2021), (7, 4, 1870), (11, 11, 1938), (12, 25, 1870)]
    floating = [(1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31), (9, 0, 1, 7), (10, 0, 8, 14), (11, 3, 22, 28)]

    def on(day_expr: str, m: int, dd: int, since: int) -> str:
        return f"(month({day_expr}) = {m} AND day({day_expr}) = {dd} AND year({day_expr}) >= {since})"

    conds = []
    for m, dd, since in fixed:
        conds.append(on(d, m, dd, since))
        conds.append(f"({wd} = 4 AND {on(f'({d} + INTERVAL 1 DAY)', m, dd, since)})")
        conds.append(f"({wd} = 0 AND {on(f'({d} - INTERVAL 1 DAY)', m, dd, since)})")
    for m, w, lo, hi in floating:
        conds.append(f"(month({d}) = {m} AND {wd} = {w} AND day({d}) BETWEEN {lo} AND {hi})")
    return "(" + " OR ".join(conds) + ")"


HOSPITAL_VALID = """name IS NOT NULL AND region IS NOT NULL AND bed_capacity IS NOT NULL AND bed_capacity > 0
  AND (trauma_level IS NULL OR trauma_level BETWEEN 1 AND 5) AND hospital_id IS NOT NULL"""

CURRENT_HOSPITAL_CTE = f"""
cur_hosp AS (
  SELECT hospital_id, region FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY received_at DESC, name DESC, region DESC,
      bed_capacity DESC, trauma_level DESC NULLS LAST) AS rk
    FROM hospitals WHERE {HOSPITAL_VALID}
  ) WHERE rk = 1
)"""

DIAGNOSIS_CTE = """
diag_dim AS (
  SELECT icd10_code, description, chapter, is_chronic FROM (
    SELECT *, row_number() OVER (PARTITION BY icd10_code ORDER BY updated_at DESC, description DESC,
      is_chronic DESC) AS rk
    FROM diagnoses WHERE chapter IS NOT NULL AND icd10_code IS NOT NULL
  ) WHERE rk = 1
)"""

_TS = "snapshot_ts"
OCCUPANCY_CTE = f"""
occ AS (
  SELECT s.snapshot_ts,
    CAST(strftime({utc(_TS)}, '%Y%m%d%H') AS INTEGER) AS time_key,
    s.hospital_id, c.region, s.department_id,
    CASE s.department_id WHEN 'ED' THEN 'Emergency' WHEN 'ICU' THEN 'Intensive Care'
      WHEN 'MED' THEN 'Internal Medicine' WHEN 'SUR' THEN 'Surgery' WHEN 'PED' THEN 'Pediatrics' END
      AS department_name,
    s.beds_total, least(s.beds_occupied, s.beds_total) AS beds_occupied, s.staff_on_shift,
    CAST(((CAST(least(s.beds_occupied, s.beds_total) AS BIGINT) * 20000 + s.beds_total) // (2 * s.beds_total))
      * 0.0001 AS DECIMAL(5,4)) AS occupancy_rate,
    CASE WHEN s.staff_on_shift = 0 THEN NULL ELSE
      CAST(((CAST(least(s.beds_occupied, s.beds_total) AS BIGINT) * 200 + s.staff_on_shift)
        // (2 * s.staff_on_shift)) * 0.01 AS DECIMAL(8,2)) END AS patients_per_staff,
    CAST(hour({utc(_TS)}) AS SMALLINT) AS hour,
    CAST(isodow({utc(_TS)}) - 1 AS SMALLINT) AS day_of_week,
    CASE WHEN month({utc(_TS)}) IN (12, 1, 2) THEN 'winter' WHEN month({utc(_TS)}) IN (3, 4, 5) THEN 'spring'
      WHEN month({utc(_TS)}) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
    isodow({utc(_TS)}) >= 6 AS is_weekend,
    {is_holiday(_TS)} AS is_holiday
  FROM snapshots s JOIN cur_hosp c USING (hospital_id)
  WHERE s.beds_total > 0 AND s.department_id IN ('ED', 'ICU', 'MED', 'SUR', 'PED')
    AND date_trunc('hour', {utc(_TS)}) BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2027-12-31 23:00:00'
),
occupancy AS (SELECT *, occupancy_rate >= 0.85 AS is_capacity_alert FROM occ)"""

ER_ROLLING_CTE = f"""
er_hourly AS (
  SELECT {trunc('hour', 'arrival_ts')} AS hour_bucket, hospital_id, count(*) AS visit_count,
    avg(CAST(least(wait_minutes, 1440) AS DOUBLE)) AS avg_wait_minutes,
    quantile_cont(CAST(least(wait_minutes, 1440) AS DOUBLE), 0.9) AS p90_wait_minutes
  FROM er_fact GROUP BY ALL
),
er_rolling AS (
  SELECT *, avg(avg_wait_minutes) OVER (PARTITION BY hospital_id ORDER BY hour_bucket
    ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS wait_7d_rolling_avg
  FROM er_hourly
)"""

AMBULANCE_CTE = f"""
amb AS (
  SELECT {trunc('hour', 'dispatch_ts')} AS hour_bucket, zone, count(*) AS dispatch_count,
    avg(CAST(response_minutes AS DOUBLE)) AS avg_response_minutes,
    quantile_cont(CAST(response_minutes AS DOUBLE), 0.9) AS p90_response_minutes,
    avg(CAST(temp_c AS DOUBLE)) AS avg_temp_c, sum(CAST(precip_mm AS DOUBLE)) AS total_precip_mm
  FROM dsp_fact GROUP BY ALL
)"""

STAGED_ADMISSIONS_CTE = f"""
staged AS (
  SELECT source_record_id, admit_ts, discharge_ts, hospital_id, department_id, patient_pseudo_id, icd10_code,
    coalesce(CAST(los_hours AS DOUBLE), (epoch_us(discharge_ts) - epoch_us(admit_ts)) / 3600000000.0) AS los_hours
  FROM adm_fact WHERE admit_ts <= {AS_OF}
)"""

BY_DIAGNOSIS_CTE = f"""
by_diag AS (
  SELECT {trunc('month', 'admit_ts')} AS month, s.icd10_code, d.description, d.chapter,
    count(*) AS admission_count, avg(s.los_hours) AS avg_los_hours
  FROM staged s JOIN diag_dim d USING (icd10_code) GROUP BY ALL
)"""


def _occ(select: str) -> str:
    return with_ctes(SNAPSHOTS_CTE, CURRENT_HOSPITAL_CTE, OCCUPANCY_CTE) + "\n" + select


def _er(select: str) -> str:
    return with_ctes(er_fact_cte(), ER_ROLLING_CTE) + "\n" + select


def _amb(select: str) -> str:
    return with_ctes(dispatch_fact_cte(), AMBULANCE_CTE) + "\n" + select


def _adm(select: str) -> str:
    return with_ctes(admission_fact_cte(), DIAGNOSIS_CTE, STAGED_ADMISSIONS_CTE, BY_DIAGNOSIS_CTE) + "\n" + select


OCCUPANCY_HOURLY_SQL = _occ(
    "SELECT snapshot_ts, time_key, hospital_id, region, department_id, department_name, beds_total, beds_occupied,"
    " staff_on_shift, occupancy_rate, patients_per_staff, hour, day_of_week, season, is_weekend, is_holiday,"
    " is_capacity_alert FROM occupancy"
)
ER_WAIT_ROLLING_SQL = _er(
    "SELECT hour_bucket, hospital_id, visit_count, avg_wait_minutes, p90_wait_minutes, wait_7d_rolling_avg"
    " FROM er_rolling"
)
AMBULANCE_BY_ZONE_HOUR_SQL = _amb("SELECT * FROM amb")
STAGED_ADMISSIONS_SQL = _adm("SELECT * FROM staged")
ADMISSIONS_BY_DIAGNOSIS_MONTH_SQL = _adm("SELECT * FROM by_diag")
STAFF_RATIO_BY_SHIFT_SQL = _occ(
    f"SELECT CAST({utc('snapshot_ts')} AS DATE) AS day,"
    " CASE WHEN hour BETWEEN 7 AND 14 THEN 'day' WHEN hour BETWEEN 15 AND 22 THEN 'evening' ELSE 'night' END"
    " AS shift, department_id, avg(CAST(patients_per_staff AS DOUBLE)) AS avg_patients_per_staff"
    " FROM occupancy GROUP BY ALL"
)

OCCUPANCY_BY_DEPARTMENT_SQL = _occ(
    f"SELECT department_id, avg(CAST(occupancy_rate AS DOUBLE)) AS avg_occupancy_rate FROM occupancy"
    f" WHERE snapshot_ts >= {AS_OF} - INTERVAL 24 HOURS GROUP BY department_id ORDER BY department_id LIMIT 10"
)
STAFFING_HEATMAP_SQL = _occ(
    f"SELECT hour, day_of_week, avg(CAST(patients_per_staff AS DOUBLE)) AS avg_patients_per_staff FROM occupancy"
    f" WHERE snapshot_ts >= {AS_OF} - INTERVAL 28 DAYS GROUP BY hour, day_of_week"
)
CAPACITY_PANEL_SQL = _occ(
    f"SELECT snapshot_ts, hospital_id, department_id, occupancy_rate, patients_per_staff,"
    f" occupancy_rate >= 0.95 AS critical FROM occupancy"
    f" WHERE is_capacity_alert AND snapshot_ts >= {AS_OF} - INTERVAL 24 HOURS"
    f" ORDER BY occupancy_rate DESC, snapshot_ts DESC, hospital_id, department_id LIMIT 50"
)
SEASONAL_OCCUPANCY_SQL = _occ(
    f"SELECT {trunc('month', 'snapshot_ts')} AS month, department_id,"
    " avg(CAST(occupancy_rate AS DOUBLE)) AS avg_occupancy_rate FROM occupancy GROUP BY ALL"
    " ORDER BY month, department_id LIMIT 5000"
)
EFFICIENCY_SCORE_SQL = _occ(
    f"SELECT avg(CAST(occupancy_rate AS DOUBLE)) * (1 - avg(CASE WHEN occupancy_rate >= 0.95 THEN 1.0 ELSE 0.0 END))"
    f" AS score FROM occupancy WHERE snapshot_ts >= {AS_OF} - INTERVAL 12 MONTHS"
)
ER_ARRIVALS_SQL = _er(
    f"SELECT CAST(sum(visit_count) AS BIGINT) AS arrivals FROM er_rolling WHERE hour_bucket >= {AS_OF} - INTERVAL 1 DAY"
)
WAIT_VS_BASELINE_SQL = _er(
    f"SELECT hour_bucket, avg(avg_wait_minutes) AS avg_wait, avg(wait_7d_rolling_avg) AS avg_baseline"
    f" FROM er_rolling WHERE hour_bucket >= {AS_OF} - INTERVAL 30 DAYS GROUP BY hour_bucket"
    f" ORDER BY hour_bucket LIMIT 1000"
)
AMBULANCE_ACTIVITY_SQL = _amb(
    f"SELECT hour_bucket, zone, CAST(sum(dispatch_count) AS BIGINT) AS dispatches FROM amb"
    f" WHERE hour_bucket >= {AS_OF} - INTERVAL 7 DAYS GROUP BY ALL ORDER BY hour_bucket, zone LIMIT 5000"
)
PREDICTED_SURGE_SQL = (
    "SELECT max(yhat_upper) AS max_yhat_upper FROM predictions WHERE model_name = 'occupancy'"
    " AND forecast_ts BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00'"
    " AND TIMESTAMPTZ '2025-12-31 00:00:00+00' + INTERVAL 24 HOURS"
)
DEMAND_OUTLOOK_SQL = (
    "SELECT forecast_ts, entity, avg(yhat) AS avg_yhat FROM predictions"
    " WHERE forecast_ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY ALL ORDER BY forecast_ts, entity LIMIT 10000"
)
ADMISSIONS_BY_CHAPTER_SQL = _adm(
    "SELECT month, chapter, CAST(sum(admission_count) AS BIGINT) AS admissions FROM by_diag GROUP BY ALL"
    " ORDER BY month, chapter LIMIT 5000"
)

REPORTING_SQL = {
    "occupancy_hourly": OCCUPANCY_HOURLY_SQL,
    "er_wait_rolling": ER_WAIT_ROLLING_SQL,
    "ambulance_by_zone_hour": AMBULANCE_BY_ZONE_HOUR_SQL,
    "staged_admissions": STAGED_ADMISSIONS_SQL,
    "admissions_by_diagnosis_month": ADMISSIONS_BY_DIAGNOSIS_MONTH_SQL,
    "staff_ratio_by_shift": STAFF_RATIO_BY_SHIFT_SQL,
    "occupancy_by_department": OCCUPANCY_BY_DEPARTMENT_SQL,
    "staffing_heatmap": STAFFING_HEATMAP_SQL,
    "capacity_panel": CAPACITY_PANEL_SQL,
    "seasonal_occupancy": SEASONAL_OCCUPANCY_SQL,
    "efficiency_score": EFFICIENCY_SCORE_SQL,
    "er_arrivals": ER_ARRIVALS_SQL,
    "wait_vs_baseline": WAIT_VS_BASELINE_SQL,
    "ambulance_activity": AMBULANCE_ACTIVITY_SQL,
    "predicted_surge": PREDICTED_SURGE_SQL,
    "demand_outlook": DEMAND_OUTLOOK_SQL,
    "admissions_by_chapter": ADMISSIONS_BY_CHAPTER_SQL,
}
