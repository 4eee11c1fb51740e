"""Reference SQL (DuckDB dialect) for the load queries of ``plans.loads``.

The SQL states the same load rules set-wise over the landed tables registered
as views under their feed names; tests compare it with the Spark plans.
"""

from __future__ import annotations

W0 = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

#: Per feed: event time, raw columns, and the validity (no rule broken) predicate.
FEEDS = {
    "er_visits": dict(
        ts="arrival_ts",
        cols=["source_record_id", "batch_id", "arrival_ts", "hospital_id", "patient_pseudo_id",
              "triage_level", "wait_minutes", "landed_at"],
        valid="""arrival_ts IS NOT NULL
          AND coalesce(hospital_id IN (SELECT hospital_id FROM hospitals), false)
          AND coalesce(patient_pseudo_id IN (SELECT patient_pseudo_id FROM patients), false)
          AND coalesce(triage_level BETWEEN 1 AND 5, false)
          AND coalesce(wait_minutes >= 0 AND wait_minutes < 1000000, false)""",
    ),
    "admissions": dict(
        ts="admit_ts",
        cols=["source_record_id", "batch_id", "admit_ts", "hospital_id", "department_id", "patient_pseudo_id",
              "icd10_code", "los_hours", "discharge_ts", "landed_at"],
        valid="""admit_ts IS NOT NULL
          AND coalesce(hospital_id IN (SELECT hospital_id FROM hospitals), false)
          AND coalesce(patient_pseudo_id IN (SELECT patient_pseudo_id FROM patients), false)
          AND coalesce(icd10_code IN (SELECT icd10_code FROM diagnoses), false)
          AND coalesce(department_id IN ('ED', 'ICU', 'MED', 'SUR', 'PED'), false)
          AND coalesce(NOT (los_hours < 0 OR los_hours >= 1000000), true)""",
    ),
    "dispatch": dict(
        ts="dispatch_ts",
        cols=["source_record_id", "batch_id", "dispatch_ts", "zone", "priority", "response_minutes", "temp_c",
              "precip_mm", "hospital_id", "landed_at"],
        valid="""dispatch_ts IS NOT NULL
          AND zone IS NOT NULL
          AND coalesce(priority BETWEEN 1 AND 3, false)
          AND coalesce(response_minutes >= 0 AND response_minutes < 100000, false)
          AND coalesce(NOT (abs(temp_c) >= 1000), true)
          AND coalesce(NOT (precip_mm >= 10000), true)""",
    ),
}


def classified_cte(feed: str) -> str:
    """CTEs ending in ``cls_{feed}``: distinct raw rows with ``status``, ``copies`` and ``watermark``."""
    f = FEEDS[feed]
    ts, cols, valid = f["ts"], f["cols"], f["valid"]
    tail = [c for c in cols if c not in ("batch_id", "landed_at", "source_record_id")]
    order = ", ".join(
        ["b_first", "batch_id", "landed_at", "source_record_id"] + [f"{c} NULLS FIRST" for c in tail]
    )
    col_list = ", ".join(cols)
    return f"""
d_{feed} AS (SELECT {col_list}, count(*) AS copies FROM {feed} GROUP BY ALL),
b_{feed} AS (SELECT batch_id, min(landed_at) AS b_first, max(landed_at) AS b_last FROM d_{feed} GROUP BY batch_id),
r_{feed} AS (
  SELECT d.*, b.b_first, b.b_last, ({valid}) AS valid
  FROM d_{feed} d JOIN b_{feed} b USING (batch_id)
),
o_{feed} AS (
  SELECT *, row_number() OVER (ORDER BY {order}) AS ord FROM r_{feed}
),
f_{feed} AS (
  SELECT source_record_id AS fid, {ts} AS fts, min(ord) AS first_ord
  FROM o_{feed} WHERE valid GROUP BY source_record_id, {ts}
),
fb_{feed} AS (
  SELECT f.*, o.batch_id AS first_batch FROM f_{feed} f JOIN o_{feed} o ON o.ord = f.first_ord
),
m_{feed} AS (
  SELECT b.*, (SELECT max(fts) FROM fb_{feed} x WHERE x.first_batch = b.batch_id) AS m
  FROM b_{feed} b
),
wm_{feed} AS (
  SELECT batch_id, b_first, b_last,
    greatest({W0}, coalesce(max(CASE WHEN m IS NOT NULL THEN least(m, b_last) END) OVER (ORDER BY b_first, batch_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {W0})) AS w_before,
    greatest({W0}, coalesce(max(CASE WHEN m IS NOT NULL THEN least(m, b_last) END) OVER (ORDER BY b_first, batch_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {W0})) AS w_after
  FROM m_{feed}
),
fl_{feed} AS (
  SELECT fb.*, fb.fts >= w.w_before - INTERVAL 48 HOURS AS first_loaded
  FROM fb_{feed} fb JOIN wm_{feed} w ON w.batch_id = fb.first_batch
),
cls_{feed} AS (
  SELECT o.*, w.w_before AS watermark,
    CASE
      WHEN o.{ts} IS NULL THEN 'rejected'
      WHEN fl.first_ord IS NOT NULL AND o.ord > fl.first_ord AND fl.first_loaded THEN 'repeated'
      WHEN o.{ts} < w.w_before - INTERVAL 48 HOURS THEN 'late'
      WHEN NOT o.valid THEN 'rejected'
      ELSE 'loaded'
    END AS status
  FROM o_{feed} o
  JOIN wm_{feed} w USING (batch_id)
  LEFT JOIN fl_{feed} fl ON fl.fid = o.source_record_id AND fl.fts = o.{ts}
)"""


def _round(col: str, precision: int, scale: int) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10)), {scale}) AS DECIMAL({precision},{scale}))"


def _time_key(col: str) -> str:
    return f"CAST(strftime({col} AT TIME ZONE 'UTC', '%Y%m%d%H') AS INTEGER)"


ER_VISIT_FACTS_SELECT = f"""
SELECT source_record_id, arrival_ts, batch_id, {_time_key('arrival_ts')} AS time_key, hospital_id,
       patient_pseudo_id, CAST(triage_level AS SMALLINT) AS triage_level,
       {_round('wait_minutes', 7, 1)} AS wait_minutes, false AS left_without_seen
FROM cls_er_visits WHERE status = 'loaded'"""

ADMISSION_FACTS_SELECT = f"""
SELECT source_record_id, admit_ts, batch_id, {_time_key('admit_ts')} AS time_key, hospital_id, department_id,
       patient_pseudo_id, icd10_code, discharge_ts, {_round('los_hours', 8, 2)} AS los_hours,
       false AS is_readmission
FROM cls_admissions WHERE status = 'loaded'"""

DISPATCH_FACTS_SELECT = f"""
SELECT source_record_id, dispatch_ts, batch_id, {_time_key('dispatch_ts')} AS time_key,
       CASE WHEN hospital_id IN (SELECT hospital_id FROM hospitals) THEN hospital_id END AS hospital_id,
       zone, CAST(priority AS SMALLINT) AS priority, {_round('response_minutes', 6, 1)} AS response_minutes,
       {_round('temp_c', 4, 1)} AS temp_c, {_round('precip_mm', 5, 1)} AS precip_mm
FROM cls_dispatch WHERE status = 'loaded'"""

SNAPSHOTS_CTE = f"""
u_valid AS (
  SELECT * FROM utilization
  WHERE snapshot_ts IS NOT NULL
    AND coalesce(hospital_id IN (SELECT hospital_id FROM hospitals), false)
    AND coalesce(department_id IN ('ED', 'ICU', 'MED', 'SUR', 'PED'), false)
    AND beds_total >= 0 AND beds_occupied >= 0 AND staff_on_shift >= 0
),
snapshots AS (
  SELECT hospital_id, department_id, snapshot_ts, batch_id, {_time_key('snapshot_ts')} AS time_key,
         beds_total, beds_occupied, staff_on_shift, 0 AS ventilators_in_use
  FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id, department_id, snapshot_ts
      ORDER BY landed_at DESC, batch_id DESC, beds_occupied DESC, beds_total DESC, staff_on_shift DESC) AS rk
    FROM u_valid
  ) WHERE rk = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes)


def er_fact_cte() -> str:
    return classified_cte("er_visits") + f",\ner_fact AS ({ER_VISIT_FACTS_SELECT})"


def admission_fact_cte() -> str:
    return classified_cte("admissions") + f",\nadm_fact AS ({ADMISSION_FACTS_SELECT})"


def dispatch_fact_cte() -> str:
    return classified_cte("dispatch") + f",\ndsp_fact AS ({DISPATCH_FACTS_SELECT})"


ER_VISIT_FACTS_SQL = with_ctes(classified_cte("er_visits")) + ER_VISIT_FACTS_SELECT
ADMISSION_FACTS_SQL = with_ctes(classified_cte("admissions")) + ADMISSION_FACTS_SELECT
DISPATCH_FACTS_SQL = with_ctes(classified_cte("dispatch")) + DISPATCH_FACTS_SELECT
UTILIZATION_SNAPSHOTS_SQL = with_ctes(SNAPSHOTS_CTE) + "\nSELECT * FROM snapshots"

ETL_WATERMARKS_SQL = with_ctes(
    classified_cte("admissions"), classified_cte("er_visits"), classified_cte("dispatch")
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS source_table, coalesce(max(w_after), {W0}) AS high_water, count(*) AS batches FROM wm_{f}"
    for f in ("admissions", "er_visits", "dispatch")
)

LOAD_SQL = {
    "er_visit_facts": ER_VISIT_FACTS_SQL,
    "admission_facts": ADMISSION_FACTS_SQL,
    "dispatch_facts": DISPATCH_FACTS_SQL,
    "utilization_snapshots": UTILIZATION_SNAPSHOTS_SQL,
    "etl_watermarks": ETL_WATERMARKS_SQL,
}
