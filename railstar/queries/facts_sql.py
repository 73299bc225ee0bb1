"""DuckDB reference queries for the fact table jobs."""

from railstar.queries.common_sql import LATEST_LOAD, fact_rows, running_dates_sql, stops

FACT_SCHEDULED_STOPS_LOAD = f"SELECT * FROM {fact_rows(LATEST_LOAD)}"

FACT_DAILY_REFRESH = f"""
SELECT * EXCLUDE (load_date)
FROM (FROM {fact_rows("schedule_records", ", s.spark_job_creation_date AS load_date")}
      UNION ALL BY NAME
      FROM stored_stops)
QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY schedule_date)
"""

FACT_REFRESH_PREVIEW = f"""
SELECT schedule_date,
       CASE WHEN before = 0 THEN 'added' WHEN loaded = 0 THEN 'kept' ELSE 'replaced' END AS action,
       before AS rows_before, if(loaded = 0, before, loaded) AS rows_after
FROM (SELECT schedule_date, count(*) FILTER (is_old) AS before, count(*) - before AS loaded
      FROM (SELECT schedule_date, true AS is_old FROM stored_stops
            UNION ALL
            SELECT schedule_date, false FROM {fact_rows(LATEST_LOAD)})
      GROUP BY schedule_date)
"""

FACT_DEDUP_REWRITE = """
SELECT schedule_date, location_key, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS copies FROM stored_stops GROUP BY ALL)
GROUP BY ALL
"""

FACT_REJECTED_STOPS = f"""
WITH candidates AS (
    SELECT *, strftime(schedule_date, '%Y-%m-%d') AS date_text
    FROM {stops(running_dates_sql("schedule_records"))}),
explained AS (
    SELECT spark_job_creation_date AS load_date, record_id,
           CASE WHEN NOT EXISTS (FROM stored_dates WHERE date = c.date_text) THEN 'date'
                WHEN NOT EXISTS (FROM stored_locations l WHERE l.tiploc_code = c.tiploc_code)
                    THEN 'location'
                WHEN NOT EXISTS (FROM stored_statuses WHERE code = c.train_status) THEN 'status'
           END AS reason, date_text, tiploc_code, train_status
    FROM candidates c)
SELECT load_date, reason,
       CASE reason WHEN 'date' THEN date_text WHEN 'location' THEN tiploc_code
                   ELSE train_status END AS missing_value,
       count(*) AS lost_rows, count(DISTINCT record_id) AS records
FROM explained WHERE reason IS NOT NULL
GROUP BY ALL
"""

UNKNOWN_LOCATION_CODES = f"""
SELECT tiploc_code, stops,
       (SELECT min(l.tiploc_code) FROM stored_locations l
        WHERE upper(trim(l.tiploc_code, ' ')) = upper(trim(u.tiploc_code, ' '))) AS suggested_code
FROM (SELECT tiploc_code, count(*) AS stops
      FROM {stops("schedule_records")} ANTI JOIN stored_locations USING (tiploc_code)
      WHERE tiploc_code IS NOT NULL GROUP BY tiploc_code) u
"""

STAR_INTEGRITY_AUDIT = """
SELECT key_column, orphan_key, count(*) AS fact_rows,
       min(schedule_date) AS first_date, max(schedule_date) AS last_date
FROM (SELECT 'schedule_date_key' AS key_column, schedule_date_key AS orphan_key, schedule_date
      FROM stored_stops ANTI JOIN stored_dates ON schedule_date_key = surrogate_key
      UNION ALL
      SELECT 'location_key', location_key, schedule_date
      FROM stored_stops ANTI JOIN stored_locations ON location_key = surrogate_key
      UNION ALL
      SELECT 'train_status_key', train_status_key, schedule_date
      FROM stored_stops ANTI JOIN stored_statuses ON train_status_key = surrogate_key)
GROUP BY ALL
"""
