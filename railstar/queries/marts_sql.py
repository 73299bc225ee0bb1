"""DuckDB reference queries for the mart jobs."""

from railstar.queries.common_sql import (
    DAILY_COUNTS,
    IS_TIMED,
    LATEST_LOAD,
    LATEST_LOCATIONS,
    fact_rows,
    parse_date_sql,
)

GOLD_STOPS_COUNT_LOAD = f"""
SELECT {parse_date_sql("d.date")} AS schedule_date, day_name, iso_week, day_type, holiday_name,
       l.description AS location, count(*) AS stops_count
FROM stored_stops
JOIN stored_dates d ON d.surrogate_key = schedule_date_key
JOIN stored_locations l ON l.surrogate_key = location_key
WHERE {IS_TIMED} AND l.description IS NOT NULL AND {parse_date_sql("d.date")} IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
"""

GOLD_INCREMENTAL_LOAD = f"""
SELECT counts.*, run_number
FROM {DAILY_COUNTS} counts
JOIN (SELECT month, (row_number() OVER (ORDER BY month))::INT AS run_number
      FROM (SELECT DISTINCT date_trunc('month', schedule_date) AS month FROM stored_stops))
    ON month = date_trunc('month', schedule_date)
"""

GOLD_CHANGED_DATES_REFRESH = f"""
WITH loaded AS {fact_rows(LATEST_LOAD)},
fact AS (FROM loaded UNION ALL BY NAME FROM stored_stops ANTI JOIN loaded USING (schedule_date))
SELECT *, schedule_date IN (SELECT schedule_date FROM loaded) AS recounted
FROM (SELECT {parse_date_sql("d.date")} AS schedule_date, l.description AS location,
             count(*) AS stops_count
      FROM fact
      JOIN stored_dates d ON d.surrogate_key = schedule_date_key
      JOIN stored_locations l ON l.surrogate_key = location_key
      WHERE {IS_TIMED} GROUP BY 1, 2)
WHERE schedule_date IS NOT NULL AND location IS NOT NULL
"""

GOLD_REFRESH_AFTER_RENAME = f"""
WITH named AS (
    SELECT schedule_date, o.description AS old_name,
           if(n.record_id IS NULL, o.description, n.description) AS new_name
    FROM stored_stops
    JOIN stored_locations o ON location_key = surrogate_key
    LEFT JOIN ({LATEST_LOCATIONS}) n ON n.tiploc_code = o.tiploc_code
    WHERE {IS_TIMED})
SELECT schedule_date, location,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT schedule_date, unnest([old_name, new_name]) AS location,
             unnest([true, false]) AS is_old
      FROM named)
WHERE location IS NOT NULL
GROUP BY schedule_date, location
HAVING old_count <> new_count
"""

GOLD_RECONCILIATION = f"""
SELECT schedule_date, count(*) AS fact_rows,
       count(*) FILTER (class = 'orphan') AS orphan_rows,
       count(*) FILTER (class = 'untimed') AS untimed_rows,
       count(*) FILTER (class = 'unnamed') AS unnamed_rows,
       count(*) FILTER (class = 'counted') AS counted_rows
FROM (SELECT schedule_date,
             CASE WHEN d.surrogate_key IS NULL OR l.surrogate_key IS NULL THEN 'orphan'
                  WHEN NOT ({IS_TIMED}) THEN 'untimed'
                  WHEN l.description IS NULL THEN 'unnamed' ELSE 'counted' END AS class
      FROM stored_stops
      LEFT JOIN stored_dates d ON d.surrogate_key = schedule_date_key
      LEFT JOIN stored_locations l ON l.surrogate_key = location_key)
GROUP BY schedule_date
"""
