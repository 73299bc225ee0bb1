"""DuckDB reference queries for the exact summaries, and ground truth for sketches and models."""

from railstar.queries.common_sql import IS_TIMED, parse_minutes_sql

APPROX_DWELL_PERCENTILES = f"""
WITH dwells AS (
    SELECT atoc_code,
           ({parse_minutes_sql("public_departure")} - {parse_minutes_sql("public_arrival")} + 1440) % 1440
               AS dwell
    FROM stored_stops)
SELECT atoc_code, calls, ordered[(calls * 50 + 99) // 100] AS p50,
       ordered[(calls * 90 + 99) // 100] AS p90, ordered[(calls * 99 + 99) // 100] AS p99
FROM (SELECT atoc_code, count(*) AS calls, list(dwell ORDER BY dwell) AS ordered
      FROM dwells WHERE dwell IS NOT NULL GROUP BY atoc_code)
"""

APPROX_HOT_LOCATIONS = """
SELECT location_key, count(*) AS estimated_rows, (SELECT count(*) FROM stored_stops) AS total_rows
FROM stored_stops
GROUP BY location_key
HAVING count(*) * 1000 >= (SELECT count(*) FROM stored_stops)
"""

EXACT_TRAINS_PER_LOCATION = """
SELECT location_key, week_start, count(DISTINCT cif_train_uid) AS trains
FROM (SELECT *, date_trunc('week', schedule_date)::DATE AS week_start FROM stored_stops)
GROUP BY GROUPING SETS ((location_key, week_start), (location_key))
"""

EXACT_DAILY_STOPS = f"""
SELECT location_key, schedule_date, count(*) AS stops FROM stored_stops WHERE {IS_TIMED}
GROUP BY ALL
"""
