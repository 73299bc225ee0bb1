"""DuckDB reference SQL for the end-to-end pipeline runs."""

from railstar.queries.common_sql import (
    FEED_LINES,
    FEED_LOCATIONS,
    FEED_SCHEDULES,
    IS_TIMED,
    UPLOADED_DATES,
    UPLOADED_STATUSES,
    running_dates_sql,
    stops,
    parse_date_sql,
)

_BRONZE_CTES = f"""
all_schedules AS MATERIALIZED {FEED_SCHEDULES},
all_locations AS MATERIALIZED {FEED_LOCATIONS},
all_dates AS MATERIALIZED {UPLOADED_DATES},
all_statuses AS MATERIALIZED {UPLOADED_STATUSES}"""

# All nine tables after loading the latest feed date into an empty warehouse, using natural keys.
_LAST_DAY_CTES = f"""
{_BRONZE_CTES},
run AS (SELECT max(landed_at)::DATE AS day FROM feed_lines),
schedules AS (FROM all_schedules SEMI JOIN run USING (day)),
locations AS (FROM all_locations SEMI JOIN run USING (day)),
dates AS (FROM all_dates SEMI JOIN run USING (day)),
statuses AS (FROM all_statuses SEMI JOIN run USING (day)),
dim_location AS (
    FROM locations
    QUALIFY row_number() OVER (PARTITION BY tiploc_code ORDER BY path DESC, line_id DESC) = 1),
dim_date AS (FROM dates QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_id DESC) = 1),
dim_status AS (SELECT DISTINCT code FROM statuses),
candidates AS (
    SELECT *, strftime(schedule_date, '%Y-%m-%d') AS date FROM {stops(running_dates_sql("schedules"))}),
fact AS (
    FROM candidates JOIN dim_date USING (date) JOIN dim_location USING (tiploc_code)
    JOIN dim_status ON code = train_status),
mart AS (
    SELECT schedule_date, day_name, iso_week, day_type, holiday_name, description AS location,
           count(*) AS stops_count
    FROM fact WHERE {IS_TIMED} AND description IS NOT NULL GROUP BY ALL)"""

DAILY_RUN_END_TO_END = f"WITH {_LAST_DAY_CTES} SELECT * FROM mart"

DAILY_RUN_RESTART = f"""
WITH {_LAST_DAY_CTES}
SELECT 'schedule' AS table_name, count(*) AS row_count FROM schedules
UNION ALL SELECT 'location', count(*) FROM locations
UNION ALL SELECT 'date', count(*) FROM dates
UNION ALL SELECT 'train_status', count(*) FROM statuses
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_train_status', count(*) FROM dim_status
UNION ALL SELECT 'fact_scheduled_stops', count(*) FROM fact
UNION ALL SELECT 'stops_count_per_location_per_date', count(*) FROM mart
"""

FACT_LOAD_WITH_UPSTREAM = f"""
WITH {_LAST_DAY_CTES}
SELECT schedule_date, tiploc_code, train_status, count(*) AS fact_rows,
       stored.surrogate_key IS NULL AS new_location
FROM candidates LEFT JOIN stored_locations stored USING (tiploc_code)
WHERE date IN (SELECT date FROM dates UNION SELECT date FROM stored_dates)
  AND (stored.surrogate_key IS NOT NULL OR tiploc_code IN (SELECT tiploc_code FROM locations))
  AND train_status IN (SELECT code FROM statuses UNION SELECT code FROM stored_statuses)
GROUP BY ALL
"""

DAILY_RUN_CATCH_UP = f"""
WITH {_BRONZE_CTES},
loaded AS MATERIALIZED (
    FROM (SELECT *, strftime(schedule_date, '%Y-%m-%d') AS date
          FROM {stops(running_dates_sql("all_schedules"))}) c
    WHERE (date IN (SELECT date FROM stored_dates)
           OR EXISTS (FROM all_dates m WHERE m.date = c.date AND m.day <= c.day))
      AND (tiploc_code IN (SELECT tiploc_code FROM stored_locations)
           OR EXISTS (FROM all_locations m WHERE m.tiploc_code = c.tiploc_code AND m.day <= c.day))
      AND (train_status IN (SELECT code FROM stored_statuses)
           OR EXISTS (FROM all_statuses m WHERE m.code = c.train_status AND m.day <= c.day))
    QUALIFY day = max(day) OVER (PARTITION BY schedule_date)),
listed AS (
    FROM all_locations WHERE tiploc_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tiploc_code ORDER BY path DESC, line_id DESC) = 1),
names AS (
    SELECT surrogate_key, tiploc_code, if(n.day IS NULL, o.description, n.description) AS location
    FROM stored_locations o FULL JOIN listed n USING (tiploc_code)),
counted AS (
    SELECT date, location FROM loaded JOIN names USING (tiploc_code) WHERE {IS_TIMED}
    UNION ALL
    SELECT d.date, location
    FROM stored_stops ANTI JOIN loaded USING (schedule_date)
    JOIN stored_dates d ON d.surrogate_key = schedule_date_key
    JOIN names n ON n.surrogate_key = location_key
    WHERE {IS_TIMED})
SELECT {parse_date_sql("date")} AS schedule_date, location, count(*) AS stops_count
FROM counted WHERE schedule_date IS NOT NULL AND location IS NOT NULL
GROUP BY ALL
"""

DAILY_RUN_SKIP_MISSING = f"""
WITH {_BRONZE_CTES},
days AS (SELECT landed_at::DATE AS day FROM feed_lines UNION SELECT uploaded_on FROM static_lines),
inputs AS (
    SELECT day,
           (SELECT count(*) FROM all_schedules r WHERE r.day = days.day) AS schedules,
           (SELECT count(*) FROM all_locations r WHERE r.day = days.day) AS locations,
           (SELECT count(*) FROM all_dates r WHERE r.day = days.day) AS dates,
           (SELECT count(*) FROM all_statuses r WHERE r.day = days.day) AS statuses
    FROM days),
states AS (
    SELECT *,
           least(max(locations) OVER so_far, max(dates) OVER so_far, max(statuses) OVER so_far) > 0
               AS has_dimensions
    FROM inputs WINDOW so_far AS (ORDER BY day)),
loads AS (
    SELECT day AS run_date, has_dimensions,
           unnest(['schedule', 'location', 'date', 'train_status', 'fact_scheduled_stops',
                   'dim_location', 'dim_date', 'dim_train_status']) AS table_name,
           unnest([schedules, locations, dates, statuses, schedules, locations, dates, statuses])
               AS input_rows
    FROM states)
SELECT run_date, table_name, input_rows,
       if(input_rows > 0 AND (has_dimensions OR table_name <> 'fact_scheduled_stops'),
          'loaded', 'skipped') AS status
FROM loads
"""

LATE_FEED_FILES_LOAD = f"""
WITH dealt AS (
    SELECT path, (row_number() OVER (ORDER BY path) - 1) % 4 + 1 AS landed_in
    FROM (SELECT DISTINCT path FROM {FEED_LINES}
          WHERE day = (SELECT max(landed_at)::DATE FROM feed_lines))),
schedules AS (FROM {FEED_SCHEDULES} JOIN dealt USING (path)),
locations AS (FROM {FEED_LOCATIONS} JOIN dealt USING (path)),
codes AS (
    SELECT tiploc_code, min(landed_in) AS known_in
    FROM (SELECT tiploc_code, landed_in FROM locations
          UNION ALL SELECT tiploc_code, 0 FROM stored_locations)
    GROUP BY tiploc_code),
arrivals AS (
    SELECT 'schedule' AS stored_in, landed_in FROM schedules
    UNION ALL SELECT 'location', landed_in FROM locations
    UNION ALL SELECT 'fact_scheduled_stops', greatest(landed_in, known_in)
    FROM {stops(running_dates_sql("schedules"))} JOIN codes USING (tiploc_code)
    JOIN stored_dates ON date = strftime(schedule_date, '%Y-%m-%d')
    JOIN stored_statuses ON code = train_status)
SELECT wave::INT AS wave, table_name, count(landed_in) AS row_count
FROM range(1, 5) waves (wave)
CROSS JOIN (VALUES ('schedule'), ('location'), ('fact_scheduled_stops')) names (table_name)
LEFT JOIN arrivals ON stored_in = table_name AND landed_in <= wave
GROUP BY ALL
"""
