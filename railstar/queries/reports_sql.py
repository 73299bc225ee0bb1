"""DuckDB reference SQL for the report queries."""

from railstar.queries.common_sql import DAILY_COUNTS, IS_TIMED, parse_minutes_sql

_CALLS = f"""(
    SELECT *, {parse_minutes_sql("public_arrival")} AS arrives,
           {parse_minutes_sql("public_departure")} AS leaves
    FROM stored_stops)"""

STOPS_BY_STATUS_AND_OPERATOR = f"""
SELECT iso_week, s.code AS status_code, atoc_code, min(s.description) AS status,
       count(*) AS stops_count, count(DISTINCT cif_train_uid) AS trains,
       count(DISTINCT l.description) AS locations
FROM stored_stops
JOIN stored_dates d ON d.surrogate_key = schedule_date_key
JOIN stored_locations l ON l.surrogate_key = location_key
JOIN stored_statuses s ON s.surrogate_key = train_status_key
WHERE {IS_TIMED}
GROUP BY ALL
"""

STOPS_CALENDAR_ROLLUP = f"""
SELECT period, period_start, location, sum(stops_count)::BIGINT AS stops_count,
       count(DISTINCT schedule_date) AS active_days
FROM (SELECT *, unnest(['week', 'month', 'all']) AS period,
             unnest([date_trunc('week', schedule_date), date_trunc('month', schedule_date), NULL])
                 ::DATE AS period_start
      FROM {DAILY_COUNTS})
GROUP BY period, period_start, ROLLUP (location)
"""

BUSIEST_LOCATIONS_PER_DAY = f"""
SELECT schedule_date,
       (row_number() OVER (day ORDER BY stops_count DESC, location))::INT AS position,
       location, stops_count, stops_count / sum(stops_count) OVER day AS share
FROM {DAILY_COUNTS}
WINDOW day AS (PARTITION BY schedule_date)
QUALIFY position <= 10
"""

LOCATION_WEEKDAY_PROFILE = f"""
SELECT description AS location,
       count(*) FILTER (isodow(schedule_date) = 1) AS monday,
       count(*) FILTER (isodow(schedule_date) = 2) AS tuesday,
       count(*) FILTER (isodow(schedule_date) = 3) AS wednesday,
       count(*) FILTER (isodow(schedule_date) = 4) AS thursday,
       count(*) FILTER (isodow(schedule_date) = 5) AS friday,
       count(*) FILTER (isodow(schedule_date) = 6) AS saturday,
       count(*) FILTER (isodow(schedule_date) = 7) AS sunday,
       count(*) AS total, (saturday + sunday) / total AS weekend_share
FROM stored_stops JOIN stored_locations ON location_key = surrogate_key
WHERE {IS_TIMED} AND description IS NOT NULL
GROUP BY description
"""

LOCATION_DAILY_TREND = f"""
WITH counts AS {DAILY_COUNTS}
SELECT c.location, c.schedule_date, c.stops_count,
       sum(p.stops_count) FILTER (p.schedule_date > c.schedule_date - 7) / 7 AS mean_7d,
       coalesce(max(p.stops_count) FILTER (p.schedule_date = c.schedule_date - 7), 0)
           AS week_ago_count,
       c.stops_count / nullif(week_ago_count, 0) AS week_ratio
FROM counts c
JOIN counts p ON p.location = c.location
             AND p.schedule_date BETWEEN c.schedule_date - 7 AND c.schedule_date
GROUP BY 1, 2, 3
"""

LOCATION_HOURLY_CALLS = f"""
SELECT location_key, day_type, minute // 60 AS hour_of_day,
       count(*) FILTER (kind = 'arrival') AS arrivals,
       count(*) FILTER (kind = 'departure') AS departures,
       count(*) FILTER (kind = 'pass') AS passes
FROM (SELECT location_key, day_type, unnest(['arrival', 'departure', 'pass']) AS kind,
             unnest([arrives, leaves, {parse_minutes_sql("pass", "H?")}]) AS minute
      FROM {_CALLS} LEFT JOIN stored_dates ON surrogate_key = schedule_date_key)
WHERE minute IS NOT NULL
GROUP BY ALL
"""

DEPARTURE_HEADWAYS = f"""
SELECT location_key, schedule_date, count(*) AS departures,
       min(public_departure) AS first_departure, max(public_departure) AS last_departure,
       max(gap) AS max_gap, median(gap)::DOUBLE AS median_gap
FROM (SELECT *, leaves - lag(leaves) OVER (PARTITION BY location_key, schedule_date ORDER BY leaves)
                 AS gap
      FROM (SELECT DISTINCT location_key, schedule_date, cif_train_uid, public_departure, leaves
            FROM {_CALLS} WHERE leaves IS NOT NULL))
GROUP BY ALL
"""

LOCATION_SERVICE_GAPS = """
WITH loaded AS (SELECT DISTINCT schedule_date AS day FROM stored_stops),
gaps AS (
    SELECT location_key, schedule_date + 1 AS gap_start,
           lead(schedule_date) OVER (PARTITION BY location_key ORDER BY schedule_date) - 1
               AS gap_end
    FROM (SELECT DISTINCT location_key, schedule_date FROM stored_stops
          WHERE coalesce(public_arrival, public_departure) IS NOT NULL))
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       (SELECT count(*) FROM loaded WHERE day BETWEEN gap_start AND gap_end)::INT AS loaded_days
FROM gaps WHERE gap_start <= gap_end
"""

PLATFORM_CONFLICTS = f"""
WITH occupations AS (
    SELECT DISTINCT location_key, schedule_date, platform, cif_train_uid AS train,
           coalesce(arrives, leaves) AS begins, coalesce(leaves, arrives) AS ends
    FROM {_CALLS} WHERE train IS NOT NULL AND platform IS NOT NULL AND begins <= ends),
pairs AS (
    SELECT location_key, schedule_date, platform, count(*) AS pairs,
           min(greatest(a.begins, b.begins)) AS minute
    FROM occupations a JOIN occupations b USING (location_key, schedule_date, platform)
    WHERE a.train < b.train AND a.begins <= b.ends AND b.begins <= a.ends
    GROUP BY ALL)
SELECT location_key, schedule_date, platform, occupations, coalesce(pairs, 0) AS conflicts,
       printf('%02d%02d', minute // 60, minute % 60) AS first_conflict
FROM (SELECT location_key, schedule_date, platform, count(*) AS occupations
      FROM occupations GROUP BY ALL HAVING count(*) >= 2)
LEFT JOIN pairs USING (location_key, schedule_date, platform)
"""

INTERCHANGE_CONNECTIONS = f"""
WITH calls AS (FROM {_CALLS} WHERE cif_train_uid IS NOT NULL),
waits AS (
    SELECT a.location_key, a.schedule_date, min(d.leaves) - a.arrives AS wait
    FROM calls a
    LEFT JOIN calls d ON d.location_key = a.location_key AND d.schedule_date = a.schedule_date
                     AND d.cif_train_uid <> a.cif_train_uid
                     AND d.leaves BETWEEN a.arrives + 5 AND a.arrives + 60
    WHERE a.arrives IS NOT NULL
    GROUP BY a.location_key, a.schedule_date, a.cif_train_uid, a.arrives)
SELECT location_key, schedule_date, count(*) AS arrivals, count(wait) AS connected,
       avg(wait) AS mean_wait
FROM waits
GROUP BY ALL
"""
