"""DuckDB reference SQL for the bronze schedule queries."""

from railstar.queries.common_sql import (
    IS_TIMED,
    LATEST_LOAD,
    STOP_COUNT,
    running_dates_sql,
    stops,
    parse_date_sql,
    parse_minutes_sql,
)

_START = parse_date_sql("schedule_start_date")
_END = parse_date_sql("schedule_end_date")
_PRECEDENCE = """
    list_position(['C', 'N', 'O', 'P'], cif_stp_indicator) NULLS LAST,
    schedule_start_date DESC, record_id DESC"""
_PUBLIC_TIMES = """
    flatten([[s.public_arrival, s.public_departure] FOR s IN schedule_segment.schedule_location])"""

CALENDAR_EXPAND = f"""
SELECT record_id, schedule_date, cif_train_uid, cif_stp_indicator,
       isodow(schedule_date)::INT AS weekday
FROM {running_dates_sql("schedule_records")}
"""

SCHEDULE_STOPS_EXPLODE = f"""
SELECT record_id, stop_number, cif_train_uid, tiploc_code, platform, location_type,
       public_arrival, public_departure, pass
FROM {stops("schedule_records")}
"""

DATE_DIMENSION_GENERATE = f"""
WITH days AS (
    SELECT unnest(generate_series(min(bound), max(bound), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT unnest([{_START}, {_END}]) AS bound FROM schedule_records))
SELECT day AS calendar_date, dayname(day) AS day_name, isodow(day)::INT AS weekday,
       strftime(day, '%G-W%V') AS iso_week, date_trunc('month', day)::DATE AS month_start,
       isodow(day) > 5 AS is_weekend,
       EXISTS (FROM stored_dates WHERE date = strftime(day, '%Y-%m-%d')) AS is_stored
FROM days
"""

SCHEDULE_VALIDATION = f"""
FROM (
    SELECT record_id, unnest([
        if(cif_train_uid IS NULL OR cif_train_uid = '', 'missing_uid', NULL),
        if({_START} IS NULL, 'bad_start', NULL),
        if({_END} IS NULL, 'bad_end', NULL),
        if({_START} > {_END}, 'reversed_range', NULL),
        if(regexp_full_match(schedule_days_runs, '[01]{{7}}'), NULL, 'bad_mask'),
        if(len([t FOR t IN {_PUBLIC_TIMES} IF t IS NOT NULL AND {parse_minutes_sql("t")} IS NULL]) > 0,
           'bad_time', NULL),
        if(runs AND known IS NOT TRUE, 'unknown_status', NULL),
        if(runs AND {STOP_COUNT} = 0, 'no_stops', NULL)]) AS rule
    FROM (SELECT *, cif_stp_indicator IS DISTINCT FROM 'C' AS runs,
                 train_status IN (SELECT code FROM stored_statuses) AS known
          FROM schedule_records))
WHERE rule IS NOT NULL
"""

SCHEDULE_SNAPSHOT_DIFF = """
WITH snapshots AS (
    SELECT spark_job_creation_date AS day, cif_train_uid, schedule_start_date, cif_stp_indicator,
           record_id,
           to_json({'header': [train_status, atoc_code, schedule_end_date, schedule_days_runs],
                    'segment': schedule_segment})::VARCHAR AS content
    FROM schedule_records
    QUALIFY row_number() OVER (
        PARTITION BY day, cif_train_uid, schedule_start_date, cif_stp_indicator
        ORDER BY record_id DESC) = 1),
steps AS (
    SELECT day AS load_date, lag(day) OVER (ORDER BY day) AS previous
    FROM (SELECT DISTINCT day FROM snapshots) QUALIFY previous IS NOT NULL),
pairs AS (
    SELECT load_date, cif_train_uid, schedule_start_date, cif_stp_indicator,
           max(record_id) FILTER (day = previous) AS old_record_id,
           max(record_id) FILTER (day = load_date) AS new_record_id
    FROM steps JOIN snapshots ON day IN (load_date, previous)
    GROUP BY ALL
    HAVING count(*) = count(DISTINCT content))
SELECT load_date, cif_train_uid, schedule_start_date, cif_stp_indicator,
       CASE WHEN old_record_id IS NULL THEN 'added'
            WHEN new_record_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_record_id, new_record_id
FROM pairs
"""

EFFECTIVE_TIMETABLE = f"""
SELECT spark_job_creation_date AS load_date, cif_train_uid, schedule_date, record_id,
       cif_stp_indicator, cif_stp_indicator = 'C' AS cancelled, count(*) OVER rivals AS candidates
FROM {running_dates_sql("schedule_records")}
WHERE cif_train_uid IS NOT NULL AND cif_stp_indicator IN ('C', 'N', 'O', 'P')
WINDOW rivals AS (PARTITION BY spark_job_creation_date, cif_train_uid, schedule_date)
QUALIFY row_number() OVER (rivals ORDER BY {_PRECEDENCE}) = 1
"""

EFFECTIVE_STOPS_COUNT = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY cif_train_uid, schedule_date ORDER BY {_PRECEDENCE}) AS place
    FROM {running_dates_sql(LATEST_LOAD)} WHERE cif_train_uid IS NOT NULL)
SELECT schedule_date, tiploc_code, count(*) AS planned_stops,
       count(*) FILTER (place = 1 AND cif_stp_indicator IS DISTINCT FROM 'C') AS effective_stops
FROM {stops("ranked")}
WHERE tiploc_code IS NOT NULL AND {IS_TIMED}
GROUP BY ALL
"""

TRAIN_JOURNEY_SUMMARY = f"""
SELECT record_id, calls[1].tiploc_code AS origin, calls[-1].tiploc_code AS destination,
       len(calls)::INT AS stop_count,
       len([s FOR s IN calls IF coalesce(s.public_arrival, s.public_departure) IS NOT NULL])::INT
           AS public_calls,
       len([s FOR s IN calls IF s.pass IS NOT NULL])::INT AS passes,
       CASE WHEN len(times) >= 2
            THEN len([n FOR n IN range(1, len(times)) IF times[n + 1] < times[n]]) END::INT
           AS midnights,
       times[-1] - times[1] + 1440 * midnights AS journey_minutes
FROM (SELECT record_id, schedule_segment.schedule_location AS calls,
             [m FOR m IN [{parse_minutes_sql("t")} FOR t IN {_PUBLIC_TIMES}] IF m IS NOT NULL] AS times
      FROM schedule_records)
WHERE len(calls) >= 2
"""

OPERATOR_PEAK_TRAINS = f"""
WITH winners AS (
    SELECT *, [m FOR m IN [{parse_minutes_sql("t")} FOR t IN {_PUBLIC_TIMES}] IF m IS NOT NULL][1]
               AS start
    FROM {running_dates_sql(LATEST_LOAD)} WHERE cif_train_uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cif_train_uid, schedule_date ORDER BY {_PRECEDENCE}) = 1),
ticks AS (
    SELECT *, schedule_date + (tick // 1440)::INT AS service_date, tick % 1440 AS minute
    FROM (SELECT atoc_code, schedule_date, start,
                 unnest(generate_series(start, start + journey_minutes)) AS tick
          FROM winners JOIN ({TRAIN_JOURNEY_SUMMARY}) USING (record_id)
          WHERE cif_stp_indicator IS DISTINCT FROM 'C')),
minutes AS (
    SELECT atoc_code, service_date, minute, count(*) AS under_way,
           count(*) FILTER (tick = start OR minute = 0) AS begun
    FROM ticks GROUP BY ALL)
SELECT atoc_code, service_date, sum(begun)::BIGINT AS journeys, max(under_way) AS peak_trains,
       first(printf('%02d%02d', minute // 60, minute % 60) ORDER BY under_way DESC, minute)
           AS peak_time
FROM minutes
GROUP BY ALL
"""
