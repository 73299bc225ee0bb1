"""DuckDB reference queries for the bronze loads."""

from railstar.queries.common_sql import (
    FEED_LINES,
    FEED_LOCATIONS,
    FEED_SCHEDULES,
    STOP_COUNT,
    UPLOADED_DATES,
    UPLOADED_STATUSES,
)

BRONZE_SCHEDULE_LOAD = f"""
SELECT cif_train_uid AS cif_train_uid, cif_stp_indicator AS cif_stp_indicator, train_status,
       atoc_code, schedule_start_date, schedule_end_date, schedule_days_runs,
       schedule_segment.signalling_id, {STOP_COUNT} AS stop_count,
       coalesce(array_to_string([s.tiploc_code FOR s IN schedule_segment.schedule_location], '>'),
                '') AS route,
       day AS spark_job_creation_date
FROM {FEED_SCHEDULES}
"""

BRONZE_LOCATION_LOAD = f"""
WITH loaded AS (
    SELECT * EXCLUDE (day, path, line_id), day AS spark_job_creation_date FROM {FEED_LOCATIONS})
FROM loaded
UNION ALL
FROM loaded WHERE spark_job_creation_date = (SELECT max(landed_at)::DATE FROM feed_lines)
"""

BRONZE_DATE_LOAD = f"""
SELECT * EXCLUDE (day, line_id), day AS spark_job_creation_date FROM {UPLOADED_DATES}
"""

BRONZE_TRAIN_STATUS_LOAD = f"""
SELECT code, description, day AS spark_job_creation_date FROM {UPLOADED_STATUSES}
"""

BRONZE_LATEST_EXTRACTION_LOAD = f"""
SELECT day AS spark_job_creation_date, area, strftime(landed_at, '%H%M') AS extraction,
       cif_train_uid AS cif_train_uid, cif_stp_indicator AS cif_stp_indicator,
       schedule_start_date, schedule_end_date, schedule_days_runs
FROM {FEED_SCHEDULES}
WHERE path IN (SELECT arg_max(path, landed_at) FROM {FEED_LINES}
               WHERE (doc -> 'EOF')::VARCHAR = 'true' GROUP BY day, area)
"""

BRONZE_DISCOVERED_FIELDS_LOAD = """
WITH RECURSIVE records AS (
    SELECT day, file, line_id, member.key AS record_type, member.value AS content
    FROM (SELECT line_id, line, landed_at::DATE AS day,
                 strftime(landed_at, '%H/%M/') || area || '/' || file_name AS file
          FROM evolving_feed_lines WHERE file_name = 'rail_data.gz'),
         json_each(CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END) member
    WHERE member.type = 'OBJECT'),
nodes AS (
    SELECT day, line_id, record_type, NULL::VARCHAR AS field_path, content, 'OBJECT' AS kind,
           true AS is_last
    FROM records
    UNION ALL
    SELECT day, line_id, record_type,
           CASE kind WHEN 'ARRAY' THEN field_path ELSE concat_ws('.', field_path, child.key) END,
           child.value, child.type,
           is_last AND child.id = (
               SELECT max(twin.id) FROM json_each(content) twin WHERE twin.key = child.key)
    FROM nodes, json_each(content) child WHERE kind IN ('OBJECT', 'ARRAY')),
scalars AS (
    SELECT *, content ->> '$' AS text, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM nodes WHERE kind NOT IN ('OBJECT', 'ARRAY', 'NULL')),
typed AS (
    SELECT *, CASE WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL)
                            OVER field THEN 'bigint'
                   WHEN bool_and(is_number) OVER field THEN 'double'
                   WHEN bool_and(kind = 'BOOLEAN') OVER field THEN 'boolean'
                   ELSE 'string' END AS data_type
    FROM scalars WINDOW field AS (PARTITION BY record_type, field_path)),
members AS (
    SELECT line_id, record_type, max(day) OVER () AS last_day
    FROM (SELECT *, content ->> 'tiploc_code' AS code FROM records WHERE record_type = 'TiplocV1')
    QUALIFY row_number() OVER (
        PARTITION BY code, CASE WHEN code IS NULL THEN day END
        ORDER BY day DESC, file DESC, line_id DESC) = 1)
SELECT table_name, day AS spark_job_creation_date, field_path, data_type, count(*) AS value_count,
       count(DISTINCT CASE data_type WHEN 'double' THEN (try_cast(text AS DOUBLE) + 0)::VARCHAR
                      ELSE text END) AS distinct_values
FROM (SELECT record_type AS table_name, day, field_path, data_type, text FROM typed WHERE is_last
      UNION ALL
      SELECT 'dim_location', last_day, field_path, data_type, text
      FROM typed JOIN members USING (line_id, record_type) WHERE is_last)
GROUP BY ALL
"""
