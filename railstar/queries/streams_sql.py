"""DuckDB reference SQL for the streaming jobs' output after all input is processed."""

from railstar.queries.common_sql import (
    FEED_LOCATIONS,
    FEED_SCHEDULES,
    IS_TIMED,
    LATEST_LOCATIONS,
    STOP_COUNT,
    fact_rows,
)

STREAM_FEED_TO_BRONZE = f"""
SELECT 'schedule' AS table_name, day AS spark_job_creation_date, cif_train_uid AS natural_key,
       count(*) AS row_count
FROM {FEED_SCHEDULES} GROUP BY ALL
UNION ALL
SELECT 'location', day, tiploc_code, count(*) FROM {FEED_LOCATIONS} GROUP BY ALL
"""

# Excludes surrogate_key, which is randomly generated.
STREAM_LOCATION_UPSERT = f"""
SELECT tiploc_code,
       if(record_id IS NULL, t.description, s.description) AS description,
       if(record_id IS NULL, t.crs_code, s.crs_code) AS crs_code,
       if(record_id IS NULL, t.stanox, s.stanox) AS stanox,
       record_id, surrogate_key AS stored_key
FROM ({LATEST_LOCATIONS}) s FULL JOIN stored_locations t USING (tiploc_code)
WHERE tiploc_code IS NOT NULL
"""

STREAM_STOPS_COUNT = f"""
SELECT load_date, schedule_date, description AS location, count(*) AS stops_count
FROM {fact_rows("schedule_records", ", s.spark_job_creation_date AS load_date, l.description")}
WHERE {IS_TIMED} AND description IS NOT NULL
GROUP BY ALL
"""

STREAM_SCHEDULE_DEDUP = f"""
SELECT * EXCLUDE (schedule_segment), {STOP_COUNT} AS stop_count
FROM (SELECT DISTINCT * EXCLUDE (record_id, spark_job_creation_date, extracted_at)
      FROM schedule_records)
"""

STREAM_EXTRACTION_MONITOR = f"""
SELECT extracted_at::DATE AS window_date, hour(extracted_at)::INT AS window_hour, atoc_code,
       count(*) AS records,
       count(*) FILTER (spark_job_creation_date > extracted_at::DATE) AS late_records,
       count(*) FILTER (cif_stp_indicator = 'C') AS cancellations,
       sum({STOP_COUNT})::BIGINT AS stops
FROM schedule_records
GROUP BY ALL
"""
