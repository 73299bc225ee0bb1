"""DuckDB reference queries for the merges, excluding any randomly generated ``surrogate_key``."""

from railstar.queries.common_sql import LATEST_LOCATIONS, STOP_COUNT, stops

DEDUP_LATEST_LOCATION = f"""
SELECT tiploc_code, record_id, spark_job_creation_date, description, crs_code, stanox,
       count(*) OVER (PARTITION BY tiploc_code) AS rows_seen
{LATEST_LOCATIONS}
"""

SCD1_FIRST_LOAD = f"""
SELECT tiploc_code, description, crs_code, stanox, true AS key_kept
FROM ({LATEST_LOCATIONS}) WHERE tiploc_code IS NOT NULL
"""

SCD1_MERGE_VALUE_PRESENCE = f"""
SELECT coalesce(s.tiploc_code, t.tiploc_code) AS tiploc_code,
       if(s.filled, s.description, t.description) AS description,
       if(s.filled, s.crs_code, t.crs_code) AS crs_code,
       if(s.filled, s.stanox, t.stanox) AS stanox,
       CASE WHEN s.filled AND t.filled IS NOT TRUE THEN 'fresh'
            WHEN t.surrogate_key IS NULL THEN 'none' ELSE 'kept' END AS key_origin,
       CASE WHEN key_origin = 'kept' THEN t.surrogate_key END AS stored_key
FROM (SELECT *, coalesce(description, crs_code, stanox) IS NOT NULL AS filled
      FROM ({LATEST_LOCATIONS})) s
FULL JOIN (SELECT *, coalesce(description, crs_code, stanox) IS NOT NULL AS filled
           FROM stored_locations) t ON s.tiploc_code = t.tiploc_code
"""

SCD1_MERGE_ROW_PRESENCE = f"""
SELECT coalesce(s.tiploc_code, t.tiploc_code) AS tiploc_code,
       if(s.record_id IS NULL, t.description, s.description) AS description,
       if(s.record_id IS NULL, t.crs_code, s.crs_code) AS crs_code,
       if(s.record_id IS NULL, t.stanox, s.stanox) AS stanox,
       CASE WHEN s.record_id IS NULL THEN 'kept'
            WHEN t.surrogate_key IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       t.surrogate_key AS stored_key
FROM ({LATEST_LOCATIONS}) s
FULL JOIN stored_locations t ON s.tiploc_code IS NOT DISTINCT FROM t.tiploc_code
"""

SCD1_MERGE_COMPOSITE_KEY = f"""
SELECT cif_train_uid, schedule_start_date, cif_stp_indicator, record_id, train_status, atoc_code,
       schedule_end_date, schedule_days_runs, {STOP_COUNT} AS stop_count,
       CASE WHEN spark_job_creation_date < newest THEN 'kept'
            WHEN min(spark_job_creation_date) OVER same_key < newest THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, max(spark_job_creation_date) OVER () AS newest FROM schedule_records)
WHERE cif_train_uid || schedule_start_date || cif_stp_indicator IS NOT NULL
WINDOW same_key AS (PARTITION BY cif_train_uid, schedule_start_date, cif_stp_indicator)
QUALIFY row_number() OVER (same_key ORDER BY spark_job_creation_date DESC, record_id DESC) = 1
"""

SCD1_MERGE_KEYS_ONLY = f"""
SELECT location_key, platform,
       CASE WHEN bool_and(offered) THEN 'inserted'
            WHEN bool_or(offered) THEN 'matched' ELSE 'kept' END AS action
FROM (SELECT location_key, platform, false AS offered FROM stored_stops
      UNION ALL
      SELECT surrogate_key, platform, true
      FROM {stops("schedule_records")} JOIN stored_locations USING (tiploc_code))
WHERE platform IS NOT NULL
GROUP BY location_key, platform
"""

SURROGATE_KEY_FROM_NAME = """
SELECT cif_train_uid, schedule_start_date, cif_stp_indicator,
       concat_ws('-', hex[1:8], hex[9:12], hex[13:16], hex[17:20], hex[21:32]) AS surrogate_key,
       count(*) AS records
FROM (SELECT *, md5(array_to_string(
                 [coalesce(length(part) || ':' || part, '-')
                  FOR part IN [cif_train_uid, schedule_start_date, cif_stp_indicator]], '|')) AS hex
      FROM schedule_records)
GROUP BY ALL
"""

LOCATION_CHANGE_REPORT = f"""
SELECT tiploc_code,
       CASE WHEN is_new THEN 'new' WHEN is_absent THEN 'absent'
            WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN differing END AS changed_columns,
       old_description, new_description
FROM (
    SELECT tiploc_code, o.surrogate_key IS NULL AS is_new, n.record_id IS NULL AS is_absent,
           concat_ws(',', if(o.description IS DISTINCT FROM n.description, 'description', NULL),
                          if(o.crs_code IS DISTINCT FROM n.crs_code, 'crs_code', NULL),
                          if(o.stanox IS DISTINCT FROM n.stanox, 'stanox', NULL)) AS differing,
           o.description AS old_description, n.description AS new_description
    FROM stored_locations o FULL JOIN ({LATEST_LOCATIONS}) n USING (tiploc_code))
WHERE tiploc_code IS NOT NULL
"""

LOCATION_HISTORY_VERSIONS = """
WITH daily AS (
    SELECT *, to_json([description, crs_code, stanox])::VARCHAR AS content
    FROM location_records WHERE tiploc_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tiploc_code, spark_job_creation_date ORDER BY record_id DESC) = 1),
starts AS (
    FROM daily
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY tiploc_code ORDER BY spark_job_creation_date))
SELECT tiploc_code, (row_number() OVER timeline)::INT AS version, description, crs_code, stanox,
       spark_job_creation_date AS valid_from,
       lead(spark_job_creation_date) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY tiploc_code ORDER BY spark_job_creation_date)
"""
