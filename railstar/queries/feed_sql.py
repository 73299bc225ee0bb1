"""DuckDB reference queries for the feed inspection jobs."""

from railstar.queries.common_sql import FEED_LINES, FEED_SCHEDULES, LANDED_LINES, stops

FEED_DEMUX = f"""
SELECT day AS spark_job_creation_date,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'JsonScheduleV1') IS NOT NULL THEN 'JsonScheduleV1'
            WHEN (doc ->> 'TiplocV1') IS NOT NULL THEN 'TiplocV1'
            WHEN (doc ->> 'JsonAssociationV1') IS NOT NULL THEN 'JsonAssociationV1'
            WHEN (doc ->> 'JsonTimetableV1') IS NOT NULL THEN 'JsonTimetableV1'
            WHEN (doc ->> 'EOF') IS NOT NULL THEN 'EOF'
            ELSE 'unknown' END AS record_type,
       count(*) AS row_count
FROM {FEED_LINES} WHERE trim(line, ' ') <> ''
GROUP BY ALL
"""

LANDING_FILE_LISTING = f"""
SELECT DISTINCT 'all' AS listing, path FROM {LANDED_LINES}
UNION ALL
SELECT DISTINCT 'feed', path FROM {LANDED_LINES} WHERE ends_with(path, 'rail_data.gz')
"""

FEED_FILE_AUDIT = f"""
SELECT path, count(*) AS line_count,
       count(doc ->> 'JsonScheduleV1') AS schedules, count(doc ->> 'TiplocV1') AS locations,
       count(*) FILTER (doc IS NULL AND trim(line, ' ') <> '') AS malformed,
       count(doc ->> 'JsonTimetableV1') > 0
           AND count(*) FILTER ((doc -> 'EOF')::VARCHAR = 'true') > 0 AS complete
FROM {LANDED_LINES}
GROUP BY path
"""

FEED_SCHEMA_DRIFT = f"""
WITH records AS (
    SELECT day, line_id, member.key AS record_type, arg_max_null(member.value, member.id) AS content
    FROM {FEED_LINES}, json_each(doc) member GROUP BY ALL),
fields AS (
    SELECT day, line_id, record_type, field.key AS field_name, arg_max(field.type, field.id) AS kind
    FROM records, json_each(content) field WHERE json_type(content) = 'OBJECT' GROUP BY ALL)
SELECT day AS landing_day, record_type, field_name, count(*) AS present,
       count(*) FILTER (kind <> 'NULL') AS non_null,
       min(day) OVER (PARTITION BY record_type, field_name) AS first_seen
FROM fields
GROUP BY day, record_type, field_name
"""

FEED_ASSOCIATION_AUDIT = f"""
WITH schedules AS MATERIALIZED {FEED_SCHEDULES},
calls AS {stops("schedules")},
stated AS (
    SELECT day AS landing_day, a ->> 'main_train_uid' AS main_train_uid,
           a ->> 'assoc_train_uid' AS assoc_train_uid, a ->> 'category' AS category,
           a ->> 'location' AS location
    FROM (SELECT day, doc ->> 'JsonAssociationV1' AS a FROM {FEED_LINES}) WHERE a IS NOT NULL),
parties AS (
    SELECT *, main_train_uid AS cif_train_uid FROM stated
    UNION
    SELECT *, assoc_train_uid FROM stated)
SELECT *, CASE WHEN EXISTS (FROM schedules s
                            WHERE s.day = p.landing_day AND s.cif_train_uid = p.cif_train_uid)
               THEN 'not_calling' ELSE 'unknown_train' END AS problem
FROM parties p
WHERE NOT EXISTS (FROM calls c WHERE c.day = p.landing_day AND c.cif_train_uid = p.cif_train_uid
                                 AND c.tiploc_code = p.location)
"""
