"""DuckDB reference queries for the dimension loads, excluding the random ``surrogate_key``."""

from railstar.queries.common_sql import LATEST_LOCATIONS, stops


def _merged_dimension_sql(target: str, source: str, key: str, attributes: str) -> str:
    """Build SQL to upsert each key's latest record, keeping stored null-key rows and one per load."""
    columns = f"{key}, {attributes}, spark_job_creation_date"
    return f"""
    WITH survivors AS (
        SELECT {columns} FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY {key}, CASE WHEN {key} IS NULL THEN spark_job_creation_date END
            ORDER BY spark_job_creation_date DESC, record_id DESC) = 1)
    SELECT s.*, t.surrogate_key AS stored_key
    FROM survivors s LEFT JOIN {target} t ON s.{key} = t.{key}
    UNION ALL
    SELECT {columns}, surrogate_key FROM {target} t ANTI JOIN survivors s ON s.{key} = t.{key}
    """


_LOCATIONS = _merged_dimension_sql(
    "stored_locations",
    "location_records",
    "tiploc_code",
    "description, crs_code, stanox",
)

DIM_LOCATION_LOAD = f"""
SELECT * REPLACE (
    coalesce((SELECT max(spark_job_creation_date) FROM location_records), spark_job_creation_date)
        AS spark_job_creation_date)
FROM ({_LOCATIONS})
"""

DIM_DATE_LOAD = _merged_dimension_sql(
    "stored_dates", "date_records", "date", "day_name, iso_week, day_type, holiday_name"
)

DIM_TRAIN_STATUS_LOAD = _merged_dimension_sql(
    "stored_statuses", "status_records", "code", "description"
)

DIMENSION_PUBLISH_RESTART = f"""
SELECT tiploc_code, description, crs_code, stanox,
       CASE WHEN stored_key IS NULL THEN (
           SELECT min(spark_job_creation_date) FROM location_records r
           WHERE r.tiploc_code = d.tiploc_code) END AS inserted_on,
       1 AS keys_seen, true AS copy_agrees
FROM ({_LOCATIONS}) d WHERE tiploc_code IS NOT NULL
"""

LOCATION_LATE_MEMBERS = f"""
SELECT tiploc_code, first_used, first_listed,
       CASE WHEN first_listed IS NULL THEN 'placeholder'
            WHEN first_listed > first_used THEN 'completed' ELSE 'on_time' END AS state,
       latest.description
FROM (SELECT tiploc_code, min(spark_job_creation_date) AS first_used
      FROM {stops("schedule_records")} WHERE tiploc_code IS NOT NULL GROUP BY 1)
ANTI JOIN stored_locations USING (tiploc_code)
LEFT JOIN (SELECT tiploc_code, min(spark_job_creation_date) AS first_listed
           FROM location_records GROUP BY 1) USING (tiploc_code)
LEFT JOIN ({LATEST_LOCATIONS}) latest USING (tiploc_code)
"""

PARTITIONED_DIMENSION_LOAD = f"""
SELECT CASE WHEN regexp_full_match(stanox[-2:], '[0-9][0-9]') THEN stanox[-2:] END AS shard,
       tiploc_code, description, crs_code, stanox, stored_key
FROM ({_LOCATIONS})
"""
