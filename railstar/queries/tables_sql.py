"""DuckDB reference SQL for the custom table jobs."""

from railstar.queries.common_sql import LATEST_LOAD, STOP_COUNT

UNPARTITIONED_APPEND_LOAD = f"""
SELECT record_id, spark_job_creation_date, cif_train_uid, cif_stp_indicator, atoc_code,
       schedule_start_date, schedule_end_date, {STOP_COUNT} AS stop_count
FROM (FROM schedule_records UNION ALL FROM {LATEST_LOAD})
"""
