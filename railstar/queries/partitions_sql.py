"""DuckDB reference SQL for the partition filter queries."""

PARTITION_READ_PATTERN = """
SELECT pattern, schedule_date, count(*) AS row_count, count(DISTINCT cif_train_uid) AS trains
FROM (SELECT *, unnest(['2025-02%', '2025-0_-1_', '2025-03-03']) AS pattern FROM stored_stops)
WHERE strftime(schedule_date, '%Y-%m-%d') LIKE pattern
GROUP BY ALL
"""

PARTITION_READ_COMBINED = """
WITH sizes AS (
    SELECT spark_job_creation_date, nullif(atoc_code, '') AS atoc_code, count(*) AS row_count
    FROM schedule_records GROUP BY 1, 2),
listed AS (
    FROM sizes WHERE spark_job_creation_date IN ('2025-03-03', '2025-03-06', '2025-03-07'))
SELECT 'list' AS read_name, * FROM listed
UNION ALL SELECT 'both', * FROM listed WHERE atoc_code LIKE 'K%'
UNION ALL SELECT 'unfiltered', * FROM sizes
"""
