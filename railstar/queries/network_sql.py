"""DuckDB reference SQL for the network queries."""

from railstar.queries.common_sql import (
    LATEST_LOAD,
    running_dates_sql,
    stops,
    parse_minutes_sql,
)

_CURRENT_SCHEDULES_CTE = """
current AS (
    FROM schedule_records
    QUALIFY row_number() OVER (
        PARTITION BY cif_train_uid, schedule_start_date, cif_stp_indicator
        ORDER BY spark_job_creation_date DESC, record_id DESC) = 1)"""

_VISITS_CTE = (
    f"visits AS (FROM {stops('schedule_records')} WHERE tiploc_code IS NOT NULL)"
)
_HUB_CTE = "hub AS (SELECT tiploc_code FROM visits GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _working_minutes_sql(*time_cols: str) -> str:
    """Return SQL that converts the first valid working time in ``time_cols`` to minutes."""
    minute_exprs = (
        f"{parse_minutes_sql(col, 'H?')} + if({col} LIKE '%H', 0.5, 0)"
        for col in time_cols
    )
    return f"coalesce({', '.join(minute_exprs)})::DOUBLE"


DIRECT_SERVICE_MATRIX = f"""
WITH {_CURRENT_SCHEDULES_CTE},
calls AS {stops("current")},
served AS (
    SELECT DISTINCT record_id, a.tiploc_code AS from_code, b.tiploc_code AS to_code
    FROM calls a JOIN calls b USING (record_id)
    WHERE a.stop_number < b.stop_number AND from_code <> to_code
      AND a.public_departure IS NOT NULL AND b.public_arrival IS NOT NULL)
SELECT from_code, to_code, count(DISTINCT record_id) AS schedules, count(*) AS runs,
       min(schedule_date) AS first_date, max(schedule_date) AS last_date
FROM served JOIN {running_dates_sql("current")} USING (record_id)
GROUP BY ALL
"""

LINK_TRAFFIC = f"""
WITH {_CURRENT_SCHEDULES_CTE},
calls AS {stops("current")}
SELECT a.tiploc_code AS from_code, b.tiploc_code AS to_code,
       date_trunc('week', schedule_date)::DATE AS week_start,
       count(*) AS movements, count(DISTINCT a.atoc_code) AS operators
FROM calls a JOIN calls b USING (record_id) JOIN {running_dates_sql("current")} USING (record_id)
WHERE b.stop_number = a.stop_number + 1 AND from_code <> to_code
GROUP BY ALL
"""

LINK_RUNNING_TIMES = f"""
WITH {_CURRENT_SCHEDULES_CTE},
calls AS {stops("current")},
legs AS (
    SELECT a.tiploc_code AS from_code, b.tiploc_code AS to_code,
           ({_working_minutes_sql("b.arrival", "b.pass")} - {_working_minutes_sql("a.departure", "a.pass")}
            + 1440) % 1440 AS minutes
    FROM calls a JOIN calls b USING (record_id) WHERE b.stop_number = a.stop_number + 1)
SELECT from_code, to_code, count(*) AS timings, min(minutes) AS fastest, median(minutes) AS median,
       max(minutes) AS slowest
FROM legs WHERE from_code <> to_code AND minutes IS NOT NULL
GROUP BY ALL
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {_VISITS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT a.tiploc_code AS here, b.tiploc_code AS there
    FROM visits a JOIN visits b USING (record_id)),
labels(code, component) USING KEY (code) AS (
    SELECT DISTINCT tiploc_code, tiploc_code FROM visits
    UNION
    SELECT there, min(spreading.component)
    FROM labels spreading JOIN links ON here = spreading.code
    JOIN recurring.labels known ON known.code = there
    WHERE spreading.component < known.component
    GROUP BY there)
SELECT code AS tiploc_code, component, count(*) OVER (PARTITION BY component) AS component_size
FROM labels
"""

LOCATION_IMPORTANCE_RANK = f"""
WITH RECURSIVE {_VISITS_CTE},
links AS MATERIALIZED (
    SELECT a.tiploc_code AS here, b.tiploc_code AS there,
           count(*) / sum(count(*)) OVER (PARTITION BY a.tiploc_code) AS share
    FROM visits a JOIN visits b USING (record_id)
    WHERE b.stop_number = a.stop_number + 1 AND a.tiploc_code <> b.tiploc_code
    GROUP BY 1, 2),
nodes AS MATERIALIZED (
    SELECT code, count(*) OVER () AS size, code NOT IN (SELECT here FROM links) AS is_dead_end
    FROM (SELECT here AS code FROM links UNION SELECT there FROM links)),
scores AS (
    SELECT 0 AS step, *, 1 / size AS score FROM nodes
    UNION ALL
    SELECT step + 1, code, size, is_dead_end,
           0.15 / size
               + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / size)
    FROM scores
    LEFT JOIN (SELECT there AS code, sum(score * share) AS received
               FROM scores JOIN links ON here = code GROUP BY there) USING (code)
    WHERE step < 20)
SELECT code AS tiploc_code, score FROM scores WHERE step = 20
"""

FEWEST_TRAINS_FROM_HUB = f"""
WITH RECURSIVE {_VISITS_CTE}, {_HUB_CTE},
rides AS MATERIALIZED (
    SELECT DISTINCT a.tiploc_code AS here, b.tiploc_code AS there
    FROM visits a JOIN visits b USING (record_id)
    WHERE a.stop_number < b.stop_number
      AND a.public_departure IS NOT NULL AND b.public_arrival IS NOT NULL),
reached(code, trains_needed) USING KEY (code) AS (
    SELECT tiploc_code, 0 FROM hub
    UNION
    SELECT there, min(trains_needed) + 1
    FROM reached JOIN rides ON here = code
    WHERE there NOT IN (SELECT code FROM recurring.reached)
    GROUP BY there)
SELECT DISTINCT tiploc_code, trains_needed FROM visits LEFT JOIN reached ON code = tiploc_code
"""

EARLIEST_ARRIVAL_FROM_HUB = f"""
WITH RECURSIVE {_VISITS_CTE}, {_HUB_CTE},
today AS (FROM {running_dates_sql(LATEST_LOAD)} WHERE schedule_date = spark_job_creation_date),
calls AS (FROM {stops("today")} WHERE tiploc_code IS NOT NULL),
rides AS MATERIALIZED (
    SELECT DISTINCT a.tiploc_code AS here, b.tiploc_code AS there,
           {parse_minutes_sql("a.public_departure")} AS leaves,
           {parse_minutes_sql("b.public_arrival")} AS arrives
    FROM calls a JOIN calls b USING (record_id)
    WHERE a.stop_number < b.stop_number AND leaves <= arrives),
reached AS (
    SELECT there AS code, arrives AS minute
    FROM rides JOIN hub ON here = tiploc_code WHERE leaves >= 360
    UNION
    SELECT there, arrives FROM reached JOIN rides ON here = code AND leaves >= minute + 5)
SELECT code AS tiploc_code, min(minute) AS arrival_minute
FROM reached WHERE code NOT IN (FROM hub)
GROUP BY code
"""
