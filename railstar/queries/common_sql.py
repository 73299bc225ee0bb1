"""DuckDB SQL fragments shared by the ``_sql`` modules.

The SQL is a reference implementation that favors simplicity over performance. It shares no logic
with the Spark code, and the tests compare the results of the two.
"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict yyyy-MM-dd date, or null if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END)"


def parse_minutes_sql(expr: str, suffix: str = "") -> str:
    """Build SQL that converts an HHmm expression to minutes since midnight, or null if invalid."""
    format_check = f"regexp_full_match({expr}, '([01][0-9]|2[0-3])[0-5][0-9]{suffix}')"
    minutes = f"try_cast({expr}[1:2] AS INT) * 60 + try_cast({expr}[3:4] AS INT)"
    return f"(CASE WHEN {format_check} THEN {minutes} END)"


def running_dates_sql(schedules: str) -> str:
    """Build a subquery that explodes each schedule into one row per ``schedule_date`` it runs on."""
    bounds = f"{parse_date_sql('schedule_start_date')}, {parse_date_sql('schedule_end_date')}"
    return f"""(
        FROM (SELECT *, unnest(generate_series({bounds}, INTERVAL 1 DAY))::DATE AS schedule_date
              FROM {schedules})
        WHERE substr(schedule_days_runs, isodow(schedule_date), 1) = '1')"""


def stops(schedules: str) -> str:
    """Build a subquery with one row per scheduled stop, including its fields and ``stop_number``."""
    return f"""(
        SELECT * EXCLUDE (stop), stop.*
        FROM (SELECT * EXCLUDE (schedule_segment),
                     unnest(schedule_segment.schedule_location) AS stop,
                     generate_subscripts(schedule_segment.schedule_location, 1)::INT AS stop_number
              FROM {schedules}))"""


def fact_rows(schedules: str, extra_columns: str = "") -> str:
    """Build a subquery that derives fact rows by joining ``schedules`` to the stored dimensions."""
    return f"""(
        SELECT cif_train_uid, schedule_date, cif_stp_indicator, atoc_code, platform, location_type,
               public_arrival, public_departure, pass, t.surrogate_key AS train_status_key,
               d.surrogate_key AS schedule_date_key, l.surrogate_key AS location_key {extra_columns}
        FROM {stops(running_dates_sql(schedules))} s
        JOIN stored_dates d ON d.date = strftime(s.schedule_date, '%Y-%m-%d')
        JOIN stored_locations l ON l.tiploc_code = s.tiploc_code
        JOIN stored_statuses t ON t.code = s.train_status)"""


def uploaded_rows_sql(file_name: str, *columns: str) -> str:
    """Build a subquery that parses all uploads of a CSV file, using each upload's own header."""
    select_list = ", ".join(
        f"nullif(cells[list_position(header, '{c}')], '') AS {c}" for c in columns
    )
    return f"""(
        SELECT {select_list}, uploaded_on AS day, line_id
        FROM (
            SELECT *, first(cells) OVER upload AS header, row_number() OVER upload AS number
            FROM (
                SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"')
                                ELSE cell END
                           FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                          ] AS cells
                FROM static_lines WHERE file_name = '{file_name}' AND trim(line, ' ') <> '')
            WINDOW upload AS (PARTITION BY uploaded_on ORDER BY line_id))
        WHERE number > 1)"""


STOP_COUNT = "coalesce(len(schedule_segment.schedule_location), 0)::INT"
IS_TIMED = "coalesce(public_arrival, public_departure, pass) IS NOT NULL"

UPLOADED_DATES = uploaded_rows_sql(
    "dates.csv", "date", "day_name", "iso_week", "day_type", "holiday_name"
)
UPLOADED_STATUSES = uploaded_rows_sql("train_status.csv", "code", "description")

# All lines in the landing zone; doc is null unless the line is a JSON object.
LANDED_LINES = """(
    SELECT *, landed_at::DATE AS day,
           strftime(landed_at, '%Y/%m/%d/%H/%M/') || area || '/' || file_name AS path,
           CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END::JSON AS doc
    FROM feed_lines)"""

FEED_LINES = f"(FROM {LANDED_LINES} WHERE file_name = 'rail_data.gz')"

FEED_LOCATIONS = f"""(
    SELECT day, path, line_id, unnest(json_transform(doc -> 'TiplocV1', '{{
               "transaction_type": "VARCHAR", "tiploc_code": "VARCHAR", "description": "VARCHAR",
               "crs_code": "VARCHAR", "stanox": "VARCHAR", "fare_zone": "VARCHAR"}}'))
    FROM {FEED_LINES} WHERE (doc ->> 'TiplocV1') IS NOT NULL)"""

FEED_SCHEDULES = f"""(
    SELECT day, path, area, landed_at, unnest(json_transform(doc -> 'JsonScheduleV1', '{{
               "CIF_train_uid": "VARCHAR", "CIF_stp_indicator": "VARCHAR",
               "train_status": "VARCHAR", "atoc_code": "VARCHAR", "schedule_start_date": "VARCHAR",
               "schedule_end_date": "VARCHAR", "schedule_days_runs": "VARCHAR",
               "schedule_segment": {{"signalling_id": "VARCHAR", "schedule_location": [{{
                   "tiploc_code": "VARCHAR", "public_arrival": "VARCHAR",
                   "public_departure": "VARCHAR", "pass": "VARCHAR"}}]}}}}'))
    FROM {FEED_LINES} WHERE (doc ->> 'JsonScheduleV1') IS NOT NULL)"""

LATEST_LOCATIONS = """
    FROM location_records
    QUALIFY row_number() OVER (
        PARTITION BY tiploc_code ORDER BY spark_job_creation_date DESC, record_id DESC) = 1"""

LATEST_LOAD = """(
    FROM schedule_records
    WHERE spark_job_creation_date = (SELECT max(spark_job_creation_date) FROM schedule_records))"""

DAILY_COUNTS = f"""(
    SELECT schedule_date, description AS location, count(*) AS stops_count
    FROM stored_stops JOIN stored_locations ON location_key = surrogate_key
    WHERE {IS_TIMED} AND description IS NOT NULL
    GROUP BY ALL)"""
