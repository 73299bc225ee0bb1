"""DuckDB reference SQL for the user export jobs."""

from railstar.queries.common_sql import parse_date_sql

USERS_EXTERNAL_TABLE = f"""
SELECT CASE WHEN regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
            THEN try_cast(split_part(line, ',', 1) AS INT) END AS id,
       nullif(split_part(line, ',', 2), '') AS name,
       {parse_date_sql("split_part(line, ',', 3)")} AS birth_date
FROM user_lines WHERE trim(line, ' ') <> ''
"""

USERS_LOAD_OVERWRITE = f"""
{USERS_EXTERNAL_TABLE} AND exported_on = (SELECT max(exported_on) FROM user_lines)
"""

USERS_CSV_INFER_TYPES = f"""
WITH cells AS (
    SELECT exported_on, unnest(['ID', 'NAME', 'BIRTH_DATE']) AS column_name,
           unnest([nullif(split_part(line, ',', n), '') FOR n IN [1, 2, 3]]) AS cell
    FROM user_lines WHERE trim(line, ' ') <> ''),
shapes AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AS is_number
    FROM cells)
SELECT exported_on, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(cell AS INT)) FILTER (is_whole) THEN 'int'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
           WHEN count(*) FILTER (is_number) THEN 'double'
           WHEN count({parse_date_sql("cell")}) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(*) AS row_count, count(cell) AS non_null_count
FROM shapes
GROUP BY exported_on, column_name
"""
