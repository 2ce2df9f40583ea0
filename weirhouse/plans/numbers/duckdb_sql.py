"""DuckDB reference queries for the CSV reports."""

_FIELD_PATTERN = '(?:"[^"]*"|[^,]*)'

_LINES_CTE = rf"""
    all_lines AS (
        SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS texts
              FROM number_files)),
    lines AS (
        SELECT *,
               nullif(trim(regexp_extract(line, '^({_FIELD_PATTERN})', 1), '"'), '') AS first_field,
               nullif(trim(regexp_extract(line, '^{_FIELD_PATTERN}(?:,({_FIELD_PATTERN}))?', 1), '"'), '')
                   AS second_field,
               len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) AS n_fields
        FROM all_lines
        WHERE regexp_matches(line, '\S')
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"""


def _whole(column: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({column}, '[+-]?[0-9]+'), try_cast({column} AS {sql_type}), NULL)"


def _parse_double(column: str) -> str:
    return rf"if(regexp_full_match({column}, '[+-]?[0-9]+(\.[0-9]+)?'), {column}::DOUBLE, NULL)"


def _narrowest_type(column: str) -> str:
    return f"""
        CASE count({column}) WHEN 0 THEN 'string'
             WHEN count({_whole(column, "INTEGER")}) THEN 'int'
             WHEN count({_whole(column)}) THEN 'bigint'
             WHEN count({_parse_double(column)}) THEN 'double'
             ELSE 'string' END"""


DOUBLED_WITH_FILE_NAMES = f"""
    WITH {_LINES_CTE}
    SELECT file_name, {_whole("first_field")} AS id, {_whole("second_field")} AS existing_column,
           existing_column * 2 AS processed_column
    FROM lines
    WHERE file_name GLOB 'data*.csv'"""

DOUBLED_DATA_FILES = f"SELECT * EXCLUDE (file_name) FROM ({DOUBLED_WITH_FILE_NAMES})"

DOUBLED_CSV_FILES = f"""
    WITH {_LINES_CTE}
    SELECT {_whole("first_field")} AS id, {_parse_double("second_field")} AS existing_column,
           existing_column * 2 AS processed_column
    FROM lines
    WHERE file_name GLOB '*.csv'"""

FILE_TYPES = f"""
    WITH {_LINES_CTE}
    SELECT file_name, count(line) AS n_rows,
           {_narrowest_type("first_field")} AS id_type,
           {_narrowest_type("second_field")} AS value_type,
           (SELECT {_narrowest_type("second_field")} FROM lines) AS folder_value_type
    FROM number_files LEFT JOIN lines USING (file_name)
    GROUP BY file_name"""

REJECTED_LINES = f"""
    WITH {_LINES_CTE}
    SELECT file_name, line_no, line,
           CASE WHEN n_fields != 2 THEN 'field_count'
                WHEN first_field IS NOT NULL AND {_whole("first_field")} IS NULL THEN 'bad_id'
                WHEN second_field IS NOT NULL AND {_whole("second_field")} IS NULL THEN 'bad_value'
           END AS reason
    FROM lines
    WHERE file_name GLOB '*.csv' AND reason IS NOT NULL"""
