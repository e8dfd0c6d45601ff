"""DuckDB SQL for the results of `loading`."""

from lapsewise.queries.inputs_sql import (
    PLAY_COUNT_COLUMNS,
    DATED_LOGS,
    LOG_ORDER,
    parse_date_sql,
)
from lapsewise.sources.schemas import CSV_TABLE_SCHEMAS, INTEGER_DATE_COLUMNS

_CSV_FIELDS = """
list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)
"""
_TABLE_NAMES = ", ".join(f"'{name}'" for name in CSV_TABLE_SCHEMAS)


def _is_integer_sql(field: str) -> str:
    return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS BIGINT) IS NOT NULL)"


def _validated_lines_sql(table: str) -> str:
    schema = CSV_TABLE_SCHEMAS[table]
    integer_checks = " ".join(
        f"WHEN fields[{i}] <> '' AND NOT {_is_integer_sql(f'fields[{i}]')} THEN '{field.name}'"
        for i, field in enumerate(schema, 1)
        if field.dataType.simpleString() == "bigint"
    )
    return f"""
    SELECT *, CASE WHEN len(fields) <> {len(schema)} THEN NULL {integer_checks} END AS bad_column,
           CASE WHEN len(fields) <> {len(schema)} THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'not_integer' END AS reason
    FROM (SELECT *, {_CSV_FIELDS} AS fields FROM csv_lines)
    WHERE source_table = '{table}' AND line_text NOT IN ('', '{",".join(schema.names)}')
    """


def accepted_rows_sql(table: str) -> str:
    """Return SQL that selects a table's valid CSV lines and casts them to its schema."""
    columns = ", ".join(
        f"try_cast(nullif(fields[{i}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        for i, field in enumerate(CSV_TABLE_SCHEMAS[table], 1)
    )
    return f"SELECT {columns} FROM ({_validated_lines_sql(table)}) WHERE reason IS NULL"


CONVERTED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS source_table, * FROM ({accepted_rows_sql(table)})"
    for table in CSV_TABLE_SCHEMAS
)

REJECTED_LINES = f"""
SELECT line_id, source_table, file_name, line_no, line_text, reason, bad_column
FROM ({" UNION ALL ".join(map(_validated_lines_sql, CSV_TABLE_SCHEMAS))}) WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, source_table, file_name, line_no, line_text, 'unknown_table', NULL
FROM csv_lines WHERE source_table NOT IN ({_TABLE_NAMES})
"""

INFERRED_COLUMNS = f"""
WITH split AS (SELECT *, {_CSV_FIELDS} AS fields FROM csv_lines WHERE line_text <> ''),
headers AS (SELECT * FROM split WHERE line_no = 1),
named AS (SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(s.fields, 1) AS position, unnest(s.fields) AS cell
    FROM split s JOIN headers h USING (file_name)
    WHERE s.line_text <> h.line_text AND len(s.fields) = len(h.fields)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and({_is_integer_sql("cell")}) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) FILTER (cell <> '')
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_empty
FROM named LEFT JOIN cells USING (file_name, position) GROUP BY ALL
"""

DATE_VALIDITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS n_null,
           count({column}) - count(day) AS n_invalid, count(day) AS n_valid, min(day) AS min_date, max(day) AS max_date
    FROM (SELECT {column}, {parse_date_sql(column)} AS day FROM {table})
    """ for table, columns in INTEGER_DATE_COLUMNS.items() for column in columns)

TRANSACTION_VERDICTS = f"""
SELECT * EXCLUDE (paid, expiry) REPLACE (paid AS transaction_date, expiry AS membership_expire_date),
       CASE WHEN t.transaction_date IS NULL OR t.membership_expire_date IS NULL THEN 'missing_date'
            WHEN paid IS NULL OR expiry IS NULL THEN 'invalid_date'
            WHEN expiry <= DATE '2015-01-01' THEN 'expired_before_study'
            WHEN expiry < paid THEN 'expires_before_transaction'
            ELSE 'kept' END AS verdict
FROM (
    SELECT *, {parse_date_sql("transaction_date")} AS paid, {parse_date_sql("membership_expire_date")} AS expiry
    FROM user_transactions
) t
"""

SORTED_LOGS = f"""
SELECT row_number() OVER (ORDER BY date NULLS FIRST, msno NULLS FIRST, {LOG_ORDER}) AS position, msno, date, {PLAY_COUNT_COLUMNS}
FROM ({DATED_LOGS})
"""

# Assumes the files contain no multiline records.
VALUES_BY_HEADER = f"""
WITH lines AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_no, line_id) AS line_no),
           {_CSV_FIELDS} AS fields
    FROM csv_lines
), records AS (
    SELECT *, first(line_text) OVER file AS header, first(fields) OVER file AS names FROM lines WHERE line_text != ''
    WINDOW file AS (PARTITION BY source_table, file_name ORDER BY line_no)
), cells AS (
    SELECT source_table, file_name, line_no, column_name, nullif(fields[list_position(names, column_name)], '') AS field
    FROM records JOIN (SELECT DISTINCT source_table, unnest(names) AS column_name FROM records) USING (source_table)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
), types AS (
    SELECT source_table, column_name, CASE
        WHEN bool_and({_is_integer_sql("field")}) FILTER (field IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS stored_type
    FROM cells GROUP BY source_table, column_name
)
SELECT source_table, file_name, line_no, column_name, stored_type,
       if(stored_type = 'bigint', try_cast(field AS BIGINT), NULL) AS long_value,
       if(stored_type = 'double', try_cast(field AS DOUBLE), NULL) AS double_value,
       if(stored_type = 'string', field, NULL) AS text_value
FROM cells JOIN types USING (source_table, column_name)
"""
