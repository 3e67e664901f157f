"""DuckDB SQL queries for CSV ingestion and export."""

from wardlight.plans.shared_sql import COLUMNS, TEXT_COLUMNS, render_per_column

_FIELD_PATTERN = r"""("([^"]|"")*"|[^",\r\n]*)"""
_FIELDS_CTE = rf"""data_lines AS (
    SELECT *, regexp_full_match(line || ',', '({_FIELD_PATTERN},)*') AS well_formed,
        regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1) AS fields
    FROM export_lines WHERE line NOT IN ('', '{",".join(COLUMNS)}')),
cells AS (
    SELECT line_id, export_id, place, {COLUMNS}[place] AS column_name,
        if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS unquoted,
        if(unquoted IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'), NULL, unquoted)
            AS field,
        regexp_full_match(field, ' *[+-]?\d+(\.\d+)? *') AS is_number,
        CASE WHEN field IS NULL OR column_name IN {TEXT_COLUMNS} THEN true
            WHEN column_name = 'total_bill_usd' THEN is_number
            WHEN column_name LIKE '%date' THEN regexp_full_match(field, '\d{{4}}-\d\d-\d\d')
                AND coalesce(try_cast(field AS DATE) >= DATE '0001-01-01', false)
            ELSE regexp_full_match(field, ' *[+-]?\d+(\.0)? *')
                AND try_cast(field AS DOUBLE) BETWEEN -2147483648 AND 2147483647 END AS readable
    FROM (SELECT line_id, export_id, unnest(fields) AS raw, generate_subscripts(fields, 1) AS place
          FROM data_lines WHERE well_formed AND len(fields) = 12))"""


def _cast_field(column: str) -> str:
    field_expr = f"any_value(field) FILTER (WHERE column_name = '{column}')"
    if column in TEXT_COLUMNS:
        return field_expr
    if column.endswith("date"):
        return f"try_cast({field_expr} AS DATE)"
    return f"try_cast(try_cast({field_expr} AS DOUBLE) AS {'DOUBLE' if column == 'total_bill_usd' else 'INT'})"


TYPED_LINES = f"""
WITH {_FIELDS_CTE}
SELECT line_id, {", ".join(f"{_cast_field(column)} AS {column}" for column in COLUMNS)}
FROM cells GROUP BY line_id HAVING bool_and(readable)
"""

REJECTED_LINES = f"""
WITH {_FIELDS_CTE}
SELECT line_id, export_id, if(well_formed, 'field_count', 'quoting') AS reason, []::VARCHAR[] AS bad_columns
FROM data_lines WHERE NOT well_formed OR len(fields) <> 12
UNION ALL
SELECT line_id, export_id, 'value', list(column_name ORDER BY place)
FROM cells WHERE NOT readable GROUP BY line_id, export_id
"""

INFERRED_TYPES = f"""
WITH {_FIELDS_CTE}
SELECT export_id, column_name,
    CASE WHEN count(*) FILTER (WHERE is_number AND field NOT LIKE '%.%') = count(*) THEN 'integer'
        WHEN count(*) FILTER (WHERE is_number) = count(field) THEN 'float' ELSE 'text' END AS inferred_type,
    count(*) - count(field) AS null_count, count(field) AS value_count
FROM cells GROUP BY export_id, column_name
"""

RELOADED_DISCHARGES = f"""
SELECT * EXCLUDE (facility_id, received_at) REPLACE ({render_per_column(TEXT_COLUMNS, "nullif(@, '') AS @", ", ")}) FROM discharges
"""
