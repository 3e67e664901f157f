"""DuckDB SQL queries for the daily feed pipeline's outputs."""

from wardlight.plans.shared_sql import (
    COLUMN_LIST,
    COLUMNS,
    FEED,
    NUMERIC_COLUMNS,
    render_per_column,
    morning_score_sql,
    risk_tier_sql,
)

_PARSE_NUMBER_EXPR = r"""CASE WHEN @ = '' THEN 0
    WHEN regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(@ AS DOUBLE) END AS @"""
_IS_PREVIOUS_DAY = "discharge_date = strftime(run_date - 1, '%Y-%m-%d')"
_STAYS_CTE = f"""{FEED}, stays AS (
    SELECT *,
        if(prev_admissions_12m IS NULL, NULL,
            {morning_score_sql("prev_admissions_12m", "length_of_stay", "num_medications", "age")})
            AS readmission_probability,
        {risk_tier_sql("readmission_probability")} AS risk_tier,
        if(risk_tier = 'High' AND prev_admissions_12m >= 2, 'URGENT', 'STANDARD') AS alert_priority
    FROM (SELECT file_id, line_no, patient_id, if(department = '', 'Unknown', department) AS department,
            {render_per_column(NUMERIC_COLUMNS[:4], _PARSE_NUMBER_EXPR, ", ")}
          FROM feed_rows JOIN gated USING (file_id) WHERE status = 'OK' AND {_IS_PREVIOUS_DAY}))"""
_READMITTED_CTE = rf"""{FEED}, readmitted AS (
    SELECT * FROM feed_rows WHERE try_cast(regexp_extract(readmission_30d, '^[+-]?\d+') AS DOUBLE) = 1)"""


def _format_number(expr: str) -> str:
    return rf"coalesce(regexp_replace(({expr} + 0)::VARCHAR, '\.0$', ''), 'NaN')"


PARSED_ROWS = f"WITH {FEED} SELECT * FROM feed_rows"

GATE_REPORT = f"""
WITH {FEED}
SELECT file_id, status, total_rows, missing_patient_ids, missing_readmission, sentinel_bills, data_quality_issues
FROM gated
"""

HEADER_FINDINGS = f"""
WITH {FEED}
SELECT file_id, header = {COLUMNS} AS exact_header,
    list_filter({COLUMNS}, lambda name: name NOT IN header) AS missing_columns,
    list_sort(list_distinct(list_filter(header, lambda name: name NOT IN {COLUMNS}))) AS extra_columns,
    list_sort(list_distinct(list_filter(header, lambda name, place: list_position(header, name) < place)))
        AS repeated_columns,
    short_lines, long_lines
FROM (SELECT file_id, header, count(*) FILTER (WHERE len(fields) < len(header)) AS short_lines,
        count(*) FILTER (WHERE len(fields) > len(header)) AS long_lines
      FROM headers JOIN feed_lines USING (file_id)
      WHERE file_id IN (SELECT file_id FROM files WHERE text <> '') GROUP BY file_id, header)
"""

PREVIOUS_DAY_SCORES = f"""
WITH {_STAYS_CTE}
SELECT file_id, line_no, patient_id, department, readmission_probability, risk_tier, alert_priority FROM stays
"""

DIGESTS = f"""
WITH {_STAYS_CTE}, summed AS (
    SELECT file_id, concat_ws(chr(10), 'Daily readmission summary (previous-day discharges)',
        'High: ' || count(*) FILTER (WHERE risk_tier = 'High'),
        'Medium: ' || count(*) FILTER (WHERE risk_tier = 'Medium'),
        'Low: ' || count(*) FILTER (WHERE risk_tier = 'Low'),
        'URGENT count: ' || count(*) FILTER (WHERE alert_priority = 'URGENT'),
        coalesce(string_agg('⚠️ Patient ' || patient_id || ' — ' || department
            || ' — Patient is High risk mainly due to prior admissions (' || {_format_number("prev_admissions_12m")}
            || ') and length of stay (' || {_format_number("length_of_stay")} || ' days).', chr(10) ORDER BY line_no)
            FILTER (WHERE alert_priority = 'URGENT'), 'No URGENT patients today.')) AS digest
    FROM gated LEFT JOIN stays USING (file_id) GROUP BY file_id)
SELECT file_id, status, if(status = 'OK', 'care-coordination', 'data-ops') AS channel,
    CASE status WHEN 'OK' THEN digest WHEN 'ERROR' THEN 'Incoming file is empty.'
        ELSE 'Today''s data feed is blocked. Missing patient IDs: ' || missing_patient_ids || '. Missing outcomes: '
            || missing_readmission || '. Bad billing codes: ' || sentinel_bills || '.' END AS message
FROM gated JOIN summed USING (file_id)
"""

PATIENT_ALERTS = f"""
WITH {_READMITTED_CTE}
SELECT file_id, line_no, status, 'care-coordination' AS channel,
    concat_ws(chr(10), '*URGENT Patient Alert*', '• Patient: ' || patient_id, '• Age: ' || age,
        '• Department: ' || department, '• Total Bill: $' || total_bill_usd, '• Readmission Risk: HIGH') AS message
FROM readmitted JOIN gated USING (file_id) WHERE status = 'OK'
UNION ALL
SELECT file_id, 0, status, if(status = 'OK', 'care-coordination', 'data-ops'),
    CASE status WHEN 'OK' THEN 'No URGENT patients today.' WHEN 'ERROR' THEN 'No data received'
        ELSE 'Today''s data feed is blocked. ' || array_to_string(data_quality_issues, '. ')
            || '. Total urgent patients: ' || coalesce(urgent, 0) || '.' END
FROM gated LEFT JOIN (SELECT file_id, count(*) AS urgent FROM readmitted GROUP BY file_id) USING (file_id)
WHERE status <> 'OK' OR urgent IS NULL
"""

OUTCOME_SUMMARIES = f"""
WITH {_READMITTED_CTE}, urgent AS (
    SELECT file_id, count(*) AS found, list(struct_pack(line_no, {COLUMN_LIST}) ORDER BY line_no) AS patients,
        string_agg(number || '. Patient ' || if(patient_id = '', 'UNKNOWN', patient_id) || ' | Age: ' || age
            || ' | Dept: ' || department || ' | Bill: $' || total_bill_usd, chr(10) ORDER BY line_no) AS lines
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS number FROM readmitted)
    GROUP BY file_id)
SELECT file_id, status, data_quality_issues,
    {{high_risk: coalesce(found, 0), medium_risk: 0::BIGINT, low_risk: total_rows - coalesce(found, 0),
      total_patients: total_rows}} AS risk_summary,
    coalesce(patients, []) AS urgent_patients,
    CASE WHEN status = 'ERROR' THEN 'No data available.' WHEN found IS NULL THEN 'No URGENT patients today.'
        ELSE 'URGENT patients requiring immediate follow-up:' || chr(10) || lines END AS urgent_line,
    coalesce(found, 0) AS urgent_count
FROM gated LEFT JOIN urgent USING (file_id)
"""

REWORDED_NOTICES = f"""
WITH {FEED}, usable AS (
    SELECT file_id, reply_id, content ->> '$' AS content
    FROM (SELECT *, if(json_valid(body), body, 'null') -> '$.choices[0].message.content' AS content
          FROM rewrite_replies WHERE http_status = 200) parsed
    WHERE json_type(parsed.content) = 'VARCHAR' AND (parsed.content ->> '$') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY replied_at DESC, reply_id DESC) = 1)
SELECT file_id, status, reply_id,
    coalesce(content, 'Data feed blocked. Please investigate source quality issues before morning huddle.') AS message
FROM gated LEFT JOIN usable USING (file_id) WHERE status <> 'OK'
"""

OUTAGES = f"""
WITH {FEED}, calendar AS (
    SELECT facility_id,
        unnest((SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM files))::DATE AS run_date
    FROM facilities),
uncovered AS (
    SELECT facility_id, run_date, count(file_id) = 0 AS silent,
        run_date - row_number() OVER (PARTITION BY facility_id ORDER BY run_date)::INT AS stretch
    FROM calendar LEFT JOIN gated USING (facility_id, run_date)
    GROUP BY facility_id, run_date HAVING count(*) FILTER (WHERE status = 'OK') = 0)
SELECT facility_id, min(run_date) AS first_day, max(run_date) AS last_day, count(*)::INT AS outage_days,
    (count(*) FILTER (WHERE silent))::INT AS silent_days
FROM uncovered GROUP BY facility_id, stretch
"""

DIGEST_COVERAGE = f"""
WITH {FEED}, stale AS (
    SELECT file_id FROM files f WHERE EXISTS (
        FROM files earlier
        WHERE earlier.facility_id = f.facility_id AND earlier.body = f.body AND earlier.run_date < f.run_date))
SELECT facility_id, run_date, count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) FILTER (WHERE total_rows > 0 AND file_id IN (FROM stale)) AS stale_files,
    count(*) FILTER (WHERE status = 'BLOCKED') AS blocked_rows,
    count(*) FILTER (WHERE status = 'OK' AND {_IS_PREVIOUS_DAY}) AS scored_rows,
    count(*) FILTER (WHERE status = 'OK' AND NOT {_IS_PREVIOUS_DAY}) AS other_day_rows
FROM gated LEFT JOIN feed_rows USING (file_id) GROUP BY facility_id, run_date
"""

MORNING_NOTICES = rf"""
WITH {FEED}, urgent AS (
    SELECT file_id, count(*) FILTER (WHERE regexp_matches(readmission_30d, '^\+?0*1($|[^0-9])')) AS patients
    FROM feed_rows GROUP BY file_id)
SELECT file_id, facility_id, run_date,
    'Today''s data feed is blocked. ' || array_to_string(data_quality_issues, '. ') || '. Total urgent patients: '
        || patients || '. Rewrite into 2 plain-language sentences for clinical ops.' AS prompt,
    reply_id, message
FROM gated JOIN urgent USING (file_id) JOIN ({REWORDED_NOTICES}) reworded USING (file_id, status)
WHERE status = 'BLOCKED'
"""
