"""DuckDB reference queries for the audit, quality and cleaning jobs."""

from wardlight.plans.shared_sql import (
    ALL_SCORED,
    APPROVED_DEPARTMENTS,
    CLEAN,
    COLUMN_LIST,
    IS_CLEAN,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    render_per_column,
)

_RULE_RESULTS_CTE = f"""verdicts AS (
    SELECT record_id, facility_id, received_at, NOT {IS_CLEAN} AS dropped_by_clean, unnest([
        {{rule_no: 1, rule: 'patient_id present', holds: patient_id IS NOT NULL}},
        {{rule_no: 2, rule: 'readmission_30d present', holds: readmission_30d IS NOT NULL}},
        {{rule_no: 3, rule: 'readmission_30d in [0,1]', holds: readmission_30d IN (0, 1)}},
        {{rule_no: 4, rule: 'total_bill_usd in [500, 200000]',
          holds: nullif(total_bill_usd, 'NaN'::DOUBLE) BETWEEN 500 AND 200000}},
        {{rule_no: 5, rule: 'department approved', holds: department IN {APPROVED_DEPARTMENTS}}}], recursive := true)
    FROM discharges),
rules AS (
    SELECT unnest(['patient_id present', 'readmission_30d present', 'readmission_30d in [0,1]',
        'total_bill_usd in [500, 200000]', 'department approved']) AS rule)"""

AUDIT_SUMMARY = """
SELECT count(*) AS total_rows,
    count(*) - count(patient_id) AS missing_patient_id,
    round_even(10000e0 * missing_patient_id / nullif(total_rows, 0), 0) / 100 AS missing_patient_pct,
    count(*) - count(readmission_30d) AS missing_readmission,
    count(*) FILTER (WHERE total_bill_usd = -9999) AS sentinel_bills,
    (SELECT department FROM discharges WHERE department IS NOT NULL AND readmission_30d IS NOT NULL
     GROUP BY department ORDER BY sum(readmission_30d) / count(*) DESC, department LIMIT 1) AS top_department
FROM discharges
"""

RULE_REPORT = f"""
WITH {_RULE_RESULTS_CTE}, counted AS (
    SELECT rule, count(record_id) AS total, count(*) FILTER (WHERE NOT holds) AS failed
    FROM rules LEFT JOIN verdicts USING (rule) GROUP BY rule)
SELECT rule, failed = 0 AS success, total - failed AS passed, failed, bool_and(failed = 0) OVER () AS suite_success
FROM counted
"""

RULE_PASS_TOTALS = f"""
WITH {_RULE_RESULTS_CTE}
SELECT rule, count(*) FILTER (WHERE holds) AS passed, count(record_id) AS total
FROM rules LEFT JOIN verdicts USING (rule) GROUP BY rule
"""

QUARANTINED_ROWS = f"""
WITH {_RULE_RESULTS_CTE}
SELECT record_id, facility_id, list(rule ORDER BY rule_no) AS broken_rules, dropped_by_clean
FROM verdicts WHERE NOT holds GROUP BY record_id, facility_id, dropped_by_clean
"""

QUALITY_BY_DELIVERY = f"""
WITH {_RULE_RESULTS_CTE}
SELECT facility_id, received_at::DATE AS received_date, count(DISTINCT record_id) AS records,
    count(*) FILTER (WHERE rule_no = 1 AND NOT holds) AS missing_patient_id,
    count(*) FILTER (WHERE rule_no = 2 AND NOT holds) AS missing_readmission,
    count(*) FILTER (WHERE rule_no = 3 AND NOT holds) AS bad_readmission,
    count(*) FILTER (WHERE rule_no = 4 AND NOT holds) AS bad_bill,
    count(*) FILTER (WHERE rule_no = 5 AND NOT holds) AS bad_department,
    bool_and(holds) AS success
FROM verdicts GROUP BY 1, 2
"""

CONFIGURED_RULE_RESULTS = f"""
WITH cells (column_name, number, text) AS (
    {render_per_column(NUMERIC_COLUMNS, "SELECT '@', nullif(@::DOUBLE, 'NaN'::DOUBLE), NULL::VARCHAR FROM discharges")} UNION ALL
    {render_per_column([*TEXT_COLUMNS, "admit_date", "discharge_date"], "SELECT '@', NULL, @::VARCHAR FROM discharges")}),
counted AS (
    SELECT rule_id, count(cells.column_name) AS total, count(cells.column_name) FILTER (WHERE CASE kind
        WHEN 'not_null' THEN number IS NULL AND text IS NULL
        WHEN 'between' THEN number < nullif(min_value, 'NaN'::DOUBLE) OR number > nullif(max_value, 'NaN'::DOUBLE)
        ELSE text IS NOT NULL AND NOT coalesce(list_contains(allowed_values, text), false) END) AS failed
    FROM expectation_rules r LEFT JOIN cells ON r.column_name = cells.column_name
    WHERE (kind = 'not_null' AND r.column_name IN {[*NUMERIC_COLUMNS, *TEXT_COLUMNS, "admit_date", "discharge_date"]})
        OR (kind = 'between' AND r.column_name IN {NUMERIC_COLUMNS}) OR (kind = 'in_set' AND r.column_name IN {TEXT_COLUMNS})
    GROUP BY rule_id)
SELECT rule_id, CASE WHEN failed = 0 THEN 'PASS' WHEN failed > 0 THEN 'FAIL' ELSE 'INVALID' END AS result,
    total - failed AS passed, failed
FROM expectation_rules LEFT JOIN counted USING (rule_id)
"""

STAY_DATE_PROBLEMS = """
SELECT * FROM (
    SELECT record_id,
        CASE WHEN admit_date IS NULL OR discharge_date IS NULL OR length_of_stay IS NULL THEN 'missing'
            WHEN discharge_date < admit_date THEN 'reversed'
            WHEN date_diff('day', admit_date, discharge_date) <> length_of_stay THEN 'mismatch' END AS problem,
        date_diff('day', admit_date, discharge_date) - length_of_stay AS days_off
    FROM discharges)
WHERE problem IS NOT NULL
"""

PATIENT_ID_REPAIRS = """
SELECT record_id, patient_id,
    if(regexp_full_match(trim(patient_id, ' '), '[Pp][0-9]{1,10}'),
        'P' || lpad(trim(patient_id, ' ')[2:], 10, '0'), NULL) AS repaired_id
FROM discharges WHERE NOT regexp_full_match(patient_id, 'P[0-9]{10}')
"""

CLEAN_DISCHARGES = f"""
WITH {CLEAN}
SELECT record_id, row_number() OVER (ORDER BY discharge_date NULLS LAST, patient_id, record_id) - 1 AS row_index,
    {COLUMN_LIST}
FROM clean
"""

CLEAN_PREVIEW = f"SELECT row_index, record_id, {COLUMN_LIST} FROM ({CLEAN_DISCHARGES}) WHERE row_index < 5"

CLEANING_LOSS = f"""
WITH {ALL_SCORED}
SELECT facility_id,
    count(*) FILTER (WHERE is_kept) AS kept,
    count(*) FILTER (WHERE NOT is_kept) AS dropped,
    count(*) FILTER (WHERE is_kept AND risk_tier = 'High') AS kept_high,
    count(*) FILTER (WHERE NOT is_kept AND risk_tier = 'High') AS dropped_high,
    avg(readmission_30d) FILTER (WHERE is_kept AND readmission_30d IN (0, 1)) AS kept_rate,
    avg(readmission_30d) FILTER (WHERE NOT is_kept AND readmission_30d IN (0, 1)) AS dropped_rate
FROM (SELECT *, {IS_CLEAN} AS is_kept FROM all_scored) GROUP BY facility_id
"""
