"""Common table expressions shared by the DuckDB reference queries for each job module.

The queries deliberately duplicate every constant and favor simplicity over performance, so that they
verify the Spark jobs independently of their implementation.
"""

IS_CLEAN = "(patient_id IS NOT NULL AND readmission_30d IS NOT NULL AND total_bill_usd IS DISTINCT FROM -9999)"
APPROVED_DEPARTMENTS = (
    "('Cardiology', 'Oncology', 'Orthopedics', 'Neurology', 'General Medicine')"
)
IS_RISKY_DISPOSITION = (
    "discharge_disposition IN ('AMA', 'Skilled Nursing', 'Rehab Facility')"
)

COLUMNS = [
    "patient_id",
    "age",
    "department",
    "admit_date",
    "discharge_date",
    "length_of_stay",
    "discharge_disposition",
    "insurance_type",
    "prev_admissions_12m",
    "num_medications",
    "total_bill_usd",
    "readmission_30d",
]
NUMERIC_COLUMNS = [
    "age",
    "length_of_stay",
    "prev_admissions_12m",
    "num_medications",
    "total_bill_usd",
    "readmission_30d",
]
TEXT_COLUMNS = ["patient_id", "department", "discharge_disposition", "insurance_type"]
COLUMN_LIST = ", ".join(COLUMNS)


def render_per_column(
    columns: list[str], template: str, separator: str = " UNION ALL "
) -> str:
    """Render a SQL template for each column, replacing `@` with its name, and join the results with `separator`."""
    return separator.join(template.replace("@", column) for column in columns)


def risk_tier_sql(probability: str) -> str:
    """Return a CASE expression that maps a probability to its threshold-based risk tier."""
    return f"CASE WHEN {probability} >= 0.65e0 THEN 'High' WHEN {probability} >= 0.40e0 THEN 'Medium' ELSE 'Low' END"


def morning_score_sql(
    prev_admissions: str, length_of_stay: str, num_medications: str, age: str
) -> str:
    """Return SQL for the unrounded morning score, summed as doubles because floating-point error affects the tier."""
    return f"""least(0.95e0, greatest(0.02e0,
        0.08e0 + {prev_admissions} * 0.09e0 + if({length_of_stay} >= 10, 0.08e0, 0) + if({num_medications} >= 12, 0.06e0, 0)
        + if({age} >= 75, 0.05e0, 0)
        + CASE department WHEN 'Cardiology' THEN 0.12e0 WHEN 'Oncology' THEN 0.14e0
            WHEN 'Orthopedics' THEN 0.09e0 WHEN 'Neurology' THEN 0.10e0
            WHEN 'General Medicine' THEN 0.11e0 ELSE 0.08e0 END))"""


CLEAN = f"clean AS (SELECT * FROM discharges WHERE {IS_CLEAN})"

# Default score weights. DuckDB sums these literals as exact decimals, so no rounding is needed.
DEFAULT_STEPS = f"""(0.10 + if(age >= 75, 0.12, 0) + if(length_of_stay >= 14, 0.10, 0)
    + if(prev_admissions_12m >= 3, 0.12, 0) + if(num_medications >= 12, 0.10, 0) + if({IS_RISKY_DISPOSITION}, 0.07, 0))"""

ALL_SCORED = f"""all_scored AS (
    SELECT *,
        ({DEFAULT_STEPS} + CASE department WHEN 'Cardiology' THEN 0.10 WHEN 'Oncology' THEN 0.20
            WHEN 'Orthopedics' THEN 0.16 WHEN 'Neurology' THEN 0.13 WHEN 'General Medicine' THEN 0.18 END)::DOUBLE
            AS readmission_probability,
        {risk_tier_sql("readmission_probability")} AS risk_tier,
        if(risk_tier = 'High' AND prev_admissions_12m >= 2, 'URGENT', 'STANDARD') AS alert_priority
    FROM discharges)"""

SCORED = f"{ALL_SCORED}, scored AS (SELECT * FROM all_scored WHERE {IS_CLEAN})"

# Intervention notes rendered with the default template.
NOTED = f"""{SCORED}, noted AS (
    SELECT *,
        list_filter([
            if(prev_admissions_12m >= 3, 'frequent admissions in the last 12 months', NULL),
            if(num_medications >= 12, 'high medication complexity at discharge', NULL),
            if(length_of_stay >= 14, 'prolonged recent inpatient stay', NULL),
            if({IS_RISKY_DISPOSITION}, 'higher-risk discharge transition setting', NULL),
            'recent acute episode', 'ongoing transition-of-care needs'], lambda f: f IS NOT NULL) AS factors,
        if(risk_tier = 'High',
            'Patient ' || patient_id || ' is in the High risk tier, driven mainly by ' || factors[1] || ' and '
            || factors[2] || '. Please complete a care coordinator phone call within 48 hours and verify '
            || 'medication access plus scheduled follow-up. Document barriers immediately and escalate '
            || 'unresolved issues to the attending team by next business day.', '') AS intervention_note
    FROM scored)"""

# Clean discharges scored with the first-build weights.
BUILD_SCORED = f"""{CLEAN}, build_scored AS (
    SELECT *,
        0.08 + 0.11 * prev_admissions_12m + if(length_of_stay >= 8, 0.08, 0) + if(num_medications >= 10, 0.07, 0)
            + if(age >= 70, 0.05, 0) + CASE department WHEN 'Cardiology' THEN 0.20 WHEN 'Oncology' THEN 0.16
            WHEN 'Orthopedics' THEN 0.09 WHEN 'Neurology' THEN 0.12 WHEN 'General Medicine' THEN 0.14 END AS total,
        CASE WHEN total < 0.01 THEN 0.01 WHEN total > 0.95 THEN 0.95 ELSE total END::DOUBLE AS readmission_probability,
        {risk_tier_sql("readmission_probability")} AS risk_tier
    FROM clean)"""

_LATEST_CORRECTION = "first(@ ORDER BY corrected_at DESC, correction_id DESC) FILTER (WHERE @ IS NOT NULL) AS @"
_CORRECTABLE_COLUMNS = ["patient_id", "total_bill_usd", "readmission_30d"]
CORRECTED = f"""fixes AS (
    SELECT record_id, count(DISTINCT correction_id) AS corrections, {render_per_column(_CORRECTABLE_COLUMNS, _LATEST_CORRECTION, ", ")}
    FROM discharge_corrections GROUP BY record_id),
corrected AS (
    SELECT record_id, {render_per_column(_CORRECTABLE_COLUMNS, "coalesce(f.@, d.@) AS @", ", ")},
        coalesce(corrections, 0) AS corrections
    FROM discharges d LEFT JOIN fixes f USING (record_id))"""

_TRIM_PATTERN = r"'^[\x09-\x0D\x{FEFF}\p{Z}]+|[\x09-\x0D\x{FEFF}\p{Z}]+$'"
_FEED_FIELD = "coalesce(fields[len(header) + 1 - list_position(list_reverse(header), '@')], '') AS @"
FEED = f"""files AS (
    SELECT DISTINCT *, regexp_replace(coalesce(body, ''), {_TRIM_PATTERN}, '', 'g') AS text FROM feed_files),
feed_lines AS (
    SELECT file_id, (n - 1)::INT AS line_no,
        list_transform(string_split(line, ','), lambda f: regexp_replace(f, {_TRIM_PATTERN}, '', 'g')) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
          FROM (SELECT file_id, string_split(text, chr(10)) AS lines FROM files))),
headers AS (SELECT file_id, fields AS header FROM feed_lines WHERE line_no = 0),
feed_rows AS (
    SELECT file_id, line_no, {render_per_column(COLUMNS, _FEED_FIELD, ", ")}
    FROM feed_lines JOIN headers USING (file_id) WHERE line_no > 0),
gated AS (
    SELECT *,
        CASE WHEN total_rows = 0 THEN 'ERROR'
            WHEN missing_patient_ids + missing_readmission + sentinel_bills > 0 THEN 'BLOCKED'
            ELSE 'OK' END AS status,
        if(total_rows = 0, ['No data received'], ['Missing patient_ids: ' || missing_patient_ids,
            'Missing readmission_30d: ' || missing_readmission, 'Sentinel -9999 bills: ' || sentinel_bills])
            AS data_quality_issues
    FROM (SELECT file_id, facility_id, run_date, count(line_no) AS total_rows,
            count(*) FILTER (WHERE patient_id = '') AS missing_patient_ids,
            count(*) FILTER (WHERE readmission_30d = '') AS missing_readmission,
            count(*) FILTER (WHERE total_bill_usd IN ('-9999', '-9999.0', '-9999.00')) AS sentinel_bills
          FROM files LEFT JOIN feed_rows USING (file_id) GROUP BY ALL))"""
