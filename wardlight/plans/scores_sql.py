"""DuckDB reference queries for rule-based scores, notes, prompts and worklists."""

from wardlight.plans.shared_sql import (
    BUILD_SCORED,
    CLEAN,
    DEFAULT_STEPS,
    NOTED,
    SCORED,
    render_per_column,
    morning_score_sql,
    risk_tier_sql,
)

_PROMPT_COLUMNS = [
    "patient_id",
    "age",
    "department",
    "length_of_stay",
    "prev_admissions_12m",
    "num_medications",
    "discharge_disposition",
]
_PROMPT_FIELDS = render_per_column(
    _PROMPT_COLUMNS, "'@: ' || coalesce(@::VARCHAR, 'UNKNOWN')", " || chr(10) || "
)
_WEIGHTED_CTE = f"""{CLEAN}, weighted AS (
    SELECT clean.*, nullif(weight, 'NaN'::DOUBLE) AS listed_weight
    FROM clean LEFT JOIN department_weights USING (facility_id, department))"""

RISK_SCORES = f"""
WITH {SCORED}
SELECT record_id, patient_id, readmission_probability, risk_tier, alert_priority FROM scored
"""

FIRST_BUILD_SCORES = f"WITH {BUILD_SCORED} SELECT record_id, readmission_probability, risk_tier FROM build_scored"

FACILITY_WEIGHTED_SCORES = f"""
WITH {_WEIGHTED_CTE}
SELECT record_id, listed_weight,
    round_even(least(0.95e0, greatest(0.05e0, {DEFAULT_STEPS} + coalesce(listed_weight, 0.08e0))), 4)
        AS readmission_probability,
    {risk_tier_sql("readmission_probability")} AS risk_tier
FROM weighted
"""

UNMAPPED_DEPARTMENTS = f"""
WITH {_WEIGHTED_CTE}
SELECT facility_id, department, count(*) AS records, min(record_id) AS first_record_id
FROM weighted WHERE listed_weight IS NULL GROUP BY facility_id, department
"""

TIERS_BY_BOTH_DEFINITIONS = f"""
WITH {SCORED}
SELECT risk_tier AS threshold_tier,
    CASE WHEN readmission_probability <= 0.40e0 THEN 'Low' WHEN readmission_probability <= 0.65e0 THEN 'Medium'
        WHEN readmission_probability <= 1 THEN 'High' ELSE 'nan' END AS interval_tier,
    count(*) AS records
FROM scored GROUP BY 1, 2
"""

TIERS_BY_SCORE_CARD = f"""
WITH {SCORED}, {BUILD_SCORED}, morning AS (
    SELECT record_id,
        {morning_score_sql("coalesce(prev_admissions_12m, 0)", "length_of_stay", "num_medications", "age")} AS score
    FROM clean)
SELECT scored.risk_tier AS default_tier, build_scored.risk_tier AS build_tier, {risk_tier_sql("score")} AS daily_tier,
    count(*) AS records, count(*) FILTER (WHERE scored.readmission_30d = 1) AS readmitted
FROM scored JOIN build_scored USING (record_id) JOIN morning USING (record_id) GROUP BY 1, 2, 3
"""

DAILY_TIER_COUNTS = f"""
WITH {SCORED}
SELECT facility_id, discharge_date, count(*) AS records,
    count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
    count(*) FILTER (WHERE risk_tier = 'Medium') AS medium_count,
    count(*) FILTER (WHERE risk_tier = 'Low') AS low_count,
    count(*) FILTER (WHERE alert_priority = 'URGENT') AS urgent_count
FROM scored WHERE discharge_date IS NOT NULL GROUP BY facility_id, discharge_date
"""

INTERVENTION_NOTES = f"""
WITH {NOTED}
SELECT record_id, risk_tier, factors[1] AS factor_1, factors[2] AS factor_2, intervention_note FROM noted
"""

NOTE_PROMPTS = f"""
WITH {SCORED}
SELECT record_id,
    'You are a hospital care coordinator. Write exactly 3 sentences in a clinical, non-alarmist tone. '
    || 'Sentence 1: state that the patient is High risk and name the top two contributing factors based on '
    || 'the provided fields. Sentence 2: recommend one specific follow-up action a care coordinator can '
    || 'execute immediately. Sentence 3: include a clear timeframe and coordination detail.'
    || chr(10) || chr(10) || {_PROMPT_FIELDS} AS prompt
FROM scored WHERE risk_tier = 'High'
"""

ECHOED_FIELD_NOTES = rf"""
WITH {SCORED}
SELECT record_id, risk_tier,
    if(risk_tier = 'High',
        regexp_replace(replace({_PROMPT_FIELDS}, chr(10), '; '), '[\x09-\x0D\x85\p{{Z}}]+$', ''), '')
        AS intervention_note
FROM scored
"""

URGENT_WORKLISTS = f"""
WITH {NOTED}, urgent AS (SELECT * FROM noted WHERE alert_priority = 'URGENT')
SELECT facility_id,
    row_number() OVER (PARTITION BY facility_id ORDER BY discharge_date NULLS LAST, patient_id, record_id) AS list_no,
    record_id,
    '⚠️ Patient ' || patient_id || ' — ' || department || ' — ' || split_part(intervention_note, '. ', 1) || '.'
        AS urgent_line
FROM urgent
UNION ALL
SELECT DISTINCT facility_id, 0, NULL, 'No URGENT patients today.'
FROM discharges WHERE facility_id NOT IN (SELECT facility_id FROM urgent)
"""
