"""DuckDB SQL reference queries for the rule-scored batch alert jobs."""

from wardlight.plans.shared_sql import BUILD_SCORED, NOTED

DEFAULT_RULE_ALERTS = f"""
WITH {NOTED}
SELECT record_id, patient_id, age, department, risk_tier, readmission_probability, alert_priority,
    intervention_note
FROM noted WHERE risk_tier = 'High'
"""

FIRST_BUILD_RULE_ALERTS = f"""
WITH {BUILD_SCORED}, high AS (
    SELECT *, list_filter([
        if(prev_admissions_12m >= 2, 'multiple admissions in the past year', NULL),
        if(num_medications >= 10, 'high medication burden', NULL),
        if(length_of_stay >= 8, 'long recent inpatient stay', NULL),
        if(age >= 70, 'advanced age with higher care coordination needs', NULL),
        'recent complex hospitalization', 'ongoing transition-of-care needs'], lambda f: f IS NOT NULL) AS factors
    FROM build_scored WHERE risk_tier = 'High')
SELECT record_id, patient_id, age, department, risk_tier, readmission_probability,
    if(prev_admissions_12m >= 2, 'URGENT', 'STANDARD') AS alert_priority,
    'Patient ' || patient_id || ' is in the High readmission risk tier. The top contributing factors are '
        || factors[1] || ' and ' || factors[2] || '. Complete a care coordinator phone call within 48 hours '
        || 'and confirm follow-up appointments and medication access.' AS intervention_note
FROM high
"""

FOLLOWUP_SCHEDULE = f"""
WITH {NOTED}, flags AS (
    SELECT record_id, facility_id, patient_id, alert_priority, received_at AS flagged_at,
        received_at::DATE AS review_due, received_at + INTERVAL 48 HOUR AS outreach_due
    FROM scored WHERE risk_tier = 'High'
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, patient_id, discharge_date ORDER BY received_at, record_id) = 1)
SELECT *, outreach_due::DATE + CASE isodow(outreach_due) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS escalation_due,
    (SELECT count(*) FROM flags other WHERE other.facility_id = flags.facility_id
        AND other.flagged_at <= flags.flagged_at AND other.outreach_due > flags.flagged_at) AS open_flags
FROM flags
"""
