"""DuckDB reference queries for corrected records and the alert history."""

from wardlight.plans.shared_sql import CORRECTED, IS_CLEAN, SCORED

CORRECTED_RECORDS = f"WITH {CORRECTED} SELECT *, {IS_CLEAN} AS is_clean FROM corrected"

ALERT_CHANGES = f"""
WITH {SCORED}, {CORRECTED},
earlier AS (SELECT record_id, patient_id AS old_patient_id FROM scored),
later AS (SELECT record_id, patient_id AS new_patient_id FROM corrected WHERE {IS_CLEAN})
SELECT record_id,
    CASE WHEN old_patient_id IS NULL THEN 'added' WHEN new_patient_id IS NULL THEN 'removed' ELSE 'reassigned' END
        AS change_type,
    old_patient_id, new_patient_id, readmission_probability
FROM earlier FULL JOIN later USING (record_id) JOIN all_scored USING (record_id)
WHERE risk_tier = 'High' AND old_patient_id IS DISTINCT FROM new_patient_id
"""

ALERT_HISTORY = f"""
WITH {SCORED}
SELECT record_id, facility_id, patient_id, discharge_date, readmission_probability, alert_priority
FROM scored WHERE risk_tier = 'High'
"""
