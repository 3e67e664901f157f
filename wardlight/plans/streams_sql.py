"""DuckDB reference queries for the incremental jobs' output tables after all input has been processed."""

from wardlight.plans.feeds_sql import DIGESTS
from wardlight.plans.shared_sql import COLUMN_LIST, CORRECTED, FEED, IS_CLEAN, SCORED

SENT_DIGESTS = f"""
SELECT file_id, facility_id, run_date, status, channel, message
FROM ({DIGESTS}) JOIN (SELECT DISTINCT file_id, facility_id, run_date FROM feed_files) USING (file_id)
"""

CARE_ROWS = f"""
WITH {FEED}
SELECT file_id, line_no, run_date, {COLUMN_LIST} FROM feed_rows JOIN gated USING (file_id) WHERE status = 'OK'
"""

DISTINCT_ALERTS = f"""
WITH {SCORED}
SELECT DISTINCT facility_id, patient_id, discharge_date, readmission_probability, alert_priority
FROM scored WHERE risk_tier = 'High'
"""

DEFECT_WINDOWS = f"""
SELECT facility_id, received_at::DATE - days_in::INT AS window_start, count(*) AS records,
    count(*) - count(patient_id) AS missing_patient_id, count(*) - count(readmission_30d) AS missing_readmission,
    count(*) FILTER (WHERE total_bill_usd = -9999) AS sentinel_bills,
    count(*) FILTER (WHERE NOT {IS_CLEAN}) / count(*) AS defect_share
FROM (SELECT *, unnest(range(7)) AS days_in FROM discharges) GROUP BY 1, 2
"""

TIER_COUNTS = f"""
WITH {SCORED}
SELECT discharge_date, count(*) FILTER (WHERE risk_tier = 'High') AS high_count,
    count(*) FILTER (WHERE risk_tier = 'Medium') AS medium_count,
    count(*) FILTER (WHERE risk_tier = 'Low') AS low_count,
    count(*) FILTER (WHERE risk_tier = 'High' AND received_at::DATE - discharge_date >= 2) AS late_high_count
FROM scored WHERE discharge_date IS NOT NULL GROUP BY discharge_date
"""

PATIENT_REGISTRY = f"""
WITH {SCORED}
SELECT patient_id, record_id, facility_id, discharge_date, readmission_probability, risk_tier
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY discharge_date DESC NULLS LAST, received_at DESC, record_id DESC) = 1
"""

RELEASED_RECORDS = f"""
WITH {CORRECTED}
SELECT record_id, patient_id, total_bill_usd, readmission_30d
FROM corrected WHERE {IS_CLEAN} AND record_id IN (SELECT record_id FROM discharges WHERE NOT {IS_CLEAN})
"""
