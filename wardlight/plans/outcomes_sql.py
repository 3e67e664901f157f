"""DuckDB SQL queries for readmission rates and patient histories."""

from wardlight.plans.shared_sql import SCORED

_RATES = """count(*) AS known, sum(readmission_30d) / count(*) AS rate
    FROM discharges WHERE department IS NOT NULL AND readmission_30d IS NOT NULL GROUP BY ALL"""

DEPARTMENT_RATES = f"""
SELECT *, row_number() OVER (ORDER BY rate DESC, department)::INT AS place FROM (SELECT department, {_RATES})
"""

TOP_DEPARTMENTS = f"""
SELECT facility_id, facility_name, department, known, rate
FROM (SELECT facility_id, department, {_RATES}) LEFT JOIN facilities USING (facility_id)
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY rate DESC, department) = 1
"""

MONTHLY_TREND = """
WITH months AS (
    SELECT coalesce(facilities.network, 'UNKNOWN') AS network,
        date_trunc('month', discharge_date)::DATE AS month_start,
        count(*) AS records,
        count(*) FILTER (WHERE readmission_30d IN (0, 1)) AS known,
        count(*) FILTER (WHERE readmission_30d = 1) AS readmitted,
        readmitted / nullif(known, 0) AS rate
    FROM discharges LEFT JOIN facilities USING (facility_id) WHERE discharge_date IS NOT NULL GROUP BY 1, 2)
SELECT m.*, earlier.rate AS previous_rate
FROM months m LEFT JOIN months earlier
    ON earlier.network = m.network AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

RECOVERED_OUTCOMES = """
WITH next_stays AS (
    SELECT d.record_id, d.discharge_date, min(later.admit_date) AS next_admit_date
    FROM discharges d LEFT JOIN discharges later
        ON later.patient_id = d.patient_id AND later.record_id <> d.record_id
        AND later.admit_date > d.discharge_date AND (later.admit_date > later.discharge_date) IS NOT TRUE
    WHERE d.readmission_30d IS NULL AND d.patient_id IS NOT NULL AND d.discharge_date IS NOT NULL
    GROUP BY 1, 2)
SELECT record_id, next_admit_date,
    CASE WHEN next_admit_date - discharge_date <= 30 THEN 1
        WHEN (SELECT max(discharge_date) FROM discharges) - discharge_date >= 30 THEN 0 END AS proposed_label
FROM next_stays
"""

PRIOR_ADMISSIONS = """
SELECT d.record_id, d.prev_admissions_12m AS reported, count(earlier.admit_date)::INT AS observed,
    observed > reported AS understated
FROM discharges d LEFT JOIN (SELECT DISTINCT patient_id, admit_date FROM discharges) earlier
    ON earlier.patient_id = d.patient_id AND earlier.admit_date BETWEEN d.admit_date - 365 AND d.admit_date - 1
WHERE d.patient_id IS NOT NULL AND d.admit_date IS NOT NULL
GROUP BY 1, 2
"""

EPISODES = """
WITH stays AS (
    SELECT * FROM discharges WHERE patient_id IS NOT NULL AND admit_date <= discharge_date
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admit_date, discharge_date ORDER BY received_at DESC, record_id DESC) = 1),
gaps AS (
    SELECT *, admit_date - max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admit_date, discharge_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM stays),
numbered AS (
    SELECT *, sum(if(gap <= 30, 0, 1)) OVER (PARTITION BY patient_id ORDER BY admit_date, discharge_date)::INT
        AS episode_no
    FROM gaps)
SELECT patient_id, episode_no, min(admit_date) AS first_admit_date, max(discharge_date) AS last_discharge_date,
    count(*) AS stays, count(DISTINCT facility_id) AS hospitals,
    count(*) FILTER (WHERE gap BETWEEN 1 AND 30) AS readmissions,
    sum(if(gap BETWEEN 1 AND 30 AND isfinite(total_bill_usd) AND total_bill_usd > 0, total_bill_usd, 0))
        AS readmission_bill_usd
FROM numbered GROUP BY patient_id, episode_no
"""

RISK_ADJUSTED_RATES = f"""
WITH {SCORED}, chances AS (
    SELECT *, avg(readmission_30d) OVER (PARTITION BY readmission_probability) AS p,
        avg(readmission_30d) OVER () AS overall
    FROM scored WHERE readmission_30d IN (0, 1))
SELECT facility_id, count(*) AS records, sum(readmission_30d)::BIGINT AS readmitted, sum(p) AS expected,
    sqrt(sum(p * (1 - p))) AS expected_std, readmitted / nullif(expected, 0) AS excess_ratio,
    excess_ratio * max(overall) AS adjusted_rate
FROM chances GROUP BY facility_id
"""
