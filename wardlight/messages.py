"""Templates for care team messages, data operations messages and LLM prompts, rendered by `render_template`."""

# Notification channels.
CARE_CHANNEL = "care-coordination"
DATA_OPS_CHANNEL = "data-ops"

# Messages for care teams.
NO_URGENT_PATIENTS = "No URGENT patients today."
URGENT_LINE = "⚠️ Patient {patient_id} — {department} — {sentence}."
DIGEST_REASON = (
    "Patient is High risk mainly due to prior admissions ({prev_admissions_12m}) "
    "and length of stay ({length_of_stay} days)"
)
DIGEST_TITLE = "Daily readmission summary (previous-day discharges)"
DIGEST = "{title}\nHigh: {high}\nMedium: {medium}\nLow: {low}\nURGENT count: {urgent}\n{urgent_lines}"
PATIENT_ALERT = (
    "*URGENT Patient Alert*\n"
    "• Patient: {patient_id}\n"
    "• Age: {age}\n"
    "• Department: {department}\n"
    "• Total Bill: ${total_bill_usd}\n"
    "• Readmission Risk: HIGH"
)
FOLLOW_UP_LINE = "{number}. Patient {patient_id} | Age: {age} | Dept: {department} | Bill: ${total_bill_usd}"
FOLLOW_UP_LIST = "URGENT patients requiring immediate follow-up:\n{lines}"
NO_FOLLOW_UP_DATA = "No data available."

# Messages for data operations.
NO_DATA = "No data received"
EMPTY_FILE = "Incoming file is empty."
GATE_ISSUE_TEMPLATES = (
    "Missing patient_ids: {missing_patient_ids}",
    "Missing readmission_30d: {missing_readmission}",
    "Sentinel -9999 bills: {sentinel_bills}",
)
GATE_BLOCKED = (
    "Today's data feed is blocked. {issues}. Total urgent patients: {urgent}."
)
DIGEST_BLOCKED = (
    "Today's data feed is blocked. Missing patient IDs: {missing_patient_ids}. "
    "Missing outcomes: {missing_readmission}. Bad billing codes: {sentinel_bills}."
)
FALLBACK_NOTICE = (
    "Data feed blocked. Please investigate source quality issues before morning huddle."
)

# LLM prompts.
_REWRITE_INSTRUCTION = " Rewrite into 2 plain-language sentences for clinical ops."
REWRITE_PROMPT = DIGEST_BLOCKED + _REWRITE_INSTRUCTION
MORNING_REWRITE_PROMPT = GATE_BLOCKED + _REWRITE_INSTRUCTION
_PATIENT_FIELDS = (
    "patient_id: {patient_id}\n"
    "age: {age}\n"
    "department: {department}\n"
    "length_of_stay: {length_of_stay}\n"
    "prev_admissions_12m: {prev_admissions_12m}\n"
    "num_medications: {num_medications}\n"
    "discharge_disposition: {discharge_disposition}"
)
NOTE_PROMPT = (
    "You are a hospital care coordinator. Write exactly 3 sentences in a clinical, non-alarmist tone. "
    "Sentence 1: state that the patient is High risk and name the top two contributing factors based on "
    "the provided fields. Sentence 2: recommend one specific follow-up action a care coordinator can "
    "execute immediately. Sentence 3: include a clear timeframe and coordination detail.\n\n"
) + _PATIENT_FIELDS

# Static responses used when no LLM is called.
FIXED_NOTE = (
    "This patient is at High risk of readmission, mainly because of {first} and {second}. "
    "Call the patient to confirm medication access and a follow-up appointment. "
    "Do so within 48 hours and tell the attending team about any barrier."
)
FIXED_NOTICE = (
    "Today's discharge file is on hold because it has {findings}. "
    "Please don't rely on today's risk list until data operations has a corrected file."
)
FIXED_FINDINGS = {
    "missing_patient_ids": "missing patient IDs ({missing_patient_ids})",
    "missing_readmission": "missing outcomes ({missing_readmission})",
    "sentinel_bills": "bad billing codes ({sentinel_bills})",
}
