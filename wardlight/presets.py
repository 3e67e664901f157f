"""Standard quality rules, score weights and note templates. Operators accept custom ones as arguments."""

from wardlight.functions.expectations import Between, InSet, NotNull
from wardlight.functions.notes import NoteTemplate
from wardlight.functions.risk import AtLeast, OneOf, ScoreCard

# The approved service lines.
DEPARTMENTS = ("Cardiology", "Oncology", "Orthopedics", "Neurology", "General Medicine")

# Discharge dispositions associated with higher readmission rates.
RISKY_DISPOSITION = OneOf(
    "discharge_disposition", ("AMA", "Skilled Nursing", "Rehab Facility")
)

# The five validation rules for raw discharges, keyed by their display names in reports.
QUALITY_SUITE = {
    "patient_id present": NotNull("patient_id"),
    "readmission_30d present": NotNull("readmission_30d"),
    "readmission_30d in [0,1]": InSet("readmission_30d", (0, 1)),
    "total_bill_usd in [500, 200000]": Between("total_bill_usd", 500, 200000),
    "department approved": InSet("department", DEPARTMENTS),
}

# Scorecard for the main batch job, and the default everywhere else.
DEFAULT_SCORE = ScoreCard(
    base=0.10,
    steps={
        AtLeast("age", 75): 0.12,
        AtLeast("length_of_stay", 14): 0.10,
        AtLeast("prev_admissions_12m", 3): 0.12,
        AtLeast("num_medications", 12): 0.10,
        RISKY_DISPOSITION: 0.07,
    },
    departments={
        "Cardiology": 0.10,
        "Oncology": 0.20,
        "Orthopedics": 0.16,
        "Neurology": 0.13,
        "General Medicine": 0.18,
    },
    bounds=(0.05, 0.95),
)

# Scorecard for the first-build job, in which every prior admission adds risk.
FIRST_BUILD_SCORE = ScoreCard(
    base=0.08,
    per_unit={"prev_admissions_12m": 0.11},
    steps={
        AtLeast("length_of_stay", 8): 0.08,
        AtLeast("num_medications", 10): 0.07,
        AtLeast("age", 70): 0.05,
    },
    departments={
        "Cardiology": 0.20,
        "Oncology": 0.16,
        "Orthopedics": 0.09,
        "Neurology": 0.12,
        "General Medicine": 0.14,
    },
    bounds=(0.01, 0.95),
)

# Fallback weight for scores that allow unmapped departments.
UNLISTED_DEPARTMENT_WEIGHT = 0.08

# Scorecard for the morning digest, which also scores unmapped departments and applies no rounding.
MORNING_SCORE = ScoreCard(
    base=0.08,
    per_unit={"prev_admissions_12m": 0.09},
    steps={
        AtLeast("length_of_stay", 10): 0.08,
        AtLeast("num_medications", 12): 0.06,
        AtLeast("age", 75): 0.05,
    },
    departments={
        "Cardiology": 0.12,
        "Oncology": 0.14,
        "Orthopedics": 0.09,
        "Neurology": 0.10,
        "General Medicine": 0.11,
    },
    other_department=UNLISTED_DEPARTMENT_WEIGHT,
    bounds=(0.02, 0.95),
    decimals=None,
)

# Note template for the main batch job.
DEFAULT_NOTE = NoteTemplate(
    factors={
        AtLeast("prev_admissions_12m", 3): "frequent admissions in the last 12 months",
        AtLeast("num_medications", 12): "high medication complexity at discharge",
        AtLeast("length_of_stay", 14): "prolonged recent inpatient stay",
        RISKY_DISPOSITION: "higher-risk discharge transition setting",
    },
    fallbacks=("recent acute episode", "ongoing transition-of-care needs"),
    template=(
        "Patient {patient_id} is in the High risk tier, driven mainly by {first} and {second}. "
        "Please complete a care coordinator phone call within 48 hours and verify medication access "
        "plus scheduled follow-up. Document barriers immediately and escalate unresolved issues to the "
        "attending team by next business day."
    ),
)

# Note template for the first-build job.
FIRST_BUILD_NOTE = NoteTemplate(
    factors={
        AtLeast("prev_admissions_12m", 2): "multiple admissions in the past year",
        AtLeast("num_medications", 10): "high medication burden",
        AtLeast("length_of_stay", 8): "long recent inpatient stay",
        AtLeast("age", 70): "advanced age with higher care coordination needs",
    },
    fallbacks=("recent complex hospitalization", "ongoing transition-of-care needs"),
    template=(
        "Patient {patient_id} is in the High readmission risk tier. The top contributing factors are "
        "{first} and {second}. Complete a care coordinator phone call within 48 hours and confirm "
        "follow-up appointments and medication access."
    ),
)

# Note template for the analysts' notebook job.
NOTEBOOK_NOTE = NoteTemplate(
    factors={
        AtLeast("prev_admissions_12m", 2): "multiple admissions in the last year",
        AtLeast("num_medications", 10): "high medication burden",
        AtLeast("length_of_stay", 8): "long length of stay",
    },
    fallbacks=("recent complex discharge", "ongoing transition-of-care needs"),
    template=(
        "Patient {patient_id} is High risk for 30-day readmission, driven primarily by {first} and "
        "{second}. Please complete a care coordinator phone call within 48 hours and perform a focused "
        "medication reconciliation with appointment confirmation. Document outreach outcome and escalate "
        "unresolved barriers to the attending team before the end of the next business day."
    ),
)
