"""Column names and types of the input tables. Schemas are always declared, never inferred."""

from collections.abc import Mapping

# The twelve columns that describe a hospital stay, in the order in which hospitals send them.
DISCHARGE_TYPES = {
    "patient_id": "string",
    "age": "int",
    "department": "string",
    "admit_date": "date",
    "discharge_date": "date",
    "length_of_stay": "int",
    "discharge_disposition": "string",
    "insurance_type": "string",
    "prev_admissions_12m": "int",
    "num_medications": "int",
    "total_bill_usd": "double",
    "readmission_30d": "int",
}
DISCHARGE_COLUMNS = tuple(DISCHARGE_TYPES)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in DISCHARGE_TYPES.items() if dtype in ("int", "double")
)
DATE_COLUMNS = tuple(name for name, dtype in DISCHARGE_TYPES.items() if dtype == "date")
TEXT_COLUMNS = tuple(
    name for name, dtype in DISCHARGE_TYPES.items() if dtype == "string"
)

LABEL = "readmission_30d"
PROBABILITY = "readmission_probability"

TABLE_TYPES = {
    "discharges": {
        "record_id": "bigint",
        "facility_id": "bigint",
        "received_at": "timestamp_ntz",
        **DISCHARGE_TYPES,
    },
    "feed_files": {
        "file_id": "bigint",
        "facility_id": "bigint",
        "run_date": "date",
        "pulled_at": "timestamp_ntz",
        "body": "string",
    },
    "export_lines": {"line_id": "bigint", "export_id": "bigint", "line": "string"},
    "discharge_corrections": {
        "correction_id": "bigint",
        "record_id": "bigint",
        "corrected_at": "timestamp_ntz",
        "patient_id": "string",
        "total_bill_usd": "double",
        "readmission_30d": "int",
    },
    "rewrite_replies": {
        "reply_id": "bigint",
        "file_id": "bigint",
        "replied_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "facilities": {
        "facility_id": "bigint",
        "facility_name": "string",
        "network": "string",
    },
    "department_weights": {
        "facility_id": "bigint",
        "department": "string",
        "weight": "double",
    },
    "expectation_rules": {
        "rule_id": "bigint",
        "kind": "string",
        "column_name": "string",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
