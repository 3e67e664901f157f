"""Data quality gate for the morning feed. Each file is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    date_sub,
    greatest,
    lit,
    size,
    struct,
    when,
)

from wardlight import messages
from wardlight.frames import with_non_inlined_columns
from wardlight.functions.text import render_template
from wardlight.schema import DISCHARGE_COLUMNS, LABEL
from wardlight.sources.feed_text import (
    explode_lines,
    get_field,
    map_rows,
    deduplicate_files,
    split_files,
)

OK, BLOCKED, ERROR = "OK", "BLOCKED", "ERROR"

# The billing error code as it appears in feed text.
SENTINEL_STRINGS = ("-9999", "-9999.0", "-9999.00")

DEFECT_COUNT_COLUMNS = ("missing_patient_ids", "missing_readmission", "sentinel_bills")


def apply_quality_gate(files: DataFrame) -> DataFrame:
    """Split each file into lines and add its `total_rows`, defect counts and `status`.

    The status is ERROR if the file has no rows, BLOCKED if any row has a defect, and OK otherwise.
    """

    def flag_defects(row: Column) -> Column:
        return struct(
            (get_field(row, "patient_id") == "").alias("missing_patient_ids"),
            (get_field(row, LABEL) == "").alias("missing_readmission"),
            get_field(row, "total_bill_usd")
            .isin(*SENTINEL_STRINGS)
            .alias("sentinel_bills"),
        )

    def count_rows_with_defect(defect: str) -> Column:
        return size(array_remove(col("defects")[defect], False)).cast("long")

    files_with_counts = with_non_inlined_columns(
        split_files(files).withColumn("defects", map_rows(flag_defects)),
        yesterday=date_sub("run_date", 1).cast("string"),
        total_rows=size("lines").cast("long"),
        **{defect: count_rows_with_defect(defect) for defect in DEFECT_COUNT_COLUMNS},
    ).drop("defects")
    status = (
        when(col("total_rows") == 0, ERROR)
        .when(greatest(*DEFECT_COUNT_COLUMNS) > 0, BLOCKED)
        .otherwise(OK)
    )
    return files_with_counts.withColumn("status", status)


def has_status(status: str) -> Column:
    """Check whether a file has the given quality gate status."""
    return col("status") == status


def is_from_yesterday(row: Column) -> Column:
    """Check whether a gated file's row was discharged the day before its run date, regardless of the system clock."""
    return get_field(row, "discharge_date") == col("yesterday")


def issue_messages() -> Column:
    """Return a file's quality gate findings as an array of messages."""
    findings = array(
        *[render_template(template) for template in messages.GATE_ISSUE_TEMPLATES]
    )
    return when(has_status(ERROR), array(lit(messages.NO_DATA))).otherwise(findings)


def build_gate_report(gated_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct file with any `extra_columns`, followed by its status, counts and issues."""
    issues = issue_messages().alias("data_quality_issues")
    return deduplicate_files(
        gated_files.select(
            "file_id",
            *extra_columns,
            "status",
            "total_rows",
            *DEFECT_COUNT_COLUMNS,
            issues,
        )
    )


def get_accepted_rows(gated_files: DataFrame) -> DataFrame:
    """Return the rows of files with status OK as string columns, plus `file_id`, `run_date` and `line_no`."""
    rows = explode_lines(gated_files.where(has_status(OK)), "file_id", "run_date")
    return rows.select("file_id", "line_no", "run_date", *DISCHARGE_COLUMNS)
