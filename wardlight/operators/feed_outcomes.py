"""Outcome-based morning alerts. Patients reported as readmitted in the feed are flagged as urgent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardlight import messages
from wardlight.frames import with_non_inlined_columns
from wardlight.functions.text import render_template
from wardlight.operators.feed_gate import BLOCKED, ERROR, OK, has_status, issue_messages
from wardlight.operators.routing import assign_channel
from wardlight.schema import DISCHARGE_COLUMNS, LABEL
from wardlight.sources.feed_text import get_field, map_rows, deduplicate_files

# Matches text that starts with the integer 1, such as '1', '1.0', '01' or '+1', but not '10'.
_STARTS_WITH_ONE = r"\A\+?0*+1(?![0-9])"


def patient_alerts(gated_files: DataFrame) -> DataFrame:
    """Build one alert per urgent row of an accepted file. Files without alerts get one notice with `line_no` 0."""
    urgent_count = size("urgent_patients")
    alerts = transform(
        "urgent_patients",
        lambda row: struct(
            row["line_no"].alias("line_no"),
            _format_patient_message(row, messages.PATIENT_ALERT).alias("message"),
        ),
    )
    blocked_notice = render_template(
        messages.GATE_BLOCKED,
        issues=array_join(issue_messages(), ". "),
        urgent=urgent_count,
    )
    notice = (
        when(has_status(ERROR), messages.NO_DATA)
        .when(has_status(BLOCKED), blocked_notice)
        .otherwise(messages.NO_URGENT_PATIENTS)
    )
    outbox = when(has_status(OK) & (urgent_count > 0), alerts).otherwise(
        array(struct(lit(0).alias("line_no"), notice.alias("message")))
    )
    per_file = _with_urgent_patients(gated_files).select(
        "file_id", "run_date", "status", outbox.alias("outbox")
    )
    return (
        deduplicate_files(per_file)
        .select("*", inline("outbox"))
        .select("file_id", "line_no", "run_date", "status", assign_channel(), "message")
    )


def build_rewrite_prompts(gated_files: DataFrame) -> DataFrame:
    """Build a `prompt` for each distinct blocked file that requests a plain-language rewrite of its notice."""
    issues = array_join(issue_messages(), ". ")
    prompt = render_template(
        messages.MORNING_REWRITE_PROMPT, issues=issues, urgent=size("urgent_patients")
    )
    blocked_files = _with_urgent_patients(gated_files.where(has_status(BLOCKED)))
    return deduplicate_files(
        blocked_files.select(
            "file_id", "facility_id", "run_date", prompt.alias("prompt")
        )
    )


def build_outcome_summaries(gated_files: DataFrame) -> DataFrame:
    """Build one nested row of issues, outcome counts and urgent patients per distinct file, including blocked files.

    Readmitted rows count as high risk and all others as low, so `medium_risk` is always 0.
    """
    urgent_count = size("urgent_patients").cast("long")
    lines = transform(
        "urgent_patients",
        lambda row, index: _format_patient_message(
            row, messages.FOLLOW_UP_LINE, number=index + 1
        ),
    )
    urgent_line = (
        when(has_status(ERROR), messages.NO_FOLLOW_UP_DATA)
        .when(urgent_count == 0, messages.NO_URGENT_PATIENTS)
        .otherwise(
            render_template(messages.FOLLOW_UP_LIST, lines=array_join(lines, "\n"))
        )
    )
    risk_summary = struct(
        urgent_count.alias("high_risk"),
        lit(0).cast("long").alias("medium_risk"),
        (col("total_rows") - urgent_count).alias("low_risk"),
        col("total_rows").alias("total_patients"),
    )
    return deduplicate_files(
        _with_urgent_patients(gated_files).select(
            "file_id",
            "status",
            issue_messages().alias("data_quality_issues"),
            risk_summary.alias("risk_summary"),
            "urgent_patients",
            urgent_line.alias("urgent_line"),
            urgent_count.alias("urgent_count"),
        )
    )


def _with_urgent_patients(gated_files: DataFrame) -> DataFrame:
    def extract_urgent_patient(row: Column, index: Column) -> Column:
        patient = struct(
            (index + 1).alias("line_no"),
            *[get_field(row, name).alias(name) for name in DISCHARGE_COLUMNS]
        )
        return when(get_field(row, LABEL).rlike(_STARTS_WITH_ONE), patient)

    return with_non_inlined_columns(
        gated_files, urgent_patients=array_compact(map_rows(extract_urgent_patient))
    )


def _format_patient_message(
    row: Column, template: str, **extra_fields: Column
) -> Column:
    details = {name: row[name] for name in ("age", "department", "total_bill_usd")}
    return render_template(
        template,
        patient_id=when(row["patient_id"] != "", row["patient_id"]),
        **details,
        **extra_fields
    )
