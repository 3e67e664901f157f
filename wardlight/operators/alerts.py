"""Alerts, notes and worklists for scored discharges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wardlight import messages
from wardlight.functions.notes import NoteTemplate
from wardlight.functions.text import render_template, first_sentence
from wardlight.operators.cleaning import discharge_order
from wardlight.operators.ordering import with_group_positions
from wardlight.presets import DEFAULT_NOTE
from wardlight.schema import PROBABILITY

# The columns of the alert file that care teams receive.
ALERT_COLUMNS = (
    "patient_id",
    "age",
    "department",
    "risk_tier",
    PROBABILITY,
    "alert_priority",
    "intervention_note",
)


def is_high_risk() -> Column:
    """Return a predicate matching High-risk records, which trigger an alert."""
    return col("risk_tier") == "High"


def with_notes(
    scored_df: DataFrame, note_template: NoteTemplate = DEFAULT_NOTE
) -> DataFrame:
    """Add each record's top two risk factors and an `intervention_note`, which is '' unless the risk tier is High."""
    first_factor, second_factor = note_template.leading_factors()
    note = when(is_high_risk(), note_template.note()).otherwise("")
    return scored_df.withColumns(
        {"factor_1": first_factor, "factor_2": second_factor, "intervention_note": note}
    )


def build_high_risk_alerts(
    scored_df: DataFrame, note_template: NoteTemplate = DEFAULT_NOTE
) -> DataFrame:
    """Build one alert per High-risk record, including its `record_id`."""
    high_risk_df = scored_df.where(is_high_risk())
    return high_risk_df.withColumn("intervention_note", note_template.note()).select(
        "record_id", *ALERT_COLUMNS
    )


def build_worklists(
    scored_df: DataFrame,
    hospitals: DataFrame,
    note_template: NoteTemplate = DEFAULT_NOTE,
) -> DataFrame:
    """Build a numbered list of URGENT records per hospital. Hospitals with none get a placeholder line numbered 0."""
    first_factor, second_factor = note_template.leading_factors()
    sentence = first_sentence(
        render_template(
            note_template.template, first=first_factor, second=second_factor
        )
    )
    urgent_df = scored_df.where(col("alert_priority") == "URGENT").select(
        "facility_id",
        "discharge_date",
        "patient_id",
        "record_id",
        render_template(messages.URGENT_LINE, sentence=sentence).alias("urgent_line"),
    )
    lines_df = with_group_positions(
        urgent_df, ["facility_id"], discharge_order()
    ).select(
        "facility_id",
        (col("position") + 1).alias("list_no"),
        "record_id",
        "urgent_line",
    )
    no_urgent_df = (
        hospitals.select("facility_id")
        .distinct()
        .join(lines_df.where("list_no = 1"), "facility_id", "left_anti")
    )
    return lines_df.unionByName(
        no_urgent_df.withColumns(
            {"list_no": lit(0), "urgent_line": lit(messages.NO_URGENT_PATIENTS)}
        ),
        allowMissingColumns=True,
    )
