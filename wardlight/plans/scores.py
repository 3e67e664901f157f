"""Rule-based risk scores for clean discharges, and the notes, prompts and worklists derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wardlight import messages, presets
from wardlight.annotators import Annotator, echo_fields
from wardlight.functions.risk import ScoreCard, interval_tier, threshold_tier
from wardlight.functions.text import render_template
from wardlight.operators import alerts, scoring
from wardlight.operators.annotation import with_annotated_notes
from wardlight.operators.cleaning import clean
from wardlight.schema import LABEL, PROBABILITY
from wardlight.sources.tables import read_discharges, read_table


def read_scored_discharges(
    spark: SparkSession, folder: str, card: ScoreCard = presets.DEFAULT_SCORE
) -> DataFrame:
    """Read and clean discharges, then add the scorecard's probability, risk tier and alert priority."""
    return scoring.score_by_rules(clean(read_discharges(spark, folder)), card)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rule-based score, risk tier and alert priority for each clean discharge."""
    return read_scored_discharges(spark, data_dir).select(
        "record_id", "patient_id", PROBABILITY, "risk_tier", "alert_priority"
    )


def build_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-build score and risk tier for each clean discharge; every prior admission adds risk."""
    return read_scored_discharges(spark, data_dir, presets.FIRST_BUILD_SCORE).select(
        "record_id", PROBABILITY, "risk_tier"
    )


def facility_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clean discharges with per-facility department weights, using a default for unmapped departments."""
    discharges = clean(read_discharges(spark, data_dir))
    weights = read_table(spark, data_dir, "department_weights")
    scored_df = scoring.score_by_facility_weights(discharges, weights)
    return scored_df.select("record_id", "listed_weight", PROBABILITY, "risk_tier")


def unmapped_departments(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the (facility, department) pairs that have no weight; if `strict`, fail on the first one."""
    discharges = clean(read_discharges(spark, data_dir))
    weights = read_table(spark, data_dir, "department_weights")
    return scoring.find_unmapped_departments(discharges, weights, strict)


def tier_interval_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by threshold tier and interval tier, which differ for boundary values and null scores."""
    return (
        read_scored_discharges(spark, data_dir)
        .groupBy(
            col("risk_tier").alias("threshold_tier"),
            interval_tier(col(PROBABILITY)).alias("interval_tier"),
        )
        .agg(count("*").alias("records"))
    )


def preset_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and readmissions for each combination of tiers assigned by the three scorecards."""
    discharges = clean(read_discharges(spark, data_dir))
    tiered_df = discharges.withColumns(
        {
            "default_tier": threshold_tier(presets.DEFAULT_SCORE.score()),
            "build_tier": threshold_tier(presets.FIRST_BUILD_SCORE.score()),
        }
    )
    # The morning digest treats missing numeric values as 0.
    return (
        tiered_df.fillna(0, ["prev_admissions_12m"])
        .groupBy(
            "default_tier",
            "build_tier",
            threshold_tier(presets.MORNING_SCORE.score()).alias("daily_tier"),
        )
        .agg(count("*").alias("records"), count_if(col(LABEL) == 1).alias("readmitted"))
    )


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count High, Medium, Low and urgent discharges per facility and discharge date."""
    urgent_count = count_if(col("alert_priority") == "URGENT").alias("urgent_count")
    return (
        read_scored_discharges(spark, data_dir)
        .where(col("discharge_date").isNotNull())
        .groupBy("facility_id", "discharge_date")
        .agg(count("*").alias("records"), *scoring.tier_counts(), urgent_count)
    )


def intervention_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two risk factors for each clean discharge, with an intervention note if it is High-risk."""
    notes = alerts.with_notes(read_scored_discharges(spark, data_dir))
    return notes.select(
        "record_id", "risk_tier", "factor_1", "factor_2", "intervention_note"
    )


def note_prompts(
    spark: SparkSession, data_dir: str, template: str = messages.NOTE_PROMPT
) -> DataFrame:
    """Render the LLM prompt used to generate each High-risk patient's note."""
    high_risk_df = read_scored_discharges(spark, data_dir).where(alerts.is_high_risk())
    return high_risk_df.select("record_id", render_template(template).alias("prompt"))


def batch_annotated_notes(
    spark: SparkSession, data_dir: str, annotator: Annotator = echo_fields
) -> DataFrame:
    """Send the High-risk prompts to an annotator in batches, and add each response to its record."""
    annotated_df = with_annotated_notes(
        read_scored_discharges(spark, data_dir), annotator
    )
    return annotated_df.select("record_id", "risk_tier", "intervention_note")


def urgent_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered worklist of urgent patients per facility, with a placeholder row if there are none."""
    return alerts.build_worklists(
        read_scored_discharges(spark, data_dir),
        hospitals=read_discharges(spark, data_dir),
    )
