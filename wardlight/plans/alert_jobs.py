"""Batch jobs that turn raw discharges into the High-risk alert export.

Each job writes `alerts` (Parquet, with record ids), `alerts_csv` (the export for care teams) and a one-row
`run_summary`, which it also logs. Data quality failures are reported but don't fail the job, and a rerun with
the same `output_dir` overwrites all outputs.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight import presets
from wardlight.annotators import Annotator
from wardlight.frames import create_literal_df
from wardlight.functions.defects import has_binary_outcome, is_missing_patient_id
from wardlight.functions.risk import ScoreCard, interval_tier
from wardlight.model.assessment import METRICS, compute_holdout_metrics
from wardlight.model.training import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    RuleFallbackScorer,
    Scorer,
    fit_with_holdout,
)
from wardlight.operators.alerts import ALERT_COLUMNS, build_high_risk_alerts
from wardlight.operators.annotation import build_annotated_alerts
from wardlight.operators.cleaning import clean, discharge_order
from wardlight.operators.followup import build_followup_schedule
from wardlight.operators.scoring import score_by_rules, with_tiers
from wardlight.plans.exports import csv_ingest_job
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.sources.csv_files import write_csv
from wardlight.sources.quality_reports import audit_and_check, count_and_total
from wardlight.sources.tables import read_discharges, write_table
from wardlight.workspace import resolve_output_dir, run_concurrently

logger = logging.getLogger(__name__)


def regenerate_alerts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting | None = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run the main job: audit and validate raw discharges, train the model on cleaned records and export alerts.

    Also writes `audit_summary` and `rule_report`. Falls back to the default rule score if `boosting` is None
    or no model can be fitted.
    """
    raw_df = read_discharges(spark, data_dir)
    return run_alert_pipeline(
        raw_df, clean(raw_df), resolve_output_dir(spark, output_dir), boosting
    )


def supplied_clean_alerts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clean_path: str | None = None,
    boosting: Boosting | None = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run the main job, reporting on raw discharges but training and alerting on a user-supplied clean table.

    `clean_path` is a Parquet table with a unique `line_id` and the discharge columns, and isn't cleaned again.
    By default, the job uses the parseable export lines that have a patient id and an outcome of 0 or 1.
    """
    folder = resolve_output_dir(spark, output_dir)
    if clean_path is None:
        clean_df = csv_ingest_job(spark, data_dir, folder).where(
            ~is_missing_patient_id() & has_binary_outcome()
        )
    else:
        clean_df = spark.read.parquet(clean_path)
    records = clean_df.select(col("line_id").alias("record_id"), *DISCHARGE_COLUMNS)
    alerts = run_alert_pipeline(
        read_discharges(spark, data_dir), records, folder, boosting
    )
    return alerts.withColumnRenamed("record_id", "line_id")


def run_alert_pipeline(
    raw_df: DataFrame, records: DataFrame, folder: str, boosting: Boosting | None
) -> DataFrame:
    """Train on `records`, score them and export alerts, while concurrently auditing and validating `raw_df`."""

    def generate_alerts() -> DataFrame:
        scorer, _ = _fit_scorer(records, boosting, presets.DEFAULT_SCORE)
        return _export_alerts(
            build_high_risk_alerts(with_tiers(scorer.score(records))), scorer, folder
        )

    return run_concurrently(
        raw_df.sparkSession, generate_alerts, partial(audit_and_check, raw_df, folder)
    )[0]


def regenerate_alerts_job_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job with the default rule score instead of the model."""
    return regenerate_alerts_job(spark, data_dir, output_dir, boosting=None)


def build_alerts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting | None = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run the first-build job: export raw and clean tables, report on them, train, evaluate and export alerts.

    Also writes `raw_csv`, the sorted `clean_csv`, `defect_counts`, `rule_totals` and `model_metrics`.
    Falls back to the first-build rule score, with null metrics, if `boosting` is None or no model can be fitted.
    """
    folder = resolve_output_dir(spark, output_dir)
    raw_df = read_discharges(spark, data_dir)
    records = clean(raw_df)

    def generate_alerts() -> DataFrame:
        counts = count_and_total(raw_df, folder)
        scorer = _evaluate_scorer(
            *_fit_scorer(records, boosting, presets.FIRST_BUILD_SCORE), folder
        )
        alerts = build_high_risk_alerts(
            with_tiers(scorer.score(records)), presets.FIRST_BUILD_NOTE
        )
        return _export_alerts(
            alerts,
            scorer,
            folder,
            raw_rows=counts.total_rows,
            clean_rows=counts.clean_rows,
        )

    alerts, *_ = run_concurrently(
        spark,
        generate_alerts,
        partial(write_csv, raw_df.select(*DISCHARGE_COLUMNS), f"{folder}/raw_csv"),
        partial(
            write_csv,
            records.orderBy(*discharge_order()).select(*DISCHARGE_COLUMNS),
            f"{folder}/clean_csv",
        ),
    )
    return alerts


def build_alerts_job_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the first-build job with its rule score instead of the model."""
    return build_alerts_job(spark, data_dir, output_dir, boosting=None)


def notebook_alerts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run the analysts' notebook variant, with unrounded probabilities, right-closed tiers and its own note template.

    Also writes `model_metrics`.
    """
    folder = resolve_output_dir(spark, output_dir)
    records = clean(read_discharges(spark, data_dir))
    scorer = _evaluate_scorer(*fit_with_holdout(records, boosting), folder)
    scored = with_tiers(scorer.score(records, decimals=None), interval_tier)
    return _export_alerts(
        build_high_risk_alerts(scored, presets.NOTEBOOK_NOTE), scorer, folder
    )


def language_model_alerts_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annotator: Annotator | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train and evaluate the model, and export alerts with three-sentence notes generated by `annotator`.

    Pass a `ChatService` to use a language model; the default annotator uses fixed sentences instead.
    Also writes `model_metrics`.
    """
    folder = resolve_output_dir(spark, output_dir)
    records = clean(read_discharges(spark, data_dir))
    scorer = _evaluate_scorer(*fit_with_holdout(records, boosting), folder)
    return _export_alerts(
        build_annotated_alerts(with_tiers(scorer.score(records)), annotator),
        scorer,
        folder,
    )


def followup_schedule_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute review, outreach and escalation deadlines for each discharge the rule score flags as High risk.

    The only output is `followup_schedule`, which includes the hospital's open flag count at the time of each flag.
    """
    schedule = build_followup_schedule(
        score_by_rules(clean(read_discharges(spark, data_dir)))
    )
    return write_table(
        schedule, f"{resolve_output_dir(spark, output_dir)}/followup_schedule"
    )


def _fit_scorer(
    records: DataFrame, boosting: Boosting | None, scorecard: ScoreCard
) -> tuple[Scorer, DataFrame]:
    """Return the fitted model and holdout split, falling back to `scorecard` if boosting is off or no model fits."""
    model, split = fit_with_holdout(records, boosting) if boosting else (None, records)
    return (
        RuleFallbackScorer(scorecard) if model is None or model.trees is None else model
    ), split


def _evaluate_scorer(scorer: Scorer, split: DataFrame, folder: str) -> Scorer:
    if isinstance(scorer, RuleFallbackScorer):
        metrics = dict.fromkeys(METRICS)
    else:
        metrics = (
            compute_holdout_metrics(scorer, split).select(*METRICS).first().asDict()
        )
    _write_report(split.sparkSession, folder, "model_metrics", metrics)
    return scorer


def _export_alerts(
    alerts: DataFrame, scorer: Scorer, folder: str, **counts: int
) -> DataFrame:
    """Write the alerts as Parquet and CSV, along with the run summary.

    Later steps read back the Parquet output, so records are scored and annotated only once.
    """
    saved_alerts = write_table(alerts, f"{folder}/alerts")
    write_csv(saved_alerts.select(*ALERT_COLUMNS), f"{folder}/alerts_csv")
    scored_by = "rules" if isinstance(scorer, RuleFallbackScorer) else "model"
    _write_report(
        alerts.sparkSession,
        folder,
        "run_summary",
        {"scored_by": scored_by, **counts, "alerts": saved_alerts.count()},
    )
    return saved_alerts


def _write_report(spark: SparkSession, folder: str, name: str, figures: dict) -> None:
    logger.info("%s: %s", name, figures)
    string_columns = {
        metric: lit(value).cast("string") for metric, value in figures.items()
    }
    write_csv(create_literal_df(spark, [string_columns]), f"{folder}/{name}")
