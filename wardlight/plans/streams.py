"""Incremental streaming jobs. Each processes the input files that have arrived since its last run, then stops.

Checkpoints are stored in `output_dir`, so a scheduler must pass the same directory on every run. An interrupted
run resumes without losing or duplicating output. `files_per_batch` limits the input files per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlight.model.training import DEFAULT_BOOSTING_PARAMS, Boosting, load_or_fit
from wardlight.operators.cleaning import clean
from wardlight.operators.scoring import score_by_rules
from wardlight.sources.tables import read_discharges, stream_table
from wardlight.streaming import feeds, records
from wardlight.workspace import resolve_output_dir


def stream_daily_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the morning workflow on feed files as they arrive, sending each digest or notice exactly once."""
    feed_files = stream_table(spark, data_dir, "feed_files", files_per_batch)
    return feeds.send_digests(
        feed_files, f"{resolve_output_dir(spark, output_dir)}/digest_stream"
    )


def stream_feed_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append rows from accepted feed files to the care table, and route rejected files to data operations."""
    feed_files = stream_table(spark, data_dir, "feed_files", files_per_batch)
    return feeds.ingest_feed_files(
        feed_files, f"{resolve_output_dir(spark, output_dir)}/intake_stream"
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Score rows from accepted feed files with a model that is fitted and saved on the first run, then reused."""
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/scoring_stream"
    scorer = load_or_fit(
        clean(read_discharges(spark, data_dir)), f"{stream_dir}/model", boosting
    )
    feed_files = stream_table(spark, data_dir, "feed_files", files_per_batch)
    return feeds.score_rows(feed_files, scorer, stream_dir).drop("run_date")


def stream_alerts_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit High-risk alerts as records arrive, deduplicating redelivered records."""
    scored_df = _stream_scored(spark, data_dir, files_per_batch)
    return records.emit_deduplicated_alerts(
        scored_df, f"{resolve_output_dir(spark, output_dir)}/alert_stream"
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track blocking defects per facility over a seven-day sliding window as records arrive."""
    raw_df = stream_table(spark, data_dir, "discharges", files_per_batch)
    return records.monitor_defects(
        raw_df, f"{resolve_output_dir(spark, output_dir)}/quality_stream"
    )


def stream_tier_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain tier counts per discharge date across all facilities, including late-arriving records."""
    scored_df = _stream_scored(spark, data_dir, files_per_batch)
    return records.count_tiers(
        scored_df, f"{resolve_output_dir(spark, output_dir)}/tier_stream"
    )


def stream_patient_latest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each patient's latest discharge and risk tier into the patient registry."""
    scored_df = _stream_scored(spark, data_dir, files_per_batch)
    return records.upsert_patient_registry(
        scored_df, f"{resolve_output_dir(spark, output_dir)}/register_stream"
    )


def stream_corrections_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Release rejected records once corrections make them clean, and retract any that a later one invalidates."""
    corrections = stream_table(
        spark, data_dir, "discharge_corrections", files_per_batch
    )
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/release_stream"
    return records.release_corrected(
        corrections, read_discharges(spark, data_dir), stream_dir
    )


def _stream_scored(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return score_by_rules(
        clean(stream_table(spark, data_dir, "discharges", files_per_batch))
    )
