"""Daily pipeline jobs and monitoring reports for hospital feed files."""

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlight import messages
from wardlight.annotators import Annotator
from wardlight.frames import ensure_min_parallelism
from wardlight.operators import feed_digest, feed_monitoring, feed_outcomes, routing
from wardlight.operators.annotation import (
    rewrite_blocked_notices,
    with_generated_replies,
)
from wardlight.operators.feed_gate import apply_quality_gate, build_gate_report
from wardlight.sources import feed_text
from wardlight.sources.tables import collect_distinct_dates, read_table, replace_days
from wardlight.workspace import checkpoint, resolve_output_dir, run_concurrently


def daily_gate_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Validate each file, then alert the care team to each readmitted patient or notify data operations on failure.

    Processes `run_date` (all dates by default) and writes `patient_alerts` under each channel's directory.
    """
    files_df = _filter_by_run_date(_read_feed_files(spark, data_dir), run_date)
    written_df = _write_channel_messages(
        feed_outcomes.patient_alerts(apply_quality_gate(files_df)),
        files_df,
        resolve_output_dir(spark, output_dir),
        "patient_alerts",
    )
    return _filter_by_run_date(written_df, run_date).drop("run_date")


def daily_digest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Validate each file, then send the care team a previous-day risk digest or notify data operations on failure.

    Processes `run_date` (all dates by default) and writes `digests` under each channel's directory.
    """
    files_df = _filter_by_run_date(_read_feed_files(spark, data_dir), run_date)
    written_df = _write_channel_messages(
        feed_digest.build_digests(apply_quality_gate(files_df)),
        files_df,
        resolve_output_dir(spark, output_dir),
        "digests",
    )
    return _filter_by_run_date(written_df, run_date).select(
        "file_id", "status", "channel", "message"
    )


def feed_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file into rows using its own header, as the daily pipeline does."""
    files_df = feed_text.distinct_files(_read_feed_files(spark, data_dir))
    return feed_text.explode_lines(feed_text.split_files(files_df), "file_id")


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and per-line field counts against the discharge schema."""
    return feed_text.check_headers(_read_feed_files(spark, data_dir))


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as OK, BLOCKED or empty, with defect counts and issue messages."""
    return build_gate_report(apply_quality_gate(_read_feed_files(spark, data_dir)))


def feed_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file in one nested row: quality gate results, outcome counts and a numbered follow-up list."""
    return feed_outcomes.build_outcome_summaries(
        apply_quality_gate(_read_feed_files(spark, data_dir))
    )


def previous_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk scores and tiers to previous-day discharges in each accepted file, using the morning weights."""
    return feed_digest.score_previous_day_stays(
        apply_quality_gate(_read_feed_files(spark, data_dir))
    )


def blocked_notice_rewrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annotator: Annotator | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Use an annotator to rewrite each blocked file's notice as two plain-language sentences for clinical operations.

    Pass a `ChatService` to use a language model; the default annotator uses fixed templates.
    Processes `run_date` (all dates by default) and writes `plain_notices` under the data operations directory.
    """
    files_df = _filter_by_run_date(_read_feed_files(spark, data_dir), run_date)
    notices_df = rewrite_blocked_notices(apply_quality_gate(files_df), annotator)
    return _filter_by_run_date(
        _write_notices(
            notices_df, files_df, resolve_output_dir(spark, output_dir), "plain_notices"
        ),
        run_date,
    )


def data_ops_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Look up each failed file's reworded notice in the text service's stored replies, with a fixed fallback.

    Processes `run_date` (all dates by default) and writes `reworded_notices` under the data operations directory.
    """
    files_df = _filter_by_run_date(_read_feed_files(spark, data_dir), run_date)
    notices_df = routing.build_reworded_notices(
        apply_quality_gate(files_df), read_table(spark, data_dir, "rewrite_replies")
    )
    written_df = _write_notices(
        notices_df, files_df, resolve_output_dir(spark, output_dir), "reworded_notices"
    )
    return _filter_by_run_date(written_df, run_date).drop("run_date")


def rewrite_morning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annotator: Annotator | None = None,
    run_date: datetime.date | None = None,
    before: datetime.date | None = None,
) -> DataFrame:
    """Build each blocked file's prompt, including its urgent patient count, and write it with the text service's reply.

    Processes one `run_date`, dates earlier than `before`, or all dates. Returns the full `morning_notices` table
    in the data operations directory. Replies come from `annotator` if given, otherwise from `rewrite_replies`.
    """
    files_df = _filter_by_run_date(_read_feed_files(spark, data_dir), run_date)
    files_df = files_df if before is None else files_df.where(col("run_date") < before)
    prompts_df = feed_outcomes.build_rewrite_prompts(apply_quality_gate(files_df))
    if annotator is None:
        notices_df = routing.with_stored_replies(
            prompts_df, read_table(spark, data_dir, "rewrite_replies")
        )
    else:
        notices_df = with_generated_replies(prompts_df, annotator)
    return _write_notices(
        notices_df, files_df, resolve_output_dir(spark, output_dir), "morning_notices"
    )


def morning_rewrite_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annotator: Annotator | None = None,
) -> DataFrame:
    """Backfill earlier dates with `rewrite_morning`, run the latest date, then rerun it for late-arriving files."""
    output_root = resolve_output_dir(spark, output_dir)
    latest_run_date = (
        read_table(spark, data_dir, "feed_files").agg(F.max("run_date")).first()[0]
    )
    rewrite_morning(spark, data_dir, output_root, annotator, before=latest_run_date)
    rewrite_morning(spark, data_dir, output_root, annotator, run_date=latest_run_date)
    return rewrite_morning(
        spark, data_dir, output_root, annotator, run_date=latest_run_date
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a hospital had no digest because none of its files passed the quality gate."""
    return feed_monitoring.find_outages(
        _read_feed_files(spark, data_dir), read_table(spark, data_dir, "facilities")
    )


def digest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered discharges excluded from digests because their file was blocked, late or stale."""
    return feed_monitoring.digest_coverage(_read_feed_files(spark, data_dir))


def _read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "feed_files"))


def _filter_by_run_date(rows: DataFrame, run_date: datetime.date | None) -> DataFrame:
    return rows if run_date is None else rows.where(col("run_date") == run_date)


def _write_channel_messages(
    messages_df: DataFrame, files_df: DataFrame, output_root: str, table: str
) -> DataFrame:
    """Write each channel's messages, overwriting the partitions for the run dates in `files_df` in both channels."""
    run_dates = collect_distinct_dates(files_df, "run_date")
    write_tasks = [
        partial(
            replace_days,
            channel_df,
            f"{output_root}/{channel}/{table}",
            "run_date",
            run_dates,
        )
        for channel, channel_df in routing.split_by_channel(
            checkpoint(messages_df)
        ).items()
    ]
    return reduce(
        DataFrame.union, run_concurrently(messages_df.sparkSession, *write_tasks)
    )


def _write_notices(
    notices_df: DataFrame, files_df: DataFrame, output_root: str, table: str
) -> DataFrame:
    """Write data operations notices, overwriting the partitions for the run dates in `files_df`."""
    path = f"{output_root}/{messages.DATA_OPS_CHANNEL}/{table}"
    return replace_days(
        checkpoint(notices_df),
        path,
        "run_date",
        collect_distinct_dates(files_df, "run_date"),
    )
