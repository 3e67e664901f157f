"""Routing of feed file notifications to team channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wardlight import messages
from wardlight.operators.feed_gate import OK, has_status
from wardlight.sources.feed_text import deduplicate_files
from wardlight.sources.replies import get_latest_valid_replies

CHANNELS = (messages.CARE_CHANNEL, messages.DATA_OPS_CHANNEL)


def assign_channel() -> Column:
    """Return the `channel` column: the care team for files that passed validation, otherwise data ops."""
    return (
        when(has_status(OK), messages.CARE_CHANNEL)
        .otherwise(messages.DATA_OPS_CHANNEL)
        .alias("channel")
    )


def split_by_channel(notifications: DataFrame) -> dict[str, DataFrame]:
    """Split the notifications into one DataFrame per channel."""
    return {name: notifications.where(col("channel") == name) for name in CHANNELS}


def build_reworded_notices(
    validation_results: DataFrame, replies: DataFrame
) -> DataFrame:
    """Build a notice for each file that failed validation, from the text service's latest valid reply or a fallback."""
    failed_files = deduplicate_files(
        validation_results.where(~has_status(OK)).select(
            "file_id", "run_date", "status"
        )
    )
    return with_stored_replies(failed_files, replies)


def with_stored_replies(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the `reply_id` and `message` of each file's latest valid reply, or null and the fallback notice."""
    message = coalesce("content", lit(messages.FALLBACK_NOTICE))
    return (
        files.join(get_latest_valid_replies(replies), "file_id", "left")
        .withColumn("message", message)
        .drop("content")
    )
