"""Generate notes and notices with an annotator, usually a language model.

Calls are slow and cost money, so only the rows that need a response are sent to Python, in Arrow batches.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pandas_udf, when

from wardlight import messages
from wardlight.annotators import Annotator
from wardlight.functions.notes import NoteTemplate
from wardlight.functions.text import render_template, strip_white_space
from wardlight.operators.alerts import ALERT_COLUMNS, is_high_risk
from wardlight.operators.feed_gate import BLOCKED, DEFECT_COUNT_COLUMNS, has_status
from wardlight.operators.skew import lookup_join
from wardlight.presets import DEFAULT_NOTE
from wardlight.sources.feed_text import deduplicate_files
from wardlight.workspace import checkpoint, checkpoint_as_table


def generate_response(prompt: Column, annotator: Annotator) -> Column:
    """Return the annotator's response to each prompt with whitespace trimmed, or null if there is no response."""

    @pandas_udf("string")
    def call_annotator(prompts: pd.Series) -> pd.Series:
        responses = list(annotator(prompts.tolist()))
        if len(responses) != len(prompts):
            raise ValueError(
                f"The annotator gave {len(responses)} answers to {len(prompts)} prompts."
            )
        return pd.Series(responses, dtype=object)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference to its result.
    return strip_white_space(call_annotator.asNondeterministic()(prompt))


def with_annotated_notes(
    scored_df: DataFrame, annotator: Annotator, prompt: str = messages.NOTE_PROMPT
) -> DataFrame:
    """Add `intervention_note`: the annotator's response for High-risk records, and '' for all others.

    Responses are checkpointed eagerly, so reusing the result doesn't call the annotator again.
    """
    note = coalesce(generate_response(render_template(prompt), annotator), lit(""))
    high_risk_df = checkpoint_as_table(
        scored_df.where(is_high_risk()).withColumn("intervention_note", note)
    )
    return high_risk_df.unionByName(
        scored_df.where(~is_high_risk()).withColumn("intervention_note", lit(""))
    )


def build_annotated_alerts(
    scored_df: DataFrame,
    annotator: Annotator | None,
    prompt: str = messages.NOTE_PROMPT,
    note_template: NoteTemplate = DEFAULT_NOTE,
) -> DataFrame:
    """Build alerts with annotator-generated notes, falling back to the template for null or empty responses.

    Without an annotator, each note is three fixed sentences naming the top two risk factors. `note_source` is
    the chat service's model name, or 'annotator', 'fixed sentences' or 'template'.
    """
    first_factor, second_factor = note_template.leading_factors()
    response = (
        generate_response(render_template(prompt), annotator)
        if annotator
        else render_template(
            messages.FIXED_NOTE, first=first_factor, second=second_factor
        )
    )
    annotated_df = scored_df.where(is_high_risk()).withColumn("answer", response)
    note, source = _response_or_template(note_template.note(), annotator)
    alerts_df = annotated_df.withColumns(
        {"intervention_note": note, "note_source": source}
    )
    return alerts_df.select("record_id", *ALERT_COLUMNS, "note_source")


def rewrite_blocked_notices(
    validated_df: DataFrame, annotator: Annotator | None
) -> DataFrame:
    """Return each blocked file's `notice` and a plain-language `message`, with a fallback if there is no response.

    A notice depends on only three defect counts, which many files share, so each distinct notice is rewritten once.
    """
    blocked_df = checkpoint(
        deduplicate_files(
            validated_df.where(has_status(BLOCKED)).select(
                "file_id", "facility_id", "run_date", *DEFECT_COUNT_COLUMNS
            )
        )
    )
    if annotator is None:
        findings = [
            when(col(name) > 0, render_template(finding))
            for name, finding in messages.FIXED_FINDINGS.items()
        ]
        annotated_df = blocked_df.withColumn(
            "answer",
            render_template(
                messages.FIXED_NOTICE, findings=concat_ws(" and ", *findings)
            ),
        )
    else:
        notices_df = blocked_df.select(*DEFECT_COUNT_COLUMNS).distinct()
        responses_df = checkpoint(
            notices_df.withColumn(
                "answer",
                generate_response(render_template(messages.REWRITE_PROMPT), annotator),
            )
        )
        annotated_df = lookup_join(
            blocked_df, responses_df, DEFECT_COUNT_COLUMNS, ["file_id"]
        )
    message, source = _response_or_template(lit(messages.FALLBACK_NOTICE), annotator)
    return annotated_df.select(
        "file_id",
        "facility_id",
        "run_date",
        render_template(messages.DIGEST_BLOCKED).alias("notice"),
        message.alias("message"),
        source.alias("message_source"),
    )


def with_generated_replies(prompts_df: DataFrame, annotator: Annotator) -> DataFrame:
    """Add `message` (the annotator's response to each `prompt`, or the fallback notice) and a null `reply_id`."""
    message, _ = _response_or_template(lit(messages.FALLBACK_NOTICE), annotator)
    annotated_df = prompts_df.withColumn(
        "answer", generate_response(col("prompt"), annotator)
    )
    return annotated_df.withColumns(
        {"reply_id": lit(None).cast("long"), "message": message}
    ).drop("answer")


def _response_or_template(
    template_text: Column, annotator: Annotator | None
) -> tuple[Column, Column]:
    has_response = col("answer") != ""
    source = (
        getattr(annotator, "model", "annotator") if annotator else "fixed sentences"
    )
    return when(has_response, col("answer")).otherwise(template_text), when(
        has_response, source
    ).otherwise("template")
