"""Streaming version of the morning feed workflow. Each function returns the table it maintains."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardlight.frames import ensure_min_parallelism
from wardlight.functions.numbers import parse_decimal
from wardlight.model.features import NUMERIC_INPUTS
from wardlight.model.training import ReadmissionModel
from wardlight.operators.feed_digest import build_digests
from wardlight.operators.feed_gate import (
    OK,
    get_accepted_rows,
    apply_quality_gate,
    build_gate_report,
    has_status,
)
from wardlight.operators.routing import CHANNELS, split_by_channel
from wardlight.operators.scoring import with_tiers
from wardlight.schema import DISCHARGE_COLUMNS, to_ddl
from wardlight.sources.feed_text import distinct_files
from wardlight.sources.incremental import AppendTable
from wardlight.streaming.runner import run_available_now, not_yet_handled
from wardlight.workspace import run_concurrently

_MESSAGES_SCHEMA = "file_id bigint, facility_id bigint, run_date date, status string, channel string, message string"
_CARE_ROWS_SCHEMA = "file_id bigint, line_no int, run_date date, " + to_ddl(
    dict.fromkeys(DISCHARGE_COLUMNS, "string")
)
_FAILED_FILES_SCHEMA = (
    "file_id bigint, facility_id bigint, run_date date, status string, total_rows bigint, missing_patient_ids bigint, "
    "missing_readmission bigint, sentinel_bills bigint, data_quality_issues array<string>"
)
_SCORED_ROWS_SCHEMA = "file_id bigint, line_no int, run_date date, patient_id string, readmission_probability double, risk_tier string"


def send_digests(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Append each file's digest or notice to its channel's table exactly once. Return the union of both channels."""
    spark = files_df.sparkSession
    tables = {
        channel: AppendTable(
            spark, f"{output_dir}/{channel}", _MESSAGES_SCHEMA, "run_date"
        )
        for channel in CHANNELS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = build_digests(
            apply_quality_gate(ensure_min_parallelism(batch_df))
        )
        with not_yet_handled(
            messages_df, ["file_id"], list(tables.values()), batch_id
        ) as unsent_df:
            channel_dfs = split_by_channel(unsent_df)
            run_concurrently(
                spark,
                *[
                    partial(table.append, channel_dfs[channel], batch_id)
                    for channel, table in tables.items()
                ],
            )

    run_available_now(files_df, output_dir, process_batch)
    return reduce(DataFrame.union, [table.read() for table in tables.values()])


def ingest_feed_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Append rows from accepted files to `care_rows` and quality reports for rejected files to `failed_files`."""
    spark = files_df.sparkSession
    care_table = AppendTable(
        spark, f"{output_dir}/care_rows", _CARE_ROWS_SCHEMA, "run_date"
    )
    failed_table = AppendTable(
        spark, f"{output_dir}/failed_files", _FAILED_FILES_SCHEMA, "run_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Drop the lines of failed files, since only their counts are written.
        validated_df = (
            apply_quality_gate(batch_df)
            .drop("body", "header")
            .withColumn("lines", when(has_status(OK), col("lines")))
        )
        with not_yet_handled(
            validated_df,
            ["file_id"],
            [care_table, failed_table],
            batch_id,
            drop_repeats=distinct_files,
        ) as new_df:
            failures_df = build_gate_report(
                new_df.where(~has_status(OK)), "facility_id", "run_date"
            )
            run_concurrently(
                spark,
                partial(care_table.append, get_accepted_rows(new_df), batch_id),
                partial(failed_table.append, failures_df, batch_id),
            )

    run_available_now(files_df, output_dir, process_batch)
    return care_table.read()


def score_rows(
    files_df: DataFrame, model: ReadmissionModel, output_dir: str
) -> DataFrame:
    """Append rows from accepted files to `scored_rows` with their readmission probability and risk tier."""
    table = AppendTable(
        files_df.sparkSession,
        f"{output_dir}/scored_rows",
        _SCORED_ROWS_SCHEMA,
        "run_date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with not_yet_handled(
            distinct_files(batch_df), ["file_id"], [table], batch_id
        ) as new_df:
            accepted_df = get_accepted_rows(apply_quality_gate(new_df)).withColumns(
                {name: parse_decimal(col(name)) for name in NUMERIC_INPUTS}
            )
            table.append(with_tiers(model.score(accepted_df)), batch_id)

    run_available_now(files_df, output_dir, process_batch)
    return table.read()
