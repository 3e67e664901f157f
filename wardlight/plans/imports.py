"""Ingest plain CSV files into the input tables, for sites without their own loader."""

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import StructType

from wardlight.operators.skew import lookup_join
from wardlight.schema import TABLE_TYPES
from wardlight.sources import landing
from wardlight.sources.export_lines import parse_lines
from wardlight.sources.tables import (
    append_partitioned,
    read_discharges,
    read_output,
    read_table,
    table_path,
)

logger = logging.getLogger(__name__)


def import_discharges(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    facility_id: int = 1,
    multi_line: bool = False,
) -> DataFrame:
    """Append CSV files to `discharges`, mapping columns by header name and skipping previously imported files.

    Set `multi_line` if quoted fields may contain newlines. The raw text is retained in `export_lines` so that
    `csv_reject_report` can list rejected records. An interrupted import resumes on the next run.
    """

    def read_existing_table(table: str, schema: str) -> DataFrame:
        return read_output(
            spark, table_path(data_dir, table), StructType.fromDDL(schema)
        )

    def get_next_id(table: str, column: str) -> int:
        return (
            read_existing_table(table, f"{column} bigint")
            .agg(coalesce(F.max(column) + 1, lit(0)))
            .first()[0]
        )

    next_record_id = get_next_id("discharges", "record_id")
    first_line_id = max(next_record_id, get_next_id("export_lines", "line_id"))
    lines_df = landing.read_as_export_lines(spark, csv_path, multi_line, first_line_id)
    existing_exports_df = read_existing_table(
        "export_lines", "export_id bigint"
    ).distinct()
    new_lines_df = lookup_join(
        lines_df, existing_exports_df, ["export_id"], ["line_id"], "left_anti"
    )
    new_lines_df.write.mode("append").parquet(table_path(data_dir, "export_lines"))

    is_pending = (col("line_id") >= next_record_id) & col("received_at").isNotNull()
    observation = Observation()
    (
        parse_lines(
            read_existing_table("export_lines", lines_df.schema.toDDL()).where(
                is_pending
            )
        )
        .observe(
            observation,
            count_if(
                col("reason").isNotNull() & (col("line_id") >= first_line_id)
            ).alias("rejected"),
        )
        .where(col("reason").isNull())
        .withColumns(
            {"record_id": col("line_id"), "facility_id": lit(facility_id).cast("long")}
        )
        .select(*TABLE_TYPES["discharges"])
        .write.mode("append")
        .parquet(table_path(data_dir, "discharges"))
    )
    if observation.get["rejected"]:
        logger.warning(
            "%d lines couldn't be loaded; csv_reject_report lists them.",
            observation.get["rejected"],
        )
    return read_discharges(spark, data_dir)


def import_feed_files(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    run_date: datetime.date,
    facility_id: int = 1,
) -> DataFrame:
    """Append the files for a run date to `feed_files`. Reimporting a file counts as a duplicate delivery.

    A new table is partitioned by `run_date` so that daily runs benefit from partition pruning.
    """
    files_df = landing.read_as_feed_files(spark, csv_path, facility_id, run_date)
    append_partitioned(files_df, table_path(data_dir, "feed_files"), "run_date")
    return read_table(spark, data_dir, "feed_files")
