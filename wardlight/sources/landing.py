"""Read raw CSV files from a landing directory into the input table schemas.

File IDs are hashed from the path and modification time, so rereading a file gives the same ID.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from wardlight.frames import create_literal_df, with_non_inlined_columns
from wardlight.operators.skew import lookup_join
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.sources.csv_files import to_quoted_csv_record, read_records_as_text
from wardlight.sources.export_lines import (
    HEADER,
    field_named,
    has_required_columns,
    split_record,
)
from wardlight.sources.files import find_empty_files
from wardlight.workspace import checkpoint_as_table


def read_as_feed_files(
    spark: SparkSession, path: str, facility_id: int, run_date: datetime.date
) -> DataFrame:
    """Read each file as one `feed_files` row. Empty files are included, since data operations must be notified."""
    files = _with_file_metadata(spark.read.text(path, wholetext=True)).drop("block")
    if empty := find_empty_files(spark, path):
        rows = [
            {"value": "", "path": name, "modified": timestamp_millis(lit(empty[name]))}
            for name in empty
        ]
        files = files.unionByName(create_literal_df(spark, rows))
    return files.select(
        xxhash64("path", "modified", lit(run_date)).alias("file_id"),
        lit(facility_id).cast("long").alias("facility_id"),
        lit(run_date).alias("run_date"),
        col("modified").cast("timestamp_ntz").alias("pulled_at"),
        col("value").alias("body"),
    )


def read_as_export_lines(
    spark: SparkSession, path: str, multi_line: bool = False, first_id: int = 0
) -> DataFrame:
    """Read each record as an `export_lines` row, with IDs from `first_id` and the file's mtime as `received_at`.

    Fields are reordered to match the schema using each file's header, and extra columns are dropped.
    A missing discharge column raises ValueError; a record that doesn't match its header stays malformed.
    With `multi_line`, quoted fields may contain newlines, but large files can't be split across tasks.
    """
    raw = (
        read_records_as_text(spark, path, DISCHARGE_COLUMNS)
        if multi_line
        else spark.read.text(path)
    )
    numbered = _with_file_metadata(raw).withColumn(
        "line_id", first_id + monotonically_increasing_id()
    )
    records = checkpoint_as_table(numbered.where(col("value") != ""))
    first_lines = records.groupBy("path").agg(
        F.min(struct("block", "line_id", "value")).alias("top")
    )
    header = split_record(btrim("top.value", lit("\ufeff\r\n")))
    headers = checkpoint_as_table(
        first_lines.select(
            "path", col("top.value").alias("header_line"), header.alias("header")
        )
    )
    if invalid_header := headers.where(~has_required_columns(col("header"))).first():
        raise ValueError(
            f"The header of {invalid_header.path} doesn't name all of {HEADER}"
        )

    with_headers = lookup_join(records, headers, ["path"], ["line_id"])
    parsed = with_non_inlined_columns(with_headers, fields=split_record(col("value")))
    line = (
        when(col("value") == col("header_line"), HEADER)
        .when(col("header") == lit(list(DISCHARGE_COLUMNS)), col("value"))
        .when(
            size("fields") == size("header"),
            to_quoted_csv_record(map(field_named, DISCHARGE_COLUMNS)),
        )
        # Append an empty field so a short line from a wider file isn't mistaken for a record in schema order.
        .when(size("fields") == len(DISCHARGE_COLUMNS), concat("value", lit(",")))
        .otherwise(col("value"))
    )
    return parsed.select(
        "line_id",
        xxhash64("path", "modified").alias("export_id"),
        line.alias("line"),
        col("modified").cast("timestamp_ntz").alias("received_at"),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata_fields = {
        "path": "file_path",
        "modified": "file_modification_time",
        "block": "file_block_start",
    }
    return df.select(
        "value",
        *[
            col(f"_metadata.{field}").alias(name)
            for name, field in metadata_fields.items()
        ],
    )
