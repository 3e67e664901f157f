"""Strict ingestion of delivered CSV files into an append-only table, mapping columns by header name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from wardlight.frames import (
    create_empty_df,
    ensure_min_parallelism,
    with_non_inlined_columns,
)
from wardlight.operators.skew import lookup_join
from wardlight.schema import DISCHARGE_COLUMNS, DISCHARGE_TYPES, to_ddl
from wardlight.sources.export_lines import (
    field_named,
    has_required_columns,
    split_record,
    with_typed_columns,
)
from wardlight.sources.feed_text import distinct_files
from wardlight.sources.files import glob_paths

_SOURCE_METADATA_SCHEMA = (
    "file_id bigint, line_no int, facility_id bigint, run_date date"
)
_TABLE_SCHEMA = (
    f"{_SOURCE_METADATA_SCHEMA}, {to_ddl(DISCHARGE_TYPES)}, reason string, text string"
)


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse deduplicated files, in any column order, into one typed row per line. Short lines are null-padded.

    A rejected line keeps its raw `text` and has `reason` set to 'quoting', 'field_count' or 'value'.
    A file whose header is missing a discharge column yields a single row with `line_no` 0 and reason 'header'.
    """
    body = regexp_replace(coalesce("body", lit("")), r"\A\uFEFF", "")
    files = with_non_inlined_columns(
        files, lines=F.filter(split(body, "\r?\n"), lambda line: line.rlike(r"[^ \t]"))
    )
    files = with_non_inlined_columns(files, header=split_record(get("lines", 0)))
    files = with_non_inlined_columns(
        files, refused=~has_required_columns(col("header"))
    )
    has_invalid_header = col("refused")
    raw_lines = when(has_invalid_header, array("body")).otherwise(
        F.slice("lines", 2, size("lines"))
    )
    lines = files.select("*", posexplode(raw_lines).alias("index", "text"))
    lines = with_non_inlined_columns(
        lines, fields=when(~has_invalid_header, split_record(col("text")))
    )

    reason = (
        when(has_invalid_header, "header")
        .when(col("fields").isNull(), "quoting")
        .when(size("fields") > size("header"), "field_count")
        .when(col("has_bad_value"), "value")
    )
    typed = with_typed_columns(
        lines, {name: field_named(name) for name in DISCHARGE_COLUMNS}
    )
    line_no = when(has_invalid_header, 0).otherwise(col("index") + 1)
    validated = typed.withColumns({"line_no": line_no, "reason": reason})
    rejected_text = when(col("reason").isNotNull(), col("text"))
    return validated.withColumn("text", rejected_text).select(
        *StructType.fromDDL(_TABLE_SCHEMA).names
    )


@dataclass(frozen=True)
class DeliveryTable:
    """An append-only table with one numbered directory per load. Incomplete loads are ignored and safe to retry."""

    spark: SparkSession
    path: str

    def add(self, files: DataFrame) -> None:
        """Ingest the files that no earlier load has processed."""
        new = lookup_join(
            files,
            self._stored().select("file_id").distinct(),
            ["file_id"],
            ["file_id"],
            "left_anti",
        )
        (
            parse_deliveries(ensure_min_parallelism(distinct_files(new)))
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/load={len(self._loads())}")
        )

    def read(self) -> DataFrame:
        """Return the accepted lines."""
        return self._stored().where(col("reason").isNull()).drop("reason", "text")

    def set_aside(self) -> DataFrame:
        """Return the rejected files and lines with their raw text."""
        return self._stored().where(col("reason").isNotNull()).drop(*DISCHARGE_COLUMNS)

    def _loads(self) -> list[str]:
        return [
            path.removesuffix("/_SUCCESS")
            for path in glob_paths(self.spark, f"{self.path}/load=*/_SUCCESS")
        ]

    def _stored(self) -> DataFrame:
        schema = StructType.fromDDL(_TABLE_SCHEMA)
        paths = self._loads()
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
