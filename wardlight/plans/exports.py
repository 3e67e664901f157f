"""Ingest bulk CSV exports, and export discharges as CSV."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardlight.frames import ensure_min_parallelism
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.sources import export_lines
from wardlight.sources.csv_files import read_csv, write_csv
from wardlight.sources.deliveries import DeliveryTable
from wardlight.sources.tables import read_discharges, read_table, write_table
from wardlight.workspace import resolve_output_dir

BACKLOG_END_DATE = datetime.date(2025, 1, 17)


def csv_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load export lines into a typed table, parsing null markers as null and quarantining malformed lines.

    A single pass writes both partitions of `loaded_exports`: the typed rows to `outcome=accepted`, and the
    quarantined lines, with their raw text and rejection reason, to `outcome=rejected`.
    """
    is_rejected = col("reason").isNotNull()
    parsed = export_lines.parse_lines(_read_export_lines(spark, data_dir)).withColumns(
        {
            "line": when(is_rejected, col("line")),
            "outcome": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    saved_lines = write_table(
        parsed, f"{resolve_output_dir(spark, output_dir)}/loaded_exports", "outcome"
    )
    return saved_lines.where(col("outcome") == "accepted").select(
        "line_id", *DISCHARGE_COLUMNS
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected export lines and their rejection reasons for the data operations team."""
    parsed = export_lines.parse_lines(_read_export_lines(spark, data_dir))
    return parsed.where(col("reason").isNotNull()).select(
        "line_id", "export_id", "reason", "bad_columns"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types as a CSV reader without an explicit schema would, to detect schema drift."""
    return export_lines.infer_column_types(_read_export_lines(spark, data_dir))


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export raw discharges to the `discharges_csv` directory and read them back.

    Empty strings are read back as null; all other values are unchanged.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/discharges_csv"
    records = read_discharges(spark, data_dir).select("record_id", *DISCHARGE_COLUMNS)
    write_csv(records, path)
    return read_csv(spark, path, records.schema)


def load_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pulled_from: datetime.date | None = None,
    pulled_before: datetime.date | None = None,
) -> DataFrame:
    """Add the feed files pulled in a span of days to `delivered_discharges`, typed by their header names.

    Returns all accepted lines. Refused files and rejected lines are stored beside them with their text.
    """
    files = read_table(spark, data_dir, "feed_files")
    if pulled_from is not None:
        files = files.where(col("pulled_at") >= lit(pulled_from).cast("timestamp_ntz"))
    if pulled_before is not None:
        files = files.where(col("pulled_at") < lit(pulled_before).cast("timestamp_ntz"))
    table = DeliveryTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/delivered_discharges"
    )
    table.add(files)
    return table.read()


def csv_deliveries_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_until: datetime.date = BACKLOG_END_DATE,
) -> DataFrame:
    """Load deliveries incrementally: the backlog, then recent files, then any recent files that arrived meanwhile."""
    folder = resolve_output_dir(spark, output_dir)
    load_csv_deliveries(spark, data_dir, folder, pulled_before=backlog_until)
    load_csv_deliveries(spark, data_dir, folder, pulled_from=backlog_until)
    return load_csv_deliveries(spark, data_dir, folder, pulled_from=backlog_until)


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "export_lines"))
