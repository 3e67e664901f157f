"""Read and write CSV directories that round-trip losslessly, using a header, RFC 4180 quoting and ISO dates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, replace
from pyspark.sql.types import StructType

from wardlight.schema import to_ddl

# Override Spark's defaults, which escape with backslashes and trim fields on write.
_FILE_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files numbered in row order. Nulls and empty strings become empty fields."""
    (
        rows.write.mode("overwrite")
        .options(
            **_FILE_FORMAT,
            lineSep="\n",
            emptyValue="",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing fast on a header mismatch or a malformed field."""
    return (
        spark.read.schema(schema)
        .options(
            **_FILE_FORMAT,
            lineSep="\n",
            multiLine="true",
            enforceSchema="false",
            mode="FAILFAST",
        )
        .csv(path)
    )


def read_records_as_text(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read each record or header, even if multiline, as one CSV string in `value`. Corrupt records are kept as is."""
    records = (
        spark.read.schema(to_ddl(dict.fromkeys([*columns, "broken"], "string")))
        .options(**_FILE_FORMAT, multiLine="true", columnNameOfCorruptRecord="broken")
        .csv(path, header=False)
    )
    return records.select(
        coalesce("broken", to_quoted_csv_record(map(col, columns))).alias("value")
    )


def to_quoted_csv_record(fields: Iterable[Column]) -> Column:
    """Serialize string columns as one CSV record with every field quoted. Nulls become empty strings."""
    escaped = (replace(concat_ws("", field), lit('"'), lit('""')) for field in fields)
    return concat_ws(",", *[format_string('"%s"', field) for field in escaped])
