"""Lenient parsing of daily feed files, each stored as one `body` string with its own header.

Each body is trimmed and split on newlines and commas; quotes are treated as ordinary characters. Lines stay
in arrays on the file's row, so per-file operations need no shuffle or join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlight.frames import with_non_inlined_columns
from wardlight.functions.text import strip_padding
from wardlight.operators import skew
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.workspace import checkpoint


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by `file_id`. This shuffles every column, so call it on the smallest per-file result."""
    return files.dropDuplicates(["file_id"])


def distinct_files(files: DataFrame) -> DataFrame:
    """Deduplicate whole files. Only duplicated bodies are shuffled if their IDs are small enough to broadcast."""
    duplicate_ids = checkpoint(
        files.groupBy("file_id").count().where("count > 1").select("file_id")
    )
    if skew.estimate_size_in_bytes(duplicate_ids) > skew.BROADCAST_LIMIT_BYTES:
        return deduplicate_files(files)
    unique, duplicates = (
        files.join(broadcast(duplicate_ids), "file_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate_files(duplicates))


def split_files(files: DataFrame) -> DataFrame:
    """Add `header` (column names), `lines` (raw data lines) and `layout`.

    `layout` maps each discharge column to its field index, or to null if it is missing from the header.
    For duplicate column names, the last occurrence is used.
    """
    text, header = col("text"), col("header")

    def get_column_index(name: str) -> Column:
        reverse_position = array_position(reverse(header), name)
        return (
            when(reverse_position > 0, size(header) - reverse_position)
            .cast("int")
            .alias(name)
        )

    split_df = files.withColumn(
        "text", split(strip_padding(coalesce("body", lit(""))), "\n")
    )
    return with_non_inlined_columns(
        split_df.withColumn("header", transform(_split_line(text[0]), strip_padding)),
        header=header,
        lines=F.slice(text, 2, size(text) - 1),
        layout=struct(*map(get_column_index, DISCHARGE_COLUMNS)),
    ).drop("text")


def map_rows(func: Callable[..., Column]) -> Column:
    """Apply `func` to the fields, and optionally the index, of each line in a split file, returning an array.

    Lines are split again on every call, which is cheaper than passing nested arrays between operators.
    """
    return transform(transform("lines", _split_line), func)


def get_field(fields: Column, name: str) -> Column:
    """Return a discharge column's trimmed value from a split line, or '' if the header or line lacks it."""
    return strip_padding(coalesce(get(fields, col(f"layout.{name}")), lit("")))


def explode_lines(split_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode split files into one row per line: `keep_columns`, 1-based `line_no` and discharge columns as strings."""
    lines = split_df.select(
        *keep_columns, "layout", posexplode("lines").alias("index", "line")
    )
    return lines.withColumn("fields", _split_line(col("line"))).select(
        *keep_columns,
        (col("index") + 1).alias("line_no"),
        *[get_field(col("fields"), name).alias(name) for name in DISCHARGE_COLUMNS],
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Compare each non-blank file's header with the discharge schema and count lines with too few or many fields."""
    header = col("header")
    expected = lit(list(DISCHARGE_COLUMNS))
    has_text = header != array(lit(""))
    profiled = with_non_inlined_columns(
        split_files(files).where(has_text),
        names=sort_array(header),
        widths=map_rows(size),
    )
    duplicate_names = F.filter(
        "names", lambda name, index: name == get("names", index + 1)
    )
    return deduplicate_files(
        profiled.select(
            "file_id",
            (header == expected).alias("exact_header"),
            array_except(expected, header).alias("missing_columns"),
            array_except("names", expected).alias("extra_columns"),
            array_distinct(duplicate_names).alias("repeated_columns"),
            size(F.filter("widths", lambda width: width < size(header)))
            .cast("long")
            .alias("short_lines"),
            size(F.filter("widths", lambda width: width > size(header)))
            .cast("long")
            .alias("long_lines"),
        )
    )


def _split_line(line: Column) -> Column:
    return split(line, ",")
