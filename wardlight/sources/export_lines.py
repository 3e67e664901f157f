"""Strict parsing of bulk CSV exports stored as one line per row."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from wardlight.frames import with_non_inlined_columns
from wardlight.schema import DISCHARGE_COLUMNS, DISCHARGE_TYPES

HEADER = ",".join(DISCHARGE_COLUMNS)

# Tokens that spreadsheets and scripts use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Quantifiers are possessive, so a line of any length is matched in one pass without recursion.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted format for each data type. The capture group is the part to cast.
_TYPE_PATTERNS = {
    "int": r"\A *+([+-]?[0-9]++)(?:\.0)? *+\z",
    "double": r"\A *+([+-]?[0-9]++(?:\.[0-9]++)?) *+\z",
    "date": r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z",
}


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str] = DISCHARGE_TYPES
) -> DataFrame:
    """Parse each `line` into the schema's typed columns, skipping blank and header lines.

    `reason` is null for valid lines, and otherwise 'quoting', 'field_count' or 'value'.
    `bad_columns` lists the numeric and date columns that failed to parse.
    """
    has_expected_count = size("fields") == len(schema)
    fields = {
        name: when(has_expected_count, get("fields", index))
        for index, name in enumerate(schema)
    }
    reason = (
        when(col("fields").isNull(), "quoting")
        .when(~has_expected_count, "field_count")
        .when(col("has_bad_value"), "value")
    )
    typed = with_typed_columns(_with_fields(lines, schema), fields, schema).withColumn(
        "reason", reason
    )
    return typed.drop("fields", "has_bad_value")


def with_typed_columns(
    df: DataFrame,
    fields: Mapping[str, Column],
    schema: Mapping[str, str] = DISCHARGE_TYPES,
) -> DataFrame:
    """Cast unquoted fields to the schema's columns, flagging cast failures in `bad_columns` and `has_bad_value`."""
    typed = with_non_inlined_columns(
        df, **{name: _cast_field(fields[name], dtype) for name, dtype in schema.items()}
    )
    cast_errors = [
        when(col(name).isNull() & ~fields[name].isin(*NULL_TOKENS), name)
        for name, dtype in schema.items()
        if dtype in _TYPE_PATTERNS
    ]
    return typed.withColumns(
        {
            "has_bad_value": coalesce(*cast_errors).isNotNull(),
            "bad_columns": array_compact(array(*cast_errors)),
        }
    )


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it is not a valid RFC 4180 record.

    `from_csv` is unsuitable because it accepts malformed quoting and drops some control characters.
    """
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    unquoted = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )
    return when(is_plain, split(line, ",")).when(line.rlike(_RECORD_PATTERN), unquoted)


def has_required_columns(header: Column) -> Column:
    """Check that a parsed header contains every discharge column by exact name. Never returns null."""
    return coalesce(
        array_size(array_except(lit(list(DISCHARGE_COLUMNS)), header)) == 0, lit(False)
    )


def field_named(name: str) -> Column:
    """Return the element of `fields` at the first position of `name` in `header`, or null if the line is too short."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def infer_column_types(
    lines: DataFrame, columns: Sequence[str] = DISCHARGE_COLUMNS
) -> DataFrame:
    """Return the type that a reader using schema inference would assign to each column of each export.

    Such readers infer integer columns with nulls as floats and leave dates as text.
    """
    value = col("value")
    is_missing = value.isin(*NULL_TOKENS)
    inferred_type = (
        when(bool_or(~is_missing & ~value.rlike(_TYPE_PATTERNS["double"])), "text")
        .when(bool_or(is_missing | value.contains(".")), "float")
        .otherwise("integer")
    )
    return (
        _with_fields(lines, columns)
        .where(size("fields") == len(columns))
        .select("export_id", posexplode("fields").alias("position", "value"))
        .groupBy("export_id", "position")
        .agg(
            inferred_type.alias("inferred_type"),
            count_if(is_missing).alias("null_count"),
            count_if(~is_missing).alias("value_count"),
        )
        .withColumn("position", lit(list(columns))[col("position")])
        .withColumnRenamed("position", "column_name")
    )


def _with_fields(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop blank and header lines, and split the rest into `fields`."""
    line = col("line")
    return with_non_inlined_columns(
        lines.where(~line.isin("", ",".join(columns))), fields=split_record(line)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(field: Column, dtype: str) -> Column:
    if dtype not in _TYPE_PATTERNS:
        return when(~field.isin(*NULL_TOKENS), field)
    return regexp_extract(field, _TYPE_PATTERNS[dtype], 1).try_cast(dtype)
