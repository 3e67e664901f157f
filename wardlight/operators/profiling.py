"""Exact single-column statistics for any table.

Statistics that need distinct values or sorting are computed from value counts. Those counts are partially
aggregated before the shuffle, so a heavily skewed value costs only one row per task.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    translate,
    trim,
    try_divide,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType

from wardlight.frames import create_literal_df, fill_missing_keys
from wardlight.functions.numbers import finite_or_null, nan_to_null
from wardlight.operators import skew
from wardlight.operators.ordering import top_n_per_group, with_running_totals
from wardlight.workspace import checkpoint, checkpoint_as_table

Ranges = Mapping[str, tuple[float, float]]

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Maximum size of the duplicate-detection Bloom filter, in rows of two numbers, regardless of input size.
FILTER_WORDS = 2**20

# This many hashes per word keeps the Bloom filter's false positive rate below 1%.
_HASHES_PER_WORD = 4


@dataclass(frozen=True)
class ValueCounts:
    """The number of `records` per `column_name` and `value`, including null, for selected columns of a table."""

    columns: Sequence[str]
    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, values: Mapping[str, Column]) -> "ValueCounts":
        """Count the values of named expressions that share a data type."""
        unpivoted = rows.withColumns(dict(values)).unpivot(
            [], list(values), "column_name", "value"
        )
        return cls(
            list(values),
            unpivoted.groupBy("column_name", "value").agg(
                F.count("*").alias("records")
            ),
        )

    @classmethod
    def of_numbers(cls, rows: DataFrame, columns: Sequence[str]) -> "ValueCounts":
        """Count numeric values as doubles, treating NaN as null and dates as epoch days."""

        def to_double(name: str) -> Column:
            value = (
                unix_date(name)
                if isinstance(rows.schema[name].dataType, DateType)
                else col(name)
            )
            return nan_to_null(value.cast("double"))

        return cls.of(rows, {name: to_double(name) for name in columns})

    @classmethod
    def of_texts(cls, rows: DataFrame, columns: Sequence[str]) -> "ValueCounts":
        """Count text values without normalizing them."""
        return cls.of(rows, {name: col(name) for name in columns})

    def stored(self) -> "ValueCounts":
        """Return a materialized copy of the counts, for statistics that read them more than once."""
        return replace(self, table=checkpoint_as_table(self.table))

    def known(self) -> DataFrame:
        """Return the counts of non-null values."""
        return self.table.where(col("value").isNotNull())


def column_counts(counts: ValueCounts) -> DataFrame:
    """Count each column's nulls, distinct values and values that occur only once."""
    is_not_null = col("value").isNotNull()
    metrics = {
        "total_rows": F.sum("records"),
        "null_count": F.sum(when(is_not_null, 0).otherwise(col("records"))),
        "distinct_count": count_if(is_not_null),
        "single_count": count_if(is_not_null & (col("records") == 1)),
    }
    report = _fill_missing_columns(
        _aggregate_by_column(counts.table, metrics), counts.columns, list(metrics)
    )
    null_pct = try_divide(100.0 * col("null_count"), col("total_rows")).alias(
        "null_pct"
    )
    return report.select(
        "column_name",
        "total_rows",
        "null_count",
        null_pct,
        "distinct_count",
        "single_count",
    )


def numeric_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's range, mean, sample standard deviation, and zero and negative counts in one scan.

    Only finite values are included.
    """

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(col(name))
        return struct(
            lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            count_if(value == 0).alias("zeros"),
            count_if(value < 0).alias("negatives"),
        )

    return rows.agg(array(*map(build_stats_struct, columns)).alias("stats")).select(
        inline("stats")
    )


def numeric_stats_from_counts(
    stored_counts: ValueCounts, columns: Sequence[str]
) -> DataFrame:
    """Compute the same metrics as `numeric_stats` from materialized value counts."""
    value, records = col("value"), col("records")
    counts = stored_counts.table.where(
        col("column_name").isin(*columns) & finite_or_null(value).isNotNull()
    )
    column_means = _aggregate_by_column(
        counts, {"mean": F.sum(value * records) / F.sum(records)}
    )
    metrics = {
        "value_count": F.sum(records),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.max("mean"),
        "std_value": sqrt(
            try_divide(F.sum(records * (value - col("mean")) ** 2), F.sum(records) - 1)
        ),
        "zeros": F.sum(when(value == 0, records)),
        "negatives": F.sum(when(value < 0, records)),
    }
    report = _aggregate_by_column(
        counts.join(broadcast(column_means), "column_name"), metrics
    )
    return _fill_missing_columns(report, columns, ["value_count", "zeros", "negatives"])


def date_ranges(counts: ValueCounts, columns: Sequence[str]) -> DataFrame:
    """Return each date column's earliest and latest date, from value counts of epoch days."""
    day = date_from_unix_date(col("value").cast("int"))
    day_counts = counts.table.where(col("column_name").isin(*columns))
    return _fill_missing_columns(
        _aggregate_by_column(
            day_counts, {"earliest": F.min(day), "latest": F.max(day)}
        ),
        columns,
    )


def quantiles(stored_counts: ValueCounts, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact, linearly interpolated quantiles and median absolute deviation `mad`."""
    counts = stored_counts.table.where(
        col("column_name").isin(*columns) & finite_or_null(col("value")).isNotNull()
    )
    column_quantiles = broadcast(checkpoint(_quantiles_from_counts(counts, QUANTILES)))
    deviations = counts.join(column_quantiles, "column_name").select(
        "column_name", F.abs(col("value") - col("p50")).alias("value"), "records"
    )
    report = _quantiles_from_counts(deviations, {"mad": 0.5}).join(
        column_quantiles, "column_name"
    )
    return _fill_missing_columns(
        report.select("column_name", *QUANTILES, "mad"), columns
    )


def value_ranges(rows: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return each column's minimum and maximum finite value, omitting columns that have none."""
    values = [finite_or_null(col(name)) for name in columns]
    bounds = rows.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds, strict=True)
        if low is not None
    }


def bin_number(column: str, low: float, high: float, bins: int) -> Column:
    """Return the zero-based equal-width bin index of each finite value. The maximum falls in the last bin."""
    value = finite_or_null(col(column))
    bin_index = (
        least(floor((value - low) * bins / (high - low)), lit(bins - 1))
        if high > low
        else lit(0)
    )
    return when(value.isNotNull(), bin_index.cast("int"))


def histograms(rows: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant column has one bin; an empty column has none."""
    ranges = value_ranges(rows, columns)
    bounds = {name: ranges.get(name, (0.0, 0.0)) for name in columns}
    binned = ValueCounts.of(
        rows, {name: bin_number(name, *bounds[name], bins) for name in columns}
    )
    return _fill_missing_bins(binned.table, columns, ranges, bins)


def histograms_from_counts(
    counts: ValueCounts, columns: Sequence[str], ranges: Ranges, bins: int = 50
) -> DataFrame:
    """Compute the same result as `histograms` from precomputed value counts and ranges."""
    bin_exprs = [
        when(col("column_name") == name, bin_number("value", *bounds, bins))
        for name, bounds in ranges.items()
    ]
    binned = counts.table.groupBy(
        "column_name", coalesce(*bin_exprs, lit(-1)).alias("value")
    )
    return _fill_missing_bins(
        binned.agg(F.sum("records").alias("records")), columns, ranges, bins
    )


def _fill_missing_bins(
    bin_counts: DataFrame, columns: Sequence[str], ranges: Ranges, bins: int
) -> DataFrame:
    bounds = {name: ranges.get(name, (0.0, 0.0)) for name in columns}
    bin_specs = create_literal_df(
        bin_counts.sparkSession,
        [
            {
                "column_name": name,
                "low": low,
                "span": high - low,
                "bins": bins if high > low else 1,
            }
            for name, (low, high) in bounds.items()
        ],
    ).where(col("column_name").isin(list(ranges)))

    def get_bin_edge(bin_index: Column) -> Column:
        return col("low") + bin_index * col("span") / bins

    all_bins = bin_specs.withColumn("value", explode(sequence(lit(0), col("bins") - 1)))
    return all_bins.join(
        broadcast(bin_counts), ["column_name", "value"], "left"
    ).select(
        "column_name",
        col("value").alias("bin_no"),
        get_bin_edge(col("value")).alias("lower_edge"),
        get_bin_edge(col("value") + 1).alias("upper_edge"),
        coalesce("records", lit(0)).alias("records"),
    )


def top_values(text_counts: ValueCounts, count: int = 10) -> DataFrame:
    """Return each text column's most frequent values and their share of its non-null values."""
    most_frequent = top_n_per_group(
        text_counts.known(), ["column_name"], [desc("records"), asc("value")], count
    )
    column_totals = _aggregate_by_column(
        text_counts.known(), {"total": F.sum("records")}
    )
    return most_frequent.join(broadcast(column_totals), "column_name").select(
        "column_name",
        "place",
        col("value").alias("field_value"),
        "records",
        (col("records") / col("total")).alias("share"),
    )


def text_stats(text_counts: ValueCounts) -> DataFrame:
    """Compute length statistics per text column, and count blank, padded, non-ASCII and variant values.

    Variants are values that differ only in ASCII case or padding.
    """
    value, length = col("value"), F.length("value")
    trimmed = trim(value)
    is_non_ascii = octet_length(value) != length
    # `lower` is much faster, but it also changes letters outside A-Z, so use it only for ASCII text.
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    normalized = when(
        is_non_ascii, translate(trimmed, alphabet.upper(), alphabet)
    ).otherwise(F.lower(trimmed))

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    lengths = {
        "min_length": F.min(length),
        "mean_length": F.sum(length * col("records")) / F.sum("records"),
        "max_length": F.max(length),
    }
    counts = {
        "blank_count": count_records_where(trimmed == ""),
        "padded_count": count_records_where((trimmed != "") & (trimmed != value)),
        "non_ascii_count": count_records_where(is_non_ascii),
        "variant_count": F.count("*") - count_distinct(normalized),
    }
    return _fill_missing_columns(
        _aggregate_by_column(text_counts.known(), lengths | counts),
        text_counts.columns,
        list(counts),
    )


def find_duplicate_candidates(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prefilter records for `duplicate_records`, keeping all duplicates on `columns` plus some false positives.

    Most records are unique, and grouping would shuffle them in full. Instead, count only their hashes, then rescan
    the records against a Bloom filter of the repeated hashes. If those exceed its capacity, return all records.
    """
    hashed = records.withColumn("_hash", xxhash64(*columns))
    repeated = checkpoint(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    num_hashes = repeated.count()
    if num_hashes > skew.MAX_KEYS_PER_WORD * FILTER_WORDS:
        return records
    candidates, _ = skew.split_by_bloom_filter(
        hashed,
        repeated,
        col("_hash"),
        min(num_hashes // _HASHES_PER_WORD + 1, FILTER_WORDS),
    )
    return candidates.drop("_hash")


def duplicate_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each group of records that are duplicates on `columns`, with its size and lowest `record_id`."""
    return (
        records.groupBy(*columns)
        .agg(F.min("record_id").alias("first_record_id"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
        .select("first_record_id", "copies", *columns)
    )


def missing_patterns(
    rows: DataFrame, missing: Mapping[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Count how often each combination of columns is missing, given each column's missing-value condition.

    Rows are grouped by a bitmask, so at most 2^columns masks need decoding into column names.
    Each row represents `weight` records.
    """
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(missing.values())
    )
    names = [
        when(col("mask").bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(missing)
    ]
    return (
        rows.groupBy(mask.alias("mask"))
        .agg(F.sum(lit(weight)).alias("records"))
        .select(
            concat_ws(",", *names).alias("pattern"),
            "records",
            (col("records") / F.sum("records").over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )


def _quantiles_from_counts(counts: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    """Interpolate quantiles from value counts. Each value spans the zero-based sorted indices `first` to `last`."""
    first = col("running_records") - col("records")
    last = col("running_records") - 1
    positions = {
        name: level * (col("total_records") - 1) for name, level in levels.items()
    }
    is_neighbour = [
        (first <= ceil(position)) & (last >= floor(position))
        for position in positions.values()
    ]

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.min(when(last >= index, col("value")))
            for index in (floor(position), ceil(position))
        )
        return lower + F.max(position - floor(position)) * (upper - lower)

    neighbours = with_running_totals(
        counts,
        ["column_name"],
        "value",
        ["records"],
        reduce(operator.or_, is_neighbour),
    )
    return _aggregate_by_column(
        neighbours,
        {name: interpolate(position) for name, position in positions.items()},
    )


def _aggregate_by_column(
    counts: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    return counts.groupBy("column_name").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _fill_missing_columns(
    report: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    return fill_missing_keys(
        report, [{"column_name": name} for name in columns], count_columns
    )
