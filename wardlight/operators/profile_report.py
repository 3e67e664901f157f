"""Exploratory profiling report for raw discharges, with data quality warnings."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnan,
    lit,
    struct,
)
from pyspark.sql.types import NumericType

from wardlight.frames import explode_rows, create_literal_df
from wardlight.functions.defects import defect_counts, is_clean, sentinel_bill
from wardlight.operators import associations, profiling
from wardlight.schema import (
    DATE_COLUMNS,
    DISCHARGE_COLUMNS,
    DISCHARGE_TYPES,
    LABEL,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from wardlight.workspace import checkpoint, run_concurrently

CATEGORICAL_COLUMNS = ("department", "discharge_disposition", "insurance_type", LABEL)

# Warning name -> (source section, reported metric, trigger condition).
WARNING_RULES = {
    "missing": ("column_counts", "null_pct", "null_pct >= 1"),
    "constant": ("column_counts", "distinct_count", "distinct_count = 1"),
    "unique": (
        "column_counts",
        "distinct_count",
        "distinct_count = total_rows AND total_rows > 1",
    ),
    "zeros": ("numeric_stats", "zeros", "zeros > 0.1 * value_count"),
    "negative_values": ("numeric_stats", "negatives", "negatives > 0"),
    "extreme_maximum": (
        "numeric_stats",
        "max_value",
        "max_value > mean_value + 10 * std_value",
    ),
    "dominant_value": ("top_values", "share", "share > 0.9"),
    "blank_text": ("text_stats", "blank_count", "blank_count > 0"),
    "spelling_variants": ("text_stats", "variant_count", "variant_count > 0"),
    "high_correlation": ("correlations", "spearman", "abs(spearman) >= 0.5"),
    "high_association": ("category_associations", "cramers_v", "cramers_v >= 0.5"),
    "duplicate_rows": ("duplicates", "extra_copies", "extra_copies > 0"),
    "billing_error_code": ("overview", "sentinel_bills", "sentinel_bills > 0"),
}

_OVERVIEW_METRICS = (
    "total_rows",
    "missing_patient_id",
    "missing_readmission",
    "sentinel_bills",
    "clean_rows",
)

# Key columns of a section: subjects identify the profiled column, and items a part of it, such as a bin or value.
_SUBJECT_COLUMNS = ("column_name", "column_a")
_ITEM_COLUMNS = ("column_b", "bin_no", "bin_a", "bin_b", "field_value", "pattern")


def missing_value_conditions() -> dict[str, Column]:
    """Return each discharge column's missing-value condition: null, or for the bill also NaN or the error code."""
    conditions = {name: col(name).isNull() for name in DISCHARGE_COLUMNS}
    conditions["total_bill_usd"] |= isnan("total_bill_usd") | sentinel_bill()
    return conditions


def report_sections(records: DataFrame) -> dict[str, DataFrame]:
    """Compute all report sections concurrently. Section sizes don't grow with the input.

    The records are scanned six times: twice for the value counts behind all single-column metrics, once for the
    pattern counts behind most multi-column metrics, twice for rank correlations and once for duplicates.
    """
    spark = records.sparkSession
    numeric_counts, text_counts = run_concurrently(
        spark,
        profiling.ValueCounts.of_numbers(
            records, NUMERIC_COLUMNS + DATE_COLUMNS
        ).stored,
        profiling.ValueCounts.of_texts(records, TEXT_COLUMNS).stored,
    )
    stats = checkpoint(
        profiling.numeric_stats_from_counts(numeric_counts, NUMERIC_COLUMNS)
    )
    ranges = {
        row.column_name: (row.min_value, row.max_value)
        for row in stats.collect()
        if row.value_count
    }
    patterns = _count_patterns(records, ranges)
    weight = col("count")
    missing = {name: col("missing")[name] for name in DISCHARGE_COLUMNS}
    totals = [
        coalesce(F.sum(col("totals")[name]), lit(0)).alias(name)
        for name in _OVERVIEW_METRICS
    ]
    types = [
        {"column_name": name, "type": data_type}
        for name, data_type in DISCHARGE_TYPES.items()
    ]
    sections = {
        "overview": lambda: patterns.agg(*totals),
        "column_types": lambda: create_literal_df(spark, types),
        "column_counts": lambda: profiling.column_counts(numeric_counts).union(
            profiling.column_counts(text_counts)
        ),
        "numeric_stats": lambda: stats,
        "quantiles": lambda: profiling.quantiles(numeric_counts, NUMERIC_COLUMNS),
        "histograms": lambda: profiling.histograms_from_counts(
            numeric_counts, NUMERIC_COLUMNS, ranges
        ),
        "date_ranges": lambda: profiling.date_ranges(numeric_counts, DATE_COLUMNS),
        "text_stats": lambda: profiling.text_stats(text_counts),
        "top_values": lambda: profiling.top_values(text_counts),
        "correlations": lambda: associations.correlations(records, NUMERIC_COLUMNS),
        "category_associations": lambda: associations.category_associations(
            patterns, CATEGORICAL_COLUMNS, weight
        ),
        "interactions": lambda: associations.aggregate_grid_cells(
            patterns, NUMERIC_COLUMNS
        ),
        "missing_patterns": lambda: profiling.missing_patterns(
            patterns, missing, weight
        ),
        "duplicates": lambda: _summarise_duplicates(records),
    }

    def compute_section(name: str) -> tuple[str, DataFrame]:
        return name, checkpoint(sections[name]())

    return dict(
        run_concurrently(spark, *[partial(compute_section, name) for name in sections])
    )


def combine_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sections and their warnings in long format, by `section`, `column_name`, `item` and `metric`.

    Numeric metrics are stored in `value` and all others in `text`.
    """
    parts = [_unpivot_section(name, section) for name, section in sections.items()]
    for warning, (name, metric, condition) in WARNING_RULES.items():
        flagged = sections[name].where(condition)
        keys = [
            key for key in flagged.columns if key in _SUBJECT_COLUMNS + _ITEM_COLUMNS
        ]
        parts.append(
            _unpivot_section(
                "warnings", flagged.select(*keys, col(metric).alias(warning))
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _count_patterns(records: DataFrame, ranges: profiling.Ranges) -> DataFrame:
    """Checkpoint the `count` and overview `totals` for each combination of categories, bins and missing columns."""
    missing = struct(
        *[
            condition.alias(name)
            for name, condition in missing_value_conditions().items()
        ]
    ).alias("missing")
    totals = struct(
        count("*").alias("total_rows"),
        *defect_counts(),
        count_if(is_clean()).alias("clean_rows")
    )
    patterns = records.groupBy(
        *CATEGORICAL_COLUMNS,
        *associations.assign_grid_bins(NUMERIC_COLUMNS, ranges),
        missing
    )
    return checkpoint(patterns.agg(count("*").alias("count"), totals.alias("totals")))


def _summarise_duplicates(records: DataFrame) -> DataFrame:
    return profiling.duplicate_records(records, DISCHARGE_COLUMNS).agg(
        count("*").alias("repeated_records"),
        coalesce(F.sum(col("copies") - 1), lit(0)).alias("extra_copies"),
    )


def _unpivot_section(name: str, section: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    subject_columns = [key for key in _SUBJECT_COLUMNS if key in section.columns]
    item_columns = [key for key in _ITEM_COLUMNS if key in section.columns]
    metrics = [
        (
            {
                "metric": field.name,
                "value": col(field.name).cast("double"),
                "text": null_string,
            }
            if isinstance(field.dataType, NumericType)
            else {
                "metric": field.name,
                "value": null_double,
                "text": col(field.name).cast("string"),
            }
        )
        for field in section.drop(*subject_columns, *item_columns).schema
    ]
    return section.select(
        lit(name).alias("section"),
        coalesce(*subject_columns, null_string).alias("column_name"),
        (concat_ws(" ", *item_columns) if item_columns else null_string).alias("item"),
        explode_rows(metrics),
    )
