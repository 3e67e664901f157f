"""Data quality validation driven by a rule table of any size.

The records are scanned once to compute value counts for the columns that the rules reference. Rules are then
joined to those counts, so neither the rules nor their allowed values are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from wardlight.frames import explode_rows
from wardlight.functions.numbers import nan_to_null
from wardlight.operators.ordering import with_running_totals
from wardlight.operators.validation import pass_or_fail
from wardlight.schema import DISCHARGE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from wardlight.workspace import checkpoint

COLUMNS_BY_KIND = {
    "not_null": DISCHARGE_COLUMNS,
    "between": NUMERIC_COLUMNS,
    "in_set": TEXT_COLUMNS,
}


def validate_configured(records: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return `result`, `passed` and `failed` per `rule_id`. Inapplicable rules are 'INVALID' with null counts."""
    checked_columns = (
        rule_table.where(_is_applicable_rule("between") | _is_applicable_rule("in_set"))
        .select("column_name")
        .distinct()
        .collect()
    )
    counts = checkpoint(
        _count_values(records, {row.column_name for row in checked_columns})
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("records").alias("total"),
        F.sum(when(col("is_present"), col("records"))).alias("present"),
    )
    match_counts = _count_in_set_matches(rule_table, counts).union(
        _count_in_range_matches(rule_table, counts)
    )
    rule_counts = (
        rule_table.join(broadcast(column_totals), "column_name", "left")
        .join(
            match_counts.groupBy("rule_id").agg(F.sum("records").alias("conforming")),
            "rule_id",
            "left",
        )
        .fillna(0, ["total", "present", "conforming"])
    )
    failed = when(_is_applicable_rule("not_null"), col("total") - col("present")).when(
        _is_applicable_rule("between") | _is_applicable_rule("in_set"),
        col("present") - col("conforming"),
    )
    return rule_counts.select(
        "rule_id",
        coalesce(pass_or_fail(failed == 0), lit("INVALID")).alias("result"),
        (col("total") - failed).alias("passed"),
        failed.alias("failed"),
    )


def _is_applicable_rule(kind: str) -> Column:
    return (col("kind") == kind) & col("column_name").isin(*COLUMNS_BY_KIND[kind])


def _count_values(records: DataFrame, checked_columns: set[str]) -> DataFrame:
    """Count null and non-null records per column, also grouping `checked_columns` by `number` or `text` value."""

    def build_unpivoted_row(name: str) -> dict:
        value = (
            nan_to_null(col(name).cast("double"))
            if name in NUMERIC_COLUMNS
            else col(name)
        )
        checked_value = value if name in checked_columns else None
        return {
            "column_name": name,
            "is_present": value.isNotNull(),
            "number": lit(checked_value if name in NUMERIC_COLUMNS else None).cast(
                "double"
            ),
            "text": lit(checked_value if name in TEXT_COLUMNS else None).cast("string"),
        }

    unpivoted = records.select(
        explode_rows([build_unpivoted_row(name) for name in DISCHARGE_COLUMNS])
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("records"))


def _count_in_set_matches(rules: DataFrame, counts: DataFrame) -> DataFrame:
    allowed = rules.where(_is_applicable_rule("in_set")).withColumn(
        "text", explode(array_distinct("allowed_values"))
    )
    return allowed.join(counts, ["column_name", "text"]).select("rule_id", "records")


def _count_in_range_matches(rules: DataFrame, counts: DataFrame) -> DataFrame:
    """Return two rows per rule that sum to its in-range count: count(value <= max) and -count(value < min)."""
    low = coalesce(nan_to_null(col("min_value")), lit(-math.inf))
    high = coalesce(nan_to_null(col("max_value")), lit(math.inf))
    bound_rows = explode_rows(
        [{"number": low, "is_upper": False}, {"number": high, "is_upper": True}]
    )
    bounds = rules.where(_is_applicable_rule("between") & (low <= high)).select(
        "rule_id", "column_name", bound_rows
    )

    join_keys = ["column_name", "number"]
    counts_with_bounds = (
        counts.select(*join_keys, "records")
        .dropna()
        .union(bounds.select(*join_keys, lit(0)))
    )
    value_counts = checkpoint(
        counts_with_bounds.groupBy(*join_keys).agg(F.sum("records").alias("records"))
    )
    running_count = col("running_records")
    signed_count = when(col("is_upper"), running_count).otherwise(
        col("records") - running_count
    )
    running_totals = with_running_totals(
        value_counts, ["column_name"], "number", ["records"]
    )
    return bounds.join(running_totals, join_keys).select(
        "rule_id", signed_count.alias("records")
    )
