"""Run data quality suites. All rules in a suite are evaluated in a single scan."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from wardlight.frames import explode_rows
from wardlight.functions.expectations import Rule
from wardlight.functions.numbers import nan_to_null

Suite = Mapping[Hashable, Rule]


def validate(df: DataFrame, suite: Suite, missing_passes: bool = True) -> DataFrame:
    """Return one row per `rule` with `success`, `passed`, `failed`, `total` and the overall `suite_success`.

    If `missing_passes` is true, a missing value violates only not-null rules; otherwise it violates every rule.
    """
    return rule_report(
        df.agg(
            count("*").alias("total_rows"), failure_counts(df, suite, missing_passes)
        ),
        suite,
    )


def failure_counts(df: DataFrame, suite: Suite, missing_passes: bool = True) -> Column:
    """Build the `failures` aggregate, with one count per rule, so a suite can share a scan with other aggregations."""
    return array(
        *[count_if(violates_rule(df, rule, missing_passes)) for rule in suite.values()]
    ).alias("failures")


def rule_report(partial_counts: DataFrame, suite: Suite) -> DataFrame:
    """Combine partial `total_rows` and `failures` aggregates into the report that `validate` returns."""
    failures = [
        coalesce(F.sum(col("failures")[index]), lit(0)) for index in range(len(suite))
    ]
    totals = partial_counts.agg(
        coalesce(F.sum("total_rows"), lit(0)).alias("total"),
        array(*failures).alias("failures"),
    )
    rule_counts = totals.select(
        explode_rows(
            [
                {"rule": name, "failed": col("failures")[index]}
                for index, name in enumerate(suite)
            ]
        ),
        "total",
        (array_max("failures") == 0).alias("suite_success"),
    )
    return rule_counts.select(
        "rule",
        (col("failed") == 0).alias("success"),
        (col("total") - col("failed")).alias("passed"),
        "failed",
        "total",
        "suite_success",
    )


def validate_groups(
    df: DataFrame, suite: Mapping[str, Rule], *group_by: Column | str
) -> DataFrame:
    """Return one row per group with its `records` count, a failure count named after each rule, and `success`."""
    failures = [
        count_if(violates_rule(df, rule)).alias(name) for name, rule in suite.items()
    ]
    group_counts = df.groupBy(*group_by).agg(count("*").alias("records"), *failures)
    return group_counts.withColumn(
        "success", sum(group_counts[name] for name in suite) == 0
    )


def split_by_suite(
    df: DataFrame, suite: Mapping[str, Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, listing each invalid row's violations in `broken_rules`."""
    violations = [when(violates_rule(df, rule), name) for name, rule in suite.items()]
    is_valid = coalesce(*violations).isNull()
    return df.where(is_valid), df.where(~is_valid).withColumn(
        "broken_rules", array_compact(array(*violations))
    )


def violates_rule(df: DataFrame, rule: Rule, missing_passes: bool = True) -> Column:
    """Return a non-null boolean column that is true where a row violates `rule`. NaN counts as a missing value."""
    value = col(rule.column)
    if isinstance(df.schema[rule.column].dataType, (DoubleType, FloatType)):
        value = nan_to_null(value)
    return ~coalesce(rule.verdict(value), lit(missing_passes))


def pass_or_fail(success: Column) -> Column:
    """Format a boolean result as PASS or FAIL for reports."""
    return when(success, "PASS").when(~success, "FAIL")
