"""Data profiling for raw discharges: exact statistics, cheaper approximations and the full report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.operators import associations, profile_report, profiling, sketches
from wardlight.operators.profiling import ValueCounts
from wardlight.schema import (
    DATE_COLUMNS,
    DISCHARGE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from wardlight.sources.reports import write_page
from wardlight.sources.tables import read_discharges, read_table, write_table
from wardlight.workspace import resolve_output_dir


def explorative_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full profile of raw discharges: types, statistics, interactions, missing values and warnings.

    Returns one row per metric and writes the results to the `profile` table and `profile.html`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    sections = profile_report.report_sections(read_discharges(spark, data_dir))
    report_df = write_table(
        profile_report.combine_sections(sections).hint("rebalance"),
        f"{output_root}/profile",
    )
    warnings_df = report_df.where(col("section") == "warnings").select(
        "metric", "column_name", "item", "value"
    )
    write_page(
        f"{output_root}/profile.html",
        "Discharge data profile",
        {"warnings": warnings_df, **sections},
    )
    return report_df


def profile_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls, distinct values and values that occur only once."""
    discharges_df = read_discharges(spark, data_dir)
    numeric_counts_df = profiling.column_counts(
        ValueCounts.of_numbers(discharges_df, NUMERIC_COLUMNS + DATE_COLUMNS)
    )
    return numeric_counts_df.union(
        profiling.column_counts(ValueCounts.of_texts(discharges_df, TEXT_COLUMNS))
    )


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's min, max, mean, standard deviation, and zero and negative counts."""
    return profiling.numeric_stats(read_discharges(spark, data_dir), NUMERIC_COLUMNS)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's exact quantiles and median absolute deviation."""
    value_counts = ValueCounts.of_numbers(
        read_discharges(spark, data_dir), NUMERIC_COLUMNS
    )
    return profiling.quantiles(value_counts.stored(), NUMERIC_COLUMNS)


def profile_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return profiling.histograms(read_discharges(spark, data_dir), NUMERIC_COLUMNS, bins)


def profile_top_values(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the most frequent values of each text column."""
    return profiling.top_values(
        ValueCounts.of_texts(read_discharges(spark, data_dir), TEXT_COLUMNS), count
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column's lengths, blanks, padding, non-ASCII values and case or whitespace variants."""
    return profiling.text_stats(
        ValueCounts.of_texts(read_discharges(spark, data_dir), TEXT_COLUMNS)
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of numeric columns."""
    return associations.correlations(read_discharges(spark, data_dir), NUMERIC_COLUMNS)


def profile_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise chi-square and Cramer's V for the categorical columns and the outcome."""
    return associations.category_associations(
        read_discharges(spark, data_dir), profile_report.CATEGORICAL_COLUMNS
    )


def profile_interactions(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for every pair of numeric columns, in place of a scatter plot of all records."""
    return associations.interactions(
        read_discharges(spark, data_dir), NUMERIC_COLUMNS, bins
    )


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate discharge records."""
    candidates_df = profiling.find_duplicate_candidates(
        read_discharges(spark, data_dir), DISCHARGE_COLUMNS
    )
    return profiling.duplicate_records(candidates_df, DISCHARGE_COLUMNS)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each combination of columns with missing values."""
    return profiling.missing_patterns(
        read_discharges(spark, data_dir), profile_report.missing_value_conditions()
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return sketches.estimate_distinct_counts(
        read_discharges(spark, data_dir), DISCHARGE_COLUMNS
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's bill quantiles, excluding the billing error sentinel value."""
    return sketches.estimate_bill_quantiles(read_discharges(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequent values in each text column, such as placeholder patient IDs, with estimated counts."""
    return sketches.estimate_frequent_values(
        read_discharges(spark, data_dir), TEXT_COLUMNS, share
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per network and month, with totals that count each patient only once."""
    return sketches.estimate_patient_counts(
        read_discharges(spark, data_dir), read_table(spark, data_dir, "facilities")
    )
