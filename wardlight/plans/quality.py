"""Data quality jobs that audit, validate and clean raw discharges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.functions.defects import is_clean
from wardlight.operators import audit, cleaning, configured_rules, validation
from wardlight.operators.ordering import with_row_index
from wardlight.operators.scoring import score_by_rules
from wardlight.presets import QUALITY_SUITE
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.sources import quality_reports
from wardlight.sources.tables import read_discharges, read_table, write_table
from wardlight.workspace import resolve_output_dir, run_concurrently

# Failure count column names for the per-delivery report, in QUALITY_SUITE rule order.
_FAILURE_COLUMNS = (
    "missing_patient_id",
    "missing_readmission",
    "bad_readmission",
    "bad_bill",
    "bad_department",
)


def data_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing ids, missing outcomes and billing error codes, and name the most readmitting department.

    Stores the one-row summary as `audit_summary`.
    """
    department_stats = audit.audit_departments(read_discharges(spark, data_dir))
    return quality_reports.write_audit_summary(
        department_stats, resolve_output_dir(spark, output_dir)
    )


def quality_checkpoint_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate discharges against the five-rule quality suite; nulls fail only the not-null rules.

    Writes the PASS or FAIL status of each rule and of the whole suite to `rule_report`.
    """
    results = validation.validate(read_discharges(spark, data_dir), QUALITY_SUITE)
    return quality_reports.write_rule_report(
        results, resolve_output_dir(spark, output_dir)
    )


def rule_pass_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records that pass each quality rule; a missing value never counts as a pass.

    Writes the counts to `rule_totals`.
    """
    results = validation.validate(
        read_discharges(spark, data_dir), QUALITY_SUITE, missing_passes=False
    )
    return quality_reports.write_rule_totals(
        results, resolve_output_dir(spark, output_dir)
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that fail any rule, and flag those that cleaning would also drop.

    Writes valid records to `passing` and invalid ones, with their failed rules, to `quarantined`, keeping all columns.
    """
    output_root = resolve_output_dir(spark, output_dir)
    valid_df, invalid_df = validation.split_by_suite(
        read_discharges(spark, data_dir), QUALITY_SUITE
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output_root}/passing"),
        lambda: write_table(
            invalid_df.withColumn("dropped_by_clean", ~is_clean()),
            f"{output_root}/quarantined",
        ),
    )
    return quarantined_df.select(
        "record_id", "facility_id", "broken_rules", "dropped_by_clean"
    )


def configured_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, range and set rules that data stewards maintain in the `expectation_rules` table."""
    rules = read_table(spark, data_dir, "expectation_rules")
    return configured_rules.validate_configured(read_discharges(spark, data_dir), rules)


def quality_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality suite per facility and received date to trace defects to their source."""
    suite = dict(zip(_FAILURE_COLUMNS, QUALITY_SUITE.values(), strict=True))
    received_date = col("received_at").cast("date").alias("received_date")
    return validation.validate_groups(
        read_discharges(spark, data_dir), suite, "facility_id", received_date
    )


def stay_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose admission date, length of stay and discharge date are missing or inconsistent."""
    return cleaning.find_stay_date_problems(read_discharges(spark, data_dir)).select(
        "record_id", "problem", "days_off"
    )


def patient_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient IDs that don't match 'P' plus ten digits, with a normalized ID where it is unambiguous."""
    repairs = cleaning.suggest_patient_id_repairs(read_discharges(spark, data_dir))
    return repairs.select("record_id", "patient_id", "repaired_id")


def clean_discharges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop defective records, then sort by discharge date and patient and add a row index.

    Writes the sorted records to `clean_discharges`.
    """
    clean_df = cleaning.clean(read_discharges(spark, data_dir)).select(
        "record_id", *DISCHARGE_COLUMNS
    )
    indexed_df = with_row_index(clean_df, cleaning.discharge_order()).select(
        "record_id", "row_index", *DISCHARGE_COLUMNS
    )
    return write_table(
        indexed_df, f"{resolve_output_dir(spark, output_dir)}/clean_discharges"
    )


def clean_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the clean table without a full sort."""
    preview_df = cleaning.get_first_records(
        cleaning.clean(read_discharges(spark, data_dir)), rows
    )
    return preview_df.select("row_index", "record_id", *DISCHARGE_COLUMNS)


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records dropped by cleaning per facility, especially High-risk patients who then get no alert."""
    return audit.cleaning_loss(score_by_rules(read_discharges(spark, data_dir)))
