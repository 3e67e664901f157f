"""Data quality reports for raw discharges, each written as a CSV directory and an HTML page."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from wardlight.operators import audit, validation
from wardlight.presets import QUALITY_SUITE
from wardlight.sources.reports import write_report
from wardlight.workspace import checkpoint


def write_audit_summary(by_department: DataFrame, folder: str) -> DataFrame:
    """Write and return the `audit_summary` report."""
    summary = checkpoint(audit.audit_summary(by_department))
    write_report(summary, f"{folder}/audit_summary", "Discharge data audit")
    return summary


def write_rule_report(results: DataFrame, folder: str) -> DataFrame:
    """Write the PASS/FAIL status of each rule and the overall suite to `rule_report`, and return the results."""
    report = checkpoint(results.drop("total"))
    rule_statuses = report.select(
        "rule",
        validation.pass_or_fail(col("success")).alias("result"),
        "passed",
        "failed",
        validation.pass_or_fail(col("suite_success")).alias("suite_result"),
    )
    write_report(rule_statuses, f"{folder}/rule_report", "Discharge quality checkpoint")
    return report


def write_rule_totals(results: DataFrame, folder: str) -> DataFrame:
    """Write and return the `rule_totals` report."""
    totals = checkpoint(results.select("rule", "passed", "total"))
    write_report(totals, f"{folder}/rule_totals", "Discharge quality totals")
    return totals


def audit_and_check(raw: DataFrame, folder: str) -> None:
    """Write `audit_summary` and `rule_report` from a single scan of the input."""
    by_department = checkpoint(
        audit.audit_departments(raw, validation.failure_counts(raw, QUALITY_SUITE))
    )
    write_audit_summary(by_department, folder)
    write_rule_report(validation.rule_report(by_department, QUALITY_SUITE), folder)


def count_and_total(raw: DataFrame, folder: str) -> Row:
    """Write `defect_counts` and `rule_totals` from a single scan of the input, and return the counts."""
    counts = checkpoint(
        audit.count_defects(
            raw, validation.failure_counts(raw, QUALITY_SUITE, missing_passes=False)
        )
    )
    write_report(
        counts.drop("failures"), f"{folder}/defect_counts", "Discharge defect counts"
    )
    write_rule_totals(validation.rule_report(counts, QUALITY_SUITE), folder)
    return counts.first()
