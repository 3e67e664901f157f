"""Readmission rates, and validation of outcomes and prior admissions against patient history."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import audit, history
from wardlight.plans.scores import read_scored_discharges
from wardlight.sources.tables import read_discharges, read_table


def department_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by 30-day readmission rate, without normalizing department names."""
    return audit.rank_departments(read_discharges(spark, data_dir))


def top_department_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the highest readmission rate for each hospital."""
    return audit.top_departments(
        read_discharges(spark, data_dir), read_table(spark, data_dir, "facilities")
    )


def monthly_readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital network's monthly readmission rate alongside the previous month's rate."""
    return audit.monthly_trend(
        read_discharges(spark, data_dir), read_table(spark, data_dir, "facilities")
    )


def missing_outcome_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing 30-day outcomes from each patient's subsequent admissions at any hospital."""
    return history.infer_missing_outcomes(read_discharges(spark, data_dir))


def prior_admissions_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reported prior admission count, which determines alert priority, against recorded stays."""
    return history.check_prior_admissions(read_discharges(spark, data_dir))


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's stays across hospitals into episodes with gaps of at most 30 days, and compute their cost."""
    return history.build_episodes(read_discharges(spark, data_dir))


def risk_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed readmissions with the number expected from its patients' rule-based scores."""
    return audit.risk_adjusted_rates(read_scored_discharges(spark, data_dir))
