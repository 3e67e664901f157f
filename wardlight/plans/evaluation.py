"""Evaluate the rule score as a predictor of readmission, and refit manually configured values from the data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.frames import fill_missing_keys
from wardlight.functions.risk import HIGH_RISK_THRESHOLD, MEDIUM_RISK_THRESHOLD
from wardlight.model.assessment import CLASS_CUTOFF
from wardlight.operators import evaluation, tuning
from wardlight.operators.cleaning import clean
from wardlight.plans.scores import read_scored_discharges
from wardlight.schema import LABEL, NUMERIC_COLUMNS
from wardlight.sources.tables import read_discharges

_FACILITY_KEY = ["facility_id"]


def rule_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule score at the Medium-risk, classification and High-risk cutoffs."""
    outcomes = evaluation.count_outcomes(read_scored_discharges(spark, data_dir))
    return evaluation.metrics_at_cutoffs(
        outcomes, [MEDIUM_RISK_THRESHOLD, CLASS_CUTOFF, HIGH_RISK_THRESHOLD]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves of the rule score over every possible cutoff."""
    return evaluation.cutoff_curves(
        evaluation.count_outcomes(read_scored_discharges(spark, data_dir))
    ).drop("fn")


def rule_score_auc_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of the rule score for each hospital."""
    outcomes = evaluation.count_outcomes(
        read_scored_discharges(spark, data_dir), _FACILITY_KEY
    )
    return evaluation.roc_auc(outcomes, _FACILITY_KEY, few_scores=True)


def recall_target_cutoffs(
    spark: SparkSession, data_dir: str, recall: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find each hospital's highest cutoff that meets the target `recall`, and the number of records it flags."""
    outcomes = evaluation.count_outcomes(
        read_scored_discharges(spark, data_dir), _FACILITY_KEY
    )
    return evaluation.cutoffs_for_recall(outcomes, _FACILITY_KEY, recall)


def facility_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's cumulative gains: the share of readmissions captured by decile, highest risk first."""
    return evaluation.decile_gains(
        read_scored_discharges(spark, data_dir), _FACILITY_KEY
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each numeric column as a univariate predictor of readmission."""
    feature_cols = [name for name in NUMERIC_COLUMNS if name != LABEL]
    unpivoted = (
        clean(read_discharges(spark, data_dir))
        .select(LABEL, *[col(name).cast("double") for name in feature_cols])
        .unpivot(LABEL, feature_cols, "column_name", "value")
    )
    auc_df = evaluation.roc_auc(
        evaluation.count_outcomes(unpivoted, ["column_name"], "value"), ["column_name"]
    )
    return fill_missing_keys(
        auc_df, [{"column_name": name} for name in feature_cols], evaluation.OUTCOMES
    )


def rule_weights_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the terms of the rule score from observed outcomes, as odds ratios."""
    return tuning.refit_weights(clean(read_discharges(spark, data_dir)))


def score_monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each department's rule scores to readmission rates using isotonic regression."""
    return tuning.calibrate_scores(
        read_scored_discharges(spark, data_dir), "department"
    )


def bill_bounds_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a realistic bill range for each department, to tune the fixed billing rule."""
    return tuning.refit_bill_bounds(read_discharges(spark, data_dir))
