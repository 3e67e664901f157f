"""Feature encoding, training, evaluation and explainability for the readmission model."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from wardlight.frames import ensure_min_parallelism
from wardlight.functions.defects import (
    has_binary_outcome,
    is_missing_outcome,
    is_missing_patient_id,
)
from wardlight.model import assessment, drift, explanation, features
from wardlight.model.training import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    fit,
    fit_with_holdout,
    load_or_fit,
)
from wardlight.operators.alerts import is_high_risk
from wardlight.operators.cleaning import clean
from wardlight.operators.feed_gate import OK, apply_quality_gate, has_status
from wardlight.operators.scoring import with_tiers
from wardlight.schema import LABEL, PROBABILITY
from wardlight.sources.feed_text import distinct_files, explode_lines
from wardlight.sources.tables import read_discharges, read_table
from wardlight.workspace import resolve_output_dir

BACKTEST_START_DATE = datetime.date(2024, 10, 1)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded features: four numeric features and a one-hot indicator per category in the cleaned data."""
    return features.vocabulary(clean(read_discharges(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned discharge as a labelled feature vector in `one_hot_vocabulary` order."""
    encoded_df = features.with_features(clean(read_discharges(spark, data_dir)))
    return encoded_df.select("record_id", "features", col(LABEL).alias("label"))


def model_train_and_score(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train on 80% of the cleaned discharges and predict a probability, class and risk tier for all of them."""
    scorer, split_df = fit_with_holdout(
        clean(read_discharges(spark, data_dir)), boosting
    )
    predicted_class = when(col(PROBABILITY) > assessment.CLASS_CUTOFF, 1).otherwise(0)
    return with_tiers(scorer.score(split_df)).select(
        "record_id",
        col(LABEL).alias("label"),
        "split",
        PROBABILITY,
        predicted_class.alias("predicted"),
        "risk_tier",
    )


def model_holdout_metrics(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Evaluate the model on the 20% holdout set. Recall matters most, as false negatives get no follow-up call."""
    labelled_df = clean(read_discharges(spark, data_dir)).where(has_binary_outcome())
    metrics_df = assessment.compute_holdout_metrics(
        *fit_with_holdout(labelled_df, boosting)
    )
    return metrics_df.select(
        labelled_df.agg(count("*")).scalar().alias("labelled_rows"), "*"
    )


def model_score_unlabelled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Use the saved model to score unlabelled discharges, which cleaning would otherwise drop.

    Loads the model from `model` in the output directory, or trains and saves it there if it does not exist.
    """
    raw_df = read_discharges(spark, data_dir)
    scorer = load_or_fit(
        clean(raw_df), f"{resolve_output_dir(spark, output_dir)}/model", boosting
    )
    unlabelled_df = raw_df.where(is_missing_outcome() & ~is_missing_patient_id())
    return with_tiers(scorer.score(unlabelled_df)).select(
        "record_id", "patient_id", PROBABILITY, "risk_tier"
    )


def model_time_backtest(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = BACKTEST_START_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train on discharges before `test_from` and compute monthly evaluation metrics from that date onward."""
    clean_df = clean(read_discharges(spark, data_dir))
    is_test_period = col("discharge_date") >= test_from
    return assessment.compute_monthly_metrics(
        fit(clean_df.where(~is_test_period), boosting), clean_df.where(is_test_period)
    )


def model_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Rank the seven input features by permutation importance, measured by ROC-AUC on the holdout set."""
    scorer, split_df = fit_with_holdout(
        clean(read_discharges(spark, data_dir)), boosting
    )
    return explanation.permutation_importance(
        scorer, split_df.where(col("split") == "test"), boosting.seed
    )


def model_patient_factors(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Return each High-risk patient's top two risk factors and their contributions to the predicted probability."""
    clean_df = clean(read_discharges(spark, data_dir))
    scorer, _ = fit_with_holdout(clean_df, boosting)
    return explanation.get_top_risk_factors(
        scorer, with_tiers(scorer.score(clean_df)).where(is_high_risk())
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in each hospital's accepted feed files, using the cleaned discharges as the baseline."""
    files_df = apply_quality_gate(
        distinct_files(
            ensure_min_parallelism(read_table(spark, data_dir, "feed_files"))
        )
    )
    current_df = explode_lines(files_df.where(has_status(OK)), "facility_id")
    return drift.compute_input_drift(
        clean(read_discharges(spark, data_dir)), current_df
    )
