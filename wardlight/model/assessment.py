"""Evaluate a fitted model on unseen records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardlight.frames import fill_missing_keys
from wardlight.functions.risk import HIGH_RISK_THRESHOLD
from wardlight.model.training import ReadmissionModel
from wardlight.operators.audit import discharge_month
from wardlight.operators.evaluation import (
    CONFUSION_COUNTS,
    confusion_counts,
    count_outcomes,
    roc_auc,
    with_classification_metrics,
)

# A readmission is predicted above this probability.
CLASS_CUTOFF = 0.5

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def compute_holdout_metrics(model: ReadmissionModel, split_df: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts and `METRICS` for the records whose `split` is 'test'."""
    outcomes = count_outcomes(
        model.score(split_df.where(col("split") == "test"), decimals=None), ["split"]
    )
    metrics_df = roc_auc(
        outcomes, ["split"], *confusion_counts(col("score") > CLASS_CUTOFF)
    )
    filled_df = fill_missing_keys(metrics_df, [{"split": "test"}], CONFUSION_COUNTS)
    return with_classification_metrics(filled_df).select(*CONFUSION_COUNTS, *METRICS)


def compute_monthly_metrics(model: ReadmissionModel, records: DataFrame) -> DataFrame:
    """Compute predicted and actual readmissions and ROC-AUC per discharge month to monitor drift."""
    scored = model.score(records.select("*", discharge_month()), decimals=None)
    n_records = col("positives") + col("negatives")
    return roc_auc(
        count_outcomes(scored, ["month_start"]),
        ["month_start"],
        F.sum(n_records).alias("records"),
        F.sum(when(col("score") >= HIGH_RISK_THRESHOLD, n_records).otherwise(0)).alias(
            "high_count"
        ),
        (F.sum(col("score") * n_records) / F.sum(n_records)).alias("mean_probability"),
    ).select(
        "month_start",
        "records",
        col("positives").alias("readmitted"),
        "high_count",
        "mean_probability",
        "roc_auc",
    )
