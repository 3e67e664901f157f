"""Binary classification metrics for readmission risk scores.

Every function ignores records whose outcome isn't 0 or 1. Curves are computed from the counts per distinct
score, which avoids ranking individual records.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wardlight.functions.defects import has_binary_outcome
from wardlight.functions.numbers import nan_to_null, ratio_or_zero
from wardlight.operators.ordering import (
    with_group_positions,
    with_running_totals,
    with_window_totals,
)
from wardlight.schema import LABEL, PROBABILITY
from wardlight.workspace import checkpoint_as_table

OUTCOMES = ("positives", "negatives")
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def count_outcomes(
    scored: DataFrame, group_by: Sequence[str] = (), score_column: str = PROBABILITY
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`, including null scores."""
    return (
        scored.where(has_binary_outcome())
        .groupBy(*group_by, nan_to_null(col(score_column)).alias("score"))
        .agg(
            count_if(col(LABEL) == 1).alias("positives"),
            count_if(col(LABEL) == 0).alias("negatives"),
        )
    )


def confusion_counts(prediction: Column) -> list[Column]:
    """Build `tp`, `fp`, `fn` and `tn` aggregates over `count_outcomes`. A null `prediction` counts as negative."""
    prediction = coalesce(prediction, lit(False))
    cells = [
        (condition, outcome)
        for condition in (prediction, ~prediction)
        for outcome in OUTCOMES
    ]
    return [
        coalesce(F.sum(when(condition, col(outcome))), lit(0)).alias(name)
        for name, (condition, outcome) in zip(CONFUSION_COUNTS, cells, strict=True)
    ]


def with_classification_metrics(confusion_matrix: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. A metric is 0 when its denominator is 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return confusion_matrix.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def metrics_at_cutoffs(outcomes: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Compute confusion counts and metrics at each cutoff, predicting positive when `score >= cutoff`."""
    matrices = [
        struct(lit(cutoff).alias("cutoff"), *confusion_counts(col("score") >= cutoff))
        for cutoff in cutoffs
    ]
    return with_classification_metrics(
        outcomes.agg(array(*matrices).alias("matrices")).select(inline("matrices"))
    )


def roc_auc(
    outcomes: DataFrame,
    group_by: Sequence[str],
    *extra_aggs: Column,
    few_scores: bool = False
) -> DataFrame:
    """Compute the exact ROC AUC per group: the fraction of positive-negative pairs ranked correctly.

    Ties count as half, and the AUC is null if either class is absent. `extra_aggs` are additional aggregates
    over the group's outcome counts. Set `few_scores` when scores are rounded probabilities, which have
    bounded cardinality per group.
    """
    if few_scores:
        ranked = with_window_totals(
            _drop_null_scores(outcomes), group_by, ["score"], ["negatives"]
        )
    else:
        ranked = with_running_totals(
            checkpoint_as_table(_drop_null_scores(outcomes)),
            group_by,
            "score",
            ["negatives"],
        )
    negatives_below = col("running_negatives") - col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in OUTCOMES],
        try_divide(F.sum(col("positives") * negatives_below), pair_count).alias(
            "roc_auc"
        ),
        *extra_aggs,
    )


def cutoff_curves(outcomes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall points at each `cutoff`. Assumes rounded, low-cardinality scores."""
    running_totals = with_window_totals(
        _drop_null_scores(outcomes), group_by, [desc("score")], OUTCOMES
    )
    tp = col("running_positives")
    fp = col("running_negatives")
    return running_totals.select(
        *group_by,
        col("score").alias("cutoff"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("total_positives") - tp).alias("fn"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, col("total_positives")).alias("recall"),
        ratio_or_zero(fp, col("total_negatives")).alias("false_positive_rate"),
    )


def cutoffs_for_recall(
    outcomes: DataFrame, group_by: Sequence[str], target_recall: Fraction
) -> DataFrame:
    """Find each group's highest cutoff that meets `target_recall`, with its flagged and true positive counts.

    Groups without readmissions are omitted.
    """
    tp = col("tp")
    meets_target = (tp > 0) & (
        tp * target_recall.denominator >= (tp + col("fn")) * target_recall.numerator
    )
    operating_point = struct(
        "cutoff", (tp + col("fp")).alias("flagged"), tp.alias("caught"), "recall"
    )
    return (
        cutoff_curves(outcomes, group_by)
        .where(meets_target)
        .groupBy(*group_by)
        .agg(F.max(operating_point).alias("point"))
        .select(*group_by, "point.*")
    )


def decile_gains(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Split each group into deciles by descending score and compute the cumulative recall at each decile."""
    labelled = scored.where(has_binary_outcome()).select(
        *group_by, PROBABILITY, "record_id", LABEL
    )
    ranked = with_group_positions(
        labelled, group_by, [desc_nulls_last(PROBABILITY), "record_id"]
    )
    deciles = ranked.groupBy(
        *group_by, expr("int(10 * position div group_size) + 1").alias("decile")
    ).agg(count("*").alias("records"), F.sum(LABEL).alias("readmitted"))
    window = Window.partitionBy(*group_by)
    cumulative_recall = ratio_or_zero(
        F.sum("readmitted").over(window.orderBy("decile")),
        F.sum("readmitted").over(window),
    )
    return deciles.withColumn("cumulative_recall", cumulative_recall)


def _drop_null_scores(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(col("score").isNotNull())
