"""Refit manually configured weights, probabilities and bounds from the data."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, sqrt, when

from wardlight.frames import create_literal_df
from wardlight.functions.defects import has_binary_outcome
from wardlight.functions.numbers import finite_or_null
from wardlight.functions.risk import ScoreCard
from wardlight.operators.evaluation import count_outcomes
from wardlight.operators.skew import lookup_join
from wardlight.presets import DEFAULT_SCORE
from wardlight.schema import LABEL
from wardlight.workspace import checkpoint, checkpoint_as_table

logger = logging.getLogger(__name__)

_MAX_NEWTON_STEPS = 30
# Bills within floating-point error of a bound count as inliers.
_BOUND_TOLERANCE = 1e-12


def refit_weights(
    records: DataFrame, scorecard: ScoreCard = DEFAULT_SCORE
) -> DataFrame:
    """Fit an unregularised logistic regression and return the odds ratio of each scorecard step and department.

    The first department is the reference category. All features are binary, so one aggregation reduces any number
    of records to outcome counts for a few covariate patterns (160 for the default scorecard), which fully
    determine the likelihood. `odds_ratio` is null if the likelihood has no unique finite maximum. Reaching the
    iteration limit without converging also logs a warning.
    """
    _, *departments = scorecard.departments
    indicators = {"intercept": lit(True)}
    indicators |= {condition.column: condition.met() for condition in scorecard.steps}
    indicators |= {name: col("department") == name for name in departments}
    pattern_counts = (
        records.where(
            has_binary_outcome() & col("department").isin(*scorecard.departments)
        )
        .groupBy(
            *[
                when(indicator, 1).otherwise(0).alias(name)
                for name, indicator in indicators.items()
            ]
        )
        .agg(F.count("*"), F.sum(LABEL))
    )
    pattern_matrix = np.array(sorted(pattern_counts.collect()), dtype=float).reshape(
        -1, len(indicators) + 2
    )
    design_matrix = pattern_matrix[:, :-2]
    counts = pattern_matrix[:, -2]
    positives = pattern_matrix[:, -1]
    odds_ratios = _fit_odds_ratios(design_matrix, counts, positives) or [None] * len(
        indicators
    )
    return create_literal_df(
        records.sparkSession,
        [
            {
                "term": term,
                "records": lit(int(count)).cast("long"),
                "odds_ratio": lit(odds_ratio).cast("double"),
            }
            for term, count, odds_ratio in zip(
                indicators, counts @ design_matrix, odds_ratios, strict=True
            )
        ],
    )


def calibrate_scores(scored: DataFrame, group_col: str) -> DataFrame:
    """Return the observed readmission rate and its isotonic regression fit for each group and rounded score.

    The pandas UDF receives only a group's counts per distinct score, which stay small because scores are rounded.
    """
    rates = (
        count_outcomes(scored, [group_col])
        .where(col("score").isNotNull())
        .select(
            group_col,
            "score",
            (col("positives") + col("negatives")).alias("records"),
            "positives",
        )
        .withColumn("observed_rate", col("positives") / col("records"))
    )

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score")
        pools = []
        for positives, count in zip(pdf["positives"], pdf["records"], strict=True):
            width = 1
            while pools and pools[-1][0] / pools[-1][1] > positives / count:
                prev_positives, prev_count, prev_width = pools.pop()
                positives, count, width = (
                    positives + prev_positives,
                    count + prev_count,
                    width + prev_width,
                )
            pools.append((positives, count, width))
        return pdf.assign(
            calibrated_rate=[
                positives / count
                for positives, count, width in pools
                for _ in range(width)
            ]
        )

    schema = rates.withColumn("calibrated_rate", col("observed_rate")).schema
    return (
        rates.groupBy(group_col)
        .applyInPandas(pool_adjacent_violators, schema)
        .drop("positives")
    )


def refit_bill_bounds(records: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute bill bounds per department by iteratively sigma clipping log bills until no outliers remain.

    The inliers always form an interval, so each iteration needs only that interval per department, and reads
    the counts per distinct bill instead of the records. Converged departments are skipped in later iterations.
    """
    bill = finite_or_null(col("total_bill_usd"))
    bill_counts = checkpoint_as_table(
        records.where(col("department").isNotNull() & (bill > 0))
        .groupBy("department", log(bill).alias("log_bill"))
        .count()
    )
    pending_intervals = checkpoint(
        bill_counts.groupBy("department").agg(
            F.sum("count").alias("bills"),
            (F.sum(col("log_bill") * col("count")) / F.sum("count")).alias("mean"),
            F.min("log_bill").alias("low"),
            F.max("log_bill").alias("high"),
        )
    )
    log_lower_bound = col("mean") - num_stddevs * col("deviation")
    log_upper_bound = col("mean") + num_stddevs * col("deviation")
    clipped_bounds = {
        "low": greatest("low", log_lower_bound - _BOUND_TOLERANCE),
        "high": least("high", log_upper_bound + _BOUND_TOLERANCE),
    }
    has_outliers = (col("low") < clipped_bounds["low"]) | (
        col("high") > clipped_bounds["high"]
    )

    converged, iteration = None, 0
    while True:
        inlier_stats = checkpoint(
            _compute_inlier_bill_stats(bill_counts, pending_intervals)
        )
        newly_converged = inlier_stats.where(~has_outliers).select(
            "department",
            "bills",
            "kept",
            lit(iteration).alias("rounds"),
            exp(log_lower_bound).alias("lower_bound"),
            exp(log_upper_bound).alias("upper_bound"),
        )
        converged = (
            newly_converged if converged is None else converged.union(newly_converged)
        )
        pending_intervals = (
            inlier_stats.where(has_outliers)
            .withColumns(clipped_bounds)
            .select(*pending_intervals.columns)
        )
        if pending_intervals.isEmpty():
            return converged
        iteration += 1


def _compute_inlier_bill_stats(
    bill_counts: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the count, mean, standard deviation and range of the log bills within each department's interval.

    Moments are computed around the previous mean to avoid catastrophic cancellation in the variance.
    """
    offset = col("log_bill") - col("mean")
    shift = F.sum(offset * col("count")) / F.sum("count")
    variance = greatest(
        F.sum(offset * offset * col("count")) / F.sum("count") - shift * shift, lit(0.0)
    )
    low, high = F.min("log_bill"), F.max("log_bill")
    return (
        lookup_join(bill_counts, intervals, ["department"], ["log_bill"], "inner")
        .where(col("log_bill").between(col("low"), col("high")))
        .groupBy("department", "bills")
        .agg(
            F.sum("count").alias("kept"),
            when(low == high, low).otherwise(F.max("mean") + shift).alias("mean"),
            when(low == high, 0.0).otherwise(sqrt(variance)).alias("deviation"),
            low.alias("low"),
            high.alias("high"),
        )
    )


def _fit_odds_ratios(
    design_matrix: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> list[float] | None:
    """Fit a logistic regression with Newton's method and return the odds ratios, or None if the fit fails.

    Coefficients start at zero. MLlib's solver starts from the observed rates and diverges on heavily weighted patterns.
    """
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = (
            design_matrix.T
            * (counts * probabilities * (1 - probabilities))
            @ design_matrix
        )
        if np.linalg.matrix_rank(hessian) < len(coefficients):
            return None
        step = np.linalg.solve(
            hessian, design_matrix.T @ (positives - counts * probabilities)
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            return np.exp(coefficients).tolist()
    logger.warning(
        "The weights were still moving by %.2g after %d Newton steps; some term probably separates the outcomes.",
        np.abs(step).max(),
        _MAX_NEWTON_STEPS,
    )
    return None
