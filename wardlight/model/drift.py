"""Feature drift between a model's incoming data and its training baseline."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    when,
)

from wardlight.functions.numbers import parse_decimal
from wardlight.model.features import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from wardlight.operators.ordering import with_running_totals
from wardlight.operators.profiling import ValueCounts
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001

_MISSING_BIN = ""


def compute_input_drift(baseline_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of the feed against the baseline, per hospital and feature.

    Feed values are strings. Numeric features are binned at the baseline's deciles and categorical features by exact
    value; missing or unparseable values share a separate bin. `unseen` counts rows in bins absent from the baseline.
    Each DataFrame is scanned once and aggregated to counts.
    """
    value_counts_df = (
        ValueCounts.of(baseline_df, {name: col(name).cast("string") for name in INPUTS})
        .stored()
        .table
    )
    value_counts_df = value_counts_df.withColumnRenamed("column_name", "feature_name")
    deciles = _compute_deciles(value_counts_df)
    baseline_count = (
        value_counts_df.where(col("feature_name") == INPUTS[0])
        .agg(F.sum("records"))
        .first()[0]
    )
    feature_bin = coalesce(
        *[
            when(col("feature_name") == name, _assign_bin(name, col("value"), deciles))
            for name in INPUTS
        ]
    )
    expected_df = checkpoint(
        value_counts_df.groupBy("feature_name", feature_bin.alias("bin")).agg(
            (F.sum("records") / (baseline_count or 1)).alias("expected")
        )
    )
    observed_df = checkpoint(
        feed_df.withColumns(
            {name: _assign_bin(name, col(name), deciles) for name in INPUTS}
        )
        .unpivot("facility_id", list(INPUTS), "feature_name", "bin")
        .groupBy("facility_id", "feature_name", "bin")
        .count()
    )

    # Start from the PSI with all bins empty and adjust for each observed bin, so empty bins don't need a row.
    empty_bin_psi = _psi_term(lit(0.0), col("expected"))
    empty_psi_df = broadcast(
        expected_df.groupBy("feature_name").agg(F.sum(empty_bin_psi).alias("all_empty"))
    )
    group_keys = ["facility_id", "feature_name"]
    totals_df = observed_df.groupBy(*group_keys).agg(F.sum("count").alias("records"))
    bins_df = lookup_join(observed_df, totals_df, group_keys, ["bin"])
    psi = F.max("all_empty") + F.sum(
        _psi_term(col("count") / col("records"), col("expected")) - empty_bin_psi
    )
    return (
        lookup_join(
            bins_df,
            expected_df,
            ["feature_name", "bin"],
            ["facility_id"],
            probe=observed_df,
        )
        .join(empty_psi_df, "feature_name", "left")
        .groupBy(*group_keys, "records")
        .agg(
            F.sum(when(col("expected").isNull(), col("count")).otherwise(0)).alias(
                "unseen"
            ),
            F.abs(psi).alias("stability_index"),
        )
    )


def _compute_deciles(value_counts_df: DataFrame) -> dict[str, list[float]]:
    """Return the nine nearest-rank deciles of each numeric feature that has a non-null value."""
    numeric_df = value_counts_df.where(
        col("feature_name").isin(*NUMERIC_INPUTS)
    ).dropna()
    numeric_df = numeric_df.withColumn("value", col("value").try_cast("double"))
    scaled_rank = 10 * col("running_records")
    total = col("total_records")
    decile_conditions = [
        (scaled_rank >= decile * total)
        & (scaled_rank - 10 * col("records") < decile * total)
        for decile in range(1, 10)
    ]
    ranked_df = with_running_totals(
        numeric_df,
        ["feature_name"],
        "value",
        ["records"],
        reduce(operator.or_, decile_conditions),
    )
    deciles = array(
        *[F.min(when(condition, col("value"))) for condition in decile_conditions]
    )
    return dict(ranked_df.groupBy("feature_name").agg(deciles).collect())


def _assign_bin(name: str, value: Column, deciles: dict[str, list[float]]) -> Column:
    if name not in CATEGORICAL_INPUTS:
        number = parse_decimal(value)
        bin_idx = sum(
            ((number > edge).cast("int") for edge in deciles.get(name, ())),
            when(number.isNotNull(), 0),
        )
        value = bin_idx.cast("string")
    return coalesce(value, lit(_MISSING_BIN))


def _psi_term(observed: Column, expected: Column) -> Column:
    observed, expected = (
        greatest(share, lit(MIN_BIN_SHARE)) for share in (observed, expected)
    )
    return (observed - expected) * log(observed / expected)
