"""Target encoding and binning, which map each feature to a small set of ordinal bin codes.

Trees split a numeric feature at only a few thresholds, and split categories best when ordered by target rate. So
categories are target-encoded, and both numeric values and rates are binned. Records with identical codes can then
be aggregated before training, and there are always seven features regardless of cardinality.
"""

import json
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wardlight.frames import create_literal_df
from wardlight.model.features import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from wardlight.operators.ordering import with_running_totals
from wardlight.operators.skew import lookup_join
from wardlight.schema import LABEL
from wardlight.sources.tables import write_table
from wardlight.workspace import checkpoint

CODES_PER_INPUT = 32
CODE_COLUMNS = tuple(f"_{name}_code" for name in INPUTS)

# Pseudo-count that smooths each category's rate toward the overall rate, to avoid overfitting rare categories.
_PRIOR_RECORDS = 5
_FINE_BINS_PER_INPUT = 8 * CODES_PER_INPUT


class _FineBin(NamedTuple):
    start: float
    records: int


@dataclass(frozen=True)
class Encoding:
    """Fitted bin boundaries for each feature, and a lookup table of each category's `rate` by `input` and `value`.

    `stand_ins` holds the imputation values: the median for a missing number, and the overall rate for a missing or
    unseen category. `typical` holds the median of each numeric feature and the mode of each categorical feature.
    """

    category_rates: DataFrame
    bin_starts: dict[str, list[float]]
    stand_ins: dict[str, float]
    typical: dict[str, float | str]

    @classmethod
    def learn(cls, labelled_df: DataFrame) -> "Encoding":
        """Fit the encoding from exact value counts, so the result is independent of partitioning and row order."""
        counts_df = checkpoint(
            labelled_df.select(LABEL, *[col(name).cast("string") for name in INPUTS])
            .unpivot(LABEL, list(INPUTS), "input", "value")
            .groupBy("input", "value")
            .agg(count("*").alias("records"), F.sum(LABEL).alias("readmitted"))
        )
        mode = F.min(when(col("value").isNotNull(), struct(-col("records"), "value")))[
            "value"
        ]
        summary = (
            counts_df.groupBy("input")
            .agg(mode, F.sum("readmitted") / F.sum("records"))
            .collect()
        )
        overall_rate = summary[0][2] if summary else 0.5

        is_categorical = col("input").isin(*CATEGORICAL_INPUTS)
        smoothed_rate = (col("readmitted") + _PRIOR_RECORDS * overall_rate) / (
            col("records") + _PRIOR_RECORDS
        )
        non_null_df = counts_df.dropna().withColumn(
            "number",
            when(is_categorical, smoothed_rate).otherwise(col("value").cast("double")),
        )
        fine_bins = _build_fine_bins(non_null_df)
        medians = {name: _median(fine_bins[name]) for name in NUMERIC_INPUTS}
        return cls(
            category_rates=non_null_df.where(is_categorical).select(
                "input", "value", col("number").alias("rate")
            ),
            bin_starts={
                name: _compute_bin_starts(fine_bins[name], name in CATEGORICAL_INPUTS)
                for name in INPUTS
            },
            stand_ins=dict.fromkeys(INPUTS, overall_rate) | medians,
            typical=dict.fromkeys(INPUTS, "")
            | {name: value or "" for name, value, _ in summary}
            | medians,
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add `CODE_COLUMNS`, which hold each feature's bin code."""
        encoded_df = df.withColumns({f"_{name}": col(name) for name in NUMERIC_INPUTS})
        for name in CATEGORICAL_INPUTS:
            rates_df = (
                self.category_rates.where(col("input") == name)
                .drop("input")
                .toDF(name, f"_{name}")
            )
            encoded_df = lookup_join(encoded_df, rates_df, [name], df.columns, probe=df)
        imputed_columns = {
            f"_{name}": coalesce(f"_{name}", lit(self.stand_ins[name]))
            for name in INPUTS
        }
        binned_df = Bucketizer(
            splitsArray=[
                [-math.inf, *self.bin_starts[name], math.inf] for name in INPUTS
            ],
            inputCols=list(imputed_columns),
            outputCols=list(CODE_COLUMNS),
        ).transform(encoded_df.withColumns(imputed_columns))
        return binned_df.drop(*imputed_columns)

    def save(self, path: str) -> None:
        write_table(self.category_rates, f"{path}/category_rates")
        bins_json = json.dumps([self.bin_starts, self.stand_ins, self.typical])
        write_table(
            create_literal_df(self.category_rates.sparkSession, [{"json": bins_json}]),
            f"{path}/bins",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        bins = json.loads(spark.read.parquet(f"{path}/bins").first().json)
        return cls(spark.read.parquet(f"{path}/category_rates"), *bins)


def _build_fine_bins(counts_df: DataFrame) -> dict[str, list[_FineBin]]:
    """Bin each feature's `number` at quantiles of both its records and its distinct values, with exact counts."""

    def crosses_quantile(count_col: str) -> Column:
        scaled_rank = col(f"running_{count_col}") * _FINE_BINS_PER_INPUT
        return (
            scaled_rank % col(f"total_{count_col}")
            < col(count_col) * _FINE_BINS_PER_INPUT
        )

    values_df = counts_df.groupBy("input", "number").agg(
        F.sum("records").alias("records"), lit(1).alias("values")
    )
    is_bin_start = (
        crosses_quantile("records")
        | crosses_quantile("values")
        | (col("running_values") == col("values"))
    )
    starts_df = with_running_totals(
        checkpoint(values_df), ["input"], "number", ["records", "values"], is_bin_start
    )
    records_at_or_above = col("total_records") - col("running_records") + col("records")

    bins = {name: [] for name in INPUTS}
    records_in_higher_bins = dict.fromkeys(INPUTS, 0)
    for name, start, num_records in sorted(
        starts_df.select("input", "number", records_at_or_above).collect(), reverse=True
    ):
        bins[name].insert(
            0, _FineBin(start, num_records - records_in_higher_bins[name])
        )
        records_in_higher_bins[name] = num_records
    return bins


def _compute_bin_starts(bins: list[_FineBin], is_categorical: bool) -> list[float]:
    """Merge adjacent bins until at most `CODES_PER_INPUT` remain, and return the boundaries between them.

    Each step merges the pair with the fewest records or, for a categorical feature, the pair with the smallest
    count-weighted squared difference in rate.
    """

    def merge_cost(idx: int) -> float:
        low, high = bins[idx : idx + 2]
        merged_count = low.records + high.records
        return (
            low.records * high.records / merged_count * (high.start - low.start) ** 2
            if is_categorical
            else merged_count
        )

    bins = list(bins)
    while len(bins) > CODES_PER_INPUT:
        idx = min(range(len(bins) - 1), key=merge_cost)
        bins[idx : idx + 2] = [
            _FineBin(bins[idx].start, bins[idx].records + bins[idx + 1].records)
        ]
    return [fine_bin.start for fine_bin in bins[1:]] or [0.0]


def _median(bins: list[_FineBin]) -> float:
    remaining = sum(fine_bin.records for fine_bin in bins) / 2
    for fine_bin in bins:
        remaining -= fine_bin.records
        if remaining <= 0:
            return fine_bin.start
    return 0.0
