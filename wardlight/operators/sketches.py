"""Approximate aggregations using fixed-size sketches. Each scans its input once and shuffles only the sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from wardlight.frames import fill_missing_keys
from wardlight.functions.defects import sentinel_bill
from wardlight.functions.numbers import finite_or_null, nan_to_null
from wardlight.operators.audit import discharge_month, network_or_unknown
from wardlight.operators.skew import lookup_join

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_SKETCH_SIZE = 6_000
# Pre-merge sketches into this many groups, so that no single task has to merge one sketch per input split.
_MERGE_GROUPS = 64


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact value count and approximate distinct count of each column, ignoring null and NaN."""

    def build_column_sketch(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        value = nan_to_null(col(name)) if is_float else col(name)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("values"),
            _distinct_sketch(value).alias("sketch"),
        )

    report = (
        df.groupBy(_merge_group())
        .agg(array(*map(build_column_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            _distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )
    return fill_missing_keys(
        report,
        [{"column_name": name} for name in columns],
        ["value_count", "distinct_estimate"],
    )


def estimate_bill_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate bill percentiles per hospital, ignoring null, non-finite and sentinel bills.

    Each estimate is an observed bill with a rank error below 0.05% at 99% confidence.
    """
    bill = finite_or_null(col("total_bill_usd"))
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit([pct / 100 for pct in percentiles])
    )
    return (
        records.where(bill.isNotNull() & ~sentinel_bill())
        .groupBy("facility_id", _merge_group())
        .agg(
            count("*").alias("bills"),
            kll_sketch_agg_double(bill, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("facility_id")
        .agg(F.sum("bills").alias("bills"), estimates.alias("estimates"))
        .select(
            "facility_id",
            "bills",
            posexplode("estimates").alias("index", "bill_estimate"),
        )
        .select(
            "facility_id",
            lit(list(percentiles))[col("index")].alias("pct"),
            "bills",
            "bill_estimate",
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return the frequent values of each string column, with their approximate counts.

    The result includes every value found in at least a `min_support` fraction of the rows, and none found in
    less than half of that. The sketch tracks enough items to keep the frequency error below a quarter of
    `min_support`, and the threshold is set midway between the two limits.
    """
    max_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", _merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        merged_sketches.select(
            "column_name",
            "rows",
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(
            col("item").isNotNull() & (col("count") >= 0.75 * min_support * col("rows"))
        )
        .select(
            "column_name",
            col("item").alias("field_value"),
            col("count").alias("estimated_records"),
        )
    )


def estimate_patient_counts(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Estimate distinct patients per network and month, with network subtotals and a grand total.

    Totals are unions of the monthly sketches, so a returning patient counts once and records are scanned once.
    """
    valid_records = records.where(
        col("patient_id").isNotNull() & col("discharge_date").isNotNull()
    )
    return (
        lookup_join(
            valid_records,
            facilities.select("facility_id", "network"),
            ["facility_id"],
            ["record_id"],
        )
        .groupBy(network_or_unknown(), discharge_month(), _merge_group())
        .agg(
            count("*").alias("records"),
            _distinct_sketch(col("patient_id")).alias("sketch"),
        )
        .rollup("network", "month_start")
        .agg(
            F.sum("records").alias("records"),
            _distinct_estimate("sketch").alias("patient_estimate"),
        )
    )


def _distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch doesn't support doubles or dates and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_BITS)


def _distinct_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
