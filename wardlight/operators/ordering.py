"""Row numbers and running totals over ordered data that is too large for one task.

A window sends all rows of a group to one task. These operators range-partition the rows into consecutive slices
instead, and offset each slice by the totals of the preceding slices.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint, get_shuffle_partitions

SortOrder = Sequence[Column | str]

ONE_TASK_ROWS = 250_000
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 200


def with_row_index(
    df: DataFrame, order_by: SortOrder, name: str = "row_index"
) -> DataFrame:
    """Sort the rows and add a consecutive zero-based index. `order_by` must have no ties."""
    sliced = _range_partition_and_sort(df, order_by)
    # Collects only one count per shuffle partition.
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    # Encode the array as JSON so it stays a single literal regardless of the number of slices.
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_slice")]
    return sliced.select(*df.columns, (offset + col("_place")).alias(name))


def with_group_positions(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's zero-based `position` in its group and the `group_size`. Group keys must not be null."""
    keys = ["_slice", *group_by]
    sliced = _range_partition_and_sort(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = (
        sliced.groupBy(*keys)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .withColumns(
            {
                "_shift": preceding_rows - col("_first"),
                "group_size": F.sum("_rows").over(group_window),
            }
        )
    )
    return lookup_join(sliced, checkpoint(offsets), keys, ["_place"], "inner").select(
        *df.columns, (col("_place") + col("_shift")).alias("position"), "group_size"
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    amounts: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Add an inclusive `running_<amount>`, by ascending `value_column`, and a `total_<amount>` for each amount.

    `df` must hold materialized counts per group and distinct numeric value, without nulls. Inputs larger than
    `ONE_TASK_ROWS` are bucketed by quantile, so slices are evenly sized for any distribution.
    `predicate` filters on the new columns, and must hold for a slice's sums whenever it holds for any row in that
    slice. Only matching rows are returned, and non-matching slices are pruned before the shuffle.
    """
    predicate = lit(True) if predicate is None else predicate
    row_count = df.count()
    if row_count <= ONE_TASK_ROWS:
        return with_window_totals(df, group_by, [value_column], amounts).where(
            predicate
        )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    sample = df.where(F.abs(value_column) < math.inf).sample(
        min(num_slices * _SAMPLES_PER_SLICE / row_count, 1.0), seed=0
    )
    boundaries = sample.approxQuantile(
        value_column, [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    sliced = Bucketizer(
        splits=splits, inputCol=value_column, outputCol="_slice"
    ).transform(df)

    keys = ["_slice", *group_by]
    slice_totals = sliced.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    matching_slices = with_window_totals(
        slice_totals, group_by, ["_slice"], amounts
    ).where(predicate)
    offsets = matching_slices.select(
        *keys,
        *[f"total_{name}" for name in amounts],
        *[
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in amounts
        ],
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"_before_{name}") + F.sum(name).over(slice_window)
        for name in amounts
    }
    return (
        lookup_join(sliced, checkpoint(offsets), keys, [value_column], "inner")
        .withColumns(running_totals)
        .select(*df.columns, *[f"total_{name}" for name in amounts], *running_totals)
        .where(predicate)
    )


def with_window_totals(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add the same columns as `with_running_totals` using a plain window, for groups of bounded size."""
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {f"total_{name}": F.sum(name).over(group_window) for name in amounts}
    return df.withColumns(
        totals
        | {f"running_{name}": F.sum(name).over(running_window) for name in amounts}
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their one-based rank in `place`.

    Each input partition is reduced to its own top rows first, so no task receives all of a large group. Spark's
    window group limit optimization does this for a small `n`; a larger one needs an explicit per-partition window.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_slice", spark_partition_id()), "_slice", *group_by
        ).drop("_slice")
    return take_top_n(df, *group_by)


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id `_slice` and the index within it, `_place`.

    The result is checkpointed because range boundaries are sampled and would change on recomputation.
    """
    # The lower 33 bits of a monotonically increasing id are the row's index within its partition.
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": local_index})
    )
