"""DataFrame helpers shared across the package."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    shiftright,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType


def explode_rows(rows: Sequence[Mapping[str, Any]]) -> Column:
    """Build a generator expression that emits one row per mapping. Values may be columns or literals."""
    return inline(
        array(
            *[
                struct(*[lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM, without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(explode_rows(rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame across all cores if it has too few input splits; large inputs are unchanged.

    Split sizes assume cheap rows, so a few megabytes of text that is expensive to parse would run as one task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() * 2 <= parallelism
        else rows
    )


def build_date_partition_filter(rows: DataFrame, date_column: str) -> Column:
    """Build a partition-pruning predicate for another table that matches the dates in `rows` and null dates.

    Only distinct epoch days are collected to the driver, so their count is bounded by the date range.
    """
    epoch_day = unix_date(date_column)
    return (
        epoch_day.isin([row[0] for row in rows.select(epoch_day).distinct().collect()])
        | epoch_day.isNull()
    )


def build_id_range_filter(
    rows: DataFrame, id_column: str, max_ranges: int = 32
) -> Column:
    """Build a range predicate covering all ids in `rows`, to enable data skipping on a table sorted by id.

    Ids are grouped into up to about 4,096 equal-width buckets, and the widest gaps between buckets are excluded,
    leaving at most `max_ranges` ranges.
    """
    ids = col(id_column)
    min_id, max_id = rows.agg(F.min(ids), F.max(ids)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(ids, max((max_id - min_id).bit_length() - 12, 0))
    bucket_ranges = sorted(
        row[1:] for row in rows.groupBy(bucket).agg(F.min(ids), F.max(ids)).collect()
    )
    gaps = sorted(
        ((prev[1], curr[0]) for prev, curr in pairwise(bucket_ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        min_id,
        *sorted(bound for gap in gaps[: max_ranges - 1] for bound in gap),
        max_id,
    ]
    return reduce(operator.or_, map(ids.between, bounds[::2], bounds[1::2]))


def cluster_by_id(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Range-partition and sort by id so that each output file and row group covers a single id range."""
    return rows.repartitionByRange(*id_columns).sortWithinPartitions(*id_columns)


def with_non_inlined_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting Catalyst inline them into downstream filters and lambdas.

    Catalyst inlines a projected expression into every pushed-down filter and into lambda bodies, which
    recomputes it and can make the generated code too large for the JVM to compile. Generators act as an
    optimization barrier, so the values are passed through a single-row generator.
    """
    temp_columns = {f"_once_{name}": value for name, value in columns.items()}
    barrier = explode_rows([{name: col(f"_once_{name}") for name in columns}])
    return (
        rows.withColumns(temp_columns)
        .drop(*columns)
        .select("*", barrier)
        .drop(*temp_columns)
    )


def fill_missing_keys(
    df: DataFrame, keys: Sequence[Mapping[str, Any]], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key in `keys`. Keys missing from `df` get 0 in `count_columns` and null elsewhere.

    `df` must have at most one row per key, which bounds the broadcast size.
    """
    keys_df = create_literal_df(df.sparkSession, keys)
    joined_df = keys_df.join(broadcast(df), keys_df.columns, "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df
