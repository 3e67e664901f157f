"""Data skew handling for joins and window functions."""

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from wardlight.workspace import checkpoint_as_table, get_shuffle_partitions

SALT_COLUMN = "_lane"

BROADCAST_LIMIT_BYTES = 64 * 2**20
MIN_HOT_ROWS = 10_000
_SALT_BUCKETS_PER_PARTITION = 16
_SAMPLE_FRACTION = 0.01

# With more keys per 64-bit word, the false positive rate of `split_by_bloom_filter` reaches about 50%.
MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, grouped by their number of salt buckets.

    The choice of hot keys affects only how work is distributed, never the result.
    """

    keys: StructType
    by_lanes: dict[int, list[int]]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> "HotKeys":
        """Sample `df` to detect keys that would fill over half a shuffle partition (at most two per partition).

        Each key's salt bucket count is a power of two, large enough to make a bucket a small part of a partition.
        `num_partitions` defaults to the session's number of shuffle partitions.
        """
        num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
        top_key_counts = dict(
            df.select(xxhash64(*keys).alias("key"))
            .sample(_SAMPLE_FRACTION, seed=0)
            .rollup("key")
            .count()
            .orderBy(desc("count"))
            .take(2 * num_partitions + 1)
        )
        partition_rows = top_key_counts.pop(None, 0) / num_partitions
        by_bucket_count = defaultdict(list)
        for key, count in top_key_counts.items():
            if count > max(partition_rows / 2, MIN_HOT_ROWS * _SAMPLE_FRACTION):
                by_bucket_count[
                    2
                    ** math.ceil(
                        math.log2(_SALT_BUCKETS_PER_PARTITION * count / partition_rows)
                    )
                ].append(key)
        return cls(df.select(*keys).schema, by_bucket_count)

    def __bool__(self) -> bool:
        return bool(self.by_lanes)

    def lanes(self) -> Column:
        """Return the number of salt buckets for each row's key.

        Keys are cast first, because equal numbers of different types hash differently.
        """
        key_hash = xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in self.keys]
        )
        return coalesce(
            *[
                when(key_hash.isin(hashes), count)
                for count, hashes in self.by_lanes.items()
            ],
            lit(1),
        )

    def deal(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Assign each row to a salt bucket. The salt depends only on the row, so task retries are deterministic."""
        return df.withColumn(
            SALT_COLUMN, pmod(xxhash64(*salt_by), self.lanes()).cast("int")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), self.lanes() - 1)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table of any size, with one row per join key, salting the keys that are hot in `df`.

    `salt_by` lists columns that distinguish rows sharing a key, and `how` must be 'inner' or a left join type.
    If `df` is expensive to compute, pass a cheaper `probe` with the same keys for hot key detection.
    """
    hot_keys = HotKeys.find(df if probe is None else probe, join_keys)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    return (
        hot_keys.deal(df, salt_by)
        .join(hot_keys.copy(lookup_df), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, and fall back to `salted_join` otherwise.

    `lookup_df` is scanned to estimate its size, so it should be cheap to read.
    """
    if estimate_size_in_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how, probe)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup_df` and rows whose key definitely isn't.

    `key_hash` is a 64-bit hash of the key and must resolve on both sides. Only a Bloom filter is broadcast, with
    at most `num_words` rows regardless of the size of `lookup_df`. Each key sets three bits of one 64-bit word.
    """
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    ]
    bit_mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    word_index = pmod(key_hash, num_words)

    word_col = uuid.uuid4().hex
    bits_col = uuid.uuid4().hex
    bloom = checkpoint_as_table(
        lookup_df.groupBy(word_index.alias(word_col)).agg(
            bit_or(bit_mask).alias(bits_col)
        )
    )
    may_match = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(bloom), may_match, "left_semi"), df.join(
        broadcast(bloom), may_match, "left_anti"
    )


def salt_events_for_window(
    events: DataFrame, context: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Salt `events` for a window partitioned by `key` and `SALT_COLUMN`.

    A hot key's events are distributed across salt buckets, and its distinct `context` rows are replicated to each
    bucket, so every event's window still covers the full timeline. Columns missing from `context` are null in
    the replicated rows.
    """
    hot_keys = HotKeys.find(events, [key])
    salted = hot_keys.deal(events, salt_by)
    if not hot_keys:
        return salted
    return salted.unionByName(
        hot_keys.copy(context.where(hot_keys.lanes() > 1).distinct()),
        allowMissingColumns=True,
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` by scanning its rows instead of relying on file sizes."""
    row_size = sum(
        _estimate_value_size(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_size)).first()[0] or 0


def _estimate_value_size(value: Column, data_type: DataType) -> Column:
    base_size = lit(16).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_size(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_value_size(to_json(value), StringType())
    if isinstance(data_type, StringType):
        return base_size + coalesce(octet_length(value), lit(0))
    return base_size
