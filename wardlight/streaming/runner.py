"""Helpers for running streaming queries with the `availableNow` trigger and deduplicating across batches."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlight.frames import build_date_partition_filter
from wardlight.sources.incremental import AppendTable
from wardlight.workspace import cached, checkpoint_as_table, get_shuffle_partitions

BatchHandler = Callable[[DataFrame, int], None]

# Streaming defaults, applied unless the session sets them explicitly.
_STREAM_DEFAULTS = {
    # Use RocksDB because one state entry per corrected record would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let AQE coalesce small cached batches instead of spreading them over all shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_query_start_lock = threading.Lock()


def run_available_now(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    state_stores: int | None = None,
) -> None:
    """Process all data that has arrived since the last run with this `output_dir`, then stop.

    Each shuffle partition commits a state store on every batch. `state_stores` caps the partition count
    to reduce this overhead for streams with small state.
    """
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STREAM_DEFAULTS.items()
    }
    if state_stores is not None:
        settings["spark.sql.shuffle.partitions"] = str(
            min(state_stores, get_shuffle_partitions(spark))
        )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _query_start_lock, _override_session_conf(spark, settings):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .option("checkpointLocation", f"{output_dir}/stream_progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def not_yet_handled(
    rows: DataFrame,
    key: Sequence[str],
    outputs: Sequence[AppendTable],
    batch_id: int,
    drop_repeats: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Cache a batch and yield the rows whose key was not written to any of `outputs` by an earlier batch.

    Duplicates can arrive arbitrarily late, so stateful deduplication would miss them with a watermark and grow
    unbounded without one. The output tables already record the processed keys, and since duplicates share
    the same date, only the batch's date partitions are read.

    `drop_repeats` deduplicates within the batch. It receives the cached rows, so it can scan them
    multiple times without rereading the streaming source.
    """
    with cached(rows):
        new_df = drop_repeats(rows) if drop_repeats else rows
        if batch_id > 0:
            partition_filter = build_date_partition_filter(rows, outputs[0].date_column)
            key_dfs = [
                table.read(before_batch=batch_id).where(partition_filter).select(*key)
                for table in outputs
            ]
            processed_keys_df = reduce(DataFrame.union, key_dfs).distinct()
            if len(outputs) > 1:
                # Materialize the keys once; otherwise each output's write would rescan all the output tables.
                processed_keys_df = checkpoint_as_table(
                    processed_keys_df.intersect(rows.select(*key).distinct())
                )
            new_df = new_df.join(
                processed_keys_df,
                [new_df[name].eqNullSafe(processed_keys_df[name]) for name in key],
                "left_anti",
            )
        yield new_df


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
