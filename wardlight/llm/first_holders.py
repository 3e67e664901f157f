"""Annotate each occurrence of a hash with that hash's first occurrence in the corpus.

A text has hundreds of hashes, most of them unique to it, and shuffle cost scales with row count. Occurrences are
therefore bucketed by hash, packed many to a row, and shuffled once. Only those shared between documents are
unpacked into individual rows.

A hot key would skew its bucket, so only its first and last occurrences in each batch are sent there, weighted to
represent the rest. The rest are salted across all buckets and resolved by a join, whose skewed partitions Spark
can split.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.batches import (
    arrow_schema,
    to_record_batch,
    slice_bytes,
    iter_chunk_ranges,
    limit_arrow_batch_size,
    to_utf8_buffer,
)
from wardlight.llm.words import mix64
from wardlight.operators.skew import estimate_size_in_bytes
from wardlight.workspace import checkpoint_as_table, get_shuffle_partitions

# Approximate number of occurrences a task holds in memory at once, both before and after the shuffle.
OCCURRENCES_AT_ONCE = 2**18

_HOT_KEY_THRESHOLD = 16
_BYTES_PER_WORD = 6
_BUCKETS_PER_PARTITION = 4
_PACKED_SCHEMA = "bucket bigint, records binary"
_FIRST_OCCURRENCE_COLUMNS = ["first_id", "first_place", "holders"]


def find_shared_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
    occurrences_per_word: float = 1,
    later_only: bool = False,
) -> DataFrame:
    """Return a checkpointed table of the occurrences whose `key` appears in more than one document.

    `extract_occurrences` is called on each chunk of `texts`. `schema` contains `key`, `doc_id`, `place` and any
    other numeric or boolean columns. `later_only` excludes occurrences in a key's first document.
    `occurrences_per_word` is an estimate used only to size the buckets. All salted occurrences are kept, because
    they remain unresolved until `with_first_occurrence`.
    """
    limit_arrow_batch_size(texts.sparkSession)
    batch_size = OCCURRENCES_AT_ONCE
    min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(
        math.ceil(
            estimate_size_in_bytes(texts)
            / _BYTES_PER_WORD
            * occurrences_per_word
            / batch_size
        ),
        min_buckets,
    )
    output_ddl = f"{schema}, first_id bigint, first_place int, holders bigint, is_awaited boolean"
    input_schema, packed_schema, output_schema = map(
        arrow_schema, (schema, _PACKED_SCHEMA, output_ddl)
    )
    record_dtype = np.dtype(
        [
            *((column.name, column.type.to_pandas_dtype()) for column in input_schema),
            ("weight", np.int32),
        ]
    )

    def extract_records(chunk: pa.RecordBatch) -> np.ndarray:
        columns = extract_occurrences(chunk)
        return np.rec.fromarrays(
            [
                *(columns[name] for name in input_schema.names),
                np.ones_like(columns["key"]),
            ],
            record_dtype,
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in iter_chunk_ranges(pc.binary_length(batch["text"]))
        )
        for records in _coalesce_arrays(map(extract_records, chunks), batch_size):
            yield to_record_batch(
                _pack_buckets(np.frombuffer(records, record_dtype), n_buckets),
                packed_schema,
            )

    def resolve(bucket: pa.Table) -> pa.Table:
        records = np.frombuffer(
            to_utf8_buffer(bucket["records"].combine_chunks())[0], record_dtype
        )
        return pa.Table.from_batches(
            [to_record_batch(_resolve_bucket(records, later_only), output_schema)]
        )

    return checkpoint_as_table(
        texts.mapInArrow(pack, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve, output_ddl)
    )


def with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Resolve first occurrences for the output of `find_shared_occurrences`, keeping keys in multiple documents.

    Each row gets its key's smallest document ID (`first_id`), first position in that document (`first_place`) and
    total occurrence count (`holders`).
    """
    hot_key_lookup = occurrences.where("is_awaited").select(
        "key", *_FIRST_OCCURRENCE_COLUMNS
    )
    salted = (
        occurrences.where("holders = 0")
        .drop(*_FIRST_OCCURRENCE_COLUMNS)
        .join(hot_key_lookup, "key")
    )
    return occurrences.where("holders > 0").unionByName(salted).drop("is_awaited")


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], min_records: int
) -> Iterator[bytearray]:
    """Concatenate arrays into non-empty byte buffers of at least `min_records` records. The last may be smaller."""
    buffer = bytearray()
    for array in arrays:
        buffer += array.tobytes()
        if len(buffer) >= min_records * array.itemsize:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer


def _pack_buckets(records: np.ndarray, n_buckets: int) -> dict:
    """Pack `records` into one row per `bucket`, salting hot keys.

    A record's `weight` is the number of occurrences it represents in its bucket.
    """
    hashes = mix64(records["key"].astype(np.uint64))
    order = np.argsort(hashes)
    _, run_lengths = _find_runs(hashes[order])
    hot_idx = order[np.repeat(run_lengths > _HOT_KEY_THRESHOLD, run_lengths)]
    hot_idx = hot_idx[
        np.lexsort([records[name][hot_idx] for name in ("place", "doc_id", "key")])
    ]
    run_starts, run_lengths = _find_runs(records["key"][hot_idx])
    weight = records["weight"]
    weight[hot_idx] = 0
    weight[hot_idx[run_starts]], weight[hot_idx[run_starts + run_lengths - 1]] = (
        run_lengths - 1,
        1,
    )

    salted_idx = hot_idx[weight[hot_idx] == 0]
    hashes[salted_idx] = mix64(
        mix64(records["doc_id"][salted_idx].astype(np.uint64))
        + records["place"][salted_idx].astype(np.uint64)
    )
    bucket = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    order = order[np.argsort(bucket[order], kind="stable")]
    run_starts, _ = _find_runs(bucket[order])
    offsets = np.append(run_starts, len(order)) * records.itemsize
    packed = slice_bytes(records.take(order).view(np.uint8), offsets)
    return {
        "bucket": bucket[order[run_starts]].astype(np.int64),
        "records": packed.cast(pa.binary()),
    }


def _resolve_bucket(records: np.ndarray, later_only: bool) -> dict[str, np.ndarray]:
    """Return one bucket's shared occurrences, annotated with each key's first occurrence.

    Salted records pass through with `holders` set to 0. One resolved row per hot key is flagged `is_awaited`, so
    that the salted records can be joined to it later.
    """
    unsalted_idx = np.flatnonzero(records["weight"])
    salted_idx = np.flatnonzero(records["weight"] == 0)
    unsalted_idx = unsalted_idx[np.argsort(records["key"][unsalted_idx])]
    run_starts, run_lengths = _find_runs(records["key"][unsalted_idx])
    unsalted_idx = unsalted_idx[np.repeat(run_lengths > 1, run_lengths)]
    run_starts, run_lengths = _find_runs(records["key"][unsalted_idx])
    key_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
    doc_ids = records["doc_id"][unsalted_idx]
    positions = records["place"][unsalted_idx]

    first_id = np.minimum.reduceat(doc_ids, run_starts)
    is_later = doc_ids > first_id[key_idx]
    first_position = np.minimum.reduceat(
        np.where(is_later, np.iinfo(positions.dtype).max, positions), run_starts
    )
    counts = np.add.reduceat(
        records["weight"][unsalted_idx], run_starts, dtype=np.int64
    )
    keep_mask = (
        is_later
        if later_only
        else np.logical_or.reduceat(is_later, run_starts)[key_idx]
    )

    key_idx = key_idx[keep_mask]
    rows = records.take(np.append(unsalted_idx[keep_mask], salted_idx))
    resolved = {
        "first_id": first_id[key_idx],
        "first_place": first_position[key_idx],
        "holders": counts[key_idx],
    }
    resolved["is_awaited"] = (counts > run_lengths)[key_idx] & (
        np.diff(key_idx, prepend=-1) > 0
    )
    padded = {
        name: np.append(values, np.zeros(len(salted_idx), values.dtype))
        for name, values in resolved.items()
    }
    return {
        name: np.ascontiguousarray(rows[name]) for name in rows.dtype.names
    } | padded


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(sorted_values))
