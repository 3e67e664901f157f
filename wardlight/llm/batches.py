"""Helpers for vectorized text processing inside Spark tasks, in chunks of about 1 MiB.

Arrow batches are split by byte size, so a task's memory usage depends on its longest text, not its row count.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Return type of a batch function: arrays keyed by column name, or one mapping per row.
Results = Mapping[str, Any] | list[Mapping[str, Any]]

CHUNK_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as the operators expect."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_texts_with_id(df: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` from rows with a non-null id."""
    return df.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct's fields into top-level columns, overwriting any with the same names."""
    temp_col = uuid.uuid4().hex
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_arrow_udf_columns(
    df: DataFrame, func: Callable[..., Results], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to Arrow arrays of the text and each of `extra_cols`.

    No other columns are sent to the Python worker.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def process_chunks(*inputs: pa.Array) -> pa.Array:
        ranges = iter_chunk_ranges(pc.binary_length(inputs[0]))
        batches = [
            to_record_batch(
                func(*[array[start:end] for array in inputs]), output_schema
            )
            for start, end in ranges
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for filters on its output.
    return with_struct_fields(
        df, process_chunks.asNondeterministic()(sanitize_text(), *extra_cols)
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Results], schema: str
) -> DataFrame:
    """Apply `func` to chunks of `df` sized by its `text` column. Each may produce any number of `schema` rows."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_ranges(pc.binary_length(batch["text"])):
                yield to_record_batch(func(batch[start:end]), output_schema)

    return df.mapInArrow(process_chunks, schema)


def map_documents(
    df: DataFrame, func: Callable[[pa.RecordBatch], Results], schema: str
) -> DataFrame:
    """Apply `func` to batches sorted by `doc_id`, producing rows of `schema`. A document never spans batches.

    Intended for small rows, and much cheaper than collecting a list per document. `doc_id` must not be null.
    """
    output_schema = arrow_schema(schema)

    def process_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            if last_doc_start := int(doc_ids.searchsorted(doc_ids[-1])):
                buffered.append(batch[:last_doc_start])
            if buffered and buffered[0]["doc_id"][0].as_py() != doc_ids[-1]:
                yield to_record_batch(func(pa.concat_batches(buffered)), output_schema)
                buffered = []
            buffered.append(batch[last_doc_start:])
        if buffered:
            yield to_record_batch(func(pa.concat_batches(buffered)), output_schema)

    return (
        df.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(process_documents, schema)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks unless a limit is already set, since output can be far larger than input."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def iter_chunk_ranges(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive (start, end) row ranges of about `CHUNK_BYTES` each."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets. The final offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        content[offsets[0] : offsets[-1]].to_pybytes() if content else b""
    ), offsets - offsets[0]


def slice_bytes(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `content` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_lists_to_pylist(lists: pa.ListArray) -> list[list[dict]]:
    """Convert lists of structs to lists of dicts field by field, which is faster than `to_pylist`.

    Null lists become empty lists. Struct fields must not be null.
    """
    structs = lists.flatten()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().tolist()
    names = structs.type.names
    fields = (
        field.to_numpy(zero_copy_only=False).tolist() for field in structs.flatten()
    )
    rows = (
        dict(zip(names, values, strict=True)) for values in zip(*fields, strict=True)
    )
    return [[*islice(rows, length)] for length in lengths]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(results: Results, output_schema: pa.Schema) -> pa.RecordBatch:
    """Convert row-oriented or columnar results to a record batch with the given schema."""
    if isinstance(results, list):
        return pa.RecordBatch.from_pylist(results, schema=output_schema)
    return pa.RecordBatch.from_pydict(results, schema=output_schema)
