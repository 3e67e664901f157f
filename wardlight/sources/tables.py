"""Parquet readers and writers for named input tables and job outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlight.frames import create_empty_df
from wardlight.schema import TABLE_TYPES, to_ddl
from wardlight.sources.files import glob_paths

# Cap the micro-batch size for backlogs, which limits how much a stream caches and has to replay.
_BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path: a single Parquet file, a directory of files or a partitioned directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        spark.read.schema(to_ddl(TABLE_TYPES[name]))
        .parquet(table_path(data_dir, name))
        .select(*TABLE_TYPES[name])
    )


def read_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw discharge records."""
    return read_table(spark, data_dir, "discharges")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name])).options(**limit)
    # The file stream source needs a glob to read a single file, but partition discovery only works without one.
    is_single_file = not glob_paths(spark, f"{table_path(data_dir, name)}/*")
    return reader.parquet(
        table_path(data_dir, "{" + name + "}" if is_single_file else name)
    ).select(*TABLE_TYPES[name])


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output table in schema column order, or return an empty DataFrame if it doesn't exist yet."""
    if not glob_paths(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at `path` and read it back to avoid recomputation downstream."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_output(rows.sparkSession, path, rows.schema)


def append_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Append rows partitioned by `partition_column`, unless the existing table is unpartitioned.

    Spark ignores data files next to partition directories, so the two layouts must never be mixed.
    """
    entries = [
        entry.rpartition("/")[2] for entry in glob_paths(rows.sparkSession, f"{path}/*")
    ]
    is_unpartitioned = any(
        not entry.startswith(("_", ".", f"{partition_column}=")) for entry in entries
    )
    rows.write.mode("append").partitionBy(
        [] if is_unpartitioned else [partition_column]
    ).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows`, which makes reruns idempotent.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(
    rows: DataFrame, path: str, date_column: str, days: Iterable[str]
) -> DataFrame:
    """Overwrite the partitions for the given ISO dates with `rows` and return the whole table.

    `rows` should already be materialized. A date that no longer has rows is overwritten with an empty partition.
    """
    spark = rows.sparkSession
    overwrite_partitions(rows, path, date_column)
    for day in set(days) - set(collect_distinct_dates(rows, date_column)):
        for partition_path in glob_paths(spark, f"{path}/{date_column}={day}"):
            write_table(
                create_empty_df(spark, rows.drop(date_column).schema), partition_path
            )
    return read_output(spark, path, rows.schema)


def collect_distinct_dates(rows: DataFrame, date_column: str) -> list[str]:
    """Collect a column's distinct dates as ISO strings. Dates have low cardinality, so the result stays small."""
    return [
        day
        for (day,) in rows.select(col(date_column).cast("string"))
        .distinct()
        .dropna()
        .collect()
    ]
