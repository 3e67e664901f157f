"""Parquet tables with idempotent incremental writes.

After a restart, Spark replays a stream's last micro-batch with the same batch ID and rows. Both table types
store each write under its batch ID or version, so a replay overwrites the output of the earlier attempt.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from wardlight.frames import create_empty_df
from wardlight.sources.files import glob_paths, get_size_bytes
from wardlight.sources.tables import read_output, overwrite_partitions
from wardlight.workspace import checkpoint


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, partitioned by a date column and then by `batch_id`."""

    spark: SparkSession
    path: str
    schema: str
    date_column: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from an earlier attempt at the same batch."""
        batch = df.to(StructType.fromDDL(self.schema)).withColumn(
            "batch_id", lit(batch_id)
        )
        overwrite_partitions(batch, self.path, self.date_column, "batch_id")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the whole table, or only the batches preceding `before_batch` if given."""
        df = read_output(
            self.spark, self.path, StructType.fromDDL(f"{self.schema}, batch_id bigint")
        )
        return (
            df if before_batch is None else df.where(col("batch_id") < before_batch)
        ).drop("batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key that supports inserts, updates and deletes.

    Each version stores only the changed rows, so a small change to a large table is a small write.
    Once there are `snapshot_every` versions and their changes reach `snapshot_share` of the snapshot's size in bytes,
    the next write compacts the table into a full snapshot, which bounds the merge cost for readers.
    Versions older than the latest snapshot are no longer read and can be expired by storage lifecycle rules.

    For each key, the most recently written row is kept or, with `sequence_by`, the row highest in those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    sequence_by: tuple[str, ...] = ()
    snapshot_every: int = 16
    snapshot_share: float = 0.1

    def upsert(
        self, df: DataFrame, version: int | None = None, withdrawn: Column | None = None
    ) -> None:
        """Upsert rows with unique keys as `version` (the next by default). Rows matching `withdrawn` are deleted."""
        versions = self._versions(before=version)
        if version is None:
            version = max(versions, default=-1) + 1
        changes = df.select(
            *self.schema.names,
            (lit(False) if withdrawn is None else withdrawn).alias("withdrawn"),
        )
        is_snapshot = not versions or self._has_changed_much(versions)
        if is_snapshot:
            # Checkpoint because the merge reads the changes twice and a stateful micro-batch must run only once.
            changes = (
                self._overlay(self._merge(versions), checkpoint(changes))
                if versions
                else self._live(changes)
            )
        (
            changes.write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                f"{self.path}/{'snapshots' if is_snapshot else 'changes'}/version={version}"
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self._versions())

    def _has_changed_much(self, versions: dict[int, str]) -> bool:
        if len(versions) < self.snapshot_every:
            return False
        snapshot_size, *change_sizes = (
            get_size_bytes(self.spark, path) for path in versions.values()
        )
        return sum(change_sizes) >= self.snapshot_share * snapshot_size

    def _versions(self, before: int | None = None) -> dict[int, str]:
        """Map version to path for the latest committed snapshot and later committed changes, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/*/version=*/_SUCCESS")
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        active_versions = {}
        for version, path in sorted(
            (int(path.rpartition("=")[2]), path) for path in paths
        ):
            if before is not None and version >= before:
                break
            if path.endswith(f"/snapshots/version={version}"):
                active_versions.clear()
            active_versions[version] = path
        return active_versions

    def _merge(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.schema)
        snapshot_path, *change_paths = versions.values()
        snapshot = read_output(self.spark, snapshot_path, self.schema)
        if not change_paths:
            return snapshot
        changes = (
            self.spark.read.schema(
                StructType(
                    [
                        *self.schema,
                        *StructType.fromDDL("withdrawn boolean, version bigint"),
                    ]
                )
            )
            .option("basePath", f"{self.path}/changes")
            .parquet(*change_paths)
        )
        return self._overlay(
            snapshot,
            self._highest(changes, *self.sequence_by, "version").drop("version"),
        )

    def _overlay(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        if self.sequence_by:
            candidates = existing.withColumn("withdrawn", lit(False)).unionByName(
                changes
            )
            return self._live(self._highest(candidates, *self.sequence_by))
        return self._live(changes).unionByName(
            existing.join(changes, list(self.key), "left_anti")
        )

    def _highest(self, df: DataFrame, *order_by: str) -> DataFrame:
        """Keep the highest row per key by `order_by`. A key has at most one row per version, so windows stay small."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*map(desc, order_by))
        )
        return df.withColumn("_place", row_number).where("_place = 1").drop("_place")

    def _live(self, changes: DataFrame) -> DataFrame:
        return changes.where(~col("withdrawn")).select(*self.schema.names)


class FileLedger:
    """Tracks the Parquet files a job has processed, so later runs read only new or modified files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(
            "path string, modificationTime timestamp, length bigint"
        )
        self._handled = KeyedTable(spark, path, self._schema, ("path",))
        self._opened: list[DataFrame] = []

    def new_rows(self, table_path: str, schema: StructType) -> DataFrame:
        """Read the rows of a table's new or modified files. Only file metadata is collected to the driver."""
        if not glob_paths(self._spark, table_path):
            return create_empty_df(self._spark, schema)
        listing = (
            self._spark.read.format("binaryFile")
            .load(table_path)
            .select(*self._schema.names)
        )
        new_files = checkpoint(
            listing.join(self._handled.read(), self._schema.names, "left_anti")
        )
        if not (paths := [file.path for file in new_files.collect()]):
            return create_empty_df(self._spark, schema)
        self._opened.append(new_files)
        is_directory = paths != glob_paths(self._spark, table_path)
        reader = self._spark.read.schema(schema).options(
            **{"basePath": table_path} if is_directory else {}
        )
        return reader.parquet(*paths).select(*schema.names)

    def record(self) -> None:
        """Mark the files read so far as processed. Until this is called, later runs will reprocess them."""
        if self._opened:
            self._handled.upsert(reduce(DataFrame.union, self._opened))
