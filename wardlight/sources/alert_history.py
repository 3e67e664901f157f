"""History table of High-risk alerts, queryable by discharge date.

The table is partitioned by discharge month and sorted by date within each file. Every load includes
late-arriving records spanning several weeks, so daily partitions would create many small files.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from wardlight.frames import build_date_partition_filter
from wardlight.sources.tables import read_output
from wardlight.workspace import checkpoint

_SCHEMA = (
    "record_id bigint, facility_id bigint, patient_id string, discharge_date date, "
    "readmission_probability double, alert_priority string, month_start date"
)


@dataclass(frozen=True)
class AlertHistory:
    """The alert history table stored at `path`."""

    spark: SparkSession
    path: str

    def add(self, alerts: DataFrame) -> None:
        """Append only new alerts, so repeated, overlapping or resumed loads are idempotent."""
        stored = self._read()
        batch = checkpoint(
            alerts.withColumn("month_start", trunc("discharge_date", "month")).select(
                *stored.columns
            )
        )
        (
            batch.join(
                stored.where(build_date_partition_filter(batch, "month_start")),
                "record_id",
                "left_anti",
            )
            .hint("rebalance", "discharge_date")
            .sortWithinPartitions("month_start", "discharge_date")
            .write.mode("append")
            .partitionBy("month_start")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Return all stored alerts."""
        return self._read().drop("month_start")

    def on(self, day: datetime.date) -> DataFrame:
        """Return the alerts for one discharge date, using partition pruning and predicate pushdown."""
        predicate = (col("month_start") == day.replace(day=1)) & (
            col("discharge_date") == day
        )
        return self._read().where(predicate).drop("month_start")

    def _read(self) -> DataFrame:
        return read_output(self.spark, self.path, StructType.fromDDL(_SCHEMA))
