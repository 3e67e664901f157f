"""Incremental table updates for corrections and late-arriving records."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardlight.frames import cluster_by_id, build_id_range_filter
from wardlight.functions.defects import is_clean
from wardlight.operators.alerts import is_high_risk
from wardlight.operators.corrections import (
    CORRECTABLE_COLUMNS,
    alert_changes,
    apply_corrections,
    get_latest_corrections,
)
from wardlight.operators.scoring import score_by_rules
from wardlight.operators.skew import salted_join
from wardlight.plans.scores import read_scored_discharges
from wardlight.sources.alert_history import AlertHistory
from wardlight.sources.incremental import FileLedger, KeyedTable
from wardlight.sources.tables import (
    read_discharges,
    read_output,
    read_table,
    table_path,
)
from wardlight.workspace import checkpoint, checkpoint_as_table, resolve_output_dir

BACKFILL_CUTOFF_DATE = datetime.date(2024, 12, 1)


def corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late corrections to patient IDs, bills and outcomes into the `corrected_discharges` table.

    New corrections are first appended to `correction_log`, and records are derived from the full log. A run can
    therefore process any subset of corrections in any order, and the next run completes an interrupted merge.
    Only new or modified input files are read. Both tables are clustered by `record_id` and scanned only in the
    affected ID ranges, and only changed records are written. Corrections with no matching record are held in
    `unknown_corrections`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ledger = FileLedger(spark, f"{output_root}/merged_files")
    log_path = f"{output_root}/correction_log"
    new_records, new_corrections = (
        ledger.new_rows(
            table_path(data_dir, name), read_table(spark, data_dir, name).schema
        )
        for name in ("discharges", "discharge_corrections")
    )
    if not new_corrections.isEmpty():
        cluster_by_id(
            new_corrections.distinct(), "record_id", "correction_id"
        ).write.mode("append").parquet(log_path)

    schema = new_records.withColumn("corrections", lit(0).cast("long")).schema
    table = KeyedTable(
        spark, f"{output_root}/corrected_discharges", schema, ("record_id",)
    )
    affected_ids = new_records.select("record_id").union(
        ledger.new_rows(log_path, new_corrections.schema).select("record_id")
    )
    if not affected_ids.isEmpty():
        range_filter = build_id_range_filter(affected_ids, "record_id")
        corrections = checkpoint(
            read_output(spark, log_path, new_corrections.schema)
            .where(range_filter)
            .distinct()
        )
        _merge(table, new_records, corrections, range_filter)
        _update_unmatched_corrections(
            corrections,
            table.read().where(range_filter),
            range_filter,
            f"{output_root}/unknown_corrections",
        )
    ledger.record()
    return table.read().select(
        "record_id", *CORRECTABLE_COLUMNS, "corrections", is_clean().alias("is_clean")
    )


def alert_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for care teams which alerts are added, removed or reassigned to another patient by corrections."""
    scored_df = score_by_rules(read_discharges(spark, data_dir))
    return alert_changes(
        scored_df, read_table(spark, data_dir, "discharge_corrections")
    )


def load_alert_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    received_from: datetime.date | None = None,
    received_before: datetime.date | None = None,
) -> DataFrame:
    """Load alerts for records received in the given date range into `alert_history`, and return the full table."""
    alerts = read_scored_discharges(spark, data_dir).where(is_high_risk())
    if received_from is not None:
        alerts = alerts.where(
            col("received_at") >= lit(received_from).cast("timestamp_ntz")
        )
    if received_before is not None:
        alerts = alerts.where(
            col("received_at") < lit(received_before).cast("timestamp_ntz")
        )
    history = AlertHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/alert_history"
    )
    history.add(alerts)
    return history.read()


def alerts_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_until: datetime.date = BACKFILL_CUTOFF_DATE,
) -> DataFrame:
    """Backfill the alert history, then run the incremental load of recent records twice.

    The load is idempotent, so the last run only adds records that arrived during the earlier steps.
    """
    output_root = resolve_output_dir(spark, output_dir)
    load_alert_history(spark, data_dir, output_root, received_before=backlog_until)
    load_alert_history(spark, data_dir, output_root, received_from=backlog_until)
    return load_alert_history(spark, data_dir, output_root, received_from=backlog_until)


def _merge(
    table: KeyedTable,
    new_records: DataFrame,
    corrections: DataFrame,
    range_filter: Column,
) -> None:
    """Apply corrections to `new_records` and to existing records in range, then upsert the new or changed rows."""
    target_df = table.read().where(range_filter)
    latest_corrections = get_latest_corrections(
        corrections, count("*").alias("corrections")
    )
    existing_df = apply_corrections(
        target_df.drop("corrections"), latest_corrections, "inner"
    ).join(new_records, "record_id", "left_anti")
    corrected_df = (
        apply_corrections(new_records, latest_corrections)
        .fillna(0, ["corrections"])
        .unionByName(existing_df)
    )
    match_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in target_df.columns
    ]
    changed_df = checkpoint_as_table(
        corrected_df.alias("new").join(
            target_df.alias("old"), match_conditions, "left_anti"
        )
    )
    if not changed_df.isEmpty():
        table.upsert(cluster_by_id(changed_df, "record_id"))


def _update_unmatched_corrections(
    corrections: DataFrame, records: DataFrame, range_filter: Column, path: str
) -> None:
    """Insert corrections that have no matching record, and delete those whose record has since arrived."""
    unmatched_table = KeyedTable(
        corrections.sparkSession, path, corrections.schema, ("correction_id",)
    )
    record_ids = records.select("record_id")
    target_df = unmatched_table.read().where(range_filter)
    unmatched_df = salted_join(
        corrections, record_ids, ["record_id"], ["correction_id"], "left_anti"
    )
    inserts = unmatched_df.join(target_df, "correction_id", "left_anti").withColumn(
        "resolved", lit(False)
    )
    changes = checkpoint(
        inserts.unionByName(
            target_df.join(record_ids, "record_id").withColumn("resolved", lit(True))
        )
    )
    if not changes.isEmpty():
        unmatched_table.upsert(changes, None, col("resolved"))
