"""Tables updated incrementally from streams of discharge records and corrections. Each function returns its table.

Records can arrive weeks late and must still be included, so no stream uses a watermark. The aggregations are sums
and maxima: they are partially aggregated before the shuffle, keep one small state entry per key, and are
independent of arrival order. In update mode they emit only the keys updated by each micro-batch.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    to_date,
)

from wardlight.frames import cluster_by_id, build_id_range_filter
from wardlight.functions.defects import defect_counts, is_clean
from wardlight.operators.alerts import is_high_risk
from wardlight.operators.audit import discharge_month
from wardlight.operators.corrections import (
    CORRECTABLE_COLUMNS,
    apply_corrections,
    get_latest_corrections,
)
from wardlight.operators.ordering import top_n_per_group
from wardlight.operators.scoring import tier_counts
from wardlight.schema import PROBABILITY
from wardlight.sources.incremental import AppendTable, KeyedTable
from wardlight.streaming.runner import run_available_now, not_yet_handled
from wardlight.workspace import checkpoint, checkpoint_as_table

MONITOR_WINDOW_DAYS = 7
LATE_THRESHOLD_DAYS = 2


def emit_deduplicated_alerts(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Append High-risk alerts to `alerts`, deduplicating within and across batches."""
    key_columns = [
        "facility_id",
        "patient_id",
        "discharge_date",
        PROBABILITY,
        "alert_priority",
    ]
    alerts_df = scored_df.where(is_high_risk()).select(*key_columns, discharge_month())
    table = AppendTable(
        scored_df.sparkSession,
        f"{output_dir}/alerts",
        alerts_df.schema.toDDL(),
        "month_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with not_yet_handled(
            batch_df.distinct(), key_columns, [table], batch_id
        ) as new_df:
            table.append(new_df, batch_id)

    run_available_now(alerts_df, output_dir, process_batch)
    return table.read().select(*key_columns)


def monitor_defects(
    records_df: DataFrame, output_dir: str, window_days: int = MONITOR_WINDOW_DAYS
) -> DataFrame:
    """Maintain per-facility defect counts in `defect_windows`, using a window that slides by one day."""
    window_start = date_sub(to_date("received_at"), col("days_in")).alias(
        "window_start"
    )
    counts_df = (
        records_df.withColumn("days_in", explode(lit(list(range(window_days)))))
        .groupBy("facility_id", window_start)
        .agg(
            count("*").alias("records"),
            *defect_counts(),
            avg((~is_clean()).cast("int")).alias("defect_share"),
        )
    )
    return _upsert_aggregate(
        counts_df, output_dir, "defect_windows", "facility_id", "window_start"
    )


def count_tiers(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Maintain counts of each risk tier and of late High-risk records per discharge date in `tier_counts`."""
    is_late = datediff(to_date("received_at"), "discharge_date") >= LATE_THRESHOLD_DAYS
    counts_df = (
        scored_df.where(col("discharge_date").isNotNull())
        .groupBy("discharge_date")
        .agg(
            *tier_counts(), count_if(is_high_risk() & is_late).alias("late_high_count")
        )
    )
    return _upsert_aggregate(counts_df, output_dir, "tier_counts", "discharge_date")


def upsert_patient_registry(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each patient's latest discharge and its risk into `patient_register`.

    The table already resolves each key to its latest discharge, so the stream doesn't need to duplicate it in state.
    """
    order_columns = ("discharge_date", "received_at", "record_id")
    discharges_df = scored_df.select(
        "patient_id",
        "record_id",
        "facility_id",
        "discharge_date",
        "received_at",
        PROBABILITY,
        "risk_tier",
    )
    table = KeyedTable(
        scored_df.sparkSession,
        f"{output_dir}/patient_register",
        discharges_df.schema,
        ("patient_id",),
        order_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            top_n_per_group(
                batch_df, ["patient_id"], [desc(name) for name in order_columns], 1
            ),
            batch_id,
        )

    run_available_now(discharges_df, output_dir, process_batch)
    return table.read().drop("received_at")


def release_corrected(
    corrections_df: DataFrame, records_df: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain `released_records`: quarantined records that are clean after their latest corrections.

    Records are removed if a later correction makes them invalid again. Each run reads the records once and
    materializes the quarantined ones clustered by ID, so a batch scans only the ID ranges it corrects.
    """
    quarantined_df = records_df.where(~is_clean()).select(
        "record_id", *CORRECTABLE_COLUMNS
    )
    table = KeyedTable(
        records_df.sparkSession,
        f"{output_dir}/released_records",
        quarantined_df.schema,
        ("record_id",),
    )

    @cache
    def materialize_quarantined() -> DataFrame:
        return checkpoint_as_table(
            cluster_by_id(checkpoint(quarantined_df), "record_id")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation: Spark skips one side of a join if the other is empty, and an unevaluated batch
        # commits no state.
        batch_df = checkpoint(batch_df)
        candidates_df = materialize_quarantined().where(
            build_id_range_filter(batch_df, "record_id")
        )
        table.upsert(
            apply_corrections(candidates_df, batch_df, "inner"),
            batch_id,
            withdrawn=~is_clean(),
        )

    run_available_now(
        get_latest_corrections(corrections_df), output_dir, process_batch, "update"
    )
    return table.read()


def _upsert_aggregate(
    aggregate_df: DataFrame, output_dir: str, table_name: str, *key_columns: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table. Assumes small state, keyed by date or by facility and date."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{output_dir}/{table_name}",
        aggregate_df.schema,
        key_columns,
    )
    run_available_now(aggregate_df, output_dir, table.upsert, "update", state_stores=16)
    return table.read()
