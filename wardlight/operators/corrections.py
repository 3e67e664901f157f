"""Late-arriving corrections to patient IDs, bills and outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from wardlight.functions.defects import is_clean
from wardlight.operators.alerts import is_high_risk
from wardlight.schema import LABEL, PROBABILITY

CORRECTABLE_COLUMNS = ("patient_id", "total_bill_usd", LABEL)


def get_latest_corrections(corrections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each record's latest non-null correction per column as `fixed_<column>`, plus any `extra_aggs`.

    `max` is insensitive to order and duplicates and is partially aggregated before the shuffle, so this also
    works on streaming input.
    """

    def get_latest_value(name: str) -> Column:
        versioned_value = when(
            col(name).isNotNull(), struct("corrected_at", "correction_id", name)
        )
        return F.max(versioned_value)[name].alias(f"fixed_{name}")

    return corrections.groupBy("record_id").agg(
        *[get_latest_value(name) for name in CORRECTABLE_COLUMNS], *extra_aggs
    )


def apply_corrections(
    records: DataFrame, latest_corrections: DataFrame, how: str = "left"
) -> DataFrame:
    """Update records with the output of `get_latest_corrections`. `how='inner'` returns only corrected records."""
    return (
        records.join(latest_corrections, "record_id", how)
        .withColumns(
            {name: coalesce(f"fixed_{name}", name) for name in CORRECTABLE_COLUMNS}
        )
        .drop(*[f"fixed_{name}" for name in CORRECTABLE_COLUMNS])
    )


def alert_changes(scored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the alerts added, removed or reassigned to another patient by correcting scored raw records.

    Corrections can change whether a record is clean but not its score, so only High-risk records are joined.
    """
    alerted_patient = when(is_clean(), col("patient_id"))
    before = scored.where(is_high_risk()).withColumn("old_patient_id", alerted_patient)
    after = apply_corrections(
        before, get_latest_corrections(corrections), "inner"
    ).withColumn("new_patient_id", alerted_patient)
    old_id = col("old_patient_id")
    new_id = col("new_patient_id")
    change_type = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .otherwise("reassigned")
    )
    return after.where(~old_id.eqNullSafe(new_id)).select(
        "record_id", change_type.alias("change_type"), old_id, new_id, PROBABILITY
    )
