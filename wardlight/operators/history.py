"""Checks of a record against the same patient's other stays.

Each check uses one shuffle by patient and a running window, avoiding a self-join of stays.
Placeholder ids shared by many patients are salted across tasks by `salt_events_for_window`.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    desc,
    lit,
    unix_date,
    when,
)

from wardlight.functions.numbers import finite_or_null
from wardlight.operators.ordering import top_n_per_group
from wardlight.operators.skew import SALT_COLUMN, HotKeys, salt_events_for_window
from wardlight.schema import LABEL

LOOKBACK_DAYS = 365
READMISSION_DAYS = 30

RECORDS_PER_TASK = 200_000


def check_prior_admissions(
    records: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare the `reported` prior admissions with the distinct admission days `observed` in the lookback period."""
    stays = records.where(
        col("patient_id").isNotNull() & col("admit_date").isNotNull()
    ).select(
        "record_id",
        "patient_id",
        _to_epoch_day("admit_date"),
        col("prev_admissions_12m").alias("reported"),
    )
    timeline = salt_events_for_window(
        stays, stays.select("patient_id", "day"), "patient_id", ["record_id"]
    )

    # Subtract two running counts, since a sliding frame would hold a year of rows in memory.
    day_window = Window.partitionBy("patient_id", SALT_COLUMN).orderBy("day")
    expired_days = F.max("days_so_far").over(
        day_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
    )
    observed = col("days_so_far") - 1 - coalesce(expired_days, lit(0))
    return (
        timeline.withColumn("days_so_far", dense_rank().over(day_window))
        .withColumn("observed", observed)
        .where(col("record_id").isNotNull())
        .select(
            "record_id",
            "reported",
            "observed",
            (col("observed") > col("reported")).alias("understated"),
        )
    )


def infer_missing_outcomes(
    records: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Infer each missing outcome from the patient's next admission.

    The proposed label is null if there is no readmission yet and the follow-up period has not ended.
    """
    identified = records.where(col("patient_id").isNotNull())
    has_valid_dates = col("admit_date") <= coalesce("discharge_date", "admit_date")
    admissions = identified.where(has_valid_dates).select(
        "record_id", "patient_id", _to_epoch_day("admit_date"), "admit_date"
    )
    unlabelled = identified.where(
        col(LABEL).isNull() & col("discharge_date").isNotNull()
    ).select("record_id", "patient_id", _to_epoch_day("discharge_date"))
    events = admissions.unionByName(unlabelled, allowMissingColumns=True)
    timeline = salt_events_for_window(
        events, admissions.drop("record_id"), "patient_id", ["record_id"]
    )

    later_days_window = (
        Window.partitionBy("patient_id", SALT_COLUMN)
        .orderBy(desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_discharge_day = records.agg(F.max(unix_date("discharge_date"))).scalar()
    follow_up_end = col("day") + within_days
    proposed = when(unix_date("next_admit_date") <= follow_up_end, 1).when(
        last_discharge_day >= follow_up_end, 0
    )
    return (
        timeline.withColumn(
            "next_admit_date", F.min("admit_date").over(later_days_window)
        )
        .where(col("admit_date").isNull())
        .select("record_id", "next_admit_date", proposed.alias("proposed_label"))
    )


def build_episodes(
    records: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Sessionize each patient's stays and return one row per episode.

    A stay continues an episode if it begins at most `within_days` after all earlier stays ended. Same-day transfers
    and overlapping stays belong to the episode but aren't readmissions. Records are deduplicated by patient and
    dates, keeping the latest.
    """
    date_columns = ["admit_date", "discharge_date"]
    valid_records = records.where(
        col("patient_id").isNotNull() & (col("admit_date") <= col("discharge_date"))
    )
    stays = _deduplicate_stays(_repartition_by_patient(valid_records))

    patient_window = Window.partitionBy("patient_id").orderBy(*date_columns)
    last_discharge = F.max("discharge_date").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = patient_window.rowsBetween(Window.unboundedPreceding, 0)
    is_readmission = col("gap").between(1, within_days)
    bill = finite_or_null(col("total_bill_usd"))
    return (
        stays.withColumn("gap", datediff("admit_date", last_discharge))
        .withColumn(
            "episode_no",
            (1 + count_if(col("gap") > within_days).over(running_window)).cast("int"),
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("admit_date").alias("first_admit_date"),
            F.max("discharge_date").alias("last_discharge_date"),
            count("*").alias("stays"),
            count_distinct("facility_id").alias("hospitals"),
            count_if(is_readmission).alias("readmissions"),
            F.sum(when(is_readmission & (bill > 0), bill).otherwise(0.0)).alias(
                "readmission_bill_usd"
            ),
        )
    )


def _repartition_by_patient(records: DataFrame) -> DataFrame:
    """Repartition by patient, scaling the partition count with the input to keep task size bounded.

    Hot keys (placeholder ids) are deduplicated first, which bounds their rows by the number of distinct date pairs.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(records.count() / RECORDS_PER_TASK))
    if hot_keys := HotKeys.find(records, ["patient_id"], num_partitions):
        is_hot_key = hot_keys.lanes() > 1
        records = records.where(~is_hot_key).unionByName(
            _deduplicate_stays(records.where(is_hot_key))
        )
    return records.repartition(num_partitions, "patient_id")


def _deduplicate_stays(records: DataFrame) -> DataFrame:
    stay_keys = ["patient_id", "admit_date", "discharge_date"]
    return top_n_per_group(
        records, stay_keys, [desc("received_at"), desc("record_id")], 1
    ).drop("place")


def _to_epoch_day(date_column: str) -> Column:
    return unix_date(date_column).cast("long").alias("day")
