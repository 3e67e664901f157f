"""Care team follow-up deadlines for stays flagged as High risk."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, weekday, when

from wardlight.frames import explode_rows
from wardlight.operators.alerts import is_high_risk
from wardlight.operators.ordering import top_n_per_group, with_running_totals
from wardlight.operators.skew import salted_join
from wardlight.workspace import checkpoint

OUTREACH_WINDOW = datetime.timedelta(hours=48)

_FRIDAY = 4


def build_followup_schedule(
    scored: DataFrame, outreach_window: datetime.timedelta = OUTREACH_WINDOW
) -> DataFrame:
    """Return one row of follow-up deadlines per flagged stay.

    Stays are deduplicated to their earliest High-risk record, so re-sent records don't shift deadlines.
    Chart review is due the same day, outreach within `outreach_window`, and escalation of failed outreach on the
    next weekday after that. `open_flags` counts the facility's outreach windows that are open at `flagged_at`.
    """
    earliest_records = top_n_per_group(
        scored.where(is_high_risk()),
        ["facility_id", "patient_id", "discharge_date"],
        ["received_at", "record_id"],
        1,
    )
    since_epoch = col("received_at") - expr("TIMESTAMP_NTZ '1970-01-01'")
    epoch_micros = (
        (since_epoch.cast("decimal(20, 6)") * 10**6).cast("long").alias("moment")
    )
    flag_columns = ["record_id", "facility_id", "patient_id", "alert_priority"]
    flags = checkpoint(
        earliest_records.select(
            *flag_columns, col("received_at").alias("flagged_at"), epoch_micros
        )
    )

    # Count open windows as a running sum of open (+1) and close (-1) events. The sum is computed in time buckets
    # to avoid processing a whole facility at once.
    window_end = col("moment") + outreach_window // datetime.timedelta(microseconds=1)
    events = explode_rows(
        [{"moment": col("moment"), "change": 1}, {"moment": window_end, "change": -1}]
    )
    deltas = (
        flags.select("facility_id", events)
        .groupBy("facility_id", "moment")
        .agg(F.sum("change").alias("change"))
    )
    open_counts = with_running_totals(
        checkpoint(deltas), ["facility_id"], "moment", ["change"]
    )

    outreach_due = col("flagged_at") + lit(outreach_window)
    due_date = outreach_due.cast("date")
    days_to_next_weekday = when(
        weekday(due_date) >= _FRIDAY, 7 - weekday(due_date)
    ).otherwise(1)
    return salted_join(
        flags, open_counts, ["facility_id", "moment"], ["record_id"], "inner"
    ).select(
        *flag_columns,
        "flagged_at",
        col("flagged_at").cast("date").alias("review_due"),
        outreach_due.alias("outreach_due"),
        date_add(due_date, days_to_next_weekday).alias("escalation_due"),
        col("running_change").alias("open_flags"),
    )
