"""Monitoring of outages and digest coverage gaps caused by failed, late or stale feed files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    row_number,
    sha2,
    size,
    unhex,
    when,
)

from wardlight.operators.feed_gate import (
    BLOCKED,
    OK,
    apply_quality_gate,
    has_status,
    is_from_yesterday,
)
from wardlight.sources.feed_text import map_rows


def find_outages(files: DataFrame, facilities: DataFrame) -> DataFrame:
    """Find each listed facility's runs of days without an accepted file, within the date range of `files`.

    Outages are the gaps between covered days, so no date spine is needed. The window input has at most one row
    per facility and day.
    """
    first_day = files.agg(F.min("run_date")).scalar()
    last_day = files.agg(F.max("run_date")).scalar()
    facility_ids = facilities.select("facility_id")
    delivery_days = (
        apply_quality_gate(files)
        .groupBy("facility_id", "run_date")
        .agg(bool_or(has_status(OK)).alias("covered"))
        .join(facility_ids, "facility_id")
    )
    # Add a covered sentinel day just after the date range to close each facility's trailing outage.
    sentinel_days = facility_ids.withColumns(
        {"run_date": date_add(last_day, 1), "covered": lit(True)}
    )

    window = Window.partitionBy("facility_id").orderBy("run_date")
    covered_days = (
        delivery_days.unionByName(sentinel_days)
        .withColumn("delivery_no", row_number().over(window))
        .where("covered")
    )
    gaps = covered_days.withColumns(
        {
            "covered_before": lag("run_date").over(window),
            "failed_days": col("delivery_no")
            - lag("delivery_no", 1, 0).over(window)
            - 1,
        }
    ).withColumn("first_day", coalesce(date_add("covered_before", 1), first_day))
    outage_days = datediff("run_date", "first_day")
    return gaps.where(outage_days > 0).select(
        "facility_id",
        "first_day",
        date_sub("run_date", 1).alias("last_day"),
        outage_days.alias("outage_days"),
        (outage_days - col("failed_days")).alias("silent_days"),
    )


def digest_coverage(files: DataFrame) -> DataFrame:
    """Count scored rows, blocked rows, rows from other days and stale files per facility and run date.

    A file is stale if the facility sent the same body on an earlier day. Bodies are compared by their
    SHA-256 hash, so only the hash and a few counts per file are shuffled.
    """
    from_yesterday = array_remove(map_rows(is_from_yesterday), False)
    row_counts = {
        "total_rows": col("total_rows"),
        "blocked_rows": when(has_status(BLOCKED), col("total_rows")).otherwise(0),
        "scored_rows": when(has_status(OK), size(from_yesterday)).otherwise(0),
    }
    row_count_aggs = [F.sum(name).alias(name) for name in row_counts]
    by_content_hash = (
        apply_quality_gate(files)
        .withColumns({**row_counts, "content": unhex(sha2("body", 256))})
        .select("file_id", "facility_id", "run_date", "content", *row_counts)
        .distinct()
        .groupBy("facility_id", "content", "run_date")
        .agg(count("*").alias("files"), *row_count_aggs)
    )
    first_seen_date = F.min("run_date").over(
        Window.partitionBy("facility_id", "content")
    )
    is_stale = (col("total_rows") > 0) & (col("run_date") > first_seen_date)
    return (
        by_content_hash.withColumn(
            "stale_files", when(is_stale, col("files")).otherwise(0)
        )
        .groupBy("facility_id", "run_date")
        .agg(
            F.sum("files").alias("files"),
            F.sum("stale_files").alias("stale_files"),
            *row_count_aggs
        )
        .withColumn(
            "other_day_rows",
            col("total_rows") - col("blocked_rows") - col("scored_rows"),
        )
        .drop("total_rows")
    )
