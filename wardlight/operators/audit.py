"""Defect counts and readmission rates of raw discharge records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from wardlight.functions.defects import defect_counts, has_binary_outcome, is_clean
from wardlight.functions.text import UNKNOWN
from wardlight.operators.ordering import top_n_per_group, with_row_index
from wardlight.operators.skew import lookup_join
from wardlight.schema import LABEL, PROBABILITY
from wardlight.workspace import checkpoint


def count_defects(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the total, per-defect and clean record counts, plus any `extra_aggs`."""
    clean_rows = count_if(is_clean()).alias("clean_rows")
    return records.agg(
        count("*").alias("total_rows"), *defect_counts(), clean_rows, *extra_aggs
    )


def audit_departments(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the record count, defect counts, readmission rate and any `extra_aggs` per department."""
    base_aggs = (
        count("*").alias("total_rows"),
        *defect_counts(),
        avg(LABEL).alias("rate"),
    )
    return records.groupBy("department").agg(*base_aggs, *extra_aggs)


def audit_summary(by_department: DataFrame) -> DataFrame:
    """Roll up `audit_departments` into one row with defect totals and the top department by readmission rate."""

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    is_eligible = col("department").isNotNull() & col("rate").isNotNull()
    top_ranked = F.min(when(is_eligible, struct(-col("rate"), "department")))
    missing_pct = try_divide(100.0 * F.sum("missing_patient_id"), F.sum("total_rows"))
    return by_department.agg(
        sum_or_zero("total_rows"),
        sum_or_zero("missing_patient_id"),
        bround(missing_pct, 2).alias("missing_patient_pct"),
        sum_or_zero("missing_readmission"),
        sum_or_zero("sentinel_bills"),
        top_ranked["department"].alias("top_department"),
    )


def rank_departments(records: DataFrame) -> DataFrame:
    """Rank departments by descending readmission `rate` over their `known` outcomes. `place` is the 1-based rank."""
    ranked = with_row_index(
        _compute_department_rates(records), _rate_desc_order(), "place"
    )
    return ranked.withColumn("place", (col("place") + 1).cast("int"))


def top_departments(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each facility's top department by readmission rate. Facilities not in `facilities` get a null name."""
    top = top_n_per_group(
        _compute_department_rates(records, "facility_id"),
        ["facility_id"],
        _rate_desc_order(),
        1,
    )
    return top.join(facilities, "facility_id", "left").select(
        "facility_id", "facility_name", "department", "known", "rate"
    )


def monthly_trend(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the readmission rate per network and discharge month, along with the previous calendar month's rate."""
    by_facility = (
        records.where(col("discharge_date").isNotNull())
        .groupBy("facility_id", discharge_month())
        .agg(
            count("*").alias("records"),
            count_if(has_binary_outcome()).alias("known"),
            count_if(col(LABEL) == 1).alias("readmitted"),
        )
    )
    by_network = (
        by_facility.join(facilities, "facility_id", "left")
        .groupBy(network_or_unknown(), "month_start")
        .agg(*[F.sum(name).alias(name) for name in ("records", "known", "readmitted")])
        .withColumn("rate", try_divide("readmitted", "known"))
    )
    window = Window.partitionBy("network").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return by_network.withColumn(
        "previous_rate", when(is_consecutive_month, lag("rate").over(window))
    )


def cleaning_loss(scored: DataFrame) -> DataFrame:
    """Compare the records that cleaning keeps and drops per facility by count, High-risk count and readmission rate."""
    conditions = {"kept": is_clean(), "dropped": ~is_clean()}
    is_high_risk = col("risk_tier") == "High"
    outcome = when(has_binary_outcome(), col(LABEL))
    return scored.groupBy("facility_id").agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
        *[
            count_if(condition & is_high_risk).alias(f"{name}_high")
            for name, condition in conditions.items()
        ],
        *[
            avg(when(condition, outcome)).alias(f"{name}_rate")
            for name, condition in conditions.items()
        ],
    )


def risk_adjusted_rates(scored: DataFrame) -> DataFrame:
    """Compare each facility's observed readmissions with those `expected` from the overall rate at each score."""
    labelled = scored.where(has_binary_outcome()).withColumn(
        "level", coalesce(PROBABILITY, lit(-1.0))
    )
    counts = count("*").alias("records"), F.sum(LABEL).alias("readmitted")
    strata = checkpoint(labelled.groupBy("facility_id", "level").agg(*counts))
    rate = F.sum("readmitted") / F.sum("records")
    record_count = col("records")
    expected_rate = col("chance")
    return (
        lookup_join(
            strata,
            strata.groupBy("level").agg(rate.alias("chance")),
            ["level"],
            ["facility_id"],
        )
        .groupBy("facility_id")
        .agg(
            F.sum(record_count).alias("records"),
            F.sum("readmitted").alias("readmitted"),
            F.sum(record_count * expected_rate).alias("expected"),
            sqrt(F.sum(record_count * expected_rate * (1 - expected_rate))).alias(
                "expected_std"
            ),
        )
        .withColumn("excess_ratio", try_divide("readmitted", "expected"))
        .withColumn("adjusted_rate", col("excess_ratio") * strata.agg(rate).scalar())
    )


def discharge_month() -> Column:
    """Return the first day of the discharge month as `month_start`."""
    return trunc("discharge_date", "month").alias("month_start")


def network_or_unknown() -> Column:
    """Return `network`, defaulting to `UNKNOWN` for independent and unlisted facilities."""
    return coalesce("network", lit(UNKNOWN)).alias("network")


def _compute_department_rates(records: DataFrame, *group_by: str) -> DataFrame:
    return (
        records.where(col("department").isNotNull() & col(LABEL).isNotNull())
        .groupBy(*group_by, "department")
        .agg(count("*").alias("known"), avg(LABEL).alias("rate"))
    )


def _rate_desc_order() -> list[Column]:
    return [desc("rate"), asc("department")]
