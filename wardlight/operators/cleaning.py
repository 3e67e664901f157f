"""Discharge record cleaning and row-level validation of IDs and dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    lit,
    lpad,
    regexp_extract,
    row_number,
    unix_date,
    when,
)

from wardlight.functions.defects import is_clean

PATIENT_ID_DIGITS = 10


def clean(records: DataFrame) -> DataFrame:
    """Drop records with a missing patient ID, a missing outcome or the billing sentinel. Does not deduplicate."""
    return records.where(is_clean())


def discharge_order() -> list[Column]:
    """Return the sort keys for the clean table and worklists: discharge date (nulls last), patient ID, record ID."""
    return [asc_nulls_last("discharge_date"), asc("patient_id"), asc("record_id")]


def get_first_records(records: DataFrame, n: int) -> DataFrame:
    """Return the first `n` records in discharge order with a `row_index`. Each task emits at most `n` rows."""
    row_index = row_number().over(Window.orderBy(*discharge_order())).cast("long") - 1
    return (
        records.orderBy(*discharge_order()).limit(n).withColumn("row_index", row_index)
    )


def find_stay_date_problems(records: DataFrame) -> DataFrame:
    """Return records whose dates or length of stay are missing or inconsistent, adding `problem` and `days_off`."""
    stay_days = unix_date("discharge_date").cast("long") - unix_date("admit_date")
    diff_days = stay_days - col("length_of_stay")
    problem = (
        when(diff_days.isNull(), "missing")
        .when(stay_days < 0, "reversed")
        .when(diff_days != 0, "mismatch")
    )
    return records.withColumns({"problem": problem, "days_off": diff_days}).where(
        col("problem").isNotNull()
    )


def suggest_patient_id_repairs(
    records: DataFrame, digits: int = PATIENT_ID_DIGITS
) -> DataFrame:
    """Return records whose ID isn't 'P' plus `digits` digits, with a `repaired_id` if only the formatting is wrong."""
    patient_id = col("patient_id")
    numeric_part = regexp_extract(
        patient_id, rf"\A *+[Pp]([0-9]{{1,{digits}}}) *+\z", 1
    )
    repaired_id = when(
        numeric_part != "", concat(lit("P"), lpad(numeric_part, digits, "0"))
    )
    return records.where(~patient_id.rlike(rf"\AP[0-9]{{{digits}}}\z")).withColumn(
        "repaired_id", repaired_id
    )
