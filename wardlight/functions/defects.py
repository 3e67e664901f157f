"""Checks for the three data quality defects that exclude a discharge record from care workflows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from wardlight.schema import LABEL

# Sentinel value that billing systems send when the amount is unavailable.
BILLING_ERROR_CODE = -9999


def is_missing_patient_id() -> Column:
    """Check for a null patient id, which prevents follow-up. A blank string is not treated as missing."""
    return col("patient_id").isNull()


def is_missing_outcome() -> Column:
    """Check whether the readmission label is null."""
    return col(LABEL).isNull()


def sentinel_bill() -> Column:
    """Check whether the bill equals the billing error code. Returns false, not null, for a null bill."""
    return col("total_bill_usd").eqNullSafe(float(BILLING_ERROR_CODE))


def is_clean() -> Column:
    """Check that the record has none of the three defects. Never returns null."""
    return ~(is_missing_patient_id() | is_missing_outcome() | sentinel_bill())


def has_binary_outcome() -> Column:
    """Check that the label is 0 or 1, so the record can be used for training and evaluation."""
    return col(LABEL).isin(0, 1)


def defect_counts() -> list[Column]:
    """Return one count aggregate per defect. A record may be counted in all three."""
    return [
        count_if(is_missing_patient_id()).alias("missing_patient_id"),
        count_if(is_missing_outcome()).alias("missing_readmission"),
        count_if(sentinel_bill()).alias("sentinel_bills"),
    ]
