"""Reproducible random samples and splits of discharges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.functions.defects import has_binary_outcome
from wardlight.operators import sampling
from wardlight.operators.cleaning import clean
from wardlight.schema import LABEL
from wardlight.sources.tables import read_discharges


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Create an exact 80/20 train/test split of clean discharges, stratified by label."""
    labelled_df = clean(read_discharges(spark, data_dir)).where(has_binary_outcome())
    split_df = sampling.with_stratified_split(labelled_df, seed=seed)
    return split_df.select("record_id", col(LABEL).alias("label"), "split")


def approx_stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = sampling.SEED
) -> DataFrame:
    """Sample approximately `fraction` of each label class in a single scan; sample sizes are not exact."""
    labelled_df = clean(read_discharges(spark, data_dir)).where(has_binary_outcome())
    return sampling.bernoulli_sample(labelled_df, fraction, seed).select(
        "record_id", col(LABEL).alias("label")
    )


def disjoint_audit_samples(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Draw three disjoint samples of 25, 30 and 15 raw records per facility for chart review."""
    discharges = read_discharges(spark, data_dir).select("record_id", "facility_id")
    return sampling.disjoint_samples(discharges, ["facility_id"], seed=seed)


def defect_injection_drill(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Inject known numbers of defects into clean records to verify that the quality checks detect exactly those."""
    injected_df = sampling.inject_defects(clean(read_discharges(spark, data_dir)), seed)
    return injected_df.select(
        "record_id", "defect", "patient_id", "total_bill_usd", LABEL
    )
