"""Training, persistence and scoring for the gradient-boosted readmission model."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlight.frames import create_literal_df, with_non_inlined_columns
from wardlight.functions.defects import has_binary_outcome
from wardlight.functions.numbers import round_half_even
from wardlight.functions.risk import ScoreCard
from wardlight.model.boosting import Ensemble
from wardlight.model.encoding import CODE_COLUMNS, Encoding
from wardlight.operators.sampling import SEED, with_stratified_split
from wardlight.schema import LABEL, PROBABILITY
from wardlight.sources.files import glob_paths
from wardlight.sources.tables import write_table
from wardlight.workspace import checkpoint

logger = logging.getLogger(__name__)

# Boosting runs three Spark jobs per tree, so tasks should be neither trivial nor too large to cache.
_MIN_PATTERNS_PER_TASK = 20_000
_MAX_PATTERNS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the tree ensemble."""

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = SEED


DEFAULT_BOOSTING_PARAMS = Boosting()


@dataclass(frozen=True)
class ReadmissionModel:
    """A fitted tree ensemble and its feature encoding.

    If the training data didn't contain both classes, `trees` is None and every record is scored as `base_rate`.
    """

    encoding: Encoding
    trees: Ensemble | None
    base_rate: float

    def score(self, records: DataFrame, decimals: int | None = 4) -> DataFrame:
        """Add `readmission_probability`. Records with missing values or unseen categories are still scored."""
        features_df = records
        probability = lit(self.base_rate)
        if self.trees is not None:
            features_df = self.encoding.with_codes(records)
            probability = self.trees.probability()
        if decimals is not None:
            probability = round_half_even(probability, decimals)
        return with_non_inlined_columns(
            features_df, **{PROBABILITY: probability}
        ).select(*records.columns, PROBABILITY)

    def typical_inputs(self) -> dict[str, float | str]:
        """Return each feature's median or mode, used as the reference value in explanations."""
        return self.encoding.typical

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to `path`, which must not hold a complete model. The summary is written last as a completion marker."""
        self.encoding.save(f"{path}/encoding")
        if self.trees is not None:
            self.trees.save(spark, f"{path}/trees")
        summary = {"has_trees": self.trees is not None, "base_rate": self.base_rate}
        write_table(create_literal_df(spark, [summary]), f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReadmissionModel | None":
        """Load the model saved at `path`, or return None if it is missing or incomplete."""
        if not glob_paths(spark, f"{path}/summary/part-*"):
            return None
        has_trees, base_rate = spark.read.parquet(f"{path}/summary").first()
        trees = Ensemble.load(spark, f"{path}/trees") if has_trees else None
        return cls(Encoding.load(spark, f"{path}/encoding"), trees, base_rate)


@dataclass(frozen=True)
class RuleFallbackScorer:
    """A rule-based fallback for jobs that must raise alerts even when there is no usable training data."""

    card: ScoreCard

    def score(self, records: DataFrame, decimals: int | None = 4) -> DataFrame:
        """Add `readmission_probability`. The scorecard controls rounding, so `decimals` is ignored."""
        return with_non_inlined_columns(records, **{PROBABILITY: self.card.score()})


Scorer = ReadmissionModel | RuleFallbackScorer


def fit(
    train_df: DataFrame, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> ReadmissionModel:
    """Fit the model on records labelled 0 or 1. It predicts a constant unless both classes are present.

    Records with the same bin codes and label are aggregated into one weighted row, called a pattern. Training
    iterates only over the patterns, whose count levels off as the dataset grows.
    """
    labelled_df = train_df.where(has_binary_outcome())
    encoding = Encoding.learn(labelled_df)
    patterns_df = checkpoint(
        encoding.with_codes(labelled_df).groupBy(*CODE_COLUMNS, LABEL).count()
    )
    class_counts = (
        patterns_df.groupBy(LABEL)
        .agg(count("*").alias("patterns"), F.sum("count").alias("records"))
        .collect()
    )
    base_rate = (1 + sum(row.records * row[LABEL] for row in class_counts)) / (
        2 + sum(row.records for row in class_counts)
    )
    if len(class_counts) < 2:
        logger.warning(
            "The training records don't have both outcomes, so no trees can be fitted."
        )
        return ReadmissionModel(encoding, None, base_rate)

    num_partitions = _get_num_training_tasks(
        train_df.sparkSession, sum(row.patterns for row in class_counts)
    )
    # Floating-point sums depend on order, so sort to get the same trees regardless of the input's partitioning.
    sorted_df = patterns_df.repartition(
        num_partitions, *CODE_COLUMNS
    ).sortWithinPartitions(*CODE_COLUMNS, LABEL)
    trees = Ensemble.fit(
        checkpoint(sorted_df),
        boosting.trees,
        boosting.depth,
        boosting.learning_rate,
        boosting.seed,
    )
    return ReadmissionModel(encoding, trees, base_rate)


def fit_with_holdout(
    records: DataFrame, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> tuple[ReadmissionModel, DataFrame]:
    """Fit on a stratified 80% training split. Return the model and the records with a `split` column."""
    split_df = with_stratified_split(records, seed=boosting.seed)
    return fit(split_df.where(col("split") == "train"), boosting), split_df


def load_or_fit(
    records: DataFrame, path: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> ReadmissionModel:
    """Load the model saved at `path`. If there is none, first fit one on 80% of the records and save it."""
    spark = records.sparkSession
    if saved_model := ReadmissionModel.load(spark, path):
        return saved_model
    model, _ = fit_with_holdout(records, boosting)
    model.save(spark, path)
    return ReadmissionModel.load(spark, path)


def _get_num_training_tasks(spark: SparkSession, patterns: int) -> int:
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(patterns / _MIN_PATTERNS_PER_TASK),
    )
    return max(parallel_tasks, math.ceil(patterns / _MAX_PATTERNS_PER_TASK))
