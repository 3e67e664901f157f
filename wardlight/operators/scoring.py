"""Rule-based risk scores and tiers for discharge records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wardlight.frames import with_non_inlined_columns
from wardlight.functions.numbers import nan_to_null
from wardlight.functions.risk import ScoreCard, alert_priority, threshold_tier
from wardlight.operators.skew import lookup_join
from wardlight.presets import DEFAULT_SCORE, UNLISTED_DEPARTMENT_WEIGHT
from wardlight.schema import PROBABILITY

Tiering = Callable[[Column], Column]

_WEIGHT_JOIN_KEYS = ["facility_id", "department"]


class UnmappedDepartmentError(ValueError):
    """Raised in strict mode when a hospital and department pair has no weight."""


def with_tiers(scored: DataFrame, tiering: Tiering = threshold_tier) -> DataFrame:
    """Add `risk_tier` and `alert_priority` to records that have a `readmission_probability`."""
    return scored.withColumn("risk_tier", tiering(col(PROBABILITY))).withColumn(
        "alert_priority", alert_priority(col("risk_tier"), col("prev_admissions_12m"))
    )


def score_by_rules(
    records: DataFrame, scorecard: ScoreCard = DEFAULT_SCORE
) -> DataFrame:
    """Add `readmission_probability`, `risk_tier` and `alert_priority` using a scorecard."""
    return with_tiers(
        with_non_inlined_columns(records, **{PROBABILITY: scorecard.score()})
    )


def score_by_facility_weights(
    records: DataFrame,
    weights: DataFrame,
    scorecard: ScoreCard = DEFAULT_SCORE,
    default_weight: float = UNLISTED_DEPARTMENT_WEIGHT,
) -> DataFrame:
    """Score records with each hospital's `listed_weight` for the department, falling back to `default_weight`."""
    weighted = lookup_join(
        records, _get_valid_weights(weights), _WEIGHT_JOIN_KEYS, ["record_id"]
    )
    score = scorecard.score(
        department_weight=coalesce("listed_weight", lit(default_weight))
    )
    return with_tiers(with_non_inlined_columns(weighted, **{PROBABILITY: score}))


def find_unmapped_departments(
    records: DataFrame, weights: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the hospital and department pairs without a weight. With `strict`, raise an error if there are any."""
    pairs = records.groupBy(*_WEIGHT_JOIN_KEYS).agg(
        count("*").alias("records"), F.min("record_id").alias("first_record_id")
    )
    unmapped = pairs.join(_get_valid_weights(weights), _WEIGHT_JOIN_KEYS, "left_anti")
    if strict and (pair := unmapped.orderBy("first_record_id").first()):
        raise UnmappedDepartmentError(
            f"Hospital {pair.facility_id} has no weight for department {pair.department!r} "
            f"(record {pair.first_record_id})."
        )
    return unmapped


def tier_counts() -> list[Column]:
    """Return aggregate expressions that count the records in each risk tier, with 0 for an empty tier."""
    return [
        count_if(col("risk_tier") == tier).alias(f"{tier.lower()}_count")
        for tier in ("High", "Medium", "Low")
    ]


def _get_valid_weights(weights: DataFrame) -> DataFrame:
    listed_weights = weights.select(
        *_WEIGHT_JOIN_KEYS, nan_to_null(col("weight")).alias("listed_weight")
    )
    return listed_weights.where(col("listed_weight").isNotNull())
