"""Additive risk scores, risk tiers and alert priorities."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from wardlight.functions.numbers import clip, round_half_even

# Probability thresholds for the Medium and High tiers, and the minimum prior admissions for an urgent High-risk alert.
MEDIUM_RISK_THRESHOLD = 0.40
HIGH_RISK_THRESHOLD = 0.65
URGENT_ADMISSIONS_THRESHOLD = 2

# Resolves an input name to a column: `F.col` for top-level columns, or a field accessor for structs in an array.
ColumnResolver = Callable[[str], Column]


@dataclass(frozen=True)
class AtLeast:
    """The condition `column >= minimum`. Null values never match."""

    column: str
    minimum: float

    def met(self, resolver: ColumnResolver = col) -> Column:
        return resolver(self.column) >= self.minimum


@dataclass(frozen=True)
class OneOf:
    """The condition that a column exactly matches one of `values`. Null values never match."""

    column: str
    values: tuple[str, ...]

    def met(self, resolver: ColumnResolver = col) -> Column:
        return resolver(self.column).isin(*self.values)


Condition = AtLeast | OneOf


@dataclass(frozen=True, kw_only=True)
class ScoreCard:
    """The weights of an additive score. Terms are added in the order of the fields below.

    Unlisted departments default to the `other_department` weight; if that is None, the score is null.
    """

    base: float
    per_unit: Mapping[str, float] = field(default_factory=dict)
    steps: Mapping[Condition, float]
    departments: Mapping[str, float]
    other_department: float | None = None
    bounds: tuple[float, float]
    decimals: int | None = 4

    def score(
        self, resolver: ColumnResolver = col, department_weight: Column | None = None
    ) -> Column:
        """Build the score as a single expression. `department_weight` overrides the scorecard's department weights."""
        total = lit(self.base)
        for column, weight in self.per_unit.items():
            total += resolver(column) * weight
        for condition, weight in self.steps.items():
            total += when(condition.met(resolver), weight).otherwise(0.0)
        total += (
            self._weight_of(resolver("department"))
            if department_weight is None
            else department_weight
        )
        clipped = clip(total, *self.bounds)
        return (
            clipped
            if self.decimals is None
            else round_half_even(clipped, self.decimals)
        )

    def _weight_of(self, department: Column) -> Column:
        weight_expr = when(lit(False), 0.0)
        for name, weight in self.departments.items():
            weight_expr = weight_expr.when(department == name, weight)
        return weight_expr.otherwise(self.other_department)


def threshold_tier(probability: Column) -> Column:
    """Assign a risk tier: High if >= 0.65, Medium if >= 0.40, otherwise Low. A null score is Low."""
    return (
        when(probability >= HIGH_RISK_THRESHOLD, "High")
        .when(probability >= MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def interval_tier(probability: Column) -> Column:
    """Assign a risk tier: Low in (-1, 0.40], Medium in (0.40, 0.65], High in (0.65, 1], otherwise the string 'nan'."""
    return (
        when(probability.isNull() | (probability <= -1) | (probability > 1), "nan")
        .when(probability > HIGH_RISK_THRESHOLD, "High")
        .when(probability > MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def alert_priority(tier: Column, prior_admissions: Column) -> Column:
    """Return URGENT for High-risk patients who meet the prior admissions threshold, otherwise STANDARD."""
    is_urgent = (tier == "High") & (prior_admissions >= URGENT_ADMISSIONS_THRESHOLD)
    return when(is_urgent, "URGENT").otherwise("STANDARD")
