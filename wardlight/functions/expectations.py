"""Column-level data quality rules.

A rule's `verdict` is true if the value passes, false if it fails, and null if the rule can't be evaluated
because the value is null. Each report decides whether a null result counts as passing.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class NotNull:
    """Expect the value to be non-null."""

    column: str

    def verdict(self, value: Column) -> Column:
        return value.isNotNull()


@dataclass(frozen=True)
class Between:
    """Expect the value to be within inclusive bounds. An infinite bound leaves that side unbounded."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def verdict(self, value: Column) -> Column:
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class InSet:
    """Expect the value to exactly match one of the allowed values."""

    column: str
    allowed: tuple

    def verdict(self, value: Column) -> Column:
        return when(value.isNotNull(), value.isin(*self.allowed))


Rule = NotNull | Between | InSet
