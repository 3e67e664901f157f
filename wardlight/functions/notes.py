"""Intervention notes: why a patient is High risk and what the coordinator should do."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from wardlight.functions.risk import Condition
from wardlight.functions.text import render_template


@dataclass(frozen=True, kw_only=True)
class NoteTemplate:
    """A note template with risk factor phrases in priority order and two fallback phrases.

    The template references the top two factors as `{first}` and `{second}`, and any column by its name.
    """

    factors: Mapping[Condition, str]
    fallbacks: tuple[str, str]
    template: str

    def leading_factors(self) -> tuple[Column, Column]:
        """Return the first two matching phrases, using plain conditionals that support codegen."""
        candidates = [
            (condition.met(), phrase) for condition, phrase in self.factors.items()
        ]
        candidates += [(lit(True), phrase) for phrase in self.fallbacks]
        first_exprs = []
        second_exprs = []
        has_prior_match = lit(False)
        for is_match, phrase in candidates:
            first_exprs.append(when(is_match, phrase))
            second_exprs.append(when(is_match & has_prior_match, phrase))
            has_prior_match |= is_match
        return coalesce(*first_exprs), coalesce(*second_exprs)

    def note(self) -> Column:
        first, second = self.leading_factors()
        return render_template(self.template, first=first, second=second)
