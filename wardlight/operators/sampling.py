"""Deterministic random samples and splits that don't depend on input order or partitioning.

Each record's random draw is a 64-bit hash of its `record_id`, and a sample is the records with the lowest draws.
The hash is one-to-one on a bigint, so unique ids never collide.
"""

import operator
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wardlight.functions.defects import BILLING_ERROR_CODE
from wardlight.operators.ordering import top_n_per_group
from wardlight.schema import LABEL

SEED = 42

# Sizes of the three chart-review samples, and counts of the three injected defects per 300 records.
AUDIT_SAMPLE_SIZES = (25, 30, 15)
DEFECTS_PER_300 = {"missing_id": 25, "missing_label": 30, "sentinel_bill": 15}

_BITS_PER_PASS = 12
_DRAWS_IN_LAST_PASS = 20_000


def random_draw(purpose: str, seed: int = SEED) -> Column:
    """Return a seeded hash of `record_id`. Draws for different purposes are independent even with the same seed."""
    return xxhash64(lit(f"{purpose}:{seed}"), "record_id")


def bernoulli_sample(
    records: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep each record with probability `fraction`, independently of the other records."""
    return records.where(
        shiftrightunsigned(random_draw("sample", seed), 11) < int(fraction * 2**53)
    )


def disjoint_samples(
    records: DataFrame,
    group_by: Sequence[str],
    sizes: Sequence[int] = AUDIT_SAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Draw small samples without replacement from every group, numbered by `sample_no` from 1.

    A group with too few records fills the samples in order until its records run out.
    """
    end_ranks = list(accumulate(sizes))
    sampled = top_n_per_group(
        records, group_by, [random_draw("audit", seed)], end_ranks[-1]
    )
    sample_no = coalesce(
        *[when(col("place") <= end_rank, i) for i, end_rank in enumerate(end_ranks, 1)]
    )
    return sampled.withColumn("sample_no", sample_no).drop("place")


def with_stratified_split(
    records: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for `test_fraction` of each outcome, rounded to the nearest record, and 'train' for the rest.

    Records whose outcome is neither 0 nor 1 get 'none'.
    """
    outcome = when(col(LABEL).isin(0, 1), col(LABEL) == 1)
    group = _assign_exact_size_groups(
        records,
        random_draw("split", seed),
        outcome,
        lambda n: [round(n * test_fraction)],
    )
    return records.withColumn(
        "split",
        when(outcome.isNull(), "none").when(group == 0, "test").otherwise("train"),
    )


def inject_defects(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Inject each defect type into a disjoint, exactly sized subset of the records, and store its name in `defect`."""
    group = _assign_exact_size_groups(
        records,
        random_draw("defects", seed),
        lit(True),
        lambda n: [n * rate // 300 for rate in DEFECTS_PER_300.values()],
    )
    defect = col("defect")
    tagged = records.withColumn(
        "defect", coalesce(get(lit(list(DEFECTS_PER_300)), group), lit("none"))
    )
    return tagged.withColumns(
        {
            "patient_id": when(defect != "missing_id", col("patient_id")),
            LABEL: when(defect != "missing_label", col(LABEL)),
            "total_bill_usd": when(
                defect == "sentinel_bill", BILLING_ERROR_CODE
            ).otherwise(col("total_bill_usd")),
        }
    )


@dataclass
class _CutoffSearch:
    """Radix select state for a stratum's `rank`-th lowest draw among the `size` draws from `low` to `high`."""

    stratum: bool
    group: int
    rank: int
    size: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrow(self, bucket_counts: dict[int, int], shift: int) -> None:
        """Narrow the range to the bucket holding the target draw. `bucket_counts` is keyed by `draw >> shift`."""
        buckets_in_range = sorted(
            bucket
            for bucket in bucket_counts
            if self.low <= bucket << shift <= self.high
        )
        end_ranks = list(
            accumulate(bucket_counts[bucket] for bucket in buckets_in_range)
        )
        index = bisect_left(end_ranks, self.rank)
        self.size = bucket_counts[buckets_in_range[index]]
        self.rank -= end_ranks[index] - self.size
        self.low = buckets_in_range[index] << shift
        self.high = self.low + 2**shift - 1


def _assign_exact_size_groups(
    records: DataFrame,
    draw: Column,
    stratum: Column,
    get_sizes: Callable[[int], Sequence[int]],
) -> Column:
    """Return a zero-based id for disjoint random groups with exactly `get_sizes(n)` of a stratum's n records.

    `stratum` is a boolean, or null for excluded records. Cutoffs are found by radix select, so only counts are sorted
    or shuffled: each pass counts the draws around a cutoff in 4096 buckets, and three passes handle 10^11 records.
    """

    def count_buckets(condition: Column, shift: int) -> dict[bool, dict[int, int]]:
        bucket_counts = defaultdict(dict)
        for value, bucket, count in (
            records.where(condition)
            .groupBy(stratum, shiftright(draw, shift))
            .count()
            .collect()
        ):
            bucket_counts[value][bucket] = count
        return bucket_counts

    shift = 64 - _BITS_PER_PASS
    bucket_counts = count_buckets(stratum.isNotNull(), shift)
    stratum_totals = {
        value: sum(counts.values()) for value, counts in bucket_counts.items()
    }
    cutoffs = [
        _CutoffSearch(value, group, end_rank, total)
        for value, total in stratum_totals.items()
        for group, end_rank in enumerate(accumulate(get_sizes(total)))
        if end_rank > 0
    ]
    unresolved = cutoffs
    while True:
        for cutoff in unresolved:
            cutoff.narrow(bucket_counts[cutoff.stratum], shift)
        unresolved = [cutoff for cutoff in unresolved if cutoff.rank < cutoff.size]
        if not unresolved or shift == 0:
            break
        fits_last_pass = all(
            cutoff.size <= _DRAWS_IN_LAST_PASS for cutoff in unresolved
        )
        shift = 0 if fits_last_pass else max(shift - _BITS_PER_PASS, 0)
        range_filters = [
            (stratum == cutoff.stratum) & draw.between(cutoff.low, cutoff.high)
            for cutoff in unresolved
        ]
        bucket_counts = count_buckets(reduce(operator.or_, range_filters), shift)

    group_exprs = [
        when((stratum == cutoff.stratum) & (draw <= cutoff.high), cutoff.group)
        for cutoff in cutoffs
    ]
    return coalesce(*group_exprs, lit(None).cast("int"))
