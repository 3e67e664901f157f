"""Signature generation for the partition-based set similarity join (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into segments. Two sets
that meet the Jaccard threshold differ in at most H shingles. If each segment is allocated 0, 1 or 2 units, H + 1 in
total, then by the pigeonhole principle some segment has fewer differing shingles than units. The sets therefore
match exactly in a one-unit segment, or match after deleting at most one shingle in a two-unit segment.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardlight.llm.words import Words, distinct, mix64, split_by_counts, salt_hashes

SKETCH_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: sets of `width`-word shingles with a Jaccard similarity of at least `threshold`."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )

    @cached_property
    def band_tops(self) -> list[int]:
        """The maximum set size of each band. Bands are wide enough that near-duplicates are at most one band apart."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(Fraction(3, 2), 1 / self.threshold))
            )
        return upper_bounds

    def units(self, size):
        """Return the maximum Hamming distance between a set of this size and any near-duplicate, plus one."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
            + 1
        )

    def segments(self, band_max: int) -> int:
        """Return a band's segment count, slightly above its unit count so that sets can skip frequent signatures."""
        return self.units(band_max) * 11 // 10 + 2

    def bands(self, size: int) -> list[int]:
        """Return the upper bounds of a set's home band and, if it could contain a near-duplicate, the band below."""
        home_idx = bisect_left(self.band_tops, size)
        upper_bounds = self.band_tops[max(home_idx - 1, 0) : home_idx + 1][::-1]
        return [
            band_max
            for band_max in upper_bounds
            if 0
            < size * self.threshold.numerator
            <= band_max * self.threshold.denominator
        ]

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        return [
            distinct(shingles)
            for shingles in split_by_counts(*Words.split(texts).shingles(self.width))
        ]

    def links(self, left_text: str, right_text: str) -> bool:
        """Check whether two texts meet the Jaccard threshold, comparing exact word shingles rather than hashes."""
        left_shingles = self._shingles(left_text)
        right_shingles = self._shingles(right_text)
        overlap = len(left_shingles & right_shingles)
        return overlap > 0 and overlap >= self.threshold * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )


@dataclass(frozen=True)
class Partition:
    """A document's shingle set, partitioned into the segments of one band."""

    doc_id: int
    is_home: bool
    units: int
    shingles: np.ndarray
    segment_of: np.ndarray
    sums: np.ndarray

    def subset_keys(self) -> np.ndarray:
        """Return a join key for each segment's subset of shingles, including empty segments."""
        return mix64(self.sums).view(np.int64)

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the join key of its segment with that shingle removed."""
        return mix64(self.sums[self.segment_of] - self.shingles).view(np.int64)


def iter_partitions(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Partition]:
    """Yield a `Partition` for each band of each text in the batch. Texts without shingles are skipped."""
    seeds_by_band: dict[int, np.ndarray] = {}
    for doc_id, shingles in zip(
        batch["doc_id"].to_pylist(), similarity.hashed_sets(batch["text"]), strict=True
    ):
        for band_max in similarity.bands(len(shingles)):
            if band_max not in seeds_by_band:
                seeds_by_band[band_max] = salt_hashes(
                    np.arange(similarity.segments(band_max), dtype=np.uint64), band_max
                )
            hash_sums = seeds_by_band[band_max].copy()
            segment_ids = ((shingles >> 32) * np.uint64(len(hash_sums)) >> 32).astype(
                np.int32
            )
            np.add.at(hash_sums, segment_ids, shingles)
            units = similarity.units(min(len(shingles), band_max))
            yield Partition(
                doc_id,
                len(shingles) <= band_max,
                units,
                shingles,
                segment_ids,
                hash_sums,
            )


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a 512-bit sketch by flipping one bit per shingle. Sketch Hamming distance lower-bounds that of the sets."""
    num_bits = 64 * SKETCH_WORDS
    return np.packbits(
        np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).view(np.int64)
