"""Vectorized upper bounds on passage similarity, used to prune candidate pairs of texts.

A pair is pruned only if `find_remaining_passages` would find no match in it, so pruning never changes the result.
"""

import numpy as np

from wardlight.llm.compact_windows import Passages, get_previous_occurrence_ends
from wardlight.llm.words import expand_group_indices

# The concatenated shingles of several texts, and the shingle count of each text.
ShingledTexts = tuple[np.ndarray, np.ndarray]

_POSITIONS_PER_BATCH = 2**14
_HASH_BITS = 40
_ROUNDING_TOLERANCE = 0.01


class RepeatBounds:
    """Prefilter for `sources` that may repeat a passage of `texts` containing a shingle flagged in `is_remaining`."""

    def __init__(
        self,
        texts: ShingledTexts,
        is_remaining: np.ndarray,
        sources: ShingledTexts,
        passages: Passages,
    ) -> None:
        shingles, self.counts = texts
        self.least = passages.min_shingles
        self.threshold = passages.threshold
        self.is_left = is_remaining
        self.origins = np.cumsum(self.counts) - self.counts
        self.hashes = _truncate_hashes(shingles)
        text_idx, pos = expand_group_indices(self.counts)
        prev_ends = get_previous_occurrence_ends(text_idx << _HASH_BITS | self.hashes)
        self.recurs = np.bincount(text_idx[prev_ends > 0], minlength=len(self.counts))
        # Count the distinct shingles in the passage starting at each position.
        prev_ends = np.maximum(prev_ends, np.arange(len(text_idx)) - self.least + 1)
        sizes = np.cumsum(np.bincount(prev_ends, minlength=len(text_idx)) - 1) + 1
        self.sizes = np.where(pos + self.least <= self.counts[text_idx], sizes, np.inf)

        text_idx, pos = expand_group_indices(sources[1])
        keys = text_idx << _HASH_BITS | _truncate_hashes(sources[0])
        order = np.argsort(keys)
        key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self.keys = keys[order[key_starts]]
        self.first_place, self.last_place = (
            op.reduceat(pos[order], key_starts) for op in (np.minimum, np.maximum)
        )
        self.source_recurs = sources[1] - np.bincount(
            self.keys >> _HASH_BITS, minlength=len(sources[1])
        )

    def may_repeat(
        self, text_indices: np.ndarray, source_indices: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the (text, source) pairs that cannot be pruned and need a full comparison."""
        batch_ids = np.cumsum(self.counts[text_indices]) // _POSITIONS_PER_BATCH
        batches = np.split(
            np.arange(len(text_indices)), np.flatnonzero(np.diff(batch_ids)) + 1
        )
        return np.concatenate(
            [
                batch[self._passing(text_indices[batch], source_indices[batch])]
                for batch in batches
            ]
        )

    def _passing(
        self, text_indices: np.ndarray, source_indices: np.ndarray
    ) -> np.ndarray:
        min_shingles = self.least
        threshold = self.threshold
        pair, pos = expand_group_indices(self.counts[text_indices])
        shingle_idx = self.origins[text_indices][pair] + pos
        flat_idx = np.arange(len(pair))
        lookup_keys = (source_indices << _HASH_BITS)[pair] | self.hashes[shingle_idx]
        key_idx = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == lookup_keys
        match_cumsum = np.cumsum(is_match)
        size = self.sizes[shingle_idx]
        overlap = (
            match_cumsum.take(flat_idx + min_shingles - 1, mode="clip")
            - match_cumsum
            + is_match
            + _ROUNDING_TOLERANCE
        )
        prev_match = np.maximum.accumulate(flat_idx * is_match)
        next_match = _find_next_set_flag(is_match)
        is_remaining = (
            self.is_left[shingle_idx]
            & (pair[prev_match] == pair)
            & (pair[next_match] == pair)
        )

        def flag_covered_remaining(is_start: np.ndarray) -> np.ndarray:
            covered = (
                np.maximum.accumulate((flat_idx + min_shingles) * is_start) > flat_idx
            )
            return is_remaining & covered & covered[prev_match] & covered[next_match]

        # A repeat must lie between matching shingles, within passages whose overlap meets the threshold.
        meets_overlap = overlap >= threshold * size
        is_covered = flag_covered_remaining(meets_overlap)
        is_candidate = np.zeros(len(text_indices), bool)
        if not is_covered.any():
            return is_candidate

        # For whole ranges and minimum-length passages, the bound also counts the source's unmatched shingles.
        source_size = (min_shingles - self.source_recurs[source_indices])[pair]
        is_candidate[
            pair[
                flag_covered_remaining(
                    meets_overlap
                    & ((1 + threshold) * overlap >= threshold * (size + source_size))
                )
            ]
        ] = True

        # A span meets the threshold if its weighted overlap exceeds the penalty for its lengths in both texts. Each
        # pair's score is offset far below the previous pair's, so the best end for a start stays within the same pair.
        score = (
            (1 + threshold) * match_cumsum
            - threshold * flat_idx
            - pair * 4.0 * (len(flat_idx) + self.last_place[key_idx].max())
        )
        end_score = np.where(
            is_match, score - threshold * self.first_place[key_idx], -np.inf
        )
        best_end_score = np.maximum.accumulate(end_score[::-1])[::-1]
        gain = best_end_score.take(
            np.maximum(_find_next_set_flag(is_covered), flat_idx + min_shingles - 1),
            mode="clip",
        )
        gain -= score - threshold * self.last_place[key_idx]
        slack = (
            1
            - threshold
            + _ROUNDING_TOLERANCE
            + (self.recurs[text_indices] + self.source_recurs[source_indices] > 0)
        )
        is_candidate[pair[is_match & np.isfinite(size) & (gain + slack[pair] >= 0)]] = (
            True
        )
        return is_candidate & (
            np.bincount(pair[is_covered], minlength=len(text_indices)) > 0
        )


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    """Truncate hashes to leave room for a text index in the high bits. Collisions only loosen the bounds."""
    return (shingles >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _find_next_set_flag(flags: np.ndarray) -> np.ndarray:
    """Return the index of the first set flag at or after each position, or the last index if there is none."""
    return np.minimum.accumulate(
        np.where(flags, np.arange(len(flags)), len(flags) - 1)[::-1]
    )[::-1]
