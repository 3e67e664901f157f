"""Set operations on ranges of word positions, vectorized across texts."""

from typing import NamedTuple

import numpy as np

from wardlight.llm.words import expand_group_indices, find_true_runs

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class Ranges(NamedTuple):
    """Half-open ranges [`first`, `after`), each with a `group` index. All values are non-negative 64-bit integers."""

    group: np.ndarray
    first: np.ndarray
    after: np.ndarray

    def where(self, mask: np.ndarray) -> "Ranges":
        return Ranges(*(column[mask] for column in self))

    def covered(self, min_depth: int = 1) -> "Ranges":
        """Return the positions covered by at least `min_depth` ranges of a group, as sorted, non-adjacent ranges."""
        events = np.sort(
            np.concatenate(
                [self._edges(self.first) << 1 | 1, self._edges(self.after) << 1]
            )
        )
        edges = events >> 1
        depth = np.cumsum(2 * (events & 1) - 1)
        is_last = np.diff(edges, append=-1) != 0
        starts, ends = (
            edges[is_last][indices]
            for indices in find_true_runs(depth[is_last] >= min_depth)
        )
        return Ranges(
            starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK
        )

    def without(self, other: "Ranges") -> "Ranges":
        """Subtract `other` from these ranges within each group."""
        group, starts, ends = other.covered()
        # Swapping a range's endpoints makes it decrement the coverage depth.
        return Ranges(*map(np.append, self.covered(), (group, ends, starts))).covered()

    def lengthened(self, padding: int) -> "Ranges":
        """Extend the end of each range by `padding` positions and merge the results."""
        return self._replace(after=self.after + padding).covered()

    def clipped(self, lengths: np.ndarray) -> "Ranges":
        """Clip the ranges to the `lengths` of their groups, dropping empty ones."""
        ends = np.minimum(self.after, lengths[self.group])
        return self._replace(after=ends).where(self.first < ends)

    def overlaps(self, other: "Ranges") -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in `self` and `other` of all overlapping pairs. `self` must be sorted and disjoint."""
        first_overlap = np.searchsorted(
            self._edges(self.after), other._edges(other.first), "right"
        )
        other_idx, offsets = expand_group_indices(
            np.searchsorted(self._edges(self.first), other._edges(other.after))
            - first_overlap
        )
        return first_overlap[other_idx] + offsets, other_idx

    def flags(self, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of covered positions, where group g spans `offsets[g]` to `offsets[g + 1]`."""
        group, starts, ends = self.clipped(np.diff(offsets)).covered()
        edges = np.column_stack(
            [offsets[group] + starts, offsets[group] + ends]
        ).ravel()
        return np.repeat(
            np.arange(len(edges) + 1) % 2 == 1,
            np.diff(edges, prepend=0, append=offsets[-1]),
        )

    def _edges(self, positions: np.ndarray) -> np.ndarray:
        return self.group << _POSITION_BITS | positions
