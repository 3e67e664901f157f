"""Compact windows (Peng, Wang and Deng, 2023): one record for all passages of a text that share a min-hash.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its subtree, and therefore the
min-hash of every passage in that subtree that contains the node. Subtrees shorter than a passage are pruned,
which leaves about two nodes per passage length for each hash function.

Positions are word offsets. A passage is identified by its start position and is `Passages.min_words` long unless
stated otherwise.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlight.llm.ranges import Ranges
from wardlight.llm.words import Span, Words, distinct, merge_spans, salt_hashes

_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_STARTS_PER_BATCH = 4096
_TRUE_RUN_PATTERN = re.compile(b"\x01+")


@dataclass(frozen=True)
class Passages:
    """Configuration for near-duplicate passage detection.

    Two passages of at least `min_words` words are near-duplicates if their sets of `width`-word shingles have a
    Jaccard similarity of at least `threshold`. They are compared immediately if `votes` of their `hashes`
    min-hashes first occur in the same document. Otherwise, one matching min-hash is still enough to detect them.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.width < self.min_words
            and 0 < self.votes <= self.hashes
            and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Need 0 < width < min_words, 0 < votes <= hashes and 0 < threshold <= 1."
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.width + 1


class Matches(NamedTuple):
    """Min-hash matches in columnar form, with one 64-bit value per match in each field.

    For one hash `function`, the passages starting from `first` to `last` share a min-hash with other texts. It
    first occurs in document `source_id`, at a relative offset of `shift`. `is_single` indicates that its shingle
    occurs only once in this text, so the shift is unambiguous.
    """

    source_id: np.ndarray
    shift: np.ndarray
    first: np.ndarray
    last: np.ndarray
    function: np.ndarray
    is_single: np.ndarray


class Repeat(NamedTuple):
    """A near-duplicate word range, its source range (both end-exclusive), and their shingle Jaccard similarity."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def find_cartesian_nodes(
    hashes: np.ndarray, counts: np.ndarray, min_size: int
) -> np.ndarray:
    """Return (text index, node, subtree start, subtree end) rows for subtrees of at least `min_size` hashes.

    The trees of all texts are traversed together, level by level. Ties are broken by hashed position, which keeps
    the tree shallow for repetitive text.
    """
    offsets = np.cumsum(counts) - counts
    positions = np.arange(len(hashes), dtype=np.uint32)
    positions -= np.repeat(offsets.astype(np.uint32), counts)
    positions *= np.uint32(_HASH_MULTIPLIER)
    ranks = np.zeros(len(hashes) + 1, np.uint64)
    np.bitwise_and(hashes, ~_LOW_32_MASK, out=ranks[:-1])
    ranks[:-1] |= positions
    text_idx = np.arange(len(counts))
    start = np.zeros_like(counts)
    end = counts
    levels = [np.zeros((0, 4), np.int64)]
    while (large_enough := end - start >= min_size).any():
        text_idx = text_idx[large_enough]
        start = start[large_enough]
        end = end[large_enough]
        minima = np.minimum.reduceat(
            ranks, _interleave(offsets[text_idx] + start, offsets[text_idx] + end)
        )[::2]
        node = (minima * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).astype(
            np.int64
        )
        levels.append(np.column_stack([text_idx, node, start, end]))
        text_idx = np.repeat(text_idx, 2)
        start = _interleave(start, node + 1)
        end = _interleave(node, end)
    return np.concatenate(levels)


def compact_windows(batch: pa.RecordBatch, passages: Passages) -> dict[str, np.ndarray]:
    """Build one compact window per hash function and tree node, with its min-hash `key` and position `place`.

    A window covers `starts` consecutive start positions, beginning at `place - back`. The key modulo
    `passages.hashes` identifies the hash function.
    """
    shingles, counts = Words.split(batch["text"]).shingles(passages.width)
    offsets = np.cumsum(counts) - counts
    min_shingles = passages.min_shingles
    text_shingle_keys = shingles + np.repeat(
        np.arange(len(counts), dtype=np.uint64), counts
    )
    sorted_keys = np.sort(text_shingle_keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]

    parts = []
    for hash_idx in range(passages.hashes):
        text_idx, position, start, end = find_cartesian_nodes(
            salt_hashes(shingles, hash_idx), counts, min_shingles
        ).T
        first = np.maximum(start, position - min_shingles + 1)
        last = np.minimum(position, end - min_shingles)
        parts.append(
            {
                "key": (shingles[offsets[text_idx] + position] >> 8).view(np.int64)
                * passages.hashes
                + hash_idx,
                "doc_id": batch["doc_id"].to_numpy()[text_idx],
                "place": position,
                "back": position - first,
                "starts": last - first + 1,
                "is_single": ~_isin(
                    text_shingle_keys[offsets[text_idx] + position], duplicate_keys
                ),
            }
        )
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def join_intervals(
    doc_ids: np.ndarray, text_idx: np.ndarray, matches: Matches, passages: Passages
) -> dict:
    """Return the `candidates` to verify and the `suspect`, `shared` and `earlier` start ranges per document.

    `text_idx` maps each match to an index in `doc_ids`. Matches with the same source and a similar shift form one
    alignment. Windows of the same hash function never overlap, so `votes` overlapping windows in an alignment
    mean that as many min-hashes agree. An exact duplicate matches on all its min-hashes; such starts are `suspect`
    unless enough of the matches point to this same position as the source. Start ranges with any matching min-hash
    are `shared`, and also `earlier` if the min-hash occurs in an earlier text.
    """
    text_idx, *fields = _distinct_rows(text_idx, *matches)
    matches = Matches(*fields)
    starts = Ranges(text_idx, matches.first, matches.last + 1)
    is_earlier = matches.source_id != doc_ids[text_idx]
    earlier = starts.where(is_earlier)
    self_matches = starts.where(~is_earlier & (matches.is_single > 0))
    suspect = starts.covered(passages.hashes).without(
        self_matches.covered(passages.votes)
    )
    list_columns = {
        "candidates": _build_candidates(
            earlier, matches.source_id[is_earlier], matches.shift[is_earlier], passages
        )
    }
    for kind, ranges in (
        ("suspect", suspect),
        ("shared", starts.covered()),
        ("earlier", earlier.covered()),
    ):
        list_columns[kind] = ranges.group, {
            "first": ranges.first,
            "after": ranges.after,
        }
    return {"doc_id": doc_ids} | {
        name: _group_into_lists(
            group_ids, len(doc_ids), pa.record_batch(columns).to_struct_array()
        )
        for name, (group_ids, columns) in list_columns.items()
    }


def _build_candidates(
    starts: Ranges, source_ids: np.ndarray, shifts: np.ndarray, passages: Passages
) -> tuple[np.ndarray, dict]:
    """Return each candidate's text index and fields. Matches must be sorted by text, source and shift."""
    max_shift_gap = math.ceil((1 - passages.threshold) * passages.min_shingles)
    is_new = np.ones(len(shifts), bool)
    is_new[1:] = (
        (np.diff(starts.group) > 0)
        | (source_ids[1:] != source_ids[:-1])
        | (np.diff(shifts) > max_shift_gap)
    )
    aligned = starts._replace(group=np.cumsum(is_new) - 1)
    candidates = aligned.covered(passages.votes).lengthened(passages.min_words - 1)
    candidate_idx, match_idx = candidates.overlaps(aligned)
    candidate_idx, shifts = _distinct_rows(candidate_idx, shifts[match_idx])
    first_match_idx = np.flatnonzero(is_new)[candidates.group]
    shift_lists = _group_into_lists(candidate_idx, len(first_match_idx), shifts)
    offsets = shift_lists.offsets.to_numpy()
    return starts.group[first_match_idx], {
        "source_id": source_ids[first_match_idx],
        "source_start": np.maximum(candidates.first + shifts[offsets[:-1]], 0),
        "source_end": candidates.after + shifts[offsets[1:] - 1],
        "start": candidates.first,
        "end": candidates.after,
        "shifts": shift_lists,
    }


def find_exact_match_starts(
    target: np.ndarray, source: np.ndarray, shift: int, passages: Passages
) -> list[Span]:
    """Return the start ranges of passages in `target` that match `source` exactly at relative offset `shift`."""
    start = max(-shift, 0)
    end = min(len(target), len(source) - shift)
    runs = (
        _find_true_runs(target[start:end] == source[start + shift : end + shift])
        if start < end
        else []
    )
    min_shingles = passages.min_shingles
    return [
        (start + lo, start + hi - min_shingles + 1)
        for lo, hi in runs
        if hi - lo >= min_shingles
    ]


def find_similar_passages(
    target: np.ndarray, source: np.ndarray, shifts: list[int], passages: Passages
) -> Iterator[Repeat]:
    """Yield passages of `target` that have a near-duplicate in `source`, offset by roughly one of `shifts`.

    Ranges with mostly shared shingles are compared as a whole first. In the remainder, spans between edits are
    compared, followed by individual minimum-length passages. Every match starts and ends with a shared shingle.
    """
    min_shingles = passages.min_shingles
    threshold = passages.threshold
    extra_words = passages.width - 1
    is_shared = _isin(target, source)
    is_matched = np.zeros(len(target), bool)
    dense_runs = _find_true_runs(
        _rolling_sums(is_shared, min_shingles)
        >= min_shingles * 2 * threshold / (1 + threshold)
    )
    for start, end in merge_spans((lo, hi + min_shingles - 1) for lo, hi in dense_runs):
        start, end = _get_bounding_span(is_shared[start:end], start)
        nearby = slice(max(start + min(shifts), 0), max(end + max(shifts), 0))
        source_start, source_end = _get_bounding_span(
            _isin(source[nearby], target[start:end]), nearby.start
        )
        if min(end - start, source_end - source_start) >= min_shingles:
            similarity = _jaccard(target[start:end], source[source_start:source_end])
            if similarity >= threshold:
                is_matched[start:end] = True
                yield Repeat(
                    start,
                    end + extra_words,
                    source_start,
                    source_end + extra_words,
                    similarity,
                )
    shared_start, shared_end = _get_bounding_span(is_shared, 0)
    if (
        shared_end - shared_start < min_shingles
        or is_matched[shared_start:shared_end].all()
    ):
        return

    n_distinct, n_shared = _rolling_distinct_sums(
        target, is_shared.astype(np.int64), min_shingles
    )
    is_candidate = n_shared / n_distinct >= threshold
    ranges = [
        span
        for span in _find_candidate_ranges(is_candidate, is_shared, passages)
        if not is_matched[slice(*span)].all()
    ]
    for span in ranges:
        for repeat in _find_similar_spans(
            target, source, is_shared, span, shifts, passages
        ):
            if not is_matched[repeat.start : repeat.end - extra_words].all():
                is_matched[repeat.start : repeat.end - extra_words] = True
                yield repeat
    if not all(is_matched[slice(*span)].all() for span in ranges):
        is_pending = (
            is_candidate
            & is_shared[: len(is_candidate)]
            & is_shared[min_shingles - 1 :]
            & (_rolling_sums(is_matched, min_shingles) < min_shingles)
        )
        if is_pending.any():
            # Tighten the Jaccard bound: the union also includes the source passage's unshared shingles.
            min_source_size = min_shingles - (len(source) - _count_distinct(source))
            is_pending &= (
                n_shared / (n_distinct + np.maximum(min_source_size - n_shared, 0))
                >= threshold
            )
            yield from _find_similar_windows(target, source, is_pending, passages)


def find_remaining_passages(
    target: np.ndarray,
    source: np.ndarray,
    shifts: list[int],
    is_removed: np.ndarray,
    passages: Passages,
) -> Iterator[Repeat]:
    """Like `find_similar_passages`, but skip ranges whose words have all been removed already."""
    is_shared = _isin(target, source)
    shared_start, shared_end = _get_bounding_span(is_shared, 0)
    if (
        shared_end - shared_start < passages.min_shingles
        or is_removed[shared_start : shared_end + passages.width - 1].all()
    ):
        return
    for start, end in _find_candidate_ranges(
        _flag_candidate_starts(target, is_shared, passages), is_shared, passages
    ):
        if not is_removed[start : end + passages.width - 1].all():
            for repeat in find_similar_passages(
                target[start:end], source, [start + shift for shift in shifts], passages
            ):
                if not is_removed[start + repeat.start : start + repeat.end].all():
                    yield repeat._replace(
                        start=start + repeat.start, end=start + repeat.end
                    )


def select_probe_positions(
    target: np.ndarray,
    frequencies: np.ndarray,
    is_removed: np.ndarray,
    passages: Passages,
) -> np.ndarray:
    """Select shingle positions in `target` to probe for the sources of passages that are not fully removed.

    `frequencies` is the cost of probing each shingle, or 0 if no earlier text contains it. Any source must contain
    one of the passage's rarest shingles. It must also contain the match's boundary shingles or one of the remaining
    shingles. Either probe set is guaranteed to hit the source, so the cheaper one is used.
    """
    min_shingles = passages.min_shingles
    is_shared = frequencies > 0
    is_candidate = _flag_candidate_starts(target, is_shared, passages)
    is_remaining = _rolling_sums(is_removed, passages.width) < passages.width
    is_pending = is_candidate & (_rolling_sums(is_remaining, min_shingles) > 0)
    if not is_pending.any():
        return np.zeros(0, np.int64)
    costs = frequencies.tolist()
    remaining = np.flatnonzero(is_remaining).tolist()
    marginal_costs = list(costs)
    for start, end in _find_candidate_ranges(is_candidate, is_shared, passages):
        pending_starts = np.flatnonzero(is_pending[start : end - min_shingles + 1])
        rarest_per_start = _find_rarest_positions(
            target[start:end], frequencies[start:end], pending_starts, start, passages
        )
        for first, rarest in zip(
            (start + pending_starts).tolist(), rarest_per_start, strict=True
        ):
            if not (rarest_cost := sum(map(marginal_costs.__getitem__, rarest))):
                continue
            alternative = remaining[
                bisect_left(remaining, first) : bisect_left(
                    remaining, first + min_shingles
                )
            ]
            alternative.append(
                min(first, first + min_shingles - 1, key=costs.__getitem__)
            )
            for position in (
                alternative
                if sum(map(marginal_costs.__getitem__, alternative)) < rarest_cost
                else rarest
            ):
                marginal_costs[position] = 0
    return np.flatnonzero(frequencies != marginal_costs)


def _find_rarest_positions(
    target: np.ndarray,
    frequencies: np.ndarray,
    passage_starts: np.ndarray,
    offset: int,
    passages: Passages,
) -> Iterator[list[int]]:
    """Yield the positions of each passage's rarest shingles, shifted by `offset`.

    Each list has one more shingle than a matching source can be missing (prefix filtering).
    """
    steps = np.arange(passages.min_shingles)
    prev_ends = get_previous_occurrence_ends(target)
    order = np.lexsort((target, frequencies))
    ranks = np.argsort(order)
    for batch_start in range(0, len(passage_starts), _STARTS_PER_BATCH):
        starts = passage_starts[batch_start : batch_start + _STARTS_PER_BATCH, None]
        is_new = prev_ends[starts + steps] <= starts
        sizes = is_new.sum(axis=1, keepdims=True)
        max_missing = ((steps < sizes) & (steps / sizes >= passages.threshold)).sum(
            axis=1
        )
        lowest_ranks = np.sort(
            np.where(is_new, ranks[starts + steps], len(target) - 1)
        )[:, : max_missing.max() + 1]
        for positions, count in zip(
            (offset + order[lowest_ranks]).tolist(), max_missing.tolist(), strict=True
        ):
            yield positions[: count + 1]


def get_previous_occurrence_ends(shingles: np.ndarray) -> np.ndarray:
    """Return the position just after each shingle's previous occurrence, or 0 if there is none."""
    prev_ends = np.zeros(len(shingles), np.int64)
    sorted_shingles = np.sort(shingles)
    if (is_duplicate := sorted_shingles[1:] == sorted_shingles[:-1]).any():
        order = shingles.argsort(kind="stable")
        prev_ends[order[1:][is_duplicate]] = order[:-1][is_duplicate] + 1
    return prev_ends


def _flag_candidate_starts(
    target: np.ndarray, is_shared: np.ndarray, passages: Passages
) -> np.ndarray:
    """Flag the starts of passages that share enough distinct shingles to reach the similarity threshold."""
    n_distinct, n_shared = _rolling_distinct_sums(
        target, is_shared.astype(np.int64), passages.min_shingles
    )
    return n_shared / n_distinct >= passages.threshold


def _rolling_distinct_sums(
    shingles: np.ndarray, values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles in each sliding window and the sum of their 64-bit `values`."""
    min_starts = get_previous_occurrence_ends(shingles)
    n_windows = max(len(shingles) - window_size + 1, 0)
    if not min_starts.any():
        return np.full(n_windows, window_size), _rolling_sums(values, window_size)
    # Count a shingle only in windows that start after its previous occurrence.
    min_starts = np.maximum(min_starts, np.arange(len(shingles)) - window_size + 1)
    increments = np.zeros_like(values)
    np.add.at(increments, min_starts, values)
    sizes = (np.bincount(min_starts, minlength=len(shingles)) - 1).cumsum() + 1
    sums = (increments - values).cumsum() + values
    return sizes[:n_windows], sums[:n_windows]


def _find_candidate_ranges(
    is_candidate: np.ndarray, is_shared: np.ndarray, passages: Passages
) -> list[Span]:
    """Merge candidate passages into shingle ranges, trim unshared ends, and drop ranges that are too short."""
    min_shingles = passages.min_shingles
    covered = merge_spans(
        (lo, hi + min_shingles - 1) for lo, hi in _find_true_runs(is_candidate)
    )
    trimmed = (
        _get_bounding_span(is_shared[start:end], start) for start, end in covered
    )
    return [(start, end) for start, end in trimmed if end - start >= min_shingles]


def _find_similar_spans(
    target: np.ndarray,
    source: np.ndarray,
    is_shared: np.ndarray,
    span: Span,
    shifts: list[int],
    passages: Passages,
) -> Iterator[Repeat]:
    """Yield the longest match starting at each run of shared shingles in `span`.

    A match must end where a run ends and extend past the previous match.
    """

    def find_source_position(position: int) -> int:
        positions = (source == target[position]).nonzero()[0]
        return positions[
            (
                np.abs(positions - position - shifts[len(shifts) // 2]).argmin()
                if len(positions) > 1
                else 0
            )
        ]

    starts, ends = np.array(_find_true_runs(is_shared[slice(*span)])).T + span[0]
    source_ends = np.array([find_source_position(end - 1) + 1 for end in ends.tolist()])
    last_end, extra_words = 0, passages.width - 1
    for start in starts.tolist():
        if last_end == span[1] or span[1] - start < passages.min_shingles:
            return
        source_start = int(find_source_position(start))
        n_shared = ((ends - starts) * (starts >= start)).cumsum()
        target_lens = ends - start
        source_lens = source_ends - source_start
        long_enough = (
            np.minimum(target_lens, source_lens) >= passages.min_shingles
        ) & (ends > last_end)
        for run in (
            long_enough
            & (
                n_shared + 1
                > passages.threshold * (target_lens + source_lens - n_shared)
            )
        ).nonzero()[0][::-1]:
            end, source_end = int(ends[run]), int(source_ends[run])
            similarity = _jaccard(target[start:end], source[source_start:source_end])
            if similarity >= passages.threshold:
                last_end = end
                yield Repeat(
                    start,
                    end + extra_words,
                    source_start,
                    source_end + extra_words,
                    similarity,
                )
                break


def _find_similar_windows(
    target: np.ndarray, source: np.ndarray, start_mask: np.ndarray, passages: Passages
) -> Iterator[Repeat]:
    """Match each passage in `start_mask` to a similar `source` passage containing its first and last shingles.

    Neighbouring passages span few distinct shingles, so a small matrix product gives all their intersection sizes.
    """
    min_shingles = passages.min_shingles
    min_words = passages.min_words
    pending = start_mask.nonzero()[0]
    if not len(pending) or len(source) < min_shingles:
        return
    sizes, digests = _rolling_distinct_sums(source, source.view(np.int64), min_shingles)
    # Deduplicate source passages by shingle set, keeping the last occurrence.
    source_starts = np.array(
        [*dict(zip(digests.tolist(), range(len(digests)), strict=True)).values()]
    )
    while len(pending):
        count = pending.searchsorted(pending[0] + min_shingles)
        starts, pending = pending[:count], pending[count:]
        shingles = distinct(target[starts[0] : starts[-1] + min_shingles])
        source_codes = shingles.searchsorted(source)
        source_codes[shingles.take(source_codes, mode="clip") != source] = len(shingles)
        candidates = source_starts[
            (
                _rolling_sums(source_codes < len(shingles), min_shingles) / sizes
                >= passages.threshold
            )[source_starts]
        ]
        for batch_start in range(0, len(candidates), _STARTS_PER_BATCH):
            if not len(starts):
                break
            batch = candidates[batch_start : batch_start + _STARTS_PER_BATCH]
            local_starts = starts - starts[0]
            target_codes = shingles.searchsorted(
                target[starts[0] : starts[-1] + min_shingles]
            )
            target_matrix = _build_membership_matrix(
                target_codes, local_starts, min_shingles, len(shingles)
            )
            source_matrix = _build_membership_matrix(
                source_codes, batch, min_shingles, len(shingles)
            ).T
            n_shared = (target_matrix @ source_matrix).astype(np.float64)
            similarity = n_shared / (
                target_matrix.sum(axis=1, keepdims=True) + sizes[batch] - n_shared
            )
            similarity *= (
                source_matrix[target_codes[local_starts]]
                * source_matrix[target_codes[local_starts + min_shingles - 1]]
            )
            match_idx = (similarity >= passages.threshold).argmax(axis=1)
            similarity = similarity[np.arange(len(match_idx)), match_idx]
            for start, source_start, score in zip(
                starts.tolist(),
                batch[match_idx].tolist(),
                similarity.tolist(),
                strict=True,
            ):
                if score >= passages.threshold:
                    yield Repeat(
                        start,
                        start + min_words,
                        source_start,
                        source_start + min_words,
                        score,
                    )
            starts = starts[similarity < passages.threshold]


def _build_membership_matrix(
    codes: np.ndarray, starts: np.ndarray, window_size: int, n_codes: int
) -> np.ndarray:
    """Build a multi-hot matrix with one row per start, marking the codes below `n_codes` in its passage."""
    matrix = np.zeros((len(starts), n_codes + 1), np.float32)
    matrix.put(
        codes[starts[:, None] + np.arange(window_size)]
        + (n_codes + 1) * np.arange(len(starts))[:, None],
        1,
    )
    return matrix[:, :n_codes]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two shingle arrays, treated as sets."""
    if left.tobytes() == right.tobytes():
        return 1.0
    union_size = _count_distinct(np.concatenate([left, right]))
    return (_count_distinct(left) + _count_distinct(right) - union_size) / union_size


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + int(np.count_nonzero(sorted_values[1:] != sorted_values[:-1]))


def _isin(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Equivalent to `np.isin`, but several times faster on passage-sized arrays."""
    if not len(lookup):
        return np.zeros(len(values), bool)
    sorted_lookup = np.sort(lookup)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


def _rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    prefix_sums[1:] = values
    np.add.accumulate(prefix_sums, out=prefix_sums)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def _find_true_runs(mask: np.ndarray) -> list[Span]:
    """Return the runs of True values. A byte regex is several times faster than NumPy on a single passage."""
    return [run.span() for run in _TRUE_RUN_PATTERN.finditer(mask.tobytes())]


def _get_bounding_span(mask: np.ndarray, offset: int) -> Span:
    mask_bytes = mask.tobytes()
    return offset + max(mask_bytes.find(1), 0), offset + mask_bytes.rfind(1) + 1


def _distinct_rows(*columns: np.ndarray) -> np.ndarray:
    """Deduplicate rows and return them as columns, sorted lexicographically from the first column."""
    sorted_columns = np.array(columns).take(np.lexsort(columns[::-1]), axis=1)
    is_new = np.ones(sorted_columns.shape[1], bool)
    is_new[1:] = (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)
    return sorted_columns.compress(is_new, axis=1)


def _group_into_lists(
    group_ids: np.ndarray, n_groups: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Collect `values` into one list per group ID below `n_groups`. `group_ids` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)), values
    )


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
