"""Vectorised word tokenisation, hashing and shingling for batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlight.llm.batches import slice_bytes, to_utf8_buffer

Span = tuple[int, int]

_SPACE = 0x20
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_UNUSED_BITS = np.arange(64, -1, -8).astype(np.uint64)


def _build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps the separators to spaces."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TABLE = _build_normalization_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_normalization_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word i is `folded[starts[i]:ends[i]]`, and text t spans words `offsets[t]:offsets[t + 1]`."""

    folded: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, normalization_table: bytes = WHITESPACE_TABLE
    ) -> "Words":
        """Tokenise non-null texts into words."""
        content, text_starts = to_utf8_buffer(texts)
        normalized = content.translate(normalization_table)
        starts, ends = find_true_runs(
            np.frombuffer(normalized, np.uint8) != _SPACE, text_starts
        )
        return cls(
            normalized, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def as_array(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return slice_bytes(self.folded, boundaries).take(
            np.arange(1, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(
            len(self.folded) + 1, "<u8", self.folded + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            block = uint64_windows[starts]
            block <<= _UNUSED_BITS.take(remaining_bytes, mode="clip")
            return mix64(
                mix64(block) + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_group_indices(n_blocks)
        starts = self.starts[long_words][word_idx] + 8 * (block_idx + 1)
        hashes[long_words] += np.add.reduceat(
            hash_blocks(starts, self.ends[long_words][word_idx] - starts),
            np.cumsum(n_blocks) - n_blocks,
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in text order, and the shingle count per text.

        A text with fewer than `width` words forms a single shingle, and a text without words has none.
        """
        n_words = np.diff(self.offsets)
        counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        # Zero-pad between texts so that short texts still fill one shingle.
        padded = np.zeros(len(self.starts) + width * len(n_words), np.uint64)
        padded[
            np.arange(len(self.starts))
            + np.repeat(width * np.arange(len(n_words)), n_words)
        ] = self.hashes()
        n_skipped = (
            self.offsets[:-1]
            + width * np.arange(len(counts))
            - (np.cumsum(counts) - counts)
        )
        return (
            ngram_hashes(padded, width)[
                np.arange(counts.sum()) + np.repeat(n_skipped, counts)
            ],
            counts,
        )

    def byte_span(self, text_idx: int, span: Span) -> Span:
        """Convert a non-empty word span to UTF-8 byte offsets within its text."""
        first_word = self.offsets[text_idx]
        text_start = self.text_starts[text_idx]
        return (
            self.starts[first_word + span[0]] - text_start,
            self.ends[first_word + span[1] - 1] - text_start,
        )

    def without(self, texts: pa.Array, text_idx: int, spans: list[Span]) -> str:
        """Return `texts[text_idx]` with each word span replaced by a newline. Spans must be sorted and disjoint."""
        content = texts[text_idx].as_py().encode()
        bounds = [
            0,
            *(offset for span in spans for offset in self.byte_span(text_idx, span)),
            len(content),
        ]
        return b"\n".join(
            content[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ).decode()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive independent hashes for each salt."""
    return mix64(
        hashes + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * _GOLDEN_GAMMA
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one n-gram hash."""
    ngrams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def split_by_counts(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split a flat array into consecutive slices of the given lengths."""
    return [
        values[end - count : end]
        for end, count in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True)
    ]


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True in `mask`, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
