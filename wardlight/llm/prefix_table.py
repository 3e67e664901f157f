"""Byte-pair encoding (BPE) using a table of each prefix's last token instead of iterative merging.

A token sequence is the encoding of its text if and only if every adjacent pair re-encodes to the same pair.
Among the tokens that end a prefix, exactly one is therefore compatible with the last token of the preceding text.
A single Aho-Corasick pass generates the candidates, and backtracking through the table recovers the encoding.
"""

import math
from collections.abc import Mapping

import ahocorasick

# One step in a token's merge history: (first symbol, last symbol, score of the next merge).
_MergeStep = tuple[str, str, float]


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, with ties going to the leftmost."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, list[_MergeStep]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, (piece, len(piece) - 1, {}))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[str]:
        """Tokenize `text` into pieces. Every character must itself be a piece in the vocabulary."""
        last_piece = [""] * (len(text) + 1)
        for end, (piece, lookback, compatibility_cache) in self._automaton.iter(text):
            if not last_piece[end + 1]:
                prev_piece = last_piece[end - lookback]
                if prev_piece not in compatibility_cache:
                    compatibility_cache[prev_piece] = self.compatible(prev_piece, piece)
                if compatibility_cache[prev_piece]:
                    last_piece[end + 1] = piece

        pieces, end = [], len(text)
        while end:
            pieces.append(last_piece[end])
            end -= len(last_piece[end])
        return pieces[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether `right` can follow `left`, or can start a text if `left` is empty.

        Replays both merge histories together to check whether a merge across the boundary would take priority.
        """
        right_steps = self._history(right)
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_steps = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )

    def _history(self, piece: str) -> list[_MergeStep]:
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                idx = scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece] = steps
        return self._histories[piece]
