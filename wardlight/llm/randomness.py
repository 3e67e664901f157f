"""Distinguish machine-generated keys from ordinary tokens with a battery of randomness tests.

For a random key each test's p-value is uniform, so the sum of their negative logarithms, the *surprisal*, follows
a gamma distribution with scale 1. Words, names and paths look less random the longer they are, which is modeled
as a gamma distribution whose scale grows with length. Combining the two distributions with a prior gives each
token's posterior probability of being a false discovery.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

_LOG_ODDS_SCALE_PER_CHARACTER = 0.2
# The prior odds that a token is ordinary halve every _HALVING_LENGTH characters, with a floor to allow for long paths.
_HALVING_LENGTH = 3
_MIN_LOG_ODDS = -6.0


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes, and the token length at which a key has a 50% prior probability."""

    name: str
    classes: tuple[str, ...]
    even_odds_length: int

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Ordered by increasing alphabet size. Numbers and words are common, so they must be long to count as keys.
ENCODINGS = (
    Encoding("decimal", (digits,), 56),
    Encoding("hex", (digits, "abcdef"), 16),
    Encoding("hex", (digits, "ABCDEF"), 16),
    Encoding("letters", (ascii_lowercase,), 56),
    Encoding("letters", (ascii_uppercase,), 56),
    Encoding("base32", (ascii_uppercase, "234567"), 16),
    Encoding("base36", (ascii_lowercase, digits), 16),
    Encoding("base36", (ascii_uppercase, digits), 16),
    Encoding("base52", (ascii_lowercase, ascii_uppercase), 24),
    Encoding("base62", (ascii_lowercase, ascii_uppercase, digits), 8),
    Encoding("base64", (ascii_lowercase, ascii_uppercase, digits, "+/"), 16),
    Encoding("base64url", (ascii_lowercase, ascii_uppercase, digits, "-_"), 16),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters, or None."""
    symbols = set(token)
    return next(
        (encoding for encoding in ENCODINGS if symbols.issubset(encoding.alphabet)),
        None,
    )


def run_randomness_tests(token: str, encoding: Encoding) -> list[float]:
    """Return p-values for the symbol uniformity, character class uniformity, runs, and serial correlation tests."""
    counts = Counter(token)
    alphabet = encoding.alphabet
    class_counts = [
        sum(counts[symbol] for symbol in char_class) for char_class in encoding.classes
    ]
    return [
        uniformity_test([counts[symbol] for symbol in alphabet], [1] * len(alphabet)),
        uniformity_test(
            class_counts, [len(char_class) for char_class in encoding.classes]
        ),
        runs_test(
            [alphabet.index(symbol) < _split_point(encoding) for symbol in token]
        ),
        serial_correlation_test([alphabet.index(symbol) for symbol in token]),
    ]


def uniformity_test(observed: Sequence[int], weights: Sequence[int]) -> float:
    """Return Pearson's chi-squared p-value for counts against proportions (Wilson-Hilferty approximation)."""
    dof = len(observed) - 1
    if not dof:
        return 1.0
    scale = sum(observed) / sum(weights)
    statistic = sum(
        (count - scale * weight) ** 2 / (scale * weight)
        for count, weight in zip(observed, weights)
    )
    variance = 2 / (9 * dof)
    return _upper_tail(
        ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


def runs_test(bits: Sequence[bool]) -> float:
    """Return the p-value of the two-sided Wald-Wolfowitz test for too few or too many runs."""
    length, n_true = len(bits), sum(bits)
    mean = 1 + 2 * n_true * (length - n_true) / length
    variance = (mean - 1) * (mean - 2) / max(length - 1, 1)
    if variance <= 0:
        return 0.5 ** (length - 1)
    runs = 1 + sum(prev != curr for prev, curr in pairwise(bits))
    return 2 * _upper_tail(abs(runs - mean) / math.sqrt(variance))


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the p-value of the two-sided test for lag-1 autocorrelation."""
    centered = np.asarray(values) - np.mean(values)
    if not centered.any():
        return 0.0
    correlation = centered @ np.roll(centered, 1) / (centered @ centered)
    return 2 * _upper_tail(
        abs(correlation + 1 / (len(values) - 1)) * math.sqrt(len(values))
    )


def false_discovery_probability(token: str, encoding: Encoding) -> float:
    """Return the posterior probability that the token is ordinary text, given its test results and length."""
    p_values = run_randomness_tests(token, encoding)
    surprisal = -sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    scale = 1 + _LOG_ODDS_SCALE_PER_CHARACTER * len(token)
    log_likelihood_ratio = surprisal * (1 - 1 / scale) - len(p_values) * math.log(scale)
    prior_log_odds = max(
        (encoding.even_odds_length - len(token)) / _HALVING_LENGTH * math.log(2),
        _MIN_LOG_ODDS,
    )
    return (1 + math.tanh((log_likelihood_ratio + prior_log_odds) / 2)) / 2


def select_discoveries(probabilities: Sequence[float], max_fdr: float) -> list[int]:
    """Return the indices of the largest set of tokens whose expected false discovery rate is at most `max_fdr`.

    Tokens with a false discovery probability of 0.5 or more are excluded, even if the overall rate would allow them.
    """
    order = np.argsort(probabilities, kind="stable")
    sorted_probs = np.asarray(probabilities)[order]
    return order[
        (np.cumsum(sorted_probs) <= max_fdr * np.arange(1, len(order) + 1))
        & (sorted_probs < 0.5)
    ].tolist()


def _split_point(encoding: Encoding) -> int:
    return (
        len(encoding.classes[0])
        if len(encoding.classes) > 1
        else len(encoding.alphabet) // 2
    )


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
