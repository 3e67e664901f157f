"""Detect and mask credentials using known patterns and a token randomness test. Requires no shuffle."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wardlight.llm.batches import with_arrow_udf_columns
from wardlight.llm.randomness import (
    select_discoveries,
    false_discovery_probability,
    infer_encoding,
)
from wardlight.llm.words import merge_spans

RANDOM_KIND = "random"
MASK = "[SECRET]"

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Test both whole tokens and their alphanumeric parts, since keys often follow a prefix or appear in a path.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_TOKEN_PART_PATTERN = r"[A-Za-z0-9]{16,}"

_SECRETS_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, encoding: string, false_probability: double, name_length: bigint>>"""


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. Only kind 'random' sets `encoding` and `false_probability`.

    For assignments, the full match starts at the variable name, `name_length` code points before the secret.
    """

    kind: str
    start: int
    end: int
    encoding: str | None = None
    false_probability: float | None = None
    name_length: int = 0


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.1) -> DataFrame:
    """Add `secrets`, an array of `Secret` sorted by start and then kind. Null or empty text gives an empty array.

    All matches of `PATTERNS` are included. Other tokens are flagged as 'random' as long as the expected fraction of
    false positives among those flagged is at most `false_discovery_rate`, per document and therefore corpus-wide.
    """
    return with_arrow_udf_columns(
        docs,
        lambda texts: {"secrets": _scan(texts, false_discovery_rate)},
        f"secrets {_SECRETS_SCHEMA}",
    )


def mask_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.1, mask: str = MASK
) -> DataFrame:
    """Replace `find_secrets` matches in `text` with `mask` and add `n_masked`. Null or unmatched text is unchanged."""

    def mask_batch(texts: pa.Array) -> list[dict]:
        spans_by_row = [
            merge_spans((secret.start, secret.end) for secret in secrets)
            for secrets in _scan(texts, false_discovery_rate)
        ]
        return [
            {
                "_masked_text": (
                    _mask_spans(text.as_py(), spans, mask) if spans else None
                ),
                "n_masked": len(spans),
            }
            for text, spans in zip(texts, spans_by_row, strict=True)
        ]

    masked_df = with_arrow_udf_columns(
        docs, mask_batch, "_masked_text string, n_masked bigint"
    )
    return masked_df.withColumn("text", coalesce("_masked_text", "text")).drop(
        "_masked_text"
    )


def _scan(texts: pa.Array, false_discovery_rate: float) -> list[list[Secret]]:
    secrets_by_row: list[list[Secret]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row_idx, text in _iter_matching_texts(texts, pattern):
            secrets_by_row[row_idx] += [
                Secret(kind, *match.span(1), name_length=match.start(1) - match.start())
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
    for row_idx, text in _iter_matching_texts(texts, _TOKEN_PATTERN):
        secrets_by_row[row_idx] += _find_random_tokens(
            text, secrets_by_row[row_idx], false_discovery_rate
        )
    return [
        sorted(secrets, key=lambda secret: secret.start) for secrets in secrets_by_row
    ]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over matching (row index, text) pairs, using Arrow's regex engine because it is far faster than `re`."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )


def _find_random_tokens(
    text: str, known_secrets: list[Secret], false_discovery_rate: float
) -> list[Secret]:
    known_spans = merge_spans((secret.start, secret.end) for secret in known_secrets)
    candidates = []
    for start, end in _iter_token_spans(text):
        insert_idx = bisect_right(known_spans, (start, len(text)))
        encoding = infer_encoding(text[start:end])
        if encoding and not (insert_idx and end <= known_spans[insert_idx - 1][1]):
            probability = false_discovery_probability(text[start:end], encoding)
            candidates.append(
                Secret(RANDOM_KIND, start, end, encoding.name, probability)
            )

    outermost: list[Secret] = []
    for idx in sorted(
        select_discoveries(
            [token.false_probability for token in candidates], false_discovery_rate
        )
    ):
        if not outermost or candidates[idx].end > outermost[-1].end:
            outermost.append(candidates[idx])
    return outermost


def _iter_token_spans(text: str) -> Iterator[tuple[int, int]]:
    for token in re.finditer(_TOKEN_PATTERN, text):
        yield token.span()
        if not token[0].isalnum():
            yield from (
                part.span()
                for part in re.compile(_TOKEN_PART_PATTERN).finditer(
                    text, *token.span()
                )
            )


def _mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return mask.join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
