"""Tests for secret detection and masking. All keys and passwords are synthetic."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    stored,
    generate_words,
)
from wardlight.llm import randomness
from wardlight.llm.queries import secret_report
from wardlight.llm.secret_scan import find_secrets, mask_secrets

HEX = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
KEY = "q7Zk2LmX9vRt4WbN8cYp1HdG6sJf3EaU"


def probability(token: str) -> float:
    return randomness.false_discovery_probability(
        token, randomness.infer_encoding(token)
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'🙂 Token = "{HEX}"', [("assign", 11, 51), ("hex", 11, 51)]),
        ("password: short API_KEY':'abc.def", [("assign", 26, 33)]),
        ("token:token:abcdefgh", []),
        ("toKen=abcdefgh", []),
        ("AKIA" + "A" * 15 + " AKIA" + "A" * 16, [("access", 20, 40)]),
        ("a" * 23 + " " + "a" * 24, [("hex", 24, 48)]),
        (f"use {KEY} here", [("random", 4, 36)]),
        (
            f"see host/some/longer/ordinary/path/to/the/documents/folder/{KEY}",
            [("random", 59, 91)],
        ),
        (
            "AbstractSingletonProxyFactoryBean 4068516892505468 abcdefghijklmnopqrstuvwxyz0123456789",
            [],
        ),
    ],
)
def test_finds_secret_spans(spark, text, spans):
    assert [
        secret[:3]
        for secret in find_secrets(create_documents_df(spark, [text])).first().secrets
    ] == spans


@pytest.mark.parametrize(
    "alphabet",
    [digits + "ABCDEF", ascii_uppercase + "234567", ascii_letters + digits + "+/"],
)
def test_random_key_recall_increases_with_length(alphabet):
    rng = random.Random(1)

    def compute_recall(length: int) -> float:
        return (
            sum(
                probability("".join(rng.choices(alphabet, k=length))) <= 0.1
                for _ in range(500)
            )
            / 500
        )

    assert 0.7 < compute_recall(24) < compute_recall(40)
    assert compute_recall(40) > 0.97


def test_long_words_are_not_flagged_as_keys():
    tokens = [
        "".join(generate_words(count, seed))
        for seed in range(200)
        for count in (4, 6, 12)
    ]
    assert not [
        token
        for token in tokens
        if min(map(probability, [token, token.upper(), token.title()])) <= 0.1
    ]


def test_randomness_tests_reject_non_random_patterns():
    assert randomness.uniformity_test([30, 1, 1, 0], [1] * 4) < 1e-6
    assert randomness.uniformity_test([8] * 4, [1] * 4) > 0.5
    assert randomness.runs_test([True] * 20 + [False] * 20) < 1e-6
    assert randomness.runs_test([True, False] * 20) < 1e-6
    assert randomness.serial_correlation_test(range(40)) < 1e-6


def test_select_discoveries_controls_false_discovery_rate():
    assert randomness.select_discoveries([0.25, 0.0, 0.01, 0.4], 0.1) == [1, 2, 0]
    assert randomness.select_discoveries([0.0] * 20 + [0.9], 0.1) == list(range(20))
    assert randomness.select_discoveries([], 0.1) == []


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    masked = collect_by_id(
        mask_secrets(
            create_documents_df(
                spark, [f"é token={HEX} and {KEY}.", generate_prose(100, 1), None]
            )
        )
    )
    assert (masked[0].text, masked[0].n_masked) == ("é token=[SECRET] and [SECRET].", 2)
    assert (masked[1].text, masked[2].text) == (generate_prose(100, 1), None)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    create_documents_df(
        spark, [f'🙂 Token = "{HEX}" passwd=short', None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, (counts, spans) in enumerate(
        [((1, 0, 1), "assign:2:51,hex:11:51"), ((0, 0, 0), "")]
    ):
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_report_matches_regex_reference(spark, medium_dir):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    report = collect_by_id(secret_report(spark, medium_dir))
    for doc in stored(medium_dir):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        row, expected_spans = report[doc["doc_id"]], [span for *_, span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
    assert any(row.n_assign for row in report.values())
