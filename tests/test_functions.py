"""Edge-case tests for column expressions: nulls, NaN, exact thresholds and ties."""

import math

import pytest
from pyspark.sql.functions import array, lit

from tests.support import HIGH_RISK, create_df, make_stays
from wardlight import presets
from wardlight.functions import numbers, risk, text
from wardlight.functions.defects import is_clean


def evaluate(spark, column_fn, values, data_type="double") -> list:
    return list(
        spark.range(1)
        .select(*[column_fn(lit(value).cast(data_type)) for value in values])
        .first()
    )


def evaluate_per_stay(spark, expression, *overrides) -> list:
    return [
        row[0]
        for row in create_df(spark, make_stays(*overrides)).select(expression).collect()
    ]


def test_clip_preserves_nulls(spark):
    assert evaluate(
        spark, lambda value: numbers.clip(value, 0.05, 0.95), [None, -1, 0.5, 7]
    ) == [None, 0.05, 0.5, 0.95]


def test_rounds_ties_to_even(spark):
    rounded = evaluate(
        spark,
        lambda value: numbers.round_half_even(value, 2),
        [0.125, 0.375, 0.1 + 0.2, None],
    )
    assert rounded == [0.12, 0.38, 0.3, None]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    inputs = ["+3", "-2.50", "007", "1e3", "NaN", "Infinity", "3d", "", "3\n", "٣"]
    assert (
        evaluate(spark, numbers.parse_decimal, inputs, "string")
        == [3, -2.5, 7] + [None] * 7
    )


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    formatted = evaluate(
        spark, numbers.format_decimal, [3.0, 2.5, 0.1, -0.0, 12345678.0, 0.0001, None]
    )
    assert formatted == ["3", "2.5", "0.1", "0", "12345678", "0.0001", "NaN"]


def test_threshold_and_interval_tiers_differ_at_boundaries(spark):
    scores = [0.3999, 0.40, 0.6499999999999999, 0.65, 0.6501, 1.0, 1.5, -1.0, None]
    assert (
        evaluate(spark, risk.threshold_tier, scores)
        == "Low Medium Medium High High High High Low Low".split()
    )
    assert (
        evaluate(spark, risk.interval_tier, scores)
        == "Low Low Medium Medium High High nan nan nan".split()
    )


def test_template_renders_nulls_as_unknown_and_text_verbatim(spark):
    rendered = evaluate_per_stay(
        spark,
        text.render_template("{patient_id} is {age}%"),
        {"age": None, "patient_id": " {age} %s"},
    )
    assert rendered == [" {age} %s is UNKNOWN%"]


def test_strips_only_leading_and_trailing_padding(spark):
    padded = ["\ufeff\t a b\u3000\r\n", "\u200bx", "\x85x"]
    assert evaluate(spark, text.strip_padding, padded, "string") == [
        "a b",
        "\u200bx",
        "\x85x",
    ]


def test_is_clean_accepts_null_and_nan_bills(spark):
    bills = [{"total_bill_usd": bill} for bill in (None, math.nan, -9999.0, -9999.5)]
    assert evaluate_per_stay(spark, is_clean(), *bills, {"patient_id": ""}) == [
        True,
        True,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("card", "ordinary", "high_risk", "unknown_department"),
    [
        (presets.DEFAULT_SCORE, 0.20, 0.74, None),
        (presets.FIRST_BUILD_SCORE, 0.28, 0.88, None),
        (
            presets.MORNING_SCORE,
            0.08 + 0.12,
            0.08 + 4 * 0.09 + 0.08 + 0.06 + 0.05 + 0.14,
            0.16,
        ),
    ],
)
def test_score_cards(spark, card, ordinary, high_risk, unknown_department):
    scores = evaluate_per_stay(
        spark, card.score(), {}, HIGH_RISK, {"department": "cardiology"}
    )
    assert scores == [ordinary, high_risk, unknown_department]


def test_custom_score_card(spark):
    card = risk.ScoreCard(
        base=0.5,
        per_unit={"age": -0.01},
        steps={risk.OneOf("insurance_type", ("Uninsured",)): 0.3},
        departments={},
        other_department=0.0,
        bounds=(0.0, 1.0),
    )
    assert evaluate_per_stay(
        spark, card.score(), {"age": 20, "insurance_type": "Uninsured"}, {"age": 90}
    ) == [0.6, 0.0]


def test_leading_factors_returns_first_two_padded_with_fallbacks(spark):
    factors = evaluate_per_stay(
        spark,
        array(*presets.NOTEBOOK_NOTE.leading_factors()),
        {"prev_admissions_12m": None},
        {"prev_admissions_12m": None, "length_of_stay": 8},
        {"prev_admissions_12m": 2, "length_of_stay": 8},
        HIGH_RISK,
    )
    assert factors == [
        ["recent complex discharge", "ongoing transition-of-care needs"],
        ["long length of stay", "recent complex discharge"],
        ["multiple admissions in the last year", "long length of stay"],
        ["multiple admissions in the last year", "high medication burden"],
    ]
