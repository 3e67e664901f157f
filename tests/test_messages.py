"""Tests for the exact text of the daily messages for a small feed file. Patient data is synthetic."""

import datetime

import pytest

from tests.support import HIGH_RISK, append_to_tables, create_df, make_stays
from wardlight import presets
from wardlight.operators.feed_digest import build_digests
from wardlight.operators.feed_gate import apply_quality_gate
from wardlight.operators.feed_outcomes import build_outcome_summaries, patient_alerts
from wardlight.plans import scores

BODY = """patient_id,readmission_30d,discharge_date,department,prev_admissions_12m,length_of_stay,age,total_bill_usd
P1,1.0,2025-01-01,Oncology,5.0,12.50,80,900.10
P2,0,2025-01-01,,+7,soon,,100
P3,10,2025-01-01,Neurology,,3,40,100
P4,01,2024-12-31,Oncology,9,30,90,
"""


@pytest.fixture
def gated(spark):
    def run_quality_gate(body: str):
        return apply_quality_gate(
            create_df(
                spark,
                [{"file_id": 1, "run_date": datetime.date(2025, 1, 2), "body": body}],
                "feed_files",
            )
        )

    return run_quality_gate


def test_digest_lists_urgent_patients_from_previous_day(gated):
    assert build_digests(gated(BODY)).first().message.splitlines() == [
        "Daily readmission summary (previous-day discharges)",
        "High: 2",
        "Medium: 0",
        "Low: 1",
        "URGENT count: 2",
        "⚠️ Patient P1 — Oncology — Patient is High risk mainly due to prior admissions (5) "
        "and length of stay (12.5 days).",
        "⚠️ Patient P2 — Unknown — Patient is High risk mainly due to prior admissions (7) "
        "and length of stay (NaN days).",
    ]


def test_digest_accepts_custom_score_card_and_title(gated):
    digest = build_digests(
        gated(BODY), presets.DEFAULT_SCORE, "A made-up title"
    ).first()
    assert digest.message == (
        "A made-up title\nHigh: 0\nMedium: 1\nLow: 2\nURGENT count: 0\nNo URGENT patients today."
    )


def test_builds_one_alert_per_readmitted_patient(gated):
    alerts = {row.line_no: row.message for row in patient_alerts(gated(BODY)).collect()}
    assert set(alerts) == {1, 4}
    assert alerts[1] == (
        "*URGENT Patient Alert*\n• Patient: P1\n• Age: 80\n• Department: Oncology\n• Total Bill: $900.10\n"
        "• Readmission Risk: HIGH"
    )


def test_single_invalid_row_blocks_entire_file(gated):
    blocked_df = gated(BODY + ",1,2025-01-01,Oncology,0,1,50,-9999.00")
    assert patient_alerts(blocked_df).select("channel", "message").collect() == [
        (
            "data-ops",
            "Today's data feed is blocked. Missing patient_ids: 1. Missing readmission_30d: 0. "
            "Sentinel -9999 bills: 1. Total urgent patients: 3.",
        )
    ]
    summary = build_outcome_summaries(blocked_df).first()
    assert summary.risk_summary == (3, 0, 2, 5)
    assert summary.urgent_line.endswith(
        "\n3. Patient UNKNOWN | Age: 50 | Dept: Oncology | Bill: $-9999.00"
    )


def test_note_prompts_accepts_custom_template(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path, discharges=make_stays({}, HIGH_RISK | {"discharge_disposition": None})
    )
    (row,) = scores.note_prompts(
        spark, data_dir, "Made up: {num_medications}, {discharge_disposition}"
    ).collect()
    assert row.prompt == "Made up: 15, UNKNOWN"
