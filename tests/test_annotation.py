"""Tests for annotators and response handling. All prompts, responses and API keys are synthetic."""

import io
import json
import urllib.request
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tests.support import HIGH_RISK, create_df, run_duckdb_query, make_stays
from wardlight import messages
from wardlight.annotators import ChatService
from wardlight.operators.annotation import build_annotated_alerts
from wardlight.operators.scoring import score_by_rules
from wardlight.plans import feeds, feeds_sql, scores, scores_sql

SERVICE = ChatService(
    "https://chat.example/v1/chat/completions",
    "some-model",
    "CHAT_KEY",
    first_pause_seconds=0,
)


@pytest.fixture
def service_replies(monkeypatch):
    """Return a helper that mocks `urlopen` with the given replies and returns the list of captured requests."""

    def mock_replies(*replies):
        pending_replies, requests = list(replies), []

        def urlopen(request, timeout):
            requests.append(request)
            if isinstance(reply := pending_replies.pop(0), Exception):
                raise reply
            return io.BytesIO(reply.encode())

        monkeypatch.setenv("CHAT_KEY", "made-up-key")
        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return requests

    return mock_replies


def status(code: int) -> HTTPError:
    return HTTPError(SERVICE.url, code, "", None, None)


def test_chat_service_retries_transient_errors_and_deduplicates_prompts(
    service_replies,
):
    requests = service_replies(
        status(429), TimeoutError(), '{"choices": [{"message": {"content": "Fine."}}]}'
    )
    assert SERVICE(["How?", "How?"]) == ["Fine.", "Fine."]
    assert len(requests) == 3
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data) == {
        "model": "some-model",
        "temperature": 0.2,
        "messages": [{"role": "user", "content": "How?"}],
    }


@pytest.mark.parametrize(
    "replies", [[status(503)] * 4, ["<html>"], ['{"choices": []}'], ["null"]]
)
def test_chat_service_returns_none_without_valid_response(service_replies, replies):
    service_replies(*replies)
    assert SERVICE(["How?"]) == [None]


def test_chat_service_raises_on_unauthorized_request(service_replies):
    service_replies(status(401))
    with pytest.raises(HTTPError):
        SERVICE(["How?"])


def test_annotates_only_high_risk_records_exactly_once(spark, awkward_dir):
    prompt_count = spark.sparkContext.accumulator(0)

    def echo_annotator(prompts):
        prompt_count.add(len(prompts))
        return [f" <{prompt}>\n" for prompt in prompts]

    notes_df = scores.batch_annotated_notes(spark, awkward_dir, echo_annotator)
    notes = notes_df.collect()
    assert sorted(notes_df.collect()) == sorted(notes)
    prompts = dict(run_duckdb_query(scores_sql.NOTE_PROMPTS, awkward_dir).fetchall())
    assert prompt_count.value == len(prompts)
    assert {
        row.record_id: row.intervention_note[1:-1]
        for row in notes
        if row.intervention_note
    } == prompts


def test_alert_falls_back_to_template_on_blank_or_missing_response(spark):
    prompt_count = spark.sparkContext.accumulator(0)

    def partial_annotator(prompts):
        prompt_count.add(len(prompts))
        return [
            {"A": " Call. ", "B": " ", "C": None}[prompt.split("patient_id: ")[1][0]]
            for prompt in prompts
        ]

    scored_df = score_by_rules(
        create_df(
            spark,
            make_stays(
                {}, *[HIGH_RISK | {"patient_id": patient_id} for patient_id in "ABC"]
            ),
        )
    )
    alerts = sorted(build_annotated_alerts(scored_df, partial_annotator).collect())
    assert prompt_count.value == 3
    assert [(row.intervention_note[:9], row.note_source) for row in alerts] == [
        ("Call.", "annotator"),
        ("Patient B", "template"),
        ("Patient C", "template"),
    ]


def test_response_count_mismatch_fails_job(spark):
    with pytest.raises(PythonException, match="0 answers to 1 prompts"):
        build_annotated_alerts(
            score_by_rules(create_df(spark, make_stays(HIGH_RISK))), lambda prompts: []
        ).collect()


def test_rewrites_each_distinct_notice_once(spark, awkward_dir, as_if_large):
    prompt_count = spark.sparkContext.accumulator(0)

    def uppercase_if_bills_valid(prompts):
        prompt_count.add(len(prompts))
        return [prompt.upper() if "codes: 0." in prompt else None for prompt in prompts]

    notices = feeds.blocked_notice_rewrite(
        spark, awkward_dir, annotator=uppercase_if_bills_valid
    ).collect()
    blocked_digests = run_duckdb_query(
        f"SELECT file_id, message FROM ({feeds_sql.DIGESTS}) WHERE status = 'BLOCKED'",
        awkward_dir,
    )
    assert sorted((row.file_id, row.notice) for row in notices) == sorted(
        blocked_digests.fetchall()
    )
    assert prompt_count.value == len({row.notice for row in notices})
    for row in notices:
        if "codes: 0." in row.notice:
            assert (
                row.message.startswith(row.notice.upper() + " REWRITE INTO 2")
                and row.message_source == "annotator"
            )
        else:
            assert (row.message, row.message_source) == (
                messages.FALLBACK_NOTICE,
                "template",
            )


def test_offline_notices_describe_defects_in_two_sentences(spark, small_dir):
    for row in feeds.blocked_notice_rewrite(spark, small_dir).collect():
        assert row.message.count(".") == 2
        assert ("missing outcomes" in row.message) == (
            "Missing outcomes: 0." not in row.notice
        )


def test_note_without_annotator_lists_two_factors_and_reports_fixed_source(spark):
    (alert,) = build_annotated_alerts(
        score_by_rules(create_df(spark, make_stays(HIGH_RISK))), None
    ).collect()
    assert (
        alert.intervention_note.count(".") == 3
        and alert.note_source == "fixed sentences"
    )
    assert (
        "frequent admissions in the last 12 months and high medication complexity"
        in alert.intervention_note
    )


def test_annotates_only_blocked_files_exactly_once(spark, awkward_dir):
    prompt_count = spark.sparkContext.accumulator(0)

    def uppercase_annotator(prompts):
        prompt_count.add(len(prompts))
        return [prompt.upper() for prompt in prompts]

    notices = feeds.rewrite_morning(
        spark, awkward_dir, annotator=uppercase_annotator
    ).collect()
    assert (
        prompt_count.value
        == len(notices)
        == len(run_duckdb_query(feeds_sql.MORNING_NOTICES, awkward_dir).fetchall())
    )
    assert all(row.message == row.prompt.upper() for row in notices)
