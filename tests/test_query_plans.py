"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import datetime
import re
import time

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tests.awkward import HEADER
from tests.support import append_to_tables, get_physical_plan
from wardlight.operators.profile_report import report_sections
from wardlight.plans import exports, feeds, outcomes, quality, samples, scores
from wardlight.sources import quality_reports
from wardlight.sources.incremental import AppendTable
from wardlight.sources.tables import read_discharges, read_table, stream_table
from wardlight.streaming.feeds import ingest_feed_files


@pytest.mark.parametrize(
    "job",
    [
        scores.risk_scores,
        scores.intervention_notes,
        scores.note_prompts,
        scores.facility_weighted_scores,
        quality.patient_id_repair,
        samples.stratified_split,
        samples.defect_injection_drill,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        r"\bExchange|Python|Pandas", get_physical_plan(job(spark, small_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    scan = get_physical_plan(scores.build_risk_scores(spark, small_dir)).partition(
        "FileScan"
    )[2]
    assert "PushedFilters: [IsNotNull(patient_id), IsNotNull(readmission_30d)" in scan
    assert "discharge_disposition" not in scan


def test_tier_filter_does_not_recompute_score(spark, small_dir):
    assert get_physical_plan(scores.note_prompts(spark, small_dir)).count("rint(") == 1


def test_reject_reason_filter_does_not_reparse_lines(spark, small_dir):
    assert (
        get_physical_plan(exports.csv_reject_report(spark, small_dir)).count(
            "regexp_extract_all("
        )
        == 1
    )


def test_patient_history_uses_one_shuffle_and_no_join(spark, small_dir):
    plan = get_physical_plan(outcomes.prior_admissions_check(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_large_feed_file_digest_is_complete_and_avoids_quadratic_time(spark, tmp_path):
    urgent_template = "P{},80,Oncology,2024-12-01,2025-01-01,31,Home,Private,5,15,900,1"
    body = "\n".join([HEADER, *map(urgent_template.format, range(100_000))])
    file = {
        "file_id": 1,
        "facility_id": 1,
        "run_date": datetime.date(2025, 1, 2),
        "body": body,
    }
    start_time = time.monotonic()
    (digest,) = feeds.daily_digest_job(
        spark, append_to_tables(tmp_path, feed_files=[file])
    ).collect()
    assert time.monotonic() - start_time < 120
    assert re.findall(r"Patient P(\d+)", digest.message) == list(
        map(str, range(100_000))
    )


def with_read_counter(df, id_column: str, accumulator):
    """Add a filter to `df` that runs on every scan and adds the number of rows read to `accumulator`."""

    @pandas_udf("boolean")
    def count_rows(ids: pd.Series) -> pd.Series:
        accumulator.add(len(ids))
        return ids.notna()

    return df.where(count_rows.asNondeterministic()(id_column))


def count_discharge_scans(spark, data_dir: str, action) -> float:
    """Return the average number of times `action` reads each discharge record."""
    rows_read = spark.sparkContext.accumulator(0)
    df = read_discharges(spark, data_dir)
    action(with_read_counter(df, "record_id", rows_read))
    return rows_read.value / df.count()


def test_profile_report_scans_input_six_times(spark, small_dir):
    assert count_discharge_scans(spark, small_dir, report_sections) == 6


@pytest.mark.parametrize(
    "report", [quality_reports.audit_and_check, quality_reports.count_and_total]
)
def test_defects_and_rules_are_counted_in_one_scan(spark, small_dir, tmp_path, report):
    assert (
        count_discharge_scans(spark, small_dir, lambda df: report(df, str(tmp_path)))
        == 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_ingestion_stream_reads_each_feed_file_once(
    spark, awkward_dir, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows_read = spark.sparkContext.accumulator(0)
    ingest_feed_files(
        with_read_counter(
            stream_table(spark, awkward_dir, "feed_files"), "file_id", rows_read
        ),
        str(tmp_path),
    )
    assert rows_read.value == read_table(spark, awkward_dir, "feed_files").count()


def test_incremental_ingestion_batch_scans_existing_rows_once(
    spark, tmp_path, monkeypatch
):
    # Synthetic feed files: one is accepted and one fails, so each table gets one row.
    metadata = {"facility_id": 1, "run_date": datetime.date(2025, 1, 2)}
    files = [
        metadata | {"file_id": 1, "body": "patient_id,readmission_30d\nP1,0"},
        metadata | {"file_id": 2, "body": ""},
    ]
    stream_df = stream_table(
        spark, append_to_tables(tmp_path / "data", feed_files=files), "feed_files"
    )
    ingest_feed_files(stream_df, str(tmp_path))

    rows_read = spark.sparkContext.accumulator(0)
    original_read = AppendTable.read
    monkeypatch.setattr(
        AppendTable,
        "read",
        lambda table, **kwargs: with_read_counter(
            original_read(table, **kwargs), "file_id", rows_read
        ),
    )
    append_to_tables(tmp_path / "data", feed_files=[*files, files[0] | {"file_id": 3}])
    accepted_df = ingest_feed_files(stream_df, str(tmp_path))
    assert rows_read.value == 2
    assert sorted(row.file_id for row in accepted_df.collect()) == [1, 3]
