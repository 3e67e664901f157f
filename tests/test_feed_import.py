"""Tests for the partition layout of imported files in `feed_files`. Patient data is synthetic."""

import datetime

import pytest

from tests.awkward import HEADER
from tests.support import append_to_tables, get_physical_plan
from wardlight.plans import feeds, streams
from wardlight.plans.imports import import_feed_files
from wardlight.schema import TABLE_TYPES

BODY = f"{HEADER}\nP1,80,Oncology,2024-05-01,2024-05-21,20,AMA,Medicare,4,15,900,1"
FIRST = datetime.date(2024, 5, 22)
SECOND = datetime.date(2024, 5, 23)


@pytest.fixture
def pulled(tmp_path) -> str:
    (tmp_path / "pulled.csv").write_text(BODY)
    return str(tmp_path / "pulled.csv")


def test_run_date_partitions_are_readable_by_batch_and_streaming_jobs(
    spark, tmp_path, pulled
):
    data_dir = str(tmp_path / "data")
    for run_date in (FIRST, SECOND):
        files_df = import_feed_files(spark, data_dir, pulled, run_date)
        stream_output_df = streams.stream_daily_digest(
            spark, data_dir, str(tmp_path / "out")
        )
    assert files_df.columns == list(TABLE_TYPES["feed_files"])
    assert "PartitionFilters: [isnotnull(run_date" in get_physical_plan(
        files_df.where(files_df.run_date == SECOND)
    )

    batch_digests = dict(
        feeds.daily_digest_job(spark, data_dir).select("file_id", "message").collect()
    )
    assert sorted("High: 1" in message for message in batch_digests.values()) == [
        False,
        True,
    ]
    assert (
        dict(stream_output_df.select("file_id", "message").collect()) == batch_digests
    )


def test_import_preserves_unpartitioned_table_layout_and_rows(spark, tmp_path, pulled):
    data_dir = append_to_tables(
        tmp_path / "data", feed_files=[{"file_id": 1, "run_date": FIRST, "body": BODY}]
    )
    files_df = import_feed_files(spark, data_dir, pulled, SECOND)
    assert sorted(row.run_date for row in files_df.collect()) == [FIRST, SECOND]
