"""Tests that streams are independent of micro-batch boundaries and recover from a failure between write and commit."""

import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    run_duckdb_query,
    make_stays,
)
from wardlight.model.training import Boosting
from wardlight.plans import feeds_sql, streams, streams_sql
from wardlight.sources.incremental import AppendTable, KeyedTable

STREAMS = {
    streams.stream_daily_digest: ("feed_files", streams_sql.SENT_DIGESTS),
    streams.stream_feed_intake: ("feed_files", streams_sql.CARE_ROWS),
    streams.stream_alerts_once: ("discharges", streams_sql.DISTINCT_ALERTS),
    streams.stream_quality_monitor: ("discharges", streams_sql.DEFECT_WINDOWS),
    streams.stream_tier_counts: ("discharges", streams_sql.TIER_COUNTS),
    streams.stream_patient_latest_risk: ("discharges", streams_sql.PATIENT_REGISTRY),
    streams.stream_corrections_release: (
        "discharge_corrections",
        streams_sql.RELEASED_RECORDS,
    ),
}


def fail_after_write(write_fn):
    def write_then_fail(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise InterruptedError(
            "stopped after writing, before the batch was recorded as done"
        )

    return write_then_fail


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_from_failure_after_write_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    source_table, expected_sql = STREAMS[job]
    tables = awkward.build_edge_case_tables()
    first_batch, second_batch, third_batch = (
        tables[source_table][i::3] for i in range(3)
    )
    data_dir = append_to_tables(
        tmp_path / "data", **tables | {source_table: first_batch}
    )
    job(spark, data_dir, tmp_path / "out")

    append_to_tables(tmp_path / "data", **{source_table: second_batch})
    append_to_tables(tmp_path / "data", **{source_table: third_batch})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after writing"
    ):
        patch.setattr(AppendTable, "append", fail_after_write(AppendTable.append))
        patch.setattr(KeyedTable, "upsert", fail_after_write(KeyedTable.upsert))
        job(spark, data_dir, tmp_path / "out", files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, tmp_path / "out", files_per_batch=1),
        expected_sql,
        data_dir,
    )

    output_files = set((tmp_path / "out").rglob("*.parquet"))
    assert_matches_sql(job(spark, data_dir, tmp_path / "out"), expected_sql, data_dir)
    assert set((tmp_path / "out").rglob("*.parquet")) == output_files


@pytest.mark.parametrize(
    "job", [streams.stream_tier_counts, streams.stream_patient_latest_risk]
)
def test_stream_output_is_correct_across_snapshots(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        "wardlight.streaming.records.KeyedTable", partial(KeyedTable, snapshot_every=2)
    )
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path, files_per_batch=1),
        STREAMS[job][1],
        awkward_dir,
    )
    assert len(list(tmp_path.glob("*/*/snapshots/version=*"))) == 2


def test_each_failed_file_is_reported_once(spark, awkward_dir, tmp_path):
    streams.stream_feed_intake(spark, awkward_dir, tmp_path, files_per_batch=1)
    expected = run_duckdb_query(
        f"FROM ({feeds_sql.GATE_REPORT}) WHERE status <> 'OK'", awkward_dir
    )
    failed_df = spark.read.parquet(
        str(tmp_path / "intake_stream" / "failed_files")
    ).select(*expected.columns)
    assert_same_rows(failed_df.collect(), expected.fetchall())


def test_ingestion_handles_duplicate_file_ids_and_missing_id_date_or_body(
    spark, tmp_path
):
    # Synthetic feed files.
    header = "patient_id,readmission_30d"
    valid = f"{header}\nP1,0\nP1,0"
    blocked = f"{header}\nP1,0\n,1"
    run_date = datetime.date(2025, 1, 2)
    bodies_by_id = {
        1: [valid, valid, valid],
        2: [blocked, blocked],
        3: [None, None],
        4: [""],
        5: [header],
        6: [valid, blocked],
        7: [blocked, valid],
        None: [valid, valid, blocked, blocked],
    }
    files = [
        {"file_id": key, "run_date": run_date, "body": body}
        for key, bodies in bodies_by_id.items()
        for body in bodies
    ]
    data_dir = append_to_tables(
        tmp_path / "data", feed_files=[*files, {"file_id": 8, "body": valid}]
    )

    accepted_df = streams.stream_feed_intake(spark, data_dir, tmp_path).select(
        "file_id", "run_date", "line_no", "patient_id"
    )
    expected_files = [
        (1, run_date),
        (6, run_date),
        (8, None),
        (None, run_date),
        (None, run_date),
    ]
    assert_same_rows(
        accepted_df.collect(),
        [(*file, line_no, "P1") for file in expected_files for line_no in (1, 2)],
    )
    failed_df = spark.read.parquet(str(tmp_path / "intake_stream" / "failed_files"))
    assert_same_rows(
        failed_df.select(
            "file_id", "status", "total_rows", "missing_patient_ids"
        ).collect(),
        [(key, "BLOCKED", 2, 1) for key in (2, 7, None)]
        + [(key, "ERROR", 0, 0) for key in (3, 4, 5)],
    )


def test_scoring_stream_reuses_model_after_restart(spark, tmp_path):
    tables = awkward.build_edge_case_tables()
    files = tables["feed_files"]
    data_dir = append_to_tables(tmp_path / "data", **tables)
    first_run = streams.stream_model_scoring(
        spark, data_dir, tmp_path / "out", boosting=Boosting(trees=3)
    ).collect()

    label_drift_rows = make_stays(
        *[{"record_id": 10**6 + i, "readmission_30d": 1} for i in range(900)]
    )
    copied_files = [file | {"file_id": -file["file_id"]} for file in files]
    append_to_tables(
        tmp_path / "data", discharges=label_drift_rows, feed_files=files + copied_files
    )
    second_run = streams.stream_model_scoring(
        spark, data_dir, tmp_path / "out", boosting=Boosting(trees=3)
    ).collect()
    assert first_run and all(0 < row.readmission_probability < 1 for row in first_run)
    assert_same_rows(
        second_run, first_run + [(-row.file_id, *row[1:]) for row in first_run]
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id bigint, step int"),
        ("id",),
        snapshot_every=3,
    )
    expected = {}
    assert table.read().isEmpty()
    for step in range(7):
        changes_df = spark.range(step, step + 4).withColumn("step", lit(step))
        table.upsert(changes_df, withdrawn=col("id") == step + step % 2)
        expected |= dict.fromkeys(range(step, step + 4), step)
        del expected[step + step % 2]
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=0",
        "version=3",
        "version=6",
    ]


def test_read_ignores_uncommitted_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL("id bigint"), ("id",))
    table.upsert(spark.range(2))
    uncommitted_writer = spark.range(2, 9).withColumn("withdrawn", lit(False)).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/changes/version=1")
    assert table.read().count() == 2
    table.upsert(spark.range(3))
    assert table.read().count() == 3


def test_stream_config_does_not_leak_into_session(spark, small_dir, tmp_path):
    original_conf = spark.conf.getAll
    streams.stream_tier_counts(spark, small_dir, tmp_path)
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDB"
        in (tmp_path / "tier_stream" / "stream_progress" / "offsets" / "0").read_text()
    )
