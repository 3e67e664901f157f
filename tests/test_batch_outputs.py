"""Tests for batch job outputs and idempotent reruns."""

import datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADER
from tests.support import (
    HIGH_RISK,
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    get_physical_plan,
    run_duckdb_query,
    read_csv_folder,
    make_stays,
)
from wardlight.frames import cluster_by_id, build_id_range_filter
from wardlight.operators.alerts import ALERT_COLUMNS
from wardlight.operators.scoring import UnmappedDepartmentError
from wardlight.plans import (
    alert_jobs,
    exports,
    feeds,
    feeds_sql,
    quality,
    scores,
    updates,
    updates_sql,
)
from wardlight.schema import DISCHARGE_COLUMNS, TABLE_TYPES
from wardlight.sources.alert_history import AlertHistory
from wardlight.sources.incremental import KeyedTable
from wardlight.sources.tables import read_table, write_table


@pytest.fixture
def three_hundred(tmp_path) -> str:
    """Write 300 records, including 25 null patient IDs, 30 null outcomes, 15 sentinel bills and 4 clean High-risk stays."""
    defects = (
        [{"patient_id": None}] * 25
        + [{"readmission_30d": None}] * 30
        + [{"total_bill_usd": -9999.0}] * 15
    )
    high_risk_stays = [
        HIGH_RISK | {"readmission_30d": 1, "patient_id": f"P{9 - i}"} for i in range(4)
    ]
    return append_to_tables(
        tmp_path / "data",
        discharges=make_stays(*high_risk_stays, *defects, *[{}] * 226),
    )


def test_regenerate_alerts_job_writes_reports_and_alerts(
    spark, three_hundred, tmp_path
):
    alert_jobs.regenerate_alerts_job_rules(spark, three_hundred, tmp_path)
    (audit,) = read_csv_folder(tmp_path / "audit_summary")
    assert list(audit.values()) == ["300", "25", "8.33", "30", "15", "Oncology"]
    assert [
        list(row.values()) for row in read_csv_folder(tmp_path / "rule_report")
    ] == [
        ["patient_id present", "FAIL", "275", "25", "FAIL"],
        ["readmission_30d present", "FAIL", "270", "30", "FAIL"],
        ["readmission_30d in [0,1]", "PASS", "300", "0", "FAIL"],
        ["total_bill_usd in [500, 200000]", "FAIL", "285", "15", "FAIL"],
        ["department approved", "PASS", "300", "0", "FAIL"],
    ]
    assert (
        "<td>FAIL</td><td>275</td><td>25</td>"
        in (tmp_path / "rule_report.html").read_text()
    )
    assert [tuple(row) for row in read_csv_folder(tmp_path / "alerts_csv")] == [
        ALERT_COLUMNS
    ] * 4
    assert read_csv_folder(tmp_path / "run_summary") == [
        {"scored_by": "rules", "alerts": "4"}
    ]


def test_build_alerts_job_rerun_overwrites_all_outputs(
    spark, small_dir, three_hundred, tmp_path
):
    alert_jobs.build_alerts_job_rules(spark, small_dir, tmp_path)
    alert_jobs.build_alerts_job_rules(spark, three_hundred, tmp_path)
    clean_rows = read_csv_folder(tmp_path / "clean_csv")
    assert len(read_csv_folder(tmp_path / "raw_csv")) == 300
    assert tuple(clean_rows[0]) == DISCHARGE_COLUMNS
    assert [row["patient_id"] for row in clean_rows] == ["P0000000001"] * 226 + [
        "P6",
        "P7",
        "P8",
        "P9",
    ]
    assert list(read_csv_folder(tmp_path / "defect_counts")[0].values()) == [
        "300",
        "25",
        "30",
        "15",
        "230",
    ]
    assert [row["passed"] for row in read_csv_folder(tmp_path / "rule_totals")] == [
        "275",
        "270",
        "270",
        "285",
        "300",
    ]
    assert set(read_csv_folder(tmp_path / "model_metrics")[0].values()) == {""}
    assert len(read_csv_folder(tmp_path / "alerts_csv")) == 4
    assert list(read_csv_folder(tmp_path / "run_summary")[0].values()) == [
        "rules",
        "300",
        "230",
        "4",
    ]


def test_clean_table_is_written_in_row_index_order(
    spark, small_dir, tmp_path, as_if_large
):
    row_count = quality.clean_discharges(spark, small_dir, tmp_path).count()
    files = sorted((tmp_path / "clean_discharges").glob("*.parquet"))
    assert len(files) > 1
    assert [
        index
        for path in files
        for index in pq.read_table(path)["row_index"].to_pylist()
    ] == list(range(row_count))


def test_passing_and_quarantined_records_reconcile_with_source(
    spark, awkward_dir, tmp_path
):
    quality.quarantine_rows(spark, awkward_dir, tmp_path)
    output_df = spark.read.parquet(
        str(tmp_path / "passing"), str(tmp_path / "quarantined")
    )
    assert_matches_sql(
        output_df.select(*TABLE_TYPES["discharges"]), "FROM discharges", awkward_dir
    )


def test_skipped_accepted_and_rejected_lines_reconcile_with_export(
    spark, awkward_dir, tmp_path
):
    accepted_ids = [
        row.line_id
        for row in exports.csv_ingest_job(spark, awkward_dir, tmp_path).collect()
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "loaded_exports" / "outcome=rejected")
    )
    rejected_lines = dict(quarantine_df.select("line_id", "line").collect())
    data_lines_sql = (
        f"SELECT line_id, line FROM export_lines WHERE line NOT IN ('', '{HEADER}')"
    )
    lines = dict(run_duckdb_query(data_lines_sql, awkward_dir).fetchall())
    assert sorted([*accepted_ids, *rejected_lines]) == sorted(lines)
    assert rejected_lines.items() < lines.items()


def test_failure_counts_are_exact_with_many_rules_and_large_allowed_set(
    spark, tmp_path
):
    even_ids = [f"P{i}" for i in range(0, 400_000, 2)]
    rules = [
        {
            "rule_id": -1,
            "kind": "in_set",
            "column_name": "patient_id",
            "allowed_values": even_ids,
        }
    ]
    rules += [
        {"rule_id": age, "kind": "between", "column_name": "age", "min_value": age}
        for age in range(3000)
    ]
    records = make_stays(
        *[{"patient_id": f"P{399_990 + i}", "age": i} for i in range(20)]
    )
    results_df = quality.configured_expectations(
        spark, append_to_tables(tmp_path, discharges=records, expectation_rules=rules)
    )
    assert dict(results_df.select("rule_id", "failed").collect()) == {-1: 15} | {
        age: min(age, 20) for age in range(3000)
    }


def test_strict_scoring_error_identifies_unmapped_facility_and_department(
    spark, tmp_path
):
    weights = [{"facility_id": 1, "department": "Cardiology", "weight": 0.0}]
    data_dir = append_to_tables(
        tmp_path, discharges=make_stays({}), department_weights=weights
    )
    assert scores.unmapped_departments(spark, data_dir, strict=True).isEmpty()
    append_to_tables(
        tmp_path, discharges=make_stays({"record_id": 2, "department": "Dermatology"})
    )
    with pytest.raises(UnmappedDepartmentError, match="Hospital 1 .* 'Dermatology'"):
        scores.unmapped_departments(spark, data_dir, strict=True)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (feeds.daily_gate_job, "patient_alerts", feeds_sql.PATIENT_ALERTS),
        (feeds.daily_digest_job, "digests", feeds_sql.DIGESTS),
    ],
    ids=["alerts", "digests"],
)
def test_single_date_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, table, expected
):
    job(spark, awkward_dir, tmp_path)
    rerun_df = job(spark, awkward_dir, tmp_path, run_date=datetime.date(2025, 1, 5))
    file_ids_sql = "SELECT file_id FROM feed_files WHERE run_date = '2025-01-05'"
    assert_matches_sql(
        rerun_df, f"FROM ({expected}) WHERE file_id IN ({file_ids_sql})", awkward_dir
    )
    for channel in ("care-coordination", "data-ops"):
        output_df = spark.read.parquet(str(tmp_path / channel / table)).select(
            *rerun_df.columns
        )
        assert_matches_sql(
            output_df, f"FROM ({expected}) WHERE channel = '{channel}'", awkward_dir
        )


def test_corrections_upsert_handles_out_of_order_and_interrupted_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def upsert_batch(batch_name: str, corrections_filter: str):
        rows_by_table = {
            table: run_duckdb_query(f"FROM {table} WHERE {condition}", awkward_dir)
            .to_arrow_table()
            .to_pylist()
            for table, condition in {
                "discharges": "true",
                "discharge_corrections": corrections_filter,
            }.items()
        }
        return updates.corrections_upsert(
            spark,
            append_to_tables(tmp_path / batch_name, **rows_by_table),
            tmp_path / "out",
        )

    original_upsert = KeyedTable.upsert

    def fail_on_records_upsert(table, *args):
        if table.key == ("record_id",):
            raise InterruptedError
        original_upsert(table, *args)

    upsert_batch("newest first", "corrected_at >= '2025-01-03'")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_records_upsert)
        upsert_batch("older ones, stopped", "corrected_at < '2025-01-03'")
    assert_matches_sql(
        upsert_batch("some again", "correction_id < 100"),
        updates_sql.CORRECTED_RECORDS,
        awkward_dir,
    )

    unmatched_sql = "SELECT DISTINCT * FROM discharge_corrections WHERE record_id NOT IN (SELECT record_id FROM discharges)"
    schema = read_table(spark, awkward_dir, "discharge_corrections").schema
    unmatched_df = KeyedTable(
        spark, f"{tmp_path}/out/unknown_corrections", schema, ("correction_id",)
    ).read()
    assert_matches_sql(
        unmatched_df.select(*TABLE_TYPES["discharge_corrections"]),
        unmatched_sql,
        awkward_dir,
    )
    changes_df = spark.read.parquet(
        str(tmp_path / "out" / "corrected_discharges" / "changes")
    )
    assert (
        set(TABLE_TYPES["discharges"]) < set(changes_df.columns)
        and changes_df.where("corrections = 0").isEmpty()
    )


def test_upsert_writes_only_changed_records(spark, tmp_path):
    correction = {
        "correction_id": 1,
        "record_id": 3,
        "corrected_at": datetime.datetime(2025, 1, 1),
        "patient_id": "P3",
    }
    data_dir = append_to_tables(
        tmp_path / "data",
        discharges=make_stays({}, {}),
        discharge_corrections=[correction],
    )
    output_dir = tmp_path / "out"
    updates.corrections_upsert(spark, data_dir, output_dir)
    initial_files = set(output_dir.rglob("*.parquet"))
    updates.corrections_upsert(spark, data_dir, output_dir)
    assert set(output_dir.rglob("*.parquet")) == initial_files

    records = make_stays({}, {"total_bill_usd": -9999.0}, {})
    reloaded_dir = append_to_tables(
        tmp_path / "new", discharges=records, discharge_corrections=[]
    )
    merged_rows = sorted(
        updates.corrections_upsert(spark, reloaded_dir, output_dir).collect()
    )
    assert [(row.is_clean, row.corrections) for row in merged_rows] == [
        (True, 0),
        (False, 0),
        (True, 1),
    ]
    assert sorted(
        pq.read_table(output_dir / "corrected_discharges" / "changes")[
            "record_id"
        ].to_pylist()
    ) == [2, 3]


def test_id_range_filter_prunes_scan_of_clustered_table(spark, tmp_path, as_if_large):
    clustered_df = write_table(
        cluster_by_id(spark.range(80_000).repartition(4), "id"), str(tmp_path)
    )
    filtered_df = clustered_df.where(
        build_id_range_filter(spark.range(5, 80_000, 79_990), "id")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [5, 79_995]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


def test_rerun_with_corrected_file_removes_stale_notices(spark, tmp_path):
    line_template = "{},80,Oncology,2024-12-01,2025-01-01,31,Home,Private,5,15,900,1"
    first_date = datetime.date(2025, 1, 2)
    second_date = datetime.date(2025, 1, 3)
    invalid_files = [
        {
            "file_id": day.day,
            "run_date": day,
            "body": f"{HEADER}\n{line_template.format('')}",
        }
        for day in (first_date, second_date)
    ]
    updated_files = [
        invalid_files[0],
        invalid_files[1] | {"body": f"{HEADER}\n{line_template.format('P1')}"},
    ]
    for job, table in (
        (feeds.daily_digest_job, "digests"),
        (feeds.rewrite_morning, "morning_notices"),
    ):
        job(
            spark,
            append_to_tables(
                tmp_path / "broken", feed_files=invalid_files, rewrite_replies=[]
            ),
            tmp_path,
        )
        job(
            spark,
            append_to_tables(
                tmp_path / "fixed", feed_files=updated_files, rewrite_replies=[]
            ),
            tmp_path,
            run_date=second_date,
        )
        assert [
            row.run_date
            for row in spark.read.parquet(f"{tmp_path}/data-ops/{table}").collect()
        ] == [first_date]


def test_overlapping_and_partial_loads_store_each_alert_once(
    spark, awkward_dir, tmp_path
):
    initial_df = updates.load_alert_history(
        spark, awkward_dir, tmp_path, received_before=datetime.date(2024, 12, 1)
    )
    initial_ids_sql = (
        "SELECT record_id FROM discharges WHERE received_at < '2024-12-01'"
    )
    assert_matches_sql(
        initial_df,
        f"FROM ({updates_sql.ALERT_HISTORY}) WHERE record_id IN ({initial_ids_sql})",
        awkward_dir,
    )

    history = AlertHistory(spark, str(tmp_path / "alert_history"))
    history.add(
        scores.read_scored_discharges(spark, awkward_dir).where(
            "risk_tier = 'High' AND record_id % 2 = 0"
        )
    )
    full_history_df = updates.load_alert_history(
        spark, awkward_dir, tmp_path, received_from=datetime.date(2024, 1, 1)
    )
    assert_matches_sql(full_history_df, updates_sql.ALERT_HISTORY, awkward_dir)

    single_day_df = history.on(datetime.date(2024, 3, 5))
    assert_same_rows(
        single_day_df.collect(),
        full_history_df.where("discharge_date = '2024-03-05'").collect(),
    )
    assert "PartitionFilters: [isnotnull(month_start" in get_physical_plan(
        single_day_df
    )
