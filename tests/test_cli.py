"""End-to-end CLI tests, from raw CSV files to alerts and digests."""

import pytest

from tests.awkward import HEADER
from tests.support import read_csv_folder
from wardlight import cli

# Synthetic patients: High risk, Low risk, missing patient ID and unparseable age.
LINES = [
    "P0001,80,Oncology,2024-05-01,2024-05-21,20,AMA,Medicare,4,15,58000.06,1.0",
    "P0002,30,Cardiology,2024-05-20,2024-05-21,1,Home,Private,0,2,4200.49,0.0",
    ",80,Oncology,2024-05-01,2024-05-21,20,AMA,Medicare,4,15,-9999,1.0",
    "P0004,old,Oncology,2024-05-01,2024-05-21,20,AMA,Medicare,4,15,100,1.0",
]


def run_cli(command: str) -> None:
    cli.main(command.split())


def test_generates_alerts_from_raw_csv(spark, tmp_path, capsys, caplog):
    (tmp_path / "raw.csv").write_text(
        "\r\n".join([HEADER, *LINES]), encoding="utf-8-sig"
    )
    run_cli(
        f"import_discharges --data-dir {tmp_path}/data --csv-path {tmp_path}/raw.csv"
    )
    run_cli(
        f"regenerate_alerts_job_rules --data-dir {tmp_path}/data --output-dir {tmp_path}/out"
    )
    assert [
        (row["patient_id"], row["alert_priority"])
        for row in read_csv_folder(tmp_path / "out" / "alerts_csv")
    ] == [("P0001", "URGENT")]
    assert "1 lines couldn't be loaded" in caplog.text and "'alerts': 1" in caplog.text

    run_cli(
        f"csv_reject_report --data-dir {tmp_path}/data --save-as {tmp_path}/rejects"
    )
    assert "[age]" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imports_multiline_records(spark, tmp_path, caplog, line_end):
    multiline_record = LINES[1].replace("Home", '"Home\nwith ""Ann"", a niece"')
    (tmp_path / "raw.csv").write_text(
        line_end.join([HEADER, multiline_record, "too,short", LINES[2]]),
        encoding="utf-8-sig",
    )
    run_cli(
        f"import_discharges --data-dir {tmp_path}/data --csv-path {tmp_path}/raw.csv --multi-line"
    )
    imported_df = spark.read.parquet(f"{tmp_path}/data/discharges.parquet").select(
        "patient_id", "discharge_disposition"
    )
    assert imported_df.collect() == [
        ("P0002", 'Home\nwith "Ann", a niece'),
        (None, "AMA"),
    ]
    assert "1 lines couldn't be loaded" in caplog.text


@pytest.mark.parametrize("flag", ["", "--multi-line"])
def test_import_appends_by_column_name_and_is_idempotent(spark, tmp_path, flag):
    def reverse_and_prepend(extra_field: str, line: str) -> str:
        return ",".join([extra_field, *line.split(",")[::-1]])

    (tmp_path / "a.csv").write_text("\n".join([HEADER, LINES[0]]))
    (tmp_path / "b.csv").write_text(
        "\n".join(
            [
                reverse_and_prepend("ward", HEADER),
                reverse_and_prepend("7", LINES[0]),
                LINES[1],
            ]
        )
    )
    for name in "abb":
        run_cli(
            f"import_discharges --data-dir {tmp_path}/data --csv-path {tmp_path}/{name}.csv {flag}"
        )
    first, second = spark.read.parquet(f"{tmp_path}/data/discharges.parquet").collect()
    assert first.record_id != second.record_id and first[3:] == second[3:]


def test_import_rejects_file_with_missing_column(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n".join([HEADER.replace("age", "Age"), *LINES]))
    with pytest.raises(ValueError, match="raw.csv doesn't name all"):
        run_cli(
            f"import_discharges --data-dir {tmp_path}/data --csv-path {tmp_path}/raw.csv"
        )
    assert not (tmp_path / "data").exists()


def test_generates_one_message_per_feed_file(spark, tmp_path):
    (tmp_path / "pulled").mkdir()
    (tmp_path / "pulled" / "good.csv").write_text("\n".join([HEADER, *LINES[:2]]))
    (tmp_path / "pulled" / "bad.csv").write_text("\n".join([HEADER, *LINES]))
    (tmp_path / "pulled" / "empty.csv").write_text("")
    for _ in range(2):
        run_cli(
            f"import_feed_files --data-dir {tmp_path}/data --csv-path {tmp_path}/pulled --run-date 2024-05-22"
        )
    run_cli(
        f"daily_digest_job --data-dir {tmp_path}/data --run-date 2024-05-22 --save-as {tmp_path}/sent"
    )
    digests = spark.read.parquet(f"{tmp_path}/sent").orderBy("status").collect()
    assert [row.status for row in digests] == ["BLOCKED", "ERROR", "OK"]
    assert (
        "High: 1\nMedium: 0\nLow: 1\nURGENT count: 1\n⚠️ Patient P0001 — Oncology"
        in digests[2].message
    )


def test_chat_option_calls_service_from_spark_tasks(spark, small_dir, tmp_path):
    # Stub the service with a canned response read from a file URI.
    reply_path = tmp_path / "reply.json"
    reply_path.write_text(
        '{"choices": [{"message": {"content": " The file is held. Please wait. "}}]}'
    )
    run_cli(
        f"blocked_notice_rewrite --data-dir {small_dir} --output-dir {tmp_path} --chat {reply_path.as_uri()} some-model"
    )
    notices_df = spark.read.parquet(f"{tmp_path}/data-ops/plain_notices")
    assert {row.message for row in notices_df.collect()} == {
        "The file is held. Please wait."
    }


@pytest.mark.parametrize(
    "command",
    ["--help", "language_model_alerts_job --help", "recall_target_cutoffs --help"],
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(command)
    assert "usage: wardlight" in capsys.readouterr().out
