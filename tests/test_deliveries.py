"""Tests for loading delivered files by header name. Patient data is synthetic, with some deliberately malformed lines."""

import datetime

from tests.awkward import HEADER
from tests.support import append_to_tables
from wardlight.plans import exports
from wardlight.sources.deliveries import DeliveryTable

LINE = 'P1, 80 ,"Onco,""logy""",2024-05-01,2024-05-21,20,NA,Medicare,4,15,-9999,1.0'
PARSED_ROW = (
    *(
        "P1",
        80,
        'Onco,"logy"',
        datetime.date(2024, 5, 1),
        datetime.date(2024, 5, 21),
        20,
    ),
    *(None, "Medicare", 4, 15, -9999.0, 1),
)
BODIES = [
    f"\ufeff \t\r\n{HEADER}\r\n{LINE}\r\n\r\n{LINE}\r\n",
    f'ward,"age",{HEADER}\n7,81,{LINE}\n7\n7,81,{LINE},more\n7,old\n7,"open',
    f"{HEADER.upper()}\n{LINE}",
    None,
    HEADER,
]


def test_files_are_parsed_by_header_and_loaded_once(spark, tmp_path):
    files = [
        {
            "file_id": file_id,
            "facility_id": 1,
            "pulled_at": datetime.datetime(2025, 1, 16 + file_id),
            "body": body,
        }
        for file_id, body in enumerate(BODIES)
    ]
    data_dir = append_to_tables(tmp_path / "data", feed_files=files * 2)
    # Simulate partial output from an interrupted load.
    (tmp_path / "delivered_discharges" / "load=0").mkdir(parents=True)
    (tmp_path / "delivered_discharges" / "load=0" / "part-0.parquet").write_text(
        "half a file"
    )

    loaded_rows = sorted(
        exports.csv_deliveries_load_job(spark, data_dir, tmp_path).collect()
    )
    assert [(*row[:2], row[4:]) for row in loaded_rows] == [
        (0, 1, PARSED_ROW),
        (0, 2, PARSED_ROW),
        (1, 1, ("P1", 81, *PARSED_ROW[2:])),
        (1, 2, (None,) * 12),
    ]
    rejected_df = DeliveryTable(spark, f"{tmp_path}/delivered_discharges").set_aside()
    assert sorted(
        rejected_df.select("file_id", "line_no", "reason", "text").collect()
    ) == [
        (1, 3, "field_count", f"7,81,{LINE},more"),
        (1, 4, "value", "7,old"),
        (1, 5, "quoting", '7,"open'),
        (2, 0, "header", BODIES[2]),
        (3, 0, "header", None),
    ]


def test_empty_input_returns_empty_table(spark, empty_dir):
    assert exports.csv_deliveries_load_job(spark, empty_dir).collect() == []
