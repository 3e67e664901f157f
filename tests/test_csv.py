"""Property-based tests of CSV reading and writing against Python's `csv` module."""

import csv
import io

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.support import create_df, read_csv_folder, make_stays
from wardlight.schema import DISCHARGE_COLUMNS, TEXT_COLUMNS
from wardlight.sources import csv_files, export_lines

fast_settings = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def text_rows_strategy(extra_chars: str):
    text_strategy = st.text(extra_chars + "a ,\"\\#\t'é😀 \ufeff", max_size=6)
    return st.lists(
        st.fixed_dictionaries(dict.fromkeys(TEXT_COLUMNS, text_strategy)),
        min_size=30,
        max_size=40,
    )


@fast_settings
@given(
    rows=text_rows_strategy("\x00"),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_lines_round_trips_well_formed_csv(spark, rows, quoting):
    lines = []
    for line_id, row in enumerate(rows):
        buffer = io.StringIO()
        csv.DictWriter(
            buffer, DISCHARGE_COLUMNS, quoting=quoting, lineterminator=""
        ).writerow(row)
        lines.append({"line_id": line_id, "line": buffer.getvalue()})
    parsed_df = export_lines.parse_lines(
        create_df(spark, lines, "export_lines")
    ).select("line_id", "reason", *TEXT_COLUMNS)
    assert sorted(parsed_df.collect()) == [
        (line_id, None, *[row[name] or None for name in TEXT_COLUMNS])
        for line_id, row in enumerate(rows)
    ]


@fast_settings
@given(rows=text_rows_strategy("\r\n"))
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    export_dir = tmp_path_factory.mktemp("export")
    records_df = (
        create_df(spark, make_stays(*rows))
        .select("record_id", *TEXT_COLUMNS)
        .coalesce(2)
    )
    csv_files.write_csv(records_df, str(export_dir))
    assert [
        {name: row[name] for name in TEXT_COLUMNS}
        for row in read_csv_folder(export_dir)
    ] == rows
    assert sorted(
        csv_files.read_csv(spark, str(export_dir), records_df.schema).collect()
    ) == [
        (record_id, *[row[name] or None for name in TEXT_COLUMNS])
        for record_id, row in enumerate(rows, 1)
    ]
