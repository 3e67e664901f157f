"""Tests on small inputs with hand-computed results. Patient data is synthetic, and some lines are deliberately invalid.

A default stay scores 0.20 in Cardiology, 0.26 in Orthopedics and 0.30 in Oncology, and has a null score in Dermatology.
"""

import datetime

from tests.awkward import HEADER
from tests.support import HIGH_RISK, assert_same_rows, append_to_tables, make_stays
from wardlight.plans import evaluation, exports, feeds, scores


def january(day: int) -> datetime.date:
    return datetime.date(2025, 1, day)


def make_csv_line(discharge_day: int = 1, patient_id: str = "P1") -> str:
    return f"{patient_id},50,Oncology,2024-12-30,{january(discharge_day)},2,Home,Private,0,3,900,0"


def make_feed_file(file_id: int, facility_id: int, run_day: int, *lines: str) -> dict:
    body = "\n".join([HEADER, *lines])
    return {
        "file_id": file_id,
        "facility_id": facility_id,
        "run_date": january(run_day),
        "body": body,
    }


def make_outcomes(department: str, *labels: int, **overrides) -> list[dict]:
    return [
        {"department": department, "readmission_30d": label, **overrides}
        for label in labels
    ]


def test_outage_ends_only_with_accepted_file(spark, tmp_path):
    files = [
        make_feed_file(1, 1, 2, make_csv_line()),
        make_feed_file(2, 1, 3, make_csv_line(patient_id="")),
        make_feed_file(3, 1, 5, make_csv_line(patient_id="")),
        make_feed_file(4, 1, 5, make_csv_line()),
        make_feed_file(5, 1, 6),
        # A facility missing from the facilities table produces no rows, but extends the date range.
        make_feed_file(6, 3, 7, make_csv_line()),
    ]
    data_dir = append_to_tables(
        tmp_path, feed_files=files, facilities=[{"facility_id": 1}, {"facility_id": 2}]
    )
    assert_same_rows(
        feeds.feed_outages(spark, data_dir).collect(),
        [
            (1, january(3), january(4), 2, 1),
            (1, january(6), january(7), 2, 1),
            (2, january(2), january(7), 6, 6),
        ],
    )


def test_coverage_deduplicates_files_and_detects_stale_files_per_facility(
    spark, tmp_path
):
    lines = make_csv_line(2), make_csv_line(2), make_csv_line(1)
    files = [
        *[make_feed_file(1, 1, 3, *lines)] * 2,
        make_feed_file(2, 1, 3, make_csv_line(2), make_csv_line(2, patient_id="")),
        make_feed_file(3, 1, 3),
        make_feed_file(4, 1, 4, *lines),
        make_feed_file(5, 1, 4),
        make_feed_file(6, 2, 4, *lines),
    ]
    assert_same_rows(
        feeds.digest_coverage(
            spark, append_to_tables(tmp_path, feed_files=files)
        ).collect(),
        [
            (1, january(3), 3, 0, 2, 2, 1),
            (1, january(4), 2, 1, 0, 0, 3),
            (2, january(4), 1, 0, 0, 0, 3),
        ],
    )


def test_worklist_orders_by_date_and_patient_and_includes_facilities_without_urgent_patients(
    spark, tmp_path
):
    high_risk_ama = HIGH_RISK | {"discharge_disposition": "AMA"}
    records = make_stays(
        HIGH_RISK | {"patient_id": "P1", "discharge_date": None},
        HIGH_RISK | {"patient_id": "P3"},
        high_risk_ama | {"patient_id": "P2", "prev_admissions_12m": 2},
        high_risk_ama | {"facility_id": 2, "prev_admissions_12m": 1},
    )
    template = "⚠️ Patient {0} — Oncology — Patient {0} is in the High risk tier, driven mainly by {1} and {2}."
    admissions = "frequent admissions in the last 12 months"
    medication = "high medication complexity at discharge"
    assert_same_rows(
        scores.urgent_worklist(
            spark, append_to_tables(tmp_path, discharges=records)
        ).collect(),
        [
            (
                1,
                1,
                3,
                template.format("P2", medication, "prolonged recent inpatient stay"),
            ),
            (1, 2, 2, template.format("P3", admissions, medication)),
            (1, 3, 1, template.format("P1", admissions, medication)),
            (2, 0, None, "No URGENT patients today."),
        ],
    )


def test_recall_target_is_met_at_exactly_80_percent_but_not_at_75(spark, tmp_path):
    records = make_stays(
        *make_outcomes("Oncology", 1, 1, 1, 0),
        *make_outcomes("Orthopedics", 1, 0),
        *make_outcomes("Cardiology", 1, 0),
        *make_outcomes("Dermatology", 1),
        *make_outcomes("Oncology", 0, 9, facility_id=2),
        *make_outcomes("Oncology", 1, 1, 1, facility_id=3),
        *make_outcomes("Cardiology", 1, facility_id=3),
    )
    cutoffs_df = evaluation.recall_target_cutoffs(
        spark, append_to_tables(tmp_path, discharges=records)
    )
    assert_same_rows(cutoffs_df.collect(), [(1, 0.26, 6, 4, 0.8), (3, 0.2, 4, 4, 1.0)])


def test_deciles_break_ties_by_record_and_put_unscored_records_last(spark, tmp_path):
    records = make_stays(
        *make_outcomes("Dermatology", 1),
        *make_outcomes("Cardiology", 0, 1),
        *make_outcomes("Oncology", 1),
        *make_outcomes("Oncology", *[0] * 11, facility_id=2),
    )
    assert_same_rows(
        evaluation.facility_score_deciles(
            spark, append_to_tables(tmp_path, discharges=records)
        ).collect(),
        [
            (1, 1, 1, 1, 1 / 3),
            (1, 3, 1, 0, 1 / 3),
            (1, 6, 1, 1, 2 / 3),
            (1, 8, 1, 1, 1.0),
            (2, 1, 2, 0, 0.0),
            *[(2, decile, 1, 0, 0.0) for decile in range(2, 11)],
        ],
    )


def test_calibration_pools_adjacent_violators_until_rates_are_monotonic(
    spark, tmp_path
):
    # Pooling 2/2 with 0/4 gives 1/3, which is still below 1/2, so all three become 3/8.
    records = make_stays(
        *make_outcomes("Cardiology", 1, 0),
        *make_outcomes("Cardiology", 1, 1, discharge_disposition="AMA"),
        *make_outcomes("Cardiology", 0, 0, 0, 0, num_medications=12),
        *make_outcomes("Cardiology", 1, age=75),
        *make_outcomes("Oncology", 0),
    )
    assert_same_rows(
        evaluation.score_monotone_calibration(
            spark, append_to_tables(tmp_path, discharges=records)
        ).collect(),
        [
            ("Cardiology", 0.2, 2, 0.5, 0.375),
            ("Cardiology", 0.27, 2, 1.0, 0.375),
            ("Cardiology", 0.3, 4, 0.0, 0.375),
            ("Cardiology", 0.32, 1, 1.0, 1.0),
            ("Oncology", 0.3, 1, 0.0, 0.0),
        ],
    )


def test_numeric_column_with_missing_value_or_decimal_point_is_inferred_as_float(
    spark, tmp_path
):
    texts = [
        (1, HEADER),
        (1, "P1, 80 ,Oncology,2024-05-01,2024-05-21,20,Home,NA,+4,15,900,1"),
        (1, 'P2,"7",null,2024-05-01,2024-05-21,,Home,,-1,1e3,12.50,1.0'),
        (1, "too,short"),
        (2, HEADER),
    ]
    lines = [
        {"line_id": i, "export_id": export_id, "line": text}
        for i, (export_id, text) in enumerate(texts)
    ]
    assert_same_rows(
        exports.csv_type_inference(
            spark, append_to_tables(tmp_path, export_lines=lines)
        ).collect(),
        [
            (1, "patient_id", "text", 0, 2),
            (1, "age", "integer", 0, 2),
            (1, "department", "text", 1, 1),
            (1, "admit_date", "text", 0, 2),
            (1, "discharge_date", "text", 0, 2),
            (1, "length_of_stay", "float", 1, 1),
            (1, "discharge_disposition", "text", 0, 2),
            (1, "insurance_type", "float", 2, 0),
            (1, "prev_admissions_12m", "integer", 0, 2),
            (1, "num_medications", "text", 0, 2),
            (1, "total_bill_usd", "float", 0, 2),
            (1, "readmission_30d", "float", 0, 2),
        ],
    )
