"""Tests for approximate profiling against exact results, duplicate detection and the full profile report."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    run_duckdb_query,
    make_stays,
)
from wardlight.operators import profiling
from wardlight.plans import profiles, profiles_sql
from wardlight.plans.shared_sql import TEXT_COLUMNS, render_per_column
from wardlight.schema import DISCHARGE_COLUMNS
from wardlight.sources.tables import read_discharges


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    estimates = {
        row.column_name: row
        for row in profiles.approx_distinct_profile(spark, data_dir).collect()
    }
    for name, total, nulls, _, distinct, _ in run_duckdb_query(
        profiles_sql.COLUMN_COUNTS, data_dir
    ).fetchall():
        assert estimates[name].value_count == total - nulls
        assert abs(estimates[name].distinct_estimate - distinct) <= 0.05 * distinct


def test_approx_bill_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    bills = dict(
        run_duckdb_query(
            """SELECT facility_id, list(total_bill_usd ORDER BY total_bill_usd) FROM discharges
            WHERE isfinite(total_bill_usd) AND total_bill_usd <> -9999 GROUP BY 1""",
            data_dir,
        ).fetchall()
    )
    estimates = profiles.approx_bill_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (key, pct) for key in sorted(bills) for pct in (5, 25, 50, 75, 95)
    ]
    for facility_id, pct, count, estimate in estimates:
        facility_bills = bills[facility_id]
        assert count == len(facility_bills) and estimate in facility_bills
        assert bisect_left(facility_bills, estimate) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(facility_bills, estimate) >= (pct / 100 - 0.005) * count - 1


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    counts = run_duckdb_query(
        render_per_column(
            TEXT_COLUMNS,
            "SELECT '@', @, count(*) FROM discharges WHERE @ IS NOT NULL GROUP BY @",
        ),
        data_dir,
    )
    exact = {(name, value): count for name, value, count in counts.fetchall()}
    row_count = read_discharges(spark, data_dir).count()
    estimates = {
        (name, value): count
        for name, value, count in profiles.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.002 * row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.001 * row_count
            and abs(estimate - exact[key]) <= 0.001 * row_count
        )


def test_rollup_totals_count_distinct_patients(spark, data_dir):
    exact = run_duckdb_query(
        """SELECT network, month, count(*), count(DISTINCT patient_id)
        FROM (SELECT coalesce(f.network, 'UNKNOWN') AS network, patient_id,
                date_trunc('month', discharge_date)::DATE AS month
              FROM discharges LEFT JOIN facilities f USING (facility_id))
        WHERE patient_id IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (network, month) HAVING count(*) > 0""",
        data_dir,
    ).fetchall()
    estimates = {
        row[:2]: row
        for row in profiles.approx_patient_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for network, month, row_count, patient_count in exact:
        assert estimates[network, month].records == row_count
        assert abs(estimates[network, month].patient_estimate - patient_count) <= max(
            2, 0.05 * patient_count
        )


@pytest.fixture
def resent_dir(tmp_path) -> str:
    """Create a dataset of 5,000 distinct stays, 100 of which appear twice."""
    return append_to_tables(
        tmp_path,
        discharges=make_stays(*[{"patient_id": f"P{i % 5000}"} for i in range(5100)]),
    )


def test_prefilter_drops_most_unique_rows_before_grouping(
    spark, resent_dir, monkeypatch
):
    monkeypatch.setattr(
        profiling, "duplicate_records", lambda records, columns: records
    )
    assert 200 <= profiles.profile_duplicate_rows(spark, resent_dir).count() < 300


@pytest.mark.parametrize(("words", "is_screened"), [(25, True), (4, True), (3, False)])
def test_duplicate_detection_is_exact_at_any_filter_saturation(
    spark, resent_dir, monkeypatch, words, is_screened
):
    monkeypatch.setattr(profiling, "FILTER_WORDS", words)
    duplicates_df = profiles.profile_duplicate_rows(spark, resent_dir)
    assert_matches_sql(duplicates_df, profiles_sql.DUPLICATE_ROWS, resent_dir)
    filter_files = [
        path for path in duplicates_df.inputFiles() if "discharges.parquet" not in path
    ]
    assert bool(filter_files) == is_screened
    assert sum(spark.read.parquet(path).count() for path in filter_files) <= words


def test_prefilter_keeps_duplicates_with_edge_case_values_and_ids(spark, tmp_path):
    null_row = dict.fromkeys(DISCHARGE_COLUMNS)
    rows = make_stays(
        *[
            {"total_bill_usd": bill}
            for bill in (0.0, -0.0, math.nan, -math.nan, None, None)
        ],
        *[null_row, null_row, null_row],
        # Hashing skips nulls, so these two distinct rows produce a hash collision.
        *[null_row | {"age": 7}, null_row | {"num_medications": 7}],
        *[
            {"department": name}
            for name in (None, "", " ", "ward", "Ward", "ward ", "\u00e9", "e\u0301")
        ],
        *[{"age": 1, "record_id": 100}] * 2,
        *[{"age": 2, "record_id": None}] * 2,
    )
    data_dir = append_to_tables(tmp_path, discharges=rows)
    actual = profiles.profile_duplicate_rows(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(1, 2), (3, 2), (5, 2), (7, 3), (100, 2), (None, 2)],
    )
    assert_same_rows(
        actual,
        profiling.duplicate_records(
            read_discharges(spark, data_dir), DISCHARGE_COLUMNS
        ).collect(),
    )


def test_report_includes_all_sections_and_data_quality_warnings(spark, tmp_path):
    unique_rows = [
        {"age": 30 + i, "num_medications": i, "patient_id": f"P{i}"} for i in range(20)
    ]
    rows = make_stays(
        *unique_rows,
        unique_rows[0],
        {"patient_id": None, "department": "<b>ward</b>", "total_bill_usd": -9999.0},
    )
    data_dir = append_to_tables(tmp_path / "data", discharges=rows)
    report = profiles.explorative_profile_report(
        spark, data_dir, tmp_path / "out"
    ).collect()

    metrics = {row[:4]: row.text if row.value is None else row.value for row in report}
    assert len(metrics) == len(report)
    assert metrics["overview", None, None, "total_rows"] == 22
    assert metrics["column_types", "admit_date", None, "type"] == "date"
    assert metrics["quantiles", "age", None, "p50"] == 39.5
    assert metrics["date_ranges", "discharge_date", None, "latest"] == "2024-03-05"
    assert {
        "histograms",
        "interactions",
        "missing_patterns",
        "category_associations",
    } < {row.section for row in report}

    warnings = {
        (row.column_name, row.metric) for row in report if row.section == "warnings"
    }
    assert {
        ("patient_id", "missing"),
        ("insurance_type", "constant"),
        ("age", "high_correlation"),
    } < warnings
    assert {(None, "duplicate_rows"), (None, "billing_error_code")} < warnings
    assert ("age", "missing") not in warnings

    html = (tmp_path / "out" / "profile.html").read_text()
    assert "&lt;b&gt;ward" in html and "<b>" not in html


def test_empty_table_report_has_no_warnings(spark, empty_dir):
    sections = {
        row.section
        for row in profiles.explorative_profile_report(spark, empty_dir).collect()
    }
    assert "overview" in sections and "warnings" not in sections
