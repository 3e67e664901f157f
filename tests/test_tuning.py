"""Tests for the iterative refits against in-memory reference computations on the full dataset."""

import math
import statistics

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, run_duckdb_query, make_stays
from wardlight.operators import tuning
from wardlight.plans import evaluation
from wardlight.plans.shared_sql import APPROVED_DEPARTMENTS, CLEAN, IS_RISKY_DISPOSITION

SCORE_TERM_CASES = [
    {},
    *[
        {name: 80}
        for name in ("age", "length_of_stay", "prev_admissions_12m", "num_medications")
    ],
    {"discharge_disposition": "AMA"},
    *[
        {"department": name}
        for name in ("Oncology", "Orthopedics", "Neurology", "General Medicine")
    ],
]


def compute_sigma_clipped_bounds(bills: list[float]) -> tuple:
    log_bills, iterations = [math.log(bill) for bill in bills], 0
    while True:
        mean, stddev = statistics.mean(log_bills), statistics.pstdev(log_bills)
        inliers = [value for value in log_bills if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(log_bills):
            return (
                len(bills),
                len(inliers),
                iterations,
                math.exp(mean - 3 * stddev),
                math.exp(mean + 3 * stddev),
            )
        log_bills, iterations = inliers, iterations + 1


def assert_bounds_match(spark, data_dir):
    bills_by_department = run_duckdb_query(
        """SELECT department, list(total_bill_usd) FROM discharges
        WHERE department IS NOT NULL AND isfinite(total_bill_usd) AND total_bill_usd > 0 GROUP BY 1""",
        data_dir,
    ).fetchall()
    expected = [
        (department, *compute_sigma_clipped_bounds(bills))
        for department, bills in bills_by_department
    ]
    assert_same_rows(evaluation.bill_bounds_refit(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "empty_dir"])
def test_bill_bounds(spark, request, tables):
    assert_bounds_match(spark, request.getfixturevalue(tables))


def test_bill_bounds_with_edge_cases_and_skew(spark, awkward_dir, as_if_large):
    assert_bounds_match(spark, awkward_dir)


def test_sigma_clipping_removes_outliers_iteratively(spark):
    bills = [10_000.00, 10_000.01] * 20 + [2e4, 1e7, 1e30]
    df = create_df(spark, make_stays(*[{"total_bill_usd": bill} for bill in bills]))
    assert compute_sigma_clipped_bounds(bills)[:3] == (43, 40, 3)
    assert_same_rows(
        tuning.refit_bill_bounds(df).collect(),
        [("Cardiology", *compute_sigma_clipped_bounds(bills))],
    )


def test_bill_at_exactly_three_sigma_is_not_clipped(spark):
    df = create_df(
        spark,
        make_stays(*[{"total_bill_usd": 777.0}] * 9, {"total_bill_usd": 31_000.0}),
    )
    assert tuning.refit_bill_bounds(df).select("kept", "rounds").collect() == [(10, 0)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_refitted_weights_converge_to_zero_gradient(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = run_duckdb_query(
        f"""WITH {CLEAN} SELECT true AS intercept, age >= 75 AS age, length_of_stay >= 14 AS length_of_stay,
            prev_admissions_12m >= 3 AS prev_admissions_12m, num_medications >= 12 AS num_medications,
            {IS_RISKY_DISPOSITION} AS discharge_disposition, department = 'Oncology' AS "Oncology",
            department = 'Orthopedics' AS "Orthopedics", department = 'Neurology' AS "Neurology",
            department = 'General Medicine' AS "General Medicine", readmission_30d
        FROM clean WHERE readmission_30d IN (0, 1) AND department IN {APPROVED_DEPARTMENTS}""",
        data_dir,
    ).df()
    labels = df.pop("readmission_30d").to_numpy(float)
    design_matrix = df.astype(float).fillna(0).to_numpy()

    fitted = (
        evaluation.rule_weights_refit(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[df.columns]
    )
    predicted = 1 / (1 + np.exp(-design_matrix @ np.log(fitted.odds_ratio.to_numpy())))
    assert fitted.records.tolist() == design_matrix.sum(axis=0).tolist()
    assert np.abs(design_matrix.T @ (labels - predicted)).max() < 1e-7


@pytest.mark.parametrize(
    "changes",
    [
        [],
        [{}, {"readmission_30d": 1}],
        [
            term | {"readmission_30d": label}
            for term in SCORE_TERM_CASES
            for label in (0, 1)
        ][:-1],
    ],
    ids=["no records", "terms that never occur", "a term with one outcome only"],
)
def test_weights_without_a_finite_optimum_are_null(spark, changes):
    fitted = tuning.refit_weights(create_df(spark, make_stays(*changes))).collect()
    assert len(fitted) == 10 and fitted[0][:2] == ("intercept", len(changes))
    assert all(row.odds_ratio is None for row in fitted)
