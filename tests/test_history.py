"""Tests for patient histories at time window boundaries and under key skew (one ID on a third of the records)."""

import datetime

from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    append_to_tables,
    create_df,
    get_physical_plan,
    make_stays,
)
from wardlight.operators import history
from wardlight.plans import outcomes, outcomes_sql


def day(offset: int) -> datetime.date:
    return datetime.date(2023, 1, 1) + datetime.timedelta(offset)


def make_stay(
    patient_id: str, admit_day: int, discharge_day: int, label: int | None = 0
) -> dict:
    dates = {"admit_date": day(admit_day), "discharge_date": day(discharge_day)}
    return {"patient_id": patient_id, "readmission_30d": label, **dates}


def test_prior_admissions_counts_distinct_dates_in_preceding_365_days(spark):
    records_df = create_df(
        spark,
        make_stays(
            *[
                make_stay("A", admit_day, admit_day)
                for admit_day in (0, 1, 1, 365, 366, 366, 367)
            ]
        ),
    )
    results = sorted(history.check_prior_admissions(records_df).collect())
    assert [row.observed for row in results] == [0, 1, 1, 2, 2, 2, 2]


def test_outcome_inference_requires_30_day_observation_window(spark):
    records = make_stays(
        make_stay("back on day 30", 0, 5, None),
        make_stay("back on day 31", 0, 5, None),
        make_stay("moved the same day", 0, 5, None),
        make_stay("next stay is reversed", 0, 5, None),
        make_stay("left 30 days ago", 60, 70, None),
        make_stay("left 29 days ago", 60, 71, None),
        make_stay("back on day 30", 35, 40),
        make_stay("back on day 31", 36, 100),
        make_stay("moved the same day", 5, 9),
        make_stay("next stay is reversed", 20, 10),
    )
    inferred_outcomes = sorted(
        history.infer_missing_outcomes(create_df(spark, records)).collect()
    )
    assert [row[1:] for row in inferred_outcomes] == [
        (day(35), 1),
        (day(36), 0),
        (None, 0),
        (None, 0),
        (None, 0),
        (None, None),
    ]


def test_skewed_patient_id_is_split_into_buckets_without_changing_results(
    spark, tmp_path, as_if_large
):
    def make_skewed_stay(index: int) -> dict:
        admit_day = index * 7 % 4999
        return make_stay(
            f"P{index % 900 if index % 3 else 0}",
            admit_day,
            admit_day + 2,
            None if index % 11 == 0 else 0,
        )

    data_dir = append_to_tables(
        tmp_path, discharges=make_stays(*map(make_skewed_stay, range(6000)))
    )
    for job, expected_sql in {
        outcomes.prior_admissions_check: outcomes_sql.PRIOR_ADMISSIONS,
        outcomes.missing_outcome_recovery: outcomes_sql.RECOVERED_OUTCOMES,
    }.items():
        result_df = job(spark, data_dir)
        assert "explode(sequence(" in get_physical_plan(result_df)
        assert_matches_sql(result_df, expected_sql, data_dir)


def test_episode_partition_count_scales_with_record_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "RECORDS_PER_TASK", 100, raising=False)
    data_dir = append_to_tables(
        tmp_path,
        discharges=make_stays(*[make_stay(f"P{i}", 0, 1) for i in range(3000)]),
    )
    partition_sizes = dict(
        outcomes.readmission_episodes(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 3000 and max(partition_sizes.values()) < 200


def test_duplicate_stays_for_skewed_patient_id_are_pre_aggregated(
    spark, tmp_path, as_if_large
):
    def make_skewed_stay(index: int) -> dict:
        admit_day = index % 50 * 20 + index % 50 // 5 * 40
        overrides = {"facility_id": index % 7, "total_bill_usd": float(index)}
        return (
            make_stay(f"P{index % 900 if index % 3 else 0}", admit_day, admit_day + 2)
            | overrides
        )

    data_dir = append_to_tables(
        tmp_path, discharges=make_stays(*map(make_skewed_stay, range(6000)))
    )
    result_df = outcomes.readmission_episodes(spark, data_dir)
    assert "Union" in get_physical_plan(result_df)
    assert_matches_sql(result_df, outcomes_sql.EPISODES, data_dir)
