"""Tests that samples and splits are correctly sized, unbiased and independent of partitioning and row order."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from tests.support import create_df, run_duckdb_query, make_stays
from wardlight.operators import sampling
from wardlight.operators.cleaning import clean
from wardlight.plans import samples
from wardlight.plans.shared_sql import CLEAN
from wardlight.sources.tables import read_discharges

LABEL_COUNTS = f"WITH {CLEAN} SELECT readmission_30d, count(*) FROM clean WHERE readmission_30d IN (0, 1) GROUP BY 1"


def test_stratified_split_holds_out_exactly_20_percent_per_class(spark, medium_dir):
    split = samples.stratified_split(spark, medium_dir).toPandas()
    for label, row_count in run_duckdb_query(LABEL_COUNTS, medium_dir).fetchall():
        test_size = round(row_count / 5)
        assert Counter(split[split.label == label].split) == {
            "test": test_size,
            "train": row_count - test_size,
        }
    assert abs(split.record_id.corr(split.split == "test")) < 0.03


@pytest.mark.parametrize(("bits", "last_pass"), [(12, 20_000), (3, 40), (5, 0)])
def test_cutoff_search_selects_lowest_random_values(
    spark, awkward_dir, monkeypatch, bits, last_pass
):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", bits)
    monkeypatch.setattr(sampling, "_DRAWS_IN_LAST_PASS", last_pass)
    label_window = Window.partitionBy("readmission_30d")
    is_test_row = row_number().over(
        label_window.orderBy(sampling.random_draw("split"))
    ) <= F.round(F.count("*").over(label_window) / 5)
    expected_col = when(
        col("readmission_30d").isin(0, 1), when(is_test_row, "test").otherwise("train")
    )
    split_df = sampling.with_stratified_split(read_discharges(spark, awkward_dir))
    assert all(
        actual == expected
        for actual, expected in split_df.select(
            "split", expected_col.otherwise("none")
        ).collect()
    )


def test_stratified_split_handles_small_classes(spark):
    df = create_df(spark, make_stays({}, {}, {}, {"readmission_30d": 1}))
    split = (
        sampling.with_stratified_split(df).select("readmission_30d", "split").collect()
    )
    assert Counter(map(tuple, split)) == {
        (0, "test"): 1,
        (0, "train"): 2,
        (1, "train"): 1,
    }


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.with_stratified_split(df, seed=seed).select(
            "record_id", "split"
        ),
        lambda df, seed: sampling.inject_defects(df, seed).select(
            "record_id", "defect"
        ),
        lambda df, seed: sampling.bernoulli_sample(df, 0.2, seed).select("record_id"),
        lambda df, seed: sampling.disjoint_samples(
            df["record_id", "age"], ["age"], seed=seed
        ),
    ],
    ids=["split", "defects", "bernoulli", "audit"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_dir, draw):
    df = read_discharges(spark, awkward_dir)
    sampled_rows = set(draw(df, 42).collect())
    assert sampled_rows == set(
        draw(df.repartition(5, "age").sortWithinPartitions("admit_date"), 42).collect()
    )
    assert sampled_rows != set(draw(df, 43).collect())


def test_approx_stratified_sample_keeps_about_20_percent_per_class(spark, medium_dir):
    sample_counts = Counter(
        row.label
        for row in samples.approx_stratified_sample(spark, medium_dir).collect()
    )
    assert set(sample_counts) == {0, 1}
    for label, row_count in run_duckdb_query(LABEL_COUNTS, medium_dir).fetchall():
        assert abs(sample_counts[label] - row_count / 5) <= 2 * math.sqrt(row_count) + 1


def test_audit_samples_are_disjoint_and_filled_in_order(spark, medium_dir):
    sampled_rows = samples.disjoint_audit_samples(spark, medium_dir).collect()
    sizes = Counter((row.facility_id, row.sample_no) for row in sampled_rows)
    assert len({row.record_id for row in sampled_rows}) == len(sampled_rows)
    for facility_id, row_count in run_duckdb_query(
        "SELECT facility_id, count(*) FROM discharges GROUP BY 1", medium_dir
    ).fetchall():
        expected = Counter(([1] * 25 + [2] * 30 + [3] * 15)[:row_count])
        assert [sizes[facility_id, i] for i in (1, 2, 3)] == [
            expected[i] for i in (1, 2, 3)
        ]


def test_cleaning_removes_exactly_the_injected_defects(spark, small_dir):
    injected_df = samples.defect_injection_drill(spark, small_dir)
    rows = injected_df.collect()
    originals = {
        row.record_id: row for row in clean(read_discharges(spark, small_dir)).collect()
    }
    count = len(originals)
    sizes = {
        "missing_id": 25 * count // 300,
        "missing_label": 30 * count // 300,
        "sentinel_bill": 15 * count // 300,
    }
    assert Counter(row.defect for row in rows) == sizes | {
        "none": count - sum(sizes.values())
    }
    assert set(clean(injected_df).collect()) == {
        row for row in rows if row.defect == "none"
    }

    expected_changes = {
        "missing_id": {"patient_id": None},
        "missing_label": {"readmission_30d": None},
        "sentinel_bill": {"total_bill_usd": -9999},
    }
    for row in rows:
        changes = {
            name: row[name]
            for name in injected_df.columns[2:]
            if row[name] != originals[row.record_id][name]
        }
        assert changes == expected_changes.get(row.defect, {})


@pytest.mark.parametrize(
    "job",
    [
        samples.stratified_split,
        samples.approx_stratified_sample,
        samples.disjoint_audit_samples,
        samples.defect_injection_drill,
    ],
)
def test_sampling_empty_table_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
