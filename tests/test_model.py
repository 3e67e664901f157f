"""Tests for the readmission model and the jobs that use it, evaluated on holdout data."""

import datetime
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    HIGH_RISK,
    assert_same_rows,
    append_to_tables,
    create_df,
    run_duckdb_query,
    read_csv_folder,
    make_stays,
)
from wardlight.model import explanation, training
from wardlight.model.encoding import CODES_PER_INPUT, Encoding
from wardlight.model.features import INPUTS
from wardlight.operators.cleaning import clean
from wardlight.plans import (
    alert_jobs,
    alert_jobs_sql,
    exports_sql,
    modelling,
    streams,
    streams_sql,
)
from wardlight.plans.shared_sql import ALL_SCORED, CLEAN
from wardlight.sources.tables import read_discharges

FAST_BOOSTING = training.Boosting(trees=3)


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return training.fit_with_holdout(clean(read_discharges(spark, medium_dir)))


@pytest.fixture
def fitted_once(fitted, monkeypatch):
    """Reuse one full-size fitted model across jobs, since each would train the same model on the same data."""
    for module in (training, modelling, alert_jobs):
        monkeypatch.setattr(module, "fit_with_holdout", lambda *_: fitted)


@pytest.fixture(scope="module")
def unrounded(fitted) -> pd.DataFrame:
    model, split_df = fitted
    return model.score(split_df, decimals=None).toPandas().set_index("record_id")


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_holdout_scores_meet_auc_and_calibration_thresholds(
    spark, medium_dir, fitted_once, unrounded
):
    scored = (
        modelling.model_train_and_score(spark, medium_dir)
        .toPandas()
        .set_index("record_id")
    )
    holdout = scored[scored.split == "test"]
    assert len(scored) == len(run_duckdb_query(f"WITH {CLEAN} FROM clean", medium_dir))
    assert compute_auc(holdout.label, holdout.readmission_probability) >= 0.74
    assert abs(holdout.readmission_probability.mean() - holdout.label.mean()) < 0.04
    assert ((scored.split == "none") == ~scored.label.isin([0, 1])).all()
    assert (scored.predicted == (scored.readmission_probability > 0.5)).all()
    assert scored.readmission_probability.equals(
        unrounded.readmission_probability.round(4)[scored.index]
    )
    assert (
        unrounded.groupby(list(INPUTS), dropna=False)
        .readmission_probability.nunique()
        .max()
        == 1
    )


def test_holdout_metrics_match_pandas_reference(
    spark, medium_dir, fitted_once, unrounded
):
    holdout = unrounded[unrounded.split == "test"]
    actual = holdout.readmission_30d == 1
    predicted = holdout.readmission_probability > 0.5
    tp, fp, fn, tn = (
        int((pred & label).sum())
        for pred in (predicted, ~predicted)
        for label in (actual, ~actual)
    )
    metrics = [
        (tp + tn) / len(holdout),
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    ]
    auc = float(compute_auc(holdout.readmission_30d, holdout.readmission_probability))
    expected = (int((unrounded.split != "none").sum()), tp, fp, fn, tn, *metrics, auc)
    assert_same_rows(
        modelling.model_holdout_metrics(spark, medium_dir).collect(), [expected]
    )


def test_reloaded_model_scores_unlabelled_records(
    spark, medium_dir, fitted, fitted_once, tmp_path
):
    scored = (
        modelling.model_score_unlabelled(spark, medium_dir, tmp_path)
        .toPandas()
        .set_index("record_id")
    )
    unlabelled = (
        run_duckdb_query(
            f"WITH {ALL_SCORED} FROM all_scored WHERE patient_id IS NOT NULL AND readmission_30d IS NULL",
            medium_dir,
        )
        .df()
        .set_index("record_id")
    )
    original_scores = (
        fitted[0]
        .score(read_discharges(spark, medium_dir))
        .toPandas()
        .set_index("record_id")
    )
    assert sorted(scored.index) == sorted(unlabelled.index)
    assert scored.readmission_probability.equals(
        original_scores.readmission_probability[scored.index]
    )
    assert (
        scored.readmission_probability.corr(unlabelled.readmission_probability) >= 0.7
    )


def test_scores_missing_values_and_unseen_categories(spark, fitted):
    edge_case_df = create_df(
        spark,
        make_stays(
            dict.fromkeys(INPUTS), {"department": "Dermatology", "age": -(2**31)}
        ),
    )
    assert all(
        0 < row.readmission_probability < 1
        for row in fitted[0].score(edge_case_df).collect()
    )


def test_permutation_importance_matches_in_memory_reference(
    spark, medium_dir, fitted, fitted_once, unrounded
):
    ranking = (
        modelling.model_feature_importance(spark, medium_dir)
        .toPandas()
        .sort_values("place")
    )
    importance = ranking.set_index("feature_name").importance
    assert (
        ranking.place.tolist() == list(range(1, 8))
        and importance.is_monotonic_decreasing
    )
    assert min(importance["age"], importance["prev_admissions_12m"]) > max(
        0.01, importance["insurance_type"]
    )

    model, split_df = fitted
    holdout = (
        split_df.where("split = 'test'")
        .orderBy("record_id")
        .select(*INPUTS, "readmission_30d")
        .toArrow()
    )
    scores = unrounded[unrounded.split == "test"]
    baseline_auc = compute_auc(scores.readmission_30d, scores.readmission_probability)
    permutation = np.random.default_rng(0).permutation(len(holdout))
    for index, feature in enumerate(INPUTS):
        permuted = holdout.set_column(
            index, feature, holdout[feature].take(permutation)
        )
        scores = model.score(spark.createDataFrame(permuted), decimals=None).toPandas()
        auc_drop = baseline_auc - compute_auc(
            scores.readmission_30d, scores.readmission_probability
        )
        # With only a few thousand records, the AUC drop varies somewhat between random permutations.
        assert importance[feature] == pytest.approx(auc_drop, rel=0.2, abs=0.007)


def test_top_factors_have_largest_risk_drop_when_set_to_typical_value(
    spark, medium_dir, fitted, fitted_once
):
    model, split_df = fitted
    factors = (
        modelling.model_patient_factors(spark, medium_dir)
        .toPandas()
        .set_index("record_id")
    )

    def predict_probabilities(df) -> pd.Series:
        return pd.Series(
            dict(
                model.score(df).select("record_id", "readmission_probability").collect()
            )
        )

    baseline = predict_probabilities(split_df)
    variants = {
        name: split_df.withColumn(name, lit(value))
        for name, value in model.typical_inputs().items()
    }
    risk_drops = pd.DataFrame(
        {
            name: baseline - predict_probabilities(variant)
            for name, variant in variants.items()
        }
    )
    assert sorted(factors.index) == sorted(baseline.index[baseline >= 0.65])
    for row in factors.itertuples():
        row_drops = risk_drops.loc[row.Index]
        assert row.factor_1 != row.factor_2
        assert [row_drops[row.factor_1], row_drops[row.factor_2]] == row_drops.nlargest(
            2
        ).tolist()
        assert [row.contribution_1, row.contribution_2] == pytest.approx(
            row_drops.nlargest(2).tolist()
        )


def test_backtest_model_generalises_to_later_months(spark, medium_dir):
    months = modelling.model_time_backtest(spark, medium_dir).collect()
    expected = run_duckdb_query(
        f"""WITH {CLEAN} SELECT date_trunc('month', discharge_date)::DATE, count(*), sum(readmission_30d)
        FROM clean WHERE readmission_30d IN (0, 1) AND discharge_date >= '2024-10-01' GROUP BY 1""",
        medium_dir,
    )
    assert_same_rows([row[:3] for row in months], expected.fetchall())
    for month in months:
        assert month.roc_auc >= 0.72 and 0 < month.high_count < month.readmitted
        assert abs(month.mean_probability - month.readmitted / month.records) < 0.05


@pytest.mark.parametrize(
    ("job", "wording"),
    [
        (
            alert_jobs.regenerate_alerts_job,
            "is in the High risk tier, driven mainly by",
        ),
        (
            alert_jobs.build_alerts_job,
            "is in the High readmission risk tier. The top contributing factors are",
        ),
        (
            alert_jobs.notebook_alerts_job,
            "is High risk for 30-day readmission, driven primarily by",
        ),
        (alert_jobs.language_model_alerts_job, "is at High risk of readmission"),
    ],
)
def test_alerts_meet_precision_and_recall_thresholds(
    spark, medium_dir, fitted_once, unrounded, tmp_path, job, wording
):
    alerts = job(spark, medium_dir, tmp_path).toPandas().set_index("record_id")
    alerted = unrounded.loc[alerts.index]
    true_positives = (alerted.readmission_30d == 1).sum()
    assert (
        true_positives / len(alerts) >= 0.70
        and true_positives / (unrounded.readmission_30d == 1).sum() >= 0.15
    )
    assert (alerts.risk_tier == "High").all() and (
        alerts.readmission_probability >= 0.65
    ).all()
    assert (
        (alerts.alert_priority == "URGENT") == (alerted.prev_admissions_12m >= 2)
    ).all()
    assert alerts.intervention_note.str.contains(wording, regex=False).all()
    is_rounded = alerts.readmission_probability.equals(
        alerts.readmission_probability.round(4)
    )
    assert is_rounded == (job is not alert_jobs.notebook_alerts_job)
    assert len(read_csv_folder(tmp_path / "alerts_csv")) == len(alerts)
    assert read_csv_folder(tmp_path / "run_summary")[0]["scored_by"] == "model"
    if job is not alert_jobs.regenerate_alerts_job:
        assert float(read_csv_folder(tmp_path / "model_metrics")[0]["roc_auc"]) >= 0.74


def test_stream_scoring_meets_auc_threshold(spark, medium_dir, fitted_once):
    scored = streams.stream_model_scoring(spark, medium_dir).toPandas()
    accepted = run_duckdb_query(streams_sql.CARE_ROWS, medium_dir).df()
    joined = accepted.merge(
        scored, on=["file_id", "line_no", "patient_id"], how="outer"
    )
    assert (
        len(joined) == len(scored)
        and joined.readmission_probability.between(0, 1).all()
    )
    assert (
        compute_auc(
            joined.readmission_30d.map({"0": 0, "1": 1}), joined.readmission_probability
        )
        >= 0.72
    )


def test_fit_is_independent_of_partitioning(spark, awkward_dir):
    clean_df = clean(read_discharges(spark, awkward_dir))
    model_a, model_b = (
        training.fit(df, FAST_BOOSTING)
        for df in (clean_df, clean_df.repartition(7, "admit_date"))
    )
    assert_same_rows(
        model_a.score(clean_df).collect(), model_b.score(clean_df).collect()
    )


def make_rows_with_positive_rate(
    positives_per_ten: int, num_rows: int, **features
) -> list[dict]:
    return [
        features | {"readmission_30d": int(i % 10 < positives_per_ten)}
        for i in range(num_rows)
    ]


def test_permutation_importance_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(explanation, "_RECORDS_PER_CIRCLE", 5)
    partition_counts = []

    def fake_score(variants, decimals):
        partition_counts.append(variants.rdd.getNumPartitions())
        return variants.withColumn("readmission_probability", col("age") / 100)

    df = create_df(
        spark,
        make_stays(
            *make_rows_with_positive_rate(1, 1500, age=40),
            *make_rows_with_positive_rate(9, 1500, age=80),
        ),
    )
    ranking = explanation.permutation_importance(SimpleNamespace(score=fake_score), df)
    assert partition_counts == [30] and [
        row.feature_name for row in ranking.collect() if row.importance
    ] == ["age"]


def test_high_cardinality_departments_score_near_their_positive_rates(spark):
    rare_rows = [
        row
        for i in range(99)
        for row in make_rows_with_positive_rate(
            9, 10 + i // 10 * 10, department=f"ward {i}"
        )
    ]
    df = create_df(
        spark, make_stays(*make_rows_with_positive_rate(1, 2000), *rare_rows)
    )
    scored_df = training.fit(df, training.Boosting(trees=10)).score(df)
    for department, probability in (
        scored_df.select("department", "readmission_probability").distinct().collect()
    ):
        assert probability == pytest.approx(
            0.1 if department == "Cardiology" else 0.9, abs=0.05
        )


def test_binning_uses_all_values_and_keeps_tail_separate_below_bin_limit(
    spark, as_if_large
):
    ages = [{"age": age} for age in [*range(1000), *range(3000)]]
    df = create_df(
        spark,
        make_stays(
            *ages, *[{"age": None, "prev_admissions_12m": count} for count in range(19)]
        ),
    )
    encoding = Encoding.learn(df)
    encoded = encoding.with_codes(df).toPandas()
    assert (
        encoding.typical["age"] == 999
        and encoding.typical["department"] == "Cardiology"
    )
    assert (
        encoded["_age_code"].nunique() == CODES_PER_INPUT
        and encoded["_age_code"].value_counts().max() < 250
    )
    assert encoded["_prev_admissions_12m_code"].nunique() == 19


def test_single_class_yields_constant_model_that_is_saved_and_reused(spark, tmp_path):
    unlabelled = {"readmission_30d": None, "department": "Dermatology"}
    data_dir = append_to_tables(
        tmp_path / "data", discharges=make_stays({}, HIGH_RISK, unlabelled)
    )
    first_run = modelling.model_score_unlabelled(spark, data_dir, tmp_path).collect()
    append_to_tables(
        tmp_path / "data", discharges=make_stays({"record_id": 9, "readmission_30d": 1})
    )
    assert [row.readmission_probability for row in first_run] == [0.25]
    assert (
        modelling.model_score_unlabelled(spark, data_dir, tmp_path).collect()
        == first_run
    )


def test_alerts_use_supplied_table_and_reports_use_raw_table(spark, tmp_path):
    supplied_df = create_df(
        spark, make_stays({}, HIGH_RISK | {"total_bill_usd": -9999.0})
    )
    supplied_df.withColumnRenamed("record_id", "line_id").write.parquet(
        f"{tmp_path}/own"
    )
    data_dir = append_to_tables(
        tmp_path / "data", discharges=make_stays(*[HIGH_RISK] * 5)
    )
    alerts = alert_jobs.supplied_clean_alerts_job(
        spark, data_dir, tmp_path, f"{tmp_path}/own"
    ).collect()
    assert [alert.line_id for alert in alerts] == [2]
    assert read_csv_folder(tmp_path / "audit_summary")[0]["total_rows"] == "5"
    assert read_csv_folder(tmp_path / "run_summary") == [
        {"scored_by": "rules", "alerts": "1"}
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (alert_jobs.regenerate_alerts_job, alert_jobs_sql.DEFAULT_RULE_ALERTS),
        (alert_jobs.build_alerts_job, alert_jobs_sql.FIRST_BUILD_RULE_ALERTS),
    ],
    ids=["main", "first build"],
)
def test_jobs_fall_back_to_rule_score_on_single_class_data(
    spark, tmp_path, job, expected
):
    data_dir = append_to_tables(
        tmp_path / "data",
        discharges=make_stays({}, HIGH_RISK, HIGH_RISK | {"readmission_30d": 9}),
    )
    assert_same_rows(
        job(spark, data_dir, tmp_path / "out").collect(),
        run_duckdb_query(expected, data_dir).fetchall(),
    )
    assert read_csv_folder(tmp_path / "out" / "run_summary")[0]["scored_by"] == "rules"


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (modelling.model_train_and_score, 0),
        (modelling.model_holdout_metrics, 1),
        (modelling.model_score_unlabelled, 0),
        (modelling.model_time_backtest, 0),
        (modelling.model_feature_importance, 7),
        (modelling.model_patient_factors, 0),
        (alert_jobs.notebook_alerts_job, 0),
        (alert_jobs.language_model_alerts_job, 0),
        (streams.stream_model_scoring, 0),
    ],
)
def test_model_jobs_run_on_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


def test_auc_is_null_for_single_class_month(spark, tmp_path):
    holdout_stay = {"discharge_date": datetime.date(2024, 10, 1)}
    records = make_stays(
        {}, HIGH_RISK | {"readmission_30d": 1}, holdout_stay, {"discharge_date": None}
    )
    data_dir = append_to_tables(tmp_path, discharges=records)
    (month,) = modelling.model_time_backtest(
        spark, data_dir, boosting=FAST_BOOSTING
    ).collect()
    assert (month.records, month.readmitted, month.roc_auc) == (1, 0, None)


def test_supplied_table_defaults_to_valid_export_lines(spark, small_dir):
    alerts = alert_jobs.supplied_clean_alerts_job(
        spark, small_dir, boosting=FAST_BOOSTING
    ).collect()
    valid_lines_sql = f"FROM ({exports_sql.TYPED_LINES}) WHERE patient_id IS NOT NULL AND readmission_30d IN (0, 1)"
    assert alerts and {row[:4] for row in alerts} <= {
        row[:4] for row in run_duckdb_query(valid_lines_sql, small_dir).fetchall()
    }
