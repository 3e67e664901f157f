"""Compare every job that has an exact result against its reference SQL query."""

import pytest

from tests.support import assert_matches_sql, append_to_tables, make_stays
from wardlight.plans import (
    alert_jobs,
    alert_jobs_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    feeds,
    feeds_sql,
    modelling,
    modelling_sql,
    outcomes,
    outcomes_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

EXPECTED = {
    alert_jobs.regenerate_alerts_job_rules: alert_jobs_sql.DEFAULT_RULE_ALERTS,
    alert_jobs.build_alerts_job_rules: alert_jobs_sql.FIRST_BUILD_RULE_ALERTS,
    alert_jobs.followup_schedule_job: alert_jobs_sql.FOLLOWUP_SCHEDULE,
    quality.data_audit_job: quality_sql.AUDIT_SUMMARY,
    quality.quality_checkpoint_job: quality_sql.RULE_REPORT,
    quality.rule_pass_totals: quality_sql.RULE_PASS_TOTALS,
    quality.quarantine_rows: quality_sql.QUARANTINED_ROWS,
    quality.configured_expectations: quality_sql.CONFIGURED_RULE_RESULTS,
    quality.quality_by_delivery: quality_sql.QUALITY_BY_DELIVERY,
    quality.stay_date_check: quality_sql.STAY_DATE_PROBLEMS,
    quality.patient_id_repair: quality_sql.PATIENT_ID_REPAIRS,
    quality.clean_discharges: quality_sql.CLEAN_DISCHARGES,
    quality.clean_preview: quality_sql.CLEAN_PREVIEW,
    quality.cleaning_loss: quality_sql.CLEANING_LOSS,
    profiles.profile_column_counts: profiles_sql.COLUMN_COUNTS,
    profiles.profile_numeric_stats: profiles_sql.NUMERIC_STATS,
    profiles.profile_quantiles: profiles_sql.QUANTILES,
    profiles.profile_histograms: profiles_sql.HISTOGRAMS,
    profiles.profile_top_values: profiles_sql.TOP_VALUES,
    profiles.profile_text_columns: profiles_sql.TEXT_STATS,
    profiles.profile_correlations: profiles_sql.CORRELATIONS,
    profiles.profile_category_association: profiles_sql.CATEGORY_ASSOCIATIONS,
    profiles.profile_interactions: profiles_sql.INTERACTIONS,
    profiles.profile_duplicate_rows: profiles_sql.DUPLICATE_ROWS,
    profiles.profile_missing_patterns: profiles_sql.MISSING_PATTERNS,
    scores.risk_scores: scores_sql.RISK_SCORES,
    scores.build_risk_scores: scores_sql.FIRST_BUILD_SCORES,
    scores.facility_weighted_scores: scores_sql.FACILITY_WEIGHTED_SCORES,
    scores.unmapped_departments: scores_sql.UNMAPPED_DEPARTMENTS,
    scores.tier_interval_cut: scores_sql.TIERS_BY_BOTH_DEFINITIONS,
    scores.preset_tier_agreement: scores_sql.TIERS_BY_SCORE_CARD,
    scores.daily_tier_counts: scores_sql.DAILY_TIER_COUNTS,
    scores.intervention_notes: scores_sql.INTERVENTION_NOTES,
    scores.note_prompts: scores_sql.NOTE_PROMPTS,
    scores.batch_annotated_notes: scores_sql.ECHOED_FIELD_NOTES,
    scores.urgent_worklist: scores_sql.URGENT_WORKLISTS,
    outcomes.department_readmission_rates: outcomes_sql.DEPARTMENT_RATES,
    outcomes.top_department_by_facility: outcomes_sql.TOP_DEPARTMENTS,
    outcomes.monthly_readmission_trend: outcomes_sql.MONTHLY_TREND,
    outcomes.missing_outcome_recovery: outcomes_sql.RECOVERED_OUTCOMES,
    outcomes.prior_admissions_check: outcomes_sql.PRIOR_ADMISSIONS,
    outcomes.readmission_episodes: outcomes_sql.EPISODES,
    outcomes.risk_adjusted_readmissions: outcomes_sql.RISK_ADJUSTED_RATES,
    evaluation.rule_score_metrics: evaluation_sql.METRICS_AT_CUTOFFS,
    evaluation.threshold_sweep: evaluation_sql.CUTOFF_CURVES,
    evaluation.rule_score_auc_by_facility: evaluation_sql.AUC_BY_FACILITY,
    evaluation.recall_target_cutoffs: evaluation_sql.RECALL_TARGET_CUTOFFS,
    evaluation.facility_score_deciles: evaluation_sql.SCORE_DECILES,
    evaluation.feature_auc: evaluation_sql.AUC_BY_COLUMN,
    evaluation.score_monotone_calibration: evaluation_sql.CALIBRATED_SCORES,
    modelling.one_hot_vocabulary: modelling_sql.VOCABULARY,
    modelling.feature_vectors: modelling_sql.FEATURE_VECTORS,
    modelling.model_input_drift: modelling_sql.INPUT_DRIFT,
    feeds.daily_gate_job: feeds_sql.PATIENT_ALERTS,
    feeds.daily_digest_job: feeds_sql.DIGESTS,
    feeds.feed_text_parse: feeds_sql.PARSED_ROWS,
    feeds.feed_header_check: feeds_sql.HEADER_FINDINGS,
    feeds.feed_quality_gate: feeds_sql.GATE_REPORT,
    feeds.feed_outcome_summary: feeds_sql.OUTCOME_SUMMARIES,
    feeds.previous_day_scores: feeds_sql.PREVIOUS_DAY_SCORES,
    feeds.data_ops_messages: feeds_sql.REWORDED_NOTICES,
    feeds.feed_outages: feeds_sql.OUTAGES,
    feeds.digest_coverage: feeds_sql.DIGEST_COVERAGE,
    feeds.morning_rewrite_job: feeds_sql.MORNING_NOTICES,
    exports.csv_ingest_job: exports_sql.TYPED_LINES,
    exports.csv_reject_report: exports_sql.REJECTED_LINES,
    exports.csv_type_inference: exports_sql.INFERRED_TYPES,
    exports.csv_export_round_trip: exports_sql.RELOADED_DISCHARGES,
    updates.corrections_upsert: updates_sql.CORRECTED_RECORDS,
    updates.alert_changes_after_corrections: updates_sql.ALERT_CHANGES,
    updates.alerts_incremental_load: updates_sql.ALERT_HISTORY,
    streams.stream_daily_digest: streams_sql.SENT_DIGESTS,
    streams.stream_feed_intake: streams_sql.CARE_ROWS,
    streams.stream_alerts_once: streams_sql.DISTINCT_ALERTS,
    streams.stream_quality_monitor: streams_sql.DEFECT_WINDOWS,
    streams.stream_tier_counts: streams_sql.TIER_COUNTS,
    streams.stream_patient_latest_risk: streams_sql.PATIENT_REGISTRY,
    streams.stream_corrections_release: streams_sql.RELEASED_RECORDS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), EXPECTED[job], small_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_and_skewed_data(
    spark, awkward_dir, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_dir), EXPECTED[job], awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), EXPECTED[job], empty_dir)


@pytest.mark.parametrize(
    "job",
    [job for job in EXPECTED if job.__module__ == profiles.__name__],
    ids=lambda job: job.__name__,
)
def test_matches_sql_on_null_or_constant_columns(spark, tmp_path, job):
    overrides = dict.fromkeys(["department", "admit_date", "num_medications"]) | {
        "total_bill_usd": 0.1
    }
    data_dir = append_to_tables(
        tmp_path,
        discharges=make_stays(
            overrides,
            overrides | {"age": 60},
            overrides | {"age": 70, "length_of_stay": 9},
        ),
    )
    assert_matches_sql(job(spark, data_dir), EXPECTED[job], data_dir)
