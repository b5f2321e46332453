"""Compare each job that can be expressed in SQL with its reference query on DuckDB."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from comeback.jobs import (
    activity,
    activity_sql,
    audit,
    audit_sql,
    balancing,
    balancing_sql,
    evaluation,
    evaluation_sql,
    feature_tables,
    feature_tables_sql,
    ingestion,
    ingestion_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.ingest_log_csv: ingestion_sql.INGESTED_LOG,
    ingestion.ingest_profile_csv: ingestion_sql.INGESTED_PROFILES,
    ingestion.ingest_pair_csv: ingestion_sql.INGESTED_PAIRS,
    ingestion.csv_delivery_report: ingestion_sql.DELIVERY_REPORT,
    ingestion.clean_log: ingestion_sql.CLEAN_LOG,
    ingestion.clean_profiles: ingestion_sql.CLEAN_PROFILES,
    ingestion.candidate_pairs: ingestion_sql.CANDIDATE_PAIRS,
    audit.duplicate_audit: audit_sql.DUPLICATE_AUDIT,
    audit.label_distribution: audit_sql.LABEL_DISTRIBUTION,
    audit.column_profile: audit_sql.COLUMN_PROFILE,
    audit.narrow_column_types: audit_sql.NARROW_COLUMN_TYPES,
    audit.csv_rows_per_file: audit_sql.CSV_ROWS_PER_FILE,
    activity.user_activity: activity_sql.USER_ACTIVITY,
    activity.user_action_mix: activity_sql.USER_ACTION_MIX,
    activity.user_category_entropy: activity_sql.USER_CATEGORY_ENTROPY,
    activity.user_buy_intervals: activity_sql.USER_BUY_INTERVALS,
    activity.user_event_gaps: activity_sql.USER_EVENT_GAPS,
    activity.user_recent_activity: activity_sql.USER_RECENT_ACTIVITY,
    activity.user_feature_store: activity_sql.USER_FEATURES,
    activity.recent_activity_backfill: activity_sql.MONTH_END_ACTIVITY,
    activity.pair_activity: activity_sql.PAIR_ACTIVITY,
    activity.pair_action_mix: activity_sql.PAIR_ACTION_MIX,
    activity.pair_event_gaps: activity_sql.PAIR_EVENT_GAPS,
    activity.pair_recent_activity: activity_sql.PAIR_RECENT_ACTIVITY,
    activity.merchant_features: activity_sql.MERCHANT_FEATURES,
    feature_tables.feature_table: feature_tables_sql.FEATURE_TABLE,
    feature_tables.lean_feature_table: feature_tables_sql.LEAN_FEATURE_TABLE,
    feature_tables.feature_fill_report: feature_tables_sql.FILL_REPORT,
    feature_tables.candidate_engagement: feature_tables_sql.CANDIDATE_ENGAGEMENT,
    feature_tables.gap_median_fill: feature_tables_sql.MEDIAN_FILLED_GAPS,
    feature_tables.short_observation_filter: feature_tables_sql.SHORT_OBSERVATION_FLAGS,
    balancing.class_weights: balancing_sql.CLASS_WEIGHTS,
    evaluation.run_report: evaluation_sql.RUN_REPORT,
    evaluation.roc_auc_by_run: evaluation_sql.RUN_AUC,
    evaluation.fold_auc_ranking: evaluation_sql.FOLD_AUC_RANKING,
    evaluation.merchant_auc: evaluation_sql.MERCHANT_AUC,
    evaluation.class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.top_features: evaluation_sql.TOP_FEATURES,
    evaluation.cumulative_importance_selection: evaluation_sql.IMPORTANCE_SELECTION,
    training.run_row_accounting: training_sql.ROW_ACCOUNT,
}


def _name(job) -> str:
    return job.__name__


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir) -> Iterator[dict]:
    """Yield a future for each selected job's result on the edge-case dataset.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    test_items = [
        item for item in request.session.items if item.function is test_on_odd_rows
    ]
    jobs = [item.callspec.params["job"] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, odd_dir).toArrow(), job)
            for job in jobs
        }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=_name)
def test_on_odd_rows(odd_results, odd_dir, job):
    expected = run_sql(SQL_BY_JOB[job], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[job].result(), expected)


def test_fill_report_lists_every_feature_without_pairs(spark, empty_dir):
    report = feature_tables.feature_fill_report(spark, empty_dir).collect()
    assert len(report) == 81
    stats = {
        (row.row_count, row.missing, row.fill_value, row.max_value) for row in report
    }
    assert stats == {(0, 0, 0, None)}
