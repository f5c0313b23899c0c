"""Every query with reference SQL returns exactly the rows its SQL states.

The SQL restates each definition in DuckDB over the same Parquet tables,
set by set, independently of the Spark plans. Runs on the smallest scale
and on the folder of odd rows (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from sqlcheck import compare, duck
from tapewise.plans import access_jobs, catalog_jobs, classifier_jobs, disk_jobs, lag_jobs, retention_jobs, retry_jobs, stream_jobs

CASES = [
    ("late_job_reports", access_jobs.late_job_reports, access_jobs.LATE_JOB_REPORTS_SQL),
    ("duplicate_job_reports", access_jobs.duplicate_job_reports, access_jobs.DUPLICATE_JOB_REPORTS_SQL),
    ("weekly_access_sets", access_jobs.weekly_access_sets, access_jobs.WEEKLY_ACCESS_SETS_SQL),
    ("weekly_creations", catalog_jobs.weekly_creations, catalog_jobs.WEEKLY_CREATIONS_SQL),
    ("analysis_frame", access_jobs.analysis_frame, access_jobs.ANALYSIS_FRAME_SQL),
    ("dense_week_calendar", access_jobs.dense_week_calendar, access_jobs.DENSE_WEEK_CALENDAR_SQL),
    ("weekly_access_bytes", access_jobs.weekly_access_bytes, access_jobs.WEEKLY_ACCESS_BYTES_SQL),
    ("dataset_popularity", access_jobs.dataset_popularity, access_jobs.DATASET_POPULARITY_SQL),
    ("top_read_datasets", access_jobs.top_read_datasets, access_jobs.TOP_READ_DATASETS_SQL),
    ("check_days_in_weeks", catalog_jobs.check_days_in_weeks, catalog_jobs.CHECK_DAYS_IN_WEEKS_SQL),
    ("check_tier_totals", catalog_jobs.check_tier_totals, catalog_jobs.CHECK_TIER_TOTALS_SQL),
    ("check_week_coverage", catalog_jobs.check_week_coverage, catalog_jobs.CHECK_WEEK_COVERAGE_SQL),
    ("diff_size_snapshots", catalog_jobs.diff_size_snapshots, catalog_jobs.DIFF_SIZE_SNAPSHOTS_SQL),
    ("size_snapshot_sample", catalog_jobs.size_snapshot_sample, catalog_jobs.SIZE_SNAPSHOT_SAMPLE_SQL),
    ("size_drift_explained", catalog_jobs.size_drift_explained, catalog_jobs.SIZE_DRIFT_EXPLAINED_SQL),
    ("orphan_blocks", catalog_jobs.orphan_blocks, catalog_jobs.ORPHAN_BLOCKS_SQL),
    ("datasets_without_size", catalog_jobs.datasets_without_size, catalog_jobs.DATASETS_WITHOUT_SIZE_SQL),
    ("catalog_quality_audit", catalog_jobs.catalog_quality_audit, catalog_jobs.CATALOG_QUALITY_AUDIT_SQL),
    ("daily_access_extract", access_jobs.daily_access_extract, access_jobs.DAILY_ACCESS_SETS_SQL),
    ("monthly_access_backfill", access_jobs.monthly_access_backfill, access_jobs.MONTHLY_ACCESS_SETS_SQL),
    ("merged_daily_access", access_jobs.merged_daily_access, access_jobs.DAILY_ACCESS_SETS_SQL),
    ("dataset_sizes_extract", catalog_jobs.dataset_sizes_extract, catalog_jobs.DATASET_SIZES_SQL),
    ("dataset_dates_extract", catalog_jobs.dataset_dates_extract, catalog_jobs.DATASET_DATES_SQL),
    ("access_by_tier_split", access_jobs.access_by_tier_split, access_jobs.ACCESS_BY_TIER_SQL),
    ("dates_by_tier_split", access_jobs.dates_by_tier_split, access_jobs.DATES_BY_TIER_SQL),
    ("access_extract_funnel", access_jobs.access_extract_funnel, access_jobs.ACCESS_EXTRACT_FUNNEL_SQL),
    ("unmatched_dataset_names", access_jobs.unmatched_dataset_names, access_jobs.UNMATCHED_DATASET_NAMES_SQL),
    ("malformed_job_reports", access_jobs.malformed_job_reports, access_jobs.MALFORMED_JOB_REPORTS_SQL),
    ("search_hits_flatten", retry_jobs.search_hits_flatten, retry_jobs.SEARCH_HITS_FLATTEN_SQL),
    ("count_empty_hits", retry_jobs.count_empty_hits, retry_jobs.COUNT_EMPTY_HITS_SQL),
    ("job_retry_stats", retry_jobs.job_retry_stats, retry_jobs.JOB_RETRY_STATS_SQL),
    ("repeated_success_count", retry_jobs.repeated_success_count, retry_jobs.REPEATED_SUCCESS_COUNT_SQL),
    ("archive_retry_stats", retry_jobs.archive_retry_stats, retry_jobs.ARCHIVE_RETRY_STATS_SQL),
    ("workflow_retry_summary", retry_jobs.workflow_retry_summary, retry_jobs.WORKFLOW_RETRY_SUMMARY_SQL),
    ("retry_attempt_lookup", retry_jobs.retry_attempt_lookup, retry_jobs.RETRY_ATTEMPT_LOOKUP_SQL),
    ("attempts_json_export", retry_jobs.attempts_json_export, retry_jobs.SEARCH_HITS_FLATTEN_SQL),
    ("first_access_lags", lag_jobs.first_access_lags, lag_jobs.FIRST_ACCESS_LAGS_SQL),
    ("lag_histogram", lag_jobs.lag_histogram, lag_jobs.LAG_HISTOGRAM_SQL),
    ("daily_lag_histogram", lag_jobs.daily_lag_histogram, lag_jobs.DAILY_LAG_HISTOGRAM_SQL),
    ("early_access_datasets", lag_jobs.early_access_datasets, lag_jobs.EARLY_ACCESS_DATASETS_SQL),
    ("same_day_first_access_count", lag_jobs.same_day_first_access_count, lag_jobs.SAME_DAY_FIRST_ACCESS_SQL),
    ("typical_first_access_lag", lag_jobs.typical_first_access_lag, lag_jobs.TYPICAL_FIRST_ACCESS_LAG_SQL),
    ("accessed_without_dates", lag_jobs.accessed_without_dates, lag_jobs.ACCESSED_WITHOUT_DATES_SQL),
    ("null_audit", lag_jobs.null_audit, lag_jobs.NULL_AUDIT_SQL),
    ("policy_report", retention_jobs.policy_report, retention_jobs.POLICY_REPORT_SQL),
    ("policy_summary", retention_jobs.policy_summary, retention_jobs.POLICY_SUMMARY_SQL),
    ("retention_study_run", retention_jobs.retention_study_run, retention_jobs.POLICY_SUMMARY_SQL),
    ("metric_by_policy", retention_jobs.metric_by_policy, retention_jobs.METRIC_BY_POLICY_SQL),
    ("recall_quantiles", retention_jobs.recall_quantiles, retention_jobs.RECALL_QUANTILES_SQL),
    ("policy_choice_curve", retention_jobs.policy_choice_curve, retention_jobs.POLICY_CHOICE_CURVE_SQL),
    ("policy_budget_search", retention_jobs.policy_budget_search, retention_jobs.POLICY_BUDGET_SEARCH_SQL),
    ("reaccess_gap_histogram", retention_jobs.reaccess_gap_histogram, retention_jobs.REACCESS_GAP_HISTOGRAM_SQL),
    ("retention_policy_sweep", retention_jobs.retention_policy_sweep, retention_jobs.RETENTION_POLICY_SWEEP_SQL),
    ("policy_timeline_v1", retention_jobs.policy_timeline_v1, retention_jobs.POLICY_TIMELINE_V1_SQL),
    ("recall_events", retention_jobs.recall_events, retention_jobs.RECALL_EVENTS_SQL),
    ("free_events", retention_jobs.free_events, retention_jobs.FREE_EVENTS_SQL),
    ("daily_recalled_bytes", retention_jobs.daily_recalled_bytes, retention_jobs.DAILY_RECALLED_BYTES_SQL),
    ("peak_recall_day", retention_jobs.peak_recall_day, retention_jobs.PEAK_RECALL_DAY_SQL),
    ("total_disk_peak", retention_jobs.total_disk_peak, retention_jobs.TOTAL_DISK_PEAK_SQL),
    ("grace_variant_sweep", retention_jobs.grace_variant_sweep, retention_jobs.GRACE_VARIANT_SWEEP_SQL),
    ("new_vs_recalled", retention_jobs.new_vs_recalled, retention_jobs.NEW_VS_RECALLED_SQL),
    ("never_read_datasets", retention_jobs.never_read_datasets, retention_jobs.NEVER_READ_DATASETS_SQL),
    ("policy_summary_v1", retention_jobs.policy_summary_v1, retention_jobs.POLICY_SUMMARY_V1_SQL),
    ("frequent_datasets_approx", access_jobs.frequent_datasets_approx, access_jobs.FREQUENT_DATASETS_SQL),
    ("lag_informed_sweep", retention_jobs.lag_informed_sweep, retention_jobs.LAG_INFORMED_SWEEP_SQL),
    ("latest_dataset_sizes", catalog_jobs.latest_dataset_sizes, catalog_jobs.LATEST_DATASET_SIZES_SQL),
    ("weekly_site_reads", access_jobs.weekly_site_reads, access_jobs.WEEKLY_SITE_READS_SQL),
    ("recall_by_site", retention_jobs.recall_by_site, retention_jobs.RECALL_BY_SITE_SQL),
    ("modification_lag_histogram", lag_jobs.modification_lag_histogram, lag_jobs.MODIFICATION_LAG_HISTOGRAM_SQL),
    ("short_lag_histogram", lag_jobs.short_lag_histogram, lag_jobs.SHORT_LAG_HISTOGRAM_SQL),
    ("finite_disk_sweep", disk_jobs.finite_disk_sweep, disk_jobs.FINITE_DISK_SWEEP_SQL),
    ("reread_survival", disk_jobs.reread_survival, disk_jobs.REREAD_SURVIVAL_SQL),
    ("sizes_when_read", disk_jobs.sizes_when_read, disk_jobs.SIZES_WHEN_READ_SQL),
    ("read_campaigns", disk_jobs.read_campaigns, disk_jobs.READ_CAMPAIGNS_SQL),
    ("clean_report_archive", access_jobs.clean_report_archive, access_jobs.CLEAN_REPORT_ARCHIVE_SQL),
    ("site_copy_plan", classifier_jobs.site_copy_plan, classifier_jobs.SITE_COPY_PLAN_SQL),
    ("job_remote_reads", classifier_jobs.job_remote_reads, classifier_jobs.JOB_REMOTE_READS_SQL),
]

# Each stream is checked against the batch definition it maintains.
CASES += [
    ("daily_access_stream", stream_jobs.daily_access_stream, access_jobs.DAILY_ACCESS_SETS_SQL),
    ("idle_expiry_stream", stream_jobs.idle_expiry_stream, stream_jobs.IDLE_EXPIRY_SQL),
    ("retry_stats_stream", stream_jobs.retry_stats_stream, retry_jobs.ARCHIVE_RETRY_STATS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, con, name, query, sql):
    compare(query(spark, str(folder)), con, sql)
