"""Streaming jobs run over a data folder until every stored report is processed.

Each function starts its stream with an available-now trigger, waits for it
to finish and returns the current table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewise.plans.inputs import Inputs
from tapewise.plans.retention_jobs import POLICIES
from tapewise.plans.sql_common import with_reads
from tapewise.session import new_run_dir
from tapewise.streaming import jobs


def _folders(spark: SparkSession, name: str) -> jobs.StreamFolders:
    base = new_run_dir(spark, name)
    return jobs.StreamFolders(checkpoint=f"{base}/checkpoint", updates=f"{base}/updates")


def daily_access_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily access sets maintained continuously as job reports arrive."""
    t = Inputs(spark, root)
    folders = _folders(spark, "daily_access_stream")
    stream = jobs.report_stream(spark, root, ["job_reports.parquet"])
    jobs.start_daily_access_stream(stream, folders, t.datasets, t.tiers).awaitTermination()
    return jobs.current_daily_access(spark, folders)


def retry_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive retry statistics maintained continuously as job reports arrive."""
    folders = _folders(spark, "retry_stats_stream")
    stream = jobs.report_stream(spark, root, ["job_reports.parquet"], jobs.FULL_REPORT_DDL)
    jobs.start_retry_stats_stream(stream, folders).awaitTermination()
    return jobs.current_retry_stats(spark, folders)


def idle_expiry_stream(spark: SparkSession, root: str) -> DataFrame:
    """Datasets idle for 1, 3, 6 or 12 weeks and when they were needed again, followed as job reports arrive."""
    t = Inputs(spark, root)
    folders = _folders(spark, "idle_expiry_stream")
    stream = jobs.report_stream(spark, root, ["job_reports.parquet"])
    jobs.start_idle_stream(stream, folders).awaitTermination()
    return jobs.current_idle_expiries(spark, folders, t.datasets, t.tiers, POLICIES)


IDLE_EXPIRY_SQL = with_reads("""
A AS (SELECT DISTINCT d_dataset_id, week_ts FROM r),
g AS (SELECT *, lead(week_ts) OVER (PARTITION BY d_dataset_id ORDER BY week_ts) AS nxt FROM A)
SELECT CAST(P AS INTEGER) AS policy, d_dataset_id, CAST(week_ts + P * 604800 AS BIGINT) AS expiry_week_ts, week_ts AS last_read_week_ts, nxt AS reread_week_ts
FROM g, (VALUES (1), (3), (6), (12)) p(P)
WHERE (nxt IS NULL OR nxt > week_ts + P * 604800) AND week_ts + P * 604800 <= (SELECT max(week_ts) FROM A)
""")
