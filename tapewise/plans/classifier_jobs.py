"""Jobs over remote reads: labelled job records, a decision tree that predicts the others, and copies that pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import remote_reads
from tapewise.plans.inputs import Inputs
from tapewise.plans.sql_common import with_reads
from tapewise.session import work_root


def job_remote_reads(spark: SparkSession, root: str) -> DataFrame:
    """Every job attempt with its file reads from other sites, and whether it had any."""
    t = Inputs(spark, root)
    return remote_reads.job_remote_reads(t.full_reports, t.file_reads)


def remote_read_classifier(spark: SparkSession, root: str) -> DataFrame:
    """All jobs, grouped by features, with the observed and the predicted remote reading."""
    t = Inputs(spark, root)
    jobs = remote_reads.job_remote_reads(t.full_reports, t.file_reads)
    work_root(spark)
    groups = remote_reads.job_groups(jobs, t.datasets, t.tiers, t.blocks).checkpoint()
    return remote_reads.classify_groups(groups)


def site_copy_plan(spark: SparkSession, root: str) -> DataFrame:
    """Datasets worth copying to a site, because it read more of their bytes elsewhere than a copy takes."""
    t = Inputs(spark, root)
    return remote_reads.site_copy_plan(t.full_reports, t.file_reads, t.sizes)


# -- reference SQL ------------------------------------------------------------

SITE_COPY_PLAN_SQL = with_reads("""
x AS (
  SELECT DISTINCT f.*, z.d_dataset_id, z.dataset_size
  FROM file_reads f
  JOIN job_reports j ON j.data.CRAB_Workflow = f.CRAB_Workflow AND j.data.CRAB_Id = f.CRAB_Id AND j.data.CRAB_Retry = f.CRAB_Retry
  JOIN sizes z ON z.d_dataset = j.data.DESIRED_CMSDataset
  WHERE f.client_site <> f.server_site
),
s AS (
  SELECT client_site, d_dataset_id, count(*) AS remote_reads, CAST(coalesce(sum(read_bytes), 0) AS BIGINT) AS remote_bytes, dataset_size
  FROM x GROUP BY client_site, d_dataset_id, dataset_size
)
SELECT *, remote_bytes - dataset_size AS saved_bytes FROM s WHERE dataset_size > 0 AND remote_bytes > dataset_size
""")

JOB_REMOTE_READS_SQL = """
WITH j AS (
  SELECT DISTINCT record_id, data FROM job_reports
  WHERE data IS NOT NULL AND data.CRAB_Workflow IS NOT NULL AND data.CRAB_Id IS NOT NULL AND data.CRAB_Retry IS NOT NULL
)
SELECT record_id, data.CRAB_Workflow AS CRAB_Workflow, data.CRAB_Id AS CRAB_Id, data.CRAB_Retry AS CRAB_Retry,
       data.Status AS Status, data.Type AS Type, data.DESIRED_CMSDataset AS DESIRED_CMSDataset,
       data.CMSSite AS CMSSite, data.RequestCpus AS RequestCpus,
       CAST(count(client_site || server_site) AS BIGINT) AS known_reads,
       CAST(count(*) FILTER (WHERE client_site <> server_site) AS BIGINT) AS remote_reads,
       CAST(coalesce(sum(read_bytes) FILTER (WHERE client_site <> server_site), 0) AS BIGINT) AS remote_bytes,
       bool_or(client_site <> server_site) AS reads_remotely
FROM j LEFT JOIN file_reads f ON f.CRAB_Workflow = data.CRAB_Workflow AND f.CRAB_Id = data.CRAB_Id AND f.CRAB_Retry = data.CRAB_Retry
GROUP BY record_id, data
"""
