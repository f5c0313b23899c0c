"""Jobs over job attempts: saved search responses and the whole report archive.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import text_to_epoch_ms
from tapewise.operators import retries
from tapewise.plans.inputs import Inputs
from tapewise.session import new_run_dir, work_root
from tapewise.sources.sinks import write_json_lines

# Retry number whose completed records the attempt lookup lists.
LOOKUP_RETRY = 3

# The week of records the range selection returns, as human-readable UTC times.
RANGE_FROM_TEXT = "Mar 1 00:00:00 UTC 2019"
RANGE_TO_TEXT = "Mar 7 23:59:59 UTC 2019"

# JSON layout of an exported job record, in column order.
HIT_JSON_DDL = (
    "response_id STRING, hit_pos INT, _id STRING, CRAB_Workflow STRING, CRAB_Id STRING, "
    "CRAB_Retry INT, Status STRING, JobStatus INT, RecordTime BIGINT, Type STRING, "
    "RequestCpus INT, Chirp_CRAB3_Job_ExitCode DOUBLE, CMSPrimaryPrimaryDataset STRING"
)


class RowCountMismatch(RuntimeError):
    """A reloaded export does not hold as many rows as were written."""


def hits(t: Inputs) -> DataFrame:
    return retries.flatten_hits(t.responses)


def search_hits_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Saved search responses flattened to one row per returned job record."""
    return hits(Inputs(spark, root))


def count_empty_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per saved response, the hits that carry no job payload."""
    return retries.empty_hit_counts(Inputs(spark, root).responses)


def response_attempts(t: Inputs) -> DataFrame:
    """Completed multicore analysis records inside their response's queried range."""
    ranges = t.responses.select("response_id", "range_from_ms", "range_to_ms")
    rows = hits(t).join(ranges, "response_id", "inner")
    keep = retries.is_multicore_analysis(retries.completed()) & retries.in_range(
        F.col("range_from_ms"), F.col("range_to_ms")
    )
    return rows.where(keep)


def job_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per job in each saved response: finished attempts, failed ones and their difference."""
    stats = retries.retry_stats(response_attempts(Inputs(spark, root)), by=["response_id"])
    return stats.select("response_id", "CRAB_Workflow", "CRAB_Id", "attempts", "failures", "diff")


def repeated_success_count(spark: SparkSession, root: str) -> DataFrame:
    """Per saved response: jobs, and jobs that succeeded more than once."""
    stats = retries.retry_stats(response_attempts(Inputs(spark, root)), by=["response_id"])
    return retries.repeated_success_count(stats, ["response_id"])


def archive_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and failures per job over the whole report archive."""
    attempts = retries.archive_attempts(Inputs(spark, root).full_reports)
    return retries.retry_stats(attempts).select("CRAB_Workflow", "CRAB_Id", "attempts", "failures", "diff")


def retry_paths(spark: SparkSession, root: str) -> DataFrame:
    """How likely retrying leads to success after each failure code, and how many more attempts it costs.

    The driver gets one row for each pair of exit codes that follow each other.
    """
    steps = retries.attempt_steps(retries.archive_attempts(Inputs(spark, root).full_reports)).collect()
    columns = "exit_code double, attempts long, given_up long, next_succeeded long, success_chance double, more_attempts double"
    return spark.createDataFrame(retries.retry_prospects(steps), columns)


def workflow_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow: jobs, attempts, failures, repeated successes and the failure rate."""
    attempts = retries.archive_attempts(Inputs(spark, root).full_reports)
    return retries.workflow_summary(retries.retry_stats(attempts))


def with_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Number the rows 1, 2, ... in a global order.

    Rows are stored in partitions by range of the order. A row's position is its rank in
    its partition plus the rows of all partitions before, so no task holds all rows.
    """
    spark = df.sparkSession
    work_root(spark)
    ranged = df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("part").count().orderBy("part").collect()
    before = accumulate((r["count"] for r in counts), initial=0)
    offsets = spark.createDataFrame([(r["part"], n) for r, n in zip(counts, before)], "part int, offset long")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    # One row per partition: a bounded broadcast.
    return ranged.join(F.broadcast(offsets), "part").select((rank + F.col("offset")).cast("int").alias(name), *df.columns)


def retry_attempt_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Completed records of retry number 3, numbered in a stable order."""
    rows = hits(Inputs(spark, root)).where(
        (F.col("Status") == F.lit("Completed")) & (F.col("CRAB_Retry") == F.lit(LOOKUP_RETRY))
    )
    cols = ["response_id", "hit_pos", "CRAB_Workflow", "CRAB_Id", "CRAB_Retry", "RecordTime", "Chirp_CRAB3_Job_ExitCode"]
    order = [
        F.col("CRAB_Workflow").asc_nulls_last(),
        F.col("CRAB_Id").asc_nulls_last(),
        F.col("RecordTime").asc_nulls_last(),
        F.col("response_id").asc_nulls_last(),
        F.col("hit_pos").asc_nulls_last(),
    ]
    return with_positions(rows.select(*cols), order)


def attempts_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Export flattened job records as JSON lines and load them back with a declared schema."""
    rows = hits(Inputs(spark, root))
    path = write_json_lines(rows, new_run_dir(spark, "attempts_json"))
    reloaded = spark.read.schema(HIT_JSON_DDL).option("mode", "FAILFAST").json(path)
    written, read = rows.count(), reloaded.count()
    if written != read:
        raise RowCountMismatch(f"wrote {written} job records but reloaded {read}")
    return reloaded


def multicore_jobs_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Finished multicore analysis records between two human-readable UTC times."""
    lo = text_to_epoch_ms(F.lit(RANGE_FROM_TEXT))
    hi = text_to_epoch_ms(F.lit(RANGE_TO_TEXT))
    rows = hits(Inputs(spark, root))
    return rows.where(retries.in_range(lo, hi) & retries.is_multicore_analysis(retries.finished()))


# -- reference SQL ------------------------------------------------------------

_HITS_CTE = """
h AS (
  SELECT response_id, range_from_ms, range_to_ms, CAST(pos - 1 AS INTEGER) AS hit_pos, hits[pos] AS hit
  FROM search_responses, range(1, len(hits) + 1) AS t(pos)
),
flat AS (
  SELECT response_id, hit_pos, hit._id AS _id,
         hit._source.data.CRAB_Workflow AS CRAB_Workflow, hit._source.data.CRAB_Id AS CRAB_Id,
         hit._source.data.CRAB_Retry AS CRAB_Retry, hit._source.data.Status AS Status,
         hit._source.data.JobStatus AS JobStatus, hit._source.data.RecordTime AS RecordTime,
         hit._source.data.Type AS Type, hit._source.data.RequestCpus AS RequestCpus,
         hit._source.data.Chirp_CRAB3_Job_ExitCode AS Chirp_CRAB3_Job_ExitCode,
         hit._source.data.CMSPrimaryPrimaryDataset AS CMSPrimaryPrimaryDataset,
         range_from_ms, range_to_ms
  FROM h WHERE hit._source IS NOT NULL AND hit._source.data IS NOT NULL
)
"""

_HIT_COLS = (
    "response_id, hit_pos, _id, CRAB_Workflow, CRAB_Id, CRAB_Retry, Status, JobStatus, RecordTime, "
    "Type, RequestCpus, Chirp_CRAB3_Job_ExitCode, CMSPrimaryPrimaryDataset"
)

SEARCH_HITS_FLATTEN_SQL = f"WITH {_HITS_CTE.strip()}\nSELECT {_HIT_COLS} FROM flat"

COUNT_EMPTY_HITS_SQL = """
SELECT response_id, CAST(len(hits) AS BIGINT) AS hits,
       CAST(len(list_filter(hits, lambda x: x._source IS NULL OR x._source.data IS NULL)) AS BIGINT) AS empty_hits,
       CAST(len(hits) - len(list_filter(hits, lambda x: x._source IS NULL OR x._source.data IS NULL)) AS BIGINT) AS kept
FROM search_responses
"""

_RESPONSE_STATS = f"""
WITH {_HITS_CTE.strip()},
st AS (
  SELECT response_id, CRAB_Workflow, CRAB_Id, count(CRAB_Retry) AS attempts,
         sum(CASE WHEN Chirp_CRAB3_Job_ExitCode = 0 THEN 0 ELSE 1 END) AS failures
  FROM flat
  WHERE RecordTime BETWEEN range_from_ms AND range_to_ms AND Type = 'analysis' AND RequestCpus > 1
    AND Status = 'Completed' AND CRAB_Workflow IS NOT NULL AND CRAB_Id IS NOT NULL
  GROUP BY response_id, CRAB_Workflow, CRAB_Id
)
"""

JOB_RETRY_STATS_SQL = _RESPONSE_STATS + """
SELECT response_id, CRAB_Workflow, CRAB_Id, CAST(attempts AS BIGINT) AS attempts,
       CAST(failures AS BIGINT) AS failures, CAST(attempts - failures AS BIGINT) AS diff
FROM st
"""

REPEATED_SUCCESS_COUNT_SQL = _RESPONSE_STATS + """
SELECT response_id, CAST(count(*) AS BIGINT) AS jobs,
       CAST(count(*) FILTER (WHERE attempts - failures > 1) AS BIGINT) AS repeated
FROM st GROUP BY response_id
"""

_ARCHIVE_STATS = """
WITH k AS (
  SELECT DISTINCT record_id, data FROM job_reports
  WHERE data IS NOT NULL AND data.Type = 'analysis' AND data.RequestCpus > 1 AND data.Status = 'Completed'
    AND data.CRAB_Workflow IS NOT NULL AND data.CRAB_Id IS NOT NULL
),
st AS (
  SELECT data.CRAB_Workflow AS CRAB_Workflow, data.CRAB_Id AS CRAB_Id, count(data.CRAB_Retry) AS attempts,
         sum(CASE WHEN data.Chirp_CRAB3_Job_ExitCode = 0 THEN 0 ELSE 1 END) AS failures
  FROM k GROUP BY 1, 2
)
"""

ARCHIVE_RETRY_STATS_SQL = _ARCHIVE_STATS + """
SELECT CRAB_Workflow, CRAB_Id, CAST(attempts AS BIGINT) AS attempts, CAST(failures AS BIGINT) AS failures,
       CAST(attempts - failures AS BIGINT) AS diff
FROM st
"""

WORKFLOW_RETRY_SUMMARY_SQL = _ARCHIVE_STATS + """
SELECT CRAB_Workflow, CAST(count(*) AS BIGINT) AS jobs, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(failures) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE attempts - failures > 1) AS BIGINT) AS repeated_success_jobs,
       CASE WHEN sum(attempts) = 0 THEN NULL ELSE sum(failures) / sum(attempts) END AS failure_rate
FROM st GROUP BY CRAB_Workflow
"""

RETRY_ATTEMPT_LOOKUP_SQL = f"""
WITH {_HITS_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY CRAB_Workflow NULLS LAST, CRAB_Id NULLS LAST, RecordTime NULLS LAST,
                               response_id NULLS LAST, hit_pos NULLS LAST) AS INTEGER) AS pos,
       response_id, hit_pos, CRAB_Workflow, CRAB_Id, CRAB_Retry, RecordTime, Chirp_CRAB3_Job_ExitCode
FROM flat WHERE Status = 'Completed' AND CRAB_Retry = 3
"""

# 2019-03-01 00:00:00 and 2019-03-07 23:59:59 UTC in epoch milliseconds.
MULTICORE_JOBS_IN_RANGE_SQL = f"""
WITH {_HITS_CTE.strip()}
SELECT {_HIT_COLS} FROM flat
WHERE RecordTime BETWEEN 1551398400000 AND 1552003199000 AND Type = 'analysis'
  AND (Status IS NULL OR Status NOT IN ('Idle', 'Running', 'Held')) AND RequestCpus > 1
"""
