"""Job retry analysis: attempts, failures and repeated successes per job.

Batch jobs are retried, so one (workflow, job id) has several attempt
records. Records come either from saved responses of the job-search
service (at most 500 hits each) or from the whole report archive.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import failure_flag
from tapewise.sources.schemas import SEARCH_DATA_DDL, ddl_field_names

# The job fields of a search hit, in payload order.
SEARCH_FIELDS = ddl_field_names(SEARCH_DATA_DDL)

HIT_COLUMNS = ["response_id", "hit_pos", "_id", *SEARCH_FIELDS]

# Job states that are not finished.
UNFINISHED_STATES = ("Idle", "Running", "Held")

JOB_KEYS = ["CRAB_Workflow", "CRAB_Id"]


def flatten_hits(responses: DataFrame) -> DataFrame:
    """One row per returned job record: response id, position in the hit list, hit id and job fields.

    Hits with no source or no payload carry no job and are skipped.
    """
    hits = responses.select("response_id", F.posexplode("hits").alias("hit_pos", "hit"))
    data = F.col("hit._source.data")
    return hits.where(F.col("hit._source").isNotNull() & data.isNotNull()).select(
        "response_id",
        F.col("hit_pos").cast("int"),
        F.col("hit._id").alias("_id"),
        *[data.getField(f).alias(f) for f in SEARCH_FIELDS],
    )


def empty_hit_counts(responses: DataFrame) -> DataFrame:
    """Per response: hits returned, hits without a job payload, and hits kept."""
    empty = F.aggregate(
        "hits",
        F.lit(0).cast("long"),
        lambda acc, h: acc
        + F.when(h["_source"].isNull() | h["_source"]["data"].isNull(), F.lit(1).cast("long")).otherwise(
            F.lit(0).cast("long")
        ),
    )
    return responses.select(
        "response_id",
        F.size("hits").cast("long").alias("hits"),
        empty.alias("empty_hits"),
    ).withColumn("kept", F.col("hits") - F.col("empty_hits"))


def is_multicore_analysis(status_test: Column) -> Column:
    """Analysis records asking for more than one CPU, passing ``status_test``."""
    return F.coalesce(
        (F.col("Type") == F.lit("analysis")) & (F.col("RequestCpus") > 1) & status_test, F.lit(False)
    )


def completed() -> Column:
    return F.col("Status") == F.lit("Completed")


def finished() -> Column:
    """Not idle, running or held; a record without a status counts as finished."""
    return ~F.coalesce(F.col("Status").isin(*UNFINISHED_STATES), F.lit(False))


def in_range(lo: Column | int, hi: Column | int) -> Column:
    """Record time within inclusive epoch-millisecond bounds."""
    return F.coalesce(F.col("RecordTime").between(lo, hi), F.lit(False))


def retry_stats(jobs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per job: attempts (records with a retry number), failures (exit code not 0) and their difference."""
    keys = [*(by or []), *JOB_KEYS]
    named = jobs.where(F.col("CRAB_Workflow").isNotNull() & F.col("CRAB_Id").isNotNull())
    return (
        named.groupBy(*keys)
        .agg(
            F.count("CRAB_Retry").cast("long").alias("attempts"),
            F.sum(failure_flag("Chirp_CRAB3_Job_ExitCode")).cast("long").alias("failures"),
        )
        .withColumn("diff", F.col("attempts") - F.col("failures"))
    )


def repeated_success_count(stats: DataFrame, by: list[str]) -> DataFrame:
    """Jobs that succeeded more than once (diff > 1), and all jobs, per group."""
    return stats.groupBy(*by).agg(
        F.count("*").cast("long").alias("jobs"),
        F.count_if(F.col("diff") > 1).cast("long").alias("repeated"),
    )


def archive_attempts(reports: DataFrame) -> DataFrame:
    """Completed multicore analysis records of the archive, each (record id, payload) once.

    The filter runs before the de-duplication, so only kept records are
    shuffled; the same record archived twice (even in another folder)
    counts once.
    """
    d = F.col("data")
    kept = reports.where(d.isNotNull()).select("record_id", "data")
    kept = kept.where(
        F.coalesce(
            (d["Type"] == F.lit("analysis"))
            & (d["RequestCpus"] > 1)
            & (d["Status"] == F.lit("Completed"))
            & d["CRAB_Workflow"].isNotNull()
            & d["CRAB_Id"].isNotNull(),
            F.lit(False),
        )
    )
    return kept.dropDuplicates(["record_id", "data"]).select(
        "record_id",
        *[d[f].alias(f) for f in ("CRAB_Workflow", "CRAB_Id", "CRAB_Retry", "RecordTime", "Chirp_CRAB3_Job_ExitCode")],
    )


def attempt_steps(attempts: DataFrame) -> DataFrame:
    """How often each exit code is followed by each other, or by no further attempt of its job.

    (exit_code, next_code, is_last, times), one row per pair of codes that occurs.
    """
    order = [F.col(c).asc_nulls_last() for c in ("CRAB_Retry", "RecordTime", "record_id", "Chirp_CRAB3_Job_ExitCode")]
    in_order = Window.partitionBy(*JOB_KEYS).orderBy(*order)
    code = F.col("Chirp_CRAB3_Job_ExitCode")
    steps = attempts.where("CRAB_Retry is not null").select(
        code.alias("exit_code"), F.lead(code).over(in_order).alias("next_code"), F.lead(F.lit(False), 1, True).over(in_order).alias("is_last")
    )
    return steps.groupBy("exit_code", "next_code", "is_last").agg(F.count("*").alias("times"))


def retry_prospects(steps: Iterable[tuple[float | None, float | None, bool, int]]) -> list[tuple]:
    """(exit_code, attempts, given_up, next_succeeded, success_chance, more_attempts) of every failure code.

    Jobs are taken to move from failure to failure as observed, whatever came before, until
    they succeed or are given up: an absorbing Markov chain. With the moves between failures
    in Q, chances and expected attempts solve linear equations in I - Q. Every job ends, so
    these always have a solution.
    """
    steps = list(steps)
    codes = sorted({s[0] for s in steps if s[0] != 0}, key=lambda c: (c is None, c))
    place = {code: i for i, code in enumerate(codes)}
    moves = np.zeros((len(codes), len(codes)))
    counts = np.zeros((3, len(codes)), np.int64)
    for code, following, is_last, times in steps:
        if code == 0:
            continue
        i = place[code]
        counts[:, i] += times, times * is_last, times * (not is_last and following == 0)
        if not is_last and following != 0:
            moves[i, place[following]] += times
    attempts, given_up, succeeded = counts
    moves /= attempts[:, None]
    succeeds, goes_on = succeeded / attempts, 1 - given_up / attempts
    chance, further = np.linalg.solve(np.eye(len(codes)) - moves, np.stack([succeeds, goes_on], axis=1)).T
    return list(zip(codes, *counts.tolist(), np.clip(chance, 0, 1).tolist(), further.tolist(), strict=True))


def workflow_summary(stats: DataFrame) -> DataFrame:
    """Per workflow: jobs, attempts, failures, jobs that succeeded more than once, failure rate."""
    return stats.groupBy("CRAB_Workflow").agg(
        F.count("*").cast("long").alias("jobs"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failures").cast("long").alias("failures"),
        F.count_if(F.col("diff") > 1).cast("long").alias("repeated_success_jobs"),
    ).withColumn(
        "failure_rate",
        F.when(F.col("attempts") != 0, F.col("failures").cast("double") / F.col("attempts").cast("double")),
    )
