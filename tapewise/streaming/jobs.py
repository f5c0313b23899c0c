"""Continuous versions of the access extraction and the retry statistics.

Job reports arrive as files; each stream reads them with the declared
schema, keeps its aggregation state in the state store and writes the rows
each micro-batch updated into a folder named after the batch id. A batch
that is re-run after a failure overwrites its own folder, so the output
holds every update exactly once, and the current table is the latest
update of each key. No watermark is set: a late report is never dropped,
it updates its day's row.

Progress and state live under the checkpoint folder; stopping a stream and
starting it again with the same folders resumes after the last committed
batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapewise.functions.columns import SECONDS_PER_WEEK, failure_flag
from tapewise.operators import access
from tapewise.operators.access import CLASS
from tapewise.sources.schemas import ACCESS_REPORT_DDL, JOB_REPORT_DDL

UPDATE_BATCH = "batch_id"


@dataclass(frozen=True)
class StreamFolders:
    """Where a stream keeps its checkpoint and writes its updates."""

    checkpoint: str
    updates: str


def report_stream(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = ("*.parquet",),
    schema: str = ACCESS_REPORT_DDL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Job-report Parquet files or folders named ``names`` (globs allowed) in ``folder`` as a stream.

    Each micro-batch takes all new files, or at most ``files_per_batch``; files
    already processed are remembered in the checkpoint, so new files
    dropped into the folder are picked up by the next batch.
    """
    # A brace list keeps the path a glob, so a single stored file also works.
    pattern = "{" + ",".join(names) + "}"
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _write_updates(path: str, key_cols: list[str], finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch).withColumn(UPDATE_BATCH, F.lit(batch_id).cast("long"))
        # Re-running a batch replaces exactly its own folder.
        rows.write.mode("overwrite").parquet(f"{path}/{UPDATE_BATCH}={batch_id}")

    return write


def latest_updates(spark: SparkSession, updates: str, keys: list[str], cols: list[str]) -> DataFrame:
    """The current table: the row of the latest batch for each key."""
    rows = spark.read.parquet(updates)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), UPDATE_BATCH).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# -- daily access sets ----------------------------------------------------------


def start_daily_access_stream(
    reports: DataFrame, folders: StreamFolders, datasets: DataFrame, tiers: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining the datasets read on each day; returns the running query.

    The state holds one small key for each dataset name and day. Repeated and late reports
    therefore change nothing or add one row, and a name that is read very often never
    meets the catalog more than once a day. Each batch stores its new names, then the rows
    of the days they belong to.
    """
    reads = access.qualifying_reports(reports).select("dataset_name", "day_ts").dropDuplicates()
    names, days = f"{folders.updates}/names", f"{folders.updates}/days"

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{names}/{UPDATE_BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        spark = batch.sparkSession
        touched = spark.read.schema(batch.schema).parquet(own).select("day_ts").distinct()
        known = spark.read.schema(batch.schema).parquet(names).join(touched, "day_ts", "left_semi")
        found = known.join(access.catalog_with_class(datasets, tiers), F.col("dataset_name") == F.col("d_dataset"))
        sets = access.daily_access_sets(found.withColumn("week_ts", access.week_of_day(F.col("day_ts"))))
        sets.write.mode("overwrite").parquet(f"{days}/{UPDATE_BATCH}={batch_id}")

    writer = reads.writeStream.outputMode("append").option("checkpointLocation", folders.checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_access(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The daily access sets so far."""
    sets = latest_updates(spark, f"{folders.updates}/days", ["day_ts", CLASS], ["week_ts", "datasets_set"])
    return sets.select("day_ts", "week_ts", CLASS, "datasets_set")


# -- idle datasets ------------------------------------------------------------------


def _next_reads(name: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The weeks of one dataset name whose next week read is new or has changed."""
    before = list(state.get[0]) if state.exists else []
    new = sorted({int(w) for batch in batches for w in batch["week_ts"]} - set(before))
    if new:
        weeks = sorted([*before, *new])
        state.update((weeks,))
        following = dict(zip(weeks, [*weeks[1:], None], strict=True))
        touched = set(new) | {weeks[i - 1] for i in (bisect_left(weeks, w) for w in new) if i}
        rows = [(name[0], w, following[w]) for w in sorted(touched)]
        yield pd.DataFrame(rows, columns=["dataset_name", "week_ts", "next_week_ts"]).astype({"next_week_ts": "Int64"})


def start_idle_stream(reports: DataFrame, folders: StreamFolders, available_now: bool = True) -> StreamingQuery:
    """Start following which weeks each dataset name is read in; returns the running query.

    The state holds the weeks of each name. A batch updates the weeks it adds and those
    before them, whose next read they now are. Late reports thereby correct what earlier
    ones had suggested, and repeated ones change nothing.
    """
    reads = access.qualifying_reports(reports).select("dataset_name", access.week_of_day(F.col("day_ts")).alias("week_ts"))
    following = reads.dropDuplicates().groupBy("dataset_name").applyInPandasWithState(
        _next_reads, "dataset_name string, week_ts long, next_week_ts long", "weeks array<long>", "update", GroupStateTimeout.NoTimeout
    )
    writer = (
        following.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(_write_updates(folders.updates, ["dataset_name", "week_ts"], lambda batch: batch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_idle_expiries(
    spark: SparkSession, folders: StreamFolders, datasets: DataFrame, tiers: DataFrame, policies: Sequence[int]
) -> DataFrame:
    """Datasets that were idle for as many weeks as a policy allows, up to the latest week with a read of any dataset."""
    reads = latest_updates(spark, folders.updates, ["dataset_name", "week_ts"], ["next_week_ts"])
    reads = reads.join(access.catalog_with_class(datasets, tiers), F.col("dataset_name") == F.col("d_dataset"))
    latest = reads.agg(F.max("week_ts")).first()[0]
    expiry = F.col("week_ts") + F.col("policy") * F.lit(SECONDS_PER_WEEK)
    return (
        reads.withColumn("policy", F.explode(F.array(*[F.lit(p) for p in policies])))
        .withColumn("expiry_week_ts", expiry.cast("long"))
        .where((F.col("expiry_week_ts") <= F.lit(latest)) & (F.col("next_week_ts").isNull() | (F.col("next_week_ts") > F.col("expiry_week_ts"))))
        .select("policy", "d_dataset_id", "expiry_week_ts", F.col("week_ts").alias("last_read_week_ts"), F.col("next_week_ts").alias("reread_week_ts"))
    )


# -- retry statistics -------------------------------------------------------------


def retry_updates(reports: DataFrame) -> DataFrame:
    """Streaming per-job attempts and failures over completed multicore analysis records.

    A record seen again (same id and payload) is dropped by its key in the
    state store; the payload enters the key as a digest of its JSON form.
    """
    d = F.col("data")
    kept = reports.where(
        d.isNotNull()
        & F.coalesce(
            (d["Type"] == F.lit("analysis"))
            & (d["RequestCpus"] > 1)
            & (d["Status"] == F.lit("Completed"))
            & d["CRAB_Workflow"].isNotNull()
            & d["CRAB_Id"].isNotNull(),
            F.lit(False),
        )
    ).select(
        "record_id",
        F.sha2(F.to_json(d, {"ignoreNullFields": "false"}), 256).alias("payload_digest"),
        d["CRAB_Workflow"].alias("CRAB_Workflow"),
        d["CRAB_Id"].alias("CRAB_Id"),
        d["CRAB_Retry"].alias("CRAB_Retry"),
        d["Chirp_CRAB3_Job_ExitCode"].alias("exit_code"),
    )
    once = kept.dropDuplicates(["record_id", "payload_digest"])
    return once.groupBy("CRAB_Workflow", "CRAB_Id").agg(
        F.count("CRAB_Retry").alias("attempts"),
        F.sum(failure_flag("exit_code")).alias("failures"),
    )


def start_retry_stats_stream(
    reports: DataFrame,
    folders: StreamFolders,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the archive retry statistics; returns the running query."""
    agg = retry_updates(reports)

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "CRAB_Workflow",
            "CRAB_Id",
            F.col("attempts").cast("long").alias("attempts"),
            F.col("failures").cast("long").alias("failures"),
            (F.col("attempts") - F.col("failures")).cast("long").alias("diff"),
        )

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(_write_updates(folders.updates, ["CRAB_Workflow", "CRAB_Id"], finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_retry_stats(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return latest_updates(
        spark, folders.updates, ["CRAB_Workflow", "CRAB_Id"], ["attempts", "failures", "diff"]
    )


# The whole report payload, for streams that need every field.
FULL_REPORT_DDL = JOB_REPORT_DDL
