"""Stored outputs behave as promised: no silent overwrite, idempotent reruns, restartable streams."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapewise.operators import access, catalog, reports
from tapewise.plans import access_jobs, retention_jobs, retry_jobs, stream_jobs
from tapewise.plans.inputs import Inputs
from tapewise.sources.sinks import OutputExists, write_partitioned, write_table
from tapewise.sources.tables import read_catalog_csv
from tapewise.streaming import jobs


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_write_refuses_existing_output(spark, scratch):
    target = str(scratch / "t")
    write_table(spark.range(3), target)
    with pytest.raises(OutputExists):
        write_table(spark.range(3), target)
    write_table(spark.range(5), target, replace=True)
    assert spark.read.parquet(target).count() == 5


def test_write_never_replaces_foreign_folder(spark, scratch):
    foreign = scratch / "foreign"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not a table")
    with pytest.raises(OutputExists):
        write_table(spark.range(1), str(foreign), replace=True)
    assert (foreign / "keep.txt").exists()


def _failing(spark):
    return spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))


def test_a_failed_write_can_be_repeated(spark, scratch):
    target = str(scratch / "table")
    with pytest.raises(Exception, match="stopped"):
        write_table(_failing(spark), target, replace=True)
    write_table(spark.range(3), target, replace=True)
    with pytest.raises(Exception, match="stopped"):
        write_table(_failing(spark), target, replace=True)
    assert spark.read.parquet(target).count() == 3
    parts = str(scratch / "parts")
    with pytest.raises(Exception, match="stopped"):
        write_partitioned(_failing(spark).withColumn("p", F.lit(1)), parts, ["p"])
    write_partitioned(spark.range(3).withColumn("p", F.col("id")), parts, ["p"])
    # Partition 2 was asked for and has no rows any more.
    write_partitioned(spark.range(1).withColumn("p", F.lit(0)), parts, ["p"], requested=[(0,), (2,)])
    assert sorted(r.p for r in spark.read.parquet(parts).collect()) == [0, 1]
    # A rerun of everything replaces everything.
    write_partitioned(spark.range(2).withColumn("p", F.lit(3)), parts, ["p"])
    assert [r.p for r in spark.read.parquet(parts).collect()] == [3, 3]


def test_monthly_backfill_rerun_changes_nothing(spark, small, scratch):
    t = Inputs(spark, small)
    months = sorted(tuple(r) for r in access_jobs.archive_months(t.reports).collect())
    path = str(scratch / "monthly")
    # First the earlier half, then everything, then one month again.
    access_jobs.backfill_months(t, path, months[: len(months) // 2])
    access_jobs.backfill_months(t, path, months)
    once = rows(spark.read.parquet(path))
    access_jobs.backfill_months(t, path, months[:1])
    assert rows(spark.read.parquet(path)) == once
    merged = access_jobs.merge_monthly_sets(spark.read.parquet(path))
    assert rows(merged) == rows(access.daily_access_sets(t.reads))


def test_idle_stream_corrects_itself(spark, small, scratch):
    files = _split_reports(spark, small, scratch)
    incoming = scratch / "idle-incoming"
    incoming.mkdir()
    folders = jobs.StreamFolders(str(scratch / "idle-ckpt"), str(scratch / "idle-updates"))
    for batch in (files[2:], files[:2], files[:1]):
        for f in batch:
            shutil.copy(f, incoming / f"{len(list(incoming.iterdir()))}-{f.name}")
        jobs.start_idle_stream(jobs.report_stream(spark, str(incoming), ["*.parquet"]), folders).awaitTermination()
    t = Inputs(spark, small)
    got = jobs.current_idle_expiries(spark, folders, t.datasets, t.tiers, (1, 3, 6, 12))
    assert rows(got) == rows(stream_jobs.idle_expiry_stream(spark, small))
    # What becomes idle in a week is what the policy without grace frees in that week.
    freed = retention_jobs.policy_timeline_v1(spark, small).where("tier_label = 'ALL' and freed_bytes > 0")
    sizes = t.sizes.select("d_dataset_id", "dataset_size")
    idle = got.join(sizes, "d_dataset_id").groupBy("policy", F.col("expiry_week_ts").alias("week_ts")).agg(F.sum("dataset_size").cast("long").alias("freed_bytes"))
    columns = ["policy", "week_ts", "freed_bytes"]
    assert rows(idle.where("freed_bytes > 0"), columns) == rows(freed, columns)


def _split_reports(spark, small, folder: Path, parts: int = 4) -> list[Path]:
    src = folder / "all"
    spark.read.parquet(f"{small}/job_reports.parquet").repartition(parts).write.parquet(str(src))
    return sorted(src.glob("part-*.parquet"))


def test_daily_access_stream_resumes_after_stop(spark, small, scratch):
    files = _split_reports(spark, small, scratch)
    incoming = scratch / "incoming"
    incoming.mkdir()
    folders = jobs.StreamFolders(str(scratch / "ckpt"), str(scratch / "updates"))
    t = Inputs(spark, small)
    # Files arrive out of order, and the stream stops between arrivals.
    for batch in (files[2:], files[:2]):
        for f in batch:
            shutil.copy(f, incoming / f.name)
        stream = jobs.report_stream(spark, str(incoming), ["*.parquet"])
        jobs.start_daily_access_stream(stream, folders, t.datasets, t.tiers).awaitTermination()
    # A repeated file changes nothing.
    shutil.copy(files[0], incoming / ("again-" + files[0].name))
    stream = jobs.report_stream(spark, str(incoming), ["*.parquet"])
    jobs.start_daily_access_stream(stream, folders, t.datasets, t.tiers).awaitTermination()
    got = jobs.current_daily_access(spark, folders)
    assert rows(got) == rows(access.daily_access_sets(t.reads))


def test_retry_stream_counts_repeats_once(spark, small, scratch):
    files = _split_reports(spark, small, scratch, parts=3)
    incoming = scratch / "incoming"
    incoming.mkdir()
    folders = jobs.StreamFolders(str(scratch / "ckpt"), str(scratch / "updates"))
    for f in files + files[:1]:
        target = incoming / f.name
        if target.exists():
            target = incoming / ("again-" + f.name)
        shutil.copy(f, target)
    stream = jobs.report_stream(spark, str(incoming), ["*.parquet"], jobs.FULL_REPORT_DDL)
    jobs.start_retry_stats_stream(stream, folders).awaitTermination()
    got = jobs.current_retry_stats(spark, folders)
    want = retry_jobs.archive_retry_stats(spark, small)
    assert rows(got) == rows(want)


def test_policy_report_round_trip(spark, small):
    report = retention_jobs.policy_report(spark, small)
    weeks = reports.report_weeks(report)
    sweep = retention_jobs.retention_policy_sweep(spark, small)
    cols = ["tier_label", "policy", "week_ts", "created_bytes", "accessed_bytes", "recalled_bytes", "freed_bytes"]
    assert rows(weeks, cols) == rows(sweep, cols)
    lengths = report.select(*[F.size(c).alias(c) for c in ("weeks_ts", "ws_size_created", "freed_size")])
    assert all(len(set(r)) == 1 for r in lengths.collect())


def test_study_run_rerun_replaces_outputs(spark, small, scratch):
    out = str(scratch / "study")
    first = rows(retention_jobs.run_retention_study(spark, small, out))
    second = rows(retention_jobs.run_retention_study(spark, small, out))
    assert first == second
    stored = spark.read.parquet(f"{out}/policy_timeline")
    assert stored.count() == retention_jobs.retention_policy_sweep(spark, small).count()


def test_json_export_reloads_every_row(spark, small):
    reloaded = retry_jobs.attempts_json_export(spark, small)
    assert rows(reloaded) == rows(retry_jobs.search_hits_flatten(spark, small))


def test_catalog_csv_is_strict(spark, scratch):
    good = scratch / "tiers.csv"
    # Made-up tier export rows.
    good.write_text("1,AOD,1500000000.0,someone\n2,RAW,null,null\n")
    df = read_catalog_csv(spark, str(good), "data_tiers")
    assert rows(df) == [(1, "AOD", 1500000000.0, "someone"), (2, "RAW", None, None)]
    bad = scratch / "bad.csv"
    # Made-up export with a non-numeric id, to check the read fails.
    bad.write_text("x,AOD,1500000000.0,someone\n")
    with pytest.raises(Exception):
        read_catalog_csv(spark, str(bad), "data_tiers").collect()


def test_size_upserts_are_idempotent(spark, small):
    snaps = Inputs(spark, small).snapshots
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    current = None
    for d in dates + dates[-1:]:
        current = catalog.upsert_sizes(current, snaps.where(F.col("snapshot_date") == F.lit(d)))
    all_at_once = catalog.upsert_sizes(None, snaps)
    assert rows(current) == rows(all_at_once)


def test_size_classes_add_up_to_their_tier(spark, small):
    by_class = retention_jobs.policy_sweep_by_size_class(spark, small)
    sums = by_class.groupBy("tier_label", "policy").agg(
        F.sum("total_recalled").alias("r"), F.sum("total_freed").alias("f")
    )
    whole = reports.policy_choice_curve(retention_jobs.Sweep(Inputs(spark, small)).timeline).select(
        "tier_label", "policy", F.col("total_recalled").alias("r"), F.col("total_freed").alias("f")
    )
    assert rows(sums) == rows(whole)
    assert by_class.where(F.col("peak_disk") < F.col("peak_accessed")).count() == 0
