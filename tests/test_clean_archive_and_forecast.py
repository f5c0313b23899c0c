"""The clean report archive, datasets worth copying and the reread forecast on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tapewise.operators import access, forecast
from tapewise.operators.remote_reads import site_copy_plan
from tapewise.plans import disk_jobs
from tapewise.plans.access_jobs import clean_archive
from tapewise.plans.inputs import Inputs
from tapewise.sources.schemas import JOB_REPORT_DDL, TABLE_DDL

WEEK, T0 = 604_800, 1_528_329_600
MAY_31, JUNE_1 = 1_559_347_199_999, 1_559_347_200_000


def report(rid, day, **fields):
    return rid, day, {"Status": "Completed", "Type": "analysis", "JobUniverse": "5", **fields}


def test_each_report_is_kept_once_under_the_month_it_ended_in(spark, scratch):
    rows = [
        report("a", "2019/06/02", RecordTime=MAY_31),
        report("a", "2019/06/01", RecordTime=MAY_31),
        report("a", "2019/06/01", RecordTime=MAY_31, CMSSite=" T2 "),
        report("b", "2019/06/01", RecordTime=JUNE_1, JobUniverse=None),
        report("c", "2019/06/01", RecordTime=JUNE_1, JobUniverse="five"),
        report("d", "2019/06/01"),
        ("e", "2019/06/01", None),
    ]
    reports = spark.createDataFrame(rows, JOB_REPORT_DDL)
    folder = str(scratch / "archive")
    want = [
        (2019, 5, "a", "2019/06/01", 1, " T2 "),
        (2019, 5, "a", "2019/06/01", 2, None),
        (2019, 6, "b", "2019/06/01", 1, None),
    ]
    for _ in range(2):
        clean = clean_archive(reports, folder)
        got = [(r.year, r.month, r.record_id, r.archive_day, r.copies, r.CMSSite) for r in clean.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
        apart = spark.read.parquet(f"{folder}/quarantined").collect()
        assert sorted((r.record_id, r.reason) for r in apart) == [("c", "bad_universe"), ("d", "no_record_time"), ("e", "no_payload")]
    assert clean_archive(reports.limit(0), folder).count() == 0


def test_copies_agree_when_every_field_does(spark):
    code = "Chirp_CRAB3_Job_ExitCode"
    rows = [
        ("a", "2019/06/01", None),
        ("a", "2019/06/01", {}),
        ("a", "2019/06/02", {"Status": "null"}),
        ("b", "2019/06/01", {"Status": "x"}),
        ("b", "2019/06/01", {"Type": "x"}),
        ("c", "2019/06/01", {code: 0.0}),
        ("c", "2019/06/02", {code: -0.0}),
        ("d", "2019/06/01", None),
        ("d", "2019/06/01", None),
        ("e", "2019/06/01", {"Status": "x"}),
    ]
    got = access.duplicate_reports(spark.createDataFrame(rows, JOB_REPORT_DDL)).collect()
    assert sorted(tuple(r) for r in got) == [("a", 3, 3, 2), ("b", 2, 2, 1), ("c", 2, 1, 2), ("d", 2, 1, 1)]


def test_the_clean_archive_has_the_same_reads(spark, data_root, scratch):
    t = Inputs(spark, str(data_root / "sf0.001"))
    clean = clean_archive(t.full_reports, str(scratch / "archive"))
    again = clean.select("record_id", "archive_day", F.struct("Status", "Type", "JobUniverse", "DESIRED_CMSDataset", "RecordTime").alias("data"))
    want, got = (access.daily_reads(r, t.datasets, t.tiers) for r in (t.reports, again))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_only_copies_smaller_than_the_remote_reads_pay_off(spark):
    job = {"CRAB_Workflow": "w", "CRAB_Id": "1", "CRAB_Retry": 0}
    reports = spark.createDataFrame(
        [report("a", "d", DESIRED_CMSDataset="/small", **job), report("b", "d", DESIRED_CMSDataset="/small", **job),
         report("c", "d", DESIRED_CMSDataset="/large", **job), report("d", "d", DESIRED_CMSDataset="/empty", **job), ("e", "d", None)],
        JOB_REPORT_DDL,
    )
    reads = spark.createDataFrame(
        [(1, "w", "1", 0, "A", "B", 0, 60), (2, "w", "1", 0, "A", "C", 0, 41), (3, "w", "1", 0, "A", "B", 0, None), (4, "w", "1", 0, "A", "A", 0, 900),
         (5, "w", "1", 0, "D", "B", 0, 100), (6, "w", "1", 0, None, "B", 0, 900), (7, "w", None, 0, "A", "B", 0, 900), (8, "w", "2", 0, "A", "B", 0, 900)],
        TABLE_DDL["file_reads"],
    )
    sizes = spark.createDataFrame([(1, "/small", 100), (2, "/large", 101), (3, "/empty", 0)], "d_dataset_id long, d_dataset string, dataset_size long")
    assert [tuple(r) for r in site_copy_plan(reports, reads, sizes).collect()] == [("A", 1, 3, 101, 100, 1)]


def history(spark, reads, n):
    sliced = spark.createDataFrame(
        [("ALL", k, T0 + WEEK * w) for k, weeks in reads.items() for w in weeks], "tier_label string, d_dataset_id long, week_ts long"
    )
    return sliced, spark.createDataFrame([("ALL", T0, n)], "tier_label string, frame_start long, n_weeks int")


def test_forecast_rows_match_a_plain_loop_and_ignore_later_reads(spark):
    chance, n = random.Random(5), 40
    reads = {k: set(chance.sample(range(n), chance.randrange(1, 9))) for k in range(50)} | {98: {n - 1}, 99: {0}}
    got = {(r.week_ts, r.d_dataset_id): r for r in forecast.reread_forecast(*history(spark, reads, n)).collect()}
    want = {
        (T0 + WEEK * i, k): (i - max(w for w in weeks if w <= i), any(i < w <= i + 6 for w in weeks))
        for i in range(n - 18, n - 6)
        for k, weeks in reads.items()
        if min(weeks) <= i
    }
    assert {k: (r.idle_weeks, r.reread) for k, r in got.items()} == want
    assert all(0 < r.p_reread < 1 for r in got.values())

    # Reads after the first forecast week change no chance given in that week.
    first = n - 18
    cut = {k: {w for w in weeks if w <= first} for k, weeks in reads.items()}
    cut = {k: weeks for k, weeks in cut.items() if weeks}
    same = [r for r in forecast.reread_forecast(*history(spark, cut, n)).collect() if r.week_ts == T0 + WEEK * first]
    assert same and all(r.p_reread == got[r.week_ts, r.d_dataset_id].p_reread for r in same)


def test_short_histories_have_rows_but_no_chance(spark):
    rows = forecast.reread_forecast(*history(spark, {1: {0, 3}, 2: {5}}, 9)).collect()
    assert sorted((r.week_ts - T0, r.d_dataset_id, r.reread, r.p_reread) for r in rows) == [
        (0, 1, True, None), (WEEK, 1, True, None), (2 * WEEK, 1, True, None)
    ]
    assert forecast.reread_forecast(*history(spark, {1: {0}}, 6)).count() == 0


def test_forecast_beats_the_overall_share(spark, data_root):
    root = str(data_root / "sf0.01")
    rows = disk_jobs.reread_forecast(spark, root).collect()
    t = Inputs(spark, root)
    known = forecast.dataset_weeks(t.sliced.where("tier_label = 'ALL'"), t.frames.where("tier_label = 'ALL'")).where("is_known")
    share = known.agg(F.avg(F.col("reread").cast("int"))).first()[0]
    assert len(rows) >= 1000
    error, plain = (sum((p(r) - r.reread) ** 2 for r in rows) / len(rows) for p in (lambda r: r.p_reread, lambda r: share))
    assert error < 0.95 * plain
