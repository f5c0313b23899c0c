"""A disk of fixed size and the month-by-month study against plain versions on made-up histories."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tapewise.operators import finite_disk
from tapewise.operators.retention import RetentionModel, no_grace_grid
from tapewise.plans import incremental_jobs, retention_jobs
from tapewise.plans.access_jobs import archive_months
from tapewise.plans.inputs import Inputs

WEEK, T0 = 604_800, 1_528_329_600


def model(spark, reads, sizes, n):
    weekly = spark.createDataFrame(
        [("ALL", k, T0 + WEEK * w, T0 + WEEK * w) for k, weeks in reads.items() for w in weeks],
        "tier_label string, d_dataset_id long, week_ts long, first_day_ts long",
    )
    frames = spark.createDataFrame([("ALL", T0, T0 + WEEK * (n - 1), n)], "tier_label string, frame_start long, frame_end long, n_weeks int")
    return RetentionModel(weekly, frames, spark.createDataFrame(list(sizes.items()), "d_dataset_id long, dataset_size long"), no_grace_grid(frames))


def plain_disk(reads, sizes, n, quota_pct):
    quota = quota_pct * sum(sizes[k] for k in reads) // 100
    disk, rows = set(), []
    for i in range(n):
        now = {k for k, weeks in reads.items() if i in weeks}
        known = {k for k, weeks in reads.items() if min(weeks) < i}
        recalled, first = sum(sizes[k] for k in now & known - disk), sum(sizes[k] for k in now - known)
        upto, disk = 0, set()
        for k in sorted(now | known, key=lambda k: (-max(w for w in reads[k] if w <= i), sizes[k], k)):
            upto += sizes[k]
            if upto > quota:
                break
            disk.add(k)
        rows.append((quota, sum(sizes[k] for k in disk), recalled, first))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_finite_disk_matches_a_plain_simulation(spark, seed):
    chance = random.Random(seed)
    n = 12
    reads = {k: set(chance.sample(range(n), chance.randrange(1, 5))) for k in range(60)} | {99: {0, n - 1}}
    sizes = {k: chance.choice([0, 1, 5, 5, 6, 7, 100, 10**15]) if seed else 7 for k in reads}
    got = finite_disk.finite_disk_sweep(model(spark, reads, sizes, n).dataset_weeks()).orderBy("quota_pct", "week_ts").collect()
    want = [row for q in finite_disk.QUOTAS for row in plain_disk(reads, sizes, n, q)]
    assert [(r.quota_bytes, r.disk_bytes, r.recalled_bytes, r.first_read_bytes) for r in got] == want


def test_equal_histories_enter_the_policy_join_once(spark):
    reads = {k: {0, 3} if k % 2 else {1} for k in range(40)}
    assert model(spark, reads, dict.fromkeys(reads, 5), 5).histories().count() == 3


def test_months_add_up_to_one_run(spark, data_root, scratch):
    t = Inputs(spark, str(data_root / "sf0.001"))
    months = sorted((r.year, r.month) for r in archive_months(t.reports).collect())
    folder, spans = str(scratch / "study"), [months[5], months[5], months[1], months[6]]
    for month in spans:
        timeline = incremental_jobs.apply_month(t, folder, *month)
    days = F.substring("archive_day", 1, 7).isin([f"{y:04d}/{m:02d}" for y, m in spans])
    whole = Inputs(spark, str(data_root / "sf0.001"))
    whole.__dict__["reports"] = t.reports.where(days)
    want = retention_jobs.Sweep(whole).timeline
    assert sorted(map(tuple, timeline.collect())) == sorted(map(tuple, want.select(timeline.columns).collect()))
