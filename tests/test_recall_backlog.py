"""The recall backlog against a day-by-day queue evaluated in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tapewise.operators.reports import recall_backlog
from tapewise.plans import retention_jobs
from tapewise.plans.inputs import Inputs

DAY = 86_400


@pytest.mark.parametrize("fixed_cap", [2 * 10**11, None])
def test_backlog_matches_day_by_day_queue(spark, data_root, fixed_cap):
    root = str(data_root / "sf0.01")
    s = retention_jobs.Sweep(Inputs(spark, root))
    got = recall_backlog(s.daily, s.frames, s.grid, fixed_cap).collect()
    daily = defaultdict(int)
    for r in s.daily.collect():
        daily[(r["tier_label"], r["policy"], r["day_ts"])] += r["recalled_bytes"]
    frames = {r["tier_label"]: (r["frame_start"], r["frame_end"]) for r in s.frames.collect()}
    by_key = defaultdict(list)
    for r in got:
        by_key[(r["tier_label"], r["policy"])].append(r)
    assert by_key
    for (label, policy), rows in by_key.items():
        rows.sort(key=lambda r: r["day_ts"])
        start, end = frames[label]
        assert [r["day_ts"] for r in rows] == list(range(start, end + 7 * DAY, DAY))
        total = sum(daily[(label, policy, r["day_ts"])] for r in rows)
        cap = fixed_cap if fixed_cap is not None else math.ceil(total / len(rows))
        queue = 0
        for r in rows:
            queue = max(0, queue + daily[(label, policy, r["day_ts"])] - cap)
            assert r["backlog_bytes"] == queue
            assert r["cap_bytes"] == cap
            assert r["recalled_bytes"] == daily[(label, policy, r["day_ts"])]
