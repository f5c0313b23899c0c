"""Restore capacity against a day-by-day queue, and the deletion schedule against the sweep's last week."""

from __future__ import annotations

from collections import defaultdict

from tapewise.operators.reports import restore_capacity
from tapewise.plans import retention_jobs


def _peak(recalls: list[int], capacity: int) -> int:
    waiting = peak = 0
    for recalled in recalls:
        waiting = max(0, waiting + recalled - capacity)
        peak = max(peak, waiting)
    return peak


def test_capacity_is_the_smallest_that_is_enough(spark):
    histories = {1: [0, 10, 0, 0], 2: [5, 5, 5, 5], 3: [0, 0, 0], 4: [9, 0, 9, 9, 0, 0, 1], 5: [3 * 10**17, 0, 10**17 + 1], 6: [1]}
    rows = [("ALL", policy, day, r) for policy, recalls in histories.items() for day, r in enumerate(recalls)]
    table = spark.createDataFrame(rows, "tier_label string, policy int, day_ts long, recalled_bytes long")
    found = {r["policy"]: r for r in restore_capacity(table).collect()}
    assert set(found) == set(histories)
    for policy, recalls in histories.items():
        row, total, days = found[policy], sum(recalls), len(recalls)
        assert (row["days"], row["total_recalled"]) == (days, total)
        assert row["peak_backlog_bytes"] == _peak(recalls, row["capacity_bytes"])
        if total == 0:
            assert row["capacity_bytes"] == 0
            continue
        assert _peak(recalls, row["capacity_bytes"]) * days < total
        assert row["capacity_bytes"] == 0 or _peak(recalls, row["capacity_bytes"] - 1) * days >= total


def test_schedule_adds_up_to_the_last_week_of_the_sweep(spark, data_root):
    root = str(data_root / "sf0.01")
    last = {}
    for r in retention_jobs.retention_policy_sweep(spark, root).orderBy("week_ts").collect():
        last[(r["tier_label"], r["policy"])] = (r["week_ts"], r["accessed_bytes"] + r["created_bytes"])
    held, seen = defaultdict(int), set()
    for r in retention_jobs.deletion_schedule(spark, root).collect():
        key = (r["tier_label"], r["policy"])
        assert (*key, r["d_dataset_id"]) not in seen
        seen.add((*key, r["d_dataset_id"]))
        held[key] += r["dataset_size"]
        assert r["delete_week_ts"] > last[key][0]
        if r["last_read_week_ts"] is not None:
            assert last[key][0] >= r["last_read_week_ts"] > last[key][0] - r["policy"] * 604_800
    assert held == {key: size for key, (_, size) in last.items() if size or key in held}
