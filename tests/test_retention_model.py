"""The retention model against hand-derived timelines and boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapewise.operators.retention import RetentionModel, no_grace_grid, policy_grid

WEEK = 604800
T0 = 2560 * WEEK
MB = 10**6

# An invented history of three datasets over seven weeks. With P = 2 a read keeps a dataset
# for its week and the next; with D = 2 so does its creation.
# The first P weeks are warm-up: what is read then counts as on disk, not as recalled.
SIZES = {101: 5, 102: 20, 103: 100}
READS = {101: [0, 1, 5], 102: [2, 4], 103: [2]}
CREATED = {103: 1}


def history(spark, label="ALL", n_weeks=7):
    weekly = spark.createDataFrame(
        [(label, i, T0 + WEEK * w, T0 + WEEK * w) for i, weeks in READS.items() for w in weeks],
        "tier_label string, d_dataset_id long, week_ts long, first_day_ts long",
    )
    creations = spark.createDataFrame(
        [(label, i, T0 + WEEK * w) for i, w in CREATED.items()],
        "tier_label string, d_dataset_id long, creation_week_ts long",
    )
    sizes = spark.createDataFrame([(i, s * MB) for i, s in SIZES.items()], "d_dataset_id long, dataset_size long")
    frames = spark.createDataFrame(
        [(label, T0, T0 + WEEK * (n_weeks - 1), n_weeks)],
        "tier_label string, frame_start long, frame_end long, n_weeks int",
    )
    return weekly, creations, sizes, frames


def series(timeline):
    rows = timeline.orderBy("week_index").collect()
    return (
        [r.accessed_bytes // MB for r in rows],
        [r.created_bytes // MB for r in rows],
        [r.recalled_bytes // MB for r in rows],
        [r.freed_bytes // MB for r in rows],
    )


def test_history_with_grace(spark):
    weekly, creations, sizes, frames = history(spark)
    timeline = RetentionModel(weekly, frames, sizes, policy_grid(frames, [2], grace=2), creations).timeline()
    assert series(timeline) == (
        [5, 5, 125, 120, 20, 25, 5],
        [0, 100, 0, 0, 0, 0, 0],
        [0, 0, 20, 0, 0, 5, 0],
        [0, 0, 0, 5, 100, 0, 20],
    )


def test_history_without_grace(spark):
    weekly, _, sizes, frames = history(spark)
    timeline = RetentionModel(weekly, frames, sizes, no_grace_grid(frames, [2])).timeline()
    # Without grace dataset 103 has to be recalled for its first read.
    assert series(timeline) == (
        [5, 5, 125, 120, 20, 25, 5],
        [0] * 7,
        [0, 0, 120, 0, 0, 5, 0],
        [0, 0, 0, 5, 100, 0, 20],
    )


def test_peak_recall_week(spark):
    weekly, creations, sizes, frames = history(spark)
    events = RetentionModel(weekly, frames, sizes, policy_grid(frames, [2], grace=2), creations).recall_events()
    per_day = events.groupBy("recall_day_ts").agg(F.sum("dataset_size").alias("b")).orderBy(F.desc("b")).first()
    assert per_day.b == 20 * MB and per_day.recall_day_ts == T0 + 2 * WEEK


# One dataset each, P = 2, D = 3 and a frame of weeks 0..11.
BOUNDARY_CASES = {
    "gap of P": (None, [4, 6], [4, 5, 6, 7], [], [4], [8]),
    "gap of P + 1": (None, [4, 7], [4, 5, 7, 8], [], [4, 7], [6, 9]),
    "read in creation week": (4, [4], [4, 5], [6], [4], [7]),
    "read as grace ends": (4, [7], [7, 8], [4, 5, 6], [], [9]),
    "read after grace": (4, [8], [8, 9], [4, 5, 6], [8], [7, 10]),
    "never read": (4, [], [], [4, 5, 6], [], [7]),
    "both expiries coincide": (4, [5], [5, 6], [4], [], [7]),
    "read before creation": (5, [4], [4, 5], [6, 7], [4], [8]),
    "ignored warm-up read": (None, [0, 3], [3, 4], [], [3], [5]),
    "expiry after the frame": (None, [11], [11], [], [11], []),
}


@pytest.mark.parametrize("case", sorted(BOUNDARY_CASES))
def test_boundary_cases(spark, case):
    created, reads, in_acc, in_cre, recalled, freed = BOUNDARY_CASES[case]
    weekly = spark.createDataFrame(
        [("ALL", 1, T0 + WEEK * w, T0 + WEEK * w) for w in reads],
        "tier_label string, d_dataset_id long, week_ts long, first_day_ts long",
    )
    creations = spark.createDataFrame(
        [] if created is None else [("ALL", 1, T0 + WEEK * created)],
        "tier_label string, d_dataset_id long, creation_week_ts long",
    )
    sizes = spark.createDataFrame([(1, 1)], "d_dataset_id long, dataset_size long")
    frames = spark.createDataFrame([("ALL", T0, T0 + WEEK * 11, 12)], "tier_label string, frame_start long, frame_end long, n_weeks int")
    model = RetentionModel(weekly, frames, sizes, policy_grid(frames, [2], grace=3), creations)
    rows = model.timeline().orderBy("week_index").collect()
    assert [r.week_index for r in rows if r.accessed_bytes] == in_acc
    assert [r.week_index for r in rows if r.created_bytes] == in_cre
    assert [r.week_index for r in rows if r.recalled_bytes] == recalled
    assert [r.week_index for r in rows if r.freed_bytes] == freed
    freed_events = sorted((r.week_ts - T0) // WEEK for r in model.free_events().collect())
    assert freed_events == freed
    recall_events = sorted((r.week_ts - T0) // WEEK for r in model.recall_events().collect())
    assert recall_events == recalled


def test_working_sets_are_disjoint_and_reasons(spark):
    weekly, creations, sizes, frames = history(spark)
    model = RetentionModel(weekly, frames, sizes, policy_grid(frames, [1, 2, 3], grace=3), creations)
    frees = model.free_events()
    totals = frees.groupBy("policy").agg(F.sum("dataset_size").alias("b"))
    timeline = model.timeline().groupBy("policy").agg(F.sum("freed_bytes").alias("b"))
    assert sorted(totals.collect()) == sorted(timeline.collect())
    assert {r.reason for r in frees.collect()} <= {"idle", "grace", "both"}
