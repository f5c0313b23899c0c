"""The retention engine against a brute-force evaluation of the set definitions on random histories.

The brute force builds the weekly sets literally: the accessed set is the
union of reads over the last P weeks (from week M - P on), the created set
the creations of the last D weeks (from week M - D on) minus the accessed
set, and after warm-up the recalled and freed sets follow their formulas.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapewise.operators.retention import RetentionModel, no_grace_grid, policy_grid

WEEK = 604800
T0 = 1528329600


def union(sets, a, b):
    out = set()
    for i in range(max(a, 0), b + 1):
        out |= sets[i]
    return out


def brute_force(n, reads, created, sizes, p, d):
    m = max(p, d)
    A = [{k for k, ws in reads.items() if i in ws} for i in range(n)]
    C = [{k for k, c in created.items() if c == i} for i in range(n)]
    out = []
    for i in range(n):
        wa = union(A, max(i - p + 1, m - p), i)
        wc = union(C, max(i - d + 1, m - d), i) - wa if d else set()
        if i >= m:
            rec = A[i] - union(A, i - p, i - 1) - (union(C, i - d, i - 1) if d else set())
            grace_end = (C[i - d] - wa) if d else set()
            idle = (A[i - p] - wa - wc) if i - p >= 0 else set()
            fre = grace_end | idle
        else:
            rec, fre = set(), set()
        out.append(tuple(sum(sizes[k] for k in s) for s in (wa, wc, rec, fre)))
    return out


histories = st.integers(min_value=1, max_value=9).flatmap(
    lambda n: st.tuples(
        st.just(n),
        st.dictionaries(st.integers(1, 5), st.sets(st.integers(0, n - 1), max_size=n), max_size=5),
        st.dictionaries(st.integers(1, 6), st.integers(-2, n + 1), max_size=6),
        st.integers(1, 4),
        st.integers(1, 4),
    )
)


def _frames(spark, n):
    return spark.createDataFrame(
        [("ALL", T0, T0 + WEEK * (n - 1), n)], "tier_label string, frame_start long, frame_end long, n_weeks int"
    )


def _run(spark, n, reads, created, sizes, grid_of):
    weekly = spark.createDataFrame(
        [("ALL", k, T0 + WEEK * w, T0 + WEEK * w) for k, ws in reads.items() for w in ws],
        "tier_label string, d_dataset_id long, week_ts long, first_day_ts long",
    )
    frames = _frames(spark, n)
    sized = spark.createDataFrame(list(sizes.items()), "d_dataset_id long, dataset_size long")
    creations = None
    if created is not None:
        creations = spark.createDataFrame(
            [("ALL", k, T0 + WEEK * c) for k, c in created.items()],
            "tier_label string, d_dataset_id long, creation_week_ts long",
        )
    rows = RetentionModel(weekly, frames, sized, grid_of(frames), creations).timeline().orderBy("week_index").collect()
    return [(r.accessed_bytes, r.created_bytes, r.recalled_bytes, r.freed_bytes) for r in rows]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_engine_matches_set_definitions(spark, history):
    n, reads, created, p, d = history
    sizes = {k: 10 * k + 1 for k in range(1, 7)}
    got = _run(spark, n, reads, created, sizes, lambda f: policy_grid(f, [p], grace=d))
    assert got == brute_force(n, reads, created, sizes, p, d)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_engine_without_grace_matches_set_definitions(spark, history):
    n, reads, _, p, _ = history
    sizes = {k: 10 * k + 1 for k in range(1, 7)}
    got = _run(spark, n, reads, None, sizes, lambda f: no_grace_grid(f, [p]))
    assert got == brute_force(n, reads, {}, sizes, p, 0)
