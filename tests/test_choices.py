"""Choosing policies and retries: against trying everything, and a chain solved by hand."""

from __future__ import annotations

import itertools
import random

import pytest

from tapewise.functions.columns import TIER_LABELS, reads_as_number
from tapewise.operators import policy_mix, retries
from tapewise.plans import disk_jobs, retry_jobs


@pytest.mark.parametrize("seed", range(6))
def test_best_mix_matches_trying_all(seed):
    chance = random.Random(seed)
    curves = {t: [(p, chance.randrange(1, 12), chance.randrange(12)) for p in range(1, 6)] for t in chance.sample(TIER_LABELS, 3)}
    labels = [t for t in TIER_LABELS if t in curves]
    want = []
    for pct in (1, 10, 40, 70, 100):
        budget = 47 * pct // 100
        mixes = itertools.product(*[curves[t] for t in labels])
        fitting = [(sum(c[2] for c in m), sum(c[1] for c in m), [c[0] for c in m], m) for m in mixes if sum(c[1] for c in m) <= budget]
        best = min(fitting)[3] if fitting else [(None, None, None)] * len(labels)
        want += [(pct, t, budget, *c) for t, c in zip(labels, best, strict=True)]
    assert policy_mix.best_mixes(curves, 47, (1, 10, 40, 70, 100)) == want


def test_retry_chain_solved_by_hand(spark):
    # Made-up jobs: code 1 leads to success, code 2 or giving up; code 2 to success or code 1; a missing code is given up.
    jobs = [[1.0, 0.0], [1.0, 2.0, 1.0], [2.0, 0.0], [1.0], [None], [0.0]]
    rows = [(f"r{j}-{k}", "w", str(j), k, 5, code) for j, codes in enumerate(jobs) for k, code in enumerate(codes)]
    rows.append(("r9", "w", "0", None, 5, 7.0))
    attempts = spark.createDataFrame(
        rows, "record_id string, CRAB_Workflow string, CRAB_Id string, CRAB_Retry int, RecordTime long, Chirp_CRAB3_Job_ExitCode double"
    )
    got = retries.retry_prospects(retries.attempt_steps(attempts).collect())
    # chance: a = 1/4 + b/4 and b = 1/2 + a/2; attempts: x = 1/2 + y/4 and y = 1 + x/2.
    assert [g[:4] for g in got] == [(1.0, 4, 2, 1), (2.0, 2, 0, 1), (None, 1, 1, 0)]
    assert [x for g in got for x in g[4:]] == pytest.approx([3 / 7, 6 / 7, 5 / 7, 10 / 7, 0, 0])
    assert retries.retry_prospects([]) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_choices_over_stored_tables(spark, data_root, folder):
    root = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} folder")
    mixed = disk_jobs.tier_policy_mix(spark, root).collect()
    recalled = [sum(r.total_recalled for r in mixed if r.budget_pct == b) for b in (75, 100)]
    assert mixed and recalled[0] >= recalled[1]
    paths = retry_jobs.retry_paths(spark, root).collect()
    assert paths and all(r.next_succeeded / r.attempts <= r.success_chance + 1e-12 <= 1 + 1e-9 for r in paths)


def test_numbers_in_text(spark):
    texts = ["5", " 5 ", "5.0", "5\n", "\n5", "5d", "NaN", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(reads_as_number("t")).collect()] == [5, 5, 5, None, None, None, None, None, None]
