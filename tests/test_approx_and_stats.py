"""Approximate queries against exact answers, and the distributed exact quantile against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewise.operators.stats import exact_quantiles, quantile_column
from tapewise.plans import access_jobs, lag_jobs, retention_jobs
from tapewise.plans.inputs import Inputs


@pytest.fixture(scope="module")
def mid(data_root):
    return str(data_root / "sf0.01")


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    sizes = [("c", 997), ("d", 3000), *((f"n{n}", n) for n in range(1, 51))]
    rows = []
    for g, n in sizes:
        for _ in range(n):
            # Ties on purpose: a quarter of the values repeat a few levels.
            v = float(rng.choice([1.0, 2.5, 7.0])) if rng.random() < 0.25 else rng.gauss(50, 20)
            rows.append((g, v))
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], qs, accuracy=2000).collect()}
    for g, _ in sizes:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for q in qs:
            assert got[g][quantile_column(q)] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def _rank_ok(sorted_vals, est, q, slack):
    """The estimate is an observed value whose rank lies within slack * n of q * n."""
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, est, side="left")
    hi = np.searchsorted(sorted_vals, est, side="right")
    assert hi > lo, f"{est} is not an observed value"
    target = q * n
    return (lo - slack * n - 1) <= target <= (hi + slack * n)


def test_lag_quantiles_within_rank_error(spark, mid):
    approx = {r["tier_label"]: r for r in lag_jobs.lag_quantiles_approx(spark, mid).collect()}
    exact = lag_jobs.first_access_lags(spark, mid).groupBy("tier_label").agg(
        F.sort_array(F.collect_list("creation_delta_days")).alias("v")
    )
    for r in exact.collect():
        vals = np.array(r["v"])
        a = approx[r["tier_label"]]
        assert a["datasets"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            assert _rank_ok(vals, a[col], q, 0.01)


def test_recall_quantiles_within_rank_error(spark, mid):
    approx = {(r["tier_label"], r["policy"]): r for r in retention_jobs.recall_quantiles_approx(spark, mid).collect()}
    daily = retention_jobs.daily_recalled_bytes(spark, mid).groupBy("tier_label", "policy").agg(
        F.sort_array(F.collect_list("recalled_bytes")).alias("v")
    )
    for r in daily.collect():
        vals = np.array(r["v"])
        a = approx[(r["tier_label"], r["policy"])]
        assert a["days"] == len(vals)
        assert _rank_ok(vals, a["approx_median"], 0.5, 0.01)
        assert _rank_ok(vals, a["approx_p90"], 0.9, 0.01)


def test_distinct_datasets_within_error(spark, mid):
    approx = retention_jobs.distinct_datasets_read_approx(spark, mid)
    exact = access_jobs.weekly_access_bytes(spark, mid).select("tier_label", "week_ts", "n_datasets")
    joined = exact.join(approx, ["tier_label", "week_ts"], "full_outer").collect()
    assert all(r["n_datasets"] is not None and r["approx_datasets"] is not None for r in joined)
    errors = [abs(r["approx_datasets"] - r["n_datasets"]) / r["n_datasets"] for r in joined]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_frequent_datasets_meet_the_bounds(spark, mid):
    t = Inputs(spark, mid)
    from tapewise.operators import access

    counts = {r["d_dataset_id"]: r["n_reads"] for r in access.read_counts(t.reports, t.datasets, t.tiers).collect()}
    total = sum(counts.values())
    got = {r["d_dataset_id"]: r["approx_reads"] for r in access_jobs.frequent_datasets_approx(spark, mid).collect()}
    for ds, n in counts.items():
        if n >= 0.01 * total:
            assert ds in got
        if n < 0.009 * total:
            assert ds not in got
    for ds, est in got.items():
        assert abs(est - counts[ds]) <= 0.001 * total
