"""Reads per site and week against a brute-force count over made-up reports."""

from __future__ import annotations

from collections import defaultdict

from tapewise.operators.access import site_week_reads
from tapewise.sources.schemas import SITE_REPORT_DDL

WEEK_MS = 604_800_000


def test_site_week_reads_brute_force(spark):
    # Made-up reports: a NULL site, a hot dataset, an unknown name, a name held by two catalog rows,
    # a non-analysis report and a universe written as ' 5'.
    rows = [
        ("r1", "2019/01/01", ("Completed", "analysis", "5", "/a/b/AOD", 1 * WEEK_MS + 5, "T1_X")),
        ("r2", "2019/01/01", ("Completed", "analysis", " 5", "/a/b/AOD", 1 * WEEK_MS + 9, "T1_X")),
        ("r3", "2019/01/01", ("Completed", "analysis", "5.0", "/a/b/AOD", 1 * WEEK_MS + 9, None)),
        ("r4", "2019/01/01", ("Completed", "analysis", "5", "/dup/x/RAW", 2 * WEEK_MS, "T2_Y")),
        ("r5", "2019/01/01", ("Completed", "analysis", "5", "/nobody/x/RAW", 2 * WEEK_MS, "T2_Y")),
        ("r6", "2019/01/01", ("Completed", "production", "5", "/a/b/AOD", 2 * WEEK_MS, "T2_Y")),
        ("r7", "2019/01/01", ("Completed", "analysis", "12", "/a/b/AOD", 2 * WEEK_MS, "T2_Y")),
    ]
    reports = spark.createDataFrame(
        [(a, b, dict(zip(["Status", "Type", "JobUniverse", "DESIRED_CMSDataset", "RecordTime", "CMSSite"], d)))
         for a, b, d in rows],
        SITE_REPORT_DDL,
    )
    datasets = spark.createDataFrame(
        [(1, "/a/b/AOD", 10), (2, "/dup/x/RAW", 20), (3, "/dup/x/RAW", 20)],
        "d_dataset_id long, d_dataset string, d_data_tier_id long",
    )
    tiers = spark.createDataFrame([(10, "AOD"), (20, "RAW")], "data_tier_id long, data_tier_name string")
    sizes = spark.createDataFrame([(1, 100), (2, None)], "d_dataset_id long, dataset_size long")
    got = {(r["site"], r["week_ts"]): (r["reports"], r["n_datasets"], r["bytes_read"])
           for r in site_week_reads(reports, datasets, tiers, sizes).collect()}

    names = defaultdict(list)
    for i, n, _ in [(1, "/a/b/AOD", 10), (2, "/dup/x/RAW", 20), (3, "/dup/x/RAW", 20)]:
        names[n].append(i)
    size = {1: 100, 2: 0, 3: 0}
    want_reports, want_ids = defaultdict(int), defaultdict(set)
    for _, _, (status, typ, uni, name, ms, site) in rows:
        if status != "Completed" or typ != "analysis" or float(uni.strip()) != 5.0 or name not in names:
            continue
        key = (site, (ms // WEEK_MS) * 604_800)
        want_reports[key] += 1
        want_ids[key].update(names[name])
    want = {k: (want_reports[k], len(want_ids[k]), sum(size[i] for i in want_ids[k])) for k in want_reports}
    assert got == want
