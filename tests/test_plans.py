"""Plans stay JVM-side and distributed: no Python UDF, no cartesian or nested-loop join,
no window over all rows in one partition, and scans read only the columns they need."""

from __future__ import annotations

import gzip
import json

import pytest

from tapewise.plans import access_jobs, catalog_jobs, classifier_jobs, lag_jobs, retention_jobs, retry_jobs
from tapewise.plans.inputs import Inputs
from tapewise.sources.tables import read_catalog_csv, read_job_reports_json

MODULES = [access_jobs, catalog_jobs, classifier_jobs, lag_jobs, retention_jobs, retry_jobs]

JOBS = [
    (m.__name__.rsplit(".", 1)[1], name, getattr(m, name))
    for m in MODULES
    for name in dir(m)
    if not name.startswith("_")
    and callable(getattr(m, name))
    and getattr(getattr(m, name), "__module__", "") == m.__name__
    and getattr(getattr(m, name), "__code__", None) is not None
    and getattr(m, name).__code__.co_varnames[:2] == ("spark", "root")
    and getattr(m, name).__code__.co_argcount == 2
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Ranks the rows left after a top-k limit, so its single-partition window sees at most k rows.
RANKS_TOP_K = {"top_read_datasets"}


def _lists_after(text: str) -> list[str]:
    """The bracketed lists that follow 'Window ' on a plan line, split at top level."""
    out, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                out.append(text[start:i])
    return out


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose list after the window expressions is an ordering, not a partitioning."""
    bad = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        lists = _lists_after(line.split("Window ", 1)[1])
        if len(lists) < 2 or " ASC " in lists[1].split(",")[0] + " " or " DESC " in lists[1].split(",")[0] + " ":
            bad.append(line.strip()[:200])
    return bad


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_is_distributed_and_jvm_side(spark, data_root, module, name, job):
    plan = plan_text(job(spark, str(data_root / "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word} in plan"
    if name not in RANKS_TOP_K:
        assert not unpartitioned_windows(plan), f"{name}: {unpartitioned_windows(plan)}"


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))
    part = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(plan_text(part))


def test_report_scan_reads_only_needed_fields(spark, data_root):
    t = Inputs(spark, str(data_root / "sf0.001"))
    plan = plan_text(t.reads)
    assert "CRAB_Workflow" not in plan and "ScheddName" not in plan
    assert "DESIRED_CMSDataset" in plan


def shuffled_rows(plan) -> list[str]:
    """The row type of every shuffle in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    children = plan.children()
    own = [plan.schema().simpleString()] if plan.nodeName() == "Exchange" else []
    return own + [row for i in range(children.size()) for row in shuffled_rows(children.apply(i))]


def test_payloads_are_not_shuffled_to_count_copies(spark, data_root):
    df = access_jobs.duplicate_job_reports(spark, str(data_root / "sf0.001"))
    rows = shuffled_rows(df._jdf.queryExecution().executedPlan())
    assert rows and not [r for r in rows if "struct<Status" in r]


def test_raw_json_lines_read_permissively(spark, scratch):
    folder = scratch / "2019" / "01" / "02"
    folder.mkdir(parents=True)
    # Made-up report lines; the third is deliberately broken.
    lines = [
        json.dumps({"data": {"Status": "Completed", "Type": "analysis", "JobUniverse": "5",
                             "DESIRED_CMSDataset": "/p/q/MINIAOD", "RecordTime": 1546387200000, "Extra": 1}}),
        json.dumps({"data": {"Status": "Idle"}}),
        '{"data": {',
    ]
    with gzip.open(folder / "reports.json.gz", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_job_reports_json(spark, str(scratch)).collect()
    assert {r["archive_day"] for r in rows} == {"2019/01/02"}
    assert sorted((r["data"]["Status"] or "", r["data"]["RecordTime"]) if r["data"] else ("", None) for r in rows) == [
        ("", None), ("Completed", 1546387200000), ("Idle", None)
    ]


def test_catalog_text_fails_on_a_bad_value_in_an_unused_column(spark, scratch):
    path = scratch / "tiers.csv"
    # Made-up catalog rows; the second has text where a number belongs.
    path.write_text('1,"A ""b"", c",1.5,null\n2,RAW,soon,x\n')
    table = read_catalog_csv(spark, str(path), "data_tiers")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        table.select("data_tier_name").collect()
    path.write_text('1,"A ""b"", c",1.5,null\n')
    assert [tuple(r) for r in read_catalog_csv(spark, str(path), "data_tiers").collect()] == [(1, 'A "b", c', 1.5, None)]
