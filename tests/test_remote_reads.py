"""Labels and features of remote reads on small tables, and the tree against its majority baseline."""

from __future__ import annotations

from tapewise.operators.remote_reads import CATEGORICAL, classify_groups, job_groups, job_remote_reads
from tapewise.plans import classifier_jobs
from tapewise.sources.schemas import JOB_REPORT_DDL, TABLE_DDL


def _report(rid, job, name="/x/y/AOD", site="T1_AA_One", day="2019/01/01"):
    # Made-up report of attempt 0 of a job.
    return (rid, day, {"Status": "Completed", "Type": "analysis", "DESIRED_CMSDataset": name, "CMSSite": site,
                       "CRAB_Workflow": "w", "CRAB_Id": job, "CRAB_Retry": 0, "RequestCpus": 1})


def test_jobs_are_labelled_by_their_known_file_reads(spark):
    reports = spark.createDataFrame(
        [_report("a", "1"), _report("a", "1", day="2019/01/02"), _report("b", "2"), _report("c", "3"), _report("d", "4"),
         _report("e", None), ("f", "2019/01/01", None)],
        JOB_REPORT_DDL,
    )
    reads = spark.createDataFrame(
        [(1, "w", "1", 0, "A", "B", 0, 10), (2, "w", "1", 0, "A", "B", 0, None), (3, "w", "1", 0, "A", "A", 0, 5),
         (4, "w", "2", 0, "A", "A", 0, 7), (5, "w", "3", 0, "A", None, 0, 7), (6, "w", "2", 1, "A", "B", 0, 7)],
        TABLE_DDL["file_reads"],
    )
    got = {r["record_id"]: (r["known_reads"], r["remote_reads"], r["remote_bytes"], r["reads_remotely"])
           for r in job_remote_reads(reports, reads).collect()}
    assert got == {"a": (3, 2, 10, True), "b": (1, 0, 0, False), "c": (0, 0, 0, None), "d": (0, 0, 0, None)}
    assert job_remote_reads(reports, reads).count() == 4


def test_groups_tell_where_the_dataset_is_stored(spark):
    jobs = spark.createDataFrame(
        [("/x/y/AOD", "T1_AA_One", 1, True), ("/x/y/AOD", "T1_AA_One", 1, True), ("/x/y/AOD", "T2_BB_Two", 1, None),
         ("/z/y/RAW", "T1_AA_One", 1, False), ("/new/y/RAW", None, None, None)],
        "DESIRED_CMSDataset string, CMSSite string, RequestCpus int, reads_remotely boolean",
    )
    datasets = spark.createDataFrame([(1, "/x/y/AOD", 10), (2, "/z/y/RAW", 20)],
                                     "d_dataset_id long, d_dataset string, d_data_tier_id long")
    tiers = spark.createDataFrame([(10, "AOD"), (20, "RAW")], "data_tier_id long, data_tier_name string")
    blocks = spark.createDataFrame(
        [(1, 1, "T1_AA_One_Disk", 5e9), (2, 1, "T1_AA_One_Tape", 5e9), (3, 2, None, 1e9)],
        "b_block_id long, b_dataset_id long, b_origin_site_name string, b_block_size double",
    )
    got = {(r["site"], r["tier_label"], r["placement"], r["reads_remotely"], r["jobs"])
           for r in job_groups(jobs, datasets, tiers, blocks).collect()}
    assert got == {
        ("T1_AA_One", "ADO", "here", True, 2),
        ("T2_BB_Two", "ADO", "elsewhere", None, 1),
        ("T1_AA_One", "REST", "unknown", False, 1),
        ("unknown", "unknown", "unknown", None, 1),
    }


def test_tree_learns_with_hundreds_of_sites(spark):
    rows = [(f"T2_{i}", "T2", "ADO", "here" if i % 2 else "elsewhere", 1.0, 1.0, 9.0, None if i % 5 == 0 else i % 2 == 0, 3)
            for i in range(600)]
    names = ", ".join(f"{c} string" for c in CATEGORICAL)
    groups = spark.createDataFrame(rows, f"{names}, request_cpus double, n_sites double, size_class double, reads_remotely boolean, jobs long")
    found = classify_groups(groups).collect()
    assert len(found) == 600
    learnt = [r for r in found if not r["held_out"] and r["reads_remotely"] is not None]
    assert learnt and all(r["predicted_remote"] == r["reads_remotely"] for r in learnt)


def test_tree_beats_majority_on_held_out_jobs(spark, data_root):
    groups = classifier_jobs.remote_read_classifier(spark, str(data_root / "sf0.01")).collect()
    held = [r for r in groups if r["held_out"] and r["reads_remotely"] is not None]
    jobs = sum(r["jobs"] for r in held)
    remote = sum(r["jobs"] for r in held if r["reads_remotely"])
    right = sum(r["jobs"] for r in held if r["reads_remotely"] == r["predicted_remote"])
    assert right > max(remote, jobs - remote)
