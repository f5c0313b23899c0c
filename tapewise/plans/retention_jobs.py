"""Jobs over the retention model: policy sweeps, their events and reports.

Every function takes ``(spark, root)`` and returns a DataFrame. All slices
(MINI, NANO, ADO, REST and ALL) and all policies of a job are evaluated in
one Spark plan; the policy grid is a small broadcast table, so adding
policies multiplies rows, not jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions.columns import size_class
from tapewise.operators import access, reports, retention
from tapewise.operators.access import CLASS
from tapewise.operators.lags import typical_lag
from tapewise.plans.access_jobs import merge_monthly_sets, monthly_daily_sets
from tapewise.plans.inputs import Inputs
from tapewise.plans.lag_jobs import LAGS_CTE, lag_table
from tapewise.plans.sql_common import with_reads
from tapewise.session import new_run_dir
from tapewise.sources.schemas import SITE_REPORT_DDL
from tapewise.sources.sinks import write_table
from tapewise.sources.tables import read_table

POLICIES = (1, 3, 6, 12)
GRACE = 7

SWEEP_COLUMNS = [
    "tier_label",
    "policy",
    "week_ts",
    "week_index",
    "is_warmup",
    "accessed_bytes",
    "created_bytes",
    "recalled_bytes",
    "freed_bytes",
]


class Sweep:
    """One policy sweep over the inputs of a data folder.

    ``with_grace`` False gives the model without creations or grace.
    """

    def __init__(
        self,
        t: Inputs,
        policies: Sequence[int] = POLICIES,
        grace: int = GRACE,
        with_grace: bool = True,
        modes: Sequence[str] = ("d",),
        grace_by_slice: DataFrame | None = None,
    ) -> None:
        # The distinct (dataset, day) reads feed the weekly reads, the frames
        # and the days with a read; they are stored once so that no branch
        # rescans the report archive.
        t.keep_reads()
        self.t = t
        weekly, frames, creations = retention.sweep_inputs(t.reads, t.dates if with_grace else None)
        self.frames = frames
        if with_grace:
            self.grid = retention.policy_grid(frames, tuple(policies), grace, modes, grace_by_slice)
        else:
            self.grid = retention.no_grace_grid(frames, tuple(policies))
        self.model = retention.RetentionModel(weekly, frames, t.sizes, self.grid, creations).materialize()

    @cached_property
    def timeline(self) -> DataFrame:
        return self.model.timeline()

    @cached_property
    def recalls(self) -> DataFrame:
        return self.model.recall_events()

    @cached_property
    def daily(self) -> DataFrame:
        return reports.daily_recalled_bytes(self.recalls, reports.active_days(self.t.sliced), self.grid)

    @cached_property
    def peaks(self) -> DataFrame:
        return reports.peak_recall_day(self.daily)

    @cached_property
    def report(self) -> DataFrame:
        return reports.policy_report(self.timeline, self.peaks)


def sweep_rows(timeline: DataFrame) -> DataFrame:
    return timeline.select(*SWEEP_COLUMNS)


def retention_policy_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Weekly working sets, recalled and freed bytes of policies 1, 3, 6, 12 with a 7-week grace.

    The timeline of every slice and policy is computed in one plan and
    stored as Parquet; the stored table is returned.
    """
    s = Sweep(Inputs(spark, root))
    path = write_table(sweep_rows(s.timeline), new_run_dir(spark, "policy_timeline"))
    return spark.read.parquet(path)


def policy_timeline_v1(spark: SparkSession, root: str) -> DataFrame:
    """The deletion-policy timeline without a grace period for new datasets."""
    s = Sweep(Inputs(spark, root), with_grace=False)
    return s.timeline.select(
        "tier_label", "policy", "week_ts", "week_index", "is_warmup", "accessed_bytes", "recalled_bytes", "freed_bytes"
    )


def recall_events(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset recall of the policy sweep with the first day it was read that week."""
    s = Sweep(Inputs(spark, root))
    return s.recalls.select("tier_label", "policy", "week_ts", "d_dataset_id", "dataset_size", "recall_day_ts")


def free_events(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset leaving disk in the policy sweep, and whether idle time or grace removed it."""
    s = Sweep(Inputs(spark, root))
    return s.model.free_events().select("tier_label", "policy", "week_ts", "d_dataset_id", "dataset_size", "reason")


def daily_recalled_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes recalled from tape on each day with a read, per slice and policy."""
    return Sweep(Inputs(spark, root)).daily


def peak_recall_day(spark: SparkSession, root: str) -> DataFrame:
    """The day with most bytes recalled per slice and policy."""
    return Sweep(Inputs(spark, root)).peaks


def total_disk_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak total disk per policy, stacking the accessed and created working sets."""
    return reports.total_disk_peak(Sweep(Inputs(spark, root)).timeline)


def grace_variant_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The sweep with the grace as 7 weeks, policy plus 7, and the larger of policy and 7."""
    s = Sweep(Inputs(spark, root), modes=("d", "p_plus_d", "max_p_d"))
    return s.timeline.select(
        "tier_label",
        "policy",
        "grace_mode",
        "week_ts",
        "grace_weeks",
        "week_index",
        "is_warmup",
        "accessed_bytes",
        "created_bytes",
        "recalled_bytes",
        "freed_bytes",
    )


def new_vs_recalled(spark: SparkSession, root: str) -> DataFrame:
    """No-grace recalls split into first reads of new datasets and true recalls."""
    t = Inputs(spark, root)
    s = Sweep(t, with_grace=False)
    return reports.new_vs_recalled(s.recalls, t.datasets, s.timeline, GRACE)


def never_read_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets created within their tier's studied frame that no analysis job read."""
    t = Inputs(spark, root)
    labelled = t.dates.where(F.col("creation_week_ts").isNotNull()).withColumn(
        "tier_label", F.element_at(F.array(*[F.lit(x) for x in ("MINI", "NANO", "ADO", "REST")]), F.col(CLASS) + 1)
    )
    in_frame = labelled.join(F.broadcast(t.frames), "tier_label", "inner").where(
        F.col("creation_week_ts").between(F.col("frame_start"), F.col("frame_end"))
    )
    unread = in_frame.join(t.reads.select("d_dataset_id"), "d_dataset_id", "left_anti")
    return unread.join(t.sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left").select(
        "d_dataset_id", "tier_label", "creation_week_ts", "dataset_size"
    )


def save_report(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Store a policy report with its array columns and return it as read back."""
    path = write_table(report, new_run_dir(spark, "policy_report"))
    return spark.read.parquet(path)


def policy_report(spark: SparkSession, root: str) -> DataFrame:
    """One saved record per slice and policy with the weekly series as arrays, peaks and totals."""
    return save_report(spark, Sweep(Inputs(spark, root)).report)


def policy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readable peak daily recall and its date, peak working sets and totals per slice and policy."""
    return reports.policy_summary(Sweep(Inputs(spark, root)).report)


def policy_summary_v1(spark: SparkSession, root: str) -> DataFrame:
    """The readable summary of the model without grace."""
    s = Sweep(Inputs(spark, root), with_grace=False)
    return reports.policy_summary_no_grace(s.timeline, s.peaks)


def metric_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Weekly recalled petabytes as a table of weeks by policy, for plotting."""
    return reports.metric_by_policy(Sweep(Inputs(spark, root)).timeline, "recalled_bytes", POLICIES)


def recall_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th percentile and maximum of weekly recalled bytes after warm-up."""
    return reports.recall_quantiles(Sweep(Inputs(spark, root)).timeline)


def recall_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of daily recalled bytes."""
    return reports.recall_quantiles_approx(Sweep(Inputs(spark, root)).daily)


def policy_choice_curve(spark: SparkSession, root: str) -> DataFrame:
    """Disk against tape recalls for every policy from 1 to 12 idle weeks."""
    s = Sweep(Inputs(spark, root), policies=tuple(range(1, 13)))
    return reports.policy_choice_curve(s.timeline)


def policy_budget_search(spark: SparkSession, root: str) -> DataFrame:
    """Per slice, the longest policy up to 52 weeks whose peak disk fits half the bytes ever read."""
    t = Inputs(spark, root)
    s = Sweep(t, policies=tuple(range(1, 53)))
    curve = reports.policy_choice_curve(s.timeline)
    return reports.policy_budget_search(curve, reports.bytes_ever_read(t.sliced, t.sizes))


def reaccess_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive read weeks of a dataset, per slice."""
    return reports.reaccess_gaps(Inputs(spark, root).sliced)


def distinct_datasets_read_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct datasets read per week and slice."""
    return reports.approx_distinct_per_week(Inputs(spark, root).sliced)


def lag_informed_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The sweep with each tier's grace taken from its 90th-percentile first-access lag."""
    t = Inputs(spark, root)
    grace = typical_lag(lag_table(t)).select("tier_label", "grace_weeks")
    s = Sweep(t, grace_by_slice=grace)
    return s.timeline.select(
        "tier_label",
        "policy",
        "week_ts",
        "grace_weeks",
        "week_index",
        "is_warmup",
        "accessed_bytes",
        "created_bytes",
        "recalled_bytes",
        "freed_bytes",
    )


def recall_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Bytes the policy sweep recalls per week and computing site, for policies 1, 3, 6, 12 with grace 7.

    A recall counts at every site that read the dataset on its recall day; reads that name
    no site are a group of their own.
    """
    t = Inputs(spark, root)
    s = Sweep(t)
    reports_with_site = read_table(spark, root, "job_reports", SITE_REPORT_DDL)
    sites = access.site_days(reports_with_site, t.datasets, t.tiers)
    return reports.recalls_by_site(s.recalls, sites).select(
        "tier_label", "policy", "week_ts", "site", "recalls", "recalled_bytes"
    )


def recall_queue_depth(spark: SparkSession, root: str) -> DataFrame:
    """Bytes waiting for tape restore at the end of each frame day, tape restoring each slice and
    policy's average daily recall.

    Policies 1, 3, 6, 12 with grace 7; recalls are placed on their first
    read day, as in the daily recalled bytes.
    """
    s = Sweep(Inputs(spark, root))
    return reports.recall_backlog(s.daily, s.frames, s.grid)


def restore_capacity_search(spark: SparkSession, root: str) -> DataFrame:
    """The smallest daily tape-restore capacity that keeps the backlog under one day of recalls.

    Per slice and policy (1, 3, 6, 12 with grace 7), to size the tape drives a policy needs.
    """
    s = Sweep(Inputs(spark, root))
    return reports.restore_capacity(reports.recalls_every_day(s.daily, s.frames, s.grid))


def deletion_schedule(spark: SparkSession, root: str) -> DataFrame:
    """What each policy holds on disk when the history ends, and when it would go if never read again."""
    return Sweep(Inputs(spark, root)).model.deletion_schedule()


# -- end-to-end study ---------------------------------------------------------


def reads_from_daily(daily: DataFrame) -> DataFrame:
    """Stored daily access sets back to one row per (dataset, day)."""
    return daily.select("day_ts", "week_ts", CLASS, F.explode("datasets_set").alias("d_dataset_id"))


class StoredInputs(Inputs):
    """Inputs whose reads, sizes and dates come from tables stored by an earlier stage."""

    def __init__(self, spark: SparkSession, root: str, daily: DataFrame, sizes: DataFrame, dates: DataFrame) -> None:
        super().__init__(spark, root)
        self.__dict__["reads"] = reads_from_daily(daily)
        self.__dict__["_reads_stored"] = True
        self.__dict__["sizes"] = sizes
        self.__dict__["dates"] = dates


def run_retention_study(
    spark: SparkSession,
    root: str,
    output: str,
    months: Sequence[tuple[int, int]] | None = None,
    policies: Sequence[int] = POLICIES,
    grace: int = GRACE,
) -> DataFrame:
    """From raw job reports and the catalog to the policy summary, storing every stage.

    Stages are stored under ``output`` as ``daily_access``, ``dataset_sizes``,
    ``dataset_dates``, ``policy_timeline`` and ``policy_report``; each later
    stage reads the stored table of the one before, so lineage stays short
    and a lost executor recomputes at most one stage. A rerun into the same
    ``output`` replaces every stage's table.
    """
    t = Inputs(spark, root)
    out = output.rstrip("/")

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out}/{name}", replace=True))

    if months is None:
        daily_rows = access.daily_access_sets(t.reads)
    else:
        daily_rows = merge_monthly_sets(monthly_daily_sets(t.reports, t.datasets, t.tiers, months))
    daily = store(daily_rows, "daily_access")
    sizes = store(t.sizes, "dataset_sizes")
    dates = store(t.dates, "dataset_dates")
    stored = StoredInputs(spark, root, daily, sizes, dates)
    s = Sweep(stored, policies=policies, grace=grace)
    timeline = store(sweep_rows(s.timeline), "policy_timeline")
    peaks = reports.peak_recall_day(s.daily)
    report = store(reports.policy_report(timeline, peaks), "policy_report")
    return reports.policy_summary(report)


def retention_study_run(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end run over all archive months with policies 1, 3, 6, 12 and a 7-week grace."""
    return run_retention_study(spark, root, new_run_dir(spark, "retention_study"))


# -- reference SQL ------------------------------------------------------------
#
# The reference statements build the weekly sets of the retention model
# literally, one (slice, policy, week, dataset) row per member: WA, WC,
# the recalled set and the two freed sets, then sum their sizes.


def sweep_sql_ctes(
    policies: Sequence[int],
    grace: str = "7",
    with_grace: bool = True,
    grace_by_tier: str | None = None,
) -> str:
    """Common table expressions ending in ``tl``, the timeline, plus the set tables behind it.

    ``grace`` is an SQL expression of ``P`` (the policy) and ``G0`` (the base
    grace, 7 or the tier's value from ``grace_by_tier``, a query returning
    tier_label and grace_weeks).
    """
    pol = ", ".join(f"({p})" for p in policies)
    base = "coalesce(gt.grace_weeks, 7)" if grace_by_tier else "7"
    gt_join = f"LEFT JOIN ({grace_by_tier}) gt ON gt.tier_label = f.tier_label" if grace_by_tier else ""
    d_expr = grace if with_grace else "0"
    m_expr = "greatest(P, D)" if with_grace else "P"
    created = (
        """
C AS (
  SELECT x.tier_label, d.d_dataset_id, CAST((d.creation_week_ts - f.frame_start) / 604800 AS INTEGER) AS c
  FROM dates d
  JOIN (SELECT cls, tier_label FROM lbl UNION ALL SELECT cls, 'ALL' FROM lbl) x ON x.cls = d.data_data_tier_name_class
  JOIN frames f ON f.tier_label = x.tier_label
  WHERE d.creation_week_ts BETWEEN f.frame_start AND f.frame_end
),"""
        if with_grace
        else """
C AS (SELECT CAST(NULL AS VARCHAR) AS tier_label, CAST(NULL AS BIGINT) AS d_dataset_id, CAST(NULL AS INTEGER) AS c WHERE false),"""
    )
    return f"""
A AS (
  SELECT DISTINCT s.tier_label, s.d_dataset_id, CAST((s.week_ts - f.frame_start) / 604800 AS INTEGER) AS w
  FROM sl s JOIN frames f USING (tier_label)
),{created}
pol AS (SELECT * FROM (VALUES {pol}) AS v(P)),
g0 AS (
  SELECT f.tier_label, f.frame_start, f.n_weeks, p.P, {base} AS G0
  FROM frames f {gt_join}, pol p
),
g1 AS (SELECT g0.*, CAST({d_expr} AS INTEGER) AS D FROM g0),
g AS (SELECT g1.*, {m_expr} AS M FROM g1),
wk AS (SELECT g.*, CAST(t.i AS INTEGER) AS i FROM g, range(0, g.n_weeks) AS t(i)),
WA AS (
  SELECT DISTINCT wk.tier_label, wk.P, wk.i, a.d_dataset_id
  FROM wk JOIN A a ON a.tier_label = wk.tier_label AND a.w BETWEEN greatest(wk.i - wk.P + 1, wk.M - wk.P) AND wk.i
),
WC AS (
  SELECT wk.tier_label, wk.P, wk.i, c.d_dataset_id
  FROM wk JOIN C c ON c.tier_label = wk.tier_label AND c.c BETWEEN greatest(wk.i - wk.D + 1, wk.M - wk.D) AND wk.i
  EXCEPT SELECT * FROM WA
),
REC AS (
  SELECT DISTINCT wk.tier_label, wk.P, wk.i, a.d_dataset_id
  FROM wk JOIN A a ON a.tier_label = wk.tier_label AND a.w = wk.i
  WHERE wk.i >= wk.M
    AND NOT EXISTS (SELECT 1 FROM A b WHERE b.tier_label = a.tier_label AND b.d_dataset_id = a.d_dataset_id
                    AND b.w BETWEEN greatest(wk.i - wk.P, 0) AND wk.i - 1)
    AND NOT EXISTS (SELECT 1 FROM C c WHERE c.tier_label = a.tier_label AND c.d_dataset_id = a.d_dataset_id
                    AND c.c BETWEEN greatest(wk.i - wk.D, 0) AND wk.i - 1)
),
FG AS (
  SELECT wk.tier_label, wk.P, wk.i, c.d_dataset_id
  FROM wk JOIN C c ON c.tier_label = wk.tier_label AND c.c = wk.i - wk.D WHERE wk.i >= wk.M
  EXCEPT SELECT * FROM WA
),
FI AS (
  (SELECT wk.tier_label, wk.P, wk.i, a.d_dataset_id
   FROM wk JOIN A a ON a.tier_label = wk.tier_label AND a.w = wk.i - wk.P WHERE wk.i >= wk.M
   EXCEPT SELECT * FROM WA)
  EXCEPT SELECT * FROM WC
),
FR AS (SELECT * FROM FG UNION SELECT * FROM FI),
sz AS (SELECT d_dataset_id, coalesce(dataset_size, 0) AS s FROM sizes),
tot AS (
  SELECT 'a' AS k, x.tier_label, x.P, x.i, sum(coalesce(sz.s, 0)) AS b FROM WA x LEFT JOIN sz USING (d_dataset_id) GROUP BY ALL
  UNION ALL SELECT 'c', x.tier_label, x.P, x.i, sum(coalesce(sz.s, 0)) FROM WC x LEFT JOIN sz USING (d_dataset_id) GROUP BY ALL
  UNION ALL SELECT 'r', x.tier_label, x.P, x.i, sum(coalesce(sz.s, 0)) FROM REC x LEFT JOIN sz USING (d_dataset_id) GROUP BY ALL
  UNION ALL SELECT 'f', x.tier_label, x.P, x.i, sum(coalesce(sz.s, 0)) FROM FR x LEFT JOIN sz USING (d_dataset_id) GROUP BY ALL
),
tl AS (
  SELECT wk.tier_label, CAST(wk.P AS INTEGER) AS policy, wk.D AS grace_weeks,
         wk.frame_start + CAST(wk.i AS BIGINT) * 604800 AS week_ts, wk.i AS week_index, wk.i < wk.M AS is_warmup,
         CAST(coalesce(sum(t.b) FILTER (WHERE t.k = 'a'), 0) AS BIGINT) AS accessed_bytes,
         CAST(coalesce(sum(t.b) FILTER (WHERE t.k = 'c'), 0) AS BIGINT) AS created_bytes,
         CAST(coalesce(sum(t.b) FILTER (WHERE t.k = 'r'), 0) AS BIGINT) AS recalled_bytes,
         CAST(coalesce(sum(t.b) FILTER (WHERE t.k = 'f'), 0) AS BIGINT) AS freed_bytes
  FROM wk LEFT JOIN tot t ON t.tier_label = wk.tier_label AND t.P = wk.P AND t.i = wk.i
  GROUP BY wk.tier_label, wk.P, wk.D, wk.frame_start, wk.i, wk.M
),
recalls AS (
  SELECT x.tier_label, CAST(x.P AS INTEGER) AS policy, wk.frame_start + CAST(x.i AS BIGINT) * 604800 AS week_ts,
         x.d_dataset_id, CAST(coalesce(sz.s, 0) AS BIGINT) AS dataset_size
  FROM REC x JOIN wk ON wk.tier_label = x.tier_label AND wk.P = x.P AND wk.i = x.i
  LEFT JOIN sz USING (d_dataset_id)
),
recall_days AS (
  SELECT rc.*, (SELECT min(s.day_ts) FROM sl s WHERE s.tier_label = rc.tier_label
                AND s.d_dataset_id = rc.d_dataset_id AND s.week_ts = rc.week_ts) AS recall_day_ts
  FROM recalls rc
),
daily AS (
  SELECT ad.tier_label, CAST(p.P AS INTEGER) AS policy, ad.day_ts, ad.week_ts,
         CAST(coalesce((SELECT sum(rd.dataset_size) FROM recall_days rd WHERE rd.tier_label = ad.tier_label
                        AND rd.policy = p.P AND rd.recall_day_ts = ad.day_ts), 0) AS BIGINT) AS recalled_bytes
  FROM (SELECT DISTINCT tier_label, day_ts, week_ts FROM sl) ad, pol p
),
peaks AS (
  SELECT tier_label, policy, max(recalled_bytes) AS max_recalled_bytes,
         CASE WHEN max(recalled_bytes) > 0 THEN min(day_ts) FILTER (WHERE recalled_bytes = mx) END AS max_recalled_day_ts,
         CASE WHEN max(recalled_bytes) > 0 THEN min(week_ts) FILTER (WHERE recalled_bytes = mx) END AS max_recalled_week_ts
  FROM (SELECT *, max(recalled_bytes) OVER (PARTITION BY tier_label, policy) AS mx FROM daily)
  GROUP BY tier_label, policy
)
"""


def sweep_sql(body: str, policies: Sequence[int] = POLICIES, **kw) -> str:
    """A statement over the shared reads and the sweep's set tables; ``body`` is a SELECT or more CTEs and a SELECT."""
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return with_reads(sweep_sql_ctes(policies, **kw).strip() + joiner + body)


def fmt_bytes_sql(col: str) -> str:
    """DuckDB expression for the readable base-1000 size with two decimals, rounded half up."""
    b = f"CAST({col} AS HUGEINT)"
    k = " + ".join(f"CASE WHEN {b} > {1000**j} THEN 1 ELSE 0 END" for j in range(1, 6))
    div = f"CAST(pow(1000, ({k})) AS HUGEINT)"
    hund = f"(({b} * 200 + {div}) // ({div} * 2))"
    units = "['B', 'KB', 'MB', 'GB', 'TB', 'PB']"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST({hund} // 100 AS VARCHAR) || '.' || "
        f"lpad(CAST({hund} % 100 AS VARCHAR), 2, '0') || ' ' || {units}[({k}) + 1] END"
    )


_TL_COLS = "tier_label, policy, week_ts, week_index, is_warmup, accessed_bytes, created_bytes, recalled_bytes, freed_bytes"

RETENTION_POLICY_SWEEP_SQL = sweep_sql(f"SELECT {_TL_COLS} FROM tl")

POLICY_TIMELINE_V1_SQL = sweep_sql(
    "SELECT tier_label, policy, week_ts, week_index, is_warmup, accessed_bytes, recalled_bytes, freed_bytes FROM tl",
    with_grace=False,
)

RECALL_EVENTS_SQL = sweep_sql(
    "SELECT tier_label, policy, week_ts, d_dataset_id, dataset_size, recall_day_ts FROM recall_days"
)

FREE_EVENTS_SQL = sweep_sql("""
SELECT x.tier_label, CAST(x.P AS INTEGER) AS policy, wk.frame_start + CAST(x.i AS BIGINT) * 604800 AS week_ts,
       x.d_dataset_id, CAST(coalesce(sz.s, 0) AS BIGINT) AS dataset_size,
       CASE WHEN fg.d_dataset_id IS NOT NULL AND fi.d_dataset_id IS NOT NULL THEN 'both'
            WHEN fg.d_dataset_id IS NOT NULL THEN 'grace' ELSE 'idle' END AS reason
FROM FR x JOIN wk ON wk.tier_label = x.tier_label AND wk.P = x.P AND wk.i = x.i
LEFT JOIN FG fg ON fg.tier_label = x.tier_label AND fg.P = x.P AND fg.i = x.i AND fg.d_dataset_id = x.d_dataset_id
LEFT JOIN FI fi ON fi.tier_label = x.tier_label AND fi.P = x.P AND fi.i = x.i AND fi.d_dataset_id = x.d_dataset_id
LEFT JOIN sz ON sz.d_dataset_id = x.d_dataset_id
""")

DAILY_RECALLED_BYTES_SQL = sweep_sql("SELECT * FROM daily")

PEAK_RECALL_DAY_SQL = sweep_sql("""
SELECT tier_label, policy, CAST(max_recalled_bytes AS BIGINT) AS max_recalled_bytes, max_recalled_day_ts, max_recalled_week_ts
FROM peaks
""")

TOTAL_DISK_PEAK_SQL = sweep_sql("""
SELECT tier_label, policy, CAST(max(disk) AS BIGINT) AS peak_disk_bytes,
       min(week_ts) FILTER (WHERE disk = mx) AS peak_week_ts,
       CAST(max(accessed_bytes) AS BIGINT) AS peak_accessed_bytes, CAST(max(created_bytes) AS BIGINT) AS peak_created_bytes
FROM (SELECT *, accessed_bytes + created_bytes AS disk,
             max(accessed_bytes + created_bytes) OVER (PARTITION BY tier_label, policy) AS mx FROM tl)
GROUP BY tier_label, policy
""")

_REPORT_BODY = """
rep AS (
  SELECT t.tier_label, t.policy,
         list(t.week_ts ORDER BY t.week_ts) AS weeks_ts,
         list(t.created_bytes ORDER BY t.week_ts) AS ws_size_created,
         list(t.accessed_bytes ORDER BY t.week_ts) AS ws_size_accessed,
         list(t.recalled_bytes ORDER BY t.week_ts) AS recalled_size,
         list(t.freed_bytes ORDER BY t.week_ts) AS freed_size,
         CAST(max(t.created_bytes) AS BIGINT) AS max_workingset_created_size,
         CAST(max(t.accessed_bytes) AS BIGINT) AS max_workingset_accessed_size,
         CAST(sum(t.recalled_bytes) AS BIGINT) AS total_recalled,
         CAST(sum(t.freed_bytes) AS BIGINT) AS total_freed
  FROM tl t GROUP BY t.tier_label, t.policy
),
rep2 AS (
  SELECT rep.*, CAST(p.max_recalled_bytes AS BIGINT) AS max_recalled_per_day, p.max_recalled_day_ts, p.max_recalled_week_ts
  FROM rep JOIN peaks p USING (tier_label, policy)
)
"""

POLICY_REPORT_SQL = sweep_sql(_REPORT_BODY + "SELECT * FROM rep2")

POLICY_SUMMARY_SQL = sweep_sql(_REPORT_BODY + f"""
SELECT tier_label, policy,
       {fmt_bytes_sql('max_recalled_per_day')} AS peak_recall,
       CAST(DATE '1970-01-01' + CAST(max_recalled_day_ts // 86400 AS INTEGER) AS VARCHAR) AS peak_recall_date,
       {fmt_bytes_sql('max_workingset_created_size')} AS peak_created_set,
       {fmt_bytes_sql('max_workingset_accessed_size')} AS peak_accessed_set,
       {fmt_bytes_sql('total_recalled')} AS total_recalled,
       {fmt_bytes_sql('total_freed')} AS total_freed,
       max_recalled_per_day AS peak_recall_bytes, max_workingset_created_size AS peak_created_bytes,
       max_workingset_accessed_size AS peak_accessed_bytes, total_recalled AS total_recalled_bytes,
       total_freed AS total_freed_bytes
FROM rep2
""")

_GRACE_MODES_SQL = {"d": "G0", "p_plus_d": "P + G0", "max_p_d": "greatest(P, G0)"}

GRACE_VARIANT_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT tier_label, policy, '{mode}' AS grace_mode, week_ts, grace_weeks, week_index, is_warmup, "
    f"accessed_bytes, created_bytes, recalled_bytes, freed_bytes FROM ({sweep_sql('SELECT * FROM tl', grace=expr)})"
    for mode, expr in _GRACE_MODES_SQL.items()
)


def _lag_grace_sql() -> str:
    return (
        f"WITH {LAGS_CTE.strip()} SELECT tier_label, "
        "CAST(greatest(ceil(quantile_cont(creation_delta_days, 0.9) / 7), 1) AS INTEGER) AS grace_weeks "
        "FROM lags GROUP BY tier_label"
    )


LAG_INFORMED_SWEEP_SQL = sweep_sql(
    "SELECT tier_label, policy, week_ts, grace_weeks, week_index, is_warmup, accessed_bytes, created_bytes, "
    "recalled_bytes, freed_bytes FROM tl",
    grace="G0",
    grace_by_tier=_lag_grace_sql(),
)

_CURVE_BODY = """
SELECT tier_label, policy, CAST(sum(recalled_bytes) AS BIGINT) AS total_recalled,
       CAST(sum(freed_bytes) AS BIGINT) AS total_freed, CAST(max(accessed_bytes) AS BIGINT) AS peak_accessed,
       CAST(max(created_bytes) AS BIGINT) AS peak_created, CAST(max(accessed_bytes + created_bytes) AS BIGINT) AS peak_disk,
       CAST(count(*) FILTER (WHERE is_warmup) AS INTEGER) AS warmup_weeks
FROM tl GROUP BY tier_label, policy
"""

POLICY_CHOICE_CURVE_SQL = sweep_sql(_CURVE_BODY, policies=range(1, 13))

POLICY_BUDGET_SEARCH_SQL = sweep_sql(
    f"""
curve AS ({_CURVE_BODY.strip()}),
budget AS (
  SELECT x.tier_label, CAST(coalesce(sum(sz.s), 0) // 2 AS BIGINT) AS budget_bytes
  FROM (SELECT DISTINCT tier_label, d_dataset_id FROM sl) x LEFT JOIN sz USING (d_dataset_id)
  GROUP BY x.tier_label
),
best AS (
  SELECT c.tier_label, max(c.policy) AS best_policy FROM curve c JOIN budget b USING (tier_label)
  WHERE c.peak_disk <= b.budget_bytes GROUP BY c.tier_label
)
SELECT b.tier_label, b.budget_bytes, CAST(best.best_policy AS INTEGER) AS best_policy,
       c.peak_disk AS peak_disk_bytes, c.total_recalled AS total_recalled_bytes
FROM budget b LEFT JOIN best USING (tier_label)
LEFT JOIN curve c ON c.tier_label = b.tier_label AND c.policy = best.best_policy
""",
    policies=range(1, 53),
)

NEW_VS_RECALLED_SQL = sweep_sql(
    """
SELECT t.tier_label, t.policy, t.week_ts,
       CAST(coalesce(sum(rc.dataset_size) FILTER (WHERE d.d_creation_date IS NOT NULL
            AND rc.week_ts <= d.d_creation_date + (rc.policy + 7) * 604800), 0) AS BIGINT) AS new_bytes,
       CAST(coalesce(sum(rc.dataset_size) FILTER (WHERE NOT (d.d_creation_date IS NOT NULL
            AND rc.week_ts <= d.d_creation_date + (rc.policy + 7) * 604800)), 0) AS BIGINT) AS recalled_bytes
FROM tl t
LEFT JOIN recalls rc ON rc.tier_label = t.tier_label AND rc.policy = t.policy AND rc.week_ts = t.week_ts
LEFT JOIN datasets d ON d.d_dataset_id = rc.d_dataset_id
WHERE NOT t.is_warmup
GROUP BY t.tier_label, t.policy, t.week_ts
""",
    with_grace=False,
)

NEVER_READ_DATASETS_SQL = with_reads("""
SELECT d.d_dataset_id, l.tier_label, d.creation_week_ts, s.dataset_size
FROM dates d JOIN lbl l ON l.cls = d.data_data_tier_name_class
JOIN frames f ON f.tier_label = l.tier_label
LEFT JOIN sizes s ON s.d_dataset_id = d.d_dataset_id
WHERE d.creation_week_ts BETWEEN f.frame_start AND f.frame_end
  AND d.d_dataset_id NOT IN (SELECT d_dataset_id FROM r)
""")

POLICY_SUMMARY_V1_SQL = sweep_sql(
    f"""
v AS (
  SELECT t.tier_label, t.policy, CAST(max(t.accessed_bytes) AS BIGINT) AS peak_accessed_bytes,
         CAST(sum(t.recalled_bytes) AS BIGINT) AS total_recalled_bytes, CAST(sum(t.freed_bytes) AS BIGINT) AS total_freed_bytes
  FROM tl t GROUP BY t.tier_label, t.policy
),
v2 AS (SELECT v.*, CAST(p.max_recalled_bytes AS BIGINT) AS peak_recall_bytes, p.max_recalled_day_ts FROM v JOIN peaks p USING (tier_label, policy))
SELECT tier_label, policy, {fmt_bytes_sql('peak_recall_bytes')} AS peak_recall,
       CAST(DATE '1970-01-01' + CAST(max_recalled_day_ts // 86400 AS INTEGER) AS VARCHAR) AS peak_recall_date,
       {fmt_bytes_sql('peak_accessed_bytes')} AS peak_accessed_set,
       {fmt_bytes_sql('total_recalled_bytes')} AS total_recalled,
       {fmt_bytes_sql('total_freed_bytes')} AS total_freed,
       peak_recall_bytes, peak_accessed_bytes, total_recalled_bytes, total_freed_bytes
FROM v2
""",
    with_grace=False,
)

METRIC_BY_POLICY_SQL = sweep_sql("""
SELECT tier_label, DATE '1970-01-01' + CAST(week_ts // 86400 AS INTEGER) AS week_date,
       max(recalled_bytes / 1e15) FILTER (WHERE policy = 1) AS "1wk",
       max(recalled_bytes / 1e15) FILTER (WHERE policy = 3) AS "3wk",
       max(recalled_bytes / 1e15) FILTER (WHERE policy = 6) AS "6wk",
       max(recalled_bytes / 1e15) FILTER (WHERE policy = 12) AS "12wk"
FROM tl GROUP BY tier_label, week_ts
""")

RECALL_QUANTILES_SQL = sweep_sql("""
SELECT tier_label, policy, CAST(count(*) FILTER (WHERE NOT is_warmup) AS BIGINT) AS weeks,
       quantile_cont(recalled_bytes, 0.5) FILTER (WHERE NOT is_warmup) AS median_bytes,
       quantile_cont(recalled_bytes, 0.9) FILTER (WHERE NOT is_warmup) AS p90_bytes,
       CAST(max(recalled_bytes) FILTER (WHERE NOT is_warmup) AS BIGINT) AS max_bytes
FROM tl GROUP BY tier_label, policy
""")

REACCESS_GAP_HISTOGRAM_SQL = with_reads("""
w AS (SELECT DISTINCT tier_label, d_dataset_id, week_ts FROM sl),
gp AS (
  SELECT tier_label, d_dataset_id,
         CAST((week_ts - lag(week_ts) OVER (PARTITION BY tier_label, d_dataset_id ORDER BY week_ts)) / 604800 AS INTEGER) AS gap_weeks
  FROM w
)
SELECT tier_label, gap_weeks, CAST(count(*) AS BIGINT) AS gaps, CAST(count(DISTINCT d_dataset_id) AS BIGINT) AS datasets
FROM gp WHERE gap_weeks IS NOT NULL GROUP BY tier_label, gap_weeks
""")


# -- sweep by size class ------------------------------------------------------


def size_class_sweep(t: Inputs, policies: Sequence[int] = POLICIES, grace: int = GRACE) -> DataFrame:
    """The policy sweep with each tier slice split by dataset size class (its byte unit).

    A size-class slice is labelled ``<tier>/<unit>`` and keeps its tier's
    frame, so the classes of a tier add up exactly to the tier's timeline.
    """
    t.keep_reads()
    classes = t.sizes.select("d_dataset_id", size_class("dataset_size").alias("size_class"))

    def with_class(df: DataFrame) -> DataFrame:
        labelled = df.join(classes, "d_dataset_id", "left").withColumn(
            "size_class", F.coalesce("size_class", F.lit("none"))
        )
        return labelled.withColumn("tier_label", F.concat_ws("/", "tier_label", "size_class"))

    weekly, frames, creations = retention.sweep_inputs(t.reads, t.dates)
    present = with_class(weekly).select("tier_label").unionByName(with_class(creations).select("tier_label")).distinct()
    # Slices of a tier share its frame: a bounded table of tiers x size classes.
    class_frames = present.withColumn("tier", F.split("tier_label", "/").getItem(0)).join(
        F.broadcast(frames.withColumnRenamed("tier_label", "tier")), "tier", "inner"
    ).drop("tier")
    grid = retention.policy_grid(class_frames, tuple(policies), grace)
    model = retention.RetentionModel(with_class(weekly), class_frames, t.sizes, grid, with_class(creations))
    return model.materialize().timeline()


def policy_sweep_by_size_class(spark: SparkSession, root: str) -> DataFrame:
    """Totals and peaks of policies 1, 3, 6, 12 (grace 7) per tier slice and dataset size class."""
    curve = reports.policy_choice_curve(size_class_sweep(Inputs(spark, root)))
    parts = F.split("tier_label", "/")
    return curve.select(
        parts.getItem(0).alias("tier_label"),
        parts.getItem(1).alias("size_class"),
        "policy",
        "total_recalled",
        "total_freed",
        "peak_accessed",
        "peak_created",
        "peak_disk",
    )

RECALL_BY_SITE_SQL = sweep_sql("""
sd AS (
  SELECT DISTINCT c.d_dataset_id, CAST(floor(data.RecordTime / 86400000) AS BIGINT) * 86400 AS day_ts, data.CMSSite AS site
  FROM job_reports j JOIN cat c ON c.d_dataset = j.data.DESIRED_CMSDataset
  WHERE data IS NOT NULL AND data.Status = 'Completed' AND data.Type = 'analysis'
    AND TRY_CAST(trim(data.JobUniverse) AS DOUBLE) = 5 AND data.RecordTime IS NOT NULL
)
SELECT rd.tier_label, rd.policy, rd.week_ts, sd.site, CAST(count(*) AS BIGINT) AS recalls,
       CAST(sum(rd.dataset_size) AS BIGINT) AS recalled_bytes
FROM recall_days rd JOIN sd ON sd.d_dataset_id = rd.d_dataset_id AND sd.day_ts = rd.recall_day_ts
GROUP BY rd.tier_label, rd.policy, rd.week_ts, sd.site
""")
