"""Jobs that size the disk by how datasets are read again.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions.columns import ALL_TIERS
from tapewise.operators import finite_disk, forecast, policy_mix, reports, rereads
from tapewise.plans.inputs import Inputs
from tapewise.plans.retention_jobs import Sweep
from tapewise.plans.sql_common import with_reads
from tapewise.sources.schemas import WORKFLOW_REPORT_DDL
from tapewise.sources.tables import read_table


def finite_disk_sweep(spark: SparkSession, root: str) -> DataFrame:
    """What disks of 10 to 100 percent of all bytes ever read cost in tape recalls, week by week."""
    return finite_disk.finite_disk_sweep(Sweep(Inputs(spark, root), with_grace=False).model.dataset_weeks())


def reread_survival(spark: SparkSession, root: str) -> DataFrame:
    """How likely a dataset is to stay unread for a number of weeks, those not read again yet included."""
    t = Inputs(spark, root)
    t.keep_reads()
    return rereads.reread_survival(t.sliced, t.frames)


def reread_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Which datasets are read again within six weeks, forecast from their idle time and recent reads."""
    t = Inputs(spark, root)
    t.keep_reads()
    of_all = F.col("tier_label") == ALL_TIERS
    return forecast.reread_forecast(t.sliced.where(of_all), t.frames.where(of_all))


def sizes_when_read(spark: SparkSession, root: str) -> DataFrame:
    """Bytes read each week at the datasets' size of that time, next to their final size."""
    t = Inputs(spark, root)
    return rereads.sizes_when_read(t.reads, t.blocks)


def read_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's reads split into campaigns by more than a week of quiet time."""
    t = Inputs(spark, root)
    archive = read_table(spark, root, "job_reports", WORKFLOW_REPORT_DDL)
    return rereads.read_campaigns(archive, t.datasets, t.tiers)


def tier_policy_mix(spark: SparkSession, root: str, budgets: Sequence[int] = (10, 25, 50, 75, 100)) -> DataFrame:
    """One idle-week policy per tier, so that all tiers fit a shared disk budget with the fewest recalls.

    Policies are 1 to 12 weeks, so the driver gets a dozen rows for each tier.
    """
    t = Inputs(spark, root)
    curve = reports.policy_choice_curve(Sweep(t, policies=range(1, 13)).timeline).where(F.col("tier_label") != ALL_TIERS)
    curves: dict[str, list] = {}
    for r in curve.orderBy("policy").collect():
        curves.setdefault(r["tier_label"], []).append((r["policy"], r["peak_disk"], r["total_recalled"]))
    read = reports.bytes_ever_read(t.sliced, t.sizes).where(F.col("tier_label") == ALL_TIERS).first()
    rows = policy_mix.best_mixes(curves, read["read_bytes"] if read else 0, budgets)
    return spark.createDataFrame(
        rows, "budget_pct int, tier_label string, budget_bytes long, policy int, peak_disk long, total_recalled long"
    )


# -- reference SQL ------------------------------------------------------------

# Ranks all datasets anew for every week.
FINITE_DISK_SWEEP_SQL = with_reads("""
A AS (
  SELECT DISTINCT s.tier_label, s.d_dataset_id, (s.week_ts - f.frame_start) // 604800 AS w, coalesce(z.dataset_size, 0) AS s
  FROM sl s JOIN frames f USING (tier_label) LEFT JOIN sizes z USING (d_dataset_id)
),
quotas AS (
  SELECT tier_label, pct, CAST(floor(sum(s)::HUGEINT * pct / 100) AS BIGINT) AS quota
  FROM (SELECT DISTINCT tier_label, d_dataset_id, s FROM A), (VALUES (10), (25), (50), (75), (100)) p(pct)
  GROUP BY tier_label, pct
),
wk AS (SELECT tier_label, frame_start, i FROM frames, range(0, n_weeks) t(i)),
latest AS (
  SELECT wk.tier_label, wk.i, d_dataset_id, s, max(w) AS w FROM wk JOIN A ON A.tier_label = wk.tier_label AND A.w <= wk.i GROUP BY ALL
),
ranked AS (
  SELECT *, sum(s) OVER (PARTITION BY tier_label, i ORDER BY w DESC, s, d_dataset_id ROWS UNBOUNDED PRECEDING) AS upto FROM latest
),
disk AS (
  SELECT tier_label, pct, quota, i, d_dataset_id, s,
         max(upto) OVER (PARTITION BY tier_label, pct, i ORDER BY w DESC, s, d_dataset_id ROWS UNBOUNDED PRECEDING) <= quota AS held
  FROM ranked JOIN quotas q USING (tier_label)
),
reads_now AS (
  SELECT a.tier_label, a.w AS i, a.d_dataset_id, a.s, q.pct, d.held
  FROM A a JOIN quotas q USING (tier_label)
  LEFT JOIN disk d ON d.tier_label = a.tier_label AND d.pct = q.pct AND d.i = a.w - 1 AND d.d_dataset_id = a.d_dataset_id
),
got AS (
  SELECT tier_label, pct, i, sum(s) FILTER (WHERE NOT held) AS recalled, sum(s) FILTER (WHERE held IS NULL) AS first_read
  FROM reads_now GROUP BY ALL
)
SELECT wk.tier_label, CAST(q.pct AS INTEGER) AS quota_pct, wk.frame_start + wk.i * 604800 AS week_ts, q.quota AS quota_bytes,
       CAST((SELECT coalesce(sum(s), 0) FROM disk d WHERE held AND d.tier_label = wk.tier_label AND d.pct = q.pct AND d.i = wk.i) AS BIGINT) AS disk_bytes,
       CAST(coalesce(recalled, 0) AS BIGINT) AS recalled_bytes, CAST(coalesce(first_read, 0) AS BIGINT) AS first_read_bytes
FROM wk JOIN quotas q USING (tier_label) LEFT JOIN got g ON g.tier_label = wk.tier_label AND g.pct = q.pct AND g.i = wk.i
""")

REREAD_SURVIVAL_SQL = with_reads("""
A AS (SELECT DISTINCT tier_label, d_dataset_id, week_ts FROM sl),
spells AS (
  SELECT a.tier_label, (coalesce(min(b.week_ts), f.frame_end) - a.week_ts) // 604800 AS len, count(b.week_ts) > 0 AS ended
  FROM A a JOIN frames f USING (tier_label)
  LEFT JOIN A b ON b.tier_label = a.tier_label AND b.d_dataset_id = a.d_dataset_id AND b.week_ts > a.week_ts
  GROUP BY a.tier_label, a.d_dataset_id, a.week_ts, f.frame_end
),
risk AS (
  SELECT s.tier_label, t.k, count(*) AS at_risk, count(*) FILTER (WHERE s.len = t.k AND ended) AS rereads
  FROM spells s JOIN range(1, 1000) t(k) ON s.len >= t.k GROUP BY ALL
)
SELECT tier_label, CAST(k AS INTEGER) AS idle_weeks, at_risk, rereads,
       product(1 - rereads / at_risk) OVER (PARTITION BY tier_label ORDER BY k) AS still_unread
FROM risk
""")

SIZES_WHEN_READ_SQL = with_reads("""
A AS (SELECT DISTINCT tier_label, d_dataset_id, week_ts FROM sl),
seen AS (
  SELECT A.*, coalesce(sum(b_block_size), 0) AS whole,
         coalesce(sum(b_block_size) FILTER (WHERE b_creation_date IS NULL OR b_creation_date < week_ts + 604800), 0) AS then_size,
         count(*) FILTER (WHERE b_creation_date >= week_ts + 604800) > 0 AS growing
  FROM A LEFT JOIN blocks ON b_dataset_id = d_dataset_id GROUP BY ALL
)
SELECT tier_label, week_ts, CAST(sum(whole) AS BIGINT) AS final_bytes, CAST(sum(then_size) AS BIGINT) AS bytes_then,
       count(*) FILTER (WHERE growing) AS growing_datasets
FROM seen GROUP BY ALL
""")

READ_CAMPAIGNS_SQL = with_reads("""
x AS (
  SELECT c.d_dataset_id, j.record_id, j.data.RecordTime AS t, j.data.CRAB_Workflow AS wf
  FROM job_reports j JOIN (SELECT DISTINCT record_id, archive_day, dataset_name FROM q) k
    ON k.record_id = j.record_id AND k.archive_day = j.archive_day AND k.dataset_name = j.data.DESIRED_CMSDataset
  JOIN cat c ON c.d_dataset = k.dataset_name
  WHERE j.data.Status = 'Completed' AND j.data.Type = 'analysis' AND TRY_CAST(trim(j.data.JobUniverse) AS DOUBLE) = 5
    AND j.data.RecordTime IS NOT NULL
),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY d_dataset_id ORDER BY t) AS gap FROM x),
n AS (SELECT *, count(*) FILTER (WHERE gap > 604800000) OVER (PARTITION BY d_dataset_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS no FROM g),
c AS (
  SELECT d_dataset_id, no, min(t) AS start_ms, max(t) AS end_ms, count(DISTINCT record_id) AS reads,
         count(DISTINCT t // 86400000) AS read_days, count(DISTINCT wf) AS workflows
  FROM n GROUP BY ALL
)
SELECT d_dataset_id, start_ms, end_ms, reads, read_days, workflows,
       start_ms - lag(end_ms) OVER (PARTITION BY d_dataset_id ORDER BY no) AS quiet_ms
FROM c
""")
