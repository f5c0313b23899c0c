"""Reports over a retention timeline: recall days, peaks, totals, readable summaries.

A timeline has one row per (tier_label, policy, week); every report here
groups it by (slice, policy), so each group holds one row per frame week
(or per day with a read) and stays small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import SECONDS_PER_WEEK, date_text, format_bytes, to_petabytes

KEYS = ["tier_label", "policy"]

# Weekly series of the saved report and the timeline columns they hold.
REPORT_SERIES = {
    "ws_size_created": "created_bytes",
    "ws_size_accessed": "accessed_bytes",
    "recalled_size": "recalled_bytes",
    "freed_size": "freed_bytes",
}


def active_days(sliced: DataFrame) -> DataFrame:
    """The days with a read in each slice: tier_label, day_ts, week_ts."""
    return sliced.select("tier_label", "day_ts", "week_ts").distinct()


def daily_recalled_bytes(recalls: DataFrame, days: DataFrame, grid: DataFrame) -> DataFrame:
    """Bytes recalled on each day with a read, per slice and policy; 0 on days without recalls.

    ``recalls`` holds recall events with their recall day; ``grid`` the
    (tier_label, policy) pairs to report.
    """
    per_day = recalls.groupBy(*KEYS, F.col("recall_day_ts").alias("day_ts")).agg(
        F.sum("dataset_size").alias("recalled_bytes")
    )
    # Slices times policies: a bounded broadcast.
    base = days.join(F.broadcast(grid.select(*KEYS).distinct()), "tier_label", "inner")
    return base.join(per_day, KEYS + ["day_ts"], "left").select(
        "tier_label",
        F.col("policy").cast("int"),
        "day_ts",
        "week_ts",
        F.coalesce("recalled_bytes", F.lit(0)).cast("long").alias("recalled_bytes"),
    )


def peak_recall_day(daily: DataFrame) -> DataFrame:
    """The day with most recalled bytes per slice and policy; the earliest wins a tie.

    With nothing recalled the peak is 0 and its day and week are NULL.
    """
    best = daily.groupBy(*KEYS).agg(
        F.max(F.struct(F.col("recalled_bytes"), (-F.col("day_ts")).alias("neg_day"), F.col("week_ts"))).alias("m")
    )
    some = F.col("m.recalled_bytes") > 0
    return best.select(
        "tier_label",
        "policy",
        F.coalesce(F.col("m.recalled_bytes"), F.lit(0)).cast("long").alias("max_recalled_bytes"),
        F.when(some, -F.col("m.neg_day")).alias("max_recalled_day_ts"),
        F.when(some, F.col("m.week_ts")).alias("max_recalled_week_ts"),
    )


def total_disk_peak(timeline: DataFrame) -> DataFrame:
    """Peak of accessed plus created bytes per slice and policy, its earliest week, and each peak alone."""
    disk = F.col("accessed_bytes") + F.col("created_bytes")
    best = timeline.groupBy(*KEYS).agg(
        F.max(F.struct(disk.alias("disk"), (-F.col("week_ts")).alias("neg_week"))).alias("m"),
        F.max("accessed_bytes").alias("peak_accessed_bytes"),
        F.max("created_bytes").alias("peak_created_bytes"),
    )
    return best.select(
        "tier_label",
        "policy",
        F.col("m.disk").cast("long").alias("peak_disk_bytes"),
        (-F.col("m.neg_week")).alias("peak_week_ts"),
        F.col("peak_accessed_bytes").cast("long"),
        F.col("peak_created_bytes").cast("long"),
    )


def policy_report(timeline: DataFrame, peaks: DataFrame) -> DataFrame:
    """One record per slice and policy: weekly series as arrays, their peaks and totals, the peak day."""
    entries = F.sort_array(
        F.collect_list(
            F.struct("week_ts", *[F.col(c) for c in REPORT_SERIES.values()])
        )
    )
    grouped = timeline.groupBy(*KEYS).agg(
        entries.alias("e"),
        F.max("created_bytes").alias("max_workingset_created_size"),
        F.max("accessed_bytes").alias("max_workingset_accessed_size"),
        F.sum("recalled_bytes").alias("total_recalled"),
        F.sum("freed_bytes").alias("total_freed"),
    )
    series = [F.col("e").getField(c).alias(name) for name, c in REPORT_SERIES.items()]
    return grouped.join(peaks, KEYS, "left").select(
        "tier_label",
        F.col("policy").cast("int"),
        F.col("e").getField("week_ts").alias("weeks_ts"),
        *series,
        F.col("max_workingset_created_size").cast("long"),
        F.col("max_workingset_accessed_size").cast("long"),
        F.col("total_recalled").cast("long"),
        F.col("total_freed").cast("long"),
        F.coalesce("max_recalled_bytes", F.lit(0)).cast("long").alias("max_recalled_per_day"),
        "max_recalled_day_ts",
        "max_recalled_week_ts",
    )


def report_weeks(report: DataFrame) -> DataFrame:
    """A saved report's arrays expanded back into one row per (slice, policy, week)."""
    cols = ["weeks_ts", *REPORT_SERIES]
    return report.select(
        "tier_label",
        "policy",
        F.inline(F.arrays_zip(*[F.col(c) for c in cols])),
    ).select(
        "tier_label",
        "policy",
        F.col("weeks_ts").alias("week_ts"),
        *[F.col(name).alias(c) for name, c in REPORT_SERIES.items()],
    )


def policy_summary(report: DataFrame) -> DataFrame:
    """The readable table: peak daily recall and its date, peak working sets, totals."""
    return report.select(
        "tier_label",
        "policy",
        format_bytes("max_recalled_per_day").alias("peak_recall"),
        date_text("max_recalled_day_ts").alias("peak_recall_date"),
        format_bytes("max_workingset_created_size").alias("peak_created_set"),
        format_bytes("max_workingset_accessed_size").alias("peak_accessed_set"),
        format_bytes("total_recalled").alias("total_recalled"),
        format_bytes("total_freed").alias("total_freed"),
        F.col("max_recalled_per_day").alias("peak_recall_bytes"),
        F.col("max_workingset_created_size").alias("peak_created_bytes"),
        F.col("max_workingset_accessed_size").alias("peak_accessed_bytes"),
        F.col("total_recalled").alias("total_recalled_bytes"),
        F.col("total_freed").alias("total_freed_bytes"),
    )


def policy_summary_no_grace(timeline: DataFrame, peaks: DataFrame) -> DataFrame:
    """The readable summary of the model without grace: no created working set."""
    totals = timeline.groupBy(*KEYS).agg(
        F.max("accessed_bytes").cast("long").alias("peak_accessed_bytes"),
        F.sum("recalled_bytes").cast("long").alias("total_recalled_bytes"),
        F.sum("freed_bytes").cast("long").alias("total_freed_bytes"),
    )
    joined = totals.join(peaks, KEYS, "left").withColumn(
        "peak_recall_bytes", F.coalesce("max_recalled_bytes", F.lit(0)).cast("long")
    )
    return joined.select(
        "tier_label",
        F.col("policy").cast("int"),
        format_bytes("peak_recall_bytes").alias("peak_recall"),
        date_text("max_recalled_day_ts").alias("peak_recall_date"),
        format_bytes("peak_accessed_bytes").alias("peak_accessed_set"),
        format_bytes("total_recalled_bytes").alias("total_recalled"),
        format_bytes("total_freed_bytes").alias("total_freed"),
        "peak_recall_bytes",
        "peak_accessed_bytes",
        "total_recalled_bytes",
        "total_freed_bytes",
    )


def metric_by_policy(
    timeline: DataFrame,
    metric: str = "recalled_bytes",
    policies: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """One metric in petabytes as a table of weeks by policy, columns '1wk', '3wk', ..."""
    labels = [f"{p}wk" for p in policies]
    rows = timeline.where(F.col("policy").isin(*policies)).select(
        "tier_label",
        F.date_from_unix_date((F.col("week_ts") / F.lit(86_400)).cast("int")).alias("week_date"),
        F.concat(F.col("policy").cast("string"), F.lit("wk")).alias("label"),
        to_petabytes(metric).alias("v"),
    )
    wide = rows.groupBy("tier_label", "week_date").pivot("label", labels).agg(F.first("v"))
    return wide.select("tier_label", "week_date", *[F.col(f"`{c}`").cast("double").alias(c) for c in labels])


def recall_quantiles(timeline: DataFrame) -> DataFrame:
    """Median, 90th percentile and maximum of weekly recalled bytes after warm-up.

    Each group holds one value per frame week, so the exact percentile's
    buffer is bounded by the frame length.
    """
    v = F.when(~F.col("is_warmup"), F.col("recalled_bytes"))
    return timeline.groupBy(*KEYS).agg(
        F.count(v).cast("long").alias("weeks"),
        F.percentile(v, 0.5).alias("median_bytes"),
        F.percentile(v, 0.9).alias("p90_bytes"),
        F.max(v).cast("long").alias("max_bytes"),
    )


def recall_quantiles_approx(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily recalled bytes per slice and policy."""
    est = F.percentile_approx("recalled_bytes", [0.5, 0.9], accuracy)
    return daily.groupBy(*KEYS).agg(F.count("*").cast("long").alias("days"), est.alias("q")).select(
        "tier_label",
        "policy",
        "days",
        F.col("q")[0].cast("long").alias("approx_median"),
        F.col("q")[1].cast("long").alias("approx_p90"),
    )


def policy_choice_curve(timeline: DataFrame) -> DataFrame:
    """Totals and peaks of every policy in the timeline: the disk against tape trade-off."""
    return timeline.groupBy(*KEYS).agg(
        F.sum("recalled_bytes").cast("long").alias("total_recalled"),
        F.sum("freed_bytes").cast("long").alias("total_freed"),
        F.max("accessed_bytes").cast("long").alias("peak_accessed"),
        F.max("created_bytes").cast("long").alias("peak_created"),
        F.max(F.col("accessed_bytes") + F.col("created_bytes")).cast("long").alias("peak_disk"),
        F.count_if("is_warmup").cast("int").alias("warmup_weeks"),
    )


def bytes_ever_read(sliced: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per slice: bytes of the distinct datasets ever read (missing sizes 0)."""
    ids = sliced.select("tier_label", "d_dataset_id").distinct()
    return (
        ids.join(sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left")
        .groupBy("tier_label")
        .agg(F.coalesce(F.sum("dataset_size"), F.lit(0)).cast("long").alias("read_bytes"))
    )


def policy_budget_search(curve: DataFrame, read_bytes: DataFrame) -> DataFrame:
    """Per slice, the longest policy whose peak disk fits half the bytes ever read."""
    budgets = read_bytes.select("tier_label", F.expr("read_bytes div 2").alias("budget_bytes"))
    fits = (
        curve.join(budgets, "tier_label", "inner")
        .where(F.col("peak_disk") <= F.col("budget_bytes"))
        .groupBy("tier_label")
        .agg(F.max(F.struct("policy", "peak_disk", "total_recalled")).alias("b"))
    )
    return budgets.join(fits, "tier_label", "left").select(
        "tier_label",
        "budget_bytes",
        F.col("b.policy").cast("int").alias("best_policy"),
        F.col("b.peak_disk").cast("long").alias("peak_disk_bytes"),
        F.col("b.total_recalled").cast("long").alias("total_recalled_bytes"),
    )


def reaccess_gaps(sliced: DataFrame) -> DataFrame:
    """Gaps in weeks between consecutive read weeks of each dataset, counted per slice.

    The only window is per (slice, dataset), ordered by week.
    """
    weeks = sliced.select("tier_label", "d_dataset_id", "week_ts").distinct()
    w = Window.partitionBy("tier_label", "d_dataset_id").orderBy("week_ts")
    gaps = weeks.select(
        "tier_label",
        "d_dataset_id",
        ((F.col("week_ts") - F.lag("week_ts").over(w)) / F.lit(SECONDS_PER_WEEK)).cast("int").alias("gap_weeks"),
    ).where(F.col("gap_weeks").isNotNull())
    per_dataset = gaps.groupBy("tier_label", "gap_weeks", "d_dataset_id").agg(F.count("*").alias("n"))
    return per_dataset.groupBy("tier_label", "gap_weeks").agg(
        F.sum("n").cast("long").alias("gaps"), F.count("*").cast("long").alias("datasets")
    )


def approx_distinct_per_week(sliced: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct datasets read per (slice, week) from a fixed-size sketch."""
    return sliced.groupBy("tier_label", "week_ts").agg(
        F.approx_count_distinct("d_dataset_id", rsd).cast("long").alias("approx_datasets")
    )


def new_vs_recalled(
    recalls: DataFrame,
    creation: DataFrame,
    timeline: DataFrame,
    base_grace: int = 7,
) -> DataFrame:
    """Split recalls into first reads of new datasets and true recalls of old ones.

    A recall is new when the dataset's creation time is known and the
    recall week starts at most ``policy + base_grace`` weeks after it.
    """
    joined = recalls.join(creation.select("d_dataset_id", "d_creation_date"), "d_dataset_id", "left")
    limit = F.col("d_creation_date") + (F.col("policy") + F.lit(base_grace)) * F.lit(SECONDS_PER_WEEK)
    is_new = F.coalesce(F.col("week_ts") <= limit, F.lit(False))
    sums = joined.groupBy(*KEYS, "week_ts").agg(
        F.sum(F.when(is_new, F.col("dataset_size")).otherwise(0)).alias("new_bytes"),
        F.sum(F.when(~is_new, F.col("dataset_size")).otherwise(0)).alias("old_bytes"),
    )
    weeks = timeline.where(~F.col("is_warmup")).select(*KEYS, "week_ts")
    return weeks.join(sums, KEYS + ["week_ts"], "left").select(
        "tier_label",
        F.col("policy").cast("int"),
        "week_ts",
        F.coalesce("new_bytes", F.lit(0)).cast("long").alias("new_bytes"),
        F.coalesce("old_bytes", F.lit(0)).cast("long").alias("recalled_bytes"),
    )


def recalls_by_site(recalls: DataFrame, site_days: DataFrame) -> DataFrame:
    """Recalled bytes per slice, policy, week and computing site.

    ``site_days`` holds distinct (d_dataset_id, day_ts, site) of the reads. A
    recall counts once at every site that read the dataset on its recall
    day, the sites its data has to reach.
    """
    at_sites = recalls.join(
        site_days,
        (recalls["d_dataset_id"] == site_days["d_dataset_id"]) & (recalls["recall_day_ts"] == site_days["day_ts"]),
        "inner",
    )
    return at_sites.groupBy("tier_label", "policy", "week_ts", "site").agg(
        F.count("*").cast("long").alias("recalls"),
        F.sum("dataset_size").cast("long").alias("recalled_bytes"),
    )


def recalls_every_day(daily: DataFrame, frames: DataFrame, grid: DataFrame) -> DataFrame:
    """Recalled bytes of every slice and policy on each calendar day of the frame, 0 on days without a read."""
    day_s = 86_400
    days = frames.select(
        "tier_label",
        F.explode(
            F.sequence(F.col("frame_start"), F.col("frame_end") + F.lit(6 * day_s), F.lit(day_s).cast("long"))
        ).alias("day_ts"),
    )
    # Slices times policies: a bounded broadcast.
    cal = days.join(F.broadcast(grid.select(*KEYS).distinct()), "tier_label", "inner")
    per_day = daily.select(*KEYS, "day_ts", "recalled_bytes")
    return cal.join(per_day, KEYS + ["day_ts"], "left").withColumn(
        "recalled_bytes", F.coalesce("recalled_bytes", F.lit(0)).cast("long")
    )


def restore_capacity(every_day: DataFrame) -> DataFrame:
    """The smallest whole daily restore capacity that keeps the backlog below one average day of recalls.

    A larger capacity never deepens the backlog, so the capacity is found by bisection
    between 0 and the largest daily recall, which leaves no backlog. Each step walks the
    days of one slice and policy, an array as long as the history has days.
    """
    backlog = """aggregate(recalls, struct(0L AS waiting, 0L AS peak),
        (b, r) -> struct(greatest(0L, b.waiting + r - {c}) AS waiting,
                         greatest(b.peak, b.waiting + r - {c}) AS peak),
        b -> b.peak)"""
    middle = "(s.low + (s.high - s.low) div 2)"
    enough = f"cast({backlog.format(c=middle)} AS decimal(38, 0)) * days < total_recalled"
    smallest = f"""aggregate(sequence(1, 63), struct(0L AS low, array_max(recalls) AS high),
        (s, step) -> if({enough}, struct(s.low AS low, {middle} AS high),
                        struct(least({middle} + 1L, s.high) AS low, s.high AS high)),
        s -> s.high)"""
    per_policy = every_day.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("days"),
        F.sum("recalled_bytes").alias("total_recalled"),
        F.transform(F.sort_array(F.collect_list(F.struct("day_ts", "recalled_bytes"))), lambda d: d["recalled_bytes"]).alias("recalls"),
    )
    recalled = F.col("total_recalled") > 0
    return per_policy.withColumn("capacity_bytes", F.when(recalled, F.expr(smallest)).otherwise(F.lit(0).cast("long"))).select(
        "tier_label",
        F.col("policy").cast("int").alias("policy"),
        "days",
        "total_recalled",
        "capacity_bytes",
        F.when(recalled, F.expr(backlog.format(c="capacity_bytes"))).otherwise(F.lit(0).cast("long")).alias("peak_backlog_bytes"),
    )


def recall_backlog(
    daily: DataFrame, frames: DataFrame, grid: DataFrame, cap_bytes_per_day: int | None = None
) -> DataFrame:
    """Bytes still waiting to be restored at the end of each day when tape restores at most ``cap`` a day.

    With ``cap_bytes_per_day`` None, each (slice, policy) gets a capacity
    equal to its own average daily recall over the frame's days, rounded up
    to a whole byte: tape sized for the mean rate, so the backlog shows how
    deep bursts queue.

    The backlog follows W[d] = max(0, W[d-1] + recalled[d] - cap) from 0
    before the frame, over every calendar day of the slice's frame (days
    without a read recall nothing and let the queue drain). With S the
    running sum of recalled - cap, W[d] = S[d] - min(0, min of S up to d),
    so it is a running sum and a running minimum per (slice, policy); each
    window holds one row per day of the frame.
    """
    rows = recalls_every_day(daily, frames, grid)
    upto = Window.partitionBy(*KEYS).orderBy("day_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if cap_bytes_per_day is None:
        whole = Window.partitionBy(*KEYS)
        rows = rows.withColumns({"total": F.sum("recalled_bytes").over(whole), "days": F.count("*").over(whole)})
        cap = F.expr("(total + days - 1) div days")
    else:
        cap = F.lit(int(cap_bytes_per_day)).cast("long")
    rows = rows.withColumn("cap_bytes", cap)
    with_sum = rows.withColumn("s", F.sum(F.col("recalled_bytes") - F.col("cap_bytes")).over(upto))
    return with_sum.select(
        "tier_label",
        F.col("policy").cast("int"),
        "day_ts",
        "recalled_bytes",
        "cap_bytes",
        (F.col("s") - F.least(F.min("s").over(upto), F.lit(0))).cast("long").alias("backlog_bytes"),
    )
