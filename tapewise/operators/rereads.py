"""How datasets are read again: survival of idle time, campaigns of reads, sizes at the time of reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import MS_PER_DAY, SECONDS_PER_WEEK, week_start_from_seconds
from tapewise.operators.access import CLASS, catalog_with_class, report_is_read, with_slices

#: Longest quiet time inside a campaign.
CAMPAIGN_GAP_MS = 7 * MS_PER_DAY


def reread_survival(sliced: DataFrame, frames: DataFrame) -> DataFrame:
    """Share of datasets still unread after each number of idle weeks, per slice (Kaplan-Meier).

    Every week read starts a spell that ends with the next week read. Without one it stays
    open until the frame ends: such a spell tells that the dataset stayed unread so long, not
    that it always will. A histogram of the gaps between reads leaves these spells out and so
    makes rereads look likelier than they are.
    """
    by_dataset = Window.partitionBy("tier_label", "d_dataset_id").orderBy("week_ts")
    spells = (
        sliced.select("tier_label", "d_dataset_id", "week_ts")
        .distinct()
        .withColumn("next_week", F.lead("week_ts").over(by_dataset))
        .join(F.broadcast(frames.select("tier_label", "frame_end")), "tier_label")
    )
    length = ((F.coalesce("next_week", "frame_end") - F.col("week_ts")) / SECONDS_PER_WEEK).cast("int")
    counts = spells.groupBy("tier_label", length.alias("idle_weeks")).agg(F.count("*").alias("spells"), F.count("next_week").alias("rereads"))
    weeks = counts.groupBy("tier_label").agg(F.max("idle_weeks").alias("longest")).where("longest > 0")
    weeks = weeks.select("tier_label", F.explode(F.sequence(F.lit(1), "longest")).alias("idle_weeks"))
    # From here on there is one row for each slice and number of weeks.
    upwards = Window.partitionBy("tier_label").orderBy("idle_weeks")
    dense = weeks.join(counts, ["tier_label", "idle_weeks"], "left").na.fill(0, ["spells", "rereads"])
    dense = dense.withColumn("at_risk", F.sum("spells").over(upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    unread = F.product(1 - F.col("rereads") / F.col("at_risk")).over(upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select("tier_label", "idle_weeks", "at_risk", "rereads", unread.alias("still_unread"))


def sizes_when_read(reads: DataFrame, blocks: DataFrame) -> DataFrame:
    """Bytes read each week by the datasets' size of that time and by their final size, per slice.

    Blocks are summed by the week they were created in. Those sums and the weeks a dataset
    was read form one sequence per dataset, in which a running sum gives its size at every
    read. Blocks without a creation date have always existed.
    """
    created = F.coalesce(week_start_from_seconds("b_creation_date"), F.lit(-(2**62)))
    growth = blocks.groupBy(F.col("b_dataset_id").alias("d_dataset_id"), created.alias("week_ts")).agg(
        F.coalesce(F.sum("b_block_size"), F.lit(0)).cast("long").alias("bytes"), F.count("*").alias("blocks")
    )
    weekly = reads.select("d_dataset_id", "week_ts", CLASS).distinct()
    steps = growth.withColumn(CLASS, F.lit(None).cast("int")).unionByName(
        weekly.withColumns({"bytes": F.lit(0).cast("long"), "blocks": F.lit(0).cast("long")})
    )
    whole = Window.partitionBy("d_dataset_id")
    so_far = whole.orderBy("week_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sized = steps.withColumns(
        {
            "bytes_then": F.sum("bytes").over(so_far),
            "final_bytes": F.sum("bytes").over(whole),
            "growing": F.sum("blocks").over(so_far) < F.sum("blocks").over(whole),
        }
    )
    return (
        with_slices(sized.where(F.col(CLASS).isNotNull()))
        .groupBy("tier_label", "week_ts")
        .agg(
            F.sum("final_bytes").alias("final_bytes"),
            F.sum("bytes_then").alias("bytes_then"),
            F.count_if("growing").alias("growing_datasets"),
        )
    )


def read_campaigns(reports: DataFrame, datasets: DataFrame, tiers: DataFrame, gap_ms: int = CAMPAIGN_GAP_MS) -> DataFrame:
    """Each dataset's reads in campaigns, at least ``gap_ms`` of quiet time apart.

    Reads of one day belong together if the gap is a day or more, so campaigns are found
    among days; a dataset read by very many jobs has no more days than any other. Reports
    name datasets by text, and the catalog is joined last.
    """
    if gap_ms < MS_PER_DAY:
        raise ValueError("campaigns are found among days, so the gap must be a day or more")
    d = F.col("data")
    reads = reports.where(report_is_read()).select(
        d["DESIRED_CMSDataset"].alias("d_dataset"),
        "record_id",
        d["CRAB_Workflow"].alias("workflow"),
        d["RecordTime"].alias("time_ms"),
        F.floor(d["RecordTime"] / MS_PER_DAY).alias("day"),
    )
    by_time = Window.partitionBy("d_dataset").orderBy("day")
    days = reads.groupBy("d_dataset", "day").agg(F.min("time_ms").alias("start_ms"), F.max("time_ms").alias("end_ms"))
    days = days.withColumn("before_ms", F.lag("end_ms").over(by_time))
    starts = F.when(F.col("before_ms").isNull() | (F.col("start_ms") - F.col("before_ms") > gap_ms), F.struct("start_ms", "before_ms"))
    days = days.withColumn("campaign", F.last(starts, ignorenulls=True).over(by_time)).select(
        "d_dataset", "day", "end_ms", F.col("campaign.start_ms").alias("start_ms"), (F.col("campaign.start_ms") - F.col("campaign.before_ms")).alias("quiet_ms")
    )
    key = ["d_dataset", "start_ms"]
    spans = days.groupBy(*key, "quiet_ms").agg(F.max("end_ms").alias("end_ms"), F.count("*").alias("read_days"))
    placed = reads.join(days.select("d_dataset", "day", "start_ms"), ["d_dataset", "day"])
    records = placed.select(*key, "record_id").distinct().groupBy(*key).agg(F.count("*").alias("reads"))
    workflows = placed.where("workflow is not null").select(*key, "workflow").distinct().groupBy(*key).agg(F.count("*").alias("workflows"))
    return (
        spans.join(records, key)
        .join(workflows, key, "left")
        .join(catalog_with_class(datasets, tiers), "d_dataset")
        .select("d_dataset_id", "start_ms", "end_ms", "reads", "read_days", F.coalesce("workflows", F.lit(0)).cast("long").alias("workflows"), "quiet_ms")
    )
