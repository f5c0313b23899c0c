"""What a disk of fixed size keeps when the datasets unread for longest make room.

After each week, datasets are ranked by their latest week read (newest first), then by
size and id, and the disk holds the longest leading part that fits its quota. Ranking all
datasets anew for every week would cost weeks times datasets. Instead, bytes are first
summed by latest week read, which tells the one week whose datasets are only partly on
disk; of these, bytes are summed by size class, which tells the one class that is cut; and
only the datasets of that class are put in order. Everything before the cut is on disk,
everything after it is not.

A dataset's latest week read is the same from one read up to the next, so each read
stands for a span of weeks, and a recall is a span that ends with a read while it is
beyond the cut. Sums over spans are small: their number depends on the weeks of the
history, not on its datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import SECONDS_PER_WEEK

QUOTAS = (10, 25, 50, 75, 100)
#: Size classes per doubling of the size.
CLASSES = 8

_CELL = ["tier_label", "quota_pct", "week"]


def _size_class(size: Column) -> Column:
    """Sizes in ascending classes; those without bytes come first."""
    return F.when(size < 1, F.lit(-1)).otherwise(F.floor(F.log2(size) * CLASSES)).cast("int")


def _cut(parts: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Parts in order of rank with their place: -1 on disk, 0 where the cut goes through, 1 beyond it.

    ``room`` is what the quota leaves for all parts of a cell; ``left`` what it leaves for this one.
    """
    ranked = Window.partitionBy(*_CELL).orderBy(*order)
    parts = parts.withColumn("upto", F.sum("bytes").over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = parts.withColumn("over", F.col("upto") > F.col("room"))
    passed = F.coalesce(F.max("over").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    return parts.withColumns(
        {"place": F.when(passed, 1).when(F.col("over"), 0).otherwise(-1), "left": F.col("room") - F.col("upto") + F.col("bytes")}
    )


def _settled(parts: DataFrame, last: bool = False) -> DataFrame:
    """Bytes on disk and bytes read next week though not on disk, from the parts the cut does not go through."""
    beyond = F.col("place") >= (0 if last else 1)
    return parts.select(
        *_CELL,
        F.when(F.col("place") < 0, F.col("bytes")).otherwise(0).alias("kept"),
        F.when(beyond, F.col("read_next")).otherwise(0).alias("missed"),
    )


def finite_disk_sweep(dataset_weeks: DataFrame, quotas: Sequence[int] = QUOTAS) -> DataFrame:
    """Disk use, recalls and first reads of every week, per slice and quota.

    ``dataset_weeks`` has one row per slice, dataset and week read: ``w``, the previous and
    next week read ``prv`` and ``nxt``, the size ``s``, and the slice's ``frame_start`` and
    ``n_weeks``. A quota is a percentage of the bytes of all datasets the slice ever read.
    """
    spans = dataset_weeks.select(
        "tier_label", "d_dataset_id", "s", F.col("w").alias("last"), "nxt", F.coalesce("nxt", "n_weeks").alias("until"), _size_class(F.col("s")).alias("class")
    )
    by_class = spans.groupBy("tier_label", "last", "nxt", "until", "class").agg(F.sum("s").alias("s"))
    first = dataset_weeks.where("prv is null").groupBy("tier_label", "frame_start", F.col("w").alias("week")).agg(F.sum("s").alias("first_read"))
    total = F.sum("first_read").cast("decimal(38,0)")
    quota = first.groupBy("tier_label", "frame_start").agg(total.alias("total")).select(
        "tier_label",
        "frame_start",
        F.explode(F.array(*map(F.lit, quotas))).alias("quota_pct"),
        F.expr("(total * quota_pct) div 100").alias("quota_bytes"),
    )
    # Slices times quotas, and weeks times that: both known from the history's length.
    quota = F.broadcast(quota)
    read_next = F.when(F.col("nxt") == F.col("week") + 1, F.col("s")).otherwise(0)

    def parts(rows: DataFrame, *rank: str) -> DataFrame:
        return rows.groupBy(*_CELL, "room", *rank).agg(F.sum("s").alias("bytes"), F.sum(read_next).alias("read_next"))

    every_week = (
        by_class.groupBy("tier_label", "last", "nxt", "until")
        .agg(F.sum("s").alias("s"))
        .withColumn("week", F.explode(F.sequence("last", F.col("until") - 1)))
        .join(quota.withColumnRenamed("quota_bytes", "room"), "tier_label")
    )
    weeks = _cut(parts(every_week, "last"), [F.desc("last")])

    def within(cut: DataFrame, rows: DataFrame, *rank: str) -> DataFrame:
        """The spans that make up the parts the cut goes through."""
        through = cut.where("place = 0").select(*_CELL, F.col("left").alias("room"), *rank)
        return rows.join(F.broadcast(through), ["tier_label", *rank]).where(F.col("week").between(F.col("last"), F.col("until") - 1))

    classes = _cut(parts(within(weeks, by_class, "last"), "last", "class"), [F.asc("class")])
    datasets = within(classes, spans, "last", "class").withColumns({"bytes": F.col("s"), "read_next": read_next})
    datasets = _cut(datasets, [F.asc("s"), F.asc("d_dataset_id")])
    settled = _settled(weeks).union(_settled(classes)).union(_settled(datasets, last=True))
    settled = settled.groupBy(*_CELL).agg(F.sum("kept").alias("kept"), F.sum("missed").alias("missed"))
    before = settled.select("tier_label", "quota_pct", (F.col("week") + 1).alias("week"), F.col("missed").alias("recalled"))
    return (
        settled.join(quota, ["tier_label", "quota_pct"])
        .join(before, _CELL, "left")
        .join(first.drop("frame_start"), ["tier_label", "week"], "left")
        .select(
            "tier_label",
            "quota_pct",
            (F.col("frame_start") + F.col("week").cast("long") * SECONDS_PER_WEEK).alias("week_ts"),
            F.col("quota_bytes").cast("long").alias("quota_bytes"),
            F.col("kept").cast("long").alias("disk_bytes"),
            F.coalesce("recalled", F.lit(0)).cast("long").alias("recalled_bytes"),
            F.coalesce("first_read", F.lit(0)).cast("long").alias("first_read_bytes"),
        )
    )
