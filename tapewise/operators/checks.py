"""Reconciliation checks between derived tables.

Each check returns rows describing every period it compared, never a bare
boolean, so a failing period can be inspected. Sets are compared as rows
(one per id) through outer joins rather than as arrays, so no single row
has to hold a whole set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.operators.access import CLASS


def days_in_weeks(weekly_sets: DataFrame, daily_sets: DataFrame) -> DataFrame:
    """Per (week, class): ids only in the weekly set, ids only in the union of its days."""
    week_ids = weekly_sets.select("week_ts", CLASS, F.explode("datasets_set").alias("d_dataset_id"), F.lit(True).alias("in_week"))
    day_ids = (
        daily_sets.select("week_ts", CLASS, F.explode("datasets_set").alias("d_dataset_id"))
        .distinct()
        .withColumn("in_days", F.lit(True))
    )
    both = week_ids.join(day_ids, ["week_ts", CLASS, "d_dataset_id"], "full_outer")
    per_id = both.groupBy("week_ts", CLASS).agg(
        F.count_if(F.col("in_days").isNull()).cast("long").alias("only_in_week"),
        F.count_if(F.col("in_week").isNull()).cast("long").alias("only_in_days"),
    )
    # Periods present with an empty set still get a row.
    periods = (
        weekly_sets.select("week_ts", CLASS)
        .unionByName(daily_sets.select("week_ts", CLASS))
        .distinct()
    )
    return periods.join(per_id, ["week_ts", CLASS], "left").select(
        "week_ts",
        F.col(CLASS).cast("int").alias(CLASS),
        F.coalesce("only_in_week", F.lit(0)).cast("long").alias("only_in_week"),
        F.coalesce("only_in_days", F.lit(0)).cast("long").alias("only_in_days"),
        (F.coalesce("only_in_week", F.lit(0)) + F.coalesce("only_in_days", F.lit(0)) == 0).alias("ok"),
    )


def tier_totals(daily_sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per day: bytes summed class by class against bytes of the day's distinct ids."""
    ids = daily_sets.select("day_ts", CLASS, F.explode("datasets_set").alias("d_dataset_id"))
    sized = ids.join(sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left").withColumn(
        "s", F.coalesce(F.col("dataset_size"), F.lit(0)).cast("long")
    )
    tiered = sized.groupBy("day_ts").agg(F.sum("s").alias("tiered_bytes"))
    untiered = (
        sized.select("day_ts", "d_dataset_id", "s")
        .distinct()
        .groupBy("day_ts")
        .agg(F.sum("s").alias("untiered_bytes"))
    )
    days = daily_sets.select("day_ts").distinct()
    return (
        days.join(tiered, "day_ts", "left")
        .join(untiered, "day_ts", "left")
        .select(
            "day_ts",
            F.coalesce("tiered_bytes", F.lit(0)).cast("long").alias("tiered_bytes"),
            F.coalesce("untiered_bytes", F.lit(0)).cast("long").alias("untiered_bytes"),
        )
        .withColumn("equal", F.col("tiered_bytes") == F.col("untiered_bytes"))
    )


def week_coverage_gaps(calendar: DataFrame) -> DataFrame:
    """Frame weeks of a dense calendar with no read."""
    return calendar.where(F.col("n_datasets") == 0).select("tier_label", "week_ts", "week_index")
