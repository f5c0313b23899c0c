"""First-access lag: how soon new datasets are first read after creation.

The lag of a dataset is measured from its catalog creation (and last
modification) to the first UTC day on which an analysis job read it. The
distribution of lags per tier suggests the grace period new datasets need
on disk before an idle-week policy may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.columns import SECONDS_PER_DAY, tier_label
from tapewise.operators.access import CLASS
from tapewise.operators.catalog import OBSERVATION_START
from tapewise.operators.stats import exact_quantiles, quantile_column

LAG_COLUMNS = [
    "d_dataset_id",
    "tier_label",
    "d_creation_date",
    "d_last_modification_date",
    "first_access_day",
    "creation_delta_days",
    "modification_delta_days",
    "whole_day_delta",
]


def first_access(reads: DataFrame) -> DataFrame:
    """The first day each dataset was read: d_dataset_id, class, first_access_day."""
    return reads.groupBy("d_dataset_id", CLASS).agg(F.min("day_ts").alias("first_access_day"))


def dates_with_first_access(dates: DataFrame, first: DataFrame, how: str = "inner") -> DataFrame:
    """Dataset dates next to first reads; ``how="right"`` keeps read datasets without dates."""
    return dates.drop(CLASS).join(first, "d_dataset_id", how)


def access_lags(first: DataFrame, dates: DataFrame, cutoff: float = OBSERVATION_START) -> DataFrame:
    """Lags in days of datasets created after ``cutoff`` that were read at least once.

    ``creation_delta_days`` subtracts the exact creation time from the
    first read day, so a read on the creation day is <= 0;
    ``whole_day_delta`` subtracts the creation day and is 0 then.
    """
    joined = dates_with_first_access(dates.where(F.col("d_creation_date") > F.lit(cutoff)), first)
    day = F.lit(float(SECONDS_PER_DAY))
    return joined.select(
        "d_dataset_id",
        tier_label(F.col(CLASS)).alias("tier_label"),
        "d_creation_date",
        "d_last_modification_date",
        "first_access_day",
        ((F.col("first_access_day") - F.col("d_creation_date")) / day).alias("creation_delta_days"),
        ((F.col("first_access_day") - F.col("d_last_modification_date")) / day).alias("modification_delta_days"),
        ((F.col("first_access_day") - F.col("creation_day_ts")) / F.lit(SECONDS_PER_DAY))
        .cast("int")
        .alias("whole_day_delta"),
    )


def null_audit(first: DataFrame, dates: DataFrame) -> DataFrame:
    """NULL counts per column after joining read datasets to their dates."""
    joined = dates_with_first_access(dates, first.select("d_dataset_id", "first_access_day"), "right")
    cols = ["d_creation_date", "d_last_modification_date", "creation_day_ts", "first_access_day"]
    counts = joined.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").cast("long").alias("rows"),
                        F.col(c).cast("long").alias("nulls"),
                        (F.col(c) == 0).alias("ok"),
                    )
                    for c in cols
                ]
            )
        )
    )


def accessed_without_dates(first: DataFrame, datasets: DataFrame) -> DataFrame:
    """Read datasets whose catalog creation date is missing."""
    missing = datasets.where(F.col("d_creation_date").isNull()).select("d_dataset_id")
    return first.join(missing, "d_dataset_id", "left_semi").select(
        "d_dataset_id", tier_label(F.col(CLASS)).alias("tier_label"), "first_access_day"
    )


def lag_histogram(lags: DataFrame, bins: int = 100, value: str = "creation_delta_days") -> DataFrame:
    """Dataset counts in ``bins`` equal-width bins spanning each tier's own lag range.

    The last bin is closed, so the largest lag falls in it; a tier whose
    lags are all equal is widened by half a day on both sides. Every bin
    gets a row, empty ones with 0.
    """
    ranges = lags.groupBy("tier_label").agg(F.min(value).alias("lo0"), F.max(value).alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "tier_label",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per tier: a bounded broadcast.
    r = F.broadcast(ranges)
    x, lo, width = F.col(value), F.col("lo"), F.col("width")
    guess = F.floor((x - lo) / width).cast("int")
    # Settle rounding at the edges against the bin bounds themselves.
    exact = (
        F.when(x < lo + guess * width, guess - 1)
        .when(x >= lo + (guess + 1) * width, guess + 1)
        .otherwise(guess)
    )
    binned = (
        lags.where(x.isNotNull())
        .join(r, "tier_label", "inner")
        .select("tier_label", F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("tier_label", "bin")
        .agg(F.count("*").alias("datasets"))
    )
    all_bins = ranges.select("tier_label", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return all_bins.join(binned, ["tier_label", "bin"], "left").select(
        "tier_label",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("datasets"), F.lit(0)).cast("long").alias("datasets"),
    )


def daily_lag_histogram(lags: DataFrame, days: int = 100) -> DataFrame:
    """Datasets first read on each of the first ``days`` days after creation, per tier."""
    counts = (
        lags.where((F.col("creation_delta_days") >= 0) & (F.col("creation_delta_days") < days))
        .groupBy("tier_label", F.floor("creation_delta_days").cast("int").alias("day_bin"))
        .agg(F.count("*").alias("datasets"))
    )
    tiers = lags.select("tier_label").distinct()
    grid = tiers.select("tier_label", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_bin"))
    return grid.join(counts, ["tier_label", "day_bin"], "left").select(
        "tier_label",
        F.col("day_bin").cast("int"),
        F.coalesce(F.col("datasets"), F.lit(0)).cast("long").alias("datasets"),
    )


def short_lag_histogram(lags: DataFrame, days: int = 100) -> DataFrame:
    """Datasets per whole day from creation day to first read, below ``days``, earlier reads included.

    Every day from the tier's earliest (0 at the latest) gets a row, empty ones with 0.
    """
    counts = (
        lags.where(F.col("whole_day_delta") < days)
        .groupBy("tier_label", F.col("whole_day_delta").alias("lag_days"))
        .agg(F.count("*").alias("datasets"))
    )
    first = lags.groupBy("tier_label").agg(F.least(F.min("whole_day_delta"), F.lit(0)).alias("first"))
    grid = first.select("tier_label", F.explode(F.sequence("first", F.lit(days - 1))).alias("lag_days"))
    return grid.join(counts, ["tier_label", "lag_days"], "left").select(
        "tier_label", "lag_days", F.coalesce("datasets", F.lit(0)).cast("long").alias("datasets")
    )


def early_accesses(lags: DataFrame) -> DataFrame:
    """Datasets read before their catalog creation time."""
    return lags.where(F.col("creation_delta_days") < 0)


def same_day_counts(lags: DataFrame) -> DataFrame:
    """Per tier: datasets, first read on the creation day, and read before creation."""
    return lags.groupBy("tier_label").agg(
        F.count("*").alias("datasets"),
        F.count_if(F.col("whole_day_delta") == 0).cast("long").alias("same_day"),
        F.count_if(F.col("creation_delta_days") < 0).cast("long").alias("early"),
    )


def typical_lag(lags: DataFrame, q: float = 0.9) -> DataFrame:
    """The ``q`` lag quantile per tier and the grace in whole weeks (at least 1) it suggests."""
    quant = exact_quantiles(lags, "creation_delta_days", ["tier_label"], [q])
    p = F.col(quantile_column(q))
    return quant.select(
        "tier_label",
        F.col("n").alias("datasets"),
        p.alias("p90_lag_days"),
        F.greatest(F.ceil(p / F.lit(7.0)), F.lit(1)).cast("int").alias("grace_weeks"),
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of the lag per tier from a bounded-size sketch."""
    qs = [0.25, 0.5, 0.75, 0.9]
    est = F.percentile_approx("creation_delta_days", qs, accuracy)
    return lags.groupBy("tier_label").agg(F.count("*").alias("datasets"), est.alias("q")).select(
        "tier_label",
        F.col("datasets").cast("long"),
        *[F.col("q")[i].alias(f"q{int(q * 100)}") for i, q in enumerate(qs)],
    )
