"""Forecast of which datasets are read again soon, from how they were read so far.

Two things tell most about a dataset's next weeks: how long it has been idle, and in how
many of the last RECENT weeks it was read. Earlier weeks, whose outcome is known, give the
share of datasets read again for each pair of the two. There are at most (RECENT + 1)^2
pairs, whatever the number of datasets and weeks.

Pairs that few datasets had lean on all datasets idle for as long, and these on the overall
share, so a pair never met still gets a sensible chance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.columns import SECONDS_PER_WEEK

#: A dataset read within so many weeks counts as read again.
HORIZON = 6
#: So many weeks, the last whose outcome is known, are forecast.
FORECAST_WEEKS = 12
#: So many weeks back, each week read counts.
RECENT = 12
#: The wider group weighs as much as so many datasets of the pair.
PRIOR_ROWS = 20


def dataset_weeks(sliced: DataFrame, frames: DataFrame) -> DataFrame:
    """A row for each slice, dataset and week from its first read on, as far as the outcome is known.

    ``idle_weeks`` and ``recent_weeks`` look back only, ``reread`` looks HORIZON weeks ahead.
    ``is_forecast`` marks the weeks to forecast, ``is_known`` those whose outcome was known
    before the first of them. A dataset's weeks are held as one array, at most as long as
    the history has weeks.
    """
    read = sliced.groupBy("tier_label", "d_dataset_id").agg(F.collect_set("week_ts").alias("read"))
    placed = read.join(F.broadcast(frames.select("tier_label", "frame_start", "n_weeks")), "tier_label")
    weeks = F.transform("read", lambda w: ((w - F.col("frame_start")) / SECONDS_PER_WEEK).cast("int"))
    placed = placed.withColumns({"weeks": weeks, "last": F.col("n_weeks") - 1 - HORIZON}).where(F.array_min("weeks") <= F.col("last"))
    rows = placed.withColumn("i", F.explode(F.sequence(F.array_min("weeks"), "last")))
    i, first = F.col("i"), F.greatest(F.col("last") - FORECAST_WEEKS + 1, F.lit(0))
    return rows.select(
        "tier_label",
        "d_dataset_id",
        (F.col("frame_start") + i * F.lit(SECONDS_PER_WEEK).cast("long")).alias("week_ts"),
        (i - F.array_max(F.filter("weeks", lambda w: w <= i))).alias("idle_weeks"),
        F.size(F.filter("weeks", lambda w: (w > i - RECENT) & (w <= i))).alias("recent_weeks"),
        F.exists("weeks", lambda w: (w > i) & (w <= i + HORIZON)).alias("reread"),
        (i >= first).alias("is_forecast"),
        (i + HORIZON <= first).alias("is_known"),
    )


def reread_chances(counts: Mapping[tuple[int, int], tuple[int, int]]) -> list[tuple[int, int, float]]:
    """The chance of a reread for every (idle, recent) pair, from (datasets, rereads) of those met; none without any."""
    if not counts:
        return []

    def share(pairs: Mapping, otherwise: float) -> float:
        rows, rereads = (sum(p[k] for p in pairs.values()) for k in (0, 1))
        return (rereads + PRIOR_ROWS * otherwise) / (rows + PRIOR_ROWS)

    overall = sum(r for _, r in counts.values()) / sum(n for n, _ in counts.values())
    chances = []
    for idle in range(RECENT + 1):
        as_idle = share({k: v for k, v in counts.items() if k[0] == idle}, overall)
        for recent in range(RECENT + 1):
            chances.append((idle, recent, share({k: v for k, v in counts.items() if k == (idle, recent)}, as_idle)))
    return chances


def reread_forecast(sliced: DataFrame, frames: DataFrame) -> DataFrame:
    """For the last weeks with a known outcome: every dataset read before, and its forecast chance of a reread.

    The chance is NULL where the history is too short to learn from. ``sliced`` holds one
    slice and is read twice, so pass a stored table.
    """
    rows = dataset_weeks(sliced, frames).withColumn("idle", F.least("idle_weeks", F.lit(RECENT)))
    met = rows.where("is_known").groupBy("idle", "recent_weeks").agg(F.count("*").alias("n"), F.count_if("reread").alias("rereads"))
    chances = reread_chances({(r["idle"], r["recent_weeks"]): (r["n"], r["rereads"]) for r in met.collect()})
    table = sliced.sparkSession.createDataFrame(chances, "idle int, recent_weeks int, p_reread double")
    return (
        rows.where("is_forecast")
        .join(F.broadcast(table), ["idle", "recent_weeks"], "left")
        .select("week_ts", "d_dataset_id", "idle_weeks", "reread", "p_reread")
    )
