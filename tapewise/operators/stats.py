"""Distributed statistics: exact quantiles without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
aggregation buffer. For groups that grow with the data (all datasets of a
tier, say) that buffer is unbounded, so :func:`exact_quantiles` first
brackets each wanted rank with an approximate quantile sketch and then
ranks exactly only the values inside the bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the sketch that brackets the exact ranks: the bracket
# holds about 6 / SKETCH_ACCURACY of a group's values.
SKETCH_ACCURACY = 100_000


def _qname(q: float) -> str:
    return f"q_{round(q * 1_000_000)}"


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    qs: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, with linear interpolation between ranks.

    For n non-NULL values sorted ascending, quantile q sits at position
    h = (n - 1) * q; the result is v[floor(h)] + (h - floor(h)) *
    (v[ceil(h)] - v[floor(h)]), the same rule as Spark's ``percentile``.

    Returns one row per group: the ``by`` columns, ``n`` and one column per
    quantile named by :func:`quantile_column`. Work per group is bounded:
    the sketch has a fixed size, and only values whose rank lies within
    3/accuracy of a wanted rank, and the next value on either side, are ranked
    exactly, after collapsing equal values into counts. The per-group
    brackets are broadcast, so ``by`` should name a bounded number of groups
    (tiers, slices, policies), however many rows each group holds.
    """
    by = list(by)
    eps = 3.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"))
    aggs = [F.count("*").alias("n")]
    for q in qs:
        name = _qname(q)
        aggs.append(F.percentile_approx("v", max(q - eps, 0.0), accuracy).alias(f"{name}_a"))
        aggs.append(F.percentile_approx("v", min(q + eps, 1.0), accuracy).alias(f"{name}_b"))
    stats = vals.groupBy(*by).agg(*aggs)
    brackets = []
    for q in qs:
        name = _qname(q)
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(q))
        brackets.append(
            F.struct(
                F.lit(name).alias("name"),
                F.floor(h).cast("long").alias("lo_rank"),
                F.ceil(h).cast("long").alias("hi_rank"),
                (h - F.floor(h)).alias("frac"),
                F.col(f"{name}_a").alias("a"),
                F.col(f"{name}_b").alias("b"),
            )
        )
    targets = stats.select(*by, "n", F.inline(F.array(*brackets)))
    # The sketch returns values of the group, and the wanted rank may lie between two: take in the
    # nearest value on either side.
    near = (
        vals.join(F.broadcast(targets.select(*by, "name", "a", "b")), by, "inner")
        .groupBy(*by, "name")
        .agg(F.max(F.when(F.col("v") < F.col("a"), F.col("v"))).alias("below_a"), F.min(F.when(F.col("v") > F.col("b"), F.col("v"))).alias("above_b"))
    )
    targets = (
        targets.join(near, by + ["name"])
        .withColumns({"a": F.coalesce("below_a", "a"), "b": F.coalesce("above_b", "b")})
        .drop("below_a", "above_b")
    )
    # Values inside each bracket, collapsed to (value, count), and how many
    # values of the group lie below the bracket.
    joined = vals.join(F.broadcast(targets.select(*by, "name", "a", "b")), by, "inner")
    below = joined.groupBy(*by, "name").agg(F.count_if(F.col("v") < F.col("a")).alias("below"))
    inside = (
        joined.where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
        .groupBy(*by, "name", "v")
        .agg(F.count("*").alias("cnt"))
    )
    running = Window.partitionBy(*by, "name").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(below, by + ["name"], "inner")
        .withColumn("upto", F.col("below") + F.sum("cnt").over(running))
        .withColumn("start", F.col("upto") - F.col("cnt"))
        .join(targets, by + ["name"], "inner")
    )

    def value_at(rank: str) -> DataFrame:
        hit = (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("upto"))
        return ranked.where(hit).select(*by, "name", F.col("v").alias(rank.replace("rank", "v")))

    lo = value_at("lo_rank")
    hi = value_at("hi_rank")
    per_q = (
        targets.join(lo, by + ["name"], "left")
        .join(hi, by + ["name"], "left")
        .select(
            *by,
            "n",
            "name",
            (F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))).alias("qv"),
        )
    )
    wide = per_q.groupBy(*by, "n").pivot("name", [_qname(q) for q in qs]).agg(F.first("qv"))
    return wide.select(*by, F.col("n").cast("long").alias("n"), *[F.col(_qname(q)) for q in qs])


def quantile_column(q: float) -> str:
    """Name of the column :func:`exact_quantiles` returns for quantile ``q``."""
    return _qname(q)
