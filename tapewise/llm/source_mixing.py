"""Mixing sources to target weights by weighted fair queueing.

Every source queues its shuffled documents, twice over, so that a small source can give
up to twice its size. A document's virtual finish time is the number of words its source
has sent when the document ends, divided by the source's target. Sorted by finish time,
all sources advance in step, and cutting the mix at the total budget leaves each near
its target.

No source is queued in one task: a queue is cut into slots by the shuffling hash, and
running sums inside a slot start from the total of the slots before it. The place of the
cut is found the same way over slots of finish time. The number of slots follows the
number of rows and doesn't change the result.

Defined results: a null text counts 0 words and is never taken, nor is any text without
words. A null source is a source of its own, last in order. Repeated rows are repeated
documents. An empty table gives an empty result. Other columns pass through; an input
column with the name of a result is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.common import packed, stored, unpacked, words

PASSES = 2
SLOT_ROWS = 20_000
_RESULTS = ("size", "source_size", "target", "finish_times")


def source_targets(sizes: DataFrame, weights: Sequence[int], budget_percent: int) -> DataFrame:
    """Words wanted of each source: its share of the budget by weight, at most PASSES times its size.

    ``sizes`` has a row for each source (source, source_size). What a capped source can't
    give is shared anew by weight. The sources that end up capped are those with the least
    size for their weight: in that order, a source is capped if its cap is below its share
    of what the sources before it leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def left_of(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(by_room), F.lit(0))

    shared = (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * PASSES)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("budget_left", left_of(F.sum("source_size").over(everything) * budget_percent / 100, "cap"))
        .withColumn("level", F.col("budget_left") / left_of(F.sum("weight").over(everything), "weight"))
        .withColumn("free_room", F.when(F.col("room") > F.col("level"), F.col("room")))
        .withColumn("free_level", F.min_by("level", "free_room").over(everything))
    )
    target = F.when(F.col("free_room").isNull(), F.col("cap")).otherwise(F.col("weight") * F.col("free_level"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def queue_documents(docs: DataFrame, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``finish_times``, one for each pass; options as in ``mix_documents``."""
    return unpacked(_queue(docs, **options), docs.columns, *_RESULTS)


def mix_documents(docs: DataFrame, budget_percent: int = 150, **options) -> DataFrame:
    """The rows as often as the mix takes them, in its order.

    Options are ``keys``, the columns that tell documents apart, the ``source`` and ``text``
    columns, and the ``weights`` of the sources in order.
    """
    queued = _queue(docs, budget_percent=budget_percent, **options)
    last = last_finish_time(stored(queued.select("size", "finish_times")), budget_percent)
    taken = queued.withColumn("finish_time", F.explode("finish_times")).where(F.col("finish_time") <= last)
    return taken.orderBy("finish_time").select("document.*")


def _queue(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    source: str = "source",
    text: str = "text",
    weights: Sequence[int] = (3, 1, 2),
    budget_percent: int = 150,
) -> DataFrame:
    """The rows as ``document``, with their size, source_size, target and finish_times."""
    slots = 1 + docs.count() // SLOT_ROWS
    order = F.xxhash64(*keys, text)
    sized = packed(
        docs,
        F.size(words(F.col(text))).cast("long").alias("size"),
        F.struct(F.col(source).alias("source")).alias("queue"),
        order.alias("place"),
        F.floor((order / 2.0**64 + 0.5) * slots).alias("slot"),
    )
    slot_sums = sized.groupBy("queue", "slot").agg(F.sum("size").alias("slot_size"))
    before = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_starts = slot_sums.withColumn("sent_before", F.coalesce(F.sum("slot_size").over(before), F.lit(0))).drop("slot_size")
    sizes = slot_sums.groupBy(F.col("queue.source").alias("source")).agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_percent).select(
        F.struct("source").alias("queue"), "source_size", "target"
    )
    upto = Window.partitionBy("queue", "slot").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = F.col("sent_before") + F.col("sent_in_slot")
    finish = [F.try_divide(sent + F.col("source_size") * k, "target") for k in range(PASSES)]
    return (
        sized.withColumn("sent_in_slot", F.sum("size").over(upto))
        .join(slot_starts.join(targets, "queue"), ["queue", "slot"])
        .withColumn("finish_times", F.when(F.col("size") > 0, F.array(*finish)).otherwise(F.array().cast("array<double>")))
        .select("document", *_RESULTS)
    )


def last_finish_time(queued: DataFrame, budget_percent: int = 150) -> float:
    """The finish time at which the mix has used up its budget.

    Documents with the same finish time go in together or not at all. ``queued`` is read
    several times, so pass a stored table.
    """
    slots = 1 + queued.count() // SLOT_ROWS
    ends = queued.select("size", F.explode("finish_times").alias("finish")).withColumn("slot", F.floor(F.col("finish") * slots))
    # Every document is in the queue PASSES times.
    budget = F.sum("size").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * (
        min(budget_percent / 100, PASSES) / PASSES
    )
    cut = (
        ends.groupBy("slot")
        .agg(F.sum("size").alias("size"))
        .withColumns({"budget": budget, "upto": F.sum("size").over(Window.orderBy("slot"))})
        .where(F.col("upto") > F.col("budget"))
        .orderBy("slot")
        .first()
    )
    if cut is None:
        return float("inf")
    left = cut["budget"] - (cut["upto"] - cut["size"])
    upto = F.sum("size").over(Window.orderBy("finish"))
    last = ends.where(F.col("slot") == cut["slot"]).withColumn("upto", upto).where(F.col("upto") <= left).agg(F.max("finish")).first()[0]
    return cut["slot"] / slots if last is None else last


def times_taken(last_finish: float) -> Column:
    """How many passes of a queued document finish before the cut."""
    return F.size(F.filter("finish_times", lambda t: t <= last_finish))
