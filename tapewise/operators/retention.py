"""Retention model: what a "delete after P idle weeks" disk policy costs.

Weeks of a slice's frame are numbered 0..n-1. ``A[i]`` is the set of
datasets read in week i and ``C[i]`` the set created in week i. For a policy
``P``, a grace ``D`` for new datasets and ``M = max(P, D)``:

* accessed working set ``WA[i] = A[max(i-P+1, M-P) .. i]``
* created working set ``WC[i] = C[max(i-D+1, M-D) .. i] - WA[i]``
* weeks ``i < M`` are warm-up and recall or free nothing; afterwards
  ``recalled[i] = A[i] - A[i-P .. i-1] - C[i-D .. i-1]`` and
  ``freed[i] = (C[i-D] - WA[i]) | (A[i-P] - WA[i] - WC[i])``.

With no creations and ``D = 0`` this is the model without a grace period.

No formula couples two datasets, so the work partitions by dataset. Each
dataset's reads become *stays* on disk: a read in week ``w`` keeps it in the
accessed set for ``[w, min(next read, w + P))``, and its creation keeps it in
the created set for ``[c, c + D)`` minus the accessed stays. Stays, recalls
and frees are emitted as per-week byte deltas, summed per (slice, policy,
week), and turned into working sets by running sums over the dense week
calendar. The only window over fact rows is a ``lag``/``lead`` per dataset;
the cost grows with dataset-weeks times policies, not with ``P`` or ``D``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.functions.columns import SECONDS_PER_WEEK
from tapewise.operators.access import CLASS, analysis_frames, slice_reads, with_slices

# How the grace period is derived from the policy and the base grace D.
GRACE_MODES = {
    "d": lambda p, d: d,
    "p_plus_d": lambda p, d: p + d,
    "max_p_d": lambda p, d: max(p, d),
}

DEFAULT_POLICIES = (1, 3, 6, 12)
DEFAULT_GRACE = 7

POLICY_KEYS = ["tier_label", "policy", "grace_weeks", "grace_mode"]

#: What an event changes: accessed bytes, created bytes, recalled bytes, freed bytes.
DELTAS = ["d_acc", "d_cre", "rec", "fre"]

TIMELINE_COLUMNS = [
    "tier_label",
    "policy",
    "grace_weeks",
    "grace_mode",
    "week_ts",
    "week_index",
    "is_warmup",
    "accessed_bytes",
    "created_bytes",
    "recalled_bytes",
    "freed_bytes",
]


def policy_grid(
    frames: DataFrame,
    policies: Sequence[int] = DEFAULT_POLICIES,
    grace: int = DEFAULT_GRACE,
    modes: Sequence[str] = ("d",),
    grace_by_slice: DataFrame | None = None,
) -> DataFrame:
    """The (slice, policy, grace) combinations to evaluate, one row each.

    Its size is the number of slices times ``len(policies) * len(modes)``,
    known when the plan is built, so the engine broadcasts it.
    ``grace_by_slice`` (tier_label, grace_weeks) overrides the base grace
    per slice; slices without a row keep ``grace``.
    """
    if not policies:
        raise ValueError("at least one policy is needed")
    if any(p < 1 for p in policies):
        raise ValueError("policies are whole weeks >= 1")
    unknown = set(modes) - set(GRACE_MODES)
    if unknown:
        raise ValueError(f"unknown grace modes: {sorted(unknown)}")
    slices = frames.select("tier_label")
    if grace_by_slice is not None:
        slices = slices.join(
            F.broadcast(grace_by_slice.select("tier_label", F.col("grace_weeks").alias("base_grace"))),
            "tier_label",
            "left",
        ).select("tier_label", F.coalesce("base_grace", F.lit(grace)).alias("base_grace"))
    else:
        slices = slices.withColumn("base_grace", F.lit(grace))
    combos = [(p, m) for m in modes for p in policies]
    d = F.col("base_grace")
    structs = []
    for p, m in combos:
        if m == "d":
            g = d
        elif m == "p_plus_d":
            g = d + F.lit(p)
        else:
            g = F.greatest(d, F.lit(p))
        structs.append(
            F.struct(F.lit(p).cast("int").alias("policy"), g.cast("int").alias("grace_weeks"), F.lit(m).alias("grace_mode"))
        )
    return slices.select("tier_label", F.inline(F.array(*structs)))


def no_grace_grid(frames: DataFrame, policies: Sequence[int] = DEFAULT_POLICIES) -> DataFrame:
    """Policies of the model without creations or grace (D = 0, so M = P)."""
    return policy_grid(frames, policies, grace=0, modes=("d",))


def sum_events(events: DataFrame) -> DataFrame:
    """Byte deltas summed per slice, policy and week."""
    return events.groupBy(*POLICY_KEYS, "week").agg(*[F.sum(c).alias(c) for c in DELTAS])


class RetentionModel:
    """The retention model over one set of inputs, for every row of a policy grid.

    Parameters
    ----------
    weekly:
        (tier_label, d_dataset_id, week_ts, first_day_ts): one row per dataset
        and week read in a slice, with the first day of that week it was read.
    frames:
        (tier_label, frame_start, frame_end, n_weeks), one row per slice.
    sizes:
        (d_dataset_id, dataset_size); a missing or NULL size counts 0.
    grid:
        (tier_label, policy, grace_weeks, grace_mode), see :func:`policy_grid`.
    creations:
        (tier_label, d_dataset_id, creation_week_ts) of the slice's datasets,
        or None for the model without creations.
    """

    def __init__(
        self,
        weekly: DataFrame,
        frames: DataFrame,
        sizes: DataFrame,
        grid: DataFrame,
        creations: DataFrame | None = None,
    ) -> None:
        self.weekly = weekly
        # One row per slice label: a bounded broadcast.
        self.frames = F.broadcast(frames.select("tier_label", "frame_start", "n_weeks"))
        self.sizes = sizes.select("d_dataset_id", F.col("dataset_size").cast("long").alias("dataset_size"))
        # Slices times policies: a bounded broadcast.
        self.grid = F.broadcast(grid.select("tier_label", "policy", "grace_weeks", "grace_mode"))
        self.creations = creations
        self._dataset_weeks: DataFrame | None = None

    # -- inputs per dataset -------------------------------------------------

    def _creation_index(self) -> DataFrame | None:
        if self.creations is None:
            return None
        c = self.creations.join(self.frames, "tier_label", "inner").select(
            "tier_label",
            "d_dataset_id",
            ((F.col("creation_week_ts") - F.col("frame_start")) / F.lit(SECONDS_PER_WEEK)).cast("int").alias("c"),
            "n_weeks",
        )
        # Creations outside the frame have no effect.
        return c.where((F.col("c") >= 0) & (F.col("c") < F.col("n_weeks"))).select("tier_label", "d_dataset_id", "c")

    def dataset_weeks(self) -> DataFrame:
        """One row per (slice, dataset, read week): week index, previous and next read week,
        creation week index (NULL outside the frame) and size. Independent of the policy."""
        if self._dataset_weeks is None:
            self._dataset_weeks = self._build_dataset_weeks()
        return self._dataset_weeks

    def materialize(self) -> "RetentionModel":
        """Store the per-dataset weeks in the checkpoint folder, so every report reuses them."""
        self._dataset_weeks = self.dataset_weeks().checkpoint(eager=True)
        return self

    def _build_dataset_weeks(self) -> DataFrame:
        w = self.weekly.join(self.frames, "tier_label", "inner").select(
            "tier_label",
            "d_dataset_id",
            "first_day_ts",
            "frame_start",
            "n_weeks",
            ((F.col("week_ts") - F.col("frame_start")) / F.lit(SECONDS_PER_WEEK)).cast("int").alias("w"),
        )
        by_dataset = Window.partitionBy("tier_label", "d_dataset_id").orderBy("w")
        w = w.withColumn("prv", F.lag("w").over(by_dataset)).withColumn("nxt", F.lead("w").over(by_dataset))
        created = self._creation_index()
        if created is not None:
            w = w.join(created, ["tier_label", "d_dataset_id"], "left")
        else:
            w = w.withColumn("c", F.lit(None).cast("int"))
        return w.join(self.sizes, "d_dataset_id", "left").select(
            "tier_label",
            "d_dataset_id",
            "first_day_ts",
            "frame_start",
            "n_weeks",
            "w",
            "prv",
            "nxt",
            "c",
            F.coalesce(F.col("dataset_size"), F.lit(0)).cast("long").alias("s"),
        )

    def histories(self) -> DataFrame:
        """Read weeks with equal neighbours and creation week as one row, their bytes summed.

        Sums over datasets need no more, and the number of these rows depends on the weeks
        of the history, not on how many datasets share them.
        """
        return self.dataset_weeks().groupBy("tier_label", "frame_start", "n_weeks", "w", "prv", "nxt", "c").agg(F.sum("s").alias("s"))

    def read_rows(self, weeks: DataFrame | None = None) -> DataFrame:
        """Every row of ``weeks`` for each policy; by default one per slice, dataset and read week."""
        rows = (self.dataset_weeks() if weeks is None else weeks).join(self.grid, "tier_label", "inner")
        rows = rows.withColumn("M", F.greatest(F.col("policy"), F.col("grace_weeks")))
        # Reads before week M - P and creations before week M - D have no effect.
        rows = rows.where(F.col("w") >= F.col("M") - F.col("policy"))
        return rows.withColumn(
            "c", F.when(F.col("c") >= F.col("M") - F.col("grace_weeks"), F.col("c"))
        )

    def created_rows(self, summed: bool = False) -> DataFrame | None:
        """One row per (slice, dataset created in the frame, grid row), or per creation week if ``summed``."""
        created = self._creation_index()
        if created is None:
            return None
        sized = created.join(self.sizes, "d_dataset_id", "left").withColumn("s", F.coalesce("dataset_size", F.lit(0)).cast("long"))
        if summed:
            sized = sized.groupBy("tier_label", "c").agg(F.sum("s").alias("s"))
        rows = (
            sized.join(self.frames, "tier_label", "inner")
            .join(self.grid, "tier_label", "inner")
            .withColumn("M", F.greatest(F.col("policy"), F.col("grace_weeks")))
        )
        return rows.where(F.col("c") >= F.col("M") - F.col("grace_weeks"))

    # -- rules ----------------------------------------------------------------

    @staticmethod
    def _rules() -> dict[str, Column]:
        w, c, P, D, M, n = (F.col(x) for x in ("w", "c", "policy", "grace_weeks", "M", "n_weeks"))
        prv, nxt = F.col("prv"), F.col("nxt")
        stay_end = F.least(nxt, w + P)
        in_grace_before = F.coalesce((w - c >= 1) & (w - c <= D), F.lit(False))
        recalled = (w >= M) & (prv.isNull() | (w - prv > P)) & ~in_grace_before
        idle_week = w + P
        idle = (
            (idle_week >= M)
            & (idle_week < n)
            & (nxt.isNull() | (nxt > idle_week))
            & ~F.coalesce((c <= idle_week) & (idle_week <= c + D - 1), F.lit(False))
        )
        overlap_lo = F.greatest(w, c)
        overlap_hi = F.least(stay_end, c + D)
        overlaps = c.isNotNull() & (overlap_lo < overlap_hi)
        covers_grace_end = c.isNotNull() & (w <= c + D) & (c + D < stay_end) & (c + D < n)
        return {
            "stay_end": stay_end,
            "recalled": recalled,
            "idle": idle,
            "idle_at_grace_end": F.coalesce(idle_week == c + D, F.lit(False)),
            "overlap_lo": overlap_lo,
            "overlap_hi": overlap_hi,
            "overlaps": overlaps,
            "covers_grace_end": covers_grace_end,
        }

    @staticmethod
    def _event(cond: Column | None, week: Column, acc: Column, cre: Column, rec: Column, fre: Column) -> Column:
        ev = F.struct(
            week.cast("int").alias("week"),
            acc.cast("long").alias("d_acc"),
            cre.cast("long").alias("d_cre"),
            rec.cast("long").alias("rec"),
            fre.cast("long").alias("fre"),
        )
        return ev if cond is None else F.when(cond, ev)

    def events(self) -> DataFrame:
        """Per-week byte deltas of every (slice, policy) before summing."""
        r = self._rules()
        s, zero, n = F.col("s"), F.lit(0), F.col("n_weeks")
        w, c, P, D = F.col("w"), F.col("c"), F.col("policy"), F.col("grace_weeks")
        ev = self._event
        read_events = F.array(
            ev(None, w, s, zero, F.when(r["recalled"], s).otherwise(zero), zero),
            ev(r["stay_end"] < n, r["stay_end"], -s, zero, zero, zero),
            # A free at the end of grace is counted by the creation row.
            ev(r["idle"] & ~r["idle_at_grace_end"], w + P, zero, zero, zero, s),
            ev(r["overlaps"], r["overlap_lo"], zero, -s, zero, zero),
            ev(r["overlaps"] & (r["overlap_hi"] < n), r["overlap_hi"], zero, s, zero, zero),
            # A read stay covering the end of grace cancels that free.
            ev(r["covers_grace_end"], c + D, zero, zero, zero, -s),
        )
        keys = ["tier_label", "policy", "grace_weeks", "grace_mode"]
        out = self.read_rows(self.histories()).select(*keys, F.explode(F.filter(read_events, lambda x: x.isNotNull())).alias("e"))
        created = self.created_rows(summed=True)
        if created is not None:
            grace_end = c + D
            created_events = F.array(
                ev(None, c, zero, s, zero, zero),
                ev(grace_end < n, grace_end, zero, -s, zero, zero),
                ev(grace_end < n, grace_end, zero, zero, zero, s),
            )
            out = out.unionByName(
                created.select(*keys, F.explode(F.filter(created_events, lambda x: x.isNotNull())).alias("e"))
            )
        return out.select(*keys, "e.*")

    def timeline(self) -> DataFrame:
        """Weekly accessed and created working sets, recalled and freed bytes, every frame week."""
        return self.timeline_of(sum_events(self.events()))

    def timeline_of(self, sums: DataFrame) -> DataFrame:
        """The timeline from the summed deltas of each week; those outside the frame have no effect."""
        keys = POLICY_KEYS
        weeks = (
            self.frames.select(
                "tier_label",
                "frame_start",
                F.explode(F.sequence(F.lit(0), F.col("n_weeks") - F.lit(1))).alias("week"),
            )
            .join(self.grid, "tier_label", "inner")
        )
        dense = weeks.join(sums, keys + ["week"], "left")
        running = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        M = F.greatest(F.col("policy"), F.col("grace_weeks"))
        return dense.select(
            "tier_label",
            "policy",
            "grace_weeks",
            "grace_mode",
            (F.col("frame_start") + F.col("week").cast("long") * F.lit(SECONDS_PER_WEEK)).alias("week_ts"),
            F.col("week").cast("int").alias("week_index"),
            (F.col("week") < M).alias("is_warmup"),
            F.sum(F.coalesce("d_acc", F.lit(0))).over(running).cast("long").alias("accessed_bytes"),
            F.sum(F.coalesce("d_cre", F.lit(0))).over(running).cast("long").alias("created_bytes"),
            F.coalesce("rec", F.lit(0)).cast("long").alias("recalled_bytes"),
            F.coalesce("fre", F.lit(0)).cast("long").alias("freed_bytes"),
        )

    def recall_events(self) -> DataFrame:
        """Each recall: slice, policy, week, dataset, its size and the first day it was read that week."""
        r = self._rules()
        return self.read_rows().where(r["recalled"]).select(
            "tier_label",
            "policy",
            "grace_weeks",
            "grace_mode",
            (F.col("frame_start") + F.col("w").cast("long") * F.lit(SECONDS_PER_WEEK)).alias("week_ts"),
            "d_dataset_id",
            F.col("s").alias("dataset_size"),
            F.col("first_day_ts").alias("recall_day_ts"),
        )

    def deletion_schedule(self) -> DataFrame:
        """Each dataset on disk in the frame's last week: its size, last read week and the week it would be deleted.

        It stays until its last read is ``P`` weeks old and its grace is over, whichever is later.
        """
        keys = ["tier_label", "policy", "grace_weeks", "grace_mode", "frame_start", "d_dataset_id", "s"]
        unread = F.lit(None).cast("int")
        held = self.read_rows().where(F.col("nxt").isNull() & (F.col("w") + F.col("policy") >= F.col("n_weeks")))
        held = held.select(*keys, F.col("w").alias("last_read"), unread.alias("created"))
        created = self.created_rows()
        if created is not None:
            in_grace = created.where(F.col("c") + F.col("grace_weeks") >= F.col("n_weeks"))
            held = held.unionByName(in_grace.select(*keys, unread.alias("last_read"), F.col("c").alias("created")))
        held = held.groupBy(*keys).agg(F.max("last_read").alias("last_read"), F.max("created").alias("created"))

        def week(index: Column) -> Column:
            return F.col("frame_start") + index.cast("long") * F.lit(SECONDS_PER_WEEK)

        return held.select(
            "tier_label",
            "policy",
            "d_dataset_id",
            F.col("s").alias("dataset_size"),
            week(F.col("last_read")).alias("last_read_week_ts"),
            week(F.greatest(F.col("last_read") + F.col("policy"), F.col("created") + F.col("grace_weeks"))).alias("delete_week_ts"),
        )

    def free_events(self) -> DataFrame:
        """Each dataset leaving disk: slice, policy, week, dataset, size and reason (idle, grace, both)."""
        r = self._rules()
        keys = ["tier_label", "policy", "grace_weeks", "grace_mode", "frame_start", "d_dataset_id", "s"]
        reads = self.read_rows()
        idle = reads.where(r["idle"]).select(
            *keys, (F.col("w") + F.col("policy")).alias("week"), F.lit(1).alias("kind")
        )
        cover = reads.where(r["covers_grace_end"]).select(
            *keys, (F.col("c") + F.col("grace_weeks")).alias("week"), F.lit(4).alias("kind")
        )
        marks = idle.unionByName(cover)
        created = self.created_rows()
        if created is not None:
            grace = created.where(F.col("c") + F.col("grace_weeks") < F.col("n_weeks")).select(
                *keys, (F.col("c") + F.col("grace_weeks")).alias("week"), F.lit(2).alias("kind")
            )
            marks = marks.unionByName(grace)
        flags = marks.groupBy(*keys, "week").agg(F.bit_or("kind").alias("kinds"))
        is_idle = (F.col("kinds").bitwiseAND(F.lit(1))) != 0
        is_grace = ((F.col("kinds").bitwiseAND(F.lit(2))) != 0) & ((F.col("kinds").bitwiseAND(F.lit(4))) == 0)
        reason = F.when(is_idle & is_grace, F.lit("both")).when(is_idle, F.lit("idle")).when(is_grace, F.lit("grace"))
        return flags.where(is_idle | is_grace).select(
            "tier_label",
            "policy",
            "grace_weeks",
            "grace_mode",
            (F.col("frame_start") + F.col("week").cast("long") * F.lit(SECONDS_PER_WEEK)).alias("week_ts"),
            "d_dataset_id",
            F.col("s").alias("dataset_size"),
            reason.alias("reason"),
        )


def sweep_inputs(reads: DataFrame, dates: DataFrame | None):
    """Slice-level inputs of the model from daily reads and dataset dates.

    Returns (weekly, frames, creations): weekly reads per slice, the frame
    of each slice, and the creation week of each slice's datasets.
    """
    sliced = slice_reads(reads)
    frames = analysis_frames(sliced)
    weekly = sliced.groupBy("tier_label", "d_dataset_id", "week_ts").agg(F.min("day_ts").alias("first_day_ts"))
    creations = None
    if dates is not None:
        creations = with_slices(
            dates.where(F.col("creation_week_ts").isNotNull()).select("d_dataset_id", "creation_week_ts", CLASS)
        ).select("tier_label", "d_dataset_id", "creation_week_ts")
    return weekly, frames, creations
