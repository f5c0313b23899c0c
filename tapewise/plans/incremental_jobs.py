"""The retention study kept up to date month by month.

What a dataset adds to the timeline depends on nothing but its own row: size, tier class,
creation week and the weeks it was read. A new archive month changes the rows of the
datasets it read, so the timeline's weekly sums are updated by what the new rows add less
what the old rows had added. Late reports, which change weeks already published, need no
care of their own, and a month that is applied again changes no row.

Earlier months' reports are never read again; the rows remember their weeks. Only when a
slice's first week moves back do its sums start anew, from the rows.

Each month is stored as a new version, whose timeline is written last. A run that stops
midway leaves an incomplete version, which the next run ignores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewise.operators import access, retention
from tapewise.operators.access import CLASS
from tapewise.plans.access_jobs import archive_months
from tapewise.plans.inputs import Inputs
from tapewise.plans.retention_jobs import GRACE, POLICIES
from tapewise.session import new_run_dir
from tapewise.sources.sinks import path_exists, write_table

#: So far ahead that no sum is cut off at the end of the frame, which later months move.
_OPEN_WEEKS = 100_000
_ROW = [CLASS, "dataset_size", "creation_week_ts", "weeks"]


def _dataset_rows(t: Inputs, named_weeks: DataFrame) -> DataFrame:
    """Every catalog dataset with its size, class, creation week and the weeks it was read, in order."""
    weeks = named_weeks.groupBy("dataset_name").agg(F.sort_array(F.collect_set("week_ts")).alias("weeks"))
    dates = t.dates.select("d_dataset_id", "creation_week_ts")
    return (
        access.catalog_with_class(t.datasets, t.tiers)
        .join(weeks, F.col("d_dataset") == F.col("dataset_name"), "left")
        .join(t.sizes.select("d_dataset_id", F.coalesce("dataset_size", F.lit(0)).cast("long").alias("dataset_size")), "d_dataset_id", "left")
        .join(dates, "d_dataset_id", "left")
        .select("d_dataset_id", *_ROW)
    )


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changed rows as they are, and as they were under an id and a size below zero.

    The timeline adds up sizes, so a dataset of negative size takes back what the old row had added.
    """
    row = F.struct(*_ROW)
    both = new.select("d_dataset_id", row.alias("new")).join(old.select("d_dataset_id", row.alias("old")), "d_dataset_id", "full")
    versions = F.array(
        F.struct(F.col("d_dataset_id").alias("id"), F.lit(1).alias("sign"), F.col("new").alias("row")),
        F.struct((-1 - F.col("d_dataset_id")).alias("id"), F.lit(-1).alias("sign"), F.col("old").alias("row")),
    )
    changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.explode(versions).alias("v")).where("v.row is not null")
    size = (F.col("v.row.dataset_size") * F.col("v.sign")).alias("dataset_size")
    return changed.select(F.col("v.id").alias("d_dataset_id"), *[size if c == "dataset_size" else f"v.row.{c}" for c in _ROW])


def _frames(rows: DataFrame) -> DataFrame:
    """First and last week read of every slice."""
    read = access.with_slices(rows.where("weeks is not null"))
    first = read.groupBy("tier_label").agg(F.min(F.element_at("weeks", 1)).alias("frame_start"), F.max(F.element_at("weeks", -1)).alias("frame_end"))
    length = (F.col("frame_end") - F.col("frame_start")) / retention.SECONDS_PER_WEEK + 1
    return first.withColumn("n_weeks", length.cast("int"))


def _model(rows: DataFrame, frames: DataFrame, policies: Sequence[int], grace: int) -> retention.RetentionModel:
    """The retention model over some rows (with tier_label), in frames without an end."""
    weekly = rows.select("tier_label", "d_dataset_id", F.explode("weeks").alias("week_ts")).withColumn("first_day_ts", F.col("week_ts"))
    created = rows.where("creation_week_ts is not null").select("tier_label", "d_dataset_id", "creation_week_ts")
    sizes = rows.select("d_dataset_id", "dataset_size").distinct()
    grid = retention.policy_grid(frames, policies, grace)
    return retention.RetentionModel(weekly, frames.withColumn("n_weeks", F.lit(_OPEN_WEEKS)), sizes, grid, created)


def _version(folder: str, number: int) -> str:
    return f"{folder}/version-{number:06d}"


def latest_version(spark: SparkSession, folder: str) -> int:
    """The last complete version in the folder, 0 if there is none."""
    number = 0
    while path_exists(spark, f"{_version(folder, number + 1)}/timeline"):
        number += 1
    return number


def apply_month(t: Inputs, folder: str, year: int, month: int, policies: Sequence[int] = POLICIES, grace: int = GRACE) -> DataFrame:
    """Update the study in ``folder`` by one archive month and return its timeline."""
    spark = t.spark
    number = latest_version(spark, folder)
    before, after = _version(folder, number), _version(folder, number + 1)

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{after}/{name}", replace=True))

    def stored(name: str, columns: str | StructType) -> DataFrame:
        return spark.read.schema(columns).parquet(f"{before}/{name}") if number else spark.createDataFrame([], columns)

    reports = t.reports.where(F.col("archive_day").startswith(f"{year:04d}/{month:02d}/"))
    read = access.name_days(reports).select("dataset_name", access.week_of_day(F.col("day_ts")).alias("week_ts"))
    named_weeks = store(stored("named_weeks", "dataset_name string, week_ts long").union(read).distinct(), "named_weeks")
    new = store(_dataset_rows(t, named_weeks), "datasets")
    old = stored("datasets", new.schema)
    frames = store(_frames(new), "frames")
    first_weeks = {r["tier_label"]: r["frame_start"] for r in frames.collect()}
    known = {r["tier_label"]: r["frame_start"] for r in stored("frames", frames.schema).collect()}
    settled = [label for label, start in first_weeks.items() if known.get(label) == start]

    is_settled = F.col("tier_label").isin(settled)
    rows = access.with_slices(_changes(old, new)).where(is_settled)
    if len(settled) < len(first_weeks):
        rows = rows.union(access.with_slices(new).where(~is_settled))
    events = _model(rows, frames, policies, grace).events()
    if settled:
        events = events.unionByName(stored("sums", events.schema).where(is_settled))
    sums = store(retention.sum_events(events), "sums")
    whole = retention.RetentionModel(rows, frames, t.sizes, retention.policy_grid(frames, policies, grace))
    return store(whole.timeline_of(sums), "timeline")


def incremental_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The policy sweep after each archive month: its weeks, recalled and freed bytes, and the last week's disk.

    Months are applied one by one, each reading only its own reports.
    """
    t = Inputs(spark, root)
    folder = new_run_dir(spark, "incremental_sweep")
    months = sorted((r["year"], r["month"]) for r in archive_months(t.reports).where("year is not null").collect())
    last = F.max_by(F.col("accessed_bytes") + F.col("created_bytes"), "week_index")
    states = spark.createDataFrame([], "year int, month int, tier_label string, policy int, n_weeks int, total_recalled long, total_freed long, disk_bytes long")
    for year, month in months:
        timeline = apply_month(t, folder, year, month)
        state = timeline.groupBy("tier_label", "policy").agg(
            F.count("*").cast("int").alias("n_weeks"),
            F.sum("recalled_bytes").alias("total_recalled"),
            F.sum("freed_bytes").alias("total_freed"),
            last.alias("disk_bytes"),
        )
        states = states.unionByName(state.withColumns({"year": F.lit(year), "month": F.lit(month)}))
    return states
