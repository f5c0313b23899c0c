"""Catalog operators: dataset sizes and dates, creations, integrity and size-extract checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.columns import (
    day_start_from_seconds,
    tier_class,
    tier_label,
    week_start_from_seconds,
)
from tapewise.operators.access import CLASS

# Dates of the two saved size extracts that are compared.
LEFT_SNAPSHOT = _dt.date(2019, 8, 6)
RIGHT_SNAPSHOT = _dt.date(2019, 8, 20)

# Observation of job reports began at 2018-05-31 00:00 UTC (epoch seconds).
OBSERVATION_START = 1527724800


def block_totals(blocks: DataFrame) -> DataFrame:
    """Per dataset id: summed block bytes (exact, as long), block count and non-NULL size count."""
    return blocks.groupBy("b_dataset_id").agg(
        F.sum(F.col("b_block_size").cast("long")).alias("dataset_size"),
        F.count("*").alias("n_blocks"),
        F.count("b_block_size").alias("n_sized"),
    )


def dataset_sizes(blocks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Size of each catalog dataset with blocks: the sum of its non-NULL block sizes.

    Blocks are summed per dataset id before the join, so datasets with very
    many blocks reduce map-side.
    """
    totals = block_totals(blocks).select("b_dataset_id", "dataset_size")
    return datasets.select("d_dataset_id", "d_dataset", "d_is_dataset_valid").join(
        totals, F.col("d_dataset_id") == F.col("b_dataset_id"), "inner"
    ).select(
        "d_dataset_id",
        "d_dataset",
        F.col("d_is_dataset_valid").cast("int"),
        F.col("dataset_size").cast("long"),
    )


def dataset_dates(datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """Creation and modification times with creation day, week and tier class."""
    t = tiers.select("data_tier_id", tier_class(F.col("data_tier_name")).alias(CLASS))
    return datasets.join(t, F.col("d_data_tier_id") == F.col("data_tier_id"), "inner").select(
        "d_dataset_id",
        "d_creation_date",
        "d_last_modification_date",
        day_start_from_seconds("d_creation_date").alias("creation_day_ts"),
        week_start_from_seconds("d_creation_date").alias("creation_week_ts"),
        F.col(CLASS).cast("int").alias(CLASS),
    )


def weekly_creations(dates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Datasets created each week per tier class, with their summed bytes (missing size 0)."""
    created = dates.where(F.col("creation_week_ts").isNotNull()).join(
        sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left"
    )
    return (
        created.groupBy("creation_week_ts", CLASS)
        .agg(
            F.sort_array(F.collect_list("d_dataset_id")).alias("d_dataset_ids"),
            F.count("*").cast("long").alias("n_created"),
            F.coalesce(F.sum("dataset_size"), F.lit(0)).cast("long").alias("created_bytes"),
        )
        .select("creation_week_ts", F.col(CLASS).cast("int").alias(CLASS), "d_dataset_ids", "n_created", "created_bytes")
    )


def orphan_blocks(blocks: DataFrame, datasets: DataFrame) -> DataFrame:
    """Blocks pointing to a dataset id that the catalog does not have."""
    ids = datasets.select(F.col("d_dataset_id"))
    return blocks.join(ids, F.col("b_dataset_id") == F.col("d_dataset_id"), "left_anti").select(
        "b_block_id", "b_dataset_id", "b_block_name", F.col("b_block_size").cast("long").alias("b_block_size")
    )


def datasets_without_size(read_ids: DataFrame, blocks: DataFrame) -> DataFrame:
    """Read datasets with no usable size: no blocks at all, or only NULL block sizes.

    ``read_ids`` holds (d_dataset_id, data_data_tier_name_class) of read datasets.
    """
    totals = block_totals(blocks)
    joined = read_ids.join(totals, F.col("d_dataset_id") == F.col("b_dataset_id"), "left")
    reason = F.when(F.col("b_dataset_id").isNull(), F.lit("no_blocks")).when(
        F.col("n_sized") == 0, F.lit("null_sizes")
    )
    return joined.select(
        "d_dataset_id", tier_label(F.col(CLASS)).alias("tier_label"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def catalog_quality_audit(datasets: DataFrame, tiers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Counts of catalog rows breaking each integrity rule; no row is dropped."""
    tier_ids = tiers.select(F.col("data_tier_id"), F.lit(True).alias("tier_known")).distinct()
    ds = datasets.join(tier_ids, F.col("d_data_tier_id") == F.col("data_tier_id"), "left")
    name_counts = (
        datasets.where(F.col("d_dataset").isNotNull())
        .groupBy("d_dataset")
        .agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_name"))
    )
    ds_rules = ds.agg(
        F.count_if(F.col("d_dataset").isNull()).alias("null_name"),
        F.count_if(F.col("tier_known").isNull()).alias("unknown_tier"),
        F.count_if(F.col("d_creation_date").isNull()).alias("null_creation"),
        F.count_if(F.col("d_last_modification_date") < F.col("d_creation_date")).alias("modified_before_created"),
        F.count_if(~F.coalesce(F.col("d_is_dataset_valid").isin(0, 1), F.lit(False))).alias("bad_valid_flag"),
    )
    ids = datasets.select(F.col("d_dataset_id"), F.lit(True).alias("known")).distinct()
    bl = blocks.join(ids, F.col("b_dataset_id") == F.col("d_dataset_id"), "left")
    block_rules = bl.agg(
        F.count_if(F.col("known").isNull()).alias("orphan"),
        F.count_if(F.col("b_block_size").isNull()).alias("null_size"),
        F.count_if(F.col("b_block_size") < 0).alias("negative_size"),
    )
    block_names = (
        blocks.where(F.col("b_block_name").isNotNull())
        .groupBy("b_block_name")
        .agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_name"))
    )

    def rules(df: DataFrame, table: str, names: list[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(n).alias("rule"),
                            F.col(n).cast("long").alias("violations"),
                        )
                        for n in names
                    ]
                )
            )
        )

    return (
        rules(ds_rules, "datasets", ["null_name"])
        .unionByName(rules(name_counts, "datasets", ["duplicate_name"]))
        .unionByName(
            rules(ds_rules, "datasets", ["unknown_tier", "null_creation", "modified_before_created", "bad_valid_flag"])
        )
        .unionByName(rules(block_rules, "blocks", ["orphan", "null_size", "negative_size"]))
        .unionByName(rules(block_names, "blocks", ["duplicate_name"]))
    )


def snapshot_side(snapshots: DataFrame, date: _dt.date, name: str) -> DataFrame:
    return snapshots.where(F.col("snapshot_date") == F.lit(date)).select(
        "d_dataset_id", F.col("dataset_size").cast("long").alias(name), F.lit(True).alias(f"{name}_present")
    )


def diff_size_snapshots(
    snapshots: DataFrame,
    left: _dt.date = LEFT_SNAPSHOT,
    right: _dt.date = RIGHT_SNAPSHOT,
) -> DataFrame:
    """Datasets whose size differs between two extracts; an absent or null size equals only another such."""
    l = snapshot_side(snapshots, left, "left_size")
    r = snapshot_side(snapshots, right, "right_size")
    both = l.join(r, "d_dataset_id", "full_outer")
    status = (
        F.when(F.col("right_size_present").isNull(), F.lit("only_left"))
        .when(F.col("left_size_present").isNull(), F.lit("only_right"))
        .otherwise(F.lit("changed"))
    )
    differs = ~F.col("left_size").eqNullSafe(F.col("right_size"))
    return both.where(differs).select("d_dataset_id", "left_size", "right_size", status.alias("status"))


def sample_key(id_col: str, seed: int = 42):
    """Reproducible sampling key: MD5 of '<seed>:<id>' as lower-case hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def size_snapshot_sample(
    snapshots: DataFrame,
    n: int = 1000,
    seed: int = 42,
    left: _dt.date = LEFT_SNAPSHOT,
    right: _dt.date = RIGHT_SNAPSHOT,
) -> DataFrame:
    """Sizes of a reproducible sample of ``n`` ids of the left extract in both extracts."""
    ids = snapshots.where(F.col("snapshot_date") == F.lit(left)).select("d_dataset_id").distinct()
    chosen = ids.withColumn("k", sample_key("d_dataset_id", seed)).orderBy("k", "d_dataset_id").limit(n)
    l = snapshot_side(snapshots, left, "left_size")
    r = snapshot_side(snapshots, right, "right_size")
    return (
        chosen.join(l, "d_dataset_id", "left")
        .join(r, "d_dataset_id", "left")
        .select(
            "d_dataset_id",
            "left_size",
            "right_size",
            (~F.col("left_size").eqNullSafe(F.col("right_size"))).alias("differs"),
        )
    )


# Catalog modifications between the extracts fall in [2019-08-06, 2019-08-21) UTC.
DRIFT_WINDOW = (1565049600, 1566345600)


def size_drift_explained(diff: DataFrame, datasets: DataFrame, window: tuple[int, int] = DRIFT_WINDOW) -> DataFrame:
    """Changed sizes with the catalog's modification time and whether it falls between the extracts."""
    lo, hi = window
    mod = datasets.select("d_dataset_id", "d_last_modification_date")
    return (
        diff.where(F.col("status") == "changed")
        .join(mod, "d_dataset_id", "left")
        .select(
            "d_dataset_id",
            "left_size",
            "right_size",
            "d_last_modification_date",
            F.coalesce(
                (F.col("d_last_modification_date") >= lo) & (F.col("d_last_modification_date") < hi),
                F.lit(False),
            ).alias("modified_between"),
        )
    )


def as_current_sizes(extract: DataFrame) -> DataFrame:
    """A dated size extract in the layout of the current-size table."""
    return extract.select(
        "d_dataset_id",
        "d_dataset",
        F.col("d_is_dataset_valid").cast("int"),
        F.col("dataset_size").cast("long"),
        F.col("snapshot_date").alias("as_of"),
    )


def upsert_sizes(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Apply dated size extracts to the current-size table, keyed by dataset id.

    Per id the row with the latest date wins, so applying extracts in date
    order, all at once, or an extract a second time gives the same table.
    """
    incoming = as_current_sizes(extract)
    rows = incoming if current is None else current.unionByName(incoming)
    latest = rows.groupBy("d_dataset_id").agg(
        F.max_by(F.struct("d_dataset", "d_is_dataset_valid", "dataset_size", "as_of"), "as_of").alias("r")
    )
    return latest.select("d_dataset_id", "r.d_dataset", "r.d_is_dataset_valid", "r.dataset_size", "r.as_of")
