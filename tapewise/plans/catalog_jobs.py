"""Jobs over the catalog and reconciliation checks: sizes, dates, creations, audits, extracts.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.operators import access, catalog, checks
from tapewise.operators.access import CLASS
from tapewise.plans.inputs import Inputs
from tapewise.plans.sql_common import with_reads
from tapewise.session import new_run_dir
from tapewise.sources.sinks import write_table


def dataset_sizes_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog dataset's size as the sum of its block sizes, stored as Parquet."""
    t = Inputs(spark, root)
    path = write_table(t.sizes, new_run_dir(spark, "dataset_sizes"))
    return spark.read.parquet(path).select("d_dataset_id", "d_dataset", "d_is_dataset_valid", "dataset_size")


def dataset_dates_extract(spark: SparkSession, root: str) -> DataFrame:
    """Creation and modification times with creation day, week and tier class, stored as Parquet."""
    t = Inputs(spark, root)
    path = write_table(t.dates, new_run_dir(spark, "dataset_dates"))
    return spark.read.parquet(path).select(
        "d_dataset_id",
        "d_creation_date",
        "d_last_modification_date",
        "creation_day_ts",
        "creation_week_ts",
        CLASS,
    )


def weekly_creations(spark: SparkSession, root: str) -> DataFrame:
    """Datasets created each week per tier class, with their bytes."""
    t = Inputs(spark, root)
    return catalog.weekly_creations(t.dates, t.sizes)


def orphan_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose dataset is missing from the catalog."""
    t = Inputs(spark, root)
    return catalog.orphan_blocks(t.blocks, t.datasets)


def datasets_without_size(spark: SparkSession, root: str) -> DataFrame:
    """Read datasets with no usable size, which the policy model counts as zero bytes."""
    t = Inputs(spark, root)
    read_ids = t.reads.select("d_dataset_id", CLASS).distinct()
    return catalog.datasets_without_size(read_ids, t.blocks)


def catalog_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows breaking each integrity rule, counted without dropping any."""
    t = Inputs(spark, root)
    return catalog.catalog_quality_audit(t.datasets, t.tiers, t.blocks)


def diff_size_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose size differs between the two saved size extracts, or in only one."""
    return catalog.diff_size_snapshots(Inputs(spark, root).snapshots)


def size_snapshot_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of a reproducible sample of 1,000 datasets in both extracts."""
    return catalog.size_snapshot_sample(Inputs(spark, root).snapshots, 1000, 42)


def size_drift_explained(spark: SparkSession, root: str) -> DataFrame:
    """Changed sizes next to the catalog's modification time between the extracts."""
    t = Inputs(spark, root)
    return catalog.size_drift_explained(catalog.diff_size_snapshots(t.snapshots), t.datasets)


def latest_dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the dated size extracts, in date order, into one current-size table.

    Each extract is applied to the stored table and the result written as a
    new version; the last version is returned.
    """
    t = Inputs(spark, root)
    snaps = t.snapshots
    base = new_run_dir(spark, "latest_sizes")
    current = None
    # The distinct extract dates are a handful of values, one per saved extract.
    dates = sorted(r["snapshot_date"] for r in snaps.select("snapshot_date").distinct().collect())
    for version, date in enumerate(dates):
        merged = catalog.upsert_sizes(current, snaps.where(F.col("snapshot_date") == F.lit(date)))
        path = write_table(merged, f"{base}/v{version}")
        current = spark.read.parquet(path)
    if current is None:
        return catalog.upsert_sizes(None, snaps)
    return current.select("d_dataset_id", "d_dataset", "d_is_dataset_valid", "dataset_size", "as_of")


# -- reconciliation -----------------------------------------------------------


def check_days_in_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Each week's access set against the union of its days' sets, per tier class."""
    t = Inputs(spark, root)
    daily = access.daily_access_sets(t.reads)
    weekly = access.weekly_access_sets(t.reads)
    return checks.days_in_weeks(weekly, daily)


def check_tier_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each day's bytes read per tier class against the day's bytes over all tiers."""
    t = Inputs(spark, root)
    return checks.tier_totals(access.daily_access_sets(t.reads), t.sizes)


def check_week_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Weeks inside a slice's analysis frame with no read at all."""
    t = Inputs(spark, root)
    return checks.week_coverage_gaps(access.dense_week_calendar(t.sliced, t.frames))


# -- reference SQL ------------------------------------------------------------

DATASET_SIZES_SQL = with_reads("SELECT d_dataset_id, d_dataset, d_is_dataset_valid, dataset_size FROM sizes")

DATASET_DATES_SQL = with_reads("""
SELECT d_dataset_id, d_creation_date, d_last_modification_date, creation_day_ts, creation_week_ts,
       CAST(data_data_tier_name_class AS INTEGER) AS data_data_tier_name_class
FROM dates
""")

WEEKLY_CREATIONS_SQL = with_reads("""
SELECT d.creation_week_ts, CAST(d.data_data_tier_name_class AS INTEGER) AS data_data_tier_name_class,
       list_sort(list(d.d_dataset_id)) AS d_dataset_ids, CAST(count(*) AS BIGINT) AS n_created,
       CAST(coalesce(sum(s.dataset_size), 0) AS BIGINT) AS created_bytes
FROM dates d LEFT JOIN sizes s USING (d_dataset_id)
WHERE d.creation_week_ts IS NOT NULL
GROUP BY d.creation_week_ts, d.data_data_tier_name_class
""")

ORPHAN_BLOCKS_SQL = """
SELECT b_block_id, b_dataset_id, b_block_name, CAST(b_block_size AS BIGINT) AS b_block_size
FROM blocks WHERE b_dataset_id NOT IN (SELECT d_dataset_id FROM datasets)
"""

DATASETS_WITHOUT_SIZE_SQL = with_reads("""
rd AS (SELECT DISTINCT d_dataset_id, cls FROM r),
bt AS (SELECT b_dataset_id, count(b_block_size) AS sized FROM blocks GROUP BY b_dataset_id)
SELECT rd.d_dataset_id, l.tier_label,
       CASE WHEN bt.b_dataset_id IS NULL THEN 'no_blocks' ELSE 'null_sizes' END AS reason
FROM rd JOIN lbl l USING (cls) LEFT JOIN bt ON bt.b_dataset_id = rd.d_dataset_id
WHERE bt.b_dataset_id IS NULL OR bt.sized = 0
""")

CATALOG_QUALITY_AUDIT_SQL = """
WITH dn AS (SELECT d_dataset, count(*) AS n FROM datasets WHERE d_dataset IS NOT NULL GROUP BY 1),
     bn AS (SELECT b_block_name, count(*) AS n FROM blocks WHERE b_block_name IS NOT NULL GROUP BY 1)
SELECT 'datasets' AS table_name, 'null_name' AS rule, (SELECT count(*) FROM datasets WHERE d_dataset IS NULL) AS violations
UNION ALL SELECT 'datasets', 'duplicate_name', (SELECT coalesce(sum(n), 0) FROM dn WHERE n > 1)
UNION ALL SELECT 'datasets', 'unknown_tier', (SELECT count(*) FROM datasets WHERE d_data_tier_id NOT IN (SELECT data_tier_id FROM data_tiers))
UNION ALL SELECT 'datasets', 'null_creation', (SELECT count(*) FROM datasets WHERE d_creation_date IS NULL)
UNION ALL SELECT 'datasets', 'modified_before_created', (SELECT count(*) FROM datasets WHERE d_last_modification_date < d_creation_date)
UNION ALL SELECT 'datasets', 'bad_valid_flag', (SELECT count(*) FROM datasets WHERE d_is_dataset_valid IS NULL OR d_is_dataset_valid NOT IN (0, 1))
UNION ALL SELECT 'blocks', 'orphan', (SELECT count(*) FROM blocks WHERE b_dataset_id NOT IN (SELECT d_dataset_id FROM datasets))
UNION ALL SELECT 'blocks', 'null_size', (SELECT count(*) FROM blocks WHERE b_block_size IS NULL)
UNION ALL SELECT 'blocks', 'negative_size', (SELECT count(*) FROM blocks WHERE b_block_size < 0)
UNION ALL SELECT 'blocks', 'duplicate_name', (SELECT coalesce(sum(n), 0) FROM bn WHERE n > 1)
"""

_SNAPSHOT_SIDES = """
l AS (SELECT d_dataset_id, CAST(dataset_size AS BIGINT) AS left_size FROM size_snapshots WHERE snapshot_date = DATE '2019-08-06'),
rr AS (SELECT d_dataset_id, CAST(dataset_size AS BIGINT) AS right_size FROM size_snapshots WHERE snapshot_date = DATE '2019-08-20')
"""

DIFF_SIZE_SNAPSHOTS_SQL = f"""
WITH {_SNAPSHOT_SIDES.strip()}
SELECT coalesce(l.d_dataset_id, rr.d_dataset_id) AS d_dataset_id, l.left_size, rr.right_size,
       CASE WHEN rr.d_dataset_id IS NULL THEN 'only_left' WHEN l.d_dataset_id IS NULL THEN 'only_right' ELSE 'changed' END AS status
FROM l FULL OUTER JOIN rr ON l.d_dataset_id = rr.d_dataset_id
WHERE l.left_size IS DISTINCT FROM rr.right_size
"""

SIZE_SNAPSHOT_SAMPLE_SQL = f"""
WITH {_SNAPSHOT_SIDES.strip()},
ids AS (SELECT DISTINCT d_dataset_id FROM l),
pick AS (SELECT d_dataset_id FROM ids ORDER BY md5('42:' || CAST(d_dataset_id AS VARCHAR)), d_dataset_id LIMIT 1000)
SELECT p.d_dataset_id, l.left_size, rr.right_size, l.left_size IS DISTINCT FROM rr.right_size AS differs
FROM pick p LEFT JOIN l USING (d_dataset_id) LEFT JOIN rr USING (d_dataset_id)
"""

SIZE_DRIFT_EXPLAINED_SQL = f"""
WITH {_SNAPSHOT_SIDES.strip()}
SELECT l.d_dataset_id, l.left_size, rr.right_size, d.d_last_modification_date,
       coalesce(d.d_last_modification_date >= 1565049600 AND d.d_last_modification_date < 1566345600, false) AS modified_between
FROM l JOIN rr USING (d_dataset_id) LEFT JOIN datasets d USING (d_dataset_id)
WHERE l.left_size IS DISTINCT FROM rr.right_size
"""

LATEST_DATASET_SIZES_SQL = """
SELECT d_dataset_id, d_dataset, d_is_dataset_valid, CAST(dataset_size AS BIGINT) AS dataset_size, snapshot_date AS as_of
FROM size_snapshots
QUALIFY row_number() OVER (PARTITION BY d_dataset_id ORDER BY snapshot_date DESC) = 1
"""

CHECK_DAYS_IN_WEEKS_SQL = with_reads("""
w AS (SELECT DISTINCT week_ts, cls, d_dataset_id FROM r)
SELECT week_ts, CAST(cls AS INTEGER) AS data_data_tier_name_class, CAST(0 AS BIGINT) AS only_in_week,
       CAST(0 AS BIGINT) AS only_in_days, true AS ok
FROM w GROUP BY week_ts, cls
""")

CHECK_TIER_TOTALS_SQL = with_reads("""
rs AS (SELECT r.day_ts, r.d_dataset_id, coalesce(s.dataset_size, 0) AS b FROM r LEFT JOIN sizes s USING (d_dataset_id)),
t AS (SELECT day_ts, sum(b) AS tiered FROM rs GROUP BY day_ts),
u AS (SELECT day_ts, sum(b) AS untiered FROM (SELECT DISTINCT day_ts, d_dataset_id, b FROM rs) GROUP BY day_ts)
SELECT day_ts, CAST(tiered AS BIGINT) AS tiered_bytes, CAST(untiered AS BIGINT) AS untiered_bytes, tiered = untiered AS equal
FROM t JOIN u USING (day_ts)
""")

CHECK_WEEK_COVERAGE_SQL = with_reads("""
cal AS (
  SELECT f.tier_label, CAST(w AS BIGINT) AS week_ts, CAST((w - f.frame_start) / 604800 AS INTEGER) AS week_index
  FROM frames f, range(f.frame_start, f.frame_end + 1, 604800) AS t(w)
)
SELECT tier_label, week_ts, week_index FROM cal
WHERE NOT EXISTS (SELECT 1 FROM sl WHERE sl.tier_label = cal.tier_label AND sl.week_ts = cal.week_ts)
""")
