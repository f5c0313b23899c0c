"""Jobs over the access extraction: daily and weekly access sets, frames and quarantines.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame. Jobs whose output is a stored
table write it under the session's shared work folder and return the table
as read back, which also cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.functions.columns import TIER_LABELS, tier_label
from tapewise.operators import access
from tapewise.operators.access import CLASS
from tapewise.plans.inputs import Inputs, RawInputs
from tapewise.plans.sql_common import with_reads
from tapewise.session import new_run_dir
from tapewise.sources.schemas import SITE_REPORT_DDL
from tapewise.sources.sinks import write_partitioned, write_table
from tapewise.sources.tables import read_table

DAILY_COLUMNS = ["day_ts", "week_ts", CLASS, "datasets_set"]


def daily_access_extract(spark: SparkSession, root: str) -> DataFrame:
    """The set of datasets read on each UTC day per tier class, stored as Parquet.

    Reports are read with a partial payload schema and reduced to distinct
    (dataset name, day) before the catalog join; a new output folder is
    used per run and an existing one is never overwritten.
    """
    t = Inputs(spark, root)
    path = write_table(access.daily_access_sets(t.reads), new_run_dir(spark, "daily_access"))
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def weekly_access_sets(spark: SparkSession, root: str) -> DataFrame:
    """The datasets read each week per tier class, and how many."""
    return access.weekly_access_sets(Inputs(spark, root).reads)


def analysis_frame(spark: SparkSession, root: str) -> DataFrame:
    """First and last week with a read per tier slice (MINI, NANO, ADO, REST and ALL)."""
    return Inputs(spark, root).frames


def dense_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every week of each slice's frame with the number of datasets read, idle weeks 0."""
    t = Inputs(spark, root)
    return access.dense_week_calendar(t.sliced, t.frames)


def weekly_access_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct datasets and their bytes read each week per tier slice."""
    t = Inputs(spark, root)
    return access.weekly_access_bytes(t.sliced, t.sizes)


def dataset_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Reads, read days and weeks, first and last read day of every read dataset."""
    t = Inputs(spark, root)
    return access.dataset_popularity(t.reports, t.datasets, t.tiers)


def top_read_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The twenty datasets read on the most days."""
    t = Inputs(spark, root)
    popularity = access.dataset_popularity(t.reports, t.datasets, t.tiers)
    return access.top_read_datasets(popularity, t.datasets, 20)


def access_extract_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Reports surviving each test and join of the extraction, step by step."""
    t = Inputs(spark, root)
    return access.access_funnel(t.reports, t.datasets, t.tiers)


def unmatched_dataset_names(spark: SparkSession, root: str) -> DataFrame:
    """Report dataset names the catalog does not know, stored apart from the daily table."""
    t = Inputs(spark, root)
    path = write_table(
        access.unmatched_dataset_names(t.reports, t.datasets), new_run_dir(spark, "unmatched_names")
    )
    return spark.read.parquet(path)


def malformed_job_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports with no payload, no record time or a non-numeric job universe, stored apart."""
    t = Inputs(spark, root)
    path = write_table(access.malformed_reports(t.reports), new_run_dir(spark, "malformed_reports"))
    return spark.read.parquet(path).select("record_id", "archive_day", "reason")


def late_job_reports(spark: SparkSession, root: str) -> DataFrame:
    """How many reports reach the archive N days late, and how many land in a later month."""
    return access.late_reports(Inputs(spark, root).reports)


def duplicate_job_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report ids archived more than once, with how many payloads and folders the copies have."""
    return access.duplicate_reports(Inputs(spark, root).full_reports)


def clean_archive(reports: DataFrame, folder: str) -> DataFrame:
    """Store each usable report once in ``folder/reports``, by month, and the others in ``folder/quarantined``.

    Quarantined reports keep their payload and get the reason. A rerun replaces both tables.
    """
    malformed = reports.withColumn("reason", access.malformed_reason()).where(F.col("reason").isNotNull())
    write_table(malformed, f"{folder}/quarantined", replace=True)
    clean = access.clean_reports(reports)
    path = write_partitioned(clean, f"{folder}/reports", ["year", "month"])
    return reports.sparkSession.read.schema(clean.schema).parquet(path).select(*clean.columns)


def clean_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive as a clean table: each report once, filed under the month its job ended in."""
    return clean_archive(Inputs(spark, root).full_reports, new_run_dir(spark, "clean_archive"))


# -- monthly backfill -------------------------------------------------------


def archive_months(reports: DataFrame) -> DataFrame:
    """The distinct (year, month) archive folders present."""
    d = access.archive_date("archive_day")
    return reports.select(F.year(d).alias("year"), F.month(d).alias("month")).distinct()


def monthly_daily_sets(
    reports: DataFrame,
    datasets: DataFrame,
    tiers: DataFrame,
    months: Iterable[tuple[int, int]] | None = None,
) -> DataFrame:
    """Daily access sets computed separately for each archive month's reports.

    A report belongs to the month of its archive folder. ``months`` limits
    the run to those (year, month) pairs; the filter reaches the scan as a
    predicate on ``archive_day``.
    """
    if months is not None:
        wanted = [f"{y:04d}/{m:02d}/" for y, m in months]
        if not wanted:
            raise ValueError("no months to process")
        cond = F.lit(False)
        for prefix in wanted:
            cond = cond | F.col("archive_day").startswith(prefix)
        reports = reports.where(cond)
    q = access.qualifying_reports(reports).select(
        "dataset_name", "day_ts", access.archive_date("archive_day").alias("adate")
    )
    per_month = q.select(
        F.year("adate").alias("year"), F.month("adate").alias("month"), "dataset_name", "day_ts"
    ).distinct()
    catalog = access.catalog_with_class(datasets, tiers)
    reads = per_month.join(catalog, F.col("dataset_name") == F.col("d_dataset"), "inner").select(
        "year", "month", "d_dataset_id", CLASS, "day_ts", access.week_of_day(F.col("day_ts")).alias("week_ts")
    )
    return (
        reads.groupBy("year", "month", "day_ts", "week_ts", CLASS)
        .agg(F.sort_array(F.collect_set("d_dataset_id")).alias("datasets_set"))
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            "day_ts",
            "week_ts",
            F.col(CLASS).cast("int").alias(CLASS),
            "datasets_set",
        )
    )


def backfill_months(
    t: Inputs,
    path: str,
    months: Iterable[tuple[int, int]] | None = None,
) -> str:
    """Write the daily sets of ``months`` (all when None) under ``path``, by year and month.

    Only the partitions of the months being processed are replaced, so a
    rerun of one month leaves the others untouched, and a run that stopped
    midway is completed by running it again. A processed month without
    reads any more loses its partition.
    """
    months = None if months is None else list(months)
    df = monthly_daily_sets(t.reports, t.datasets, t.tiers, months)
    return write_partitioned(df, path, ["year", "month"], replace_partitions=True, requested=months)


def monthly_access_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily access sets extracted per archive month into a year/month partitioned table."""
    t = Inputs(spark, root)
    path = backfill_months(t, new_run_dir(spark, "monthly_access"))
    return spark.read.parquet(path).select(
        "year", "month", "day_ts", "week_ts", CLASS, "datasets_set"
    )


def raw_archive_extract(
    spark: SparkSession,
    reports: str,
    datasets: str,
    tiers: str,
    months: Iterable[tuple[int, int]] | None = None,
) -> DataFrame:
    """The monthly access extraction from the archive's raw files, for ``months`` or all.

    Takes the folders of the job reports (JSON lines by year, month and day) and of the
    dataset and tier catalogs (text without header).
    """
    path = backfill_months(RawInputs(spark, reports, datasets, tiers), new_run_dir(spark, "raw_archive_access"), months)
    return spark.read.parquet(path).select("year", "month", "day_ts", "week_ts", CLASS, "datasets_set")


def merge_monthly_sets(monthly: DataFrame) -> DataFrame:
    """Merge rows of one (day, class) stored under different months into one ascending set."""
    return (
        monthly.select("day_ts", "week_ts", CLASS, F.explode("datasets_set").alias("d_dataset_id"))
        .groupBy("day_ts", "week_ts", CLASS)
        .agg(F.sort_array(F.collect_set("d_dataset_id")).alias("datasets_set"))
        .select("day_ts", "week_ts", F.col(CLASS).cast("int").alias(CLASS), "datasets_set")
    )


def merged_daily_access(spark: SparkSession, root: str) -> DataFrame:
    """One row per day and tier class from all monthly partitions."""
    t = Inputs(spark, root)
    path = backfill_months(t, new_run_dir(spark, "monthly_access"))
    return merge_monthly_sets(spark.read.parquet(path))


# -- split by tier class ----------------------------------------------------


def write_by_tier(df: DataFrame, path: str) -> str:
    """Store rows separately per tier label (one folder per label)."""
    labelled = df.withColumn("tier_label", tier_label(F.col(CLASS)))
    return write_partitioned(labelled, path, ["tier_label"], replace_partitions=False)


def read_tiers(spark: SparkSession, path: str, labels: Iterable[str] = TIER_LABELS) -> DataFrame:
    """Read back the stored labels; only the label folders asked for are listed."""
    return spark.read.parquet(path).where(F.col("tier_label").isin(*labels))


def access_by_tier_split(spark: SparkSession, root: str) -> DataFrame:
    """Daily access sets stored apart for the MINI, NANO, ADO and REST classes."""
    t = Inputs(spark, root)
    path = write_by_tier(access.daily_access_sets(t.reads), new_run_dir(spark, "access_by_tier"))
    return read_tiers(spark, path).select("tier_label", *DAILY_COLUMNS)


def dates_by_tier_split(spark: SparkSession, root: str) -> DataFrame:
    """Dataset dates stored apart for the MINI, NANO, ADO and REST classes."""
    t = Inputs(spark, root)
    path = write_by_tier(t.dates, new_run_dir(spark, "dates_by_tier"))
    return read_tiers(spark, path).select(
        "tier_label",
        "d_dataset_id",
        "d_creation_date",
        "d_last_modification_date",
        "creation_day_ts",
        "creation_week_ts",
        CLASS,
    )


def frequent_datasets(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Datasets drawing at least ``share`` of all counted reads.

    ``counts`` holds (d_dataset_id, n_reads). The total is a scalar
    subquery, so no row is joined against it and no task sees all rows.
    """
    total = counts.agg(F.sum("n_reads")).scalar()
    return counts.where(F.col("n_reads") >= F.lit(share) * total).select(
        "d_dataset_id", F.col("n_reads").cast("long").alias("approx_reads")
    )


def frequent_datasets_approx(spark: SparkSession, root: str) -> DataFrame:
    """The hot datasets that draw at least one percent of all analysis reads.

    Read counts are exact: a per-name aggregate whose partial, map-side
    step absorbs even the hottest name, joined once to the catalog.
    """
    t = Inputs(spark, root)
    return frequent_datasets(access.read_counts(t.reports, t.datasets, t.tiers))


def weekly_site_reads(spark: SparkSession, root: str) -> DataFrame:
    """Reports, distinct datasets and their bytes read per computing site and week.

    Shows where the data that a deletion policy would recall from tape is
    actually read.
    """
    t = Inputs(spark, root)
    reports = read_table(spark, root, "job_reports", SITE_REPORT_DDL)
    return access.site_week_reads(reports, t.datasets, t.tiers, t.sizes)


# -- reference SQL ------------------------------------------------------------

DAILY_ACCESS_SETS_SQL = with_reads("""
SELECT day_ts, week_ts, CAST(cls AS INTEGER) AS data_data_tier_name_class,
       list_sort(list(DISTINCT d_dataset_id)) AS datasets_set
FROM r GROUP BY day_ts, week_ts, cls
""")

WEEKLY_ACCESS_SETS_SQL = with_reads("""
SELECT week_ts, CAST(cls AS INTEGER) AS data_data_tier_name_class,
       list_sort(list(DISTINCT d_dataset_id)) AS datasets_set,
       CAST(count(DISTINCT d_dataset_id) AS BIGINT) AS n_datasets
FROM r GROUP BY week_ts, cls
""")

ANALYSIS_FRAME_SQL = with_reads("SELECT tier_label, frame_start, frame_end, n_weeks FROM frames")

DENSE_WEEK_CALENDAR_SQL = with_reads("""
cal AS (
  SELECT f.tier_label, CAST(w AS BIGINT) AS week_ts,
         CAST((w - f.frame_start) / 604800 AS INTEGER) AS week_index
  FROM frames f, range(f.frame_start, f.frame_end + 1, 604800) AS t(w)
),
cnt AS (SELECT tier_label, week_ts, count(DISTINCT d_dataset_id) AS n FROM sl GROUP BY tier_label, week_ts)
SELECT cal.tier_label, cal.week_ts, cal.week_index, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_datasets
FROM cal LEFT JOIN cnt USING (tier_label, week_ts)
""")

WEEKLY_ACCESS_BYTES_SQL = with_reads("""
w AS (SELECT DISTINCT tier_label, week_ts, d_dataset_id FROM sl)
SELECT w.tier_label, w.week_ts, CAST(count(*) AS BIGINT) AS n_datasets,
       CAST(coalesce(sum(s.dataset_size), 0) AS BIGINT) AS bytes_read
FROM w LEFT JOIN sizes s USING (d_dataset_id)
GROUP BY w.tier_label, w.week_ts
""")

DATASET_POPULARITY_SQL = with_reads("""
SELECT c.d_dataset_id, CAST(c.cls AS INTEGER) AS data_data_tier_name_class,
       CAST(count(DISTINCT q.record_id) AS BIGINT) AS reads,
       CAST(count(DISTINCT q.day_ts) AS BIGINT) AS read_days,
       CAST(count(DISTINCT q.week_ts) AS BIGINT) AS read_weeks,
       min(q.day_ts) AS first_day_ts, max(q.day_ts) AS last_day_ts
FROM q JOIN cat c ON q.dataset_name = c.d_dataset
GROUP BY c.d_dataset_id, c.cls
""")

TOP_READ_DATASETS_SQL = with_reads("""
pop AS (
  SELECT c.d_dataset_id, count(DISTINCT q.record_id) AS reads, count(DISTINCT q.day_ts) AS read_days
  FROM q JOIN cat c ON q.dataset_name = c.d_dataset GROUP BY c.d_dataset_id
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY read_days DESC, reads DESC, d_dataset_id) AS rn FROM pop
)
SELECT CAST(rn AS INTEGER) AS rank, x.d_dataset_id, d.d_dataset,
       CAST(read_days AS BIGINT) AS read_days, CAST(reads AS BIGINT) AS reads
FROM ranked x LEFT JOIN datasets d ON d.d_dataset_id = x.d_dataset_id
WHERE rn <= 20
""")

ACCESS_EXTRACT_FUNNEL_SQL = """
WITH f AS (
  SELECT data, data IS NOT NULL AS s2,
         coalesce(data.Status = 'Completed', false) AS t3,
         coalesce(data.Type = 'analysis', false) AS t4,
         coalesce(TRY_CAST(trim(data.JobUniverse) AS DOUBLE) = 5, false) AS t5,
         data.DESIRED_CMSDataset IS NOT NULL AS t6,
         data.RecordTime IS NOT NULL AS t7
  FROM job_reports
),
ok AS (SELECT data.DESIRED_CMSDataset AS n FROM f WHERE s2 AND t3 AND t4 AND t5 AND t6 AND t7),
steps AS (
  SELECT 1 AS step, 'all' AS stage, count(*) AS rows FROM f
  UNION ALL SELECT 2, 'parsed', count(*) FILTER (WHERE s2) FROM f
  UNION ALL SELECT 3, 'completed', count(*) FILTER (WHERE s2 AND t3) FROM f
  UNION ALL SELECT 4, 'analysis', count(*) FILTER (WHERE s2 AND t3 AND t4) FROM f
  UNION ALL SELECT 5, 'universe5', count(*) FILTER (WHERE s2 AND t3 AND t4 AND t5) FROM f
  UNION ALL SELECT 6, 'named', count(*) FILTER (WHERE s2 AND t3 AND t4 AND t5 AND t6) FROM f
  UNION ALL SELECT 7, 'timed', count(*) FILTER (WHERE s2 AND t3 AND t4 AND t5 AND t6 AND t7) FROM f
  UNION ALL SELECT 8, 'in_catalog', count(*) FROM ok JOIN datasets d ON d.d_dataset = ok.n
  UNION ALL SELECT 9, 'tier_known', count(*) FROM ok JOIN datasets d ON d.d_dataset = ok.n
            JOIN data_tiers t ON t.data_tier_id = d.d_data_tier_id
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(rows AS BIGINT) AS rows FROM steps
"""

UNMATCHED_DATASET_NAMES_SQL = with_reads("""
un AS (
  SELECT dataset_name, count(*) AS reports, min(day_ts) AS first_day_ts, max(day_ts) AS last_day_ts
  FROM q WHERE dataset_name NOT IN (SELECT d_dataset FROM datasets WHERE d_dataset IS NOT NULL)
  GROUP BY dataset_name
)
SELECT un.dataset_name, CAST(un.reports AS BIGINT) AS reports, un.first_day_ts, un.last_day_ts,
       EXISTS (SELECT 1 FROM datasets d WHERE lower(trim(d.d_dataset)) = lower(trim(un.dataset_name))) AS near_match
FROM un
""")

MALFORMED_JOB_REPORTS_SQL = """
SELECT record_id, archive_day,
       CASE WHEN data IS NULL THEN 'no_payload'
            WHEN data.RecordTime IS NULL THEN 'no_record_time'
            ELSE 'bad_universe' END AS reason
FROM job_reports
WHERE data IS NULL OR data.RecordTime IS NULL
   OR (data.JobUniverse IS NOT NULL AND TRY_CAST(trim(data.JobUniverse) AS DOUBLE) IS NULL)
"""

CLEAN_REPORT_ARCHIVE_SQL = """
WITH merged AS (
  SELECT record_id, data, min(archive_day) AS archive_day, count(*) AS copies,
         DATE '1970-01-01' + CAST(floor(data.RecordTime / 86400000) AS INTEGER) AS ended
  FROM job_reports
  WHERE data.RecordTime IS NOT NULL
    AND (data.JobUniverse IS NULL OR TRY_CAST(trim(data.JobUniverse) AS DOUBLE) IS NOT NULL)
  GROUP BY record_id, data
)
SELECT CAST(year(ended) AS INTEGER) AS year, CAST(month(ended) AS INTEGER) AS month, record_id, archive_day, copies, unnest(data)
FROM merged
"""

LATE_JOB_REPORTS_SQL = """
WITH x AS (
  SELECT strptime(archive_day, '%Y/%m/%d')::DATE AS adate,
         (DATE '1970-01-01' + CAST(floor(data.RecordTime / 86400000) AS INTEGER)) AS rdate
  FROM job_reports WHERE data IS NOT NULL AND data.RecordTime IS NOT NULL
)
SELECT CAST(adate - rdate AS INTEGER) AS days_late, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE year(adate) <> year(rdate) OR month(adate) <> month(rdate)) AS BIGINT) AS cross_month
FROM x WHERE adate - rdate > 0 GROUP BY 1
"""

DUPLICATE_JOB_REPORTS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT {'p': data}) AS BIGINT) AS payloads,
       CAST(count(DISTINCT archive_day) AS BIGINT) AS folders
FROM job_reports GROUP BY record_id HAVING count(*) > 1
"""

MONTHLY_ACCESS_SETS_SQL = with_reads("""
m AS (
  SELECT DISTINCT CAST(substr(q.archive_day, 1, 4) AS INTEGER) AS year,
         CAST(substr(q.archive_day, 6, 2) AS INTEGER) AS month,
         c.d_dataset_id, c.cls, q.day_ts, q.week_ts
  FROM q JOIN cat c ON q.dataset_name = c.d_dataset
)
SELECT year, month, day_ts, week_ts, CAST(cls AS INTEGER) AS data_data_tier_name_class,
       list_sort(list(DISTINCT d_dataset_id)) AS datasets_set
FROM m GROUP BY year, month, day_ts, week_ts, cls
""")

ACCESS_BY_TIER_SQL = with_reads("""
SELECT l.tier_label, day_ts, week_ts, CAST(cls AS INTEGER) AS data_data_tier_name_class,
       list_sort(list(DISTINCT d_dataset_id)) AS datasets_set
FROM r JOIN lbl l USING (cls) GROUP BY l.tier_label, day_ts, week_ts, cls
""")

DATES_BY_TIER_SQL = with_reads("""
SELECT l.tier_label, d.d_dataset_id, d.d_creation_date, d.d_last_modification_date,
       d.creation_day_ts, d.creation_week_ts, CAST(d.data_data_tier_name_class AS INTEGER) AS data_data_tier_name_class
FROM dates d JOIN lbl l ON l.cls = d.data_data_tier_name_class
""")

FREQUENT_DATASETS_SQL = with_reads("""
cnt AS (SELECT c.d_dataset_id, count(*) AS n FROM q JOIN cat c ON q.dataset_name = c.d_dataset GROUP BY 1)
SELECT d_dataset_id, CAST(n AS BIGINT) AS approx_reads FROM cnt
WHERE n >= 0.01 * (SELECT sum(n) FROM cnt)
""")

WEEKLY_SITE_READS_SQL = with_reads("""
qs AS (
  SELECT data.CMSSite AS site, data.DESIRED_CMSDataset AS dataset_name,
         CAST(floor(data.RecordTime / 604800000) AS BIGINT) * 604800 AS week_ts
  FROM job_reports
  WHERE data IS NOT NULL AND data.Status = 'Completed' AND data.Type = 'analysis'
    AND TRY_CAST(trim(data.JobUniverse) AS DOUBLE) = 5
    AND data.DESIRED_CMSDataset IS NOT NULL AND data.RecordTime IS NOT NULL
),
rc AS (
  SELECT site, week_ts, count(*) AS reports FROM qs
  WHERE dataset_name IN (SELECT d_dataset FROM cat) GROUP BY site, week_ts
),
ds AS (
  SELECT x.site, x.week_ts, count(*) AS n_datasets, coalesce(sum(s.dataset_size), 0) AS bytes_read
  FROM (SELECT DISTINCT qs.site, qs.week_ts, c.d_dataset_id FROM qs JOIN cat c ON c.d_dataset = qs.dataset_name) x
  LEFT JOIN sizes s USING (d_dataset_id)
  GROUP BY x.site, x.week_ts
)
SELECT rc.site, rc.week_ts, CAST(rc.reports AS BIGINT) AS reports, CAST(ds.n_datasets AS BIGINT) AS n_datasets,
       CAST(ds.bytes_read AS BIGINT) AS bytes_read
FROM rc JOIN ds ON rc.site IS NOT DISTINCT FROM ds.site AND rc.week_ts = ds.week_ts
""")
