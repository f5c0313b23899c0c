"""Jobs over first-access lags: how soon new datasets are read, per tier.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.operators import lags
from tapewise.plans.inputs import Inputs
from tapewise.plans.sql_common import with_reads


def lag_table(t: Inputs) -> DataFrame:
    """Lags of datasets created after observation began and read at least once."""
    return lags.access_lags(lags.first_access(t.reads), t.dates)


def first_access_lags(spark: SparkSession, root: str) -> DataFrame:
    """Days from creation and from last modification to the first analysis read.

    Columns that the join of dates to first reads must fill are checked on
    the way out: a NULL there fails the job in the same pass.
    """
    out = lag_table(Inputs(spark, root))
    required = ["d_creation_date", "first_access_day", "creation_delta_days", "whole_day_delta"]
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL {c} after joining dates to first reads")))
        .otherwise(F.col(c))
        .alias(c)
        if c in required
        else F.col(c)
        for c in lags.LAG_COLUMNS
    ]
    return out.select(*checked)


def lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Datasets in 100 equal-width lag bins per tier, spanning each tier's range."""
    return lags.lag_histogram(lag_table(Inputs(spark, root)), 100)


def modification_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Datasets in 100 equal-width bins of the time from last modification to first read, per tier.

    A second guide to the grace period, for datasets that are still extended after creation.
    """
    modified = lag_table(Inputs(spark, root)).where(F.col("modification_delta_days").isNotNull())
    return lags.lag_histogram(modified, 100, value="modification_delta_days")


def short_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Datasets per whole day from creation day to first read, under 100 days, early reads kept."""
    return lags.short_lag_histogram(lag_table(Inputs(spark, root)), 100)


def daily_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Datasets first read on each of the first 100 days after creation, per tier."""
    return lags.daily_lag_histogram(lag_table(Inputs(spark, root)), 100)


def early_access_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets read before their catalog creation time."""
    return lags.early_accesses(lag_table(Inputs(spark, root))).select(*lags.LAG_COLUMNS)


def same_day_first_access_count(spark: SparkSession, root: str) -> DataFrame:
    """Datasets first read on their creation day, and before their creation time, per tier."""
    return lags.same_day_counts(lag_table(Inputs(spark, root)))


def typical_first_access_lag(spark: SparkSession, root: str) -> DataFrame:
    """The 90th-percentile first-access lag per tier and the grace in weeks it suggests."""
    return lags.typical_lag(lag_table(Inputs(spark, root)), 0.9)


def lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of first-access lag per tier."""
    return lags.approx_lag_quantiles(lag_table(Inputs(spark, root)))


def accessed_without_dates(spark: SparkSession, root: str) -> DataFrame:
    """Datasets jobs read whose catalog creation date is missing."""
    t = Inputs(spark, root)
    return lags.accessed_without_dates(lags.first_access(t.reads), t.datasets)


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column after joining every read dataset to its dates."""
    t = Inputs(spark, root)
    return lags.null_audit(lags.first_access(t.reads), t.dates)


# -- reference SQL ------------------------------------------------------------

LAGS_CTE = """
fa AS (SELECT d_dataset_id, min(day_ts) AS first_access_day FROM r GROUP BY d_dataset_id),
lags AS (
  SELECT d.d_dataset_id, l.tier_label, d.d_creation_date, d.d_last_modification_date, fa.first_access_day,
         (fa.first_access_day - d.d_creation_date) / 86400.0 AS creation_delta_days,
         (fa.first_access_day - d.d_last_modification_date) / 86400.0 AS modification_delta_days,
         CAST((fa.first_access_day - d.creation_day_ts) / 86400 AS INTEGER) AS whole_day_delta
  FROM dates d JOIN fa USING (d_dataset_id) JOIN lbl l ON l.cls = d.data_data_tier_name_class
  WHERE d.d_creation_date > 1527724800
)
"""

FIRST_ACCESS_LAGS_SQL = with_reads(LAGS_CTE + "SELECT * FROM lags")

# Bins over ``v``, the tier label and lag of each dataset.
_BINS_SQL = """
rg AS (
  SELECT tier_label,
         CASE WHEN min(lag) = max(lag) THEN min(lag) - 0.5 ELSE min(lag) END AS lo,
         CASE WHEN min(lag) = max(lag) THEN max(lag) + 0.5 ELSE max(lag) END AS hi
  FROM v GROUP BY tier_label
),
bins AS (
  SELECT tier_label, CAST(k AS INTEGER) AS bin, lo + k * ((hi - lo) / 100) AS bin_low,
         lo + (k + 1) * ((hi - lo) / 100) AS bin_high, hi
  FROM rg, range(0, 100) AS t(k)
)
SELECT b.tier_label, b.bin, b.bin_low, b.bin_high,
       CAST(count(l.d_dataset_id) AS BIGINT) AS datasets
FROM bins b LEFT JOIN v l ON l.tier_label = b.tier_label
  AND l.lag >= b.bin_low
  AND (l.lag < b.bin_high OR (b.bin = 99 AND l.lag <= b.hi))
GROUP BY b.tier_label, b.bin, b.bin_low, b.bin_high
"""


def lag_bins_sql(lag: str) -> str:
    """The statement that counts datasets in 100 bins of one of the lags."""
    lags_of_datasets = f", v AS (SELECT tier_label, d_dataset_id, {lag} AS lag FROM lags WHERE {lag} IS NOT NULL),"
    return with_reads(LAGS_CTE + lags_of_datasets + _BINS_SQL)


LAG_HISTOGRAM_SQL = lag_bins_sql("creation_delta_days")

MODIFICATION_LAG_HISTOGRAM_SQL = lag_bins_sql("modification_delta_days")

SHORT_LAG_HISTOGRAM_SQL = with_reads(LAGS_CTE + """,
firsts AS (SELECT tier_label, least(min(whole_day_delta), 0) AS first FROM lags GROUP BY tier_label),
days AS (SELECT tier_label, CAST(unnest(range(first, 100)) AS INTEGER) AS lag_days FROM firsts)
SELECT d.tier_label, d.lag_days, CAST(count(l.d_dataset_id) AS BIGINT) AS datasets
FROM days d LEFT JOIN lags l ON l.tier_label = d.tier_label AND l.whole_day_delta = d.lag_days
GROUP BY d.tier_label, d.lag_days
""")

DAILY_LAG_HISTOGRAM_SQL = with_reads(LAGS_CTE + """,
tiers AS (SELECT DISTINCT tier_label FROM lags)
SELECT t.tier_label, CAST(k AS INTEGER) AS day_bin,
       CAST((SELECT count(*) FROM lags l WHERE l.tier_label = t.tier_label AND l.creation_delta_days >= 0
             AND l.creation_delta_days < 100 AND floor(l.creation_delta_days) = k) AS BIGINT) AS datasets
FROM tiers t, range(0, 100) AS g(k)
""")

EARLY_ACCESS_DATASETS_SQL = with_reads(LAGS_CTE + "SELECT * FROM lags WHERE creation_delta_days < 0")

SAME_DAY_FIRST_ACCESS_SQL = with_reads(LAGS_CTE + """
SELECT tier_label, CAST(count(*) AS BIGINT) AS datasets,
       CAST(count(*) FILTER (WHERE whole_day_delta = 0) AS BIGINT) AS same_day,
       CAST(count(*) FILTER (WHERE creation_delta_days < 0) AS BIGINT) AS early
FROM lags GROUP BY tier_label
""")

TYPICAL_FIRST_ACCESS_LAG_SQL = with_reads(LAGS_CTE + """
SELECT tier_label, CAST(count(*) AS BIGINT) AS datasets,
       quantile_cont(creation_delta_days, 0.9) AS p90_lag_days,
       CAST(greatest(ceil(quantile_cont(creation_delta_days, 0.9) / 7), 1) AS INTEGER) AS grace_weeks
FROM lags GROUP BY tier_label
""")

ACCESSED_WITHOUT_DATES_SQL = with_reads("""
SELECT r.d_dataset_id, l.tier_label, min(r.day_ts) AS first_access_day
FROM r JOIN lbl l USING (cls) JOIN datasets d ON d.d_dataset_id = r.d_dataset_id
WHERE d.d_creation_date IS NULL
GROUP BY r.d_dataset_id, l.tier_label
""")

NULL_AUDIT_SQL = with_reads("""
fa AS (SELECT d_dataset_id, min(day_ts) AS first_access_day FROM r GROUP BY d_dataset_id),
j AS (SELECT d.*, fa.first_access_day FROM fa LEFT JOIN dates d USING (d_dataset_id)),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE d_creation_date IS NULL) AS a,
         count(*) FILTER (WHERE d_last_modification_date IS NULL) AS b,
         count(*) FILTER (WHERE creation_day_ts IS NULL) AS cc,
         count(*) FILTER (WHERE first_access_day IS NULL) AS dd
  FROM j
)
SELECT column_name, CAST(n AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS ok FROM (
  SELECT 'd_creation_date' AS column_name, n, a AS nulls FROM c
  UNION ALL SELECT 'd_last_modification_date', n, b FROM c
  UNION ALL SELECT 'creation_day_ts', n, cc FROM c
  UNION ALL SELECT 'first_access_day', n, dd FROM c
)
""")
