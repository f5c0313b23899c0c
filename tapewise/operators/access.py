"""Access extraction: which datasets analysis jobs read on each day and week.

Inside the plans an access is one row per (dataset, day); the id arrays of
the published tables are built only at the edge. Reports are reduced to
distinct (dataset name, day) before the catalog join, so a dataset that is
the input of a large share of all jobs is combined map-side and never
skews the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tapewise.functions.columns import (
    ALL_TIERS,
    MS_PER_DAY,
    SECONDS_PER_WEEK,
    day_start_from_ms,
    reads_as_number,
    tier_class,
    tier_label,
    week_of_day,
)

CLASS = "data_data_tier_name_class"

# Job universe of the batch jobs that count as reads.
READ_UNIVERSE = 5.0


def _data(field: str) -> Column:
    return F.col("data").getField(field)


def funnel_tests() -> list[tuple[str, Column]]:
    """The report-level tests of the extraction, in the order they are applied."""
    return [
        ("parsed", F.col("data").isNotNull()),
        ("completed", _data("Status") == F.lit("Completed")),
        ("analysis", _data("Type") == F.lit("analysis")),
        ("universe5", reads_as_number(_data("JobUniverse")) == F.lit(READ_UNIVERSE)),
        ("named", _data("DESIRED_CMSDataset").isNotNull()),
        ("timed", _data("RecordTime").isNotNull()),
    ]


def report_is_read() -> Column:
    """True for a completed analysis report of universe 5 naming a dataset and a time."""
    cond = F.lit(True)
    for _, test in funnel_tests():
        cond = cond & F.coalesce(test, F.lit(False))
    return cond


def qualifying_reports(reports: DataFrame) -> DataFrame:
    """Reports that count as reads, with their dataset name and UTC day."""
    return reports.where(report_is_read()).select(
        "record_id",
        "archive_day",
        _data("DESIRED_CMSDataset").alias("dataset_name"),
        _data("RecordTime").alias("record_time"),
        day_start_from_ms(_data("RecordTime")).alias("day_ts"),
    )


def catalog_with_class(datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """Datasets whose tier is known, with their tier class (unknown tiers drop out)."""
    t = tiers.select(
        F.col("data_tier_id"), tier_class(F.col("data_tier_name")).alias(CLASS)
    )
    return datasets.select("d_dataset_id", "d_dataset", "d_data_tier_id").join(
        t, F.col("d_data_tier_id") == F.col("data_tier_id"), "inner"
    ).select("d_dataset_id", "d_dataset", CLASS)


def name_days(reports: DataFrame) -> DataFrame:
    """Distinct (dataset name, day) of the qualifying reads; repeats collapse here."""
    return qualifying_reports(reports).select("dataset_name", "day_ts").distinct()


def daily_reads(reports: DataFrame, datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per (dataset, day) read: d_dataset_id, class, day_ts, week_ts."""
    catalog = catalog_with_class(datasets, tiers)
    joined = name_days(reports).join(
        catalog, F.col("dataset_name") == F.col("d_dataset"), "inner"
    )
    return joined.select(
        "d_dataset_id",
        CLASS,
        "day_ts",
        week_of_day(F.col("day_ts")).alias("week_ts"),
    )


def daily_access_sets(reads: DataFrame) -> DataFrame:
    """The set of datasets read on each day, per tier class, as an ascending id array."""
    return (
        reads.groupBy("day_ts", "week_ts", CLASS)
        .agg(F.sort_array(F.collect_set("d_dataset_id")).alias("datasets_set"))
        .select("day_ts", "week_ts", F.col(CLASS).cast("int").alias(CLASS), "datasets_set")
    )


def weekly_access_sets(reads: DataFrame) -> DataFrame:
    """The set of datasets read each week, per tier class."""
    return (
        reads.select("week_ts", CLASS, "d_dataset_id")
        .distinct()
        .groupBy("week_ts", CLASS)
        .agg(F.sort_array(F.collect_list("d_dataset_id")).alias("datasets_set"))
        .select(
            "week_ts",
            F.col(CLASS).cast("int").alias(CLASS),
            "datasets_set",
            F.size("datasets_set").cast("long").alias("n_datasets"),
        )
    )


def slice_labels(klass: Column | str) -> Column:
    """The two tier slices a row belongs to: its class label and ALL."""
    return F.array(tier_label(klass), F.lit(ALL_TIERS))


def with_slices(df: DataFrame, klass: str = CLASS) -> DataFrame:
    """Duplicate each row into its class slice and the ALL slice, as ``tier_label``."""
    return df.withColumn("tier_label", F.explode(slice_labels(F.col(klass))))


def slice_reads(reads: DataFrame) -> DataFrame:
    """Daily reads with their tier slices: tier_label, d_dataset_id, day_ts, week_ts."""
    return with_slices(reads).select("tier_label", "d_dataset_id", "day_ts", "week_ts")


def analysis_frames(sliced: DataFrame) -> DataFrame:
    """First and last week with a read, per tier slice, and the number of weeks between."""
    return (
        sliced.groupBy("tier_label")
        .agg(F.min("week_ts").alias("frame_start"), F.max("week_ts").alias("frame_end"))
        .select(
            "tier_label",
            "frame_start",
            "frame_end",
            ((F.col("frame_end") - F.col("frame_start")) / F.lit(SECONDS_PER_WEEK) + F.lit(1))
            .cast("int")
            .alias("n_weeks"),
        )
    )


def frame_weeks(frames: DataFrame) -> DataFrame:
    """Every week of each slice's frame: tier_label, week_ts, week_index."""
    return frames.select(
        "tier_label",
        "frame_start",
        F.explode(
            F.sequence(F.col("frame_start"), F.col("frame_end"), F.lit(SECONDS_PER_WEEK).cast("long"))
        ).alias("week_ts"),
    ).select(
        "tier_label",
        "week_ts",
        ((F.col("week_ts") - F.col("frame_start")) / F.lit(SECONDS_PER_WEEK)).cast("int").alias("week_index"),
    )


def dense_week_calendar(sliced: DataFrame, frames: DataFrame) -> DataFrame:
    """Every frame week of every slice with the number of distinct datasets read, idle weeks 0."""
    counts = (
        sliced.select("tier_label", "week_ts", "d_dataset_id")
        .distinct()
        .groupBy("tier_label", "week_ts")
        .agg(F.count("*").alias("n_datasets"))
    )
    return (
        frame_weeks(frames)
        .join(counts, ["tier_label", "week_ts"], "left")
        .select(
            "tier_label",
            "week_ts",
            "week_index",
            F.coalesce(F.col("n_datasets"), F.lit(0)).cast("long").alias("n_datasets"),
        )
    )


def weekly_access_bytes(sliced: DataFrame, sizes: DataFrame) -> DataFrame:
    """Distinct datasets and their bytes read each week, per slice; a missing size counts 0."""
    per_week = sliced.select("tier_label", "week_ts", "d_dataset_id").distinct()
    sized = per_week.join(sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left")
    return sized.groupBy("tier_label", "week_ts").agg(
        F.count("*").cast("long").alias("n_datasets"),
        F.coalesce(F.sum("dataset_size"), F.lit(0)).cast("long").alias("bytes_read"),
    )


def access_funnel(reports: DataFrame, datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """How many reports survive each test and join of the extraction, in order.

    The report-level tests are counted in one pass. The two catalog steps
    aggregate surviving reports per dataset name before joining the
    catalog, so a report counts once per matching catalog row without a
    skewed join on hot names.
    """
    tests = funnel_tests()
    cumulative = []
    cond = F.lit(True)
    for _, test in tests:
        cond = cond & F.coalesce(test, F.lit(False))
        cumulative.append(cond)
    counts = reports.agg(
        F.count("*").alias("c0"),
        *[F.count_if(c).alias(f"c{i + 1}") for i, c in enumerate(cumulative)],
    )
    per_name = (
        reports.where(cumulative[-1])
        .groupBy(_data("DESIRED_CMSDataset").alias("dataset_name"))
        .agg(F.count("*").alias("reports"))
    )
    tier_ids = tiers.select(F.col("data_tier_id"), F.lit(True).alias("tier_known"))
    catalog = datasets.select("d_dataset", "d_data_tier_id").join(
        tier_ids, F.col("d_data_tier_id") == F.col("data_tier_id"), "left"
    )
    matches = catalog.groupBy("d_dataset").agg(
        F.count("*").alias("rows_named"),
        F.count_if(F.col("tier_known").isNotNull()).alias("rows_known"),
    )
    joined = per_name.join(matches, F.col("dataset_name") == F.col("d_dataset"), "inner").agg(
        F.coalesce(F.sum(F.col("reports") * F.col("rows_named")), F.lit(0)).alias("c7"),
        F.coalesce(F.sum(F.col("reports") * F.col("rows_known")), F.lit(0)).alias("c8"),
    )
    stages = ["all"] + [name for name, _ in tests] + ["in_catalog", "tier_known"]

    def steps(df: DataFrame, first: int, last: int) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(i + 1).cast("int").alias("step"),
                            F.lit(stages[i]).alias("stage"),
                            F.col(f"c{i}").cast("long").alias("rows"),
                        )
                        for i in range(first, last)
                    ]
                )
            )
        )

    return steps(counts, 0, 7).unionByName(steps(joined, 7, 9))


def dataset_popularity(reports: DataFrame, datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per read dataset: reads (distinct report ids), distinct read days and weeks, first and last day.

    Statistics are computed per dataset name first, where partial
    aggregation spreads even the hottest name, and only then joined to the
    catalog.
    """
    q = qualifying_reports(reports).withColumn("week_ts", week_of_day(F.col("day_ts")))
    per_name = q.groupBy("dataset_name").agg(
        F.count_distinct("record_id").alias("reads"),
        F.count_distinct("day_ts").alias("read_days"),
        F.count_distinct("week_ts").alias("read_weeks"),
        F.min("day_ts").alias("first_day_ts"),
        F.max("day_ts").alias("last_day_ts"),
    )
    catalog = catalog_with_class(datasets, tiers)
    return per_name.join(catalog, F.col("dataset_name") == F.col("d_dataset"), "inner").select(
        "d_dataset_id",
        F.col(CLASS).cast("int").alias(CLASS),
        F.col("reads").cast("long"),
        F.col("read_days").cast("long"),
        F.col("read_weeks").cast("long"),
        "first_day_ts",
        "last_day_ts",
    )


def top_read_datasets(popularity: DataFrame, datasets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` datasets read on the most days (ties: more reads, then lower id), ranked from 1."""
    order = [F.col("read_days").desc(), F.col("reads").desc(), F.col("d_dataset_id").asc()]
    top = popularity.orderBy(*order).limit(n)
    names = datasets.select("d_dataset_id", "d_dataset")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(names, "d_dataset_id", "left").select(
        "rank", "d_dataset_id", "d_dataset", "read_days", "reads"
    )


def read_counts(reports: DataFrame, datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """Qualifying read rows per dataset, every report counting (repeats too)."""
    per_name = qualifying_reports(reports).groupBy("dataset_name").agg(F.count("*").alias("n_reads"))
    catalog = catalog_with_class(datasets, tiers)
    return per_name.join(catalog, F.col("dataset_name") == F.col("d_dataset"), "inner").select(
        "d_dataset_id", "n_reads"
    )


def unmatched_dataset_names(reports: DataFrame, datasets: DataFrame) -> DataFrame:
    """Report dataset names unknown to the catalog, with a hint when only case or spaces differ."""
    per_name = qualifying_reports(reports).groupBy("dataset_name").agg(
        F.count("*").cast("long").alias("reports"),
        F.min("day_ts").alias("first_day_ts"),
        F.max("day_ts").alias("last_day_ts"),
    )
    names = datasets.select(F.col("d_dataset")).where(F.col("d_dataset").isNotNull()).distinct()
    unmatched = per_name.join(names, F.col("dataset_name") == F.col("d_dataset"), "left_anti")
    normalized = names.select(F.lower(F.trim(F.col("d_dataset"))).alias("norm")).distinct()
    return unmatched.join(
        normalized.withColumn("near", F.lit(True)),
        F.lower(F.trim(F.col("dataset_name"))) == F.col("norm"),
        "left",
    ).select(
        "dataset_name",
        "reports",
        "first_day_ts",
        "last_day_ts",
        F.coalesce(F.col("near"), F.lit(False)).alias("near_match"),
    )


def malformed_reason() -> Column:
    """The first reason why a report cannot be used, NULL for usable ones."""
    universe = _data("JobUniverse")
    return (
        F.when(F.col("data").isNull(), F.lit("no_payload"))
        .when(_data("RecordTime").isNull(), F.lit("no_record_time"))
        .when(universe.isNotNull() & reads_as_number(universe).isNull(), F.lit("bad_universe"))
    )


def malformed_reports(reports: DataFrame) -> DataFrame:
    """Reports that cannot be used, with the first reason that applies."""
    return reports.select("record_id", "archive_day", malformed_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Every usable report once, under the UTC year and month in which its job ended.

    Reports with equal id and payload become one, with their earliest archive folder and
    their number. The rows are dealt by month and id before they are merged, so one shuffle
    serves both the merging and a table partitioned by month, with few files per task.
    """
    day = F.date_from_unix_date(F.floor(_data("RecordTime") / F.lit(MS_PER_DAY)).cast("int"))
    keys = ["year", "month", "record_id"]
    usable = reports.where(malformed_reason().isNull()).select(
        F.year(day).alias("year"), F.month(day).alias("month"), "record_id", "archive_day", "data.*"
    )
    fields = [c for c in usable.columns if c not in (*keys, "archive_day")]
    merged = usable.repartitionByRange(*keys).groupBy(*keys, *fields)
    return merged.agg(F.min("archive_day").alias("archive_day"), F.count("*").alias("copies")).select(
        *keys, "archive_day", "copies", *fields
    )


def archive_date(archive_day: Column | str) -> Column:
    """The 'YYYY/MM/DD' archive folder as a date."""
    c = F.col(archive_day) if isinstance(archive_day, str) else archive_day
    return F.to_date(c, "yyyy/MM/dd")


def late_reports(reports: DataFrame) -> DataFrame:
    """How many reports reach the archive N days after completion, and how many cross a month."""
    rt = _data("RecordTime")
    base = reports.where(F.col("data").isNotNull() & rt.isNotNull()).select(
        archive_date("archive_day").alias("adate"),
        F.date_from_unix_date(F.floor(rt / F.lit(86_400_000)).cast("int")).alias("rdate"),
    )
    late = base.select(
        F.datediff("adate", "rdate").alias("days_late"),
        (
            (F.year("adate") != F.year("rdate")) | (F.month("adate") != F.month("rdate"))
        ).alias("cross"),
    ).where(F.col("days_late") > 0)
    return late.groupBy(F.col("days_late").cast("int").alias("days_late")).agg(
        F.count("*").alias("reports"), F.count_if("cross").cast("long").alias("cross_month")
    )


def payload_digest(reports: DataFrame) -> Column:
    """SHA-256 of each report's payload: equal for equal payloads, and a value of its own for a missing one."""
    payload = F.col("data")
    for field in reports.schema["data"].dataType.fields:
        if isinstance(field.dataType, DoubleType):
            # Adding 0.0 turns -0.0 into 0.0, which is the same number but a different text.
            payload = payload.withField(f"`{field.name}`", _data(field.name) + F.lit(0.0))
    return F.unhex(F.sha2(F.to_json(F.struct(payload.alias("payload"))), 256))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Report ids archived more than once: copies, distinct payloads and distinct folders.

    A NULL payload counts as one payload value. Payloads are compared by digest, so only
    ids, digests and folders are shuffled, once; the distinct counts see only repeated ids.
    """
    slim = reports.select("record_id", "archive_day", payload_digest(reports).alias("payload"))
    repeated = slim.withColumn("rows", F.count("*").over(Window.partitionBy("record_id"))).where(F.col("rows") > 1)
    return repeated.groupBy("record_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("payload").alias("payloads"),
        F.count_distinct("archive_day").alias("folders"),
    )


def site_week_reads(reports: DataFrame, datasets: DataFrame, tiers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per computing site and week: qualifying reports, distinct datasets read and their bytes.

    Reports carry the site in ``data.CMSSite`` (a missing site is its own
    NULL group). Reports are first counted per (site, week, dataset name),
    so the hottest dataset collapses map-side before any join; a report
    counts once even when its name matches several catalog rows.
    """
    q = reports.where(report_is_read()).select(
        _data("CMSSite").alias("site"),
        _data("DESIRED_CMSDataset").alias("dataset_name"),
        week_of_day(day_start_from_ms(_data("RecordTime"))).alias("week_ts"),
    )
    per_name = q.groupBy("site", "week_ts", "dataset_name").agg(F.count("*").alias("n"))
    catalog = catalog_with_class(datasets, tiers)
    known = catalog.select(F.col("d_dataset").alias("dataset_name")).distinct()
    report_counts = (
        per_name.join(known, "dataset_name", "left_semi")
        .groupBy("site", "week_ts")
        .agg(F.sum("n").cast("long").alias("reports"))
    )
    ids = (
        per_name.join(catalog, F.col("dataset_name") == F.col("d_dataset"), "inner")
        .select("site", "week_ts", "d_dataset_id")
        .distinct()
        .join(sizes.select("d_dataset_id", "dataset_size"), "d_dataset_id", "left")
        .groupBy("site", "week_ts")
        .agg(
            F.count("*").cast("long").alias("n_datasets"),
            F.coalesce(F.sum("dataset_size"), F.lit(0)).cast("long").alias("bytes_read"),
        )
    )
    r, i = report_counts.alias("r"), ids.alias("i")
    same = F.col("r.site").eqNullSafe(F.col("i.site")) & (F.col("r.week_ts") == F.col("i.week_ts"))
    return r.join(i, same, "inner").select(
        F.col("r.site").alias("site"), F.col("r.week_ts").alias("week_ts"), "reports", "n_datasets", "bytes_read"
    )


def site_days(reports: DataFrame, datasets: DataFrame, tiers: DataFrame) -> DataFrame:
    """Distinct (d_dataset_id, day_ts, site) of qualifying reads; a missing site is a site of its own (NULL)."""
    q = reports.where(report_is_read()).select(
        _data("DESIRED_CMSDataset").alias("dataset_name"),
        day_start_from_ms(_data("RecordTime")).alias("day_ts"),
        _data("CMSSite").alias("site"),
    ).distinct()
    catalog = catalog_with_class(datasets, tiers)
    return q.join(catalog, F.col("dataset_name") == F.col("d_dataset"), "inner").select(
        "d_dataset_id", "day_ts", "site"
    ).distinct()
