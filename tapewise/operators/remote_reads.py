"""Remote reads: which jobs read their input from another site, and a tree that predicts it.

The log of opened files tells for each job attempt which site served its input. It covers
only part of the jobs, so a decision tree learns from these and predicts the others from
what is known before a job runs: its site, and where its dataset is stored. Jobs are
collapsed into groups of equal features with a count, which bounds the training set by the
number of distinct feature combinations, not by the number of jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.columns import tier_label
from tapewise.operators.access import CLASS, catalog_with_class

# Suffixes of storage endpoints after the site name in block origins.
STORAGE_SUFFIX = r"_(Disk|Tape|Buffer|MSS|Export)$"

ATTEMPT = ["CRAB_Workflow", "CRAB_Id", "CRAB_Retry"]
JOB_FIELDS = [*ATTEMPT, "Status", "Type", "DESIRED_CMSDataset", "CMSSite", "RequestCpus"]

# placement: whether the job's site stores blocks of the dataset.
CATEGORICAL = ["site", "site_tier", "tier_label", "placement"]
# n_sites: how many sites hold blocks of the dataset; size_class: floor(log10(bytes)).
NUMERIC = ["request_cpus", "n_sites", "size_class"]
FEATURES = [*CATEGORICAL, *NUMERIC]


def job_remote_reads(reports: DataFrame, file_reads: DataFrame) -> DataFrame:
    """Every job attempt with its known and remote file reads; ``reads_remotely`` is NULL where none is known.

    Repeated reports count once. File reads are summed per attempt before the join.
    """
    jobs = reports.where(F.col("data").isNotNull()).select("record_id", "data").distinct()
    jobs = jobs.select("record_id", *[F.col("data")[c].alias(c) for c in JOB_FIELDS]).dropna(subset=ATTEMPT)
    remote = F.col("client_site") != F.col("server_site")
    per_attempt = (
        file_reads.where(F.col("client_site").isNotNull() & F.col("server_site").isNotNull())
        .groupBy(*ATTEMPT)
        .agg(
            F.count("*").alias("known_reads"),
            F.count_if(remote).alias("remote_reads"),
            F.sum(F.when(remote, F.col("read_bytes"))).alias("remote_bytes"),
        )
    )
    sums = ["known_reads", "remote_reads", "remote_bytes"]
    return jobs.join(per_attempt, ATTEMPT, "left").select(
        "record_id",
        *JOB_FIELDS,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums],
        (F.col("remote_reads") > 0).alias("reads_remotely"),
    )


def site_copy_plan(reports: DataFrame, file_reads: DataFrame, sizes: DataFrame) -> DataFrame:
    """Datasets that a site read from other sites for more bytes than a copy of them takes.

    A read belongs to the dataset that its job attempt names, however many reports say so.
    Reads are summed per attempt before they meet the reports, and per site and dataset name
    before they meet the catalog, so neither busy attempts nor popular datasets are skewed.
    """
    named = reports.select(*[F.col("data")[c].alias(c) for c in [*ATTEMPT, "DESIRED_CMSDataset"]]).dropna()
    # Names as a set per attempt: merging repeats and joining then share one shuffle.
    names = named.groupBy(*ATTEMPT).agg(F.collect_set("DESIRED_CMSDataset").alias("names"))
    remote = (
        file_reads.where(F.col("client_site") != F.col("server_site"))
        .dropna(subset=ATTEMPT)
        .groupBy(*ATTEMPT, "client_site")
        .agg(F.count("*").alias("reads"), F.sum("read_bytes").alias("bytes"))
    )
    per_name = (
        remote.join(names, ATTEMPT)
        .select("client_site", F.explode("names").alias("d_dataset"), "reads", "bytes")
        .groupBy("client_site", "d_dataset")
        .agg(F.sum("reads").alias("remote_reads"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("remote_bytes"))
    )
    worth = (F.col("dataset_size") > 0) & (F.col("remote_bytes") > F.col("dataset_size"))
    return (
        per_name.join(sizes.select("d_dataset_id", "d_dataset", "dataset_size"), "d_dataset")
        .where(worth)
        .select(
            "client_site", "d_dataset_id", "remote_reads", "remote_bytes", "dataset_size",
            (F.col("remote_bytes") - F.col("dataset_size")).alias("saved_bytes"),
        )
    )


def job_groups(jobs: DataFrame, datasets: DataFrame, tiers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Jobs of :func:`job_remote_reads` grouped by features and ``reads_remotely``, with their number."""
    # Collapse equal jobs before any join; the hottest dataset becomes a few rows.
    per_name = jobs.groupBy(
        F.col("DESIRED_CMSDataset").alias("d_dataset"),
        F.coalesce("CMSSite", F.lit("unknown")).alias("site"),
        F.coalesce("RequestCpus", F.lit(0)).cast("double").alias("request_cpus"),
        "reads_remotely",
    ).agg(F.count("*").alias("jobs"))
    catalog = (
        catalog_with_class(datasets, tiers)
        .groupBy("d_dataset")
        .agg(F.min(F.struct("d_dataset_id", CLASS)).alias("entry"))
        .select("d_dataset", "entry.d_dataset_id", tier_label(F.col(f"entry.{CLASS}")).alias("tier_label"))
    )
    origins = blocks.where(F.col("b_origin_site_name").isNotNull()).select(
        F.col("b_dataset_id").alias("d_dataset_id"),
        F.regexp_replace("b_origin_site_name", STORAGE_SUFFIX, "").alias("site"),
        "b_block_size",
    )
    stored_here = origins.select("d_dataset_id", "site").distinct().withColumn("here", F.lit(True))
    stored = origins.groupBy("d_dataset_id").agg(
        F.count_distinct("site").cast("double").alias("n_sites"),
        F.floor(F.log10(F.sum("b_block_size") + F.lit(1.0))).cast("double").alias("size_class"),
    )
    placement = F.when(F.col("here"), "here").when(F.col("n_sites") > 0, "elsewhere").otherwise("unknown")
    return (
        per_name.join(catalog, "d_dataset", "left")
        .join(stored_here, ["d_dataset_id", "site"], "left")
        .join(stored, "d_dataset_id", "left")
        .select(
            "site",
            F.split("site", "_")[0].alias("site_tier"),
            F.coalesce("tier_label", F.lit("unknown")).alias("tier_label"),
            placement.alias("placement"),
            "request_cpus",
            F.coalesce("n_sites", F.lit(0.0)).alias("n_sites"),
            F.coalesce("size_class", F.lit(-1.0)).alias("size_class"),
            "reads_remotely",
            "jobs",
        )
        .groupBy(*FEATURES, "reads_remotely")
        .agg(F.sum("jobs").alias("jobs"))
    )


def classify_groups(groups: DataFrame, test_share: float = 0.2, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """Add ``held_out`` and ``predicted_remote`` to every group, labelled or not.

    The tree learns from labelled groups that are not held out. Holding out goes by a hash
    of the features, so groups of equal features stay together. ``groups`` is read several
    times, so pass a stored table.
    """
    held_out = F.pmod(F.xxhash64(F.lit(seed), *FEATURES), F.lit(1000)) < F.lit(int(1000 * test_share))
    groups = groups.withColumn("held_out", held_out)
    # The tree needs more rows than a category has values, so every group comes as two halves.
    halves = F.explode(F.array(F.col("jobs") / 2, F.col("jobs") / 2)).alias("weight")
    train = groups.where(~F.col("held_out") & F.col("reads_remotely").isNotNull()).select(
        *FEATURES, F.col("reads_remotely").cast("double").alias("label"), halves
    )
    values = groups.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first()
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    # One bin for each value of the widest category, and one for values not met in training.
    tree = DecisionTreeClassifier(weightCol="weight", maxDepth=max_depth, maxBins=max(32, *values) + 1, seed=seed)
    model = Pipeline(stages=[*indexers, assembler, tree]).fit(train)
    return model.transform(groups).select(
        *FEATURES, "jobs", "held_out", "reads_remotely", (F.col("prediction") == 1).alias("predicted_remote")
    )
