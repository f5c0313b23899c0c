"""The tables of one data folder and the derived frames most jobs share.

A job builds one :class:`Inputs` and asks it for what it needs; each derived
frame is declared once per job, so Spark sees a single lazy plan and reuses
exchanges where the same subplan appears twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import access, catalog
from tapewise.session import work_root
from tapewise.sources.schemas import table_schema
from tapewise.sources.tables import read_catalog_csv, read_job_reports, read_job_reports_json, read_table


class Inputs:
    """Typed tables under ``root`` and the derived frames built from them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    # -- stored tables -------------------------------------------------------

    @cached_property
    def reports(self) -> DataFrame:
        """The archive with only the payload fields the access extraction reads."""
        return read_job_reports(self.spark, self.root, partial=True)

    @cached_property
    def full_reports(self) -> DataFrame:
        return read_job_reports(self.spark, self.root, partial=False)

    @cached_property
    def datasets(self) -> DataFrame:
        return read_table(self.spark, self.root, "datasets")

    @cached_property
    def tiers(self) -> DataFrame:
        return read_table(self.spark, self.root, "data_tiers")

    @cached_property
    def blocks(self) -> DataFrame:
        return read_table(self.spark, self.root, "blocks")

    @cached_property
    def file_reads(self) -> DataFrame:
        return read_table(self.spark, self.root, "file_reads")

    @cached_property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.root, "size_snapshots")

    @cached_property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "search_responses")

    # -- derived frames ------------------------------------------------------

    @cached_property
    def reads(self) -> DataFrame:
        """One row per (dataset, day) read: d_dataset_id, class, day_ts, week_ts."""
        return access.daily_reads(self.reports, self.datasets, self.tiers)

    def keep_reads(self) -> None:
        """Store the daily reads once in the shared checkpoint folder and read them from there.

        Call before the first use of ``sliced`` or ``frames``. Inputs whose
        reads already come from a stored table keep them as they are.
        """
        if self.__dict__.get("_reads_stored"):
            return
        work_root(self.spark)
        self.__dict__["reads"] = self.reads.checkpoint(eager=True)
        self.__dict__["_reads_stored"] = True

    @cached_property
    def sliced(self) -> DataFrame:
        """Daily reads once under their class label and once under ALL."""
        return access.slice_reads(self.reads)

    @cached_property
    def frames(self) -> DataFrame:
        return access.analysis_frames(self.sliced)

    @cached_property
    def sizes(self) -> DataFrame:
        return catalog.dataset_sizes(self.blocks, self.datasets)

    @cached_property
    def dates(self) -> DataFrame:
        return catalog.dataset_dates(self.datasets, self.tiers)


class RawInputs(Inputs):
    """Job reports and catalog from the archive's raw files instead of stored tables.

    ``reports`` is the folder with gzipped JSON lines by year, month and day; ``datasets``
    and ``tiers`` hold catalog text without headers.
    """

    def __init__(self, spark: SparkSession, reports: str, datasets: str, tiers: str) -> None:
        super().__init__(spark, reports)
        self.__dict__["reports"] = read_job_reports_json(spark, reports)
        self.__dict__["datasets"] = read_catalog_csv(spark, datasets, "datasets", table_schema("datasets"))
        self.__dict__["tiers"] = read_catalog_csv(spark, tiers, "data_tiers", table_schema("data_tiers"))
