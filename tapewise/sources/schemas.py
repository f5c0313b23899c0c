"""Declared schemas.

Schemas are declared as DDL text and turned into ``StructType`` objects on
first use, when a Spark session exists. ``TABLE_DDL`` types the tables the
jobs read; ``NAMED_SCHEMA_DDL`` has the layouts of the catalog's headerless CSV exports,
which the catalog reader types by name.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

# The payload of one archived job report, as far as the jobs read it.
JOB_REPORT_DATA_DDL = (
    "Status STRING, Type STRING, JobUniverse STRING, DESIRED_CMSDataset STRING, "
    "RecordTime BIGINT, CRAB_Workflow STRING, CRAB_Id STRING, CRAB_Retry INT, "
    "JobStatus INT, RequestCpus INT, Chirp_CRAB3_Job_ExitCode DOUBLE, "
    "CMSPrimaryPrimaryDataset STRING, CMSSite STRING, ScheddName STRING"
)

JOB_REPORT_DDL = f"record_id STRING, archive_day STRING, data STRUCT<{JOB_REPORT_DATA_DDL}>"

# The partial payload the access extraction needs; reading with it prunes
# every other payload field at the scan.
ACCESS_REPORT_DDL = (
    "record_id STRING, archive_day STRING, data STRUCT<Status STRING, Type STRING, "
    "JobUniverse STRING, DESIRED_CMSDataset STRING, RecordTime BIGINT>"
)

# The access fields plus the workflow that the job belongs to.
WORKFLOW_REPORT_DDL = (
    "record_id STRING, data STRUCT<Status: STRING, Type: STRING, JobUniverse: STRING, "
    "DESIRED_CMSDataset: STRING, RecordTime: BIGINT, CRAB_Workflow: STRING>"
)

# The access fields plus the computing site that ran the job.
SITE_REPORT_DDL = (
    "record_id STRING, archive_day STRING, data STRUCT<Status STRING, Type STRING, "
    "JobUniverse STRING, DESIRED_CMSDataset STRING, RecordTime BIGINT, CMSSite STRING>"
)

# One hit of a saved job-search response.
SEARCH_DATA_DDL = (
    "CRAB_Workflow STRING, CRAB_Id STRING, CRAB_Retry INT, Status STRING, JobStatus INT, "
    "RecordTime BIGINT, Type STRING, RequestCpus INT, Chirp_CRAB3_Job_ExitCode DOUBLE, "
    "CMSPrimaryPrimaryDataset STRING"
)

TABLE_DDL: dict[str, str] = {
    "job_reports": JOB_REPORT_DDL,
    "datasets": (
        "d_dataset_id BIGINT, d_dataset STRING, d_is_dataset_valid INT, d_primary_ds_id BIGINT, "
        "d_processed_ds_id BIGINT, d_data_tier_id BIGINT, d_dataset_access_type_id BIGINT, "
        "d_acquisition_era_id BIGINT, d_processing_era_id BIGINT, d_physics_group_id BIGINT, "
        "d_xtcrosssection DOUBLE, d_prep_id STRING, d_creation_date DOUBLE, d_create_by STRING, "
        "d_last_modification_date DOUBLE, d_last_modified_by STRING"
    ),
    "data_tiers": (
        "data_tier_id BIGINT, data_tier_name STRING, data_tier_creation_date DOUBLE, "
        "data_tier_create_by STRING"
    ),
    "blocks": (
        "b_block_id BIGINT, b_block_name STRING, b_dataset_id BIGINT, b_open_for_writing INT, "
        "b_origin_site_name STRING, b_block_size DOUBLE, b_file_count INT, b_creation_date DOUBLE, "
        "b_create_by STRING, b_last_modification_date DOUBLE, b_last_modified_by STRING"
    ),
    "file_reads": (
        "read_id BIGINT, CRAB_Workflow STRING, CRAB_Id STRING, CRAB_Retry INT, client_site STRING, "
        "server_site STRING, open_ms BIGINT, read_bytes BIGINT"
    ),
    "size_snapshots": (
        "d_dataset_id BIGINT, snapshot_date DATE, d_dataset STRING, d_is_dataset_valid INT, "
        "dataset_size DOUBLE"
    ),
    "search_responses": (
        "response_id STRING, saved_ms BIGINT, range_from_ms BIGINT, range_to_ms BIGINT, "
        "took_ms INT, hits_total BIGINT, hits ARRAY<STRUCT<_index: STRING, _id: STRING, "
        f"_source: STRUCT<data: STRUCT<{SEARCH_DATA_DDL}>>>>"
    ),
}

# Layouts of the catalog exports, field by field in
# file order. All fields are nullable.
NAMED_SCHEMA_DDL: dict[str, str] = {
    "data_tiers": "data_tier_id INT, data_tier_name STRING, data_tier_creation_date DOUBLE, data_tier_create_by STRING",
    "datasets": "d_dataset_id INT, d_dataset STRING, d_is_dataset_valid INT, d_primary_ds_id INT, d_processed_ds_id INT, d_data_tier_id INT, d_dataset_access_type_id INT, d_acquisition_era_id INT, d_processing_era_id INT, d_physics_group_id INT, d_xtcrosssection DOUBLE, d_prep_id STRING, d_creation_date DOUBLE, d_create_by STRING, d_last_modification_date DOUBLE, d_last_modified_by STRING",
    "blocks": "b_block_id INT, b_block_name STRING, b_dataset_id INT, b_open_for_writing INT, b_origin_site_name STRING, b_block_size DOUBLE, b_file_count INT, b_creation_date DOUBLE, b_create_by STRING, b_last_modification_date DOUBLE, b_last_modified_by STRING",
}

@lru_cache(maxsize=None)
def schema_of(ddl: str) -> StructType:
    """The ``StructType`` of a DDL declaration (needs an active Spark session)."""
    return StructType.fromDDL(ddl)


def table_schema(name: str) -> StructType:
    """The declared schema of a stored table by its name."""
    return schema_of(TABLE_DDL[name])


def named_schema(name: str) -> StructType:
    """The declared layout of an export by its name."""
    try:
        return schema_of(NAMED_SCHEMA_DDL[name])
    except KeyError as exc:
        raise KeyError(f"no declared schema named {name!r}; known: {sorted(NAMED_SCHEMA_DDL)}") from exc


def ddl_field_names(ddl: str) -> list[str]:
    """Top-level field names of a flat DDL declaration, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]
