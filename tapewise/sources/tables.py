"""Readers that type every input with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tapewise.sources.schemas import ACCESS_REPORT_DDL, named_schema, schema_of, table_schema


class SchemaMismatch(ValueError):
    """A stored table does not fit the schema declared for it."""


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_fits(found: StructType, declared: StructType, where: str) -> None:
    """Raise unless every declared field exists in ``found`` with the same type.

    Nested structs are checked field by field, so a partial declared payload
    fits a wider stored one.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        _check_type(by_name[field.name], field.dataType, f"{where}.{field.name}")


def _check_type(found: DataType, declared: DataType, where: str) -> None:
    if isinstance(declared, StructType):
        if not isinstance(found, StructType):
            raise SchemaMismatch(f"{where}: expected a struct, found {found.simpleString()}")
        _check_fits(found, declared, where)
        return
    if hasattr(declared, "elementType"):
        if type(found) is not type(declared):
            raise SchemaMismatch(f"{where}: expected {declared.simpleString()}, found {found.simpleString()}")
        _check_type(found.elementType, declared.elementType, f"{where}[]")
        return
    if found != declared:
        raise SchemaMismatch(f"{where}: expected {declared.simpleString()}, found {found.simpleString()}")


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet table with its declared schema.

    The stored footer is checked against the declaration first (metadata
    only, no data is read), so a table that does not fit fails the run
    instead of yielding silent NULLs. Passing a narrower ``schema`` prunes
    the scan to those columns and nested fields.
    """
    if isinstance(schema, str):
        schema = schema_of(schema)
    declared = schema if schema is not None else table_schema(name)
    path = table_path(root, name)
    stored = spark.read.parquet(path).schema
    _check_fits(stored, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_job_reports(spark: SparkSession, root: str, partial: bool = False) -> DataFrame:
    """The job-report archive; ``partial`` keeps only the fields the access extraction reads."""
    schema = ACCESS_REPORT_DDL if partial else None
    return read_table(spark, root, "job_reports", schema)


def read_job_reports_json(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str = ACCESS_REPORT_DDL,
) -> DataFrame:
    """Read raw job-report JSON lines (gzipped or plain) with a declared partial schema.

    ``archive_day`` is taken from the year/month/day folders that hold the
    files, and is NULL for files outside such folders. Reading is
    permissive: a line that cannot be parsed yields a NULL payload, which
    the quarantine and filters then handle.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.schema(schema).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true").json(paths)
    day = F.regexp_extract("_metadata.file_path", r"/(\d{4}/\d{2}/\d{2})/[^/]+$", 1)
    return lines.withColumn("archive_day", F.nullif(day, F.lit("")))


def read_catalog_csv(
    spark: SparkSession,
    path: str | Iterable[str],
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a headerless catalog CSV export typed by its declared layout.

    The text ``null`` is a NULL, quotes inside quoted text are doubled, and
    quoted text may span lines. Any row that does not fit the layout fails
    the read, also in a column that the query does not use.
    """
    declared = schema if schema is not None else named_schema(name)
    paths = [path] if isinstance(path, str) else list(path)
    table = (
        spark.read.schema(declared)
        .option("header", "false")
        .option("nullValue", "null")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    # Always true; the reader checks only columns that are used, and this uses them all.
    return table.where(F.hash(*table.columns) >= -(2**31))
