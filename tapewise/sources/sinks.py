"""Writers for derived tables.

Before a table's first row is written, a marker beside its folder records that this
library owns it. A run that failed partway can therefore be repeated, while folders that
the library did not write are refused. Nothing is deleted: what a new version replaces is
moved into a hidden folder beside it, for the caller to keep or remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


class OutputExists(FileExistsError):
    """The target of a write exists and may not be replaced."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path, _ = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def _beside(path: str, name: str) -> str:
    """A hidden neighbour of ``path``; Spark's readers skip names that start with an underscore."""
    parent, _, own = path.rstrip("/").rpartition("/")
    return f"{parent}/_{own}.{name}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path, jvm = _fs(spark, source)
    goal = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(hadoop_path, goal):
        raise OSError(f"could not move {source} to {target}")


def _claim(spark: SparkSession, path: str, replace: bool) -> bool:
    """Record that the library owns ``path``; returns whether the folder is there already."""
    marker = _beside(path, "tapewise")
    exists = path_exists(spark, path)
    if exists and not replace:
        raise OutputExists(f"{path} exists; refusing to overwrite it")
    if exists and not path_exists(spark, marker):
        raise OutputExists(f"{path} exists and was not written by tapewise; refusing to replace it")
    fs, hadoop_path, _ = _fs(spark, marker)
    fs.create(hadoop_path, True).close()
    return exists


def write_table(df: DataFrame, path: str, replace: bool = False) -> str:
    """Write ``df`` as Parquet.

    With ``replace`` False an existing target fails the write. With True the new version
    is written beside a target of this library and then takes its place, so a failed
    write leaves the old version readable.
    """
    spark = df.sparkSession
    exists = _claim(spark, path, replace)
    version = uuid.uuid4().hex[:12]
    written = _beside(path, f"new-{version}")
    df.write.mode("errorifexists").parquet(written)
    if exists:
        _move(spark, path, _beside(path, f"replaced-{version}"))
    _move(spark, written, path)
    return path


def _partitions(spark: SparkSession, path: str, depth: int) -> set[str]:
    """The partition folders below ``path``, such as ``year=2019/month=3``."""
    fs, _, jvm = _fs(spark, path)
    pattern = jvm.org.apache.hadoop.fs.Path(path + "/*=*" * depth)
    found = fs.globStatus(pattern) or []
    return {"/".join(str(s.getPath()).split("/")[-depth:]) for s in found}


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    replace_partitions: bool = True,
    requested: Iterable[tuple] | None = None,
) -> str:
    """Write Parquet partitioned by ``partition_cols``.

    With ``replace_partitions`` the new partitions take the place of old ones, and those in
    ``requested`` (all, if None) that have no rows any more go; others stay. The rows are
    written beside the table first, so a run stopped before that is done leaves the table as
    it was. One stopped while partitions change places is completed by a rerun.
    """
    spark = df.sparkSession
    exists = _claim(spark, path, replace_partitions)
    version, depth = uuid.uuid4().hex[:12], len(partition_cols)
    written = _beside(path, f"new-{version}")
    df.write.partitionBy(*partition_cols).mode("errorifexists").parquet(written)
    if not exists:
        _move(spark, written, path)
        return path
    new, old = _partitions(spark, written, depth), _partitions(spark, path, depth)
    if requested is not None:
        old &= new | {"/".join(f"{c}={v}" for c, v in zip(partition_cols, values, strict=True)) for values in requested}
    for part in sorted(old):
        _move(spark, f"{path}/{part}", f"{_beside(path, f'replaced-{version}')}/{part}")
    for part in sorted(new):
        _move(spark, f"{written}/{part}", f"{path}/{part}")
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, one object per line, keeping NULL fields."""
    spark = df.sparkSession
    _claim(spark, path, replace=False)
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
