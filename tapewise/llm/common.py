"""What several operators share: words, row keys and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.session import new_run_dir, work_root

#: Characters that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame) -> DataFrame:
    """Keep the rows in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Keep the rows as a compressed table in the shared folder; for rows that hold whole texts."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *others: Column) -> DataFrame:
    """The rows in one column ``document``, where their columns' names can't clash, and other columns."""
    return docs.select(F.struct("*").alias("document"), *others)


def unpacked(docs: DataFrame, names: Sequence[str], *results: str) -> DataFrame:
    """The columns of ``document`` by name, then the results, which replace columns of the same name."""
    kept = [F.col("document")[n].alias(n) for n in names if n.lower() not in results]
    return docs.select(*kept, *results)


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text belong to a regular expression's character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, parted by commas, by start and then kind."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def runs_of_rows(batch: pd.DataFrame, characters: int = 1_000_000, text: str = "text") -> Iterator[pd.DataFrame]:
    """The batch in runs of rows of about so many characters, so that long texts don't pile up in memory."""
    if len(batch):
        run = batch[text].str.len().cumsum().floordiv(characters)
        for _, part in batch.groupby(run.to_numpy(), sort=True):
            yield part


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with their bytes of equal weight side by side."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, size: int) -> np.ndarray:
    """The numbers of :func:`pack_numbers`, ``size`` of them."""
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()
