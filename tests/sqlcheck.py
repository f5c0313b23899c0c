"""Compare a Spark query's rows with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("job_reports", "datasets", "data_tiers", "blocks", "size_snapshots", "search_responses", "file_reads")


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit_report: int = 5) -> None:
    """Assert equal column names and equal rows as multisets (floats to 9 digits)."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), f"columns differ: {spark_df.columns} vs {rel.columns}"
    got = Counter(tuple(_norm(x) for x in row) for row in spark_df.collect())
    want = Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())
    if got != want:
        extra = list((got - want).elements())[:limit_report]
        missing = list((want - got).elements())[:limit_report]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
