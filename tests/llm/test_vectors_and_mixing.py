"""Top-k search against brute force, and the mix of sources. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewise.llm import source_mixing, topk_search


@pytest.mark.parametrize("spread", [0.05, 1, 50])
def test_dual_tree_matches_brute_force(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 8)) * 50
    data = np.floor(centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 8)) * spread)
    ids, own = rng.permutation(2000), np.arange(0, 2000, 9)
    found = topk_search.search(data[own], data, ids, own, 5)
    scores = data[own] @ data.T
    scores[np.arange(len(own)), own] = -np.inf
    best = np.stack([np.lexsort((ids, -row))[:5] for row in scores])
    assert (ids[found.rows] == ids[best]).all()


def test_unsound_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = topk_search.nearest_rows(table, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2), (2, 2)]
    assert topk_search.nearest_rows(table.limit(0), F.col("vec_id") == 0, k=5).count() == 0


def test_targets_are_capped_and_shared_anew(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes, (3, 1, 2), 150).collect()}
    # 1665 words in all: a stops at 20 and b at 200, the rest goes to the source without a name.
    assert got == pytest.approx({"a": 20, "b": 200, None: 1445})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 5}" if i % 2 else "hot") for i in range(4000)] + [(1, None, "s1"), (None, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clashes"))
    queued = source_mixing.queue_documents(docs).cache()
    taken = source_mixing.times_taken(source_mixing.last_finish_time(queued))
    got = queued.groupBy("source").agg(F.first("target").alias("target"), F.sum(taken * F.col("size")).alias("taken")).collect()
    assert queued.count() == len(rows)
    assert all(abs(r.taken - r.target) <= 7 for r in got)
    assert source_mixing.queue_documents(docs.limit(0)).count() == 0
