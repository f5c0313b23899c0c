"""Exact top-k search by inner product with cover trees over both queries and data.

Rows and queries are dealt into blocks of bounded size, and every pair of blocks is one
task. It indexes both blocks as trees: a node covers its points within a radius around a
centre, and its children's centres are more than a fixed share of that radius apart.
Pairs of nodes are searched best first. No score of a pair exceeds the centres' inner
product plus what the radii can add, so a pair is skipped when that stays below the worst
k-th score of the node's queries so far. A node whose points don't gather around few
centres stays whole and is scored as one matrix product. The blocks' best rows are then
ranked together.

Defined results: vectors that are null, or hold null or non-finite components, take no
part, neither as query nor as candidate. Only vectors of equal length are compared. A
query's own row is no candidate, but a repeated row is one, and a repeated query is
answered once for each row. Equal scores rank by the smaller id. With fewer candidates
than k all are returned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.llm.common import stored

DATA_BLOCK = 8192
QUERY_BLOCK = 4096
LEAF = 256
COVER = 0.7


@dataclass
class Node:
    """Points (by number) within ``radius`` of ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, at: int | None = None) -> Node:
    """Index the vectors; each level's children cover COVER times their parent's radius."""
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points[0] if at is None else at]
    distances = np.linalg.norm(vectors[points] - centre, axis=1)
    node = Node(points, centre, float(distances.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    groups, left, reach = [], points, COVER * node.radius
    while len(left):
        if len(groups) * LEAF > len(points):
            return node
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= reach
        groups.append(left[near])
        left = left[~near]
    node.children = [cover_tree(vectors, g, int(g[0])) for g in groups]
    return node


class TopK:
    """The best k candidates of every query so far, by score and then id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.full((n_queries, k), -np.inf)
        self.rows = np.full((n_queries, k), -1)

    def worst(self, queries: np.ndarray) -> float:
        return float(self.scores[queries, -1].min())

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        bar = self.scores[queries, -1]
        if scores.shape[1] > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, candidate = np.nonzero((scores >= bar[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        touched = np.unique(query)
        held = self.rows[queries[touched]]
        owner = np.concatenate([query, np.repeat(touched, self.k)])
        row = np.concatenate([rows[candidate], held.ravel()])
        score = np.concatenate([scores[query, candidate], self.scores[queries[touched]].ravel()])
        order = np.lexsort((ids[row], -score, owner))
        owner, row, score = owner[order], row[order], score[order]
        starts = np.searchsorted(owner, touched)
        best = starts[:, None] + np.arange(self.k)
        self.rows[queries[touched]], self.scores[queries[touched]] = row[best], score[best]


def search(queries: np.ndarray, data: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> TopK:
    """Top k rows of ``data`` for each query; ``own`` is the row that is the query itself, or -1."""
    best = TopK(len(queries), k)

    def bound(q: Node, d: Node) -> float:
        reach = q.radius * np.linalg.norm(d.centre) + d.radius * np.linalg.norm(q.centre) + q.radius * d.radius
        return float(q.centre @ d.centre + reach) * (1 + 1e-9) + 1e-6

    waiting = [(cover_tree(queries), cover_tree(data))]
    while waiting:
        q, d = waiting.pop()
        if bound(q, d) < best.worst(q.points):
            continue
        if not q.children and not d.children:
            scores = queries[q.points] @ data[d.points].T
            scores[own[q.points][:, None] == d.points[None, :]] = -np.inf
            best.offer(q.points, d.points, scores, ids)
        else:
            pairs = [(a, b) for a in q.children or [q] for b in d.children or [d]]
            waiting += sorted(pairs, key=lambda pair: bound(*pair))
    return best


def nearest_rows(table: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k rows with the largest inner product for each query: query_id, rank, key, score."""
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        table.where(sound).select(
            F.col(key).alias("id"),
            F.col(vector).alias("vector"),
            F.size(vector).alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    data_blocks, query_blocks = 1 + size["rows"] // DATA_BLOCK, 1 + size["queries"] // QUERY_BLOCK

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        block = F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int")
        return part.select("id", "vector", "length", "row", block.alias(own), every.alias(other)).groupBy(
            "length", "data_block", "query_block"
        )

    def search_blocks(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame(columns=["query_row", "query_id", "id", "score"])
        place = pd.Series(np.arange(len(data)), index=data["row"])
        own = place.reindex(queries["row"]).fillna(-1).to_numpy(np.int64)
        ids = data["id"].to_numpy()
        found = search(np.stack(queries["vector"]), np.stack(data["vector"]), ids, own, k)
        query, rank = np.nonzero(found.scores > -np.inf)
        return pd.DataFrame(
            {
                "query_row": queries["row"].to_numpy()[query],
                "query_id": queries["id"].to_numpy()[query],
                "id": ids[found.rows[query, rank]],
                "score": found.scores[query, rank].astype(np.int64),
            }
        )

    best = (
        dealt(rows, "data_block", data_blocks, "query_block", query_blocks)
        .cogroup(dealt(rows.where("is_query"), "query_block", query_blocks, "data_block", data_blocks))
        .applyInPandas(search_blocks, "query_row long, query_id long, id long, score long")
    )
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
    )
