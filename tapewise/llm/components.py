"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.llm.common import stored

PARTITION_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another: (node, component), the smallest node naming it.

    ``edges`` has whole-number columns a and b. Alternately, every node hands its larger
    and its smaller neighbours the smallest node it knows, until every node points at its
    component's smallest. Both steps are a minimum per node and a join, which Spark can
    split where a node has very many edges.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        joined = links.join(smallest, "a")
        links = stored(
            joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        )
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        links = links.coalesce(1 + seen[0] // PARTITION_ROWS)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
