"""Similarity join on word shingles by chosen paths.

Texts with the same set of shingles are one set from here on. A run sends every set down
a tree: at each node one or two coordinates of the min-hash signature are sampled, the
same ones for all sets there, and sets go on together where they agree on one. Similar
sets share a path with known probability, so the target recall sets the number of runs.
Small buckets are compared pair by pair. In a large one every set is compared with the
bucket's first, and what differs from it is split further.

What the paths bring together is checked exactly: candidates form components, and within
these, blocks of bounded size compare the true shingle sets. Pairs are counted there and
never listed, so a large group of near copies costs no more rows than it has members.

Defined results: texts without words have no partners, and each row is a class of its own
(class_id is its own key). Equal texts, whitespace aside, always link. Repeated rows count
as copies. A class is named by the smallest key of its rows; a null key is never that,
unless all are null. Two different shingle sets are taken for one if their 64-bit hashes
agree, which some 10 billion sets make likely for one or two pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.llm.common import runs_of_rows, stored
from tapewise.llm.components import connected_components
from tapewise.llm.shingles import COORDINATES, shingle_sets, signatures

RECALL = 0.9999
SMALL_BUCKET = 64
BLOCK = 512
#: Signatures agreeing on this share of coordinates make a candidate, well below the 0.8 of a true pair.
CANDIDATE = 0.5
_COLUMNS = 8192


def runs_needed(recall: float = RECALL, levels: int = 3) -> int:
    """Runs until a pair at the threshold has met with this probability.

    Agreeing on a coordinate has probability 0.8; a node samples one coordinate, and a
    second one in a quarter of all cases.
    """
    meet = 1.0
    for _ in range(levels):
        once = 0.8 * meet
        meet = 0.75 * once + 0.25 * (1 - (1 - once) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _split(nodes: DataFrame) -> DataFrame:
    """The next nodes of every set: one or two coordinates sampled by the path so far."""
    first = F.pmod(F.xxhash64("path", F.lit(1)), F.lit(COORDINATES)).cast("int")
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("path", F.lit(2)), F.lit(COORDINATES - 1)), F.lit(COORDINATES)).cast("int")
    sampled = F.when(F.pmod(F.xxhash64("path", F.lit(3)), F.lit(4)) == 0, F.array(first, second)).otherwise(F.array(first))
    steps = F.transform(sampled, lambda i: F.xxhash64("path", i, F.get("signature", i)))
    return nodes.withColumn("path", F.explode(steps))


def _agree(a: Column, b: Column) -> Column:
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same >= CANDIDATE * COORDINATES


def _bucket_links(buckets: pd.Series) -> pd.Series:
    """Links that hold together what belongs together in a small bucket, from comparing all its pairs."""
    rows = []
    for bucket in buckets:
        ids = [m["set_id"] for m in bucket]
        held = np.array([m["signature"] for m in bucket])
        alike = (held[:, None, :] == held[None, :, :]).mean(axis=2) >= CANDIDATE
        rows.append([{"a": ids[i], "b": ids[j]} for i, j in enumerate(_first_of_component(alike).tolist()) if i != j])
    return pd.Series(rows, dtype=object)


def _first_of_component(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix with a true diagonal, the first row of its component."""
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels[None, :], len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def candidate_links(sets: DataFrame, runs: int) -> DataFrame:
    """Edges (a, b) that connect every set with those its paths make likely partners."""
    bucket_links = F.pandas_udf(_bucket_links, "array<struct<a:long,b:long>>")
    start = F.explode(F.sequence(F.lit(1), F.lit(runs)))
    nodes = _split(sets.select("set_id", "signature", start.alias("run")).withColumn("path", F.xxhash64("run")))
    paths = stored(_split(nodes).select("path", "set_id"))
    found = None
    while True:
        buckets = paths.groupBy("path").agg(F.count("*").alias("members"), F.min("set_id").alias("first")).where("members > 1")
        members = stored(paths.join(buckets, "path").join(sets.select("set_id", "signature"), "set_id"))
        small = (
            members.where(F.col("members") <= SMALL_BUCKET)
            .groupBy("path")
            .agg(F.collect_list(F.struct("set_id", "signature")).alias("bucket"))
            .select(F.inline(bucket_links("bucket")))
        )
        firsts = sets.select(F.col("set_id").alias("first"), F.col("signature").alias("first_signature"))
        large = members.where(F.col("members") > SMALL_BUCKET).join(firsts, "first").withColumn(
            "alike", _agree(F.col("signature"), F.col("first_signature"))
        )
        links = small.union(large.where("alike and set_id <> first").select("set_id", "first")).distinct()
        found = links if found is None else found.union(links)
        paths = stored(_split(large.where("not alike").select("path", "set_id", "signature")).select("path", "set_id"))
        if paths.isEmpty():
            return found


def _exact_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the sets of one block, or of two, within each component.

    Returns for every set its number of linked documents, and a link to the first set of its part.
    """
    results = []
    for _, group in rows.groupby("component", sort=False):
        shingles = np.concatenate(group["shingles"].to_numpy())
        sizes = group["shingles"].str.len().to_numpy()
        owner = np.repeat(np.arange(len(group)), sizes)
        _, which, times = np.unique(shingles, return_inverse=True, return_counts=True)
        # A shingle of a single set is in no intersection.
        shared = times[which] > 1
        column = (np.cumsum(times > 1) - 1)[which[shared]]
        common = np.zeros((len(group), len(group)), np.float32)
        for first in range(0, int((times > 1).sum()), _COLUMNS):
            here = (column >= first) & (column < first + _COLUMNS)
            held = np.zeros((len(group), _COLUMNS), np.float32)
            held[owner[shared][here], column[here] - first] = 1
            common += held @ held.T
        # Jaccard similarity of 0.8 or more, in whole numbers.
        linked = 9 * common >= 4 * (sizes[:, None] + sizes[None, :])
        np.fill_diagonal(linked, True)
        root = _first_of_component(linked)
        block = group["block"].to_numpy()
        # A pair inside one block is counted where that block is alone.
        counted = linked & ((block[:, None] != block[None, :]) | (len(set(block)) == 1 and bool(group["alone"].iloc[0])))
        np.fill_diagonal(counted, False)
        ids = group["set_id"].to_numpy()
        results.append(pd.DataFrame({"set_id": ids, "links": counted @ group["copies"].to_numpy(), "root": ids[root]}))
    return pd.concat(results)


def verified_links(members: DataFrame) -> DataFrame:
    """Exact links within components: set_id, links (documents linked) and root, one row for each block pair.

    ``members`` has set_id, component, copies and text. Small components share a task;
    larger ones are cut into blocks, and every pair of blocks is a task.
    """

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sets: list[np.ndarray] = []
            for part in runs_of_rows(pd.DataFrame({"text": texts})):
                found, counts = shingle_sets(part["text"].tolist())
                sets += np.split(found.view(np.int64), np.cumsum(counts)[:-1])
            yield pd.Series(sets, dtype=object)

    sizes = stored(members.groupBy("component").agg(F.count("*").alias("size")))
    tasks = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes, "component")
        .withColumn("shingles", shingles("text"))
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .select("set_id", "component", "copies", "shingles", "blocks", "block", others.alias("other"))
        .withColumn("alone", F.col("block") == F.col("other"))
    )
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    )
    return (
        dealt.withColumns({"task": task, "several": F.col("blocks") > 1})
        .groupBy("several", "task")
        .applyInPandas(_exact_links, "set_id long, links long, root long")
    )


def row_digest(key: str, text: str) -> Column:
    """Tells rows apart by key and text; only repeated rows share it."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """For every row its class and number of links: key, class_id, n_links, class_set and row.

    A link is another row whose shingles have a Jaccard similarity of at least 0.8; a class
    holds all rows that links connect. ``class_set`` numbers the classes, where keys may be
    null, and is null for texts without words. ``row`` is ``row_digest`` of the row.
    """

    @F.pandas_udf("set_id long, signature array<short>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids, signed = [], []
            for part in runs_of_rows(pd.DataFrame({"text": texts.fillna("")})):
                shingles, counts = shingle_sets(part["text"].tolist())
                whole, coordinates = signatures(shingles, counts)
                place = np.where(counts > 0, np.cumsum(counts > 0) - 1, -1).tolist()
                ids += [int(whole[i]) if i >= 0 else None for i in place]
                signed += [coordinates[i] if i >= 0 else None for i in place]
            yield pd.DataFrame({"set_id": pd.Series(ids, dtype="Int64"), "signature": pd.Series(signed, dtype=object)})

    row = row_digest(key, text)
    rows = stored(docs.select(F.col(key).alias("key"), row.alias("row"), sign(text).alias("found")).select("key", "row", "found.*"))
    sets = stored(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.first("signature").alias("signature"), F.min("row").alias("row"), F.min("key").alias("first_key"), F.count("*").alias("copies"))
    )
    candidates = connected_components(candidate_links(sets, runs_needed(recall)))
    chosen = stored(sets.join(candidates.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "row", "component", "copies"))
    texts = docs.select(row.alias("row"), F.col(text).alias("text")).join(chosen, "row").dropDuplicates(["set_id"])
    exact = stored(verified_links(texts))
    links = exact.groupBy("set_id").agg(F.sum("links").alias("links"))
    parts = connected_components(exact.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    described = (
        sets.select("set_id", "first_key", "copies")
        .join(links, "set_id", "left")
        .join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    names = described.groupBy("component").agg(F.min("first_key").alias("class_id"))
    classes = described.join(names, "component").select(
        "set_id", "component", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    # Rows without words have no set; they stay out of the join, where they would share one key.
    return (
        rows.where("set_id is not null")
        .join(classes, "set_id")
        .select("key", "class_id", "n_links", F.col("component").alias("class_set"), "row")
        .union(rows.where("set_id is null").select("key", "key", F.lit(0).cast("long"), "set_id", "row"))
        .withColumnRenamed("key", key)
    )
