"""Phrases whose words stand together more often than their parts suggest, for each language.

Phrases are counted by dynamic itemset counting. The texts are dealt into SHARDS shards,
which are scanned in turn, again and again. Counting starts with single words; after each
scan, a longer phrase joins in once the phrases without its first and without its last word
have both reached the least count. A phrase is counted for exactly one cycle of scans, from
the shard at which it joined, so every count covers all texts once, and short and long
phrases share the scans.

Which phrases have reached the least count, and after which scan, is told to the tasks by a
table of CELLS cells, addressed by hashed phrases. Its size is fixed. Where phrases share a
cell, some are counted that needn't be; none is missed. While scanning, phrases stand for
themselves by hashed keys. One more scan spells out the frequent ones and counts them by
their text, so results don't depend on hashes.

A phrase's score compares it with its parts: cut after any of its words, it occurs ``a``
times, its first part ``l`` and its rest ``r`` times, and the lowest of
``floor(2000000 * a / (l + r))`` counts.

Defined results: null and empty texts have no words, and a null language is ``und``.
Repeated rows count as often as they occur. An empty table gives an empty result. Columns
other than the text and the language are ignored.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewise.llm.common import runs_of_rows, stored
from tapewise.llm.shingles import _mixed, hash_words, word_hashes
from tapewise.session import new_run_dir

SHARDS = 2
CELL_BITS = 24
LONGEST = 4
LEAST = 30
_BITMAP = 32_768
_NOT_YET = 255

# A byte that UTF-8 never uses ends a piece; A-Z become a-z and tabs blanks.
_END = b"\xff"
_READ_AS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b"\t" + b".,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b" " + _END * 10
)


class Phrases:
    """All runs of one to LONGEST words in some texts of one language, none across the end of a piece.

    ``inside`` has one entry for every word and end of a piece: whether it is a word.
    """

    def __init__(self, texts: list[str], lang: str):
        joined = _END.join([b"", *[t.encode() for t in texts], b""])
        self._data = joined.translate(_READ_AS).replace(_END, b" " + _END + b" ")
        data = np.frombuffer(self._data, np.uint8)
        self._hashes, starts = hash_words(data)
        self._seed = word_hashes([lang.replace(" ", "_") + "_"])[0][0]
        self.inside = data[starts] != _END[0]

    def by_length(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, whether a phrase ends at a word, and its key there: hashed, the length in the last two bits."""
        ends, rolled = self.inside, self._hashes + self._seed
        for length in range(1, LONGEST + 1):
            if length > 1:
                ends = self.inside & _before(ends, False)
                rolled = _mixed(_before(rolled, 0)) + self._hashes
            yield length, ends, (_mixed(rolled) & ~np.uint64(3)) | np.uint64(length - 1)

    @functools.cached_property
    def _distinct_words(self) -> tuple[np.ndarray, pa.Array]:
        """The place of every word among the distinct words, and these."""
        codes, words = pd.factorize(np.array(self._data.split(), dtype=object))
        return codes, pa.array(words, pa.binary())

    def spell(self, ends: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases among those that end at the given words, and how often each occurs."""
        codes, words = self._distinct_words
        which = codes[ends]
        for back in range(1, length):
            which = pd.factorize(which * len(words) + codes[ends - back])[0]
        if length == 1:
            which = pd.factorize(which)[0]
        times = np.bincount(which)
        one_of_each = np.zeros(len(times), np.int64)
        one_of_each[which] = ends
        # End-of-piece signs aren't text, but no phrase holds one.
        run = [words.take(pa.array(codes[one_of_each - back])) for back in reversed(range(length))]
        return pc.binary_join_element_wise(*run, b" ").cast(pa.string()), times


def _before(values: np.ndarray, first) -> np.ndarray:
    return np.concatenate([np.array([first], values.dtype), values[:-1]])


def _at_cells(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What a table of a power of two cells says about each key."""
    return table[keys >> np.uint64(65 - len(table).bit_length())]


def _scan(texts: DataFrame, table: np.ndarray, count: Callable[[Phrases, str, np.ndarray], Iterator[pa.RecordBatch]], schema) -> tuple[DataFrame, Broadcast]:
    """What ``count`` makes of each language's texts and the table, from (lang, text); and the table as sent to the tasks."""
    # Most cells are alike, so packed it is small.
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            for run in runs_of_rows(batch.to_pandas(), 2_000_000):
                for lang, rows in run.groupby("lang"):
                    yield from count(Phrases(rows["text"].tolist(), lang), lang, table)

    return texts.select("lang", "text").mapInArrow(scan, schema), shared


def _count_joined(step: int) -> Callable[[Phrases, str, np.ndarray], Iterator[pa.RecordBatch]]:
    """Counts of the phrases that take part in a scan, the table saying when their parts became frequent."""

    def count(found: Phrases, lang: str, reached: np.ndarray) -> Iterator[pa.RecordBatch]:
        joined = np.zeros(len(found.inside), np.int64)
        for _, ends, keys in found.by_length():
            taking_part = np.flatnonzero(ends & (joined <= step) & (step < joined + SHARDS))
            which, distinct = pd.factorize(keys[taking_part])
            since = np.zeros(len(distinct), np.int64)
            since[which] = joined[taking_part]
            times = np.bincount(which, minlength=len(distinct))
            yield pa.RecordBatch.from_pydict({"key": distinct.view(np.int64), "since": since, "n": times})
            after = np.where(ends, _at_cells(reached, keys), _NOT_YET).astype(np.int64)
            joined = np.maximum(after, _before(after, _NOT_YET)) + 1

    return count


def _marked(keys: DataFrame) -> np.ndarray:
    """For every cell, 1 if one of the keys has it, else 0."""
    cell = F.shiftrightunsigned("key", 64 - CELL_BITS) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(cell).alias("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marked = np.zeros(1 << CELL_BITS, np.uint8)
    for row in maps.collect():
        first = (row["place"] - 1) * _BITMAP
        marked[first : first + _BITMAP] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return marked


def frequent_keys(spark: SparkSession, shards: DataFrame, least: int) -> DataFrame:
    """Keys of all phrases that occur ``least`` times or more, from (shard, lang, text)."""
    reached = np.full(1 << CELL_BITS, _NOT_YET, np.uint8)
    schema = "key long, since long, n long"
    counts = spark.createDataFrame([], schema)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, "phrase-counts"))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last_news = -1
    for step in itertools.count():
        found, shared = _scan(shards.where(F.col("shard") == step % SHARDS), reached, _count_joined(step), schema)
        counts = counts.union(found).groupBy("key").agg(F.min("since").alias("since"), F.sum("n").alias("n"))
        still_open = F.col("since") + SHARDS > step + 1
        counts.where((F.col("n") >= least) | still_open).write.option("compression", "zstd").parquet(f"{folder.toString()}/{step}")
        counts = spark.read.schema(schema).parquet(f"{folder.toString()}/{step}")
        shared.destroy()
        # The counts of the scan before are all in the new ones.
        files.delete(folder.suffix(f"/{step - 1}"), True)
        extendable = counts.where((F.col("n") >= least) & (F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1))
        news = (_marked(extendable) > 0) & (reached == _NOT_YET)
        if news.any():
            reached[news] = step
            last_news = step
        if step >= SHARDS + last_news:
            return counts.select("key")


def count_phrases(docs: DataFrame, least: int = LEAST, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, n_words, phrase, n) of all phrases that occur ``least`` times or more.

    The phrase without words stands for all words of the language.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrase-shards")
    dealt = docs.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"), (F.monotonically_increasing_id() % SHARDS).alias("shard")
    )
    dealt.where("text <> ''").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    shards = spark.read.schema("lang string, text string, shard long").parquet(path)

    def spelled(lang: str, length: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        rows = len(phrases)
        columns = {"lang": pa.repeat(lang, rows), "n_words": pa.repeat(pa.scalar(length, pa.int32()), rows), "phrase": phrases, "n": times}
        return pa.RecordBatch.from_pydict(columns)

    def spell(found: Phrases, lang: str, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield spelled(lang, 0, pa.array([""]), found.inside.sum(keepdims=True))
        for length, ends, keys in found.by_length():
            phrases, times = found.spell(np.flatnonzero(ends & (_at_cells(wanted, keys) > 0)), length)
            yield spelled(lang, length, phrases, times)

    counted, _ = _scan(shards, _marked(frequent_keys(spark, shards, least)), spell, "lang string, n_words int, phrase string, n long")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def _words_of(phrase: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of all phrases of two words or more, by their lowest-scoring cut."""
    cuts = counts.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumns(
        {
            "first": _words_of(F.col("phrase"), F.lit(1), F.col("cut")),
            "rest": _words_of(F.col("phrase"), F.col("cut") + 1, F.col("n_words") - F.col("cut")),
        }
    )
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    return lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def covered_phrases(counts: DataFrame, percent: int = 80) -> DataFrame:
    """(lang, phrase) of phrases found inside one longer phrase at least ``percent`` of the times they occur."""
    longer = counts.where("n_words > 2")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("n_words") - 1),
            lambda k: F.transform(F.sequence(F.lit(1), F.col("n_words") - k + 1), lambda i: _words_of(F.col("phrase"), i, k)),
        )
    )
    most = longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * percent
    return counts.join(most, ["lang", "phrase"]).where(covered).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = LEAST, first: int = 2000) -> DataFrame:
    """The ``first`` highest-scoring phrases of two to LONGEST words of each language, covered ones left out.

    ``rank`` counts from 1 by score, then ``a``, both falling, then by the phrase; ``n`` is
    the number of words in the language's texts.
    """
    counts = stored(count_phrases(docs, least))
    scored = score_phrases(counts).join(covered_phrases(counts), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
    totals = counts.where("n_words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
