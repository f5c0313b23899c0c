"""Scoring texts by cross-entropy difference between two word n-gram models.

A target model is trained on texts of the wanted kind and a background model on all
texts. Both predict every word of a text, and its end, from up to two words before it.
They share one vocabulary, all words of the corpus, so no text has unknown words. A
text's score is its mean loss per prediction under the target model minus that under the
background model: the lower, the more it resembles the target.

A text's own counts are left out of both models while it is scored. Otherwise a target
text would seem close to the target only because the model has learnt it by heart.

Each model mixes its orders: a longer context's counts are joined by WEIGHT further
observations, spread as the next shorter context predicts.

Every window of one to three words of every text is counted, under a hashed key and its
length. Keys grow with the corpus, so that about one window in a million shares its key
with another, whatever the corpus's size. Texts are dealt into blocks of about BLOCK characters. Each block sends its counts,
a window once, to the parts of the table of all counts, and gets back how often the
other blocks have its windows. So neither frequent windows nor large corpora gather in
one task, and no process holds the whole table.

Defined results: null, empty and blank texts have 0 tokens and a null score. Without
target texts the target model takes all words as equally likely. Repeated rows count as
often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.llm.common import pack_numbers, unpack_numbers
from tapewise.llm.shingles import _mixed, word_hashes

BLOCK = 8_000_000
ORDERS = 3
WEIGHT = 1.0
_START, _END, _STEP = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD1342543DE82EF95), np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(3)


class Windows:
    """The windows of some texts, each text between a start and an end mark.

    ``owner`` and ``place`` are the text of every word or mark and its place there;
    ``ends[n - 1]`` says where windows of n words end, ``keys`` has their keys, by n.
    """

    def __init__(self, texts: list[str | None], key_bits: int = 64):
        hashes, self.n_words = word_hashes([t or "" for t in texts])
        lengths = np.where(self.n_words > 0, self.n_words + 2, 0)
        self.owner = np.repeat(np.arange(len(texts)), lengths)
        self.place = np.arange(len(self.owner)) - (np.cumsum(lengths) - lengths)[self.owner]
        last = self.place == lengths[self.owner] - 1
        words = np.where(last, _END, _START)
        words[(self.place > 0) & ~last] = hashes
        self.ends = [np.flatnonzero(self.place >= n) for n in range(ORDERS)]
        window, keys = words, []
        for n, ends in enumerate(self.ends, start=1):
            if n > 1:
                window = _mixed(np.roll(window, 1) * _STEP + words)
            keys.append((window[ends] >> np.uint64(66 - key_bits) << np.uint64(2)) | np.uint64(n))
        self.keys = np.concatenate(keys)


def _texts_and_targets(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts among a block's rows, and which of them the others name as targets."""
    named = rows["text_follows"]
    texts, targets = rows.filter(named), rows.filter(pc.invert(named))
    return texts, pc.is_in(texts["key"], targets["key"].combine_chunks()).to_numpy(zero_copy_only=False)


def _block_counts(n_parts: int, key_bits: int):
    """Counts of a block's windows for each part of the key range, in the order of their keys."""

    def count(block: pa.Table) -> pa.Table:
        texts, is_target = _texts_and_targets(block)
        found = Windows(texts["text"].to_pylist(), key_bits)
        target = is_target[found.owner]
        keys, every = np.unique(found.keys, return_counts=True)
        in_target = np.concatenate([target[e] for e in found.ends])
        wanted, times = np.unique(found.keys[in_target], return_counts=True)
        targets = np.zeros(len(keys), np.int64)
        targets[np.searchsorted(keys, wanted)] = times
        # Key 0 stands for the window without words, the context of every single word.
        predicted = found.place > 0
        keys = np.concatenate([np.zeros(1, np.uint64), keys])
        every = np.concatenate([[predicted.sum()], every])
        targets = np.concatenate([[(predicted & target).sum()], targets])
        first = np.array([part * (1 << key_bits) // n_parts for part in range(n_parts)], np.uint64)
        edges = [*np.searchsorted(keys, first), len(keys)]
        slices = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table(
            {
                "block": pa.array([block["block"][0].as_py()] * n_parts, pa.int32()),
                "part": pa.array(range(n_parts), pa.int32()),
                "size": pa.array([s.stop - s.start for s in slices], pa.int64()),
                "steps": pa.array([pack_numbers(np.diff(keys[s], prepend=np.uint64(0))) for s in slices], pa.binary()),
                "target": pa.array([pack_numbers(targets[s]) for s in slices], pa.binary()),
                "background": pa.array([pack_numbers(every[s]) for s in slices], pa.binary()),
            }
        )

    return count


def _counts_elsewhere(part: pa.Table) -> pa.Table:
    """For every block's windows in a part of the key range, their counts in all other blocks."""
    sizes = part["size"].to_pylist()
    keys = np.concatenate([np.cumsum(unpack_numbers(x, n), dtype=np.uint64) for x, n in zip(part["steps"].to_pylist(), sizes, strict=True)])
    distinct, place = np.unique(keys, return_inverse=True)
    columns = {}
    for name in ("target", "background"):
        own = np.concatenate([unpack_numbers(x, n) for x, n in zip(part[name].to_pylist(), sizes, strict=True)]).astype(np.int64)
        others = np.bincount(place, own, len(distinct)).astype(np.int64)[place] - own
        columns[name] = pa.array([pack_numbers(x) for x in np.split(others, np.cumsum(sizes)[:-1])], pa.binary())
    n_words = int(((distinct & _LENGTH) == 1).sum())
    return pa.table(
        {"block": part["block"], "part": part["part"], "size": part["size"], "n_words": pa.array([n_words] * len(sizes), pa.int64()), **columns}
    )


def _mean_differences(found: Windows, is_target: np.ndarray, elsewhere: pa.Table) -> np.ndarray:
    """The score of every text of a block; texts without words have none."""
    rows = sorted(elsewhere.to_pylist(), key=lambda row: row["part"])
    # The start mark is a window of one word, but never predicted.
    vocabulary = max(1, sum(row["n_words"] for row in rows) - 1)
    target, n_texts = is_target[found.owner], len(is_target)
    distinct, window = np.unique(found.keys, return_inverse=True)
    windows = np.split(window, np.cumsum([len(e) for e in found.ends])[:-1])
    own = []
    for ends, window in zip(found.ends, windows, strict=True):
        _, pair, times = np.unique(window * n_texts + found.owner[ends], return_inverse=True, return_counts=True)
        own.append(times[pair])
    losses = []
    for name, taught in (("target", target), ("background", np.ones(len(target), bool))):
        counts = np.concatenate([unpack_numbers(row[name], row["size"]) for row in rows]).astype(np.int64)
        for ends, window in zip(found.ends, windows, strict=True):
            counts[1:] += np.bincount(window[taught[ends]], minlength=len(distinct))
        # The text's own predictions are left out, as its own windows are below.
        n_predicted = np.bincount(found.owner, (found.place > 0) & taught, n_texts)
        context = (counts[0] + n_predicted.sum() - n_predicted)[found.owner]
        likely = np.full(len(target), 1 / vocabulary)
        for ends, window, times in zip(found.ends, windows, own, strict=True):
            others = np.zeros(len(target))
            others[ends] = counts[1:][window] - times * taught[ends]
            likely[ends] = (others[ends] + WEIGHT * likely[ends]) / (context[ends] + WEIGHT)
            context = np.roll(others, 1)
        losses.append(-np.log(likely))
    difference = np.where(found.place > 0, losses[0] - losses[1], 0)
    return np.bincount(found.owner, difference, n_texts) / (found.n_words + 1)


def score_texts(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_tokens``, the number of words, and ``score`` instead of the text.

    ``targets`` has the keys of the texts to train the target model on. Texts and targets are
    dealt by their key, so that they meet without a join of their own.
    """
    kept = [c for c in docs.columns if c != text]
    characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    n_blocks, key_bits = 1 + characters // BLOCK, min(64, 20 + max(20, characters.bit_length()))
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int").alias("block")
    texts = docs.select(block, F.col(key).alias("key"), F.lit(True).alias("text_follows"), F.struct(*kept).alias("kept"), F.col(text).alias("text"))
    named = targets.select(
        block, F.col(key).alias("key"), F.lit(False), F.lit(None).cast(texts.schema["kept"].dataType), F.lit(None).cast("string")
    )
    dealt = texts.union(named)
    counts = dealt.groupBy("block").applyInArrow(
        _block_counts(n_blocks, key_bits), "block int, part int, size long, steps binary, target binary, background binary"
    )
    elsewhere = counts.groupBy("part").applyInArrow(
        _counts_elsewhere, "block int, part int, size long, n_words long, target binary, background binary"
    )

    def score(block: pa.Table, others: pa.Table) -> pa.Table:
        texts, is_target = _texts_and_targets(block)
        found = Windows(texts["text"].to_pylist(), key_bits)
        scores = _mean_differences(found, is_target, others)
        return pa.table(
            {"kept": texts["kept"], "n_tokens": pa.array(found.n_words, pa.int64()), "score": pa.array(scores, mask=found.n_words == 0)}
        )

    result = T.StructType([texts.schema["kept"], T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType())])
    return dealt.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(score, result).select("kept.*", "n_tokens", "score")
