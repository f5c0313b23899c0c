"""Classifying texts by averaged vectors of their words and character runs.

Every word, pair of neighbouring words and run of three or four characters is hashed into
one of BUCKETS buckets, each with a learned vector. All pairs of a word and itself share one
bucket, as it is the repetition that tells, not the word. A text is the mean of the vectors
of all it holds, taken over words, pairs and runs of either length first, so that the many
runs don't drown the words. A softmax layer turns that mean into a probability for each
class. Both layers are trained by stochastic gradient descent, text by text, over EPOCHS
passes.

The model is fitted on a sample of labelled rows, SAMPLE_ROWS on average, drawn by hash of
their key; this bounds the one task that fits it. Predictions read whole texts of all rows.
As a mean of vectors and a linear layer can trade places, each bucket's vector is replaced
by its share in the classes' odds once the model is fitted.

Defined results: null and empty texts, and all texts if there is nothing to learn from,
have the same probability for every class. Rows without a label are not learnt from.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.common import runs_of_rows
from tapewise.llm.shingles import word_hashes

SAMPLE_ROWS = 6_000
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 10
EPOCHS = 8
RATE = 0.5
RUNS = (3, 4)
_STEP = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Classifier:
    """Classes in order, and what each bucket adds to the odds of each class."""

    classes: list
    odds: np.ndarray


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the buckets of all its occurrences, and where each text's begin and end."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    # Blank characters after each text keep its last runs out of the next text.
    padded = "".join(t + "\0" * (RUNS[-1] - 1) for t in texts)
    points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
    owned = np.ones(len(points), bool)
    for back in range(1, RUNS[-1]):
        owned[np.cumsum(lengths + RUNS[-1] - 1) - back] = False
    edges = np.concatenate([[0], np.cumsum(lengths)])
    rolled = np.zeros(len(points), np.uint32)
    for place in range(RUNS[-1]):
        rolled[: len(points) - place] += points[place:]
        rolled *= _STEP
        rolled ^= rolled >> np.uint32(15)
        if place + 1 in RUNS:
            yield (rolled[owned] * _STEP) >> np.uint32(32 - BUCKET_BITS), edges
    hashes, n_words = word_hashes(texts)
    edges = np.concatenate([[0], np.cumsum(n_words)])
    yield (hashes >> np.uint64(64 - BUCKET_BITS)), edges
    later = np.ones(len(hashes), bool)
    later[edges[:-1][n_words > 0]] = False
    before = np.roll(hashes, 1)
    pairs = np.where(before == hashes, 0, before * np.uint64(_STEP) + hashes) * np.uint64(0xD6E8FEB86659FD93)
    yield (pairs >> np.uint64(64 - BUCKET_BITS))[later], np.concatenate([[0], np.cumsum(np.maximum(n_words - 1, 0))])


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the weight of each in the text's mean."""
    kinds = [b.astype(np.int64) for b, _ in _features([text])]
    weights = np.concatenate([np.full(len(b), 1 / max(1, len(b)) / len(kinds)) for b in kinds])
    distinct, place = np.unique(np.concatenate(kinds), return_inverse=True)
    return distinct.astype(np.int32), np.bincount(place, weights, len(distinct)).astype(np.float32)


def _softmax(odds: np.ndarray) -> np.ndarray:
    powers = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int) -> np.ndarray:
    """What each bucket adds to the odds of each class, from texts as buckets and shares."""
    chance = np.random.default_rng(1)
    vectors = chance.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, n_classes), np.float32)
    # A step moves a text's mean by the rate, however many vectors it averages.
    steps = [shares / max(float(shares @ shares), 1e-9) for _, shares in texts]
    for epoch in range(EPOCHS):
        for i in chance.permutation(len(texts)):
            buckets, shares = texts[i]
            mean = shares @ vectors[buckets]
            slope = _softmax(mean @ output)
            slope[labels[i]] -= 1
            slope *= RATE * (1 - epoch / EPOCHS)
            back = output @ slope
            output -= np.outer(mean, slope)
            vectors[buckets] -= steps[i][:, None] * back
    return vectors @ output


def fit_classifier(labelled: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> Classifier:
    """Fit the model on a sample of the rows that have a text and a label."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    classes = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    names = sorted(classes)
    share = min(1.0, SAMPLE_ROWS / max(1, sum(classes.values())))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000)

    @F.pandas_udf("buckets binary, shares binary")
    def featurise(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in _shares(t)] for t in texts], columns=["buckets", "shares"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        texts = [(np.frombuffer(f["buckets"], np.int32), np.frombuffer(f["shares"], np.float32)) for f in rows["features"]]
        odds = train(texts, rows["label"].map(names.index).to_numpy(), len(names))
        return pd.DataFrame({"odds": [odds.astype(np.float32).tobytes()]})

    sample = usable.where(drawn).select(F.col(key).alias("key"), F.col(label).alias("label"), featurise(text).alias("features"))
    fitted = sample.groupBy().applyInPandas(fit, "odds binary").collect() if len(names) > 1 else []
    odds = np.frombuffer(fitted[0]["odds"], np.float32) if fitted else np.zeros(BUCKETS * len(names), np.float32)
    return Classifier(names, odds.reshape(BUCKETS, len(names)))


def class_probability(spark: SparkSession, text: Column, model: Classifier, wanted) -> Column:
    """The probability that a text is of the class ``wanted``, one half if that class was never seen."""
    shared = spark.sparkContext.broadcast(np.ascontiguousarray(model.odds.T))
    which = model.classes.index(wanted) if wanted in model.classes else None

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        if which is None or len(shared.value) < 2:
            return pd.Series(np.full(len(texts), 0.5))
        found = [np.zeros(0)]
        for part in runs_of_rows(pd.DataFrame({"text": texts.fillna("")})):
            means = []
            for buckets, edges in _features(part["text"].tolist()):
                sums = [np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)]) for table in shared.value]
                means.append(np.diff(np.stack(sums, axis=1)[edges], axis=0) / np.maximum(1, np.diff(edges))[:, None])
            found.append(_softmax(np.mean(means, axis=0))[:, which])
        return pd.Series(np.concatenate(found))

    return predict(text)
