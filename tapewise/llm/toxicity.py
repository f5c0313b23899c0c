"""Toxicity prediction with a chain of linear classifiers.

Categories are predicted one after the other. Each has a logistic regression over the
words that tell its texts apart, and the probabilities of the categories before it. While
training, those probabilities come from models that have not seen the text (out-of-fold),
so that later models learn to trust them no more than they deserve.

The chain is fitted on a sample of labelled rows, SAMPLE_ROWS on average, drawn by hash;
this bounds the one task that fits it. Predictions read whole texts of all rows.

Defined results: a null or empty text has probability 0 for every category. A category
without labelled texts of both kinds gets probability 0 or 1 as its labels say, 0 if it
has none. Rows with a null label of any category are not learnt from.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.common import stored

SAMPLE_ROWS = 20_000
WORDS = 200
FOLDS = 3
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


@dataclass(frozen=True)
class Chain:
    """Categories in order; a weight for each word, earlier category and, last, for the constant."""

    categories: list[str]
    words: dict[str, int]
    weights: np.ndarray


def tokens(text: str | None) -> set[str]:
    """Distinct words and runs of signs in lower case, and the beginnings of words, which inflected forms share."""
    words = set(_TOKEN.findall(text.lower())) if text else set()
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def telling_words(tokenised: DataFrame, categories: Sequence[str], least_texts: int = 10) -> list[str]:
    """For each category the WORDS words that depend on it most by the chi-squared test, if they clearly do."""
    total = tokenised.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = stored(
        tokenised.select(*categories, F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where(F.col("n") >= least_texts)
    )
    words: set[str] = set()
    for category in categories:
        n, k = total["n"], total[category] or 0
        if not 0 < k < n:
            continue
        both, has = F.col(category), F.col("n")
        chi = n * F.pow(both * n - has * k, 2) / (F.greatest(has * (n - has), F.lit(1)).cast("double") * k * (n - k))
        top = counts.withColumn("chi", chi).where("chi > 30").orderBy(F.desc("chi"), "word").limit(WORDS)
        words |= {r["word"] for r in top.collect()}
    return sorted(words)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights by Newton's method; the last column of ``x`` is constant and isn't shrunk."""
    weights = np.zeros(x.shape[1])
    if y.min(initial=1) == y.max(initial=0):
        weights[-1] = 30.0 if len(y) and y[0] else -30.0
        return weights
    shrink = np.full(x.shape[1], ridge)
    shrink[-1] = 1e-6
    for _ in range(rounds):
        p = _probability(x @ weights)
        slope = x.T @ (p - y) + shrink * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One row of weights for each category, fitted in order."""
    n, n_categories = labels.shape
    folds = np.arange(n) % FOLDS
    earlier = np.zeros((n, n_categories))
    constant = np.ones((n, 1))
    weights = []
    for k in range(n_categories):
        x = np.hstack([features, earlier, constant])
        weights.append(_logistic(x, labels[:, k]))
        unseen = np.zeros(n)
        for fold in range(FOLDS):
            held = folds == fold
            unseen[held] = _probability(x[held] @ _logistic(x[~held], labels[~held, k]))
        earlier[:, k] = unseen
    return np.array(weights)


def fit_chain(labelled: DataFrame, categories: Sequence[str], key: str = "doc_id", text: str = "text") -> Chain:
    """Fit the chain on a sample of rows that have a text and a label (0 or 1) in every category."""
    categories = list(categories)
    usable = labelled.where(F.col(text).isNotNull()).dropna(subset=categories)
    share = min(1.0, SAMPLE_ROWS / max(1, labelled.select(*categories).dropna().count()))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000)

    @F.pandas_udf("array<string>")
    def tokenise(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(tokens(t)) for t in texts], dtype=object)

    sample = stored(usable.where(drawn).select(key, *categories, tokenise(text).alias("tokens")))
    words = telling_words(sample, categories)
    place = {w: i for i, w in enumerate(words)}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key, kind="stable")
        features = np.zeros((len(rows), len(place)))
        for i, held in enumerate(rows["words"]):
            features[i, [place[w] for w in held]] = 1
        weights = fit_weights(features, rows[categories].to_numpy(float))
        return pd.DataFrame({"category": range(len(categories)), "weights": list(weights)})

    known = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    fitted = (
        sample.select(key, *categories, F.array_intersect("tokens", known).alias("words"))
        .groupBy()
        .applyInPandas(fit, "category int, weights array<double>")
        .orderBy("category")
        .collect()
    )
    blank = [0.0] * (len(words) + len(categories)) + [-30.0]
    return Chain(categories, place, np.array([r["weights"] for r in fitted] or [blank] * len(categories)))


def predict_categories(spark: SparkSession, text: Column, chain: Chain) -> Column:
    """Struct of one probability for each category."""
    shared = spark.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def predict(texts: pd.Series) -> pd.DataFrame:
        chain = shared.value
        n_words = len(chain.words)
        known = chain.words.keys()
        odds = np.tile(chain.weights[:, -1], (len(texts), 1))
        empty = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            empty[i] = not text
            held = [chain.words[w] for w in tokens(text) & known]
            odds[i] += chain.weights[:, held].sum(axis=1)
        probabilities = np.zeros_like(odds)
        for k in range(len(chain.categories)):
            from_earlier = probabilities[:, :k] @ chain.weights[k, n_words : n_words + k]
            probabilities[:, k] = np.where(empty, 0.0, _probability(odds[:, k] + from_earlier))
        return pd.DataFrame(probabilities, columns=chain.categories)

    return predict(text)
