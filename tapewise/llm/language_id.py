"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A letter trigram is bound into
one vector by multiplying its letters' vectors, each rotated by its place, and a text is
the sum of its trigrams' vectors. A language's prototype is the sum over the texts known
to be in it. Texts go to the prototype with the largest cosine.

Vectors are drawn from the letter's code point, so every task draws the same ones, and
sums of whole numbers don't depend on how the texts are partitioned.

Defined results: a null text, or one without a letter, is ``und`` with score 0, as is
every text if there is nothing to learn from. Of equal cosines the first language in
order wins. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm.common import runs_of_rows

DIMENSIONS = 1024
UNKNOWN = "und"
_TRIGRAMS = 8192
_BLANK = 32


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=20_000)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([7, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    bound = None
    for place in range(3):
        letters, which = np.unique((trigrams >> (21 * (2 - place))) & 0x1FFFFF, return_inverse=True)
        table = np.stack([np.roll(_letter_vector(int(x)), 2 - place) for x in letters])
        bound = table[which] if bound is None else bound * table[which]
    return bound.astype(np.float32)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All trigrams inside words, blanks at word ends included, and the number of the text of each."""
    lowered = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lowered), np.int64, len(texts)))
    points = np.where(_letters()[points], points, _BLANK)
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != _BLANK) | (points[:-1] != _BLANK)
    points, owners = points[kept], owners[kept]
    inside = points[1:-1] != _BLANK
    return ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[inside], owners[1:-1][inside]


def bundle(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of the trigram vectors of each group of texts."""
    trigrams, owners = _trigrams(texts)
    which, distinct = pd.factorize(trigrams)
    group = groups[owners]
    sums = np.zeros((n_groups, DIMENSIONS), np.float64)
    for first in range(0, len(distinct), _TRIGRAMS):
        part = distinct[first : first + _TRIGRAMS]
        here = slice(None) if len(distinct) <= _TRIGRAMS else (which >= first) & (which < first + _TRIGRAMS)
        cells = group[here] * len(part) + (which[here] - first)
        counts = np.bincount(cells, minlength=n_groups * len(part)).reshape(n_groups, len(part))
        sums += counts.astype(np.float32) @ _trigram_vectors(part)
    return sums


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """Prototype of each language; their number is that of distinct languages."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in runs_of_rows(batch):
                groups, languages = pd.factorize(part["lang"])
                for name, vector in zip(languages, bundle(part["text"].tolist(), groups, len(languages)), strict=True):
                    totals[name] = totals.get(name, 0) + vector
        for name, vector in totals.items():
            yield pd.DataFrame({"lang": name, "dimension": np.arange(DIMENSIONS), "value": np.rint(vector).astype(np.int64)})

    sums = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .where("text is not null and lang is not null")
        .mapInPandas(partial_sums, "lang string, dimension long, value long")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("dimension", "value"))), lambda x: x["value"]).alias("vector"))
    )
    return {r["lang"]: r["vector"] for r in sums.orderBy("lang").collect()}


def predict_language(spark: SparkSession, text: Column, prototypes: dict[str, list[float]]) -> Column:
    """Struct of ``lang_pred`` and ``score``, the cosine with that language's prototype, at least 0."""
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float64).reshape(len(names), DIMENSIONS)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    shared = spark.sparkContext.broadcast((names, matrix / np.where(norms > 0, norms, 1)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, profiles = shared.value
        langs, scores = [], []
        for part in runs_of_rows(pd.DataFrame({"text": texts.fillna("")})):
            vectors = bundle(part["text"].tolist(), np.arange(len(part)), len(part))
            lengths = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ profiles.T / np.where(lengths > 0, lengths, 1)[:, None]
            best = cosines.argmax(axis=1) if names else np.zeros(len(part), int)
            for i, length in enumerate(lengths):
                known = names and length > 0
                langs.append(names[best[i]] if known else UNKNOWN)
                scores.append(float(np.clip(cosines[i, best[i]], 0, 1)) if known else 0.0)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return predict(text)
