"""Phrase mining and clustering against plain versions, and held-out accuracy of the classifier.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewise.llm import centroid_clusters, collocations, subword_classifier


def plain_collocations(docs, least=30, first=2000):
    """(lang, rank, phrase, a, l, r, n, score) from (lang, text), by definition."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in frequent.items():
            inner = {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
            covered |= {q for q in inner if 100 * a >= 80 * frequent[q]}
        scored = []
        for p in frequent.keys() - covered:
            cuts = [(2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], start=1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, found[()], -score))
    return sorted(rows)


def made_up_texts(n):
    chance = random.Random(5)
    words = ["Red", "fox", "réd", "x\x85y", "the", "a", "END", "\x1c", "日本", "of"]
    stock = ["the red fox, of a", "A\tfox of the", "so it is said\rso it is said", None, "", " .,;\n", "once " * 400]
    for i in range(n):
        words_now = chance.choices(words, range(10, 0, -1), k=chance.randrange(1, 40))
        signs = chance.choices([" ", "  ", "\t", ". ", "\n", "!"], [30, 2, 2, 1, 1, 1], k=len(words_now))
        made_up = "".join(w + s for w, s in zip(words_now, signs, strict=True))
        yield ("en", "de", None, "en")[i % 4], chance.choice(stock) if i % 5 == 0 else made_up


def test_phrases_that_become_frequent_last(spark):
    # The last shard alone has them, so each length joins in a cycle later than the one before.
    last = collocations.SHARDS - 1
    docs = [("en", "late come late served" if i % collocations.SHARDS == last else "w") for i in range(120)]
    table = spark.createDataFrame(docs, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, collocations.collocations(table).collect())) == plain_collocations(docs)


@pytest.mark.parametrize("cells", [18, 15])
def test_phrases_match_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(collocations, "CELL_BITS", cells)
    docs = list(made_up_texts(300))
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long").repartition(5)
    for least, first in ((30, 2000), (7, 12)):
        got = collocations.collocations(table, least, first).collect()
        assert sorted(map(tuple, got)) == plain_collocations(docs, least, first)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a = 9 * 10**17
    counts = spark.createDataFrame([("en", 0, "", a), ("en", 1, "x", a), ("en", 1, "y", a + 1), ("en", 2, "x y", a - 1)], "lang string, n_words int, phrase string, n long")
    got = collocations.score_phrases(counts).first()
    assert (got.a, got.l, got.r, got.score) == (a - 1, a, a + 1, 2_000_000 * (a - 1) // (2 * a + 1))


def plain_clusters(vectors, order, k, rounds):
    centroids = [list(vectors[i]) for i in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        went = [nearest(v)[1] for v in vectors]
        for number in range(len(centroids)):
            own = [v for v, w in zip(vectors, went, strict=True) if w == number]
            if own:
                centroids[number] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("spread, dimensions, k", [(2, 3, 5), (40, 6, 16), (1, 1, 4), (300, 9, 40)])
def test_clusters_match_plain_rounds(spark, spread, dimensions, k):
    chance = np.random.default_rng(spread)
    vectors = chance.integers(-spread, spread + 1, (400, dimensions)).tolist()
    vectors[7] = vectors[8] = vectors[9]
    table = spark.createDataFrame([(i, v, "clashes") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, cluster string")
    table = table.union(spark.createDataFrame([(900, None, ""), (901, [None] * dimensions, ""), (902, [], "")], table.schema)).repartition(3)
    got = centroid_clusters.cluster_vectors(table, F.col("vec_id"), k, rounds=3).orderBy("vec_id").collect()
    want, centroids = plain_clusters(vectors, range(400), k, 3)
    assert [(r.distance, r.cluster) for r in got] == want
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in want if c == r.cluster) and r.inertia == sum(d for d, _ in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    assert centroid_clusters.cluster_vectors(table.limit(0), F.col("vec_id"), k, 3).count() == 0


def test_classifier_on_held_out_texts(spark):
    chance = random.Random(3)
    good, bad = ["river", "stone", "walked", "morning", "quiet", "Garden,"], ["WIN!!", "click$$", "river", "free##", "stone", "NOW!!"]
    rows = [(i, " ".join(chance.choices((bad, good)[i % 2], k=chance.randrange(5, 60))), i % 2) for i in range(600)]
    labelled = spark.createDataFrame([*rows, (600, None, 1), (601, "x", None)], "doc_id long, text string, label int")
    model = subword_classifier.fit_classifier(labelled.where("doc_id % 3 > 0"), "label")
    score = subword_classifier.class_probability(spark, F.col("text"), model, wanted=1)
    got = labelled.where("doc_id % 3 = 0").select("label", "text", score.alias("score")).collect()
    assert all((r.score > 0.7) == (r.label == 1) for r in got if r.text)
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("a",), ("é" * 100_000,)], "text string").select(score.alias("score")).collect()
    assert odd[0].score == odd[1].score == 0.5 and all(0 <= r.score <= 1 for r in odd)
    untaught = subword_classifier.fit_classifier(labelled.limit(0), "label")
    assert labelled.select(subword_classifier.class_probability(spark, F.col("text"), untaught, 1).alias("p")).distinct().collect() == [(0.5,)]
