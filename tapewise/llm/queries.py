"""Queries over the tables of one folder, each applying one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm import (
    bpe,
    centroid_clusters,
    collocations,
    jaccard_join,
    language_id,
    lm_scoring,
    personal_data,
    quality_rules,
    secret_scan,
    source_mixing,
    subword_classifier,
    topk_search,
    toxicity,
)
from tapewise.llm.common import span_list, stored


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(key: Column) -> Column:
    """True for the quarter of all rows that classifiers do not learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _documents(spark, root).withColumn("held_out", _held_out(F.col("doc_id")))
    prototypes = language_id.learn_prototypes(docs.where(~F.col("held_out")))
    predicted = docs.select("doc_id", "held_out", language_id.predict_language(spark, F.col("text"), prototypes).alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is junk and, knowing that, that it is toxic."""
    docs = _documents(spark, root).select("doc_id", "text")
    labels = _labels(spark, root).select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.fit_chain(docs.join(labels, "doc_id"), ["junk", "toxic"])
    scored = docs.select("doc_id", toxicity.predict_categories(spark, F.col("text"), chain).alias("found"))
    return scored.select(
        "doc_id",
        F.col("found.junk").alias("junk_probability"),
        F.col("found.toxic").alias("toxic_probability"),
        (F.col("found.toxic") >= 0.5).alias("toxic"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, disguised forms included."""
    found = _documents(spark, root).select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in personal_data.KINDS],
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, with the counts behind the verdict."""
    measured = quality_rules.measure_text(_documents(spark, root)).drop("text", "lang", "source", "n_chars")
    voted = stored(quality_rules.with_votes(measured))
    return quality_rules.with_verdict(voted, quality_rules.fit_rules(voted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability"
    )


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """One row of labels for each document that has any; a label counts as set if one of its rows sets it."""
    return spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document between labelled good ones and the whole corpus."""
    good = _labels(spark, root).where("quality = 1 and toxic = 0").select("doc_id")
    return lm_scoring.score_texts(_documents(spark, root).select("doc_id", "text"), good)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of every document, and how many other documents it is linked with."""
    return jaccard_join.similar_texts(_documents(spark, root)).select("doc_id", "class_id", "n_links")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows by inner product for every fiftieth vector, components as whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(sound).select("vec_id", scaled.alias("vector"))
    return topk_search.nearest_rows(table, F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    columns = ["doc_id", "size", "source_size", "target", "finish_times"]
    queued = stored(source_mixing.queue_documents(_documents(spark, root)).select(*columns))
    taken = source_mixing.times_taken(source_mixing.last_finish_time(queued)) * F.col("size")
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    rules = bpe.read_rules(tokenizer_file("byte_bpe_50k.json"))
    tried = bpe.bpe_round_trip(spark, F.coalesce("text", F.lit("")), rules).alias("found")
    return _documents(spark, root).select("doc_id", tried).select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, weak parts included where complements stand together."""
    found = secret_scan.find_secrets(_documents(spark, root).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in ("assign", "access", "hex")],
        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.concat("base_spans", "linked_spans")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, root))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of 64 components, as whole 64ths, after three rounds."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(sound & (F.size("embedding") == 64))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return centroid_clusters.cluster_vectors(table.select("vec_id", scaled.alias("vector")), drawn, k=16, rounds=3)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from labels of three quarters of them."""
    docs = _documents(spark, root).select("doc_id", "text", _held_out(F.col("doc_id")).alias("held_out"))
    labels = _labels(spark, root).select("doc_id", "quality")
    model = subword_classifier.fit_classifier(docs.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    score = subword_classifier.class_probability(spark, F.col("text"), model, wanted=1)
    return docs.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
