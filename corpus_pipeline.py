"""From raw documents to token ids: filter, deduplicate, mask secrets, mix sources, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is written as
Parquet, and the next stage reads that, so a failed stage leaves the finished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewise.llm import bpe, jaccard_join, quality_rules, secret_scan, source_mixing
from tapewise.llm.common import packed
from tapewise.llm.queries import tokenizer_file
from tapewise.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_texts(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, and every document without words."""
    classes = jaccard_join.similar_texts(docs)
    first = classes.where("class_set is not null").groupBy("class_set").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    chosen = first.select("first.row").union(classes.where("class_set is null").select("row"))
    keyed = packed(docs, jaccard_join.row_digest("doc_id", "text").alias("row"))
    return keyed.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in their text replaced by its kind."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the order of the mix."""
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    rules = bpe.read_rules(tokenizer_file("byte_bpe_50k.json"))
    return docs.withColumn("tried", bpe.bpe_round_trip(spark, F.col("text"), rules)).select(
        "doc_id",
        "source",
        (F.octet_length("tried.ids") / 4).cast("long").alias("n_tokens"),
        "tried.ids",
        F.col("tried.decoded").eqNullSafe(F.col("text")).alias("decodes"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
