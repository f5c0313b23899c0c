"""The corpus pipeline's stages on columns of any name. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHING = (
    "tokens lines joined hashes windows sorted places n_words word_chars n_lines votes kept good_probability row_number "
    "row class_set set_id found base_spans linked_spans weak_spans text_digest document "
    "size queue place slot target source_size sent_before sent_in_slot finish_times finish_time tried"
).split()


@pytest.fixture(scope="module")
def docs(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(words[i * 5 : i * 5 + 60]) + "." for i in range(40)]
    texts += [texts[0], None, "", " \n", "pwd: hunter2hunter2 by user=admin42 " + texts[1]]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    return made.select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in CLASHING])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=lambda x: x if isinstance(x, str) else "")
def test_stages_return_columns_of_any_name_unchanged(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and got.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = got.collect()
    assert rows
    for row in rows:
        assert [row[n] for n in CLASHING] == [f"{n} {row.doc_id}" for n in CLASHING]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_secrets_are_masked_in_the_text(spark, docs):
    texts = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert len(texts) == docs.count() and texts[44].startswith("<secret> by <identifier> word")
