"""The corpus pipeline on a small made-up folder: which documents go on, and that their texts come back from the sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.frames import documents, sentence

import corpus_pipeline
from tripworks.llm import packing

CLASHING = ["_id", "_key", "_email", "_runs", "_spans", "_text", "_words", "document", "row", "gone", "text_key", "label"]


def prose(rng, sentences: int = 12) -> str:
    """Made-up prose that no quality rule objects to."""
    words = lambda: sentence(rng, int(rng.integers(8, 14))).capitalize()
    return "\n".join(f"{words()}. {words()}." for _ in range(sentences // 2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(12)
    item = sentence(rng, 30)
    texts = {i: prose(rng) for i in range(60)}
    texts[60] = texts[3]
    texts[61] = texts[4] + " Once more"
    texts[62] = f"{prose(rng)} {item} {prose(rng)}"
    texts[63] = prose(rng) + " Write to someone@example.com today."
    texts |= {64: "short", 65: None, 66: "again and " * 200}
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_clean_documents_reach_the_sequences(spark, folder):
    path, texts = folder
    pieces = corpus_pipeline.run(spark, path).orderBy("doc_id", "start").collect()
    assert {p.doc_id for p in pieces} == {*range(60), 63}
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = packing.WordIds(file.read()).tokenizer
    expected = texts | {63: texts[63].replace("someone@example.com", "[EMAIL]")}
    for doc_id in (0, 3, 63):
        ids = np.frombuffer(b"".join(p.tokens for p in pieces if p.doc_id == doc_id), "<u4").tolist()
        assert ids == [*tokenizer.encode(expected[doc_id], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_stages_take_any_further_columns(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(os.path.join(path, "documents.parquet")).select("*", *(F.lit("x").alias(name) for name in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns and 60 <= left.count() <= 67, name
