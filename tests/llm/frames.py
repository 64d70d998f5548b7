"""Builds the small document tables of these tests."""

from __future__ import annotations

DOCS = "doc_id long, text string, bucket string, key long, found string"


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """A document table with further columns whose names the operators also use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in pairs], DOCS)


def sentence(rng, words: int) -> str:
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(words))
