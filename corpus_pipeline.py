"""From raw documents to training sequences, one stored table after another.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and returns the documents that go on,
with the columns they came with; the last one returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.llm import decontamination, near_duplicates, packing, personal_data, quality
from tripworks.llm.tables import read, stored


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.without_poor_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the folder's benchmark."""
    return decontamination.without_leaks(docs, read(spark, folder, "benchmark"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kinds."""
    return personal_data.redacted(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take a folder's documents through all stages; every stage's result is stored before the next one starts."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
