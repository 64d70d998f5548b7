"""Small helpers the text operators share: stored intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripworks.workspace import run_folder

BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    Later steps then start from stored files, so a lost executor never costs a recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(ids: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast only if it has at most ``rows`` rows.

    Two million ids take about 16 MB. A larger table is joined by shuffling both sides.
    """
    return F.broadcast(ids) if ids.limit(rows + 1).count() <= rows else ids


def text_key(text: str = "text") -> Column:
    """A hash that tells the texts of rows with one doc_id apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def without(docs: DataFrame, dropped: DataFrame, label: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are not in ``dropped`` (doc_id, text_key), with all their columns."""
    gone = bounded(stored(dropped.select("doc_id", "text_key").distinct(), label)).alias("gone")
    same = F.col("docs.doc_id").eqNullSafe(F.col("gone.doc_id")) & (text_key("docs.text") == F.col("gone.text_key"))
    return docs.alias("docs").join(gone, same, "left_anti")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
