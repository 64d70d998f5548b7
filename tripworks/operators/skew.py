"""Key-skew profiles: exact top keys and mergeable sketches of the most frequent ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.functions.expressions import shuffle_partition_of


def key_skew_profile(df: DataFrame, key: str, k: int = 10, partitions: int = 256) -> DataFrame:
    """The ``k`` heaviest values of ``key``, their row share and their hash partition.

    Columns: rank, <key>, row_count, share, target_partition. Ties rank by key ascending.
    Counting is a partial-then-final aggregate; only ``k`` rows are ranked in the end
    (Spark plans ``orderBy().limit()`` as a per-partition top-k and a merge).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    # The total comes from the per-key counts, so the input is scanned once.
    total = counts.agg(F.sum("row_count").alias("_total"))
    top = counts.orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last())),
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"),
        F.col(key),
        F.col("row_count"),
        (F.col("row_count") / F.col("_total")).alias("share"),
        shuffle_partition_of(key, partitions).alias("target_partition"),
    )


def key_sketches(df: DataFrame, key: str, by: Sequence[str] = (), error: float = 0.005) -> DataFrame:
    """One sketch of the most frequent non-NULL values of ``key`` per group of ``by``: by, rows and sketch.

    A sketch has a bounded size whatever the number of values. Stored once, say per month, sketches of any months
    are merged by :func:`heavy_hitters`, so a longer period needs no further scan of the data.
    """
    tracked = F.lit(tracked_values(error))
    return df.where(F.col(key).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("rows"), F.call_function("approx_top_k_accumulate", F.col(key), tracked).alias("sketch"))


def tracked_values(error: float) -> int:
    """How many values a sketch must track for estimates within ``error`` of all rows."""
    return int(4 / error)


def heavy_hitters(sketches: DataFrame, key: str, min_share: float = 0.02, error: float = 0.005) -> DataFrame:
    """Values with at least ``min_share`` of the rows behind ``sketches``: <key>, approx_rows and approx_share.

    Counts are off by at most ``error`` of all rows. Every value at or above ``min_share`` is reported, and none
    below ``min_share - 2 * error``. ``error`` must be that of the sketches.
    """
    least = min_share - error
    merged = sketches.agg(F.sum("rows").alias("rows"), F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked_values(error))).alias("sketch"))
    top = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(int(1 / least) + 1))
    return (merged.where("rows > 0").select("rows", F.inline(top).alias(key, "approx_rows")).where(F.col("approx_rows") >= least * F.col("rows"))
            .select(key, "approx_rows", (F.col("approx_rows") / F.col("rows")).alias("approx_share")))
