"""How rows spread over tasks and output files. None of these change the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.functions.expressions import hash_bucket


def repartition_by_key(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Each key value in exactly one task (so a partitioned write gives one file per value)."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def repartition_hot_keys(
    df: DataFrame,
    key: str,
    hot: Sequence[str],
    salt_by: Sequence[str],
    buckets: int,
    n: int | None = None,
) -> DataFrame:
    """Like :func:`repartition_by_key`, but each hot key value is spread over ``buckets`` tasks.

    Non-hot values keep salt 0 and so still land in one task each.
    """
    spread = F.when(F.col(key).isin(list(hot)), hash_bucket(salt_by, buckets)).otherwise(F.lit(0))
    return df.repartition(n, F.col(key), spread) if n else df.repartition(F.col(key), spread)


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin spread over exactly ``n`` tasks."""
    return df.repartition(n)


def at_least_partitions(df: DataFrame, n: int) -> DataFrame:
    """Keep ``df``'s own partitioning when it already has ``n`` or more partitions.

    Only a too-narrow input pays for a round-robin shuffle; a large scan writes straight from
    its scan tasks.
    """
    return df if df.rdd.getNumPartitions() >= n else df.repartition(n)


def single_partition(df: DataFrame) -> DataFrame:
    """One task downstream (one output file). Upstream work stays parallel: this is a
    shuffle into one partition, not ``coalesce(1)``, which would also serialise the scan."""
    return df.repartition(1)


def cluster_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Gather rows of equal ``by`` values into few tasks before a partitioned write.

    Uses Spark's rebalance hint: adaptive execution splits oversized partitions and merges
    small ones, so each task writes files for few partition values (no tasks x values swarm of
    small files) without any one value landing whole on one task.
    """
    return df.hint("rebalance", *by)
