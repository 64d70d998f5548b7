"""Equi-joins with an explicit strategy: sort-merge, size-checked broadcast, or salted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.functions.expressions import hash_bucket

SALT = "__salt"

# Default ceiling on rows for a dimension we are willing to ship to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` rows."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_merge(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Sort-merge join: both sides are shuffled on the keys. NULL keys never match."""
    return fact.join(dim.hint("merge"), list(on), how)


def join_merge_left(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Sort-merge left outer join; unmatched fact rows get NULLs."""
    return join_merge(fact, dim, on, "left")


def join_broadcast(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Broadcast hash join; the fact side is never shuffled for it.

    The dimension's size is checked first; one of more than ``max_rows`` rows is joined by
    shuffling both sides instead.
    """
    return fact.join(F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim, list(on), how)


def pair_dimension(
    dim: DataFrame,
    key: str,
    attrs: Sequence[str],
    left: Sequence[str],
    right: Sequence[str],
) -> DataFrame:
    """Every ordered pair of ``dim`` rows, self-pairs included.

    ``left`` and ``right`` name the output columns for ``[key, *attrs]`` of the two roles.
    The output has the square of the dimension's rows, so this is for short lists.
    """
    src = [key, *attrs]
    a = dim.select(*[F.col(c).alias(n) for c, n in zip(src, left)])
    b = dim.select(*[F.col(c).alias(n) for c, n in zip(src, right)])
    return a.crossJoin(b).select(left[0], *left[1:], right[0], *right[1:])


def replicate_over_salts(dim: DataFrame, buckets: int, salt: str = SALT) -> DataFrame:
    """Each ``dim`` row once per salt ``0..buckets-1``; generated on executors, not the driver."""
    return dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def join_salted(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    buckets: int,
    how: str = "left",
    salt: str = SALT,
    partitions: int | None = None,
) -> DataFrame:
    """Shuffled join that spreads every key over ``buckets`` salts.

    Each fact row gets a repeatable salt from ``salt_by`` (which should vary within a hot
    key); the dimension is replicated over all salts; the join runs on key plus salt and the
    salt is dropped. The result equals the unsalted join for inner, left, semi and anti joins.
    Right and full joins would repeat unmatched dimension rows, so they are refused.

    Both sides are hash-partitioned on key plus salt into ``partitions`` tasks (the session's
    shuffle width by default). The count is explicit so adaptive execution cannot merge the
    salted partitions of a hot key back into one task; the join reuses this partitioning.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti", "leftsemi", "leftanti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    if salt in fact.columns or salt in dim.columns:
        raise ValueError(f"salt column {salt} already exists")
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*on, salt]
    salted_fact = fact.withColumn(salt, hash_bucket(salt_by, buckets)).repartition(n, *keys)
    salted_dim = replicate_over_salts(dim, buckets, salt).repartition(n, *keys)
    return salted_fact.join(salted_dim.hint("merge"), keys, how).drop(salt)
