"""Whole-number vectors, their exact inner products, and the grid on which query rows meet all rows.

A search over N rows compares stated query rows with every row. Both sides are dealt into groups by a hash of
their id, and each pair of groups is one piece of work of bounded size, so neither side has to fit anywhere as
a whole and repeated vectors or labels put no more rows into one piece than others.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scores beyond this are held there, so that differences of two scores fit in 64 bits.
LARGEST_SCORE = (1 << 62) - 1
#: Components a group of rows may hold, 32 MB as doubles; at least ROW_GROUPS groups keep several workers busy.
GROUP_VALUES, ROW_GROUPS = 1 << 22, 24
QUERIES_A_GROUP = 4096
#: Scores a worker holds at once, 32 MB.
SCORES_A_STEP = 1 << 22


class Grid(NamedTuple):
    query_groups: int
    row_groups: int
    largest: int


def whole_numbers(table: DataFrame, *others: str) -> DataFrame:
    """(vec_id long, vector array<double>, others) of ``table`` (vec_id, embedding, others), one row per vec_id.

    Components are floor(256 * x). Rows that hold a null in any of these columns, or a null or non-finite
    component, take no part. Of several rows with one vec_id, the smallest by vector and others counts.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    # From 2 ** 53 on every double is whole, and beyond 2 ** 63 it fits no long.
    whole = lambda x: F.when(F.abs(x) < 2.0 ** 53, F.floor(x).cast("double")).otherwise(x)
    named = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), *others)
    usable = named.dropna().where(~F.exists("vector", odd))
    scaled = usable.withColumn("vector", F.transform("vector", lambda x: whole(x * SCALE)))
    least = scaled.groupBy("vec_id").agg(F.min(F.struct("vector", *others)).alias("least"))
    return least.select("vec_id", "least.*")


def grid(rows: DataFrame, queries: DataFrame) -> Grid:
    """How many groups to deal both sides into, and a limit that no score passes (Cauchy-Schwarz)."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, length, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    largest = min(LARGEST_SCORE, int(min(1.001 * (largest or 0), 2.0 ** 62)) + 1)
    return Grid(-(-queries.count() // QUERIES_A_GROUP) or 1, max(ROW_GROUPS, -(-n * max(1, length or 1) // GROUP_VALUES)), largest)


def meet(queries: DataFrame, rows: DataFrame, of: Grid, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work(queries, rows)`` on every pair of a group of ``queries`` and a group of ``rows`` (both with vec_id)."""
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell: list[str | Column] = ["query_group", "row_group"]
    pieces = min(of.query_groups * of.row_groups, 1 << 14)
    left = queries.select("*", group(of.query_groups).alias(cell[0]), every(of.row_groups).alias(cell[1])).repartition(pieces, *cell)
    right = rows.select("*", group(of.row_groups).alias(cell[1]), every(of.query_groups).alias(cell[0])).repartition(pieces, *cell)
    right = right.toDF(*right.columns)  # its own columns, as both sides may come from one table
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(work, schema)


def matrix(vectors: pa.ChunkedArray, length: int = 0) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to the longest one and at least ``length``."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, int)
    length = max(length, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), length))
    out[np.arange(length) < sizes[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of each row of ``a`` with each row of ``b``, held at +-LARGEST_SCORE."""
    # Sums of doubles below this are exact; the few rows beyond it are multiplied as Python's unbounded integers.
    exact = (2.0 ** 53 / max(1, a.shape[1])) ** 0.5
    large = [np.flatnonzero(np.abs(side).max(axis=1, initial=0) >= exact) for side in (a, b)]
    if not large[0].size and not large[1].size:
        return (a @ b.T).astype(np.int64)
    whole = lambda side: np.frompyfunc(int, 1, 1)(side)
    held = lambda x: np.clip(x, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)
    scores = np.zeros((len(a), len(b)), np.int64)
    small = [np.setdiff1d(np.arange(len(side)), rows) for side, rows in zip((a, b), large)]
    scores[np.ix_(*small)] = (a[small[0]] @ b[small[1]].T).astype(np.int64)
    if large[0].size:
        scores[large[0]] = held(whole(a[large[0]]) @ whole(b).T)
    if large[1].size:
        scores[:, large[1]] = held(whole(a) @ whole(b[large[1]]).T)
    return scores
