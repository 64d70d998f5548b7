"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Every group of rows keeps one sorted list per dimension. For an anchor, the lists are read in step, from the end
that its component's sign favours; each row met for the first time is scored in full. The last values read bound
every row not yet met, so reading stops once that bound falls strictly below what is still wanted.
A first pass finds each anchor's positives, a second one the negatives whose scores lie in a window below each
positive. Each pass merges the few rows that every group found (Fagin, Lotem and Naor, 2001).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripworks.llm.tables import stored
from tripworks.llm.vectors import grid, matrix, meet, products, whole_numbers

ANCHOR_STEP, POSITIVES, NEGATIVES = 50, 5, 3
#: A negative scores from 50 to 95 percent of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
FIRST_DEPTH = 8


class Lists(NamedTuple):
    """Rows with, for every dimension, their positions from the lowest to the highest value."""

    rows: np.ndarray
    order: np.ndarray


def sorted_lists(rows: np.ndarray) -> Lists:
    return Lists(rows, np.argsort(rows, axis=0).astype(np.int32))


def descend(anchor: np.ndarray, lists: Lists, counts: np.ndarray, enough: Callable[[np.ndarray, int], bool]) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of rows met until ``enough(scores so far, bound on all others)``; only rows that ``counts`` marks."""
    n, dimensions = lists.rows.shape
    up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
    if not up.size and not down.size:
        return np.flatnonzero(counts), np.zeros(counts.sum(), np.int64)  # all scores are 0
    unseen = np.ones(n, bool)
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = 0, min(n, FIRST_DEPTH)
    while start < n:
        met = np.zeros(n, bool)
        met[lists.order[start:end, up]] = True
        met[lists.order[n - end:n - start, down]] = True
        new = np.flatnonzero(met & unseen & counts)
        unseen &= ~met
        found = np.concatenate([found, new])
        scores = np.concatenate([scores, products(anchor[None], lists.rows[new])[0]])
        edge = np.zeros(dimensions)
        edge[up] = lists.rows[lists.order[end - 1, up], up]
        edge[down] = lists.rows[lists.order[n - end, down], down]
        if not unseen.any() or enough(scores, int(products(anchor[None], edge[None])[0, 0])):
            break
        start, end = end, min(n, 2 * end)
    return found, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _kth(scores: np.ndarray, k: int) -> int | None:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else None


def _same_length(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    b = matrix(rows["vector"])
    a = matrix(anchors["vector"], b.shape[1])
    return a, np.pad(b, ((0, 0), (0, a.shape[1] - b.shape[1])))


def _positives(k: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = _same_length(anchors, rows)
        own, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        by_label = np.argsort(row_labels, kind="stable")
        found = [np.zeros((3, 0), np.int64)]
        for label in np.unique(labels):
            same = by_label[slice(*np.searchsorted(row_labels[by_label], [label, label + 1]))]
            lists = sorted_lists(b[same])
            for i in np.flatnonzero(labels == label) if same.size else ():
                enough = lambda scores, bound: (kth := _kth(scores, k)) is not None and bound < kth
                at, scores = descend(a[i], lists, ids[same] != own[i], enough)
                best = _best(scores, ids[same[at]], k)
                found.append(np.stack([np.full(len(best), own[i]), ids[same[at[best]]], scores[best]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["vec_id", "positive_id", "positive_score"])
    return find


def _negatives(k: int, least: int, most: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = _same_length(anchors, rows)
        ids, labels, lists = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), sorted_lists(b)
        found = [np.zeros((5, 0), np.int64)]
        for vector, anchor in zip(a, anchors.drop_columns("vector").to_pylist()):
            # (positive, its score, lowest and highest score of a negative), in unbounded integers
            windows = [(p["positive_id"], s := p["positive_score"], -(-least * s // 100), most * s // 100) for p in anchor["positives"]]
            windows = [w for w in windows if w[2] <= w[3]]

            def enough(scores: np.ndarray, bound: int) -> bool:
                kth = (_kth(scores[(scores >= low) & (scores <= high)], k) for _, _, low, high in windows)
                return all(bound < (w[2] if score is None else score) for w, score in zip(windows, kth))

            if not windows:
                continue
            at, scores = descend(vector, lists, labels != anchor["label"], enough)
            for positive, score, low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_best(scores[inside], ids[at[inside]], k)]
                same = np.broadcast_to(np.array([[anchor["vec_id"]], [positive], [score]]), (3, len(best)))
                found.append(np.concatenate([same, [ids[at[best]], scores[best]]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def hard_negatives(table: DataFrame, anchor_step: int = ANCHOR_STEP, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Rows of another label that an anchor almost takes for its positives.

    ``table`` has vec_id, embedding and label; rows with a null in one of them or a null or non-finite component
    take no part, and of several rows with one vec_id the smallest counts. Scores are inner products of
    floor(256 * x), ties go to smaller ids. Anchors are the ids divisible by ``anchor_step``; their positives are
    the ``positives`` best other rows of their label. Each positive gets the ``negatives`` best rows of another
    label that score from ``least_percent`` to ``most_percent`` of it: fewer, or none, if no more exist.
    Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score); an empty table
    gives no rows.
    """
    vectors = stored(whole_numbers(table.withColumn("label", F.col("label").cast("long")), "label"), "labelled-vectors")
    anchors = vectors.where(F.col("vec_id") % anchor_step == 0)
    of = grid(vectors, anchors)
    found = meet(anchors, vectors, of, _positives(positives), "vec_id long, positive_id long, positive_score long")
    first = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    windows = stored(best.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    mined = meet(anchors.join(windows, "vec_id"), vectors, of, _negatives(negatives, least_percent, most_percent),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return mined.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
