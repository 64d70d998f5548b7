"""The exact k best rows for every query vector, by distributed histogram selection.

Every query is scored against every row, and workers only report how many scores fall into each bin of a range.
Summed over all workers, the counts tell which bin holds a query's kth best score; that bin is the range of the
next round, until it is one score wide. A last pass returns the rows above that score and, of those equal to it,
as many of the smallest ids as are still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripworks.llm.tables import read, stored
from tripworks.llm.vectors import SCORES_A_STEP, grid, matrix, meet, products, whole_numbers

BINS = 512
QUERY_STEP, BEST = 50, 5
COUNTS = "vec_id long, low long, need long, bin long, n long"
FOUND = "query_id long, vec_id long, score long"


def _scored(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(queries, their scores against all rows, which of these count) for some queries at a time; a row never finds itself."""
    a, b = matrix(queries["vector"]), matrix(rows["vector"])
    length = max(a.shape[1], b.shape[1])
    a, b = (np.pad(side, ((0, 0), (0, length - side.shape[1]))) for side in (a, b))
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    step = max(1, SCORES_A_STEP // max(1, len(b)))
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        yield part, products(a[part], b), own[part, None] != ids


def _counter(span: int, width: int):
    """Counts per bin of ``width`` of the ``span`` scores from each query's ``low`` on, from the top bin down to the one that fills its need."""
    bins = -(-span // width)

    def count(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, low, need = (queries[c].to_numpy() for c in ("vec_id", "low", "need"))
        found = [np.zeros((5, 0), np.int64)]
        for part, scores, counts in _scored(queries, rows):
            above = scores - low[part, None]
            query, row = np.nonzero(counts & (above >= 0) & (above < span))
            sums = np.bincount(query * bins + above[query, row] // width, minlength=len(scores) * bins).reshape(-1, bins)
            higher = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1] - sums
            query, bin_ = np.nonzero((sums > 0) & (higher < need[part, None]))
            found.append(np.stack([ids[part][query], low[part][query], need[part][query], bin_, sums[query, bin_]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["vec_id", "low", "need", "bin", "n"])
    return count


def _selected(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Rows above each query's kth score, and the smallest ids of those equal to it."""
    rows = rows.sort_by("vec_id")
    ids, own, low, need = rows["vec_id"].to_numpy(), *(queries[c].to_numpy() for c in ("vec_id", "low", "need"))
    found = [np.zeros((3, 0), np.int64)]
    for part, scores, counts in _scored(queries, rows):
        tied = counts & (scores == low[part, None])
        tied &= np.cumsum(tied, axis=1) <= need[part, None]
        query, row = np.nonzero(tied | counts & (scores > low[part, None]))
        found.append(np.stack([own[part][query], ids[row], scores[query, row]]))
    return pa.table(list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, queries: DataFrame, best: int, bins: int = BINS) -> DataFrame:
    """The ``best`` rows of ``vectors`` with the highest inner product for each of ``queries``, ties to smaller ids.

    Both are tables (vec_id long, vector array<double>) of whole numbers with one row per vec_id, as
    ``vectors.whole_numbers`` makes them; they are read once per round, so store them first. A query never finds
    the row of its own id, and gets all other rows if there are fewer than ``best``. Vectors of unequal length
    are filled up with zeros. Returns (query_id, rank from 1, vec_id, score); empty tables give no rows.
    """
    of = grid(vectors, queries)
    span, low = 2 * of.largest + 1, -of.largest
    state = queries.select("vec_id", F.lit(low).cast("long").alias("low"), F.lit(best).cast("long").alias("need"))
    down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    while span > 1:
        width = -(-span // bins)
        counts = meet(queries.join(state, "vec_id"), vectors, of, _counter(span, width), COUNTS)
        sums = counts.groupBy("vec_id", "low", "need", "bin").agg(F.sum("n").alias("n"))
        higher = sums.withColumn("higher", F.sum("n").over(down) - F.col("n")).where("higher < need")
        lowest = higher.groupBy("vec_id", "low", "need").agg(F.min(F.struct("bin", "higher")).alias("at"))
        state = lowest.select("vec_id", (F.col("low") + F.col("at.bin") * width).alias("low"), (F.col("need") - F.col("at.higher")).alias("need"))
        state, span = stored(state, "score-ranges"), width
    found = meet(queries.join(state, "vec_id"), vectors, of, _selected, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other rows of a folder's embeddings for every fiftieth id."""
    vectors = stored(whole_numbers(read(spark, folder, "embeddings")), "vectors")
    return top_scores(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), BEST)
