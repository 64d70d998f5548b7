"""Exact vector search and hard negatives against plain Python over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripworks.llm import hard_negatives, top_scores, vectors

ROWS = "vec_id long, embedding array<float>, label int, vector string, need int"
NOTHING = float("nan"), float("inf"), None


def made_up(spark, rows: list[tuple]):
    """An embeddings table with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], ROWS)


def rows_of_all_kinds(n: int) -> list[tuple]:
    """Few distinct values, so that many scores tie; one vector makes up a third; some rows can't take part."""
    rng = np.random.default_rng(7)
    rows = [(i, (rng.integers(-3, 4, 6) / 8).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    rows = [(i, [0.25, 0.5, 0.0, -0.5, 0.125, 0.25] if i % 3 == 0 else v, label) for i, v, label in rows]
    rows += [(n + i, [0.5, value, 0.0, 0.0, 0.0, 0.0], 1) for i, value in enumerate(NOTHING)]
    return rows + [(n + 10, None, 1), (None, [1.0] * 6, 1), (n + 11, [], 1), (n + 12, [3.0, 2.0], 1), (n + 13, [-0.3] * 8, 2), rows[1], (2, [9.0] * 6, 0)]


def usable(rows: list[tuple]) -> dict[int, tuple[list[int], int]]:
    out: dict[int, tuple[list[int], int]] = {}
    for i, vector, label in rows:
        if i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
            out[i] = min(row, out.get(i, row))
    return out


def score(a: list[int], b: list[int]) -> int:
    return max(-vectors.LARGEST_SCORE, min(vectors.LARGEST_SCORE, sum(x * y for x, y in zip(a, b))))


def best_first(known, query: int, ids) -> list[tuple[int, int]]:
    return sorted(((score(known[query][0], known[i][0]), i) for i in ids if i != query), key=lambda x: (-x[0], x[1]))


def searched(spark, rows, step: int, best: int, bins: int = 512):
    table = vectors.whole_numbers(made_up(spark, rows)).cache()
    found = top_scores.top_scores(table, table.where(f"vec_id % {step} = 0"), best, bins).collect()
    return sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found)


def expected_best(rows, step: int, best: int):
    known = usable(rows)
    return sorted((q, rank, i, s) for q in known if q % step == 0 for rank, (s, i) in enumerate(best_first(known, q, known)[:best], 1))


@pytest.mark.parametrize("best, bins", [(5, 512), (40, 7), (1000, 64)])
def test_best_rows_match_all_pairs(spark, best, bins):
    rows = rows_of_all_kinds(200)
    assert searched(spark, rows, 10, best, bins) == expected_best(rows, 10, best)


def test_very_large_components_are_scored_exactly(spark):
    rows = [(0, [1e30, 1.0], 0), (1, [3e7, 2.0 ** 40], 0), (2, [3e7, 1.0], 0), (3, [-1e30, 0.5], 0), (4, [0.5, 0.25], 0), (5, [2e7, 0.0], 0)]
    assert searched(spark, rows, 1, 3) == expected_best(rows, 1, 3)


def expected_negatives(rows, step, positives, negatives, least, most):
    known = usable([r for r in rows if r[2] is not None])
    out = []
    for anchor in (i for i in known if i % step == 0):
        same = [i for i in known if known[i][1] == known[anchor][1]]
        other = best_first(known, anchor, [i for i in known if known[i][1] != known[anchor][1]])
        for s, positive in best_first(known, anchor, same)[:positives]:
            fit = [(n, i) for n, i in other if least * s <= 100 * n <= most * s][:negatives]
            out += [(anchor, positive, rank, i, s, n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("positives, negatives, least, most", [(5, 3, 50, 95), (2, 50, 0, 100), (300, 1, 90, 95)])
def test_negatives_match_all_pairs(spark, positives, negatives, least, most):
    rows = [*rows_of_all_kinds(200), (990, [0.5] * 6, None), (1000, [0.0] * 6, 2)]
    found = hard_negatives.hard_negatives(made_up(spark, rows), 10, positives, negatives, least, most).collect()
    assert sorted(map(tuple, found)) == expected_negatives(rows, 10, positives, negatives, least, most)


def test_reading_stops_once_no_other_row_can_win():
    rows = np.random.default_rng(1).integers(-100, 100, (5000, 2)).astype(float)
    lists, anchor = hard_negatives.sorted_lists(rows), np.array([3.0, -2.0])
    at, scores = hard_negatives.descend(anchor, lists, np.ones(5000, bool), lambda found, bound: len(found) > 4 and bound < np.sort(found)[-5])
    assert len(at) < 1500
    assert np.sort(scores)[-5:].tolist() == np.sort(rows @ anchor)[-5:].tolist()


def test_empty_tables_give_no_rows(spark):
    assert searched(spark, [], 1, 5) == []
    assert hard_negatives.hard_negatives(made_up(spark, [])).collect() == []
