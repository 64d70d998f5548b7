"""Weak supervision: estimate from their agreement alone how reliable several voters are.

A voter gives 1 (yes), -1 (no) or 0 (abstains) on each item. Expectation-maximisation alternates
between the probability of yes per vote pattern and each voter's accuracy, the share of its votes that
were right. It runs on the counts of distinct vote patterns, at most three to the power of the voters,
so its cost doesn't depend on the number of items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tripworks.llm.tables import stored

ROUNDS = 25
START_ACCURACY = 0.8
#: Accuracies stay within these, so that no voter can outvote all others or turn against its meaning.
ACCURACY_RANGE = (0.55, 0.98)


def posterior(accuracy: dict[str, float], share: float) -> Column:
    """Probability of yes given the vote columns named in ``accuracy``; ``share`` is the prior."""
    odds = lambda p: F.log(F.lit(p / (1 - p)))
    score = reduce(lambda a, b: a + b, (F.col(name) * odds(p) for name, p in accuracy.items()), odds(share))
    return 1 / (1 + F.exp(-score))


def estimated_accuracies(votes: DataFrame, names: list[str], start_share: float, items: Column | None = None) -> tuple[dict[str, float], float]:
    """(accuracy per vote column, share of yes) of a table whose rows stand for ``items`` items each, or one.

    A voter that never votes keeps the starting accuracy.
    """
    items = F.lit(1) if items is None else items
    patterns = stored(votes.groupBy(*names).agg(F.sum(items).alias("n")).coalesce(1), "votes")
    accuracy, share = dict.fromkeys(names, START_ACCURACY), start_share
    low, high = ACCURACY_RANGE
    p, n = F.col("p"), F.col("n")
    for _ in range(ROUNDS):
        right = [(F.sum(F.when(F.col(v) == 1, p).when(F.col(v) == -1, 1 - p).otherwise(0) * n)
                  / F.nullif(F.sum(F.abs(F.col(v)) * n), F.lit(0))).alias(v) for v in names]
        found = patterns.withColumn("p", posterior(accuracy, share)).agg(*right, (F.sum(p * n) / F.sum(n)).alias("share")).first()
        if found["share"] is None:
            break
        new = {v: min(high, max(low, START_ACCURACY if found[v] is None else found[v])) for v in names}
        moved = max(abs(new[v] - accuracy[v]) for v in names)
        accuracy, share = new, min(0.99, max(0.01, found["share"]))
        if moved < 1e-4:
            break
    return accuracy, share
