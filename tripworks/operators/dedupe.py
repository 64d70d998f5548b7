"""Deduplication with a repeatable survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULLs count as equal).

    Without ``order_by`` the survivor is arbitrary (``dropDuplicates``). With it, the survivor
    is the row with the lowest ``order_by`` values, each NULL sorting last; remaining ties go
    to the smallest row over the other columns, so the result is repeatable.

    The survivor is chosen by an aggregate (``min`` over a struct), not a window: partial
    aggregation collapses copies on the map side, so a key holding a large share of the rows
    never reaches one task whole.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = []
    for i, c in enumerate(order_by):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"o{i}")]
    fields += [F.col(c).alias(f"r{i}") for i, c in enumerate(rest)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_survivor"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order_by:
            out.append(F.col(f"_survivor.o{order_by.index(c)}").alias(c))
        else:
            out.append(F.col(f"_survivor.r{rest.index(c)}").alias(c))
    return best.select(*out)
