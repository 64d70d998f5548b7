"""Comparisons of two tables: by copies of whole rows, and by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str], tolerance: float = 1e-6) -> DataFrame:
    """Keys whose ``values`` differ between two tables that hold each key once, or that only one of them has.

    Returns the keys and, per value, ``<value>_before`` and ``<value>_after``. NULL equals NULL, in keys too, and differs
    from any number; numbers up to ``tolerance`` apart are equal. One aggregate pairs the rows, so neither table is joined.
    """
    sides = {"before": before, "after": after}
    both = [df.select(*keys, F.lit(side).alias("_side"), *values) for side, df in sides.items()]
    value = lambda v, side: F.max(F.when(F.col("_side") == side, F.col(v))).alias(f"{v}_{side}")
    rows = both[0].unionByName(both[1]).groupBy(*keys).agg(F.count("*").alias("_rows"), *(value(v, side) for v in values for side in sides))
    changed = F.col("_rows") < 2
    for v in values:
        a, b = F.col(f"{v}_before"), F.col(f"{v}_after")
        changed = changed | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance, F.lit(False))
    return rows.where(changed).drop("_rows")


def diff_multisets(
    a: DataFrame,
    b: DataFrame,
    cols: Sequence[str] | None = None,
    a_label: str = "a",
    b_label: str = "b",
) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``.

    For each distinct row (NULL equal to NULL) seen ``x`` times in ``a`` and ``y`` times in
    ``b`` with ``x != y``: side is ``a_label`` with copies ``x - y`` when ``x > y``, else
    ``b_label`` with ``y - x``. One aggregation over the union, so partial aggregation runs
    before the shuffle and repeated rows travel once per task.
    """
    cols = list(cols or a.columns)
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_x"), F.sum("_b").alias("_y"))
    return (counts.where(F.col("_x") != F.col("_y"))
            .select(F.when(F.col("_x") > F.col("_y"), F.lit(a_label)).otherwise(F.lit(b_label)).alias("side"),
                    *cols,
                    F.abs(F.col("_x") - F.col("_y")).cast("long").alias("copies")))
