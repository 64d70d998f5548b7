"""Schema conformance for files whose layout drifts over time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def match_columns(source: StructType, target: StructType) -> dict[str, str]:
    """Map each target column to the source column whose name matches ignoring case."""
    by_lower = {}
    for f in source.fields:
        by_lower.setdefault(f.name.lower(), f.name)
    return {t.name: by_lower[t.name.lower()] for t in target.fields if t.name.lower() in by_lower}


def conform_schema(
    df: DataFrame,
    target: StructType,
    strict: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Project ``df`` onto ``target`` in one ``select``, followed by the ``extra`` columns.

    Names match ignoring case, each matched column is cast to the target type, a column the
    input lacks becomes a typed NULL, and input columns with no target are dropped. With
    ``strict=False`` a value that cannot be cast becomes NULL instead of failing the job.
    ``extra`` columns are computed from the input in the same projection.
    """
    matched = match_columns(df.schema, target)
    cols: list[Column] = []
    for t in target.fields:
        if t.name in matched:
            src = F.col(f"`{matched[t.name]}`")
            cast = src.cast(t.dataType) if strict else src.try_cast(t.dataType)
            cols.append(cast.alias(t.name))
        else:
            cols.append(F.lit(None).cast(t.dataType).alias(t.name))
    return df.select(*cols, *extra)


def drift_rows(table_name: str, source: StructType, target: StructType) -> list[tuple]:
    """How each target column is fed by ``source``: one row per target column plus one per extra.

    Rows are (table_name, target_name, target_type, source_name, source_type, status) with
    status ``match``, ``missing`` or ``extra``. This reads only the schema, never the rows.
    """
    matched = match_columns(source, target)
    src_types = {f.name: f.dataType.simpleString() for f in source.fields}
    rows = []
    for t in target.fields:
        s = matched.get(t.name)
        rows.append((table_name, t.name, t.dataType.simpleString(), s,
                     src_types.get(s) if s else None, "match" if s else "missing"))
    used = set(matched.values())
    target_lower = {t.name.lower() for t in target.fields}
    for f in source.fields:
        if f.name not in used and f.name.lower() not in target_lower:
            rows.append((table_name, None, None, f.name, src_types[f.name], "extra"))
    return rows


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of frames aligned by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Return ``df`` unchanged if it has exactly ``expected`` rows, else raise ``ValueError``.

    Counts at most ``expected + 1`` rows, so an oversized input is rejected without a full scan.
    """
    n = df.limit(expected + 1).count()
    if n != expected:
        shown = f"more than {expected}" if n > expected else str(n)
        raise ValueError(f"expected exactly {expected} rows, found {shown}")
    return df


def require_groups(df: DataFrame, cols: Sequence[str], expected: Iterable[tuple]) -> None:
    """Raise unless every expected combination of ``cols`` has at least one row.

    Only the distinct combinations travel to the driver, so the check is bounded by the
    number of groups, not rows.
    """
    present = {tuple(r) for r in df.select(*cols).distinct().collect()}
    missing = sorted(set(expected) - present)
    if missing:
        raise ValueError(f"no rows for {len(missing)} expected group(s) of {list(cols)}: {missing[:12]}")
