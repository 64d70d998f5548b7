"""Scalar column expressions for trip tables.

Each function returns a ``Column``; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the monthly files: yellow_tripdata_YYYY-MM.parquet.
FILE_PERIOD_PATTERN = r"yellow_tripdata_(\d{4})-(\d{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(file_name: str | Column) -> Column:
    """Year named by a monthly file's name, as int (NULL if the name does not match)."""
    return F.regexp_extract(_col(file_name), FILE_PERIOD_PATTERN, 1).try_cast("int")


def period_month(file_name: str | Column) -> Column:
    """Month named by a monthly file's name, as int (NULL if the name does not match)."""
    return F.regexp_extract(_col(file_name), FILE_PERIOD_PATTERN, 2).try_cast("int")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: comparable and subtractable across years."""
    return _col(year) * 12 + _col(month)


def fill_null(c: str | Column, default) -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def int_text(c: str | Column) -> Column:
    """Decimal text of an integer column, ``UNKNOWN`` when NULL."""
    return fill_null(_col(c).cast("string"), "UNKNOWN")


def fare_rule_key(rate: str | Column) -> Column:
    """``STANDARD`` for rate code 1, else ``SPECIAL:<rate>``; a NULL rate gives ``SPECIAL:UNKNOWN``."""
    r = _col(rate)
    return F.when(r == 1, F.lit("STANDARD")).otherwise(F.concat(F.lit("SPECIAL:"), int_text(r)))


def route_fare_rule_key(rate: str | Column, pickup: str | Column, dropoff: str | Column) -> Column:
    """``STANDARD`` for rate code 1, else ``SPECIAL:<rate>:<pickup zone>:<drop-off zone>``.

    Each NULL part is written ``UNKNOWN``.
    """
    r = _col(rate)
    special = F.concat_ws(":", F.lit("SPECIAL"), int_text(r), int_text(pickup), int_text(dropoff))
    return F.when(r == 1, F.lit("STANDARD")).otherwise(special)


def format_wall_clock(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp; fractions of a second are dropped, not rounded."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def hash_bucket(cols: Sequence[str | Column], buckets: int) -> Column:
    """A repeatable bucket in ``0..buckets-1`` from the given columns.

    Rows equal on ``cols`` always get the same bucket, so reruns and task retries place every
    row identically (never use ``rand()`` for this).
    """
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(buckets)).cast("int")


def shuffle_partition_of(key: str | Column, partitions: int) -> Column:
    """The partition a hash repartition on ``key`` into ``partitions`` sends it to.

    Spark's hash partitioner uses Murmur3 with seed 42 (the ``hash`` function) and a
    non-negative modulo.
    """
    return F.pmod(F.hash(_col(key)), F.lit(partitions)).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the divisor is NULL or 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


# Query plans nest deeply; the parser's own limit of 1000 levels would reject their lines.
JSON_OPTIONS = {"maxNestingDepth": "1000000"}


def is_single_json_object(line: str | Column) -> Column:
    """Whether the text is exactly one JSON object, white space around it aside.

    Put in brackets, one object gives an array of one element; two glued objects or an object
    followed by junk give none that parses. Fields of unexpected types don't matter.
    """
    text = _col(line)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<Event: string>>", JSON_OPTIONS)
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(parsed) == 1) & parsed[0].isNotNull(), F.lit(False))


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def flat_schema(columns: Sequence[tuple[str, str]]) -> T.StructType:
    """A flat, nullable schema from (name, simple type name) pairs; needs no running session."""
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t]) for n, t in columns])
