"""Table writers.

Every writer overwrites its target and returns the path it wrote. Overwrite replaces the
schema along with the rows. Partitioned writers can instead replace only the partitions that
the written rows touch (``dynamic=True``), which makes a rerun with the same rows idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

# Hadoop's plain local file system, in an instance of its own, as the session's shared one writes checksum files.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` (rows and schema)."""
    (df.write.format(fmt).mode("overwrite").option("overwriteSchema", True).save(path))
    return path


def write_table_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    fmt: str = "parquet",
    dynamic: bool = False,
    options: Mapping[str, str] | None = None,
) -> str:
    """Write ``df`` partitioned by ``by``.

    ``dynamic=False`` replaces every partition of the table; ``dynamic=True`` replaces only
    the partitions present in ``df`` and leaves all others untouched.
    """
    writer = df.write.format(fmt).options(**(options or {})).mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static").option("overwriteSchema", True)
    writer.save(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with Snappy-compressed Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> str:
    """Snappy Parquet with one directory per value of the ``by`` columns."""
    (df.write.mode("overwrite").option("compression", "snappy").partitionBy(*by).parquet(path))
    return path


def write_many_folders(df: DataFrame, path: str, by: Sequence[str]) -> str:
    """Like :func:`write_parquet_partitioned`, for thousands of small folders.

    On local paths Hadoop keeps a checksum file beside each file, and without its native library it starts a
    process for everything it creates, which outlasts writing a few rows. The checksum files are left out
    here; Parquet pages hold checksums of their own. Other file systems are not affected.
    """
    (df.write.mode("overwrite").option("compression", "snappy").options(**PLAIN_LOCAL_FILES).partitionBy(*by).parquet(path))
    return path


def write_csv_gzip(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with gzip CSV part files, each starting with a header line."""
    (df.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(path))
    return path
