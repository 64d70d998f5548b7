"""Write a job's result as a table and hand back the table as written.

Jobs whose purpose is a written table (an ingest, an extract, an export) return what they
wrote, read back from storage, so callers see the stored rows and schema rather than a plan
that would recompute them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripworks.workspace import run_folder


def write_and_read(
    spark: SparkSession,
    label: str,
    write: Callable[[str], str],
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Run ``write(path)`` on a fresh folder under the checkpoint root and read it back."""
    path = write(run_folder(spark, label))
    return read(path) if read else spark.read.parquet(path)
