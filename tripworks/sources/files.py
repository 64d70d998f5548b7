"""Table readers.

All readers are lazy: they resolve the schema from file footers (or take it from the caller)
and let Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTING_TASKS_PER_CORE = 8


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the file's own schema."""
    return spark.read.parquet(path)


def scan_many_folders(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet table of thousands of folders, with its own schema or the given one.

    Spark lists the folders in a job of up to 10,000 tasks, nearly one per folder, and starting the tasks
    takes longer than the listing. Here a few tasks per core list them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        reader = spark.read.option("basePath", path)
        return (reader.schema(schema) if schema else reader).parquet(path)
    finally:
        spark.conf.set(key, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return scan_parquet(spark, table_path(folder, name))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header line; every column stays a string (no schema inference pass)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def scan_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table stored at a path in the given format (Parquet unless told otherwise)."""
    return spark.read.format(fmt).load(path)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small lookup table from literal rows, with an explicit schema.

    Only for lookups whose size is fixed by the code (a handful of rows); anything that
    grows with the data must be read or derived with Spark instead.
    """
    return spark.createDataFrame(list(rows), schema)
