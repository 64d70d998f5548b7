"""Gzip CSV export of recent trips, written in parallel or as one file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.expressions import flat_schema, format_wall_clock
from tripworks.operators.layout import at_least_partitions
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import TRIPS_CTE_SQL
from tripworks.plans.trips import trips_from_folder
from tripworks.sources.sinks import write_csv_gzip
from tripworks.workspace import run_folder

EXPORT_YEARS = (2023, 2024)
EXPORT_SCHEMA = flat_schema([
    ("vendor_id", "int"), ("pickup_at", "string"), ("dropoff_at", "string"), ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("tip_amount", "double"), ("total_amount", "double"),
])
# Fewest writer tasks for the parallel export.
MIN_WRITE_TASKS = 64


def export_rows(trips: DataFrame, years: Sequence[int] = EXPORT_YEARS) -> DataFrame:
    """Trips of the given years with a pickup time, renamed, with timestamps as text."""
    return trips.where(F.col("pickup_year").isin(list(years)) & F.col("tpep_pickup_datetime").isNotNull()).select(
        F.col("VendorID").alias("vendor_id"),
        format_wall_clock("tpep_pickup_datetime").alias("pickup_at"),
        format_wall_clock("tpep_dropoff_datetime").alias("dropoff_at"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    )


def write_export(rows: DataFrame, path: str, min_tasks: int = MIN_WRITE_TASKS) -> str:
    """Gzip CSV part files with headers, written by at least ``min_tasks`` tasks.

    A large input writes straight from its scan tasks (no shuffle); only an input with fewer
    partitions is spread round-robin first.
    """
    return write_csv_gzip(at_least_partitions(rows, min_tasks), path)


def write_single_export(rows: DataFrame, path: str) -> str:
    """Exactly one gzip CSV file with one header line.

    One gzip stream cannot be written in parallel, so the final encode runs in one task; the
    scan, filter and formatting before it stay parallel and leave that task packed rows to read.
    """
    packed = pack_rows(rows, run_folder(rows.sparkSession, "export_rows"))
    return write_csv_gzip(rows.sparkSession.read.parquet(packed).coalesce(1), path)


def pack_rows(rows: DataFrame, path: str) -> str:
    """Store export rows in a quarter of the bytes that a shuffle of them takes.

    In order of pickup, neighbouring times share most of their text, which Parquet's newer encodings store once.
    """
    (rows.sortWithinPartitions("pickup_at").write.mode("overwrite").option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0").parquet(path))
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder back with its declared column types."""
    return spark.read.option("header", True).schema(EXPORT_SCHEMA).csv(path)


# --- reference SQL ---------------------------------------------------------------

EXPORT_TRIPS_CSV_SQL = "WITH" + TRIPS_CTE_SQL + """
SELECT VendorID AS vendor_id,
       strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_at,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_at,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM trips WHERE pickup_year IN (2023, 2024) AND tpep_pickup_datetime IS NOT NULL
"""


# --- jobs over a data folder -------------------------------------------------------

def export_trips_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parallel gzip CSV export, read back from the written folder."""
    rows = export_rows(trips_from_folder(spark, folder, EXPORT_YEARS))
    return write_and_read(spark, "export_csv", lambda p: write_export(rows, p), lambda p: read_export(spark, p))


def export_trips_single_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Single-file gzip CSV export, read back from the written folder."""
    rows = export_rows(trips_from_folder(spark, folder, EXPORT_YEARS))
    return write_and_read(spark, "export_single_csv", lambda p: write_single_export(rows, p),
                          lambda p: read_export(spark, p))
