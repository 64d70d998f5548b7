"""The trip table: declared schema, conformance of the monthly files, ingest and zones.

A trip table row is one metered trip. The monthly files come in two layouts whose column
names and types drift; every file is conformed to the 19 declared columns and stamped with
the year and month named by its file, never by the pickup time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.expressions import flat_schema, period_month, period_year
from tripworks.operators.schema import check_row_count, conform_schema, require_groups, union_by_name
from tripworks.sources.files import read_table
from tripworks.sources.sinks import write_table, write_table_partitioned

# The 19 declared trip columns with their types, in table order.
TRIP_COLUMNS = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
]
PERIOD_COLUMNS = ["pickup_year", "pickup_month"]
SOURCE_FILE = "source_file"

TRIP_SCHEMA = flat_schema(TRIP_COLUMNS)
TRIP_TABLE_COLUMNS = [n for n, _ in TRIP_COLUMNS] + PERIOD_COLUMNS

# Zone table as stored: LocationID is the only typed column.
ZONE_SCHEMA = flat_schema([("LocationID", "int"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string")])
ZONE_COUNT = 265

# Raw table names of the two first-release layouts and the corrected re-releases.
RAW_EARLY = "raw_trips_early"
RAW_LATE = "raw_trips_late"
RAW_REPUBLISHED = "raw_trips_republished"
ZONE_LOOKUP = "zone_lookup"


def expected_periods(first_year: int = 2019, last_year: int = 2024) -> list[tuple[int, int]]:
    """Every (year, month) from January of ``first_year`` to December of ``last_year``."""
    return [(y, m) for y in range(first_year, last_year + 1) for m in range(1, 13)]


def conform_trips(raw: DataFrame, strict: bool = True) -> DataFrame:
    """One monthly-file layout conformed to the 21-column trip table.

    Columns are matched ignoring case (``Airport_fee`` feeds ``airport_fee``) and cast;
    missing ones are NULL; extras (``dispatch_note``, ``source_file``) are dropped after the
    period is read from ``source_file``.
    """
    period = [period_year(SOURCE_FILE).alias("pickup_year"), period_month(SOURCE_FILE).alias("pickup_month")]
    return conform_schema(raw, TRIP_SCHEMA, strict, extra=period)


def ingest_trips(*layouts: DataFrame, strict: bool = True) -> DataFrame:
    """All rows of every layout as one trip table; nothing is filtered or deduplicated.

    Each layout is conformed with its own schema (a single ``mergeSchema`` read cannot
    reconcile a column that is bigint in one layout and double in another).
    """
    return union_by_name(conform_trips(df, strict) for df in layouts)


def raw_layouts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The two first-release layouts from a data folder."""
    return read_table(spark, folder, RAW_EARLY), read_table(spark, folder, RAW_LATE)


def files_of_years(raw: DataFrame, years: Sequence[int]) -> DataFrame:
    """Rows of the monthly files of ``years``' range, as a range on the file name.

    A plain string range on ``source_file`` reaches the Parquet scan as a pushed filter, so
    row groups (and whole layouts) outside the years are skipped; the exact year filter on
    the conformed table still applies afterwards.
    """
    first, last = min(years), max(years)
    name = F.col(SOURCE_FILE)
    return raw.where((name >= f"yellow_tripdata_{first}-") & (name < f"yellow_tripdata_{last + 1}-"))


def read_monthly_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Monthly trip files of one layout, each row tagged with its file's name as ``source_file``.

    Files of different layouts should be read in separate calls (one schema per call) and
    conformed with :func:`ingest_trips`.
    """
    raw = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    if SOURCE_FILE in raw.columns:
        return raw
    return raw.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))


def trips_from_folder(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """The conformed first-release trip table, computed lazily from a data folder.

    With ``years``, only the files of that range of years are read.
    """
    layouts = raw_layouts(spark, folder)
    if years:
        layouts = tuple(files_of_years(df, years) for df in layouts)
    return ingest_trips(*layouts)


def republished_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected re-releases, conformed exactly like the first release."""
    return conform_trips(read_table(spark, folder, RAW_REPUBLISHED))


def write_trip_table(trips: DataFrame, path: str, first_year: int = 2019, last_year: int = 2024) -> str:
    """Check that every month has rows, then replace the trip table partitioned by period.

    The check reads only the period columns; the write needs no shuffle because each scan
    task holds rows of few months, and the writer sorts locally by partition.
    """
    require_groups(trips, PERIOD_COLUMNS, expected_periods(first_year, last_year))
    return write_table_partitioned(trips, path, PERIOD_COLUMNS)


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written trip table back in declared column order."""
    return spark.read.parquet(path).select(*TRIP_TABLE_COLUMNS)


def ingest_zones(zone_text: DataFrame) -> DataFrame:
    """The zone list typed: LocationID cast to int, the text columns copied unchanged."""
    return zone_text.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        F.col("Borough"), F.col("Zone"), F.col("service_zone"),
    )


def write_zone_table(zone_text: DataFrame, path: str, expected_rows: int = ZONE_COUNT) -> str:
    """Reject a zone list without exactly ``expected_rows`` rows, else replace the zone table."""
    check_row_count(zone_text, expected_rows)
    return write_table(ingest_zones(zone_text), path)


def zones_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed zones from a data folder."""
    return ingest_zones(read_table(spark, folder, ZONE_LOOKUP))
