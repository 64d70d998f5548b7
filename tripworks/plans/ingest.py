"""Loading the trip and zone tables, replacing republished months, and reconciling counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.expressions import period_month, period_year
from tripworks.operators.compare import changed_rows
from tripworks.operators.dedupe import dedupe_by_key
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import REPUBLISHED_CTE_SQL, TRIPS_CTE_SQL, ZONES_CTE_SQL
from tripworks.plans.routes import (
    DEDUPE_KEYS,
    ROUTE_MONTH,
    STATS_COLUMNS,
    SURVIVOR_ORDER,
    read_route_stats_table,
    route_keys_not_null,
    route_stats,
    route_stats_job,
    write_route_stats_table,
)
from tripworks.plans.trips import (
    PERIOD_COLUMNS,
    SOURCE_FILE,
    ZONE_LOOKUP,
    raw_layouts,
    read_trip_table,
    republished_from_folder,
    trips_from_folder,
    write_trip_table,
    write_zone_table,
)
from tripworks.sources.files import read_table
from tripworks.sources.sinks import write_table_partitioned
from tripworks.workspace import run_folder



def replace_months(table_path: str, rows: DataFrame) -> str:
    """Replace, in a period-partitioned table, exactly the months present in ``rows``.

    Every other partition is left as it was, and running it again with the same rows gives
    the same table.
    """
    return write_table_partitioned(rows, table_path, PERIOD_COLUMNS, dynamic=True)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def months_touched(trips: DataFrame, changed: DataFrame) -> DataFrame:
    """Periods of ``trips`` rows whose trip key also occurs in ``changed`` (NULL equal to NULL)."""
    keys = changed.select(*DEDUPE_KEYS).distinct()
    hit = trips.join(keys, _null_safe_on(trips, keys, DEDUPE_KEYS), "left_semi")
    return hit.select(*PERIOD_COLUMNS).distinct()


def refresh_route_stats(stats_path: str, trips_after: DataFrame, changed: DataFrame) -> str:
    """Bring a period-partitioned route statistics table up to date after ``changed`` rows.

    ``changed`` holds every row that was removed or added (for republished months, both
    releases). Only trip groups whose key occurs in ``changed`` can change survivor, and their
    rows lie in the changed rows' own months or in months of ``trips_after`` holding that key:
    deduplication spans months, so a copy in a neighbouring month can gain or lose its survivor.
    The months, a list bounded by the calendar, are looked up once; then they are recomputed from
    the full trip groups reaching into them, and only their partitions are replaced.
    """
    months = [tuple(r) for r in months_touched(trips_after, changed).union(changed.select(*PERIOD_COLUMNS)).distinct().collect()]
    valid = route_keys_not_null(trips_after)
    group_keys = valid.where(in_months(months)).select(*DEDUPE_KEYS).distinct()
    groups = valid.join(group_keys, _null_safe_on(valid, group_keys, DEDUPE_KEYS), "left_semi")
    survivors = dedupe_by_key(groups.select(*DEDUPE_KEYS, *SURVIVOR_ORDER), DEDUPE_KEYS, SURVIVOR_ORDER)
    replace_route_stats(stats_path, survivors, months)
    return stats_path


def in_months(months: Sequence[tuple[int, int]]) -> Column:
    return (F.col("pickup_year") * 100 + F.col("pickup_month")).isin([y * 100 + m for y, m in months])


def replace_route_stats(stats_path: str, survivors: DataFrame, months: Sequence[tuple[int, int]]) -> None:
    """Replace the statistics of ``months`` by those of their surviving trips.

    A partition is only replaced if it gets rows, so each month also gets a row without zones and
    trips, which readers of the table skip; a month that has lost all its trips then ends up empty.
    """
    marks = survivors.sparkSession.createDataFrame(list(months), "pickup_year int, pickup_month int")
    rows = survivors.where(in_months(months)).withColumn("_trips", F.lit(1)).unionByName(
        marks.withColumn("_trips", F.lit(0)), allowMissingColumns=True)
    fresh = rows.groupBy(*ROUTE_MONTH).agg(
        F.sum("_trips").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("average_distance"))
    write_table_partitioned(fresh.select(*STATS_COLUMNS), stats_path, PERIOD_COLUMNS, dynamic=True)


def file_counts(*raw: DataFrame) -> DataFrame:
    """Rows per source file of the raw layouts, with the period its name gives."""
    counts = None
    for df in raw:
        c = df.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("source_rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts.groupBy(SOURCE_FILE).agg(F.sum("source_rows").cast("long").alias("source_rows")).select(
        SOURCE_FILE, period_year(SOURCE_FILE).alias("pickup_year"), period_month(SOURCE_FILE).alias("pickup_month"),
        "source_rows")


def reconcile_counts(source_counts: DataFrame, table: DataFrame) -> DataFrame:
    """Per source file: its raw rows, the rows the table holds for its period, and whether they match."""
    table_counts = table.groupBy(*PERIOD_COLUMNS).agg(F.count(F.lit(1)).alias("table_rows"))
    joined = source_counts.join(table_counts, PERIOD_COLUMNS, "left")
    table_rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("long")
    return joined.select(SOURCE_FILE, "pickup_year", "pickup_month", "source_rows",
                         table_rows.alias("table_rows"), (F.col("source_rows") == table_rows).alias("matches"))


def require_all_match(report: DataFrame) -> DataFrame:
    """Raise if any file's rows did not all reach the table; return the report otherwise."""
    bad = report.where(~F.col("matches")).select(SOURCE_FILE).limit(20).collect()
    if bad:
        raise ValueError(f"row counts differ for {[r[0] for r in bad]}")
    return report


# --- reference SQL ---------------------------------------------------------------

INGEST_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + "\nSELECT * FROM trips\n"

INGEST_ZONES_SQL = "WITH" + ZONES_CTE_SQL + "\nSELECT * FROM zones\n"

REPUBLISH_MONTHS_UPSERT_SQL = "WITH" + TRIPS_CTE_SQL + "," + REPUBLISHED_CTE_SQL + """
SELECT * FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM republished r WHERE r.pickup_year = t.pickup_year AND r.pickup_month = t.pickup_month)
UNION ALL
SELECT * FROM republished
"""

# Route statistics over the upserted trip table: first release outside the replaced months,
# the re-release inside them.
ROUTE_STATS_REFRESH_MONTHS_SQL = "WITH" + TRIPS_CTE_SQL + "," + REPUBLISHED_CTE_SQL + """,
upserted AS (
  SELECT * FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM republished r WHERE r.pickup_year = t.pickup_year AND r.pickup_month = t.pickup_month)
  UNION ALL SELECT * FROM republished
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY pickup_year, pickup_month, trip_distance NULLS LAST) AS rn
  FROM upserted
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT pickup_year, pickup_month, PULocationID, DOLocationID,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS average_distance
FROM ranked WHERE rn = 1
GROUP BY pickup_year, pickup_month, PULocationID, DOLocationID
"""

RECONCILE_INGEST_COUNTS_SQL = """
WITH src AS (
  SELECT source_file, count(*) AS n FROM raw_trips_early GROUP BY ALL
  UNION ALL SELECT source_file, count(*) FROM raw_trips_late GROUP BY ALL
)
SELECT source_file,
       CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4})-(\\d{2})', 1) AS INTEGER) AS pickup_year,
       CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS pickup_month,
       CAST(sum(n) AS BIGINT) AS source_rows, CAST(sum(n) AS BIGINT) AS table_rows, true AS matches
FROM src GROUP BY source_file
"""


# --- jobs over a data folder -------------------------------------------------------

def ingest_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load both layouts into the period-partitioned trip table and return it as written."""
    trips = trips_from_folder(spark, folder)
    return write_and_read(spark, "trips", lambda p: write_trip_table(trips, p), lambda p: read_trip_table(spark, p))


def ingest_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check and load the zone list; return the zone table as written."""
    text = read_table(spark, folder, ZONE_LOOKUP)
    return write_and_read(spark, "zones", lambda p: write_zone_table(text, p))


def republish_months_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first release, then replace the republished months in place."""
    path = write_trip_table(trips_from_folder(spark, folder), run_folder(spark, "trips"))
    replace_months(path, republished_from_folder(spark, folder))
    return read_trip_table(spark, path)


def route_stats_refresh_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route statistics of the first release, refreshed in place after months are republished."""
    trips_path = write_trip_table(trips_from_folder(spark, folder), run_folder(spark, "trips"))
    stats_path = write_route_stats_table(route_stats(read_trip_table(spark, trips_path)), run_folder(spark, "route_stats"))
    # Keep the first release of the replaced months before overwriting them.
    republished = republished_from_folder(spark, folder)
    before_path = write_table_partitioned(
        read_trip_table(spark, trips_path).join(republished.select(*PERIOD_COLUMNS).distinct(), PERIOD_COLUMNS, "left_semi"),
        run_folder(spark, "replaced_months"), PERIOD_COLUMNS)
    replaced = read_trip_table(spark, before_path)
    replace_months(trips_path, republished)
    refresh_route_stats(stats_path, read_trip_table(spark, trips_path), replaced.unionByName(republished))
    return read_route_stats_table(spark, stats_path)


def restated_route_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route statistics that changed because months were republished, old values beside new ones."""
    before = route_stats_job(spark, folder)
    return changed_rows(before, route_stats_refresh_months_job(spark, folder), ROUTE_MONTH, ["trips", "revenue", "average_distance"])


def reconcile_ingest_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trip table, read it back, and check every file's rows arrived."""
    early, late = raw_layouts(spark, folder)
    path = write_trip_table(trips_from_folder(spark, folder), run_folder(spark, "trips"))
    report = reconcile_counts(file_counts(early, late), spark.read.parquet(path))
    return require_all_match(report)
