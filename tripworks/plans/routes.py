"""Monthly route statistics over deduplicated trips, and the reports built on them.

A route is an ordered (pickup zone, drop-off zone) pair. Trips are counted once: repeated
records of one trip (same vendor, times, zones and total) collapse to one survivor, the
record from the earliest file period with the smallest known distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.operators.dedupe import dedupe_by_key
from tripworks.operators.layout import cluster_for_write
from tripworks.operators.skew import heavy_hitters, key_sketches
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import TRIPS_CTE_SQL, ZONES_CTE_SQL
from tripworks.plans.trips import TRIP_TABLE_COLUMNS, trips_from_folder, zones_from_folder
from tripworks.sources.sinks import write_table_partitioned

# Columns that identify one trip across repeated records.
DEDUPE_KEYS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
# Survivor order among repeated records: earliest file period, then smallest distance (NULL last).
SURVIVOR_ORDER = ["pickup_year", "pickup_month", "trip_distance"]
ROUTE_MONTH = ["pickup_year", "pickup_month", "PULocationID", "DOLocationID"]


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct trip under :data:`DEDUPE_KEYS`, keeping the repeatable survivor."""
    return dedupe_by_key(trips, DEDUPE_KEYS, SURVIVOR_ORDER).select(*trips.columns)


def route_keys_not_null(trips: DataFrame) -> DataFrame:
    """Trips with a pickup time and both zones."""
    return trips.where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    )


def route_stats(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per (year, month, pickup zone, drop-off zone).

    Plan: the NULL filter and column pruning reach the scan; deduplication is one
    aggregate on the trip key (partial on the map side, so repeated records and any hot
    key collapse before the shuffle); the route aggregate is partial again, so its shuffle
    carries one row per route-month per task, not one per trip.
    """
    narrow = route_keys_not_null(trips).select(*DEDUPE_KEYS, *SURVIVOR_ORDER)
    survivors = dedupe_by_key(narrow, DEDUPE_KEYS, SURVIVOR_ORDER)
    return survivors.groupBy(*ROUTE_MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("average_distance"),
    )


def in_period(trips: DataFrame, year: int, first_month: int, last_month: int) -> DataFrame:
    """Trips of one year's months ``first_month..last_month`` by file period."""
    return trips.where((F.col("pickup_year") == year) & F.col("pickup_month").between(first_month, last_month))


def route_stats_period(trips: DataFrame, year: int = 2024, first_month: int = 10, last_month: int = 12) -> DataFrame:
    """:func:`route_stats` over one period; the period is chosen before deduplication."""
    return route_stats(in_period(trips, year, first_month, last_month))


def top_routes_by_revenue(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue routes of each month from a route-statistics table.

    Ranked by revenue (NULL last), then trips descending, then zones ascending. The window
    is partitioned by month and the route table is already aggregated, so no partition holds
    more than one month's routes.
    """
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()
    )
    return (stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("pickup_year", "pickup_month", F.col("rank").cast("int"), "PULocationID", "DOLocationID", "revenue", "trips"))


def zone_monthly_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and month, labelled with the zone's name and borough.

    Aggregates first (partial aggregation, one row per zone-month per task), then attaches
    the zone labels to the small result; unknown zones keep their rows with NULL labels.
    """
    per_zone = (trips.where(F.col("PULocationID").isNotNull())
                .groupBy("pickup_year", "pickup_month", "PULocationID")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    labels = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    return (per_zone.join(labels, "PULocationID", "left")
            .select("pickup_year", "pickup_month", "PULocationID", "zone", "borough", "trips", "revenue"))


# --- reference SQL ---------------------------------------------------------------

ROUTE_STATS_SQL = "WITH" + TRIPS_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY pickup_year, pickup_month, trip_distance NULLS LAST) AS rn
  FROM trips
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT pickup_year, pickup_month, PULocationID, DOLocationID,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS average_distance
FROM ranked WHERE rn = 1
GROUP BY pickup_year, pickup_month, PULocationID, DOLocationID
"""

ROUTE_STATS_PERIOD_SQL = ROUTE_STATS_SQL.replace(
    "WHERE tpep_pickup_datetime IS NOT NULL",
    "WHERE pickup_year = 2024 AND pickup_month BETWEEN 10 AND 12 AND tpep_pickup_datetime IS NOT NULL",
)

# Ties on the survivor order go to the smallest remaining columns, NULL first, in table order.
DEDUPE_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY pickup_year, pickup_month, trip_distance NULLS LAST, passenger_count NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST) AS rn
  FROM trips
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

TOP_ROUTES_BY_REVENUE_SQL = "WITH stats AS (" + ROUTE_STATS_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_year, pickup_month
    ORDER BY revenue DESC NULLS LAST, trips DESC, PULocationID, DOLocationID) AS rank
  FROM stats
)
SELECT pickup_year, pickup_month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, revenue, trips
FROM ranked WHERE rank <= 10
"""

ZONE_MONTHLY_PICKUPS_SQL = "WITH" + TRIPS_CTE_SQL + "," + ZONES_CTE_SQL + """
SELECT t.pickup_year, t.pickup_month, t.PULocationID, z.Zone AS zone, z.Borough AS borough, t.trips, t.revenue
FROM (SELECT pickup_year, pickup_month, PULocationID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
      FROM trips WHERE PULocationID IS NOT NULL GROUP BY ALL) t
LEFT JOIN zones z ON z.LocationID = t.PULocationID
"""


# --- jobs over a data folder -------------------------------------------------------

STATS_COLUMNS = [*ROUTE_MONTH, "trips", "revenue", "average_distance"]


def write_route_stats_table(stats: DataFrame, path: str) -> str:
    """Replace the route statistics table (rows and schema), partitioned by period."""
    return write_table_partitioned(stats.select(*STATS_COLUMNS), path, ["pickup_year", "pickup_month"])


def read_route_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's statistics, without the marks of months that were replaced."""
    return spark.read.parquet(path).select(*STATS_COLUMNS).where("trips > 0")


def write_deduped_trips(trips: DataFrame, path: str) -> str:
    """Write deduplicated trips partitioned by period, a few months per writer task."""
    return write_table_partitioned(cluster_for_write(trips, ["pickup_year", "pickup_month"]), path,
                                   ["pickup_year", "pickup_month"])


def route_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route statistics over the whole trip history, written as the route statistics table."""
    stats = route_stats(trips_from_folder(spark, folder))
    return write_and_read(spark, "route_stats", lambda p: write_route_stats_table(stats, p),
                          lambda p: read_route_stats_table(spark, p))


def route_stats_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route statistics for October to December 2024, written as the route statistics table."""
    stats = route_stats_period(trips_from_folder(spark, folder, [2024]))
    return write_and_read(spark, "route_stats_period", lambda p: write_route_stats_table(stats, p),
                          lambda p: read_route_stats_table(spark, p))


def dedupe_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated trip table, written partitioned by period."""
    deduped = dedupe_trips(trips_from_folder(spark, folder))
    return write_and_read(spark, "deduped_trips", lambda p: write_deduped_trips(deduped, p),
                          lambda p: spark.read.parquet(p).select(*TRIP_TABLE_COLUMNS))


def top_routes_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-revenue routes of each month."""
    return top_routes_by_revenue(route_stats(trips_from_folder(spark, folder)))


def zone_monthly_pickups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and revenue per zone and month with zone labels."""
    return zone_monthly_pickups(trips_from_folder(spark, folder), zones_from_folder(spark, folder))


def pickup_zone_heavy_hitters(trips: DataFrame, min_share: float = 0.02, error: float = 0.005) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of trips, found in one bounded-memory pass."""
    return heavy_hitters(key_sketches(trips, "PULocationID", error=error), "PULocationID", min_share, error)


def key_skew_profile_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate heavy hitters of pickup zone over all trips."""
    return pickup_zone_heavy_hitters(trips_from_folder(spark, folder))
