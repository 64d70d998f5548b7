"""Borough-to-borough trip flows, and the dimension of every zone pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.joins import join_broadcast, pair_dimension
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import TRIPS_CTE_SQL, ZONES_CTE_SQL
from tripworks.plans.trips import trips_from_folder, zones_from_folder
from tripworks.sources.sinks import write_table

FLOW_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)
ROUTE_KEYS = ["PULocationID", "DOLocationID"]


def route_dimension(zones: DataFrame) -> DataFrame:
    """Every ordered pair of zones, self-pairs included, with the borough of each end."""
    return pair_dimension(
        zones, "LocationID", ["Borough"],
        ["PULocationID", "pickup_borough"], ["DOLocationID", "dropoff_borough"],
    )


def flow_trips(trips: DataFrame, years: Sequence[int] = FLOW_YEARS) -> DataFrame:
    """Trips of the given years with both zones; no deduplication, no pickup-time check."""
    return trips.where(F.col("pickup_year").isin(list(years))
                       & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def _flow_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("passengers").cast("long").alias("passengers"),
        F.sum("fares").alias("fares"),
        F.sum("tips").alias("tips"),
        F.sum("tolls").alias("tolls"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("distance_sum"), F.sum("distance_n")).alias("average_distance"),
    )


def _partials(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable per-group sums; a mean is carried as a sum and a count."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_amount").alias("tips"),
        F.sum("tolls_amount").alias("tolls"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    )


def borough_flows(trips: DataFrame, zones: DataFrame, years: Sequence[int] = FLOW_YEARS, broadcast: bool = False) -> DataFrame:
    """Trip, passenger and money totals per (pickup borough, drop-off borough).

    Trips are first summed per pair of zones, partly before any shuffle, and these sums are
    labelled by joining the zone list once per end. With ``broadcast`` the zone list goes to
    every task instead and the trips are labelled where they are scanned, so the only shuffle
    is that of one row per borough pair and task.
    """
    ends = [zones.select(F.col("LocationID").alias(key), F.col("Borough").alias(name))
            for key, name in zip(ROUTE_KEYS, ["pickup_borough", "dropoff_borough"])]
    flows = flow_trips(trips, years)
    if broadcast:
        for key, end in zip(ROUTE_KEYS, ends):
            flows = join_broadcast(flows, end, [key])
        return _flow_totals(_partials(flows, ["pickup_borough", "dropoff_borough"]))
    sums = _partials(flows, ROUTE_KEYS)
    for key, end in zip(ROUTE_KEYS, ends):
        sums = sums.join(end, key)
    return _flow_totals(sums)


# --- reference SQL ---------------------------------------------------------------

BUILD_ROUTE_DIMENSION_SQL = "WITH" + ZONES_CTE_SQL + """
SELECT a.LocationID AS PULocationID, a.Borough AS pickup_borough, b.LocationID AS DOLocationID, b.Borough AS dropoff_borough
FROM zones a CROSS JOIN zones b
"""

BOROUGH_FLOWS_SQL = "WITH" + TRIPS_CTE_SQL + "," + ZONES_CTE_SQL + """
SELECT a.Borough AS pickup_borough, b.Borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(fare_amount) AS fares, sum(tip_amount) AS tips, sum(tolls_amount) AS tolls,
       sum(total_amount) AS revenue, avg(trip_distance) AS average_distance
FROM trips t JOIN zones a ON a.LocationID = t.PULocationID JOIN zones b ON b.LocationID = t.DOLocationID
WHERE t.pickup_year BETWEEN 2019 AND 2024
GROUP BY a.Borough, b.Borough
"""


# --- jobs over a data folder -------------------------------------------------------

def build_route_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone-pair route dimension of a data folder's zone list."""
    return route_dimension(zones_from_folder(spark, folder))


def borough_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Borough flows over sums per zone pair; written as a table."""
    df = borough_flows(trips_from_folder(spark, folder, FLOW_YEARS), zones_from_folder(spark, folder))
    return write_and_read(spark, "borough_flows", lambda p: write_table(df, p))


def borough_flows_broadcast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Borough flows with the zone list broadcast (trip rows never shuffled for the join)."""
    df = borough_flows(trips_from_folder(spark, folder, FLOW_YEARS), zones_from_folder(spark, folder), broadcast=True)
    return write_and_read(spark, "borough_flows", lambda p: write_table(df, p))
