"""All trip reports from one stored trip table, delivered to places the caller chooses.

The trip history is stored once with its corrections. Every report then reads that table, of which year filters prune
partitions, instead of the monthly files, so that all reports agree with each other and with the stored trips.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.plans import export, fares, flows, routes
from tripworks.plans.ingest import replace_months
from tripworks.plans.trips import (ingest_trips, raw_layouts, read_trip_table, republished_from_folder, write_trip_table,
                                   zones_from_folder)
from tripworks.sources.files import scan_parquet
from tripworks.sources.sinks import write_parquet, write_table
from tripworks.workspace import run_folder

TRIPS = "trips"
REPORTS = ["route_stats", "borough_flows", "enrich_fares", "export_trips_csv"]


def store_trips(first_release: DataFrame, corrected: DataFrame, path: str) -> str:
    """Replace the trip table at ``path`` by the first release, with the corrected months in place of their first ones."""
    write_trip_table(first_release, path)
    return replace_months(path, corrected)


def deliver_reports(trips: DataFrame, zones: DataFrame, places: Mapping[str, str]) -> None:
    """Make every report of ``REPORTS`` from a stored trip table and replace what lay at its place."""
    routes.write_route_stats_table(routes.route_stats(trips), places["route_stats"])
    write_table(flows.borough_flows(trips, zones), places["borough_flows"])
    write_parquet(fares.enrich_fares(trips, fares.fare_rules(trips.sparkSession)), places["enrich_fares"])
    export.write_export(export.export_rows(trips), places["export_trips_csv"])


def delivered(spark: SparkSession, places: Mapping[str, str]) -> DataFrame:
    """Control totals of each dataset as read back: rows, the trips they cover, and revenue."""
    readers: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        TRIPS: read_trip_table, "route_stats": routes.read_route_stats_table, "borough_flows": scan_parquet, "enrich_fares": scan_parquet,
        "export_trips_csv": export.read_export}
    totals = []
    for name, read in readers.items():
        rows = read(spark, places[name])
        summed = "trips" in rows.columns
        trips = F.coalesce(F.sum("trips"), F.lit(0)) if summed else F.count("*")
        totals.append(rows.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"), trips.alias("trips"),
                               F.sum("revenue" if summed else "total_amount").alias("revenue")))
    return reduce(DataFrame.unionByName, totals)


def rebuild_trip_reports(spark: SparkSession, folder: str, places: Mapping[str, str]) -> DataFrame:
    """Store the corrected trips of a data folder, deliver all reports from them, and return the control totals.

    ``places`` maps ``trips`` and each of ``REPORTS`` to a path of its own. A second run replaces all five datasets
    by equal ones.
    """
    missing = {TRIPS, *REPORTS} - set(places)
    if missing or len(set(places.values())) < len(places):
        raise ValueError(f"each dataset needs a place of its own; missing: {sorted(missing)}")
    store_trips(ingest_trips(*raw_layouts(spark, folder)), republished_from_folder(spark, folder), places[TRIPS])
    deliver_reports(read_trip_table(spark, places[TRIPS]), zones_from_folder(spark, folder), places)
    return delivered(spark, places)


def rebuild_trip_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver all reports of a data folder below a new folder and return their control totals."""
    root = run_folder(spark, "trip_reports")
    return rebuild_trip_reports(spark, folder, {name: f"{root}/{name}" for name in [TRIPS, *REPORTS]})
