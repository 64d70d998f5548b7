"""Incremental table maintenance: republished months, reruns and reconciliation."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tripworks.plans.ingest import file_counts, reconcile_counts, refresh_route_stats, replace_months, require_all_match
from tripworks.plans.routes import read_route_stats_table, route_stats, write_route_stats_table
from tripworks.plans.trips import raw_layouts, read_trip_table, republished_from_folder, trips_from_folder, write_trip_table


def _files(path, year, month):
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, f"pickup_year={year}", f"pickup_month={month}", "*"))}


def test_replacing_months_touches_only_them_and_reruns_are_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    path = write_trip_table(trips_from_folder(spark, folder), os.path.join(scratch, "trips"))
    untouched = _files(path, 2019, 4)
    republished = republished_from_folder(spark, folder)
    replace_months(path, republished)
    rows_once = sorted(map(repr, read_trip_table(spark, path).collect()))
    replace_months(path, republished)
    assert sorted(map(repr, read_trip_table(spark, path).collect())) == rows_once
    assert _files(path, 2019, 4) == untouched
    once = read_trip_table(spark, path)
    months = {(r[0], r[1]) for r in republished.select("pickup_year", "pickup_month").distinct().collect()}
    replaced = once.where(F.struct("pickup_year", "pickup_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months]))
    assert replaced.exceptAll(republished).count() == 0 and republished.exceptAll(replaced).count() == 0


def test_reconciliation_fails_when_rows_are_missing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    early, late = raw_layouts(spark, folder)
    path = write_trip_table(trips_from_folder(spark, folder), os.path.join(scratch, "trips"))
    table = spark.read.parquet(path)
    assert require_all_match(reconcile_counts(file_counts(early, late), table)).count() == 72
    short = table.where(~((F.col("pickup_year") == 2020) & (F.col("pickup_month") == 6) & (F.col("trip_distance") < 1)))
    report = reconcile_counts(file_counts(early, late), short)
    assert [r.source_file for r in report.where(~F.col("matches")).collect()] == ["yellow_tripdata_2020-06.parquet"]
    with pytest.raises(ValueError):
        require_all_match(report)


# These trips are made up: the second month's only trip turns out to be a copy of one in the first.
def test_a_month_that_loses_its_trips_loses_its_statistics(spark, scratch):
    columns = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, PULocationID int, DOLocationID int, "
               "total_amount double, pickup_year int, pickup_month int, trip_distance double")
    trip = lambda month, minute: (1, dt.datetime(2019, 1, 31, 23, minute), dt.datetime(2019, 2, 1), 4, 5, 10.0, 2019, month, 2.0)
    before = spark.createDataFrame([trip(1, 1), trip(2, 2)], columns)
    after = spark.createDataFrame([trip(1, 1), trip(1, 2), trip(2, 2)], columns)
    path = write_route_stats_table(route_stats(before), os.path.join(scratch, "stats"))
    for _ in range(2):
        refresh_route_stats(path, after, spark.createDataFrame([trip(1, 1), trip(1, 2)], columns))
        found = [tuple(r) for r in read_route_stats_table(spark, path).collect()]
        assert found == [(2019, 1, 4, 5, 2, 20.0, 2.0)]
