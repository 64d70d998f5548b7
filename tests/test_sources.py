"""Readers and writers: each sink is written to a fresh folder and read back."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tripworks.plans.trips import write_trip_table, write_zone_table
from tripworks.sources.files import read_table, scan_csv, scan_table, scan_table_path
from tripworks.sources.sinks import (
    write_csv_gzip,
    write_parquet,
    write_parquet_partitioned,
    write_table,
    write_table_partitioned,
)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_round_trip_replaces_schema(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    second = spark.createDataFrame([(2.5,)], "z double")
    write_table(second, path)
    back = scan_table_path(spark, path)
    assert back.columns == ["z"] and _same(back, second)


def test_partitioned_replace_all_or_only_present(spark, scratch):
    path = os.path.join(scratch, "p")
    first = spark.createDataFrame([(2019, 1, "a"), (2019, 2, "b")], "pickup_year int, pickup_month int, v string")
    write_table_partitioned(first, path, ["pickup_year", "pickup_month"])
    write_table_partitioned(spark.createDataFrame([(2019, 2, "c")], first.schema), path,
                            ["pickup_year", "pickup_month"], dynamic=True)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "pickup_month").collect())
    assert got == [("a", 1), ("c", 2)]
    write_table_partitioned(spark.createDataFrame([(2019, 3, "d")], first.schema), path, ["pickup_year", "pickup_month"])
    assert [r.v for r in spark.read.parquet(path).collect()] == ["d"]


def test_snappy_parquet_and_per_value_folders(spark, scratch):
    df = spark.createDataFrame([("SPECIAL:2:UNKNOWN:48", 1), ("STANDARD", 2)], "fare_rule string, n int")
    write_parquet(df, os.path.join(scratch, "flat"))
    assert glob.glob(os.path.join(scratch, "flat", "*.snappy.parquet"))
    write_parquet_partitioned(df, os.path.join(scratch, "byrule"), ["fare_rule"])
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(scratch, "byrule", "fare_rule=*"))}
    assert folders == {"fare_rule=SPECIAL%3A2%3AUNKNOWN%3A48", "fare_rule=STANDARD"}
    back = spark.read.parquet(os.path.join(scratch, "byrule")).select("fare_rule", "n")
    assert _same(back, df)


def test_gzip_csv_round_trip_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "2023-01-01 00:00:01", None), (None, "x", 12345678.5)],
                               "a int, b string, c double")
    write_csv_gzip(df, scratch)
    assert glob.glob(os.path.join(scratch, "*.csv.gz"))
    back = spark.read.option("header", True).schema(df.schema).csv(scratch)
    assert _same(back, df)


def test_csv_reads_every_column_as_text(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n2,Queens," Jamaica Bay",Boro Zone\n')
    df = scan_csv(spark, path)
    assert dict(df.dtypes) == {c: "string" for c in df.columns}
    assert df.where(F.col("LocationID") == "2").first().Zone == " Jamaica Bay"


def test_catalog_table_by_name(spark):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("tripworks_sample")
    assert scan_table(spark, "tripworks_sample").first().a == 1


def test_zone_list_of_wrong_size_writes_nothing(spark, data_root, scratch):
    zones = read_table(spark, os.path.join(data_root, "sf0.001"), "zone_lookup")
    path = os.path.join(scratch, "zones")
    with pytest.raises(ValueError):
        write_zone_table(zones.limit(264), path)
    assert not os.path.exists(path)
    write_zone_table(zones, path)
    assert spark.read.parquet(path).count() == 265


def test_trip_table_needs_every_month(spark, scratch):
    trips = spark.createDataFrame([(2019, 1)], "pickup_year int, pickup_month int")
    with pytest.raises(ValueError):
        write_trip_table(trips, os.path.join(scratch, "trips"))
    assert not os.path.exists(os.path.join(scratch, "trips"))


def test_monthly_files_take_their_period_from_the_file_name(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripworks.plans.trips import ingest_trips, read_monthly_files
    # Made-up trips for the test: a 2008 pickup shipped in the January 2019 file.
    for name, stamp in (("yellow_tripdata_2019-01.parquet", dt.datetime(2008, 12, 31, 23, 0)),
                        ("yellow_tripdata_2019-02.parquet", dt.datetime(2019, 2, 1, 8, 0))):
        table = pa.table({"VendorID": pa.array([1], pa.int64()), "tpep_pickup_datetime": pa.array([stamp]),
                          "passenger_count": pa.array([2.0])})
        pq.write_table(table, os.path.join(scratch, name))
    trips = ingest_trips(read_monthly_files(spark, os.path.join(scratch, "*.parquet")))
    got = sorted((r.pickup_year, r.pickup_month, r.tpep_pickup_datetime.year) for r in trips.collect())
    assert got == [(2019, 1, 2008), (2019, 2, 2019)]
