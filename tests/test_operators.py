"""Operators on small hand-made tables, including odd rows: NULL keys, repeats, drifted types."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripworks.functions.expressions import (
    fare_rule_key,
    format_wall_clock,
    hash_bucket,
    route_fare_rule_key,
    shuffle_partition_of,
)
from tripworks.operators.compare import changed_rows, diff_multisets
from tripworks.operators.dedupe import dedupe_by_key
from tripworks.operators.joins import join_merge_left, join_salted, pair_dimension
from tripworks.operators.schema import check_row_count, conform_schema, require_groups
from tripworks.operators.skew import heavy_hitters, key_sketches, key_skew_profile
from tripworks.plans.fares import enrich_fares, fare_rules
from tripworks.plans.trips import TRIP_SCHEMA, TRIP_TABLE_COLUMNS, conform_trips, ingest_trips


def test_conform_matches_names_ignoring_case_and_fills_missing(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 5.5, "x", "yellow_tripdata_2019-01.parquet")],
        "vendorid bigint, PASSENGER_COUNT double, Airport_fee double, extra_col string, source_file string")
    out = conform_trips(df)
    assert out.columns == TRIP_TABLE_COLUMNS
    row = out.first()
    assert row.VendorID == 1 and row.passenger_count == 2 and row.airport_fee == 5.5
    assert row.trip_distance is None and (row.pickup_year, row.pickup_month) == (2019, 1)
    assert dict(out.dtypes)["passenger_count"] == "int"


def test_two_layouts_with_drifted_types_become_one_table(spark):
    early = spark.createDataFrame([(3.0, 1.0, "yellow_tripdata_2019-01.parquet")],
                                  "passenger_count double, RatecodeID double, source_file string")
    late = spark.createDataFrame([(4, 99, "yellow_tripdata_2024-12.parquet", "note")],
                                 "passenger_count bigint, RatecodeID bigint, source_file string, dispatch_note string")
    rows = sorted(ingest_trips(early, late).select("passenger_count", "RatecodeID", "pickup_year").collect())
    assert [tuple(r) for r in rows] == [(3, 1, 2019), (4, 99, 2024)]


def test_period_comes_from_the_file_not_the_pickup(spark):
    df = spark.createDataFrame([(dt.datetime(2008, 12, 31, 23, 0), "yellow_tripdata_2019-01.parquet")],
                               "tpep_pickup_datetime timestamp_ntz, source_file string")
    r = conform_trips(df).first()
    assert (r.pickup_year, r.pickup_month) == (2019, 1)
    assert r.tpep_pickup_datetime == dt.datetime(2008, 12, 31, 23, 0)


def test_strict_cast_fails_and_lenient_cast_nulls(spark):
    df = spark.createDataFrame([("abc",)], "VendorID string")
    assert conform_schema(df, TRIP_SCHEMA, strict=False).first().VendorID is None
    with pytest.raises(Exception):
        conform_schema(df, TRIP_SCHEMA, strict=True).collect()


def test_row_count_check(spark):
    zones = spark.range(264).withColumnRenamed("id", "LocationID")
    with pytest.raises(ValueError):
        check_row_count(zones, 265)
    check_row_count(spark.range(265), 265)
    with pytest.raises(ValueError):
        check_row_count(spark.range(300), 265)


def test_missing_month_is_rejected(spark):
    df = spark.createDataFrame([(2019, 1)], "pickup_year int, pickup_month int")
    with pytest.raises(ValueError):
        require_groups(df, ["pickup_year", "pickup_month"], [(2019, 1), (2019, 2)])


def test_dedupe_survivor_rule(spark):
    rows = [
        # key A: NULL vendor, copies in two months; the earlier month wins even with a larger distance
        (None, "A", 2019, 2, 1.0, "feb"),
        (None, "A", 2019, 1, 9.0, "jan"),
        (None, "A", 2019, 1, None, "jan-null"),
        # key B: same month, NULL distance sorts last
        (1, "B", 2020, 5, None, "null"),
        (1, "B", 2020, 5, 3.0, "three"),
        # key C: exact copies
        (2, "C", 2021, 7, 4.0, "x"),
        (2, "C", 2021, 7, 4.0, "x"),
    ]
    df = spark.createDataFrame(rows, "v int, k string, pickup_year int, pickup_month int, d double, tag string")
    out = {(r.v, r.k): r.tag for r in dedupe_by_key(df, ["v", "k"], ["pickup_year", "pickup_month", "d"]).collect()}
    assert out == {(None, "A"): "jan", (1, "B"): "three", (2, "C"): "x"}


def test_fare_rule_keys(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 48), (7, 1, 2), (None, 3, None)],
                               "RatecodeID int, PULocationID int, DOLocationID int")
    got = df.select(fare_rule_key("RatecodeID").alias("a"),
                    route_fare_rule_key("RatecodeID", "PULocationID", "DOLocationID").alias("b")).collect()
    assert [tuple(r) for r in got] == [
        ("STANDARD", "STANDARD"), ("SPECIAL:2", "SPECIAL:2:UNKNOWN:48"),
        ("SPECIAL:7", "SPECIAL:7:1:2"), ("SPECIAL:UNKNOWN", "SPECIAL:UNKNOWN:3:UNKNOWN")]


def _fare_trip(rate, year=2023):
    return (1, dt.datetime(2023, 3, 1, 8, 0, 0), dt.datetime(2023, 3, 1, 8, 10), 1.0, rate, 10, 20, 1,
            5.0, 1.0, 6.0, year, 3)


FARE_TRIP_SCHEMA = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
                    "trip_distance double, RatecodeID int, PULocationID int, DOLocationID int, payment_type int, "
                    "fare_amount double, tip_amount double, total_amount double, pickup_year int, pickup_month int")


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "salted"])
def test_rule_descriptions(spark, strategy):
    trips = spark.createDataFrame([_fare_trip(1), _fare_trip(2), _fare_trip(7), _fare_trip(None),
                                   _fare_trip(1, 2021)], FARE_TRIP_SCHEMA)
    got = sorted((r.fare_rule, r.rule_description or "")
                 for r in enrich_fares(trips, fare_rules(spark), strategy, buckets=16).collect())
    assert got == [("SPECIAL:2", "JFK"), ("SPECIAL:7", ""), ("SPECIAL:UNKNOWN", "Unknown"), ("STANDARD", "Standard rate")]


def test_salted_join_equals_plain_join_with_repeated_dimension_keys(spark):
    fact = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(200)], "k int, v int")
    dim = spark.createDataFrame([(0, "a"), (0, "a2"), (1, "b"), (9, "z")], "k int, d string")
    plain = join_merge_left(fact, dim, ["k"])
    salted = join_salted(fact, dim, ["k"], ["v"], 8, "left")
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.count() == 200 + len([i for i in range(200) if i % 5 and i % 3 == 0])
    with pytest.raises(ValueError):
        join_salted(fact, dim, ["k"], ["v"], 8, "full")


def test_pair_dimension_has_every_ordered_pair(spark):
    zones = spark.createDataFrame([(1, "Q"), (2, "M"), (3, "Q")], "LocationID int, Borough string")
    pairs = pair_dimension(zones, "LocationID", ["Borough"], ["PULocationID", "pickup_borough"],
                           ["DOLocationID", "dropoff_borough"])
    assert pairs.columns == ["PULocationID", "pickup_borough", "DOLocationID", "dropoff_borough"]
    assert pairs.count() == 9 and pairs.where("PULocationID = DOLocationID").count() == 3


def test_wall_clock_text_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2, 3, 4, 5, 999999),), (None,)], "t timestamp")
    assert [r[0] for r in df.select(format_wall_clock("t")).collect()] == ["2023-01-02 03:04:05", None]


def test_hash_bucket_is_repeatable_and_in_range(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("m"))
    a = df.select(hash_bucket(["id", "m"], 32).alias("b")).collect()
    b = df.select(hash_bucket(["id", "m"], 32).alias("b")).collect()
    assert a == b and all(0 <= r.b < 32 for r in a) and len({r.b for r in a}) == 32


def test_shuffle_partition_of_known_keys(spark):
    df = spark.createDataFrame([("STANDARD",), ("SPECIAL:UNKNOWN",), ("SPECIAL:2",)], "k string")
    assert [r[0] for r in df.select(shuffle_partition_of("k", 256)).collect()] == [75, 96, 143]


def test_key_skew_profile(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [("c",)] * 3 + [(None,)], "k string")
    got = [tuple(r) for r in key_skew_profile(df, "k", 2, 4).select("rank", "k", "row_count", "share").collect()]
    assert got == [(1, "a", 5, 5 / 12), (2, "b", 3, 3 / 12)]


def test_heavy_hitters_meet_their_bounds(spark, scratch):
    # Made-up keys: one key holds 40%, a second 3%, the rest spread over 2000 keys.
    rows = [(7,)] * 4000 + [(8,)] * 300 + [(1000 + i % 2000,) for i in range(5700)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "z int").repartition(5).withColumn("part", F.spark_partition_id())
    stored = os.path.join(scratch, "sketches")
    key_sketches(df, "z", ["part"]).write.parquet(stored)
    got = {r.z: r for r in heavy_hitters(spark.read.parquet(stored), "z").collect()}
    assert got == {r.z: r for r in heavy_hitters(key_sketches(df, "z"), "z").collect()}
    assert heavy_hitters(key_sketches(df.limit(0), "z"), "z").count() == 0
    n = 10000
    assert set(got) == {7, 8}
    assert abs(got[7].approx_rows - 4000) <= 0.005 * n and abs(got[8].approx_rows - 300) <= 0.005 * n
    assert got[7].approx_share == pytest.approx(got[7].approx_rows / n)


def test_changed_rows_pair_null_keys_and_forgive_rounding(spark):
    schema = "k int, n long, x double"
    before = spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0), (None, 4, 4.0), (5, 5, None), (6, None, None)], schema)
    after = spark.createDataFrame([(1, 1, 1.0000001), (2, 2, 2.1), (None, 9, 4.0), (5, 5, 0.0), (6, None, None), (7, 7, 7.0)], schema)
    found = sorted((tuple(r) for r in changed_rows(before, after, ["k"], ["n", "x"]).collect()), key=str)
    assert found == [(2, 2, 2, 2.0, 2.1), (3, 3, None, 3.0, None), (5, 5, 5, None, 0.0), (7, None, 7, None, 7.0), (None, 4, 9, 4.0, 4.0)]
    assert changed_rows(before, before, ["k"], ["n", "x"]).count() == 0


def test_diff_counts_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "i int, s string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "z")], "i int, s string")
    got = sorted(tuple(r) for r in diff_multisets(a, b, None, "first", "second").collect())
    assert got == [("first", 1, None, 1), ("first", 3, "y", 1), ("second", 2, "x", 1), ("second", 4, "z", 1)]
