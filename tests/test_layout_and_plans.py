"""Where rows go: files per folder, writer tasks, and the physical plans the jobs ask for."""

from __future__ import annotations

import contextlib
import glob
import gzip
import io
import os

from tripworks.plans import export, fares, flows, routes
from tripworks.plans.trips import trips_from_folder, zones_from_folder


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _files_per_folder(root: str) -> dict[str, int]:
    counts = {}
    for f in glob.glob(os.path.join(root, "fare_rule=*", "*.parquet")):
        counts[os.path.basename(os.path.dirname(f))] = counts.get(os.path.basename(os.path.dirname(f)), 0) + 1
    return counts


def test_plain_extract_writes_one_folder_per_rule(spark, data_root, scratch):
    extract = fares.fare_extract(trips_from_folder(spark, os.path.join(data_root, "sf0.001")))
    counts = _files_per_folder(fares.write_fare_extract(extract, scratch))
    rules = {r[0] for r in extract.select("fare_rule").distinct().collect()}
    assert set(counts) == {f"fare_rule={r}".replace(":", "%3A") for r in rules}


def test_small_extract_of_many_rules_is_written_by_many_tasks(spark, scratch):
    from pyspark.sql import functions as F
    none = [F.lit(None).cast("timestamp").alias(c) if c.endswith("datetime") else F.col("id").cast("int").alias(c) for c in fares.EXTRACT_COLUMNS]
    extract = spark.range(60).select(*none, F.concat(F.lit("SPECIAL:2:1:"), "id").alias("fare_rule"))
    fares.write_fare_extract(extract, scratch)
    files = glob.glob(os.path.join(scratch, "fare_rule=*", "*.parquet"))
    assert len(files) == 60
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 4
    assert fares.read_fare_extract(spark, scratch).exceptAll(extract).count() == 0


def test_extract_creates_no_checksum_files_beside_its_rules(spark, data_root, scratch):
    extract = fares.fare_extract(trips_from_folder(spark, os.path.join(data_root, "sf0.001")))
    fares.write_fare_extract(extract, scratch, salted=True)
    assert glob.glob(os.path.join(scratch, "fare_rule=*", "*.parquet"))
    assert not glob.glob(os.path.join(scratch, "fare_rule=*", ".*.crc"))


def test_salted_extract_spreads_only_the_hot_rule(spark, data_root, scratch):
    extract = fares.fare_extract(trips_from_folder(spark, os.path.join(data_root, "sf0.001")))
    counts = _files_per_folder(fares.write_fare_extract(extract, scratch, salted=True))
    assert counts.pop("fare_rule=STANDARD") > 1
    assert set(counts.values()) == {1}
    back = fares.read_fare_extract(spark, scratch)
    assert back.exceptAll(extract).count() == 0 and extract.exceptAll(back).count() == 0


def test_parallel_export_uses_many_writers(spark, data_root, scratch):
    rows = export.export_rows(trips_from_folder(spark, os.path.join(data_root, "sf0.01")))
    export.write_export(rows, scratch)
    parts = glob.glob(os.path.join(scratch, "*.csv.gz"))
    assert len(parts) >= 64
    with gzip.open(parts[0], "rt") as f:
        assert f.readline().startswith("vendor_id,pickup_at,dropoff_at")


def test_single_export_is_one_file_with_one_header(spark, data_root, scratch):
    rows = export.export_rows(trips_from_folder(spark, os.path.join(data_root, "sf0.001")))
    export.write_single_export(rows, scratch)
    parts = glob.glob(os.path.join(scratch, "*.csv.gz"))
    assert len(parts) == 1
    with gzip.open(parts[0], "rt") as f:
        lines = f.read().splitlines()
    assert sum(1 for line in lines if line.startswith("vendor_id,")) == 1
    assert len(lines) == rows.count() + 1


def test_single_export_packs_its_rows(spark, scratch):
    from pyspark.sql import functions as F
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 7919 % 1_000_000)
    number = (F.col("id") * 31 % 250).cast("int")
    text = [F.date_format(at + F.expr(f"make_interval(0, 0, 0, 0, 0, {m})"), "yyyy-MM-dd HH:mm:ss").alias(c) for c, m in (("pickup_at", 0), ("dropoff_at", 9))]
    rows = spark.range(0, 100_000, 1, 4).select(*text, *[number.cast(f.dataType).alias(f.name) for f in export.EXPORT_SCHEMA if not f.name.endswith("_at")])
    packed = export.pack_rows(rows, scratch)
    assert sum(os.path.getsize(f) for f in glob.glob(os.path.join(packed, "*.parquet"))) < 20 * 100_000
    assert spark.read.parquet(packed).exceptAll(rows).count() == 0


def test_broadcast_flows_never_shuffle_trips_for_the_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(flows.borough_flows(trips_from_folder(spark, folder), zones_from_folder(spark, folder), broadcast=True))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The only hash exchange is the one after the partial aggregate on the borough pair.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(pickup_borough" in plan


def test_flows_pre_aggregate_before_the_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(flows.borough_flows(trips_from_folder(spark, folder), zones_from_folder(spark, folder)))
    assert "partial_sum" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_salted_enrichment_joins_on_rule_and_salt(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(fares.enrich_fares(trips_from_folder(spark, folder), fares.fare_rules(spark), "salted", 64))
    assert "SortMergeJoin" in plan and "__salt" in plan
    plan = _plan(fares.enrich_fares(trips_from_folder(spark, folder), fares.fare_rules(spark)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_route_stats_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(routes.route_stats(trips_from_folder(spark, os.path.join(data_root, "sf0.001"))))
    assert "IsNotNull(PULocationID)" in plan and "IsNotNull(tpep_pickup_datetime)" in plan
    assert "passenger_count" not in plan and "fare_amount" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_salted_enrichment_spreads_the_standard_rule(spark, data_root):
    from pyspark.sql import functions as F
    trips = trips_from_folder(spark, os.path.join(data_root, "sf0.01"), fares.FARE_YEARS)
    joined = fares.enrich_fares(trips, fares.fare_rules(spark), "salted", 64)
    per_task = (joined.where(F.col("fare_rule") == "STANDARD").groupBy(F.spark_partition_id().alias("p"))
                .count().collect())
    total = sum(r["count"] for r in per_task)
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < total


def test_wide_inputs_are_written_without_a_shuffle(spark):
    from tripworks.operators.layout import at_least_partitions
    wide = spark.range(0, 1000, 1, 80)
    assert "Exchange" not in _plan(at_least_partitions(wide, 64))
    narrow = spark.range(0, 1000, 1, 2)
    spread = at_least_partitions(narrow, 64)
    assert spread.rdd.getNumPartitions() == 64 and spread.count() == 1000


def test_trips_without_copies_are_left_out_before_distinct_counts(spark):
    from tripworks.plans import quality
    from tripworks.plans.trips import TRIP_SCHEMA
    # Made-up trips: a pair that differs in one column, a pair whose totals are zeros of either sign, and single ones.
    row = {f.name: None for f in TRIP_SCHEMA} | {"pickup_year": 2024, "pickup_month": 1}
    rows = [row | {"VendorID": 1, "trip_distance": 1.0}, row | {"VendorID": 1, "trip_distance": 2.0},
            row | {"VendorID": 2, "total_amount": 0.0}, row | {"VendorID": 2, "total_amount": -0.0}, row | {"VendorID": 3}, row | {"PULocationID": 3}]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA) + ", pickup_year int, pickup_month int"
    groups = quality.duplicate_trip_groups(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    got = sorted((r.VendorID, r.copies, r.periods, r.distances, r.conflicting) for r in groups.collect())
    assert got == [(1, 2, 1, 2, True), (2, 2, 1, 0, False)]
    plan = _plan(groups)
    assert plan.index("Expand") < plan.index("LeftSemi")
