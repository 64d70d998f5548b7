"""Data-quality reports on the trip and zone tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions.expressions import month_index
from tripworks.operators.compare import diff_multisets
from tripworks.operators.schema import drift_rows
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import REPUBLISHED_CTE_SQL, TRIPS_CTE_SQL, ZONES_CTE_SQL
from tripworks.plans.routes import DEDUPE_KEYS
from tripworks.plans.trips import (
    PERIOD_COLUMNS,
    RAW_EARLY,
    RAW_LATE,
    RAW_REPUBLISHED,
    TRIP_SCHEMA,
    TRIP_TABLE_COLUMNS,
    republished_from_folder,
    trips_from_folder,
    zones_from_folder,
)
from tripworks.sources.files import read_table
from tripworks.sources.sinks import write_table, write_table_partitioned
from tripworks.workspace import run_folder

DRIFT_SCHEMA = ("table_name string, target_name string, target_type string, "
                "source_name string, source_type string, status string")
VALIDATION_COUNTS = ["null_pickup", "null_zone", "unknown_zone", "dropoff_before_pickup", "outside_period",
                     "negative_total", "zero_distance"]
# Borough values that do not name a borough.
UNKNOWN_BOROUGHS = ["Unknown", "N/A"]


def schema_drift_report(spark: SparkSession, layouts: dict[str, DataFrame]) -> DataFrame:
    """How each layout's columns map onto the declared trip schema (read from schemas only)."""
    rows = [r for name, df in layouts.items() for r in drift_rows(name, df.schema, TRIP_SCHEMA)]
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``pu_known`` / ``do_known``: whether each zone number is in the zone list.

    The zone list is joined by size-checked broadcast, so the trips are not shuffled.
    """
    ids = zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct()
    pu = ids.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("pu_known"))
    do = ids.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_known"))
    flagged = trips.join(pu, ["PULocationID"], "left").join(do, ["DOLocationID"], "left")
    return flagged.select(*trips.columns,
                          F.coalesce("pu_known", F.lit(False)).alias("pu_known"),
                          F.coalesce("do_known", F.lit(False)).alias("do_known"))


def _unknown_zone(pu_known: str = "pu_known", do_known: str = "do_known"):
    return ((F.col("PULocationID").isNotNull() & ~F.col(pu_known))
            | (F.col("DOLocationID").isNotNull() & ~F.col(do_known)))


def _outside_period():
    ts = F.col("tpep_pickup_datetime")
    return ts.isNotNull() & ((F.year(ts) != F.col("pickup_year")) | (F.month(ts) != F.col("pickup_month")))


def validate_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file period: rows, and how many break each basic check (a row can break several).

    One pass: rows are first collapsed to distinct rows with their copy counts (map-side, so
    repeated rows travel once per task); every check is a function of a row's own columns, so
    each count is a sum of copy counts over the distinct rows that fail it, and repeated rows
    are copies minus one.
    """
    distinct = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    f = with_zone_flags(distinct, zones)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    checks = {
        "null_pickup": pickup.isNull(),
        "null_zone": F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(),
        "unknown_zone": _unknown_zone(),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "outside_period": _outside_period(),
        "negative_total": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
    }
    weighted = {n: F.sum(F.when(F.coalesce(c, F.lit(False)), F.col("_n")).otherwise(0)).cast("long").alias(n)
                for n, c in checks.items()}
    return f.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("_n").cast("long").alias("row_count"),
        *weighted.values(),
        F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"),
    ).select(*PERIOD_COLUMNS, "row_count", *VALIDATION_COUNTS, "repeated_rows")


def quarantine_reason() -> Column:
    """The first failed check of a row, or NULL if it passes them all."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return (F.when(pickup.isNull(), "null_pickup")
            .when(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(), "null_zone")
            .when(~F.col("pu_known") | ~F.col("do_known"), "unknown_zone")
            .when(dropoff.isNotNull() & (dropoff < pickup), "dropoff_before_pickup"))


def split_invalid_trips(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): rows passing every check, and failing rows with their first reason."""
    reasoned = with_zone_flags(trips, zones).withColumn("reason", quarantine_reason())
    clean = reasoned.where(F.col("reason").isNull()).select(*trips.columns)
    quarantine = reasoned.where(F.col("reason").isNotNull()).select(*trips.columns, "reason")
    return clean, quarantine


def stray_period_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month, with the gap in months."""
    ts = F.col("tpep_pickup_datetime")
    gap = month_index(F.year(ts), F.month(ts)) - month_index("pickup_year", "pickup_month")
    return trips.where(_outside_period()).select(*trips.columns, gap.cast("int").alias("month_gap"))


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Each group of two or more rows sharing the trip key, and whether its copies disagree.

    Counting distinct values shuffles each row once per count. Most trips have no copy, so they are
    left out first: their keys' hashes occur once.
    """
    rest = [c for c in trips.columns if c not in DEDUPE_KEYS]
    hashed = trips.withColumn("_hash", F.xxhash64(*DEDUPE_KEYS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy(*DEDUPE_KEYS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(month_index("pickup_year", "pickup_month")).alias("periods"),
        F.count_distinct("trip_distance").alias("distances"),
        F.count_distinct(F.struct(*rest)).alias("_variants"),
    )
    return groups.where(F.col("copies") >= 2).select(
        *DEDUPE_KEYS, "copies", "periods", "distances", (F.col("_variants") > 1).alias("conflicting"))


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (role, zone number) for zone numbers missing from the zone list.

    Trips are counted per role and zone first (partial aggregation: one row per zone per
    task), and only those counts are checked against the zone list.
    """
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("zone_role"), F.col("PULocationID").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("zone_role"), F.col("DOLocationID").alias("zone_id")),
    ))
    counts = (trips.select(roles.alias("r")).select("r.zone_role", "r.zone_id")
              .where(F.col("zone_id").isNotNull())
              .groupBy("zone_role", "zone_id").agg(F.count(F.lit(1)).alias("trips")))
    known = zones.select(F.col("LocationID").alias("zone_id")).where(F.col("zone_id").isNotNull())
    return counts.join(known, ["zone_id"], "left_anti").select("zone_role", "zone_id", "trips")


def validate_zones(zones: DataFrame) -> DataFrame:
    """One row per (zone, issue) for zone rows whose labels need cleaning."""
    zone = F.col("Zone")
    cleaned = F.lower(F.regexp_replace(zone, r"^\s+|\s+$", ""))
    same_name = F.count(F.lit(1)).over(Window.partitionBy(cleaned))
    issues = [
        ("null_zone", zone.isNull()),
        ("untrimmed_zone", zone.rlike(r"^\s|\s$")),
        ("non_ascii_zone", zone.rlike(r"[^\x00-\x7F]")),
        ("repeated_zone_name", zone.isNotNull() & (same_name > 1)),
        ("unknown_borough", F.col("Borough").isNull() | F.col("Borough").isin(UNKNOWN_BOROUGHS)),
    ]
    flagged = zones.select(
        "LocationID",
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in issues]).alias("issues"))
    return (flagged.select("LocationID", F.explode("issues").alias("issue"))
            .where(F.col("issue").isNotNull()))


def republished_diff(first_release: DataFrame, republished: DataFrame) -> DataFrame:
    """Rows whose copies differ between the first release and the re-release of the replaced months."""
    replaced = first_release.join(republished.select(*PERIOD_COLUMNS).distinct(), PERIOD_COLUMNS, "left_semi")
    return diff_multisets(replaced, republished, TRIP_TABLE_COLUMNS, "first_release", "republished")


# --- reference SQL ---------------------------------------------------------------

STRAY_PERIOD_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + """
SELECT *, CAST((year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) - (pickup_year * 12 + pickup_month) AS INTEGER) AS month_gap
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND (year(tpep_pickup_datetime) <> pickup_year OR month(tpep_pickup_datetime) <> pickup_month)
"""

VALIDATE_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + "," + ZONES_CTE_SQL + """,
flagged AS (
  SELECT t.*,
    (t.PULocationID IS NOT NULL AND t.PULocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL))
    OR (t.DOLocationID IS NOT NULL AND t.DOLocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)) AS unknown
  FROM trips t
),
counts AS (
  SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
    CAST(count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL) AS BIGINT) AS null_zone,
    CAST(count(*) FILTER (WHERE unknown) AS BIGINT) AS unknown_zone,
    CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
    CAST(count(*) FILTER (WHERE year(tpep_pickup_datetime) <> pickup_year OR month(tpep_pickup_datetime) <> pickup_month) AS BIGINT) AS outside_period,
    CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
    CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance
  FROM flagged GROUP BY ALL
),
repeated AS (
  SELECT pickup_year, pickup_month, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
  FROM (SELECT pickup_year, pickup_month, count(*) AS n FROM trips
        GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, pickup_year, pickup_month)
  GROUP BY ALL
)
SELECT c.*, r.repeated_rows FROM counts c JOIN repeated r USING (pickup_year, pickup_month)
"""

QUARANTINE_INVALID_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + "," + ZONES_CTE_SQL + """,
reasoned AS (
  SELECT t.*, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
    WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'null_zone'
    WHEN PULocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
      OR DOLocationID NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL) THEN 'unknown_zone'
    WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
  END AS reason
  FROM trips t
)
SELECT * FROM reasoned WHERE reason IS NOT NULL
"""

DUPLICATE_TRIP_GROUPS_SQL = "WITH" + TRIPS_CTE_SQL + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
  CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT pickup_year * 12 + pickup_month) AS BIGINT) AS periods,
  CAST(count(DISTINCT trip_distance) AS BIGINT) AS distances,
  count(DISTINCT (passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, pickup_year,
    pickup_month)) > 1 AS conflicting
FROM trips
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
HAVING count(*) >= 2
"""

UNKNOWN_ZONE_TRIPS_SQL = "WITH" + TRIPS_CTE_SQL + "," + ZONES_CTE_SQL + """
SELECT zone_role, zone_id, CAST(count(*) AS BIGINT) AS trips FROM (
  SELECT 'pickup' AS zone_role, PULocationID AS zone_id FROM trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM trips
) r
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
GROUP BY ALL
"""

VALIDATE_ZONES_SQL = "WITH" + ZONES_CTE_SQL + """,
named AS (
  SELECT *, count(*) OVER (PARTITION BY lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g'))) AS same_name FROM zones
)
SELECT LocationID, 'null_zone' AS issue FROM named WHERE Zone IS NULL
UNION ALL SELECT LocationID, 'untrimmed_zone' FROM named WHERE regexp_matches(Zone, '^\\s|\\s$')
UNION ALL SELECT LocationID, 'non_ascii_zone' FROM named WHERE regexp_matches(Zone, '[^\\x00-\\x7F]')
UNION ALL SELECT LocationID, 'repeated_zone_name' FROM named WHERE Zone IS NOT NULL AND same_name > 1
UNION ALL SELECT LocationID, 'unknown_borough' FROM named WHERE Borough IS NULL OR Borough IN ('Unknown', 'N/A')
"""

DIFF_RESULTS_SQL = "WITH" + TRIPS_CTE_SQL + "," + REPUBLISHED_CTE_SQL + """,
a AS (SELECT * FROM trips WHERE (pickup_year, pickup_month) IN (SELECT DISTINCT pickup_year, pickup_month FROM republished)),
tagged AS (SELECT *, 1 AS x, 0 AS y FROM a UNION ALL SELECT *, 0, 1 FROM republished),
counts AS (SELECT * EXCLUDE (x, y), sum(x) AS x, sum(y) AS y FROM tagged GROUP BY ALL)
SELECT CASE WHEN x > y THEN 'first_release' ELSE 'republished' END AS side, * EXCLUDE (x, y),
       CAST(abs(x - y) AS BIGINT) AS copies
FROM counts WHERE x <> y
"""


# --- jobs over a data folder -------------------------------------------------------

def schema_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column mapping of the three raw layouts onto the trip schema."""
    return schema_drift_report(spark, {n: read_table(spark, folder, n) for n in (RAW_EARLY, RAW_LATE, RAW_REPUBLISHED)})


def validate_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows and how many break each basic trip check."""
    return validate_trips(trips_from_folder(spark, folder), zones_from_folder(spark, folder))


def quarantine_invalid_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean trip table and the quarantine; return the quarantine as written."""
    clean, quarantine = split_invalid_trips(trips_from_folder(spark, folder), zones_from_folder(spark, folder))
    write_table_partitioned(clean, run_folder(spark, "clean_trips"), PERIOD_COLUMNS)
    return write_and_read(spark, "quarantine", lambda p: write_table(quarantine, p),
                          lambda p: spark.read.parquet(p).select(*TRIP_TABLE_COLUMNS, "reason"))


def stray_period_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup month differs from their file's month, with the gap in months."""
    return stray_period_trips(trips_from_folder(spark, folder))


def duplicate_trip_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of repeated trips under the trip key, and whether their copies disagree."""
    return duplicate_trip_groups(trips_from_folder(spark, folder))


def unknown_zone_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per role and zone number for zone numbers missing from the zone list."""
    return unknown_zone_trips(trips_from_folder(spark, folder), zones_from_folder(spark, folder))


def validate_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zone rows whose names or boroughs need cleaning, one row per issue."""
    return validate_zones(zones_from_folder(spark, folder))


def diff_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """First release against re-release of the republished months."""
    return republished_diff(trips_from_folder(spark, folder), republished_from_folder(spark, folder))
