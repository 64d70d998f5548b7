"""Reference SQL fragments shared by the trip queries' SQL tests.

Each query keeps its own SQL constant next to its code; these fragments hold the part they all
start from: the raw monthly layouts conformed to the trip table, written for DuckDB over
views named after the raw tables. DuckDB rounds a double cast to int where Spark truncates,
so doubles are truncated first.
"""

# The conformed first-release trip table as a CTE named ``trips``.
TRIPS_CTE_SQL = """
trips AS (
  SELECT
    CAST(VendorID AS INTEGER) AS VendorID,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(TRUNC(passenger_count) AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(TRUNC(RatecodeID) AS INTEGER) AS RatecodeID,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    CAST(PULocationID AS INTEGER) AS PULocationID,
    CAST(DOLocationID AS INTEGER) AS DOLocationID,
    CAST(payment_type AS INTEGER) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee,
    CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4})-(\\d{2})', 1) AS INTEGER) AS pickup_year,
    CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS pickup_month
  FROM (SELECT * FROM raw_trips_early UNION ALL BY NAME SELECT * EXCLUDE (dispatch_note) FROM raw_trips_late)
)"""

# The republished months conformed the same way, as a CTE named ``republished``.
REPUBLISHED_CTE_SQL = TRIPS_CTE_SQL.replace("trips AS (", "republished AS (", 1).replace(
    "FROM (SELECT * FROM raw_trips_early UNION ALL BY NAME SELECT * EXCLUDE (dispatch_note) FROM raw_trips_late)",
    "FROM raw_trips_republished",
)

# The typed zone list as a CTE named ``zones``.
ZONES_CTE_SQL = """
zones AS (
  SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM zone_lookup
)"""
