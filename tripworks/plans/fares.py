"""Fare-rule enrichment and the per-rule fare extract.

Almost every trip is on the standard rate, so a shuffle keyed on the fare rule sends nine
tenths of the rows to one task. The enrichment therefore broadcasts the eight-row rule
table by default, and offers a salted shuffle join for rule tables too large to broadcast;
the extract spreads the hot rule's folder over many writer tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions.expressions import fare_rule_key, route_fare_rule_key
from tripworks.operators.joins import join_broadcast, join_merge_left, join_salted
from tripworks.operators.layout import repartition_hot_keys
from tripworks.operators.skew import key_skew_profile
from tripworks.plans.materialize import write_and_read
from tripworks.plans.oracle import TRIPS_CTE_SQL
from tripworks.plans.trips import trips_from_folder
from tripworks.sources.files import inline_table, scan_many_folders
from tripworks.sources.sinks import write_many_folders, write_parquet
from tripworks.workspace import run_folder

# Fare rules: rule key and its description, as published for the rate codes.
FARE_RULES = [
    ("STANDARD", "Standard rate"),
    ("SPECIAL:2", "JFK"),
    ("SPECIAL:3", "Newark"),
    ("SPECIAL:4", "Nassau or Westchester"),
    ("SPECIAL:5", "Negotiated fare"),
    ("SPECIAL:6", "Group ride"),
    ("SPECIAL:99", "Other"),
    ("SPECIAL:UNKNOWN", "Unknown"),
]
FARE_RULE_SCHEMA = "fare_rule string, rule_description string"

# The ten trip columns carried by the fare extract, in order.
EXTRACT_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "RatecodeID", "payment_type", "fare_amount", "tip_amount", "total_amount",
]
# Columns that vary within one fare rule and so spread its rows over salts.
SALT_BY = ["tpep_pickup_datetime", "VendorID", "PULocationID", "DOLocationID"]
FARE_YEARS = (2022, 2023, 2024)


def fare_rules(spark: SparkSession) -> DataFrame:
    """The eight fare rules as a table."""
    return inline_table(spark, FARE_RULES, FARE_RULE_SCHEMA)


def fare_trips(trips: DataFrame, years: Sequence[int] = FARE_YEARS) -> DataFrame:
    """Trips of the given file years with a pickup time; duplicates kept."""
    return trips.where(F.col("pickup_year").isin(list(years)) & F.col("tpep_pickup_datetime").isNotNull())


def keyed_fares(trips: DataFrame, years: Sequence[int] = FARE_YEARS) -> DataFrame:
    """``fare_rule`` followed by the ten extract columns."""
    return fare_trips(trips, years).select(fare_rule_key("RatecodeID").alias("fare_rule"), *EXTRACT_COLUMNS)


STANDARD = "STANDARD"
MIN_PIECES = 8
ROWS_PER_PIECE = 1_000_000


def default_buckets(spark: SparkSession) -> int:
    """Salt count matching the session's shuffle width, so a hot key can reach every task."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def enrich_fares(
    trips: DataFrame,
    rules: DataFrame,
    strategy: str = "broadcast",
    buckets: int = 256,
    years: Sequence[int] = FARE_YEARS,
) -> DataFrame:
    """Every fare trip with its rule key and the rule's description (NULL for unknown rules).

    ``broadcast`` ships the rule table to each task (the trips are never shuffled);
    ``merge`` is a plain sort-merge join, which puts a hot rule on one task; ``salted`` is a
    sort-merge join on rule plus a repeatable salt, for rule tables too big to broadcast.
    """
    fares = keyed_fares(trips, years)
    if strategy == "broadcast":
        joined = join_broadcast(fares, rules, ["fare_rule"], "left")
    elif strategy == "merge":
        joined = join_merge_left(fares, rules, ["fare_rule"])
    elif strategy == "salted":
        joined = join_salted(fares, rules, ["fare_rule"], SALT_BY, buckets, "left")
    else:
        raise ValueError(f"unknown join strategy {strategy}")
    return joined.select("fare_rule", *EXTRACT_COLUMNS, "rule_description")


def fare_rule_mix(trips: DataFrame, years: Sequence[int] = FARE_YEARS) -> DataFrame:
    """Trips per (year, fare rule) and their share of the year's fare trips."""
    counts = (fare_trips(trips, years).groupBy("pickup_year", fare_rule_key("RatecodeID").alias("fare_rule"))
              .agg(F.count(F.lit(1)).alias("trips")))
    year_total = F.sum("trips").over(Window.partitionBy("pickup_year"))
    return counts.select("pickup_year", "fare_rule", "trips", (F.col("trips") / year_total).alias("share"))


def fare_extract(trips: DataFrame, years: Sequence[int] = FARE_YEARS) -> DataFrame:
    """The ten extract columns plus the route-level fare rule; nothing is joined."""
    return fare_trips(trips, years).select(
        *EXTRACT_COLUMNS, route_fare_rule_key("RatecodeID", "PULocationID", "DOLocationID").alias("fare_rule"))


def standard_pieces(extract: DataFrame, least: int) -> int:
    """Into how many pieces to write the standard rule, which holds nine tenths of the trips."""
    return least + extract.where(F.col("fare_rule") == STANDARD).count() // ROWS_PER_PIECE


def write_fare_extract(extract: DataFrame, path: str, salted: bool = False) -> str:
    """Write the extract with one folder per fare rule.

    Creating thousands of folders takes longer than writing their few rows, so the rules are dealt
    out over an explicit number of tasks, which adaptive execution does not merge however small the
    extract is. Every rule lands in exactly one task (one file), except that the standard rule is
    spread by a repeatable salt over pieces of about ``ROWS_PER_PIECE`` rows. Plain: a standard rule
    that fits one piece is one file. Salted: it is always several.
    """
    pieces = standard_pieces(extract, MIN_PIECES if salted else 1)
    partitions = max(pieces, default_buckets(extract.sparkSession))
    return write_many_folders(repartition_hot_keys(extract, "fare_rule", [STANDARD], SALT_BY, pieces, partitions), path, ["fare_rule"])


def read_fare_extract(spark: SparkSession, path: str) -> DataFrame:
    """A written extract in column order, with ``fare_rule`` read from the folder names."""
    return scan_many_folders(spark, path).select(*EXTRACT_COLUMNS, F.col("fare_rule").cast("string"))


# --- reference SQL ---------------------------------------------------------------

_FARE_RULE_SQL = ("CASE WHEN RatecodeID = 1 THEN 'STANDARD' "
                  "ELSE 'SPECIAL:' || COALESCE(CAST(RatecodeID AS VARCHAR), 'UNKNOWN') END")
_EXTRACT_SQL = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
                "RatecodeID, payment_type, fare_amount, tip_amount, total_amount")

ENRICH_FARES_SQL = "WITH" + TRIPS_CTE_SQL + """,
rules(fare_rule, rule_description) AS (VALUES """ + ", ".join(f"('{k}', '{v}')" for k, v in FARE_RULES) + """)
SELECT f.fare_rule, """ + ", ".join(f"f.{c}" for c in _EXTRACT_SQL.split(", ")) + """, r.rule_description
FROM (SELECT """ + _FARE_RULE_SQL + " AS fare_rule, " + _EXTRACT_SQL + """
      FROM trips WHERE pickup_year IN (2022, 2023, 2024) AND tpep_pickup_datetime IS NOT NULL) f
LEFT JOIN rules r ON r.fare_rule = f.fare_rule
"""

FARE_RULE_MIX_SQL = "WITH" + TRIPS_CTE_SQL + """,
counts AS (
  SELECT pickup_year, """ + _FARE_RULE_SQL + """ AS fare_rule, CAST(count(*) AS BIGINT) AS trips
  FROM trips WHERE pickup_year IN (2022, 2023, 2024) AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT pickup_year, fare_rule, trips, trips / sum(trips) OVER (PARTITION BY pickup_year) AS share FROM counts
"""

FARE_EXTRACT_BY_RULE_SQL = "WITH" + TRIPS_CTE_SQL + """
SELECT """ + _EXTRACT_SQL + """,
  CASE WHEN RatecodeID = 1 THEN 'STANDARD'
       ELSE 'SPECIAL:' || COALESCE(CAST(RatecodeID AS VARCHAR), 'UNKNOWN') || ':'
            || COALESCE(CAST(PULocationID AS VARCHAR), 'UNKNOWN') || ':'
            || COALESCE(CAST(DOLocationID AS VARCHAR), 'UNKNOWN') END AS fare_rule
FROM trips WHERE pickup_year IN (2022, 2023, 2024) AND tpep_pickup_datetime IS NOT NULL
"""

KEY_SKEW_PROFILE_COUNTS_SQL = "WITH" + TRIPS_CTE_SQL + """
SELECT """ + _FARE_RULE_SQL + """ AS fare_rule, CAST(count(*) AS BIGINT) AS row_count
FROM trips WHERE pickup_year IN (2022, 2023, 2024) AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""


# --- jobs over a data folder -------------------------------------------------------

def enrich_fares_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fare enrichment with the rule table broadcast; written as Snappy Parquet."""
    df = enrich_fares(trips_from_folder(spark, folder, FARE_YEARS), fare_rules(spark))
    return write_and_read(spark, "enrich_fares", lambda p: write_parquet(df, p))


def enrich_fares_salted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fare enrichment through a salted sort-merge join; written as Snappy Parquet."""
    df = enrich_fares(trips_from_folder(spark, folder, FARE_YEARS), fare_rules(spark), "salted", default_buckets(spark))
    return write_and_read(spark, "enrich_fares_salted", lambda p: write_parquet(df, p))


def fare_rule_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly spread of fare trips over fare rules."""
    return fare_rule_mix(trips_from_folder(spark, folder, FARE_YEARS))


def fare_extract_by_rule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the route-level fare extract one folder per rule, and return it as written."""
    extract = fare_extract(trips_from_folder(spark, folder, FARE_YEARS))
    return read_fare_extract(spark, write_fare_extract(extract, run_folder(spark, "fare_extract")))


def fare_extract_by_rule_salted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fare extract with the standard rule's folder written by many tasks, and return it as written."""
    extract = fare_extract(trips_from_folder(spark, folder, FARE_YEARS))
    return read_fare_extract(spark, write_fare_extract(extract, run_folder(spark, "fare_extract_salted"), salted=True))


def key_skew_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten fare-rule keys of the fare input with their shares and hash partitions."""
    return key_skew_profile(keyed_fares(trips_from_folder(spark, folder, FARE_YEARS)), "fare_rule", 10, 256)
