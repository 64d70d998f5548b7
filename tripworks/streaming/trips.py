"""Trip files streamed in as they land: the trip table and the route statistics kept current.

Each landing folder holds one trip layout; a monthly file arrives whole, in any order. The
stream conforms each file exactly as the batch ingest does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripworks.operators.dedupe import dedupe_by_key
from tripworks.operators.schema import union_by_name
from tripworks.plans.ingest import replace_months, replace_route_stats
from tripworks.plans.routes import DEDUPE_KEYS, SURVIVOR_ORDER, route_keys_not_null
from tripworks.plans.trips import PERIOD_COLUMNS, conform_trips
from tripworks.streaming.stores import BATCH, read_store, with_batch, write_batch


def trip_file_stream(
    spark: SparkSession,
    landing: Mapping[str, StructType],
    files_per_batch: int | None = None,
) -> DataFrame:
    """The conformed trips of every file landing in the given folders (folder to its layout's schema)."""
    streams = []
    for path, schema in landing.items():
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams.append(conform_trips(reader.parquet(path)))
    return union_by_name(streams)


def ingest_trips_stream(
    spark: SparkSession,
    landing: Mapping[str, StructType],
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load landed monthly files into the period-partitioned trip table.

    A micro-batch replaces the month partitions its files fill. A monthly file is one month,
    so a batch replayed after a restart rewrites the same partitions with the same rows:
    files are neither lost nor loaded twice. Runs until the landed files are processed.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        replace_months(table_path, batch)

    return (trip_file_stream(spark, landing, files_per_batch).writeStream
            .foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


PICKUP_MONTH = "pickup_ym"


def _month_code(year, month):
    return year * 100 + month


def route_stats_stream(
    spark: SparkSession,
    landing: Mapping[str, StructType],
    stats_path: str,
    seen_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the route statistics table equal to the batch statistics over all trips seen.

    Every batch's trip keys (narrow columns) are kept in ``seen_path`` under the batch id,
    partitioned by file period and by the calendar month of the pickup. All copies of one trip
    share its pickup time, so a trip group lives in one pickup month: the batch finds the
    groups it touches, the months whose survivors can change, and the full groups reaching
    into those months by reading only the matching partitions. Those months are recomputed
    (a copy arriving in a later file never counts twice) and only their statistics partitions
    are replaced; a replayed batch rewrites the same rows.
    """
    narrow_cols = [*DEDUPE_KEYS, *[c for c in SURVIVOR_ORDER if c not in DEDUPE_KEYS]]
    pickup = F.col("tpep_pickup_datetime")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = (route_keys_not_null(batch).select(*narrow_cols)
                .withColumn(PICKUP_MONTH, _month_code(F.year(pickup), F.month(pickup))))
        write_batch(rows, seen_path, batch_id, [*PERIOD_COLUMNS, PICKUP_MONTH])
        stored = read_store(spark, seen_path, with_batch(rows.schema))
        seen, mine = stored.drop(BATCH), stored.where(F.col(BATCH) == batch_id).drop(BATCH)
        # Small, bounded lists (calendar months) travel to the driver to prune partitions.
        near = [r[0] for r in mine.select(PICKUP_MONTH).distinct().collect()]
        # Only other batches can add months to this one's own. Keys are compared by their hash: a
        # chance match recomputes a month that has not changed.
        key = F.xxhash64(*DEDUPE_KEYS).alias("_key")
        others = stored.where((F.col(BATCH) != batch_id) & F.col(PICKUP_MONTH).isin(near))
        touched = (others.select(key, *PERIOD_COLUMNS).join(mine.select(key).distinct(), "_key", "left_semi")
                   .select(*PERIOD_COLUMNS).distinct())
        affected = [(r[0], r[1]) for r in touched.union(mine.select(*PERIOD_COLUMNS)).distinct().collect()]
        if not affected:
            return
        period = _month_code(F.col("pickup_year"), F.col("pickup_month"))
        codes = [_month_code(y, m) for y, m in affected]
        reach = [r[0] for r in seen.where(period.isin(codes)).select(PICKUP_MONTH).distinct().collect()]
        # Whole groups: a group without a row in the affected months has no survivor there either.
        groups = seen.where(F.col(PICKUP_MONTH).isin(reach))
        survivors = dedupe_by_key(groups.select(*narrow_cols), DEDUPE_KEYS, SURVIVOR_ORDER)
        replace_route_stats(stats_path, survivors, affected)

    return (trip_file_stream(spark, landing, files_per_batch).writeStream
            .foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
