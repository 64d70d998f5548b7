"""Batch-keyed tables that make micro-batch writes idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripworks.sources.files import scan_many_folders
from tripworks.sources.sinks import PLAIN_LOCAL_FILES, write_table_partitioned

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Replace this batch's partition(s) of ``root`` with ``df``; other batches stay untouched."""
    write_table_partitioned(df.withColumn(BATCH, F.lit(batch_id).cast("long")), root, [*by, BATCH], dynamic=True, options=PLAIN_LOCAL_FILES)


def read_store(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches of a store, or an empty table of ``schema`` if nothing was written yet."""
    try:
        return scan_many_folders(spark, root, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_batch(schema: StructType, extra: Sequence[tuple[str, object]] = ()) -> StructType:
    """``schema`` plus the partition columns a store adds (extra partitions, then the batch id)."""
    out = StructType(list(schema.fields))
    for name, dtype in extra:
        if name not in out.fieldNames():
            out = out.add(StructField(name, dtype))
    return out.add(StructField(BATCH, LongType()))
