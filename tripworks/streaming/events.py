"""Event-log lines streamed in as collectors ship them: a live task table and skew alerts.

Lines arrive in any order and some are shipped twice. Each micro-batch parses its own lines
once and keeps the parsed rows under its batch id; outputs are then derived so that:

* a task line whose application start has not arrived yet waits, and is released in the
  batch that brings the start;
* a line shipped twice (same log and line number) adds nothing;
* a replayed batch rewrites exactly its own output partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from tripworks.functions.expressions import JSON_OPTIONS, flat_schema, is_single_json_object
from tripworks.operators.layout import repartition_by_key
from tripworks.plans.diagnostics import detect_skew
from tripworks.sources.event_log import (
    LINE_KEY,
    STAGE_SCHEMA,
    TASK_COLUMNS,
    TASK_SCHEMA,
    task_rows,
)
from tripworks.streaming.stores import BATCH, read_store, with_batch, write_batch

LINE_SCHEMA = "log_path string, line_no bigint, line string"
# Stored rows are partitioned by a hash bucket of their log, so a batch reads only the logs it touches.
LOG_BUCKETS = 256
LOG_BUCKET = "log_bucket"
# The kept event types, and one schema that reads each of them.
APP_START, TASK_START, TASK_END, STAGE_END = KEPT_EVENTS = [
    "SparkListenerApplicationStart", "SparkListenerTaskStart", "SparkListenerTaskEnd", "SparkListenerStageCompleted"]
KEPT_SCHEMA = f"{TASK_SCHEMA}, {STAGE_SCHEMA.removeprefix('Event string, ')}, `App ID` string"
ALERT_COLUMNS = ["app_id", "stage_id", "stage_attempt", "tasks", "time_max_over_median",
                 "bytes_max_over_median", "hot_partition", "hot_share"]
ALERT_SCHEMA = flat_schema(list(zip(ALERT_COLUMNS, ["string", "int", "int", "bigint", "double", "double", "int", "double"]))
                           + [(BATCH, "bigint")])


def line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Event-log lines landing as Parquet files (log_path, line_no, line)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def log_bucket(log_path: str = "log_path"):
    return F.pmod(F.xxhash64(F.col(log_path)), F.lit(LOG_BUCKETS)).cast("int")


def buckets_of(logs: DataFrame) -> list[int]:
    """Distinct log buckets of a small set of logs (at most LOG_BUCKETS values reach the driver)."""
    return [r[0] for r in logs.select(log_bucket().alias("b")).distinct().collect()]


def one_file_each(rows: DataFrame, folder: str) -> DataFrame:
    """Rows dealt out so that each value of the partition column ``folder`` is written as one file.

    Every task would otherwise write a file for nearly every log, and creating files outlasts all other work.
    The number of tasks is explicit, as adaptive execution would leave all folders of a small batch to one.
    """
    return repartition_by_key(rows, [folder], 2 * rows.sparkSession.sparkContext.defaultParallelism)


class EventStore:
    """Parsed rows of every batch so far, one folder per row kind, partitioned by log bucket and batch id."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def persist(self, lines: DataFrame, batch_id: int) -> None:
        """Parse one batch's lines once and keep the rows of every kind, bad lines included."""
        parsed = parsed_lines(lines).persist()
        try:
            for kind, rows in parsed_kinds(parsed).items():
                write_batch(one_file_each(rows.withColumn(LOG_BUCKET, log_bucket()), LOG_BUCKET), self.path(kind), batch_id, [LOG_BUCKET])
        finally:
            parsed.unpersist()

    def read(self, kind: str, like: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Stored rows of one kind; with ``buckets``, only those log buckets are read."""
        df = read_store(self.spark, self.path(kind), with_batch(like.schema, [(LOG_BUCKET, IntegerType())]))
        return df if buckets is None else df.where(F.col(LOG_BUCKET).isin(buckets))

    def app_ids(self, schema_like: DataFrame) -> DataFrame:
        starts = self.read("app_starts", schema_like)
        return starts.groupBy("log_path").agg(F.min("app_id").alias("app_id"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines of the kept event types as struct ``e``, and bad lines with their length in ``chars``.

    Collectors may ship few large files, which few tasks read, so the lines are dealt out before they are
    parsed. The parse sits in a generator, so that no filter on its result evaluates it again.
    """
    usable = is_single_json_object("line")
    kept = F.col("line").rlike(f'(?:{"|".join(KEPT_EVENTS)})"')
    row = F.struct(F.when(~usable, F.length("line").cast("int")).alias("chars"),
                   F.when(usable & kept, F.from_json("line", KEPT_SCHEMA, JSON_OPTIONS)).alias("e"))
    dealt = repartition_by_key(lines, LINE_KEY, 2 * lines.sparkSession.sparkContext.defaultParallelism)
    return (dealt.select(*LINE_KEY, F.explode(F.array(row)).alias("row")).select(*LINE_KEY, "row.*")
            .where(F.col("chars").isNotNull() | F.col("e.Event").isin(KEPT_EVENTS)))


def parsed_kinds(parsed: DataFrame) -> dict[str, DataFrame]:
    """Application starts, task starts, task ends, stage ends and bad lines among :func:`parsed_lines`."""
    stage = "e.`Stage Info`"

    def of(event: str) -> DataFrame:
        return parsed.where(F.col("e.Event") == event)

    return {
        "app_starts": of(APP_START).select("log_path", F.col("e.`App ID`").alias("app_id")),
        "task_starts": of(TASK_START).select(
            *LINE_KEY, F.col("e.`Stage ID`").alias("stage_id"), F.col("e.`Stage Attempt ID`").alias("stage_attempt"),
            F.col("e.`Task Info`.`Task ID`").alias("task_id")),
        "task_lines": task_rows(of(TASK_END)).distinct(),
        "stage_ends": of(STAGE_END).select(
            *LINE_KEY, F.col(f"{stage}.`Stage ID`").alias("stage_id"), F.col(f"{stage}.`Stage Attempt ID`").alias("stage_attempt"),
            F.col(f"{stage}.`Number of Tasks`").alias("num_tasks"), F.col(f"{stage}.`Failure Reason`").isNotNull().alias("failed")),
        "quarantine": parsed.where(F.col("chars").isNotNull()).select(*LINE_KEY, "chars"),
    }


def _schemas(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty frames carrying each stored kind's columns (used for reading empty stores)."""
    return parsed_kinds(parsed_lines(spark.createDataFrame([], LINE_SCHEMA)))


def parse_task_events_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the task table (partitioned by application) current as lines are shipped."""
    kinds = _schemas(spark)
    store = EventStore(spark, store_root)
    out_schema = with_batch(kinds["task_lines"].join(kinds["app_starts"], "log_path").select(*TASK_COLUMNS).schema)

    def update(lines: DataFrame, batch_id: int) -> None:
        store.persist(lines, batch_id)
        apps = store.app_ids(kinds["app_starts"])
        mine = store.read("task_lines", kinds["task_lines"]).where(F.col(BATCH) == batch_id)
        new_starts = (store.read("app_starts", kinds["app_starts"]).where(F.col(BATCH) == batch_id)
                      .select("log_path").distinct())
        # This batch's task lines, plus earlier lines of logs whose start arrived only now.
        waiting = store.read("task_lines", kinds["task_lines"], buckets_of(new_starts)).join(
            new_starts, "log_path", "left_semi")
        candidates = (mine.unionByName(waiting).dropDuplicates(LINE_KEY)
                      .join(apps, "log_path").select(*TASK_COLUMNS).dropDuplicates(["app_id", "task_id"]))
        done = read_store(spark, table_path, out_schema).where(F.col(BATCH) != batch_id)
        fresh = candidates.join(done.select("app_id", "task_id"), ["app_id", "task_id"], "left_anti")
        write_batch(one_file_each(fresh, "app_id"), table_path, batch_id, ["app_id"])

    return (line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_task_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TASK_COLUMNS)


def live_skew_alerts(
    spark: SparkSession,
    landing: str,
    store_root: str,
    alerts_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append one alert per skewed stage attempt, judged once all of its tasks have arrived.

    A stage attempt is complete when its stage-completed line is in, every task that is known to
    have started has ended, and, unless the attempt failed, its succeeded tasks cover as many
    partitions as it had tasks. It is then measured exactly as the batch skew report does. Stage
    attempts alerted by an earlier batch are never alerted again.
    """
    kinds = _schemas(spark)
    store = EventStore(spark, store_root)
    stage_key = ["log_path", "stage_id", "stage_attempt"]

    def update(lines: DataFrame, batch_id: int) -> None:
        store.persist(lines, batch_id)
        apps = store.app_ids(kinds["app_starts"])
        this_batch = F.col(BATCH) == batch_id
        new_ends = store.read("stage_ends", kinds["stage_ends"]).where(this_batch).select(*stage_key)
        new_tasks = store.read("task_lines", kinds["task_lines"]).where(this_batch).select(*stage_key)
        new_starts = store.read("app_starts", kinds["app_starts"]).where(this_batch).select("log_path")
        logs = new_ends.select("log_path").union(new_tasks.select("log_path")).union(new_starts).distinct()
        near = buckets_of(logs)
        ends = store.read("stage_ends", kinds["stage_ends"], near).dropDuplicates(LINE_KEY)
        touched = (new_tasks.unionByName(new_ends)
                   .unionByName(ends.join(new_starts, "log_path", "left_semi").select(*stage_key))
                   .distinct())
        tasks = (store.read("task_lines", kinds["task_lines"], near).join(touched, stage_key, "left_semi")
                 .dropDuplicates(LINE_KEY).join(apps, "log_path"))
        covered = (tasks.where(F.col("succeeded")).groupBy(*stage_key)
                   .agg(F.count_distinct("partition_id").alias("_done")))
        starts = store.read("task_starts", kinds["task_starts"], near).join(touched, stage_key, "left_semi")
        running = starts.join(tasks, ["log_path", "task_id"], "left_anti").select(*stage_key)
        complete = (ends.groupBy(*stage_key).agg(F.max("num_tasks").alias("_n"), F.max("failed").alias("_failed"))
                    .join(covered, stage_key).where(F.col("_failed") | (F.col("_done") >= F.col("_n")))
                    .join(running, stage_key, "left_anti").select(*stage_key))
        judged = detect_skew(tasks.join(complete, stage_key, "left_semi").select(*TASK_COLUMNS))
        earlier = read_store(spark, alerts_path, ALERT_SCHEMA).where(F.col(BATCH) != batch_id)
        alerts = (judged.where("skewed").select(*ALERT_COLUMNS)
                  .join(earlier.select("app_id", "stage_id", "stage_attempt"),
                        ["app_id", "stage_id", "stage_attempt"], "left_anti"))
        write_batch(alerts, alerts_path, batch_id)

    return (line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts so far; an empty table if there never was one."""
    return read_store(spark, alerts_path, ALERT_SCHEMA).select(*ALERT_COLUMNS)
