"""Spark event logs as tables.

The input is one row per log line: ``log_path``, ``line_no`` and the JSON ``line``. Lines
shipped twice share path and number and count once. A line is usable only if it parses as one
JSON object; a crashed application's cut last line does not.

Each table parses only the lines of its own event types (a substring test skips the rest
before any JSON is parsed), projects the few fields it needs, and only then removes shipped
copies, so the shuffle carries narrow parsed rows rather than raw text. Task events carry no
application id; every table takes it from its log's ``SparkListenerApplicationStart``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tripworks.functions.batch import flatten_plan_batches
from tripworks.functions.expressions import JSON_OPTIONS, is_single_json_object

LINE_KEY = ["log_path", "line_no"]

SQL_START = "SparkListenerSQLExecutionStart"
SQL_END = "SparkListenerSQLExecutionEnd"
SQL_UPDATE = "SparkListenerSQLAdaptiveExecutionUpdate"

APP_SCHEMA = ("Event string, `App ID` string, `App Name` string, `User` string, `Timestamp` bigint, "
              "`Spark Version` string")
JOB_SCHEMA = ("Event string, `Job ID` int, `Submission Time` bigint, `Completion Time` bigint, "
              "`Stage IDs` array<int>, `Properties` map<string,string>, `Job Result` struct<Result: string>")
STAGE_SCHEMA = ("Event string, `Stage Info` struct<`Stage ID`: int, `Stage Attempt ID`: int, `Stage Name`: string, "
                "`Number of Tasks`: int, `Parent IDs`: array<int>, `Submission Time`: bigint, "
                "`Completion Time`: bigint, `Failure Reason`: string>")
TASK_SCHEMA = (
    "Event string, `Stage ID` int, `Stage Attempt ID` int, `Task End Reason` struct<Reason: string>, "
    "`Task Info` struct<`Task ID`: bigint, `Partition ID`: int, `Attempt`: int, `Executor ID`: string, "
    "`Host`: string, `Launch Time`: bigint, `Finish Time`: bigint>, "
    "`Task Metrics` struct<`Executor Run Time`: bigint, `Executor CPU Time`: bigint, `JVM GC Time`: bigint, "
    "`Executor Deserialize Time`: bigint, `Memory Bytes Spilled`: bigint, `Disk Bytes Spilled`: bigint, "
    "`Shuffle Read Metrics`: struct<`Fetch Wait Time`: bigint, `Remote Bytes Read`: bigint, "
    "`Local Bytes Read`: bigint, `Total Records Read`: bigint>, "
    "`Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>, "
    "`Input Metrics`: struct<`Bytes Read`: bigint>, `Output Metrics`: struct<`Records Written`: bigint>>"
)
EXECUTOR_SCHEMA = ("Event string, `Timestamp` bigint, `Executor ID` string, "
                   "`Executor Info` struct<`Host`: string, `Total Cores`: int>, `Removed Reason` string")
SQL_SCHEMA = "Event string, executionId bigint, description string, time bigint"

TASK_COLUMNS = [
    "app_id", "task_id", "stage_id", "stage_attempt", "partition_id", "attempt", "executor_id", "host",
    "launch_ms", "finish_ms", "duration_ms", "end_reason", "succeeded", "run_ms", "cpu_ms", "gc_ms",
    "deserialize_ms", "fetch_wait_ms", "input_bytes", "shuffle_read_bytes", "shuffle_read_records",
    "shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes", "output_records",
]


def read_event_log_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Event-log files as lines: log_path, line_no (from 1 within each file) and line.

    Reads with the text source (compressed logs included) and numbers lines without pulling a
    log into one task: each scan split counts its lines, a small table of per-split offsets is
    built with a running sum per file, and every line adds its position within its split.
    It relies on Spark numbering the splits of one file in file order, as its file scans do.
    """
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("log_path"), F.col("value").alias("line"),
                   F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("log_path", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("log_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(ordered), F.lit(0)))
    return (raw.join(F.broadcast(offsets.select("log_path", "_part", "_first", "_before")), ["log_path", "_part"])
            .select("log_path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


# Event types some table reads; staging keeps only these.
USED_EVENTS = [
    "SparkListenerLogStart", "SparkListenerApplicationStart", "SparkListenerApplicationEnd",
    "SparkListenerJobStart", "SparkListenerJobEnd", "SparkListenerStageCompleted", "SparkListenerTaskEnd",
    "SparkListenerExecutorAdded", "SparkListenerExecutorRemoved", SQL_START, SQL_END, SQL_UPDATE,
]
KIND = "kind"


def event_kind(line: str | Column = "line") -> Column:
    """The listener event name of a line (without a package prefix), or '' if it names none."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(col, r'"Event"\s*:\s*"(?:[\w.]*\.)?(SparkListener\w+)"', 1)


def stage_event_lines(lines: DataFrame, path: str) -> str:
    """Write the lines of used event types once, partitioned by event type.

    Tables parsed from the staged lines read only their own types' partitions, so the raw
    text is scanned once however many tables an analysis needs.
    """
    staged = lines.select(*LINE_KEY, "line", event_kind().alias(KIND)).where(F.col(KIND).isin(USED_EVENTS))
    staged.write.mode("overwrite").partitionBy(KIND).parquet(path)
    return path


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LINE_KEY, "line", KIND)


def parsed_events(lines: DataFrame, events: Sequence[str], ddl: str, suffix_match: bool = False,
                  keep_line: bool = False) -> DataFrame:
    """Usable lines of the given event types, parsed with ``ddl``: log_path, line_no and struct ``e``.

    Shipped copies are not removed here; callers project the fields they need and then drop
    duplicate rows, so the shuffle carries narrow rows. A field of an unexpected type is NULL;
    the rest of its row stays. The parse sits in a generator, so that filters on its result
    are not pushed down and evaluated against the raw text again.
    """
    hint = None
    for name in events:
        c = F.col("line").contains(f'{name}"')
        hint = c if hint is None else hint | c
    if KIND in lines.columns:
        hint = hint & F.col(KIND).isin(list(events))
    parsed = lines.where(hint & is_single_json_object("line")).select(
        *LINE_KEY, *(["line"] if keep_line else []), F.explode(F.array(F.from_json("line", ddl, JSON_OPTIONS))).alias("e"))
    if suffix_match:
        is_event = None
        for name in events:
            c = F.col("e.Event").endswith(name)
            is_event = c if is_event is None else is_event | c
    else:
        is_event = F.col("e.Event").isin(list(events))
    return parsed.where(is_event)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one valid JSON object: log_path, line_no, chars, is_last."""
    bad = (lines.where(~is_single_json_object("line"))
           .select(*LINE_KEY, F.length("line").cast("int").alias("chars"))
           .distinct())
    last = lines.groupBy("log_path").agg(F.max("line_no").alias("_last"))
    return (bad.join(last, "log_path")
            .select(*LINE_KEY, "chars", (F.col("line_no") == F.col("_last")).alias("is_last")))


def application_ids(lines: DataFrame) -> DataFrame:
    """log_path to app_id, from each log's application start event."""
    starts = parsed_events(lines, ["SparkListenerApplicationStart"], APP_SCHEMA)
    return starts.groupBy("log_path").agg(F.min("e.`App ID`").alias("app_id"))


def applications(lines: DataFrame) -> DataFrame:
    """One row per application: name, user, version, start, end, duration and whether it ended."""
    ev = parsed_events(lines, ["SparkListenerApplicationStart", "SparkListenerApplicationEnd",
                               "SparkListenerLogStart"], APP_SCHEMA)
    name = F.col("e.Event")

    def pick(event: str, field: str) -> Column:
        return F.max(F.when(name == event, F.col(f"e.`{field}`")))

    apps = ev.groupBy("log_path").agg(
        pick("SparkListenerApplicationStart", "App ID").alias("app_id"),
        pick("SparkListenerApplicationStart", "App Name").alias("app_name"),
        pick("SparkListenerApplicationStart", "User").alias("spark_user"),
        pick("SparkListenerLogStart", "Spark Version").alias("spark_version"),
        pick("SparkListenerApplicationStart", "Timestamp").alias("start_ms"),
        pick("SparkListenerApplicationEnd", "Timestamp").alias("end_ms"),
        F.max((name == "SparkListenerApplicationStart").cast("int")).alias("_has_start"),
    )
    return apps.where(F.col("_has_start") == 1).select(
        "app_id", "log_path", "app_name", "spark_user", "spark_version", "start_ms", "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("end_ms").isNotNull().alias("completed"))


def jobs(lines: DataFrame, app_ids: DataFrame | None = None) -> DataFrame:
    """One row per job: description, SQL execution, stage ids, submission, completion and result."""
    app_ids = application_ids(lines) if app_ids is None else app_ids
    starts = parsed_events(lines, ["SparkListenerJobStart"], JOB_SCHEMA).select(
        "log_path", "line_no",
        F.col("e.`Job ID`").alias("job_id"),
        F.col("e.Properties").getItem("spark.job.description").alias("description"),
        F.col("e.Properties").getItem("spark.sql.execution.id").try_cast("bigint").alias("sql_execution_id"),
        F.col("e.`Stage IDs`").alias("stage_ids"),
        F.col("e.`Submission Time`").alias("submission_ms")).distinct().drop("line_no")
    ends = parsed_events(lines, ["SparkListenerJobEnd"], JOB_SCHEMA).groupBy(
        "log_path", F.col("e.`Job ID`").alias("job_id")).agg(
        F.max("e.`Completion Time`").alias("completion_ms"), F.max("e.`Job Result`.Result").alias("result"))
    return (starts.join(ends, ["log_path", "job_id"], "left").join(app_ids, "log_path")
            .select("app_id", "job_id", "description", "sql_execution_id", "stage_ids", "submission_ms",
                    "completion_ms", (F.col("completion_ms") - F.col("submission_ms")).alias("duration_ms"),
                    "result"))


def stages(lines: DataFrame, app_ids: DataFrame | None = None) -> DataFrame:
    """One row per completed stage attempt, with its first job, timing and parent stages."""
    app_ids = application_ids(lines) if app_ids is None else app_ids
    done = parsed_events(lines, ["SparkListenerStageCompleted"], STAGE_SCHEMA).select(
        "log_path", "line_no",
        F.col("e.`Stage Info`.`Stage ID`").alias("stage_id"),
        F.col("e.`Stage Info`.`Stage Attempt ID`").alias("stage_attempt"),
        F.col("e.`Stage Info`.`Stage Name`").alias("name"),
        F.col("e.`Stage Info`.`Number of Tasks`").alias("num_tasks"),
        F.col("e.`Stage Info`.`Parent IDs`").alias("parent_ids"),
        F.col("e.`Stage Info`.`Submission Time`").alias("submission_ms"),
        F.col("e.`Stage Info`.`Completion Time`").alias("completion_ms"),
        F.col("e.`Stage Info`.`Failure Reason`").alias("failure_reason")).distinct().drop("line_no")
    owner = (parsed_events(lines, ["SparkListenerJobStart"], JOB_SCHEMA)
             .select("log_path", F.col("e.`Job ID`").alias("job_id"),
                     F.explode("e.`Stage IDs`").alias("stage_id"))
             .groupBy("log_path", "stage_id").agg(F.min("job_id").alias("job_id")))
    return (done.join(owner, ["log_path", "stage_id"], "left").join(app_ids, "log_path")
            .select("app_id", "stage_id", "stage_attempt", "job_id", "name", "num_tasks", "parent_ids",
                    "submission_ms", "completion_ms",
                    (F.col("completion_ms") - F.col("submission_ms")).alias("duration_ms"), "failure_reason"))


def task_rows(parsed: DataFrame) -> DataFrame:
    """Flatten parsed task-end events (log_path, line_no, e) to task columns, keeping log_path and line_no."""
    info, m = "e.`Task Info`", "e.`Task Metrics`"
    launch, finish = F.col(f"{info}.`Launch Time`"), F.col(f"{info}.`Finish Time`")
    reason = F.col("e.`Task End Reason`.Reason")
    return parsed.select(
        "log_path", "line_no",
        F.col(f"{info}.`Task ID`").alias("task_id"),
        F.col("e.`Stage ID`").alias("stage_id"),
        F.col("e.`Stage Attempt ID`").alias("stage_attempt"),
        F.col(f"{info}.`Partition ID`").alias("partition_id"),
        F.col(f"{info}.Attempt").alias("attempt"),
        F.col(f"{info}.`Executor ID`").alias("executor_id"),
        F.col(f"{info}.Host").alias("host"),
        launch.alias("launch_ms"), finish.alias("finish_ms"), (finish - launch).alias("duration_ms"),
        reason.alias("end_reason"),
        (reason == "Success").alias("succeeded"),
        F.col(f"{m}.`Executor Run Time`").alias("run_ms"),
        F.expr("`e`.`Task Metrics`.`Executor CPU Time` div 1000000").alias("cpu_ms"),
        F.col(f"{m}.`JVM GC Time`").alias("gc_ms"),
        F.col(f"{m}.`Executor Deserialize Time`").alias("deserialize_ms"),
        F.col(f"{m}.`Shuffle Read Metrics`.`Fetch Wait Time`").alias("fetch_wait_ms"),
        F.col(f"{m}.`Input Metrics`.`Bytes Read`").alias("input_bytes"),
        (F.col(f"{m}.`Shuffle Read Metrics`.`Remote Bytes Read`")
         + F.col(f"{m}.`Shuffle Read Metrics`.`Local Bytes Read`")).alias("shuffle_read_bytes"),
        F.col(f"{m}.`Shuffle Read Metrics`.`Total Records Read`").alias("shuffle_read_records"),
        F.col(f"{m}.`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("shuffle_write_bytes"),
        F.col(f"{m}.`Memory Bytes Spilled`").alias("memory_spill_bytes"),
        F.col(f"{m}.`Disk Bytes Spilled`").alias("disk_spill_bytes"),
        F.col(f"{m}.`Output Metrics`.`Records Written`").alias("output_records"),
    )


def tasks(lines: DataFrame, app_ids: DataFrame | None = None) -> DataFrame:
    """One row per finished task attempt with its outcome and main metrics."""
    app_ids = application_ids(lines) if app_ids is None else app_ids
    rows = task_rows(parsed_events(lines, ["SparkListenerTaskEnd"], TASK_SCHEMA)).distinct()
    return rows.join(app_ids, "log_path").select(*TASK_COLUMNS)


def executors(lines: DataFrame, app_ids: DataFrame | None = None) -> DataFrame:
    """One row per executor: host, cores, when it was added and, if so, removed and why."""
    app_ids = application_ids(lines) if app_ids is None else app_ids
    added = parsed_events(lines, ["SparkListenerExecutorAdded"], EXECUTOR_SCHEMA).groupBy(
        "log_path", F.col("e.`Executor ID`").alias("executor_id")).agg(
        F.min_by("e.`Executor Info`.Host", "line_no").alias("host"),
        F.min_by("e.`Executor Info`.`Total Cores`", "line_no").alias("total_cores"),
        F.min("e.Timestamp").alias("added_ms"))
    removed = parsed_events(lines, ["SparkListenerExecutorRemoved"], EXECUTOR_SCHEMA).groupBy(
        "log_path", F.col("e.`Executor ID`").alias("executor_id")).agg(
        F.max_by("e.Timestamp", "line_no").alias("removed_ms"),
        F.max_by("e.`Removed Reason`", "line_no").alias("removed_reason"))
    return (added.join(removed, ["log_path", "executor_id"], "left").join(app_ids, "log_path")
            .select("app_id", "executor_id", "host", "total_cores", "added_ms", "removed_ms", "removed_reason"))


def sql_executions(lines: DataFrame, app_ids: DataFrame | None = None) -> DataFrame:
    """One row per SQL execution: description, start and end time, and the log line with its final plan.

    The final plan is the last adaptive update by line number, else the plan at start.
    """
    app_ids = application_ids(lines) if app_ids is None else app_ids
    ev = parsed_events(lines, [SQL_START, SQL_END, SQL_UPDATE], SQL_SCHEMA, suffix_match=True, keep_line=True)
    kind = F.col("e.Event")
    per_exec = ev.groupBy("log_path", F.col("e.executionId").alias("execution_id")).agg(
        F.max(F.when(kind.endswith(SQL_START), 1)).alias("_started"),
        F.max(F.when(kind.endswith(SQL_START), F.col("e.description"))).alias("description"),
        F.max(F.when(kind.endswith(SQL_START), F.col("e.time"))).alias("start_ms"),
        F.max(F.when(kind.endswith(SQL_END), F.col("e.time"))).alias("end_ms"),
        F.max_by(F.when(kind.endswith(SQL_START), F.col("line")),
                 F.when(kind.endswith(SQL_START), F.col("line_no"))).alias("_start_plan"),
        F.max_by(F.when(kind.endswith(SQL_UPDATE), F.col("line")),
                 F.when(kind.endswith(SQL_UPDATE), F.col("line_no"))).alias("_last_update"),
    )
    return (per_exec.where(F.col("_started") == 1).join(app_ids, "log_path")
            .select("app_id", "execution_id", "description", "start_ms", "end_ms",
                    (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
                    F.coalesce("_last_update", "_start_plan").alias("plan_line")))


PLAN_NODE_SCHEMA = StructType([
    StructField("app_id", StringType()), StructField("execution_id", LongType()),
    StructField("node_id", IntegerType()), StructField("parent_id", IntegerType()),
    StructField("depth", IntegerType()), StructField("node_name", StringType()),
    StructField("simple_string", StringType()), StructField("description", StringType()),
])


def plan_nodes(executions: DataFrame) -> DataFrame:
    """One row per node of each execution's final plan, numbered in pre-order from the root.

    Plans are trees of unknown depth, so each plan's log line is walked in a vectorised batch
    function on the executors; every plan is one row and is handled within its own task.
    """
    return (executions.select("app_id", "execution_id", "description", "plan_line")
            .mapInPandas(flatten_plan_batches, PLAN_NODE_SCHEMA))


@dataclass
class EventTables:
    """The tables parsed from one set of event-log lines, built lazily and sharing the app map.

    Give ``staging`` (a folder) to scan the raw lines once: they are split by event type into
    that folder first, and every table reads only its own types from it.
    """

    lines: DataFrame
    staging: str | None = None

    def __post_init__(self) -> None:
        if self.staging:
            self.lines = read_staged_lines(self.lines.sparkSession, stage_event_lines(self.lines, self.staging))
        self.app_ids = application_ids(self.lines)
        self.apps = applications(self.lines)
        self.jobs = jobs(self.lines, self.app_ids)
        self.stages = stages(self.lines, self.app_ids)
        self.tasks = tasks(self.lines, self.app_ids)
        self.executors = executors(self.lines, self.app_ids)
        self.executions = sql_executions(self.lines, self.app_ids)
        self.plan_nodes = plan_nodes(self.executions)
