"""Event logs parsed once and kept, so that diagnoses of many runs need not parse them again.

A history is a folder with one Parquet table per kind of row. Every update parses only logs that are new or have
grown and appends their rows as one batch; the table ``logs`` says which batch holds the current rows of a log.
It is written last, so an update that breaks off leaves the history as it was, and rows of a log that has grown
since replace the older ones as soon as it is written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions.expressions import is_single_json_object
from tripworks.sources import event_log as ev
from tripworks.workspace import run_folder

#: Tables with one row per job, stage attempt, task attempt, executor and plan node.
COUNTED = ["jobs", "stages", "tasks", "executors", "plan_nodes"]
LOGS = "log_path string, app_id string, lines bigint, bad_lines bigint, completed boolean, batch string"


class RunHistory:
    """The stored tables below ``path``, each with the columns of the parser of its name; empty before the first update."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def logs(self) -> DataFrame:
        """One row per log: its application, numbers of lines, whether it ended, and the batch with its rows."""
        try:
            every = self.spark.read.schema(LOGS).parquet(f"{self.path}/logs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOGS)
        latest = Window.partitionBy("log_path").orderBy(F.desc("batch"))
        return every.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")

    def table(self, name: str) -> DataFrame:
        """The current rows of ``apps``, ``bad_lines`` or one of ``COUNTED``."""
        key = "log_path" if name == "bad_lines" else "app_id"
        current = self.logs().select(key, "batch").distinct()
        return self.spark.read.parquet(f"{self.path}/{name}").join(current, [key, "batch"], "left_semi").drop("batch")

    def update(self, lines: DataFrame) -> None:
        """Take in the logs in ``lines`` that are new or have more lines than are stored; each must be there as a whole."""
        counts = lines.groupBy("log_path").agg(F.count_distinct("line_no").alias("lines"))
        known = self.logs().select("log_path", F.col("lines").alias("stored"))
        grown = counts.join(known, "log_path", "left").where("stored IS NULL OR lines > stored").drop("stored")
        grown = _kept(grown, "grown-logs")
        if grown.isEmpty():
            return
        last = self.logs().agg(F.max("batch")).first()[0]
        batch = f"{int(last.split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"
        # ``lines`` may hold copies of a line; the parsers count them once.
        taken = lines.select(*ev.LINE_KEY, "line").join(grown, "log_path", "left_semi")
        parsed = ev.EventTables(taken, run_folder(self.spark, "event_lines"))
        for name in ["apps", *COUNTED]:
            self._append(getattr(parsed, name), name, batch)
        self._append(ev.bad_lines(taken), "bad_lines", batch)
        bad = self._batch("bad_lines", batch).groupBy("log_path").agg(F.count_distinct("line_no").alias("bad_lines"))
        apps = self._batch("apps", batch).select("log_path", "app_id", "completed")
        ended = ev.parsed_events(parsed.lines, ["SparkListenerApplicationEnd"], ev.APP_SCHEMA).select("log_path", F.lit(True).alias("ended")).distinct()
        logs = grown.join(bad, "log_path", "left").join(apps, "log_path", "left").join(ended, "log_path", "left")
        self._append(logs.select("log_path", "app_id", "lines", F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                                 F.coalesce("ended", F.lit(False)).alias("completed")), "logs", batch)

    def _append(self, rows: DataFrame, name: str, batch: str) -> None:
        rows.write.parquet(f"{self.path}/{name}/batch={batch}")

    def _batch(self, name: str, batch: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}/batch={batch}")

    def report(self) -> DataFrame:
        """One row per log: its lines and how many rows of each table it has, as read back."""
        report = self.logs().drop("batch")
        for name in COUNTED:
            report = report.join(self.table(name).groupBy("app_id").agg(F.count("*").alias(name)), "app_id", "left")
        return report.na.fill(0, COUNTED).select("log_path", "app_id", "lines", "bad_lines", *COUNTED, "completed")


def _kept(rows: DataFrame, label: str) -> DataFrame:
    path = run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- runs that stopped without an end ----------------------------------------------

PROGRESS_EVENTS = ["SparkListenerJobStart", "SparkListenerJobEnd", "SparkListenerStageSubmitted", "SparkListenerStageCompleted",
                   "SparkListenerTaskStart", "SparkListenerTaskEnd"]
PROGRESS_SCHEMA = ("Event string, `Job ID` int, `Submission Time` bigint, `Completion Time` bigint, `Stage ID` int, `Stage Attempt ID` int, "
                   "`Stage Info` struct<`Stage ID`: int, `Stage Attempt ID`: int, `Number of Tasks`: int, `Submission Time`: bigint, `Completion Time`: bigint>, "
                   "`Task Info` struct<`Task ID`: bigint, `Partition ID`: int, `Launch Time`: bigint, `Finish Time`: bigint>, "
                   "`Task End Reason` struct<Reason: string>")


def unfinished_runs(lines: DataFrame) -> DataFrame:
    """Where each application stood when its log stopped without an end: one row per application.

    Start events are paired with end events per job, stage attempt and task. Only then do the rows, one per
    application and kind, meet. Of several open stages the last one counts.
    """
    apps = ev.applications(lines).where(~F.col("completed")).select("log_path", "app_id", "app_name", "start_ms")
    apps = _kept(apps, "unfinished-apps")
    lines = lines.join(apps, "log_path", "left_semi")
    of = lambda event: F.col("event") == f"SparkListener{event}"
    info, task = "e.`Stage Info`", "e.`Task Info`"
    times = ["e.`Submission Time`", "e.`Completion Time`", f"{info}.`Submission Time`", f"{info}.`Completion Time`", f"{task}.`Launch Time`",
             f"{task}.`Finish Time`"]
    events = _kept(ev.parsed_events(lines, PROGRESS_EVENTS, PROGRESS_SCHEMA).select(
        "log_path", "line_no", F.col("e.Event").alias("event"), F.col("e.`Job ID`").alias("job_id"),
        F.coalesce(f"{info}.`Stage ID`", "e.`Stage ID`").alias("stage_id"),
        F.coalesce(f"{info}.`Stage Attempt ID`", "e.`Stage Attempt ID`").alias("stage_attempt"),
        F.col(f"{info}.`Number of Tasks`").alias("planned_tasks"), F.col(f"{task}.`Task ID`").alias("task_id"),
        F.col(f"{task}.`Partition ID`").alias("partition_id"), F.col(f"{task}.`Finish Time`").alias("finish_ms"),
        F.col("e.`Task End Reason`.Reason").alias("end_reason"), F.greatest(*times).alias("last_ms")).distinct(), "progress-events")

    open_ = lambda start, end: (F.max(of(start)) & ~F.max(of(end))).alias("open")
    jobs = events.where(of("JobStart") | of("JobEnd")).groupBy("log_path", "job_id").agg(open_("JobStart", "JobEnd"))
    jobs = jobs.groupBy("log_path").agg(F.count_if("open").alias("open_jobs"))
    running = events.where(of("TaskStart") | of("TaskEnd")).groupBy("log_path", "task_id").agg(open_("TaskStart", "TaskEnd"))
    running = running.groupBy("log_path").agg(F.count_if("open").alias("running_tasks"))
    attempt = ["log_path", "stage_id", "stage_attempt"]
    stages = events.where(of("StageSubmitted") | of("StageCompleted")).groupBy(*attempt).agg(
        open_("StageSubmitted", "StageCompleted"), F.max(F.when(of("StageSubmitted"), F.col("planned_tasks"))).alias("planned_tasks"))
    stages = stages.where("open").groupBy("log_path").agg(F.max(F.struct("stage_id", "stage_attempt", "planned_tasks")).alias("s")).select("log_path", "s.*")
    ended = events.where(of("TaskEnd"))
    done = ended.where("end_reason = 'Success'").join(stages, attempt, "left_semi").groupBy("log_path").agg(
        F.count_distinct("partition_id").alias("done_tasks"))
    failed = ended.where("end_reason IS DISTINCT FROM 'Success'").groupBy("log_path").agg(
        F.count("*").alias("failed_tasks"), F.max_by("end_reason", F.struct("finish_ms", "task_id")).alias("last_failure"))
    last = lines.groupBy("log_path").agg(F.max("line_no").alias("line_no"))
    cut = lines.join(last, ev.LINE_KEY, "left_semi").groupBy("log_path").agg(F.max(~is_single_json_object("line")).alias("cut"))
    found = apps.join(events.groupBy("log_path").agg(F.max("last_ms").alias("last_ms")), "log_path", "left")
    for part in (cut, jobs, stages, done, running, failed):
        found = found.join(part, "log_path", "left")
    return found.select(
        "app_id", "app_name", "start_ms", "last_ms", "cut", F.coalesce("open_jobs", F.lit(0)).alias("open_jobs"), "stage_id", "stage_attempt",
        "planned_tasks", F.when(F.col("stage_id").isNotNull(), F.coalesce("done_tasks", F.lit(0))).alias("done_tasks"),
        F.coalesce("running_tasks", F.lit(0)).alias("running_tasks"), F.coalesce("failed_tasks", F.lit(0)).alias("failed_tasks"), "last_failure")
