"""Event-log jobs: parse the logs of many applications into tables and analyse them.

Each job reads the ``spark_event_log`` table of a data folder (one row per shipped log line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.plans import diagnostics as d
from tripworks.plans.history import RunHistory, unfinished_runs
from tripworks.plans.idleness import idle_core_time
from tripworks.plans.materialize import write_and_read
from tripworks.plans.planchanges import plan_changes
from tripworks.sources import event_log as ev
from tripworks.sources.files import read_table
from tripworks.sources.sinks import write_table, write_table_partitioned
from tripworks.workspace import checkpoint_root, run_folder

EVENT_LOG = "spark_event_log"


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_LOG)


def event_tables(spark: SparkSession, folder: str, staged: bool = False) -> ev.EventTables:
    """Parsed tables of a data folder's event log; ``staged`` splits the lines by type once first
    (worth it when an analysis reads several tables)."""
    staging = run_folder(spark, "event_lines") if staged else None
    checkpoint_root(spark)
    return ev.EventTables(event_lines(spark, folder), staging)


# --- parsing jobs (each writes its table and returns it as written) -----------------

def parse_event_log_apps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Application table; unparseable lines go to a quarantine table beside it."""
    lines = event_lines(spark, folder)
    write_and_read(spark, "event_log_quarantine", lambda p: write_table(ev.bad_lines(lines), p))
    return write_and_read(spark, "apps", lambda p: write_table(ev.applications(lines), p))


def parse_event_log_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job table (description, SQL execution, stages, timing, result), written and returned."""
    lines = event_lines(spark, folder)
    return write_and_read(spark, "jobs", lambda p: write_table(ev.jobs(lines), p))


def parse_event_log_stages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Completed stage attempts with timing, owning job and parents, written and returned."""
    lines = event_lines(spark, folder)
    return write_and_read(spark, "stages", lambda p: write_table(ev.stages(lines), p))


def parse_event_log_tasks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Task table, partitioned by application."""
    lines = event_lines(spark, folder)
    return write_and_read(spark, "tasks", lambda p: write_table_partitioned(ev.tasks(lines), p, ["app_id"]),
                          lambda p: spark.read.parquet(p).select(*ev.TASK_COLUMNS))


def parse_event_log_executors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Executors with host, cores and lifetime, written and returned."""
    lines = event_lines(spark, folder)
    return write_and_read(spark, "executors", lambda p: write_table(ev.executors(lines), p))


def parse_event_log_plans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every SQL execution's final physical plan as pre-ordered nodes, written and returned."""
    lines = event_lines(spark, folder)
    return write_and_read(spark, "plan_nodes",
                          lambda p: write_table(ev.plan_nodes(ev.sql_executions(lines)), p))


def event_log_bad_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that are not one JSON object, such as a crashed run's cut last line."""
    return ev.bad_lines(event_lines(spark, folder))


SCHEDULED_LOG = "scheduled_event_log"


def all_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all collected logs: those of single runs and those of the scheduled ones."""
    return event_lines(spark, folder).unionByName(read_table(spark, folder, SCHEDULED_LOG))


def run_history(spark: SparkSession, folder: str) -> RunHistory:
    """A new run history of all collected logs."""
    history = RunHistory(spark, run_folder(spark, "run_history"))
    history.update(all_event_lines(spark, folder))
    return history


def build_run_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all collected logs into a stored run history and report what each log gave."""
    return run_history(spark, folder).report()


def unfinished_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each application stood whose log stopped without an end."""
    return unfinished_runs(all_event_lines(spark, folder))


# --- analyses --------------------------------------------------------------------

def app_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: duration, jobs, stages, tasks, failures, run time, I/O and spill."""
    t = event_tables(spark, folder, staged=True)
    return d.app_summary(t.apps, t.jobs, t.stages, t.tasks)


def job_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: description, duration, stages and the task rows of those stages."""
    t = event_tables(spark, folder, staged=True)
    return d.job_summary(t.jobs, t.tasks)


def rank_stages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five longest stage attempts of each application with their share of the run."""
    t = event_tables(spark, folder, staged=True)
    return d.rank_stages(t.stages, t.tasks, t.apps, 5)


def sql_execution_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per SQL execution: description, duration, jobs, stages, tasks and exchanges."""
    t = event_tables(spark, folder, staged=True)
    return d.sql_execution_summary(t.executions, t.jobs, t.tasks, d.plan_operators(t.plan_nodes))


def plan_operators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exchanges with their partition counts, broadcasts and join strategies per SQL execution."""
    return d.plan_operators(event_tables(spark, folder).plan_nodes)


def missed_broadcast_joins_job(spark: SparkSession, folder: str) -> DataFrame:
    """SQL executions whose sort-merge join had a shuffled side small enough to broadcast."""
    t = event_tables(spark, folder, staged=True)
    return d.missed_broadcast_joins(t.plan_nodes, t.jobs, t.tasks)


def task_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, extremes and mean per stage attempt for five task metrics."""
    return d.task_distribution(event_tables(spark, folder).tasks)


def task_distribution_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same task summaries with bounded-memory approximate quartiles."""
    return d.task_distribution(event_tables(spark, folder).tasks, exact=False)


def detect_skew_job(spark: SparkSession, folder: str) -> DataFrame:
    """Max-to-median and max-to-mean ratios of time and data, and the hot partition, per stage attempt."""
    return d.detect_skew(event_tables(spark, folder).tasks)


def classify_task_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced, pressure or long tail (skew or straggler) per stage attempt."""
    return d.classify_task_shape(event_tables(spark, folder).tasks)


def stage_pressure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spill, spilling-task share, shuffle per task, scheduler delay and overhead shares per stage attempt."""
    return d.stage_pressure(event_tables(spark, folder).tasks)


def executor_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per executor: load, GC, shuffle, failures and busy share of its core time."""
    t = event_tables(spark, folder, staged=True)
    return d.executor_usage(t.executors, t.tasks, t.apps)


def underparallel_stages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage attempts that ran fewer tasks than the cores alive, with the idle share."""
    t = event_tables(spark, folder, staged=True)
    return d.underparallel_stages(t.stages, t.executors, t.tasks)


def retry_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and repeated task attempts per stage and the time they cost."""
    return d.retry_cost(event_tables(spark, folder).tasks)


def task_failure_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed tasks per job name and failure reason, with applications hit and time lost."""
    t = event_tables(spark, folder, staged=True)
    return d.task_failure_reasons(t.tasks, t.apps)


def straggler_tasks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks at least five times slower than their stage's median, with their read ratio."""
    return d.straggler_tasks(event_tables(spark, folder).tasks)


def host_failure_hotspots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per host across applications: tasks, failure rate, executor losses and GC share."""
    return d.host_failure_hotspots(event_tables(spark, folder).tasks)


def compare_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each recurring job's slowest completed run compared with its fastest."""
    t = event_tables(spark, folder, staged=True)
    return d.compare_runs(t.stages, t.jobs, t.tasks, d.slowest_and_fastest_runs(t.apps))


def compare_two_runs(spark: SparkSession, folder: str, before: str, after: str) -> DataFrame:
    """Stage-by-stage comparison of two named applications."""
    t = event_tables(spark, folder)
    name = F.max_by("app_name", F.col("app_id") == before).alias("app_name")
    pairs = t.apps.where(F.col("app_id").isin(before, after)).agg(name).select("app_name", F.lit(before).alias("before"), F.lit(after).alias("after"))
    return d.compare_runs(t.stages, t.jobs, t.tasks, pairs)


def run_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs at least twice as slow as the mean of the three runs before them, with input change."""
    t = event_tables(spark, folder, staged=True)
    return d.run_regressions(d.app_summary(t.apps, t.jobs, t.stages, t.tasks))


def diagnose_stages_job(spark: SparkSession, folder: str) -> DataFrame:
    """One cause and one change for each application's longest stage, when two clues agree."""
    t = event_tables(spark, folder, staged=True)
    return d.diagnose_stages(t.apps, t.jobs, t.stages, t.tasks, t.executors, t.plan_nodes)


def explain_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each run that became much slower, the stage that cost the most extra time, from the stored run history."""
    t = run_history(spark, folder)
    jobs, stages, tasks = (t.table(name) for name in ("jobs", "stages", "tasks"))
    return d.explain_regressions(d.app_summary(t.table("apps"), jobs, stages, tasks), stages, jobs, tasks)


def spill_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spill and shuffle per task of each recurring job's stages from run to run, from the stored run history."""
    t = run_history(spark, folder)
    jobs, stages, tasks = (t.table(name) for name in ("jobs", "stages", "tasks"))
    return d.spill_growth(d.app_summary(t.table("apps"), jobs, stages, tasks), stages, jobs, tasks)


def straggler_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts with far more slow tasks than their share, over all collected logs."""
    return d.straggler_hosts(ev.tasks(all_event_lines(spark, folder)))


def plan_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Executions of recurring jobs whose physical plan isn't that of the run before, over all collected logs."""
    t = ev.EventTables(all_event_lines(spark, folder), run_folder(spark, "event_lines"))
    return plan_changes(t.apps, t.executions, t.jobs, t.tasks, t.plan_nodes)


def idle_core_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much core time each application left idle, and behind which stage, from the stored run history."""
    t = run_history(spark, folder)
    return idle_core_time(t.table("apps"), t.table("executors"), t.table("tasks"))


def executor_timeline_concurrency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Busy task time, live cores and utilization per application and minute."""
    t = event_tables(spark, folder, staged=True)
    return d.executor_timeline_concurrency(t.tasks, t.executors)


def stage_critical_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, the chain of dependent stages with the greatest summed duration."""
    t = event_tables(spark, folder, staged=True)
    return d.stage_critical_path(t.jobs, t.stages)


def shuffle_partition_advice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested reduce-task counts for every stage attempt that read shuffle data."""
    return d.shuffle_partition_advice(event_tables(spark, folder).tasks)


def skew_salt_advice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Salt counts that would even out every data-skewed stage attempt."""
    return d.skew_salt_advice(event_tables(spark, folder).tasks)


def monthly_run_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job name and month: runs, durations, input, shuffle and spill."""
    t = event_tables(spark, folder, staged=True)
    return d.monthly_run_trend(d.app_summary(t.apps, t.jobs, t.stages, t.tasks))


# --- reference SQL ---------------------------------------------------------------
# DuckDB over a view named spark_event_log. The fragments below build the parsed tables;
# each query's constant starts from them.

EVENT_TABLES_SQL = """
lines AS (
  SELECT log_path, line_no, any_value(line) AS line FROM spark_event_log GROUP BY log_path, line_no
),
valid AS (SELECT log_path, line_no, line FROM lines WHERE json_valid(line)),
ev AS (
  SELECT log_path, line_no, line::JSON AS j, line::JSON->>'Event' AS event
  FROM valid WHERE json_type(line::JSON) = 'OBJECT'
),
app_ids AS (
  SELECT log_path, min(j->>'App ID') AS app_id FROM ev WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path
),
apps AS (
  SELECT s.app_id, s.log_path, s.app_name, s.spark_user, v.spark_version, s.start_ms, e.end_ms,
         e.end_ms - s.start_ms AS duration_ms, e.end_ms IS NOT NULL AS completed
  FROM (SELECT log_path, max(j->>'App ID') AS app_id, max(j->>'App Name') AS app_name, max(j->>'User') AS spark_user,
               max(CAST(j->>'Timestamp' AS BIGINT)) AS start_ms
        FROM ev WHERE event = 'SparkListenerApplicationStart' GROUP BY log_path) s
  LEFT JOIN (SELECT log_path, max(CAST(j->>'Timestamp' AS BIGINT)) AS end_ms
             FROM ev WHERE event = 'SparkListenerApplicationEnd' GROUP BY log_path) e USING (log_path)
  LEFT JOIN (SELECT log_path, max(j->>'Spark Version') AS spark_version
             FROM ev WHERE event = 'SparkListenerLogStart' GROUP BY log_path) v USING (log_path)
),
jobs AS (
  SELECT a.app_id, s.job_id, s.description, s.sql_execution_id, s.stage_ids, s.submission_ms,
         e.completion_ms, e.completion_ms - s.submission_ms AS duration_ms, e.result
  FROM (SELECT log_path, CAST(j->>'Job ID' AS INTEGER) AS job_id,
               j->'Properties'->>'spark.job.description' AS description,
               TRY_CAST(j->'Properties'->>'spark.sql.execution.id' AS BIGINT) AS sql_execution_id,
               CAST(j->'Stage IDs' AS INTEGER[]) AS stage_ids, CAST(j->>'Submission Time' AS BIGINT) AS submission_ms
        FROM ev WHERE event = 'SparkListenerJobStart') s
  LEFT JOIN (SELECT log_path, CAST(j->>'Job ID' AS INTEGER) AS job_id,
                    max(CAST(j->>'Completion Time' AS BIGINT)) AS completion_ms, max(j->'Job Result'->>'Result') AS result
             FROM ev WHERE event = 'SparkListenerJobEnd' GROUP BY ALL) e USING (log_path, job_id)
  JOIN app_ids a USING (log_path)
),
stages AS (
  SELECT a.app_id, s.stage_id, s.stage_attempt, o.job_id, s.name, s.num_tasks, s.parent_ids, s.submission_ms,
         s.completion_ms, s.completion_ms - s.submission_ms AS duration_ms, s.failure_reason
  FROM (SELECT log_path, CAST(j->'Stage Info'->>'Stage ID' AS INTEGER) AS stage_id,
               CAST(j->'Stage Info'->>'Stage Attempt ID' AS INTEGER) AS stage_attempt,
               j->'Stage Info'->>'Stage Name' AS name, CAST(j->'Stage Info'->>'Number of Tasks' AS INTEGER) AS num_tasks,
               CAST(j->'Stage Info'->'Parent IDs' AS INTEGER[]) AS parent_ids,
               CAST(j->'Stage Info'->>'Submission Time' AS BIGINT) AS submission_ms,
               CAST(j->'Stage Info'->>'Completion Time' AS BIGINT) AS completion_ms,
               j->'Stage Info'->>'Failure Reason' AS failure_reason
        FROM ev WHERE event = 'SparkListenerStageCompleted') s
  LEFT JOIN (SELECT log_path, stage_id, min(job_id) AS job_id FROM (
               SELECT log_path, CAST(j->>'Job ID' AS INTEGER) AS job_id,
                      unnest(CAST(j->'Stage IDs' AS INTEGER[])) AS stage_id
               FROM ev WHERE event = 'SparkListenerJobStart') GROUP BY ALL) o USING (log_path, stage_id)
  JOIN app_ids a USING (log_path)
),
tasks AS (
  SELECT a.app_id,
    CAST(j->'Task Info'->>'Task ID' AS BIGINT) AS task_id,
    CAST(j->>'Stage ID' AS INTEGER) AS stage_id,
    CAST(j->>'Stage Attempt ID' AS INTEGER) AS stage_attempt,
    CAST(j->'Task Info'->>'Partition ID' AS INTEGER) AS partition_id,
    CAST(j->'Task Info'->>'Attempt' AS INTEGER) AS attempt,
    j->'Task Info'->>'Executor ID' AS executor_id,
    j->'Task Info'->>'Host' AS host,
    CAST(j->'Task Info'->>'Launch Time' AS BIGINT) AS launch_ms,
    CAST(j->'Task Info'->>'Finish Time' AS BIGINT) AS finish_ms,
    CAST(j->'Task Info'->>'Finish Time' AS BIGINT) - CAST(j->'Task Info'->>'Launch Time' AS BIGINT) AS duration_ms,
    j->'Task End Reason'->>'Reason' AS end_reason,
    (j->'Task End Reason'->>'Reason') = 'Success' AS succeeded,
    CAST(j->'Task Metrics'->>'Executor Run Time' AS BIGINT) AS run_ms,
    CAST(j->'Task Metrics'->>'Executor CPU Time' AS BIGINT) // 1000000 AS cpu_ms,
    CAST(j->'Task Metrics'->>'JVM GC Time' AS BIGINT) AS gc_ms,
    CAST(j->'Task Metrics'->>'Executor Deserialize Time' AS BIGINT) AS deserialize_ms,
    CAST(j->'Task Metrics'->'Shuffle Read Metrics'->>'Fetch Wait Time' AS BIGINT) AS fetch_wait_ms,
    CAST(j->'Task Metrics'->'Input Metrics'->>'Bytes Read' AS BIGINT) AS input_bytes,
    CAST(j->'Task Metrics'->'Shuffle Read Metrics'->>'Remote Bytes Read' AS BIGINT)
      + CAST(j->'Task Metrics'->'Shuffle Read Metrics'->>'Local Bytes Read' AS BIGINT) AS shuffle_read_bytes,
    CAST(j->'Task Metrics'->'Shuffle Read Metrics'->>'Total Records Read' AS BIGINT) AS shuffle_read_records,
    CAST(j->'Task Metrics'->'Shuffle Write Metrics'->>'Shuffle Bytes Written' AS BIGINT) AS shuffle_write_bytes,
    CAST(j->'Task Metrics'->>'Memory Bytes Spilled' AS BIGINT) AS memory_spill_bytes,
    CAST(j->'Task Metrics'->>'Disk Bytes Spilled' AS BIGINT) AS disk_spill_bytes,
    CAST(j->'Task Metrics'->'Output Metrics'->>'Records Written' AS BIGINT) AS output_records
  FROM ev JOIN app_ids a USING (log_path) WHERE event = 'SparkListenerTaskEnd'
),
executors AS (
  SELECT a.app_id, ad.executor_id, ad.host, ad.total_cores, ad.added_ms, r.removed_ms, r.removed_reason
  FROM (SELECT log_path, j->>'Executor ID' AS executor_id, arg_min(j->'Executor Info'->>'Host', line_no) AS host,
               arg_min(CAST(j->'Executor Info'->>'Total Cores' AS INTEGER), line_no) AS total_cores,
               min(CAST(j->>'Timestamp' AS BIGINT)) AS added_ms
        FROM ev WHERE event = 'SparkListenerExecutorAdded' GROUP BY ALL) ad
  LEFT JOIN (SELECT log_path, j->>'Executor ID' AS executor_id,
                    arg_max(CAST(j->>'Timestamp' AS BIGINT), line_no) AS removed_ms,
                    arg_max(j->>'Removed Reason', line_no) AS removed_reason
             FROM ev WHERE event = 'SparkListenerExecutorRemoved' GROUP BY ALL) r USING (log_path, executor_id)
  JOIN app_ids a USING (log_path)
),
ok_tasks AS (
  SELECT *, coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS bytes_read,
         coalesce(memory_spill_bytes, 0) + coalesce(disk_spill_bytes, 0) AS spill_bytes
  FROM tasks WHERE succeeded
)"""

PARSE_EVENT_LOG_APPS_SQL = "WITH" + EVENT_TABLES_SQL + "\nSELECT * FROM apps\n"
PARSE_EVENT_LOG_JOBS_SQL = "WITH" + EVENT_TABLES_SQL + "\nSELECT * FROM jobs\n"
PARSE_EVENT_LOG_STAGES_SQL = "WITH" + EVENT_TABLES_SQL + "\nSELECT * FROM stages\n"
PARSE_EVENT_LOG_TASKS_SQL = "WITH" + EVENT_TABLES_SQL + "\nSELECT * FROM tasks\n"
PARSE_EVENT_LOG_EXECUTORS_SQL = "WITH" + EVENT_TABLES_SQL + "\nSELECT * FROM executors\n"

EVENT_LOG_BAD_LINES_SQL = """
WITH lines AS (SELECT log_path, line_no, any_value(line) AS line FROM spark_event_log GROUP BY log_path, line_no),
last AS (SELECT log_path, max(line_no) AS last_no FROM lines GROUP BY log_path)
SELECT l.log_path, l.line_no, CAST(length(l.line) AS INTEGER) AS chars, l.line_no = last.last_no AS is_last
FROM lines l JOIN last USING (log_path)
WHERE NOT json_valid(l.line) OR json_type(CASE WHEN json_valid(l.line) THEN l.line END::JSON) <> 'OBJECT'
"""

APP_SUMMARY_SQL = "WITH" + EVENT_TABLES_SQL + """
SELECT a.app_id, a.app_name, a.start_ms, a.duration_ms,
  CAST(coalesce((SELECT count(*) FROM jobs j WHERE j.app_id = a.app_id), 0) AS BIGINT) AS jobs,
  CAST(coalesce((SELECT count(DISTINCT stage_id) FROM stages s WHERE s.app_id = a.app_id), 0) AS BIGINT) AS stages,
  CAST(coalesce(t.tasks, 0) AS BIGINT) AS tasks, CAST(coalesce(t.failed_tasks, 0) AS BIGINT) AS failed_tasks,
  CAST(coalesce(t.run_ms, 0) AS BIGINT) AS run_ms, CAST(coalesce(t.input_bytes, 0) AS BIGINT) AS input_bytes,
  CAST(coalesce(t.shuffle_read_bytes, 0) AS BIGINT) AS shuffle_read_bytes,
  CAST(coalesce(t.shuffle_write_bytes, 0) AS BIGINT) AS shuffle_write_bytes,
  CAST(coalesce(t.memory_spill_bytes, 0) AS BIGINT) AS memory_spill_bytes,
  CAST(coalesce(t.disk_spill_bytes, 0) AS BIGINT) AS disk_spill_bytes
FROM apps a LEFT JOIN (
  SELECT app_id, count(*) AS tasks, count(*) FILTER (WHERE NOT coalesce(succeeded, false)) AS failed_tasks,
         sum(run_ms) AS run_ms, sum(input_bytes) AS input_bytes, sum(shuffle_read_bytes) AS shuffle_read_bytes,
         sum(shuffle_write_bytes) AS shuffle_write_bytes, sum(memory_spill_bytes) AS memory_spill_bytes,
         sum(disk_spill_bytes) AS disk_spill_bytes
  FROM tasks GROUP BY app_id) t USING (app_id)
"""

JOB_SUMMARY_SQL = "WITH" + EVENT_TABLES_SQL + """
SELECT j.app_id, j.job_id, j.description, j.duration_ms, CAST(len(list_distinct(j.stage_ids)) AS INTEGER) AS stages,
  CAST((SELECT count(*) FROM tasks t WHERE t.app_id = j.app_id AND list_contains(j.stage_ids, t.stage_id)) AS BIGINT) AS tasks,
  CAST((SELECT count(*) FROM tasks t WHERE t.app_id = j.app_id AND list_contains(j.stage_ids, t.stage_id)
        AND NOT coalesce(t.succeeded, false)) AS BIGINT) AS failed_tasks
FROM jobs j
"""

RANK_STAGES_SQL = "WITH" + EVENT_TABLES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY duration_ms DESC NULLS LAST, stage_id, stage_attempt) AS rank
  FROM stages
)
SELECT r.app_id, CAST(r.rank AS INTEGER) AS rank, r.stage_id, r.stage_attempt, r.name, r.duration_ms,
  CAST(count(t.task_id) AS BIGINT) AS tasks,
  CAST(coalesce(sum(t.shuffle_read_bytes), 0) AS BIGINT) AS shuffle_read_bytes,
  CAST(coalesce(sum(t.shuffle_write_bytes), 0) AS BIGINT) AS shuffle_write_bytes,
  CAST(coalesce(sum(t.memory_spill_bytes), 0) AS BIGINT) AS memory_spill_bytes,
  CAST(coalesce(sum(t.disk_spill_bytes), 0) AS BIGINT) AS disk_spill_bytes,
  r.duration_ms / any_value(a.duration_ms) AS share
FROM ranked r
LEFT JOIN tasks t ON t.app_id = r.app_id AND t.stage_id = r.stage_id AND t.stage_attempt = r.stage_attempt
LEFT JOIN apps a ON a.app_id = r.app_id
WHERE r.rank <= 5
GROUP BY r.app_id, r.rank, r.stage_id, r.stage_attempt, r.name, r.duration_ms
"""

TASK_DISTRIBUTION_SQL = "WITH" + EVENT_TABLES_SQL + """,
long AS (
  UNPIVOT (SELECT app_id, stage_id, stage_attempt,
                  CAST(coalesce(duration_ms, 0) AS DOUBLE) AS duration_ms, CAST(bytes_read AS DOUBLE) AS bytes_read,
                  CAST(spill_bytes AS DOUBLE) AS spill_bytes, CAST(coalesce(gc_ms, 0) AS DOUBLE) AS gc_ms,
                  CAST(coalesce(fetch_wait_ms, 0) AS DOUBLE) AS fetch_wait_ms FROM ok_tasks)
  ON duration_ms, bytes_read, spill_bytes, gc_ms, fetch_wait_ms INTO NAME metric VALUE value
)
SELECT app_id, stage_id, stage_attempt, metric, CAST(count(*) AS BIGINT) AS tasks, min(value) AS min_value,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max_value, avg(value) AS mean_value
FROM long GROUP BY ALL
"""

STAGE_STATS_SQL = """,
stats AS (
  SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (WHERE bytes_read > 0) AS nonempty_tasks,
    max(duration_ms) AS max_ms, quantile_cont(duration_ms, 0.5) AS median_ms, avg(duration_ms) AS mean_ms,
    max(bytes_read) AS max_bytes, quantile_cont(bytes_read, 0.5) AS median_bytes, avg(bytes_read) AS mean_bytes,
    sum(bytes_read) AS total_bytes, arg_max(partition_id, (bytes_read, -partition_id)) AS hot_partition,
    arg_max(bytes_read, (duration_ms, -partition_id)) AS slowest_bytes,
    count(*) FILTER (WHERE coalesce(memory_spill_bytes, 0) > 0 OR coalesce(disk_spill_bytes, 0) > 0) AS spill_tasks,
    sum(coalesce(gc_ms, 0)) AS gc_sum, sum(coalesce(fetch_wait_ms, 0)) AS fetch_wait_sum, sum(coalesce(run_ms, 0)) AS run_sum
  FROM ok_tasks GROUP BY ALL
)"""

DETECT_SKEW_SQL = "WITH" + EVENT_TABLES_SQL + STAGE_STATS_SQL + """
SELECT app_id, stage_id, stage_attempt, CAST(tasks AS BIGINT) AS tasks, CAST(nonempty_tasks AS BIGINT) AS nonempty_tasks,
  max_ms, median_ms, mean_ms,
  CASE WHEN median_ms <> 0 THEN max_ms / median_ms END AS time_max_over_median,
  CASE WHEN mean_ms <> 0 THEN max_ms / mean_ms END AS time_max_over_mean,
  max_bytes, median_bytes, mean_bytes,
  CASE WHEN median_bytes <> 0 THEN max_bytes / median_bytes END AS bytes_max_over_median,
  CASE WHEN mean_bytes <> 0 THEN max_bytes / mean_bytes END AS bytes_max_over_mean,
  hot_partition, CASE WHEN total_bytes <> 0 THEN max_bytes / total_bytes END AS hot_share,
  coalesce(CASE WHEN median_ms = 0 THEN CASE WHEN mean_ms <> 0 THEN max_ms / mean_ms END ELSE max_ms / median_ms END >= 10, false)
  OR coalesce(CASE WHEN median_bytes = 0 THEN CASE WHEN mean_bytes <> 0 THEN max_bytes / mean_bytes END
                   ELSE max_bytes / median_bytes END >= 10, false) AS skewed
FROM stats
"""

CLASSIFY_TASK_SHAPE_SQL = "WITH" + EVENT_TABLES_SQL + STAGE_STATS_SQL + """,
shaped AS (
  SELECT *, CASE
    WHEN coalesce(CASE WHEN median_ms = 0 THEN CASE WHEN mean_ms <> 0 THEN max_ms / mean_ms END ELSE max_ms / median_ms END >= 10, false) THEN 'long_tail'
    WHEN spill_tasks * 2 >= tasks OR gc_sum >= 0.1 * run_sum OR fetch_wait_sum >= 0.1 * run_sum THEN 'pressure'
    ELSE 'balanced' END AS shape
  FROM stats
)
SELECT app_id, stage_id, stage_attempt, shape,
  CASE WHEN shape = 'long_tail' THEN
    CASE WHEN slowest_bytes > 0 AND slowest_bytes >= 10 * CASE WHEN median_bytes = 0 THEN mean_bytes ELSE median_bytes END THEN 'skew' ELSE 'straggler' END
  END AS tail
FROM shaped
"""

STAGE_PRESSURE_SQL = "WITH" + EVENT_TABLES_SQL + """
SELECT app_id, stage_id, stage_attempt, CAST(count(*) AS BIGINT) AS tasks,
  CAST(sum(coalesce(memory_spill_bytes, 0)) AS BIGINT) AS memory_spill_bytes,
  CAST(sum(coalesce(disk_spill_bytes, 0)) AS BIGINT) AS disk_spill_bytes,
  count(*) FILTER (WHERE spill_bytes > 0) / count(*) AS spill_task_share,
  avg(coalesce(shuffle_read_bytes, 0)) AS shuffle_read_per_task,
  avg(coalesce(duration_ms, 0) - coalesce(run_ms, 0) - coalesce(deserialize_ms, 0)) AS scheduler_delay_ms,
  CASE WHEN sum(coalesce(run_ms, 0)) <> 0 THEN sum(coalesce(gc_ms, 0)) / sum(coalesce(run_ms, 0)) END AS gc_share,
  CASE WHEN sum(coalesce(run_ms, 0)) <> 0 THEN sum(coalesce(fetch_wait_ms, 0)) / sum(coalesce(run_ms, 0)) END AS fetch_wait_share,
  CASE WHEN sum(coalesce(run_ms, 0)) <> 0 THEN sum(coalesce(cpu_ms, 0)) / sum(coalesce(run_ms, 0)) END AS cpu_share
FROM ok_tasks GROUP BY ALL
"""

RETRY_COST_SQL = "WITH" + EVENT_TABLES_SQL + """,
parts AS (
  SELECT app_id, stage_id, stage_attempt, partition_id, count(*) AS n
  FROM tasks GROUP BY ALL
)
SELECT t.app_id, t.stage_id, CAST(count(DISTINCT t.stage_attempt) AS BIGINT) AS stage_attempts,
  CAST(count(*) AS BIGINT) AS task_rows,
  CAST(count(*) FILTER (WHERE NOT coalesce(t.succeeded, false)) AS BIGINT) AS failed_tasks,
  CAST((SELECT count(*) FROM parts p WHERE p.app_id = t.app_id AND p.stage_id = t.stage_id AND p.n > 1) AS BIGINT) AS retried_partitions,
  CAST(coalesce(sum(coalesce(t.duration_ms, 0)) FILTER (WHERE NOT coalesce(t.succeeded, false)), 0) AS BIGINT) AS failed_ms,
  CASE WHEN sum(coalesce(t.duration_ms, 0)) <> 0 THEN
    coalesce(sum(coalesce(t.duration_ms, 0)) FILTER (WHERE NOT coalesce(t.succeeded, false)), 0) / sum(coalesce(t.duration_ms, 0)) END AS failed_share
FROM tasks t GROUP BY t.app_id, t.stage_id
HAVING count(*) FILTER (WHERE NOT coalesce(t.succeeded, false)) > 0 OR count(DISTINCT t.stage_attempt) > 1
"""

TASK_FAILURE_REASONS_SQL = "WITH" + EVENT_TABLES_SQL + """
SELECT a.app_name, t.end_reason, CAST(count(*) AS BIGINT) AS failed_tasks, CAST(count(DISTINCT t.app_id) AS BIGINT) AS apps,
  CAST(sum(coalesce(t.duration_ms, 0)) AS BIGINT) AS lost_ms
FROM tasks t JOIN apps a USING (app_id) WHERE NOT coalesce(t.succeeded, false) GROUP BY ALL
"""

STRAGGLER_TASKS_SQL = "WITH" + EVENT_TABLES_SQL + """,
s AS (
  SELECT app_id, stage_id, stage_attempt, count(*) AS n, quantile_cont(duration_ms, 0.5) AS stage_median_ms,
         quantile_cont(bytes_read, 0.5) AS median_bytes
  FROM ok_tasks GROUP BY ALL
)
SELECT t.app_id, t.task_id, t.stage_id, t.stage_attempt, t.partition_id, t.executor_id, t.host, t.duration_ms,
  s.stage_median_ms, t.duration_ms / s.stage_median_ms AS ratio,
  CASE WHEN s.median_bytes <> 0 THEN t.bytes_read / s.median_bytes END AS bytes_ratio
FROM ok_tasks t JOIN s USING (app_id, stage_id, stage_attempt)
WHERE s.n >= 5 AND s.stage_median_ms > 0 AND t.duration_ms >= 5 * s.stage_median_ms
"""

HOST_FAILURE_HOTSPOTS_SQL = "WITH" + EVENT_TABLES_SQL + """
SELECT host, CAST(count(*) AS BIGINT) AS tasks,
  CAST(count(*) FILTER (WHERE NOT coalesce(succeeded, false)) AS BIGINT) AS failed_tasks,
  count(*) FILTER (WHERE NOT coalesce(succeeded, false)) / count(*) AS failure_rate,
  CAST(count(*) FILTER (WHERE end_reason = 'ExecutorLostFailure') AS BIGINT) AS executor_lost,
  CAST(count(DISTINCT app_id) AS BIGINT) AS apps,
  CASE WHEN sum(coalesce(run_ms, 0)) <> 0 THEN sum(coalesce(gc_ms, 0)) / sum(coalesce(run_ms, 0)) END AS gc_share
FROM tasks GROUP BY host
"""

EXECUTOR_USAGE_SQL = "WITH" + EVENT_TABLES_SQL + """,
per AS (
  SELECT app_id, executor_id, count(*) AS tasks, count(*) FILTER (WHERE NOT coalesce(succeeded, false)) AS failed_tasks,
    sum(coalesce(duration_ms, 0)) AS busy_ms, sum(coalesce(gc_ms, 0)) AS gc_ms,
    sum(coalesce(shuffle_read_bytes, 0)) AS shuffle_read_bytes, sum(coalesce(shuffle_write_bytes, 0)) AS shuffle_write_bytes
  FROM tasks GROUP BY ALL
),
lastf AS (SELECT app_id, max(finish_ms) AS last_finish FROM tasks GROUP BY app_id),
e AS (
  SELECT e.*, CAST(e.total_cores * (coalesce(e.removed_ms, a.end_ms, l.last_finish) - e.added_ms) AS BIGINT) AS core_ms
  FROM executors e LEFT JOIN apps a USING (app_id) LEFT JOIN lastf l USING (app_id)
)
SELECT e.app_id, e.executor_id, e.host, e.total_cores, CAST(coalesce(p.tasks, 0) AS BIGINT) AS tasks,
  CAST(coalesce(p.failed_tasks, 0) AS BIGINT) AS failed_tasks, CAST(coalesce(p.busy_ms, 0) AS BIGINT) AS busy_ms,
  CAST(coalesce(p.gc_ms, 0) AS BIGINT) AS gc_ms, CAST(coalesce(p.shuffle_read_bytes, 0) AS BIGINT) AS shuffle_read_bytes,
  CAST(coalesce(p.shuffle_write_bytes, 0) AS BIGINT) AS shuffle_write_bytes, e.core_ms,
  CASE WHEN e.core_ms > 0 THEN coalesce(p.busy_ms, 0) / e.core_ms END AS utilization
FROM e LEFT JOIN per p USING (app_id, executor_id)
"""

UNDERPARALLEL_STAGES_SQL = "WITH" + EVENT_TABLES_SQL + """,
c AS (
  SELECT s.app_id, s.stage_id, s.stage_attempt, s.num_tasks, s.duration_ms,
    CAST(coalesce(sum(e.total_cores) FILTER (WHERE e.added_ms <= s.submission_ms
         AND (e.removed_ms IS NULL OR e.removed_ms > s.submission_ms)), 0) AS BIGINT) AS cores_available
  FROM stages s LEFT JOIN executors e USING (app_id) GROUP BY ALL
),
b AS (SELECT app_id, stage_id, stage_attempt, sum(coalesce(duration_ms, 0)) AS busy FROM tasks GROUP BY ALL)
SELECT c.app_id, c.stage_id, c.stage_attempt, c.num_tasks, c.cores_available, c.duration_ms,
  CASE WHEN c.duration_ms <> 0 THEN 1 - coalesce(b.busy, 0) / (c.cores_available * c.duration_ms) END AS idle_share
FROM c LEFT JOIN b USING (app_id, stage_id, stage_attempt)
WHERE c.num_tasks < c.cores_available
"""

RUN_REGRESSIONS_SQL = "WITH summary AS (" + APP_SUMMARY_SQL + """),
w AS (
  SELECT *, count(*) OVER prior AS n, avg(duration_ms) OVER prior AS baseline_ms, avg(input_bytes) OVER prior AS base_input
  FROM summary WHERE duration_ms IS NOT NULL
  WINDOW prior AS (PARTITION BY app_name ORDER BY start_ms, app_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT app_id, app_name, start_ms, duration_ms, baseline_ms,
  CASE WHEN baseline_ms <> 0 THEN duration_ms / baseline_ms END AS slowdown, input_bytes,
  CASE WHEN base_input <> 0 THEN input_bytes / base_input END AS input_change,
  CASE WHEN baseline_ms <> 0 THEN duration_ms / baseline_ms END >= 2 AS regressed
FROM w WHERE n >= 3
"""

MONTHLY_RUN_TREND_SQL = "WITH summary AS (" + APP_SUMMARY_SQL + """)
SELECT app_name, strftime(make_timestamp(start_ms * 1000), '%Y-%m') AS run_month, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(duration_ms) AS BIGINT) AS completed_runs, avg(duration_ms) AS mean_duration_ms,
  avg(input_bytes) AS mean_input_bytes, avg(shuffle_read_bytes) AS mean_shuffle_read_bytes,
  CAST(sum(memory_spill_bytes + disk_spill_bytes) AS BIGINT) AS total_spill_bytes
FROM summary GROUP BY ALL
"""

EXECUTOR_TIMELINE_CONCURRENCY_SQL = "WITH" + EVENT_TABLES_SQL + """,
b AS (
  SELECT app_id, min(launch_ms) // 60000 AS lo, max(finish_ms) // 60000 AS hi FROM tasks
  WHERE launch_ms IS NOT NULL AND finish_ms IS NOT NULL GROUP BY app_id
),
m AS (SELECT app_id, unnest(range(lo, greatest(lo, hi) + 1)) AS minute_index FROM b),
busy AS (
  SELECT m.app_id, m.minute_index,
    sum(greatest(least(t.finish_ms, (m.minute_index + 1) * 60000) - greatest(t.launch_ms, m.minute_index * 60000), 0)) AS busy_ms
  FROM m JOIN tasks t ON t.app_id = m.app_id AND t.launch_ms < (m.minute_index + 1) * 60000
    AND t.finish_ms > m.minute_index * 60000
  GROUP BY ALL
),
cores AS (
  SELECT m.app_id, m.minute_index, coalesce(sum(e.total_cores) FILTER (WHERE e.added_ms <= m.minute_index * 60000
    AND (e.removed_ms IS NULL OR e.removed_ms > m.minute_index * 60000)), 0) AS cores
  FROM m LEFT JOIN executors e USING (app_id) GROUP BY ALL
)
SELECT c.app_id, CAST(c.minute_index AS BIGINT) AS minute_index, CAST(coalesce(b.busy_ms, 0) AS BIGINT) AS busy_ms,
  CAST(c.cores AS BIGINT) AS cores,
  CASE WHEN c.cores <> 0 THEN coalesce(b.busy_ms, 0) / (c.cores * 60000) END AS utilization
FROM cores c LEFT JOIN busy b USING (app_id, minute_index)
"""

STAGE_CRITICAL_PATH_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + """,
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, stage_id ORDER BY stage_attempt DESC) AS r FROM stages)
  WHERE r = 1
),
members AS (
  SELECT DISTINCT j.app_id, j.job_id, f.stage_id, coalesce(f.duration_ms, 0) AS dur, f.parent_ids
  FROM (SELECT app_id, job_id, unnest(stage_ids) AS stage_id FROM jobs) j JOIN final f USING (app_id, stage_id)
),
edges AS (
  SELECT c.app_id, c.job_id, p.stage_id AS parent, c.stage_id AS child
  FROM members c JOIN members p ON p.app_id = c.app_id AND p.job_id = c.job_id AND list_contains(c.parent_ids, p.stage_id)
),
paths AS (
  SELECT app_id, job_id, stage_id, [stage_id] AS path, dur AS total FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.app_id = m.app_id AND e.job_id = m.job_id AND e.child = m.stage_id)
  UNION ALL
  SELECT p.app_id, p.job_id, e.child, list_append(p.path, e.child), p.total + m.dur
  FROM paths p JOIN edges e ON e.app_id = p.app_id AND e.job_id = p.job_id AND e.parent = p.stage_id
  JOIN members m ON m.app_id = e.app_id AND m.job_id = e.job_id AND m.stage_id = e.child
)
SELECT app_id, job_id, path, CAST(total AS BIGINT) AS critical_ms, CAST(len(path) AS INTEGER) AS stages_on_path
FROM (SELECT *, row_number() OVER (PARTITION BY app_id, job_id ORDER BY total DESC, path) AS r FROM paths)
WHERE r = 1
"""

SHUFFLE_PARTITION_ADVICE_SQL = "WITH" + EVENT_TABLES_SQL + """,
s AS (
  SELECT app_id, stage_id, stage_attempt, CAST(count(*) AS BIGINT) AS tasks,
    CAST(sum(coalesce(shuffle_read_bytes, 0)) AS BIGINT) AS shuffle_read_bytes,
    CAST(max(coalesce(shuffle_read_bytes, 0)) AS BIGINT) AS max_task_read_bytes,
    CAST(sum(spill_bytes) AS BIGINT) AS spill_bytes
  FROM ok_tasks GROUP BY ALL
),
a AS (SELECT *, CAST(greatest(1, ceil(shuffle_read_bytes / 67108864)) AS BIGINT) AS suggested_partitions FROM s)
SELECT *, CASE WHEN suggested_partitions > tasks THEN 'raise' WHEN suggested_partitions * 4 < tasks THEN 'lower'
               ELSE 'keep' END AS verdict
FROM a WHERE shuffle_read_bytes > 0
"""

PLAN_NODES_SQL = """,
execs AS (
  SELECT log_path, CAST(j->>'executionId' AS BIGINT) AS execution_id, j->>'description' AS description,
         CAST(j->>'time' AS BIGINT) AS start_ms, j->'sparkPlanInfo' AS plan
  FROM ev WHERE event LIKE '%SparkListenerSQLExecutionStart'
),
updates AS (
  SELECT log_path, CAST(j->>'executionId' AS BIGINT) AS execution_id, arg_max(j->'sparkPlanInfo', line_no) AS plan
  FROM ev WHERE event LIKE '%SparkListenerSQLAdaptiveExecutionUpdate' GROUP BY ALL
),
ends AS (
  SELECT log_path, CAST(j->>'executionId' AS BIGINT) AS execution_id, max(CAST(j->>'time' AS BIGINT)) AS end_ms
  FROM ev WHERE event LIKE '%SparkListenerSQLExecutionEnd' GROUP BY ALL
),
final AS (
  SELECT a.app_id, e.execution_id, e.description, e.start_ms, n.end_ms, coalesce(u.plan, e.plan) AS plan
  FROM execs e JOIN app_ids a USING (log_path)
  LEFT JOIN updates u USING (log_path, execution_id) LEFT JOIN ends n USING (log_path, execution_id)
),
tree(app_id, execution_id, description, path, node) AS (
  SELECT app_id, execution_id, description, CAST([] AS INTEGER[]), plan FROM final
  UNION ALL
  SELECT t.app_id, t.execution_id, t.description, list_append(t.path, CAST(c.i AS INTEGER)),
         json_extract(t.node, '$.children[' || c.i || ']')
  FROM tree t CROSS JOIN LATERAL (
    SELECT unnest(range(CAST(coalesce(json_array_length(t.node, '$.children'), 0) AS BIGINT))) AS i) c
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id, execution_id ORDER BY path) - 1 AS INTEGER) AS node_id
  FROM tree
),
plan_nodes AS (
  SELECT c.app_id, c.execution_id, c.node_id, p.node_id AS parent_id, CAST(len(c.path) AS INTEGER) AS depth,
         rtrim(c.node->>'nodeName', ' ') AS node_name, c.node->>'simpleString' AS simple_string, c.description
  FROM numbered c LEFT JOIN numbered p ON len(c.path) > 0 AND p.app_id = c.app_id
    AND p.execution_id = c.execution_id AND p.path = c.path[1:len(c.path) - 1]
),
plan_ops AS (
  SELECT app_id, execution_id, max(description) AS description,
    CAST(count(*) FILTER (WHERE node_name = 'Exchange') AS INTEGER) AS exchanges,
    coalesce(list(CAST(CASE
        WHEN regexp_matches(simple_string, 'hashpartitioning\\((?:[^()]|\\([^()]*\\))*,\\s*(\\d+)\\)')
          THEN regexp_extract(simple_string, 'hashpartitioning\\((?:[^()]|\\([^()]*\\))*,\\s*(\\d+)\\)', 1)
        WHEN regexp_matches(simple_string, 'RoundRobinPartitioning\\((\\d+)\\)')
          THEN regexp_extract(simple_string, 'RoundRobinPartitioning\\((\\d+)\\)', 1) END AS INTEGER)
      ORDER BY node_id) FILTER (WHERE node_name = 'Exchange'), []) AS exchange_partitions,
    CAST(count(*) FILTER (WHERE node_name = 'BroadcastExchange') AS INTEGER) AS broadcast_exchanges,
    coalesce(list(node_name ORDER BY node_id) FILTER (WHERE node_name LIKE '%Join' OR node_name = 'CartesianProduct'),
             []) AS joins,
    coalesce(bool_or(simple_string = 'Coalesce 1'), false) AS single_partition
  FROM plan_nodes GROUP BY app_id, execution_id
)"""

PARSE_EVENT_LOG_PLANS_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + PLAN_NODES_SQL + "\nSELECT * FROM plan_nodes\n"

PLAN_OPERATORS_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + PLAN_NODES_SQL + "\nSELECT * FROM plan_ops\n"

SQL_EXECUTION_SUMMARY_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + PLAN_NODES_SQL + """,
ej AS (SELECT app_id, sql_execution_id AS execution_id, job_id, stage_ids FROM jobs WHERE sql_execution_id IS NOT NULL),
es AS (SELECT DISTINCT app_id, execution_id, unnest(stage_ids) AS stage_id FROM ej)
SELECT f.app_id, f.execution_id, f.description, f.start_ms, f.end_ms, f.end_ms - f.start_ms AS duration_ms,
  CAST((SELECT count(*) FROM ej WHERE ej.app_id = f.app_id AND ej.execution_id = f.execution_id) AS BIGINT) AS jobs,
  CAST((SELECT count(*) FROM es WHERE es.app_id = f.app_id AND es.execution_id = f.execution_id) AS BIGINT) AS stages,
  CAST((SELECT count(*) FROM tasks t JOIN es ON t.app_id = es.app_id AND t.stage_id = es.stage_id
        WHERE es.app_id = f.app_id AND es.execution_id = f.execution_id) AS BIGINT) AS tasks,
  coalesce(o.exchanges, 0) AS exchanges
FROM final f LEFT JOIN plan_ops o USING (app_id, execution_id)
"""

MISSED_BROADCAST_JOINS_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + PLAN_NODES_SQL + """,
smj AS (
  SELECT app_id, execution_id, CAST(count(*) FILTER (WHERE node_name = 'SortMergeJoin') AS INTEGER) AS smj_nodes
  FROM plan_nodes GROUP BY ALL
),
es AS (
  SELECT DISTINCT app_id, sql_execution_id AS execution_id, unnest(stage_ids) AS stage_id
  FROM jobs WHERE sql_execution_id IS NOT NULL
),
w AS (
  SELECT es.app_id, es.execution_id, t.stage_id, t.stage_attempt, sum(coalesce(t.shuffle_write_bytes, 0)) AS written
  FROM es JOIN tasks t ON t.app_id = es.app_id AND t.stage_id = es.stage_id GROUP BY ALL
),
maps AS (
  SELECT app_id, execution_id, count(*) AS n, CAST(min(written) AS BIGINT) AS small_side_bytes,
         CAST(max(written) AS BIGINT) AS large_side_bytes
  FROM w WHERE written > 0 GROUP BY ALL
)
SELECT s.app_id, s.execution_id, s.smj_nodes, m.small_side_bytes, m.large_side_bytes,
       m.small_side_bytes <= 10485760 AS missed
FROM smj s JOIN maps m USING (app_id, execution_id)
WHERE s.smj_nodes > 0 AND m.n >= 2
"""

LIVE_SKEW_ALERTS_SQL = """
SELECT app_id, stage_id, stage_attempt, tasks, time_max_over_median, bytes_max_over_median, hot_partition, hot_share
FROM (""" + DETECT_SKEW_SQL + """) WHERE skewed
"""

# Each recurring job's slowest completed run (before) against its fastest (after).
COMPARE_RUNS_SQL = "WITH" + EVENT_TABLES_SQL + STAGE_STATS_SQL + """,
pairs AS (
  SELECT app_name, arg_max(app_id, (duration_ms, start_ms, app_id)) AS before, arg_min(app_id, (duration_ms, start_ms, app_id)) AS after
  FROM apps WHERE duration_ms IS NOT NULL GROUP BY app_name HAVING count(*) >= 2
),
final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, stage_id ORDER BY stage_attempt DESC) AS r FROM stages)
  WHERE r = 1
),
indexed AS (
  SELECT f.app_id, j.description, f.stage_id, f.stage_attempt, f.duration_ms,
         CAST(row_number() OVER (PARTITION BY f.app_id, j.description ORDER BY f.job_id, f.stage_id) AS INTEGER) AS stage_index
  FROM final f JOIN jobs j ON j.app_id = f.app_id AND j.job_id = f.job_id
),
figures AS (
  SELECT s.app_id, s.stage_id, s.stage_attempt, s.tasks,
         (SELECT CAST(sum(spill_bytes) AS BIGINT) FROM ok_tasks o WHERE o.app_id = s.app_id AND o.stage_id = s.stage_id
            AND o.stage_attempt = s.stage_attempt) AS spill_bytes,
         (SELECT avg(coalesce(shuffle_read_bytes, 0)) FROM ok_tasks o WHERE o.app_id = s.app_id AND o.stage_id = s.stage_id
            AND o.stage_attempt = s.stage_attempt) AS shuffle_per_task,
         CASE WHEN s.median_ms <> 0 THEN s.max_ms / s.median_ms END AS max_over_median
  FROM stats s
),
side AS (
  SELECT i.*, f.tasks, f.spill_bytes, f.shuffle_per_task, f.max_over_median
  FROM indexed i LEFT JOIN figures f USING (app_id, stage_id, stage_attempt)
),
b AS (SELECT side.*, pairs.* FROM side JOIN pairs ON side.app_id = pairs.before),
a AS (SELECT side.*, pairs.* FROM side JOIN pairs ON side.app_id = pairs.after)
SELECT coalesce(b.app_name, a.app_name) AS app_name, coalesce(b.before, a.before) AS before_app_id, coalesce(b.after, a.after) AS after_app_id, coalesce(b.description, a.description) AS description, coalesce(b.stage_index, a.stage_index) AS stage_index,
  b.stage_id AS before_stage_id, a.stage_id AS after_stage_id, b.duration_ms AS before_ms, a.duration_ms AS after_ms,
  CAST(b.tasks AS BIGINT) AS before_tasks, CAST(a.tasks AS BIGINT) AS after_tasks,
  b.spill_bytes AS before_spill_bytes, a.spill_bytes AS after_spill_bytes,
  b.shuffle_per_task AS before_shuffle_per_task, a.shuffle_per_task AS after_shuffle_per_task,
  b.max_over_median AS before_max_over_median, a.max_over_median AS after_max_over_median,
  CASE WHEN a.duration_ms <> 0 THEN b.duration_ms / a.duration_ms END AS speedup
FROM b FULL JOIN a ON a.before = b.before AND a.after = b.after AND a.description IS NOT DISTINCT FROM b.description AND a.stage_index = b.stage_index
"""

DIAGNOSE_STAGES_SQL = "WITH RECURSIVE" + EVENT_TABLES_SQL + STAGE_STATS_SQL + PLAN_NODES_SQL + """,
top1 AS (
  SELECT s.app_id, s.stage_id, s.stage_attempt, s.job_id, s.num_tasks, s.duration_ms, s.submission_ms,
    coalesce((SELECT sum(t.shuffle_read_bytes) FROM tasks t WHERE t.app_id = s.app_id AND t.stage_id = s.stage_id
              AND t.stage_attempt = s.stage_attempt), 0) AS shuffle_read_bytes
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY duration_ms DESC NULLS LAST, stage_id, stage_attempt) AS r
        FROM stages) s
  WHERE s.r = 1
),
shaped AS (
  SELECT app_id, stage_id, stage_attempt,
    CASE WHEN coalesce(CASE WHEN median_ms = 0 THEN CASE WHEN mean_ms <> 0 THEN max_ms / mean_ms END
                            ELSE max_ms / median_ms END >= 10, false) THEN 'long_tail'
         WHEN spill_tasks * 2 >= tasks OR gc_sum >= 0.1 * run_sum OR fetch_wait_sum >= 0.1 * run_sum THEN 'pressure'
         ELSE 'balanced' END AS shape,
    slowest_bytes, median_bytes, mean_bytes, spill_tasks / tasks AS spill_task_share,
    CASE WHEN total_bytes <> 0 THEN max_bytes / total_bytes END AS hot_share
  FROM stats
),
smj AS (
  SELECT app_id, execution_id FROM plan_nodes GROUP BY ALL HAVING count(*) FILTER (WHERE node_name = 'SortMergeJoin') > 0
),
es AS (
  SELECT DISTINCT app_id, sql_execution_id AS execution_id, unnest(stage_ids) AS stage_id
  FROM jobs WHERE sql_execution_id IS NOT NULL
),
w AS (
  SELECT es.app_id, es.execution_id, t.stage_id, t.stage_attempt, sum(coalesce(t.shuffle_write_bytes, 0)) AS written
  FROM es JOIN tasks t ON t.app_id = es.app_id AND t.stage_id = es.stage_id GROUP BY ALL
),
missed_ex AS (
  SELECT w.app_id, w.execution_id FROM w JOIN smj USING (app_id, execution_id)
  WHERE w.written > 0 GROUP BY ALL HAVING count(*) >= 2 AND min(w.written) <= 10485760
),
idle AS (
  SELECT t1.app_id, t1.stage_id, t1.stage_attempt,
    coalesce(sum(e.total_cores) FILTER (WHERE e.added_ms <= t1.submission_ms
             AND (e.removed_ms IS NULL OR e.removed_ms > t1.submission_ms)), 0) AS cores
  FROM top1 t1 LEFT JOIN executors e USING (app_id) GROUP BY ALL
),
busy AS (SELECT app_id, stage_id, stage_attempt, sum(coalesce(duration_ms, 0)) AS busy FROM tasks GROUP BY ALL),
judged AS (
  SELECT t1.app_id, t1.stage_id, t1.stage_attempt,
    CASE
      WHEN sh.shape = 'pressure' AND sh.spill_task_share >= 0.5 THEN 'too_few_partitions'
      WHEN sh.shape = 'long_tail'
           AND sh.slowest_bytes >= 10 * CASE WHEN sh.median_bytes = 0 THEN sh.mean_bytes ELSE sh.median_bytes END
           AND sh.hot_share >= 0.5 THEN 'hot_key'
      WHEN EXISTS (SELECT 1 FROM jobs j JOIN missed_ex m ON m.app_id = j.app_id AND m.execution_id = j.sql_execution_id
                   WHERE j.app_id = t1.app_id AND j.job_id = t1.job_id) AND t1.shuffle_read_bytes > 0 THEN 'missed_broadcast'
      WHEN t1.num_tasks = 1 AND t1.num_tasks < i.cores AND t1.duration_ms <> 0
           AND 1 - coalesce(b.busy, 0) / (i.cores * t1.duration_ms) >= 0.5 THEN 'serial_write'
    END AS cause
  FROM top1 t1 LEFT JOIN shaped sh USING (app_id, stage_id, stage_attempt)
  LEFT JOIN idle i USING (app_id, stage_id, stage_attempt) LEFT JOIN busy b USING (app_id, stage_id, stage_attempt)
)
SELECT app_id, stage_id, stage_attempt, cause,
  CASE cause WHEN 'too_few_partitions' THEN 'raise shuffle partitions' WHEN 'hot_key' THEN 'salt the hot key'
             WHEN 'missed_broadcast' THEN 'broadcast the small side' WHEN 'serial_write' THEN 'write with more tasks' END AS change
FROM judged WHERE cause IS NOT NULL
"""

SKEW_SALT_ADVICE_SQL = "WITH" + EVENT_TABLES_SQL + STAGE_STATS_SQL + """,
typ AS (SELECT *, CASE WHEN median_bytes = 0 THEN mean_bytes ELSE median_bytes END AS typical_bytes FROM stats)
SELECT app_id, stage_id, stage_attempt, CAST(tasks AS BIGINT) AS tasks, hot_partition,
  CASE WHEN total_bytes <> 0 THEN max_bytes / total_bytes END AS hot_share, max_bytes, typical_bytes,
  CAST(greatest(2, ceil(max_bytes / typical_bytes)) AS BIGINT) AS suggested_salts
FROM typ WHERE typical_bytes <> 0 AND max_bytes / typical_bytes >= 10
"""
