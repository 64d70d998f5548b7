"""Run diagnostics over event-log tables: where time went, skew, spill, idle cores, regressions.

Every analysis reads the parsed tables (applications, jobs, stages, tasks, executors, plan
nodes) and is plain grouping, joining and windowing. Per-task rows are always aggregated per
stage attempt (or per executor, host, job) before they meet other tables, so no join ever
carries more than one row per stage or executor from the task side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.functions.expressions import safe_ratio
from tripworks.workspace import checkpoint_root

STAGE_KEY = ["app_id", "stage_id", "stage_attempt"]
METRICS = ["duration_ms", "bytes_read", "spill_bytes", "gc_ms", "fetch_wait_ms"]
# A max-to-median (or max-to-mean) ratio at or above this marks a long tail.
SKEW_RATIO = 10.0
# Size under which a shuffled join input could have been broadcast (Spark's default threshold).
BROADCAST_BYTES = 10 * 1024 * 1024


def _z(c: str) -> Column:
    """A metric with NULL read as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def with_task_measures(tasks: DataFrame) -> DataFrame:
    """Adds bytes_read (input plus shuffle read) and spill_bytes (memory plus disk), NULL as 0."""
    return tasks.withColumns({
        "bytes_read": _z("input_bytes") + _z("shuffle_read_bytes"),
        "spill_bytes": _z("memory_spill_bytes") + _z("disk_spill_bytes"),
    })


def succeeded(tasks: DataFrame) -> DataFrame:
    return with_task_measures(tasks.where(F.col("succeeded")))


def _zero_long(c: str) -> Column:
    """A summed column as bigint, 0 where there was nothing to sum."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _tail_ratio(mx: Column, median: Column, mean: Column) -> Column:
    """max / median, or max / mean where the median is 0; NULL when both are 0."""
    return F.when(median == 0, safe_ratio(mx, mean)).otherwise(safe_ratio(mx, median))


# --- per-stage task statistics ------------------------------------------------------

def task_distribution(tasks: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Min, quartiles, max and mean per stage attempt for each task metric (succeeded tasks).

    Exact quartiles interpolate linearly between neighbouring values. With ``exact=False`` the
    quartiles come from a bounded-memory sketch and are actual metric values.
    """
    t = succeeded(tasks).select(*STAGE_KEY, *[_z(m).cast("double").alias(m) for m in METRICS])
    long = t.unpivot(STAGE_KEY, METRICS, "metric", "value")
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile("value", qs) if exact else F.percentile_approx("value", qs, accuracy)
    stats = long.groupBy(*STAGE_KEY, "metric").agg(
        F.count(F.lit(1)).alias("tasks"), F.min("value").alias("min_value"), q.alias("_q"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))
    return stats.select(*STAGE_KEY, "metric", "tasks", "min_value",
                        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
                        F.col("_q")[2].cast("double").alias("p75"), "max_value", "mean_value")


def stage_task_stats(tasks: DataFrame) -> DataFrame:
    """Per stage attempt over succeeded tasks: the figures skew and shape checks need."""
    t = succeeded(tasks)
    slowest = F.struct(F.col("duration_ms"), -F.col("partition_id"))
    heaviest = F.struct(F.col("bytes_read"), -F.col("partition_id"))
    return t.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("bytes_read") > 0).alias("nonempty_tasks"),
        F.max("duration_ms").alias("max_ms"),
        F.percentile("duration_ms", 0.5).alias("median_ms"),
        F.avg("duration_ms").alias("mean_ms"),
        F.max("bytes_read").alias("max_bytes"),
        F.percentile("bytes_read", 0.5).alias("median_bytes"),
        F.avg("bytes_read").alias("mean_bytes"),
        F.sum("bytes_read").alias("total_bytes"),
        F.max_by("partition_id", heaviest).alias("hot_partition"),
        F.max_by("bytes_read", slowest).alias("slowest_bytes"),
        F.count_if((_z("memory_spill_bytes") > 0) | (_z("disk_spill_bytes") > 0)).alias("spill_tasks"),
        F.sum(_z("gc_ms")).alias("gc_sum"),
        F.sum(_z("fetch_wait_ms")).alias("fetch_wait_sum"),
        F.sum(_z("run_ms")).alias("run_sum"),
    )


def detect_skew(tasks: DataFrame) -> DataFrame:
    """Max-to-median and max-to-mean ratios of time and data per stage attempt, and the hot partition."""
    s = stage_task_stats(tasks)
    time_tail = _tail_ratio(F.col("max_ms"), F.col("median_ms"), F.col("mean_ms"))
    bytes_tail = _tail_ratio(F.col("max_bytes"), F.col("median_bytes"), F.col("mean_bytes"))
    skewed = F.coalesce(time_tail >= SKEW_RATIO, F.lit(False)) | F.coalesce(bytes_tail >= SKEW_RATIO, F.lit(False))
    return s.select(
        *STAGE_KEY, "tasks", "nonempty_tasks", "max_ms", "median_ms", "mean_ms",
        safe_ratio("max_ms", "median_ms").alias("time_max_over_median"),
        safe_ratio("max_ms", "mean_ms").alias("time_max_over_mean"),
        "max_bytes", "median_bytes", "mean_bytes",
        safe_ratio("max_bytes", "median_bytes").alias("bytes_max_over_median"),
        safe_ratio("max_bytes", "mean_bytes").alias("bytes_max_over_mean"),
        "hot_partition",
        safe_ratio("max_bytes", "total_bytes").alias("hot_share"),
        skewed.alias("skewed"))


def classify_task_shape(tasks: DataFrame) -> DataFrame:
    """``long_tail`` (as ``skew`` or ``straggler``), ``pressure`` or ``balanced`` per stage attempt.

    A slow task that read nothing is a straggler.
    """
    s = stage_task_stats(tasks)
    long_tail = _tail_ratio(F.col("max_ms"), F.col("median_ms"), F.col("mean_ms")) >= SKEW_RATIO
    pressure = ((F.col("spill_tasks") * 2 >= F.col("tasks"))
                | (F.col("gc_sum") >= 0.1 * F.col("run_sum"))
                | (F.col("fetch_wait_sum") >= 0.1 * F.col("run_sum")))
    typical_bytes = F.when(F.col("median_bytes") == 0, F.col("mean_bytes")).otherwise(F.col("median_bytes"))
    shape = (F.when(F.coalesce(long_tail, F.lit(False)), "long_tail")
             .when(pressure, "pressure").otherwise("balanced"))
    tail = F.when(shape == "long_tail",
                  F.when((F.col("slowest_bytes") > 0) & (F.col("slowest_bytes") >= SKEW_RATIO * typical_bytes), "skew").otherwise("straggler"))
    return s.select(*STAGE_KEY, shape.alias("shape"), tail.alias("tail"))


def stage_pressure(tasks: DataFrame) -> DataFrame:
    """Spill, spilling-task share, shuffle per task, scheduler delay and overhead shares per stage attempt."""
    t = succeeded(tasks)
    return t.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(_z("memory_spill_bytes")).cast("long").alias("memory_spill_bytes"),
        F.sum(_z("disk_spill_bytes")).cast("long").alias("disk_spill_bytes"),
        (F.count_if(F.col("spill_bytes") > 0) / F.count(F.lit(1))).alias("spill_task_share"),
        F.avg(_z("shuffle_read_bytes")).alias("shuffle_read_per_task"),
        F.avg(_z("duration_ms") - _z("run_ms") - _z("deserialize_ms")).alias("scheduler_delay_ms"),
        safe_ratio(F.sum(_z("gc_ms")), F.sum(_z("run_ms"))).alias("gc_share"),
        safe_ratio(F.sum(_z("fetch_wait_ms")), F.sum(_z("run_ms"))).alias("fetch_wait_share"),
        safe_ratio(F.sum(_z("cpu_ms")), F.sum(_z("run_ms"))).alias("cpu_share"),
    )


def straggler_hosts(tasks: DataFrame, min_tasks: int = 5, ratio: float = 5.0, most_bytes: float = 2.0, least_excess: float = 2.0) -> DataFrame:
    """Hosts whose tasks are slow without reading more, against what their share of the tasks would bring.

    The expected number is summed per stage attempt, so a host is not blamed for having worked on a bad stage.
    """
    t = succeeded(tasks).select(*STAGE_KEY, "host", "duration_ms", "bytes_read")
    typical = t.groupBy(*STAGE_KEY).agg(F.count("*").alias("_n"), F.percentile("duration_ms", 0.5).alias("_ms"), F.percentile("bytes_read", 0.5).alias("_bytes"))
    slow = (F.col("duration_ms") >= ratio * F.col("_ms")) & (F.col("bytes_read") <= most_bytes * F.col("_bytes"))
    per_host = t.join(typical.where((F.col("_n") >= min_tasks) & (F.col("_ms") > 0)), STAGE_KEY).groupBy(*STAGE_KEY, "_n", "host").agg(
        F.count("*").alias("_tasks"), F.count_if(slow).alias("_slow"))
    share = F.sum("_slow").over(Window.partitionBy(*STAGE_KEY)) * F.col("_tasks") / F.col("_n")
    hosts = per_host.withColumn("_expected", share).where("host IS NOT NULL").groupBy("host").agg(
        F.sum("_tasks").alias("tasks"), F.sum("_slow").alias("stragglers"), F.count_if(F.col("_slow") > 0).alias("stages"), F.sum("_expected").alias("expected"))
    marked = hosts.withColumn("excess", safe_ratio("stragglers", "expected"))
    return marked.withColumn("slow_host", F.coalesce((F.col("excess") >= least_excess) & (F.col("stages") >= 2), F.lit(False)))


def straggler_tasks(tasks: DataFrame, min_tasks: int = 5, ratio: float = 5.0) -> DataFrame:
    """Tasks at least ``ratio`` times slower than their stage attempt's median task."""
    t = succeeded(tasks)
    stats = t.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile("duration_ms", 0.5).alias("stage_median_ms"),
        F.percentile("bytes_read", 0.5).alias("_median_bytes"))
    stats = stats.where((F.col("_n") >= min_tasks) & (F.col("stage_median_ms") > 0))
    joined = t.join(stats, STAGE_KEY)
    return joined.where(F.col("duration_ms") >= ratio * F.col("stage_median_ms")).select(
        "app_id", "task_id", "stage_id", "stage_attempt", "partition_id", "executor_id", "host", "duration_ms",
        "stage_median_ms", (F.col("duration_ms") / F.col("stage_median_ms")).alias("ratio"),
        safe_ratio("bytes_read", "_median_bytes").alias("bytes_ratio"))


def retry_cost(tasks: DataFrame) -> DataFrame:
    """Failed and repeated task attempts per stage (across stage attempts) and their time."""
    failed = ~F.coalesce(F.col("succeeded"), F.lit(False))
    per_partition = tasks.groupBy("app_id", "stage_id", "stage_attempt", "partition_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(failed).alias("failed"),
        F.sum(F.when(failed, _z("duration_ms")).otherwise(0)).alias("failed_ms"),
        F.sum(_z("duration_ms")).alias("all_ms"))
    per_stage = per_partition.groupBy("app_id", "stage_id").agg(
        F.count_distinct("stage_attempt").alias("stage_attempts"),
        F.sum("rows").cast("long").alias("task_rows"),
        F.sum("failed").cast("long").alias("failed_tasks"),
        F.count_if(F.col("rows") > 1).alias("retried_partitions"),
        F.sum("failed_ms").cast("long").alias("failed_ms"),
        F.sum("all_ms").alias("_all_ms"))
    return per_stage.where((F.col("failed_tasks") > 0) | (F.col("stage_attempts") > 1)).select(
        "app_id", "stage_id", "stage_attempts", "task_rows", "failed_tasks", "retried_partitions", "failed_ms",
        safe_ratio("failed_ms", "_all_ms").alias("failed_share"))


def host_failure_hotspots(tasks: DataFrame) -> DataFrame:
    """Per host across applications: tasks, failures, executor losses and GC share."""
    failed = ~F.coalesce(F.col("succeeded"), F.lit(False))
    return tasks.groupBy("host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(failed).alias("failed_tasks"),
        (F.count_if(failed) / F.count(F.lit(1))).alias("failure_rate"),
        F.count_if(F.col("end_reason") == "ExecutorLostFailure").alias("executor_lost"),
        F.count_distinct("app_id").alias("apps"),
        safe_ratio(F.sum(_z("gc_ms")), F.sum(_z("run_ms"))).alias("gc_share"))


def task_failure_reasons(tasks: DataFrame, apps: DataFrame) -> DataFrame:
    """Failed task rows per (job name, failure reason), with applications affected and time lost."""
    failed = tasks.where(~F.coalesce(F.col("succeeded"), F.lit(False)))
    per_app = failed.groupBy("app_id", "end_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_z("duration_ms")).alias("ms"))
    return (per_app.join(apps.select("app_id", "app_name"), "app_id")
            .groupBy("app_name", "end_reason").agg(
                F.sum("n").cast("long").alias("failed_tasks"),
                F.count_distinct("app_id").alias("apps"),
                F.sum("ms").cast("long").alias("lost_ms")))


# --- application, job and stage summaries ---------------------------------------------

def _task_sums(tasks: DataFrame, keys: list[str]) -> DataFrame:
    failed = ~F.coalesce(F.col("succeeded"), F.lit(False))
    return tasks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(failed).alias("failed_tasks"),
        F.sum("run_ms").alias("run_ms"),
        F.sum("input_bytes").alias("input_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
        F.sum(_z("duration_ms")).alias("busy_ms"))


def app_summary(apps: DataFrame, jobs: DataFrame, stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per application: duration, job, stage and task counts, failures, run time, I/O and spill."""
    j = jobs.groupBy("app_id").agg(F.count(F.lit(1)).alias("jobs"))
    s = stages.groupBy("app_id").agg(F.count_distinct("stage_id").alias("stages"))
    t = _task_sums(tasks, ["app_id"])
    return (apps.select("app_id", "app_name", "start_ms", "duration_ms")
            .join(j, "app_id", "left").join(s, "app_id", "left").join(t, "app_id", "left")
            .select("app_id", "app_name", "start_ms", "duration_ms", _zero_long("jobs"), _zero_long("stages"), _zero_long("tasks"),
                    _zero_long("failed_tasks"), _zero_long("run_ms"), _zero_long("input_bytes"), _zero_long("shuffle_read_bytes"),
                    _zero_long("shuffle_write_bytes"), _zero_long("memory_spill_bytes"), _zero_long("disk_spill_bytes")))


def _job_stages(jobs: DataFrame) -> DataFrame:
    """(app_id, job_id, stage_id) for each distinct stage id a job lists."""
    return jobs.select("app_id", "job_id", F.explode(F.array_distinct("stage_ids")).alias("stage_id"))


def job_summary(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per job: description, duration, distinct stages and the task rows of those stages."""
    per_stage = _task_sums(tasks, ["app_id", "stage_id"]).select("app_id", "stage_id", "tasks", "failed_tasks")
    counts = (_job_stages(jobs).join(per_stage, ["app_id", "stage_id"], "left")
              .groupBy("app_id", "job_id").agg(F.sum("tasks").alias("tasks"), F.sum("failed_tasks").alias("failed_tasks")))
    return jobs.join(counts, ["app_id", "job_id"], "left").select(
        "app_id", "job_id", "description", "duration_ms",
        F.size(F.array_distinct(F.coalesce("stage_ids", F.array().cast("array<int>")))).cast("int").alias("stages"),
        F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"),
        F.coalesce("failed_tasks", F.lit(0)).cast("long").alias("failed_tasks"))


def rank_stages(stages: DataFrame, tasks: DataFrame, apps: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest stage attempts of each application with tasks, shuffle, spill and share of the run."""
    w = Window.partitionBy("app_id").orderBy(F.col("duration_ms").desc_nulls_last(), "stage_id", "stage_attempt")
    top = stages.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    t = _task_sums(tasks, STAGE_KEY)
    return (top.join(t, STAGE_KEY, "left").join(apps.select("app_id", F.col("duration_ms").alias("_app_ms")), "app_id", "left")
            .select("app_id", F.col("rank").cast("int"), "stage_id", "stage_attempt", "name", "duration_ms",
                    _zero_long("tasks"), _zero_long("shuffle_read_bytes"), _zero_long("shuffle_write_bytes"),
                    _zero_long("memory_spill_bytes"), _zero_long("disk_spill_bytes"),
                    safe_ratio("duration_ms", "_app_ms").alias("share")))


def executor_usage(executors: DataFrame, tasks: DataFrame, apps: DataFrame) -> DataFrame:
    """Per executor: load, GC, shuffle, failures, and busy time over its core time."""
    per_exec = tasks.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(~F.coalesce(F.col("succeeded"), F.lit(False))).alias("failed_tasks"),
        F.sum(_z("duration_ms")).alias("busy_ms"),
        F.sum(_z("gc_ms")).alias("gc_ms"),
        F.sum(_z("shuffle_read_bytes")).alias("shuffle_read_bytes"),
        F.sum(_z("shuffle_write_bytes")).alias("shuffle_write_bytes"))
    app_end = (apps.select("app_id", "end_ms")
               .join(tasks.groupBy("app_id").agg(F.max("finish_ms").alias("_last_finish")), "app_id", "full"))
    life_end = F.coalesce("removed_ms", "end_ms", "_last_finish")
    core_ms = (F.col("total_cores") * (life_end - F.col("added_ms"))).cast("long")
    return (executors.join(per_exec, ["app_id", "executor_id"], "left").join(app_end, "app_id", "left")
            .select("app_id", "executor_id", "host", "total_cores", _zero_long("tasks"), _zero_long("failed_tasks"),
                    _zero_long("busy_ms"), _zero_long("gc_ms"), _zero_long("shuffle_read_bytes"), _zero_long("shuffle_write_bytes"),
                    core_ms.alias("core_ms"))
            .withColumn("utilization", F.when(F.col("core_ms") > 0, F.col("busy_ms") / F.col("core_ms"))))


def cores_at(points: DataFrame, executors: DataFrame, at: str) -> DataFrame:
    """Adds ``cores_available``: cores of the application's executors alive at time column ``at``.

    Executors coming and going are changes in the number of cores, and a running sum over time adds
    them up, so points and executors are never paired. At equal times, changes count first.
    """
    came = F.struct(F.col("added_ms").alias("at"), F.col("total_cores").alias("change"))
    gone = F.struct(F.greatest("added_ms", F.col("removed_ms")).alias("at"), (-F.col("total_cores")).alias("change"))
    known = executors.where("added_ms IS NOT NULL").withColumn("_gone", F.when(F.col("removed_ms").isNotNull(), gone))
    changes = known.select("app_id", F.explode(F.array(came, "_gone")).alias("_x")).where("_x IS NOT NULL").select(
        "app_id", F.col("_x.at").alias("_at"), F.col("_x.change").alias("_change"))
    events = points.withColumns({"_at": F.col(at).cast("long"), "_point": F.lit(1)}).unionByName(
        changes.withColumn("_point", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("app_id").orderBy("_at", "_point").rowsBetween(Window.unboundedPreceding, 0)
    cores = F.when(F.col("_at").isNull(), 0).otherwise(F.coalesce(F.sum("_change").over(so_far), F.lit(0))).cast("long")
    return events.withColumn("cores_available", cores).where("_point = 1").select(*points.columns, "cores_available")


def underparallel_stages(stages: DataFrame, executors: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stage attempts that ran fewer tasks than the cores alive when they were submitted."""
    points = stages.select(*STAGE_KEY, "num_tasks", "submission_ms", "duration_ms")
    with_cores = cores_at(points, executors, "submission_ms")
    busy = tasks.groupBy(*STAGE_KEY).agg(F.sum(_z("duration_ms")).alias("_busy"))
    idle = 1 - F.coalesce(F.col("_busy"), F.lit(0)) / (F.col("cores_available") * F.col("duration_ms"))
    return (with_cores.where(F.col("num_tasks") < F.col("cores_available"))
            .join(busy, STAGE_KEY, "left")
            .select(*STAGE_KEY, "num_tasks", "cores_available", "duration_ms",
                    F.when(F.col("duration_ms") != 0, idle).alias("idle_share")))


def executor_timeline_concurrency(tasks: DataFrame, executors: DataFrame) -> DataFrame:
    """Per application and minute: busy task time, cores alive at the minute's start, and utilization."""
    minute = 60000
    t = tasks.select("app_id", "launch_ms", "finish_ms").where(
        F.col("launch_ms").isNotNull() & F.col("finish_ms").isNotNull())
    first = F.floor(F.col("launch_ms") / minute)
    last = F.greatest(first, F.floor((F.col("finish_ms") - 1) / minute))
    spans = t.select("app_id", "launch_ms", "finish_ms",
                     F.explode(F.sequence(first, last)).alias("minute_index"))
    overlap = (F.least(F.col("finish_ms"), (F.col("minute_index") + 1) * minute)
               - F.greatest(F.col("launch_ms"), F.col("minute_index") * minute))
    busy = spans.groupBy("app_id", "minute_index").agg(
        F.sum(F.greatest(overlap, F.lit(0))).cast("long").alias("busy_ms"))
    bounds = t.groupBy("app_id").agg(F.floor(F.min("launch_ms") / minute).alias("_lo"),
                                     F.floor(F.max("finish_ms") / minute).alias("_hi"))
    minutes = bounds.select("app_id", F.explode(F.sequence("_lo", F.greatest("_lo", "_hi"))).alias("minute_index"))
    points = minutes.withColumn("_start", F.col("minute_index") * minute)
    with_cores = cores_at(points, executors, "_start")
    return (with_cores.join(busy, ["app_id", "minute_index"], "left")
            .select("app_id", F.col("minute_index").cast("long"),
                    F.coalesce("busy_ms", F.lit(0)).cast("long").alias("busy_ms"),
                    F.col("cores_available").alias("cores"))
            .withColumn("utilization", F.when(F.col("cores") != 0, F.col("busy_ms") / (F.col("cores") * minute))))


# --- plans ------------------------------------------------------------------------

# The count is the last argument, and no later part of an exchange's text has the same form.
_HASH_PARTS = r"(?s)hashpartitioning\(.*,\s*(\d+)\)"
_ROUND_ROBIN_PARTS = r"RoundRobinPartitioning\((\d+)\)"


def _in_preorder(value: Column) -> Column:
    """Collect ``value`` per group ordered by node_id (nodes are numbered in pre-order)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col("node_id").alias("k"), value.alias("v")))),
                       lambda x: x["v"])


def plan_operators(plan_nodes: DataFrame) -> DataFrame:
    """Exchanges, their partition counts, broadcasts and join strategies per SQL execution."""
    name, text = F.col("node_name"), F.col("simple_string")
    parts = F.coalesce(F.regexp_extract(text, _HASH_PARTS, 1), F.lit(""))
    rr = F.coalesce(F.regexp_extract(text, _ROUND_ROBIN_PARTS, 1), F.lit(""))
    n = F.when(parts != "", parts).when(rr != "", rr).cast("int")
    is_join = name.endswith("Join") | (name == "CartesianProduct")
    grouped = plan_nodes.groupBy("app_id", "execution_id").agg(
        F.max("description").alias("description"),
        F.count_if(name == "Exchange").cast("int").alias("exchanges"),
        F.filter(_in_preorder(F.when(name == "Exchange", F.struct(n.alias("n")))), lambda x: x.isNotNull()).alias("_ex"),
        F.count_if(name == "BroadcastExchange").cast("int").alias("broadcast_exchanges"),
        F.filter(_in_preorder(F.when(is_join, name)), lambda x: x.isNotNull()).alias("joins"),
        F.coalesce(F.max(text == "Coalesce 1"), F.lit(False)).alias("single_partition"))
    return grouped.select("app_id", "execution_id", "description", "exchanges",
                          F.transform("_ex", lambda x: x["n"]).alias("exchange_partitions"),
                          "broadcast_exchanges", "joins", "single_partition")


def _stage_shuffle_writes(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per SQL execution and stage attempt: summed shuffle bytes written by its tasks."""
    exec_stages = (_job_stages(jobs.where(F.col("sql_execution_id").isNotNull()))
                   .join(jobs.select("app_id", "job_id", "sql_execution_id"), ["app_id", "job_id"])
                   .select("app_id", F.col("sql_execution_id").alias("execution_id"), "stage_id").distinct())
    writes = tasks.groupBy(*STAGE_KEY).agg(F.sum(_z("shuffle_write_bytes")).alias("written"))
    return exec_stages.join(writes, ["app_id", "stage_id"])


def missed_broadcast_joins(plan_nodes: DataFrame, jobs: DataFrame, tasks: DataFrame,
                           threshold: int = BROADCAST_BYTES) -> DataFrame:
    """SQL executions whose sort-merge join had a shuffled input small enough to broadcast."""
    smj = plan_nodes.groupBy("app_id", "execution_id").agg(
        F.count_if(F.col("node_name") == "SortMergeJoin").cast("int").alias("smj_nodes"))
    maps = (_stage_shuffle_writes(jobs, tasks).where(F.col("written") > 0)
            .groupBy("app_id", "execution_id").agg(
                F.count(F.lit(1)).alias("_maps"),
                F.min("written").cast("long").alias("small_side_bytes"),
                F.max("written").cast("long").alias("large_side_bytes")))
    return (smj.where(F.col("smj_nodes") > 0).join(maps, ["app_id", "execution_id"])
            .where(F.col("_maps") >= 2)
            .select("app_id", "execution_id", "smj_nodes", "small_side_bytes", "large_side_bytes",
                    (F.col("small_side_bytes") <= threshold).alias("missed")))


def sql_execution_summary(executions: DataFrame, jobs: DataFrame, tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """Per SQL execution: description, duration, jobs, distinct stages, task rows and exchanges."""
    ex_jobs = jobs.where(F.col("sql_execution_id").isNotNull()).select(
        "app_id", F.col("sql_execution_id").alias("execution_id"), "job_id", "stage_ids")
    job_counts = ex_jobs.groupBy("app_id", "execution_id").agg(F.count(F.lit(1)).alias("jobs"))
    ex_stages = ex_jobs.select("app_id", "execution_id", F.explode("stage_ids").alias("stage_id")).distinct()
    per_stage = tasks.groupBy("app_id", "stage_id").agg(F.count(F.lit(1)).alias("_t"))
    stage_counts = (ex_stages.join(per_stage, ["app_id", "stage_id"], "left")
                    .groupBy("app_id", "execution_id").agg(
                        F.count(F.lit(1)).alias("stages"), F.sum(F.coalesce("_t", F.lit(0))).alias("tasks")))
    return (executions.join(job_counts, ["app_id", "execution_id"], "left")
            .join(stage_counts, ["app_id", "execution_id"], "left")
            .join(operators.select("app_id", "execution_id", "exchanges"), ["app_id", "execution_id"], "left")
            .select("app_id", "execution_id", "description", "start_ms", "end_ms", "duration_ms",
                    _zero_long("jobs"), _zero_long("stages"), _zero_long("tasks"),
                    F.coalesce("exchanges", F.lit(0)).cast("int").alias("exchanges")))


# --- runs over time ---------------------------------------------------------------

def run_regressions(summary: DataFrame, n: int = 3, factor: float = 2.0) -> DataFrame:
    """Runs at least ``factor`` times slower than the mean of the ``n`` runs before them."""
    done = summary.where(F.col("duration_ms").isNotNull())
    w = Window.partitionBy("app_name").orderBy("start_ms", "app_id")
    prior = w.rowsBetween(-n, -1)
    with_base = done.select(
        "app_id", "app_name", "start_ms", "duration_ms", "input_bytes",
        F.count(F.lit(1)).over(prior).alias("_n"),
        F.avg("duration_ms").over(prior).alias("baseline_ms"),
        F.avg("input_bytes").over(prior).alias("_base_input"))
    return with_base.where(F.col("_n") >= n).select(
        "app_id", "app_name", "start_ms", "duration_ms", "baseline_ms",
        safe_ratio("duration_ms", "baseline_ms").alias("slowdown"), "input_bytes",
        safe_ratio("input_bytes", "_base_input").alias("input_change"),
        (safe_ratio("duration_ms", "baseline_ms") >= factor).alias("regressed"))


def monthly_run_trend(summary: DataFrame) -> DataFrame:
    """Per job name and UTC calendar month of the start: runs, durations, input, shuffle and spill."""
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("start_ms") / 86400000).cast("int")), "yyyy-MM")
    return summary.groupBy("app_name", month.alias("run_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("duration_ms").alias("completed_runs"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.avg("input_bytes").alias("mean_input_bytes"),
        F.avg("shuffle_read_bytes").alias("mean_shuffle_read_bytes"),
        F.sum(F.col("memory_spill_bytes") + F.col("disk_spill_bytes")).cast("long").alias("total_spill_bytes"))


def placed_stages(stages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Last attempts of completed stages with their job's ``description`` and their ``stage_index`` among its stages."""
    last = Window.partitionBy("app_id", "stage_id").orderBy(F.col("stage_attempt").desc())
    final = stages.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).drop("_r")
    described = final.join(jobs.select("app_id", "job_id", "description"), ["app_id", "job_id"])
    pos = Window.partitionBy("app_id", "description").orderBy("job_id", "stage_id")
    return described.withColumn("stage_index", F.row_number().over(pos).cast("int"))


def spill_growth(summary: DataFrame, stages: DataFrame, jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Spill and shuffle per task of each stage of each completed run, beside the last earlier run that had the stage.

    A run that lacks a stage is passed over, so the comparison never breaks off.
    """
    runs = summary.where(F.col("duration_ms").isNotNull()).select("app_id", "app_name", "start_ms", "input_bytes", F.col("duration_ms").alias("_run_ms"))
    per_task = succeeded(tasks).groupBy(*STAGE_KEY).agg(
        F.count("*").alias("tasks"), F.avg("spill_bytes").alias("spill_per_task"), F.avg(_z("shuffle_read_bytes")).alias("shuffle_per_task"))
    found = placed_stages(stages, jobs).join(runs, "app_id").join(per_task, STAGE_KEY, "left")
    earlier = Window.partitionBy("app_name", "description", "stage_index").orderBy("start_ms", "app_id")
    before = {f"previous_{c}": F.lag(c).over(earlier) for c in ("app_id", "input_bytes", "spill_per_task", "shuffle_per_task")}
    began = (F.col("spill_per_task") > 0) & (F.col("previous_spill_per_task") == 0)
    return found.withColumns(before).select(
        "app_id", "app_name", "start_ms", "description", "stage_index", "stage_id", "input_bytes", _zero_long("tasks"), "spill_per_task",
        "shuffle_per_task", safe_ratio("duration_ms", "_run_ms").alias("share"), *before, F.coalesce(began, F.lit(False)).alias("began_spilling"))


PAIR = ["app_name", "before", "after"]


def compare_runs(stages: DataFrame, jobs: DataFrame, tasks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stage-by-stage change between the ``before`` and ``after`` application of each of ``pairs`` (app_name, before, after).

    Stage ids differ between runs, so stages match on (job description, position), the
    position ordering the completed stages (last attempt) of the run's jobs with that
    description by (job_id, stage_id). Jobs without a description match each other.
    """
    figures = (stage_task_stats(tasks)
               .join(stage_pressure(tasks).select(*STAGE_KEY, "shuffle_read_per_task",
                                                  (F.col("memory_spill_bytes") + F.col("disk_spill_bytes")).alias("spill_bytes")),
                     STAGE_KEY)
               .select(*STAGE_KEY, "tasks", "spill_bytes", "shuffle_read_per_task",
                       safe_ratio("max_ms", "median_ms").alias("max_over_median")))
    side = placed_stages(stages, jobs).join(figures, STAGE_KEY, "left").select(
        "app_id", "description", "stage_index", "stage_id", "duration_ms", "tasks", "spill_bytes",
        F.col("shuffle_read_per_task").alias("shuffle_per_task"), "max_over_median")

    def one(role: str) -> DataFrame:
        picked = side.join(pairs.select("app_name", "before", "after", F.col(role).alias("app_id")), "app_id")
        return picked.select(*PAIR, "description", "stage_index",
                             *[F.col(c).alias(f"{role}_{c}") for c in
                               ("stage_id", "duration_ms", "tasks", "spill_bytes", "shuffle_per_task",
                                "max_over_median")])

    before, after = one("before").alias("b"), one("after").alias("a")
    key = [*PAIR, "description", "stage_index"]
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in key]
    app_name, before_id, after_id, *stage = [F.coalesce(f"b.{c}", f"a.{c}").alias(c) for c in key]
    return before.join(after, same, "full").select(
        app_name, before_id.alias("before_app_id"), after_id.alias("after_app_id"), *stage,
        F.col("before_stage_id"), F.col("after_stage_id"),
        F.col("before_duration_ms").alias("before_ms"), F.col("after_duration_ms").alias("after_ms"),
        F.col("before_tasks").cast("long"), F.col("after_tasks").cast("long"),
        F.col("before_spill_bytes").cast("long"), F.col("after_spill_bytes").cast("long"),
        "before_shuffle_per_task", "after_shuffle_per_task", "before_max_over_median", "after_max_over_median",
        F.when(F.col("after_duration_ms") != 0, safe_ratio("before_duration_ms", "after_duration_ms")).alias("speedup"))


def explain_regressions(summary: DataFrame, stages: DataFrame, jobs: DataFrame, tasks: DataFrame, n: int = 3, factor: float = 2.0) -> DataFrame:
    """For each regressed run, the stage that took the most time more than in the fastest of the ``n`` runs before it.

    Runs are those that :func:`run_regressions` marks; stages match as in :func:`compare_runs`. A run without a
    completed stage keeps its row with NULL stage columns.
    """
    runs = Window.partitionBy("app_name").orderBy("start_ms", "app_id")
    numbered = summary.where(F.col("duration_ms").isNotNull()).withColumn("_place", F.row_number().over(runs))
    earlier = F.collect_list(F.struct("duration_ms", -F.col("_place"), "app_id")).over(runs.rowsBetween(-n, -1))
    fastest = numbered.select(F.col("app_id").alias("after"), F.array_min(earlier).alias("_fast"))
    slow = (run_regressions(summary, n, factor).where("regressed").withColumnRenamed("app_id", "after").join(fastest, "after")
            .select("app_name", F.col("_fast.app_id").alias("before"), "after", "slowdown", "input_change",
                    (F.col("duration_ms") - F.col("_fast.duration_ms")).alias("_slower_ms")))
    compared = compare_runs(stages, jobs, tasks, slow.select(*PAIR)).where(F.col("after_stage_id").isNotNull())
    extra = _z("after_ms") - _z("before_ms")
    worst = compared.groupBy(F.col("after_app_id").alias("after")).agg(
        F.min(F.struct((-extra).alias("_order"), F.col("after_stage_id").alias("stage_id"), "description", "stage_index", extra.alias("extra_ms"),
                       "before_ms", "after_ms", "before_spill_bytes", "after_spill_bytes", "before_shuffle_per_task", "after_shuffle_per_task")).alias("s"))
    attempts = stages.groupBy("app_id", "stage_id").agg(F.max("stage_attempt").alias("stage_attempt"))
    shapes = classify_task_shape(tasks).join(attempts, STAGE_KEY).select(F.col("app_id").alias("after"), "stage_id", "shape", "tail")
    found = slow.join(worst.select("after", "s.*"), "after", "left").join(shapes, ["after", "stage_id"], "left")
    return found.select(
        F.col("after").alias("app_id"), "app_name", "slowdown", "input_change", F.col("before").alias("fast_app_id"), "description", "stage_index",
        "stage_id", "extra_ms", safe_ratio("extra_ms", "_slower_ms").alias("extra_share"), "before_ms", "after_ms", "before_spill_bytes",
        "after_spill_bytes", "before_shuffle_per_task", "after_shuffle_per_task", "shape", "tail")


def slowest_and_fastest_runs(apps: DataFrame) -> DataFrame:
    """For each job name with two or more completed runs: its slowest run (before) and fastest (after)."""
    done = apps.where(F.col("duration_ms").isNotNull())
    return (done.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("app_id", F.struct("duration_ms", "start_ms", "app_id")).alias("before"),
        F.min_by("app_id", F.struct("duration_ms", "start_ms", "app_id")).alias("after"))
        .where(F.col("_n") >= 2).select(*PAIR))


def diagnose_stages(apps: DataFrame, jobs: DataFrame, stages: DataFrame, tasks: DataFrame,
                    executors: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """One cause and one suggested change for each application's longest stage, when two clues agree."""
    top = rank_stages(stages, tasks, apps, 1).select(*STAGE_KEY, "shuffle_read_bytes")
    shape = classify_task_shape(tasks)
    pressure = stage_pressure(tasks).select(*STAGE_KEY, "spill_task_share")
    skew = detect_skew(tasks).select(*STAGE_KEY, "hot_share")
    missed = (missed_broadcast_joins(plan_nodes, jobs, tasks).where("missed")
              .select("app_id", F.col("execution_id").alias("sql_execution_id"), F.lit(True).alias("_missed")))
    stage_exec = (stages.select(*STAGE_KEY, "job_id", "num_tasks")
                  .join(jobs.select("app_id", "job_id", "sql_execution_id"), ["app_id", "job_id"], "left")
                  .join(missed, ["app_id", "sql_execution_id"], "left"))
    under = underparallel_stages(stages, executors, tasks).select(*STAGE_KEY, "idle_share")
    f = (top.join(shape, STAGE_KEY, "left").join(pressure, STAGE_KEY, "left").join(skew, STAGE_KEY, "left")
         .join(stage_exec, STAGE_KEY, "left").join(under, STAGE_KEY, "left"))
    rules = [
        ((F.col("shape") == "pressure") & (F.col("spill_task_share") >= 0.5),
         "too_few_partitions", "raise shuffle partitions"),
        ((F.col("shape") == "long_tail") & (F.col("tail") == "skew") & (F.col("hot_share") >= 0.5),
         "hot_key", "salt the hot key"),
        (F.col("_missed") & (F.col("shuffle_read_bytes") > 0), "missed_broadcast", "broadcast the small side"),
        ((F.col("num_tasks") == 1) & (F.col("idle_share") >= 0.5), "serial_write", "write with more tasks"),
    ]
    cause = change = None
    for cond, c, ch in reversed(rules):
        ok = F.coalesce(cond, F.lit(False))
        cause = F.when(ok, F.lit(c)) if cause is None else F.when(ok, F.lit(c)).otherwise(cause)
        change = F.when(ok, F.lit(ch)) if change is None else F.when(ok, F.lit(ch)).otherwise(change)
    return (f.select(*STAGE_KEY, cause.alias("cause"), change.alias("change"))
            .where(F.col("cause").isNotNull()))


def _final_attempts(stages: DataFrame) -> DataFrame:
    last = Window.partitionBy("app_id", "stage_id").orderBy(F.col("stage_attempt").desc())
    return stages.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).drop("_r")


def stage_critical_path(jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Per job, the chain of dependent stages with the greatest summed duration.

    A dynamic program over the stage graph: round r knows, for every stage, the best chain
    of at most r stages ending there (largest sum, then smallest id list), and extends all of
    them by one dependency link at once. It stops when a round changes nothing, so it takes as
    many rounds as the longest chain. Each round's table is checkpointed to the session's
    checkpoint folder, which keeps the plan from growing with the number of rounds.
    """
    checkpoint_root(stages.sparkSession)
    final = _final_attempts(stages).select("app_id", "stage_id", F.coalesce("duration_ms", F.lit(0)).alias("dur"),
                                           "parent_ids")
    members = _job_stages(jobs).join(final, ["app_id", "stage_id"])
    edges = (members.select("app_id", "job_id", "stage_id", F.explode("parent_ids").alias("parent"))
             .join(members.select("app_id", "job_id", F.col("stage_id").alias("parent")), ["app_id", "job_id", "parent"]))
    has_parent = edges.select("app_id", "job_id", "stage_id").distinct()
    best = (members.join(has_parent, ["app_id", "job_id", "stage_id"], "left_anti")
            .select("app_id", "job_id", "stage_id", F.array("stage_id").alias("path"), F.col("dur").alias("total"))
            .checkpoint())
    edges, durations = edges.checkpoint(), members.select("app_id", "job_id", "stage_id", "dur").checkpoint()
    pick = Window.partitionBy("app_id", "job_id", "stage_id").orderBy(F.col("total").desc(), F.col("path").asc())
    while True:
        grown = (best.withColumnRenamed("stage_id", "parent").join(edges, ["app_id", "job_id", "parent"])
                 .join(durations, ["app_id", "job_id", "stage_id"])
                 .select("app_id", "job_id", "stage_id", F.concat("path", F.array("stage_id")).alias("path"),
                         (F.col("total") + F.col("dur")).alias("total")))
        nxt = (best.unionByName(grown).withColumn("_r", F.row_number().over(pick))
               .where(F.col("_r") == 1).drop("_r").checkpoint())
        changed = nxt.exceptAll(best).limit(1).count() > 0
        best = nxt
        if not changed:
            break
    per_job = Window.partitionBy("app_id", "job_id").orderBy(F.col("total").desc(), F.col("path").asc())
    return (best.withColumn("_r", F.row_number().over(per_job)).where(F.col("_r") == 1)
            .select("app_id", "job_id", "path", F.col("total").cast("long").alias("critical_ms"),
                    F.size("path").cast("int").alias("stages_on_path")))


# Spark's default advisory size for a shuffle partition under adaptive execution (64 MiB).
TARGET_PARTITION_BYTES = 64 * 1024 * 1024


def shuffle_partition_advice(tasks: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> DataFrame:
    """How many reduce tasks each shuffle-reading stage attempt should have had.

    The suggestion divides the stage's shuffle input by ``target_bytes``; ``raise`` means the
    stage ran fewer, larger tasks than that (the spill-prone shape), ``lower`` means it ran more
    than four times as many, mostly tiny tasks, and ``keep`` covers the rest.
    """
    t = succeeded(tasks)
    per_stage = t.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(_z("shuffle_read_bytes")).cast("long").alias("shuffle_read_bytes"),
        F.max(_z("shuffle_read_bytes")).cast("long").alias("max_task_read_bytes"),
        F.sum(F.col("spill_bytes")).cast("long").alias("spill_bytes"))
    suggested = F.greatest(F.lit(1), F.ceil(F.col("shuffle_read_bytes") / F.lit(target_bytes))).cast("long")
    verdict = (F.when(F.col("suggested_partitions") > F.col("tasks"), "raise")
               .when(F.col("suggested_partitions") * 4 < F.col("tasks"), "lower").otherwise("keep"))
    return (per_stage.where(F.col("shuffle_read_bytes") > 0)
            .withColumn("suggested_partitions", suggested)
            .withColumn("verdict", verdict))


def skew_salt_advice(tasks: DataFrame) -> DataFrame:
    """For stage attempts skewed by data, how many salts would cut the hot task to a typical one.

    The typical task reads the median bytes (the mean where the median is 0); salting the hot
    key over ``ceil(max / typical)`` buckets gives pieces of about that size. Raise the stage's
    tasks as well where it has fewer.
    """
    s = stage_task_stats(tasks)
    typical = F.when(F.col("median_bytes") == 0, F.col("mean_bytes")).otherwise(F.col("median_bytes"))
    ratio = safe_ratio("max_bytes", typical)
    salts = F.greatest(F.lit(2), F.ceil(ratio)).cast("long")
    return s.where(F.coalesce(ratio >= SKEW_RATIO, F.lit(False))).select(
        *STAGE_KEY, "tasks", "hot_partition", safe_ratio("max_bytes", "total_bytes").alias("hot_share"),
        "max_bytes", typical.alias("typical_bytes"), salts.alias("suggested_salts"))
