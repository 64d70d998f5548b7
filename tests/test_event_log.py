"""Event-log parsing and diagnostics on small hand-made logs and the deck's published figures."""

from __future__ import annotations

import json

import pytest

from tripworks.functions.batch import flatten_plan
from tripworks.plans import diagnostics as d
from tripworks.sources import event_log as ev
from tripworks.sources.event_log import TASK_COLUMNS

# Log lines below are made up for the tests.
LOG = "eventlogs/eventlog_v2_app-1/events_1_app-1.zstd"


def _line(n, event, **fields):
    return (LOG, n, json.dumps({"Event": event, **fields}))


def _task_end(n, task_id, stage, part, dur, reason="Success", read=0, spill=0):
    return _line(n, "SparkListenerTaskEnd", **{
        "Stage ID": stage, "Stage Attempt ID": 0, "Task End Reason": {"Reason": reason},
        "Task Info": {"Task ID": task_id, "Partition ID": part, "Attempt": 0, "Executor ID": "1",
                      "Host": "h1", "Launch Time": 1000, "Finish Time": 1000 + dur},
        "Task Metrics": {"Executor Run Time": dur, "Executor CPU Time": 2_500_000, "JVM GC Time": 1,
                         "Executor Deserialize Time": 0, "Memory Bytes Spilled": spill, "Disk Bytes Spilled": 0,
                         "Shuffle Read Metrics": {"Fetch Wait Time": 0, "Remote Bytes Read": read,
                                                  "Local Bytes Read": 0, "Total Records Read": 1},
                         "Shuffle Write Metrics": {"Shuffle Bytes Written": 5},
                         "Input Metrics": {"Bytes Read": 0}, "Output Metrics": {"Records Written": 0}}})


def _lines(spark, rows):
    return spark.createDataFrame(rows, "log_path string, line_no bigint, line string")


def test_cut_and_reshipped_lines(spark):
    rows = [
        _line(1, "SparkListenerLogStart", **{"Spark Version": "4.1.2"}),
        _line(2, "SparkListenerApplicationStart", **{"App Name": "demo", "App ID": "app-1", "Timestamp": 10,
                                                     "User": "u"}),
        _task_end(3, 7, 0, 0, 40),
        _task_end(3, 7, 0, 0, 40),  # the same line shipped twice
        (LOG, 4, '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task'),  # cut last line of a crashed run
    ]
    lines = _lines(spark, rows)
    apps = ev.applications(lines).collect()
    assert len(apps) == 1 and apps[0].spark_version == "4.1.2" and apps[0].completed is False
    assert apps[0].duration_ms is None
    tasks = ev.tasks(lines).collect()
    assert len(tasks) == 1 and tasks[0].app_id == "app-1" and tasks[0].cpu_ms == 2
    bad = [tuple(r) for r in ev.bad_lines(lines).collect()]
    assert bad == [(LOG, 4, len(rows[-1][2]), True)]


def test_task_before_application_start_still_gets_its_app(spark):
    rows = [_task_end(1, 1, 0, 0, 5), _line(9, "SparkListenerApplicationStart", **{"App ID": "app-1", "App Name": "x",
                                                                                   "Timestamp": 0, "User": "u"})]
    assert [r.app_id for r in ev.tasks(_lines(spark, rows)).collect()] == ["app-1"]


def test_only_single_json_objects_count(spark):
    start = _line(1, "SparkListenerApplicationStart", **{"App Name": "demo", "App ID": "app-1", "Timestamp": 1, "User": "u"})
    good = _task_end(2, 1, 0, 0, 40)[2]
    odd = good.replace('"JVM GC Time": 1', '"JVM GC Time": {"odd": [1]}').replace('"Task ID": 1', '"Task ID": 4')
    texts = [good, "\t" + good.replace('"Task ID": 1', '"Task ID": 2') + "\r", good.replace('"Task ID": 1', '"Task ID": 3') + " \r\n", odd,
             good + good, good + "," + good, good + " junk}", good[:-3], "[" + good + "]", "", "null"]
    lines = _lines(spark, [start, *((LOG, n, text) for n, text in enumerate(texts, 2))])
    assert sorted((r.task_id, r.gc_ms) for r in ev.tasks(lines).collect()) == [(1, 1), (2, 1), (3, 1), (4, None)]
    assert sorted(r.line_no for r in ev.bad_lines(lines).collect()) == list(range(6, 13))


def test_deep_plans_and_long_exchanges_pass_the_whole_parser(spark):
    text = "Exchange hashpartitioning(coalesce(cast(a as int), 0), " + "f(g(x, 1), 2), " * 1500 + "200), ENSURE_REQUIREMENTS, [plan_id=7]"
    node = '{"nodeName": "Leaf", "simpleString": "leaf", "children": []}'
    for _ in range(2000):
        node = '{"nodeName": "Project", "simpleString": "p", "children": [' + node + "]}"
    plan = '{"nodeName": "Exchange", "simpleString": ' + json.dumps(text) + ', "children": [' + node + "]}"
    line = '{"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", "executionId": 3, "time": 1, "sparkPlanInfo": ' + plan + "}"
    start = _line(1, "SparkListenerApplicationStart", **{"App Name": "demo", "App ID": "app-1", "Timestamp": 1, "User": "u"})
    lines = _lines(spark, [start, (LOG, 2, line)])
    nodes = ev.plan_nodes(ev.sql_executions(lines))
    assert nodes.count() == 2002 and ev.bad_lines(lines).count() == 0
    assert "200" in repr(d.plan_operators(nodes).first())


def test_plan_flattening_handles_deep_trees():
    node = {"nodeName": "Leaf ", "simpleString": "leaf", "children": []}
    for i in range(3000):
        node = {"nodeName": f"N{i}", "simpleString": f"n{i}", "children": [node]}
    root = {"nodeName": "Root", "simpleString": "root", "children": [node, {"nodeName": "Side", "simpleString": "s"}]}
    flat = flatten_plan(json.dumps({"sparkPlanInfo": root}))
    assert len(flat) == 3003
    assert flat[0] == (0, None, 0, "Root", "root")
    assert flat[-2][3] == "Leaf" and flat[-2][2] == 3001
    assert flat[-1] == (3002, 0, 1, "Side", "s")


def _tasks(spark, rows):
    """rows: (stage_id, partition_id, duration_ms, shuffle_read_bytes, memory_spill_bytes, gc_ms, run_ms)."""
    full = []
    for i, (stage, part, dur, read, spill, gc, run) in enumerate(rows):
        full.append(("app-1", i, stage, 0, part, 0, "1", "h1", 0, dur, dur, "Success", True, run, run // 2, gc, 0,
                     0, 0, read, 1, 0, spill, 0, 0))
    return spark.createDataFrame(full, (
        "app_id string, task_id bigint, stage_id int, stage_attempt int, partition_id int, attempt int, "
        "executor_id string, host string, launch_ms bigint, finish_ms bigint, duration_ms bigint, end_reason string, "
        "succeeded boolean, run_ms bigint, cpu_ms bigint, gc_ms bigint, deserialize_ms bigint, fetch_wait_ms bigint, "
        "input_bytes bigint, shuffle_read_bytes bigint, shuffle_read_records bigint, shuffle_write_bytes bigint, "
        "memory_spill_bytes bigint, disk_spill_bytes bigint, output_records bigint")).select(*TASK_COLUMNS)


def test_deck_skewed_stage_is_a_long_tail_of_skew(spark):
    """The published skewed join stage: 256 tasks, one hot partition, max over median 772."""
    gib, mib = 1024 ** 3, 1024 ** 2
    rows = []
    for p in range(256):
        if p == 75:
            rows.append((8, p, 118120, int(3.24 * gib), 0, 0, 118000))
        elif p == 96:
            rows.append((8, p, 15010, int(222.4 * mib), 0, 0, 15000))
        elif p == 143:
            rows.append((8, p, 11970, int(112.9 * mib), 0, 0, 11900))
        elif p in (1, 2, 3, 4, 5):
            rows.append((8, p, 153, 50 * mib, 0, 0, 150))
        else:
            rows.append((8, p, 153, 0, 0, 0, 150))
    tasks = _tasks(spark, rows)
    s = d.detect_skew(tasks).first()
    assert s.tasks == 256 and s.nonempty_tasks == 8 and s.hot_partition == 75
    assert s.time_max_over_median == pytest.approx(118120 / 153) and round(s.time_max_over_median) == 772
    assert s.skewed
    shape = d.classify_task_shape(tasks).first()
    assert (shape.shape, shape.tail) == ("long_tail", "skew")
    advice = d.skew_salt_advice(tasks).first()
    assert advice.hot_partition == 75 and advice.typical_bytes == pytest.approx(s.mean_bytes)
    assert advice.suggested_salts == min(256, -(-s.max_bytes // int(s.mean_bytes)))


def test_deck_spilling_stage_is_pressure(spark):
    durations = [103.1, 92.0, 97.4, 107.2, 102.1, 98.7, 109.6, 103.9]
    reads = [1.01, 0.84, 0.92, 1.10, 1.00, 0.95, 1.11, 1.01]
    spills = [0.93, 0.78, 0.85, 1.01, 0.92, 0.88, 1.02, 0.93]
    rows = [(13, p, int(dur * 1000), int(r * 1e9), int(s * 1e9), 100, int(dur * 1000))
            for p, (dur, r, s) in enumerate(zip(durations, reads, spills))]
    tasks = _tasks(spark, rows)
    s = d.detect_skew(tasks).first()
    assert s.median_ms == pytest.approx(102600.0) and round(s.time_max_over_median, 2) == 1.07 and not s.skewed
    assert tuple(d.classify_task_shape(tasks).first())[3:] == ("pressure", None)
    assert d.stage_pressure(tasks).first().spill_task_share == 1.0
    advice = d.shuffle_partition_advice(tasks).first()
    assert advice.tasks == 8 and advice.verdict == "raise"
    assert advice.suggested_partitions == -(-sum(int(r * 1e9) for r in reads) // (64 * 1024 * 1024))


def test_deck_straggler_is_found(spark):
    durations = [410, 470, 8200, 390, 440, 450]
    tasks = _tasks(spark, [(2, p, dur, 100, 0, 0, dur) for p, dur in enumerate(durations)])
    got = d.straggler_tasks(tasks).collect()
    assert [r.partition_id for r in got] == [2] and got[0].bytes_ratio == 1.0


def test_one_task_on_eight_cores_is_underparallel(spark):
    stages = spark.createDataFrame([("app-1", 5, 0, 1, 1000, 10000)],
                                   "app_id string, stage_id int, stage_attempt int, num_tasks int, "
                                   "submission_ms bigint, duration_ms bigint")
    executors = spark.createDataFrame([("app-1", "1", "h", 8, 0, None)],
                                      "app_id string, executor_id string, host string, total_cores int, "
                                      "added_ms bigint, removed_ms bigint")
    tasks = _tasks(spark, [(5, 0, 10000, 0, 0, 0, 10000)])
    r = d.underparallel_stages(stages, executors, tasks).first()
    assert r.cores_available == 8 and r.idle_share == pytest.approx(1 - 1 / 8)


def test_critical_path_takes_the_heaviest_chain(spark):
    jobs = spark.createDataFrame([("a", 0, [0, 1, 2, 3, 4])], "app_id string, job_id int, stage_ids array<int>")
    stages = spark.createDataFrame(
        [("a", 0, 0, 10, []), ("a", 1, 0, 5, [0]), ("a", 2, 0, 5, [0]), ("a", 3, 0, 1, [1, 2]), ("a", 4, 0, 0, [9])],
        "app_id string, stage_id int, stage_attempt int, duration_ms bigint, parent_ids array<int>")
    r = d.stage_critical_path(jobs, stages).first()
    assert (list(r.path), r.critical_ms, r.stages_on_path) == ([0, 1, 3], 16, 3)


def test_line_numbers_are_exact_across_splits(spark, scratch):
    import os
    for name, count in (("a.log", 3000), ("b.log", 17)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("".join(f"line {i}\n" for i in range(1, count + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = ev.read_event_log_files(spark, os.path.join(scratch, "*.log"))
        rows = lines.collect()
        assert lines.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3017
    assert all(r.line == f"line {r.line_no}" for r in rows)


def test_a_log_written_by_spark_is_read_and_diagnosed(spark, scratch):
    """A separate Spark application writes its own event log; it is then parsed from the files."""
    import os
    import subprocess
    import sys
    script = (
        "from pyspark.sql import SparkSession\n"
        "s = (SparkSession.builder.master('local[2]').appName('log-writer')"
        ".config('spark.ui.enabled', 'false').config('spark.eventLog.enabled', 'true')"
        f".config('spark.eventLog.dir', {scratch!r}).getOrCreate())\n"
        "df = s.range(0, 100000, 1, 4)\n"
        "df.groupBy((df.id % 7).alias('k')).count().collect()\n"
        "s.stop()\n")
    subprocess.run([sys.executable, "-c", script], check=True, capture_output=True, timeout=300)
    lines = ev.read_event_log_files(spark, os.path.join(scratch, "eventlog_v2_*", "events_*"))
    apps = ev.applications(lines).collect()
    assert len(apps) == 1 and apps[0].app_name == "log-writer" and apps[0].completed
    tasks = ev.tasks(lines)
    assert tasks.where("stage_id = 0").count() == 4 and tasks.where(~tasks.succeeded).count() == 0
    assert ev.bad_lines(lines).count() == 0
    assert d.stage_pressure(tasks).count() >= 2


def test_a_skewed_join_is_diagnosed_as_a_hot_key(spark, scratch):
    """A separate application joins on a key holding nine tenths of the rows, with broadcast and
    adaptive skew handling off; its own event log must name the hot key."""
    import os
    import subprocess
    import sys
    script = (
        "from pyspark.sql import SparkSession, functions as F\n"
        "s = (SparkSession.builder.master('local[4]').appName('skewed-join')"
        ".config('spark.ui.enabled', 'false').config('spark.eventLog.enabled', 'true')"
        f".config('spark.eventLog.dir', {scratch!r})"
        ".config('spark.sql.autoBroadcastJoinThreshold', '-1').config('spark.sql.adaptive.skewJoin.enabled', 'false')"
        ".config('spark.sql.adaptive.coalescePartitions.enabled', 'false').config('spark.sql.shuffle.partitions', '32')"
        ".getOrCreate())\n"
        "facts = s.range(0, 3000000, 1, 8).select("
        "F.when(F.col('id') % 10 != 0, F.lit(0)).otherwise(F.col('id') % 1000).alias('k'), F.col('id').alias('v'))\n"
        "dim = s.range(0, 3000).select((F.col('id') % 1000).alias('k'), F.col('id').cast('string').alias('name'))\n"
        "facts.join(dim, 'k').write.format('noop').mode('overwrite').save()\n"
        "s.stop()\n")
    subprocess.run([sys.executable, "-c", script], check=True, capture_output=True, timeout=600)
    t = ev.EventTables(ev.read_event_log_files(spark, os.path.join(scratch, "eventlog_v2_*", "events_*")))
    diagnosis = d.diagnose_stages(t.apps, t.jobs, t.stages, t.tasks, t.executors, t.plan_nodes).collect()
    assert [(r.cause, r.change) for r in diagnosis] == [("hot_key", "salt the hot key")]
    skew = d.detect_skew(t.tasks).where("skewed").collect()
    assert len(skew) == 1 and skew[0].hot_share > 0.8
