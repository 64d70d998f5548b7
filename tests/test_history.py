"""Stored run history, unfinished runs, explained regressions and delivered trip reports, on hand-made logs and small trip tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tripworks.plans import diagnostics as d, reports
from tripworks.plans.history import RunHistory, unfinished_runs

# The log lines below are made up for the tests.


class Log:
    """Builds one application's log line by line."""

    def __init__(self, app_id: str, name: str = "job", start: int = 0):
        self.path, self.app_id, self.rows = f"logs/{app_id}", app_id, []
        self.add("ApplicationStart", **{"App Name": name, "App ID": app_id, "Timestamp": start, "User": "u"})

    def add(self, event: str, **fields) -> Log:
        self.rows.append((self.path, len(self.rows) + 1, json.dumps({"Event": f"SparkListener{event}", **fields})))
        return self

    def job(self, job_id: int, stages: list[int], description: str | None = None) -> Log:
        properties = {"spark.job.description": description} if description else {}
        return self.add("JobStart", **{"Job ID": job_id, "Submission Time": 5, "Stage IDs": stages, "Properties": properties})

    def stage(self, event: str, stage_id: int, tasks: int, start: int, end: int | None = None) -> Log:
        return self.add(event, **{"Stage Info": {"Stage ID": stage_id, "Stage Attempt ID": 0, "Stage Name": "s", "Number of Tasks": tasks,
                                                "Parent IDs": [], "Submission Time": start, "Completion Time": end}})

    def launch(self, stage_id: int, task_id: int, start: int = 10) -> Log:
        return self.add("TaskStart", **{"Stage ID": stage_id, "Stage Attempt ID": 0, "Task Info": {"Task ID": task_id, "Partition ID": task_id, "Launch Time": start}})

    def finish(self, stage_id: int, task_id: int, took: int, reason: str = "Success", part: int | None = None, start: int = 10, read: int = 0, spill: int = 0) -> Log:
        info = {"Task ID": task_id, "Partition ID": task_id if part is None else part, "Launch Time": start, "Finish Time": start + took}
        metrics = {"Executor Run Time": took, "Memory Bytes Spilled": spill, "Disk Bytes Spilled": 0, "Input Metrics": {"Bytes Read": read}}
        return self.add("TaskEnd", **{"Stage ID": stage_id, "Stage Attempt ID": 0, "Task End Reason": {"Reason": reason}, "Task Info": info, "Task Metrics": metrics})

    def end(self, at: int) -> Log:
        return self.add("ApplicationEnd", Timestamp=at)

    def cut(self) -> Log:
        self.rows.append((self.path, len(self.rows) + 1, '{"Event":"SparkListenerTaskEnd","Sta'))
        return self


def table(spark, *logs: Log, times: int = 1):
    return spark.createDataFrame([row for log in logs for row in log.rows] * times, "log_path string, line_no bigint, line string")


def test_history_takes_in_new_and_grown_logs_once(spark, scratch):
    history = RunHistory(spark, os.path.join(scratch, "history"))
    a = Log("a").job(0, [0]).stage("StageCompleted", 0, 2, 10, 20).finish(0, 0, 5).finish(0, 1, 5)
    lost = Log("lost").cut()
    lost.rows = lost.rows[1:]
    report = lambda: sorted(((r.log_path, r.app_id, r.lines, r.bad_lines, r.jobs, r.stages, r.tasks, r.executors, r.plan_nodes, r.completed)
                             for r in history.report().collect()))
    history.update(table(spark, a, lost))
    first = [("logs/a", "a", 5, 0, 1, 1, 2, 0, 0, False), ("logs/lost", None, 1, 1, 0, 0, 0, 0, 0, False)]
    assert report() == first
    history.update(table(spark, a, lost, times=2))
    assert report() == first and history.table("tasks").count() == 2
    a.finish(0, 2, 5).end(50)
    b = Log("b").job(0, [0]).finish(0, 0, 7).end(9)
    history.update(table(spark, a, b))
    assert report() == [("logs/a", "a", 7, 0, 1, 1, 3, 0, 0, True), ("logs/b", "b", 4, 0, 1, 0, 1, 0, 0, True), first[1]]
    assert sorted((r.app_id, r.task_id) for r in history.table("tasks").collect()) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    assert [(r.log_path, r.line_no) for r in history.table("bad_lines").collect()] == [("logs/lost", 2)]


def test_an_update_that_broke_off_leaves_no_rows(spark, scratch):
    history = RunHistory(spark, os.path.join(scratch, "history"))
    a = Log("a").job(0, [0]).finish(0, 0, 5)
    history.update(table(spark, a))
    history.table("tasks").write.parquet(f"{history.path}/tasks/batch=00000002-broken")
    assert history.table("tasks").count() == 1


def test_unfinished_runs_show_their_open_stage(spark):
    a = Log("a", "nightly", 3).job(0, [0, 1]).stage("StageSubmitted", 0, 1, 6).launch(0, 0).finish(0, 0, 5).stage("StageCompleted", 0, 1, 6, 16)
    a.stage("StageSubmitted", 1, 4, 17).launch(1, 1).launch(1, 2).launch(1, 3).finish(1, 1, 20).finish(1, 2, 30, "FetchFailed")
    a.launch(1, 4, 41).finish(1, 4, 9, part=1, start=41).cut()
    idle, ended = Log("idle"), Log("ended").job(0, [0]).end(9)
    found = {r.app_id: tuple(r)[1:] for r in unfinished_runs(table(spark, a, idle, ended, times=2)).collect()}
    assert found == {"a": ("nightly", 3, 50, True, 1, 1, 0, 4, 1, 1, 1, "FetchFailed"),
                     "idle": ("job", 0, None, False, 0, None, None, None, None, 0, 0, None)}


def run_of(app_id: str, start: int, stages: dict[int, int], description: str | None = None, spill: int = 0) -> Log:
    log = Log(app_id, start=start).job(0, list(stages), description)
    for stage_id, took in stages.items():
        log.stage("StageCompleted", stage_id, 1, start, start + took).finish(stage_id, stage_id, took, start=start, read=8, spill=spill)
    return log.end(start + sum(stages.values()))


def tables(spark, scratch, *logs: Log):
    history = RunHistory(spark, os.path.join(scratch, "history"))
    history.update(table(spark, *logs))
    return (history.table(name) for name in ("apps", "stages", "jobs", "tasks"))


def test_regressions_are_explained_by_their_costliest_stage(spark, scratch):
    logs = [run_of("a1", 0, {0: 40, 1: 60}), run_of("a2", 1000, {0: 30, 1: 50}), run_of("a3", 2000, {0: 40, 1: 40}),
            run_of("a4", 3000, {3: 60, 4: 340, 5: 50}, spill=7), run_of("a5", 4000, {0: 60})]
    apps, stages, jobs, tasks = tables(spark, scratch, *logs)
    summary = d.app_summary(apps, jobs, stages, tasks)
    (found,) = d.explain_regressions(summary, stages, jobs, tasks).collect()
    # a2 and a3 took 80 ms; the later one counts.
    assert (found.app_id, found.fast_app_id, found.stage_index, found.stage_id) == ("a4", "a3", 2, 4)
    assert (found.before_ms, found.after_ms, found.extra_ms, found.extra_share) == (40, 340, 300, 300 / 370)
    assert (found.before_spill_bytes, found.after_spill_bytes, found.shape, found.tail) == (0, 7, "pressure", None)


def test_runs_after_runs_that_took_no_time(spark, scratch):
    apps, stages, jobs, tasks = tables(spark, scratch, *(run_of(f"a{i}", i, {}) for i in range(3)), run_of("a3", 9, {0: 5}))
    (found,) = d.run_regressions(d.app_summary(apps, jobs, stages, tasks)).collect()
    assert (found.baseline_ms, found.slowdown, found.regressed) == (0, None, None)


def test_compared_jobs_without_description_keep_to_their_pair(spark, scratch):
    apps, stages, jobs, tasks = tables(spark, scratch, run_of("a", 0, {0: 90}), run_of("b", 0, {5: 30}), run_of("c", 0, {0: 8}), run_of("d", 0, {0: 4, 1: 2}))
    pairs = spark.createDataFrame([("x", "a", "b"), ("y", "c", "d")], "app_name string, before string, after string")
    found = d.compare_runs(stages, jobs, tasks, pairs).collect()
    assert sorted((r.app_name, r.stage_index, r.before_ms or 0, r.after_ms, r.speedup or 0) for r in found) == [("x", 1, 90, 30, 3), ("y", 1, 8, 4, 2), ("y", 2, 0, 2, 0)]


@pytest.mark.parametrize("read, tail", [(0, "straggler"), (100, "skew")])
def test_a_slow_task_that_read_nothing_is_a_straggler(spark, scratch, read, tail):
    log = Log("a").job(0, [0])
    for task in range(15):
        log.finish(0, task, 10)
    *_, tasks = tables(spark, scratch, log.finish(0, 15, 500, read=read))
    assert [(r.shape, r.tail) for r in d.classify_task_shape(tasks).collect()] == [("long_tail", tail)]


def test_a_slow_node_is_told_from_a_skewed_key(spark):
    def attempt(stage: int, took: dict[int, int], read: dict[int, int]) -> list[tuple]:
        """Ten tasks on five hosts, two each; all take 10 ms and read 100 bytes but for those given."""
        return [("a", stage, 0, task, f"h{task % 5}", took.get(task, 10), read.get(task, 100)) for task in range(10)]

    rows = attempt(0, {1: 90}, {}) + attempt(1, {6: 50}, {6: 200}) + attempt(2, {2: 900}, {2: 5000}) + attempt(3, {2: 900}, {2: 5000})
    rows += attempt(4, {3: 90}, {}) + [("a", 5, 0, task, "h4", 10 + 90 * task, 0) for task in range(4)]
    tasks = spark.createDataFrame(rows, "app_id string, stage_id int, stage_attempt int, partition_id int, host string, duration_ms long, input_bytes long")
    zero = {c: F.lit(0) for c in ("shuffle_read_bytes", "memory_spill_bytes", "disk_spill_bytes")}
    found = {r.host: (r.tasks, r.stragglers, r.stages, round(r.expected, 6), r.excess, r.slow_host)
             for r in d.straggler_hosts(tasks.withColumns(zero | {"succeeded": F.lit(True)})).collect()}
    assert found == {"h1": (10, 2, 2, 0.6, pytest.approx(2 / 0.6), True), "h3": (10, 1, 1, 0.6, pytest.approx(1 / 0.6), False),
                     **{host: (10, 0, 0, 0.6, 0, False) for host in ("h0", "h2", "h4")}}


def test_spill_is_followed_past_runs_that_lack_the_stage(spark, scratch):
    logs = [run_of("a1", 0, {0: 10, 1: 30}), run_of("a2", 100, {0: 20}), run_of("a3", 200, {4: 10, 5: 10}, spill=6)]
    apps, stages, jobs, tasks = tables(spark, scratch, *logs)
    found = {(r.app_id, r.stage_index): (r.stage_id, r.share, r.spill_per_task, r.previous_app_id, r.previous_spill_per_task, r.began_spilling)
             for r in d.spill_growth(d.app_summary(apps, jobs, stages, tasks), stages, jobs, tasks).collect()}
    assert found == {("a1", 1): (0, 0.25, 0, None, None, False), ("a1", 2): (1, 0.75, 0, None, None, False), ("a2", 1): (0, 1, 0, "a1", 0, False),
                     ("a3", 1): (4, 0.5, 6, "a2", 0, True), ("a3", 2): (5, 0.5, 6, "a1", 0, True)}


def test_cores_follow_executors_that_come_and_go(spark):
    executors = spark.createDataFrame([("a", 4, 10, 30), ("a", 2, 20, None), ("a", 8, 25, 5), ("a", 9, None, 3), ("b", 1, 0, None)],
                                      "app_id string, total_cores int, added_ms long, removed_ms long")
    points = spark.createDataFrame([("a", t) for t in (9, 10, 20, 26, 30)] + [("a", None), ("b", 5), ("c", 5)], "app_id string, t long")
    found = {(r.app_id, r.t): r.cores_available for r in d.cores_at(points, executors, "t").collect()}
    assert found == {("a", 9): 0, ("a", 10): 4, ("a", 20): 6, ("a", 26): 6, ("a", 30): 2, ("a", None): 0, ("b", 5): 1, ("c", 5): 0}


def test_reports_come_from_the_stored_trips_and_repeat(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    places = {name: os.path.join(scratch, name) for name in [reports.TRIPS, *reports.REPORTS]}
    first = {r.dataset: r for r in reports.rebuild_trip_reports(spark, folder, places).collect()}
    assert set(first) == set(places) and first["trips"].row_count == first["trips"].trips
    stored = spark.read.parquet(places["trips"])
    assert first["export_trips_csv"].row_count == stored.where("pickup_year IN (2023, 2024) AND tpep_pickup_datetime IS NOT NULL").count()
    assert first["route_stats"].row_count < first["route_stats"].trips <= first["trips"].trips
    again = {r.dataset: r for r in reports.rebuild_trip_reports(spark, folder, places).collect()}
    for name, row in first.items():
        assert again[name][:3] == row[:3] and again[name].revenue == pytest.approx(row.revenue)
    with pytest.raises(ValueError):
        reports.rebuild_trip_reports(spark, folder, {"trips": places["trips"]})
