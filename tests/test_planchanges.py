"""Changed plans between runs of made-up applications."""

from __future__ import annotations

from tripworks.plans.planchanges import plan_changes


def test_changed_plans_are_found_against_the_last_run_that_has_them(spark):
    apps = [("a1", "job", 1), ("a2", "job", 2), ("a3", "job", 3), ("a4", "job", 4), ("n1", None, 1), ("n2", None, 2)]
    executions = [("a1", 0, "write", 10), ("a1", 1, "write", 20), ("a2", 5, "write", 30), ("a2", 6, "write", None), ("a3", 2, "write", 11),
                  ("a3", 3, "write", 21), ("a4", 1, "other", 5), ("n1", 0, None, 7), ("n2", 0, None, 8)]
    plans = {("a1", 0): ["Scan x#1L", "Sort k#2", "Sort k#3"], ("a1", 1): ["Scan y#4"], ("a2", 5): ["Scan x#77", "Sort k#9", "Sort k#8"],
             ("a3", 2): ["Scan x#1", "Sort k#5", "Exchange [plan_id=9]", "Exchange [plan_id=12]"], ("a3", 3): ["Scan y#5", "é", "Z", "a"],
             ("n1", 0): ["Join"], ("n2", 0): ["BroadcastJoin"]}
    jobs = [("a3", 2, [0, 1]), ("a3", 2, [1]), ("a3", None, [2]), ("a1", 1, [0])]
    tasks = [("a3", 0, 5), ("a3", 1, 7), ("a3", 1, None), ("a3", 2, 100), ("a1", 0, 3)]
    found = plan_changes(
        spark.createDataFrame(apps, "app_id string, app_name string, start_ms long"),
        spark.createDataFrame(executions, "app_id string, execution_id long, description string, duration_ms long"),
        spark.createDataFrame(jobs, "app_id string, sql_execution_id long, stage_ids array<int>"),
        spark.createDataFrame(tasks, "app_id string, stage_id int, input_bytes long"),
        spark.createDataFrame([(*k, text) for k, texts in plans.items() for text in texts], "app_id string, execution_id long, simple_string string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a3", 2, "job", "write", "a2", 5, ["Sort k"], ["Exchange []", "Exchange []"], 11, 30, 12, 0),
        ("a3", 3, "job", "write", "a1", 1, [], ["Z", "a", "é"], 21, 20, 0, 3),
        ("n2", 0, None, None, "n1", 0, ["Join"], ["BroadcastJoin"], 8, 7, 0, 0)]
