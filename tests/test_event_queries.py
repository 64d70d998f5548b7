"""Event-log queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripworks.plans import telemetry as t

CASES = [
    (t.parse_event_log_apps_job, t.PARSE_EVENT_LOG_APPS_SQL),
    (t.parse_event_log_jobs_job, t.PARSE_EVENT_LOG_JOBS_SQL),
    (t.parse_event_log_stages_job, t.PARSE_EVENT_LOG_STAGES_SQL),
    (t.parse_event_log_tasks_job, t.PARSE_EVENT_LOG_TASKS_SQL),
    (t.parse_event_log_executors_job, t.PARSE_EVENT_LOG_EXECUTORS_SQL),
    (t.event_log_bad_lines_job, t.EVENT_LOG_BAD_LINES_SQL),
    (t.app_summary_job, t.APP_SUMMARY_SQL),
    (t.job_summary_job, t.JOB_SUMMARY_SQL),
    (t.rank_stages_job, t.RANK_STAGES_SQL),
    (t.task_distribution_job, t.TASK_DISTRIBUTION_SQL),
    (t.detect_skew_job, t.DETECT_SKEW_SQL),
    (t.classify_task_shape_job, t.CLASSIFY_TASK_SHAPE_SQL),
    (t.stage_pressure_job, t.STAGE_PRESSURE_SQL),
    (t.retry_cost_job, t.RETRY_COST_SQL),
    (t.task_failure_reasons_job, t.TASK_FAILURE_REASONS_SQL),
    (t.straggler_tasks_job, t.STRAGGLER_TASKS_SQL),
    (t.host_failure_hotspots_job, t.HOST_FAILURE_HOTSPOTS_SQL),
    (t.executor_usage_job, t.EXECUTOR_USAGE_SQL),
    (t.underparallel_stages_job, t.UNDERPARALLEL_STAGES_SQL),
    (t.run_regressions_job, t.RUN_REGRESSIONS_SQL),
    (t.monthly_run_trend_job, t.MONTHLY_RUN_TREND_SQL),
    (t.executor_timeline_concurrency_job, t.EXECUTOR_TIMELINE_CONCURRENCY_SQL),
    (t.stage_critical_path_job, t.STAGE_CRITICAL_PATH_SQL),
    (t.shuffle_partition_advice_job, t.SHUFFLE_PARTITION_ADVICE_SQL),
    (t.skew_salt_advice_job, t.SKEW_SALT_ADVICE_SQL),
    (t.parse_event_log_plans_job, t.PARSE_EVENT_LOG_PLANS_SQL),
    (t.plan_operators_job, t.PLAN_OPERATORS_SQL),
    (t.sql_execution_summary_job, t.SQL_EXECUTION_SUMMARY_SQL),
    (t.missed_broadcast_joins_job, t.MISSED_BROADCAST_JOINS_SQL),
    (t.compare_runs_job, t.COMPARE_RUNS_SQL),
    (t.diagnose_stages_job, t.DIAGNOSE_STAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_approx_quantiles_are_near_exact_ranks(spark, folder):
    """Each approximate quartile is an actual value within one rank (1% of tasks) of the exact position."""
    from pyspark.sql import functions as F
    from tripworks.plans import diagnostics as d
    tasks = t.event_tables(spark, folder).tasks
    approx = {(r.app_id, r.stage_id, r.stage_attempt, r.metric): r for r in d.task_distribution(tasks, exact=False).collect()}
    values = {}
    long = (d.succeeded(tasks).select(*d.STAGE_KEY, *[F.coalesce(F.col(m), F.lit(0)).cast("double").alias(m) for m in d.METRICS])
            .unpivot(d.STAGE_KEY, d.METRICS, "metric", "value"))
    for r in long.collect():
        values.setdefault((r.app_id, r.stage_id, r.stage_attempt, r.metric), []).append(r.value)
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, int(0.01 * n))
        for q, got in ((0.25, approx[key].p25), (0.5, approx[key].p50), (0.75, approx[key].p75)):
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, f"{key} {q}: {got} is not a task value"
            assert min(abs(i - target) for i in ranks) <= slack


def test_plan_operators_and_missed_broadcast(spark, folder):
    ops = t.plan_operators_job(spark, folder).collect()
    assert ops
    for r in ops:
        assert r.exchanges == len(r.exchange_partitions)
        assert all(j.endswith("Join") or j == "CartesianProduct" for j in r.joins)
    missed = t.missed_broadcast_joins_job(spark, folder).collect()
    smj = {(r.app_id, r.execution_id) for r in ops if "SortMergeJoin" in r.joins}
    for r in missed:
        assert (r.app_id, r.execution_id) in smj
        assert r.small_side_bytes <= r.large_side_bytes
        assert r.missed == (r.small_side_bytes <= 10 * 1024 * 1024)


def test_sql_execution_summary_counts(spark, folder):
    summary = {(r.app_id, r.execution_id): r for r in t.sql_execution_summary_job(spark, folder).collect()}
    ops = {(r.app_id, r.execution_id): r.exchanges for r in t.plan_operators_job(spark, folder).collect()}
    jobs = t.event_tables(spark, folder).jobs.collect()
    for key, r in summary.items():
        mine = [j for j in jobs if (j.app_id, j.sql_execution_id) == key]
        assert r.jobs == len(mine)
        assert r.stages == len({s for j in mine for s in j.stage_ids})
        assert r.exchanges == ops.get(key, 0)


def test_diagnose_and_compare_run(spark, folder):
    diag = t.diagnose_stages_job(spark, folder).collect()
    assert {r.cause for r in diag} <= {"too_few_partitions", "hot_key", "missed_broadcast", "serial_write"}
    cmp = t.compare_runs_job(spark, folder).collect()
    assert len({(r.app_name, r.description, r.stage_index) for r in cmp}) == len(cmp)


def test_two_named_runs_compare_stage_by_stage(spark, folder):
    apps = t.event_tables(spark, folder).apps.where("duration_ms IS NOT NULL").orderBy("app_id").collect()
    by_name = {}
    for a in apps:
        by_name.setdefault(a.app_name, []).append(a.app_id)
    before, after = next(ids[:2] for ids in by_name.values() if len(ids) >= 2)
    rows = t.compare_two_runs(spark, folder, before, after).collect()
    assert rows and all(r.before_stage_id is not None or r.after_stage_id is not None for r in rows)
    for r in rows:
        if r.before_ms is not None and r.after_ms:
            assert r.speedup == r.before_ms / r.after_ms
