"""Idle core time against a count of every millisecond, on made-up executors and tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tripworks.plans import idleness

APPS = "app_id string, app_name string, end_ms long"
EXECUTORS = "app_id string, added_ms long, removed_ms long, total_cores int"
TASKS = "app_id string, stage_id int, launch_ms long, finish_ms long"


def counted(apps, executors, tasks):
    names, ends, out = {a: n for a, n, _ in apps}, {a: e for a, _, e in apps}, []
    for app in sorted({e[0] for e in executors}):
        mine = [t[1:] for t in tasks if t[0] == app]
        last = ends.get(app) or max((f for _, _, f in mine if f is not None), default=None)
        core = gap = waiting = 0
        stages = Counter()
        for ms in range(60):
            cores = sum(c for a, s, r, c in executors if a == app and (r or last) is not None and s <= ms < (r or last))
            running = [s for s, b, f in mine if None not in (b, f) and b <= ms < f]
            free = max(0, cores - len(running))
            core, gap, waiting = core + cores, gap + free * (not running), waiting + free * bool(running)
            stages.update({s: free for s in set(running)})
        worst = min(((-n, s) for s, n in stages.items() if n), default=(None, None))
        out.append((app, names.get(app), core, core - gap - waiting, gap, waiting, worst[1], worst[0] and -worst[0]))
    return out


@pytest.mark.parametrize("block", [7, 600_000])
def test_idle_core_time_matches_counting(spark, monkeypatch, block):
    monkeypatch.setattr(idleness, "BLOCK_MS", block)
    rng = random.Random(block)
    apps = [("a", "job", 50), ("b", None, None), ("c", "job", None), ("d", "job", 40)]
    executors = [(rng.choice("abd"), rng.randrange(30), rng.choice([None, rng.randrange(31, 60)]), rng.randrange(1, 4)) for _ in range(12)]
    executors += [("c", 5, None, 4), ("lost", 1, 9, 2)]
    tasks = [(rng.choice("abd"), rng.randrange(4), start := rng.randrange(50), start + rng.randrange(10)) for _ in range(60)]
    tasks += [("a", 1, 5, None), ("no executor", 1, 5, 9)]
    found = idleness.idle_core_time(spark.createDataFrame(apps, APPS), spark.createDataFrame(executors, EXECUTORS), spark.createDataFrame(tasks, TASKS))
    assert sorted(tuple(r) for r in found.collect()) == counted(apps, executors, tasks)
