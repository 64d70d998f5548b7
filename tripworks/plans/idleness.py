"""Core time that applications had but didn't use, and the stages that held it up.

Executors and tasks coming and going are changes at moments in time. Running sums over these moments tell how
many cores were free between any two of them, so tasks are never paired with executors or with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Moments of one key are added up in blocks of this length, each in a task of its own.
BLOCK_MS = 600_000


def running_sums(moments: DataFrame, keys: Sequence[str], at: str, sums: Sequence[str]) -> DataFrame:
    """Replaces each column of ``sums`` by its total up to and including the row, and adds ``next_at``.

    ``moments`` has one row per ``keys`` and ``at``, none of them NULL; ``next_at`` is NULL in a key's last row.
    Totals of whole blocks of time are added up first, so one key's rows needn't be sorted in one task.
    """
    block = [*keys, "_block"]
    rows = moments.withColumn("_block", F.floor(F.col(at) / BLOCK_MS))
    in_order = Window.partitionBy(*keys).orderBy("_block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.min(at).alias("_first"), *(F.sum(c).alias(c) for c in sums)).select(
        *block, F.lead("_first").over(in_order).alias("_following"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums))
    inside = Window.partitionBy(*block).orderBy(at)
    return (rows.join(blocks, block)
            .withColumns({"next_at": F.coalesce(F.lead(at).over(inside), F.col("_following")),
                          **{c: F.sum(c).over(inside) + F.col(f"_before_{c}") for c in sums}})
            .drop("_block", "_following", *(f"_before_{c}" for c in sums)))


def _changes(spans: DataFrame, start: str, end: str, change: str) -> DataFrame:
    """``change`` at the start of each span and its opposite at the end; spans without length are left out."""
    ends = F.array(F.struct(F.col(start).alias("at"), F.col(change).cast("long").alias(change)),
                   F.struct(F.col(end).alias("at"), (-F.col(change)).cast("long").alias(change)))
    others = [c for c in spans.columns if c not in (start, end, change)]
    return spans.where(F.col(start) < F.col(end)).select(*others, F.explode(ends).alias("_x")).select(*others, "_x.*")


def idle_core_time(apps: DataFrame, executors: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per application with an executor: core time offered, used, free while nothing ran, and free while tasks ran.

    An executor offers its cores until it is removed, else until the application's end, else until its last
    task's end. ``worst_stage_id`` is the stage during whose running tasks most core time was free (the lowest
    of several), NULL if there was none. Times when several stages run count for each of them.
    """
    ends = apps.select("app_id", "end_ms").join(tasks.groupBy("app_id").agg(F.max("finish_ms").alias("_last")), "app_id", "full")
    offered = executors.join(ends, "app_id", "left").select(
        "app_id", "added_ms", F.coalesce("removed_ms", "end_ms", "_last").alias("_end"), F.col("total_cores").alias("cores"))
    ran = tasks.select("app_id", "stage_id", "launch_ms", "finish_ms", F.lit(1).alias("running"))
    in_stages = _changes(ran, "launch_ms", "finish_ms", "running").groupBy("app_id", "stage_id", "at").agg(F.sum("running").alias("running"))

    changes = _changes(offered, "added_ms", "_end", "cores").unionByName(in_stages.drop("stage_id"), allowMissingColumns=True)
    moments = changes.groupBy("app_id", "at").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cores", "running")))
    length = F.coalesce(F.col("next_at") - F.col("at"), F.lit(0))
    states = running_sums(moments, ["app_id"], "at", ["cores", "running"]).select(
        "app_id", "at", "running", (F.col("cores") * length).alias("core_ms"),
        (F.greatest(F.col("cores") - F.col("running"), F.lit(0)) * length).alias("free_ms"))
    while_running = F.col("running") > 0
    totals = states.groupBy("app_id").agg(
        F.sum("core_ms").alias("core_ms"),
        F.sum(F.when(~while_running, F.col("free_ms")).otherwise(0)).alias("gap_ms"),
        F.sum(F.when(while_running, F.col("free_ms")).otherwise(0)).alias("waiting_ms"))

    # What was free during a stage is what had been free by the ends of its running times, less that by their starts.
    free_until = running_sums(states.select("app_id", "at", "free_ms", F.col("free_ms").alias("_own")), ["app_id"], "at", ["free_ms"]).select(
        "app_id", "at", (F.col("free_ms") - F.col("_own")).alias("free_until"))
    edge = F.when(F.col("running") == 0, 1).when(F.col("running") == F.col("_change"), -1)
    edges = running_sums(in_stages.withColumn("_change", F.col("running")), ["app_id", "stage_id"], "at", ["running"]).select(
        "app_id", "stage_id", "at", edge.alias("_edge")).where("_edge IS NOT NULL")
    stages = edges.join(free_until, ["app_id", "at"]).groupBy("app_id", "stage_id").agg(F.sum(F.col("_edge") * F.col("free_until")).alias("_ms"))
    worst = stages.where("_ms > 0").groupBy("app_id").agg(F.max(F.struct("_ms", (-F.col("stage_id")).alias("_stage"))).alias("_worst"))

    zero = lambda c: F.coalesce(F.expr(c), F.lit(0)).cast("long")
    return (executors.select("app_id").distinct().join(apps.select("app_id", "app_name"), "app_id", "left")
            .join(totals, "app_id", "left").join(worst, "app_id", "left")
            .select("app_id", "app_name", zero("core_ms").alias("core_ms"),
                    zero("core_ms - gap_ms - waiting_ms").alias("busy_ms"),
                    zero("gap_ms").alias("gap_ms"), zero("waiting_ms").alias("waiting_ms"),
                    (-F.col("_worst._stage")).cast("int").alias("worst_stage_id"), F.col("_worst._ms").cast("long").alias("worst_stage_ms")))
