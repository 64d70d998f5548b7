"""Physical plans of recurring jobs from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers that Spark gives anew in each run: expression ids such as #12L, and exchange ids.
RUN_IDS = r"#[0-9]+L?|plan_id=[0-9]+"

EXECUTION = ["app_id", "execution_id"]
PREVIOUS = ["previous_app_id", "previous_execution_id"]


def _input_bytes(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Bytes that the tasks of each execution's stages read; a stage that several of its jobs name counts once."""
    stages = jobs.where("sql_execution_id IS NOT NULL").select(
        "app_id", F.col("sql_execution_id").alias("execution_id"), F.explode("stage_ids").alias("stage_id")).distinct()
    read = tasks.groupBy("app_id", "stage_id").agg(F.sum("input_bytes").alias("_read"))
    return stages.join(read, ["app_id", "stage_id"]).groupBy(*EXECUTION).agg(F.sum("_read").alias("input_bytes"))


def plan_changes(apps: DataFrame, executions: DataFrame, jobs: DataFrame, tasks: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Finished executions whose plan differs from that of the same execution in the run before.

    Executions are the same if their applications have one name and they come at one place among the executions
    with their description. A run that lacks the execution is passed over. ``removed`` and ``added`` hold the
    operators that only the previous and only this plan has, as often as they are surplus.
    """
    place = F.row_number().over(Window.partitionBy("app_id", "description").orderBy("execution_id"))
    runs = Window.partitionBy("app_name", "description", "_place").orderBy("_started", "app_id")
    measures = ["duration_ms", "input_bytes"]
    linked = (executions.where("duration_ms IS NOT NULL").select(*EXECUTION, "description", "duration_ms", place.alias("_place"))
              .join(apps.select("app_id", "app_name", F.col("start_ms").alias("_started")), "app_id", "left")
              .join(_input_bytes(jobs, tasks), EXECUTION, "left").fillna(0, ["input_bytes"])
              .withColumns({f"previous_{c}": F.lag(c).over(runs) for c in [*EXECUTION, *measures]})
              .where("previous_app_id IS NOT NULL"))

    operator = F.regexp_replace(F.coalesce("simple_string", F.lit("")), RUN_IDS, "")
    plans = plan_nodes.groupBy(*EXECUTION, operator.alias("_operator")).agg(F.count("*").alias("_times"))
    now = linked.select(*EXECUTION).join(plans, EXECUTION)
    before = linked.select(*EXECUTION, *PREVIOUS).join(plans.toDF(*PREVIOUS, "_operator", "_times"), PREVIOUS).select(
        *EXECUTION, "_operator", (-F.col("_times")).alias("_times"))
    surplus = now.unionByName(before).groupBy(*EXECUTION, "_operator").agg(F.sum("_times").cast("int").alias("_times")).where("_times != 0")
    listed = lambda chosen: F.sort_array(F.flatten(F.collect_list(F.when(chosen, F.array_repeat("_operator", F.abs("_times"))))))
    changed = surplus.groupBy(*EXECUTION).agg(listed(F.col("_times") < 0).alias("removed"), listed(F.col("_times") > 0).alias("added"))
    return linked.join(changed, EXECUTION).select(
        *EXECUTION, "app_name", "description", *PREVIOUS, "removed", "added",
        "duration_ms", "previous_duration_ms", "input_bytes", "previous_input_bytes")
