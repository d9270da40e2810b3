"""Operations reports over scheduler task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.operators.audits import micros_between, seconds_between

# The tasks of one run, in execution order.
TASK_ORDER = ["ingest_sample_events", "run_medallion_models", "test_medallion_models"]


def stuck_running_tasks(runs: DataFrame, as_of: str, limit_hours: float = 6.0) -> DataFrame:
    """Attempts still 'running' that started at least ``limit_hours`` before ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    limit = F.lit(int(limit_hours * 3600 * 1_000_000))
    return runs.where(
        (F.col("state") == "running")
        & F.col("started_at").isNotNull()
        & (micros_between(F.col("started_at"), at) >= limit)
    ).select(
        "attempt_id",
        "run_id",
        "task_id",
        "started_at",
        (micros_between(F.col("started_at"), at).cast("double") / F.lit(3600 * 1_000_000.0)).alias(
            "running_hours"
        ),
    )


def runs_failing_tests(runs: DataFrame) -> DataFrame:
    """dag_run_id of every run whose last attempt of the tests task failed."""
    tests = runs.where(F.col("task_id") == TASK_ORDER[-1])
    last = tests.groupBy("run_id").agg(F.max(F.struct("try_number", "attempt_id", "state")).alias("last"))
    return last.where(F.col("last.state") == "failed").select(F.col("run_id").alias("dag_run_id"))


def ingest_attempts_daily(runs: DataFrame, outputs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per load date and target: ingest attempts, retries, failures and the batches they left in bronze.

    The load date is that of the raw key an attempt wrote, or the day it started when it wrote none.
    """
    attempts = runs.where(F.col("task_id") == TASK_ORDER[0]).join(outputs.select("attempt_id", "raw_object_key"), "attempt_id", "left")
    loaded = bronze.select("raw_object_key").distinct().withColumn("loaded", F.lit(True))
    day = F.try_to_date(F.nullif(F.regexp_extract("raw_object_key", r"load_date=(\d{4}-\d{2}-\d{2})", 1), F.lit("")))
    return (
        attempts.join(loaded, "raw_object_key", "left")
        .groupBy(F.coalesce(day, F.to_date("started_at")).alias("load_date"), "target")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("try_number") > 1).alias("retries"),
            F.count_if(F.col("state") == "failed").alias("failures"),
            F.count_distinct(F.when(F.col("loaded"), F.col("raw_object_key"))).alias("loaded_batches"),
        )
    )


def run_history_daily(runs: DataFrame) -> DataFrame:
    """Per start date and task: attempts, successes, failures and mean duration in seconds."""
    duration = F.when(F.col("ended_at").isNotNull(), seconds_between(F.col("started_at"), F.col("ended_at")))
    return (
        runs.where(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("run_date"), "task_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.count_if(F.col("state") == "success").cast("bigint").alias("succeeded"),
            F.count_if(F.col("state") == "failed").cast("bigint").alias("failed"),
            F.avg(duration).alias("mean_seconds"),
        )
    )


def task_duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful attempt durations per task."""
    duration = seconds_between(F.col("started_at"), F.col("ended_at"))
    return (
        runs.where(
            (F.col("state") == "success") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        )
        .groupBy("task_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx(duration, [0.5, 0.95], accuracy).alias("q"),
        )
        .select("task_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Per (run_id, task_id): the state of the attempt with the highest try_number.

    Ties on try_number, which a scheduler should never produce, go to the highest attempt_id.
    Also counts the failed attempts of the task in the run.
    """
    return runs.groupBy("run_id", "task_id").agg(
        F.max(F.struct("try_number", "attempt_id", "state"))["state"].alias("latest_state"),
        F.count_if(F.col("state") == "failed").cast("bigint").alias("failed_tries"),
        F.max("target").alias("target"),
    )


def runs_to_resume(runs: DataFrame) -> DataFrame:
    """Unfinished runs with nothing running, and the task from which each must restart."""
    latest = latest_attempts(runs)
    per_run = latest.groupBy("run_id").agg(
        F.max("target").alias("target"),
        F.count_if(F.col("latest_state") != "success").alias("n_unfinished"),
        F.count_if(F.col("latest_state") == "running").alias("n_running"),
        *[F.max(F.when(F.col("task_id") == t, F.col("latest_state"))).alias(f"s{i}") for i, t in enumerate(TASK_ORDER)],
        *[F.max(F.when(F.col("task_id") == t, F.col("failed_tries"))).alias(f"f{i}") for i, t in enumerate(TASK_ORDER)],
    )
    resume = F.lit(None).cast("string")
    failed = F.lit(None).cast("bigint")
    for i in reversed(range(len(TASK_ORDER))):
        pending = F.col(f"s{i}").isNull() | (F.col(f"s{i}") != "success")
        resume = F.when(pending, F.lit(TASK_ORDER[i])).otherwise(resume)
        failed = F.when(pending, F.coalesce(F.col(f"f{i}"), F.lit(0))).otherwise(failed)
    return per_run.where((F.col("n_unfinished") > 0) & (F.col("n_running") == 0)).select(
        "run_id", "target", resume.alias("resume_task"), failed.cast("bigint").alias("failed_tries")
    )


def run_bronze_reconcile(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare each run's final ingest verdict with the bronze rows it left behind."""
    ingest = (
        runs.groupBy("run_id")
        .agg(
            F.max(
                F.when(
                    F.col("task_id") == TASK_ORDER[0], F.struct("try_number", "attempt_id", "state")
                )
            )["state"].alias("ingest_state")
        )
        .withColumn("recorded", F.lit(True))
    )
    loaded = bronze.groupBy(F.col("dag_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bronze_rows")
    )
    both = ingest.join(loaded, ["run_id"], "full_outer").withColumn(
        "bronze_rows", F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    )
    state = F.col("ingest_state")
    status = (
        F.when(F.col("recorded").isNull(), F.lit("no_run_record"))
        .when((state.isNull() | (state != "success")) & (F.col("bronze_rows") > 0), F.lit("loaded_but_failed"))
        .when((state == "success") & (F.col("bronze_rows") == 0), F.lit("success_without_rows"))
        .otherwise(F.lit("ok"))
    )
    return both.select("run_id", "ingest_state", "bronze_rows", status.alias("status"))
