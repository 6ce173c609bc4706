"""Analytics over the load-job run log, and recording new runs in it.

The run log has one row per executed job step (``step_id`` 0 is the whole
job's outcome).  A row may have been logged twice; copies share their
``execution_id`` and are identical, so an entry is a distinct
``execution_id``.  Latest-per-job questions are answered with a ``max`` over
(start time, execution id, ...) structs, a partial aggregate, so a busy job
never gathers its history in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from palletline.functions.arith import count_where, ntz
from palletline.schemas import RUN_LOG_DDL, struct_of

STATUS_TEXT = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Cancelled"}
# notify_level: 0 never, 1 on success, 2 on failure, 3 always.
NOTIFY_REASONS = {1: "on_success", 2: "on_failure", 3: "always"}


def status_text(col: Column) -> Column:
    expr = F.when(col == 0, STATUS_TEXT[0])
    for code in (1, 2, 3):
        expr = expr.when(col == code, STATUS_TEXT[code])
    return expr.otherwise("Unknown")


def entries(log: DataFrame) -> DataFrame:
    """One row per execution id (logged copies are identical)."""
    return log.dropDuplicates(["execution_id"])


def _newest_first() -> list[Column]:
    return [F.col("execution_start_time").desc(), F.col("execution_id").desc()]


def _numbered_top(df: DataFrame, n: int) -> DataFrame:
    top = df.orderBy(*_newest_first()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))


def last_run_status(jobs: DataFrame, log: DataFrame, now: dt.datetime, prefix: str = "ETL_"
                    ) -> DataFrame:
    """Latest whole-job outcome per catalogued job with the prefix, or 'Never Run'."""
    latest = log.where(F.col("step_id") == 0).groupBy("job_name").agg(F.max(F.struct(
        "execution_start_time", "execution_id", "execution_end_time", "run_status")).alias("_l"))
    chosen = jobs.where(F.col("job_name").startswith(prefix)).select("job_name")
    joined = chosen.join(latest, "job_name", "left")
    now_col = ntz(now)
    return joined.select(
        "job_name",
        F.when(F.col("_l").isNull(), F.lit("Never Run"))
        .otherwise(status_text(F.col("_l.run_status"))).alias("last_status"),
        F.col("_l.execution_start_time").alias("last_start"),
        F.col("_l.execution_end_time").alias("last_end"),
        F.timestamp_diff("SECOND", F.col("_l.execution_end_time"), now_col).cast("bigint")
        .alias("seconds_since_end"))


def recent_runs(log: DataFrame, n: int = 20) -> DataFrame:
    top = _numbered_top(entries(log), n)
    return top.select("position", "execution_id", "job_name", "step_id", "step_name",
                      "execution_start_time", status_text(F.col("run_status")).alias("status"),
                      "duration_seconds", "message")


def open_runs(log: DataFrame, now: dt.datetime) -> DataFrame:
    unfinished = entries(log.where(F.col("execution_end_time").isNull()))
    return unfinished.select(
        "execution_id", "job_name", "step_id", "execution_start_time",
        F.timestamp_diff("SECOND", F.col("execution_start_time"),
                         ntz(now)).cast("bigint").alias("elapsed_seconds"))


def job_success_rate(jobs: DataFrame, log: DataFrame) -> DataFrame:
    runs = entries(log.where(F.col("step_id") == 0)).groupBy("job_name").agg(
        count_where(F.col("run_status") == 1).alias("successful_runs"),
        count_where(F.col("run_status") == 0).alias("failed_runs"),
        F.count(F.lit(1)).cast("bigint").alias("total_runs"))
    joined = jobs.select("job_name").join(runs, "job_name", "left")
    total = F.coalesce(F.col("total_runs"), F.lit(0))
    return joined.select(
        "job_name", F.coalesce(F.col("successful_runs"), F.lit(0)).alias("successful_runs"),
        F.coalesce(F.col("failed_runs"), F.lit(0)).alias("failed_runs"),
        total.cast("bigint").alias("total_runs"),
        F.when(total > 0, F.round(F.col("successful_runs") * 100.0 / total, 2))
        .alias("success_rate_pct"))


def recent_failures(log: DataFrame, n: int = 10, since: dt.datetime | None = None) -> DataFrame:
    """The ``n`` latest failed entries, of those that started at or after ``since``."""
    failed = log.where(F.col("run_status") == 0)
    if since is not None:
        failed = failed.where(F.col("execution_start_time") >= ntz(since))
    top = _numbered_top(entries(failed), n)
    return top.select("position", "execution_id", "job_name", "step_id", "step_name",
                      "execution_start_time", "message")


def failures_since(log: DataFrame, since: dt.datetime) -> DataFrame:
    """Every failed entry that started at or after ``since``, and when the same step
    of the same job next started a run that succeeded (NULL while none did).

    Runs meet by job, step and day; later days are looked up in a table with one
    row per day, so a step that runs all the time isn't handled by a single task.
    """
    step = ["job_name", "step_id"]
    recent = entries(log.where(F.col("execution_start_time") >= ntz(since))).withColumn(
        "day", F.to_date("execution_start_time"))
    success = F.when(F.col("run_status") == 1, F.col("execution_start_time"))
    micros = F.unix_micros(F.col("execution_start_time").cast("timestamp"))
    same_day = F.min(success).over(Window.partitionBy(*step, "day").orderBy(micros).rangeBetween(1, Window.unboundedFollowing))
    later_days = Window.partitionBy(*step).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = recent.groupBy(*step, "day").agg(F.min(success).alias("first")).select(
        *step, "day", F.min("first").over(later_days).alias("later"))
    failed = recent.withColumn("next", same_day).where(F.col("run_status") == 0).join(days, [*step, "day"])
    return failed.select("execution_id", "job_name", "step_id", "step_name", "execution_start_time", "message",
                         F.coalesce("next", "later").alias("next_success_time"))


def step_durations(log: DataFrame) -> DataFrame:
    steps = entries(log.where((F.col("step_id") > 0) & F.col("duration_seconds").isNotNull()))
    return steps.groupBy("job_name", "step_id", "step_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("run_count"),
        F.expr("CAST(sum(duration_seconds) div count(duration_seconds) AS INT)").alias("avg_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"))


def job_notifications(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Outcomes each job's notification level says to report."""
    outcomes = entries(log.where(F.col("step_id") == 0)).select(
        "execution_id", "job_name", "run_status")
    levels = jobs.select("job_name", "notify_level")
    joined = outcomes.join(levels, "job_name")
    wanted = (((F.col("notify_level") == 1) & (F.col("run_status") == 1))
              | ((F.col("notify_level") == 2) & (F.col("run_status") == 0))
              | (F.col("notify_level") == 3))
    reason = (F.when(F.col("notify_level") == 1, NOTIFY_REASONS[1])
              .when(F.col("notify_level") == 2, NOTIFY_REASONS[2])
              .otherwise(NOTIFY_REASONS[3]))
    return joined.where(wanted).select("execution_id", "job_name", "run_status",
                                       reason.alias("notify_reason"))


def retention_split(log: DataFrame, now: dt.datetime, days: int = 30
                    ) -> tuple[DataFrame, DataFrame]:
    """(kept, purged) log rows: entries starting at or after ``now - days`` are kept."""
    cutoff = ntz(now) - F.make_interval(days=F.lit(days))
    keep = F.col("execution_start_time") >= cutoff
    return log.where(keep), log.where(~keep | F.col("execution_start_time").isNull())


def retention_counts(log: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    cutoff = ntz(now) - F.make_interval(days=F.lit(days))
    per_entry = entries(log).select("job_name", (F.col("execution_start_time") >= cutoff).alias("_k"))
    return per_entry.groupBy("job_name").agg(count_where(F.col("_k")).alias("kept_entries"),
                                             count_where(~F.col("_k")).alias("purged_entries"))


@dataclass
class StepResult:
    step_name: str
    start: dt.datetime
    end: dt.datetime
    row_count: int | None
    status: int
    message: str


class RunRecorder:
    """Appends one run-log row per executed load step.

    Execution ids continue after the greatest id already in the log.  Row
    counts come from an ``Observation`` on the step's own write, so
    recording costs no extra pass over the data.
    """

    def __init__(self, spark: SparkSession, log_path: str, job_name: str,
                 first_execution_id: int) -> None:
        self.spark = spark
        self.log_path = log_path
        self.job_name = job_name
        self.next_id = first_execution_id
        self.results: list[StepResult] = []

    @staticmethod
    def next_execution_id(log: DataFrame) -> int:
        top = log.agg(F.max("execution_id").alias("m")).first()
        return int(top["m"] or 0) + 1

    def run(self, step_name: str, action):
        """Run ``action(observation)``, which returns the row count (or None),
        and log the step's outcome; failures are logged and re-raised."""
        start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        try:
            count = action(Observation(step_name))
        except Exception as err:
            self._log(StepResult(step_name, start, dt.datetime.now(dt.UTC).replace(tzinfo=None),
                                 None, 0, f"The step failed: {err}"))
            raise
        end = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        self._log(StepResult(step_name, start, end, count, 1,
                             f"{count if count is not None else 0} rows affected. The step succeeded."))
        return count

    def _log(self, result: StepResult) -> None:
        self.results.append(result)
        step_id = len(self.results)
        row = (self.next_id, self.job_name, step_id, result.step_name, result.start, result.end,
               int((result.end - result.start).total_seconds()), result.row_count, result.status,
               result.message)
        self.next_id += 1
        self.spark.createDataFrame([row], struct_of(RUN_LOG_DDL)).write.mode("append").parquet(
            self.log_path)

    def finish(self, failure: str | None = None) -> None:
        """Log the whole-job outcome as step 0; ``failure`` says why a job
        failed although its steps ran."""
        if not self.results:
            return
        start, end = self.results[0].start, self.results[-1].end
        status = 0 if failure or any(r.status == 0 for r in self.results) else 1
        total = sum(r.row_count or 0 for r in self.results)
        row = (self.next_id, self.job_name, 0, "(Job outcome)", start, end,
               int((end - start).total_seconds()), total, status,
               "The job succeeded." if status == 1 else f"The job failed. {failure or ''}".strip())
        self.next_id += 1
        self.spark.createDataFrame([row], struct_of(RUN_LOG_DDL)).write.mode("append").parquet(
            self.log_path)
