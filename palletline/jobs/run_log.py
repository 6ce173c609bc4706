"""Run-history jobs: monitoring the load jobs through their run log.

``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.operators import run_log as O
from palletline.session import job_root
from palletline.sources.sinks import latest_snapshot_path, new_snapshot_id, write_snapshot, write_table
from palletline.sources.tables import StagedFeeds, read_table

MONITOR_NOW = dt.datetime(2025, 1, 1, 0, 0)
FAILURES_SINCE = dt.datetime(2024, 12, 1)
JOB_PREFIX = "ETL_"
RETENTION_DAYS = 30


def _log(spark, root):
    return read_table(spark, root, "run_history")


def _jobs(spark, root):
    return read_table(spark, root, "job_catalog")


_STATUS_SQL = ("CASE {c} WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' "
               "WHEN 3 THEN 'Cancelled' ELSE 'Unknown' END")
_ENTRIES_SQL = "(SELECT DISTINCT * FROM run_history)"


def failures_since(spark: SparkSession, root: str) -> DataFrame:
    """Every failed step since the review date and when the same step next succeeded."""
    return O.failures_since(_log(spark, root), FAILURES_SINCE)


FAILURES_SINCE_SQL = f"""
WITH e AS {_ENTRIES_SQL}
SELECT execution_id, job_name, step_id, step_name, execution_start_time, message,
       (SELECT min(s.execution_start_time) FROM e s WHERE s.run_status = 1 AND s.job_name = f.job_name
          AND s.step_id = f.step_id AND s.execution_start_time > f.execution_start_time) AS next_success_time
FROM e f WHERE run_status = 0 AND execution_start_time >= TIMESTAMP '2024-12-01'
"""


def last_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest whole-job outcome of every load job and seconds since it ended."""
    return O.last_run_status(_jobs(spark, root), _log(spark, root), MONITOR_NOW, JOB_PREFIX)


LAST_RUN_STATUS_SQL = f"""
WITH l AS (SELECT job_name, arg_max(row(execution_start_time, execution_id, execution_end_time,
                                        run_status),
                                    row(execution_start_time, execution_id)) AS r
           FROM run_history WHERE step_id = 0 GROUP BY job_name)
SELECT j.job_name,
       CASE WHEN l.r IS NULL THEN 'Never Run' ELSE {_STATUS_SQL.format(c='l.r[4]')} END AS last_status,
       l.r[1] AS last_start, l.r[3] AS last_end,
       CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(l.r[3])) AS BIGINT) AS seconds_since_end
FROM job_catalog j LEFT JOIN l ON l.job_name = j.job_name
WHERE starts_with(j.job_name, 'ETL_')
"""


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest logged job steps."""
    return O.recent_runs(_log(spark, root), 20)


RECENT_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY execution_start_time DESC, execution_id DESC) AS INTEGER)
           AS position,
       execution_id, job_name, step_id, step_name, execution_start_time,
       {_STATUS_SQL.format(c='run_status')} AS status, duration_seconds, message
FROM {_ENTRIES_SQL} ORDER BY execution_start_time DESC, execution_id DESC LIMIT 20
"""


def open_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started but never finished, with seconds elapsed."""
    return O.open_runs(_log(spark, root), MONITOR_NOW)


OPEN_RUNS_SQL = f"""
SELECT execution_id, job_name, step_id, execution_start_time,
       CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(execution_start_time)) AS BIGINT)
           AS elapsed_seconds
FROM {_ENTRIES_SQL} WHERE execution_end_time IS NULL
"""


def job_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Successful, failed and total runs per job and the success percentage."""
    return O.job_success_rate(_jobs(spark, root), _log(spark, root))


JOB_SUCCESS_RATE_SQL = f"""
WITH r AS (SELECT job_name, count(*) FILTER (WHERE run_status = 1) AS s,
                  count(*) FILTER (WHERE run_status = 0) AS f, count(*) AS t
           FROM {_ENTRIES_SQL} WHERE step_id = 0 GROUP BY job_name)
SELECT j.job_name, coalesce(r.s, 0) AS successful_runs, coalesce(r.f, 0) AS failed_runs,
       coalesce(r.t, 0) AS total_runs,
       CASE WHEN coalesce(r.t, 0) = 0 THEN NULL
            ELSE CAST(round(CAST(r.s AS DECIMAL(38, 10)) * 100 / r.t, 2) AS DOUBLE) END
           AS success_rate_pct
FROM job_catalog j LEFT JOIN r ON r.job_name = j.job_name
"""


def recent_failures(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest failed job steps with their messages."""
    return O.recent_failures(_log(spark, root), 10)


RECENT_FAILURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY execution_start_time DESC, execution_id DESC) AS INTEGER)
           AS position,
       execution_id, job_name, step_id, step_name, execution_start_time, message
FROM {_ENTRIES_SQL} WHERE run_status = 0
ORDER BY execution_start_time DESC, execution_id DESC LIMIT 10
"""


def step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean, minimum and maximum seconds per job step."""
    return O.step_durations(_log(spark, root))


STEP_DURATIONS_SQL = f"""
SELECT job_name, step_id, step_name, count(*) AS run_count,
       CAST(trunc(avg(duration_seconds)) AS INTEGER) AS avg_seconds,
       min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds
FROM {_ENTRIES_SQL} WHERE step_id > 0 AND duration_seconds IS NOT NULL
GROUP BY job_name, step_id, step_name
"""


def job_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes each job's notification level selects, written to the outbox table."""
    selected = O.job_notifications(_jobs(spark, root), _log(spark, root))
    return write_table(selected, job_root(spark, root, "monitoring") + "/notification_outbox")


JOB_NOTIFICATIONS_SQL = f"""
SELECT e.execution_id, e.job_name, e.run_status,
       CASE j.notify_level WHEN 1 THEN 'on_success' WHEN 2 THEN 'on_failure' ELSE 'always' END
           AS notify_reason
FROM {_ENTRIES_SQL} e JOIN job_catalog j ON j.job_name = e.job_name
WHERE e.step_id = 0 AND ((j.notify_level = 1 AND e.run_status = 1)
                         OR (j.notify_level = 2 AND e.run_status = 0) OR j.notify_level = 3)
"""


def _new_log(spark: SparkSession, root: str, entries: DataFrame) -> str:
    """Store ``entries`` as the run log that later runs read and append to."""
    base = job_root(spark, root, "monitoring") + "/run_logs"
    write_snapshot(entries, base, new_snapshot_id(dt.datetime.now(dt.UTC)))
    return latest_snapshot_path(spark, base)


def _log_in_use(spark: SparkSession, root: str) -> str:
    """Folder of the warehouse run log, which starts as a copy of the history."""
    stored = latest_snapshot_path(spark, job_root(spark, root, "monitoring") + "/run_logs")
    return stored or _new_log(spark, root, _log(spark, root))


def run_history_retention(spark: SparkSession, root: str) -> DataFrame:
    """Keep 30 days of run history: put a run log without older entries in use
    and report, for the given history, kept and purged entries per job."""
    kept, _ = O.retention_split(spark.read.parquet(_log_in_use(spark, root)), MONITOR_NOW, RETENTION_DAYS)
    _new_log(spark, root, kept)
    return O.retention_counts(_log(spark, root), MONITOR_NOW, RETENTION_DAYS)


RUN_HISTORY_RETENTION_SQL = f"""
SELECT job_name,
       count(*) FILTER (WHERE execution_start_time >= TIMESTAMP '2025-01-01' - INTERVAL 30 DAY)
           AS kept_entries,
       count(*) FILTER (WHERE NOT (execution_start_time >= TIMESTAMP '2025-01-01' - INTERVAL 30 DAY))
           AS purged_entries
FROM {_ENTRIES_SQL} GROUP BY job_name
"""


def record_run(spark: SparkSession, root: str) -> DataFrame:
    """Stage the three feeds as one logged job and return the run-log rows it appended.

    Each staging write is one step whose row count is observed on the write
    itself, and a whole-job outcome row (step 0) closes the run.
    """
    base = job_root(spark, root, "monitoring")
    log_path = _log_in_use(spark, root)
    log = spark.read.parquet(log_path)
    recorder = O.RunRecorder(spark, log_path, "ETL_01_Stage_Feeds",
                             O.RunRecorder.next_execution_id(log))
    feeds = StagedFeeds.read(spark, root)
    first_id = recorder.next_id

    def stage(df: DataFrame, name: str):
        def action(observation):
            observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
            observed.write.mode("overwrite").parquet(f"{base}/staging/{name}")
            return int(observation.get["rows"])
        return action

    recorder.run("Stage product extract", stage(feeds.sku, "stg_dim_skus"))
    recorder.run("Stage retailer extract", stage(feeds.retailer, "stg_dim_retailers"))
    recorder.run("Stage demand lines", stage(feeds.demand, "stg_fact_sku_demand_daily"))
    recorder.finish()
    return spark.read.parquet(log_path).where(F.col("execution_id") >= first_id)
