"""Outages and restarts in the monitoring history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.sources.tables import Tables

STATUS_METRICS = ["pg_up", "fx_api_request_success"]  # 0 while a target is down
START_METRICS = ["process_start_time_seconds", "node_boot_time_seconds"]  # change when a target restarts


def incidents(samples: DataFrame, chunk: int = 86400) -> DataFrame:
    """``(metric, labels, kind, started_at, ended_at)``: every run of zeros of a status series, and every change of a start time.

    An outage ends with the first sample that isn't 0, and has no end if none follows. A restart lies
    between the samples before and after the change. Series are cut into chunks of ``chunk`` seconds; a
    chunk gets the last sample before it and the first non-zero one after it from a small table with one
    row per chunk, so no task holds a whole series.
    """
    series, piece = ["metric", "labels"], ["metric", "labels", "chunk"]
    rows = samples.where(F.col("metric").isin(STATUS_METRICS + START_METRICS)).select(*series, "ts", "value", F.floor(F.unix_micros("ts") / (chunk * 1_000_000)).alias("chunk"))
    rows = rows.repartition(*piece).dropDuplicates([*piece, "ts"])
    last = F.max(F.struct("ts", "value"))
    ends = rows.groupBy(*piece).agg(last.alias("last"), F.min(F.when(F.col("value") != 0, F.col("ts"))).alias("up"))
    order = Window.partitionBy(*series).orderBy("chunk")
    around = ends.select(*piece, F.lag("last").over(order).alias("before"), F.min("up").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("up_later"))
    inside = Window.partitionBy(*piece).orderBy("ts")
    rows = rows.select(
        *piece, "ts", "value", F.lag(F.struct("ts", "value")).over(inside).alias("previous"),
        F.min(F.when(F.col("value") != 0, F.col("ts"))).over(inside.rowsBetween(1, Window.unboundedFollowing)).alias("up"),
    )
    # only first samples of chunks, and runs that reach a chunk's end, need the other chunks
    rows = rows.join(around, piece).select(*series, "ts", "value", F.coalesce("previous", "before").alias("previous"), F.coalesce("up", "up_later").alias("up"))
    status, before = F.col("metric").isin(STATUS_METRICS), F.col("previous.value")
    down = rows.where(status & (F.col("value") == 0) & (before.isNull() | (before != 0)))
    restarted = rows.where(~status & (F.col("value") != before))
    return down.select(*series, F.lit("down").alias("kind"), F.col("ts").alias("started_at"), F.col("up").alias("ended_at")).union(
        restarted.select(*series, F.lit("restart"), "previous.ts", "ts")
    )


def incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage and restart of the monitored targets, with its start and end."""
    return incidents(Tables(spark, data_dir).samples)


INCIDENT_LOG_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM samples
           WHERE metric IN ('pg_up', 'fx_api_request_success', 'process_start_time_seconds', 'node_boot_time_seconds')),
n AS (SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous,
        min(CASE WHEN value != 0 THEN ts END) OVER (PARTITION BY metric, labels ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS up
      FROM s WINDOW w AS (PARTITION BY metric, labels ORDER BY ts))
SELECT metric, labels, 'down' AS kind, ts AS started_at, up AS ended_at FROM n
WHERE metric IN ('pg_up', 'fx_api_request_success') AND value = 0 AND (previous IS NULL OR previous != 0)
UNION ALL
SELECT metric, labels, 'restart', previous_ts, ts FROM n
WHERE metric NOT IN ('pg_up', 'fx_api_request_success') AND value != previous
"""
