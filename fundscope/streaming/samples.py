"""Structured Streaming jobs over arriving metric samples.

- ``stream_rate``: counter rates over sliding event-time windows. Windows are
  ``(e - window, e]`` with ``e`` on whole multiples of ``slide``: event time is
  shifted back one microsecond so Spark's ``[start, end)`` windows become
  left-open. A watermark bounds lateness; append mode emits each window once it is
  closed, into a Parquet sink that is exactly-once with the checkpoint.
- ``stream_latest``: running latest sample and colour band per series, as a
  stateful aggregation (one state row per series) in update mode; each micro-batch
  is written idempotently under its batch id, and the final state is the newest
  row per series across batches.

Both restart from their checkpoint without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.timeseries import band
from fundscope.session import new_work_dir
from fundscope.sources.tables import read_table, table_path

US = 1_000_000
FILES_PER_BATCH = 100
END_OF_INPUT = "9999-01-01 00:00:00"  # later than any sample
LATEST_BANDS = [(10.0, "yellow"), (50.0, "dark-red")]


def sample_stream(spark: SparkSession, path: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Samples arriving as Parquet files at ``path`` (a folder, a file or a glob),
    oldest files first, ``files_per_batch`` in each micro-batch."""
    if path.endswith(".parquet"):
        # The file source lists folders; a one-name glob lets it take a single file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _window_rate(pts: Column, end_us: Column, window: int) -> tuple[Column, Column]:
    """(n, rate) of a window's sorted distinct samples ``array<struct<t, value>>``,
    evaluated at the window end with reset correction and edge extrapolation."""
    n = F.size(pts)
    first, last = pts[0], F.element_at(pts, -1)
    resets = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            (i < n) & (pts[i]["value"] < pts[i - 1]["value"]), pts[i - 1]["value"]
        ).otherwise(F.lit(0.0)),
    )
    inc = last["value"] - first["value"] + resets
    span = (last["t"] - first["t"]) / US
    gap = span / (n - 1)
    head0 = (first["t"] - (end_us - F.lit(window * US))) / US
    tail0 = (end_us - last["t"]) / US
    head = F.when(head0 >= 1.1 * gap, gap / 2).otherwise(head0)
    tail = F.when(tail0 >= 1.1 * gap, gap / 2).otherwise(tail0)
    head = F.when((inc > 0) & (first["value"] >= 0), F.least(head, span * first["value"] / inc)).otherwise(head)
    rate = F.when(span > 0, inc * (span + head + tail) / span / F.lit(float(window)))
    return n, rate


def windowed_rates(stream: DataFrame, window: int = 60, slide: int = 60, lateness: int = 600) -> DataFrame:
    """Streaming counter rates per series and closed window (append mode)."""
    s = stream.withColumn("ets", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).withWatermark("ets", f"{lateness} seconds")
    agg = s.groupBy(F.window("ets", f"{window} seconds", f"{slide} seconds").alias("w"), "metric", "labels").agg(
        F.collect_set(F.struct(F.unix_micros("ts").alias("t"), F.col("value").alias("value"))).alias("pts")
    )
    pts = F.array_sort(F.col("pts"))
    end_us = F.unix_micros(F.col("w.end"))
    n, rate = _window_rate(pts, end_us, window)
    out = agg.select("metric", "labels", F.col("w.end").alias("window_end"), n.alias("n"), rate.alias("rate"))
    return out.where((F.col("n") >= 2) & F.col("rate").isNotNull()).drop("n")


def run_stream_rate(
    stream: DataFrame, out_dir: str, checkpoint: str, window: int = 60, slide: int = 60, lateness: int = 600, finish: bool = False
) -> None:
    """Run the windowed rates until the available input is processed.

    A window is written once the watermark has passed it, so the last ones wait for later samples. With
    ``finish`` the input is over: a second run from the same checkpoint reads one row dated far ahead,
    which closes every window and never leaves its own. Samples that arrive after that are late.
    """
    spark, ends = stream.sparkSession, f"{checkpoint}-end"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{ends}/none")
    both = stream.unionByName(spark.readStream.schema(stream.schema).parquet(f"{ends}/*"))

    def run() -> None:
        (
            windowed_rates(both, window, slide, lateness)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    run()
    if finish:
        end = spark.range(1).select(F.lit(END_OF_INPUT).cast("timestamp").alias("ts"))
        rows = end.select(*[F.col("ts") if f.name == "ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema])
        rows.write.mode("overwrite").parquet(f"{ends}/over")
        run()


def stream_rate(
    spark: SparkSession, data_dir: str, window: int = 60, slide: int = 60, lateness: int = 600, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Counter rates over sliding windows of the samples read as a stream, the last windows included."""
    schema = read_table(spark, data_dir, "samples").schema
    base = new_work_dir(spark, "stream-rate")
    stream = sample_stream(spark, table_path(data_dir, "samples"), schema, files_per_batch)
    run_stream_rate(stream, f"{base}/out", f"{base}/checkpoint", window, slide, lateness, finish=True)
    return spark.read.parquet(f"{base}/out").select("metric", "labels", "window_end", "rate")


def latest_state(stream: DataFrame) -> DataFrame:
    """Stateful latest sample per series: an older arrival never replaces a newer one."""
    agg = stream.groupBy("metric", "labels").agg(F.max_by(F.struct("ts", "value"), "ts").alias("r"))
    return agg.select("metric", "labels", "r.ts", "r.value")


def run_stream_latest(stream: DataFrame, checkpoint: str) -> None:
    """Bring the latest values below ``checkpoint`` up to date with the available input.

    They live in the stream's state only, so what is stored grows with the number of series, not of batches."""
    query = latest_state(stream).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def final_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The newest sample of every series as of the last finished batch, with its colour band."""
    state = spark.read.format("statestore").load(checkpoint)
    sample = state.schema["value"].dataType.names[0]  # the aggregate keeps the sample first, then its time
    last = state.select("key.metric", "key.labels", F.col("value")[sample].alias("r"))
    return last.select("metric", "labels", "r.ts", "r.value", band(F.col("r.value"), LATEST_BANDS, "green").alias("band"))


def stream_latest(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running latest value and threshold band per series over the samples read as a stream."""
    schema = read_table(spark, data_dir, "samples").schema
    checkpoint = new_work_dir(spark, "stream-latest")
    run_stream_latest(sample_stream(spark, table_path(data_dir, "samples"), schema, files_per_batch), checkpoint)
    return final_latest(spark, checkpoint)
