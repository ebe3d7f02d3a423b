"""Streaming jobs: closed windows equal the batch rate; restarts add no duplicates."""

import datetime as dt


from fundscope.operators.timeseries import grid, rate
from fundscope.streaming.samples import final_latest, run_stream_latest, run_stream_rate, sample_stream

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = "metric string, labels string, ts timestamp, value double"


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(start_s, end_s, series=("a", "b")):
    out = []
    for s in series:
        v = 0.0
        for k in range(start_s, end_s, 15):
            v = 5.0 if (k // 15) % 13 == 12 else v + 10.0 + (k % 7)  # made-up counter with resets
            out.append(("c_total", f'{{s="{s}"}}', T0 + dt.timedelta(seconds=k + 1), v))
    return out


def test_stream_rate_equals_batch_on_closed_windows_and_survives_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows1, rows2 = _rows(0, 1200), _rows(1200, 2400)
    _write(spark, rows1, src, "part1")
    schema = spark.createDataFrame([], SCHEMA).schema
    run_stream_rate(sample_stream(spark, f"{src}/*/*.parquet", schema), out, ck, 60, 60, 120)
    _write(spark, rows2, src, "part2")
    run_stream_rate(sample_stream(spark, f"{src}/*/*.parquet", schema), out, ck, 60, 60, 120)
    got = spark.read.parquet(out)
    assert got.groupBy("metric", "labels", "window_end").count().where("count > 1").count() == 0
    allrows = spark.createDataFrame(rows1 + rows2, SCHEMA)
    g = grid(allrows, start=T0 + dt.timedelta(seconds=60), end=T0 + dt.timedelta(seconds=2400), step=60)
    batch = {(r.labels, r.ts): r.rate for r in rate(allrows, g, 60).collect()}
    streamed = {(r.labels, r.window_end): r.rate for r in got.collect()}
    assert streamed and set(streamed) <= set(batch)
    for k, v in streamed.items():
        assert abs(v - batch[k]) <= 1e-9 * max(1.0, abs(v))
    # every window closed by the watermark (ends at least 120 s before the last event) is present
    last = max(r[2] for r in rows2)
    closed = {k for k in batch if k[1].replace(tzinfo=UTC) <= last - dt.timedelta(seconds=180)}
    assert closed <= set(streamed)


def test_finished_stream_has_every_window(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = _rows(0, 900)
    _write(spark, rows, src, "part1")
    samples = spark.createDataFrame(rows, SCHEMA)
    run_stream_rate(sample_stream(spark, f"{src}/*/*.parquet", samples.schema), out, ck, 60, 60, 600, finish=True)
    g = grid(samples, start=T0 + dt.timedelta(seconds=60), end=T0 + dt.timedelta(seconds=960), step=60)
    batch = {(r.labels, r.ts): r.rate for r in rate(samples, g, 60).collect()}
    streamed = {(r.labels, r.window_end): r.rate for r in spark.read.parquet(out).collect()}
    assert streamed.keys() == batch.keys()
    assert all(abs(streamed[k] - v) <= 1e-9 * max(1.0, abs(v)) for k, v in batch.items())


def test_stream_latest_older_arrival_never_wins(spark, tmp_path):
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = lambda: sample_stream(spark, f"{src}/*/*.parquet", schema, files_per_batch=1)
    _write(spark, [("m", "{}", T0 + dt.timedelta(seconds=60), 60.0)], src, "p1")
    run_stream_latest(stream(), ck)
    _write(spark, [("m", "{}", T0 + dt.timedelta(seconds=30), 5.0), ("n", "{}", T0, 12.0), (None, None, T0, 1.0)], src, "p2")
    _write(spark, [("n", "{}", T0 + dt.timedelta(seconds=5), 9.0)], src, "p3")
    for _ in range(2):  # a restart without new files changes nothing
        run_stream_latest(stream(), ck)
        res = {r.metric: (r.value, r.band) for r in final_latest(spark, ck).collect()}
        assert res == {"m": (60.0, "dark-red"), "n": (9.0, "green"), None: (1.0, "green")}
