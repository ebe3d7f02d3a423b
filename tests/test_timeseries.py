"""Time-series operators against brute-force pandas evaluations."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundscope.operators import timeseries as ts
from fundscope.operators.timeseries import grid, instant, label, rate
from fundscope.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")


def _brute_rate(times, values, t, w):
    pts = sorted((ti, vi) for ti, vi in zip(times, values) if t - w < ti <= t)
    if len(pts) < 2:
        return None
    ts_, vs = [p[0] for p in pts], [p[1] for p in pts]
    inc = vs[-1] - vs[0] + sum(vs[i - 1] for i in range(1, len(vs)) if vs[i] < vs[i - 1])
    span = ts_[-1] - ts_[0]
    if span <= 0:
        return None
    gap = span / (len(pts) - 1)
    head, tail = ts_[0] - (t - w), t - ts_[-1]
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    if inc > 0 and vs[0] >= 0:
        head = min(head, span * vs[0] / inc)
    return inc * (span + head + tail) / span / w


def _brute_instant(times, values, t, lookback):
    pts = [(ti, vi) for ti, vi in zip(times, values) if t - lookback < ti <= t]
    return max(pts)[1] if pts else None


def test_rate_worked_example(spark):
    rows = [("c_total", "{}", T0 + dt.timedelta(seconds=s), v) for s, v in [(15, 100.0), (30, 115.0), (45, 130.0), (60, 145.0)]]
    s = _samples(spark, rows)
    g = grid(s, start=T0 + dt.timedelta(seconds=60), end=T0 + dt.timedelta(seconds=60), step=60)
    out = rate(s, g, 60).collect()
    assert len(out) == 1 and out[0]["rate"] == pytest.approx(1.0)


def test_rate_corrects_resets_and_needs_two_samples(spark):
    pts = [(5, 50.0), (20, 80.0), (35, 3.0), (50, 20.0), (125, 5.0)]
    rows = [("c_total", '{a="x"}', T0 + dt.timedelta(seconds=s), v) for s, v in pts]
    # an exact repeat of a row must not change anything
    rows.append(rows[1])
    s = _samples(spark, rows)
    g = grid(s, start=T0 + dt.timedelta(seconds=60), end=T0 + dt.timedelta(seconds=180), step=60)
    got = {r["ts"].replace(tzinfo=UTC): r["rate"] for r in rate(s, g, 60).collect()}
    for k in range(3):
        t = 60 + 60 * k
        exp = _brute_rate([p[0] for p in pts], [p[1] for p in pts], t, 60)
        key = T0 + dt.timedelta(seconds=t)
        if exp is None:
            assert key not in got
        else:
            assert got[key] == pytest.approx(exp)


def test_label_extraction_unescapes(spark):
    # label text made up for the test, with escaped quote, backslash and newline
    df = spark.createDataFrame([('{a="x\\"y",b="p\\\\q",c="l1\\nl2"}',)], "labels string")
    r = df.select(label("a").alias("a"), label("b").alias("b"), label("c").alias("c"), label("d").alias("d")).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == ('x"y', "p\\q", "l1\nl2", None)


@pytest.fixture(scope="module")
def real_samples(spark, small_dir):
    return read_table(spark, small_dir, "samples")


def _by_series(pdf):
    out = {}
    for (m, lab), grp in pdf.groupby(["metric", "labels"]):
        g2 = grp.drop_duplicates("t")
        out[(m, lab)] = (list(g2["t"]), list(g2["value"]))
    return out


@pytest.mark.parametrize("window", [60, 300])
def test_rate_matches_brute_force_on_real_samples(spark, real_samples, window):
    s = real_samples.where(F.col("metric").isin("node_cpu_seconds_total", "pg_stat_database_blks_hit", "fx_rate_usd_eur"))
    g = grid(real_samples)
    got = rate(s, g, window).select("metric", "labels", F.unix_micros("ts").alias("t"), "rate").toPandas()
    pdf = s.select("metric", "labels", (F.unix_micros("ts") / 1e6).alias("t"), "value").toPandas()
    bounds = real_samples.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).first()
    start = math.ceil(bounds["a"].timestamp() / 60) * 60
    end = math.floor(bounds["b"].timestamp() / 60) * 60
    series = _by_series(pdf)
    exp = {}
    for key, (ts_, vs) in series.items():
        for t in range(start, end + 1, 60):
            r = _brute_rate(ts_, vs, t, window)
            if r is not None:
                exp[(key[0], key[1], t)] = r
    gotd = {(r.metric, r.labels, int(r.t // 1_000_000)): r.rate for r in got.itertuples()}
    assert set(gotd) == set(exp)
    for k, v in exp.items():
        assert gotd[k] == pytest.approx(v, rel=1e-7, abs=1e-9)


def test_instant_matches_brute_force_on_real_samples(spark, real_samples):
    s = real_samples.where(F.col("metric").isin("pg_up", "node_memory_MemTotal_bytes", "node_filesystem_free_bytes"))
    g = grid(real_samples)
    got = instant(s, g, 300).select("metric", "labels", F.unix_micros("ts").alias("t"), "value").toPandas()
    pdf = s.select("metric", "labels", (F.unix_micros("ts") / 1e6).alias("t"), "value").toPandas()
    bounds = real_samples.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).first()
    start = math.ceil(bounds["a"].timestamp() / 60) * 60
    end = math.floor(bounds["b"].timestamp() / 60) * 60
    exp = {}
    for key, (ts_, vs) in _by_series(pdf).items():
        for t in range(start, end + 1, 60):
            v = _brute_instant(ts_, vs, t, 300)
            if v is not None:
                exp[(key[0], key[1], t)] = v
    gotd = {(r.metric, r.labels, int(r.t // 1_000_000)): r.value for r in got.itertuples()}
    assert gotd == exp


def test_combine_default_and_age(spark):
    from fundscope.operators.timeseries import age, combine, or_default

    a = spark.createDataFrame([('{i="1"}', 0, 6.0), ('{i="1"}', 1, 8.0), ('{i="2"}', 0, 1.0)], "labels string, k long, value double")
    b = spark.createDataFrame([('{i="1"}', 0, 2.0), ('{i="1"}', 1, 0.0), ('{i="3"}', 0, 1.0)], "labels string, k long, value double")
    assert [tuple(r) for r in combine(a, b, "/").collect()] == [('{i="1"}', 0, 3.0)]
    assert sorted(tuple(r) for r in combine(a, b, "-").collect()) == [('{i="1"}', 0, 4.0), ('{i="1"}', 1, 8.0)]
    s = _samples(spark, [("m", "{}", T0, 1.0), ("m", "{}", T0 + dt.timedelta(seconds=180), 1.0)])
    g = grid(s, start=T0, end=T0 + dt.timedelta(seconds=180), step=60)
    filled = or_default(spark.createDataFrame([(1, 5.0)], "k long, value double"), g, s, 0.0)
    assert [r.value for r in filled.orderBy("k").collect()] == [0.0, 5.0, 0.0, 0.0]
    epoch = T0.timestamp() - 120
    aged = age(spark.createDataFrame([(0, epoch)], "k long, value double"), g, 60.0).first()
    assert aged.value == pytest.approx(2.0)


def test_newest_samples_are_found_without_sorting_all(spark):
    rows = [("m", "{}", dt.datetime(2026, 1, 1, 0, 0, 7 * i), float(i)) for i in range(8)]
    s = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    out = ts.instant(s, ts.grid(s, start=0, end=60 * ts.US, step=60))
    assert "SortAggregate" not in out._jdf.queryExecution().toString()


def test_many_samples_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = [("a_total", "{}", dt.datetime(2026, 1, 1, i // 60, i % 60), float(i % 50)) for i in range(600)]
    s = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    usual = sorted(map(tuple, ts.with_previous(s, 120).collect()), key=str)
    monkeypatch.setattr(ts, "TASK_SAMPLES", 20)
    dealt = ts.with_previous(s, 120)
    assert dealt.rdd.getNumPartitions() == 30 and sorted(map(tuple, dealt.collect()), key=str) == usual
