"""Monitoring jobs: dashboard measures for databases, hosts and a currency feed.

Every job reads the ``samples`` table of a data folder and evaluates on a step grid
(default: whole minutes inside the data, every 60 s). ``inst`` is the as-of value
with a 300 s look-back, ``rate_w`` the reset-corrected counter rate over ``w``
seconds. Operands of arithmetic pair up when their label texts are equal; a
division by zero yields no row (or NULL where a job says so). Metric filters are
applied before any shuffle so that they reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import timeseries
from fundscope.operators.timeseries import (
    SERIES,
    US,
    Grid,
    age,
    aggregate_series,
    band,
    distinct_samples,
    grid,
    instant,
    label,
    or_default,
    rate,
    select_series,
)
from fundscope.session import materialize
from fundscope.sources.tables import Tables

MB = 1024.0 * 1024.0
CURRENCIES = ["kzt", "eur", "rub", "gbp", "cny"]
DB = "pg_stat_database_"

# Swap-usage colour bands of the host dashboard: (lower bound, band), base 'green'.
SWAP_BANDS = [(10.0, "yellow"), (50.0, "dark-red")]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).samples


def _metrics(samples: DataFrame, names: list[str]) -> DataFrame:
    return samples.where(F.col("metric").isin(names))


def _t_sec(g: Grid) -> Column:
    return g.t_us("k") / US


class Vectors:
    """Instant and rate vectors of one samples table on one grid.

    By default each request computes its vector from the samples, with the metric
    filter pushed into the scan. A job that needs many measures (the KPI sets)
    passes ``inst_metrics`` and ``rate_metrics``: those vectors are then computed
    once over the union of metrics and checkpointed, and every measure filters
    them, so the samples are scanned and shuffled once per vector instead of once
    per measure.
    """

    def __init__(self, samples: DataFrame, g: Grid, inst_metrics: list[str] | Column | None = None,
                 rate_metrics: dict[int, list[str]] | None = None):
        self.samples, self.g = samples, g
        self._inst = None
        if inst_metrics is not None:
            pred = inst_metrics if isinstance(inst_metrics, Column) else F.col("metric").isin(inst_metrics)
            self._inst = materialize(instant(samples.where(pred), g))
        self._rates = {w: materialize(rate(_metrics(samples, ms), g, w)) for w, ms in (rate_metrics or {}).items()}

    def inst(self, metrics: list[str]) -> DataFrame:
        if self._inst is not None:
            return self._inst.where(F.col("metric").isin(metrics))
        return instant(_metrics(self.samples, metrics), self.g)

    def inst_matching(self, name_regex: str) -> DataFrame:
        src = self._inst if self._inst is not None else self.samples
        sel = select_series(src, name_regex=name_regex)
        return sel if self._inst is not None else instant(sel, self.g)

    def rate(self, metrics: list[str], window: int) -> DataFrame:
        if window in self._rates:
            return self._rates[window].where(F.col("metric").isin(metrics))
        return rate(_metrics(self.samples, metrics), self.g, window)


def _vectors(spark: SparkSession, data_dir: str, start, end, step: int) -> Vectors:
    s = _samples(spark, data_dir)
    return Vectors(s, grid(s, start, end, step))


def labels_text(**cols: Column) -> Column:
    """Canonical label text ``{a="x",b="y"}`` from label columns (NULL ones omitted)."""

    def esc(c: Column) -> Column:
        c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
        c = F.replace(c, F.lit('"'), F.lit('\\"'))
        return F.replace(c, F.lit("\n"), F.lit("\\n"))

    parts = [F.when(c.isNotNull(), F.concat(F.lit(n + '="'), esc(c), F.lit('"'))) for n, c in sorted(cols.items())]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _pivot(df: DataFrame, keys: list[str], names: dict[str, str], value: str = "value") -> DataFrame:
    """One row per key with one column per metric (``names``: metric -> column)."""
    aggs = [F.max(F.when(F.col("metric") == m, F.col(value))).alias(c) for m, c in names.items()]
    return df.groupBy(*keys).agg(*aggs)


# ---------------------------------------------------------------- generic series jobs


def instant_values(spark: SparkSession, data_dir: str, lookback: int = 300, start=None, end=None, step: int = 60) -> DataFrame:
    """As-of value of every series at each grid step, looking back at most ``lookback`` s."""
    s = _samples(spark, data_dir)
    g = grid(s, start, end, step)
    return instant(s, g, lookback).select("metric", "labels", "ts", "value")


def is_counter(metric: Column) -> Column:
    """Counter series by naming: ``*_total`` and the per-database statistics counters."""
    return metric.endswith("_total") | metric.startswith(DB)


def counter_rate(spark: SparkSession, data_dir: str, window: int = 60, start=None, end=None, step: int = 60, metrics: list[str] | None = None) -> DataFrame:
    """Per-second increase of every counter series at each step over ``window`` seconds."""
    s = _samples(spark, data_dir)
    g = grid(s, start, end, step)
    sel = _metrics(s, metrics) if metrics else s.where(is_counter(F.col("metric")))
    return rate(sel, g, window).select("metric", "labels", "ts", "rate")


def select_series_job(spark: SparkSession, data_dir: str, name: str | None = None, name_regex: str | None = None, **labels: str) -> DataFrame:
    """Distinct samples by metric name or anchored pattern and label equality; without any, all samples."""
    sel = select_series(_samples(spark, data_dir), name=name, name_regex=name_regex, **labels)
    return distinct_samples(sel).select("metric", "labels", "ts", "value")


def usd_rate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples of every USD rate of the currency feed."""
    return select_series_job(spark, data_dir, name_regex="fx_rate_usd_.*", job="fx_exporter")


def label_values(spark: SparkSession, data_dir: str, metric: str = "pg_stat_database_blks_hit", label: str = "datname") -> DataFrame:
    """Distinct values of one label among one metric's samples."""
    s = _samples(spark, data_dir).where(F.col("metric") == metric)
    return s.select(timeseries.label(label).alias("value")).where(F.col("value").isNotNull()).distinct()


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series reduced to its latest non-NULL, non-NaN sample; arrival order never matters."""
    s = _samples(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    r = s.groupBy(*SERIES).agg(F.max_by(F.struct("ts", "value"), "ts").alias("r"))
    return r.select(*SERIES, "r.ts", "r.value")


# ---------------------------------------------------------------- database measures


def exporter_uptime_frame(vec: Vectors, job: str = "postgres_exporter") -> DataFrame:
    sel = select_series(vec.inst(["process_start_time_seconds"]), job=job)
    v = age(sel, vec.g, 60.0)
    return v.select(label("instance").alias("instance"), "ts", F.col("value").alias("uptime_min"))


def exporter_uptime(spark: SparkSession, data_dir: str, job: str = "postgres_exporter", start=None, end=None, step: int = 60) -> DataFrame:
    """Minutes since each exporter process of ``job`` started, at every grid step."""
    return exporter_uptime_frame(_vectors(spark, data_dir, start, end, step), job)


def database_status_frame(vec: Vectors) -> DataFrame:
    up = aggregate_series(vec.inst(["pg_up"]), "max")
    return or_default(up, vec.g, vec.samples, 0.0).select("ts", F.col("value").alias("status"))


def database_status(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Database up status at every step: the greatest pg_up value, 0 when none reports."""
    return database_status_frame(_vectors(spark, data_dir, start, end, step))


def _db_filter(df: DataFrame, datname: str | None) -> DataFrame:
    return df if datname is None else df.where(label("datname") == datname)


def cache_hit_frame(vec: Vectors, datname: str | None = None) -> DataFrame:
    hit, read = DB + "blks_hit", DB + "blks_read"
    g = vec.g
    r = _db_filter(vec.rate([hit, read], 300), datname)
    p = _pivot(r, ["labels", "k"], {hit: "h", read: "r"}, "rate").where(F.col("h").isNotNull() & F.col("r").isNotNull())
    p = p.where((F.col("h") + F.col("r")) != 0)
    return p.select(
        label("instance").alias("instance"),
        label("datname").alias("datname"),
        g.ts("k").alias("ts"),
        (100.0 * F.col("h") / (F.col("h") + F.col("r"))).alias("hit_pct"),
    )


def cache_hit_percent(spark: SparkSession, data_dir: str, datname: str | None = None, start=None, end=None, step: int = 60) -> DataFrame:
    """Buffer cache hit percentage per database from five-minute block rates."""
    return cache_hit_frame(_vectors(spark, data_dir, start, end, step), datname)


THROUGHPUT_RATES = {
    "commits": DB + "xact_commit",
    "rollbacks": DB + "xact_rollback",
    "tup_fetched": DB + "tup_fetched",
    "tup_returned": DB + "tup_returned",
    "disk_reads": DB + "blks_read",
    "cache_hits": DB + "blks_hit",
}


def database_throughput_frame(vec: Vectors, datname: str | None = None) -> DataFrame:
    g = vec.g
    by_metric = {m: n for n, m in THROUGHPUT_RATES.items()}
    measure = None
    for m, n in by_metric.items():
        cond = F.col("metric") == m
        measure = F.when(cond, F.lit(n)) if measure is None else measure.when(cond, F.lit(n))
    r = _db_filter(vec.rate(list(by_metric), 60), datname)
    rates = r.select("labels", measure.alias("measure"), "k", F.col("rate").alias("value"))
    ret, fet = DB + "tup_returned", DB + "tup_fetched"
    v = _db_filter(vec.inst([ret, fet]), datname)
    rows = _pivot(v, ["labels", "k"], {ret: "a", fet: "b"}).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    rows = rows.select("labels", F.lit("rows_processed").alias("measure"), "k", (F.col("a") + F.col("b")).alias("value"))
    u = rates.unionByName(rows)
    return u.select(
        label("instance").alias("instance"), label("datname").alias("datname"), "measure", g.ts("k").alias("ts"), "value"
    )


def database_throughput(spark: SparkSession, data_dir: str, datname: str | None = None, start=None, end=None, step: int = 60) -> DataFrame:
    """Per-database commit, rollback, tuple, disk-read and cache-hit rates, and rows processed."""
    return database_throughput_frame(_vectors(spark, data_dir, start, end, step), datname)


# ---------------------------------------------------------------- host measures


def host_cpu_frame(vec: Vectors) -> DataFrame:
    g = vec.g
    r = select_series(vec.rate(["node_cpu_seconds_total"], 60), mode="idle")
    return (
        r.groupBy(label("instance").alias("instance"), "k")
        .agg(F.avg("rate").alias("idle"))
        .select("instance", g.ts("k").alias("ts"), (100.0 - 100.0 * F.col("idle")).alias("cpu_pct"))
    )


def host_cpu_percent(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Busy CPU percentage per host: 100 minus the average idle rate across its CPUs."""
    return host_cpu_frame(_vectors(spark, data_dir, start, end, step))


MEMORY = {
    "node_memory_MemAvailable_bytes": "avail",
    "node_memory_MemTotal_bytes": "total",
    "node_memory_SwapFree_bytes": "sfree",
    "node_memory_SwapTotal_bytes": "stotal",
}


def _memory(vec: Vectors) -> DataFrame:
    g = vec.g
    v = vec.inst(list(MEMORY))
    p = _pivot(v, ["labels", "k"], MEMORY)
    mem = F.when(F.col("total") != 0, 100.0 * (1.0 - F.col("avail") / F.col("total")))
    swap = F.when(F.col("stotal") != 0, 100.0 * (1.0 - F.col("sfree") / F.col("stotal")))
    return p.select(label("instance").alias("instance"), "k", g.ts("k").alias("ts"), mem.alias("mem_pct"), swap.alias("swap_pct"))


def memory_used_percent(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Memory and swap use percentages per host at every step."""
    m = _memory(_vectors(spark, data_dir, start, end, step))
    return m.where(F.col("mem_pct").isNotNull()).select("instance", "ts", "mem_pct", "swap_pct")


def threshold_bands(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Colour band of each host's swap-usage percentage at every step."""
    m = _memory(_vectors(spark, data_dir, start, end, step)).where(F.col("swap_pct").isNotNull())
    return m.select("instance", "ts", "swap_pct", band(F.col("swap_pct"), SWAP_BANDS, "green").alias("band"))


def disk_used_frame(vec: Vectors) -> DataFrame:
    g = vec.g
    size, free = "node_filesystem_size_bytes", "node_filesystem_free_bytes"
    v = vec.inst([size, free])
    is_size, is_free = F.col("metric") == size, F.col("metric") == free
    a = v.groupBy(label("instance").alias("instance"), "k").agg(
        F.sum(F.when(is_size, F.col("value"))).alias("S"),
        F.sum(F.when(is_free, F.col("value"))).alias("Fr"),
    )
    a = a.where(F.col("S").isNotNull() & F.col("Fr").isNotNull() & (F.col("S") != 0))
    return a.select("instance", g.ts("k").alias("ts"), (100.0 * (F.col("S") - F.col("Fr")) / F.col("S")).alias("disk_pct"))


def disk_used_percent(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Used share of all filesystems of each host at every step."""
    return disk_used_frame(_vectors(spark, data_dir, start, end, step))


IO_RATES = {
    "node_network_transmit_bytes_total": ("net_out_mb", MB),
    "node_network_receive_bytes_total": ("net_in_mb", MB),
    "node_disk_read_bytes_total": ("disk_read_mb", MB),
    "node_disk_written_bytes_total": ("disk_write_mb", MB),
    "node_disk_reads_completed_total": ("read_ops", 1.0),
}


def host_io_frame(vec: Vectors) -> DataFrame:
    r = vec.rate(list(IO_RATES), 60)
    measure, scale = None, None
    for m, (name, div) in IO_RATES.items():
        cond = F.col("metric") == m
        measure = F.when(cond, F.lit(name)) if measure is None else measure.when(cond, F.lit(name))
        scale = F.when(cond, F.lit(div)) if scale is None else scale.when(cond, F.lit(div))
    return r.select(
        label("instance").alias("instance"),
        label("device").alias("device"),
        measure.alias("measure"),
        "ts",
        (F.col("rate") / scale).alias("value"),
    )


def host_io_rates(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Per-second network and disk throughput (MB) and read operations per host device."""
    return host_io_frame(_vectors(spark, data_dir, start, end, step))


# ---------------------------------------------------------------- currency feed


def fx_cross_frame(vec: Vectors) -> DataFrame:
    g = vec.g
    v = vec.inst_matching("fx_rate_usd_.*")
    eur = v.where(F.col("metric") == "fx_rate_usd_eur").select("labels", "k", F.col("value").alias("eur"))
    mean = _fx_mean(v)
    spot = v.where(F.col("metric").isin([f"fx_rate_usd_{c}" for c in CURRENCIES])).select(
        "labels", "k", F.regexp_extract("metric", "^fx_rate_usd_(.*)$", 1).alias("currency"), F.col("value").alias("spot")
    )
    j = spot.join(eur, ["labels", "k"]).where(F.col("eur") != 0)
    j = j.select(label("instance").alias("instance"), "currency", "k", "spot", (F.col("spot") / F.col("eur")).alias("cross"))
    return j.join(mean, ["instance", "k"], "left").select("instance", "currency", g.ts("k").alias("ts"), "spot", "cross", "mean_rate")


def _fx_mean(v: DataFrame) -> DataFrame:
    """Average as-of value over every USD rate series of each feed instance."""
    return v.groupBy(label("instance").alias("instance"), "k").agg(F.avg("value").alias("mean_rate"))


def fx_cross_rate(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Cross rate of each currency against the euro, and the mean of all USD rates, per step."""
    return fx_cross_frame(_vectors(spark, data_dir, start, end, step))


FEED = {
    "fx_api_request_success": "ok",
    "fx_api_last_update_unix": "last_update",
    "fx_exporter_scrape_timestamp": "scraped",
    "fx_api_request_latency_seconds": "latency_s",
    "fx_rate_count": "rate_count",
}


def fx_feed_frame(vec: Vectors) -> DataFrame:
    g = vec.g
    v = vec.inst(list(FEED))
    v = v.withColumn("instance", label("instance"))
    p = _pivot(v, ["instance", "k"], FEED)
    t = _t_sec(g)
    return p.select(
        "instance",
        g.ts("k").alias("ts"),
        "ok",
        (t - F.col("last_update")).alias("data_age_s"),
        (t - F.col("scraped")).alias("scrape_age_s"),
        "latency_s",
        "rate_count",
    )


def fx_feed_health(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """Currency feed health per step: success flag, data and scrape age, latency, rate count."""
    return fx_feed_frame(_vectors(spark, data_dir, start, end, step))


def fx_trend_frame(vec: Vectors, window: int = 600) -> DataFrame:
    """Ten-minute rate of every USD rate gauge (every fall reads as a reset)."""
    r = vec.rate([f"fx_rate_usd_{c}" for c in CURRENCIES], window)
    return r.select(
        label("instance").alias("instance"),
        F.regexp_extract("metric", "^fx_rate_usd_(.*)$", 1).alias("currency"),
        "ts",
        F.col("rate").alias("trend"),
    )


# ---------------------------------------------------------------- KPI sets


def _kpi(df: DataFrame, kpi: str, value: str, **lbl: str) -> DataFrame:
    if lbl:
        lab = labels_text(**{k: F.col(v) for k, v in lbl.items()})
    else:
        lab = F.col("labels") if "labels" in df.columns else F.lit("{}")
    return df.select(F.lit(kpi).alias("kpi"), lab.alias("labels"), "ts", F.col(value).cast("double").alias("value"))


def _series_kpi(vec: Vectors, kpi: str, metric: str, scale: float = 1.0, window: int | None = None,
                keep=None) -> DataFrame:
    if window is None:
        out = vec.inst([metric]).withColumn("v", F.col("value") / scale)
    else:
        out = vec.rate([metric], window).withColumn("v", F.col("rate") / scale)
    if keep is not None:
        out = keep(out)
    return _kpi(out, kpi, "v")


DATABASE_INSTANT = ["process_start_time_seconds", "pg_up", "pg_stat_activity_count", "pg_database_size_bytes",
                    DB + "tup_returned", DB + "tup_fetched"]
DATABASE_RATES = {60: list(THROUGHPUT_RATES.values()), 300: [DB + "blks_hit", DB + "blks_read"]}


def database_kpis(spark: SparkSession, data_dir: str, database: str | None = None, start=None, end=None, step: int = 60) -> DataFrame:
    """The 13 database dashboard measures as one (kpi, labels, ts, value) table.
    The instant and rate vectors are computed once and shared by all measures."""
    s = _samples(spark, data_dir)
    vec = Vectors(s, grid(s, start, end, step), DATABASE_INSTANT, DATABASE_RATES)

    def db(df: DataFrame) -> DataFrame:
        return _db_filter(df, database)

    parts = [
        _kpi(exporter_uptime_frame(vec, "postgres_exporter"), "database_uptime_min", "uptime_min", instance="instance"),
        _kpi(exporter_uptime_frame(vec, "node_exporter"), "host_exporter_uptime_min", "uptime_min", instance="instance"),
        _kpi(database_status_frame(vec), "status", "status"),
        _series_kpi(vec, "connections", "pg_stat_activity_count", keep=db),
        _series_kpi(vec, "size_mb", "pg_database_size_bytes", MB, keep=db),
        _series_kpi(vec, "disk_reads_per_s", DB + "blks_read", window=60, keep=db),
        _series_kpi(vec, "cache_hits_per_s", DB + "blks_hit", window=60, keep=db),
        _kpi(cache_hit_frame(vec, database), "cache_hit_pct", "hit_pct", datname="datname", instance="instance"),
        _series_kpi(vec, "tup_fetched_per_s", DB + "tup_fetched", window=60, keep=db),
        _series_kpi(vec, "tup_returned_per_s", DB + "tup_returned", window=60, keep=db),
        _series_kpi(vec, "commits_per_s", DB + "xact_commit", window=60, keep=db),
        _series_kpi(vec, "rollbacks_per_s", DB + "xact_rollback", window=60, keep=db),
    ]
    rows = database_throughput_frame(vec, database).where(F.col("measure") == "rows_processed")
    parts.append(_kpi(rows, "rows_processed", "value", datname="datname", instance="instance"))
    return reduce(DataFrame.unionByName, parts)


HOST_INSTANT = ["node_procs_running", "node_load1", "node_time_seconds", "node_boot_time_seconds", *MEMORY,
                "node_filesystem_size_bytes", "node_filesystem_free_bytes"]
HOST_RATES = {60: ["node_cpu_seconds_total", *IO_RATES]}
IO_KPIS = {
    "net_out_mb": "network_out_mb_per_s",
    "net_in_mb": "network_in_mb_per_s",
    "disk_read_mb": "disk_read_mb_per_s",
    "disk_write_mb": "disk_write_mb_per_s",
    "read_ops": "read_ops_per_s",
}


def host_kpis(spark: SparkSession, data_dir: str, instance: str | None = None, start=None, end=None, step: int = 60) -> DataFrame:
    """The 12 host dashboard measures as one (kpi, labels, ts, value) table.
    The instant and rate vectors are computed once and shared by all measures."""
    s = _samples(spark, data_dir)
    sh = s if instance is None else s.where(label("instance") == instance)
    g = grid(s, start, end, step)
    vec = Vectors(sh, g, HOST_INSTANT, HOST_RATES)
    up = _pivot(vec.inst(["node_time_seconds", "node_boot_time_seconds"]), ["labels", "k"],
                {"node_time_seconds": "now", "node_boot_time_seconds": "boot"})
    up = up.where(F.col("now").isNotNull() & F.col("boot").isNotNull()).select(
        "labels", g.ts("k").alias("ts"), ((F.col("now") - F.col("boot")) / 3600.0).alias("v")
    )
    mem = _memory(vec)
    io = host_io_frame(vec)
    parts = [
        _series_kpi(vec, "running_processes", "node_procs_running"),
        _series_kpi(vec, "load1", "node_load1"),
        _kpi(up, "uptime_h", "v"),
        _kpi(mem.where(F.col("swap_pct").isNotNull()), "swap_pct", "swap_pct", instance="instance"),
        _kpi(mem.where(F.col("mem_pct").isNotNull()), "memory_pct", "mem_pct", instance="instance"),
        _kpi(host_cpu_frame(vec), "cpu_pct", "cpu_pct", instance="instance"),
        _kpi(disk_used_frame(vec), "disk_pct", "disk_pct", instance="instance"),
    ]
    for m, name in IO_KPIS.items():
        parts.append(_kpi(io.where(F.col("measure") == m), name, "value", device="device", instance="instance"))
    return reduce(DataFrame.unionByName, parts)


def fx_kpis(spark: SparkSession, data_dir: str, start=None, end=None, step: int = 60) -> DataFrame:
    """The 10 currency-feed dashboard measures as one (kpi, labels, ts, value) table.
    The instant and rate vectors are computed once and shared by all measures."""
    s = _samples(spark, data_dir)
    g = grid(s, start, end, step)
    pred = F.col("metric").isin(list(FEED)) | F.col("metric").rlike(r"^fx_rate_usd_.*\z")
    vec = Vectors(s, g, pred, {600: [f"fx_rate_usd_{c}" for c in CURRENCIES]})
    feed = fx_feed_frame(vec)
    cross = fx_cross_frame(vec)
    trend = fx_trend_frame(vec)
    spot = vec.inst([f"fx_rate_usd_{c}" for c in CURRENCIES]).select(
        label("instance").alias("instance"), F.substring_index("metric", "_", -1).alias("currency"), "ts", "value"
    )
    mean = _fx_mean(vec.inst_matching("fx_rate_usd_.*")).select("instance", g.ts("k").alias("ts"), "mean_rate")
    parts = [
        _kpi(feed.where(F.col("ok").isNotNull()), "feed_ok", "ok", instance="instance"),
        _kpi(feed.where(F.col("scrape_age_s").isNotNull()), "scrape_age_s", "scrape_age_s", instance="instance"),
        _kpi(feed.where(F.col("data_age_s").isNotNull()), "data_age_s", "data_age_s", instance="instance"),
        _kpi(feed.where(F.col("rate_count").isNotNull()), "rate_count", "rate_count", instance="instance"),
        _kpi(trend, "trend", "trend", currency="currency", instance="instance"),
        _kpi(feed.where(F.col("latency_s").isNotNull()), "latency_s", "latency_s", instance="instance"),
        _kpi(cross, "cross_rate", "cross", currency="currency", instance="instance"),
        _kpi(mean, "mean_rate", "mean_rate", instance="instance"),
        _kpi(spot, "spot", "value", currency="currency", instance="instance"),
        _kpi(cross, "cross_rate_gauge", "cross", currency="currency", instance="instance"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- result SQL (DuckDB)
#
# Plain-SQL statements of several monitoring results over the raw ``samples`` table:
# the grid from the data's whole minutes, and the as-of value as a range join with
# ``arg_max``, independently of the expand-and-reduce operators above.


def _label_sql(name: str, col: str = "labels") -> str:
    return f"""CASE WHEN regexp_matches({col}, '[{{,]{name}="') THEN regexp_extract({col}, '[{{,]{name}="([^"]*)"', 1) END"""


def _instant_sql(metric_filter: str) -> str:
    return f"""
b AS (SELECT CAST(ceil(epoch_us(min(ts)) / 60000000.0) * 60000000 AS BIGINT) AS lo,
             CAST(floor(epoch_us(max(ts)) / 60000000.0) * 60000000 AS BIGINT) AS hi FROM samples),
g AS (SELECT unnest(range(lo, hi + 1, 60000000)) AS t FROM b),
s AS (SELECT DISTINCT metric, labels, epoch_us(ts) AS t, value FROM samples WHERE {metric_filter}),
i AS (SELECT s.metric, s.labels, g.t, arg_max(s.value, s.t) AS value
      FROM g JOIN s ON s.t > g.t - 300000000 AND s.t <= g.t GROUP BY 1, 2, 3)"""


INSTANT_VALUES_SQL = f"""
WITH {_instant_sql("true")}
SELECT metric, labels, to_timestamp(t / 1000000) AS ts, value FROM i
"""

LATEST_VALUE_SQL = """
SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) AS value
FROM samples WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""

LABEL_VALUES_SQL = f"""
SELECT DISTINCT {_label_sql("datname")} AS value FROM samples
WHERE metric = 'pg_stat_database_blks_hit' AND {_label_sql("datname")} IS NOT NULL
"""

SELECT_SERIES_SQL = f"""
SELECT DISTINCT metric, labels, ts, value FROM samples
WHERE regexp_full_match(metric, 'fx_rate_usd_.*') AND {_label_sql("job")} = 'fx_exporter'
"""

DATABASE_STATUS_SQL = f"""
WITH {_instant_sql("metric = 'pg_up'")},
up AS (SELECT t, max(value) AS v FROM i GROUP BY t)
SELECT to_timestamp(g.t / 1000000) AS ts, coalesce(up.v, 0.0) AS status FROM g LEFT JOIN up ON up.t = g.t
"""

EXPORTER_UPTIME_SQL = f"""
WITH {_instant_sql("metric = 'process_start_time_seconds'")}
SELECT {_label_sql("instance")} AS instance, to_timestamp(t / 1000000) AS ts, (t / 1000000.0 - value) / 60.0 AS uptime_min
FROM i WHERE {_label_sql("job")} = 'postgres_exporter'
"""

_MEMORY_PIVOT = f"""
WITH {_instant_sql("metric LIKE 'node_memory_%'")},
p AS (
  SELECT labels, t,
         max(value) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS avail,
         max(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS total,
         max(value) FILTER (WHERE metric = 'node_memory_SwapFree_bytes') AS sfree,
         max(value) FILTER (WHERE metric = 'node_memory_SwapTotal_bytes') AS stotal
  FROM i GROUP BY 1, 2
),
m AS (
  SELECT {_label_sql("instance")} AS instance, to_timestamp(t / 1000000) AS ts,
         CASE WHEN total <> 0 THEN 100.0 * (1 - avail / total) END AS mem_pct,
         CASE WHEN stotal <> 0 THEN 100.0 * (1 - sfree / stotal) END AS swap_pct
  FROM p
)"""

MEMORY_USED_PERCENT_SQL = _MEMORY_PIVOT + """
SELECT instance, ts, mem_pct, swap_pct FROM m WHERE mem_pct IS NOT NULL
"""

THRESHOLD_BANDS_SQL = _MEMORY_PIVOT + """
SELECT instance, ts, swap_pct,
       CASE WHEN swap_pct >= 50 THEN 'dark-red' WHEN swap_pct >= 10 THEN 'yellow' ELSE 'green' END AS band
FROM m WHERE swap_pct IS NOT NULL
"""

DISK_USED_PERCENT_SQL = f"""
WITH {_instant_sql("metric IN ('node_filesystem_size_bytes', 'node_filesystem_free_bytes')")},
a AS (
  SELECT {_label_sql("instance")} AS instance, t,
         sum(value) FILTER (WHERE metric = 'node_filesystem_size_bytes') AS sz,
         sum(value) FILTER (WHERE metric = 'node_filesystem_free_bytes') AS fr
  FROM i GROUP BY 1, 2
)
SELECT instance, to_timestamp(t / 1000000) AS ts, 100.0 * (sz - fr) / sz AS disk_pct
FROM a WHERE sz IS NOT NULL AND fr IS NOT NULL AND sz <> 0
"""

FX_FEED_HEALTH_SQL = f"""
WITH {_instant_sql("metric IN ('fx_api_request_success', 'fx_api_last_update_unix', 'fx_exporter_scrape_timestamp', 'fx_api_request_latency_seconds', 'fx_rate_count')")}
SELECT {_label_sql("instance")} AS instance, to_timestamp(t / 1000000) AS ts,
       max(value) FILTER (WHERE metric = 'fx_api_request_success') AS ok,
       t / 1000000.0 - max(value) FILTER (WHERE metric = 'fx_api_last_update_unix') AS data_age_s,
       t / 1000000.0 - max(value) FILTER (WHERE metric = 'fx_exporter_scrape_timestamp') AS scrape_age_s,
       max(value) FILTER (WHERE metric = 'fx_api_request_latency_seconds') AS latency_s,
       max(value) FILTER (WHERE metric = 'fx_rate_count') AS rate_count
FROM i GROUP BY 1, t
"""

FX_CROSS_RATE_SQL = f"""
WITH {_instant_sql("regexp_full_match(metric, 'fx_rate_usd_.*')")},
eur AS (SELECT labels, t, value AS eur FROM i WHERE metric = 'fx_rate_usd_eur'),
mean AS (SELECT {_label_sql("instance")} AS instance, t, avg(value) AS mean_rate FROM i GROUP BY 1, 2),
spot AS (
  SELECT labels, t, regexp_extract(metric, '^fx_rate_usd_(.*)$', 1) AS currency, value AS spot FROM i
  WHERE metric IN ('fx_rate_usd_kzt', 'fx_rate_usd_eur', 'fx_rate_usd_rub', 'fx_rate_usd_gbp', 'fx_rate_usd_cny')
)
SELECT {_label_sql("instance", "spot.labels")} AS instance, spot.currency, to_timestamp(spot.t / 1000000) AS ts,
       spot.spot, spot.spot / eur.eur AS cross, mean.mean_rate
FROM spot JOIN eur ON eur.labels = spot.labels AND eur.t = spot.t
LEFT JOIN mean ON mean.instance = {_label_sql("instance", "spot.labels")} AND mean.t = spot.t
WHERE eur.eur <> 0
"""


def _rate_sql(metric_filter: str, window: int, name: str = "r") -> str:
    """CTEs ending in ``{name}(metric, labels, t, rate)``: the counter rate over
    ``window`` seconds at every grid step, written with a whole-series ``lag`` and a
    range join (grid CTEs ``b`` and ``g`` must precede)."""
    w = window * 1000000
    return f"""
{name}_s AS (SELECT DISTINCT metric, labels, epoch_us(ts) AS t, value FROM samples WHERE {metric_filter}),
{name}_l AS (SELECT *, lag(t) OVER (PARTITION BY metric, labels ORDER BY t) AS pt,
                lag(value) OVER (PARTITION BY metric, labels ORDER BY t) AS pv FROM {name}_s),
{name}_a AS (
  SELECT l.metric, l.labels, g.t AS gt, count(*) AS n, min(l.t) AS t1, max(l.t) AS tn,
         arg_min(l.value, l.t) AS v1, arg_max(l.value, l.t) AS vn,
         sum(CASE WHEN l.pt > g.t - {w} AND l.value < l.pv THEN l.pv ELSE 0 END) AS resets
  FROM g JOIN {name}_l l ON l.t > g.t - {w} AND l.t <= g.t
  GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND max(l.t) > min(l.t)
),
{name}_b AS (
  SELECT *, vn - v1 + resets AS inc, (tn - t1) / 1e6 AS span, (tn - t1) / 1e6 / (n - 1) AS gap,
         (t1 - (gt - {w})) / 1e6 AS head0, (gt - tn) / 1e6 AS tail0 FROM {name}_a
),
{name}_c AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM {name}_b
),
{name} AS (
  SELECT metric, labels, gt AS t,
         inc * (span + CASE WHEN inc > 0 AND v1 >= 0 THEN least(head1, span * v1 / inc) ELSE head1 END + tail)
           / span / {float(window)} AS rate
  FROM {name}_c
)"""


_GRID_SQL = """
b AS (SELECT CAST(ceil(epoch_us(min(ts)) / 60000000.0) * 60000000 AS BIGINT) AS lo,
             CAST(floor(epoch_us(max(ts)) / 60000000.0) * 60000000 AS BIGINT) AS hi FROM samples),
g AS (SELECT unnest(range(lo, hi + 1, 60000000)) AS t FROM b)"""

COUNTER_RATE_SQL = f"""
WITH {_GRID_SQL}, {_rate_sql("(suffix(metric, '_total') OR starts_with(metric, 'pg_stat_database_'))", 60)}
SELECT metric, labels, to_timestamp(t / 1000000) AS ts, rate FROM r
"""

HOST_CPU_PERCENT_SQL = f"""
WITH {_GRID_SQL}, {_rate_sql("metric = 'node_cpu_seconds_total'", 60)}
SELECT {_label_sql("instance")} AS instance, to_timestamp(t / 1000000) AS ts, 100 - 100 * avg(rate) AS cpu_pct
FROM r WHERE {_label_sql("mode")} = 'idle' GROUP BY 1, t
"""

CACHE_HIT_PERCENT_SQL = f"""
WITH {_GRID_SQL}, {_rate_sql("metric IN ('pg_stat_database_blks_hit', 'pg_stat_database_blks_read')", 300)},
p AS (
  SELECT labels, t, max(rate) FILTER (WHERE metric = 'pg_stat_database_blks_hit') AS h,
         max(rate) FILTER (WHERE metric = 'pg_stat_database_blks_read') AS rd
  FROM r GROUP BY 1, 2
)
SELECT {_label_sql("instance")} AS instance, {_label_sql("datname")} AS datname, to_timestamp(t / 1000000) AS ts,
       100.0 * h / (h + rd) AS hit_pct
FROM p WHERE h IS NOT NULL AND rd IS NOT NULL AND h + rd <> 0
"""

HOST_IO_RATES_SQL = f"""
WITH {_GRID_SQL}, {_rate_sql("metric IN ('node_network_transmit_bytes_total', 'node_network_receive_bytes_total', 'node_disk_read_bytes_total', 'node_disk_written_bytes_total', 'node_disk_reads_completed_total')", 60)}
SELECT {_label_sql("instance")} AS instance, {_label_sql("device")} AS device,
       CASE metric WHEN 'node_network_transmit_bytes_total' THEN 'net_out_mb'
                   WHEN 'node_network_receive_bytes_total' THEN 'net_in_mb'
                   WHEN 'node_disk_read_bytes_total' THEN 'disk_read_mb'
                   WHEN 'node_disk_written_bytes_total' THEN 'disk_write_mb'
                   ELSE 'read_ops' END AS measure,
       to_timestamp(t / 1000000) AS ts,
       CASE WHEN metric = 'node_disk_reads_completed_total' THEN rate ELSE rate / 1048576.0 END AS value
FROM r
"""

DATABASE_THROUGHPUT_SQL = f"""
WITH {_GRID_SQL}, {_rate_sql("metric IN ('pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback', 'pg_stat_database_tup_fetched', 'pg_stat_database_tup_returned', 'pg_stat_database_blks_read', 'pg_stat_database_blks_hit')", 60)},
s AS (SELECT DISTINCT metric, labels, epoch_us(ts) AS t, value FROM samples
      WHERE metric IN ('pg_stat_database_tup_returned', 'pg_stat_database_tup_fetched')),
i AS (SELECT s.metric, s.labels, g.t, arg_max(s.value, s.t) AS value
      FROM g JOIN s ON s.t > g.t - 300000000 AND s.t <= g.t GROUP BY 1, 2, 3),
rows AS (
  SELECT labels, t, max(value) FILTER (WHERE metric = 'pg_stat_database_tup_returned')
                  + max(value) FILTER (WHERE metric = 'pg_stat_database_tup_fetched') AS value
  FROM i GROUP BY 1, 2
),
u AS (
  SELECT labels, CASE metric WHEN 'pg_stat_database_xact_commit' THEN 'commits'
                             WHEN 'pg_stat_database_xact_rollback' THEN 'rollbacks'
                             WHEN 'pg_stat_database_tup_fetched' THEN 'tup_fetched'
                             WHEN 'pg_stat_database_tup_returned' THEN 'tup_returned'
                             WHEN 'pg_stat_database_blks_read' THEN 'disk_reads'
                             ELSE 'cache_hits' END AS measure, t, rate AS value FROM r
  UNION ALL
  SELECT labels, 'rows_processed', t, value FROM rows WHERE value IS NOT NULL
)
SELECT {_label_sql("instance")} AS instance, {_label_sql("datname")} AS datname, measure,
       to_timestamp(t / 1000000) AS ts, value FROM u
"""
