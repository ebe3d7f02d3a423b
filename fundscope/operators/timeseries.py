"""Time-series operators over a ``samples(metric, labels, ts, value)`` table.

A series is ``(metric, labels)``; ``labels`` is the label set as canonical text
``{name="value",...}``. Operators evaluate at the steps of a grid
``t = start, start + step, ..., end``; by default the first and last whole minute
inside the samples' time range, every 60 s.

Design for scale:

- times are handled as epoch microseconds (``unix_micros``), independent of the
  session time zone;
- each sample is expanded only to the few grid steps whose look-back window covers
  it (``window / step`` of them), then reduced per ``(series, step)`` with plain
  aggregates, so a long or hot series is spread over many keys and folded map-side;
- the previous sample of a series, needed for counter resets, comes from a window
  partitioned by ``(series, time chunk)``, with the last sample of the previous chunk
  carried over by a join, so no task ever holds a whole series;
- default grid bounds are two scalars from one aggregate over ``ts``; the plans
  use them as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "labels"]
US = 1_000_000
TASK_SAMPLES = 500_000  # samples that one task sorts, on average


def label(name: str, labels: Column | str = "labels") -> Column:
    """Value of one label from the label text (NULL when absent), escapes undone."""
    c = F.col(labels) if isinstance(labels, str) else labels
    # Whole name="value" pairs are consumed from the start, so a value that holds the name can't match.
    pattern = r'^\{(?:[^="]++="(?:[^"\\]++|\\.)*+",)*?' + name + r'="((?:[^"\\]++|\\.)*+)"'
    raw, present = F.regexp_extract(c, pattern, 1), c.rlike(pattern)
    # Unescape \\ , \" and \n in one pass by parking escaped backslashes first.
    v = F.replace(raw, F.lit("\\\\"), F.lit("\u0000"))
    v = F.replace(v, F.lit('\\"'), F.lit('"'))
    v = F.replace(v, F.lit("\\n"), F.lit("\n"))
    v = F.replace(v, F.lit("\u0000"), F.lit("\\"))
    return F.when(present, v)


def ts_us(col: str = "ts") -> Column:
    return F.unix_micros(F.col(col))


def _to_us(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return F.lit(int(round(v.timestamp() * US)))
    return F.lit(int(v))


@dataclass
class Grid:
    """Evaluation steps: ``start_us + k * step_us`` for ``k = 0 .. last``."""

    start_us: Column
    step_us: Column
    last: Column

    def t_us(self, k: Column | str = "k") -> Column:
        kk = F.col(k) if isinstance(k, str) else k
        return self.start_us + kk * self.step_us

    def ts(self, k: Column | str = "k") -> Column:
        return F.timestamp_micros(self.t_us(k))

    def steps(self, samples: DataFrame) -> DataFrame:
        """One row per step ``(k, ts)``, derived from the samples' bounds."""
        one = samples.select(F.lit(1).alias("one")).limit(1)
        last = self.last.cast("long")
        return one.select(F.explode(F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last))).alias("k")).select(
            "k", self.ts("k").alias("ts")
        )


def grid(samples: DataFrame, start=None, end=None, step: int = 60) -> Grid:
    """A step grid; missing bounds default to the first and last whole minute in the data.

    Default bounds come from one aggregate over the ``ts`` column (two scalars), so
    every later use in the plan is a literal rather than a repeated subquery.
    """
    minute = 60 * US
    if start is None or end is None:
        b = samples.agg(F.min(ts_us()).alias("lo"), F.max(ts_us()).alias("hi")).first()
        lo, hi = b["lo"], b["hi"]
        if lo is None:
            lo = hi = 0
    start_us = F.lit(-(-lo // minute) * minute) if start is None else _to_us(start)
    end_us = F.lit((hi // minute) * minute) if end is None else _to_us(end)
    step_us = F.lit(int(step * US))
    last = F.floor((end_us - start_us) / step_us).cast("long")
    return Grid(start_us, step_us, last)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Repeated rows counted once (rows equal in series and ts are copies)."""
    return samples.dropDuplicates(["metric", "labels", "ts"])


def _covered_steps(g: Grid, t: Column, window_us: int) -> tuple[Column, Column]:
    """First and last step index whose window ``(t_k - window, t_k]`` contains time ``t``."""
    first = F.greatest(F.ceil((t - g.start_us) / g.step_us).cast("long"), F.lit(0).cast("long"))
    last = F.least(F.ceil((t + F.lit(window_us) - g.start_us) / g.step_us).cast("long") - 1, g.last)
    return first, last


def _steps_between(first: Column, last: Column) -> Column:
    """Step indexes ``first..last`` as an array; NULL (no rows once exploded) when empty."""
    return F.when(last >= first, F.sequence(first, last))


def instant(samples: DataFrame, g: Grid, lookback: int = 300, keep: list[str] | None = None) -> DataFrame:
    """As-of value of every series at each step: the newest sample in ``(t - lookback, t]``.

    Samples are first reduced to the newest per series and first covered step (it
    dominates the others there), then expanded to the ``lookback / step`` steps it
    covers and reduced again with ``max_by``. Output: ``metric, labels, k, ts, value``.
    """
    keep = keep or []
    lb = int(lookback * US)
    s = samples.select(*SERIES, *keep, ts_us().alias("t"), "value")
    first, last = _covered_steps(g, F.col("t"), lb)
    s = s.withColumn("b", first)
    # Plain values rather than a struct of them, so that Spark aggregates by hashing and needn't sort all samples.
    newest = s.groupBy(*SERIES, "b").agg(F.max("t").alias("t"), *[F.max_by(c, "t").alias(c) for c in ("value", *keep)])
    first, last = _covered_steps(g, F.col("t"), lb)
    x = newest.withColumn("k", F.explode(_steps_between(F.col("b"), last)))
    out = x.groupBy(*SERIES, "k").agg(*[F.max_by(c, "t").alias(c) for c in ("value", *keep)])
    return out.select(*SERIES, "k", g.ts("k").alias("ts"), "value", *keep)


def with_previous(samples: DataFrame, window: int, chunk: int = 3600) -> DataFrame:
    """Each distinct sample with the previous sample of its series (``pt``, ``pv``)
    when that one is less than ``window`` seconds before the sample's chunk starts
    or inside the chunk; older predecessors cannot form a pair inside any window.

    Time is cut into chunks of ``chunk`` seconds (at least ``window``). Samples in
    the last ``window`` seconds of a chunk are also copied into the next chunk as
    carry rows, so one shuffle by ``(series, chunk)`` and one ``lag`` give every
    relevant predecessor, and no task ever holds a whole series. Repeated rows are
    dropped inside the same partitioning. Many samples are dealt to more tasks, so that
    none needs more memory than usual.
    """
    ch = int(max(chunk, window) * US)
    w_us = int(window * US)
    s = samples.select(*SERIES, ts_us().alias("t"), "value")
    c = F.floor(F.col("t") / F.lit(ch)).cast("long")
    near_next = F.col("t") > (c + 1) * F.lit(ch) - F.lit(w_us)
    own = F.struct(c.alias("c"), F.lit(False).alias("carry"))
    copy = F.struct((c + 1).alias("c"), F.lit(True).alias("carry"))
    s = s.select(*SERIES, "t", "value", F.explode(F.when(near_next, F.array(own, copy)).otherwise(F.array(own))).alias("x"))
    s = s.select(*SERIES, "t", "value", "x.c", "x.carry")
    tasks = samples.count() // TASK_SAMPLES
    usual = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = s.repartition(*([tasks] if tasks > usual else []), *SERIES, "c").dropDuplicates([*SERIES, "c", "t"])
    w = Window.partitionBy(*SERIES, "c").orderBy("t")
    s = s.withColumn("pt", F.lag("t").over(w)).withColumn("pv", F.lag("value").over(w))
    return s.where(~F.col("carry")).select(*SERIES, "t", "value", "pt", "pv")


def rate(samples: DataFrame, g: Grid, window: int = 60) -> DataFrame:
    """Per-second increase of each series over ``(t - window, t]`` at every step,
    corrected for counter resets and extrapolated to the window edges.

    With samples ``v1..vn`` at ``t1..tn`` (n >= 2): ``inc = vn - v1`` plus the value
    before every fall whose pair lies inside the window; ``span = tn - t1``,
    ``gap = span / (n - 1)``; ``head = t1 - (t - window)`` and ``tail = t - tn``, each
    replaced by ``gap / 2`` when at least ``1.1 * gap``; when ``inc > 0`` and
    ``v1 >= 0``, ``head`` is capped at ``span * v1 / inc``;
    ``rate = inc * (span + head + tail) / span / window``.
    Output: ``metric, labels, k, ts, rate``.
    """
    w_us = int(window * US)
    s = with_previous(samples, window)
    first, last = _covered_steps(g, F.col("t"), w_us)
    x = s.withColumn("k", F.explode(_steps_between(first, last)))
    lo = g.t_us("k") - F.lit(w_us)
    reset = F.when((F.col("pt") > lo) & (F.col("value") < F.col("pv")), F.col("pv")).otherwise(F.lit(0.0))
    a = x.groupBy(*SERIES, "k").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("t1"),
        F.max("t").alias("tn"),
        F.min_by("value", "t").alias("v1"),
        F.max_by("value", "t").alias("vn"),
        F.sum(reset).alias("resets"),
    ).where(F.col("n") >= 2)
    t_end = g.t_us("k")
    inc = F.col("vn") - F.col("v1") + F.col("resets")
    span = (F.col("tn") - F.col("t1")) / US
    gap = span / (F.col("n") - 1)
    head0 = (F.col("t1") - (t_end - F.lit(w_us))) / US
    tail0 = (t_end - F.col("tn")) / US
    a = (
        a.withColumn("inc", inc)
        .withColumn("span", span)
        .withColumn("gap", gap)
        .withColumn("head", F.when(head0 >= 1.1 * F.col("gap"), F.col("gap") / 2).otherwise(head0))
        .withColumn("tail", F.when(tail0 >= 1.1 * F.col("gap"), F.col("gap") / 2).otherwise(tail0))
    )
    a = a.withColumn(
        "head",
        F.when(
            (F.col("inc") > 0) & (F.col("v1") >= 0),
            F.least(F.col("head"), F.col("span") * F.col("v1") / F.col("inc")),
        ).otherwise(F.col("head")),
    )
    r = F.col("inc") * (F.col("span") + F.col("head") + F.col("tail")) / F.col("span") / F.lit(float(window))
    return a.where(F.col("span") > 0).select(*SERIES, "k", g.ts("k").alias("ts"), r.alias("rate"))


def select_series(samples: DataFrame, name: str | None = None, name_regex: str | None = None, **labels: str) -> DataFrame:
    """Samples of one metric name or a fully anchored name pattern, with label
    equality matchers; a matcher value of '' selects series lacking the label."""
    df = samples
    if name is not None:
        df = df.where(F.col("metric") == name)
    if name_regex is not None:
        df = df.where(F.col("metric").rlike("^(?:" + name_regex + r")\z"))
    for k, v in labels.items():
        lv = label(k)
        df = df.where(F.coalesce(lv, F.lit("")) == "") if v == "" else df.where(lv == v)
    return df


def band(value: Column, thresholds: list[tuple[float, str]], base: str) -> Column:
    """Name of the highest threshold not above the value, else the base band."""
    expr = F.lit(base)
    for limit, name in sorted(thresholds):
        expr = F.when(value >= limit, F.lit(name)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def combine(a: DataFrame, b: DataFrame, op: str, keys: list[str] | None = None) -> DataFrame:
    """Binary arithmetic between two instant or rate vectors whose label texts are
    equal (the metric name is ignored); unmatched series drop out, and a division by
    zero gives no row. Inputs carry ``labels, k, value``; output ``labels, k, value``."""
    keys = keys or ["labels", "k"]
    x = a.select(*keys, F.col("value").alias("__a"))
    y = b.select(*keys, F.col("value").alias("__b"))
    j = x.join(y, keys)
    ops = {"+": F.col("__a") + F.col("__b"), "-": F.col("__a") - F.col("__b"), "*": F.col("__a") * F.col("__b")}
    if op == "/":
        j = j.where(F.col("__b") != 0)
        val = F.col("__a") / F.col("__b")
    else:
        val = ops[op]
    return j.select(*keys, val.alias("value"))


def aggregate_series(v: DataFrame, fn: str = "sum", by: list[str] | None = None) -> DataFrame:
    """``sum``, ``avg``, ``max`` or ``min`` across series at each step, overall or by
    label names; output ``k``, the label columns and ``value``."""
    by = by or []
    f = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min}[fn]
    return v.groupBy("k", *[label(n).alias(n) for n in by]).agg(f("value").alias("value"))


def or_default(v: DataFrame, g: Grid, samples: DataFrame, value: float = 0.0) -> DataFrame:
    """A one-series vector (``k, value``) with ``value`` at every grid step it lacks."""
    return g.steps(samples).join(v.select("k", "value"), "k", "left").select(
        "k", "ts", F.coalesce("value", F.lit(float(value))).alias("value")
    )


def age(v: DataFrame, g: Grid, unit: float = 1.0) -> DataFrame:
    """Evaluation time minus an epoch-seconds gauge, in ``unit`` seconds (never the wall clock)."""
    return v.withColumn("value", (g.t_us("k") / US - F.col("value")) / unit)
