"""Distribution operators: shares, equal-width histograms, quantiles, score scales, profiles.

Exact grouped quantiles are computed without holding a huge group in one task:
approximate quantile sketches (bounded memory, partial aggregation) cut it into value
blocks, again and again, until the few blocks that hold a target rank are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import materialize


def share_of_total(df: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Adds ``out`` = 100 x value / total over all rows (total as a scalar subquery)."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, 100.0 * F.col(value).cast("double") / total.cast("double"))


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from the least to the greatest value (widened by +-0.5
    when they are equal); the last bin also holds the maximum; empty bins are kept;
    no rows when there are no values.

    Values are first folded to (value, count) with map-side partial aggregation and
    checkpointed, so the bounds and the bin counts read that small table instead of
    recomputing the input twice.
    """
    vc = materialize(
        values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
        .groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    )
    b = vc.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).first()
    if b["lo0"] is None:
        return vc.sparkSession.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    lo, hi = float(b["lo0"]), float(b["hi0"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    counts = vc.groupBy(idx.alias("bin")).agg(F.sum("m").alias("count"))
    edges = vc.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_start"),
                         (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_end"))
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")


def small_quantile(col: Column, p: float) -> Column:
    """Exact linear-interpolation quantile (h = p(n-1)) as an aggregate, for inputs of
    bounded size such as a per-year leader table."""
    return F.percentile(col, F.lit(p))


def _target_blocks(rows: DataFrame, wanted: DataFrame, blocks: int, accuracy: int) -> tuple[DataFrame, DataFrame]:
    """Cut every block of ``rows(g, blk, v, m)`` into up to ``blocks`` ranges of values and keep those that hold a
    rank of ``wanted(g, blk, r, at)``; ``at`` counts from the start of the block."""
    cuts = [i / blocks for i in range(1, blocks)]
    bounds = rows.groupBy("g", "blk").agg(F.array_distinct(F.percentile_approx("v", cuts, accuracy)).alias("bounds"))
    below = F.size(F.filter("bounds", lambda b: b < F.col("v")))
    rows = rows.join(bounds, ["g", "blk"]).select("g", "blk", (F.col("blk") * blocks + below).alias("part"), "v", "m")
    before = Window.partitionBy("g", "blk").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("g", "blk", "part").agg(F.sum("m").alias("c")).withColumn("first", F.coalesce(F.sum("c").over(before), F.lit(0)))
    wanted = wanted.join(counts, ["g", "blk"]).where((F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("c")))
    wanted = materialize(wanted.select("g", F.col("part").alias("blk"), "r", (F.col("at") - F.col("first")).alias("at")))
    rows = rows.select("g", F.col("part").alias("blk"), "v", "m")
    return materialize(rows.join(wanted.select("g", "blk").distinct(), ["g", "blk"], "left_semi")), wanted


def grouped_quantiles(
    df: DataFrame, group: str, value: str, probs: list[float], blocks: int = 256, sketch_accuracy: int = 10000, most_ranked: int = 1_000_000
) -> DataFrame:
    """Exact linear-interpolation quantiles per group: ``(group, p, q)``.

    With a group's n sorted values v0..v(n-1) and h = p(n-1):
    q = v(floor h) + (h - floor h)(v(floor h + 1) - v(floor h)).

    1. Values are folded to (group, value, multiplicity) by a partial aggregation, so a
       hot repeated value is one row, and stored.
    2. While a group, or what is left of it, has more than ``most_ranked`` different values,
       a bounded-memory sketch cuts it into ``blocks`` ranges of values, and only the ranges
       that hold a target rank floor(h) or floor(h) + 1 go on.
    3. What is left is ranked exactly, so no task ranks more than ``most_ranked`` values of a group.
    NULL is a group of its own.
    """
    gk = F.concat(F.when(F.col(group).isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(F.col(group).cast("string"), F.lit("")))
    v = df.select(gk.alias("g"), F.col(group).alias("grp"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    values = materialize(v.groupBy("g", "v").agg(F.first("grp").alias("grp"), F.count(F.lit(1)).alias("m")))
    totals = values.groupBy("g").agg(F.first("grp").alias("grp"), F.sum("m").alias("n"))
    targets = totals.select("g", "grp", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.withColumn("h", F.col("p") * (F.col("n") - 1))
    targets = targets.withColumn("r0", F.floor("h").cast("long")).withColumn("r1", F.least(F.col("r0") + 1, F.col("n") - 1))

    first_block = F.lit(0).cast("long").alias("blk")
    rows = values.select("g", first_block, "v", "m")
    wanted = targets.select("g", first_block, F.explode(F.array("r0", "r1")).alias("r")).distinct().withColumn("at", F.col("r"))
    while (rows.groupBy("g", "blk").count().agg(F.max("count")).first()[0] or 0) > most_ranked:
        rows, wanted = _target_blocks(rows, wanted, blocks, sketch_accuracy)

    w = Window.partitionBy("g", "blk").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.withColumn("end", F.sum("m").over(w))
    found = wanted.join(ranked, ["g", "blk"]).where((F.col("at") < F.col("end")) & (F.col("at") >= F.col("end") - F.col("m"))).select("g", "r", "v")
    t = targets.join(found.withColumnRenamed("r", "r0").withColumnRenamed("v", "v0"), ["g", "r0"]).join(
        found.withColumnRenamed("r", "r1").withColumnRenamed("v", "v1"), ["g", "r1"]
    )
    q = F.col("v0") + (F.col("h") - F.col("r0")) * (F.col("v1") - F.col("v0"))
    return t.select(F.col("grp").alias(group), "p", q.alias("q"))


def approx_grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float], accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per group from a bounded-memory sketch (rank error about
    n / accuracy); each answer is one of the group's own values."""
    v = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    a = v.groupBy("g").agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    z = a.select("g", F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("q"))))
    return z.select(F.col("g").alias(group), "p", "q")


def score_extremes(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Each value on a min (0), median (0.5), max (1) scale per column, with flags
    for each column's minimum and maximum (ties all flagged)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    long = df.select(*keys, F.inline(arr))
    st = long.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.percentile("value", F.lit(0.5)).alias("mid")
    )
    j = long.join(st, "column_name")
    v, lo, mid, hi = (F.col(c) for c in ("value", "lo", "mid", "hi"))
    lower = F.when(mid == lo, F.lit(0.5)).otherwise(0.5 * (v - lo) / (mid - lo))
    upper = F.when(hi == mid, F.lit(0.5)).otherwise(0.5 + 0.5 * (v - mid) / (hi - mid))
    score = F.when(v.isNull(), F.lit(None)).when(v <= mid, lower).otherwise(upper)
    return j.select(*keys, "column_name", "value", score.alias("score"), (v == lo).alias("is_min"), (v == hi).alias("is_max"))


# Text that reads as a number once commas are removed: decimal or scientific
# notation, or nan / inf / infinity, with optional sign and surrounding white space.
NUMBER_TEXT_RE = r"(?iU)^\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column in table order: ordinal, longest rendered text (NULL as '', the name
    included), display width min(max(10, floor(0.9 max_len)), 60), and whether any
    value is or reads as a number. One pass over all rows."""
    numeric_types = ("byte", "short", "int", "bigint", "long", "float", "double", "decimal")
    aggs, names = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        text = F.coalesce(c.cast("string"), F.lit(""))
        aggs.append(F.max(F.char_length(text)).alias(f"l{i}"))
        t = f.dataType.simpleString()
        if t.startswith(numeric_types):
            num = F.bool_or(c.isNotNull())
        else:
            num = F.bool_or(F.coalesce(F.replace(c.cast("string"), F.lit(","), F.lit("")).rlike(NUMBER_TEXT_RE), F.lit(False)))
        aggs.append(F.coalesce(num, F.lit(False)).alias(f"n{i}"))
        names.append(f.name)
    a = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"), F.lit(i + 1).alias("ordinal"),
            F.greatest(F.coalesce(F.col(f"l{i}"), F.lit(0)), F.lit(len(n))).alias("max_len"),
            F.col(f"n{i}").alias("numeric"),
        )
        for i, n in enumerate(names)
    ])
    out = a.select(F.inline(rows))
    width = F.least(F.greatest(F.lit(10), F.floor(0.9 * F.col("max_len")).cast("int")), F.lit(60))
    return out.select("column_name", "ordinal", F.col("max_len").cast("int").alias("max_len"), width.cast("int").alias("width"), "numeric")


def winsorize(df: DataFrame, col: str, upper: float = 0.95, out: str = "size_val") -> DataFrame:
    """Adds ``out`` = least(col, its ``upper`` linear quantile over all rows), as double.
    The quantile is one aggregate collected as a scalar; use on bounded inputs."""
    q = df.select(F.percentile(F.col(col).cast("double"), F.lit(upper))).first()[0]
    return df.withColumn(out, F.least(F.col(col).cast("double"), F.lit(q).cast("double")))


def series_by_group(df: DataFrame, group: str, x: str, y: str, out: str = "points") -> DataFrame:
    """One x-ordered array of (x, y) per group (NULL x last); each group holds one point
    per x value, so use where x has few values per group (years, steps)."""
    pts = df.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(x).isNull().alias("__nx"), F.col(x).alias(x), F.col(y).alias(y)))).alias("__p")
    )
    return pts.select(group, F.transform("__p", lambda p: F.struct(p[x].alias(x), p[y].alias(y))).alias(out))
