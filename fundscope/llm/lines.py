"""Line deduplication with overlapping windows of consecutive lines, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.files import stored
from fundscope.sources.tables import read_table

WINDOW_LINES = 3


def _window_rows(docs: DataFrame, size: int) -> DataFrame:
    """One row for each window of ``size`` consecutive non-blank lines: document, line indexes, key.

    The key is 96 bits wide (a 64-bit and a 32-bit hash of the trimmed lines).
    """
    filled = F.filter(
        F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("i"), F.trim(line).alias("line"))),
        lambda x: x["line"] != "",
    )
    hashed = F.transform(filled, lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).alias("b")))

    def window(first: Column) -> Column:
        lines = [F.get(F.col("_lines"), first + k) for k in range(size)]
        return F.struct(
            F.xxhash64(*[x["a"] for x in lines]).alias("wide"),
            F.hash(*[x["b"] for x in lines]).alias("narrow"),
            F.array(*[x["i"] for x in lines]).alias("covered"),
        )

    starts = F.when(F.size("_lines") >= size, F.sequence(F.lit(0), F.size("_lines") - size))
    return (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_key"), hashed.alias("_lines"))
        .select("doc_id", "text_key", F.explode(starts).alias("start"), "_lines")
        .select("doc_id", "text_key", "start", window(F.col("start")).alias("w"))
        .select("doc_id", "text_key", "start", "w.wide", "w.narrow", "w.covered")
    )


def repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Indexes of the lines to remove: ``(doc_id, text_key, covered)``, one row per touched document.

    A window that occurs more than once keeps its first occurrence, by ``doc_id`` and then position;
    the lines of every later occurrence are covered, and overlapping windows merge.
    """
    rows = _window_rows(docs, size)
    place = F.struct("doc_id", "text_key", "start")
    firsts = (
        rows.groupBy("wide", "narrow").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
        .select("wide", "narrow", "first")
    )
    firsts = stored(firsts, "windows")  # only a join of two shuffled tables has its hot keys split
    later = rows.join(firsts, ["wide", "narrow"]).where(place != F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut from ``text``.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of those names) and keeps every row and
    all other columns. Lines are compared without surrounding spaces; blank lines are skipped when
    windows are formed and are never removed. Unchanged: documents of fewer than ``size`` non-blank
    lines, null or empty texts (a null text has no lines) and rows without ``doc_id``. Exact repeats
    of a row count as one document.
    """
    # The input row travels as one struct, so none of its column names can clash with working columns.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    packed = packed.join(repeated_lines(docs, size), ["doc_id", "text_key"], "left")
    packed = packed.withColumn("lines", F.split("row.text", "\n", -1))
    lines = F.col("lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    made = F.struct(
        text.alias("text"),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
    )
    columns = [*docs.drop("n_lines", "n_removed").columns, "n_lines", "n_removed"]
    return packed.select("row", made.alias("made")).select(
        *[F.col(f"made.{c}" if c in ("text", "n_lines", "n_removed") else f"row.`{c}`") for c in columns]
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the line windows that an earlier document (or place) already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
