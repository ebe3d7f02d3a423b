"""How far the sources of a language differ in their words, from run-length encoded count columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.files import stored
from fundscope.sources.tables import read_table

#: Bytes of UTF-8 text: A-Z become lower case, all other ASCII but a-z becomes blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UNIT = 1_000_000_000
SMOOTH = 5
FLUSH_TERMS = 400_000
SLICE_CELLS = 4_000_000  # vocabulary entries times sources that one task lays out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term for each language and source, summed over many rows."""

    def summed() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, counts in words.items() for term, n in counts.items()]
        kinds = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "docs": pa.int64()}
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    words, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group, terms = (lang.as_py(), source.as_py()), text.as_py().translate(LETTERS).split()
            before = len(words[group])
            words[group].update(terms)
            docs[group].update(set(terms))
            size += len(words[group]) - before
            if size > FLUSH_TERMS:
                yield summed()
                words, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    yield summed()


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, in whole numbers."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * whole(count + SMOOTH), whole(total + SMOOTH * terms))


def _column(counts: np.ndarray, ends: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """One source's column as runs of equal counts: where each run ends, and the share it stands for."""
    last = np.flatnonzero(np.r_[counts[1:] != counts[:-1], True])
    exact = UNIT * (counts[last].astype(object) + SMOOTH) // (total + SMOOTH * terms) + 1  # Python integers don't overflow
    return ends[last], exact.astype(np.int64)


def slice_gaps(patterns: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences in share for each pair of sources over one slice of a language's vocabulary.

    A pattern is a count for each source, with the number of terms that have just these counts. The
    patterns are put into lexicographic order, so equal counts stand together in the columns; each
    column becomes runs, and a pair only looks at the places where a run of either one ends.
    """
    groups = groups.sort_by([("total", "ascending"), ("source", "ascending")])  # few different counts come first
    names, n = groups["source"].combine_chunks(), patterns.num_rows
    a, b = np.triu_indices(len(names), 1)
    gaps = np.zeros(len(a), np.int64)
    if n:
        vectors = patterns["counts"].combine_chunks()
        cells, sizes = vectors.flatten(), vectors.value_lengths().to_numpy()
        dense = np.zeros((len(names), n), np.int64)
        dense[pc.index_in(cells.field("source"), names).to_numpy(), np.repeat(np.arange(n), sizes)] = cells.field("n").to_numpy()
        order = np.lexsort(dense[::-1])
        ends = np.cumsum(patterns["terms"].to_numpy()[order])
        columns = [_column(row[order], ends, *of) for row, of in zip(dense, zip(groups["total"].to_pylist(), groups["terms"].to_pylist()))]
        for at, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
            (ends_i, p), (ends_j, q) = columns[i], columns[j]
            cuts = np.union1d(ends_i, ends_j)
            apart = np.abs(p[np.searchsorted(ends_i, cuts)] - q[np.searchsorted(ends_j, cuts)])
            gaps[at] = apart @ np.diff(cuts, prepend=0)
    lang = pa.array([groups["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": gaps})


def _pair_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, a, b, value)`` for each pair of different sources of a language, once."""
    patterns = stored(terms.groupBy("lang", "counts").agg(F.count("*").alias("terms")), "patterns")
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(patterns.groupBy("lang").agg(F.count("*").alias("patterns")), "lang", "left")
    slices = sizes.select("lang", F.floor(1 + F.coalesce("patterns", F.lit(0)) * F.col("sources") / SLICE_CELLS).alias("slices"))
    patterns = patterns.join(slices, "lang").withColumn("slice", F.pmod(F.xxhash64("counts"), "slices")).drop("slices")
    heads = groups.join(slices, "lang").select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    parts = patterns.groupBy("lang", "slice").cogroup(heads.groupBy("lang", "slice")).applyInArrow(slice_gaps, "lang string, a string, b string, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: which sources of a language differ, and by which terms.

    Terms are runs of letters, A-Z in lower case and all of non-ASCII text counting as letters; a
    language keeps those that ``min_docs`` or more of its documents have. A term's share is its smoothed
    count in billionths. Part ``pair`` has the summed differences in share to every other source of the
    language, part ``term`` the ``top`` terms that a source uses more than its language does. Null
    ``lang``, ``source`` and ``text`` count as empty ones, and repeated rows as documents of their own.
    Sources without terms have the same share for every term; a language that keeps no term gives
    pairs of value 0. Ties go to the smaller item.

    A term's counts in all sources of its language travel together, which is at most one column of the
    table of pairs that is the result.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    cells = filled.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
    cells = cells.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = (
        cells.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= min_docs)
    )
    terms = stored(terms.select("lang", "term", "total", "counts"), "terms")
    used = terms.select("lang", "term", F.col("total").alias("of_all"), F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    groups = (
        filled.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
    )
    groups = stored(groups, "sources")
    found = _pair_gaps(terms, groups)
    pairs = found.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value").union(
        found.select("lang", F.col("b").alias("source"), F.lit("pair").alias("part"), F.col("a").alias("item"), "value")
    )
    p, q = _rate(F.col("n"), F.col("total"), F.col("terms")), _rate(F.col("of_all"), F.col("lang_total"), F.col("terms"))
    liked = used.join(groups, ["lang", "source"]).where("n > 0").withColumn("value", p - q).where("value > 0")
    liked = liked.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.col("value").cast("long"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [pairs.withColumn("rank", F.row_number().over(order)), liked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)]
    return ranked[0].union(ranked[1])


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in vocabulary between the sources of each language, over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
