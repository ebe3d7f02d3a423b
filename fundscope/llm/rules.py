"""Quality rules: counts per text, and its distance from what its language looks like.

DataFrame functions only. Arrays that an inner function looks into are columns of their own, so that
Spark computes them once for each row and not once for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundscope.llm.files import stored
from fundscope.session import materialize
from fundscope.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Bins of the character histogram; the others are mostly small letters and sentence marks.
CLASSES = ["symbols", "capitals", "digits", "blanks", "others"]
COMMON_WORDS = 20
LANGUAGE_WORDS = 1000  # languages with fewer running words are compared with the whole corpus
LEAST_WORDS = 50  # shorter texts say too little for a histogram
FAR_CHARACTERS, FAR_WORDS = 0.25, 0.45


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES, -1), "")


def _languages(docs: DataFrame) -> DataFrame:
    """``(lang, common, ref_words)``: the commonest words of every language with enough words, and of all texts (null).

    ``ref_words`` counts the other words first, then each common one.
    """
    counts = docs.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    counts = materialize(counts)
    nothing = F.lit(None).cast(docs.schema["lang"].dataType)
    sizes = counts.where("lang is not null").groupBy("lang").agg(F.sum("n").alias("size")).where(F.col("size") >= LANGUAGE_WORDS)
    sizes = sizes.unionByName(counts.agg(F.sum("n").alias("size")).withColumn("lang", nothing)).withColumnRenamed("lang", "of")
    ranked = counts.where("lang is not null").unionByName(counts.groupBy("word").agg(F.sum("n").alias("n")).withColumn("lang", nothing))
    top = ranked.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "word"))).where(F.col("rank") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top"), F.sum("n").alias("among"))
    seen = F.concat(F.array(F.col("size") - F.col("among")), F.col("top")["n"], F.array_repeat(F.lit(0).cast("long"), COMMON_WORDS - F.size("top")))
    return top.join(sizes, F.col("lang").eqNullSafe(F.col("of"))).select("lang", F.col("top")["word"].alias("common"), seen.alias("ref_words"))


def _repeat_words(docs: DataFrame, size: int = 5) -> DataFrame:
    """Adds ``n_repeat_words``: words inside windows of ``size`` words that the text has more than once."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_words") - size), lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(size)])
    )
    docs = docs.withColumn("_windows", F.when(F.size("_words") > size, hashes))
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
    same = lambda x, k: F.coalesce(F.get(F.col("_ordered"), k)["h"] == x["h"], F.lit(False))
    twice = F.filter("_ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    docs = docs.withColumn("_at", F.array_sort(F.transform(twice, lambda x: x["i"])))
    steps = F.transform("_at", lambda x, k: F.least(F.lit(size), F.coalesce(F.get(F.col("_at"), k + 1) - x, F.lit(size))))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def _counts(docs: DataFrame, own: DataFrame, common: list[str]) -> DataFrame:
    """The counts of every rule and both histograms, one row for each document.

    Words are looked up among the common ones of the text's language in ``own``, or else among ``common``.
    """
    docs = docs.join(own.select("lang", F.col("common").alias("_own")), "lang", "left")
    docs = docs.select(
        "doc_id", "text", F.when(F.col("_own").isNotNull(), F.col("lang")).alias("ref"),
        F.coalesce("_own", F.array(*map(F.lit, common)).cast("array<string>")).alias("_common"),
        F.coalesce(_words(F.col("text")), F.array().cast("array<string>")).alias("_words"),
        F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("_lines"),
    )
    docs = docs.withColumn("_places", F.transform("_words", lambda w: F.array_position("_common", w)))
    bins = F.sequence(F.lit(0).cast("long"), F.lit(COMMON_WORDS).cast("long"))
    count = lambda pattern: F.coalesce(F.regexp_count("text", F.lit(pattern)), F.lit(0)).cast("long")
    docs = _repeat_words(docs).select(
        "doc_id", "ref", "n_repeat_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), count(r"\p{Lu}").alias("capitals"), count(r"\p{N}").alias("digits"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.transform(bins, lambda k: (F.size("_places") - F.size(F.array_remove("_places", k))).cast("long")).alias("words"),
    )
    others = F.col("word_chars") - F.col("n_symbols") - F.col("capitals") - F.col("digits")
    characters = F.array("n_symbols", "capitals", "digits", F.col("size") - F.col("word_chars"), others)
    return docs.withColumn("characters", characters).drop("capitals", "digits", "size")


def _distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms with as many bins; null if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, n: s + n)
    shares = F.zip_with(a, b, lambda x, y: F.struct((x / total(a)).alias("p"), (y / total(b)).alias("q")))
    half = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.transform(shares, lambda s: half(s["p"], (s["p"] + s["q"]) / 2) + half(s["q"], (s["p"] + s["q"]) / 2))
    return F.when((total(a) > 0) & (total(b) > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms) / 2)))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, histogram distances and verdict for every document of ``docs(doc_id, text, lang)``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated five-word windows.
    ``kept``: not so, and both histograms are close enough to those of the language, which are summed
    over all documents in it. Texts of fewer than ``LEAST_WORDS`` words are not held against a
    histogram. Languages of fewer than ``LANGUAGE_WORDS`` words and texts without a language are
    compared with the whole corpus. Null texts count as empty ones; repeated rows each get their row.
    """
    # Tables with a row for each language are stored, so that their size is known when joins are planned: small ones go to the texts.
    known = stored(_languages(docs), "languages")
    own, whole = known.where("lang is not null"), known.where("lang is null").first()
    counts = materialize(_counts(docs, own, whole.common if whole else []))
    sums = lambda name: F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(len(CLASSES))]).alias("ref_characters")
    characters = stored(counts.groupBy("ref").agg(sums("characters")), "characters")
    judged = counts.join(characters.where("ref is not null"), "ref", "left").join(own.select(F.col("lang").alias("ref"), "ref_words"), "ref", "left")
    of_all = {"ref_characters": characters.agg(sums("ref_characters")).first()[0], "ref_words": whole.ref_words if whole else []}
    judged = judged.withColumns({name: F.coalesce(name, F.array(*map(F.lit, n)).cast("array<bigint>")) for name, n in of_all.items()})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    far = (F.col("character_distance") > FAR_CHARACTERS) | (F.col("word_distance") > FAR_WORDS)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        _distance(F.col("characters"), F.col("ref_characters")).alias("character_distance"),
        _distance(F.col("words"), F.col("ref_words")).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= LEAST_WORDS) & F.coalesce(far, F.lit(False))))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )
