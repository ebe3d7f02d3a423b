"""Substring deduplication over words: windows of words that an earlier document has are cut."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.anchors import SpanHash, mix
from fundscope.llm.repeats import Units, documents_by_key, repeated_windows, without_repeats
from fundscope.sources.tables import read_table

WINDOW_WORDS = 50
GRAM_WORDS = 12
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def word_values(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of joined texts, and where the words of each text begin.

    Words are runs of bytes other than the six ASCII blanks; the end of a text ends a word.
    """
    codes = np.frombuffer(data, np.uint8)
    word = np.r_[False, ~BLANK[codes], False]
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(codes))]
    first[inner], last[inner - 1] = word[inner + 1], word[inner]
    starts = np.flatnonzero(first)
    return SpanHash(BYTE_VALUES[codes])(starts, np.flatnonzero(last) + 1), np.searchsorted(starts, bounds)


def _earlier_elsewhere(rows: list[dict]) -> Iterator[tuple[int, int]]:
    """Sort all windows of whole buckets; equal ones of a later document than the first's are named."""
    windows = []
    for row, r in enumerate(rows):
        piece = r["piece"]
        starts = [0, *accumulate(len(word) + 1 for word in piece.split(b" "))]
        ends = starts[WINDOW_WORDS:]
        windows += [(piece[a : b - 1], r["doc_id"], row, at) for at, (a, b) in enumerate(zip(starts, ends))]
    windows.sort()
    for _, same in groupby(windows, itemgetter(0)):
        _, first, _, _ = next(same)
        yield from ((row, at) for _, doc_id, row, at in same if doc_id > first)


WORDS = Units(WINDOW_WORDS, GRAM_WORDS, word_values, bytes.split, b" ".join, b" ".join)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Words of every document that no smaller doc_id has in the same window of ``WINDOW_WORDS`` words.

    Returns ``(doc_id, n_words, n_removed, text)``, one row for each row of ``docs``; ``text`` joins the
    kept words by one space. Windows are judged on the texts as given. Null texts count as empty.
    Rows without doc_id are neither changed nor a source for others. Repeats under one doc_id don't
    remove each other.
    """
    texts = documents_by_key(docs)
    later = lambda place, first, n: place["doc_id"] > first["doc_id"]
    spans = repeated_windows(docs, texts, WORDS, later, _earlier_elsewhere)
    return without_repeats(texts, spans, WORDS).select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.col("kept").cast("string").alias("text"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and after, and a digest of the kept words, for every document."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
