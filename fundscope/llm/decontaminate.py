"""Benchmark decontamination by greedy string tiling between documents and test items."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.sources.tables import read_table

LEAST_MATCH = 5  # words in the shortest tile
COVERAGE = 0.8  # share of an item's words that tiles must cover
BLOCK_BYTES = 4 << 20  # text of test items that one pass over the documents compares
# ASCII letters in lower case, digits and all bytes above ASCII as they are, everything else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# UTF-8 characters of scripts without spaces: Thai and Lao, Myanmar, Khmer, kana, and the blocks of Han.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf]{2}"
    rb"|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case; each character of a script without spaces is a word."""
    text = text.translate(WORD_BYTES)
    return (text if text.isascii() else UNSPACED.sub(rb" \g<0> ", text)).split()


def _longest_matches(item: list[int], doc: list[int], free_item: list[bool], free_doc: list[bool], size: int) -> list[tuple[int, int, int]]:
    """Maximal matches of at least ``size`` unmarked words, as ``(length, item start, doc start)``.

    A rolling hash over the item's unmarked windows is looked up by one rolling over the document;
    equal hashes are checked word by word and extended.
    """
    top = pow(_BASE, size - 1, 1 << 64)

    def windows(words: list[int], free: list[bool]):
        value = run = 0
        for at, word in enumerate(words):
            if not free[at]:
                value = run = 0
                continue
            if run == size:
                value, run = (value - words[at - size] * top) & _MASK, run - 1
            value, run = (value * _BASE + word) & _MASK, run + 1
            if run == size:
                yield at - size + 1, value

    starts = defaultdict(list)
    for at, value in windows(item, free_item):
        starts[value].append(at)
    found, reached = [], {}
    for at, value in windows(doc, free_doc):
        for i in starts.get(value, ()):
            if reached.get(at - i, -1) > at or item[i : i + size] != doc[at : at + size]:
                continue  # inside a match on the same diagonal
            end = size
            while i + end < len(item) and at + end < len(doc) and free_item[i + end] and free_doc[at + end] and item[i + end] == doc[at + end]:
                end += 1
            reached[at - i] = at + end - size + 1
            found.append((end, i, at))
    return found


def tiled_words(item: list[int], doc: list[int], least: int = LEAST_MATCH) -> int:
    """Words of ``item`` that greedy string tiling covers with passages of ``doc``, in any order.

    The longest match is marked first and no word is used twice. The search length starts at the
    item's length and halves down to ``least``.
    """
    free_item, free_doc = [True] * len(item), [True] * len(doc)
    size, covered = max(least, len(item)), 0
    while True:
        matches = sorted(_longest_matches(item, doc, free_item, free_doc, size), key=lambda m: (-m[0], m[1], m[2]))
        again = False
        for length, i, d in matches:
            if all(free_item[i : i + length]) and all(free_doc[d : d + length]):
                free_item[i : i + length] = free_doc[d : d + length] = [False] * length
                covered += length
            else:
                again = True  # what a longer tile left of this match may still be long enough
        if not again:
            if size == least:
                return covered
            size = max(least, size // 2)


class ItemIndex:
    """Test items by the word runs (seeds) that any tile must contain."""

    def __init__(self, items: list[tuple[object, str]], least: int = LEAST_MATCH):
        self.least, self.vocabulary, self.items = least, {}, []
        self.short = [defaultdict(list) for _ in range(least)]  # items too short for a tile, by length
        seeds, owners = [], []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text.encode())]
            if 0 < len(words) < least:
                self.short[len(words)][tuple(words)].append(item_id)
            elif words:
                found = np.unique(self._seeds(np.array(words, np.uint64)))
                seeds.append(found)
                owners.append(np.full(len(found), len(self.items)))
                self.items.append((item_id, words))
        seeds, owners = np.concatenate([np.empty(0, np.uint64), *seeds]), np.concatenate([np.empty(0, np.int64), *owners])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)

    def _seeds(self, words: np.ndarray) -> np.ndarray:
        value = np.zeros(max(0, len(words) - self.least + 1), np.uint64)
        for k in range(self.least):
            value = value * np.uint64(_BASE) + words[k : k + len(value)]
        return value

    def _short_matches(self, ids: list[int]) -> list[dict]:
        """Items of fewer words than a tile that stand in the text as a whole."""
        found = []
        for size, items in enumerate(self.short):
            if items:
                for words in items.keys() & set(zip(*(ids[k:] for k in range(size)))):
                    found += [{"item_id": i, "n_matched": size, "n_words": size} for i in items[words]]
        return found

    def matches(self, text: bytes, coverage: float) -> list[dict]:
        """Items of which the text holds at least ``coverage``, with the words covered."""
        words = split_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, np.zeros(len(words), np.int64)), np.uint64, len(words))
        short = self._short_matches(ids.tolist()) if any(self.short) else []
        return short + self._tiled_matches(ids, coverage)

    def _tiled_matches(self, ids: np.ndarray, coverage: float) -> list[dict]:
        if len(ids) < self.least or not len(self.seeds):
            return []
        value = self._seeds(ids)
        first = np.searchsorted(self.seeds, value)
        hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == value)
        if not len(hits):
            return []
        counts = np.searchsorted(self.seeds, value[hits], "right") - first[hits]
        owners = self.owners[np.arange(counts.sum()) + np.repeat(first[hits] - np.cumsum(counts) + counts, counts)]
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], np.repeat(hits, counts)[order]
        # Only words that a shared seed covers can be tiled: items with too few of them are left out at once.
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        steps = np.minimum(np.diff(places, append=0), self.least)
        steps[np.r_[starts[1:], len(places)] - 1] = self.least
        hopeful = np.flatnonzero(np.add.reduceat(steps, starts) >= coverage * self.sizes[owners[starts]])
        ends, found = np.r_[starts[1:], len(places)], []
        for start, end in zip(starts[hopeful].tolist(), ends[hopeful].tolist()):
            item_id, item = self.items[owners[start]]
            covered = np.unique(np.add.outer(places[start:end], np.arange(self.least)))
            runs = np.insert(ids[covered], np.flatnonzero(np.diff(covered) > 1) + 1, 0).tolist()  # a zero, in no item, parts the runs
            if (n := tiled_words(item, runs, self.least)) >= coverage * len(item):
                found.append({"item_id": item_id, "n_matched": n, "n_words": len(item)})
        return found


def _leaks(index: ItemIndex, coverage: float, id_kind: str, id_type: pa.DataType):
    """A function of a text column: the items that each text holds."""
    found = pa.list_(pa.struct([("item_id", id_type), ("n_matched", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf(f"array<struct<item_id:{id_kind},n_matched:bigint,n_words:bigint>>")
    def leaks(texts: pa.Array) -> pa.Array:
        whole = texts.cast(pa.large_string()).cast(pa.large_binary())
        return pa.array([index.matches(t.as_py() or b"", coverage) for t in whole], found)

    return leaks


def _passes(benchmark: DataFrame, coverage: float) -> Iterator:
    """One function of a text column for each block of test items.

    A block holds about ``BLOCK_BYTES`` of text, so what reaches the driver and each task at once is
    bounded; a larger benchmark takes more passes over the documents.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    id_kind = benchmark.schema["item_id"].dataType.simpleString()
    id_type = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield _leaks(ItemIndex([tuple(r) for r in rows]), coverage, id_kind, id_type)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, n_matched, n_words)`` for every document that holds a test item.

    A document holds an item when tiles of ``LEAST_MATCH`` or more words, in any order, cover the
    share ``coverage`` of the item's words. An item of fewer words must stand in the document as it is.
    Case and ASCII punctuation don't count, and each character of scripts without spaces is a word. Null
    or empty texts match nothing; repeated rows each report.
    """
    parts = [docs.select("doc_id", F.inline(leaks("text"))) for leaks in _passes(benchmark, coverage)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no test item (see ``benchmark_leaks``), with all their columns."""
    for leaks in _passes(benchmark, coverage):
        docs = docs.where(F.size(leaks(F.col("text"))) == 0)
    return docs


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, over all documents and items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
