"""Substring deduplication over bytes: suffix order and longest previous factors within buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.anchors import mix
from fundscope.llm.passages import BYTE_VALUES
from fundscope.llm.repeats import Units, documents_by_key, repeated_windows, without_repeats
from fundscope.sources.tables import read_table

MATCH_BYTES = 400
GRAM_BYTES = 64


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix that has ``depth`` bytes (64 or more) by them; equal beginnings share a rank.

    The alphabet is that of hashed 64-byte strings, so suffixes with equal beginnings stand together
    although their order isn't that of the bytes. Prefix doubling does the rest: ranks by the first 2h
    bytes follow from pairs of ranks by h bytes, and suffixes that are already unique drop out.
    """
    letters = text.astype(np.uint64)
    for size in (1, 2, 4):
        letters = (letters[:-size] << np.uint64(8 * size)) | letters[size:]
    for size in (8, 16, 32):
        letters = mix(letters[:-size] * np.uint64(0x9E3779B97F4A7C15) + letters[size:])
    n, known = len(letters), 64
    order = np.argsort(letters)
    letters = letters[order]
    first = np.flatnonzero(np.r_[True, letters[1:] != letters[:-1]]).astype(np.int32)
    sizes = np.diff(np.r_[first, n])
    rank = np.full(n + depth, -1, np.int32)  # -1 behind the end
    rank[order] = np.repeat(first, sizes)
    active = np.sort(order[np.repeat(sizes > 1, sizes)]).astype(np.int32)
    del letters, order
    while known < depth and len(active):
        step = min(known, depth - known)
        pair = rank[active].astype(np.int64) << 32 | (rank[active + step] + 1)
        order = np.argsort(pair)
        active, pair = active[order], pair[order]
        new = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]).astype(np.int32)
        sizes, old = np.diff(np.r_[new, len(active)]), (pair[new] >> 32).astype(np.int32)
        del order, pair
        # A group's rank is its old one plus the places before it in the old group.
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], new, 0))
        rank[active] = np.repeat(old + new - group, sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        known += step
    return rank[: len(text) - depth + 1]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a value no greater, or -1; pointers jump together."""
    at = np.arange(len(values)) - 1
    wrong = np.arange(1, len(values))
    while len(wrong := wrong[(at[wrong] >= 0) & (values[at[wrong]] > values[wrong])]):
        at[wrong] = at[at[wrong]]
    return at


def has_previous_factor(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Whether the longest previous factor at each of the ascending ``starts`` is ``depth`` bytes or more.

    In suffix order, the longest earlier match of a suffix stands at the nearest smaller position
    before it or after it.
    """
    rank = suffix_ranks(text, depth)[starts]
    return _matches(rank, starts)


def _matches(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
    order = np.lexsort((position, rank))
    same = rank[order[1:]] == rank[order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]]  # the others match nothing that long
    ranks, places = rank[order], position[order]
    before = previous_smaller(places)
    after = len(places) - 1 - previous_smaller(places[::-1])[::-1]
    found = (before >= 0) & (ranks[before] == ranks)
    found |= (after < len(places)) & (ranks[np.minimum(after, len(places) - 1)] == ranks)
    out = np.zeros(len(rank), bool)
    out[order[found]] = True
    return out


def _repeated(keep_first: bool) -> Callable[[list[dict]], Iterator[tuple[int, int]]]:
    def compare(rows: list[dict]) -> Iterator[tuple[int, int]]:
        # Joined in document order, an earlier place in the text is an earlier place in the corpus.
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["doc_id"], rows[i]["text_key"], rows[i]["start"]))
        pieces = [rows[i]["piece"] for i in order]
        begins = np.cumsum([0, *map(len, pieces)])
        counts = np.diff(begins) - MATCH_BYTES + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = begins[owner] + inside
        rank = suffix_ranks(np.frombuffer(b"".join(pieces), np.uint8), MATCH_BYTES)[starts]
        found = _matches(rank, starts)
        if not keep_first:
            found |= _matches(rank, -starts)
        hits = np.flatnonzero(found)
        return zip(np.array(order)[owner[hits]].tolist(), inside[hits].tolist())

    return compare


BYTES = Units(MATCH_BYTES, GRAM_BYTES, lambda data, bounds: (BYTE_VALUES[np.frombuffer(data, np.uint8)], bounds), bytes, bytes, b"".join)


def remove_repeated_bytes(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """What is left of every text once strings of ``MATCH_BYTES`` bytes that occur elsewhere are cut.

    With ``keep_first`` the first occurrence stays, by doc_id and place; without it all go. Matches
    never cross documents, may overlap, and are judged on the texts as given. Returns ``(doc_id,
    n_bytes, n_removed, n_spans, kept)``, one row for each row of ``docs``; ``kept`` is binary, since a
    cut can fall inside a character. Null texts count as empty; rows without doc_id are left alone.
    """
    texts = documents_by_key(docs)
    removes = lambda place, first, n: (place != first) if keep_first else (n > 1)
    spans = repeated_windows(docs, texts, BYTES, removes, _repeated(keep_first))
    return without_repeats(texts, spans, BYTES).withColumnRenamed("n_units", "n_bytes")


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, number of cuts and a digest of the remaining bytes for every document; no copy is kept."""
    out = remove_repeated_bytes(read_table(spark, data_dir, "documents"), keep_first=False)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
