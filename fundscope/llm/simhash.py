"""SimHash near-duplicate groups, linked through a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.graph import component_roots
from fundscope.session import materialize
from fundscope.sources.tables import read_table

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
FANOUT = 8
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of all shingles of a text; zero for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest, seed = xxhash.xxh64_intdigest, SEED
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))], ["doc_id", "text_key", "fp"])

    return run


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, text_key, fp)``: the fingerprint of every document as a signed 64-bit number, and a hash of its text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.hash("text").alias("text_key"), "text")
    return keyed.mapInArrow(_fingerprints(shingle), f"doc_id {kind}, text_key int, fp bigint")


def _masks(bits: int) -> list[int]:
    """Bit masks such that fingerprints at ``bits`` differences or fewer agree under at least one.

    The 64 bits are cut into ``bits + 2`` blocks; as many differences leave two blocks untouched, so
    each mask keeps one pair of blocks.
    """
    cuts = np.linspace(0, 64, bits + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _gray_rank(fp):
    """Position of a bit pattern in the reflected Gray code, as a column expression."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _levels(fps: np.ndarray, bucket: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Nodes from the leaves to one root for each bucket: ``(first child, end, mask, pattern)``.

    A node's mask marks the bits on which all fingerprints below it agree; its pattern holds them.
    """
    n = len(fps)
    levels = [(np.arange(n), np.arange(1, n + 1), np.full(n, ~np.uint64(0)), fps)]
    while True:
        new = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[new, len(bucket)])
        if (sizes == 1).all():
            return levels
        inside = np.arange(len(bucket)) - np.repeat(new, sizes)
        first = np.flatnonzero(inside % FANOUT == 0)
        end = np.r_[first[1:], len(bucket)]
        mask, pattern = levels[-1][2:]
        differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[first], end - first), first)
        shared = np.bitwise_and.reduceat(mask, first) & ~differ
        levels.append((first, end, shared, pattern[first] & shared))
        bucket = bucket[first]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the local components of each pair; labels point at the first member of a component."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (shorter := label[label]).tobytes() != label.tobytes():
            label[:] = shorter


def bucket_links(fps: np.ndarray, bucket: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket within ``bits`` differences.

    ``fps`` are Gray-ordered within runs of equal ``bucket``. Queries descend from the bucket's root;
    a node only counts the shared bits that its parent lacks, and once the sum passes ``bits`` the
    whole group below is dropped. At most one link for each fingerprint comes back, however dense
    the bucket is.
    """
    levels, label = _levels(fps, bucket), np.arange(len(fps))
    roots = np.cumsum(np.r_[False, bucket[1:] != bucket[:-1]])
    top = len(levels) - 1
    zero = np.zeros(len(fps), np.uint64)
    stack = [(top, np.arange(len(fps)), roots, zero, np.zeros(len(fps), np.uint8))]
    while stack:
        level, query, node, above, off = stack.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            stack += [(level, query[half:], node[half:], above[half:], off[half:]), (level, query[:half], node[:half], above[:half], off[:half])]
            continue
        _, _, mask, pattern = levels[level]
        own = mask[node]
        off = off + np.bitwise_count((fps[query] ^ pattern[node]) & own & ~above)
        near = np.flatnonzero(off <= bits)
        query, node, own, off = query[near], node[near], own[near], off[near]
        if not level:
            later = node > query
            _merge(label, query[later], node[later])
            continue
        first, end = levels[level][:2]
        count = end[node] - first[node]
        child = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
        stack.append((level - 1, *(np.repeat(x, count) for x in (query,)), child, np.repeat(own, count), np.repeat(off, count)))
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return fps[linked], fps[label[linked]]


def _links(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        rows = 0

        def found(part: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (part[1:, :2] != part[:-1, :2]).any(1)]
            a, b = bucket_links(np.ascontiguousarray(part[:, 2]).view(np.uint64), np.cumsum(new), bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            kept.append(np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("mask", "shared", "fp")]))
            rows += len(batch)
            if rows >= 1 << 17:  # whole buckets go on, the last one waits for the rest of its rows
                part = np.concatenate(kept)
                last = np.flatnonzero((part[:, :2] != part[-1, :2]).any(1))
                cut = last[-1] + 1 if len(last) else 0
                if cut:
                    yield found(part[:cut])
                kept, rows = [part[cut:]], len(part) - cut
        if rows:
            yield found(np.concatenate(kept))

    return run


def near_links(fps: DataFrame, bits: int) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that connect all those within ``bits`` differences."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("shared")) for i, m in enumerate(_masks(bits))])
    return (
        fps.select("fp", F.inline(keys))
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared", _gray_rank(F.col("fp")))
        .mapInArrow(_links(bits), "a bigint, b bigint")
    )


def simhash_groups(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """``(doc_id, text_key, fp, component_id, keeper)``: near-duplicate groups over the fingerprints of all documents.

    Fingerprints at ``bits`` or fewer differing bits are linked, and links are followed to the end.
    ``component_id`` is the smallest doc_id of the group and ``keeper`` the fingerprint of that
    document. Texts that are null, empty or blank have fingerprint zero and link like any other; a
    text shorter than a shingle is one shingle. Rows without ``doc_id`` belong to groups but never
    name one that has an id. Equal fingerprints are folded before any search.
    """
    marked = materialize(fingerprints(docs, shingle))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "fp")
    distinct = materialize(marked.groupBy("fp").agg(F.min(order).alias("least")))
    roots = component_roots(near_links(distinct.select("fp"), bits)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = named.groupBy("root").agg(F.min("least").alias("least"))
    groups = named.select("fp", "root").join(groups, "root").select("fp", F.col("least.doc_id").alias("component_id"), F.col("least.fp").alias("keeper"))
    return marked.join(groups, "fp").select("doc_id", "text_key", "fp", "component_id", "keeper")


def keep_one_of_each(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, all columns kept.

    Of exact repeats of that row, and of groups without any doc_id, one row stays.
    """
    groups = simhash_groups(docs, shingle, bits)
    keepers = groups.where("fp = keeper and doc_id <=> component_id").select("doc_id", "text_key", "fp").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.hash("text").alias("key"))
    both = packed.join(keepers, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id"))).select("row", "fp")
    return both.dropDuplicates(["fp"]).select("row.*")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
