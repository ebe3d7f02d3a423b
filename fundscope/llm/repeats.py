"""Passages that occur more than once, found through runs of windows that share a minimiser.

Both substring operators take these steps; they differ in their units (words or bytes) and in how the
windows of a bucket are compared:

1. Cut every text into runs of windows that share a minimiser; a run travels as two hashes.
2. Runs with equal hashes are copies: all but the first are settled without looking at their text.
3. Where one minimiser has several different runs, one copy of each goes as packed text to the
   minimiser's bucket, and its windows are compared exactly there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.anchors import Runs, window_runs
from fundscope.llm.files import stored

BLOCK_BYTES = 1 << 20  # text that a task turns into arrays at once, unless one text is longer
BUCKET_RUNS = 8192  # a minimiser with more different runs has its windows dealt out one by one
BUCKET_BYTES = 1 << 20  # packed text compared at once; whole buckets only


@dataclass(frozen=True)
class Units:
    """How texts fall into units and back."""

    window: int
    gram: int
    values: Callable[[bytes, np.ndarray], tuple[np.ndarray, np.ndarray]]  # joined texts, their bounds -> unit values, bounds
    split: Callable[[bytes], list[bytes] | bytes]
    join: Callable[[list[bytes] | bytes], bytes]
    glue: Callable[[list[bytes]], bytes]  # joined stretches of units -> one text


def documents_by_key(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, text)``, dealt out by key; plans that use it twice shuffle the texts once."""
    return docs.select("doc_id", F.hash("text").alias("text_key"), "text").repartition("doc_id", "text_key")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts in Python form."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _runs(docs: DataFrame, units: Units) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts = [t.as_py() for t in batch.column("text").cast(pa.large_string()).cast(pa.large_binary())]
            sizes = np.cumsum([0, *map(len, texts)])
            at = 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + BLOCK_BYTES, "right")) - 1)
                values, bounds = units.values(b"".join(texts[at:end]), sizes[at : end + 1] - sizes[at])
                found: Runs = window_runs(values, bounds, units.window, units.gram)
                owner = pa.array(found.owner + at)
                whole = [batch.column("doc_id").take(owner), batch.column("text_key").take(owner)]
                hashes = [pa.array(x.astype(np.uint64).view(np.int64)) for x in (found.gram, found.content)]
                counts = [pa.array(x.astype(np.int32)) for x in (found.start, found.windows)]
                yield pa.RecordBatch.from_arrays([*whole, *hashes, *counts], ["doc_id", "text_key", "gram", "content", "start", "windows"])
                at = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("text_key"), "text")
    return known.mapInArrow(cut, f"doc_id {kind}, text_key int, gram bigint, content bigint, start int, windows int")


def _pieces(texts: DataFrame, doubtful: DataFrame, units: Units) -> DataFrame:
    """The packed text of doubtful runs: ``(gram, doc_id, text_key, start, piece)``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            pieces, size = [[], []], 0
            for row, (text, found) in enumerate(zip(batch.column("text").cast(pa.large_binary()), runs)):
                parts = units.split(text.as_py())
                for run in found.as_py():
                    pieces[0].append((row, run["gram"], run["start"]))
                    pieces[1].append(units.join(parts[run["start"] : run["start"] + run["windows"] + units.window - 1]))
                    size += len(pieces[1][-1])
                if size > 8 * BLOCK_BYTES or row == len(runs) - 1:
                    owner, gram, start = zip(*pieces[0]) if pieces[0] else ((), (), ())
                    owner = pa.array(owner, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram, pa.int64()), batch.column("doc_id").take(owner), batch.column("text_key").take(owner),
                         pa.array(start, pa.int32()), pa.array(pieces[1], pa.binary())],
                        ["gram", "doc_id", "text_key", "start", "piece"],
                    )
                    pieces, size = [[], []], 0

    kind = texts.schema["doc_id"].dataType.simpleString()
    wanted = doubtful.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("gram", "start", "windows")).alias("runs"))
    return texts.join(wanted, ["doc_id", "text_key"]).mapInArrow(
        pack, f"gram bigint, doc_id {kind}, text_key int, start int, piece binary"
    )


def _by_bucket(compare: Callable[[list[dict]], Iterator[tuple[int, int]]]):
    """Feeds whole buckets to ``compare``; it names the windows to remove by row and place in the piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[dict]) -> pa.RecordBatch:
            found = sorted(set(compare(rows)))
            ids = pa.array([rows[i]["doc_id"] for i, _ in found], id_type)
            numbers = [[rows[i]["text_key"] for i, _ in found], [rows[i]["start"] + at for i, at in found], [1] * len(found)]
            return pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int32()) for x in numbers)], ["doc_id", "text_key", "start", "windows"])

        rows, size = [], 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for row in batch.to_pylist():
                if size > BUCKET_BYTES and row["gram"] != rows[-1]["gram"]:
                    yield judged(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["piece"])
        if rows:
            yield judged(rows)

    return run


def _one_by_one(pieces: DataFrame, units: Units, removes: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """The same for crowded buckets: every window goes its own way by a 128-bit digest."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                parts = units.split(row.column("piece")[0].as_py())
                count = len(parts) - units.window + 1
                digests = [blake2b(units.join(parts[i : i + units.window]), digest_size=16).digest() for i in range(count)]
                owner = pa.array(np.zeros(count, np.int64))
                start = pa.array(np.arange(count, dtype=np.int32) + row.column("start")[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), row.column("doc_id").take(owner), row.column("text_key").take(owner), start],
                    ["digest", "doc_id", "text_key", "start"],
                )

    kind = pieces.schema["doc_id"].dataType.simpleString()
    windows = pieces.mapInArrow(deal, f"digest binary, doc_id {kind}, text_key int, start int")
    place = F.struct("doc_id", "text_key", "start")
    known = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return windows.join(known, "digest").where(removes(place, F.col("first"), F.col("n"))).select("doc_id", "text_key", "start", F.lit(1).alias("windows"))


def repeated_windows(
    docs: DataFrame,
    texts: DataFrame,
    units: Units,
    removes: Callable[[Column, Column, Column], Column],
    compare: Callable[[list[dict]], Iterator[tuple[int, int]]],
) -> DataFrame:
    """``(doc_id, text_key, spans)``: the windows to remove, as ``(start, windows)``, of every touched document.

    ``removes(place, first place, count)`` decides for a window that occurs ``count`` times;
    ``compare`` does so for the rows of whole buckets.
    """
    runs, place = stored(_runs(docs, units), "windows"), F.struct("doc_id", "text_key", "start")
    # Most minimisers occur once. Two hashes of the others tell copies and variants apart.
    often = runs.groupBy("gram").agg(F.count("*").alias("n_runs"), F.min("content").alias("a"), F.max("content").alias("b")).where("n_runs > 1")
    # Stored first: only a join of two shuffled tables has its hot keys split.
    often = stored(often.select("gram", "n_runs", (F.col("a") != F.col("b")).alias("varied")), "minimisers")
    runs = stored(runs.join(often, "gram"), "runs")
    contents = stored(runs.groupBy("gram", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")), "contents")
    settled = (F.col("n") > 1) & removes(place, F.col("first"), F.col("n"))
    # A copy in the first document stands for all others, and its own windows may yet have an earlier source.
    doubtful = F.col("varied") & ((place == F.col("first")) | ~settled)
    found = stored(
        runs.join(contents, ["gram", "content"]).withColumns({"settled": settled, "doubtful": doubtful, "crowded": F.col("n_runs") > BUCKET_RUNS})
        .where("settled or doubtful").select("gram", "doc_id", "text_key", "start", "windows", "settled", "doubtful", "crowded"),
        "repeats",
    )
    spans = found.where("settled").select("doc_id", "text_key", "start", "windows")
    kind = docs.schema["doc_id"].dataType.simpleString()
    calm = _pieces(texts, found.where("doubtful and not crowded"), units).repartition("gram").sortWithinPartitions("gram", "doc_id", "text_key", "start")
    spans = spans.union(calm.mapInArrow(_by_bucket(compare), f"doc_id {kind}, text_key int, start int, windows int"))
    crowded = found.where("doubtful and crowded")
    if not crowded.isEmpty():
        spans = spans.union(_one_by_one(_pieces(texts, crowded, units), units, removes))
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def covered_units(spans: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Merged unit ranges that the windows of ``spans`` cover."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["start"] + s["windows"] + window - 1) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [tuple(m) for m in merged]


def without_repeats(texts: DataFrame, spans: DataFrame, units: Units) -> DataFrame:
    """``(doc_id, n_units, n_removed, n_spans, kept)`` for every document; ``kept`` is what its spans leave."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            counts, kept = [], []
            for text, found in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                parts = units.split(text.as_py() or b"")
                ranges = covered_units(found.as_py(), units.window)
                edges = [0, *(edge for r in ranges for edge in r), len(parts)]
                kept.append(units.glue([units.join(parts[a:b]) for a, b in zip(edges[::2], edges[1::2]) if a < b]))
                counts.append((len(parts), sum(b - a for a, b in ranges), len(ranges)))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_units bigint, n_removed bigint, n_spans bigint, kept binary"
    )
