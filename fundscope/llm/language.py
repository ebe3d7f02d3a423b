"""Language-model scores from an n-gram trie in Elias-Fano code.

The first level of the trie has the words, the second the words seen after each word, its successors.
Monotone pointers lead from a word to its successors, and a pair is searched among these only. Both levels
are split into pieces of bounded size that tasks build side by side in the shared folder and every worker maps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.eliasfano import encode, find, get
from fundscope.llm.files import map_arrays, stored, write_arrays
from fundscope.llm.passages import word_values
from fundscope.llm.simhash import LOWER
from fundscope.session import new_work_dir
from fundscope.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
PIECE_WORDS = 4_000_000  # different words in one piece of the word level
PIECE_TOKENS = 10_000_000  # running words behind one piece of the pair level
FLUSH_TOKENS = 3_000_000  # counted in a task before its counts leave
BLOCK_BYTES = 1 << 20
PRIOR = 200.0  # weight of the word's own probability against what followed its predecessor
STEPS = 4096.0  # quantisation of log10 probabilities
FOLDS = 5


class Model(NamedTuple):
    path: str
    tokens: int  # running tokens, different ones, and those seen once and twice
    words: int
    once: int
    twice: int
    starts: tuple[int, ...]  # number of the first word of every piece of the word level
    passed: tuple[int, ...]  # running tokens of all pieces before it
    piece_tokens: int

    @property
    def discount(self) -> float:
        """What every seen word gives up for unseen ones."""
        return min(0.99, max(0.01, self.once / max(1, self.once + 2 * self.twice)))

    @property
    def unseen(self) -> float:
        """Probability of one unseen word: the discounts, spread over as many words as are likely still unseen."""
        return self.discount * self.words / max(1, self.tokens) / max(1.0, self.once**2 / (2 * max(1, self.twice)))


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, token values, end of each text)`` for blocks of rows; an end token closes every text."""
    texts = [(t.as_py() or b"").translate(LOWER) for t in batch.column("text").cast(pa.large_string()).cast(pa.large_binary())]
    sizes, at = np.cumsum([0, *map(len, texts)]), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + BLOCK_BYTES, "right")) - 1)
        values, bounds = word_values(b"".join(texts[at:end]), sizes[at : end + 1] - sizes[at])
        yield at, np.insert(values, bounds[1:], END), bounds[1:] + np.arange(1, end - at + 1)
        at = end


@lru_cache(64)
def _arrays(path: str) -> dict[str, np.ndarray]:
    return map_arrays(path)


class Words(NamedTuple):
    number: np.ndarray  # -1 for unknown words
    count: np.ndarray
    passed: np.ndarray  # running tokens of all words with smaller numbers


def _numbered(model: Model, keys: np.ndarray) -> Words:
    """What the word level knows of every word."""
    piece = (keys >> np.uint64(1)).astype(np.int64) % len(model.starts)
    found = Words(np.full(len(keys), -1), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64))
    for p in np.unique(piece).tolist():
        own, arrays = np.flatnonzero(piece == p), _arrays(f"{model.path}/words/{p}")
        if arrays:
            at = find(arrays, keys[own])
            own, at = own[at >= 0], at[at >= 0]
            found.number[own] = at + model.starts[p]
            found.count[own] = arrays["ends"][at + 1] - arrays["ends"][at]
            found.passed[own] = arrays["ends"][at] + model.passed[p]
    return found


def _pair_piece(model: Model, count: np.ndarray, passed: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The piece of the pair level that holds each pair.

    A piece has the successors of neighbouring words, behind about ``piece_tokens`` running tokens. Where a
    word's tokens reach into the next pieces, so do its successors, in the order of their numbers.
    """
    return (passed + (after / model.words * count).astype(np.int64)) // model.piece_tokens


def _successor_arrays(before: np.ndarray, after: np.ndarray) -> dict[str, np.ndarray]:
    """One piece of the pair level, from sorted pairs of word numbers.

    ``pointers`` has the place of each word's first successor. In ``successors`` the numbers of a word's
    successors, from 1, are raised by the last entry of the word before, so that all of them ascend.
    """
    last = np.flatnonzero(np.r_[before[1:] != before[:-1], True])
    raised = np.r_[0, np.cumsum(after[last] + 1)]
    sizes = np.diff(last, prepend=-1)
    levels = {
        "pointers": np.searchsorted(before, np.arange(before[0], before[-1] + 2)),
        "successors": after + 1 + np.repeat(raised[:-1], sizes),
    }
    coded = {f"{level}-{name}": array for level, values in levels.items() for name, array in encode(values.astype(np.uint64)).items()}
    return coded | {"first": before[:1]}


def _find_successors(arrays: dict[str, np.ndarray], before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Place of every pair in a piece, or -1: ``after`` is searched among the successors of ``before``."""
    pointers, successors = ({k.partition("-")[2]: v for k, v in arrays.items() if k.startswith(f"{level}-")} for level in ("pointers", "successors"))
    context = before - arrays["first"][0]
    known = np.flatnonzero((context >= 0) & (context < pointers["shape"][0] - 1))
    out, context = np.full(len(before), -1), context[known]
    start, stop = (get(pointers, x).astype(np.int64) for x in (context, context + 1))
    raised = np.where(start > 0, get(successors, np.maximum(start - 1, 0)), 0).astype(np.uint64)
    out[known] = find(successors, after[known].astype(np.uint64) + np.uint64(1) + raised, start, stop)
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed() -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in seen])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    seen, size = [], 0
    for batch in batches:
        for _, values, _ in _tokens(batch):
            seen.append(np.unique(values, return_counts=True))
            size += len(seen[-1][0])
            if size > FLUSH_TOKENS:
                yield summed()
                seen, size = [], 0
    if seen:
        yield summed()


def _write_words(path: str):
    def write(table: pa.Table) -> pa.Table:
        keys, piece = table["word"].to_numpy().view(np.uint64), table["piece"][0].as_py()
        order = np.argsort(keys)
        ends = np.cumsum(np.r_[0, table["n"].to_numpy()[order]])
        write_arrays(f"{path}/words/{piece}", encode(keys[order]) | {"ends": ends})
        return pa.table({"piece": pa.array([piece], pa.int32()), "size": pa.array([len(keys)], pa.int64()), "tokens": pa.array(ends[-1:], pa.int64())})

    return write


def _count_pairs(model: Model):
    """Pairs of a word and its predecessor, counted over much text at a time.

    On its way, a pair is the number ``predecessor * words + word``. Sorted numbers leave as their differences,
    one packed row for each piece of the trie, so few bytes and rows are shuffled.
    """

    def packed(pairs: list[np.ndarray], pieces: list[np.ndarray]) -> pa.RecordBatch:
        keys, first, counts = np.unique(np.concatenate(pairs), return_index=True, return_counts=True)
        piece, rows = np.concatenate(pieces)[first], []
        for p in np.unique(piece).tolist():
            own = piece == p
            steps = np.diff(keys[own], prepend=np.uint64(0))
            wide = np.uint32 if int(steps.max()) < 1 << 32 else np.uint64
            rows.append((p, steps.astype(wide).tobytes(), counts[own].astype(np.uint32).tobytes()))
        kinds = (pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["piece", "steps", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pieces, size = [], [], 0
        for batch in batches:
            for _, values, _ in _tokens(batch):
                words, place = np.unique(np.r_[END, values], return_inverse=True)
                number, count, passed = (x[place] for x in _numbered(model, words))
                pairs.append(number[:-1].astype(np.uint64) * np.uint64(model.words) + number[1:].astype(np.uint64))
                pieces.append(_pair_piece(model, count[:-1], passed[:-1], number[1:]).astype(np.int32))
                size += len(values)
                if size > FLUSH_TOKENS:
                    yield packed(pairs, pieces)
                    pairs, pieces, size = [], [], 0
        if size:
            yield packed(pairs, pieces)

    return run


def _write_pairs(model: Model):
    def write(table: pa.Table) -> pa.Table:
        keys, counts = [], []
        for steps, n in zip(table["steps"], table["counts"]):
            counts.append(np.frombuffer(n.as_py(), np.uint32))
            raw = steps.as_py()
            keys.append(np.cumsum(np.frombuffer(raw, np.uint32 if len(raw) == 4 * len(counts[-1]) else np.uint64), dtype=np.uint64))
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        del order
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys, counts = keys[first], np.add.reduceat(counts, first, dtype=np.int64)
        del first
        before, after = (x.astype(np.int64) for x in np.divmod(keys, np.uint64(model.words)))
        del keys
        piece = np.searchsorted(model.starts, before, "right") - 1
        total = np.empty(len(before), np.int64)
        for p in np.unique(piece).tolist():
            own, ends = piece == p, _arrays(f"{model.path}/words/{p}")["ends"]
            at = before[own] - model.starts[p]
            total[own] = ends[at + 1] - ends[at]
        costs = np.rint(-STEPS * np.log10(counts / (total + PRIOR))).astype(np.uint16)
        del counts, total, piece
        piece = table["piece"][0].as_py()
        write_arrays(f"{model.path}/pairs/{piece}", _successor_arrays(before, after) | {"costs": costs})
        return pa.table({"piece": pa.array([piece], pa.int32()), "size": pa.array([len(costs)], pa.int64())})

    return write


def train(docs: DataFrame) -> Model:
    """Count the words and word pairs of all texts and write the trie; returns where it lies, with its totals.

    Only totals and the sizes of the pieces reach the driver. A model holds up to 2^32 different words.
    """
    path = new_work_dir(docs.sparkSession, "language")
    words = docs.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    seen = lambda times: F.count_if(F.col("n") == times)
    tokens, kinds, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), seen(1), seen(2)).first()
    pieces = 1 + kinds // PIECE_WORDS
    piece = (F.shiftrightunsigned("word", 1) % pieces).cast("int")
    written = words.withColumn("piece", piece).groupBy("piece").applyInArrow(_write_words(path), "piece int, size bigint, tokens bigint").collect()
    sizes = {r.piece: (r.size, r.tokens) for r in written}
    starts, passed = np.cumsum([(0, 0), *(sizes.get(p, (0, 0)) for p in range(pieces - 1))], axis=0).T.tolist()
    model = Model(path, tokens, kinds, once, twice, tuple(starts), tuple(passed), PIECE_TOKENS)
    pairs = docs.select("text").mapInArrow(_count_pairs(model), "piece int, steps binary, counts binary")
    pairs.groupBy("piece").applyInArrow(_write_pairs(model), "piece int, size bigint").collect()
    return model


def _followed(model: Model, number: np.ndarray, count: np.ndarray, passed: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The share that the pair level gives to every pair of known words, 0 for pairs never seen."""
    piece = _pair_piece(model, count[before], passed[before], number[after])
    order = np.argsort(piece, kind="stable")
    chance = np.zeros(len(piece))
    for own in np.split(order, np.flatnonzero(np.diff(piece[order])) + 1) if len(order) else ():
        arrays = _arrays(f"{model.path}/pairs/{piece[own[0]]}")
        if arrays:
            at = _find_successors(arrays, number[before[own]], number[after[own]])
            chance[own[at >= 0]] = 10 ** (arrays["costs"][at[at >= 0]] / -STEPS)
    return chance


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, values, ends in _tokens(batch):
                words, place = np.unique(np.r_[END, values], return_inverse=True)
                number, count, passed = _numbered(model, words)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                alone = np.where(count > 0, (count - model.discount) / max(1, model.tokens), model.unseen if model.tokens else 1.0)
                before, word = place[:-1], place[1:]
                chance = PRIOR * alone[word] / (count[before] + PRIOR)
                both = np.flatnonzero((count[before] > 0) & (count[word] > 0))
                pairs, back = np.unique(before[both] * len(words) + word[both], return_inverse=True)
                chance[both] += _followed(model, number, count, passed, *np.divmod(pairs, len(words)))[back]
                first = np.r_[0, ends[:-1]]
                parts.append([np.diff(ends, prepend=0), *(np.add.reduceat(x, first) for x in ((count[word] > 0).astype(np.int64), base[word], np.log10(chance)))])
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, map(np.concatenate, zip(*parts)))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end: each word given the one before,
    smoothed towards its own probability. ``base_score`` takes words one by one with half a count
    added. Case of A-Z doesn't count; null and empty texts are an end alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scores(model), f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 1, F.lit(False))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
