"""Quality classifier: how much better a text compresses with a dictionary of good text than of bad text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.sources.tables import read_table

FIT_ROWS = 2_000  # labelled documents of each class that a fit reads at most
FIT_CHARS = 20_000  # characters that a fit reads of a text; a longer one gives pieces spread over its whole length
DICTIONARY_BYTES = 1 << 16
PIECE = 512  # texts are compressed in pieces: over a long run the text itself would serve as dictionary
LEVEL = 3
KEEP_FROM = 0.3
FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the weights that turn compressed sizes into a probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.bad, self.good):
            d = zstandard.ZstdCompressionDict(content)
            d.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))
        return made

    def __getstate__(self):
        return {"bad": self.bad, "good": self.good, "weights": self.weights}

    def sizes(self, text: bytes) -> tuple[float, float]:
        """Compressed-size difference (bad less good) and compressed size with good text, per byte of text."""
        text = text or b" "
        pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / len(text), good / len(text)

    def score(self, text: bytes) -> float:
        base, difference, size = self.weights
        if not difference and not size:
            return float(1 / (1 + np.exp(-base)))
        d, s = self.sizes(text)
        return float(1 / (1 + np.exp(-np.clip(base + difference * d + size * s, -500, 500))))


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[i : i + 2 * PIECE] for t in texts for i in range(0, len(t), 2 * PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it serves as it is
        return b" " * 8 + b"\n".join(texts)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, intercept first, by Newton steps."""
    middle, spread = x.mean(0), x.std(0) + 1e-9
    x = np.c_[np.ones(len(x)), (x - middle) / spread]
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6, *[1e-2] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    slopes = w[1:] / spread
    return np.r_[w[0] - slopes @ middle, slopes]


def fit_model(bad: list[bytes], good: list[bytes]) -> QualityModel:
    """Every second text of a class goes into its dictionary, the others calibrate the score.

    With fewer than two texts of a class there is nothing to compare: the score is the share of good texts.
    """
    if min(len(bad), len(good)) < 2:
        share = (len(good) + 0.5) / (len(bad) + len(good) + 1)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    model = QualityModel(_dictionary(bad[::2]), _dictionary(good[::2]), (0.0, 1.0, 1.0))
    x = np.array([model.sizes(t) for t in bad[1::2] + good[1::2]])
    y = np.r_[np.zeros(len(bad[1::2])), np.ones(len(good[1::2]))]
    return QualityModel(model.bad, model.good, tuple(map(float, _logistic(x, y))))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no fit reads."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _excerpt(text: Column) -> Column:
    """The text, or pieces of it at even distances, ``FIT_CHARS`` characters in all."""
    pieces = FIT_CHARS // PIECE
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: 1 + F.floor(i * (F.length(text) - PIECE) / (pieces - 1)).cast("int"))
    return F.when(F.length(text) <= FIT_CHARS, text).otherwise(F.array_join(F.transform(starts, lambda at: F.substr(text, at, F.lit(PIECE))), ""))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labelled documents that are not held out, ``FIT_ROWS`` of each class at most.

    The ids come first, by hash order over all labels; only their texts reach the driver.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    filled = docs.where("text is not null")
    known = filled.select("doc_id").join(usable, "doc_id")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == q).distinct().orderBy(order, "doc_id").limit(FIT_ROWS) for q in (0, 1)]
    texts = filled.select("doc_id", _excerpt(F.col("text")).alias("text"))
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy(order, "doc_id", "quality", "text").limit(2 * FIT_ROWS).collect()
    return fit_model(*[[r.text.encode() for r in rows if r.quality == q] for q in (0, 1)])


def quality_score(model: QualityModel):
    """A function of a text column: the probability that a label would call the text good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        whole = texts.cast(pa.large_string()).cast(pa.large_binary())
        return pa.array([model.score(t.as_py() or b"") for t in whole], pa.float64())

    return score


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``KEEP_FROM`` or more, with all their columns.

    Null and empty texts score as one blank. Labels without a document, or neither 0 nor 1, are ignored.
    """
    return docs.where(quality_score(fit_quality(docs, labels))(F.col("text")) >= KEEP_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_score(fit_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int")
    )
