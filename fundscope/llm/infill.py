"""Fill-in-the-middle examples: texts cut at two line ends, their pieces reordered for infilling."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LOW_BITS = 16
BITMAP_BYTES = (1 << LOW_BITS) // 8


class _Array:
    """A few offsets, as they are."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class _Runs:
    """Stretches of successive offsets: their first ones, and how many offsets come before each."""

    def __init__(self, low: np.ndarray):
        self.before = np.flatnonzero(np.r_[True, np.diff(low.astype(np.int32)) != 1]).astype(np.uint16)
        self.first = low[self.before]

    def select(self, rank: int) -> int:
        run = np.searchsorted(self.before, rank, "right") - 1
        return int(self.first[run]) + rank - int(self.before[run])


class _Bitmap:
    """One bit for every possible offset."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << LOW_BITS, bool)
        bits[low] = True
        self.bits = np.packbits(bits, bitorder="little")

    def select(self, rank: int) -> int:
        counts = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(counts, rank, "right"))
        inside = rank - (int(counts[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1], bitorder="little"))[inside])


class BoundarySet:
    """Increasing offsets in a text, compressed in the manner of a Roaring bitmap.

    Offsets that agree in all but their last 16 bits share a container, which is an array, a bitmap
    or runs, whichever is smallest. Cumulative cardinalities lead to the container of the offset with
    a given rank, and the container selects within itself.
    """

    def __init__(self, offsets: np.ndarray):
        self.high, first = np.unique(offsets >> LOW_BITS, return_index=True)
        self.before = np.r_[first, len(offsets)]
        parts = np.split((offsets & ((1 << LOW_BITS) - 1)).astype(np.uint16), first[1:]) if len(offsets) else []
        self.containers = [self._packed(low) for low in parts]

    @staticmethod
    def _packed(low: np.ndarray) -> _Array | _Runs | _Bitmap:
        runs = 1 + np.count_nonzero(np.diff(low.astype(np.int32)) != 1)
        size, kind = min((2 * len(low), _Array), (4 * runs, _Runs), (BITMAP_BYTES, _Bitmap), key=lambda x: x[0])
        return kind(low)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The offset that has ``rank`` smaller ones."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.high[at]) << LOW_BITS) + self.containers[at].select(rank - int(self.before[at]))


def line_ends(text: bytes) -> BoundarySet:
    """Where the lines of a text end, line feeds included; a last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return BoundarySet(ends if text.endswith(b"\n") or not text else np.r_[ends, len(text)])


def _chars(text: bytes) -> int:
    """Code points of UTF-8 text: all bytes but continuation bytes."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


def infill(text: bytes, key: str, rate: int, spm: int) -> tuple[int, str, int | None, int | None, bytes]:
    """``(lines, form, code points of prefix and middle, output)`` for one text; ``key`` decides all draws."""
    ends = line_ends(text)
    draws = np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], ">u4").tolist()
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rate:
        return len(ends), "plain", None, None, text
    a, b = (ends.select(k - 1) if k else 0 for k in sorted(d % (len(ends) + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < spm:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return len(ends), form, _chars(prefix), _chars(middle), b"".join(parts)


def rebuild(output: bytes, form: str) -> bytes:
    """The text that ``infill`` made ``output`` from."""
    if form == "plain":
        return output
    rest, _, middle = output.partition(MIDDLE)
    if form == "psm":
        prefix, _, suffix = rest[len(PREFIX) :].partition(SUFFIX)
    else:
        suffix, _, prefix = rest[len(SUFFIX) :].partition(PREFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50) -> DataFrame:
    """``docs`` with every ``text`` turned into a fill-in-the-middle example.

    Two line ends, drawn by a hash of ``seed`` and ``doc_id``, cut a text into prefix, middle and
    suffix; any of them may be empty. ``rate`` per cent of the texts are reordered, ``spm`` per cent of
    those with the suffix first. Texts that are empty or hold one of the marks ``<P>``, ``<S>``,
    ``<M>`` stay as they are; a null text becomes an empty one, and a null ``doc_id`` draws like empty
    text. Equal ids draw alike. Adds ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain), replacing columns of those names; all rows and other columns stay.
    """

    @F.arrow_udf("n_lines long, form string, prefix_chars long, middle_chars long, text binary")
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        made = [infill(t.as_py() or b"", k.as_py(), rate, spm) for k, t in zip(keys, texts)]
        kinds = {"n_lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "text": pa.binary()}
        columns = zip(*made) if made else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    made = ["n_lines", "form", "prefix_chars", "middle_chars"]
    both = docs.select(F.struct("*").alias("row"), cut(key, F.col("text").cast("binary")).alias("made"))
    kept = [F.col("made.text").cast("string").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.drop(*made).columns]
    return both.select(*kept, *[f"made.{c}" for c in made])


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text, as bytes, from which an example was made."""

    @F.arrow_udf("binary")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([rebuild(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)], pa.binary())

    return back(output, form)


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    output = F.col("text").cast("binary")
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(original_text(output, "form"), 256).alias("restored_sha256"),
    )
