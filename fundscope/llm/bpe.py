"""Byte-pair encoding and decoding with a word lexicon compiled from the corpus."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.files import map_arrays, stored, write_arrays
from fundscope.llm.lexicon import LONGEST, compile_words, numbers
from fundscope.session import new_work_dir
from fundscope.sources.tables import read_table

LEXICON_WORDS = 50_000  # the most frequent words of the corpus; all others are merged when met
BLOCK_BYTES = 2 << 20
NO_RANK = 1 << 40
CODED_ROWS = 500  # texts encoded and decoded at once


class WordBpe:
    """The rules of one tokenizer file: lower-case words, bytes as letters, an end-of-word mark.

    Supports files whose model is BPE with ``end_of_word_suffix`` and no unknown token, and whose
    pre-tokenizer keeps the matches of one pattern.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        # Printable Latin-1 bytes stand for themselves, the rest for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)])
        self.last = np.array([vocabulary[letters[b] + end] for b in range(256)])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        self.made, self.slots = merges[:, 2], self._table(merges[:, 0] << 32 | merges[:, 1])
        names = vocabulary | self.special
        self.tokens = pa.array([name for name, _ in sorted(names.items(), key=lambda x: x[1])], pa.string())

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stay whole."""
        if "<|" not in text or not self.marks.search(text):
            return self._plain(text)
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += [*self._plain(text[at : mark.start()]), mark[0]]
            at = mark.end()
        return found + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        # One letter at a time has no final sigma; str.lower() would make one at word ends.
        return self.pattern.findall(normalize("NFC", text).replace("Σ", "σ").lower())

    @staticmethod
    def _table(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash table from a pair of ids to its rank, a quarter full at most; a taken slot passes on to the next."""
        size = 1 << (4 * len(pairs) + 1).bit_length()
        keys, ranks = np.full(size, -1), np.full(size, NO_RANK)
        for rank, (pair, slot) in enumerate(zip(pairs.tolist(), _slots(pairs, size).tolist())):
            while keys[slot] >= 0:
                slot = (slot + 1) % size
            keys[slot], ranks[slot] = pair, rank
        return keys, ranks

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        keys, ranks = self.slots
        slot = _slots(pairs, len(keys))
        found = np.where(keys[slot] == pairs, ranks[slot], NO_RANK)
        left = np.flatnonzero((keys[slot] >= 0) & (keys[slot] != pairs))
        while len(left):
            at = slot[left] = (slot[left] + 1) % len(keys)
            hit = keys[at] == pairs[left]
            found[left[hit]] = ranks[at[hit]]
            left = left[(keys[at] >= 0) & ~hit]
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, count of ids in each word)``. In every round each word merges its pair of lowest rank, leftmost first."""
        data = [b"" if w in self.special else w.encode() for w in words]
        size = np.fromiter(map(len, data), np.int64, len(data))
        codes = np.frombuffer(b"".join(data), np.uint8)
        ids, end = self.inner[codes], np.cumsum(size)
        ids[end[size > 0] - 1] = self.last[codes[end[size > 0] - 1]]
        owner = np.repeat(np.arange(len(data)), size)
        done = [(np.array([i for i, w in enumerate(words) if w in self.special], np.int64), np.array([self.special[w] for w in words if w in self.special], np.int64))]
        while len(ids):
            rank = self._ranks(ids << 32 | np.r_[ids[1:], 0])
            new = np.r_[True, owner[1:] != owner[:-1]]
            rank[np.r_[new[1:], True]] = NO_RANK  # the last id of a word has no partner
            first = np.flatnonzero(new)
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            over = least == NO_RANK
            done.append((owner[over], ids[over]))
            at = np.flatnonzero((rank == least) & ~over)
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]] if len(at) else at
            ids[at] = self.made[rank[at]]
            keep = ~over
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(words))


def _slots(pairs: np.ndarray, size: int) -> np.ndarray:
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)


@lru_cache(2)
def _rules(path: str) -> WordBpe:
    return WordBpe(path)


@lru_cache(2)
def _lexicon(path: str) -> dict[str, np.ndarray]:
    return map_arrays(path)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, about ``BLOCK_BYTES`` at a time; null texts are empty, bytes that aren't UTF-8 become U+FFFD."""
    block, size = [], 0
    for text in texts.cast(pa.large_binary()):
        block.append((text.as_py() or b"").decode(errors="replace"))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def build_lexicon(docs: DataFrame, tokenizer: str, size: int = LEXICON_WORDS) -> str:
    """Count the words of all texts, compile the most frequent ones, ``size`` at most, with their ids; returns the folder.

    Only those words reach the driver. Counts are summed in the tasks before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, seen = _rules(tokenizer), Counter()
        for batch in batches:
            for block in _blocks(batch.column(0)):
                seen.update(chain.from_iterable(map(rules.words, block)))
                if len(seen) > 1 << 19:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").where(F.octet_length("word") <= LONGEST)
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "words")
    # Sizes of a few hundred frequency classes say which of them fit; a sort would send every task's best words.
    level, least, room = F.floor(8 * F.log2("n")), 1 << 10, size
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if row["count"] > room:
            break
        least, room = row["level"], room - row["count"]
    words = sorted(r.word.encode() for r in counts.where(level >= least).select("word").collect())
    ids, counts = _rules(tokenizer).merge([w.decode() for w in words])
    path = new_work_dir(docs.sparkSession, "lexicon")
    write_arrays(path, compile_words(words) | {"ids": ids, "bounds": np.r_[0, np.cumsum(counts)]})
    return path


def _encode_block(rules: WordBpe, lexicon: dict[str, np.ndarray], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, count of ids in each text)`` for a block of texts."""
    found = [rules.words(t) for t in texts]
    place = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(found)))}
    number = numbers(lexicon, [w.encode() for w in place])
    unseen, unseen_size = rules.merge([w for w, n in zip(place, number.tolist()) if n < 0])
    # The ids of every distinct word lie in the lexicon or behind it, at `first` and `size` long.
    pool = np.concatenate([lexicon["ids"], unseen])
    first, size = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
    old = number >= 0
    first[old], size[old] = lexicon["bounds"][number[old]], np.diff(lexicon["bounds"])[number[old]]
    size[~old] = unseen_size
    first[~old] = len(lexicon["ids"]) + np.cumsum(size[~old]) - size[~old]
    order = np.fromiter(map(place.__getitem__, chain.from_iterable(found)), np.int64)
    counts = size[order]
    ends = np.cumsum(counts)
    ids = pool[np.repeat(first[order] - ends + counts, counts) + np.arange(counts.sum())]
    words_before = np.cumsum([0, *map(len, found)])
    return ids, np.diff(np.r_[0, ends][words_before])


def encode_texts(texts: pa.Array, tokenizer: str, lexicon: str) -> pa.Array:
    """Token ids of every whole text, none for null or empty texts."""
    parts = [_encode_block(_rules(tokenizer), _lexicon(lexicon), block) for block in _blocks(texts)]
    ids, counts = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in (0, 1))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids.astype(np.int32)))


def decode_ids(ids: pa.Array, tokenizer: str) -> pa.Array:
    """The tokens of every list of ids, joined by one space."""
    bounds = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
    tokens = pc.take(_rules(tokenizer).tokens, ids.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), tokens), " ")


def _round_trip(tokenizer: str, lexicon: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CODED_ROWS):
                part = batch.slice(at, CODED_ROWS)
                ids = encode_texts(part.column("text"), tokenizer, lexicon)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decode_ids(ids, tokenizer)], ["doc_id", "token_ids", "decoded"])

    return run


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the token ids of every whole text in ``token_ids`` (replacing a column of that name)."""
    lexicon = build_lexicon(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, tokenizer, lexicon)

    return docs.withColumn("token_ids", encode("text"))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, token_ids, decoded)``: the ids of every whole text, and the text that they decode to."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = _round_trip(tokenizer, build_lexicon(docs, tokenizer))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
