import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import repeats
from fundscope.llm.passages import remove_repeated_passages
from fundscope.llm.suffixes import has_previous_factor, previous_smaller, remove_repeated_bytes


def corpus():
    """Made-up texts with shared passages, copies, periodic stretches and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(400)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (49, 50, 51, 70, 160)]
    texts = {}
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(3)]
        texts[i] = rng.choice([" ", "\n", "\t "]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]])
    texts |= {70: texts[3], 71: texts[3] + "\n", 72: None, 73: "", 74: " \n", 75: "a b " * 300, 76: "a b " * 90, 77: "x" * 1000, 78: "x" * 399}
    return texts


def slow_words(texts, size=50):
    split = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][at : at + size]), i)
    out = {}
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def slow_bytes(texts, keep_first, size=400):
    data = {i: (t or "").encode() for i, t in sorted(texts.items())}
    count, first = Counter(), {}
    for i, text in data.items():
        for at in range(len(text) - size + 1):
            count[text[at : at + size]] += 1
            first.setdefault(text[at : at + size], (i, at))
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text) + 1)
        for at in range(len(text) - size + 1):
            window = text[at : at + size]
            if count[window] > 1 and not (keep_first and first[window] == (i, at)):
                gone[at : at + size] = b"\x01" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), sum(g > p for p, g in zip(b"\x00" + gone, gone)), kept)
    return out


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string").repartition(5)


@pytest.mark.parametrize("crowded", [repeats.BUCKET_RUNS, 2])
def test_equal_to_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", crowded)
    texts = corpus()
    docs = frame(spark, texts)
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()} == slow_words(texts)
    for keep_first in (True, False):
        got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(docs, keep_first).collect()}
        assert got == slow_bytes(texts, keep_first)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(120))
    rows = [(None, long), (None, long), (1, long), (1, long), (1, "other"), (2, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = defaultdict(list)
    for r in remove_repeated_passages(docs).collect():
        words[r.doc_id].append(r.text)
    assert words == {None: [long, long], 1: words[1], 2: ["end"]} and sorted(words[1]) == sorted([long, long, "other"])
    assert sum(r.n_removed > 0 for r in remove_repeated_bytes(docs, keep_first=False).collect()) == 3
    for empty in (remove_repeated_passages(docs.limit(0)), remove_repeated_bytes(docs.limit(0))):
        assert empty.count() == 0


def test_bytes_that_are_not_utf8(spark):
    """Made-up rows with a stray byte FF; it counts as part of a word and stays as it is."""
    long = b" ".join(b"w\xff%d" % i for i in range(120))
    docs = spark.createDataFrame([(1, long), (2, b"new\xff " + long)], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    words = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.col("text").cast("binary")).collect()
    assert {r[0]: (r[1], r[2], bytes(r[3])) for r in words} == {1: (120, 0, long), 2: (121, 120, b"new\xff")}
    kept = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs).collect()}
    assert kept == {1: long, 2: b"new\xff "}


def test_longest_previous_factors():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        text = rng.integers(97, 97 + letters, 700).astype(np.uint8)
        text[300:550] = text[40:290]
        data = text.tobytes()
        for depth in (64, 100, 200):
            starts = np.arange(700 - depth + 1)
            want = [data.find(data[i : i + depth]) < i for i in starts]
            assert has_previous_factor(text, starts, depth).tolist() == want
        assert previous_smaller(text).tolist() == [max((j for j in range(i) if text[j] <= text[i]), default=-1) for i in range(700)]
